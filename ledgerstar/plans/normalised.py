"""Load the extracts into tables whose keys are unique and whose references resolve.

Parents are loaded before their children, so a rejected parent rejects the
rows that refer to it, and these reject their own children in turn.  Every
table is written once, loaded and rejected rows side by side in two
partitions; rejected rows carry the first reason that applies to them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions.text import is_blank
from ledgerstar.plans import sql_text as _sql
from ledgerstar.plans.staging import latest_line_versions, stage_doc_lines, write_table
from ledgerstar.session import join_path, run_workspace
from ledgerstar.sources.tables import read_table

LOADED, REJECTED = "loaded", "rejected"
QUARANTINE_COLUMNS = ("table_name", "key_value", "row_pos", "reason", "column_name")


@dataclass(frozen=True)
class NormalisedTable:
    """A table's key, its other required columns, and its references as ``(column, parent table)``.

    The first row by ``order`` keeps a repeated key; without ``order`` the key
    is unique already.
    """

    name: str
    key: str
    references: Sequence[tuple[str, str]] = ()
    required: Sequence[str] = ()
    order: str | None = "row_pos"


#: Parents first.
NORMALISED_TABLES = (
    NormalisedTable("families", "fa_codefamille", required=("fa_intitule",), order=None),
    NormalisedTable("articles", "ar_ref", (("fa_codefamille", "families"),)),
    NormalisedTable("accounts", "ct_num"),
    NormalisedTable("supplier_articles", "af_reffourniss", (("ar_ref", "articles"),)),
    NormalisedTable("doc_lines", "dl_no", (("ar_ref", "articles"), ("ct_num", "accounts"), ("af_reffourniss", "supplier_articles")),
                    order=None),
)


class NormalisedZone:
    """The folder of a load: one folder per table, with loaded and rejected rows in partitions of their own."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, *parts: str) -> str:
        return join_path(self.root, *parts)

    def stored(self, df: DataFrame, *parts: str) -> DataFrame:
        """Write an intermediate result and read it back, so that later joins know its size."""
        write_table(df, self.path(*parts), mode="errorifexists")
        return self.spark.read.schema(df.schema).parquet(self.path(*parts))

    def checked(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path("tables", name))

    def table(self, name: str) -> DataFrame:
        """The loaded rows of a table."""
        return self.checked(name).where(F.col("status") == LOADED).drop("status", "reason", "column_name")


def _absent_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    text = [c for c, kind in df.dtypes if c in columns and kind == "string"]
    return df.withColumns({c: F.when(~is_blank(c), F.col(c)) for c in text})


def check_rows(rows: DataFrame, table: NormalisedTable, zone: NormalisedZone) -> DataFrame:
    """Add ``reason`` and ``column_name`` to rows that cannot be loaded; both are null for the others.

    Only distinct keys and references are shuffled.  The rows themselves meet
    just the repeated keys and the references without a parent, which are few
    in sound data and then sent to every task.
    """
    found: list[tuple[F.Column, str, str]] = [(F.col(c).isNull(), "missing_value", c) for c in (table.key, *table.required)]
    if table.order:
        repeated = (rows.where(F.col(table.key).isNotNull()).groupBy(F.col(table.key).alias("_key"))
                    .agg(F.min(table.order).alias("_first"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1").drop("_rows"))
        rows = rows.join(zone.stored(repeated, "_repeated", table.name), F.col(table.key) == F.col("_key"), "left").drop("_key")
        found.append((F.col(table.order) > F.col("_first"), "repeated_key", table.key))
    keys = {t.name: t.key for t in NORMALISED_TABLES}
    for column, parent in table.references:
        values = rows.select(F.col(column).alias("_value")).where("_value is not null").distinct()
        parents = zone.table(parent).select(F.col(keys[parent]).alias("_value"))
        orphans = zone.stored(values.join(parents, "_value", "left_anti"), "_orphans", f"{table.name}-{column}")
        rows = rows.join(orphans.withColumnRenamed("_value", f"_orphan_{column}"), F.col(column) == F.col(f"_orphan_{column}"), "left")
        found.append((F.col(f"_orphan_{column}").isNotNull(), "missing_parent", column))

    def first(pick: int) -> F.Column:
        return F.coalesce(*(F.when(rule[0], F.lit(rule[pick])) for rule in found))

    extra = [c for c in rows.columns if c.startswith(("_first", "_orphan_"))]
    return rows.withColumn("reason", first(1)).withColumn("column_name", first(2)).drop(*extra)


def load_table(rows: DataFrame, table: NormalisedTable, zone: NormalisedZone) -> tuple[str, int, int, int]:
    """Check and write one table whose parents are loaded; returns its name and the rows read, loaded and rejected."""
    rows = _absent_to_null(rows, [table.key, *table.required, *(c for c, _ in table.references)])
    status = F.when(F.col("reason").isNull(), LOADED).otherwise(REJECTED)
    seen = Observation(f"checked {table.name}")
    checked = check_rows(rows, table, zone).withColumn("status", status).observe(
        seen, F.count(F.lit(1)).alias("read"), F.count_if(F.col("reason").isNull()).alias("loaded"))
    # A table without any row still gets its columns, from an empty file beside the partitions' folders.
    checked.write.mode("errorifexists").partitionBy("status").parquet(zone.path("tables", table.name))
    counts = seen.get
    if not counts["read"]:
        checked.limit(0).drop("status").coalesce(1).write.parquet(zone.path("tables", table.name, f"status={LOADED}"))
    return table.name, counts["read"], counts["loaded"], counts["read"] - counts["loaded"]


def quarantine(zone: NormalisedZone, tables: Sequence[NormalisedTable] = NORMALISED_TABLES) -> DataFrame:
    """Every rejected row of a load once, with its key, place and reason."""
    parts = []
    for table in tables:
        rows = zone.checked(table.name).where(F.col("status") == REJECTED)
        place = F.col("row_pos") if "row_pos" in rows.columns else F.lit(None)
        parts.append(rows.select(F.lit(table.name).alias("table_name"), F.col(table.key).cast("string").alias("key_value"),
                                 place.cast("bigint").alias("row_pos"), "reason", "column_name"))
    return reduce(DataFrame.unionByName, parts)


def load_normalised_tables(tables: dict[str, DataFrame], root: str) -> tuple[DataFrame, DataFrame]:
    """Load all tables into a new folder ``root``, parents first.

    ``tables`` holds the rows of every normalised table by name.  Blank text
    in a key, a reference or a required column counts as null.  Returns the
    rejected rows, which also lie in ``root/quarantine``, and the rows read,
    loaded and rejected per table, which lie in ``root/report``.
    """
    spark = next(iter(tables.values())).sparkSession
    zone = NormalisedZone(spark, root)
    counts = [load_table(tables[t.name], t, zone) for t in NORMALISED_TABLES]
    report = spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint")
    return zone.stored(quarantine(zone), "quarantine"), zone.stored(report.coalesce(1), "report")


def load_normalised_tables_job(spark: SparkSession, source: str) -> DataFrame:
    """Load the extracts, document lines in their latest version; returns the rejected rows."""
    root = run_workspace(spark, "normalised")
    tables = {t.name: read_table(spark, source, t.name) for t in NORMALISED_TABLES}
    lines = latest_line_versions(stage_doc_lines(tables["doc_lines"]))
    tables["doc_lines"] = NormalisedZone(spark, root).stored(lines, "_latest_lines")
    return load_normalised_tables(tables, root)[0]


# --- reference SQL (DuckDB, over the extract tables as views) ------------------------------


def _absent(column: str) -> str:
    return f"CASE WHEN NOT {_sql.blank(column)} THEN {column} END"


LOAD_NORMALISED_TABLES_SQL = f"""WITH {_sql.staged_lines_cte()},
fam AS (SELECT {_absent('fa_codefamille')} AS k, {_absent('fa_intitule')} AS label FROM families),
fam_checked AS (
  SELECT k, CASE WHEN k IS NULL OR label IS NULL THEN 'missing_value' END AS reason,
         CASE WHEN k IS NULL THEN 'fa_codefamille' WHEN label IS NULL THEN 'fa_intitule' END AS col FROM fam),
art AS (SELECT {_absent('ar_ref')} AS k, {_absent('fa_codefamille')} AS fam, row_pos FROM articles),
art_checked AS (
  SELECT k, row_pos,
         CASE WHEN k IS NULL THEN 'missing_value' WHEN row_pos > min(row_pos) OVER (PARTITION BY k) THEN 'repeated_key'
              WHEN fam IS NOT NULL AND fam NOT IN (SELECT k FROM fam_checked WHERE reason IS NULL) THEN 'missing_parent' END AS reason,
         CASE WHEN k IS NULL OR row_pos > min(row_pos) OVER (PARTITION BY k) THEN 'ar_ref' ELSE 'fa_codefamille' END AS col FROM art),
acc AS (SELECT {_absent('ct_num')} AS k, row_pos FROM accounts),
acc_checked AS (
  SELECT k, row_pos, CASE WHEN k IS NULL THEN 'missing_value' WHEN row_pos > min(row_pos) OVER (PARTITION BY k) THEN 'repeated_key' END AS reason,
         'ct_num' AS col FROM acc),
sup AS (SELECT {_absent('af_reffourniss')} AS k, {_absent('ar_ref')} AS art, row_pos FROM supplier_articles),
sup_checked AS (
  SELECT k, row_pos,
         CASE WHEN k IS NULL THEN 'missing_value' WHEN row_pos > min(row_pos) OVER (PARTITION BY k) THEN 'repeated_key'
              WHEN art IS NOT NULL AND art NOT IN (SELECT k FROM art_checked WHERE reason IS NULL) THEN 'missing_parent' END AS reason,
         CASE WHEN k IS NULL OR row_pos > min(row_pos) OVER (PARTITION BY k) THEN 'af_reffourniss' ELSE 'ar_ref' END AS col FROM sup),
latest AS (
  SELECT dl_no AS k, row_pos, {_absent('ar_ref')} AS art, {_absent('ct_num')} AS acc, {_absent('af_reffourniss')} AS sup FROM (
    SELECT *, row_number() OVER (PARTITION BY dl_no ORDER BY extracted_at DESC, row_pos DESC) AS rn FROM sl) WHERE rn = 1),
lines_checked AS (
  SELECT k, row_pos,
         CASE WHEN k IS NULL THEN 'dl_no'
              WHEN art IS NOT NULL AND art NOT IN (SELECT k FROM art_checked WHERE reason IS NULL) THEN 'ar_ref'
              WHEN acc IS NOT NULL AND acc NOT IN (SELECT k FROM acc_checked WHERE reason IS NULL) THEN 'ct_num'
              WHEN sup IS NOT NULL AND sup NOT IN (SELECT k FROM sup_checked WHERE reason IS NULL) THEN 'af_reffourniss' END AS col FROM latest)
SELECT 'families' AS table_name, k AS key_value, CAST(NULL AS BIGINT) AS row_pos, reason, col AS column_name FROM fam_checked WHERE reason IS NOT NULL
UNION ALL SELECT 'articles', k, row_pos, reason, col FROM art_checked WHERE reason IS NOT NULL
UNION ALL SELECT 'accounts', k, row_pos, reason, col FROM acc_checked WHERE reason IS NOT NULL
UNION ALL SELECT 'supplier_articles', k, row_pos, reason, col FROM sup_checked WHERE reason IS NOT NULL
UNION ALL SELECT 'doc_lines', CAST(k AS VARCHAR), row_pos, CASE WHEN k IS NULL THEN 'missing_value' ELSE 'missing_parent' END, col
          FROM lines_checked WHERE col IS NOT NULL"""
