"""Zone-to-zone jobs: raw snapshot, staging, star builds, warehouse load and CSV export.

Folder layout under one root::

    raw/<table>                 extract tables copied as they are
    staging/<table>             cleaned and typed tables
    processed/<star>/<table>    wide tables, dimensions and facts
    warehouse/<star>/<table>/   versioned loaded tables (v00001, ...)
    export/<star>/<table>       header CSV files
    runs/<number>/              raw, staging and processed zones of one refresh, and markers of its finished stages

Every stage reads what the previous stage wrote, so each table is computed
once and lineage never spans stages.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.operators.dimensions import POSITION_RANGE, UNKNOWN_ID
from ledgerstar.operators.joins import resolve_key
from ledgerstar.operators.keys import assign_ids
from ledgerstar.operators.merge import append_table, enforce_natural_key, natural_key_counts, read_current, upsert_partitions, upsert_table
from ledgerstar.operators.predicates import conform
from ledgerstar.operators.util import stored
from ledgerstar.plans import purchases as P
from ledgerstar.plans import sql_text as _sql
from ledgerstar.plans import sales as S
from ledgerstar.plans.staging import STAGE_RULES, stage_all_tables, stage_doc_lines, stage_master, write_table
from ledgerstar.session import join_path, path_exists, read_marker, run_workspace, write_marker
from ledgerstar.sources.csv import read_text_table, text_mismatches, write_csv
from ledgerstar.sources.tables import EXTRACT_TABLES, read_table

_log = logging.getLogger(__name__)

SALES_TABLES = ("family", "article", "customer", "date", "fact")
PURCHASES_TABLES = ("family", "article", "supplier", "date", "shipping", "fact")

# Published columns of each star table (processed tables may carry extra ordering columns).
STAR_COLUMNS = {
    ("sales", "family"): ("family_id", "family_code", "family_label", "subfamily_label"),
    ("sales", "article"): ("article_id", "article_code", "description", "family_id"),
    ("sales", "customer"): ("customer_id", "customer_code", "customer_name", "customer_family", "account_manager",
                            "sales_rep"),
    ("sales", "date"): ("date_id", "date_key", "year", "month", "day"),
    ("sales", "fact"): S.SALES_FACT_COLUMNS,
    ("purchases", "family"): ("family_id", "family_code", "family_label", "subfamily_label"),
    ("purchases", "article"): ("article_id", "article_code", "description", "family_id"),
    ("purchases", "supplier"): ("supplier_id", "supplier_code", *[o for _, o in P.SUPPLIER_FIELDS]),
    ("purchases", "date"): ("date_id", "date_key", "year", "month", "day", "quarter"),
    ("purchases", "shipping"): ("shipping_id", "shipping_code", "shipping_label"),
    ("purchases", "fact"): P.PURCHASES_FACT_COLUMNS,
}

# Load rule per target: natural key, order for "first row", and write mode.
LOAD_TARGETS = (
    ("sales", "family", ("family_code",), ("family_id",), "upsert"),
    ("sales", "article", ("article_code",), ("article_id",), "upsert"),
    ("sales", "customer", ("customer_code",), ("customer_id",), "upsert"),
    ("sales", "date", ("date_key",), ("date_id",), "upsert"),
    ("sales", "fact", ("line_no",), S.WIDE_ORDER, "upsert"),
    ("purchases", "family", ("family_code",), ("family_id",), "upsert"),
    ("purchases", "article", ("article_code",), ("article_id",), "upsert"),
    ("purchases", "supplier", ("supplier_code",), ("supplier_id",), "upsert"),
    ("purchases", "date", ("date_key",), ("date_id",), "upsert"),
    ("purchases", "shipping", ("shipping_label",), ("shipping_id",), "upsert"),
    ("purchases", "fact", ("date_id", "order_no"), ("_header_pos",), "append"),
)


class Zones:
    """Paths of the zones under one root folder; a numbered run has working zones of its own."""

    def __init__(self, root: str, run: int | None = None):
        self.root = root.rstrip("/")
        self.work = self.root if run is None else join_path(self.root, "runs", f"{run:05d}")

    def raw(self, table: str) -> str:
        return join_path(self.work, "raw", table)

    def staging(self, table: str) -> str:
        return join_path(self.work, "staging", table)

    def processed(self, star: str, table: str) -> str:
        return join_path(self.work, "processed", star, table)

    def warehouse(self, star: str, table: str) -> str:
        return join_path(self.root, "warehouse", star, table)

    def export(self, star: str, table: str) -> str:
        return join_path(self.root, "export", star, table)

    def marker(self, stage: str) -> str:
        return join_path(self.work, "_stages", stage)


def write_concurrently(outputs: dict[str, tuple[DataFrame, str]]) -> dict[str, int]:
    """Write independent tables as concurrent Spark jobs; returns rows written per name.

    Small dimension builds are dominated by per-stage latency, so running
    them side by side keeps the executors busy.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(outputs))) as pool:
        futures = {name: pool.submit(write_table, df, path) for name, (df, path) in outputs.items()}
    return {name: f.result() for name, f in futures.items()}


def _report(spark: SparkSession, rows, schema: str) -> DataFrame:
    # One row per table of a fixed list: a bounded report, built on the driver.
    return spark.createDataFrame(rows, schema)


def raw_snapshot(spark: SparkSession, tables: dict[str, DataFrame], zones: Zones) -> DataFrame:
    """Copy every table unchanged into ``raw/<table>``; one failing table does not stop the rest."""
    rows = []
    for name, df in tables.items():
        try:
            rows.append((name, write_table(df, zones.raw(name)), "copied"))
        except Exception:
            _log.exception("could not copy table %s", name)
            rows.append((name, None, "failed"))
    return _report(spark, rows, "table_name string, row_count bigint, status string")


def build_sales_star(spark: SparkSession, staged: dict[str, DataFrame], zones: Zones) -> dict[str, int]:
    """Write the sales wide table, four dimensions and the fact; return rows per star table."""
    ordered = S.sales_wide_ordered(staged["doc_lines"], staged["articles"], staged["families"], staged["accounts"])
    write_table(ordered, zones.processed("sales", "wide"))
    wide = spark.read.parquet(zones.processed("sales", "wide"))
    # Family, customer and date do not depend on each other: written as concurrent jobs.
    counts = write_concurrently({
        "family": (S.sales_family_dim(wide), zones.processed("sales", "family")),
        "customer": (S.sales_customer_dim(wide), zones.processed("sales", "customer")),
        "date": (S.sales_date_dim(wide), zones.processed("sales", "date")),
    })
    family = spark.read.parquet(zones.processed("sales", "family"))
    counts["article"] = write_table(S.sales_article_dim(wide, family), zones.processed("sales", "article"))
    dims = {t: spark.read.parquet(zones.processed("sales", t)) for t in ("customer", "article", "date")}
    fact = resolve_key(wide, dims["customer"], "customer_code", "customer_code", "customer_id")
    fact = resolve_key(fact, dims["article"], "article_code", "article_code", "article_id")
    fact = resolve_key(fact, dims["date"], "delivery_date", "date_key", "date_id")
    # The wide-table order stays next to the fact so loads can pick "first" rows.
    counts["fact"] = write_table(fact.select(*S.SALES_FACT_COLUMNS, *S.WIDE_ORDER), zones.processed("sales", "fact"))
    return {t: counts[t] for t in SALES_TABLES}


def build_purchases_star(spark: SparkSession, staged: dict[str, DataFrame], zones: Zones) -> dict[str, int]:
    """Write the purchases wide table, five dimensions and the fact; return rows per star table."""
    ordered = P.purchases_wide_ordered(staged["doc_headers"], staged["doc_lines"], staged["articles"],
                                       staged["families"], staged["accounts"])
    write_table(ordered, zones.processed("purchases", "wide"))
    wide = spark.read.parquet(zones.processed("purchases", "wide"))
    counts = write_concurrently({
        "family": (P.purchases_family_dim(wide), zones.processed("purchases", "family")),
        "supplier": (P.supplier_dim(wide), zones.processed("purchases", "supplier")),
        "date": (P.purchases_date_dim(wide), zones.processed("purchases", "date")),
        "shipping": (P.shipping_dim(wide), zones.processed("purchases", "shipping")),
    })
    family = spark.read.parquet(zones.processed("purchases", "family"))
    counts["article"] = write_table(P.purchases_article_dim(wide, family), zones.processed("purchases", "article"))
    dims = {t: spark.read.parquet(zones.processed("purchases", t)) for t in ("date", "supplier", "article", "shipping")}
    fact = resolve_key(wide, dims["date"], "purchase_date", "date_key", "date_id")
    fact = resolve_key(fact, dims["supplier"], "supplier_code", "supplier_code", "supplier_id")
    fact = resolve_key(fact, dims["article"], "article_code", "article_code", "article_id")
    fact = resolve_key(fact, dims["shipping"], "shipping_label", "shipping_label", "shipping_id")
    counts["fact"] = write_table(fact.select(*P.PURCHASES_FACT_COLUMNS, "_header_pos"),
                                 zones.processed("purchases", "fact"))
    return {t: counts[t] for t in PURCHASES_TABLES}


def read_staged(spark: SparkSession, raw: dict[str, DataFrame], zones: Zones) -> dict[str, DataFrame]:
    """Staging tables; one that was skipped for having no rows left is that empty result."""
    return {n: spark.read.parquet(zones.staging(n)) if path_exists(spark, zones.staging(n))
            else STAGE_RULES.get(n, stage_master)(df) for n, df in raw.items()}


def stage_from_raw(spark: SparkSession, raw: dict[str, DataFrame], zones: Zones) -> DataFrame:
    return stage_all_tables(spark, raw, join_path(zones.work, "staging"))


def build_warehouse(spark: SparkSession, raw: dict[str, DataFrame], zones: Zones) -> DataFrame:
    """Stage every table, then build both stars; a failing star does not stop the other."""
    stage_from_raw(spark, raw, zones)
    return build_stars(spark, read_staged(spark, raw, zones), zones)


def build_stars(spark: SparkSession, staged: dict[str, DataFrame], zones: Zones) -> DataFrame:
    """Build both stars; one that fails is logged and has no rows in the report."""
    builds = (("sales", build_sales_star), ("purchases", build_purchases_star))
    # The two stars read the same staging tables and nothing of each other: concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(builds)) as pool:
        futures = [(star, pool.submit(build, spark, staged, zones)) for star, build in builds]
    rows = []
    for star, future in futures:
        try:
            rows.extend((star, table, count) for table, count in future.result().items())
        except Exception:
            _log.exception("could not build the %s star", star)
    return _report(spark, rows, "star string, table_name string, row_count bigint")


def keep_stored_ids(batch: DataFrame, stored: DataFrame, key: str, id_col: str) -> DataFrame:
    """Give members that are stored already their stored id, and new ones the next ids above the highest."""
    known = batch.drop(id_col).join(stored.select(key, id_col), key)
    new = batch.join(stored.select(key), key, "left_anti").withColumnRenamed(id_col, "_built")
    highest = stored.agg(F.max(id_col)).first()[0] or UNKNOWN_ID
    numbered = assign_ids(new, ["_built"], id_col, start=highest + 1, bucket_width=POSITION_RANGE)
    return known.select(batch.columns).unionByName(numbered.select(batch.columns))


def point_to_stored(spark: SparkSession, zones: Zones, star: str, table: str, df: DataFrame) -> DataFrame:
    """Replace the ids of other dimensions in ``df`` by those that the same members have in the warehouse.

    A member that was not loaded, as it has no natural key, becomes the unknown member.
    """
    for _, dim, (key, *_), _, _ in [t for t in LOAD_TARGETS if t[0] == star and t[1] not in (table, "fact")]:
        id_col = f"{dim}_id"
        stored = read_current(spark, zones.warehouse(star, dim)) if id_col in df.columns else None
        if stored is None:
            continue
        built = spark.read.parquet(zones.processed(star, dim)).select(F.col(id_col).alias("_built"), key)
        ids = built.join(stored.select(key, F.col(id_col).alias("_stored")), key).select("_built", "_stored")
        df = (df.join(ids, df[id_col] == ids["_built"], "left")
              .withColumn(id_col, F.when(F.col(id_col).isNotNull(), F.coalesce("_stored", F.lit(UNKNOWN_ID).cast("bigint"))))
              .drop("_built", "_stored"))
    return df


def load_target(spark: SparkSession, zones: Zones, star: str, table: str, key, order, mode: str):
    """Load one processed table into the warehouse; returns its report row, or None when skipped."""
    path = zones.processed(star, table)
    if not path_exists(spark, path):
        return None
    df = point_to_stored(spark, zones, star, table, spark.read.parquet(path))
    rows_read = spark.read.parquet(path).count()
    if rows_read == 0:
        return None
    # Stored, the batch is shuffled by key only once, for its count as well as for the merge.
    batch = stored(conform(enforce_natural_key(df, list(key), list(order)), {}, STAR_COLUMNS[(star, table)]), "batch")
    rows_kept = batch.count()
    target = zones.warehouse(star, table)
    current = read_current(spark, target)
    if table != "fact" and current is not None:
        batch = keep_stored_ids(batch, current, key[0], f"{table}_id")
    if mode == "append":
        append_table(spark, target, batch, list(key))
    elif table == "fact":
        upsert_partitions(spark, target, batch, *key)
    else:
        upsert_table(spark, target, batch, list(key))
    return (star, table, rows_read, rows_read - rows_kept, rows_kept)


def load_warehouse(spark: SparkSession, zones: Zones, targets=LOAD_TARGETS) -> DataFrame:
    """Load processed star tables by natural key, dimensions before facts.

    Each target drops null-key rows and keeps the first row per key, then is
    upserted (a new table version) or, for append targets, receives only keys
    not loaded yet.  Stored members keep their ids over all loads, and rows
    that refer to them follow.  Missing or empty inputs are skipped.  Tables
    that do not refer to each other load as concurrent jobs.
    """
    phases = [[c for c in targets if c[1] not in ("article", "fact")], [c for c in targets if c[1] == "article"],
              [c for c in targets if c[1] == "fact"]]
    rows = []
    for phase in phases:
        if not phase:
            continue
        with ThreadPoolExecutor(max_workers=len(phase)) as pool:
            futures = [pool.submit(load_target, spark, zones, *c) for c in phase]
        rows.extend(r for r in (f.result() for f in futures) if r is not None)
    return _report(spark, rows, "star string, table_name string, rows_read bigint, rows_dropped bigint, "
                                "rows_written bigint")


def stored_facts(spark: SparkSession, zones: Zones) -> DataFrame:
    """Every fact in the warehouse with the natural keys of the members that its ids point to."""
    def with_members(star: str, dims: dict[str, str]) -> DataFrame:
        fact = read_current(spark, zones.warehouse(star, "fact"))
        for dim, key in dims.items():
            members = read_current(spark, zones.warehouse(star, dim)).select(f"{dim}_id", key)
            fact = fact.join(members, f"{dim}_id", "left")
        return fact
    sales = with_members("sales", {"date": "date_key", "customer": "customer_code", "article": "article_code"})
    purchases = with_members("purchases", {"date": "date_key", "supplier": "supplier_code", "article": "article_code",
                                           "shipping": "shipping_label"})
    return sales.select(
        F.lit("sales").alias("star"), "order_no", "line_no", "date_key", F.col("customer_code").alias("account_code"),
        "article_code", F.lit(None).cast("string").alias("shipping_label"), "quantity", "net_amount",
    ).unionByName(purchases.select(
        F.lit("purchases").alias("star"), "order_no", F.lit(None).cast("bigint").alias("line_no"), "date_key",
        F.col("supplier_code").alias("account_code"), "article_code", "shipping_label", "quantity",
        F.col("net_total").alias("net_amount")))


def export_star_csv(spark: SparkSession, zones: Zones) -> DataFrame:
    """Write every star table as one header CSV (UTF-8 with byte-order mark) per table."""
    rows = []
    for (star, table), cols in STAR_COLUMNS.items():
        path = zones.processed(star, table)
        if not path_exists(spark, path):
            continue
        df = spark.read.parquet(path).select(*cols)
        written = write_csv(df, zones.export(star, table))
        rows.append((star, table, written, len(cols)))
    return _report(spark, rows, "star string, table_name string, rows_written bigint, columns int")


def _all_done(stage: str, failed: list[str]) -> None:
    if failed:
        raise RuntimeError(f"{stage} failed for {', '.join(failed)}; see the log, then run the refresh again")


def end_to_end_refresh(spark: SparkSession, tables: dict[str, DataFrame], zones: Zones) -> DataFrame:
    """Snapshot, stage, build both stars and load the warehouse; every call loads the tables as they are now.

    A stage leaves a marker once all of its tables succeeded; a failed table is
    named in the error that ends the run.  The next call takes up an unfinished
    run after its last finished stage, and starts a new run otherwise.
    """
    run = int(read_marker(spark, join_path(zones.root, "_finished_run")) or 0) + 1
    zones = Zones(zones.root, run)
    if read_marker(spark, zones.marker("raw")) is None:
        report = raw_snapshot(spark, tables, zones).collect()
        _all_done("copying", [r["table_name"] for r in report if r["status"] == "failed"])
        write_marker(spark, zones.marker("raw"))
    raw = {n: spark.read.parquet(zones.raw(n)) for n in tables}
    if read_marker(spark, zones.marker("staging")) is None:
        report = stage_from_raw(spark, raw, zones).collect()
        _all_done("staging", [r["table_name"] for r in report if r["status"] == "failed"])
        write_marker(spark, zones.marker("staging"))
    if read_marker(spark, zones.marker("stars")) is None:
        built = {r["star"] for r in build_stars(spark, read_staged(spark, raw, zones), zones).collect()}
        _all_done("building", [f"the {star} star" for star in ("sales", "purchases") if star not in built])
        write_marker(spark, zones.marker("stars"))
    report_path = join_path(zones.work, "load_report")
    load_warehouse(spark, zones).write.mode("overwrite").parquet(report_path)
    write_marker(spark, join_path(zones.root, "_finished_run"), str(run))
    return spark.read.parquet(report_path)


# --- jobs over a folder of extract tables -------------------------------------------------


def _raw(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, source, n) for n in EXTRACT_TABLES}


def _sales_report(counts: dict[str, int], spark: SparkSession) -> DataFrame:
    return _report(spark, list(counts.items()), "table_name string, row_count bigint")


def raw_snapshot_job(spark: SparkSession, source: str) -> DataFrame:
    return raw_snapshot(spark, _raw(spark, source), Zones(run_workspace(spark, "snapshot")))


def build_sales_star_job(spark: SparkSession, source: str) -> DataFrame:
    zones = Zones(run_workspace(spark, "sales-star"))
    raw = {n: read_table(spark, source, n) for n in ("doc_lines", "articles", "families", "accounts")}
    staged = {}
    for name, df in raw.items():
        write_table(STAGE_RULES[name](df), zones.staging(name))
        staged[name] = spark.read.parquet(zones.staging(name))
    return _sales_report(build_sales_star(spark, staged, zones), spark)


def build_purchases_star_job(spark: SparkSession, source: str) -> DataFrame:
    zones = Zones(run_workspace(spark, "purchases-star"))
    raw = {n: read_table(spark, source, n) for n in ("doc_headers", "doc_lines", "articles", "families", "accounts")}
    staged = {}
    for name, df in raw.items():
        write_table(STAGE_RULES[name](df), zones.staging(name))
        staged[name] = spark.read.parquet(zones.staging(name))
    return _sales_report(build_purchases_star(spark, staged, zones), spark)


def build_warehouse_job(spark: SparkSession, source: str) -> DataFrame:
    return build_warehouse(spark, _raw(spark, source), Zones(run_workspace(spark, "warehouse")))


def load_warehouse_job(spark: SparkSession, source: str) -> DataFrame:
    zones = Zones(run_workspace(spark, "load"))
    build_warehouse(spark, _raw(spark, source), zones)
    return load_warehouse(spark, zones)


def export_star_csv_job(spark: SparkSession, source: str) -> DataFrame:
    zones = Zones(run_workspace(spark, "export"))
    build_warehouse(spark, _raw(spark, source), zones)
    return export_star_csv(spark, zones)


def end_to_end_refresh_job(spark: SparkSession, source: str) -> DataFrame:
    return end_to_end_refresh(spark, _raw(spark, source), Zones(run_workspace(spark, "refresh")))


def enforce_natural_key_job(spark: SparkSession, source: str) -> DataFrame:
    staged = stage_doc_lines(read_table(spark, source, "doc_lines")).select("dl_no", "do_piece", "row_pos", "dl_qte")
    counts = natural_key_counts(staged, ["do_piece", "dl_no"])
    _log.warning("dropping %d rows with a null key and %d repeats", counts.null_keys, counts.repeats)
    kept = enforce_natural_key(staged, ["do_piece", "dl_no"], ["row_pos"])
    return kept.select("dl_no", "do_piece", "row_pos", "dl_qte")



def csv_extract_round_trip(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each table as header CSV, read it back as text, and count rows whose text changed."""
    rows = []
    for name, df in tables.items():
        path = join_path(folder, name)
        written = write_csv(df, path)
        back = read_text_table(spark, path)
        read_count = back.count()
        as_text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
        mismatches = text_mismatches(as_text, back).first()["mismatches"] or 0
        rows.append((name, written, read_count, int(mismatches)))
    return _report(spark, rows, "table_name string, rows_written bigint, rows_read bigint, mismatches bigint")


def csv_extract_round_trip_job(spark: SparkSession, source: str) -> DataFrame:
    tables = {n: read_table(spark, source, n) for n in ("accounts", "articles", "families", "supplier_articles")}
    return csv_extract_round_trip(spark, tables, join_path(run_workspace(spark, "csv"), "extract"))


# --- reference SQL (DuckDB, over the extract tables as views) ------------------------------

ENFORCE_NATURAL_KEY_SQL = f"""WITH {_sql.staged_lines_cte()}
SELECT dl_no, do_piece, row_pos, dl_qte FROM (
  SELECT *, row_number() OVER (PARTITION BY do_piece, dl_no ORDER BY row_pos) AS rn FROM sl WHERE do_piece IS NOT NULL)
WHERE rn = 1"""

_SALES_COUNTS = """SELECT 'family' AS table_name, COUNT(*) AS row_count FROM fam_dim
UNION ALL SELECT 'article', COUNT(*) FROM art_dim
UNION ALL SELECT 'customer', COUNT(*) FROM cust_dim
UNION ALL SELECT 'date', COUNT(*) FROM date_dim
UNION ALL SELECT 'fact', COUNT(*) FROM fact"""

_PURCHASES_COUNTS = """SELECT 'family' AS table_name, COUNT(*) AS row_count FROM fam_dim
UNION ALL SELECT 'article', COUNT(*) FROM art_dim
UNION ALL SELECT 'supplier', COUNT(*) FROM sup_dim
UNION ALL SELECT 'date', COUNT(*) FROM date_dim
UNION ALL SELECT 'shipping', COUNT(*) FROM ship_dim
UNION ALL SELECT 'fact', COUNT(*) FROM pfact"""

BUILD_SALES_STAR_SQL = S.SALES_STAR_CTES + "\n" + _SALES_COUNTS
BUILD_PURCHASES_STAR_SQL = P.PURCHASES_STAR_CTES + "\n" + _PURCHASES_COUNTS
BUILD_WAREHOUSE_SQL = (f"SELECT 'sales' AS star, * FROM ({BUILD_SALES_STAR_SQL})\nUNION ALL\n"
                       f"SELECT 'purchases' AS star, * FROM ({BUILD_PURCHASES_STAR_SQL})")

RAW_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, 'copied' AS status FROM {t}" for t in EXTRACT_TABLES)

CSV_EXTRACT_ROUND_TRIP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows_written, COUNT(*) AS rows_read, CAST(0 AS BIGINT) AS mismatches "
    f"FROM {t}" for t in ("accounts", "articles", "families", "supplier_articles"))


def _load_sql() -> str:
    parts = []
    for star, table, key, _order, _mode in LOAD_TARGETS:
        source = {("sales", "family"): "fam_dim", ("sales", "article"): "art_dim", ("sales", "customer"): "cust_dim",
                  ("sales", "date"): "date_dim", ("sales", "fact"): "fact"}.get((star, table)) if star == "sales" else \
            {"family": "fam_dim", "article": "art_dim", "supplier": "sup_dim", "date": "date_dim",
             "shipping": "ship_dim", "fact": "pfact"}[table]
        keys = ", ".join(key)
        not_null = " AND ".join(f"{k} IS NOT NULL" for k in key)
        kept = f"(SELECT COUNT(*) FROM (SELECT DISTINCT {keys} FROM {source} WHERE {not_null}))"
        parts.append((star, f"SELECT '{star}' AS star, '{table}' AS table_name, COUNT(*) AS rows_read, "
                            f"COUNT(*) - {kept} AS rows_dropped, {kept} AS rows_written FROM {source}"))
    sales_sql = S.SALES_STAR_CTES + "\n" + "\nUNION ALL\n".join(p for s_, p in parts if s_ == "sales")
    purchases_sql = P.PURCHASES_STAR_CTES + "\n" + "\nUNION ALL\n".join(p for s_, p in parts if s_ == "purchases")
    return f"SELECT * FROM ({sales_sql})\nUNION ALL\nSELECT * FROM ({purchases_sql})"


LOAD_WAREHOUSE_SQL = _load_sql()
END_TO_END_REFRESH_SQL = LOAD_WAREHOUSE_SQL


def _export_sql() -> str:
    parts = []
    for star, tables, counts in (("sales", SALES_TABLES, BUILD_SALES_STAR_SQL),
                                 ("purchases", PURCHASES_TABLES, BUILD_PURCHASES_STAR_SQL)):
        widths = " ".join(f"WHEN '{t}' THEN {len(STAR_COLUMNS[(star, t)])}" for t in tables)
        parts.append(f"SELECT '{star}' AS star, table_name, row_count AS rows_written, "
                     f"CAST(CASE table_name {widths} END AS INTEGER) AS columns FROM ({counts})")
    return "\nUNION ALL\n".join(parts)


EXPORT_STAR_CSV_SQL = _export_sql()
