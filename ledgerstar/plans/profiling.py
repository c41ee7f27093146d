"""Data-quality profiling: census, size classes, completeness, duplicates and audits.

Each report is one aggregation per table (``count_if`` columns unpivoted with
``stack``), so a table is scanned once whatever the number of measures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.functions.text import short_table_name, trim_unicode
from ledgerstar.operators.keys import keep_latest
from ledgerstar.plans import sql_text as _sql
from ledgerstar.plans.constraints import (
    CONSTRAINT_TABLES, FOREIGN_KEYS, PRIMARY_KEYS, check_foreign_keys, check_primary_keys,
)
from ledgerstar.plans.sales import FAMILY_LABEL_BACKFILL, SALES_STAR_CTES, SalesStar, sales_wide_ordered
from ledgerstar.plans.staging import (
    STAGED_TABLES_CTES, STAGE_RULES, latest_line_versions, line_has_reference, stage_doc_headers, stage_doc_lines, type_lines,
)
from ledgerstar.sources.tables import EXTRACT_TABLES, read_table

# Representative columns of each subject, per staging table.
_SHARED_MASTER = {
    "families": ("fa_codefamille", "fa_central", "fa_intitule"),
    "accounts": ("ct_num", "ct_intitule"),
    "articles": ("ar_ref", "fa_codefamille"),
}
WANTED_COLUMNS = {
    "sales": {
        "doc_lines": ("dl_no", "ac_refclient", "ar_ref", "ct_num", "dl_piecebl", "dl_datebl", "dl_design",
                      "dl_qte", "dl_prixunitaire", "dl_montantht", "do_date"),
        **_SHARED_MASTER,
    },
    "purchases": {
        "doc_lines": ("dl_no", "af_reffourniss", "ar_ref", "ct_num", "dl_piecebc", "dl_datebl", "ac_refclient",
                      "dl_design", "dl_qte", "dl_prixunitaire", "dl_montantht", "do_date"),
        "supplier_articles": ("af_reffourniss", "ar_ref"),
        **_SHARED_MASTER,
    },
}


def table_census(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table with overlapping empty / non-empty / over 10 / over 100 flags."""
    counts = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n, df in tables.items()])
    n = F.col("row_count")
    return counts.select("table_name", "row_count", (n == 0).alias("is_empty"), (n > 0).alias("non_empty"),
                         (n > 10).alias("over_10"), (n > 100).alias("over_100")).orderBy("table_name")


def size_class(n) -> F.Column:
    n = F.col(n) if isinstance(n, str) else n
    return (F.when(n == 0, "empty").when(n <= 10, "1-10").when(n <= 100, "over 10").otherwise("over 100"))


def size_classes(erp_tables: DataFrame) -> DataFrame:
    return erp_tables.select("table_name", "row_count", size_class("row_count").alias("size_class"))


def empty_table_rate(erp_tables: DataFrame) -> DataFrame:
    agg = erp_tables.agg(F.count(F.lit(1)).alias("table_count"),
                         F.count_if(F.col("row_count") == 0).cast("bigint").alias("empty_count"))
    pct = F.coalesce(F.try_divide(F.col("empty_count") * F.lit(100.0), F.col("table_count")), F.lit(0.0))
    return agg.select("table_count", "empty_count", pct.cast("double").alias("empty_pct"))


def short_table_names(erp_tables: DataFrame) -> DataFrame:
    return erp_tables.select("table_name", short_table_name("table_name").alias("short_name"))


def percent_half_even(part, whole) -> F.Column:
    """100 * part / whole rounded half-to-even to 2 places, in exact integer arithmetic; 0 when whole is 0."""
    p, w = F.col(part).cast("bigint"), F.col(whole).cast("bigint")
    scaled = p * F.lit(10000)
    base = F.floor(scaled / w).cast("bigint")
    rem = scaled - base * w
    up = (rem * 2 > w) | ((rem * 2 == w) & (base % 2 == 1))
    rounded = base + F.when(up, 1).otherwise(0)
    return F.when(w > 0, rounded / F.lit(100.0)).otherwise(F.lit(0.0)).cast("double")


def _filled(df: DataFrame, col: str) -> F.Column:
    if dict(df.dtypes)[col] == "string":
        return F.col(col).isNotNull() & (trim_unicode(col) != F.lit(""))
    return F.col(col).isNotNull()


def column_completeness(staged: dict[str, DataFrame], wanted=WANTED_COLUMNS) -> DataFrame:
    """Rows, filled rows and filled percentage per subject, table and wanted column."""
    parts = []
    for table in dict.fromkeys(t for cols in wanted.values() for t in cols):
        df = staged[table]
        cols = list(dict.fromkeys(c for s in wanted.values() for c in s.get(table, ())))
        present = [c for c in cols if c in df.columns]
        aggs = [F.count(F.lit(1)).alias("total_rows")]
        aggs += [F.count_if(_filled(df, c)).alias(f"f{i}") for i, c in enumerate(present)]
        counted = df.agg(*aggs)
        entries = [f"'{c}', CAST(f{i} AS BIGINT)" for i, c in enumerate(present)]
        entries += [f"'{c}', CAST(0 AS BIGINT)" for c in cols if c not in present]
        per_col = counted.selectExpr("total_rows", f"stack({len(entries)}, {', '.join(entries)}) AS (column_name, filled_rows)")
        subjects = [(s, c) for s, tabs in wanted.items() for c in tabs.get(table, ())]
        spark = df.sparkSession
        subj = spark.createDataFrame(subjects, "subject string, column_name string")
        parts.append(per_col.join(F.broadcast(subj), "column_name").select(
            "subject", F.lit(table).alias("table_name"), "column_name", "total_rows", "filled_rows"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("filled_pct", percent_half_even("filled_rows", "total_rows"))


def duplicate_profile(df: DataFrame, exclude=("row_pos",)) -> DataFrame:
    """Per column: rows minus distinct values, a null counting as one value.

    Values are unpivoted and counted per (column, value) with map-side
    combining, so hot values never reach one task whole.
    """
    cols = [c for c in df.columns if c not in exclude]
    stack = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    pairs = df.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, value)")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg((F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("duplicates"))


def approx_distinct_profile(df: DataFrame, exclude=("row_pos",), size_bits: int = 14) -> DataFrame:
    """Rows, nulls and approximate distinct non-null values per column.

    Columns are unpivoted to ``(column_name, value)`` and grouped by column
    with a theta sketch of ``2 ** size_bits`` entries.  Such a sketch counts
    fewer values than it has entries exactly, and more within about a hundredth.
    """
    cols = [c for c in df.columns if c not in exclude]
    stack = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    pairs = df.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, value)")
    return pairs.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).cast("bigint").alias("null_rows"),
        F.theta_sketch_estimate(F.theta_sketch_agg("value", size_bits)).cast("bigint").alias("approx_distinct"))


def cleaning_audit(raw_lines: DataFrame, supplier_articles: DataFrame, flagged_wide: DataFrame) -> DataFrame:
    """Rows removed or repaired by each cleaning rule."""
    flagged = raw_lines.withColumn("_has_ref", line_has_reference(raw_lines))
    kept = F.col("_has_ref")
    lines = type_lines(flagged.where(kept))
    dropped = flagged.agg(F.count_if(~kept).cast("bigint").alias("affected")).select(
        F.lit("lines_without_reference").alias("rule"), "affected")
    staged_counts = lines.agg(
        F.count_if("_qte_unparsed").alias("quantity_unparsed"),
        F.count_if("_delivery_no_nulled").alias("delivery_no_nulled"),
        F.count_if("_delivery_no_recovered").alias("delivery_no_recovered"),
        F.count_if("_date_unparsed").alias("date_unparsed"),
    ).selectExpr("stack(4, 'quantity_unparsed', quantity_unparsed, 'delivery_no_nulled', delivery_no_nulled, "
                 "'delivery_no_recovered', delivery_no_recovered, 'date_unparsed', date_unparsed) AS (rule, affected)")
    supplier = supplier_articles.agg(F.count_if(F.col("af_reffourniss").isNull()).alias("affected")).select(
        F.lit("supplier_ref_missing").alias("rule"), "affected")
    backfill = flagged_wide.agg(F.count_if("_family_backfilled").alias("affected")).select(
        F.lit("family_backfilled").alias("rule"), "affected")
    out = reduce(DataFrame.unionByName, [dropped, staged_counts, supplier, backfill])
    return out.select("rule", F.col("affected").cast("bigint").alias("affected"))


def fact_row_conservation(staged_lines: DataFrame, wide: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows and net totals at each modelling stage, with fan-out rows over the staged count."""
    money = "decimal(38,6)"
    stages = [
        staged_lines.agg(F.count(F.lit(1)).alias("rows"), F.sum("dl_montantht").cast(money).alias("net_amount"))
        .select(F.lit("staged_lines").alias("stage"), "rows", "net_amount"),
        wide.agg(F.count(F.lit(1)).alias("rows"), F.sum("net_amount").cast(money).alias("net_amount"))
        .select(F.lit("sales_wide").alias("stage"), "rows", "net_amount"),
        fact.agg(F.count(F.lit(1)).alias("rows"), F.sum("net_amount").cast(money).alias("net_amount"))
        .select(F.lit("sales_fact").alias("stage"), "rows", "net_amount"),
    ]
    out = reduce(DataFrame.unionByName, stages)
    # Three rows: a window over all of them is bounded.
    base = F.max(F.when(F.col("stage") == "staged_lines", F.col("rows"))).over(Window.partitionBy())
    return out.select("stage", "rows", "net_amount", (F.col("rows") - base).alias("fanout_rows"))


def header_line_reconciliation(staged_headers: DataFrame, latest_lines: DataFrame) -> DataFrame:
    """Documents whose header net total and line total differ by more than one cent."""
    heads = keep_latest(staged_headers.withColumn("do_piece", trim_unicode("do_piece")), "do_piece",
                        ["extracted_at", "row_pos"], cols=["fnt_totalhtnet", "extracted_at", "row_pos"])
    lines = (latest_lines.where(F.col("do_piece").isNotNull())
             .groupBy(trim_unicode("do_piece").alias("do_piece"))
             .agg(F.sum("dl_montantht").cast("decimal(38,6)").alias("line_total"),
                  F.count("dl_montantht").alias("line_count")))
    joined = heads.join(lines, "do_piece")
    diff = (F.col("fnt_totalhtnet") - F.col("line_total")).cast("decimal(38,6)")
    return joined.where(F.col("fnt_totalhtnet").isNotNull() & F.col("line_total").isNotNull()
                        & (F.abs(diff) > F.lit(0.01).cast("decimal(3,2)"))).select(
        "do_piece", F.col("fnt_totalhtnet").cast("decimal(20,6)").alias("header_total"), "line_total",
        "line_count", diff.alias("difference"))


def data_quality_scorecard(raw: dict[str, DataFrame], staged: dict[str, DataFrame]) -> DataFrame:
    """One row per extracted table: rows, repeated-key rows, orphan rows, lowest completeness."""
    census = table_census(raw).select("table_name", F.col("row_count").alias("rows"))
    pk = (check_primary_keys({t: raw[t] for t in CONSTRAINT_TABLES}, PRIMARY_KEYS)
          .where(F.col("problem") == "repeated").groupBy("table_name")
          .agg(F.sum("occurrences").alias("repeated_key_rows")))
    fk = (check_foreign_keys({t: raw[t] for t in CONSTRAINT_TABLES}, FOREIGN_KEYS)
          .withColumn("table_name", F.split("foreign_key", r"\.").getItem(0))
          .groupBy("table_name").agg(F.sum("child_rows").alias("orphan_rows")))
    comp = column_completeness(staged).groupBy("table_name").agg(F.min("filled_pct").alias("min_filled_pct"))
    out = census.join(pk, "table_name", "left").join(fk, "table_name", "left").join(comp, "table_name", "left")
    return out.select("table_name", "rows",
                      F.coalesce("repeated_key_rows", F.lit(0)).cast("bigint").alias("repeated_key_rows"),
                      F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
                      F.col("min_filled_pct").cast("double").alias("min_filled_pct"))


# --- jobs over a folder of extract tables -------------------------------------------------


def _raw(spark, source) -> dict[str, DataFrame]:
    return {t: read_table(spark, source, t) for t in EXTRACT_TABLES}


def _staged(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {t: STAGE_RULES[t](df) for t, df in raw.items()}


def table_census_job(spark: SparkSession, source: str) -> DataFrame:
    return table_census(_raw(spark, source))


def size_classes_job(spark: SparkSession, source: str) -> DataFrame:
    return size_classes(read_table(spark, source, "erp_tables"))


def empty_table_rate_job(spark: SparkSession, source: str) -> DataFrame:
    return empty_table_rate(read_table(spark, source, "erp_tables"))


def short_table_names_job(spark: SparkSession, source: str) -> DataFrame:
    return short_table_names(read_table(spark, source, "erp_tables"))


def column_completeness_job(spark: SparkSession, source: str) -> DataFrame:
    return column_completeness(_staged(_raw(spark, source)))


def duplicate_profile_job(spark: SparkSession, source: str) -> DataFrame:
    return duplicate_profile(read_table(spark, source, "accounts"))


def approx_distinct_profile_job(spark: SparkSession, source: str) -> DataFrame:
    return approx_distinct_profile(read_table(spark, source, "doc_lines"))


def cleaning_audit_job(spark: SparkSession, source: str) -> DataFrame:
    raw_lines = read_table(spark, source, "doc_lines")
    wide = sales_wide_ordered(stage_doc_lines(raw_lines), read_table(spark, source, "articles"), read_table(spark, source, "families"),
                              read_table(spark, source, "accounts"))
    return cleaning_audit(raw_lines, read_table(spark, source, "supplier_articles"), wide)


def fact_row_conservation_job(spark: SparkSession, source: str) -> DataFrame:
    staged = stage_doc_lines(read_table(spark, source, "doc_lines"))
    star = SalesStar(staged, read_table(spark, source, "articles"), read_table(spark, source, "families"),
                     read_table(spark, source, "accounts"))
    return fact_row_conservation(staged, star.wide, star.fact)


def header_line_reconciliation_job(spark: SparkSession, source: str) -> DataFrame:
    staged_lines = stage_doc_lines(read_table(spark, source, "doc_lines"))
    return header_line_reconciliation(stage_doc_headers(read_table(spark, source, "doc_headers")),
                                      latest_line_versions(staged_lines, ["do_piece", "dl_montantht"]))


def data_quality_scorecard_job(spark: SparkSession, source: str) -> DataFrame:
    raw = _raw(spark, source)
    return data_quality_scorecard(raw, _staged(raw))


# --- reference SQL (DuckDB, over the extract tables as views) ------------------------------

TABLE_CENSUS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, COUNT(*) = 0 AS is_empty, COUNT(*) > 0 AS non_empty, "
    f"COUNT(*) > 10 AS over_10, COUNT(*) > 100 AS over_100 FROM {t}" for t in EXTRACT_TABLES)

SIZE_CLASSES_SQL = """SELECT table_name, row_count,
  CASE WHEN row_count = 0 THEN 'empty' WHEN row_count <= 10 THEN '1-10' WHEN row_count <= 100 THEN 'over 10'
       ELSE 'over 100' END AS size_class
FROM erp_tables"""

EMPTY_TABLE_RATE_SQL = """SELECT COUNT(*) AS table_count, COUNT(*) FILTER (WHERE row_count = 0) AS empty_count,
  COALESCE(100.0 * COUNT(*) FILTER (WHERE row_count = 0) / NULLIF(COUNT(*), 0), 0.0) AS empty_pct
FROM erp_tables"""

SHORT_TABLE_NAMES_SQL = """SELECT table_name,
  regexp_replace(regexp_replace(table_name, '^(F_|P_)', ''), '_staging$', '') AS short_name
FROM erp_tables"""

DUPLICATE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) - COUNT(DISTINCT {c}) - MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) "
    f"AS duplicates FROM accounts" for c in ("ct_num", "ct_numpayeur", "ct_intitule", "ct_contact", "ct_adresse",
                                              "ct_complement", "ct_codepostal", "ct_ville", "ct_telephone",
                                              "ct_telecopie"))

HEADER_LINE_RECONCILIATION_SQL = f"""WITH {_sql.staged_lines_cte()}, {_sql.staged_headers_cte()},
ll AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dl_no ORDER BY extracted_at DESC, row_pos DESC) AS rn
                 FROM sl) WHERE rn = 1
),
hh AS (
  SELECT * FROM (SELECT {_sql.trim('do_piece')} AS piece, fnt_totalhtnet,
                        row_number() OVER (PARTITION BY {_sql.trim('do_piece')}
                                           ORDER BY extracted_at DESC, row_pos DESC) AS rn FROM sh) WHERE rn = 1
),
lt AS (
  SELECT {_sql.trim('do_piece')} AS piece, CAST(SUM(dl_montantht) AS DECIMAL(38,6)) AS line_total,
         COUNT(dl_montantht) AS line_count
  FROM ll WHERE do_piece IS NOT NULL GROUP BY 1
)
SELECT hh.piece AS do_piece, hh.fnt_totalhtnet AS header_total, lt.line_total, lt.line_count,
       CAST(hh.fnt_totalhtnet - lt.line_total AS DECIMAL(38,6)) AS difference
FROM hh JOIN lt ON hh.piece = lt.piece
WHERE hh.fnt_totalhtnet IS NOT NULL AND lt.line_total IS NOT NULL AND abs(hh.fnt_totalhtnet - lt.line_total) > 0.01"""


_TYPED = {"dl_no", "dl_datebl", "dl_qte", "dl_prixunitaire", "dl_montantht", "do_date"}


def _completeness_sql() -> str:
    parts = []
    for subject, tables in WANTED_COLUMNS.items():
        for table, cols in tables.items():
            for c in cols:
                filled = f"{c} IS NOT NULL" if c in _TYPED else f"{_sql.trim(c)} <> ''"
                parts.append(f"SELECT '{subject}' AS subject, '{table}' AS table_name, '{c}' AS column_name, "
                             f"COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE {filled}) AS filled_rows "
                             f"FROM s_{table}")
    union = "\nUNION ALL\n".join(parts)
    return f"""{STAGED_TABLES_CTES},
counted AS ({union})
SELECT subject, table_name, column_name, total_rows, filled_rows,
       CASE WHEN total_rows = 0 THEN 0.0 ELSE round_even(100.0 * filled_rows / total_rows, 2) END AS filled_pct
FROM counted"""


COLUMN_COMPLETENESS_SQL = _completeness_sql()

CLEANING_AUDIT_SQL = f"""WITH {_sql.staged_lines_cte()},
raw_kept AS (
  SELECT * FROM doc_lines WHERE NOT ({_sql.blank('ac_refclient')} AND {_sql.blank('af_reffourniss')})
),
rules AS (
  SELECT 'lines_without_reference' AS rule,
         (SELECT COUNT(*) FROM doc_lines) - (SELECT COUNT(*) FROM raw_kept) AS affected
  UNION ALL
  SELECT 'quantity_unparsed', COUNT(*) FILTER (WHERE dl_qte IS NOT NULL AND {_sql.dec('dl_qte')} IS NULL) FROM raw_kept
  UNION ALL
  SELECT 'delivery_no_nulled', COUNT(*) FILTER (WHERE NOT {_sql.blank('dl_piecebl')} AND {_sql.whole('dl_piecebl')} IS NULL)
  FROM raw_kept
  UNION ALL
  SELECT 'delivery_no_recovered', COUNT(*) FILTER (WHERE {_sql.whole('dl_piecebl')} IS NULL AND NULLIF(regexp_extract(
      {_sql.squash('dl_design')}, '{_sql.DELIVERY_NOTE_RE2}', 2), '') IS NOT NULL) FROM raw_kept
  UNION ALL
  SELECT 'supplier_ref_missing', COUNT(*) FILTER (WHERE af_reffourniss IS NULL) FROM supplier_articles
  UNION ALL
  SELECT 'family_backfilled', COUNT(*) FILTER (WHERE {_sql.blank('f.fa_central', True)} AND
      {_sql.trim('f.fa_intitule')} IN ({', '.join(repr(k) for k in FAMILY_LABEL_BACKFILL)}))
  FROM sl LEFT JOIN articles a ON sl.ar_ref = a.ar_ref LEFT JOIN families f ON a.fa_codefamille = f.fa_codefamille
      LEFT JOIN accounts c ON sl.ct_num = c.ct_num
  UNION ALL
  SELECT 'date_unparsed', COUNT(*) FILTER (WHERE dl_datebl IS NOT NULL AND {_sql.ts('dl_datebl')} IS NULL) FROM raw_kept
)
SELECT rule, CAST(affected AS BIGINT) AS affected FROM rules"""

FACT_ROW_CONSERVATION_SQL = SALES_STAR_CTES + """,
stages AS (
  SELECT 'staged_lines' AS stage, COUNT(*) AS rows, CAST(SUM(dl_montantht) AS DECIMAL(38,6)) AS net_amount FROM sl
  UNION ALL
  SELECT 'sales_wide', COUNT(*), CAST(SUM(net_amount) AS DECIMAL(38,6)) FROM w
  UNION ALL
  SELECT 'sales_fact', COUNT(*), CAST(SUM(net_amount) AS DECIMAL(38,6)) FROM fact
)
SELECT stage, rows, net_amount, rows - (SELECT COUNT(*) FROM sl) AS fanout_rows FROM stages"""


def _scorecard_sql() -> str:
    from ledgerstar.plans.constraints import CHECK_FOREIGN_KEYS_SQL, CHECK_PRIMARY_KEYS_SQL

    census = TABLE_CENSUS_SQL
    completeness = _completeness_sql()
    return f"""WITH census AS ({census}),
pk AS ({CHECK_PRIMARY_KEYS_SQL}),
fk AS ({CHECK_FOREIGN_KEYS_SQL}),
comp AS (SELECT table_name, MIN(filled_pct) AS m FROM ({completeness.replace('WITH ', 'WITH ', 1)}) GROUP BY table_name)
SELECT c.table_name, c.row_count AS rows,
       CAST(COALESCE((SELECT SUM(occurrences) FROM pk WHERE pk.table_name = c.table_name AND problem = 'repeated'), 0)
         AS BIGINT) AS repeated_key_rows,
       CAST(COALESCE((SELECT SUM(child_rows) FROM fk WHERE split_part(fk.foreign_key, '.', 1) = c.table_name), 0)
         AS BIGINT) AS orphan_rows,
       (SELECT m FROM comp WHERE comp.table_name = c.table_name) AS min_filled_pct
FROM census c"""


DATA_QUALITY_SCORECARD_SQL = _scorecard_sql()
