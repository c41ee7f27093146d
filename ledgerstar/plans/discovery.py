"""Join-key discovery between the document headers and every other extracted table.

Each table is reduced to rows per column and value by one unpivot and a
map-side-combined count, then base and target counts meet in one join.  Values
are told apart by 128 bits of hashes, and those in no header column are left
out first, so no text and few rows are shuffled.  A hot value arrives as one
pre-aggregated row per column, so no key explodes, and every table is scanned
once however many columns it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.operators.joins import pair_by_occurrence, restrict_to_shared
from ledgerstar.operators.keys import top_k
from ledgerstar.operators.util import broadcast_small, stored
from ledgerstar.sources.tables import read_table

BASE_TABLE = "doc_headers"
# Header columns tried as join keys.
BASE_COLUMNS = ("ct_numpayeur", "do_piece", "do_ref")
TARGET_TABLES = ("doc_lines", "articles", "families", "accounts", "supplier_articles")
IGNORED_COLUMNS = ("row_pos",)


# A filter of header keys has so many words of 64 bits: about 33 million bits, whatever the size of the tables.
FILTER_WORDS = 1 << 19


def hashed_values(df: DataFrame, columns) -> DataFrame:
    """``column_name`` and two 64-bit hashes of every non-null value, compared as text."""
    stack = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    pairs = df.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, value)").where(F.col("value").isNotNull())
    return pairs.select("column_name", F.xxhash64("value").alias("h"), F.xxhash64(F.lit("second"), "value").alias("g"))


def key_filter(keys: DataFrame) -> DataFrame:
    """One bit for every hash among ``keys``, as ``word`` numbers and their ``bits``."""
    return keys.groupBy(F.pmod("g", F.lit(FILTER_WORDS)).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(pmod(h, 64) as int))")).alias("bits"))


def value_counts(values: DataFrame) -> DataFrame:
    """Rows per column and value."""
    return values.groupBy("column_name", "h", "g").agg(F.count(F.lit(1)).alias("n"))


def discover_join_keys(base: DataFrame, targets: dict[str, DataFrame], base_columns=BASE_COLUMNS,
                       ignored=IGNORED_COLUMNS) -> DataFrame:
    """Shared distinct values, one-to-one paired rows, joined width and status per key candidate."""
    spark = base.sparkSession
    base_width = len([c for c in base.columns if c not in ignored])
    present = [c for c in base_columns if c in base.columns]
    combos = []
    for table, df in targets.items():
        cols = [c for c in df.columns if c not in ignored]
        width = base_width + len(cols) - 1
        for b in base_columns:
            for c in cols:
                combos.append((b, table, c, width, b in present))
    # One row per candidate pair: a list built from schemas, bounded by the column counts.
    pairs = spark.createDataFrame(combos, "base_column string, target_table string, target_column string, "
                                          "width int, base_present boolean")
    base_counts = stored(value_counts(hashed_values(base, present)).withColumnsRenamed({"column_name": "base_column", "n": "m"}), "header-keys")
    # Most target values are in no header column: they are dropped before anything is shuffled.
    known = broadcast_small(key_filter(base_counts))

    def counted(df: DataFrame, table: str) -> DataFrame:
        values = hashed_values(df, [c for c in df.columns if c not in ignored])
        values = values.join(known, F.pmod("g", F.lit(FILTER_WORDS)) == F.col("word")).where(
            F.getbit("bits", F.pmod("h", F.lit(64)).cast("int")) == 1)
        return value_counts(values).withColumn("table_name", F.lit(table))

    target_counts = reduce(DataFrame.unionByName, [counted(df, t) for t, df in targets.items()])
    overlaps = (base_counts.join(target_counts, ["h", "g"])
                .groupBy("base_column", F.col("table_name").alias("target_table"),
                         F.col("column_name").alias("target_column"))
                .agg(F.count(F.lit(1)).alias("shared_values"), F.sum(F.least("m", "n")).alias("paired_rows")))
    joined = pairs.join(overlaps, ["base_column", "target_table", "target_column"], "left")
    shared = F.coalesce("shared_values", F.lit(0)).cast("bigint")
    status = (F.when(~F.col("base_present"), "base column absent")
              .when(shared > 0, "match").otherwise("no overlap"))
    return joined.select("base_column", "target_table", "target_column", shared.alias("shared_values"),
                         F.coalesce("paired_rows", F.lit(0)).cast("bigint").alias("paired_rows"),
                         "width", status.alias("status"))


def top_join_matches(overlaps: DataFrame, k: int = 20) -> DataFrame:
    matches = overlaps.where(F.col("status") == "match")
    order = [F.col("paired_rows").desc(), F.col("target_table"), F.col("target_column"), F.col("base_column")]
    return top_k(matches, order, k).select("rank", "base_column", "target_table", "target_column", "paired_rows")


def match_summary(overlaps: DataFrame) -> DataFrame:
    matches = overlaps.where(F.col("status") == "match")
    entry = F.concat_ws(":", F.concat_ws("=", "target_column", "base_column"),
                        F.col("paired_rows").cast("string"), F.col("width").cast("string"))
    return matches.groupBy("target_table").agg(
        F.count(F.lit(1)).alias("match_count"), F.sum("paired_rows").cast("bigint").alias("total_paired_rows"),
        F.sort_array(F.collect_list(entry)).alias("matches"))


def shared_values(a: DataFrame, col_a: str, b: DataFrame, col_b: str) -> DataFrame:
    """Distinct non-null values present on both sides, compared as exact text."""
    left = a.select(F.col(col_a).cast("string").alias("value")).where(F.col("value").isNotNull())
    right = b.select(F.col(col_b).cast("string").alias("value")).where(F.col("value").isNotNull())
    return left.intersect(right)


def approx_join_key_overlap(base: DataFrame, targets: dict[str, DataFrame], base_columns=BASE_COLUMNS,
                            ignored=IGNORED_COLUMNS, size_bits: int = 14) -> DataFrame:
    """Estimated shared distinct values per key candidate, from sketches of the values that do occur on both sides.

    Values are compared by a 64-bit hash.  Only target values found in a base
    column enter the pair's theta sketch, so a small overlap of large columns
    is counted exactly and a large one within about a hundredth.
    """
    spark = base.sparkSession
    present = [c for c in base_columns if c in base.columns]

    def hashed(df: DataFrame, columns) -> DataFrame:
        return hashed_values(df, columns).select("column_name", "h").distinct()

    keys = hashed(base, present).withColumnRenamed("column_name", "base_column")
    values = reduce(DataFrame.unionByName, [
        hashed(df, [c for c in df.columns if c not in ignored]).select(
            F.lit(t).alias("target_table"), F.col("column_name").alias("target_column"), "h") for t, df in targets.items()])
    est = keys.join(values, "h").groupBy("base_column", "target_table", "target_column").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("h", size_bits)).alias("est"))
    combos = [(bc, tt, c) for tt, df in targets.items() for bc in base_columns
              for c in df.columns if c not in ignored]
    pairs = spark.createDataFrame(combos, "base_column string, target_table string, target_column string")
    out = pairs.join(est, ["base_column", "target_table", "target_column"], "left")
    return out.select("base_column", "target_table", "target_column",
                      F.round(F.coalesce("est", F.lit(0.0))).cast("bigint").alias("approx_shared_values"))


# --- jobs over a folder of extract tables -------------------------------------------------


def _targets(spark, source) -> dict[str, DataFrame]:
    return {t: read_table(spark, source, t) for t in TARGET_TABLES}


def discover_join_keys_job(spark: SparkSession, source: str) -> DataFrame:
    return discover_join_keys(read_table(spark, source, BASE_TABLE), _targets(spark, source))


def top_join_matches_job(spark: SparkSession, source: str) -> DataFrame:
    return top_join_matches(discover_join_keys_job(spark, source))


def match_summary_job(spark: SparkSession, source: str) -> DataFrame:
    return match_summary(discover_join_keys_job(spark, source))


def approx_join_key_overlap_job(spark: SparkSession, source: str) -> DataFrame:
    return approx_join_key_overlap(read_table(spark, source, BASE_TABLE), _targets(spark, source))


def shared_key_values_job(spark: SparkSession, source: str) -> DataFrame:
    return shared_values(read_table(spark, source, "doc_headers"), "ct_numpayeur",
                         read_table(spark, source, "accounts"), "ct_num")


def restrict_to_shared_job(spark: SparkSession, source: str) -> DataFrame:
    heads, lines = restrict_to_shared(read_table(spark, source, "doc_headers"),
                                      read_table(spark, source, "doc_lines"), "do_piece", "do_piece")
    return (heads.select(F.lit("headers").alias("side"), "row_pos")
            .unionByName(lines.select(F.lit("lines").alias("side"), "row_pos")))


def pair_by_occurrence_job(spark: SparkSession, source: str) -> DataFrame:
    heads = read_table(spark, source, "doc_headers").select("do_piece", F.col("row_pos").alias("header_row_pos"))
    lines = read_table(spark, source, "doc_lines").select("do_piece", F.col("row_pos").alias("line_row_pos"))
    paired = pair_by_occurrence(heads, lines, "do_piece", "do_piece", "header_row_pos", "line_row_pos",
                                ["header_row_pos"], ["line_row_pos"])
    return paired.select(F.col("key").alias("do_piece"), "occurrence", "header_row_pos", "line_row_pos")


# --- reference SQL (DuckDB, over the extract tables as views) ------------------------------

SHARED_KEY_VALUES_SQL = """SELECT DISTINCT ct_numpayeur AS value FROM doc_headers
WHERE ct_numpayeur IS NOT NULL AND ct_numpayeur IN (SELECT ct_num FROM accounts)"""

RESTRICT_TO_SHARED_SQL = """SELECT 'headers' AS side, row_pos FROM doc_headers
WHERE do_piece IN (SELECT do_piece FROM doc_lines WHERE do_piece IS NOT NULL)
UNION ALL
SELECT 'lines' AS side, row_pos FROM doc_lines
WHERE do_piece IN (SELECT do_piece FROM doc_headers WHERE do_piece IS NOT NULL)"""

PAIR_BY_OCCURRENCE_SQL = """WITH h AS (
  SELECT do_piece, row_pos, row_number() OVER (PARTITION BY do_piece ORDER BY row_pos) - 1 AS occurrence
  FROM doc_headers WHERE do_piece IS NOT NULL),
l AS (
  SELECT do_piece, row_pos, row_number() OVER (PARTITION BY do_piece ORDER BY row_pos) - 1 AS occurrence
  FROM doc_lines WHERE do_piece IS NOT NULL)
SELECT h.do_piece, CAST(h.occurrence AS BIGINT) AS occurrence, h.row_pos AS header_row_pos, l.row_pos AS line_row_pos
FROM h JOIN l ON h.do_piece = l.do_piece AND h.occurrence = l.occurrence"""


def _discover_sql() -> str:
    base_width = 13
    parts = []
    target_columns = {
        "doc_lines": ("dl_no", "do_piece", "do_ref", "do_date", "ct_num", "ar_ref", "ac_refclient", "af_reffourniss",
                      "dl_design", "dl_piecebl", "dl_piecebc", "dl_datebl", "dl_datebc", "dl_datepl", "dl_qte",
                      "dl_qtebc", "dl_prixunitaire", "dl_montantht", "extracted_at"),
        "articles": ("ar_ref", "ar_design", "ar_prixach", "fa_codefamille"),
        "families": ("fa_codefamille", "fa_central", "fa_intitule"),
        "accounts": ("ct_num", "ct_numpayeur", "ct_intitule", "ct_contact", "ct_adresse", "ct_complement",
                     "ct_codepostal", "ct_ville", "ct_telephone", "ct_telecopie"),
        "supplier_articles": ("ar_ref", "ct_num", "af_reffourniss"),
    }
    for table, cols in target_columns.items():
        width = base_width + len(cols) - 1
        for b in BASE_COLUMNS:
            for c in cols:
                text = (f"strftime({c}, '%Y-%m-%d %H:%M:%S')" if c == "extracted_at" else f"CAST({c} AS VARCHAR)")
                parts.append(f"""SELECT '{b}' AS base_column, '{table}' AS target_table, '{c}' AS target_column,
  COUNT(x.v) AS shared_values, CAST(COALESCE(SUM(least(x.m, y.n)), 0) AS BIGINT) AS paired_rows, {width} AS width,
  CASE WHEN COUNT(x.v) > 0 THEN 'match' ELSE 'no overlap' END AS status
FROM (SELECT {b} AS v, COUNT(*) AS m FROM doc_headers WHERE {b} IS NOT NULL GROUP BY 1) x
JOIN (SELECT {text} AS v, COUNT(*) AS n FROM {table} WHERE {c} IS NOT NULL GROUP BY 1) y ON x.v = y.v""")
    return "\nUNION ALL\n".join(parts)


DISCOVER_JOIN_KEYS_SQL = _discover_sql()

TOP_JOIN_MATCHES_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY paired_rows DESC, target_table, target_column,
       base_column) AS INTEGER) AS rank, base_column, target_table, target_column, paired_rows
FROM ({DISCOVER_JOIN_KEYS_SQL}) WHERE status = 'match'
ORDER BY paired_rows DESC, target_table, target_column, base_column LIMIT 20"""

MATCH_SUMMARY_SQL = f"""SELECT target_table, COUNT(*) AS match_count, CAST(SUM(paired_rows) AS BIGINT) AS total_paired_rows,
  list_sort(list(target_column || '=' || base_column || ':' || paired_rows || ':' || width)) AS matches
FROM ({DISCOVER_JOIN_KEYS_SQL}) WHERE status = 'match' GROUP BY target_table"""
