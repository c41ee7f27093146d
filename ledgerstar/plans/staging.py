"""Staging: clean and type the raw extract tables.

Every rule here looks at one row at a time, so staging is a narrow,
whole-stage-codegen map over the scan with no shuffle.  The same per-row
rules drive the streaming staging job.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions.parsing import cast_columns, parse_decimal, parse_timestamp, whole_number_text
from ledgerstar.functions.text import is_blank
from ledgerstar.operators.keys import keep_latest
from ledgerstar.operators.predicates import drop_blank_rows, require_any
from ledgerstar.operators.util import spread
from ledgerstar.plans import sql_text as _sql
from ledgerstar.session import join_path, run_workspace
from ledgerstar.sources.tables import EXTRACT_TABLES, read_table

LINE_DATE_COLUMNS = ("do_date", "dl_datebl", "dl_datebc", "dl_datepl")
LINE_NUMBER_COLUMNS = ("dl_qte", "dl_qtebc", "dl_prixunitaire", "dl_montantht")
LINE_WHOLE_NUMBER_COLUMNS = ("dl_piecebl", "dl_piecebc")
LINE_REFERENCE_COLUMNS = ("ac_refclient", "af_reffourniss")

# Delivery-note number written in a line description, e.g. "LIVREE PAR BL N° 4512":
# LIVREES?\s+PAR\s+BL\s*(N°?|N)?\s*(\d+), case-insensitive, where every run of
# Unicode whitespace (no-break spaces included) counts as one space.
DELIVERY_NOTE_PATTERN = r"(?i)LIVREES?\s+PAR\s+BL\s*(N°?|N)?\s*(\d+)"
# The same match in one pass over the raw text: \s spans Unicode whitespace runs, digits stay ASCII.
_DELIVERY_NOTE_ONE_PASS = r"(?iU)LIVREES?\s+PAR\s+BL\s*(N°?|N)?\s*([0-9]+)"

STAGED_LINE_COLUMNS = (
    "dl_no", "do_piece", "do_ref", "do_date", "ct_num", "ar_ref", "ac_refclient", "af_reffourniss",
    "dl_design", "dl_piecebl", "dl_piecebc", "dl_datebl", "dl_datebc", "dl_datepl", "dl_qte", "dl_qtebc",
    "dl_prixunitaire", "dl_montantht", "extracted_at", "row_pos",
)

HEADER_DATE_COLUMNS = ("do_date", "do_datelivr")
HEADER_MONEY_COLUMNS = ("fnt_totalht", "fnt_totalhtnet", "fnt_montanttotaltaxes", "fnt_totalttc", "fnt_netapayer")
STAGED_HEADER_COLUMNS = (
    "do_piece", "do_ref", "do_date", "do_datelivr", "ct_numpayeur", "int_catcompta", "int_expedit",
    *HEADER_MONEY_COLUMNS, "extracted_at", "row_pos",
)

# Audit flags carried by stage_lines_flagged, one per repairing rule.
LINE_FLAGS = ("_qte_unparsed", "_delivery_no_nulled", "_delivery_no_recovered", "_date_unparsed")


def line_has_reference(df: DataFrame):
    """True when a raw line has a customer or supplier reference (not both blank)."""
    return ~(is_blank("ac_refclient") & is_blank("af_reffourniss"))


def type_lines(raw: DataFrame) -> DataFrame:
    """Per-row typing of raw lines, keeping audit flags (columns starting with ``_``)."""
    typed = {c: parse_timestamp(c) for c in LINE_DATE_COLUMNS}
    typed.update({c: parse_decimal(c) for c in LINE_NUMBER_COLUMNS})
    typed.update({c: whole_number_text(c) for c in LINE_WHOLE_NUMBER_COLUMNS})
    flags = {
        "_qte_unparsed": F.col("dl_qte").isNotNull() & parse_decimal("dl_qte").isNull(),
        "_delivery_no_nulled": ~is_blank("dl_piecebl") & whole_number_text("dl_piecebl").isNull(),
        "_date_unparsed": F.col("dl_datebl").isNotNull() & parse_timestamp("dl_datebl").isNull(),
    }
    out = raw.withColumns(flags).withColumns(typed)
    found = F.when(F.col("dl_piecebl").isNull(),
                   F.nullif(F.regexp_extract("dl_design", _DELIVERY_NOTE_ONE_PASS, 2), F.lit("")))
    out = out.withColumn("_found", found)
    out = out.withColumn("_delivery_no_recovered", F.col("_found").isNotNull())
    out = out.withColumn("dl_piecebl", F.coalesce("dl_piecebl", "_found"))
    return out.select(*STAGED_LINE_COLUMNS, *LINE_FLAGS)


def stage_lines_flagged(raw: DataFrame) -> DataFrame:
    """Staged lines plus per-row audit flags."""
    if not raw.isStreaming:
        raw = spread(raw)
    return type_lines(require_any(raw, list(LINE_REFERENCE_COLUMNS)))


def stage_doc_lines(raw: DataFrame) -> DataFrame:
    """Drop reference-less lines, parse numbers and dates, recover delivery-note numbers."""
    return stage_lines_flagged(raw).select(*STAGED_LINE_COLUMNS)


# Parsing spec of the header columns.
HEADER_TYPES = {**{c: "timestamp" for c in HEADER_DATE_COLUMNS}, **{c: "decimal" for c in HEADER_MONEY_COLUMNS}}


def stage_headers_flagged(raw: DataFrame) -> DataFrame:
    """Staged headers plus a flag per row for dates and one for money that could not be read."""
    parsers = {"_date_unparsed": (HEADER_DATE_COLUMNS, parse_timestamp), "_money_unparsed": (HEADER_MONEY_COLUMNS, parse_decimal)}
    flags = {name: reduce(or_, (F.col(c).isNotNull() & parse(c).isNull() for c in cols)) for name, (cols, parse) in parsers.items()}
    return cast_columns(raw.withColumns(flags), HEADER_TYPES).select(*STAGED_HEADER_COLUMNS, *flags)


def stage_doc_headers(raw: DataFrame) -> DataFrame:
    """Parse header dates and money totals; text columns and repeats are kept as they are."""
    return stage_headers_flagged(raw).select(*STAGED_HEADER_COLUMNS)


def stage_supplier_articles(raw: DataFrame) -> DataFrame:
    """Drop supplier article rows without a supplier reference (null only)."""
    return raw.where(F.col("af_reffourniss").isNotNull())


def stage_master(raw: DataFrame) -> DataFrame:
    """Master tables drop only rows whose every column but ``row_pos`` is null or blank."""
    return drop_blank_rows(raw, [c for c in raw.columns if c != "row_pos"])


STAGE_RULES = {
    "doc_lines": stage_doc_lines,
    "doc_headers": stage_doc_headers,
    "supplier_articles": stage_supplier_articles,
    "articles": stage_master,
    "families": stage_master,
    "accounts": stage_master,
}


def latest_line_versions(staged: DataFrame, cols=None) -> DataFrame:
    """One row per line number: the latest extracted version (ties to the highest row_pos).

    ``cols`` limits the columns carried along, so the scan reads only those.
    """
    if cols is not None:
        staged = staged.select(*dict.fromkeys(["dl_no", *cols, "extracted_at", "row_pos"]))
    return keep_latest(staged, "dl_no", ["extracted_at", "row_pos"])


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` as Parquet and return the row count observed during the write."""
    obs = Observation(f"rows_{abs(hash(path))}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(obs.get["rows"])


def remove_own_output(spark: SparkSession, path: str) -> None:
    """Delete a folder this run has just written (never an input path)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


# Staging rules that also say, in columns starting with ``_``, what they repaired or gave up on in a row.
FLAGGED_RULES = {"doc_lines": stage_lines_flagged, "doc_headers": stage_headers_flagged}


def stage_and_count(spark: SparkSession, name: str, raw: DataFrame, zone: str) -> tuple[DataFrame, DataFrame]:
    """Stage one table into ``zone/<name>``, counting in the same pass what the cleaning rules did.

    Returns the staged table and its counts: ``table_name``, ``measure`` (rows
    read, dropped and written, then one per rule) and ``rows``.  The counts
    are also written to ``zone/counts/<name>``.
    """
    read, kept = Observation(f"read {name}"), Observation(f"staged {name}")
    rows = F.count(F.lit(1)).alias("rows")
    staged = FLAGGED_RULES.get(name) or STAGE_RULES.get(name, stage_master)
    staged = staged(raw.observe(read, rows))
    flags = [c for c in staged.columns if c.startswith("_")]
    staged = staged.observe(kept, rows, *(F.count_if(F.col(c)).alias(c) for c in flags)).drop(*flags)
    staged.write.parquet(join_path(zone, name))
    rows_in, found = read.get["rows"], kept.get
    counts = [("read", rows_in), ("dropped", rows_in - found["rows"]), ("written", found["rows"]), *((c[1:], found[c]) for c in flags)]
    report = spark.createDataFrame([(name, measure, n) for measure, n in counts], "table_name string, measure string, rows bigint")
    report.coalesce(1).write.parquet(join_path(zone, "counts", name))
    return spark.read.schema(staged.schema).parquet(join_path(zone, name)), report


def _count_or_none(df: DataFrame) -> int | None:
    """Rows of a table whose staging failed; None when it cannot be read either."""
    try:
        return df.count()
    except Exception:
        logging.getLogger(__name__).exception("could not count rows")
        return None


def stage_table(spark: SparkSession, name: str, df: DataFrame, staging_zone: str) -> tuple:
    """Stage one raw table into ``staging_zone/<name>``; returns its report row."""
    try:
        seen = Observation(f"rows_in_{name}_{abs(hash(staging_zone))}")
        counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
        staged = STAGE_RULES.get(name, stage_master)(counted)
        path = join_path(staging_zone, name)
        rows_out = write_table(staged, path)
        rows_in = int(seen.get["rows"])
        if rows_out == 0:
            remove_own_output(spark, path)
            return (name, rows_in, 0, "skipped")
        return (name, rows_in, rows_out, "written")
    except Exception:
        logging.getLogger(__name__).exception("could not stage table %s", name)
        return (name, _count_or_none(df), None, "failed")


def stage_all_tables(spark: SparkSession, raw: dict[str, DataFrame], staging_zone: str) -> DataFrame:
    """Stage every raw table into ``staging_zone/<name>``; report rows in, rows out and status.

    Tables are staged as concurrent Spark jobs.  A table with no rows left is
    not kept ('skipped'); a failing table is reported ('failed') without
    stopping the others.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(raw))) as pool:
        futures = [pool.submit(stage_table, spark, name, df, staging_zone) for name, df in raw.items()]
    report = [f.result() for f in futures]
    return spark.createDataFrame(report, "table_name string, rows_in bigint, rows_out bigint, status string")


# --- jobs over a folder of extract tables -------------------------------------------------


def _staged_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Write one staging table and log its counts; returns the table."""
    staged, counts = stage_and_count(spark, name, read_table(spark, source, name), run_workspace(spark, "staging"))
    logging.getLogger(__name__).info("staged %s: %s", name, {r["measure"]: r["rows"] for r in counts.collect()})
    return staged


def stage_doc_lines_job(spark: SparkSession, source: str) -> DataFrame:
    return _staged_table(spark, source, "doc_lines")


def stage_doc_headers_job(spark: SparkSession, source: str) -> DataFrame:
    return _staged_table(spark, source, "doc_headers")


def stage_supplier_articles_job(spark: SparkSession, source: str) -> DataFrame:
    return _staged_table(spark, source, "supplier_articles")


def latest_line_versions_job(spark: SparkSession, source: str) -> DataFrame:
    cols = ["dl_no", "do_piece", "ct_num", "ar_ref", "dl_qte", "dl_prixunitaire", "dl_montantht", "extracted_at",
            "row_pos"]
    latest = latest_line_versions(stage_doc_lines(read_table(spark, source, "doc_lines")), cols)
    return latest.select(*cols)


def stage_all_tables_job(spark: SparkSession, source: str) -> DataFrame:
    raw = {n: read_table(spark, source, n) for n in EXTRACT_TABLES}
    zone = join_path(run_workspace(spark, "staging"), "staging")
    return stage_all_tables(spark, raw, zone)


# --- reference SQL (DuckDB, over the extract tables as views) ------------------------------

STAGED_LINES_SQL = f"""WITH {_sql.staged_lines_cte()}
SELECT * FROM sl"""

STAGED_HEADERS_SQL = f"""WITH {_sql.staged_headers_cte()}
SELECT * FROM sh"""

STAGED_SUPPLIER_ARTICLES_SQL = "SELECT * FROM supplier_articles WHERE af_reffourniss IS NOT NULL"

LATEST_LINE_VERSIONS_SQL = f"""WITH {_sql.staged_lines_cte()},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dl_no ORDER BY extracted_at DESC, row_pos DESC) AS rn FROM sl
)
SELECT dl_no, do_piece, ct_num, ar_ref, dl_qte, dl_prixunitaire, dl_montantht, extracted_at, row_pos
FROM ranked WHERE rn = 1"""


def _master_cte(table: str, cols: tuple[str, ...]) -> str:
    cond = " AND ".join(_sql.blank(c) for c in cols)
    return f"SELECT * FROM {table} WHERE NOT ({cond})"


STAGED_TABLES_CTES = f"""WITH {_sql.staged_lines_cte()},
s_doc_lines AS (SELECT * FROM sl),
s_families AS ({_master_cte('families', ('fa_codefamille', 'fa_central', 'fa_intitule'))}),
s_accounts AS ({_master_cte('accounts', ('ct_num', 'ct_numpayeur', 'ct_intitule', 'ct_contact', 'ct_adresse',
                                         'ct_complement', 'ct_codepostal', 'ct_ville', 'ct_telephone',
                                         'ct_telecopie'))}),
s_articles AS ({_master_cte('articles', ('ar_ref', 'ar_design', 'ar_prixach', 'fa_codefamille'))}),
s_supplier_articles AS (SELECT * FROM supplier_articles WHERE af_reffourniss IS NOT NULL)"""

STAGE_ALL_TABLES_SQL = f"""{STAGED_TABLES_CTES},
s_doc_headers AS (SELECT * FROM doc_headers)
SELECT 'doc_lines' AS table_name, (SELECT COUNT(*) FROM doc_lines) AS rows_in, (SELECT COUNT(*) FROM s_doc_lines) AS rows_out,
       'written' AS status
UNION ALL SELECT 'doc_headers', (SELECT COUNT(*) FROM doc_headers), (SELECT COUNT(*) FROM s_doc_headers), 'written'
UNION ALL SELECT 'articles', (SELECT COUNT(*) FROM articles), (SELECT COUNT(*) FROM s_articles), 'written'
UNION ALL SELECT 'families', (SELECT COUNT(*) FROM families), (SELECT COUNT(*) FROM s_families), 'written'
UNION ALL SELECT 'accounts', (SELECT COUNT(*) FROM accounts), (SELECT COUNT(*) FROM s_accounts), 'written'
UNION ALL SELECT 'supplier_articles', (SELECT COUNT(*) FROM supplier_articles),
                 (SELECT COUNT(*) FROM s_supplier_articles), 'written'"""
