"""Reports on time: lines extracted long after their document, and deliveries against their planned day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions.parsing import parse_timestamp
from ledgerstar.plans import sql_text as _sql
from ledgerstar.plans.staging import latest_line_versions, stage_doc_lines
from ledgerstar.sources.tables import read_table

EMPTY_DATE = "1900-01-01"


def _month(c: str) -> F.Column:
    return F.trunc(F.to_date(c), "month")


def late_line_report(lines: DataFrame, days: int = 30) -> DataFrame:
    """Raw lines extracted more than ``days`` days after their document date, per account and month.

    ``re_extracts`` counts those whose line number was extracted before.
    """
    dated = lines.select("dl_no", "ct_num", "extracted_at", parse_timestamp("do_date").alias("do_date"))
    late = dated.where(F.col("extracted_at") > F.col("do_date") + F.make_dt_interval(F.lit(days)))
    first = dated.groupBy("dl_no").agg(F.min("extracted_at").alias("_first"))
    return late.join(first, "dl_no", "left").groupBy("ct_num", _month("do_date").alias("document_month")).agg(
        F.count("*").alias("late_rows"), F.count_distinct("dl_no").alias("late_lines"),
        F.count_if(F.col("extracted_at") > F.col("_first")).alias("re_extracts"),
        F.max("extracted_at").alias("last_extracted_at"))


def delivery_punctuality(latest: DataFrame) -> DataFrame:
    """Lines delivered by their planned day, after it or not at all, per account and planned month."""
    planned, delivered = (F.nullif(F.to_date(c), F.lit(EMPTY_DATE).cast("date")) for c in ("dl_datepl", "dl_datebl"))
    days = latest.select("ct_num", planned.alias("planned"), delivered.alias("delivered")).where("planned IS NOT NULL")
    late = F.col("delivered") > F.col("planned")
    return days.groupBy("ct_num", _month("planned").alias("planned_month")).agg(
        F.count("*").alias("planned_lines"), F.count_if(F.col("delivered") <= F.col("planned")).alias("on_time_lines"),
        F.count_if(late).alias("late_lines"), F.count_if(F.col("delivered").isNull()).alias("undelivered_lines"),
        F.avg(F.when(late, F.date_diff("delivered", "planned"))).alias("avg_days_late"))


def late_line_report_job(spark: SparkSession, source: str) -> DataFrame:
    return late_line_report(read_table(spark, source, "doc_lines"))


def delivery_punctuality_job(spark: SparkSession, source: str) -> DataFrame:
    staged = stage_doc_lines(read_table(spark, source, "doc_lines"))
    return delivery_punctuality(latest_line_versions(staged, ["ct_num", "dl_datepl", "dl_datebl"]))


# --- reference SQL (DuckDB, over the extract tables as views) ------------------------------

LATE_LINE_REPORT_SQL = f"""WITH l AS (
  SELECT dl_no, ct_num, extracted_at, {_sql.ts('do_date')} AS d, min(extracted_at) OVER (PARTITION BY dl_no) AS f FROM doc_lines)
SELECT ct_num, CAST(date_trunc('month', d) AS DATE) AS document_month, COUNT(*) AS late_rows,
       COUNT(DISTINCT dl_no) AS late_lines, COUNT(*) FILTER (dl_no IS NOT NULL AND extracted_at > f) AS re_extracts,
       MAX(extracted_at) AS last_extracted_at
FROM l WHERE extracted_at > d + INTERVAL 720 HOUR GROUP BY ALL"""

DELIVERY_PUNCTUALITY_SQL = f"""WITH {_sql.staged_lines_cte()},
v AS (SELECT * FROM sl QUALIFY row_number() OVER (PARTITION BY dl_no ORDER BY extracted_at DESC, row_pos DESC) = 1),
d AS (SELECT ct_num, nullif(CAST(dl_datepl AS DATE), DATE '1900-01-01') AS p,
             nullif(CAST(dl_datebl AS DATE), DATE '1900-01-01') AS b FROM v)
SELECT ct_num, CAST(date_trunc('month', p) AS DATE) AS planned_month, COUNT(*) AS planned_lines,
       COUNT(*) FILTER (b <= p) AS on_time_lines, COUNT(*) FILTER (b > p) AS late_lines,
       COUNT(*) FILTER (b IS NULL) AS undelivered_lines, AVG(b - p) FILTER (b > p) AS avg_days_late
FROM d WHERE p IS NOT NULL GROUP BY ALL"""
