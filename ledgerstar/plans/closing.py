"""What late lines and corrections changed in months whose books had closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.plans import sql_text as _sql
from ledgerstar.plans.staging import stage_doc_lines
from ledgerstar.sources.tables import read_table

#: A month's books close so many months after its first day.
MONTHS_OPEN = 2


def month_close_restatement(lines: DataFrame) -> DataFrame:
    """Net amount of every month as it stood when the month closed, and as it stands now.

    ``lines`` are staged lines with all their versions.  A version holds from
    its extraction until the next one, so it is the closing one of its own
    month exactly when the close falls into that time.  One pass over the
    versions of a line thus settles all months.  Repeats extracted together
    count as one version, the one of the highest ``row_pos``, which is picked
    before the versions of a line come together.
    """
    month = F.trunc("do_date", "month")
    versions = lines.groupBy("dl_no", "extracted_at").agg(
        F.max_by(F.struct(month.alias("month"), F.col("dl_montantht").alias("amount")), "row_pos").alias("v"))
    following = F.lead("extracted_at").over(Window.partitionBy("dl_no").orderBy("extracted_at"))
    close = F.add_months("v.month", MONTHS_OPEN).cast("timestamp_ntz")
    held = versions.select("dl_no", "v.month", "v.amount", F.coalesce(F.col("extracted_at") < close, F.lit(False)).alias("before"),
                           following.alias("until"), close.alias("close"))
    current = F.col("until").isNull()
    closed = F.col("before") & (current | (F.col("until") >= F.col("close")))
    # A line's closing and current version of the same month side by side.
    sides = held.where("month is not null").where(closed | current).groupBy("dl_no", "month").agg(
        F.count_if(closed).alias("closed"), F.count_if(current).alias("current"),
        F.max(F.when(closed, F.col("amount"))).alias("old"), F.max(F.when(current, F.col("amount"))).alias("new"))
    was, now = F.col("closed") > 0, F.col("current") > 0
    zero = F.lit(0).cast("decimal(38,6)")
    totals = sides.groupBy("month").agg(
        F.coalesce(F.sum("old").cast("decimal(38,6)"), zero).alias("closed_amount"),
        F.coalesce(F.sum("new").cast("decimal(38,6)"), zero).alias("current_amount"),
        F.count_if(now & ~was).alias("added_lines"), F.count_if(was & ~now).alias("removed_lines"),
        F.count_if(was & now & ~F.col("old").eqNullSafe(F.col("new"))).alias("corrected_lines"))
    return totals.select("month", "closed_amount", "current_amount",
                         (F.col("current_amount") - F.col("closed_amount")).cast("decimal(38,6)").alias("restated"),
                         "added_lines", "removed_lines", "corrected_lines")


def month_close_restatement_job(spark: SparkSession, source: str) -> DataFrame:
    return month_close_restatement(stage_doc_lines(read_table(spark, source, "doc_lines")))


# --- reference SQL (DuckDB, over the extract tables as views): every month recounted on its own ---

MONTH_CLOSE_RESTATEMENT_SQL = f"""WITH {_sql.staged_lines_cte()},
v AS (SELECT dl_no, extracted_at, row_pos, CAST(date_trunc('month', do_date) AS DATE) AS m, dl_montantht AS a FROM sl),
months AS (SELECT DISTINCT m FROM v WHERE m IS NOT NULL),
closed AS (
  SELECT mm AS m, dl_no, a FROM (
    SELECT months.m AS mm, v.*, row_number() OVER (PARTITION BY months.m, dl_no ORDER BY extracted_at DESC, row_pos DESC) AS rn
    FROM months JOIN v ON v.extracted_at < months.m + INTERVAL {MONTHS_OPEN} MONTH) WHERE rn = 1 AND m = mm),
now AS (
  SELECT m, dl_no, a FROM (
    SELECT *, row_number() OVER (PARTITION BY dl_no ORDER BY extracted_at DESC, row_pos DESC) AS rn FROM v) WHERE rn = 1 AND m IS NOT NULL),
sides AS (
  SELECT coalesce(c.m, n.m) AS m, c.m IS NOT NULL AS was, n.m IS NOT NULL AS is_now, c.a AS old, n.a AS new
  FROM closed c FULL JOIN now n ON c.m = n.m AND c.dl_no IS NOT DISTINCT FROM n.dl_no)
SELECT m AS month, CAST(coalesce(sum(old), 0) AS DECIMAL(38,6)) AS closed_amount, CAST(coalesce(sum(new), 0) AS DECIMAL(38,6)) AS current_amount,
       CAST(coalesce(sum(new), 0) - coalesce(sum(old), 0) AS DECIMAL(38,6)) AS restated,
       count(*) FILTER (WHERE is_now AND NOT was) AS added_lines, count(*) FILTER (WHERE was AND NOT is_now) AS removed_lines,
       count(*) FILTER (WHERE was AND is_now AND old IS DISTINCT FROM new) AS corrected_lines
FROM sides GROUP BY m"""
