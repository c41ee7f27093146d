"""Ultimate paying account of every account, following payer links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.operators.graph import resolve_successors
from ledgerstar.operators.keys import keep_first
from ledgerstar.sources.tables import read_table


def payer_resolution(accounts: DataFrame) -> DataFrame:
    """``(ct_num, ultimate_payer, hops)`` for the first record of every account.

    A link leads to the payer when it is a different existing account; walks
    stop at an account paying for itself or for an unknown or null payer.  A
    walk that runs into a cycle ends at the cycle's smallest account, with
    the links followed before entering it.
    """
    first = keep_first(accounts, "ct_num", "row_pos", cols=["ct_numpayeur", "row_pos"])
    known = first.select(F.col("ct_num").alias("_payer"))
    links = first.join(known, first["ct_numpayeur"] == known["_payer"], "left").select(
        F.col("ct_num").alias("node"),
        F.when(F.col("_payer").isNotNull() & (F.col("_payer") != F.col("ct_num")), F.col("_payer")).alias("next"))
    walked = resolve_successors(links)
    return walked.select(F.col("node").alias("ct_num"), F.col("terminal").alias("ultimate_payer"), "hops")


def payer_resolution_job(spark: SparkSession, source: str) -> DataFrame:
    return payer_resolution(read_table(spark, source, "accounts"))


# --- reference SQL (DuckDB, over the extract tables as views) ------------------------------

PAYER_RESOLUTION_SQL = """WITH RECURSIVE acc AS (
  SELECT ct_num, ct_numpayeur FROM (
    SELECT *, row_number() OVER (PARTITION BY ct_num ORDER BY row_pos) AS rn FROM accounts) WHERE rn = 1),
succ AS (
  SELECT a.ct_num AS node, CASE WHEN p.ct_num IS NOT NULL AND p.ct_num <> a.ct_num THEN p.ct_num END AS nxt
  FROM acc a LEFT JOIN acc p ON a.ct_numpayeur = p.ct_num),
walk(start, cur, path, hops) AS (
  SELECT node, node, [node], 0 FROM succ
  UNION ALL
  SELECT w.start, s.nxt, list_append(w.path, s.nxt), w.hops + 1
  FROM walk w JOIN succ s ON s.node = w.cur
  WHERE s.nxt IS NOT NULL AND NOT list_contains(w.path, s.nxt)),
ends AS (SELECT start, arg_max(cur, hops) AS cur, arg_max(path, hops) AS path, max(hops) AS hops
         FROM walk GROUP BY start)
SELECT e.start AS ct_num,
       CASE WHEN s.nxt IS NULL THEN e.cur ELSE list_min(e.path[list_position(e.path, s.nxt):]) END AS ultimate_payer,
       CAST(CASE WHEN s.nxt IS NULL THEN e.hops ELSE list_position(e.path, s.nxt) - 1 END AS INTEGER) AS hops
FROM ends e JOIN succ s ON s.node = e.cur"""
