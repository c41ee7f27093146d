"""Per-key row selection, occurrence numbering and gapless id assignment.

``keep_first`` and ``keep_latest`` are aggregations (``min_by``/``max_by``
over a struct), not windows: Spark combines them map-side, so a key that holds
a third of all rows still reaches the shuffle as one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.functions.parsing import wall_clock_micros
from ledgerstar.operators.util import as_list, broadcast_small


def _pick(df: DataFrame, key, order, cols, how: str) -> DataFrame:
    key = as_list(key)
    order = as_list(order)
    cols = [c for c in (as_list(cols) if cols else df.columns) if c not in key]
    payload = F.struct(*[F.col(c) for c in cols]) if cols else F.struct(F.lit(0).alias("_"))
    ordering = F.struct(*[F.col(c) for c in order])
    agg = F.min_by if how == "first" else F.max_by
    picked = df.groupBy(*key).agg(agg(payload, ordering).alias("_row"))
    keep = [c for c in df.columns if c in key or c in cols]
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in cols]).select(*keep)


def keep_first(df: DataFrame, key, order, cols: Sequence[str] | None = None) -> DataFrame:
    """The whole first row per key by ``order`` (which must be a total order within a key).

    Null keys form one group of their own; drop them first when they must not.
    """
    return _pick(df, key, order, cols, "first")


def keep_latest(df: DataFrame, key, order, cols: Sequence[str] | None = None) -> DataFrame:
    """The whole last row per key by ``order``."""
    return _pick(df, key, order, cols, "last")


#: Width of a numbering range on a row position: about a million rows per task.
POSITION_RANGE = float(2 ** 20)


def occurrence_index(df: DataFrame, key, order, name: str = "occurrence", limits: DataFrame | None = None,
                     range_width: float = POSITION_RANGE) -> DataFrame:
    """Zero-based position of each row within its key, by ``order`` (a total order within a key).

    A key may hold most rows, so no task gets a key whole: rows are numbered
    within ranges of ``range_width`` on the leading order column (numeric or
    timestamp), and each range starts after the counts of those before it.

    ``limits`` keeps only keys that it lists, and of each only the first
    ``_limit`` rows; its other columns are the key's.  Null keys are one key.
    """
    key, order = as_list(key), as_list(order)
    lead = F.floor(_lead_number(df, order[0]) / F.lit(float(range_width))).cast("bigint")
    ranged = df.withColumn("_range", F.coalesce(lead, F.lit(-(2 ** 63)).cast("bigint")))
    before = Window.partitionBy(*key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*key, "_range").agg(F.count(F.lit(1)).alias("_n")).withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if limits is not None:
        offsets = offsets.join(limits, key).where(F.col("_offset") < F.col("_limit"))
    right = offsets.select(*(F.col(c).alias(f"_k{i}") for i, c in enumerate(key)), F.col("_range").alias("_r"), "_offset",
                           *(["_limit"] if limits is not None else []))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(key)), F.col("_range") == F.col("_r"))
    place = F.col("_offset") + F.row_number().over(Window.partitionBy(*key, "_range").orderBy(*order)) - 1
    numbered = ranged.join(right, same).withColumn(name, place.cast("bigint"))
    if limits is not None:
        numbered = numbered.where(F.col(name) < F.col("_limit"))
    return numbered.select(*df.columns, name)


def _bucket_expr(c: Column, bounds: list) -> Column:
    expr = None
    for i, b in enumerate(bounds):
        cond = c.isNull() | (c <= F.lit(b)) if i == 0 else (c <= F.lit(b))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    if expr is None:
        return F.lit(0)
    return expr.otherwise(F.lit(len(bounds)))


def _lead_number(df: DataFrame, col: str) -> Column:
    dtype = dict(df.dtypes)[col]
    if dtype == "timestamp_ntz":
        # Seconds on the wall clock: monotone, no time zone involved.
        return (wall_clock_micros(col) / F.lit(1_000_000.0)).cast("double")
    if dtype == "date":
        return (F.unix_date(F.col(col)) * F.lit(86400.0)).cast("double")
    if dtype == "timestamp":
        return F.unix_micros(F.col(col)).cast("double")
    return F.col(col).cast("double")


def assign_ids(df: DataFrame, order: Sequence[str], id_col: str, start: int = 1,
               bucket_width: float | None = None, buckets: int | None = None) -> DataFrame:
    """Gapless ids ``start, start+1, ...`` following ``order`` (a total order over rows).

    A single global ``row_number`` would run in one task.  Instead the leading
    order column (numeric or timestamp) is cut into ranges; rows are numbered
    within each range (one task per range) and shifted by the row counts of
    the ranges before it, which come from a small table of one row per range.

    With ``bucket_width`` the ranges have that fixed width on the leading
    column and the plan stays lazy.  Otherwise boundaries are approximate
    quantiles computed once (one small job).  Either way the ranges are
    literals of the plan, so re-evaluation gives the same ids.
    """
    order = as_list(order)
    lead = _lead_number(df, order[0])
    if bucket_width is not None:
        bucket = F.coalesce(F.floor(lead / F.lit(float(bucket_width))).cast("bigint"),
                            F.lit(-(2 ** 63)).cast("bigint"))
        bucketed = df.withColumn("_bucket", bucket)
        bounded = False
    else:
        if buckets is None:
            buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        staged = df.withColumn("_lead", lead)
        bounds: list = []
        if buckets > 1:
            found = staged.approxQuantile("_lead", [i / buckets for i in range(1, buckets)], 0.001)
            bounds = sorted(set(found))
        bucketed = staged.withColumn("_bucket", _bucket_expr(F.col("_lead"), bounds)).drop("_lead")
        bounded = True
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: numbering them in one window partition is cheap.
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    if bounded:
        offsets = broadcast_small(offsets)
    w = Window.partitionBy("_bucket").orderBy(*order)
    numbered = bucketed.join(offsets, "_bucket").withColumn(
        id_col, (F.lit(start) + F.col("_offset") + F.row_number().over(w) - 1).cast("bigint"))
    return numbered.drop("_bucket", "_offset")


def distinct_sorted(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values of ``col``, ascending."""
    return df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ranks 1..k (a top-k report; the limit is the feature)."""
    limited = df.orderBy(*order).limit(k)
    # k rows at most: numbering them in one task is bounded.
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group, order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group; Spark trims each group before the shuffle."""
    w = Window.partitionBy(*as_list(group)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
