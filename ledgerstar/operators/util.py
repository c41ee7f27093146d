"""Small helpers shared by the operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.session import join_path, run_workspace


def as_list(value) -> list:
    if value is None:
        return []
    if isinstance(value, (list, tuple)):
        return list(value)
    return [value]


def broadcast_small(df: DataFrame) -> DataFrame:
    """Broadcast hint for a table whose row count is bounded by construction.

    Call it only on tables that cannot grow with the data (a fixed reference
    table, one row per range bucket, one row per rule).  Everything else is
    left to adaptive execution, which broadcasts after measuring.
    """
    return F.broadcast(df)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when a scan yields fewer partitions than cores.

    CPU-heavy per-row work (regex parsing) on a file stored as one Parquet
    row group would otherwise run in a single task.  Large inputs already
    have more partitions than cores, and are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder of this run and read it back.

    Later steps read only the columns they need, know the size for their
    joins, and never repeat the work before it, whatever executor is lost.
    """
    path = join_path(run_workspace(df.sparkSession, label), uuid.uuid4().hex[:8])
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def typed_null(dtype: str):
    return F.lit(None).cast(dtype)
