"""Groups of documents that share fingerprints, each filed under its first document."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.session import run_workspace


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared run folder and read it back: no executor loss can undo it."""
    path = run_workspace(df.sparkSession, label) + f"/{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_pieces(members: DataFrame, weight: Column, most: int) -> DataFrame:
    """Add ``pieces``: into how many parts a leader's group is cut so that none weighs much over ``most``."""
    totals = members.groupBy("leader").agg(F.sum(weight).alias("total")).where(F.col("total") > most)
    # Written first, so that Spark knows its size and sends it to every task when it is small, as it mostly is.
    large = written(totals.select("leader", F.ceil(F.col("total") / most).cast("int").alias("pieces")), "large-groups")
    return members.join(large, "leader", "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))


def paired_pieces(member: str = "doc_id") -> Column:
    """The pairs of parts in which a member takes part, as an array of ``(first, second)``.

    Every two members of a group meet in some pair of parts, so a group of any
    size is compared in full without one task holding it all.
    """
    mine = F.pmod(F.xxhash64(member), F.col("pieces")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("pieces") - 1), lambda i: i != mine)
    alone = F.array(F.struct(F.lit(0).alias("first"), F.lit(0).alias("second")))
    return F.when(F.col("pieces") == 1, alone).otherwise(
        F.transform(others, lambda i: F.struct(F.least(i, mine).alias("first"), F.greatest(i, mine).alias("second"))))
