"""Files of packed bytes, written and read through Spark so that any store it reaches can hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_blocks(blocks: DataFrame, path: str, end: str) -> None:
    """Write column ``block`` (binary), one file per partition, blocks end to end.

    Every block must end with the one-byte sign ``end``.  The text writer puts
    that sign after each value, so the value goes without it.
    """
    value = F.expr("substring(block, 1, length(block) - 1)").cast("string")
    blocks.select(value.alias("value")).write.option("lineSep", end).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``content`` of every file in a folder written by ``write_blocks``."""
    return spark.read.format("binaryFile").load(path).where(F.col("length") > 0).select("path", "content")
