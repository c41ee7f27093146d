"""Copying source database tables into the raw zone over JDBC."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def read_database_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
                        partition: Mapping[str, object] | None = None) -> DataFrame:
    """One table read over JDBC; with ``partition`` (column, lowerBound, upperBound,
    numPartitions) executors read ranges of it in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    for key, value in (partition or {}).items():
        reader = reader.option(key, str(value))
    return reader.load()


def snapshot_database(spark: SparkSession, url: str, tables: Sequence[str], raw_zone: str,
                      properties: Mapping[str, str],
                      partitions: Mapping[str, Mapping[str, object]] | None = None) -> DataFrame:
    """Copy every listed table in full to ``raw_zone/<table>`` as Parquet.

    One failing table does not stop the others; the report has one row per
    table with the rows copied and 'copied' or 'failed'.
    """
    report = []
    for table in tables:
        try:
            df = read_database_table(spark, url, table, properties, (partitions or {}).get(table))
            seen = Observation(f"jdbc_rows_{table}")
            df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
                f"{raw_zone.rstrip('/')}/{table}")
            report.append((table, int(seen.get["rows"]), "copied"))
        except Exception:
            logging.getLogger(__name__).exception("could not copy table %s", table)
            report.append((table, None, "failed"))
    # One row per listed table: a bounded report.
    return spark.createDataFrame(report, "table_name string, row_count bigint, status string")
