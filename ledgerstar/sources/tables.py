"""Reading the extract tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The six tables the extract delivers, in load order.
EXTRACT_TABLES = ("doc_lines", "doc_headers", "articles", "families", "accounts", "supplier_articles")

# Metadata of the whole source database: header listings and row counts.
CATALOG_TABLES = ("schema_columns", "erp_tables")


def table_path(root: str, name: str) -> str:
    root = root.rstrip("/")
    return f"{root}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One extract table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names=EXTRACT_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def read_zone_table(spark: SparkSession, zone: str, name: str) -> DataFrame:
    """A table written by a job into a zone folder (one folder per table)."""
    return spark.read.parquet(f"{zone.rstrip('/')}/{name}")
