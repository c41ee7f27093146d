"""Stage document lines that arrive as CSV files whose columns change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.plans.staging import STAGED_LINE_COLUMNS, stage_doc_lines, write_table
from ledgerstar.session import join_path
from ledgerstar.sources.csv import read_changing_csv

# Columns of a line that are not text in the staging table's input.
TYPED_COLUMNS = {"dl_no": "bigint", "row_pos": "bigint", "extracted_at": "timestamp_ntz"}


def stage_line_files(spark: SparkSession, path: str, zone: str) -> DataFrame:
    """Read all CSV files under ``path``, stage their lines and write them to a new folder ``zone``.

    The staging table lies in ``zone/doc_lines``; ``zone/files`` names the
    missing and unknown columns of every file.  Numbers and times that cannot
    be read are null.  Returns the staged rows.
    """
    raw, files = read_changing_csv(spark, path, STAGED_LINE_COLUMNS)
    files.coalesce(1).write.parquet(join_path(zone, "files"))
    typed = raw.withColumns({c: F.col(c).try_cast(kind) for c, kind in TYPED_COLUMNS.items()})
    write_table(stage_doc_lines(typed), join_path(zone, "doc_lines"), mode="errorifexists")
    return spark.read.parquet(join_path(zone, "doc_lines"))
