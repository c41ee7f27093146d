"""Structured Streaming jobs over document lines arriving as extract runs.

Source: Parquet files of raw ``doc_lines`` rows landing in a folder.  Every
job keeps its progress in its own checkpoint folder, so a restart continues
after the last committed micro-batch.

* ``stage_lines_stream``  per-row staging into an exactly-once Parquet sink.
* ``line_upsert_stream``  logs the latest version of every line in a batch
  (extracted_at, then row_pos); ``current_lines`` takes the latest of the log.
* ``daily_net_sales_stream``  the same with day and amount only, so that
  corrections move amounts and late rows still count.
* ``extract_monitor_stream``  logs how often a batch has each version of a
  line; from these counts follow new lines, copies and corrections per run,
  in whatever order the rows arrive.

Batches are reduced by plain aggregations before they are logged, and no state
is kept between them.  Each batch writes one folder per batch id with overwrite,
so a batch replayed after a failure replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.functions.parsing import parse_timestamp
from ledgerstar.operators.keys import keep_latest
from ledgerstar.plans.staging import STAGED_LINE_COLUMNS, stage_doc_lines
from ledgerstar.session import join_path, path_exists

RAW_LINE_SCHEMA = (
    "dl_no bigint, do_piece string, do_ref string, do_date string, ct_num string, ar_ref string, "
    "ac_refclient string, af_reffourniss string, dl_design string, dl_piecebl string, dl_piecebc string, "
    "dl_datebl string, dl_datebc string, dl_datepl string, dl_qte string, dl_qtebc string, "
    "dl_prixunitaire string, dl_montantht string, extracted_at timestamp_ntz, row_pos bigint"
)

UPSERT_COLUMNS = ("dl_no", "do_piece", "ct_num", "ar_ref", "dl_qte", "dl_prixunitaire", "dl_montantht",
                  "extracted_at", "row_pos")
UPSERT_SCHEMA = ("dl_no bigint, do_piece string, ct_num string, ar_ref string, dl_qte decimal(20,6), "
                 "dl_prixunitaire decimal(20,6), dl_montantht decimal(20,6), extracted_at timestamp_ntz, "
                 "row_pos bigint")
LATE_AFTER_DAYS = 30

DAY_SCHEMA = "dl_no bigint, delivery_day date, amount decimal(20,6), extracted_at timestamp_ntz, row_pos bigint"
VERSION_SCHEMA = "dl_no bigint, extracted_at timestamp_ntz, rows bigint, late_rows bigint"


def line_stream(spark: SparkSession, landing: str, bytes_per_batch: int = 1 << 40) -> DataFrame:
    """Raw lines as a stream of the Parquet files landing in ``landing``, about ``bytes_per_batch`` of files at a time."""
    return (spark.readStream.schema(RAW_LINE_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(landing))


def run_until_caught_up(query) -> None:
    """Wait for an available-now query to process everything that has landed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _log_batches(stream: DataFrame, reduce: Callable[[DataFrame], DataFrame], log: str, checkpoint: str):
    """Write what ``reduce`` makes of every micro-batch to a folder of its own."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(join_path(log, f"batch={batch_id}"))

    return (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _read_log(spark: SparkSession, log: str, schema: str) -> DataFrame:
    """All logged batches (an empty table before the first one)."""
    return spark.read.schema(schema).parquet(log) if path_exists(spark, log) else spark.createDataFrame([], schema)


def _latest(rows: DataFrame) -> DataFrame:
    return keep_latest(rows, "dl_no", ["extracted_at", "row_pos"])


# --- staging -------------------------------------------------------------------------------


def stage_lines_stream(stream: DataFrame, target: str, checkpoint: str):
    """Apply the per-row staging rules and append to ``target`` (exactly once per row)."""
    return (stage_doc_lines(stream).writeStream.format("parquet").option("path", target)
            .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())


def staged_lines_table(spark: SparkSession, target: str) -> DataFrame:
    """Rows committed by the staging stream (the sink's log hides partial batches)."""
    return spark.read.parquet(target).select(*STAGED_LINE_COLUMNS)


# --- latest version per line ----------------------------------------------------------------


def line_upsert_stream(stream: DataFrame, changes: str, checkpoint: str):
    """Log the latest version of every line in each micro-batch."""
    return _log_batches(stage_doc_lines(stream).select(*UPSERT_COLUMNS), _latest, changes, checkpoint)


def current_lines(spark: SparkSession, changes: str) -> DataFrame:
    """The current-state line table: latest logged version per line."""
    return _latest(_read_log(spark, changes, UPSERT_SCHEMA)).select(*UPSERT_COLUMNS)


# --- net amounts per delivery day ------------------------------------------------------------


def daily_net_sales_stream(stream: DataFrame, days: str, checkpoint: str):
    """Log day and amount of the latest version of every line in each micro-batch."""
    lines = stage_doc_lines(stream).select("dl_no", F.to_date("dl_datebl").alias("delivery_day"), F.col("dl_montantht").alias("amount"),
                                           "extracted_at", "row_pos")
    return _log_batches(lines, _latest, days, checkpoint)


def daily_net_sales(spark: SparkSession, days: str) -> DataFrame:
    """Lines and net amount per delivery day, each line counted by its latest version."""
    lines = _latest(_read_log(spark, days, DAY_SCHEMA)).where(F.col("delivery_day").isNotNull())
    return lines.groupBy("delivery_day").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("decimal(38,6)").alias("net_amount"))


# --- extract-run monitor ----------------------------------------------------------------------


def extract_monitor_stream(stream: DataFrame, versions: str, checkpoint: str, late_after_days: int = LATE_AFTER_DAYS):
    """Log how many rows, and late rows, of every line version each micro-batch has."""
    late = F.col("extracted_at") > parse_timestamp("do_date") + F.expr(f"INTERVAL {late_after_days} DAYS")
    rows = stream.select("dl_no", "extracted_at", F.coalesce(late, F.lit(False)).cast("bigint").alias("late"))
    return _log_batches(rows, lambda batch: batch.groupBy("dl_no", "extracted_at").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("late").alias("late_rows")), versions, checkpoint)


def extract_monitor(spark: SparkSession, versions: str) -> DataFrame:
    """Per run: rows, new lines, copies, corrections and late rows.

    Of the rows with one line number and extract time, the first is a new line
    or a correction, all others are copies.
    """
    found = _read_log(spark, versions, VERSION_SCHEMA).groupBy("dl_no", "extracted_at").agg(
        F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"))
    is_new = F.col("extracted_at").eqNullSafe(F.min("extracted_at").over(Window.partitionBy("dl_no"))).cast("bigint")
    return found.withColumn("is_new", is_new).groupBy(F.to_date("extracted_at").alias("run_day")).agg(
        F.sum("rows").alias("rows"), F.sum("is_new").alias("new_lines"), F.sum(F.col("rows") - 1).alias("copies"),
        F.sum(1 - F.col("is_new")).alias("corrections"), F.sum("late_rows").alias("late_rows"))
