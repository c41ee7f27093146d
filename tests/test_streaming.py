"""Streaming jobs: restarted over two landings they equal the batch results."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import spark_rows
from ledgerstar.plans.staging import latest_line_versions, stage_doc_lines
from ledgerstar.session import join_path, run_workspace
from ledgerstar.sources.tables import read_table
from ledgerstar.streaming import lines as S


def _land(df, folder, parts):
    df.repartitionByRange(parts, F.to_date("extracted_at"), "row_pos").write.mode("append").parquet(folder)


def test_streams_survive_a_restart(spark, sf001):
    raw = read_table(spark, sf001, "doc_lines")
    root = run_workspace(spark, "test-stream")
    landing = join_path(root, "landing")
    cut = F.lit("2022-06-01").cast("timestamp_ntz")
    jobs = {
        "stage": (S.stage_lines_stream, join_path(root, "staged")),
        "upsert": (S.line_upsert_stream, join_path(root, "changes")),
        "daily": (S.daily_net_sales_stream, join_path(root, "days")),
        "monitor": (S.extract_monitor_stream, join_path(root, "runs")),
    }
    # First landing: the earlier runs only; the jobs stop when caught up.
    _land(raw.where(F.col("extracted_at") < cut), landing, 3)
    for name, (start, out) in jobs.items():
        S.run_until_caught_up(start(S.line_stream(spark, landing, bytes_per_batch=1), out, join_path(root, f"ckpt-{name}")))
    # Second landing, then a restart from the same checkpoints.
    _land(raw.where(F.col("extracted_at") >= cut), landing, 3)
    for name, (start, out) in jobs.items():
        S.run_until_caught_up(start(S.line_stream(spark, landing), out, join_path(root, f"ckpt-{name}")))

    staged = stage_doc_lines(raw)
    assert spark_rows(S.staged_lines_table(spark, jobs["stage"][1])) == spark_rows(staged)
    latest = latest_line_versions(staged).select(*S.UPSERT_COLUMNS)
    assert spark_rows(S.current_lines(spark, jobs["upsert"][1])) == spark_rows(latest)
    full = latest_line_versions(staged).where(F.col("dl_datebl").isNotNull()).groupBy(
        F.to_date("dl_datebl").alias("delivery_day")).agg(F.count(F.lit(1)).alias("lines"),
                                                          F.sum("dl_montantht").cast("decimal(38,6)").alias("net_amount"))
    assert spark_rows(S.daily_net_sales(spark, jobs["daily"][1])) == spark_rows(full)
    monitor = {r["run_day"]: r for r in S.extract_monitor(spark, jobs["monitor"][1]).collect()}
    assert sum(r["rows"] for r in monitor.values()) == raw.count()
    counts: dict = {}
    seen: dict = {}
    for r in raw.select("dl_no", "extracted_at", "row_pos").orderBy("extracted_at", "row_pos").collect():
        times = seen.setdefault(r["dl_no"], set())
        kind = "new_lines" if not times else "copies" if r["extracted_at"] in times else "corrections"
        times.add(r["extracted_at"])
        day = counts.setdefault(r["extracted_at"].date(), {"new_lines": 0, "copies": 0, "corrections": 0})
        day[kind] += 1
    assert {day: {kind: r[kind] for kind in ("new_lines", "copies", "corrections")} for day, r in monitor.items()} == counts
