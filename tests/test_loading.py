"""Loads on small made-up rows: rejections handed down from parents, files with changing columns, closed months."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerstar.plans.closing import month_close_restatement
from ledgerstar.plans.normalised import NormalisedZone, load_normalised_tables
from ledgerstar.plans.staging import stage_and_count
from ledgerstar.session import run_workspace
from ledgerstar.sources.csv import read_changing_csv

SCHEMAS = {
    "families": "fa_codefamille string, fa_intitule string",
    "articles": "ar_ref string, fa_codefamille string, row_pos long",
    "accounts": "ct_num string, row_pos long",
    "supplier_articles": "af_reffourniss string, ar_ref string, row_pos long",
    "doc_lines": "dl_no long, ar_ref string, ct_num string, af_reffourniss string, row_pos long",
}


def normalised(spark, rows: dict[str, list]) -> tuple[list, dict, NormalisedZone]:
    root = run_workspace(spark, "test-normalised")
    tables = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}
    rejected, report = load_normalised_tables(tables, root)
    return (sorted(tuple(map(str, r)) for r in rejected.collect()), {r["table_name"]: tuple(r)[1:] for r in report.collect()},
            NormalisedZone(spark, root))


def test_rejected_parents_reject_their_children(spark):
    rejected, report, zone = normalised(spark, {
        "families": [("F1", "one"), ("F2", " ")],
        "articles": [("A1", "F1", 1), ("A2", "F2", 2), ("A1", "F2", 3), (" ", "F1", 4), ("A3", "", 5)],
        "accounts": [("C1", 1)],
        "supplier_articles": [("S1", "A1", 1), ("S2", "A2", 2), ("S2", "A1", 3)],
        # The last line refers to a supplier article whose article's family has no label.
        "doc_lines": [(1, "A1", "C1", "S1", 1), (2, "A3", None, "\t", 2), (3, "A1", "C9", "S9", 3), (None, "A9", None, None, 4), (5, "A1", "C1", "S2", 5)],
    })
    assert rejected == sorted([
        ("families", "F2", "None", "missing_value", "fa_intitule"), ("articles", "A2", "2", "missing_parent", "fa_codefamille"),
        ("articles", "A1", "3", "repeated_key", "ar_ref"), ("articles", "None", "4", "missing_value", "ar_ref"),
        ("supplier_articles", "S2", "2", "missing_parent", "ar_ref"), ("supplier_articles", "S2", "3", "repeated_key", "af_reffourniss"),
        ("doc_lines", "3", "3", "missing_parent", "ct_num"), ("doc_lines", "None", "4", "missing_value", "dl_no"),
        ("doc_lines", "5", "5", "missing_parent", "af_reffourniss")])
    assert report == {"families": (2, 1, 1), "articles": (5, 2, 3), "accounts": (1, 1, 0), "supplier_articles": (3, 1, 2), "doc_lines": (5, 2, 3)}
    assert sorted(tuple(r) for r in zone.table("doc_lines").collect()) == [(1, "A1", "C1", "S1", 1), (2, "A3", None, None, 2)]


def test_empty_tables_load(spark):
    rejected, report, zone = normalised(spark, {"doc_lines": [(1, "A1", None, None, 1)]})
    assert rejected == [("doc_lines", "1", "1", "missing_parent", "ar_ref")] and report["articles"] == (0, 0, 0)
    assert zone.table("articles").count() == zone.table("doc_lines").count() == 0


def test_files_with_changing_columns(spark, tmp_path):
    (tmp_path / "2019").mkdir()
    (tmp_path / "2019" / "a.csv").write_text('﻿a,b,c\n1," x ",\n2,"say ""hi"", you",NA\n', encoding="utf-8")
    (tmp_path / "b c.csv").write_text('﻿ c ,"b ",new,b\n"",007,?,no\n"two\nlines",nan,?,no\n', encoding="utf-8")
    (tmp_path / "empty.csv").write_text("")
    rows, files = read_changing_csv(spark, str(tmp_path), ["a", "b", "c"])
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([
        ("1", " x ", None), ("2", 'say "hi", you', "NA"), (None, "007", None), (None, "nan", "two\nlines")], key=str)
    assert [(r["missing"], r["unknown"]) for r in files.orderBy("file").collect()] == [([], []), (["a"], ["new"])]


@pytest.mark.parametrize("copies", [1, 3])
def test_closed_months(spark, copies):
    day = dt.datetime
    rows = [  # line, date, amount, extracted
        (1, day(2024, 1, 5), 10, day(2024, 1, 6)), (1, day(2024, 1, 5), 12, day(2024, 3, 1)),   # corrected on the day of the close
        (2, day(2024, 1, 9), 5, day(2024, 3, 2)),                                              # late
        (3, day(2024, 1, 9), 7, day(2024, 1, 9)), (3, day(2024, 2, 1), 7, day(2024, 4, 9)),    # moved to a closed month
        (4, None, 99, day(2024, 1, 9)),
    ]
    lines = spark.createDataFrame([(n, d, Decimal(a), e, i * copies + c) for i, (n, d, a, e) in enumerate(rows) for c in range(copies)],
                                  "dl_no long, do_date timestamp_ntz, dl_montantht decimal(20,6), extracted_at timestamp_ntz, row_pos long")
    got = sorted(tuple(r) for r in month_close_restatement(lines).collect())
    assert got == [(dt.date(2024, 1, 1), 17, 17, 0, 1, 1, 1), (dt.date(2024, 2, 1), 0, 7, 7, 1, 0, 0)]


def test_staging_counts_what_it_cleans(spark):
    nothing = dict.fromkeys(["do_piece", "do_ref", "do_date", "ct_num", "ar_ref", "ac_refclient", "af_reffourniss", "dl_design", "dl_piecebl",
                             "dl_piecebc", "dl_datebl", "dl_datebc", "dl_datepl", "dl_qte", "dl_qtebc", "dl_prixunitaire", "dl_montantht"])
    some = [{"ac_refclient": "x", "dl_qte": "1,5"}, {"ac_refclient": "x", "dl_design": "LIVREE PAR BL 4512", "dl_qte": "2"},
            {"ac_refclient": " ", "dl_qte": "7"}, {"af_reffourniss": "y", "dl_piecebl": "BL0042", "dl_datebl": "00/00/0000"}]
    rows = [(i, *(nothing | row).values(), dt.datetime(2024, 1, 1), i) for i, row in enumerate(some)]
    raw = spark.createDataFrame(rows, "dl_no long, " + ", ".join(f"{c} string" for c in nothing) + ", extracted_at timestamp_ntz, row_pos long")
    zone = run_workspace(spark, "test-staging")
    staged, counts = stage_and_count(spark, "doc_lines", raw, zone)
    assert sorted((r["dl_no"], r["dl_piecebl"]) for r in spark.read.parquet(f"{zone}/doc_lines").collect()) == [(0, None), (1, "4512"), (3, None)]
    assert staged.columns == raw.columns
    assert {r["measure"]: r["rows"] for r in counts.collect()} == {
        "read": 4, "dropped": 1, "written": 3, "qte_unparsed": 1, "delivery_no_nulled": 1, "delivery_no_recovered": 1, "date_unparsed": 1}
