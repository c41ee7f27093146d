"""Column rules on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerstar.functions import (
    blank_to_null, is_blank, label_to_code, parse_decimal, parse_timestamp, short_table_name, squash_whitespace,
    trim_unicode, whole_number_text,
)
from ledgerstar.plans import sales
from ledgerstar.plans.sales import family_label
from ledgerstar.plans.staging import STAGED_LINE_COLUMNS, stage_doc_lines, type_lines


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_decimal(spark):
    got = one_col(spark, ["7.0", "7", " 1.5 ", "-2.0", "1,5", "N/A", None, "", "+3.25", "1e5", " 12.5"],
                  parse_decimal)
    assert got == [Decimal("7"), Decimal("7"), Decimal("1.5"), Decimal("-2"), None, None, None, None,
                   Decimal("3.25"), None, Decimal("12.5")]


def test_whole_number_text(spark):
    got = one_col(spark, ["964.0", "1.5", "BL12", "", "4512", " 42.000 ", None], whole_number_text)
    assert got == ["964", None, None, None, "4512", "42", None]


def test_parse_timestamp(spark):
    got = one_col(spark, ["2023-01-02 03:04:05", "00/00/0000", "2023-02-30 00:00:00", " 1900-01-01 00:00:00 ",
                          None, "2023-01-02"], parse_timestamp)
    assert got == [dt.datetime(2023, 1, 2, 3, 4, 5), None, None, dt.datetime(1900, 1, 1), None, None]


def test_blank_handling(spark):
    assert one_col(spark, ["", " ", "\t ", "nan", "None", "x", None], is_blank) == \
        [True, True, True, False, False, False, True]
    assert one_col(spark, ["", " nan ", "None", " x "], blank_to_null) == [None, None, None, " x "]
    assert one_col(spark, ["  a\t\tb  "], trim_unicode) == ["a\t\tb"]
    assert one_col(spark, ["a  \tb"], squash_whitespace) == ["a b"]


def test_codes_and_names(spark):
    assert one_col(spark, ["par avion", "PAR AVION", "a" * 30], label_to_code) == ["PAR_AVION", "PAR_AVION", "A" * 20]
    assert one_col(spark, ["F_DOCLIGNE", "P_X_staging", "F_P_A", "f_a", "X_STAGING"], short_table_name) == \
        ["DOCLIGNE", "X", "P_A", "f_a", "X_STAGING"]


def test_family_label_backfill(spark):
    df = spark.createDataFrame([(" ", "GAMME CATALOGUE"), ("X", "GAMME CATALOGUE"), ("nan", " USINAGE DE PANNEAUX "),
                                (None, "OTHER"), (" SERV ", None)], "c string, s string")
    got = [r[0] for r in df.select(family_label("c", "s")).collect()]
    assert got == ["ACHA", "X", "FABR", None, "SERV"]


def test_stage_lines_rules(spark):
    # Invented lines exercising the staging rules.
    cols = ("dl_no bigint, do_piece string, do_ref string, do_date string, ct_num string, ar_ref string, "
            "ac_refclient string, af_reffourniss string, dl_design string, dl_piecebl string, dl_piecebc string, "
            "dl_datebl string, dl_datebc string, dl_datepl string, dl_qte string, dl_qtebc string, "
            "dl_prixunitaire string, dl_montantht string, extracted_at timestamp_ntz, row_pos bigint")
    ts = dt.datetime(2024, 1, 1)
    base = [None] * 18
    rows = []

    def line(no, **kw):
        values = dict(zip([c.split()[0] for c in cols.split(", ")], [no, *base[1:], ts, no]))
        values.update(kw)
        rows.append(tuple(values.values()))

    line(1, ac_refclient="PO-1", dl_design="livrees par BL n° 42")
    line(2, ac_refclient="PO-2", dl_design="LIVRÉE PAR BL 7")
    line(3, ac_refclient="PO-3", dl_piecebl="9", dl_design="LIVREE PAR BL 5")
    line(4, ac_refclient=" ", af_reffourniss=None)
    line(5, af_reffourniss="SUP-1", dl_piecebl="BL0042", dl_design="LIVREE  PAR   BL N 4512 x", dl_qte="1,5")
    line(6, ac_refclient="PO-6", dl_piecebl="4512.0", dl_qte="7", dl_datebl="00/00/0000")
    df = spark.createDataFrame(rows, cols)
    out = {r["dl_no"]: r for r in stage_doc_lines(df).collect()}
    assert sorted(out) == [1, 2, 3, 5, 6]
    assert out[1]["dl_piecebl"] == "42"
    assert out[2]["dl_piecebl"] is None
    assert out[3]["dl_piecebl"] == "9"
    assert out[5]["dl_piecebl"] == "4512" and out[5]["dl_qte"] is None
    assert out[6]["dl_piecebl"] == "4512" and out[6]["dl_qte"] == Decimal("7") and out[6]["dl_datebl"] is None


def test_cast_columns_skips_absent_and_nulls_junk(spark):
    from ledgerstar.functions.parsing import cast_columns

    df = spark.createDataFrame([("1.5", "2023-01-01 00:00:00", "12.0"), ("x", "bad", "1.5")], "a string, b string, c string")
    out = cast_columns(df, {"a": "decimal", "b": "timestamp", "c": "whole", "missing": "decimal"}).collect()
    assert [tuple(r) for r in out] == [(Decimal("1.5"), dt.datetime(2023, 1, 1), "12"), (None, None, None)]


def test_snapshot_isolates_unreadable_tables(spark, tmp_path):
    from ledgerstar.sources.jdbc import snapshot_database

    # A made-up address: no database answers it, so every table is reported as failed.
    report = snapshot_database(spark, "jdbc:none://made-up", ["a", "b"], str(tmp_path), {}).collect()
    assert [(r["table_name"], r["status"]) for r in report] == [("a", "failed"), ("b", "failed")]


def test_wall_clock_order_ignores_session_time_zone(spark):
    from ledgerstar.functions.parsing import wall_clock_micros

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        # Times inside a daylight-saving gap and overlap, plus a fraction of a second.
        times = [dt.datetime(2023, 3, 26, 1, 59, 59), dt.datetime(2023, 3, 26, 2, 30), dt.datetime(2023, 3, 26, 3, 0),
                 dt.datetime(2023, 10, 29, 2, 30), dt.datetime(1900, 1, 1, 0, 0, 0, 250000)]
        df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
        got = [(r.t, r.m) for r in df.select("t", wall_clock_micros("t").alias("m")).collect()]
        assert all(m == int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000) for t, m in got)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _decimal_rule(text):
    import re
    from decimal import ROUND_HALF_UP, Decimal as D

    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    value = D(t).quantize(D("0.000001"), rounding=ROUND_HALF_UP)
    return value if abs(value) < D(10) ** 14 else None


def test_parse_decimal_matches_rule_on_random_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    text = st.one_of(st.none(), st.text(alphabet="0123456789.+-, e \t", max_size=22))

    @settings(max_examples=5, deadline=None)
    @given(st.lists(text, min_size=50, max_size=200))
    def check(values):
        assert one_col(spark, values, parse_decimal) == [_decimal_rule(v) for v in values]

    check()


def _whole_rule(text):
    import re
    from decimal import Decimal as D

    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.0*)?", t):
        return None
    return str(int(D(t)))


def _timestamp_rule(text):
    import re

    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v ")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", t):
        return None
    try:
        return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def test_whole_numbers_and_timestamps_match_rules_on_random_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    numbers = st.one_of(st.none(), st.text(alphabet="0123456789.+- B", max_size=12))
    digits = st.integers(min_value=0, max_value=9).map(str)
    stamps = st.one_of(
        st.none(),
        st.builds(lambda y, mo, d, h, mi, s, pad: f"{pad}{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}{pad}",
                  st.integers(1, 2999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 24),
                  st.integers(0, 60), st.integers(0, 60), st.sampled_from(["", " ", "\t"])),
        # Year 0000 exists in Spark's proleptic calendar but not in Python's datetime.
        st.text(alphabet="0123456789-: /", max_size=20).filter(lambda v: not v.strip().startswith("0000")), digits)

    @settings(max_examples=4, deadline=None)
    @given(st.lists(numbers, min_size=50, max_size=150), st.lists(stamps, min_size=50, max_size=150))
    def check(num_values, ts_values):
        assert one_col(spark, num_values, whole_number_text) == [_whole_rule(v) for v in num_values]
        assert one_col(spark, ts_values, parse_timestamp) == [_timestamp_rule(v) for v in ts_values]

    check()


def test_staging_of_lines_is_small_enough_to_be_compiled_well(spark, sf001, capsys):
    type_lines(spark.read.parquet(f"{sf001}/doc_lines.parquet")).select(*STAGED_LINE_COLUMNS).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 5000


def test_single_dimension_writes_no_wide_table(spark, sf001, monkeypatch):
    want = sales.sales_star_from_source(spark, sf001).customer.collect()
    monkeypatch.setattr(sales, "stored", None)
    assert sorted(sales.sales_customer_dim_job(spark, sf001).collect(), key=str) == sorted(want, key=str)
