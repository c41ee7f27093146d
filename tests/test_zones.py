"""Zone jobs: reruns, second loads, resuming, CSV round trips and the approximate profiles."""

from __future__ import annotations

import pytest

from compare import duck_connection, spark_rows
from ledgerstar.plans import discovery, payers, profiling, sales, warehouse
from ledgerstar.session import local_path, read_marker, run_workspace, write_marker
from ledgerstar.sources.csv import read_csv
from ledgerstar.sources.tables import EXTRACT_TABLES, read_table


def _raw(spark, folder):
    return {n: read_table(spark, folder, n) for n in EXTRACT_TABLES}


def test_markers_survive_a_stop_between_writing_and_naming(spark):
    path = run_workspace(spark, "test-marker") + "/_pointer"
    assert read_marker(spark, path) is None
    write_marker(spark, path, "1")
    write_marker(spark, path, "2")
    with open(local_path(path) + ".tmp-left", "w") as unfinished:
        unfinished.write("3")
    assert read_marker(spark, path) == "2"


def test_star_csv_reads_back(spark, sf001):
    zones = warehouse.Zones(run_workspace(spark, "test-csv"))
    warehouse.build_warehouse(spark, _raw(spark, sf001), zones)
    report = warehouse.export_star_csv(spark, zones).collect()
    assert len(report) == 11
    for r in report:
        cols = warehouse.STAR_COLUMNS[(r["star"], r["table_name"])]
        source = spark.read.parquet(zones.processed(r["star"], r["table_name"])).select(*cols)
        schema = ", ".join(f"`{c}` {t}" for c, t in source.dtypes)
        back = read_csv(spark, zones.export(r["star"], r["table_name"]), schema)
        assert spark_rows(back) == spark_rows(source)
        with open(_first_part(zones.export(r["star"], r["table_name"])), "rb") as fh:
            assert fh.read(3) == b"\xef\xbb\xbf"


def _first_part(folder):
    import glob

    from ledgerstar.session import local_path

    return sorted(glob.glob(local_path(folder) + "/part-*.csv"))[0]


def test_csv_round_trip_keeps_text(spark, odd):
    tables = {n: read_table(spark, odd, n) for n in ("accounts", "articles", "families", "supplier_articles")}
    rows = warehouse.csv_extract_round_trip(spark, tables, run_workspace(spark, "test-rt")).collect()
    for r in rows:
        assert r["rows_written"] == r["rows_read"] and r["mismatches"] == 0


def test_approximate_profiles_within_bounds(spark, sf01):
    con = duck_connection(sf01)
    est = {r["column_name"]: r for r in profiling.approx_distinct_profile_job(spark, sf01).collect()}
    for col, r in est.items():
        exact = con.execute(f"SELECT COUNT(DISTINCT CAST({col} AS VARCHAR)) FROM doc_lines").fetchone()[0]
        assert abs(r["approx_distinct"] - exact) <= 0.05 * exact
        if exact <= 100:
            assert r["approx_distinct"] == exact
    exact_overlap = {(r["base_column"], r["target_table"], r["target_column"]): r["shared_values"]
                     for r in discovery.discover_join_keys_job(spark, sf01).collect()}
    approx = {(r["base_column"], r["target_table"], r["target_column"]): r["approx_shared_values"]
              for r in discovery.approx_join_key_overlap_job(spark, sf01).collect()}
    assert approx.keys() == exact_overlap.keys()
    for k, exact in exact_overlap.items():
        assert abs(approx[k] - exact) <= max(0.1 * exact, 20)


def test_payer_resolution_matches_walks(spark, odd):
    accounts = read_table(spark, odd, "accounts")
    got = {r["ct_num"]: (r["ultimate_payer"], r["hops"]) for r in payers.payer_resolution(accounts).collect()}
    first = {}
    for r in accounts.orderBy("row_pos").collect():
        first.setdefault(r["ct_num"], r["ct_numpayeur"])
    succ = {k: (v if v in first and v != k else None) for k, v in first.items()}

    def walk(node):
        seen, order, cur = {node}, [node], node
        while succ[cur] is not None and succ[cur] not in seen:
            cur = succ[cur]
            seen.add(cur)
            order.append(cur)
        if succ[cur] is not None:
            start = order.index(succ[cur])
            return min(order[start:]), start
        return cur, len(order) - 1

    assert got == {n: walk(n) for n in first}


def test_join_paths_match_a_depth_first_walk(spark, sf001):
    from ledgerstar.plans import catalog

    significant = catalog.significant_catalog(catalog.column_catalog(read_table(spark, sf001, "schema_columns")),
                                              read_table(spark, sf001, "erp_tables"))
    edges = [tuple(r) for r in catalog.shared_column_edges(significant).collect()]
    family = {r["table_name"]: r["family"] for r in catalog.classify_tables(significant).collect()}
    prio_cols = list(catalog.PRIORITY_COLUMNS)

    def col_prio(c):
        return prio_cols.index(c) if c in prio_cols else len(prio_cols)

    out = {}
    for src, dst, col in edges:
        out.setdefault(src, []).append((catalog.FAMILY_PRIORITY.get(family.get(dst), catalog.UNLISTED_FAMILY_PRIORITY),
                                        col_prio(col), dst))
    for v in out.values():
        v.sort()
    with_priority = sorted({s for s, _, c in edges if c in prio_cols})
    starts = with_priority + sorted(set(out) - set(with_priority))
    found = []

    def walk(path):
        if len(found) >= 5 or len(path) > 7:
            return
        if len(path) >= 2:
            found.append(list(path))
        if len(path) == 7:
            return
        for _, _, nxt in out.get(path[-1], []):
            if nxt not in path:
                walk(path + [nxt])
            if len(found) >= 5:
                return

    for s in starts:
        walk([s])
        if len(found) >= 5:
            break
    got = [list(r["path"]) for r in catalog.join_paths_job(spark, sf001).orderBy("rank").collect()]
    assert got == found[:5]


def test_paired_rows_equal_pairing_rows(spark, sf001):
    overlaps = discovery.discover_join_keys_job(spark, sf001)
    paired = (overlaps.where("base_column = 'do_piece' AND target_table = 'doc_lines' AND target_column = 'do_piece'")
              .first()["paired_rows"])
    assert paired == discovery.pair_by_occurrence_job(spark, sf001).count()


def test_star_survives_repartitioning(spark, sf001):
    from ledgerstar.plans.sales import SalesStar
    from ledgerstar.plans.staging import stage_doc_lines

    masters = [read_table(spark, sf001, t) for t in ("articles", "families", "accounts")]
    lines = stage_doc_lines(read_table(spark, sf001, "doc_lines"))
    one = SalesStar(lines.repartition(1), *masters)
    many = SalesStar(lines.repartition(13, "ct_num"), *masters)
    for name in ("family", "article", "customer", "date", "fact"):
        assert spark_rows(getattr(one, name)) == spark_rows(getattr(many, name))


def test_first_lines_per_account_and_period(spark):
    rows = [("a", True, 4), ("a", True, 2), ("a", False, 1), ("a", False, 9), ("b", False, 5), ("b", False, 6), (None, True, 7), (None, True, 8)]
    lines = spark.createDataFrame(rows, "ct_num string, early boolean, row_pos long")
    assert sorted(r["row_pos"] for r in sales.first_lines(lines, "early").collect()) == [1, 2, 5, 7]
    assert sorted(r["row_pos"] for r in sales.first_lines(lines).collect()) == [1, 5, 7]
