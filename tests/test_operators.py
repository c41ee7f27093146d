"""Operators on small hand-made tables, checked against brute force where there is no SQL."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F
from ledgerstar.operators.dimensions import build_dimension
from ledgerstar.operators.graph import connected_components, resolve_successors
from ledgerstar.operators.joins import pair_by_occurrence, resolve_key
from ledgerstar.operators.keys import assign_ids, keep_first, keep_latest, occurrence_index
from ledgerstar.operators.predicates import drop_empty_rows, drop_null_or_zero_rows, filter_category, require_any
from ledgerstar.plans.catalog import join_paths, shared_column_edges
from ledgerstar.plans.profiling import column_completeness, duplicate_profile, percent_half_even, size_classes


def test_keep_first_and_latest(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("b", 2, None), (None, 5, "n"), ("a", 2, "z")],
                               "k string, pos int, v string")
    first = {r["k"]: r["v"] for r in keep_first(df, "k", "pos").collect()}
    latest = {r["k"]: r["v"] for r in keep_latest(df, "k", "pos").collect()}
    assert first == {"a": "y", "b": None, None: "n"}
    assert latest == {"a": "x", "b": None, None: "n"}


def test_assign_ids_gapless_in_order(spark):
    values = list(range(0, 5000, 3))
    random.Random(1).shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "pos long").repartition(7)
    for kwargs in ({"bucket_width": 97.0}, {"buckets": 5}, {"buckets": 1}):
        got = sorted((r["id"], r["pos"]) for r in assign_ids(df, ["pos"], "id", start=2, **kwargs).collect())
        assert [i for i, _ in got] == list(range(2, 2 + len(values)))
        assert [p for _, p in got] == sorted(values)


def test_dimension_unknown_member_and_fact_ids(spark):
    rows = spark.createDataFrame([("B", 1), ("A", 2), ("B", 3), (None, 4), ("INC", 5)], "code string, pos long")
    dim = build_dimension(rows, "code", {}, ["pos"], "id", {"code": "INC"})
    assert sorted((r["code"], r["id"]) for r in dim.collect()) == [("A", 3), ("B", 2), ("INC", 1)]
    fact = resolve_key(rows, dim, "code", "code", "id")
    assert [r["id"] for r in fact.orderBy("pos").collect()] == [2, 3, 2, 1, 1]


def test_dimension_keeps_existing_ids(spark):
    existing = spark.createDataFrame([(1, "INC", "Inconnu"), (2, "X", "x"), (5, "Y", "y")],
                                     "id long, code string, name string")
    rows = spark.createDataFrame([("Z", "z", 9), ("X", "new", 1), ("W", "w", 4)], "code string, name string, pos long")
    dim = build_dimension(rows, "code", {"name": "name"}, ["pos"], "id", {"code": "INC"}, existing=existing)
    assert sorted(tuple(r) for r in dim.collect()) == [(1, "INC", "Inconnu"), (2, "X", "x"), (5, "Y", "y"),
                                                       (6, "W", "w"), (7, "Z", "z")]


def test_pair_by_occurrence(spark):
    a = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 4), (None, 5)], "k string, pa long")
    b = spark.createDataFrame([("a", 10), ("a", 11), ("c", 12), (None, 13)], "k string, pb long")
    got = sorted(tuple(r) for r in pair_by_occurrence(a, b, "k", "k", "pa", "pb", ["pa"], ["pb"]).collect())
    assert got == [("a", 0, 1, 10), ("a", 1, 2, 11)]


def test_row_filters(spark):
    df = spark.createDataFrame([(None, None), (0, None), (0, "x")], "a int, b string")
    assert drop_empty_rows(df).count() == 2
    assert drop_null_or_zero_rows(df).count() == 1
    refs = spark.createDataFrame([(None, " "), ("A", None)], "c string, s string")
    assert [r["c"] for r in require_any(refs, ["c", "s"]).collect()] == ["A"]
    cats = spark.createDataFrame([("Achats France",), ("ACHATS",), ("AchatsX",), ("Ventes",), (None,),
                                  (" Achats",), ("Achats-Export",)], "c string")
    assert [r["c"] for r in filter_category(cats, "c", "Achats").collect()] == ["Achats France", "ACHATS",
                                                                               "Achats-Export"]


def test_profiles(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "c string")
    assert duplicate_profile(df).first()["duplicates"] == 2
    staged = {"t": spark.createDataFrame([("a",), (None,), ("b",)], "c string")}
    comp = column_completeness(staged, {"s": {"t": ("c", "missing")}}).collect()
    assert {r["column_name"]: (r["filled_rows"], r["filled_pct"]) for r in comp} == {"c": (2, 66.67),
                                                                                      "missing": (0, 0.0)}
    sizes = spark.createDataFrame([("t0", 0), ("t10", 10), ("t11", 11), ("t100", 100), ("t101", 101)],
                                  "table_name string, row_count long")
    assert [r["size_class"] for r in size_classes(sizes).collect()] == ["empty", "1-10", "over 10", "over 10",
                                                                        "over 100"]


def test_percent_half_even(spark):
    df = spark.createDataFrame([(1, 32), (1, 3), (2, 3), (0, 0), (1, 8), (5, 5)], "p long, w long")
    got = [r[0] for r in df.select(percent_half_even("p", "w")).collect()]
    assert got == [3.12, 33.33, 66.67, 0.0, 12.5, 100.0]


def test_shared_edges_and_join_paths(spark):
    catalog = spark.createDataFrame([("A", 1, "ar_ref"), ("A", 2, "x"), ("B", 1, "ar_ref"), ("B", 2, "x"),
                                     ("C", 1, "x")], "table_name string, position int, column_name string")
    edges = shared_column_edges(catalog)
    labels = {(r["src"], r["dst"]): r["column_name"] for r in edges.collect()}
    assert labels == {("A", "B"): "ar_ref", ("B", "A"): "ar_ref", ("A", "C"): "x", ("C", "A"): "x",
                      ("B", "C"): "x", ("C", "B"): "x"}
    families = spark.createDataFrame([("A", "autres"), ("B", "autres"), ("C", "autres")], "table_name string, family string")
    paths = [("".join(r["path"])) for r in join_paths(edges, families).orderBy("rank").collect()]
    assert paths == ["AB", "ABC", "AC", "ACB", "BA"]


def _walk(succ: dict, node: str):
    seen, order, cur = {node}, [node], node
    while succ.get(cur) is not None and succ[cur] not in seen:
        cur = succ[cur]
        seen.add(cur)
        order.append(cur)
    nxt = succ.get(cur)
    if nxt is not None and nxt in seen:
        start = order.index(nxt)
        return min(order[start:]), start
    return cur, len(order) - 1


def test_resolve_successors_matches_brute_force(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    succ = {n: (rng.choice(nodes) if rng.random() < 0.8 else None) for n in nodes}
    succ = {n: (None if s == n else s) for n, s in succ.items()}
    df = spark.createDataFrame(list(succ.items()), "node string, next string")
    got = {r["node"]: (r["terminal"], r["hops"]) for r in resolve_successors(df).collect()}
    assert got == {n: _walk(succ, n) for n in nodes}


def test_connected_components(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdefg"], "node string")
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("e", "d"), ("f", "f")], "a string, b string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "f", "g": "g"}


def test_no_python_udf_in_star_plan(spark, sf001):
    from ledgerstar.plans.reports import net_sales_by_family_year_job

    plan = net_sales_by_family_year_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_catalog_from_tables(spark):
    from ledgerstar.plans.catalog import catalog_from_tables

    a = spark.createDataFrame([(1, "x")], "ar_ref int, name string")
    b = spark.createDataFrame([(1,)], "ct_num int")
    got = [tuple(r) for r in catalog_from_tables(spark, {"A": a, "B": b}).collect()]
    assert got == [("A", 1, "ar_ref"), ("A", 2, "name"), ("B", 1, "ct_num")]


def test_occurrence_index_splits_a_hot_key(spark):
    # One key holds most rows; without broadcasts, its rows still go to many tasks.
    rows = [("hot" if i % 10 else None if i % 20 else "b", i * 3) for i in range(6000)]
    df = spark.createDataFrame(rows, "k string, pos long").repartition(6)
    before = {c: spark.conf.get(c) for c in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = occurrence_index(df, "k", "pos", range_width=500.0).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for key in ("hot", "b", None):
        places = [r["occurrence"] for r in sorted((r for r in got if r["k"] == key), key=lambda r: r["pos"])]
        assert places == list(range(len(places))) and places
    tasks = Counter(r["task"] for r in got if r["k"] == "hot")
    assert max(tasks.values()) < tasks.total() / 2
