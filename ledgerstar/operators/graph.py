"""Graph algorithms over edge DataFrames: connected components and successor walks.

Both iterate joins until a fixed point; each round is cut from its lineage
with a reliable ``checkpoint()`` into the session's checkpoint folder, so a
lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.session import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: component is the smallest node id of the undirected component.

    Each round every node takes the smallest label among itself and its
    neighbours, then the label of the node it now points to.  The second step
    halves the way left, so long chains need few rounds.  The loop ends when
    no label changes.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    und = (edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
           .unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
           .where(F.col("u") != F.col("v")).distinct()).checkpoint()
    labels = nodes.select("node", F.col("node").alias("component")).checkpoint()
    while True:
        offered = (und.join(labels.withColumnRenamed("node", "v"), "v")
                   .groupBy(F.col("u").alias("node")).agg(F.min("component").alias("offer")))
        lower = labels.join(offered, "node", "left").select(
            "node", F.least("component", F.coalesce("offer", "component")).alias("towards"),
            F.col("component").alias("_before"))
        heads = labels.select(F.col("node").alias("towards"), F.col("component").alias("_next"))
        labels = (lower.join(heads, "towards")
                  .select("node", F.least("towards", "_next").alias("component"), "_before").checkpoint())
        if labels.where(F.col("component") < F.col("_before")).isEmpty():
            return labels.drop("_before")
        labels = labels.drop("_before")


def resolve_successors(succ: DataFrame) -> DataFrame:
    """Walk every node of a functional graph to where its successor links stop.

    ``succ`` has one row per node: ``(node, next)`` where ``next`` is null
    when the walk stops there.  Returns ``(node, terminal, hops)``: for a walk
    that reaches a node without successor, that node and the number of links;
    for a walk that runs into a cycle, the smallest node of the cycle and the
    number of links before the first cycle node.

    Pointer doubling: round k knows the 2^k-th successor of every node, so
    log2(n) rounds of one self-join each cover any walk.
    """
    ensure_checkpoint_dir(succ.sparkSession)
    n = succ.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    # Level 0: one step; a stopping node points to itself with 0 links.
    lvl = succ.select(
        "node", F.coalesce("next", "node").alias("jump"), F.when(F.col("next").isNull(), 0).otherwise(1).alias("dist"),
        F.least("node", F.coalesce("next", "node")).alias("low")).checkpoint()
    levels = [lvl]
    for _ in range(rounds):
        prev = levels[-1]
        right = prev.select(F.col("node").alias("_n"), F.col("jump").alias("_j"), F.col("dist").alias("_d"),
                            F.col("low").alias("_l"))
        nxt = (prev.join(right, prev["jump"] == right["_n"])
               .select("node", F.col("_j").alias("jump"), (F.col("dist") + F.col("_d")).alias("dist"),
                       F.least("low", "_l").alias("low"))).checkpoint()
        levels.append(nxt)
    final = levels[-1]
    stops = succ.where(F.col("next").isNull()).select(F.col("node").alias("jump"))
    ends_at_stop = final.join(stops, "jump", "left_semi").select("node", F.col("jump").alias("terminal"),
                                                                 F.col("dist").cast("int").alias("hops"))
    cyclic = final.join(stops, "jump", "left_anti")
    # Nodes reached after 2^rounds >= n steps lie on their cycle; their window of
    # 2^rounds steps covers the whole cycle, so ``low`` is the cycle's smallest node.
    on_cycle = cyclic.select(F.col("jump").alias("node")).distinct()
    cycle_min = cyclic.select(F.col("jump").alias("node")).distinct().join(
        final.select("node", F.col("low").alias("terminal")), "node")
    # Tail length: greedy descent over the jump tables, jumping while the landing node is off-cycle.
    cur = cyclic.select("node", F.col("node").alias("at"), F.lit(0).alias("tail"),
                        F.col("jump").alias("_end")).join(
        on_cycle.select(F.col("node").alias("at"), F.lit(True).alias("_on")), "at", "left")
    cur = cur.select("node", "at", "tail", "_end", F.coalesce("_on", F.lit(False)).alias("_on")).checkpoint()
    for k in range(rounds - 1, -1, -1):
        table = levels[k].select(F.col("node").alias("at"), F.col("jump").alias("_to"), F.col("dist").alias("_d"))
        step = cur.join(table, "at", "left").join(
            on_cycle.select(F.col("node").alias("_to"), F.lit(True).alias("_to_on")), "_to", "left")
        move = ~F.col("_on") & ~F.coalesce("_to_on", F.lit(False))
        cur = step.select(
            "node", F.when(move, F.col("_to")).otherwise(F.col("at")).alias("at"),
            F.when(move, F.col("tail") + F.col("_d")).otherwise(F.col("tail")).alias("tail"), "_end", "_on").checkpoint()
    tails = cur.select("node", F.when(F.col("_on"), 0).otherwise(F.col("tail") + 1).alias("hops"), "_end")
    into_cycle = tails.join(cycle_min.select(F.col("node").alias("_end"), "terminal"), "_end").select(
        "node", "terminal", F.col("hops").cast("int").alias("hops"))
    return ends_at_stop.unionByName(into_cycle)
