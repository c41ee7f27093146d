"""Equi-joins of documents with master data, surrogate-key resolution and key pairing.

All joins are declarative; Catalyst and adaptive execution choose broadcast,
shuffled-hash or sort-merge at run time and split skewed partitions (a hot
account or article) when the big side is the streamed side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.operators.keys import keep_first, occurrence_index
from ledgerstar.operators.util import as_list


def enrich(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str,
           cols: Mapping[str, str], null_safe: bool = False) -> DataFrame:
    """Left join ``lookup`` on ``left_key == right_key`` and add ``cols`` (source -> output name).

    Repeated lookup keys fan out, one output row per match.  Null keys never
    match unless ``null_safe``.
    """
    right = lookup.select(F.col(right_key).alias("_rk"), *[F.col(s).alias(o) for s, o in cols.items()])
    cond = df[left_key].eqNullSafe(right["_rk"]) if null_safe else df[left_key] == right["_rk"]
    return df.join(right, cond, "left").drop("_rk")


def lookup_first(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str, order,
                 cols: Mapping[str, str]) -> DataFrame:
    """Left join to the first ``lookup`` row per key by ``order``, so no fan-out."""
    first = keep_first(lookup.where(F.col(right_key).isNotNull()), right_key, order,
                       cols=list(dict.fromkeys([*cols.keys(), *as_list(order)])))
    return enrich(df, first, left_key, right_key, cols)


def join_first_child(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str, order,
                     cols: Mapping[str, str]) -> DataFrame:
    """Attach each parent row's first child row by ``order``; childless parents keep nulls."""
    return lookup_first(parent, child, parent_key, child_key, order, cols)


def resolve_key(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, id_col: str,
                unknown_id: int = 1, drop_key: bool = False) -> DataFrame:
    """Add ``id_col``: the dimension id of ``fact_key``; null or unmatched keys give ``unknown_id``.

    ``dim_key`` must be unique in ``dim`` so the join cannot fan out.
    """
    right = dim.select(F.col(dim_key).alias("_dk"), F.col(id_col).alias("_id"))
    out = fact.join(right, fact[fact_key] == right["_dk"], "left")
    out = out.withColumn(id_col, F.coalesce(F.col("_id"), F.lit(unknown_id)).cast("bigint")).drop("_dk", "_id")
    return out.drop(fact_key) if drop_key else out


def restrict_to_shared(a: DataFrame, b: DataFrame, key_a: str, key_b: str) -> tuple[DataFrame, DataFrame]:
    """Rows of each side whose key occurs on the other side (semi joins; nulls never match).

    Each side's keys are de-duplicated first (combined map-side), so a key
    repeated on a third of the rows reaches the join as one row.
    """
    kb = b.select(F.col(key_b).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    ka = a.select(F.col(key_a).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    left = a.join(kb, a[key_a] == kb["_k"], "left_semi")
    right = b.join(ka, b[key_b] == ka["_k"], "left_semi")
    return left, right


def pair_by_occurrence(a: DataFrame, b: DataFrame, key_a: str, key_b: str, order_a, order_b,
                       cols_a: Sequence[str], cols_b: Sequence[str]) -> DataFrame:
    """Pair the n-th row of a key on side ``a`` with the n-th row on side ``b``.

    A key with m rows on one side and n on the other gives min(m, n) rows:
    ``key``, ``occurrence`` and the requested columns of each side.  Per-key
    counts come from map-side-combined aggregations; only keys present on
    both sides are numbered, up to the pairs they give.  Neither numbering nor
    the join brings all rows of a key into one task.
    """
    ca = a.where(F.col(key_a).isNotNull()).groupBy(F.col(key_a).alias("key")).agg(F.count(F.lit(1)).alias("_m"))
    cb = b.where(F.col(key_b).isNotNull()).groupBy(F.col(key_b).alias("key")).agg(F.count(F.lit(1)).alias("_n"))
    limits = ca.join(cb, "key").select("key", F.least("_m", "_n").alias("_limit"))

    def numbered(side: DataFrame, key: str, order, cols) -> DataFrame:
        names = [c for c in dict.fromkeys([*as_list(order), *cols]) if c != "key"]
        rows = side.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), *names)
        return occurrence_index(rows, "key", order, limits=limits).select("key", "occurrence", *cols)

    return numbered(a, key_a, order_a, cols_a).join(numbered(b, key_b, order_b, cols_b), ["key", "occurrence"])
