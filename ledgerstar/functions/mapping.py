"""Backfill expressions: fill a missing value from a mapping or from free text."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerstar.functions.text import _col


def map_lookup(key, mapping: dict[str, str]) -> Column:
    """Value of ``mapping`` for ``key``; null for a null or unmapped key."""
    if not mapping:
        return F.lit(None).cast("string")
    literal = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    k = _col(key)
    return F.when(k.isNotNull(), F.try_element_at(literal, k))


def backfill_from_map(target, key, mapping: dict[str, str]) -> Column:
    """Keep ``target`` when present, else the mapped value of ``key``; never overwrites."""
    return F.coalesce(_col(target), map_lookup(key, mapping))


def backfill_from_text(target, text, pattern: str, group: int) -> Column:
    """Keep ``target`` when present, else group ``group`` of the first match of ``pattern`` in ``text``."""
    found = F.regexp_extract(_col(text), pattern, group)
    return F.coalesce(_col(target), F.when(found != F.lit(""), found))
