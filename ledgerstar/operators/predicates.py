"""Row filters and projections used by the cleaning and loading steps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from ledgerstar.functions.text import is_blank


def drop_empty_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where every one of ``cols`` (default all) is null."""
    return df.na.drop(how="all", subset=list(cols) if cols else None)


def drop_blank_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where every one of ``cols`` is null or whitespace-only text."""
    cols = list(cols) if cols else df.columns
    if not cols:
        return df
    blank = reduce(lambda a, b: a & b, [_blank_cell(df, c) for c in cols])
    return df.where(~blank)


def _blank_cell(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    if dtype.typeName() == "string":
        return is_blank(c)
    return F.col(c).isNull()


def drop_null_or_zero_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where every one of ``cols`` is null or numeric zero (``False`` counts as zero).

    Text is never zero, so ``'0'`` keeps a row.
    """
    cols = list(cols) if cols else df.columns
    if not cols:
        return df

    def empty(c: str) -> Column:
        dtype = df.schema[c].dataType
        if isinstance(dtype, NumericType):
            return F.col(c).isNull() | (F.col(c) == 0)
        if isinstance(dtype, BooleanType):
            return F.col(c).isNull() | ~F.col(c)
        return F.col(c).isNull()

    return df.where(~reduce(lambda a, b: a & b, [empty(c) for c in cols]))


def require_any(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where at least one of ``cols`` is non-blank; a no-op unless all exist."""
    if not cols or any(c not in df.columns for c in cols):
        return df
    return df.where(~reduce(lambda a, b: a & b, [is_blank(c) for c in cols]))


def require_all(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``; whitespace-only values stay."""
    return df.na.drop(how="any", subset=list(cols))


def starts_with_word(c, word: str) -> Column:
    """True when the text starts with ``word`` as a whole word, any case; null is false."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(rf"(?iU)^{word}\b"), F.lit(False))


def filter_category(df: DataFrame, col: str, word: str) -> DataFrame:
    """Keep rows whose ``col`` starts with the whole word ``word`` in any case."""
    return df.where(starts_with_word(col, word))


def project(df: DataFrame, mapping: Mapping[str, object], types: Mapping[str, str] | None = None) -> DataFrame:
    """Select, rename and order columns.

    ``mapping`` maps each output name to a source column name, a Column, or
    None for an always-null output (typed from ``types``, default string).
    """
    types = types or {}
    out = []
    for name, src in mapping.items():
        if src is None:
            out.append(F.lit(None).cast(types.get(name, "string")).alias(name))
        elif isinstance(src, str):
            expr = F.col(src)
            out.append((expr.cast(types[name]) if name in types else expr).alias(name))
        else:
            out.append((src.cast(types[name]) if name in types else src).alias(name))
    return df.select(*out)


def conform(df: DataFrame, renames: Mapping[str, str], columns: Sequence[str]) -> DataFrame:
    """Rename, then keep the listed columns that exist, in the listed order."""
    renamed = df.withColumnsRenamed(dict(renames)) if renames else df
    return renamed.select(*[c for c in columns if c in renamed.columns])
