"""Typed parsing of extract text: decimals, whole numbers and timestamps.

Every parser returns null for text it does not accept, so ANSI mode never
raises on dirty input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerstar.functions.text import _col, trim_unicode

# A plain decimal: optional sign, digits with an optional '.' fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# The extract's timestamp text, 'yyyy-MM-dd HH:mm:ss'.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_decimal(c, precision: int = 20, scale: int = 6) -> Column:
    """Trimmed plain decimal text as ``decimal(precision, scale)``; anything else null."""
    t = trim_unicode(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


# A plain number whose value is whole: digits, then optionally '.' and zeros.
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"


def whole_number_text(c) -> Column:
    """Digits of a number text whose value is whole (``'4512.0'`` gives ``'4512'``), else null."""
    t = trim_unicode(c)
    # The shape is checked first, so the integer part is the text before any '.'.
    integer = F.substring_index(t, ".", 1).try_cast("decimal(38,0)")
    return F.when(t.rlike(WHOLE_NUMBER), integer.cast("string"))


def parse_timestamp(c) -> Column:
    """Trimmed ``yyyy-MM-dd HH:mm:ss`` text as ``timestamp_ntz``; impossible dates give null."""
    t = trim_unicode(c)
    # The cast alone would also take shorter forms, such as a date without a time.
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def date_parts(c, quarter: bool = False) -> dict[str, Column]:
    """Year, month, day (and optionally quarter) of a timestamp column."""
    col = _col(c)
    parts = {"year": F.year(col), "month": F.month(col), "day": F.dayofmonth(col)}
    if quarter:
        parts["quarter"] = F.quarter(col)
    return parts


# Parsers by kind, for ``cast_columns`` specs.
_PARSERS = {
    "decimal": parse_decimal,
    "whole": whole_number_text,
    "timestamp": parse_timestamp,
}


def cast_columns(df, spec: dict[str, str]):
    """Parse text columns in place by kind (``decimal``, ``whole`` or ``timestamp``).

    Columns absent from ``df`` are skipped; unparseable cells become null
    instead of failing the table.
    """
    present = {c: _PARSERS[kind](c) for c, kind in spec.items() if c in df.columns}
    return df.withColumns(present) if present else df


def wall_clock_micros(c) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a ``timestamp_ntz`` wall-clock value.

    Built from its date and time fields, so the order is exact whatever the
    session time zone (no daylight-saving gaps or overlaps).
    """
    col = _col(c)
    seconds = F.unix_date(F.to_date(col)).cast("bigint") * 86400 + F.hour(col) * 3600 + F.minute(col) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), col) * 1_000_000).cast("bigint")
