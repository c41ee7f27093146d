"""Column expressions used by the jobs; all are built-in Spark SQL functions."""

from ledgerstar.functions.text import (
    BLANK_MARKERS,
    blank_to_null,
    is_blank,
    label_to_code,
    short_table_name,
    squash_whitespace,
    trim_unicode,
)
from ledgerstar.functions.parsing import (
    PLAIN_DECIMAL,
    TIMESTAMP_TEXT,
    date_parts,
    parse_decimal,
    parse_timestamp,
    whole_number_text,
)
from ledgerstar.functions.mapping import backfill_from_map, backfill_from_text, map_lookup

__all__ = [
    "BLANK_MARKERS", "blank_to_null", "is_blank", "label_to_code", "short_table_name",
    "squash_whitespace", "trim_unicode", "PLAIN_DECIMAL", "TIMESTAMP_TEXT", "date_parts",
    "parse_decimal", "parse_timestamp", "whole_number_text", "backfill_from_map",
    "backfill_from_text", "map_lookup",
]
