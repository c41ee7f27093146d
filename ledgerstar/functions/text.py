"""Text cleaning expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Textual markers that extract dumps write for a missing value.
BLANK_MARKERS = ("nan", "None")

# Characters with the Unicode White_Space property: tab to carriage return,
# space, next line, no-break space, ogham space mark, en quad to hair space,
# line and paragraph separators, narrow no-break, medium mathematical and
# ideographic spaces.
UNICODE_WHITESPACE = ("\t\n\u000b\f\r \u0085\u00a0\u1680"
                      + "".join(chr(c) for c in range(0x2000, 0x200B))
                      + "\u2028\u2029\u202f\u205f\u3000")

# (?U) makes \s follow Unicode White_Space, which covers tabs and no-break spaces.
_WS_RUN = r"(?U)\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs and no-break spaces included)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def is_blank(c, markers=()) -> Column:
    """True for null, whitespace-only text, or (after trimming) one of ``markers``."""
    # The match ends at the first character of other text, while trimming walks through all of it.
    return _col(c).isNull() | _col(c).rlike(rf"(?U)^\s*+(?:{'|'.join(map(re.escape, markers))})?\s*+$")


def blank_to_null(c, markers=BLANK_MARKERS) -> Column:
    """Null for blank text or a textual null marker, the value unchanged otherwise."""
    return F.when(is_blank(c, markers), F.lit(None).cast("string")).otherwise(_col(c))


def squash_whitespace(c) -> Column:
    """Turn every run of Unicode whitespace (no-break spaces included) into one space."""
    return F.regexp_replace(_col(c), _WS_RUN, " ")


def label_to_code(c, width: int = 20) -> Column:
    """Upper case, each space to ``_``, first ``width`` characters."""
    return F.substring(F.translate(F.upper(_col(c)), " ", "_"), 1, width)


def short_table_name(c) -> Column:
    """Drop one leading ``F_`` or ``P_`` and a trailing ``_staging``."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"^(F_|P_)", ""), r"_staging$", "")
