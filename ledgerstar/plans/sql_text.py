"""DuckDB SQL fragments restating the column rules, for the reference SQL of the jobs.

The reference SQL of a job states its result independently of the Spark code,
over the extract tables registered as views under their own names.
"""

from __future__ import annotations

# Unicode whitespace: ASCII \s, separators (\pZ, no-break space included), VT and NEL.
_WS = r"[\s\pZ\x{0B}\x{85}]"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def squash(x: str) -> str:
    return f"regexp_replace({x}, '{_WS}+', ' ', 'g')"


def blank(x: str, markers: bool = False) -> str:
    extra = ", 'nan', 'None'" if markers else ""
    return f"({x} IS NULL OR {trim(x)} IN (''{extra}))"


def blank_null(x: str) -> str:
    """Null for blank text or a textual null marker."""
    return f"(CASE WHEN {blank(x, True)} THEN NULL ELSE {x} END)"


def dec(x: str, precision: int = 20, scale: int = 6) -> str:
    t = trim(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DECIMAL({precision},{scale})) END)")


def whole(x: str) -> str:
    d = dec(x, 38, 6)
    return (f"(CASE WHEN {d} = floor({d}) THEN CAST(CAST(floor({d}) AS DECIMAL(38,0)) AS VARCHAR) END)")


def ts(x: str) -> str:
    t = trim(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END)")


DELIVERY_NOTE_RE2 = r"(?i)LIVREES?\s+PAR\s+BL\s*(N°?|N)?\s*(\d+)"


def staged_lines_cte(extra_where: str | None = None) -> str:
    """Staged lines: reference filter, typed dates and numbers, recovered delivery numbers.

    ``extra_where`` restricts the raw lines further (a condition on raw columns).
    """
    return f"""sl AS (
  SELECT dl_no, do_piece, do_ref, {ts('do_date')} AS do_date, ct_num, ar_ref, ac_refclient, af_reffourniss,
         dl_design,
         COALESCE({whole('dl_piecebl')},
                  NULLIF(regexp_extract({squash('dl_design')}, '{DELIVERY_NOTE_RE2}', 2), '')) AS dl_piecebl,
         {whole('dl_piecebc')} AS dl_piecebc, {ts('dl_datebl')} AS dl_datebl, {ts('dl_datebc')} AS dl_datebc,
         {ts('dl_datepl')} AS dl_datepl, {dec('dl_qte')} AS dl_qte, {dec('dl_qtebc')} AS dl_qtebc,
         {dec('dl_prixunitaire')} AS dl_prixunitaire, {dec('dl_montantht')} AS dl_montantht,
         extracted_at, row_pos
  FROM doc_lines
  WHERE NOT ({blank('ac_refclient')} AND {blank('af_reffourniss')}){f" AND ({extra_where})" if extra_where else ""}
)"""


def staged_headers_cte() -> str:
    money = ", ".join(f"{dec(c)} AS {c}" for c in
                      ("fnt_totalht", "fnt_totalhtnet", "fnt_montanttotaltaxes", "fnt_totalttc", "fnt_netapayer"))
    return f"""sh AS (
  SELECT do_piece, do_ref, {ts('do_date')} AS do_date, {ts('do_datelivr')} AS do_datelivr, ct_numpayeur,
         int_catcompta, int_expedit, {money}, extracted_at, row_pos
  FROM doc_headers
)"""
