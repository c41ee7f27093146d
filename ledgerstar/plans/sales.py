"""The sales star: line-grain wide table, four dimensions and the fact.

Fan-out order.  A line joined to a master key listed twice yields one row per
match; "first row" ties between such copies are broken by the matched
article's and account's ``row_pos``.  The wide table therefore carries three
ordering columns (``_line_pos``, ``_article_pos``, ``_account_pos``) that the
dimensions use and the published table drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions.mapping import map_lookup
from ledgerstar.functions.text import blank_to_null, is_blank, trim_unicode
from ledgerstar.operators.dimensions import UNKNOWN_CODE, UNKNOWN_TEXT, build_dimension, date_dimension
from ledgerstar.operators.joins import resolve_key
from ledgerstar.operators.util import broadcast_small, stored
from ledgerstar.plans import sql_text as _sql
from ledgerstar.plans.staging import stage_doc_lines, stage_lines_flagged
from ledgerstar.sources.tables import read_table

# Family label implied by a sub-family label when the family's own label is blank.
FAMILY_LABEL_BACKFILL = {
    "RESINE COULEE FINITION": "FABR",
    "USINAGE DE PANNEAUX": "FABR",
    "MOULAGE THERMO FINITION": "FABR",
    "NEGOCE ET REPRISE COUPE": "FABR",
    "GAMME CATALOGUE": "ACHA",
    "PANNEAUX BRUTS REVENTE": "NEGO",
}

SALES_WIDE_COLUMNS = (
    ("line_no", "bigint"), ("customer_family", "string"), ("customer_code", "string"),
    ("customer_name", "string"), ("delivery_no", "string"), ("delivery_date", "timestamp_ntz"),
    ("delivery_terms", "string"), ("customer_ref", "string"), ("article_code", "string"),
    ("family_code", "string"), ("order_no", "string"), ("description", "string"),
    ("family_label", "string"), ("subfamily_label", "string"), ("quantity", "decimal(20,6)"),
    ("unit_price", "decimal(20,6)"), ("net_amount", "decimal(20,6)"), ("year", "int"), ("month", "int"),
    ("account_manager", "string"), ("sales_rep", "string"), ("invoice_no", "string"),
    ("invoice_date", "timestamp_ntz"), ("requested_date", "timestamp_ntz"),
    ("acknowledged_date", "timestamp_ntz"), ("drawing_no", "string"),
)
WIDE_ORDER = ("_line_pos", "_article_pos", "_account_pos")

SALES_FACT_COLUMNS = ("line_no", "order_no", "delivery_date", "delivery_no", "quantity", "unit_price",
                      "net_amount", "customer_id", "article_id", "date_id")


def family_label(central, subfamily, mapping=FAMILY_LABEL_BACKFILL):
    """Trimmed family label, or the label implied by the trimmed sub-family when blank."""
    own = F.when(~is_blank(central, ("nan", "None")), trim_unicode(central))
    return F.coalesce(own, map_lookup(trim_unicode(subfamily), mapping))


def sales_wide_ordered(lines: DataFrame, articles: DataFrame, families: DataFrame,
                       accounts: DataFrame, mapping=FAMILY_LABEL_BACKFILL, carry=()) -> DataFrame:
    """Sales wide rows plus the fan-out ordering columns and the backfill flag.

    ``lines`` are staged lines; joins are exact on untrimmed text and null
    keys never match.  ``families`` is a fixed reference table, broadcast.
    ``carry`` names staged line columns passed through unchanged.
    """
    # Master values are cleaned here, once per master row instead of once per line.
    art = articles.select(F.col("ar_ref").alias("_a_ref"), F.col("fa_codefamille").alias("_a_fam"),
                          blank_to_null("fa_codefamille").alias("_family_code"), F.col("row_pos").alias("_article_pos"))
    own_label = F.when(~is_blank("fa_central", ("nan", "None")), trim_unicode("fa_central"))
    label = family_label("fa_central", "fa_intitule", mapping)
    fam = families.select(F.col("fa_codefamille").alias("_f_code"), blank_to_null(label).alias("_family_label"),
                          blank_to_null(trim_unicode("fa_intitule")).alias("_subfamily_label"),
                          (own_label.isNull() & label.isNotNull()).alias("_backfilled"))
    acc = accounts.select(F.col("ct_num").alias("_c_num"), blank_to_null("ct_intitule").alias("_customer_name"),
                          F.col("row_pos").alias("_account_pos"))
    joined = (lines
              .join(art, F.col("ar_ref") == F.col("_a_ref"), "left")
              .join(broadcast_small(fam), F.col("_a_fam") == F.col("_f_code"), "left")
              .join(acc, F.col("ct_num") == F.col("_c_num"), "left"))
    values = {
        "line_no": F.col("dl_no"),
        "customer_family": F.col("_family_code"),
        "customer_code": blank_to_null("ct_num"),
        "customer_name": F.col("_customer_name"),
        "delivery_no": blank_to_null("dl_piecebl"),
        "delivery_date": F.col("dl_datebl"),
        "customer_ref": blank_to_null("ac_refclient"),
        "article_code": blank_to_null("ar_ref"),
        "family_code": F.col("_family_code"),
        "order_no": blank_to_null("do_piece"),
        "description": blank_to_null("dl_design"),
        "family_label": F.col("_family_label"),
        "subfamily_label": F.col("_subfamily_label"),
        "quantity": F.col("dl_qte"),
        "unit_price": F.col("dl_prixunitaire"),
        "net_amount": F.col("dl_montantht"),
        "year": F.year("do_date"),
        "month": F.month("do_date"),
    }
    cols = [(values[n] if n in values else F.lit(None)).cast(t).alias(n) for n, t in SALES_WIDE_COLUMNS]
    return joined.select(*cols, F.col("row_pos").alias("_line_pos"), "_article_pos", "_account_pos",
                         F.coalesce("_backfilled", F.lit(False)).alias("_family_backfilled"), *carry)


def first_lines(lines: DataFrame, *groups: str) -> DataFrame:
    """The lines that come first for their account, or for their account within each of ``groups``.

    A customer's member depends on these lines only, so the others need not
    be joined with master data.  The wide table's order leads with the line's
    position; all lines at an account's first position are kept.
    """
    position = F.coalesce("row_pos", F.lit(-(2 ** 63)))
    firsts = stored(lines.groupBy("ct_num", *groups).agg(F.min(position).alias("_first")).select("_first"), "first-lines")
    return lines.join(firsts, position == F.col("_first"), "left_semi")


def sales_wide(ordered: DataFrame) -> DataFrame:
    """The published 26-column sales table."""
    return ordered.select(*[n for n, _ in SALES_WIDE_COLUMNS])


def sales_family_dim(ordered: DataFrame) -> DataFrame:
    return build_dimension(
        ordered, "family_code", {"family_label": "family_label", "subfamily_label": "subfamily_label"},
        WIDE_ORDER, "family_id",
        {"family_code": UNKNOWN_CODE, "family_label": UNKNOWN_TEXT, "subfamily_label": UNKNOWN_TEXT})


def sales_article_dim(ordered: DataFrame, family_dim: DataFrame) -> DataFrame:
    firsts = build_dimension(
        ordered, "article_code", {"description": "description", "family_code": "_family_code"},
        WIDE_ORDER, "article_id",
        {"article_code": UNKNOWN_CODE, "description": UNKNOWN_TEXT})
    resolved = resolve_key(firsts, family_dim, "_family_code", "family_code", "family_id")
    return resolved.select("article_id", "article_code", "description", "family_id")


def sales_customer_dim(ordered: DataFrame) -> DataFrame:
    dim = build_dimension(
        ordered, "customer_code", {"customer_name": "customer_name"}, WIDE_ORDER, "customer_id",
        {"customer_code": UNKNOWN_CODE, "customer_name": UNKNOWN_TEXT})
    unknown = F.col("customer_id") == 1
    extra = {c: F.when(unknown, F.lit(UNKNOWN_TEXT)) for c in ("customer_family", "account_manager", "sales_rep")}
    return dim.withColumns(extra)


def sales_date_dim(ordered: DataFrame) -> DataFrame:
    return date_dimension(ordered, "delivery_date")


def sales_fact(ordered: DataFrame, customer_dim: DataFrame, article_dim: DataFrame,
               date_dim: DataFrame) -> DataFrame:
    """Line-grain fact: one row per wide row, natural keys replaced by surrogate ids."""
    fact = resolve_key(ordered, customer_dim, "customer_code", "customer_code", "customer_id")
    fact = resolve_key(fact, article_dim, "article_code", "article_code", "article_id")
    fact = resolve_key(fact, date_dim, "delivery_date", "date_key", "date_id")
    return fact.select(*SALES_FACT_COLUMNS)


class SalesStar:
    """The sales star over staged lines and master tables.

    The wide table feeds four dimensions and the fact, so it is written
    once, as Parquet; everything after it reads only the columns it needs.
    For a single dimension, ``materialize=False`` saves that: the dimension
    reads the lines once, and only the columns it needs are cleaned.
    """

    def __init__(self, lines: DataFrame, articles: DataFrame, families: DataFrame, accounts: DataFrame,
                 materialize: bool = True):
        ordered = sales_wide_ordered(lines, articles, families, accounts)
        self.ordered = stored(ordered, "sales-wide") if materialize else ordered
        self._dims: dict[str, DataFrame] = {}

    @property
    def wide(self) -> DataFrame:
        return sales_wide(self.ordered)

    @property
    def family(self) -> DataFrame:
        if "family" not in self._dims:
            self._dims["family"] = sales_family_dim(self.ordered)
        return self._dims["family"]

    @property
    def article(self) -> DataFrame:
        if "article" not in self._dims:
            self._dims["article"] = sales_article_dim(self.ordered, self.family)
        return self._dims["article"]

    @property
    def customer(self) -> DataFrame:
        if "customer" not in self._dims:
            self._dims["customer"] = sales_customer_dim(self.ordered)
        return self._dims["customer"]

    @property
    def date(self) -> DataFrame:
        if "date" not in self._dims:
            self._dims["date"] = sales_date_dim(self.ordered)
        return self._dims["date"]

    @property
    def fact(self) -> DataFrame:
        return sales_fact(self.ordered, self.customer, self.article, self.date)

    def tables(self) -> dict[str, DataFrame]:
        return {"family": self.family, "article": self.article, "customer": self.customer,
                "date": self.date, "fact": self.fact}


def sales_star_from_source(spark: SparkSession, source: str, materialize: bool = True) -> SalesStar:
    lines = stage_doc_lines(read_table(spark, source, "doc_lines"))
    return SalesStar(lines, read_table(spark, source, "articles"), read_table(spark, source, "families"),
                     read_table(spark, source, "accounts"), materialize)


# --- jobs over a folder of extract tables -------------------------------------------------


def sales_wide_job(spark: SparkSession, source: str) -> DataFrame:
    return sales_star_from_source(spark, source).wide


def sales_family_dim_job(spark: SparkSession, source: str) -> DataFrame:
    return sales_star_from_source(spark, source, materialize=False).family


def sales_article_dim_job(spark: SparkSession, source: str) -> DataFrame:
    return sales_star_from_source(spark, source).article


def sales_customer_dim_job(spark: SparkSession, source: str) -> DataFrame:
    return sales_star_from_source(spark, source, materialize=False).customer


def sales_date_dim_job(spark: SparkSession, source: str) -> DataFrame:
    """The dates are those of the staged lines: master data adds none, so none is joined."""
    return sales_date_dim(stage_doc_lines(read_table(spark, source, "doc_lines")).select(F.col("dl_datebl").alias("delivery_date")))


def sales_fact_job(spark: SparkSession, source: str) -> DataFrame:
    return sales_star_from_source(spark, source).fact


def flagged_sales_wide(spark: SparkSession, source: str) -> DataFrame:
    """Sales wide rows with the family-backfill flag, over staged lines with their flags."""
    lines = stage_lines_flagged(read_table(spark, source, "doc_lines"))
    return sales_wide_ordered(lines, read_table(spark, source, "articles"),
                              read_table(spark, source, "families"), read_table(spark, source, "accounts"))


# --- reference SQL (DuckDB, over the extract tables as views) ------------------------------

_ORDER = "lp, ap NULLS FIRST, cp NULLS FIRST"


def _first_rows(key: str, cols: str) -> str:
    return (f"SELECT {key}, {cols}, lp, ap, cp FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY {_ORDER}) AS rn FROM w WHERE {key} IS NOT NULL AND {key} <> 'INC') WHERE rn = 1")


def _label_case() -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in FAMILY_LABEL_BACKFILL.items())
    return f"CASE {_sql.trim('f.fa_intitule')} {cases} END"


def sales_star_ctes(line_filter: str | None = None) -> str:
    """The sales star as DuckDB CTEs (sl, w, fam_dim, art_dim, cust_dim, date_dim, fact)."""
    return f"""WITH {_sql.staged_lines_cte(line_filter)},
w AS (
  SELECT sl.dl_no AS line_no, {_sql.blank_null('a.fa_codefamille')} AS customer_family,
         {_sql.blank_null('sl.ct_num')} AS customer_code, {_sql.blank_null('c.ct_intitule')} AS customer_name,
         {_sql.blank_null('sl.dl_piecebl')} AS delivery_no, sl.dl_datebl AS delivery_date,
         CAST(NULL AS VARCHAR) AS delivery_terms, {_sql.blank_null('sl.ac_refclient')} AS customer_ref,
         {_sql.blank_null('sl.ar_ref')} AS article_code, {_sql.blank_null('a.fa_codefamille')} AS family_code,
         {_sql.blank_null('sl.do_piece')} AS order_no, {_sql.blank_null('sl.dl_design')} AS description,
         {_sql.blank_null(f"COALESCE(CASE WHEN NOT {_sql.blank('f.fa_central', True)} THEN {_sql.trim('f.fa_central')} END, {_label_case()})")} AS family_label,
         {_sql.blank_null(_sql.trim('f.fa_intitule'))} AS subfamily_label,
         sl.dl_qte AS quantity, sl.dl_prixunitaire AS unit_price, sl.dl_montantht AS net_amount,
         CAST(year(sl.do_date) AS INTEGER) AS year, CAST(month(sl.do_date) AS INTEGER) AS month,
         CAST(NULL AS VARCHAR) AS account_manager, CAST(NULL AS VARCHAR) AS sales_rep,
         CAST(NULL AS VARCHAR) AS invoice_no, CAST(NULL AS TIMESTAMP) AS invoice_date,
         CAST(NULL AS TIMESTAMP) AS requested_date, CAST(NULL AS TIMESTAMP) AS acknowledged_date,
         CAST(NULL AS VARCHAR) AS drawing_no,
         sl.row_pos AS lp, a.row_pos AS ap, c.row_pos AS cp
  FROM sl
  LEFT JOIN articles a ON sl.ar_ref = a.ar_ref
  LEFT JOIN families f ON a.fa_codefamille = f.fa_codefamille
  LEFT JOIN accounts c ON sl.ct_num = c.ct_num
),
fam_first AS ({_first_rows('family_code', 'family_label, subfamily_label')}),
fam_dim AS (
  SELECT CAST(1 AS BIGINT) AS family_id, 'INC' AS family_code, 'Inconnu' AS family_label, 'Inconnu' AS subfamily_label
  UNION ALL
  SELECT 1 + row_number() OVER (ORDER BY {_ORDER}, family_code), family_code, family_label, subfamily_label
  FROM fam_first
),
art_first AS ({_first_rows('article_code', 'description, family_code')}),
art_dim AS (
  SELECT CAST(1 AS BIGINT) AS article_id, 'INC' AS article_code, 'Inconnu' AS description, CAST(1 AS BIGINT) AS family_id
  UNION ALL
  SELECT 1 + row_number() OVER (ORDER BY {_ORDER}, article_code), article_code, description,
         COALESCE((SELECT family_id FROM fam_dim d WHERE d.family_code = art_first.family_code), 1)
  FROM art_first
),
cust_first AS ({_first_rows('customer_code', 'customer_name')}),
cust_dim AS (
  SELECT CAST(1 AS BIGINT) AS customer_id, 'INC' AS customer_code, 'Inconnu' AS customer_name,
         'Inconnu' AS customer_family, 'Inconnu' AS account_manager, 'Inconnu' AS sales_rep
  UNION ALL
  SELECT 1 + row_number() OVER (ORDER BY {_ORDER}, customer_code), customer_code, customer_name,
         CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
  FROM cust_first
),
date_dim AS (
  SELECT date_id, date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month,
         CAST(day(date_key) AS INTEGER) AS day
  FROM (
    SELECT CAST(1 AS BIGINT) AS date_id, TIMESTAMP '1900-01-01 00:00:00' AS date_key
    UNION ALL
    SELECT 1 + row_number() OVER (ORDER BY delivery_date), delivery_date
    FROM (SELECT DISTINCT delivery_date FROM w
          WHERE delivery_date IS NOT NULL AND delivery_date <> TIMESTAMP '1900-01-01 00:00:00')
  )
),
fact AS (
  SELECT w.line_no, w.order_no, w.delivery_date, w.delivery_no, w.quantity, w.unit_price, w.net_amount,
         COALESCE(cd.customer_id, 1) AS customer_id, COALESCE(ad.article_id, 1) AS article_id,
         COALESCE(dd.date_id, 1) AS date_id
  FROM w
  LEFT JOIN cust_dim cd ON w.customer_code = cd.customer_code
  LEFT JOIN art_dim ad ON w.article_code = ad.article_code
  LEFT JOIN date_dim dd ON w.delivery_date = dd.date_key
)"""


SALES_STAR_CTES = sales_star_ctes()

SALES_WIDE_SQL = SALES_STAR_CTES + "\nSELECT * EXCLUDE (lp, ap, cp) FROM w"
SALES_FAMILY_DIM_SQL = SALES_STAR_CTES + "\nSELECT * FROM fam_dim"
SALES_ARTICLE_DIM_SQL = SALES_STAR_CTES + "\nSELECT * FROM art_dim"
SALES_CUSTOMER_DIM_SQL = SALES_STAR_CTES + "\nSELECT * FROM cust_dim"
SALES_DATE_DIM_SQL = SALES_STAR_CTES + "\nSELECT * FROM date_dim"
SALES_FACT_SQL = SALES_STAR_CTES + "\nSELECT * FROM fact"
