"""The purchases star: document-grain wide table, five dimensions and the fact.

A purchase document is a header whose accounting category starts with the
word "Achats".  It takes its supplier from the first account paying under the
same payer number and its article and quantity from its first line.  Picking
"first" rows is done with map-side-combined ``min_by`` aggregations, so a
document with thousands of lines or a hot payer costs one partial row per
task, and only one line per document ever meets the article join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions.text import blank_to_null, is_blank, label_to_code, trim_unicode
from ledgerstar.operators.dimensions import UNKNOWN_CODE, UNKNOWN_TEXT, build_dimension, date_dimension
from ledgerstar.operators.joins import enrich, lookup_first, resolve_key
from ledgerstar.operators.keys import keep_first
from ledgerstar.operators.predicates import starts_with_word
from ledgerstar.operators.util import broadcast_small, stored
from ledgerstar.plans import sql_text as _sql
from ledgerstar.plans.staging import latest_line_versions, stage_doc_headers, stage_doc_lines
from ledgerstar.sources.tables import read_table

PURCHASE_CATEGORY_WORD = "Achats"

# Account fields copied to the supplier, in output order.
SUPPLIER_FIELDS = (
    ("ct_intitule", "supplier_name"), ("ct_contact", "contact"), ("ct_adresse", "address"),
    ("ct_complement", "address_extra"), ("ct_codepostal", "postcode"), ("ct_ville", "city"),
    ("ct_telephone", "phone"), ("ct_telecopie", "fax"),
)

PURCHASES_WIDE_COLUMNS = (
    ("purchase_ref", "string"), ("supplier_code", "string"), ("purchase_date", "timestamp_ntz"),
    ("order_no", "string"), ("quantity", "decimal(20,6)"), ("tax_total", "decimal(20,6)"),
    ("net_total", "decimal(20,6)"), ("gross_total", "decimal(20,6)"), ("amount_due", "decimal(20,6)"),
    ("shipping_label", "string"), *[(o, "string") for _, o in SUPPLIER_FIELDS],
    ("article_code", "string"), ("description", "string"), ("family_code", "string"),
    ("family_label", "string"), ("subfamily_label", "string"), ("year", "int"), ("month", "int"),
)

PURCHASES_FACT_COLUMNS = ("date_id", "supplier_id", "article_id", "shipping_id", "purchase_ref", "order_no",
                          "quantity", "tax_total", "net_total", "gross_total", "amount_due")

SHIPPING_UNKNOWN_CODE = "INCONNU"


def purchase_headers(staged_headers: DataFrame) -> DataFrame:
    """Purchase headers, one per trimmed document number (the first by ``row_pos``)."""
    selected = (staged_headers.where(starts_with_word("int_catcompta", PURCHASE_CATEGORY_WORD))
                .withColumn("do_piece", trim_unicode("do_piece")))
    return keep_first(selected, "do_piece", "row_pos")


def purchases_wide_ordered(headers: DataFrame, lines: DataFrame, articles: DataFrame, families: DataFrame,
                           accounts: DataFrame) -> DataFrame:
    """Purchases wide rows plus ``_header_pos``, the row_pos of the kept header."""
    heads = purchase_headers(headers)
    supplier_cols = {c: f"_s_{c}" for c, _ in SUPPLIER_FIELDS}
    with_supplier = lookup_first(heads, accounts, "ct_numpayeur", "ct_numpayeur", "row_pos", supplier_cols)

    doc_lines = lines.select(trim_unicode("do_piece").alias("_l_piece"), "row_pos", "ar_ref", "dl_design", "dl_qte")
    first_line = keep_first(doc_lines.where(F.col("_l_piece").isNotNull()), "_l_piece", "row_pos")
    first_line = lookup_first(first_line, articles, "ar_ref", "ar_ref", "row_pos", {"fa_codefamille": "_l_fam"})
    first_line = enrich(first_line, broadcast_small(families), "_l_fam", "fa_codefamille",
                        {"fa_central": "_l_central", "fa_intitule": "_l_intitule"})
    first_line = first_line.select("_l_piece", F.col("ar_ref").alias("_l_ref"), F.col("dl_design").alias("_l_design"),
                                   F.col("dl_qte").alias("_l_qte"), "_l_fam", "_l_central", "_l_intitule")
    joined = with_supplier.join(first_line, F.col("do_piece") == F.col("_l_piece"), "left")
    values = {
        "purchase_ref": blank_to_null("do_ref"),
        "supplier_code": blank_to_null("ct_numpayeur"),
        "purchase_date": F.col("do_date"),
        "order_no": blank_to_null("do_piece"),
        "quantity": F.col("_l_qte"),
        "tax_total": F.col("fnt_montanttotaltaxes"),
        "net_total": F.col("fnt_totalhtnet"),
        "gross_total": F.col("fnt_totalttc"),
        "amount_due": F.col("fnt_netapayer"),
        "shipping_label": blank_to_null("int_expedit"),
        **{o: blank_to_null(f"_s_{c}") for c, o in SUPPLIER_FIELDS},
        "article_code": blank_to_null("_l_ref"),
        "description": blank_to_null("_l_design"),
        "family_code": blank_to_null("_l_fam"),
        "family_label": blank_to_null("_l_central"),
        "subfamily_label": blank_to_null("_l_intitule"),
        "year": F.year("do_date"),
        "month": F.month("do_date"),
    }
    cols = [values[n].cast(t).alias(n) for n, t in PURCHASES_WIDE_COLUMNS]
    return joined.select(*cols, F.col("row_pos").alias("_header_pos"))


def purchases_wide(ordered: DataFrame) -> DataFrame:
    return ordered.select(*[n for n, _ in PURCHASES_WIDE_COLUMNS])


ORDER = ("_header_pos",)


def purchases_family_dim(ordered: DataFrame) -> DataFrame:
    return build_dimension(
        ordered, "family_code", {"family_label": "family_label", "subfamily_label": "subfamily_label"},
        ORDER, "family_id",
        {"family_code": UNKNOWN_CODE, "family_label": UNKNOWN_TEXT, "subfamily_label": UNKNOWN_TEXT})


def purchases_article_dim(ordered: DataFrame, family_dim: DataFrame) -> DataFrame:
    firsts = build_dimension(
        ordered, "article_code", {"description": "description", "family_code": "_family_code"},
        ORDER, "article_id", {"article_code": UNKNOWN_CODE, "description": UNKNOWN_TEXT})
    resolved = resolve_key(firsts, family_dim, "_family_code", "family_code", "family_id")
    return resolved.select("article_id", "article_code", "description", "family_id")


def supplier_dim(ordered: DataFrame) -> DataFrame:
    unknown = {"supplier_code": UNKNOWN_CODE, "supplier_name": UNKNOWN_TEXT, "contact": UNKNOWN_TEXT,
               "address": UNKNOWN_TEXT, "address_extra": "", "postcode": "", "city": UNKNOWN_TEXT,
               "phone": "", "fax": ""}
    return build_dimension(ordered, "supplier_code", {o: o for _, o in SUPPLIER_FIELDS}, ORDER, "supplier_id",
                           unknown)


def purchases_date_dim(ordered: DataFrame) -> DataFrame:
    return date_dimension(ordered, "purchase_date", quarter=True)


def shipping_dim(ordered: DataFrame) -> DataFrame:
    """Distinct exact shipping labels with a derived code; labels sharing a code stay separate."""
    dim = build_dimension(ordered, "shipping_label", {}, ORDER, "shipping_id",
                          {"shipping_label": UNKNOWN_TEXT})
    code = F.when(F.col("shipping_id") == 1, F.lit(SHIPPING_UNKNOWN_CODE)).otherwise(label_to_code("shipping_label"))
    return dim.select("shipping_id", code.alias("shipping_code"), "shipping_label")


def purchases_fact(ordered: DataFrame, date_dim: DataFrame, supplier: DataFrame, article_dim: DataFrame,
                   shipping: DataFrame) -> DataFrame:
    fact = resolve_key(ordered, date_dim, "purchase_date", "date_key", "date_id")
    fact = resolve_key(fact, supplier, "supplier_code", "supplier_code", "supplier_id")
    fact = resolve_key(fact, article_dim, "article_code", "article_code", "article_id")
    fact = resolve_key(fact, shipping, "shipping_label", "shipping_label", "shipping_id")
    return fact.select(*PURCHASES_FACT_COLUMNS)


def purchases_line_fact(lines: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per line of a purchase document, with the ids and the net total of the document.

    ``lines`` has one staged row per line number, ``fact`` one row per
    document.  Lines meet their document by its trimmed number; lines without
    a number belong to none.
    """
    heads = fact.select("order_no", "date_id", "supplier_id", "shipping_id", F.col("net_total").alias("header_net_total"))
    numbered = lines.withColumn("order_no", trim_unicode("do_piece")).where(~is_blank("order_no"))
    return numbered.join(heads, "order_no").select(
        F.col("dl_no").alias("line_no"), "order_no", "date_id", "supplier_id", "shipping_id", F.col("ar_ref").alias("article_code"),
        F.col("dl_qte").alias("quantity"), F.col("dl_prixunitaire").alias("unit_price"), F.col("dl_montantht").alias("net_amount"),
        "header_net_total")


class PurchasesStar:
    """The purchases star over staged headers and lines and master tables.

    The wide table (one row per purchase document) feeds five dimensions and
    the fact, so it is written once, as Parquet; everything after it reads only the
    columns it needs.
    """

    def __init__(self, headers, lines, articles, families, accounts, materialize: bool = True):
        ordered = purchases_wide_ordered(headers, lines, articles, families, accounts)
        self.ordered = stored(ordered, "purchases-wide") if materialize else ordered
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, make):
        if name not in self._cache:
            self._cache[name] = make()
        return self._cache[name]

    @property
    def wide(self):
        return purchases_wide(self.ordered)

    @property
    def family(self):
        return self._get("family", lambda: purchases_family_dim(self.ordered))

    @property
    def article(self):
        return self._get("article", lambda: purchases_article_dim(self.ordered, self.family))

    @property
    def supplier(self):
        return self._get("supplier", lambda: supplier_dim(self.ordered))

    @property
    def date(self):
        return self._get("date", lambda: purchases_date_dim(self.ordered))

    @property
    def shipping(self):
        return self._get("shipping", lambda: shipping_dim(self.ordered))

    @property
    def fact(self):
        return purchases_fact(self.ordered, self.date, self.supplier, self.article, self.shipping)

    def tables(self) -> dict[str, DataFrame]:
        return {"family": self.family, "article": self.article, "supplier": self.supplier,
                "date": self.date, "shipping": self.shipping, "fact": self.fact}


def purchases_star_from_source(spark: SparkSession, source: str) -> PurchasesStar:
    return PurchasesStar(stage_doc_headers(read_table(spark, source, "doc_headers")),
                         stage_doc_lines(read_table(spark, source, "doc_lines")),
                         read_table(spark, source, "articles"), read_table(spark, source, "families"),
                         read_table(spark, source, "accounts"))


# --- jobs over a folder of extract tables -------------------------------------------------


def purchases_wide_job(spark: SparkSession, source: str) -> DataFrame:
    return purchases_star_from_source(spark, source).wide


def purchases_family_dim_job(spark: SparkSession, source: str) -> DataFrame:
    return purchases_star_from_source(spark, source).family


def purchases_article_dim_job(spark: SparkSession, source: str) -> DataFrame:
    return purchases_star_from_source(spark, source).article


def supplier_dim_job(spark: SparkSession, source: str) -> DataFrame:
    return purchases_star_from_source(spark, source).supplier


def purchases_date_dim_job(spark: SparkSession, source: str) -> DataFrame:
    return purchases_star_from_source(spark, source).date


def shipping_dim_job(spark: SparkSession, source: str) -> DataFrame:
    return purchases_star_from_source(spark, source).shipping


def purchases_fact_job(spark: SparkSession, source: str) -> DataFrame:
    return purchases_star_from_source(spark, source).fact


def purchases_line_fact_job(spark: SparkSession, source: str) -> DataFrame:
    """Write the line fact and return it."""
    lines = latest_line_versions(stage_doc_lines(read_table(spark, source, "doc_lines")),
                                 ["do_piece", "ar_ref", "dl_qte", "dl_prixunitaire", "dl_montantht"])
    return stored(purchases_line_fact(lines, purchases_star_from_source(spark, source).fact), "purchases-line-fact")


# --- reference SQL (DuckDB, over the extract tables as views) ------------------------------


def _first(key: str, cols: str) -> str:
    return (f"SELECT {key}, {cols}, hp FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY hp) AS rn "
            f"FROM pw WHERE {key} IS NOT NULL AND {key} <> 'INC') WHERE rn = 1")


_BN = _sql.blank_null
_SUPPLIER_SQL = ", ".join(f"{_BN('s.' + c)} AS {o}" for c, o in SUPPLIER_FIELDS)

PURCHASES_STAR_CTES = f"""WITH {_sql.staged_lines_cte()}, {_sql.staged_headers_cte()},
heads AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE ({_sql.trim('do_piece')} AS do_piece),
           row_number() OVER (PARTITION BY {_sql.trim('do_piece')} ORDER BY row_pos) AS rn
    FROM sh WHERE regexp_matches(int_catcompta, '^(?i)Achats\\b')
  ) WHERE rn = 1
),
acc_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ct_numpayeur ORDER BY row_pos) AS rn
    FROM accounts WHERE ct_numpayeur IS NOT NULL) WHERE rn = 1
),
line_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {_sql.trim('sl.do_piece')} AS piece, sl.ar_ref, sl.dl_design, sl.dl_qte, a.fa_codefamille,
           f.fa_central, f.fa_intitule,
           row_number() OVER (PARTITION BY {_sql.trim('sl.do_piece')} ORDER BY sl.row_pos, a.row_pos NULLS FIRST) AS rn
    FROM sl LEFT JOIN articles a ON sl.ar_ref = a.ar_ref
    LEFT JOIN families f ON a.fa_codefamille = f.fa_codefamille
    WHERE sl.do_piece IS NOT NULL
  ) WHERE rn = 1
),
pw AS (
  SELECT {_BN('h.do_ref')} AS purchase_ref, {_BN('h.ct_numpayeur')} AS supplier_code, h.do_date AS purchase_date,
         {_BN('h.do_piece')} AS order_no, l.dl_qte AS quantity, h.fnt_montanttotaltaxes AS tax_total,
         h.fnt_totalhtnet AS net_total, h.fnt_totalttc AS gross_total, h.fnt_netapayer AS amount_due,
         {_BN('h.int_expedit')} AS shipping_label, {_SUPPLIER_SQL},
         {_BN('l.ar_ref')} AS article_code, {_BN('l.dl_design')} AS description,
         {_BN('l.fa_codefamille')} AS family_code, {_BN('l.fa_central')} AS family_label,
         {_BN('l.fa_intitule')} AS subfamily_label,
         CAST(year(h.do_date) AS INTEGER) AS year, CAST(month(h.do_date) AS INTEGER) AS month,
         h.row_pos AS hp
  FROM heads h
  LEFT JOIN acc_first s ON h.ct_numpayeur = s.ct_numpayeur
  LEFT JOIN line_first l ON h.do_piece = l.piece
),
fam_first AS ({_first('family_code', 'family_label, subfamily_label')}),
fam_dim AS (
  SELECT CAST(1 AS BIGINT) AS family_id, 'INC' AS family_code, 'Inconnu' AS family_label, 'Inconnu' AS subfamily_label
  UNION ALL
  SELECT 1 + row_number() OVER (ORDER BY hp, family_code), family_code, family_label, subfamily_label FROM fam_first
),
art_first AS ({_first('article_code', 'description, family_code')}),
art_dim AS (
  SELECT CAST(1 AS BIGINT) AS article_id, 'INC' AS article_code, 'Inconnu' AS description, CAST(1 AS BIGINT) AS family_id
  UNION ALL
  SELECT 1 + row_number() OVER (ORDER BY hp, article_code), article_code, description,
         COALESCE((SELECT family_id FROM fam_dim d WHERE d.family_code = art_first.family_code), 1)
  FROM art_first
),
sup_first AS ({_first('supplier_code', ', '.join(o for _, o in SUPPLIER_FIELDS))}),
sup_dim AS (
  SELECT CAST(1 AS BIGINT) AS supplier_id, 'INC' AS supplier_code, 'Inconnu' AS supplier_name, 'Inconnu' AS contact,
         'Inconnu' AS address, '' AS address_extra, '' AS postcode, 'Inconnu' AS city, '' AS phone, '' AS fax
  UNION ALL
  SELECT 1 + row_number() OVER (ORDER BY hp, supplier_code), supplier_code,
         {', '.join(o for _, o in SUPPLIER_FIELDS)}
  FROM sup_first
),
date_dim AS (
  SELECT date_id, date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month,
         CAST(day(date_key) AS INTEGER) AS day, CAST(quarter(date_key) AS INTEGER) AS quarter
  FROM (
    SELECT CAST(1 AS BIGINT) AS date_id, TIMESTAMP '1900-01-01 00:00:00' AS date_key
    UNION ALL
    SELECT 1 + row_number() OVER (ORDER BY purchase_date), purchase_date
    FROM (SELECT DISTINCT purchase_date FROM pw
          WHERE purchase_date IS NOT NULL AND purchase_date <> TIMESTAMP '1900-01-01 00:00:00')
  )
),
ship_first AS (
  SELECT shipping_label, hp FROM (
    SELECT *, row_number() OVER (PARTITION BY shipping_label ORDER BY hp) AS rn
    FROM pw WHERE shipping_label IS NOT NULL AND shipping_label <> 'Inconnu') WHERE rn = 1
),
ship_dim AS (
  SELECT CAST(1 AS BIGINT) AS shipping_id, 'INCONNU' AS shipping_code, 'Inconnu' AS shipping_label
  UNION ALL
  SELECT 1 + row_number() OVER (ORDER BY hp, shipping_label),
         substr(replace(upper(shipping_label), ' ', '_'), 1, 20), shipping_label
  FROM ship_first
),
pfact AS (
  SELECT COALESCE(dd.date_id, 1) AS date_id, COALESCE(sd.supplier_id, 1) AS supplier_id,
         COALESCE(ad.article_id, 1) AS article_id, COALESCE(hd.shipping_id, 1) AS shipping_id,
         pw.purchase_ref, pw.order_no, pw.quantity, pw.tax_total, pw.net_total, pw.gross_total, pw.amount_due
  FROM pw
  LEFT JOIN date_dim dd ON pw.purchase_date = dd.date_key
  LEFT JOIN sup_dim sd ON pw.supplier_code = sd.supplier_code
  LEFT JOIN art_dim ad ON pw.article_code = ad.article_code
  LEFT JOIN ship_dim hd ON pw.shipping_label = hd.shipping_label
)"""

PURCHASES_WIDE_SQL = PURCHASES_STAR_CTES + "\nSELECT * EXCLUDE (hp) FROM pw"
PURCHASES_FAMILY_DIM_SQL = PURCHASES_STAR_CTES + "\nSELECT * FROM fam_dim"
PURCHASES_ARTICLE_DIM_SQL = PURCHASES_STAR_CTES + "\nSELECT * FROM art_dim"
SUPPLIER_DIM_SQL = PURCHASES_STAR_CTES + "\nSELECT * FROM sup_dim"
PURCHASES_DATE_DIM_SQL = PURCHASES_STAR_CTES + "\nSELECT * FROM date_dim"
SHIPPING_DIM_SQL = PURCHASES_STAR_CTES + "\nSELECT * FROM ship_dim"
PURCHASES_FACT_SQL = PURCHASES_STAR_CTES + "\nSELECT * FROM pfact"

PURCHASES_LINE_FACT_SQL = PURCHASES_STAR_CTES + f""",
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dl_no ORDER BY extracted_at DESC, row_pos DESC) AS rn FROM sl) WHERE rn = 1)
SELECT l.dl_no AS line_no, f.order_no, f.date_id, f.supplier_id, f.shipping_id, l.ar_ref AS article_code, l.dl_qte AS quantity,
       l.dl_prixunitaire AS unit_price, l.dl_montantht AS net_amount, f.net_total AS header_net_total
FROM latest l JOIN pfact f ON {_sql.trim('l.do_piece')} = f.order_no"""
