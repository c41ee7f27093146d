"""Business reports read through the two stars.

Facts join their dimensions by surrogate id (dimensions are small next to
facts, so adaptive execution broadcasts them after measuring) and aggregate
with map-side partial sums; a hot customer adds one partial row per task, not
a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.operators.keys import top_k, top_k_per_group
from ledgerstar.plans.purchases import PURCHASES_STAR_CTES, PurchasesStar, purchases_star_from_source
from ledgerstar.plans.sales import SALES_STAR_CTES, SalesStar, sales_star_from_source

MONEY = "decimal(38,6)"


def _sum(c: str) -> F.Column:
    return F.sum(c).cast(MONEY).alias(c)


def net_sales_by_family_year(star: SalesStar) -> DataFrame:
    fact = star.fact.select("article_id", "date_id", "net_amount")
    art = star.article.select("article_id", "family_id")
    fam = star.family.select("family_id", "family_code")
    dates = star.date.select("date_id", "year")
    joined = fact.join(art, "article_id").join(fam, "family_id").join(dates, "date_id")
    return joined.groupBy("family_code", "year").agg(_sum("net_amount"), F.count(F.lit(1)).alias("lines"))


def monthly_sales_by_customer(star: SalesStar) -> DataFrame:
    fact = star.fact.select("customer_id", "date_id", "quantity", "net_amount")
    joined = (fact.join(star.customer.select("customer_id", "customer_code"), "customer_id")
              .join(star.date.select("date_id", "year", "month"), "date_id"))
    return joined.groupBy("customer_code", "year", "month").agg(
        F.count(F.lit(1)).alias("lines"), _sum("quantity"), _sum("net_amount"))


def top_customers_by_net_sales(star: SalesStar, k: int = 10) -> DataFrame:
    per_customer = (star.fact.where(F.col("customer_id") != 1)
                    .groupBy("customer_id").agg(_sum("net_amount"))
                    .where(F.col("net_amount").isNotNull())
                    .join(star.customer.select("customer_id", "customer_code", "customer_name"), "customer_id"))
    ranked = top_k(per_customer, [F.col("net_amount").desc(), F.col("customer_code").asc()], k)
    return ranked.select("rank", "customer_code", "customer_name", "net_amount")


def article_rank_within_family(star: SalesStar, k: int = 5) -> DataFrame:
    per_article = (star.fact.where(F.col("article_id") != 1)
                   .groupBy("article_id").agg(_sum("net_amount"))
                   .where(F.col("net_amount").isNotNull())
                   .join(star.article.select("article_id", "article_code", "family_id"), "article_id")
                   .join(star.family.select("family_id", "family_code"), "family_id"))
    ranked = top_k_per_group(per_article, "family_code",
                             [F.col("net_amount").desc(), F.col("article_code").asc()], k)
    return ranked.select("family_code", "rank", "article_code", "net_amount")


def purchases_by_supplier_quarter(star: PurchasesStar) -> DataFrame:
    fact = star.fact.select("supplier_id", "date_id", "net_total", "tax_total", "amount_due")
    joined = (fact.join(star.supplier.select("supplier_id", "supplier_code"), "supplier_id")
              .join(star.date.select("date_id", "year", "quarter"), "date_id"))
    return joined.groupBy("supplier_code", "year", "quarter").agg(
        F.count(F.lit(1)).alias("documents"), _sum("net_total"), _sum("tax_total"), _sum("amount_due"))


def purchases_by_shipping_mode(star: PurchasesStar) -> DataFrame:
    per_id = star.fact.groupBy("shipping_id").agg(F.count(F.lit(1)).alias("documents"), _sum("amount_due"))
    return per_id.join(star.shipping, "shipping_id").select(
        "shipping_id", "shipping_code", "shipping_label", "documents", "amount_due")


def shipping_code_collisions(star: PurchasesStar) -> DataFrame:
    """Codes held by two or more shipping members, which a load keyed by code would collapse."""
    return (star.shipping.groupBy("shipping_code")
            .agg(F.count(F.lit(1)).alias("members"), F.sort_array(F.collect_list("shipping_label")).alias("labels"))
            .where(F.col("members") >= 2))


def star_orphan_ids(sales: SalesStar, purchases: PurchasesStar) -> DataFrame:
    """Surrogate ids of facts (and article family ids) missing from their dimension."""
    checks = [
        ("sales_fact.customer_id", sales.fact, "customer_id", sales.customer),
        ("sales_fact.article_id", sales.fact, "article_id", sales.article),
        ("sales_fact.date_id", sales.fact, "date_id", sales.date),
        ("sales_article.family_id", sales.article, "family_id", sales.family),
        ("purchases_fact.date_id", purchases.fact, "date_id", purchases.date),
        ("purchases_fact.supplier_id", purchases.fact, "supplier_id", purchases.supplier),
        ("purchases_fact.article_id", purchases.fact, "article_id", purchases.article),
        ("purchases_fact.shipping_id", purchases.fact, "shipping_id", purchases.shipping),
        ("purchases_article.family_id", purchases.article, "family_id", purchases.family),
    ]
    out = None
    for name, child, col, dim in checks:
        dim_id = [c for c in dim.columns if c.endswith("_id")][0]
        orphans = (child.select(F.col(col).alias("orphan_id"))
                   .join(dim.select(F.col(dim_id).alias("orphan_id")), "orphan_id", "left_anti")
                   .groupBy("orphan_id").agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(name).alias("check_name"), "orphan_id", "rows"))
        out = orphans if out is None else out.unionByName(orphans)
    return out


# --- jobs over a folder of extract tables -------------------------------------------------


def net_sales_by_family_year_job(spark: SparkSession, source: str) -> DataFrame:
    return net_sales_by_family_year(sales_star_from_source(spark, source))


def monthly_sales_by_customer_job(spark: SparkSession, source: str) -> DataFrame:
    return monthly_sales_by_customer(sales_star_from_source(spark, source))


def top_customers_by_net_sales_job(spark: SparkSession, source: str) -> DataFrame:
    return top_customers_by_net_sales(sales_star_from_source(spark, source))


def article_rank_within_family_job(spark: SparkSession, source: str) -> DataFrame:
    return article_rank_within_family(sales_star_from_source(spark, source))


def purchases_by_supplier_quarter_job(spark: SparkSession, source: str) -> DataFrame:
    return purchases_by_supplier_quarter(purchases_star_from_source(spark, source))


def purchases_by_shipping_mode_job(spark: SparkSession, source: str) -> DataFrame:
    return purchases_by_shipping_mode(purchases_star_from_source(spark, source))


def shipping_code_collisions_job(spark: SparkSession, source: str) -> DataFrame:
    return shipping_code_collisions(purchases_star_from_source(spark, source))


def star_orphan_ids_job(spark: SparkSession, source: str) -> DataFrame:
    return star_orphan_ids(sales_star_from_source(spark, source), purchases_star_from_source(spark, source))


# --- reference SQL (DuckDB, over the extract tables as views) ------------------------------

NET_SALES_BY_FAMILY_YEAR_SQL = SALES_STAR_CTES + """
SELECT fd.family_code, dd.year, CAST(SUM(f.net_amount) AS DECIMAL(38,6)) AS net_amount, COUNT(*) AS lines
FROM fact f JOIN art_dim ad ON f.article_id = ad.article_id JOIN fam_dim fd ON ad.family_id = fd.family_id
JOIN date_dim dd ON f.date_id = dd.date_id
GROUP BY fd.family_code, dd.year"""

MONTHLY_SALES_BY_CUSTOMER_SQL = SALES_STAR_CTES + """
SELECT cd.customer_code, dd.year, dd.month, COUNT(*) AS lines, CAST(SUM(f.quantity) AS DECIMAL(38,6)) AS quantity,
       CAST(SUM(f.net_amount) AS DECIMAL(38,6)) AS net_amount
FROM fact f JOIN cust_dim cd ON f.customer_id = cd.customer_id JOIN date_dim dd ON f.date_id = dd.date_id
GROUP BY cd.customer_code, dd.year, dd.month"""

TOP_CUSTOMERS_BY_NET_SALES_SQL = SALES_STAR_CTES + """
SELECT CAST(row_number() OVER (ORDER BY net_amount DESC, customer_code) AS INTEGER) AS rank,
       customer_code, customer_name, net_amount
FROM (
  SELECT cd.customer_code, cd.customer_name, CAST(SUM(f.net_amount) AS DECIMAL(38,6)) AS net_amount
  FROM fact f JOIN cust_dim cd ON f.customer_id = cd.customer_id
  WHERE cd.customer_id <> 1 GROUP BY cd.customer_code, cd.customer_name HAVING SUM(f.net_amount) IS NOT NULL
) ORDER BY net_amount DESC, customer_code LIMIT 10"""

ARTICLE_RANK_WITHIN_FAMILY_SQL = SALES_STAR_CTES + """
SELECT family_code, rank, article_code, net_amount FROM (
  SELECT family_code, article_code, net_amount,
         CAST(row_number() OVER (PARTITION BY family_code ORDER BY net_amount DESC, article_code) AS INTEGER) AS rank
  FROM (
    SELECT fd.family_code, ad.article_code, CAST(SUM(f.net_amount) AS DECIMAL(38,6)) AS net_amount
    FROM fact f JOIN art_dim ad ON f.article_id = ad.article_id JOIN fam_dim fd ON ad.family_id = fd.family_id
    WHERE ad.article_id <> 1 GROUP BY fd.family_code, ad.article_code HAVING SUM(f.net_amount) IS NOT NULL
  )
) WHERE rank <= 5"""

PURCHASES_BY_SUPPLIER_QUARTER_SQL = PURCHASES_STAR_CTES + """
SELECT sd.supplier_code, dd.year, dd.quarter, COUNT(*) AS documents,
       CAST(SUM(f.net_total) AS DECIMAL(38,6)) AS net_total, CAST(SUM(f.tax_total) AS DECIMAL(38,6)) AS tax_total,
       CAST(SUM(f.amount_due) AS DECIMAL(38,6)) AS amount_due
FROM pfact f JOIN sup_dim sd ON f.supplier_id = sd.supplier_id JOIN date_dim dd ON f.date_id = dd.date_id
GROUP BY sd.supplier_code, dd.year, dd.quarter"""

PURCHASES_BY_SHIPPING_MODE_SQL = PURCHASES_STAR_CTES + """
SELECT hd.shipping_id, hd.shipping_code, hd.shipping_label, COUNT(*) AS documents,
       CAST(SUM(f.amount_due) AS DECIMAL(38,6)) AS amount_due
FROM pfact f JOIN ship_dim hd ON f.shipping_id = hd.shipping_id
GROUP BY hd.shipping_id, hd.shipping_code, hd.shipping_label"""

SHIPPING_CODE_COLLISIONS_SQL = PURCHASES_STAR_CTES + """
SELECT shipping_code, COUNT(*) AS members, list_sort(list(shipping_label)) AS labels
FROM ship_dim GROUP BY shipping_code HAVING COUNT(*) >= 2"""

# A correct build has no orphan ids: the expected result is empty.
STAR_ORPHAN_IDS_SQL = """SELECT CAST(NULL AS VARCHAR) AS check_name, CAST(NULL AS BIGINT) AS orphan_id,
       CAST(NULL AS BIGINT) AS rows WHERE false"""
