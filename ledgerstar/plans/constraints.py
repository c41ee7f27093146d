"""Declared keys and column rules of the source tables, checked as queries.

Parquet enforces nothing, so violations come back as rows.  Every check is a
map-side-combined aggregation or an anti join; no check collects values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions.parsing import PLAIN_DECIMAL
from ledgerstar.functions.text import trim_unicode
from ledgerstar.plans import sql_text as _sql
from ledgerstar.sources.tables import read_table

# Declared primary keys of the extracted tables.
PRIMARY_KEYS = (
    ("doc_lines", "dl_no"),
    ("articles", "ar_ref"),
    ("families", "fa_codefamille"),
    ("accounts", "ct_num"),
    ("supplier_articles", "af_reffourniss"),
)

# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("doc_lines", "ar_ref", "articles", "ar_ref"),
    ("doc_lines", "ct_num", "accounts", "ct_num"),
    ("doc_lines", "af_reffourniss", "supplier_articles", "af_reffourniss"),
    ("articles", "fa_codefamille", "families", "fa_codefamille"),
    ("supplier_articles", "ar_ref", "articles", "ar_ref"),
)

# Declared column rules: (table, column, rule).
COLUMN_RULES = (
    ("families", "fa_intitule", "not_null"),
    ("families", "fa_codefamille", "max_length_50"),
    ("families", "fa_central", "max_length_50"),
    ("articles", "ar_ref", "max_length_50"),
    ("doc_lines", "ar_ref", "max_length_50"),
    ("accounts", "ct_num", "max_length_50"),
    ("doc_lines", "ct_num", "max_length_50"),
    ("supplier_articles", "af_reffourniss", "max_length_50"),
    ("families", "fa_intitule", "max_length_255"),
    ("articles", "ar_design", "max_length_255"),
    ("accounts", "ct_intitule", "max_length_255"),
    ("doc_lines", "dl_qte", "decimal_20_6"),
    ("doc_lines", "dl_prixunitaire", "decimal_20_6"),
    ("doc_lines", "dl_montantht", "decimal_20_6"),
)

CONSTRAINT_TABLES = ("doc_lines", "articles", "families", "accounts", "supplier_articles")


def check_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Repeated key values (with their row count) and, if any, one row for null keys."""
    counts = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
    repeated = counts.where(F.col("key_value").isNotNull() & (F.col("occurrences") > 1)).select(
        F.lit(table).alias("table_name"), "key_value", F.lit("repeated").alias("problem"), "occurrences")
    nulls = counts.where(F.col("key_value").isNull()).select(
        F.lit(table).alias("table_name"), "key_value", F.lit("null").alias("problem"), "occurrences")
    return repeated.unionByName(nulls)


def check_foreign_key(child: DataFrame, parent: DataFrame, name: str, child_col: str,
                      parent_col: str) -> DataFrame:
    """Distinct non-null child values without a parent row, with the child rows holding each."""
    parents = (parent.select(F.col(parent_col).cast("string").alias("value")).where(F.col("value").isNotNull())
               .distinct())
    values = (child.select(F.col(child_col).cast("string").alias("value")).where(F.col("value").isNotNull())
              .groupBy("value").agg(F.count(F.lit(1)).alias("child_rows")))
    orphans = values.join(parents, "value", "left_anti")
    return orphans.select(F.lit(name).alias("foreign_key"), "value", "child_rows")


def _rule_violation(col: str, rule: str) -> F.Column:
    c = F.col(col)
    if rule == "not_null":
        return c.isNull()
    if rule.startswith("max_length_"):
        return F.length(c) > int(rule.rsplit("_", 1)[1])
    if rule == "decimal_20_6":
        t = trim_unicode(c)
        integer_digits = F.regexp_replace(F.regexp_extract(t, r"^[+-]?([0-9]*)", 1), "^0+", "")
        return c.isNotNull() & t.rlike(PLAIN_DECIMAL) & (F.length(integer_digits) > 14)
    raise ValueError(f"unknown rule {rule}")


def check_columns(tables: dict[str, DataFrame], rules=COLUMN_RULES) -> DataFrame:
    """Violation counts per table, column and rule (0 included); one scan per table."""
    parts = []
    for table in dict.fromkeys(t for t, _, _ in rules):
        mine = [(c, r) for t, c, r in rules if t == table]
        aggs = [F.count_if(_rule_violation(c, r)).alias(f"v{i}") for i, (c, r) in enumerate(mine)]
        counted = tables[table].agg(*aggs)
        stack = ", ".join(f"'{c}', '{r}', v{i}" for i, (c, r) in enumerate(mine))
        parts.append(counted.selectExpr(
            f"'{table}' AS table_name", f"stack({len(mine)}, {stack}) AS (column_name, rule, violations)"))
    return reduce(DataFrame.unionByName, parts).withColumn("violations", F.col("violations").cast("bigint"))


def check_primary_keys(tables: dict[str, DataFrame], keys=PRIMARY_KEYS) -> DataFrame:
    return reduce(DataFrame.unionByName, [check_primary_key(tables[t], t, k) for t, k in keys])


def check_foreign_keys(tables: dict[str, DataFrame], keys=FOREIGN_KEYS) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        check_foreign_key(tables[ct], tables[pt], f"{ct}.{cc}", cc, pc) for ct, cc, pt, pc in keys])


def _tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, source, t) for t in CONSTRAINT_TABLES}


def check_primary_keys_job(spark: SparkSession, source: str) -> DataFrame:
    return check_primary_keys(_tables(spark, source))


def check_foreign_keys_job(spark: SparkSession, source: str) -> DataFrame:
    return check_foreign_keys(_tables(spark, source))


def check_column_rules_job(spark: SparkSession, source: str) -> DataFrame:
    return check_columns(_tables(spark, source))


# --- reference SQL (DuckDB, over the extract tables as views) ------------------------------

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value,
       CASE WHEN {k} IS NULL THEN 'null' ELSE 'repeated' END AS problem, COUNT(*) AS occurrences
FROM {t} GROUP BY {k} HAVING {k} IS NULL OR COUNT(*) > 1""" for t, k in PRIMARY_KEYS)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{ct}.{cc}' AS foreign_key, CAST({cc} AS VARCHAR) AS value, COUNT(*) AS child_rows
FROM {ct} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL)
GROUP BY {cc}""" for ct, cc, pt, pc in FOREIGN_KEYS)


def _rule_sql(table: str, col: str, rule: str) -> str:
    if rule == "not_null":
        cond = f"{col} IS NULL"
    elif rule.startswith("max_length_"):
        cond = f"length({col}) > {int(rule.rsplit('_', 1)[1])}"
    else:
        t = _sql.trim(col)
        cond = (f"{col} IS NOT NULL AND regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') AND "
                f"length(ltrim(regexp_extract({t}, '^[+-]?([0-9]*)', 1), '0')) > 14")
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{rule}' AS rule, "
            f"COUNT(*) FILTER (WHERE {cond}) AS violations FROM {table}")


CHECK_COLUMN_RULES_SQL = "\nUNION ALL\n".join(_rule_sql(t, c, r) for t, c, r in COLUMN_RULES)
