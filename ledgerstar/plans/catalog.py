"""Source-database catalog: column listings, table search, classification and the schema graph.

The catalog (header listings of every source table) and the table census are
metadata of fixed size, yet every step is still a DataFrame query: keyword
votes are column expressions, edges a self-join on column name, join paths a
bounded level-by-level expansion and components a label propagation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.functions.text import trim_unicode
from ledgerstar.operators.graph import connected_components
from ledgerstar.operators.util import broadcast_small
from ledgerstar.plans.profiling import size_class
from ledgerstar.session import ensure_checkpoint_dir, join_path, run_workspace
from ledgerstar.sources.tables import read_table

# Business groups of source tables, by lower-cased table name, in report order.
TABLE_GROUPS = (
    ("articles", ("f_article", "f_artclient", "f_artfourniss", "f_artgamme", "f_artprix", "f_artstock",
                  "f_artstockempl", "f_artcompo")),
    ("clients", ("p_tiers", "f_famclient", "f_artclient")),
    ("commandes", ("f_docentete", "f_docligne", "f_docligneempl", "f_docregl", "f_piece", "p_cmddetail")),
    ("prix", ("f_artprix", "f_tarif", "f_tarifcond", "f_tarifqte", "f_tarifremise")),
    ("quantité", ("f_docligne", "f_artstock", "f_artstockempl", "f_artcompo")),
    ("chiffre", ("f_docentete", "f_docligne", "f_caisse")),
)

# Fixed business family of some tables, by upper-cased name.
FAMILY_OVERRIDES = {
    "F_DOCLIGNE": "commandes",
    "F_DOCENTETE": "commandes",
    "F_ARTFOURNISS": "achats",
    "F_ARTCLIENT": "ventes",
}

# Business families and the keywords that vote for them, in family order.
FAMILY_KEYWORDS = (
    ("articles", ("ar_ref", "libelle", "designation", "prix", "gamme")),
    ("clients", ("ct_num", "nom", "raison", "adresse")),
    ("commandes", ("dl_no", "doc_no", "commande", "date", "quantite")),
    ("prix", ("prix", "tarif", "remise")),
    ("chiffre", ("montant", "ca", "tva")),
    ("quantite", ("quantite", "stock", "unite")),
    ("fournisseurs", ("af_reffourniss", "codefourniss")),
    ("logistique", ("lotserie", "lotfinfo", "lotfimo", "lotfdlc")),
    ("production", ("fo_codeprod", "fo_dateprod")),
    ("stockage", ("st_codestock", "st_emplacement")),
    ("livraison", ("f_li_no", "f_li_date")),
    ("qualité", ("qual_code", "qual_statut")),
)
DEFAULT_FAMILY = "autres"

# Shared columns that label an edge first, in priority order.
PRIORITY_COLUMNS = ("ar_ref", "fa_codefamille", "ct_num", "dl_no", "af_reffourniss")

# Traversal priority of a table's family (lower first); unlisted families sort last.
FAMILY_PRIORITY = {
    "commandes": 0, "achats": 0, "ventes": 0,
    "articles": 1, "clients": 1,
    "prix": 2, "chiffre": 2,
    "quantite": 3,
    "logistique": 4, "production": 4, "stockage": 4, "livraison": 4, "qualité": 4,
    "autres": 5,
    "fournisseurs": 14,
}
UNLISTED_FAMILY_PRIORITY = 99


def column_catalog(schema_columns: DataFrame) -> DataFrame:
    """Trimmed column names per table, blank lines dropped, positions renumbered from 1."""
    cleaned = (schema_columns.select("table_name", F.col("position").alias("_orig"),
                                     trim_unicode("column_name").alias("column_name"))
               .where(F.col("column_name") != ""))
    w = Window.partitionBy("table_name").orderBy("_orig")
    return cleaned.select("table_name", F.row_number().over(w).cast("int").alias("position"), "column_name")


def catalog_from_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """The column catalog of DataFrames: their column names in schema order, positions from 1."""
    # Schemas are metadata: one row per column of the given tables.
    rows = [(name, i + 1, col) for name, df in tables.items() for i, col in enumerate(df.columns)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string")


def significant_catalog(catalog: DataFrame, census: DataFrame, min_rows: int = 100) -> DataFrame:
    """Catalog rows of tables with more than ``min_rows`` rows, names lower-cased."""
    big = census.where(F.col("row_count") > min_rows).select("table_name")
    return catalog.join(big, "table_name", "left_semi").select(
        "table_name", "position", F.lower("column_name").alias("column_name"))


def search_columns(catalog: DataFrame, census: DataFrame, keyword: str, groups=TABLE_GROUPS) -> DataFrame:
    """Tables having a column whose name contains ``keyword`` (any case), with size class and groups."""
    hits = catalog.where(F.lower("column_name").contains(keyword.lower()))
    per_table = hits.groupBy("table_name").agg(
        F.sort_array(F.collect_list(F.struct("position", "column_name"))).alias("_m"))
    sized = per_table.join(census.select("table_name", "row_count"), "table_name", "left")
    lower = F.lower("table_name")
    group_list = F.filter(F.array(*[F.when(lower.isin(list(members)), F.lit(g)) for g, members in groups]),
                          lambda x: x.isNotNull())
    size = F.when(F.col("row_count").isNull(), F.lit("1-10")).otherwise(size_class("row_count"))
    return sized.select("table_name", size.alias("size_class"), group_list.alias("groups"),
                        F.transform("_m", lambda s: s["column_name"]).alias("matches"))


def classify_tables(significant: DataFrame, keywords=FAMILY_KEYWORDS, overrides=FAMILY_OVERRIDES) -> DataFrame:
    """One business family per table: a fixed override, else the family with most keyword votes."""
    votes = F.array(*[
        F.when(F.exists(F.array(*[F.lit(k) for k in words]), lambda k: F.col("column_name").contains(k)),
               F.struct(F.lit(i).alias("order"), F.lit(family).alias("family")))
        for i, (family, words) in enumerate(keywords)])
    voted = (significant.select("table_name", "position", F.explode(F.filter(votes, lambda v: v.isNotNull())).alias("v"))
             .select("table_name", "position", "v.order", "v.family"))
    tally = voted.groupBy("table_name", "family", "order").agg(
        F.count(F.lit(1)).alias("votes"), F.min("position").alias("first_vote"))
    winner = tally.groupBy("table_name").agg(
        F.max_by("family", F.struct("votes", -F.col("first_vote"), -F.col("order"))).alias("voted"))
    tables = significant.select("table_name").distinct()
    override = F.coalesce(*[F.when(F.upper("table_name") == F.lit(t), F.lit(f)) for t, f in overrides.items()]) \
        if overrides else F.lit(None)
    out = tables.join(winner, "table_name", "left")
    return out.select("table_name", F.coalesce(override, "voted", F.lit(DEFAULT_FAMILY)).alias("family"))


def _column_priority(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    expr = F.lit(len(PRIORITY_COLUMNS))
    for i, name in reversed(list(enumerate(PRIORITY_COLUMNS))):
        expr = F.when(col == F.lit(name), F.lit(i)).otherwise(expr)
    return expr


def shared_column_edges(significant: DataFrame) -> DataFrame:
    """One edge per ordered table pair sharing a column, labelled by the priority shared column."""
    a = significant.select(F.col("table_name").alias("src"), F.col("position").alias("src_pos"), "column_name")
    b = significant.select(F.col("table_name").alias("dst"), "column_name").distinct()
    shared = a.join(b, "column_name").where(F.col("src") != F.col("dst"))
    label = F.min_by("column_name", F.struct(_column_priority("column_name"), F.col("src_pos")))
    return shared.groupBy("src", "dst").agg(label.alias("column_name"))


def _family_priority(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    expr = F.lit(UNLISTED_FAMILY_PRIORITY)
    for family, prio in FAMILY_PRIORITY.items():
        expr = F.when(col == F.lit(family), F.lit(prio)).otherwise(expr)
    return expr


def join_paths(edges: DataFrame, families: DataFrame, k: int = 5, max_edges: int = 6) -> DataFrame:
    """First ``k`` simple paths of a priority depth-first walk, at most ``max_edges`` edges each.

    Depth-first preorder lists paths in lexicographic order of their per-hop
    priority keys, a prefix before its extensions.  So the first ``k`` paths
    overall are among the first ``k`` of each length, and each level only has
    to extend the ``k`` best paths of the level before: ``max_edges`` small
    joins instead of a walk over the whole graph.  Each level (k rows) is
    checkpointed, so the plan stays linear in the number of levels.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    fam = families.select(F.col("table_name").alias("dst"), _family_priority("family").alias("_fp"))
    hops = (edges.join(broadcast_small(fam), "dst", "left")
            .select("src", "dst", F.struct(F.coalesce("_fp", F.lit(UNLISTED_FAMILY_PRIORITY)).alias("a"),
                                           _column_priority("column_name").alias("b"),
                                           F.col("dst").alias("c")).alias("hop"))).checkpoint()
    starts = edges.groupBy("src").agg(
        F.max((_column_priority("column_name") < len(PRIORITY_COLUMNS)).cast("int")).alias("_has_priority"))
    start_key = F.struct((1 - F.col("_has_priority")).alias("a"), F.lit(0).alias("b"), F.col("src").alias("c"))
    level = (starts.select("src", start_key.alias("_sk"))
             .join(hops, "src")
             .select(F.array("src", "dst").alias("path"), F.array("_sk", "hop").alias("key"), F.col("dst").alias("last")))
    level = level.orderBy("key").limit(k).checkpoint()
    found = level
    for _ in range(max_edges - 1):
        nxt = (level.join(hops, level["last"] == hops["src"])
               .where(~F.array_contains("path", F.col("dst")))
               .select(F.concat("path", F.array("dst")).alias("path"), F.concat("key", F.array("hop")).alias("key"),
                       F.col("dst").alias("last")))
        level = nxt.orderBy("key").limit(k).checkpoint()
        found = found.unionByName(level)
    best = found.orderBy("key").limit(k)
    # At most k rows: ranking them in one task is bounded.
    return best.select(F.row_number().over(Window.orderBy("key")).cast("int").alias("rank"), "path")


def path_neighbourhood(edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Edges among the tables on the paths and their direct neighbours."""
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint()
    on_path = paths.select(F.explode("path").alias("node")).distinct()
    touching = (edges.join(on_path, edges["src"] == on_path["node"], "left_semi").select(F.col("dst").alias("node"))
                .unionByName(edges.join(on_path, edges["dst"] == on_path["node"], "left_semi")
                             .select(F.col("src").alias("node"))))
    nodes = on_path.unionByName(touching).distinct()
    out = edges.join(nodes.withColumnRenamed("node", "src"), "src", "left_semi")
    return out.join(nodes.withColumnRenamed("node", "dst"), "dst", "left_semi").select("src", "dst", "column_name")


def schema_graph_components(significant: DataFrame, edges: DataFrame) -> DataFrame:
    nodes = significant.select(F.col("table_name").alias("node")).distinct()
    comps = connected_components(nodes, edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(F.col("node").alias("table_name"), "component", "component_size")


def write_header_listings(catalog: DataFrame, folder: str) -> None:
    """One header listing per table: the column names in order, as text partitioned by table."""
    (catalog.repartition("table_name").sortWithinPartitions("table_name", "position")
     .select("table_name", "column_name").write.mode("overwrite").partitionBy("table_name").text(folder))


# --- jobs over a folder of extract tables -------------------------------------------------


def _catalog(spark, source) -> DataFrame:
    return column_catalog(read_table(spark, source, "schema_columns"))


def _significant(spark, source) -> DataFrame:
    return significant_catalog(_catalog(spark, source), read_table(spark, source, "erp_tables"))


def column_catalog_job(spark: SparkSession, source: str) -> DataFrame:
    catalog = _catalog(spark, source)
    write_header_listings(catalog, join_path(run_workspace(spark, "catalog"), "headers"))
    return catalog


def significant_catalog_job(spark: SparkSession, source: str) -> DataFrame:
    return _significant(spark, source)


def search_columns_job(spark: SparkSession, source: str, keyword: str = "prix") -> DataFrame:
    return search_columns(_catalog(spark, source), read_table(spark, source, "erp_tables"), keyword)


def classify_tables_job(spark: SparkSession, source: str) -> DataFrame:
    return classify_tables(_significant(spark, source))


def shared_column_edges_job(spark: SparkSession, source: str) -> DataFrame:
    return shared_column_edges(_significant(spark, source))


def join_paths_job(spark: SparkSession, source: str) -> DataFrame:
    significant = _significant(spark, source)
    return join_paths(shared_column_edges(significant), classify_tables(significant))


def path_neighbourhood_job(spark: SparkSession, source: str) -> DataFrame:
    significant = _significant(spark, source)
    edges = shared_column_edges(significant)
    return path_neighbourhood(edges, join_paths(edges, classify_tables(significant)))


def schema_graph_components_job(spark: SparkSession, source: str) -> DataFrame:
    significant = _significant(spark, source)
    return schema_graph_components(significant, shared_column_edges(significant))


# --- reference SQL (DuckDB, over the extract tables as views) ------------------------------

_WS = r"[\s\pZ\x{0B}\x{85}]"

COLUMN_CATALOG_SQL = f"""SELECT table_name, CAST(row_number() OVER (PARTITION BY table_name ORDER BY position) AS INTEGER)
       AS position, column_name
FROM (SELECT table_name, position, regexp_replace(column_name, '^{_WS}+|{_WS}+$', '', 'g') AS column_name
      FROM schema_columns)
WHERE column_name <> ''"""

SIGNIFICANT_CATALOG_SQL = f"""SELECT table_name, position, lower(column_name) AS column_name
FROM ({COLUMN_CATALOG_SQL})
WHERE table_name IN (SELECT table_name FROM erp_tables WHERE row_count > 100)"""

SHARED_COLUMN_EDGES_SQL = f"""WITH sc AS ({SIGNIFICANT_CATALOG_SQL}),
pairs AS (
  SELECT a.table_name AS src, b.table_name AS dst, a.column_name, a.position,
         CASE a.column_name {' '.join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(PRIORITY_COLUMNS))}
              ELSE {len(PRIORITY_COLUMNS)} END AS prio
  FROM sc a JOIN (SELECT DISTINCT table_name, column_name FROM sc) b
    ON a.column_name = b.column_name AND a.table_name <> b.table_name
)
SELECT src, dst, arg_min(column_name, (prio, position)) AS column_name FROM pairs GROUP BY src, dst"""


def _keyword_rows() -> str:
    return ", ".join(f"('{family}', {i}, '{k}')" for i, (family, words) in enumerate(FAMILY_KEYWORDS) for k in words)


CLASSIFY_TABLES_SQL = f"""WITH sc AS ({SIGNIFICANT_CATALOG_SQL}),
kw(family, ord, keyword) AS (VALUES {_keyword_rows()}),
votes AS (
  SELECT DISTINCT sc.table_name, sc.position, kw.family, kw.ord
  FROM sc JOIN kw ON contains(sc.column_name, kw.keyword)
),
tally AS (
  SELECT table_name, family, ord, COUNT(*) AS n, MIN(position) AS first_vote FROM votes GROUP BY ALL
),
winner AS (
  SELECT table_name, arg_max(family, (n, -first_vote, -ord)) AS family FROM tally GROUP BY table_name
)
SELECT t.table_name,
       COALESCE(CASE upper(t.table_name) {' '.join(f"WHEN '{k}' THEN '{v}'" for k, v in FAMILY_OVERRIDES.items())} END,
                w.family, '{DEFAULT_FAMILY}') AS family
FROM (SELECT DISTINCT table_name FROM sc) t LEFT JOIN winner w ON t.table_name = w.table_name"""


def _groups_sql() -> str:
    items = ", ".join(
        f"CASE WHEN lower(c.table_name) IN ({', '.join(repr(m) for m in members)}) THEN '{g}' END"
        for g, members in TABLE_GROUPS)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


SEARCH_COLUMNS_SQL = f"""WITH cat AS ({COLUMN_CATALOG_SQL}),
hits AS (SELECT table_name, list(column_name ORDER BY position) AS matches FROM cat
         WHERE contains(lower(column_name), 'prix') GROUP BY table_name)
SELECT c.table_name,
       CASE WHEN e.row_count IS NULL THEN '1-10' WHEN e.row_count = 0 THEN 'empty' WHEN e.row_count <= 10 THEN '1-10'
            WHEN e.row_count <= 100 THEN 'over 10' ELSE 'over 100' END AS size_class,
       {_groups_sql()} AS groups, c.matches
FROM hits c LEFT JOIN erp_tables e ON c.table_name = e.table_name"""

SCHEMA_GRAPH_COMPONENTS_SQL = f"""WITH RECURSIVE sc AS ({SIGNIFICANT_CATALOG_SQL}),
nodes AS (SELECT DISTINCT table_name AS node FROM sc),
e AS (SELECT DISTINCT a.table_name AS u, b.table_name AS v FROM sc a JOIN sc b
      ON a.column_name = b.column_name AND a.table_name <> b.table_name),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, e.v FROM reach r JOIN e ON r.other = e.u
),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS table_name, component, COUNT(*) OVER (PARTITION BY component) AS component_size FROM comp"""
