"""Lineage jobs over the SQL query log and the metastore's stored view texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import catalog as C
from sluice.operators import catalog_lineage as CL
from sluice.operators import lineage as L
from sluice.plans.catalog import catalog_extract, known_tables, metastore
from sluice.session import materialize
from sluice.sources.tables import read_table


def sql_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sql_log")


def sql_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Each logged SQL text lower-cased, comments removed and white space collapsed."""
    return L.normalized_log(sql_log(spark, root))


def sql_raw_references(spark: SparkSession, root: str) -> DataFrame:
    """Raw tokens following FROM or JOIN in each object's texts."""
    return L.raw_references(sql_log(spark, root))


def sql_cte_names(spark: SparkSession, root: str) -> DataFrame:
    """Common table expression names defined in each object's texts."""
    return L.cte_names(sql_log(spark, root))


def lineage_parents(spark: SparkSession, root: str) -> DataFrame:
    """Direct parent tables of every logged object, with its type."""
    return L.parents(sql_log(spark, root))


def lineage_children(spark: SparkSession, root: str) -> DataFrame:
    """For every parent table, the objects that read it directly."""
    return L.children(L.parent_edges(sql_log(spark, root)))


def lineage_edges(spark: SparkSession, root: str) -> DataFrame:
    """Direct (object_name, parent) pairs, one row each: the flat form of parents and children.

    Unlike the children arrays, no row grows with a popular table's number of readers, so this is
    the form to join or export when a few tables are read by most objects.
    """
    return L.parent_edges(sql_log(spark, root))


def lineage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each object's tables as source, target or both."""
    return L.summary(sql_log(spark, root))


def lineage_unresolved_references(spark: SparkSession, root: str) -> DataFrame:
    """Lineage parents matching no metastore table."""
    return L.unresolved(L.parent_edges(sql_log(spark, root)), known_tables(spark, root))


def catalog_lineage_edges(spark: SparkSession, root: str) -> DataFrame:
    """Lineage between known tables as DOWNSTREAM catalog edges."""
    return C.lineage_edges(L.parent_edges(sql_log(spark, root)), known_tables(spark, root))


def sql_log_latest_definitions(spark: SparkSession, root: str) -> DataFrame:
    """Each object's current SQL definition and its number of logged versions."""
    return L.latest_definitions(sql_log(spark, root))


def _graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    log = sql_log(spark, root)
    edges = L.parent_edges(log)
    return L.graph_nodes(log, edges), edges


def lineage_upstream_closure(spark: SparkSession, root: str) -> DataFrame:
    """All direct and transitive ancestors of each object with the shortest distance."""
    return L.upstream_closure(L.parent_edges(sql_log(spark, root)))


def lineage_downstream_impact(spark: SparkSession, root: str) -> DataFrame:
    """Direct and transitive dependants of every name in the lineage graph."""
    nodes, edges = _graph(spark, root)
    return L.downstream_impact(nodes, edges)


def lineage_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Names whose lineage reaches themselves."""
    return L.cycles(L.parent_edges(sql_log(spark, root)))


def lineage_rebuild_order(spark: SparkSession, root: str) -> DataFrame:
    """The stage at which each logged object can be rebuilt, after everything that it reads."""
    return L.rebuild_order(sql_log(spark, root))


def catalog_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """Logged objects that depend on tables dropped or changed since the catalog was last published."""
    changed = materialize(CL.changed_tables(read_table(spark, root, "published_nodes"), metastore(spark, root)))
    return CL.change_impact(changed, sql_log(spark, root))


def catalog_column_usage(spark: SparkSession, root: str) -> DataFrame:
    """How many logged objects read each catalogued column's table, and how many of them name it."""
    return CL.column_usage(catalog_extract(spark, root), sql_log(spark, root))


def lineage_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected islands of the lineage graph."""
    nodes, edges = _graph(spark, root)
    return L.components(nodes, edges)


def lineage_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of names where objects point to the tables they read."""
    nodes, edges = _graph(spark, root)
    return L.pagerank(nodes, edges)


def view_lineage_parents(spark: SparkSession, root: str) -> DataFrame:
    """Parent tables of each metastore view from its stored SQL, flagged when known."""
    dbs = read_table(spark, root, "meta_dbs").select("db_id", F.col("name").alias("schema_name"))
    views = (
        read_table(spark, root, "meta_tbls")
        .where(F.col("view_original_text").isNotNull())
        .join(dbs, "db_id")
        .select(
            F.concat_ws(".", "schema_name", "tbl_name").alias("object_name"),
            "tbl_type",
            F.col("view_original_text").alias("sql"),
        )
    )
    from sluice.functions.sql_text import lineage_parents_of, normalize_sql

    pairs = views.select(
        F.col("object_name").alias("view_name"),
        "tbl_type",
        F.explode(lineage_parents_of(normalize_sql(F.col("sql")))).alias("parent"),
    ).dropDuplicates(["view_name", "parent"])
    known = known_tables(spark, root).select(F.col("qualified").alias("parent")).distinct().withColumn("known", F.lit(True))
    return pairs.join(known, "parent", "left").select(
        "view_name", "tbl_type", "parent", F.coalesce("known", F.lit(False)).alias("known")
    )


# ---- reference SQL (DuckDB) over the same tables, used by the tests --------------------------

# White space as Python's str.split() sees it.
_WS = (
    r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}"
    r"\x{205f}\x{3000}]"
)


def _normalize(c: str) -> str:
    text = f"regexp_replace(regexp_replace(lower({c}), '/\\*[\\s\\S]*?\\*/', '', 'g'), '--[^\\n]*', '', 'g')"
    return f"regexp_replace(regexp_replace({text}, '{_WS}+', ' ', 'g'), '^ | $', '', 'g')"


SQL_NORMALIZE_SQL = f"SELECT object_name, object_type, logged_at, {_normalize('sql')} AS normalized FROM sql_log"

_PER_ROW = f"""
n AS (SELECT object_name, object_type, {_normalize('sql')} AS s FROM sql_log),
t AS (SELECT object_name, object_type, s, list_filter(string_split(s, ' '), lambda x: x <> '') AS toks FROM n),
r AS (SELECT object_name, object_type,
             list_filter(list_transform(toks, lambda x, i: CASE WHEN i > 1 AND (suffix(toks[i - 1], 'from')
                         OR suffix(toks[i - 1], 'join')) THEN x END), lambda x: x IS NOT NULL) AS refs,
             regexp_extract_all(s, '(\\S+)\\sas\\W*\\(', 1) AS ctes FROM t),
p AS (SELECT object_name, object_type,
             list_distinct(list_transform(list_filter(refs, lambda x: NOT list_contains(ctes, x)
                                                      AND NOT starts_with(x, '(')),
                                          lambda x: regexp_replace(x, '[\\[\\]\\)"]', '', 'g'))) AS parents
      FROM r)
"""

SQL_RAW_REFERENCES_SQL = "WITH " + _PER_ROW + "SELECT DISTINCT object_name, unnest(refs) AS token FROM r"

SQL_CTE_NAMES_SQL = "WITH " + _PER_ROW + "SELECT DISTINCT object_name, unnest(ctes) AS cte_name FROM r"

_EDGES = "WITH " + _PER_ROW + ", e AS (SELECT DISTINCT object_name, unnest(parents) AS parent FROM p)\n"

LINEAGE_PARENTS_SQL = _EDGES + """
SELECT o.object_name, o.object_type, coalesce(list_sort(g.parents), []) AS parents
FROM (SELECT object_name, min(object_type) AS object_type FROM sql_log GROUP BY object_name) o
LEFT JOIN (SELECT object_name, list(parent) AS parents FROM e GROUP BY object_name) g USING (object_name)
"""

LINEAGE_EDGES_SQL = _EDGES + "SELECT object_name, parent FROM e"

LINEAGE_CHILDREN_SQL = _EDGES + "SELECT parent, list_sort(list(DISTINCT object_name)) AS children FROM e GROUP BY parent"

_KNOWN = "(SELECT d.name || '.' || t.tbl_name AS q FROM meta_tbls t JOIN meta_dbs d USING (db_id))"

LINEAGE_UNRESOLVED_SQL = _EDGES + f"SELECT object_name, parent FROM e WHERE parent NOT IN (SELECT q FROM {_KNOWN} WHERE q IS NOT NULL)"

CATALOG_LINEAGE_EDGES_SQL = _EDGES + f"""
SELECT DISTINCT 'hive://gold.' || regexp_extract(parent, '^([^.]*)\\.', 1) || '/' || regexp_extract(parent, '^[^.]*\\.(.*)$', 1) AS start_key,
       'hive://gold.' || regexp_extract(object_name, '^([^.]*)\\.', 1) || '/' || regexp_extract(object_name, '^[^.]*\\.(.*)$', 1) AS end_key,
       'DOWNSTREAM' AS type, 'hive_metadata' AS publish_tag
FROM e WHERE parent IN (SELECT q FROM {_KNOWN}) AND object_name IN (SELECT q FROM {_KNOWN})
"""

LATEST_DEFINITIONS_SQL = """
WITH v AS (SELECT object_name, logged_at, sql, max(object_type) AS object_type FROM sql_log GROUP BY ALL)
SELECT object_name, object_type, sql, logged_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY object_name ORDER BY logged_at DESC NULLS LAST, sql DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY object_name) AS versions FROM v) WHERE rn = 1
"""

UPSTREAM_CLOSURE_SQL = "WITH RECURSIVE " + _PER_ROW + """,
e AS (SELECT DISTINCT object_name AS src, unnest(parents) AS dst FROM p),
g AS (SELECT * FROM e WHERE dst <> ''),
walk(src, dst, d) AS (SELECT src, dst, 1 FROM g
    UNION SELECT w.src, g.dst, w.d + 1 FROM walk w JOIN g ON g.src = w.dst
          WHERE w.d < (SELECT count(*) FROM g))
SELECT src AS object_name, dst AS ancestor, min(d) AS distance FROM walk GROUP BY src, dst
"""

VIEW_LINEAGE_SQL = f"""
WITH v AS (SELECT d.name || '.' || t.tbl_name AS view_name, t.tbl_type, {_normalize('t.view_original_text')} AS s
           FROM meta_tbls t JOIN meta_dbs d USING (db_id) WHERE t.view_original_text IS NOT NULL),
t AS (SELECT *, list_filter(string_split(s, ' '), lambda x: x <> '') AS toks FROM v),
r AS (SELECT view_name, tbl_type,
             list_filter(list_transform(toks, lambda x, i: CASE WHEN i > 1 AND (suffix(toks[i - 1], 'from')
                         OR suffix(toks[i - 1], 'join')) THEN x END), lambda x: x IS NOT NULL) AS refs,
             regexp_extract_all(s, '(\\S+)\\sas\\W*\\(', 1) AS ctes FROM t),
p AS (SELECT DISTINCT view_name, tbl_type,
             unnest(list_distinct(list_transform(list_filter(refs, lambda x: NOT list_contains(ctes, x)
                    AND NOT starts_with(x, '(')), lambda x: regexp_replace(x, '[\\[\\]\\)"]', '', 'g')))) AS parent
      FROM r)
SELECT view_name, tbl_type, parent, parent IN (SELECT q FROM {_KNOWN} WHERE q IS NOT NULL) AS known FROM p
"""
