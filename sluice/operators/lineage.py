"""Table lineage from a log of SQL texts ``(object_name, object_type, sql, logged_at)``.

Per-text work is column expressions over one row; combining an object's texts, and inverting
parents into children, is one shuffle each on the object or parent name. Edges are direct; the
graph operators in ``sluice.operators.graph`` derive closures, components, cycles and ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import sql_text as S
from sluice.operators import graph


def normalized_log(log: DataFrame) -> DataFrame:
    """Each log row with its normalised text; repeated rows kept."""
    return log.select("object_name", "object_type", "logged_at", S.normalize_sql(F.col("sql")).alias("normalized"))


def raw_references(log: DataFrame) -> DataFrame:
    """Distinct (object_name, token) for tokens following a token ending in 'from' or 'join'."""
    return (
        normalized_log(log)
        .select("object_name", F.explode(S.raw_references(F.col("normalized"))).alias("token"))
        .distinct()
    )


def cte_names(log: DataFrame) -> DataFrame:
    """Distinct (object_name, cte_name) defined in the object's texts."""
    return (
        normalized_log(log)
        .select("object_name", F.explode(S.cte_names(F.col("normalized"))).alias("cte_name"))
        .distinct()
    )


def parent_edges(log: DataFrame) -> DataFrame:
    """Distinct (object_name, parent) pairs, the empty parent included when it occurs."""
    per_row = normalized_log(log).select("object_name", S.lineage_parents_of(F.col("normalized")).alias("p"))
    return per_row.select("object_name", F.explode("p").alias("parent")).distinct()


def parents(log: DataFrame) -> DataFrame:
    """One row per object: a type and its sorted distinct direct parents (empty when none)."""
    objects = log.groupBy("object_name").agg(F.min("object_type").alias("object_type"))
    grouped = parent_edges(log).groupBy("object_name").agg(F.sort_array(F.collect_set("parent")).alias("parents"))
    return objects.join(grouped, "object_name", "left").select(
        "object_name",
        "object_type",
        F.coalesce("parents", F.array().cast("array<string>")).alias("parents"),
    )


def children(edges: DataFrame) -> DataFrame:
    """One row per parent with the sorted objects that read it directly."""
    return edges.groupBy("parent").agg(F.sort_array(F.collect_set("object_name")).alias("children"))


def summary(log: DataFrame) -> DataFrame:
    """Each object's tables as 'source', 'target' or 'both', statement by statement.

    Keywords are whole words; names lose ``[ ] " ` ( ) , ;``; sources opening a subquery are
    skipped; the statement's CTE names are removed from both sides.
    """
    stmts = normalized_log(log).select(
        "object_name", F.explode(F.split(F.col("normalized"), ";")).alias("stmt")
    )
    ctes = F.transform(S.cte_names(F.col("stmt")), lambda t: F.translate(t, S.SUMMARY_STRIP, ""))
    named = stmts.select(
        "object_name",
        F.array_except(S.summary_names(F.col("stmt"), S.SOURCE_NAME, True), ctes).alias("src"),
        F.array_except(S.summary_names(F.col("stmt"), S.TARGET_NAME, False), ctes).alias("tgt"),
    )
    sources = named.select("object_name", F.explode("src").alias("table_name"), F.lit(1).alias("s"), F.lit(0).alias("t"))
    targets = named.select("object_name", F.explode("tgt").alias("table_name"), F.lit(0).alias("s"), F.lit(1).alias("t"))
    roles = sources.unionByName(targets)
    agg = roles.groupBy("object_name", "table_name").agg(F.max("s").alias("s"), F.max("t").alias("t"))
    role = F.when((F.col("s") == 1) & (F.col("t") == 1), "both").when(F.col("s") == 1, "source").otherwise("target")
    return agg.select("object_name", "table_name", role.alias("role"))


def known_tables(dbs: DataFrame, tbls: DataFrame) -> DataFrame:
    """Every metastore table of any type as ``schema.table`` with its schema and table names."""
    return tbls.join(dbs.select("db_id", F.col("name").alias("schema_name")), "db_id").select(
        F.concat_ws(".", "schema_name", "tbl_name").alias("qualified"), "schema_name", "tbl_name", "tbl_type"
    )


def unresolved(edges: DataFrame, known: DataFrame) -> DataFrame:
    """Parent references matching no known ``schema.table`` exactly."""
    return edges.join(
        known.select(F.col("qualified").alias("parent")).distinct(), "parent", "left_anti"
    ).select("object_name", "parent")


def latest_definitions(log: DataFrame) -> DataFrame:
    """Each object's most recent definition and how many distinct versions were logged.

    The chosen row has the latest ``logged_at``, then the greatest text (NULL lowest); identical
    rows count once. Both steps are aggregations, not windows, so an object logged very often
    still costs one row per map task.
    """
    versions = log.groupBy("object_name", "logged_at", "sql").agg(F.max("object_type").alias("object_type"))
    best = versions.groupBy("object_name").agg(
        F.max(F.struct("logged_at", "sql", "object_type")).alias("_b"), F.count(F.lit(1)).alias("versions")
    )
    return best.select(
        "object_name",
        F.col("_b.object_type").alias("object_type"),
        F.col("_b.sql").alias("sql"),
        F.col("_b.logged_at").alias("logged_at"),
        "versions",
    )


def graph_edges(edges: DataFrame) -> DataFrame:
    """Parent -> object edges for graph operators, empty parents excluded."""
    return edges.where(F.col("parent") != "").select(
        F.col("parent").alias("src"), F.col("object_name").alias("dst")
    ).distinct()


def graph_nodes(log: DataFrame, edges: DataFrame) -> DataFrame:
    """Every object name and every non-empty parent."""
    return (
        log.select(F.col("object_name").alias("node"))
        .unionByName(edges.where(F.col("parent") != "").select(F.col("parent").alias("node")))
        .distinct()
    )


def upstream_closure(edges: DataFrame) -> DataFrame:
    """(object_name, ancestor, distance) following parent links one or more times."""
    up = graph_edges(edges).select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    reach = graph.reachability(up)
    return reach.select(F.col("src").alias("object_name"), F.col("dst").alias("ancestor"), F.col("distance").cast("int"))


def downstream_impact(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Direct children and all descendants per node."""
    down = graph_edges(edges)
    direct = down.groupBy(F.col("src").alias("name")).agg(F.count(F.lit(1)).alias("direct_children"))
    desc = graph.reachability(down).groupBy(F.col("src").alias("name")).agg(F.count(F.lit(1)).alias("descendants"))
    return (
        nodes.select(F.col("node").alias("name"))
        .join(direct, "name", "left")
        .join(desc, "name", "left")
        .select(
            "name",
            F.coalesce("direct_children", F.lit(0)).cast("bigint").alias("direct_children"),
            F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants"),
        )
    )


def cycles(edges: DataFrame) -> DataFrame:
    """Names that reach themselves, the shortest cycle length and their strongly connected group."""
    inner = graph.cyclic_edges(graph_edges(edges))
    reach = graph.reachability(inner.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    on_cycle = reach.where(F.col("src") == F.col("dst")).select(
        F.col("src").alias("name"), F.col("distance").alias("cycle_length")
    )
    back = reach.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    mutual = reach.join(back, ["src", "dst"], "left_semi")
    group = mutual.groupBy(F.col("src").alias("name")).agg(F.min("dst").alias("_m"))
    return on_cycle.join(group, "name", "left").select(
        "name",
        F.col("cycle_length").cast("int"),
        F.least(F.col("name"), F.col("_m")).alias("cycle_group"),
    )


def rebuild_order(log: DataFrame) -> DataFrame:
    """Each logged object with the stage at which it can be rebuilt, after all objects that it reads.

    Objects that read each other, directly or through others, are rebuilt in one stage.
    """
    objects = log.select(F.col("object_name").alias("node")).distinct()
    reads = graph_edges(parent_edges(log)).join(objects.select(F.col("node").alias("src")), "src", "left_semi")
    return graph.layers(objects, reads).select(F.col("node").alias("object_name"), F.col("layer").cast("int").alias("stage"))


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected islands ignoring direction: smallest member name and island size per node."""
    labels = graph.components(nodes, graph_edges(edges))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("name"), "component", "component_size")


def pagerank(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Importance of each name where objects point to their parents."""
    up = graph_edges(edges).select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return graph.pagerank(nodes, up).select(F.col("node").alias("name"), "rank")
