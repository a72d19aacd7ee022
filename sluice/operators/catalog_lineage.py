"""The catalog and the query log together: who reads which table and names which column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators import graph
from sluice.operators.catalog import KEY_PREFIX, Metastore
from sluice.operators.lineage import graph_edges, normalized_log, parent_edges

PLACE = ["schema_name", "table_name"]


def _published(nodes: DataFrame, label: str) -> DataFrame:
    """Schema, table and, for columns, column name of published nodes, read from their keys."""
    parts = F.split(F.substring(F.col("key"), F.lit(len(KEY_PREFIX) + 1), F.length("key")), "/", 3)
    return nodes.where((F.col("label") == label) & F.col("key").startswith(KEY_PREFIX)).select(
        *[F.get(parts, i).alias(name) for i, name in enumerate([*PLACE, "column_name"])], F.col("detail").alias("type")
    )


def changed_tables(published: DataFrame, ms: Metastore) -> DataFrame:
    """Published tables that the metastore has no more ('dropped'), or not with all their columns ('columns').

    New columns don't count. Metastore tables of one schema and name count as one, with all columns.
    """
    tables = ms.tbls.join(ms.dbs.select("db_id", F.col("name").alias("schema_name")), "db_id").select(
        "tbl_id", "cd_id", "schema_name", F.col("tbl_name").alias("table_name")
    )
    there = tables.join(ms.columns.hint("merge"), "cd_id").select(*PLACE, "column_name", F.col("type_name").alias("type")).unionByName(
        tables.join(ms.partition_keys.hint("merge"), "tbl_id").select(
            *PLACE, F.col("pkey_name").alias("column_name"), F.col("pkey_type").alias("type")
        )
    )
    p, t = _published(published, "Column").alias("p"), there.distinct().hint("merge").alias("t")
    same = [F.col(f"p.{c}") == F.col(f"t.{c}") for c in (*PLACE, "column_name")]
    lost = p.join(t, [*same, F.col("p.type").eqNullSafe(F.col("t.type"))], "left_anti").select(*PLACE).distinct()
    known = tables.select(*PLACE, F.lit(True).alias("_known")).distinct().hint("merge")
    return (
        _published(published, "Table")
        .select(*PLACE)
        .distinct()
        .join(known, PLACE, "left")
        .join(lost.withColumn("_lost", F.lit(True)).hint("merge"), PLACE, "left")
        .where("_known is null or _lost")
        .select(
            F.concat_ws(".", *PLACE).alias("table_name"),
            F.when(F.col("_known"), "columns").otherwise("dropped").alias("change"),
        )
    )


def change_impact(changed: DataFrame, log: DataFrame) -> DataFrame:
    """The logged objects that depend on changed tables, directly (distance 1) or through others.

    The search starts at the changed tables, so the rest of the lineage graph is not closed.
    """
    reached = graph.reachability(graph_edges(parent_edges(log)), changed.select(F.col("table_name").alias("node")))
    return reached.join(changed.hint("merge"), reached["src"] == changed["table_name"]).select(
        "table_name", F.col("dst").alias("object_name"), "change", F.col("distance").cast("int")
    )


def column_usage(columns: DataFrame, log: DataFrame) -> DataFrame:
    """For each catalogued column, the objects that read its table and those of them that name it.

    Words that no column is called are dropped before an object's words meet its tables, and both
    counts are combined in each task, so a table that most objects read is no bottleneck.
    """
    columns = columns.select(*PLACE, "column_name", "is_partition").distinct()
    word = F.lower("column_name").alias("word")
    tables = columns.select(*PLACE, F.concat_ws(".", *PLACE).alias("parent")).distinct()
    reads = parent_edges(log).join(tables, "parent").select("object_name", *PLACE)
    words = (
        normalized_log(log)
        .select("object_name", F.explode(F.array_distinct(F.regexp_extract_all("normalized", F.lit(r"[\p{L}\p{Nd}_]+"), 0))).alias("word"))
        .join(columns.select(word).distinct(), "word", "left_semi")
        .distinct()
    )
    readers = reads.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("readers"))
    named = reads.join(words, "object_name").groupBy(*PLACE, "word").agg(F.count(F.lit(1)).alias("named_by"))
    return (
        columns.select("*", word)
        .join(readers, PLACE, "left")
        .join(named, [*PLACE, "word"], "left")
        .select(
            *PLACE, "column_name", "is_partition", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("readers", "named_by")]
        )
    )
