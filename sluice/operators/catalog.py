"""Catalog graph from metastore extracts: extract, nodes and edges, CSV staging, publishing.

Metastore-shaped inputs: ``meta_dbs(db_id, name, ...)``, ``meta_tbls(tbl_id, db_id, tbl_name,
tbl_type, cd_id, ...)``, ``meta_columns(cd_id, column_name, type_name, comment, integer_idx)``,
``meta_partition_keys(tbl_id, pkey_name, pkey_type, pkey_comment, integer_idx)`` and
``meta_table_params(tbl_id, param_key, param_value)``. Everything is joins on the metastore ids
and aggregations, so no per-table call reaches the metastore or the driver. Tables that grow with the
metastore are hinted to merge joins: packed files look small enough to be broadcast, but their rows
can fill the driver's memory.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import unicode_trim

KEY_PREFIX = "hive://gold."
TAG = "hive_metadata"
TABLE_TYPES = ["MANAGED_TABLE", "EXTERNAL_TABLE"]
VIEW_TYPES = ["VIRTUAL_VIEW", "MATERIALIZED_VIEW"]
NODE_COLUMNS = ["key", "label", "name", "detail", "publish_tag"]
EDGE_COLUMNS = ["start_key", "end_key", "type", "publish_tag"]


@dataclass
class Metastore:
    dbs: DataFrame
    tbls: DataFrame
    columns: DataFrame
    partition_keys: DataFrame
    table_params: DataFrame


def table_filter(tbls: DataFrame, dbs: DataFrame, schemas: list[str]) -> DataFrame:
    """Managed and external tables of the listed schemas whose names do not start with a digit."""
    listed = dbs.where(F.col("name").isin(schemas)).select("db_id", F.col("name").alias("schema_name"))
    return (
        tbls.where(F.col("tbl_type").isin(TABLE_TYPES) & ~F.col("tbl_name").rlike("^[0-9]"))
        .join(listed, "db_id")
        .select("tbl_id", "cd_id", "schema_name", F.col("tbl_name").alias("table_name"), F.col("tbl_type").alias("table_type"))
    )


def _comments(params: DataFrame) -> DataFrame:
    return (
        params.where(F.col("param_key") == "comment")
        .groupBy("tbl_id")
        .agg(F.max("param_value").alias("table_description"))
        .hint("merge")
    )


def extract(ms: Metastore, schemas: list[str] | None = None) -> DataFrame:
    """One row per data or partition column of the qualifying tables, with descriptions."""
    tables = table_filter(ms.tbls, ms.dbs, schemas or ["hive"]).join(_comments(ms.table_params), "tbl_id", "left")
    cols = ms.columns.dropDuplicates(["cd_id", "column_name"]).hint("merge")
    data_count = cols.groupBy("cd_id").agg(F.count(F.lit(1)).alias("_n_data")).hint("merge")
    data = tables.join(cols, "cd_id").select(
        "schema_name", "table_name", "table_type", "table_description",
        "column_name", F.col("type_name").alias("column_type"), F.col("comment").alias("column_description"),
        F.col("integer_idx").cast("int").alias("position"), F.lit(False).alias("is_partition"),
    )
    pkeys = ms.partition_keys.dropDuplicates(["tbl_id", "pkey_name"]).hint("merge")
    part = (
        tables.join(pkeys, "tbl_id")
        .join(data_count, "cd_id", "left")
        .select(
            "schema_name", "table_name", "table_type", "table_description",
            F.col("pkey_name").alias("column_name"), F.col("pkey_type").alias("column_type"),
            F.col("pkey_comment").alias("column_description"),
            (F.coalesce("_n_data", F.lit(0)) + F.col("integer_idx")).cast("int").alias("position"),
            F.lit(True).alias("is_partition"),
        )
    )
    return data.unionByName(part)


def has_text(c: Column) -> Column:
    """Not NULL and not blank after trimming white space."""
    return c.isNotNull() & (unicode_trim(c) != "")


def schema_key(schema: Column) -> Column:
    return F.concat(F.lit(KEY_PREFIX), schema)


def table_key(schema: Column, table: Column) -> Column:
    return F.concat(schema_key(schema), F.lit("/"), table)


def nodes(rows: DataFrame, tag: str = TAG) -> DataFrame:
    """Schema, Table, Column and Description nodes, one per key."""
    tkey = table_key(F.col("schema_name"), F.col("table_name"))
    ckey = F.concat(tkey, F.lit("/"), F.col("column_name"))
    null = F.lit(None).cast("string")
    partition_rank = F.col("is_partition").cast("int")

    def node(df: DataFrame, key: Column, label: str, name: Column, detail: Column, rank: Column) -> DataFrame:
        return df.select(
            key.alias("key"),
            F.lit(label).alias("label"),
            name.alias("name"),
            detail.alias("detail"),
            rank.alias("_rank"),
        )

    zero = F.lit(0)
    table_described = rows.where(has_text(F.col("table_description")))
    column_described = rows.where(has_text(F.col("column_description")))
    allnodes = (
        node(rows, schema_key(F.col("schema_name")), "Schema", F.col("schema_name"), null, zero)
        .unionByName(node(rows, tkey, "Table", F.col("table_name"), null, zero))
        .unionByName(node(rows, ckey, "Column", F.col("column_name"), F.col("column_type"), partition_rank))
        .unionByName(
            node(table_described, F.concat(tkey, F.lit("/_description")), "Description", null,
                 F.col("table_description"), zero)
        )
        .unionByName(
            node(column_described, F.concat(ckey, F.lit("/_description")), "Description", null,
                 F.col("column_description"), partition_rank)
        )
    )
    # A data column and a partition column of the same name share a key; the data column wins.
    best = allnodes.groupBy("key").agg(F.min(F.struct("_rank", "label", "name", "detail")).alias("_b"))
    return best.select("key", "_b.label", "_b.name", "_b.detail", F.lit(tag).alias("publish_tag"))


def edges(rows: DataFrame, tag: str = TAG) -> DataFrame:
    """TABLE, COLUMN and DESCRIPTION relationships between node keys."""
    skey = schema_key(F.col("schema_name"))
    tkey = table_key(F.col("schema_name"), F.col("table_name"))
    ckey = F.concat(tkey, F.lit("/"), F.col("column_name"))
    e1 = rows.select(skey.alias("start_key"), tkey.alias("end_key"), F.lit("TABLE").alias("type"))
    e2 = rows.select(tkey.alias("start_key"), ckey.alias("end_key"), F.lit("COLUMN").alias("type"))
    e3 = rows.where(has_text(F.col("table_description"))).select(
        tkey.alias("start_key"), F.concat(tkey, F.lit("/_description")).alias("end_key"), F.lit("DESCRIPTION").alias("type")
    )
    e4 = rows.where(has_text(F.col("column_description"))).select(
        ckey.alias("start_key"), F.concat(ckey, F.lit("/_description")).alias("end_key"), F.lit("DESCRIPTION").alias("type")
    )
    return e1.unionByName(e2).unionByName(e3).unionByName(e4).distinct().withColumn("publish_tag", F.lit(tag))


# Staged CSV: RFC-style quoting, multi-line values, white space kept, and NULL written as \N so
# that an empty text and a NULL both read back as they were.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
}


def stage_csv(df: DataFrame, folder: str) -> None:
    """Write a node or relationship frame as header CSV files in a folder.

    A text that looks like the mark for NULL gets a further backslash, which reading takes off.
    """
    marked = {
        c: F.when(F.col(c).rlike(r"^\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(F.col(c))
        for c, kind in df.dtypes
        if kind == "string"
    }
    df.withColumns(marked).write.options(**CSV_OPTIONS).mode("overwrite").csv(folder)


def read_staged(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Read staged CSV back with every column as text, multi-line values included."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    staged = spark.read.options(**CSV_OPTIONS).schema(schema).csv(folder)
    return staged.select(
        *(F.when(F.col(c).rlike(r"^\\+N\z"), F.substr(c, F.lit(2))).otherwise(F.col(c)).alias(c) for c in columns)
    )


def publish_nodes(current: DataFrame, new: DataFrame, tag: str = TAG, run_time: dt.datetime | None = None) -> DataFrame:
    """Upsert new nodes into the published graph; description nodes are created, never overwritten.

    A key only in the current graph keeps its row; a new Description whose key exists keeps the
    current row; any other new key takes the new label, name and detail with ``tag`` and the run
    time. Keys compare exactly; one full outer join on the key.
    """
    at = F.lit(run_time or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    c = current.select(*[F.col(x).alias(f"c_{x}") for x in ["key", "label", "name", "detail", "publish_tag", "published_at"]])
    n = new.select(*[F.col(x).alias(f"n_{x}") for x in ["key", "label", "name", "detail"]])
    j = c.join(n, F.col("c_key") == F.col("n_key"), "full_outer")
    keep_current = F.col("n_key").isNull() | (F.col("c_key").isNotNull() & (F.col("n_label") == "Description"))

    def pick(cur: str, newc: Column) -> Column:
        return F.when(keep_current, F.col(cur)).otherwise(newc)

    return j.select(
        F.coalesce("c_key", "n_key").alias("key"),
        pick("c_label", F.col("n_label")).alias("label"),
        pick("c_name", F.col("n_name")).alias("name"),
        pick("c_detail", F.col("n_detail")).alias("detail"),
        pick("c_publish_tag", F.lit(tag)).alias("publish_tag"),
        pick("c_published_at", at).alias("published_at"),
    )


def publish_edges(current: DataFrame, new: DataFrame, tag: str = TAG) -> DataFrame:
    """Upsert relationships: new ones get ``tag``; ones absent from this run keep their old tag."""
    k = ["start_key", "end_key", "type"]
    fresh = new.select(*k).distinct().withColumn("publish_tag", F.lit(tag))
    old = current.select(*k, "publish_tag").dropDuplicates(k).join(fresh.select(*k).hint("merge"), k, "left_anti")
    return fresh.unionByName(old)


def stale_tables(published: DataFrame, new: DataFrame) -> DataFrame:
    """Published Table nodes the current run no longer produces, with their published columns."""
    tables = published.where(F.col("label") == "Table").join(new.select("key").hint("merge"), "key", "left_anti")
    cols = (
        published.where(F.col("label") == "Column")
        .select(F.regexp_extract("key", r"^(.*)/[^/]*$", 1).alias("key"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("columns_published"))
        .hint("merge")
    )
    return tables.join(cols, "key", "left").select(
        "key",
        "name",
        "publish_tag",
        "published_at",
        F.coalesce("columns_published", F.lit(0)).cast("bigint").alias("columns_published"),
    )


def description_changes(published: DataFrame, new: DataFrame) -> DataFrame:
    """Published versus new Description nodes: new, same, diverged or orphaned."""
    there = F.lit(True)
    p = published.where(F.col("label") == "Description").select(
        "key", F.col("detail").alias("published_detail"), there.alias("_p")
    )
    n = new.where(F.col("label") == "Description").select("key", F.col("detail").alias("new_detail"), there.alias("_n"))
    j = p.join(n.hint("merge"), "key", "full_outer")
    status = (
        F.when(F.col("_p").isNull(), "new")
        .when(F.col("_n").isNull(), "orphaned")
        .when(F.col("published_detail").eqNullSafe(F.col("new_detail")), "same")
        .otherwise("diverged")
    )
    return j.select("key", status.alias("status"), "published_detail", "new_detail")


def column_type_changes(published: DataFrame, new: DataFrame) -> DataFrame:
    """Columns present both in the published graph and in this run whose type text differs."""
    p = published.where(F.col("label") == "Column").select("key", F.col("detail").alias("published_type"))
    n = new.where(F.col("label") == "Column").select("key", "name", F.col("detail").alias("new_type"))
    return p.join(n.hint("merge"), "key").where(~F.col("published_type").eqNullSafe(F.col("new_type"))).select(
        "key", "name", "published_type", "new_type"
    )


def table_stats(ms: Metastore, schemas: list[str] | None = None) -> DataFrame:
    """Row count, file count and last DDL time of each catalogued table, from its parameters.

    Parameter values are text; values that are not integers give NULL. One aggregation per table
    turns its parameter rows into columns.
    """
    tables = table_filter(ms.tbls, ms.dbs, schemas or ["hive"])
    p = ms.table_params

    def param(name: str) -> Column:
        return F.max(F.when(F.col("param_key") == name, F.col("param_value"))).try_cast("bigint")

    stats = p.where(F.col("param_key").isin("numRows", "numFiles", "transient_lastDdlTime")).groupBy("tbl_id").agg(
        param("numRows").alias("num_rows"),
        param("numFiles").alias("num_files"),
        param("transient_lastDdlTime").alias("_ddl"),
    )
    return tables.join(stats, "tbl_id", "left").select(
        "schema_name",
        "table_name",
        "table_type",
        "num_rows",
        "num_files",
        F.timestamp_seconds("_ddl").alias("last_ddl_time"),
    )


def schema_summary(ms: Metastore) -> DataFrame:
    """Per schema: tables by kind, data columns and described tables; unknown schemas as NULL."""
    dbs = ms.dbs.select("db_id", F.col("name").alias("schema_name"))
    tbls = ms.tbls.join(dbs, "db_id", "left")
    ncols = ms.columns.groupBy("cd_id").agg(F.count(F.lit(1)).alias("_ncols"))
    described = _comments(ms.table_params).where(has_text(F.col("table_description"))).select("tbl_id", F.lit(1).alias("_desc"))
    t = tbls.join(ncols, "cd_id", "left").join(described, "tbl_id", "left")
    kind = F.col("tbl_type")
    return t.groupBy("schema_name").agg(
        F.count_if(kind.isin(TABLE_TYPES)).alias("tables"),
        F.count_if(kind.isin(VIEW_TYPES)).alias("views"),
        F.count_if(kind.isNull() | ~kind.isin(TABLE_TYPES + VIEW_TYPES)).alias("other"),
        F.coalesce(F.sum("_ncols"), F.lit(0)).cast("bigint").alias("columns"),
        F.coalesce(F.sum("_desc"), F.lit(0)).cast("bigint").alias("described"),
    )


def undocumented_columns(rows: DataFrame) -> DataFrame:
    """Catalogued columns without a usable description."""
    return rows.where(~has_text(F.col("column_description"))).select(
        "schema_name", "table_name", "column_name", "is_partition", "position"
    )


def search_documents(rows: DataFrame) -> DataFrame:
    """One search document per table: description, column names and column descriptions in order.

    A table's columns are gathered in one group; a table's column count is bounded by the
    metastore, so no group grows with the data volume.
    """
    ordered = F.struct("position", "column_name", "column_description")
    docs = rows.groupBy("schema_name", "table_name", "table_type").agg(
        F.max("table_description").alias("description"),
        F.array_sort(F.collect_list(ordered)).alias("_cols"),
        F.count(F.lit(1)).cast("int").alias("total_columns"),
    )
    return docs.select(
        table_key(F.col("schema_name"), F.col("table_name")).alias("key"),
        "schema_name",
        "table_name",
        "table_type",
        "description",
        F.transform("_cols", lambda c: c["column_name"]).alias("column_names"),
        F.transform(
            F.filter("_cols", lambda c: has_text(c["column_description"])), lambda c: c["column_description"]
        ).alias("column_descriptions"),
        "total_columns",
    )


def _key_of_qualified(name: Column) -> Column:
    """``hive://gold.<schema>/<table>`` for ``schema.table``, split at the first dot."""
    return F.concat(
        F.lit(KEY_PREFIX),
        F.regexp_extract(name, r"^([^.]*)\.", 1),
        F.lit("/"),
        F.regexp_extract(name, r"^[^.]*\.(.*)$", 1),
    )


def lineage_edges(pairs: DataFrame, known: DataFrame, tag: str = TAG) -> DataFrame:
    """Lineage pairs between known tables as DOWNSTREAM edges from parent key to object key."""
    names = known.select("qualified").distinct()
    return (
        pairs.join(names.select(F.col("qualified").alias("parent")), "parent", "left_semi")
        .join(names.select(F.col("qualified").alias("object_name")), "object_name", "left_semi")
        .select(
            _key_of_qualified(F.col("parent")).alias("start_key"),
            _key_of_qualified(F.col("object_name")).alias("end_key"),
            F.lit("DOWNSTREAM").alias("type"),
            F.lit(tag).alias("publish_tag"),
        )
        .distinct()
    )
