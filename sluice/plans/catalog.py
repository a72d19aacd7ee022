"""Catalog jobs over metastore extracts and the published catalog graph."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import catalog as C
from sluice.session import run_folder
from sluice.sources.tables import read_table

DEFAULT_SCHEMAS = ["hive"]


def metastore(spark: SparkSession, root: str) -> C.Metastore:
    return C.Metastore(
        dbs=read_table(spark, root, "meta_dbs"),
        tbls=read_table(spark, root, "meta_tbls"),
        columns=read_table(spark, root, "meta_columns"),
        partition_keys=read_table(spark, root, "meta_partition_keys"),
        table_params=read_table(spark, root, "meta_table_params"),
    )


def catalog_extract(spark: SparkSession, root: str, schemas: list[str] | None = None) -> DataFrame:
    """Columns of the listed schemas' managed and external tables, one row per column."""
    return C.extract(metastore(spark, root), schemas or DEFAULT_SCHEMAS)


def _new_nodes(spark: SparkSession, root: str) -> DataFrame:
    return C.nodes(catalog_extract(spark, root))


def catalog_graph_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Catalog nodes staged as header CSV files in a node folder, read back from the files."""
    folder = f"{run_folder(spark, 'catalog')}/nodes"
    C.stage_csv(_new_nodes(spark, root), folder)
    return C.read_staged(spark, folder, C.NODE_COLUMNS)


def catalog_graph_edges(spark: SparkSession, root: str) -> DataFrame:
    """Catalog relationships staged as header CSV files in a relationship folder, read back."""
    folder = f"{run_folder(spark, 'catalog')}/relationships"
    C.stage_csv(C.edges(catalog_extract(spark, root)), folder)
    return C.read_staged(spark, folder, C.EDGE_COLUMNS)


def catalog_graph_publish(
    spark: SparkSession, root: str, tag: str = C.TAG, run_time: dt.datetime | None = None
) -> DataFrame:
    """The published node graph with this run's nodes upserted, written as a new snapshot."""
    merged = C.publish_nodes(read_table(spark, root, "published_nodes"), _new_nodes(spark, root), tag, run_time)
    path = f"{run_folder(spark, 'catalog')}/published_nodes"
    merged.write.parquet(path)
    return spark.read.parquet(path)


def catalog_graph_publish_edges(spark: SparkSession, root: str, tag: str = C.TAG) -> DataFrame:
    """The published relationships with this run's relationships upserted; nothing is deleted."""
    merged = C.publish_edges(read_table(spark, root, "published_edges"), C.edges(catalog_extract(spark, root)), tag)
    path = f"{run_folder(spark, 'catalog')}/published_edges"
    merged.write.parquet(path)
    return spark.read.parquet(path)


def catalog_stale_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Published table nodes that the current metastore run no longer produces."""
    return C.stale_tables(read_table(spark, root, "published_nodes"), _new_nodes(spark, root))


def catalog_description_changes(spark: SparkSession, root: str) -> DataFrame:
    """Metastore descriptions against published ones: new, same, diverged or orphaned."""
    return C.description_changes(read_table(spark, root, "published_nodes"), _new_nodes(spark, root))


def catalog_column_type_changes(spark: SparkSession, root: str) -> DataFrame:
    """Catalogued columns whose metastore type differs from the published column node's type."""
    return C.column_type_changes(read_table(spark, root, "published_nodes"), _new_nodes(spark, root))


def catalog_table_stats(spark: SparkSession, root: str, schemas: list[str] | None = None) -> DataFrame:
    """Row count, file count and last DDL time of each catalogued table, from its parameters."""
    return C.table_stats(metastore(spark, root), schemas or DEFAULT_SCHEMAS)


def catalog_schema_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per schema: tables, views, other objects, data columns and described tables."""
    return C.schema_summary(metastore(spark, root))


def catalog_undocumented_columns(spark: SparkSession, root: str, schemas: list[str] | None = None) -> DataFrame:
    """Columns of catalogued tables without a usable description."""
    return C.undocumented_columns(catalog_extract(spark, root, schemas))


def catalog_search_documents(spark: SparkSession, root: str) -> DataFrame:
    """One search document per catalogued table."""
    return C.search_documents(catalog_extract(spark, root))


def known_tables(spark: SparkSession, root: str) -> DataFrame:
    from sluice.operators.lineage import known_tables as known

    return known(read_table(spark, root, "meta_dbs"), read_table(spark, root, "meta_tbls"))





# ---- reference SQL (DuckDB) over the same tables, used by the tests --------------------------

# Unicode white space for trimming descriptions.
_WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _has_text(c: str) -> str:
    return f"({c} IS NOT NULL AND regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g') <> '')"


CATALOG_EXTRACT_SQL = """
WITH t AS (SELECT t.tbl_id, t.cd_id, d.name AS schema_name, t.tbl_name AS table_name, t.tbl_type AS table_type
           FROM meta_tbls t JOIN meta_dbs d USING (db_id)
           WHERE d.name IN ('hive') AND t.tbl_type IN ('MANAGED_TABLE', 'EXTERNAL_TABLE')
             AND NOT regexp_matches(t.tbl_name, '^[0-9]')),
c AS (SELECT tbl_id, max(param_value) AS table_description FROM meta_table_params
      WHERE param_key = 'comment' GROUP BY tbl_id),
n AS (SELECT cd_id, count(*) AS n FROM meta_columns GROUP BY cd_id)
SELECT schema_name, table_name, table_type, table_description, column_name, type_name AS column_type,
       comment AS column_description, integer_idx AS position, false AS is_partition
FROM t LEFT JOIN c USING (tbl_id) JOIN meta_columns USING (cd_id)
UNION ALL
SELECT schema_name, table_name, table_type, table_description, pkey_name, pkey_type, pkey_comment,
       coalesce(n.n, 0) + integer_idx, true
FROM t LEFT JOIN c USING (tbl_id) JOIN meta_partition_keys USING (tbl_id) LEFT JOIN n USING (cd_id)
"""

_NODES_FROM = (
    "WITH x AS (" + CATALOG_EXTRACT_SQL + "),\n"
    "k AS (SELECT *, 'hive://gold.' || schema_name AS skey,\n"
    "             'hive://gold.' || schema_name || '/' || table_name AS tkey,\n"
    "             'hive://gold.' || schema_name || '/' || table_name || '/' || column_name AS ckey FROM x)\n"
)

CATALOG_NODES_SQL = _NODES_FROM + """,
a AS (SELECT skey AS key, 'Schema' AS label, schema_name AS name, NULL AS detail, 0 AS r FROM k
      UNION ALL SELECT tkey, 'Table', table_name, NULL, 0 FROM k
      UNION ALL SELECT ckey, 'Column', column_name, column_type, is_partition::INT FROM k
      UNION ALL SELECT tkey || '/_description', 'Description', NULL, table_description, 0 FROM k
                WHERE """ + _has_text("table_description") + """
      UNION ALL SELECT ckey || '/_description', 'Description', NULL, column_description, is_partition::INT FROM k
                WHERE """ + _has_text("column_description") + """)
SELECT key, label, name, detail, 'hive_metadata' AS publish_tag
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY r, label, name NULLS FIRST, detail NULLS FIRST) AS rn FROM a)
WHERE rn = 1
"""

CATALOG_EDGES_SQL = _NODES_FROM + """
SELECT DISTINCT start_key, end_key, type, 'hive_metadata' AS publish_tag FROM (
  SELECT skey AS start_key, tkey AS end_key, 'TABLE' AS type FROM k
  UNION ALL SELECT tkey, ckey, 'COLUMN' FROM k
  UNION ALL SELECT tkey, tkey || '/_description', 'DESCRIPTION' FROM k WHERE """ + _has_text("table_description") + """
  UNION ALL SELECT ckey, ckey || '/_description', 'DESCRIPTION' FROM k WHERE """ + _has_text("column_description") + """)
"""

CATALOG_UNDOCUMENTED_SQL = (
    "SELECT schema_name, table_name, column_name, is_partition, position FROM ("
    + CATALOG_EXTRACT_SQL
    + ") WHERE NOT "
    + _has_text("column_description")
)

CATALOG_SCHEMA_SUMMARY_SQL = """
WITH n AS (SELECT cd_id, count(*) AS n FROM meta_columns GROUP BY cd_id),
c AS (SELECT tbl_id, max(param_value) AS d FROM meta_table_params WHERE param_key = 'comment' GROUP BY tbl_id)
SELECT d.name AS schema_name,
       count(*) FILTER (WHERE tbl_type IN ('MANAGED_TABLE', 'EXTERNAL_TABLE')) AS tables,
       count(*) FILTER (WHERE tbl_type IN ('VIRTUAL_VIEW', 'MATERIALIZED_VIEW')) AS views,
       count(*) FILTER (WHERE tbl_type IS NULL OR tbl_type NOT IN ('MANAGED_TABLE', 'EXTERNAL_TABLE', 'VIRTUAL_VIEW', 'MATERIALIZED_VIEW')) AS other,
       coalesce(sum(n.n), 0) AS columns,
       count(*) FILTER (WHERE """ + _has_text("c.d") + """) AS described
FROM meta_tbls t LEFT JOIN meta_dbs d USING (db_id) LEFT JOIN n USING (cd_id) LEFT JOIN c USING (tbl_id)
GROUP BY d.name
"""

CATALOG_STALE_SQL = """
WITH new AS (""" + CATALOG_NODES_SQL + """),
cols AS (SELECT regexp_extract(key, '^(.*)/[^/]*$', 1) AS key, count(*) AS n FROM published_nodes
         WHERE label = 'Column' GROUP BY 1)
SELECT p.key, p.name, p.publish_tag, p.published_at, coalesce(cols.n, 0) AS columns_published
FROM published_nodes p LEFT JOIN cols USING (key)
WHERE p.label = 'Table' AND p.key NOT IN (SELECT key FROM new)
"""

CATALOG_DESCRIPTION_CHANGES_SQL = """
WITH new AS (SELECT key, detail FROM (""" + CATALOG_NODES_SQL + """) WHERE label = 'Description'),
old AS (SELECT key, detail FROM published_nodes WHERE label = 'Description')
SELECT coalesce(o.key, n.key) AS key,
       CASE WHEN o.key IS NULL THEN 'new' WHEN n.key IS NULL THEN 'orphaned'
            WHEN o.detail IS NOT DISTINCT FROM n.detail THEN 'same' ELSE 'diverged' END AS status,
       o.detail AS published_detail, n.detail AS new_detail
FROM old o FULL JOIN new n ON o.key = n.key
"""

CATALOG_PUBLISH_EDGES_SQL = """
WITH new AS (SELECT DISTINCT start_key, end_key, type FROM (""" + CATALOG_EDGES_SQL + """))
SELECT start_key, end_key, type, 'hive_metadata' AS publish_tag FROM new
UNION ALL
SELECT start_key, end_key, type, any_value(publish_tag) FROM published_edges
WHERE (start_key, end_key, type) NOT IN (SELECT (start_key, end_key, type) FROM new)
GROUP BY start_key, end_key, type
"""

CATALOG_COLUMN_TYPE_CHANGES_SQL = """
WITH new AS (""" + CATALOG_NODES_SQL + """)
SELECT p.key, n.name, p.detail AS published_type, n.detail AS new_type
FROM published_nodes p JOIN new n ON p.key = n.key
WHERE p.label = 'Column' AND n.label = 'Column' AND p.detail IS DISTINCT FROM n.detail
"""

CATALOG_TABLE_STATS_SQL = """
WITH t AS (SELECT t.tbl_id, d.name AS schema_name, t.tbl_name AS table_name, t.tbl_type AS table_type
           FROM meta_tbls t JOIN meta_dbs d USING (db_id)
           WHERE d.name IN ('hive') AND t.tbl_type IN ('MANAGED_TABLE', 'EXTERNAL_TABLE')
             AND NOT regexp_matches(t.tbl_name, '^[0-9]')),
p AS (SELECT tbl_id,
             TRY_CAST(max(param_value) FILTER (WHERE param_key = 'numRows') AS BIGINT) AS num_rows,
             TRY_CAST(max(param_value) FILTER (WHERE param_key = 'numFiles') AS BIGINT) AS num_files,
             TRY_CAST(max(param_value) FILTER (WHERE param_key = 'transient_lastDdlTime') AS BIGINT) AS ddl
      FROM meta_table_params GROUP BY tbl_id)
SELECT schema_name, table_name, table_type, num_rows, num_files, to_timestamp(ddl) AS last_ddl_time
FROM t LEFT JOIN p USING (tbl_id)
"""

CATALOG_SEARCH_DOCUMENTS_SQL = """
SELECT 'hive://gold.' || schema_name || '/' || table_name AS key, schema_name, table_name, table_type,
       max(table_description) AS description,
       list(column_name ORDER BY position, column_name, column_description) AS column_names,
       coalesce(list(column_description ORDER BY position, column_name, column_description)
                FILTER (WHERE """ + _has_text("column_description") + """), []) AS column_descriptions,
       count(*) AS total_columns
FROM (""" + CATALOG_EXTRACT_SQL + """) GROUP BY schema_name, table_name, table_type
"""
