"""Named Parquet tables below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; projections and filters applied later reach the scan."""
    return spark.read.parquet(table_path(root, name))


def read_back(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table this job wrote, with its known schema; empty if the write produced no files.

    A write of zero rows, or a stream that saw no data, leaves no data files to infer a schema
    from, so the schema is given rather than inferred.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
