"""Audit tables: topic envelopes kept as text, read back, totalled and previewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.text import lenient_int, utc_text, utf8_text
from sluice.sources.topics import ENVELOPE_COLUMNS

AUDIT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ENVELOPE_COLUMNS])


def key_value_text(env: DataFrame) -> DataFrame:
    """Topic, partition, offset, then key and value as UTF-8 text (NULL kept, nothing trimmed)."""
    return env.select(
        "topic", "partition", "offset", utf8_text("key").alias("key"), utf8_text("value").alias("value")
    )


def audit_project(env: DataFrame, value_encoding: str = "text") -> DataFrame:
    """The seven envelope columns as text, names and order kept.

    ``value_encoding='text'`` decodes the payload as UTF-8 (lossy for binary payloads);
    ``'base64'`` keeps binary payloads exactly, as standard padded base64.
    """
    if value_encoding == "base64":
        # Spark's base64 may break long output into MIME lines; the audit keeps one line.
        value: Column = F.translate(F.base64("value"), "\r\n", "")
    elif value_encoding == "text":
        value = utf8_text("value")
    else:
        raise ValueError(f"unknown value encoding {value_encoding!r}")
    return env.select(
        utf8_text("key").alias("key"),
        value.alias("value"),
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("string").alias("partition"),
        F.col("offset").cast("string").alias("offset"),
        utc_text("timestamp").alias("timestamp"),
        F.col("timestampType").cast("string").alias("timestampType"),
    )


def audit_create(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Create the empty seven-column text audit table unless it exists; True if created."""
    try:
        spark.read.format(fmt).load(path).schema
        return False
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        spark.createDataFrame([], AUDIT_SCHEMA).write.format(fmt).mode("errorifexists").save(path)
        return True


def audit_overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the audit table with the current snapshot."""
    df.write.format(fmt).mode("overwrite").save(path)


def audit_append(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    df.write.format(fmt).mode("append").save(path)


def audit_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the audit table back."""
    return spark.read.format(fmt).load(path)


def sum_by_key(audit: DataFrame) -> DataFrame:
    """Total the audit values per key after reading them as 32-bit integers.

    NULL keys form one group; values that are not integers are skipped, and a key with none
    totals NULL. Partial aggregation runs before the shuffle, so a hot key costs one row per
    map task.
    """
    return audit.groupBy("key").agg(F.sum(lenient_int("value")).alias("value_total"))


def order_totals(totals: DataFrame, value: str = "value_total") -> DataFrame:
    """Largest totals first, NULL totals last, ties by key with the NULL key last."""
    return totals.orderBy(F.col(value).desc_nulls_last(), F.col("key").asc_nulls_last())


def preview(df: DataFrame, n: int = 20, order: list[str] | None = None, show: bool = False) -> DataFrame:
    """The first ``n`` rows in a fixed order; ``show`` also prints the schema and rows untruncated."""
    out = df.orderBy(*order) if order else df
    out = out.limit(n)
    if show:
        df.printSchema()
        out.show(n, truncate=False)
    return out
