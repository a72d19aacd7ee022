"""Topic sources: Kafka, or topics already landed as envelope tables.

Every reader returns the seven-column Kafka envelope in its usual order:
``key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP,
timestampType INT``.

With ``fmt='kafka'`` the options go straight to Spark's Kafka source (``kafka.bootstrap.servers``,
``kafka.security.protocol``, ``kafka.sasl.mechanism``, ``kafka.sasl.jaas.config`` and so on), so
credentials always come from the caller. Any other format reads a landed envelope table, where
the topic filter is pushed down to the file scan.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


# File streams skip files that are older than the newest one by more than this; none may be.
ANY_AGE = "36500d"


def _topics(topics: str | Iterable[str] | None) -> list[str] | None:
    if topics is None:
        return None
    return [topics] if isinstance(topics, str) else list(topics)


def _restrict(df: DataFrame, topics: list[str] | None) -> DataFrame:
    if topics is not None:
        df = df.where(F.col("topic").isin(topics))
    # Archives laid out by topic or batch have those columns at the end; restore the envelope order.
    return df.select(*ENVELOPE_COLUMNS)


def topic_scan(
    spark: SparkSession,
    source: str | None,
    topics: str | Iterable[str] | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Bounded read of everything present in the topics (all topics when ``topics`` is None).

    ``source`` is the landed table's path; Kafka reads take no path (pass None).
    """
    names = _topics(topics)
    opts = dict(options or {})
    if fmt == "kafka":
        reader = spark.read.format("kafka").options(**opts)
        reader = reader.option("subscribe", ",".join(names or [])).option(
            "startingOffsets", "earliest"
        ).option("endingOffsets", "latest")
        return _restrict(reader.load(), None)
    return _restrict(spark.read.format(fmt).options(**opts).load(source), names)


def topic_stream(
    spark: SparkSession,
    source: str | None,
    topics: str | Iterable[str] | None = None,
    start: str = "latest",
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Unbounded read of a topic.

    For Kafka, ``start`` becomes ``startingOffsets`` and applies only to the first start of a
    query: after that, the checkpoint's offsets win. For a landed envelope folder, every file is
    new on the first start and the checkpoint records which files were taken.
    """
    names = _topics(topics)
    opts = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").options(**opts)
        reader = reader.option("subscribe", ",".join(names or [])).option("startingOffsets", start)
        return _restrict(reader.load(), None)
    reader = spark.readStream.format(fmt).schema(ENVELOPE_SCHEMA).option("maxFileAge", ANY_AGE).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path, base = _stream_path(source)
    if base is not None:
        reader = reader.option("basePath", base)
    return _restrict(reader.load(path), names)


def _stream_path(source: str) -> tuple[str, str | None]:
    """A file stream needs a folder or a pattern; a single landed file becomes a one-file pattern."""
    local = source.removeprefix("file:")
    if "://" in local or not os.path.isfile(local):
        return source, None
    folder, name = os.path.split(local)
    return os.path.join(folder, name[:-1] + "[" + name[-1] + "]"), folder


def topic_replay(
    spark: SparkSession,
    source: str | None,
    topics: str | Iterable[str] | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a topic from its earliest offset on every run, committing nothing back.

    Pair it with a fresh checkpoint folder per run; Spark's tasks take the place of a group of
    consumer threads, one task per topic partition or file split.
    """
    return topic_stream(spark, source, topics, start="earliest", fmt=fmt, options=options)


def distinct_messages(env: DataFrame) -> DataFrame:
    """One row per message identity (topic, partition, offset); re-landed copies are identical."""
    return env.dropDuplicates(["topic", "partition", "offset"])


def topic_publish(
    df: DataFrame,
    sink: str,
    topic: str,
    partitions: int = 8,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    published_at: dt.datetime | None = None,
    batch: int | None = None,
) -> None:
    """Publish messages (column ``value``, and ``key`` if present) to a topic and flush.

    With ``fmt='kafka'`` the broker assigns partitions and offsets; the write returns once every
    message is acknowledged, and a failed send fails the job. Otherwise the messages are appended
    to a landed envelope table. When rows carry a dense sequence number ``seq`` (0, 1, 2, ...),
    message ``seq`` goes to partition ``seq % partitions`` at offset ``seq // partitions`` after
    the offsets already there. Without it, each task writes to partition
    ``task % partitions`` with offsets from ``monotonically_increasing_id`` above the topic's
    current end: unique and rising in every partition, though not gapless, as Kafka offsets
    need not be either; no shuffle or sort is needed.

    With a ``batch`` number, a landed table keeps the messages in that batch's own folder, and
    publishing the batch again replaces them instead of adding more. (A Kafka broker takes no
    message back: there, a retried batch is delivered again.) A folder written
    in batches holds one topic and no other messages.
    """
    opts = dict(options or {})
    key = F.col("key") if "key" in df.columns else F.lit(None).cast("binary")
    if fmt == "kafka":
        df.select(key.alias("key"), F.col("value")).write.format("kafka").options(**opts).option(
            "topic", topic
        ).save()
        return
    ts = F.lit(published_at).cast("timestamp") if published_at else F.current_timestamp()
    try:
        existing = df.sparkSession.read.format(fmt).load(sink).where(F.col("topic") == topic)
        if batch is not None:
            existing = existing.where(F.col("batch") != batch)
    except Exception as exc:
        # A topic that does not exist yet starts at offset 0.
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        existing = None

    def save(messages: DataFrame) -> None:
        writer = messages.select(*ENVELOPE_COLUMNS).write.format(fmt).options(**opts)
        if batch is None:
            writer.mode("append").save(sink)
        else:
            writer.mode("overwrite").save(f"{sink}/batch={batch}")

    if "seq" not in df.columns:
        end = existing.agg(F.max("offset")).first()[0] if existing is not None else None
        base = 0 if end is None else end + 1
        save(
            df.select(
                key.alias("key"),
                F.col("value"),
                F.lit(topic).alias("topic"),
                F.pmod(F.spark_partition_id(), F.lit(partitions)).cast("int").alias("partition"),
                (F.monotonically_increasing_id() + F.lit(base)).alias("offset"),
                ts.alias("timestamp"),
                F.lit(0).alias("timestampType"),
            )
        )
        return
    # One row per topic partition: bounded by the topic's partition count.
    present = (
        existing.groupBy("partition").agg((F.max("offset") + 1).alias("_base"))
        if existing is not None
        else None
    )
    out = df.select(
        key.alias("key"),
        F.col("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.col("seq"), F.lit(partitions)).cast("int").alias("partition"),
        F.floor(F.col("seq") / F.lit(partitions)).cast("bigint").alias("_rel"),
        ts.alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    if present is not None:
        out = out.join(present, "partition", "left")
    else:
        out = out.withColumn("_base", F.lit(0))
    out = out.withColumn("offset", F.col("_rel") + F.coalesce(F.col("_base"), F.lit(0)))
    save(out)
