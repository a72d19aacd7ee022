"""What consumer groups have read of a topic and what they have yet to read, from their commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.topic_health import OFFSET_BUCKET, PART


def current_commits(commits: DataFrame) -> DataFrame:
    """Each group's latest commit per topic partition; of two at the same time, the greater offset."""
    latest = F.max(F.struct("committed_at", "committed_offset")).alias("_c")
    return commits.groupBy("group_id", *PART).agg(latest).select("group_id", *PART, "_c.*")


def pending(messages: DataFrame, positions: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """For each position ``(topic, partition, offset)``, the distinct messages from there on.

    Returns ``messages`` (their number) and ``oldest_at`` (the timestamp of the first of them).
    Messages and positions are sorted together within buckets of offsets, where a running count
    answers all positions at once; the buckets' totals are then carried over. No message is joined
    to a position, and no task holds more than one bucket.
    """
    rows = (
        messages.select(*PART, "offset", "timestamp", F.lit(1).alias("_is"))
        .unionByName(positions.select(*PART, "offset", F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("_is")))
        .withColumn("_bucket", F.floor(F.col("offset") / bucket))
        .repartition(*PART, "_bucket")
        .dropDuplicates([*PART, "_bucket", "offset", "_is"])
    )
    onwards = Window.partitionBy(*PART, "_bucket").orderBy(F.desc("offset"), F.desc("_is"))
    within = rows.select(
        *PART,
        "_bucket",
        "offset",
        "_is",
        F.sum("_is").over(onwards.rowsBetween(Window.unboundedPreceding, 0)).alias("_n"),
        F.last("timestamp", ignorenulls=True).over(onwards.rowsBetween(Window.unboundedPreceding, 0)).alias("_oldest"),
    ).where("_is = 0")
    later = Window.partitionBy(*PART).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*PART, "_bucket").agg(
        F.sum("_is").alias("_total"), F.min(F.when(F.col("_is") == 1, F.struct("offset", "timestamp"))).alias("_first")
    )
    carried = totals.select(
        *PART,
        "_bucket",
        F.sum("_total").over(later).alias("_after"),
        F.last("_first.timestamp", ignorenulls=True).over(later).alias("_after_oldest"),
    )
    return within.join(carried, [*PART, "_bucket"]).select(
        *PART,
        "offset",
        (F.col("_n") + F.coalesce("_after", F.lit(0))).alias("messages"),
        F.coalesce("_oldest", "_after_oldest").alias("oldest_at"),
    )


def lag(messages: DataFrame, commits: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Messages that each group has yet to read, per partition of every topic it has a commit for.

    A group without a commit in a partition starts at its earliest message.
    """
    current = current_commits(commits)
    earliest = messages.groupBy(*PART).agg(F.min("offset").alias("_start"))
    read = current.select("group_id", "topic").distinct()
    places = (
        read.join(earliest, "topic")
        .select("group_id", *PART, "_start")
        .join(current, ["group_id", *PART], "full_outer")
        .withColumn("offset", F.coalesce("committed_offset", "_start"))
    )
    ahead = pending(messages, places.select(*PART, "offset"), bucket)
    return places.join(ahead, [*PART, "offset"], "left").select(
        "group_id",
        *PART,
        "committed_offset",
        "committed_at",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("lag"),
        F.col("oldest_at").alias("oldest_pending_at"),
    )


def read_delays(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Each group's delay from a message's timestamp to the commit that first covers it, per topic.

    Commits that say nothing new are dropped first: of all commits beyond an offset only the
    earliest counts. What is left cuts each partition into ranges that were read at one time, so a
    message finds its range by its offset alone. Delays are then counted by the second, and the
    quantiles are read off the counts.
    """
    per_partition = Window.partitionBy("group_id", *PART)
    beyond = per_partition.orderBy(F.desc("committed_offset")).rowsBetween(Window.unboundedPreceding, -1)
    steps = (
        commits.groupBy("group_id", *PART, "committed_offset")
        .agg(F.min("committed_at").alias("_at"))
        .withColumn("_sooner", F.min("_at").over(beyond))
        .where(F.col("_sooner").isNull() | (F.col("_at") < F.col("_sooner")))
    )
    below = F.lag("committed_offset").over(per_partition.orderBy("committed_offset"))
    ranges = steps.select(
        "group_id", *PART, "_at", F.coalesce(below, F.lit(0)).alias("_from"), F.col("committed_offset").alias("_to")
    )
    return _delays(messages, ranges)


def _delays(messages: DataFrame, ranges: DataFrame, width: int = 1 << 10) -> DataFrame:
    """Join messages to the ranges that hold their offset through blocks of offsets."""
    block = F.floor(F.col("offset") / width)
    sent = (
        messages.select(*PART, "offset", "timestamp", block.alias("_block"))
        .dropDuplicates([*PART, "offset"])
        .groupBy(*PART, "_block")
        .agg(F.collect_list(F.struct("offset", "timestamp")).alias("_sent"))
    )
    spread = ranges.where("_to > _from").withColumn(
        "_block", F.explode(F.sequence(F.floor(F.col("_from") / width), F.floor((F.col("_to") - 1) / width)))
    )
    read = F.filter("_sent", lambda m: (m["offset"] >= F.col("_from")) & (m["offset"] < F.col("_to")))
    late = F.transform(read, lambda m: F.floor((F.unix_micros("_at") - F.unix_micros(m["timestamp"])) / 1_000_000))
    counts = (
        spread.join(sent, [*PART, "_block"])
        .select("group_id", "topic", F.explode(late).alias("delay"))
        .groupBy("group_id", "topic", "delay")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    whole = Window.partitionBy("group_id", "topic")
    upto = F.sum("n").over(whole.orderBy("delay"))
    ranked = counts.select("group_id", "topic", "delay", "n", upto.alias("_upto"), F.sum("n").over(whole).alias("_all"))

    def quantile(percent: int):
        return F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * percent, F.col("delay")))

    return ranked.groupBy("group_id", "topic").agg(
        F.sum("n").alias("messages"),
        quantile(50).alias("median_s"),
        quantile(95).alias("p95_s"),
        F.max("delay").alias("max_s"),
    )
