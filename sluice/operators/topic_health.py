"""Health reports over landed topic envelopes.

Scale notes. Message identity is (topic, partition, offset), so de-duplication shuffles on a key
with one value per message. Reports that need an order inside a topic partition never sort a whole
partition in one task: offsets are cut into fixed-size buckets, each bucket is sorted alone, and a
small per-bucket summary carries state from one bucket to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.text import lenient_int_reason, utc_wallclock, utf8_text
from sluice.sources.topics import distinct_messages

PART = ["topic", "partition"]
OFFSET_BUCKET = 1 << 20


def delivery_report(env: DataFrame) -> DataFrame:
    """Per topic partition: distinct messages, offset range and time range."""
    return (
        distinct_messages(env.select("topic", "partition", "offset", "timestamp"))
        .groupBy(*PART)
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )


def duplicate_report(env: DataFrame) -> DataFrame:
    """Per topic: rows landed, distinct messages, copies beyond the first, messages landed twice+."""
    per_message = env.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("n"))
    return per_message.groupBy("topic").agg(
        F.sum("n").alias("landed_rows"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("n") - F.count(F.lit(1))).alias("extra_copies"),
        F.count_if(F.col("n") > 1).alias("repeated_messages"),
    )


def _bucketed(df: DataFrame, bucket: int) -> DataFrame:
    """Distinct messages clustered by (topic, partition, offset bucket).

    One hash shuffle on the bucket key serves both the de-duplication (identities never span
    buckets) and the per-bucket windows that follow, so no second exchange is needed.
    """
    keyed = df.withColumn("_bucket", F.floor(F.col("offset") / F.lit(bucket)))
    return keyed.repartition(*PART, "_bucket").dropDuplicates(["topic", "partition", "_bucket", "offset"])


def offset_gaps(env: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Maximal runs of missing offsets strictly inside each partition's offset range."""
    offsets = _bucketed(env.select("topic", "partition", "offset"), bucket)
    inner = Window.partitionBy(*PART, "_bucket").orderBy("offset")
    within = (
        offsets.withColumn("_next", F.lead("offset").over(inner))
        .where(F.col("_next") > F.col("offset") + 1)
        .select(*PART, (F.col("offset") + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end"))
    )
    summary = offsets.groupBy(*PART, "_bucket").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi")
    )
    across_w = Window.partitionBy(*PART).orderBy("_bucket")
    across = (
        summary.withColumn("_next_lo", F.lead("_lo").over(across_w))
        .where(F.col("_next_lo") > F.col("_hi") + 1)
        .select(*PART, (F.col("_hi") + 1).alias("gap_start"), (F.col("_next_lo") - 1).alias("gap_end"))
    )
    return within.unionByName(across).withColumn(
        "missing", F.col("gap_end") - F.col("gap_start") + 1
    )


def late_messages(env: DataFrame, threshold_us: int = 3_600_000_000, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Messages whose timestamp trails the latest earlier-offset timestamp by more than a threshold."""
    msgs = _bucketed(env.select("topic", "partition", "offset", "timestamp"), bucket)
    before = (
        Window.partitionBy(*PART, "_bucket")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summary = msgs.groupBy(*PART, "_bucket").agg(F.max("timestamp").alias("_bucket_max"))
    carry_w = Window.partitionBy(*PART).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*PART, "_bucket", F.max("_bucket_max").over(carry_w).alias("_carry"))
    lateness = F.unix_micros("prior_max") - F.unix_micros("timestamp")
    return (
        msgs.withColumn("_inner", F.max("timestamp").over(before))
        .join(carry, [*PART, "_bucket"])
        .withColumn("prior_max", F.greatest("_inner", "_carry"))
        .withColumn("lateness_us", lateness)
        .where(F.col("lateness_us") > F.lit(threshold_us))
        .select(*PART, "offset", "timestamp", "prior_max", "lateness_us")
    )


def partition_skew(env: DataFrame) -> DataFrame:
    """Messages, share of the topic, top key and NULL-key count per topic partition.

    One pass: messages are counted per (topic, partition, key) with map-side combining, then one
    aggregation per partition takes the totals and the top key (most messages, then smallest
    text) as the minimum of (-count, key). Only the small per-partition result is windowed.
    """
    msgs = distinct_messages(env.select("topic", "partition", "offset", "key"))
    per_key = msgs.groupBy(*PART, "key").agg(F.count(F.lit(1)).alias("n"))
    keyed = F.col("key").isNotNull()
    per_part = per_key.groupBy(*PART).agg(
        F.sum("n").alias("messages"),
        F.coalesce(F.sum(F.when(~keyed, F.col("n"))), F.lit(0)).alias("null_keys"),
        F.min(F.when(keyed, F.struct((-F.col("n")).alias("neg"), utf8_text("key").alias("k")))).alias("_top"),
    )
    topic_total = Window.partitionBy("topic")
    return per_part.select(
        *PART,
        "messages",
        (F.col("messages") / F.sum("messages").over(topic_total)).alias("share"),
        F.col("_top.k").alias("top_key"),
        F.coalesce(-F.col("_top.neg"), F.lit(0)).cast("bigint").alias("top_key_messages"),
        F.col("null_keys").cast("bigint").alias("null_keys"),
    )


def archive_window(archive: DataFrame, batch: DataFrame) -> DataFrame:
    """The archive rows that can collide with a batch: same topic partition, offset in range.

    Only the batch's overall offset range reaches the driver; as a filter it prunes row groups.
    The ranges of the single topic partitions, one row each, are joined.
    """
    bounds = batch.groupBy(*PART).agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    whole = bounds.agg(F.min("_lo"), F.max("_hi")).first()
    near = archive.where(F.col("offset").between(whole[0], whole[1]))
    return near.join(bounds, PART).where(F.col("offset").between(F.col("_lo"), F.col("_hi"))).drop("_lo", "_hi")


def archive_merge(batch: DataFrame, archive: DataFrame | None) -> DataFrame:
    """Rows of ``batch`` whose identity is not yet in the archive, one per identity.

    Appending the result is an idempotent upsert: a batch merged again adds nothing, in any order.
    Only the archive rows within the batch's offset ranges are read for the comparison.
    """
    ident = ["topic", "partition", "offset"]
    new = distinct_messages(batch)
    if archive is not None:
        new = new.join(archive_window(archive, batch).select(*ident), ident, "left_anti")
    return new.select("topic", "partition", "offset", "key", "value", "timestamp", "timestampType")


def sequence_check(
    spark: SparkSession, env: DataFrame, prefix: str = "note #", first: int = 1, last: int = 999
) -> DataFrame:
    """Numbers in ``[first, last]`` that never arrived or arrived repeatedly; strays and malformed."""
    text = utf8_text("value")
    # The prefix is matched literally (quoted), then decimal digits to the end of the text.
    pattern = r"^\Q" + prefix.replace("\\E", "\\E\\\\E\\Q") + r"\E([0-9]+)\z"
    numbered = text.rlike(pattern)
    number = F.when(numbered, F.regexp_extract(text, pattern, 1).try_cast("bigint"))
    msgs = distinct_messages(env.select("topic", "partition", "offset", "value"))
    counts = (
        msgs.select(number.alias("number"), numbered.alias("numbered"))
        .groupBy("number", "numbered")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    expected = spark.range(first, last + 1).select(F.col("id").alias("number"))
    in_range = F.col("number").between(first, last)
    status = (
        F.when(~F.coalesce(F.col("numbered"), F.lit(True)), F.lit("malformed"))
        .when(F.col("number").isNull(), F.lit("malformed"))
        .when(~in_range, F.lit("out_of_range"))
        .when(F.col("copies") == 0, F.lit("missing"))
        .when(F.col("copies") == 1, F.lit("once"))
        .otherwise(F.lit("repeated"))
    )
    numbered_counts = counts.where(F.col("numbered") & F.col("number").isNotNull())
    listed = expected.join(numbered_counts, "number", "full_outer").select(
        "number", F.coalesce("copies", F.lit(0)).alias("copies"), F.lit(True).alias("numbered")
    )
    malformed = (
        counts.where(~F.col("numbered") | F.col("number").isNull())
        .groupBy()
        .agg(F.sum("copies").alias("copies"))
        .where(F.col("copies") > 0)
        .select(F.lit(None).cast("bigint").alias("number"), "copies", F.lit(False).alias("numbered"))
    )
    return listed.unionByName(malformed).select(
        "number", F.col("copies").cast("bigint").alias("copies"), status.alias("status")
    )


def integer_rejects(env: DataFrame) -> DataFrame:
    """Messages whose value is not an integer reading, with the reason."""
    reason = lenient_int_reason(utf8_text("value"))
    return (
        distinct_messages(env)
        .select(
            "partition",
            "offset",
            utf8_text("key").alias("key"),
            utf8_text("value").alias("raw"),
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def distinct_keys_by_day(env: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL keys per topic and UTC day, with exact row counts."""
    return env.groupBy("topic", F.to_date(utc_wallclock("timestamp")).alias("day")).agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("distinct_keys"),
        F.count(F.lit(1)).alias("rows"),
    )


def value_size_quantiles(env: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile payload sizes per topic (rank error 1/accuracy)."""
    size = F.octet_length("value")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    return (
        env.where(F.col("value").isNotNull())
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"), F.max(size).alias("max_size"))
        .select(
            "topic",
            "rows",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
            F.col("max_size").cast("int").alias("max_size"),
        )
    )


def heavy_hitters(
    env: DataFrame, support: float = 0.01, report_at: float = 0.0075, max_tracked: int = 10_000
) -> DataFrame:
    """Keys carrying at least ``support`` of all keyed messages, with estimated counts and shares.

    One aggregation builds a frequent-items sketch (``approx_top_k``) per task and merges them:
    no shuffle of the distinct keys, and memory bounded by ``max_tracked`` items however many keys
    there are. Keys are sketched as hex so they compare as bytes. With 10 000 tracked items the
    count error stays well inside 0.001 of the total; reporting at ``report_at`` (between half the
    support and the support) keeps every key at or above ``support`` and none below half of it.
    """
    keyed = env.where(F.col("key").isNotNull())
    top_k = int(2 / support) * 5
    sketch = keyed.agg(
        F.expr(f"approx_top_k(hex(key), {top_k}, {max_tracked})").alias("_top"),
        F.count(F.lit(1)).alias("_n"),
    )
    items = sketch.select(F.explode("_top").alias("_i"), "_n")
    return items.where(F.col("_i.count") >= F.col("_n") * F.lit(report_at)).select(
        utf8_text(F.unhex(F.col("_i.item"))).alias("key"),
        F.col("_i.count").cast("bigint").alias("est_count"),
        (F.col("_i.count") / F.col("_n")).alias("share"),
    )


def hourly_volume_anomalies(env: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Hourly message counts per topic scored against the topic's own median and MAD.

    Hours with no messages between a topic's first and last hour count as zero. ``score`` is the
    robust z-score 0.6745 * (messages - median) / MAD; hours with ``|score| > threshold`` are
    flagged, as a 'spike' or a 'drop'. When a topic's MAD is zero, any hour that differs from the
    median is flagged.
    """
    hour = F.window("timestamp", "1 hour").start
    counts = env.groupBy("topic", hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("messages"))
    span = counts.groupBy("topic").agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    grid = span.select(
        "topic", F.explode(F.sequence("lo", "hi", F.expr("interval 1 hour"))).alias("hour_start")
    )
    filled = grid.join(counts, ["topic", "hour_start"], "left").withColumn(
        "messages", F.coalesce("messages", F.lit(0)).cast("bigint")
    )
    med = filled.groupBy("topic").agg(F.percentile("messages", 0.5).alias("median"))
    dev = filled.join(med, "topic").withColumn("_absdev", F.abs(F.col("messages") - F.col("median")))
    mad = dev.groupBy("topic").agg(F.percentile("_absdev", 0.5).alias("mad"))
    scored = dev.join(mad, "topic").withColumn(
        "score",
        F.when(F.col("mad") > 0, F.lit(0.6745) * (F.col("messages") - F.col("median")) / F.col("mad")),
    )
    flag = F.when(F.col("mad") > 0, F.abs("score") > threshold).otherwise(
        F.col("messages") != F.col("median")
    )
    kind = (
        F.when(~flag, F.lit(None).cast("string"))
        .when(F.col("messages") > F.col("median"), "spike")
        .otherwise("drop")
    )
    return scored.select(
        "topic",
        "hour_start",
        (F.col("hour_start") + F.expr("interval 1 hour")).alias("hour_end"),
        "messages",
        F.col("median").alias("expected"),
        "mad",
        "score",
        flag.alias("anomaly"),
        kind.alias("kind"),
    )
