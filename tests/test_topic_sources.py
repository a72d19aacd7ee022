import datetime as dt

from pyspark.sql import functions as F

from sluice.sources.topics import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, topic_publish, topic_scan

T0 = dt.datetime(2026, 3, 1)

# Envelopes below are made up for the tests.
ROWS = [(bytearray(b"k"), bytearray(b"v%d" % i), t, i % 2, i, T0, 0) for i, t in enumerate(["a", "b", "a", "c", "a"])]


def test_partitioned_archive_keeps_envelope_order_and_prunes(spark, folder):
    spark.createDataFrame(ROWS, ENVELOPE_SCHEMA).write.partitionBy("topic").parquet(f"{folder}/arch")
    df = topic_scan(spark, f"{folder}/arch", ["a", "c"])
    assert df.columns == ENVELOPE_COLUMNS
    assert sorted(r.offset for r in df.collect()) == [0, 2, 3, 4]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "topic" in plan


def test_publish_assigns_unique_rising_offsets(spark, folder):
    sink = f"{folder}/topic"
    seq = spark.range(10).select(F.col("id").alias("seq"), F.encode(F.col("id").cast("string"), "UTF-8").alias("value"))
    topic_publish(seq, sink, "t", partitions=3)
    topic_publish(seq, sink, "t", partitions=3)
    free = spark.range(7).select(F.encode(F.col("id").cast("string"), "UTF-8").alias("value")).repartition(4)
    topic_publish(free, sink, "u", partitions=2)
    topic_publish(free, sink, "u", partitions=2)
    back = topic_scan(spark, sink)
    for topic, n in (("t", 20), ("u", 14)):
        rows = back.where(F.col("topic") == topic).select("partition", "offset").collect()
        assert len(rows) == n == len({(r.partition, r.offset) for r in rows})
    t = sorted((r.partition, r.offset) for r in back.where("topic = 't'").collect())
    assert [o for p, o in t if p == 0] == list(range(8))
