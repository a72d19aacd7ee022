import datetime as dt
import random

from sluice.operators import topic_health as H
from sluice.sources.topics import ENVELOPE_SCHEMA

T0 = dt.datetime(2026, 3, 1)


# Envelopes below are made up for the tests.


def env(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def row(topic, part, off, minutes, key=None, value=b"v"):
    return (None if key is None else bytearray(key.encode()), bytearray(value), topic, part, off, T0 + dt.timedelta(minutes=minutes), 0)


def test_offset_gaps_across_buckets(spark):
    offs = [0, 1, 2, 5, 6, 9, 10, 11, 20, 2]
    df = env(spark, [row("t", 0, o, o) for o in offs] + [row("t", 1, o, o) for o in (7, 8)])
    got = sorted((r.partition, r.gap_start, r.gap_end, r.missing) for r in H.offset_gaps(df, bucket=4).collect())
    assert got == [(0, 3, 4, 2), (0, 7, 8, 2), (0, 12, 19, 8)]


def test_late_messages_match_brute_force(spark):
    rng = random.Random(5)
    rows = [row("t", p, o, o * 10 - (rng.choice([0, 0, 0, 90, 300]) if o else 0)) for p in (0, 1) for o in range(60)]
    rows += rows[:5]
    got = {(r.partition, r.offset): r.lateness_us for r in H.late_messages(env(spark, rows), 3_600_000_000, bucket=7).collect()}
    exp = {}
    for p in (0, 1):
        msgs = sorted({(r[4], r[5]) for r in rows if r[3] == p})
        for i, (o, ts) in enumerate(msgs):
            if i:
                prior = max(t for _, t in msgs[:i])
                lag = int((prior - ts).total_seconds() * 1_000_000)
                if lag > 3_600_000_000:
                    exp[(p, o)] = lag
    assert got == exp and exp


def test_volume_anomaly_flags_the_spike(spark):
    rows, off = [], 0
    for hour in range(48):
        n = 100 if hour == 30 else 10 + hour % 3
        for i in range(n):
            rows.append(row("t", 0, off, hour * 60 + i % 60))
            off += 1
    rows.append(row("t", 0, off, 50 * 60))
    out = H.hourly_volume_anomalies(env(spark, rows)).collect()
    flagged = sorted(r.hour_start for r in out if r.anomaly)
    assert flagged == [T0 + dt.timedelta(hours=h) for h in (30, 48, 49, 50)]
    kinds = {r.hour_start: r.kind for r in out if r.anomaly}
    assert kinds[T0 + dt.timedelta(hours=30)] == "spike" and kinds[T0 + dt.timedelta(hours=48)] == "drop"
    assert len(out) == 51


def test_partition_skew_top_key_ties_and_nulls(spark):
    rows = [row("t", 0, 0, 0, "b"), row("t", 0, 1, 0, "a"), row("t", 0, 2, 0, None), row("t", 0, 2, 0, None), row("t", 1, 0, 0, None)]
    got = {r.partition: (r.messages, r.share, r.top_key, r.top_key_messages, r.null_keys) for r in H.partition_skew(env(spark, rows)).collect()}
    assert got == {0: (3, 0.75, "a", 1, 1), 1: (1, 0.25, None, 0, 1)}


def test_archive_merge_is_idempotent_in_any_order(spark, folder):
    a = [row("t", 0, o, o, "k") for o in range(5)] + [row("u", 1, 0, 0)]
    b = [row("t", 0, o, o, "k") for o in range(3, 9)] + [row("t", 0, 3, 3, "k")]
    path = f"{folder}/archive"
    for batch in (b, a, b, a):
        df = env(spark, batch)
        try:
            current = spark.read.parquet(path)
        except Exception:
            current = None
        H.archive_merge(df, current).write.partitionBy("topic").mode("append").parquet(path)
    got = sorted((r.topic, r.partition, r.offset) for r in spark.read.parquet(path).collect())
    assert got == sorted({("t", 0, o) for o in range(9)} | {("u", 1, 0)})
