"""Topic jobs over the landed ``topic_messages`` envelope table.

Every job takes ``(spark, root)``, where ``root`` holds the Parquet tables, and returns a DataFrame.
Jobs that write (audit tables, archives) write below the session's shared work folder and return
what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.functions.text import utf8_text
from sluice.operators import audit as A
from sluice.operators import consumers as CG
from sluice.operators import topic_health as H
from sluice.operators.compaction import latest_per_key
from sluice.session import run_folder
from sluice.sources.tables import read_back, read_table, table_path
from sluice.sources.topics import ENVELOPE_SCHEMA, topic_scan

TOPICS_TABLE = "topic_messages"


def topics(spark: SparkSession, root: str, names: str | list[str] | None = None) -> DataFrame:
    return topic_scan(spark, table_path(root, TOPICS_TABLE), names)


def topic_key_value_text(spark: SparkSession, root: str) -> DataFrame:
    """Every landed message's key and value as UTF-8 text, NULLs kept."""
    return A.key_value_text(topics(spark, root))


def _audit_snapshot(
    spark: SparkSession, root: str, topic: str, value_encoding: str, show: bool, table: str | None = None
) -> DataFrame:
    path = table or f"{run_folder(spark, 'audit')}/{topic}"
    A.audit_create(spark, path)
    A.audit_overwrite(A.audit_project(topics(spark, root, topic), value_encoding), path)
    back = A.audit_scan(spark, path)
    if show:
        A.preview(back, 20, show=True)
    return back


def topic_audit_snapshot(
    spark: SparkSession, root: str, topic: str = "db-emp", show: bool = True, table: str | None = None
) -> DataFrame:
    """Bounded read of one topic, envelopes cast to text, replacing the audit table; read back.

    ``table`` is the folder of the audit table, whose rows each run replaces; a run without it
    makes a table of its own.
    """
    return _audit_snapshot(spark, root, topic, "text", show, table)


def topic_audit_base64(spark: SparkSession, root: str, topic: str = "db-emp") -> DataFrame:
    """Audit snapshot of a binary-payload topic with values kept exactly as base64 text."""
    return _audit_snapshot(spark, root, topic, "base64", False)


def audit_key_totals(spark: SparkSession, root: str, topic: str = "meter-readings") -> DataFrame:
    """Audit snapshot of the meter topic, totalled by key as integers, largest totals first."""
    audit = _audit_snapshot(spark, root, topic, "text", False)
    return A.order_totals(A.sum_by_key(audit))


def topic_preview(spark: SparkSession, root: str, topic: str = "db-emp", n: int = 20) -> DataFrame:
    """The first ``n`` messages of a topic by partition, offset and timestamp, payloads as text."""
    env = topics(spark, root, topic).select(
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
    )
    return A.preview(env, n, order=["partition", "offset", "timestamp"])


def delivery_report_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Delivered messages per topic partition with offset and time ranges."""
    return H.delivery_report(topics(spark, root))


def topic_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows landed, distinct messages and extra copies per topic."""
    return H.duplicate_report(topics(spark, root))


def topic_offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing offset ranges inside each topic partition."""
    return H.offset_gaps(topics(spark, root))


def late_message_report(spark: SparkSession, root: str, threshold_us: int = 3_600_000_000) -> DataFrame:
    """Messages whose timestamp lags earlier offsets of their partition by more than an hour."""
    return H.late_messages(topics(spark, root), threshold_us)


def topic_partition_skew(spark: SparkSession, root: str) -> DataFrame:
    """Spread of messages and keys over each topic's partitions."""
    return H.partition_skew(topics(spark, root))


def topic_archive_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the landed messages into an empty archive, then merge them again; read the archive.

    The second merge must add nothing, which is what makes repeated landings safe.
    """
    path = f"{run_folder(spark, 'archive')}/topic_archive"
    env = topics(spark, root)
    H.archive_merge(env, None).write.partitionBy("topic").mode("errorifexists").parquet(path)
    H.archive_merge(env, read_back(spark, path, ENVELOPE_SCHEMA)).write.partitionBy("topic").mode("append").parquet(path)
    return read_back(spark, path, ENVELOPE_SCHEMA).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestampType"
    )


def notes_sequence_check(
    spark: SparkSession, root: str, prefix: str = "note #", first: int = 1, last: int = 999
) -> DataFrame:
    """Numbers of the numbered text topic that are missing, repeated, stray or malformed."""
    return H.sequence_check(spark, topics(spark, root, "notes-seq"), prefix, first, last)


def topic_consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Messages that each consumer group has yet to read, per topic partition."""
    return CG.lag(topics(spark, root), read_table(spark, root, "consumer_offsets"))


def consumer_read_delay(spark: SparkSession, root: str) -> DataFrame:
    """How long messages waited until each consumer group had read them, per topic."""
    return CG.read_delays(topics(spark, root), read_table(spark, root, "consumer_offsets"))


def topic_latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The topics compacted: the latest message of each key, without deleted keys."""
    return latest_per_key(topics(spark, root))


def meter_reading_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Meter messages whose value is not an integer reading, with the reason."""
    return H.integer_rejects(topics(spark, root, "meter-readings"))


def topic_distinct_keys_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct keys per topic and day."""
    return H.distinct_keys_by_day(topics(spark, root))


def message_size_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate payload size percentiles per topic."""
    return H.value_size_quantiles(topics(spark, root))


def heavy_hitter_keys_approx(spark: SparkSession, root: str) -> DataFrame:
    """Keys carrying at least 1% of keyed traffic."""
    return H.heavy_hitters(topics(spark, root))


def topic_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Hourly topic volumes scored against each topic's typical hour."""
    return H.hourly_volume_anomalies(topics(spark, root))



# ---- reference SQL (DuckDB) over the same tables, used by the tests --------------------------

DELIVERY_REPORT_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset,
       max("offset") AS max_offset, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages)
GROUP BY topic, "partition"
"""

DUPLICATE_REPORT_SQL = """
SELECT topic, sum(n) AS landed_rows, count(*) AS messages, sum(n) - count(*) AS extra_copies,
       count(*) FILTER (WHERE n > 1) AS repeated_messages
FROM (SELECT topic, "partition", "offset", count(*) AS n FROM topic_messages GROUP BY ALL)
GROUP BY topic
"""

OFFSET_GAPS_SQL = """
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages))
WHERE nxt > "offset" + 1
"""

LATE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", "timestamp", prior_max,
       epoch_us(prior_max) - epoch_us("timestamp") AS lateness_us
FROM (SELECT topic, "partition", "offset", "timestamp",
             max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages))
WHERE epoch_us(prior_max) - epoch_us("timestamp") > 3600000000
"""

PARTITION_SKEW_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", key FROM topic_messages),
k AS (SELECT topic, "partition", decode(key) AS k, count(*) AS n FROM m WHERE key IS NOT NULL GROUP BY ALL),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY n DESC, k) AS rn FROM k) WHERE rn = 1),
p AS (SELECT topic, "partition", count(*) AS messages, count(*) FILTER (WHERE key IS NULL) AS null_keys FROM m GROUP BY ALL)
SELECT p.topic, p."partition", p.messages, p.messages / sum(p.messages) OVER (PARTITION BY p.topic) AS share,
       top.k AS top_key, coalesce(top.n, 0) AS top_key_messages, p.null_keys
FROM p LEFT JOIN top USING (topic, "partition")
"""

# Integer reading of trimmed text: sign, digits and an optional fraction, truncated, 32-bit.
_LENIENT_INT = """
CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
     AND TRY_CAST(regexp_extract({s}, '^([+-]?)', 1)
                  || coalesce(nullif(regexp_extract({s}, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT)
         BETWEEN -2147483648 AND 2147483647
THEN TRY_CAST(regexp_extract({s}, '^([+-]?)', 1)
              || coalesce(nullif(regexp_extract({s}, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) END
"""
_ASCII_TRIM = "trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

METER_REJECTS_SQL = f"""
WITH m AS (SELECT DISTINCT "partition", "offset", key, value FROM topic_messages WHERE topic = 'meter-readings'),
t AS (SELECT "partition", "offset", decode(key) AS key, decode(value) AS raw FROM m),
u AS (SELECT *, {_ASCII_TRIM.format(c='raw')} AS s FROM t),
v AS (SELECT *, {_LENIENT_INT.format(s='s')} AS iv,
             regexp_full_match(s, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') AS isnum FROM u)
SELECT "partition", "offset", key, raw,
       CASE WHEN raw IS NULL THEN 'null' WHEN s = '' THEN 'empty' WHEN isnum THEN 'range' ELSE 'format' END AS reason
FROM v WHERE iv IS NULL
"""

KEY_TOTALS_SQL = f"""
WITH t AS (SELECT decode(key) AS key, {_ASCII_TRIM.format(c='decode(value)')} AS s
           FROM topic_messages WHERE topic = 'meter-readings')
SELECT key, sum({_LENIENT_INT.format(s='s')}) AS value_total FROM t GROUP BY key
"""

SEQUENCE_CHECK_SQL = """
WITH m AS (SELECT DISTINCT "partition", "offset", value FROM topic_messages WHERE topic = 'notes-seq'),
t AS (SELECT regexp_full_match(decode(value), 'note #[0-9]+') AS numbered,
             TRY_CAST(regexp_extract(decode(value), '^note #([0-9]+)$', 1) AS BIGINT) AS number FROM m),
ok AS (SELECT number FROM t WHERE coalesce(numbered AND number IS NOT NULL, false)),
c AS (SELECT number, count(*) AS copies FROM ok GROUP BY number),
r AS (SELECT range AS number FROM range(1, 1000)),
j AS (SELECT coalesce(r.number, c.number) AS number, coalesce(c.copies, 0) AS copies FROM r FULL JOIN c ON r.number = c.number)
SELECT number, copies,
       CASE WHEN number NOT BETWEEN 1 AND 999 THEN 'out_of_range' WHEN copies = 0 THEN 'missing'
            WHEN copies = 1 THEN 'once' ELSE 'repeated' END AS status FROM j
UNION ALL
SELECT NULL, count(*), 'malformed' FROM t WHERE NOT coalesce(numbered AND number IS NOT NULL, false) HAVING count(*) > 0
"""

CONSUMER_LAG_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition" AS p, "offset" AS o, "timestamp" AS ts FROM topic_messages),
c AS (SELECT group_id, topic, "partition" AS p, max({'a': committed_at, 'o': committed_offset}) AS c
      FROM consumer_offsets GROUP BY ALL),
places AS (SELECT g.group_id, topic, p FROM (SELECT DISTINCT group_id, topic FROM c) g JOIN (SELECT DISTINCT topic, p FROM m) USING (topic)
           UNION SELECT group_id, topic, p FROM c)
SELECT group_id, topic, p AS "partition", any_value(c.c.o) AS committed_offset, any_value(c.c.a) AS committed_at,
       count(m.o) AS lag, arg_min(m.ts, m.o) AS oldest_pending_at
FROM places LEFT JOIN c USING (group_id, topic, p)
LEFT JOIN m ON m.topic = places.topic AND m.p = places.p AND m.o >= coalesce(c.c.o, 0)
GROUP BY group_id, topic, p
"""

READ_DELAY_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition" AS p, "offset" AS o, epoch_us("timestamp") AS ts FROM topic_messages),
r AS (SELECT group_id, m.topic, p, o, min(epoch_us(committed_at)) - any_value(ts) AS us
      FROM m JOIN consumer_offsets c ON c.topic = m.topic AND c."partition" = p AND committed_offset > o GROUP BY ALL),
d AS (SELECT group_id, topic, us // 1000000 - CASE WHEN us % 1000000 < 0 THEN 1 ELSE 0 END AS s FROM r)
SELECT group_id, topic, count(*) AS messages, quantile_disc(s, 0.5) AS median_s, quantile_disc(s, 0.95) AS p95_s,
       max(s) AS max_s
FROM d GROUP BY ALL
"""

LATEST_PER_KEY_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS n
      FROM topic_messages WHERE key IS NOT NULL)
WHERE n = 1 AND value IS NOT NULL
"""

SIZE_QUANTILE_ROWS_SQL = """
SELECT topic, count(*) AS rows, max(octet_length(value)) AS max_size
FROM topic_messages WHERE value IS NOT NULL GROUP BY topic
"""

ARCHIVE_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp", timestampType FROM topic_messages
"""

HOURLY_COUNTS_SQL = """
SELECT topic, time_bucket(INTERVAL 1 hour, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 hour, "timestamp") + INTERVAL 1 hour AS window_end, count(*) AS messages
FROM topic_messages GROUP BY ALL
"""

DEDUP_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType FROM topic_messages
"""

RUNNING_TOTALS_SQL = f"""
WITH t AS (SELECT decode(key) AS key, {_ASCII_TRIM.format(c='decode(value)')} AS s
           FROM topic_messages WHERE topic = 'meter-readings')
SELECT key, count(*) AS messages, sum({_LENIENT_INT.format(s='s')}) AS value_total FROM t GROUP BY key
"""

SCHEMA_ID_USAGE_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", hex(value) AS h FROM topic_messages
           WHERE topic IN ('employee-info', 'db-emp') AND octet_length(value) >= 5),
f AS (SELECT topic, ('0x' || substr(h, 1, 2))::INTEGER AS magic, ('0x' || substr(h, 3, 8))::BIGINT AS u FROM m)
SELECT topic, magic, (CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END)::INTEGER AS schema_id,
       count(*) AS messages,
       (CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END) IN (SELECT schema_id FROM avro_schemas) AS registered
FROM f GROUP BY topic, magic, u
"""

AUDIT_BASE64_SQL = """
SELECT decode(key) AS key, to_base64(value) AS value, topic, CAST("partition" AS VARCHAR) AS "partition",
       CAST("offset" AS VARCHAR) AS "offset",
       regexp_replace(strftime("timestamp", '%Y-%m-%d %H:%M:%S.%f'), '\\.?0+$', '') AS "timestamp",
       CAST(timestampType AS VARCHAR) AS timestampType
FROM topic_messages WHERE topic = 'db-emp'
"""
