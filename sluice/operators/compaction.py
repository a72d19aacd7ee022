"""Log compaction: the current state of keyed topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.sources.topics import ENVELOPE_COLUMNS


def latest_per_key(env: DataFrame) -> DataFrame:
    """The message with the greatest offset of each key in each topic partition, all columns kept.

    Keys compare byte by byte. A key whose latest message has a NULL value is deleted; messages
    without a key hold no state. Each task keeps one message per key before the shuffle, so a key
    with most of the traffic costs no more than any other.
    """
    rest = [c for c in ENVELOPE_COLUMNS if c not in ("topic", "partition", "key")]
    latest = F.max_by(F.struct(*rest), "offset").alias("_m")
    compacted = env.where(F.col("key").isNotNull()).groupBy("topic", "partition", "key").agg(latest)
    return compacted.where(F.col("_m.value").isNotNull()).select("topic", "partition", "key", "_m.*").select(*ENVELOPE_COLUMNS)
