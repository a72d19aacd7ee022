"""Restartable ingestion of a CSV drop folder into the emp table.

Deliveries land as files below a drop folder, one subfolder per delivery, so a file delivered
again under the same name is a new file. The file stream's checkpoint records which files were
taken, so a restart never rereads a finished file. Each micro-batch:

* keeps files whose names wholly match the pattern,
* reads them as numbered lines, long files in several tasks,
* appends good typed rows to the emp table, bad lines with the reason to the quarantine and one
  entry per delivery to the ledger; all three writes are keyed by batch id, so a replayed batch
  rewrites its own part instead of adding to it.

Files whose names begin with a dot or an underscore are hidden from Spark and never taken, nor are files
of no bytes.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators import csv_drop as CD
from sluice.session import run_folder
from sluice.sources.topics import ANY_AGE
from sluice.streaming.jobs import start


def _delivery() -> list[Column]:
    """Name and arrival of a row's file."""
    # The name comes percent-encoded; a plus sign in it is only a plus sign.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return [name.alias("file_name"), F.col("_metadata.file_modification_time").alias("arrived_at")]


def numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``(file_name, arrived_at, line_no, line)`` of the files, whatever their size.

    Spark reads a long file in splits, and none of them knows how many lines come before it. Each task
    therefore numbers the lines that it reads, and a table with one row per split says where each
    split's numbers begin. A final line break ends the last line; it does not start an empty one.
    """
    # Names may hold characters that stand for others in a pattern.
    plain = [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]
    lines = spark.read.option("lineSep", "\n").text(plain).select(
        *_delivery(),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    stored = f"{run_folder(spark, 'drop_lines')}/lines"
    lines.write.parquet(stored)
    lines = spark.read.schema(lines.schema).parquet(stored)
    ahead = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("_path", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(ahead), F.lit(0))).drop("_n")
    number = F.col("_id") - F.col("_first") + F.col("_before") + 1
    return lines.join(splits, ["_path", "_start"]).select(
        "file_name", "arrived_at", number.cast("int").alias("line_no"), "line"
    )


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files below ``folder/<delivery>/``: path, name and arrival, without their content."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("maxFileAge", ANY_AGE)
        .option("basePath", folder)
        .load(f"{folder}/*/*")
        .select("path", *_delivery())
    )


def ingest_drop_folder(
    spark: SparkSession,
    folder: str,
    emp_table: str,
    quarantine: str,
    ledger: str,
    checkpoint: str,
    pattern: str = CD.DEFAULT_PATTERN,
    interval: str | None = None,
) -> StreamingQuery:
    """Run the drop-folder ingestion; returns the query (finished when ``interval`` is None)."""
    files = read_drop_folder(spark, folder).where(CD.name_matches(F.col("file_name"), pattern))

    def batch_write(batch: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in batch.select("path").collect()]
        if not paths:
            return
        parsed = CD.parse_lines(numbered_lines(batch.sparkSession, paths), pattern).persist()
        part = f"batch_id={batch_id}"
        CD.good_rows(parsed).write.mode("overwrite").parquet(f"{emp_table}/{part}")
        CD.quarantine(parsed).write.mode("overwrite").parquet(f"{quarantine}/{part}")
        CD.ledger(batch, parsed, pattern).write.mode("overwrite").parquet(f"{ledger}/{part}")
        parsed.unpersist()

    return start(files.writeStream.foreachBatch(batch_write), checkpoint, interval)
