"""Relational sources: partitioned JDBC reads and the polling modes of a source connector.

A poll reads a table (or only the rows past a saved cursor), appends them to a target as one
poll batch, and only then saves the new cursor. Every read of a table goes back to the
database, so a poll first fixes its upper bound and reads ``(cursor, bound]``: a retried poll
reads the same rows and rewrites the same batch.

The polling functions take the table as a DataFrame, so they work the same over
``jdbc_table`` (pushdown of the cursor predicate into the database's WHERE clause) and over any
other table source.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.tables import read_back


def jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 1,
) -> DataFrame:
    """A database table, read in ``partitions`` parallel range slices of ``column`` when given."""
    props = dict(properties or {})
    if column is not None and partitions > 1:
        return spark.read.jdbc(
            url, table, column=column, lowerBound=lower, upperBound=upper,
            numPartitions=partitions, properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def require_columns(table: DataFrame, columns: Sequence[str]) -> None:
    """Reject cursor or key columns that the table does not have."""
    missing = [c for c in columns if c not in table.columns]
    if missing:
        raise ValueError(f"columns {missing} are not in the table (has {table.columns})")


def increment_bound(table: DataFrame, column: str) -> int | None:
    """The largest cursor value present now; fixed before the poll reads rows."""
    require_columns(table, [column])
    return table.agg(F.max(column)).first()[0]


def increment_rows(table: DataFrame, column: str, after: int | None, bound: int | None) -> DataFrame:
    """Rows with ``after < column <= bound`` (all up to the bound on the first poll)."""
    cond: Column = F.col(column).isNotNull()
    if after is not None:
        cond = cond & (F.col(column) > F.lit(after))
    if bound is not None:
        cond = cond & (F.col(column) <= F.lit(bound))
    return table.where(cond)


def date_key_bound(table: DataFrame, date_col: str, key_col: str) -> tuple[dt.date, int] | None:
    """The largest (date, key) pair among rows with a date, compared by date then key."""
    require_columns(table, [date_col, key_col])
    top = (
        table.where(F.col(date_col).isNotNull() & F.col(key_col).isNotNull())
        .agg(F.max(F.struct(date_col, key_col)).alias("m"))
        .first()["m"]
    )
    return None if top is None else (top[0], top[1])


def date_key_rows(
    table: DataFrame,
    date_col: str,
    key_col: str,
    after: tuple[dt.date, int] | None,
    bound: tuple[dt.date, int] | None,
) -> DataFrame:
    """Rows with a date whose (date, key) lies in ``(after, bound]``; NULL dates are never read."""
    d, k = F.col(date_col), F.col(key_col)
    cond: Column = d.isNotNull() & k.isNotNull()
    if after is not None:
        ad, ak = F.lit(after[0]), F.lit(after[1])
        cond = cond & ((d > ad) | ((d == ad) & (k > ak)))
    if bound is not None:
        bd, bk = F.lit(bound[0]), F.lit(bound[1])
        cond = cond & ((d < bd) | ((d == bd) & (k <= bk)))
    return table.where(cond)


def write_poll_batch(rows: DataFrame, target: str, poll_id: int, fmt: str = "parquet") -> None:
    """Write one poll's rows as the ``poll_id`` partition of the target, replacing only that one.

    Earlier polls stay; a retried poll with the same id overwrites its own partition.
    """
    (
        rows.withColumn("poll_id", F.lit(poll_id).cast("bigint"))
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("poll_id")
        .save(target)
    )


CURSOR_SCHEMA = "source string, poll_id bigint, cursor string, saved_at timestamp"


def save_cursor(spark: SparkSession, cursor_table: str, source: str, poll_id: int, cursor: dict) -> None:
    """Append the cursor reached by a poll; call only after the poll's rows are written.

    The cursor values are kept as JSON text (dates as ISO text), so one cursor table serves any
    cursor shape, NULL cursors included.
    """
    text = json.dumps({k: v.isoformat() if isinstance(v, dt.date) else v for k, v in cursor.items()})
    row = [(source, int(poll_id), text, dt.datetime.now(dt.timezone.utc))]
    spark.createDataFrame(row, CURSOR_SCHEMA).write.mode("append").parquet(cursor_table)


def finished_polls(spark: SparkSession, cursor_table: str, source: str) -> DataFrame:
    """The polls of a source that saved their cursor: ``(poll_id, cursor)``, one row each."""
    saved = read_back(spark, cursor_table, CURSOR_SCHEMA).where(F.col("source") == source)
    return saved.groupBy("poll_id").agg(F.max_by("cursor", "saved_at").alias("cursor"))


def last_poll(spark: SparkSession, cursor_table: str, source: str) -> tuple[int, dict] | None:
    """The latest finished poll of a source and its cursor, or None before the first."""
    last = finished_polls(spark, cursor_table, source).orderBy(F.col("poll_id").desc()).limit(1).collect()
    return (last[0]["poll_id"], json.loads(last[0]["cursor"])) if last else None


def load_cursor(spark: SparkSession, cursor_table: str, source: str) -> dict | None:
    """The cursor saved by the latest poll of a source, or None before the first poll."""
    last = last_poll(spark, cursor_table, source)
    return last[1] if last else None


def jdbc_snapshot(
    spark: SparkSession, url: str, tables: Sequence[str], properties: Mapping[str, str] | None = None
) -> dict[str, DataFrame]:
    """Every row of every listed table, as one DataFrame per table (a bulk poll)."""
    return {t: jdbc_table(spark, url, t, properties) for t in tables}


def jdbc_increment(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    after: int | None,
    properties: Mapping[str, str] | None = None,
) -> tuple[DataFrame, int | None]:
    """Rows whose integer cursor column is above ``after``, and the bound they were read up to.

    The comparison is pushed into the database's WHERE clause by the JDBC source.
    """
    src = jdbc_table(spark, url, table, properties)
    bound = increment_bound(src, column)
    return increment_rows(src, column, after, bound), bound


def jdbc_increment_by_date(
    spark: SparkSession,
    url: str,
    table: str,
    date_col: str,
    key_col: str,
    after: tuple[dt.date, int] | None,
    properties: Mapping[str, str] | None = None,
) -> tuple[DataFrame, tuple[dt.date, int] | None]:
    """Rows after a (date, key) cursor, and the (date, key) bound they were read up to."""
    src = jdbc_table(spark, url, table, properties)
    bound = date_key_bound(src, date_col, key_col)
    return date_key_rows(src, date_col, key_col, after, bound), bound


def poll_increment(
    spark: SparkSession,
    table: DataFrame,
    source: str,
    column: str,
    target: str,
    cursor_table: str,
    poll_id: int,
) -> int | None:
    """One incrementing poll end to end: load the cursor, write the rows, then save the cursor.

    Each row is stored with ``cursor_before`` and ``cursor_after``. A poll that fails before its
    cursor is saved is retried with the same ``poll_id``: it starts from the same saved cursor and
    replaces its own batch. A poll that did save its cursor is finished, and running it again does
    nothing. So no row is lost or written twice. Returns the latest cursor.
    """
    last = last_poll(spark, cursor_table, source)
    after = last[1]["cursor"] if last else None
    if last and last[0] >= poll_id:
        return after
    bound = increment_bound(table, column)
    nxt = bound if bound is not None and (after is None or bound > after) else after
    rows = increment_rows(table, column, after, bound)
    kind = table.schema[column].dataType
    stamped = rows.withColumns(
        {"cursor_before": F.lit(after).cast(kind), "cursor_after": F.lit(nxt).cast(kind)}
    )
    write_poll_batch(stamped, target, poll_id)
    save_cursor(spark, cursor_table, source, poll_id, {"cursor": nxt})
    return nxt


def route_tables(tables: DataFrame, prefix: str, catalog: str, include: Sequence[str] | None = None) -> DataFrame:
    """Pick tables ``(schema_name, tbl_name)`` of one catalog and allow-list; name each topic."""
    picked = tables.where(F.col("schema_name") == catalog)
    if include is not None:
        picked = picked.where(F.col("tbl_name").isin(list(include)))
    return picked.select("schema_name", "tbl_name", F.concat(F.lit(prefix), "tbl_name").alias("topic"))
