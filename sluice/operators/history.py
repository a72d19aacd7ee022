"""The history of a keyless table's rows, kept from successive full copies of it.

A version is one distinct content of the table's columns, NULL equal to NULL. It is valid from the
time of the first copy that holds it to the time of the first later copy that does not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered_polls(polls: DataFrame, poll: str = "poll_id", at: str = "polled_at") -> DataFrame:
    """Each poll with its place in the order (from 1), its time and the time of the next one."""
    times = polls.groupBy(poll).agg(F.min(at).alias("_at"))
    # One row per poll: far fewer than a task holds, however large the polls are.
    order = Window.orderBy(poll)
    return times.select(
        poll, F.row_number().over(order).alias("_n"), "_at", F.lead("_at").over(order).alias("_next")
    )


def validity(
    polls: DataFrame,
    columns: Sequence[str],
    open_rows: DataFrame | None = None,
    poll: str = "poll_id",
    at: str = "polled_at",
) -> DataFrame:
    """The versions in ``polls`` with ``valid_from`` and ``valid_to``; NULL while the last poll has them.

    ``open_rows``, the still valid rows of an earlier result, are continued: they come back closed
    if the first poll lacks them, and otherwise keep their ``valid_from``. Everything about a
    version comes together in one aggregation, which drops repeated rows before the shuffle. Each
    version keeps one small entry for each poll that holds it.
    """
    order = numbered_polls(polls, poll, at)
    held = polls.join(F.broadcast(order), poll).select(*columns, "_n", "_at", "_next")
    if open_rows is not None:
        first = order.where("_n = 1").select(F.col("_at").alias("_next"))
        earlier = open_rows.select(*columns, F.lit(0).alias("_n"), F.col("valid_from").alias("_at"))
        held = held.unionByName(earlier.join(F.broadcast(first), how="left").select(*columns, "_n", "_at", "_next"))
    seen = F.array_sort(F.collect_set(F.struct("_n", "_at", "_next")))

    def is_edge(step: int) -> Column:
        """Entries whose neighbour before (-1) or after (1) is not the neighbouring poll."""
        return F.filter(
            "_seen",
            lambda x, i: F.coalesce(F.get("_seen", i + step)["_n"] != x["_n"] + step, F.lit(True))
            if step > 0
            else (i == 0) | (F.get("_seen", F.greatest(i - 1, F.lit(0)))["_n"] != x["_n"] - 1),
        )

    runs = F.arrays_zip(is_edge(-1).alias("first"), is_edge(1).alias("last"))
    return (
        held.groupBy(*columns)
        .agg(seen.alias("_seen"))
        .select(*columns, F.explode(runs).alias("_run"))
        .select(*columns, F.col("_run.first._at").alias("valid_from"), F.col("_run.last._next").alias("valid_to"))
    )


def differences(copy: DataFrame, source: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows that ``copy`` lacks ('insert') or has too many of ('delete') to equal ``source``.

    ``copies`` says how many. Repeated rows count, NULL equals NULL, and text compares exactly.
    """
    sides = source.select(*columns, F.lit(1).alias("_n")).unionByName(copy.select(*columns, F.lit(-1).alias("_n")))
    surplus = sides.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    action = F.when(F.col("_n") > 0, "insert").otherwise("delete")
    return surplus.select(*columns, action.alias("action"), F.abs("_n").alias("copies"))


def apply_differences(copy: DataFrame, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``copy`` after the changes that ``differences`` found."""
    signed = F.when(F.col("action") == "insert", F.col("copies")).otherwise(-F.col("copies"))
    counted = copy.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    total = counted.unionByName(changes.select(*columns, signed.alias("_n"))).groupBy(*columns).agg(F.sum("_n").alias("_n"))
    return total.where("_n > 0").select(*columns, F.explode(F.sequence(F.lit(1), "_n")).alias("_i")).drop("_i")
