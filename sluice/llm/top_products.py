"""The vectors with the largest inner products, exactly, by MaxScore over shards.

Each dimension is a posting list of integer components with known bounds. For one query and shard, the
lists whose bounds together stay below the score needed are non-essential: without the others,
no vector can be among the best. The essential lists are summed for all vectors of the shard; the others are
looked up, a few at a time, only for vectors that can still compete.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm import vectors
from sluice.llm.best import Best, merge
from sluice.session import ship_package

#: Components are multiplied by this and rounded down.
SCALE = 64
#: Queries that are sent to all tasks at once; more take further passes over the vectors.
QUERY_BLOCK = 8_192
#: Vectors that are searched first, to know from the start what score a result needs.
FIRST = 4_096
#: Lists that are looked up between two checks of which vectors still compete.
STRIDE = 8
#: A score below all others.
LOWEST = -(1 << 62)


def search(
    table: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """For each query its ``k`` best rows of ``table``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both tables have an id and a vector. A query's own row, told by its id, is not a result; of equal scores the
    smaller id comes first. Rows without an id, or whose vector is NULL or has a NULL or
    non-finite component, take no part. Shorter vectors end in zeros.
    """
    columns = [F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")]
    kept = vectors.usable(table.select(*columns), "vector").where("id is not null")
    asked = vectors.usable(queries.select(*columns), "vector").where("id is not null")
    ship_package(table.sparkSession)
    n, width = kept.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(width or 0, vectors.width(asked, "vector"))
    sample = kept.where(F.pmod(F.xxhash64("id"), F.lit(math.ceil(max(n, 1) / FIRST))) == 0)
    blocks = max(1, math.ceil(asked.count() / query_block))
    found = None
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow()
        ids = block.column("id").to_numpy()
        matrix = vectors.scaled(block.column("vector").combine_chunks(), SCALE, width)
        needed = np.full(len(ids), LOWEST, np.int64)
        for r in _search(sample, ids, matrix, needed, k).where(F.col("rank") == k).collect():
            needed[r["query"]] = r["score"]
        part = _search(kept, ids, matrix, needed, k)
        found = part if found is None else found.unionByName(part)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def _search(table: DataFrame, ids: np.ndarray, matrix: np.ndarray, needed: np.ndarray, k: int) -> DataFrame:
    shared = table.sparkSession.sparkContext.broadcast((ids, matrix, needed))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, matrix, needed = shared.value
        best = Best(len(ids), k)
        for batch in batches:
            if batch.num_rows:
                components = vectors.scaled(batch.column("vector"), SCALE, matrix.shape[1])
                search_shard(batch.column("id").to_numpy(), components, ids, matrix, needed, best)
        found = best.batch(("query", "id", "score"))
        query = pa.array(ids[found.column("query").to_numpy()], pa.int64())
        yield found.append_column("query_id", query)

    found = table.mapInArrow(shards, "query long, id long, score long, query_id long")
    return merge(found, "query", "id", k)


def search_shard(
    own: np.ndarray, components: np.ndarray, ids: np.ndarray, matrix: np.ndarray, needed: np.ndarray, best: Best
) -> None:
    """Add one shard's results of all queries to the best ones."""
    largest = max(np.abs(components).max(initial=0), np.abs(matrix).max(initial=0))
    # Floating-point numbers add up exactly below 2**53, and faster than integers.
    kind = np.float64 if int(largest) ** 2 * max(1, matrix.shape[1]) < 1 << 53 else np.int64
    lists = np.ascontiguousarray(components.T).astype(kind)
    low, high = components.min(axis=0), components.max(axis=0)
    bounds = np.maximum(matrix * low, matrix * high)
    orders = np.argsort(-bounds, axis=1, kind="stable")
    for query, (vector, order) in enumerate(zip(matrix.astype(kind), orders)):
        limit = best.limit(query, int(needed[query]))
        # What the lists from each place on can add at most.
        rest = np.r_[np.cumsum(bounds[query][order][::-1])[::-1], 0]
        essential = int(np.argmax(rest < limit)) if rest[-1] < limit else len(order)
        scores = vector[order[:essential]] @ lists[order[:essential]]
        open_ = np.flatnonzero((scores + rest[essential] >= limit) & (own != ids[query]))
        scores = scores[open_]
        for at in range(essential, len(order), STRIDE):
            some = order[at : at + STRIDE]
            scores = scores + vector[some] @ lists[np.ix_(some, open_)]
            stay = scores + rest[min(at + STRIDE, len(order))] >= limit
            open_, scores = open_[stay], scores[stay]
        if len(open_):
            best.add(query, scores.astype(np.int64), own[open_])
