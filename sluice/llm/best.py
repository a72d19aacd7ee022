"""The best results of many queries, kept while a task reads one shard after another."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Best:
    """For each query, the ``k`` highest scores so far; of equal ones, those with smaller ids."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = [np.zeros(0, np.int64)] * queries
        self.ids = [np.zeros(0, np.int64)] * queries

    def limit(self, query: int, least: int) -> int:
        """The score that a further result needs at least."""
        known = self.scores[query]
        return max(least, int(known[-1])) if len(known) == self.k else least

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.r_[self.scores[query], scores], np.r_[self.ids[query], ids]
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores[query], self.ids[query] = scores[order], ids[order]

    def batch(self, names: tuple[str, str, str]) -> pa.RecordBatch:
        """All results as rows of query number, id and score."""
        query = np.repeat(np.arange(len(self.ids)), [len(x) for x in self.ids])
        none = np.zeros(0, np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(x, pa.int64()) for x in (query, np.concatenate([*self.ids, none]), np.concatenate([*self.scores, none]))],
            list(names),
        )


def merge(found: DataFrame, query: str, key: str, k: int) -> DataFrame:
    """The ``k`` best of all shards' results with their rank from 1.

    Spark cuts each query's rows to ``k`` in every task before it brings them together.
    """
    order = Window.partitionBy(query).orderBy(F.desc("score"), key)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
