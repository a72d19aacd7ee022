"""Ranked search of texts by their terms, accumulating short posting lists and skipping in long ones.

Documents are read once into a table of the terms that the queries ask for. Each batch of that table is
a shard with a posting list per term. For each query, the shard's short lists are summed into
accumulators, one per document. These then act as a single further list with known bounds: in the
long lists only documents are looked up whose accumulator and the lists' bounds could still
reach the best results. Scores are exact integers, so shards can be merged in any order.

A document with ``n`` terms, all repeats counted, scores the sum over the query's terms of
``weight * (10**9 * tf // (1000 * tf + 12 * m))`` with ``m = 75 + 25 * n * N // L``, for ``N``
documents of ``L`` terms together and ``weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm import tokens
from sluice.llm.best import Best, merge
from sluice.session import run_folder, ship_package

#: Queries that are answered in one pass over the documents; more take further passes.
QUERY_BLOCK = 2_000
#: A list is long if it holds this share of a shard's documents.
LONG = 1 / 16
#: Documents that share one bound of a long list.
BLOCK = 128


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """The ``k`` documents that score highest for each row of ``queries``: its id, ``rank``, document, ``score``.

    Terms are runs of ASCII letters, digits and all other characters beyond ASCII; only A to Z are
    lower-cased. A term repeated in a query counts each time. Documents that score 0 are not
    returned, and of equal scores the smaller id comes first. A NULL text has no term. Documents
    without an id count for the statistics of terms but are not returned.
    """
    spark = docs.sparkSession
    ship_package(spark)
    blocks = math.ceil(queries.count() / query_block)
    block = F.pmod(F.xxhash64(query_id, query_text), F.lit(max(blocks, 1)))
    found = None
    for number in range(max(blocks, 1)):
        rows = queries.where(block == number).select(query_id, F.col(query_text).alias("text")).collect()
        answers = _answer(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), [r["text"] for r in rows], k)
        kind = queries.select(query_id).schema
        ids = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], f"query long, {query_id} {kind[0].dataType.simpleString()}")
        named = answers.join(F.broadcast(ids), "query").select(query_id, "rank", F.col("id").alias(id_column), "score")
        found = named if found is None else found.unionByName(named)
    return found


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of the texts, and the number of its text."""
    data, bounds = tokens.text_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    first, last, owner = tokens.word_spans(data, bounds, tokens.SEPARATORS)
    return tokens.word_hashes(data, first, last), owner


def _answer(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    spark = docs.sparkSession
    hashes, owner = terms(pa.array(texts, pa.string()))
    vocabulary, asked = np.unique(hashes, return_inverse=True)
    wanted = [np.unique(asked[owner == q], return_counts=True) for q in range(len(texts))]
    path = f"{run_folder(spark, 'term_index')}/index"
    _index(docs, vocabulary).write.parquet(path)
    index = spark.read.parquet(path)
    n_docs, n_terms = index.agg(F.count(F.lit(1)), F.sum("n")).first()
    # One row per term of the queries.
    holding = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df")).collect()
    weights = np.zeros(len(vocabulary), np.int64)
    for r in holding:
        weights[r["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["df"] + 1)))
    shared = spark.sparkContext.broadcast((wanted, weights, n_docs, n_terms))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights, n_docs, n_terms = shared.value
        best = Best(len(wanted), k)
        for batch in batches:
            if batch.num_rows:
                shard = Shard(batch, weights, n_docs, n_terms)
                for query, (asked, times) in enumerate(wanted):
                    shard.search(query, asked, times, best)
        yield best.batch(("query", "id", "score"))

    found = index.where("id is not null").mapInArrow(shards, "query long, id long, score long")
    return merge(found, "query", "id", k)


def _index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document with a term: its number of terms, and those of the vocabulary with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.r_[shared.value, np.uint64(0)]
        size = len(known)
        for batch in batches:
            for step in tokens.steps(batch, "text"):
                hashes, owner = terms(step.column("text"))
                place = np.searchsorted(known[:-1], hashes)
                hit = (known[place] == hashes) & (place < size - 1)
                pairs, counts = np.unique(owner[hit] * size + place[hit], return_counts=True)
                rows = step.num_rows
                offsets = np.searchsorted(pairs, np.arange(rows + 1) * size).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        step.column("id").cast(pa.int64()),
                        pa.array(np.bincount(owner, minlength=rows), pa.int64()),
                        pa.ListArray.from_arrays(offsets, pa.array(pairs % size, pa.int32())),
                        pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32())),
                    ],
                    ["id", "n", "terms", "counts"],
                )

    return docs.mapInArrow(read, "id long, n long, terms array<int>, counts array<int>").where("n > 0")


class Shard:
    """The posting lists of one batch of documents."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int):
        self.ids = batch.column("id").to_numpy()
        lists = batch.column("terms")
        owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
        term = lists.flatten().to_numpy()
        tf = batch.column("counts").flatten().to_numpy().astype(np.int64)
        m = 75 + 25 * batch.column("n").to_numpy() * n_docs // n_terms
        gain = weights[term] * (10**9 * tf // (1000 * tf + 12 * m[owner]))
        order = np.argsort(term, kind="stable")
        self.docs, self.gains, term = owner[order], gain[order], term[order]
        self.begins = np.searchsorted(term, np.arange(len(weights) + 1))
        sizes = np.diff(self.begins)
        # Bounds of the long lists, by blocks of documents.
        self.long = sizes > batch.num_rows * LONG
        row = np.cumsum(self.long) - 1
        self.bounds = np.zeros((int(self.long.sum()), -(-batch.num_rows // BLOCK)), np.int64)
        self.row = row
        mine = np.flatnonzero(self.long[term])
        if len(mine):
            cell = row[term[mine]] * self.bounds.shape[1] + self.docs[mine] // BLOCK
            starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
            self.bounds.ravel()[cell[starts]] = np.maximum.reduceat(self.gains[mine], starts)

    def search(self, query: int, asked: np.ndarray, times: np.ndarray, best: Best) -> None:
        """Add this shard's results of one query to the best ones."""
        size = len(self.ids)
        there = self.begins[asked + 1] > self.begins[asked]
        asked, times = asked[there], times[there]
        is_long = self.long[asked]
        spans = [(slice(self.begins[t], self.begins[t + 1]), n) for t, n in zip(asked[~is_long], times[~is_long])]
        sums = np.zeros(size, np.int64)
        if spans:
            docs = np.concatenate([self.docs[s] for s, _ in spans])
            # Sums stay far below 2**53, so adding them as floating-point numbers is exact.
            sums = np.bincount(docs, np.concatenate([self.gains[s] * n for s, n in spans]), size).astype(np.int64)
        bounds = self.bounds[self.row[asked[is_long]]] * times[is_long][:, None]
        reach = sums + np.repeat(bounds.sum(axis=0), BLOCK)[:size]
        order = np.argsort(-bounds.max(axis=1, initial=0), kind="stable")
        lists = [(asked[is_long][i], times[is_long][i], bounds[i]) for i in order]
        open_ = np.flatnonzero(reach >= best.limit(query, 1))
        if len(open_) > 4 * best.k:
            # The most promising documents first: their scores close most of the others.
            ahead = np.sort(open_[np.argpartition(-reach[open_], 2 * best.k)[: 2 * best.k]])
            self._look_up(query, ahead, sums, reach, lists, best)
            rest = np.ones(size, bool)
            rest[ahead] = False
            open_ = np.flatnonzero((reach >= best.limit(query, 1)) & rest)
        self._look_up(query, open_, sums, reach, lists, best)

    def _look_up(self, query: int, docs: np.ndarray, sums: np.ndarray, reach: np.ndarray, lists: list, best: Best) -> None:
        """Score documents exactly, leaving each as soon as it cannot reach the best results."""
        limit, reach = best.limit(query, 1), reach[docs]
        for term, times, bound in lists:
            if not len(docs):
                return
            begin, end = self.begins[term], self.begins[term + 1]
            at = np.minimum(np.searchsorted(self.docs[begin:end], docs) + begin, end - 1)
            gain = np.where(self.docs[at] == docs, self.gains[at] * times, 0)
            # What a document could reach falls by what this list's bound promised too much.
            reach = reach - bound[docs // BLOCK] + gain
            docs, reach = docs[reach >= limit], reach[reach >= limit]
        best.add(query, reach, self.ids[docs])
