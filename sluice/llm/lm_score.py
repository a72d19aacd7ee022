"""Likelihood of texts under a subword lattice.

A word can be put together from the pieces of an existing vocabulary in many ways. Its lattice
probability is the sum over all of them, each the product of its pieces' probabilities. These start
from the vocabulary's scores and are fitted to the training texts once by expected counts. Every
single byte is a piece, so every text has a probability: the product of its words' and that of the
end, which is a piece as well.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm import tokens
from sluice.session import run_folder, ship_package

VOCABULARY = "piece_bpe_32k.model"
#: Added to the expected counts of the pieces, on average, in proportion to the vocabulary's own scores.
PRIOR = 0.1
#: Words of more bytes are gone through place by place, others together with all of their length.
LONG = 200
#: Words that make up at least this share of the training tokens are known to every task. There
#: can't be more than its inverse, whatever the corpus; all other words are joined.
FREQUENT = 1 / 200_000
#: Distinct words that a task takes on at once.
GATHERED = 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def score(
    docs: DataFrame,
    training: Column,
    vocabulary: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(doc_id, in_training, n_tokens, n_known, train_tokens, base_score, score)`` for each row.

    Texts are lower-cased from A to Z. Their tokens are the words, runs without ASCII white space,
    and one end. ``n_known`` tokens occur in the ``train_tokens`` tokens of the rows for which
    ``training`` holds. ``base_score`` sums the tokens' log10 probabilities with half a count added
    to each; ``score`` is the log10 probability of the text under the lattice.

    A text that is NULL or blank is an end alone. ``vocabulary`` is a SentencePiece model file, by
    default the one in the folder that the environment variable TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "lattice-score")
    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(training, F.lit(False)).alias("in_training"),
        F.col(text_column).alias("text"),
    )
    counted = texts.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted.write.parquet(f"{folder}/words")
    words = spark.read.schema(counted.schema).parquet(f"{folder}/words")
    known = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    ends = texts.where("in_training").count()
    total, distinct = known[0] + ends, known[1] + (ends > 0)

    pieces = read_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    start = spark.sparkContext.broadcast(pieces)
    expected = words.where("n > 0").mapInArrow(_expect(start), "piece int, n double").groupBy("piece").agg(F.sum("n"))
    pieces = pieces.refitted(dict(expected.toArrow().to_pandas().itertuples(index=False)), ends)
    fitted = spark.sparkContext.broadcast(pieces)

    base = lambda n: F.log10((n + 0.5) / F.lit(total + 0.5 * (distinct + 1)))
    scored = words.mapInArrow(_weigh(fitted), "key long, n long, model double").select(
        "key", (F.col("n") > 0).cast("long").alias("known"), base(F.col("n")).alias("base"), "model", "n"
    )
    scored.write.parquet(f"{folder}/scored")
    scored = spark.read.schema(scored.schema).parquet(f"{folder}/scored")

    frequent = F.col("n") >= max(1.0, total * FREQUENT)
    held = spark.sparkContext.broadcast(_Frequent(scored.where(frequent).drop("n").toArrow()))
    summed = texts.mapInArrow(
        _sum_frequent(held),
        "row long, doc_id long, in_training boolean, n_tokens long, known long, base double, model double, "
        "rare array<long>, times array<int>",
    )
    summed.write.parquet(f"{folder}/texts")
    summed = spark.read.schema(summed.schema).parquet(f"{folder}/texts")
    rare = summed.select("row", F.inline(F.arrays_zip(F.col("rare").alias("key"), F.col("times").alias("times"))))
    rest = (
        rare.join(scored.where(~frequent), "key")
        .groupBy("row")
        .agg(*(F.sum(F.col(c) * F.col("times")).alias(f"{c}_rest") for c in ("known", "base", "model")))
    )
    end = {"known": F.lit(int(ends > 0)), "base": base(F.lit(ends)), "model": F.lit(pieces.end / math.log(10))}
    whole = lambda c: F.col(c) + F.coalesce(F.col(f"{c}_rest"), F.lit(0)) + end[c]
    return summed.drop("rare", "times").join(rest, "row", "left").select(
        "doc_id",
        "in_training",
        (F.col("n_tokens") + 1).alias("n_tokens"),
        whole("known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        whole("base").alias("base_score"),
        whole("model").alias("score"),
    )


class Pieces:
    """Byte strings with log probabilities, found by their hashes."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        data, ends = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum([len(p) for p in pieces])
        self.longest = max(len(p) for p in pieces)
        hashes = tokens.word_hashes(data, np.r_[0, ends[:-1]], ends)
        self.order = np.argsort(hashes)
        self.hashes, self.logs = hashes[self.order], np.log(weights / weights.sum())[self.order]

    def refitted(self, counts: dict[int, float], ends: int) -> Pieces:
        """The same pieces with probabilities from expected counts, and that of the end of a text."""
        fitted = object.__new__(Pieces)
        fitted.longest, fitted.order, fitted.hashes = self.longest, self.order, self.hashes
        new = np.exp(self.logs) * PRIOR * len(self.logs)
        new[list(counts)] += list(counts.values())
        total = new.sum() + ends + PRIOR
        fitted.logs, fitted.end = np.log(new / total), math.log((ends + PRIOR) / total)
        return fitted

    def places(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and number of every piece in one word."""
        sums, found = tokens.prefix_sums(word), []
        for size in range(1, min(self.longest, len(word)) + 1):
            start = np.arange(len(word) - size + 1)
            hashes = tokens.span_hashes(sums, start, start + size)
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            hit = np.flatnonzero(self.hashes[at] == hashes)
            found.append((hit, hit + size, at[hit]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def edges(self, text: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """For words of equal length, the pieces from each start to each end: rows, numbers, log probabilities."""
        n, length = text.shape
        flat, first = np.ascontiguousarray(text).ravel(), np.arange(n) * length
        for end in range(1, length + 1):
            for start in range(max(0, end - self.longest), end):
                hashes = self._hashes(flat, first + start, first + end)
                at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
                rows = np.flatnonzero(self.hashes[at] == hashes)
                if len(rows):
                    yield start, end, rows, at[rows], self.logs[at[rows]]

    def _hashes(self, flat: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        if getattr(self, "_of", None) is not flat:
            self._of, self._sums = flat, tokens.prefix_sums(flat)
        return tokens.span_hashes(self._sums, first, last)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("_of", "_sums")}


def read_pieces(path: str) -> Pieces:
    """The pieces of a SentencePiece model that can stand in a word, and every single byte.

    A word begins with a space. The scores of a model made by merging are the negative ranks of the
    merges, and a piece's first weight falls with its rank as word frequencies do; the scores of a
    unigram model are log probabilities and are taken as they are.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    scores = {bytes([b]): None for b in range(256)}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ").encode()
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or b" " in piece[1:]):
            scores[piece] = model.get_score(i)
    given = np.array([np.nan if s is None else s for s in scores.values()])
    ranked = np.nanmin(given) < -1000
    weights = 1 / (10 - given) if ranked else np.exp(given)
    return Pieces(list(scores), np.where(np.isnan(weights), np.nanmin(weights), weights))


def forward(pieces: Pieces, text: np.ndarray) -> np.ndarray:
    """Log of the summed probability of all ways to reach each place of each word."""
    reached = np.full((text.shape[1] + 1, len(text)), -np.inf)
    reached[0] = 0
    for start, end, rows, _, logs in pieces.edges(text):
        reached[end, rows] = np.logaddexp(reached[end, rows], reached[start, rows] + logs)
    return reached


def reach(start: np.ndarray, end: np.ndarray, logs: np.ndarray, length: int) -> np.ndarray:
    """As ``forward``, for the pieces of one long word."""
    order = np.argsort(end, kind="stable")
    first = np.searchsorted(end[order], np.arange(1, length + 2)).tolist()
    starts, weights = start[order].tolist(), logs[order].tolist()
    reached = [0.0]
    for a, b in zip(first, first[1:]):
        ways = [reached[s] + w for s, w in zip(starts[a:b], weights[a:b])]
        most = max(ways)
        reached.append(most + math.log(sum([math.exp(w - most) for w in ways])))
    return np.array(reached)


def word_logs(pieces: Pieces, text: np.ndarray) -> np.ndarray:
    """Log probability of each of the words, which have one length."""
    length = text.shape[1]
    if length <= LONG:
        return forward(pieces, text)[-1]
    found = []
    for word in text:
        start, end, number = pieces.places(word)
        found.append(reach(start, end, pieces.logs[number], length)[-1])
    return np.array(found)


def _expected_in_long(pieces: Pieces, word: np.ndarray) -> np.ndarray:
    start, end, number = pieces.places(word)
    logs, length = pieces.logs[number], len(word)
    reached, onward = reach(start, end, logs, length), reach(length - end, length - start, logs, length)
    used = np.exp(reached[start] + logs + onward[length - end] - reached[-1])
    return np.bincount(number, weights=used, minlength=len(pieces.logs))


def expected_counts(pieces: Pieces, text: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How often each piece is used on average over all ways to put the words together."""
    if text.shape[1] > LONG:
        return sum(_expected_in_long(pieces, word) * n for word, n in zip(text, times))
    edges = list(pieces.edges(text))
    reached = np.full((text.shape[1] + 1, len(text)), -np.inf)
    reached[0] = 0
    for start, end, rows, _, logs in edges:
        reached[end, rows] = np.logaddexp(reached[end, rows], reached[start, rows] + logs)
    onward = np.full_like(reached, -np.inf)
    onward[-1] = 0
    counts = np.zeros(len(pieces.logs))
    for start, end, rows, numbers, logs in reversed(edges):
        path = onward[end, rows] + logs
        onward[start, rows] = np.logaddexp(onward[start, rows], path)
        used = np.exp(reached[start, rows] + path - reached[-1, rows]) * times[rows]
        counts += np.bincount(numbers, weights=used, minlength=len(counts))
    return counts


def _lower_words(texts: pa.Array):
    data, bounds = tokens.text_bytes(texts)
    data = _LOWER[data]
    first, last, owner = tokens.word_spans(data, bounds)
    return data, first, last, owner, tokens.word_hashes(data, first, last)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each task's distinct words with their counts in training texts, 0 for words of other texts."""
    keys, counts, words, gathered = [], [], [], 0

    def merged() -> pa.RecordBatch:
        every, first, group = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        n = np.bincount(group, weights=np.concatenate(counts), minlength=len(every)).astype(np.int64)
        return pa.record_batch([pa.concat_arrays(words).take(pa.array(first)), pa.array(n)], ["word", "n"])

    for whole in batches:
        for batch in tokens.steps(whole, "text"):
            data, first, last, owner, hashes = _lower_words(batch.column("text"))
            if not len(hashes):
                continue
            used = batch.column("in_training").to_numpy(zero_copy_only=False).astype(float)[owner]
            every, one, group = np.unique(hashes, return_index=True, return_inverse=True)
            keys.append(every)
            counts.append(np.bincount(group, weights=used, minlength=len(every)))
            words.append(_cut(data, first[one], last[one]))
            gathered += len(every)
            if gathered > GATHERED:
                yield merged()
                keys, counts, words, gathered = [], [], [], 0
    if gathered:
        yield merged()


def _cut(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """The bytes of each span as a binary value."""
    sizes = last - first
    ends = np.cumsum(sizes)
    at = np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1])
    buffers = [None, pa.py_buffer(np.r_[0, ends].astype(np.int32)), pa.py_buffer(data[at])]
    return pa.BinaryArray.from_buffers(pa.binary(), len(first), buffers)


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words of equal length as a matrix that begins with a space, with their counts and hashes."""
    waiting: list[pa.RecordBatch] = []

    def groups():
        table = pa.Table.from_batches(waiting).combine_chunks()
        data, bounds = tokens.text_bytes(table["word"].combine_chunks())
        hashes = tokens.word_hashes(data, bounds[:-1], bounds[1:])
        counts, sizes = table["n"].to_numpy(), np.diff(bounds)
        order = np.argsort(sizes, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            size = int(sizes[rows[0]])
            for part in np.array_split(rows, 1 + len(rows) * size // 1_000_000):
                text = np.full((len(part), size + 1), 32, np.uint8)
                text[:, 1:] = data[bounds[part][:, None] + np.arange(size)]
                yield text, counts[part], hashes[part]

    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) > 100_000:
            yield from groups()
            waiting = []
    if sum(b.num_rows for b in waiting):
        yield from groups()


def _expect(held):
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: Pieces = held.value
        total = np.zeros(len(pieces.logs))
        for text, counts, _ in _by_length(batches):
            total += expected_counts(pieces, text, counts)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(total[used])], ["piece", "n"])

    return expect


def _weigh(held):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, counts, hashes in _by_length(batches):
            logs = word_logs(held.value, text) / math.log(10)
            yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(counts), pa.array(logs)], ["key", "n", "model"])

    return weigh


class _Frequent:
    def __init__(self, table: pa.Table):
        keys = table["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.values = np.stack([table[c].to_numpy()[order].astype(float) for c in ("known", "base", "model")], axis=1)


def _sum_frequent(held):
    """Sums each text's frequent words and lists the others with their numbers of occurrences."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: _Frequent = held.value
        row = TaskContext.get().partitionId() << 40
        for whole in batches:
            for batch in tokens.steps(whole, "text"):
                n = batch.num_rows
                _, _, _, owner, hashes = _lower_words(batch.column("text"))
                at = np.searchsorted(words.keys, hashes)
                found = at < len(words.keys)
                found[found] = words.keys[at[found]] == hashes[found]
                sums = [np.bincount(owner[found], weights=v[at[found]], minlength=n) for v in words.values.T]
                rare, by = hashes[~found], owner[~found]
                order = np.lexsort((rare, by))
                rare, by = rare[order], by[order]
                new = np.flatnonzero(np.r_[True, (rare[1:] != rare[:-1]) | (by[1:] != by[:-1])][: len(rare)])
                ends = pa.array(np.searchsorted(by[new], np.arange(n + 1)).astype(np.int32))
                times = np.diff(np.r_[new, len(rare)]).astype(np.int32)
                yield pa.record_batch(
                    [
                        pa.array(row + np.arange(n)),
                        batch.column("doc_id").cast(pa.int64()),
                        batch.column("in_training"),
                        pa.array(np.bincount(owner, minlength=n)),
                        pa.array(sums[0].astype(np.int64)),
                        # Without any word, the sums of a batch are whole numbers.
                        pa.array(sums[1].astype(float)),
                        pa.array(sums[2].astype(float)),
                        pa.ListArray.from_arrays(ends, pa.array(rare[new].view(np.int64))),
                        pa.ListArray.from_arrays(ends, pa.array(times)),
                    ],
                    ["row", "doc_id", "in_training", "n_tokens", "known", "base", "model", "rare", "times"],
                )
                row += n

    return add
