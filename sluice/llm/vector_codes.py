"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Nearest entries are found with bit masks. In every dimension the entries' coordinates are sorted, and each
place carries the set of entries before it as 64 bits. The entries within a radius of a coordinate are
then the difference of two such sets, and the sets of all dimensions ANDed leave the few entries whose
distance has to be worked out. A radius that proves too small is widened, so the result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm import vectors
from sluice.session import run_folder, ship_package

#: Components are multiplied by this and rounded down.
SCALE = 256
PARTS = 16
#: Entries of each codebook: as many as a mask has bits.
ENTRIES = 64
ROUNDS = 2


class Codebook:
    """The entries of one part, sorted by each coordinate."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.all = np.uint64((1 << len(entries)) - 1)
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.uint64(1) << order.astype(np.uint64)
        nothing = np.zeros((1, entries.shape[1]), np.uint64)
        self.before = np.concatenate([nothing, np.bitwise_or.accumulate(bits, axis=0)])
        # A start that fits most parts: the usual distance from an entry to the next one.
        gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        gaps[np.arange(len(entries)), np.arange(len(entries))] = gaps.max(initial=0)
        self.radius = int(np.sqrt(np.median(gaps.min(axis=1)))) + 1 if len(entries) > 1 else 1

    def within(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """The set of entries no further than ``radius`` from each part in any dimension."""
        found = np.full(len(parts), self.all)
        for d in range(parts.shape[1]):
            low = np.searchsorted(self.sorted[:, d], parts[:, d] - radius, side="left")
            high = np.searchsorted(self.sorted[:, d], parts[:, d] + radius, side="right")
            found &= self.before[high, d] ^ self.before[low, d]
        return found

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, the first of equal ones, and its squared distance."""
        entry, error = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
        open_, radius = np.arange(len(parts)), np.full(len(parts), self.radius, np.int64)
        while len(open_):
            left, row = self.within(parts[open_], radius), np.arange(len(open_))
            while True:
                row = row[left[row] != 0]
                if not len(row):
                    break
                lowest = left[row] & (~left[row] + np.uint64(1))
                left[row] ^= lowest
                found = np.log2(lowest.astype(np.float64)).astype(np.int64)
                at = open_[row]
                distance = ((parts[at] - self.entries[found]) ** 2).sum(axis=1)
                better = (distance < error[at]) | ((distance == error[at]) & (found < entry[at]))
                entry[at[better]], error[at[better]] = found[better], distance[better]
            # Every entry within the radius was looked at; a nearest one further away may have been missed.
            missed = error[open_] > radius**2
            open_, radius = open_[missed], radius[missed]
            known = error[open_] < np.iinfo(np.int64).max
            wide = np.ceil(np.sqrt(np.where(known, error[open_], 0).astype(np.float64))).astype(np.int64) + 1
            radius = np.where(known, wide, radius * 2)
        return entry, error


def encode(
    table: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Each vector's code: id, label, ``code`` (two hex digits per part), ``error`` and ``codebooks_sha256``.

    A codebook starts from the vectors with the smallest ids. In each round every part goes to its nearest entry,
    and entries move to the mean of their parts, rounded down. Only these means reach the driver, one
    row per entry. ``error`` is the squared distance between a vector and its code, and
    ``label_error`` its sum over all vectors with the same label. Rows whose vector is NULL or has a NULL or
    non-finite component are left out; shorter vectors end in zeros.
    """
    spark = table.sparkSession
    ship_package(spark)
    label = F.lit(None).cast("int") if label_column is None else F.col(label_column)
    kept = vectors.usable(
        table.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), label.alias("label")), "vector"
    )
    width = -(-vectors.width(kept, "vector") // parts) * parts
    first = kept.select("id", "vector").orderBy("id").limit(min(entries, ENTRIES)).toArrow()
    start = vectors.scaled(first.column("vector").combine_chunks(), SCALE, width)
    books = start.reshape(len(start), parts, width // parts).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _move(kept, books)
    told = ",".join(map(str, books.ravel().tolist()))
    path = f"{run_folder(spark, 'vector_codes')}/codes"
    _assign(kept, books).write.parquet(path)
    codes = spark.read.parquet(path)
    # One row per label, written so that Spark knows its size when it plans the join.
    totals = f"{path}-by-label"
    codes.groupBy("label").agg(F.sum("error").alias("label_error")).write.parquet(totals)
    by_label = spark.read.parquet(totals).withColumnRenamed("label", "_label")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias(id_column),
        "code",
        "error",
        "label_error",
        F.lit(hashlib.sha256(told.encode()).hexdigest()).alias("codebooks_sha256"),
        "label",
    )


def _split(batch: pa.RecordBatch, books: np.ndarray) -> np.ndarray:
    """The vectors of a batch cut into parts: part, vector, component."""
    parts, _, size = books.shape
    return vectors.scaled(batch.column("vector"), SCALE, parts * size).reshape(batch.num_rows, parts, size).transpose(1, 0, 2)


def _move(kept: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round."""
    n_parts, n_entries, size = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Codebook(book) for book in books]
        total = np.zeros((n_parts * n_entries, size + 1), np.int64)
        for batch in batches:
            for p, part in enumerate(_split(batch, books)):
                entry, _ = found[p].nearest(part)
                order = np.argsort(entry, kind="stable")
                if len(order):
                    begins = np.flatnonzero(np.r_[True, np.diff(entry[order]) > 0])
                    counted = np.c_[part, np.ones(len(part), np.int64)][order]
                    total[p * n_entries + entry[order][begins]] += np.add.reduceat(counted, begins, axis=0)
        used = np.flatnonzero(total[:, -1])
        offsets = np.arange(len(used) + 1, dtype=np.int32) * (size + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(total[used].ravel(), pa.int64()))],
            ["entry", "sums"],
        )

    places = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(size + 1)]
    moved = books.reshape(n_parts * n_entries, size).copy()
    for row in kept.select("vector").mapInArrow(sums, "entry long, sums array<long>").groupBy("entry").agg(*places).collect():
        *total, count = row[1:]
        moved[row["entry"]] = [t // count for t in total]
    return moved.reshape(books.shape)


def _assign(kept: DataFrame, books: np.ndarray) -> DataFrame:
    """The code and error of every vector."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Codebook(book) for book in books]
        for batch in batches:
            if not batch.num_rows:
                continue
            nearest = [book.nearest(part) for book, part in zip(found, _split(batch, books))]
            code = np.stack([entry for entry, _ in nearest], axis=1).astype(np.uint8)
            error = np.sum([error for _, error in nearest], axis=0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([row.tobytes().hex() for row in code]), pa.array(error, pa.int64())],
                ["id", "label", "code", "error"],
            )

    kind = {f.name: f.dataType.simpleString() for f in kept.schema}
    return kept.mapInArrow(codes, f"id {kind['id']}, label {kind['label']}, code string, error long")
