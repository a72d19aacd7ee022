"""Removal of runs of sentences that occur earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm import tokens
from sluice.llm.expressions import bound
from sluice.session import run_folder, ship_package

#: Consecutive sentences in a span.
SPAN = 3
#: A long sentence is cut before each word whose hash is the smallest among this many words on either side,
#: if the sentence goes on for at least ``CONTEXT`` words on either side of the cut.
NEIGHBOURS = 3
CONTEXT = 6

_ENDS = np.isin(np.arange(256), list(b".!?"))
_LINE_ENDS = np.isin(np.arange(256), list(b"\n\v\f\r"))


def remove_repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What is left of each text: ``(doc_id, n_sentences, n_removed, kept_text)``.

    Every run of ``SPAN`` consecutive sentences, however short, is looked up in the whole corpus. The
    first stays, by document id and then by place; all sentences that any other occurrence covers are
    removed, also within one document. Spacing around sentences doesn't count.

    A sentence ends with ``.``, ``!`` or ``?`` or with its line. Sentences of more than ``2 * CONTEXT``
    words are cut into several where their words say so, whatever stands further away, so a passage is
    cut alike wherever it begins.

    Texts that are NULL or blank have no sentence and give an empty ``kept_text``. Documents with a
    NULL id come last in the order. Rows that repeat an id and text are the same document and keep
    the same sentences; different texts of one id are ordered by a hash.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "sentence-spans")
    texts = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1)).alias("_order"),
        F.coalesce(F.xxhash64(text_column), F.lit(0)).alias("_text"),
        F.col(id_column).alias("doc_id"),
        F.arrow_udf(_split, "array<string>")(F.col(text_column)).alias("sentences"),
    )
    plain = F.transform("sentences", lambda s: F.rtrim(F.translate(s, "\t\n\r", "   ")))
    placed = texts.select("_order", "_text", F.posexplode(bound(plain, _span_hashes)).alias("at", "span"))
    placed.write.parquet(f"{folder}/spans")
    placed = spark.read.schema(placed.schema).parquet(f"{folder}/spans")
    first = placed.groupBy("span").agg(
        F.min(F.struct("_order", "_text", "at")).alias("first"), F.max(F.struct("_order", "_text", "at")).alias("last")
    )
    # As a table of its own it is shuffled anew for the join, and only then can Spark split the rows of a
    # very common span over several tasks.
    again = first.where("first != last").select("span", "first")
    again.write.parquet(f"{folder}/repeated")
    again = spark.read.schema(again.schema).parquet(f"{folder}/repeated")
    repeated = (
        placed.join(again, "span")
        .where(F.struct("_order", "_text", "at") != F.col("first"))
        .groupBy("_order", "_text")
        .agg(F.array_sort(F.collect_set("at")).alias("starts"))
    )
    kept = F.when(F.col("starts").isNull(), F.col("sentences")).otherwise(bound(F.col("sentences"), _between))
    return texts.join(repeated, ["_order", "_text"], "left").withColumn("kept", kept).select(
        "doc_id",
        F.size("sentences").cast("long").alias("n_sentences"),
        (F.size("sentences") - F.size("kept")).cast("long").alias("n_removed"),
        F.array_join("kept", "").alias("kept_text"),
    )


def _split(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in columns:
        steps = tokens.steps(pa.record_batch([texts], ["text"]), "text")
        yield pa.concat_arrays([*(split_sentences(step.column("text")) for step in steps), _NO_SENTENCES])


def split_sentences(texts: pa.Array) -> pa.Array:
    """The sentences of each text with the blanks after them; blanks before the first are left out."""
    data, bounds = tokens.text_bytes(texts)
    first, last, owner = tokens.word_spans(data, bounds)
    if not len(first):
        return pa.array([[]] * len(texts), _NO_SENTENCES.type)
    lines = np.r_[0, np.cumsum(_LINE_ENDS[data])]
    begins = np.ones(len(first), bool)
    begins[1:] = (owner[1:] != owner[:-1]) | _ENDS[data[last[:-1] - 1]] | (lines[first[1:]] > lines[last[:-1]])
    begins |= _cuts(tokens.word_hashes(data, first, last), np.cumsum(begins))
    starts = first[begins]
    edges = np.unique(np.r_[bounds, starts])
    pieces = pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data))
    counts = np.bincount(owner[begins], minlength=len(texts))
    ends = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32))
    return pa.ListArray.from_arrays(ends, pieces.filter(pa.array(np.isin(edges[:-1], starts))))


def _cuts(hashes: np.ndarray, sentence: np.ndarray) -> np.ndarray:
    """Whether a long sentence is cut before each word.

    Where the same few words go on and on, each round has a smallest one: there, a cut follows the last
    after at least ``2 * CONTEXT`` words, always before the same word.
    """
    cuts = np.zeros(len(hashes), bool)
    inner = slice(CONTEXT, len(hashes) - CONTEXT)
    if len(hashes) > 2 * CONTEXT:
        own = hashes[inner]
        cuts[inner] = sentence[: -2 * CONTEXT] == sentence[2 * CONTEXT :]
        for k in range(1, NEIGHBOURS + 1):
            cuts[inner] &= own <= hashes[CONTEXT - k : len(hashes) - CONTEXT - k]
            cuts[inner] &= own <= hashes[CONTEXT + k : len(hashes) - CONTEXT + k]
    at = np.flatnonzero(cuts)
    if len(at):
        fresh = np.r_[True, np.diff(at) > NEIGHBOURS]
        turn = (at - at[fresh][np.cumsum(fresh) - 1]) // (2 * CONTEXT)
        cuts[at] = fresh | np.r_[False, turn[1:] != turn[:-1]]
    return cuts


_NO_SENTENCES = pa.array([], pa.list_(pa.string()))


def _span_hashes(sentences: Column) -> Column:
    """A hash of the span that begins at each sentence."""
    return F.transform(
        F.slice(sentences, F.lit(1), F.greatest(F.size(sentences) - (SPAN - 1), F.lit(0))),
        lambda _, i: F.xxhash64(*(F.get(sentences, i + j) for j in range(SPAN))),
    )


def _between(sentences: Column) -> Column:
    """The sentences that no removed span covers: those between the end of one and the next start."""
    gaps = F.transform(
        F.concat(F.array(F.lit(-SPAN)), "starts"),
        lambda start, i: F.slice(
            sentences,
            start + SPAN + 1,
            F.greatest(F.coalesce(F.get("starts", i), F.size(sentences)) - start - SPAN, F.lit(0)),
        ),
    )
    return F.flatten(gaps)
