"""Language of texts by cross-parsing entropy.

For each language a suffix automaton of labelled text recognises every substring of it. A text is
parsed from left to right into the longest phrases that the automaton knows; the fewer phrases a
language needs, the more the text resembles it. No other model is involved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm import tokens
from sluice.session import ship_package

UNKNOWN = "und"
#: Characters of labelled text in each language's automaton.
TRAINING_CHARS = 40_000
#: Characters that one labelled document contributes at most, so that many documents take part.
SAMPLE_CHARS = 400
#: Texts are parsed side by side in pieces of this many characters, the last one shorter.
PIECE = 256
#: Symbols of an automaton: the most frequent characters; all others are one symbol.
SYMBOLS = 64


def identify(
    docs: DataFrame,
    model: dict[str, np.ndarray],
    text_column: str = "text",
) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` for each whole text.

    ``lang_pred`` is the language with the fewest phrases for the text's length, as all automata
    are made of equally much text; equal languages go to the first by name.
    ``lang_score`` from 0 to 1 is how far the runner-up's cost exceeds the winner's:
    ``1 - winner / runner-up``, or 1 if there is one language. A text that is NULL or has no letter
    is ``und`` with score 0, as is every text if the model has no language. Columns of ``docs``
    that have the two names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # Few cells of an automaton's table are filled: only those are sent, and each task sets them.
    sent = {}
    for lang, table in model.items():
        at = np.flatnonzero(table >= 0).astype(np.int32)
        sent[lang] = table.shape, at, table.ravel()[at]
    held = spark.sparkContext.broadcast(sent)

    @F.pandas_udf("lang_pred string, lang_score double")
    def parse(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = {}
        for lang, (shape, at, values) in held.value.items():
            tables[lang] = np.full(shape, -1, np.int32)
            tables[lang].ravel()[at] = values
        for series in texts:
            parts = [
                _predict(step.column("text"), tables)
                for step in tokens.steps(pa.record_batch([pa.array(series, pa.string())], ["text"]), "text")
            ]
            yield pd.concat(parts) if parts else pd.DataFrame({"lang_pred": [], "lang_score": []})

    lettered = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    # Spark runs a deterministic function a second time for a filter on its result.
    parse = parse.asNondeterministic()
    parsed = docs.withColumn("_parsed", parse(F.when(lettered, _spaced(F.col(text_column)))))
    return parsed.withColumns(
        {"lang_pred": F.col("_parsed.lang_pred"), "lang_score": F.col("_parsed.lang_score")}
    ).drop("_parsed")


def train(
    labelled: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    training_chars: int = TRAINING_CHARS,
) -> dict[str, np.ndarray]:
    """An automaton for each language of ``labelled``, from a bounded sample of its texts.

    Each language gives ``training_chars`` characters: pieces from the middle of documents in the
    order of a hash of the text, so the sample depends neither on row order nor on partitions. Rows
    without text or language are not used.
    """
    rows = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
    rows = rows.where("lang is not null and length(text) > 0")
    pieces = -(-training_chars // SAMPLE_CHARS) * 2
    middle = F.greatest(F.lit(1), (F.length("text") / 2 - SAMPLE_CHARS / 2).cast("int"))
    # The smallest hashes of each language are found in every task before anything is shuffled.
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = F.lit(0.0)
    for lang, n in sorted(counts.items()):
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, 2 * pieces / n))).otherwise(share)
    drawn = rows.where(_unit_hash("text") < share).select(
        "lang", F.xxhash64("text").alias("order"), _spaced(F.substring("text", middle, F.lit(SAMPLE_CHARS))).alias("part")
    )
    texts: dict[str, list[str]] = {}
    for row in sorted(drawn.distinct().collect()):
        texts.setdefault(row["lang"], []).append(row["part"])
    return {lang: automaton("".join(parts)[:training_chars]) for lang, parts in sorted(texts.items())}


def _spaced(text: Column) -> Column:
    """Lower case between spaces, so that even a short text tells where its words begin and end."""
    return F.concat(F.lit(" "), F.lower(F.translate(text, "\n\t\r", "   ")), F.lit(" "))


def _unit_hash(column: str) -> Column:
    return F.pmod(F.xxhash64(column, F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))


def automaton(text: str) -> np.ndarray:
    """Transitions of the suffix automaton of ``text``: a row for each state, a column a symbol.

    State 0 is the start, -1 means that no substring goes on with the symbol. The last row holds
    the code point of each symbol; symbol 0 stands for every other character.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    values, counts = np.unique(codes, return_counts=True)
    known = np.sort(values[np.argsort(-counts, kind="stable")][: SYMBOLS - 1])
    symbols = symbol_numbers(known)[codes].tolist()
    step, link, longest, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(step)
        step.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        state = last
        while state != -1 and symbol not in step[state]:
            step[state][symbol] = new
            state = link[state]
        if state != -1:
            target = step[state][symbol]
            if longest[state] + 1 == longest[target]:
                link[new] = target
            else:
                clone = len(step)
                step.append(dict(step[target]))
                link.append(link[target])
                longest.append(longest[state] + 1)
                while state != -1 and step[state].get(symbol) == target:
                    step[state][symbol] = clone
                    state = link[state]
                link[target] = link[new] = clone
        last = new
    table = np.full((len(step) + 1, SYMBOLS), -1, np.int32)
    for state, moves in enumerate(step):
        table[state, list(moves)] = list(moves.values())
    table[-1, 1 : len(known) + 1] = known
    return table


def symbol_numbers(known: np.ndarray) -> np.ndarray:
    """The symbol of every code point."""
    numbers = np.zeros(0x110000, np.uint8)
    numbers[known] = np.arange(1, len(known) + 1)
    return numbers


def phrase_counts(codes: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The number of longest known phrases that each text is parsed into.

    ``codes`` holds the code points of all texts, ``bounds`` where each begins. Texts are parsed in
    pieces of ``PIECE`` characters, a step of all pieces at a time; a piece begins a phrase.
    """
    moves = np.ascontiguousarray(table[:-1])
    known = table[-1, 1:]
    symbols = symbol_numbers(known[known >= 0])[codes]
    sizes = np.diff(bounds)
    pieces = -(-sizes // PIECE)
    text = np.repeat(np.arange(len(sizes)), pieces)
    begin = bounds[:-1][text] + (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE
    length = np.minimum(PIECE, bounds[1:][text] - begin)
    order = np.argsort(-length, kind="stable")
    text, begin, length = text[order], begin[order], length[order]
    alive = np.searchsorted(-length, -np.arange(PIECE), side="left")
    flat, start = moves.ravel(), np.maximum(moves[0], 0)
    state = np.zeros(len(text), np.int32)
    phrases = np.ones(len(text), np.int64)
    for at in range(PIECE):
        n = alive[at]
        if not n:
            break
        symbol = symbols[begin[:n] + at]
        move = flat[state[:n] * SYMBOLS + symbol]
        ended = move < 0
        phrases[:n] += ended & (state[:n] > 0)
        state[:n] = np.where(ended, start[symbol], move)
    return np.bincount(text, weights=phrases, minlength=len(sizes))


def _predict(texts: pa.Array, model: dict[str, np.ndarray]) -> pd.DataFrame:
    sized = [t.encode("utf-32-le", "replace") if t else b"" for t in texts.to_pylist()]
    bounds = np.r_[0, np.cumsum([len(t) // 4 for t in sized])].astype(np.int64)
    codes = np.frombuffer(b"".join(sized), np.uint32)
    names = np.array([*model, UNKNOWN], dtype=object)
    if not model:
        return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "lang_score": 0.0})
    costs = np.stack([phrase_counts(codes, bounds, t) for t in model.values()], axis=1)
    best = costs.argmin(axis=1)
    ranked = np.sort(costs, axis=1)
    lead = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9) if len(model) > 1 else np.ones(len(texts))
    empty = np.diff(bounds) == 0
    return pd.DataFrame(
        {"lang_pred": np.where(empty, names[-1], names[best]), "lang_score": np.where(empty, 0.0, lead)}
    )
