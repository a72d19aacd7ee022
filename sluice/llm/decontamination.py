"""Benchmark passages in training documents, also in parts and in another order.

Greedy string tiling covers a passage with its longest word runs that the document has as well.
Runs may stand in any order in the document, and no word is covered twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm import tokens
from sluice.session import ship_package

#: The shortest tile, in words.
TILE_WORDS = 4
#: Share of a passage's words that tiles cover in a contaminated document.
COVERAGE = 0.6
#: Text of passages that one pass over the documents looks for; more take further passes.
PASSAGE_BYTES = 32 << 20

#: Pairs of equal places that are looked at together.
PAIRS = 1 << 20
_FILTER_BITS = np.uint64(22)


def contaminated(
    docs: DataFrame,
    passages: DataFrame,
    coverage: float = COVERAGE,
    tile_words: int = TILE_WORDS,
    passage_bytes: int = PASSAGE_BYTES,
) -> DataFrame:
    """Pairs ``(doc_id, item_id, coverage, n_tiles, longest_tile)`` of documents and passages.

    ``docs`` has ``doc_id`` and ``text``, ``passages`` has ``item_id`` and ``text``. A pair is
    returned if tiles of ``tile_words`` or more words cover at least ``coverage`` of the passage.
    A passage of fewer words is one tile. Letter case and ASCII punctuation don't count. Texts that
    are NULL or have no word match nothing; equal rows give one pair each time they occur in
    ``docs`` and one altogether in ``passages``.

    The passages are held by every task in blocks of ``passage_bytes`` of text, so that memory has
    a bound; all documents are read once for each block.
    """
    spark = docs.sparkSession
    ship_package(spark)
    passages = passages.select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text"))
    passages = passages.where("text is not null").distinct()
    total = passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + total // passage_bytes
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text")).where("text is not null")
    found = None
    for block in range(n_blocks):
        part = passages.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).orderBy("item_id", "text")
        held = spark.sparkContext.broadcast(Passages(part.toArrow(), tile_words))
        pairs = texts.mapInArrow(
            _search(held, coverage), "doc_id long, item_id long, coverage double, n_tiles long, longest_tile long"
        )
        found = pairs if found is None else found.union(pairs)
    return found


def without_contaminated(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents that have no passage. Documents with a NULL id are judged by their text."""
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    found = contaminated(keyed.select(F.col("_text").alias("doc_id"), "text"), passages)
    hit = found.select(F.col("doc_id").alias("_text")).distinct()
    return keyed.join(hit, "_text", "left_anti").drop("_text")


class Passages:
    """The words of a block of passages, and where each run of ``tile_words`` words occurs."""

    def __init__(self, table: pa.Table, tile_words: int):
        batch = table.combine_chunks().to_batches()
        batch = batch[0] if batch else pa.RecordBatch.from_pylist([], table.schema)
        data, bounds = tokens.text_bytes(batch.column("text"))
        first, last, owner = tokens.word_spans(data, bounds, tokens.SEPARATORS)
        self.ids = batch.column("item_id").to_numpy(zero_copy_only=False)
        self.sizes = np.bincount(owner, minlength=len(self.ids))
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.tile_words = tile_words
        words = tokens.word_hashes(data, first, last)
        # Shorter passages are looked for whole, by as many words as they have.
        self.seeds = {}
        for size in range(1, tile_words + 1):
            fits = self.sizes == size if size < tile_words else self.sizes >= size
            runs, at = word_runs(words, owner, size)
            chosen = fits[owner[at]]
            if chosen.any():
                runs, at = runs[chosen], at[chosen]
                order = np.argsort(runs, kind="stable")
                known = np.zeros(1 << int(_FILTER_BITS), bool)
                known[runs >> (np.uint64(64) - _FILTER_BITS)] = True
                self.seeds[size] = runs[order], at[order], known
        self.owner = owner


def word_runs(words: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``size`` words of one text, rolled on as Karp and Rabin do, and its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[j : j + n]
    at = np.flatnonzero(owner[:n] == owner[size - 1 :])
    return tokens.mix(total[at]), at


def _search(held, coverage: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages: Passages = held.value
        for whole in batches:
            for batch in tokens.steps(whole, "text"):
                data, bounds = tokens.text_bytes(batch.column("text"))
                first, last, owner = tokens.word_spans(data, bounds, tokens.SEPARATORS)
                words = tokens.word_hashes(data, first, last)
                rows = []
                for size, (seeds, places, known) in passages.seeds.items():
                    runs, at = word_runs(words, owner, size)
                    likely = known[runs >> (np.uint64(64) - _FILTER_BITS)]
                    rows += _tiled(runs[likely], at[likely], owner, seeds, places, passages, size, coverage)
                ids = batch.column("doc_id")
                columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(_KINDS)]
                yield pa.record_batch([ids.take(columns[0]), *columns[1:]], _NAMES)

    return search


_NAMES = ["doc_id", "item_id", "coverage", "n_tiles", "longest_tile"]
_KINDS = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]


def _tiled(runs, at, owner, seeds, places, passages: Passages, size: int, coverage: float) -> list[tuple]:
    """The covered pairs among texts and passages that share a run of ``size`` words."""
    low, high = np.searchsorted(seeds, runs, "left"), np.searchsorted(seeds, runs, "right")
    # A run that both sides repeat would make a pair for each combination. A passage that can be
    # covered at all is found from its distinct words alone, so those are counted first.
    hits = np.flatnonzero(high > low)
    if not len(hits):
        return []
    order = np.lexsort((runs[hits], owner[at[hits]]))
    hits = hits[order]
    new = np.r_[True, (np.diff(owner[at[hits]]) != 0) | (np.diff(low[hits]) != 0)]
    one = hits[new]
    spread = high[one] - low[one]
    place = places[np.repeat(low[one], spread) + np.arange(spread.sum()) - np.repeat(np.cumsum(spread) - spread, spread)]
    pair = np.repeat(owner[at[one]], spread) * len(passages.ids) + passages.owner[place]
    order = np.lexsort((place, pair))
    pair, place = pair[order], place[order]
    step = np.r_[size, np.where(np.diff(pair) == 0, np.minimum(np.diff(place), size), size)]
    begins = np.flatnonzero(np.r_[True, np.diff(pair) != 0])
    most = np.add.reduceat(step, begins)
    pair = pair[begins]
    pair = pair[most >= coverage * passages.sizes[pair % len(passages.ids)]]
    found = []
    by_text = owner[at[hits]]
    for text, item in zip(*np.divmod(pair, len(passages.ids))):
        own = hits[np.searchsorted(by_text, text, "left") : np.searchsorted(by_text, text, "right")]
        words = int(passages.sizes[item])
        tiles = place_tiles(*_matches_of(own, at, low, high, places, passages, int(item), size), size, words)
        covered = sum(tiles) / words
        if covered >= coverage:
            found.append((int(text), int(passages.ids[item]), covered, len(tiles), max(tiles)))
    return found


def _matches_of(own, at, low, high, places, passages: Passages, item: int, size: int) -> tuple[np.ndarray, ...]:
    """The matches of a text and a passage, as ``matches`` gives them.

    Where both repeat a run, each combination is a pair of places. The text is therefore read in steps of about
    ``PAIRS`` pairs, and matches that go on in the next step are joined.
    """
    own = own[np.argsort(at[own], kind="stable")]
    step = np.cumsum(high[own] - low[own]) // PAIRS
    found = []
    for part in np.split(own, np.flatnonzero(np.diff(step)) + 1):
        spread = high[part] - low[part]
        place = places[np.repeat(low[part], spread) + np.arange(spread.sum()) - np.repeat(np.cumsum(spread) - spread, spread)]
        mine = passages.owner[place] == item
        found.append(matches(np.repeat(at[part], spread)[mine], place[mine] - passages.begins[item], np.ones(mine.sum(), np.int64)))
    text, passage, runs = (np.concatenate(x) for x in zip(*found))
    text, passage, runs = matches(text, passage, runs)
    return text, passage, runs + size - 1


def matches(text: np.ndarray, passage: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces that follow each other on both sides, joined: where each begins there, and its length."""
    order = np.lexsort((text, text - passage))
    text, passage, lengths = text[order], passage[order], lengths[order]
    new = (np.diff(text - passage) != 0) | (text[1:] != text[:-1] + lengths[:-1])
    begins = np.flatnonzero(np.r_[True, new])[: len(text)]
    return text[begins], passage[begins], np.add.reduceat(lengths, begins) if len(begins) else lengths


def greedy_tiles(text: np.ndarray, passage: np.ndarray, size: int, n_words: int) -> list[int]:
    """Lengths of the tiles that cover a passage, longest first.

    ``text[i]`` and ``passage[i]`` are the first words of equal runs of ``size`` words. Equal runs
    that follow each other on both sides are one match.
    """
    begins, places, runs = matches(text, passage, np.ones(len(text), np.int64))
    return place_tiles(begins, places, runs + size - 1, size, n_words)


def place_tiles(text: np.ndarray, passage: np.ndarray, lengths: np.ndarray, size: int, n_words: int) -> list[int]:
    """Mark the longest match first; of one that meets marked words, the longest free part competes again."""
    waiting: dict[int, list[tuple[int, int]]] = {}
    for t, p, n in zip(text.tolist(), passage.tolist(), lengths.tolist()):
        waiting.setdefault(n, []).append((p, t))
    used_text: set[int] = set()
    used = [False] * n_words
    tiles = []
    for length in range(max(waiting), size - 1, -1):
        for p, t in sorted(waiting.pop(length, [])):
            if len(used_text) == n_words:
                return tiles
            free = [not used[p + i] and t + i not in used_text for i in range(length)]
            if all(free):
                tiles.append(length)
                used[p : p + length] = [True] * length
                used_text.update(range(t, t + length))
                continue
            start = None
            for i, ok in enumerate([*free, False]):
                if ok and start is None:
                    start = i
                elif not ok and start is not None:
                    if i - start >= size:
                        waiting.setdefault(i - start, []).append((p + start, t + start))
                    start = None
    return tiles
