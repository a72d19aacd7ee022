"""Removal of text that an earlier document already has, byte for byte, by sorted suffixes.

A suffix array of a whole corpus has an entry for every byte. This one is sparse: of every window
of ``WINDOW`` bytes, the one 24-byte piece with the smallest hash is an anchor, so equal windows
have equal anchors wherever they stand. The work has three steps over the same blocks of documents:

1. Each block sends the hashes of its anchors; those that occur in one document only are dropped.
2. The suffixes at the remaining anchors go to ranges of the alphabetical order, whose bounds come
   from a sample. Each range sorts its suffixes and finds, for every window, the smallest document
   with the same bytes. Suffixes with the same first 24 bytes always share a range, so no match
   crosses a bound. Of equal suffixes, a block only sends the one in its smallest document.
3. Each block removes the windows that a smaller document has, there or in the block itself.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluice.llm import tokens
from sluice.session import ship_package

#: A repeat is this many bytes or longer.
WINDOW = 50
GRAM = 24
BEFORE = WINDOW - GRAM
#: Text of a block of documents, and text whose suffixes share a range.
BLOCK_BYTES = 2 << 20
RANGE_BYTES = 8 << 20
#: Most stretches of the alphabetical order. Where there are more ranges, several share a stretch, and the
#: hash of its first 24 bytes decides which one a suffix goes to. The driver holds bounds of stretches only.
STRETCHES = 64
#: Suffixes that the bounds are chosen from, for each stretch.
SAMPLED = 200

_ODD = np.uint64(0x9E3779B97F4A7C15)
_RESULTS = "kept_text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with what is left of each text once the repeats of earlier documents are removed.

    A byte is removed if a string of 50 bytes that covers it also starts in a document with a
    smaller id, judged on the texts as given. Matches never cross documents. Adds ``kept_text``
    (the remaining bytes; a character that lost some of its bytes is dropped), ``n_bytes``,
    ``n_removed``, ``n_spans`` (unbroken removed runs) and ``kept_sha256`` (of the remaining bytes),
    which replace columns of these names.

    A NULL text is empty. Documents with a NULL id have no place in the order: they lose nothing
    and take nothing from others. Rows with the same id lose nothing to each other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    added = spark.createDataFrame([], _RESULTS).schema
    docs = docs.drop(*added.names)
    total = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    n_blocks, n_ranges = 1 + total // BLOCK_BYTES, 1 + total // RANGE_BYTES
    spread = F.coalesce(F.xxhash64(F.col(id_column)) * F.col(id_column).isNotNull().cast("int"), F.lit(0))
    spread = F.when(F.col(id_column).isNull(), F.xxhash64(text_column)).otherwise(spread)
    blocks = docs.withColumn("_block", F.pmod(spread, F.lit(n_blocks)).cast("int"))
    n_stretches = min(n_ranges, STRETCHES)
    bounds = _bounds(docs, text_column, total, n_stretches)
    shares = -(-n_ranges // n_stretches)

    def read(table: pa.Table):
        return _Block(table, id_column, text_column)

    def send_grams(table: pa.Table) -> pa.Table:
        return read(table).gram_messages(n_ranges)

    def send_suffixes(table: pa.Table, shared: pa.Table) -> pa.Table:
        return read(table).suffix_messages(shared, n_ranges, bounds, shares) if table.num_rows else _NO_SUFFIXES

    result = StructType([*blocks.schema, *added])
    arrow = to_arrow_schema(result)

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        return read(table).without(found, arrow)

    shared = (
        blocks.groupBy("_block")
        .applyInArrow(send_grams, "bucket int, block int, grams binary, many binary")
        .groupBy("bucket")
        .applyInArrow(_shared_grams, "block int, bucket int, shared binary")
    )
    found = (
        blocks.groupBy("_block")
        .cogroup(shared.groupBy("block"))
        .applyInArrow(send_suffixes, "range int, block int, suffixes binary, docs binary, places binary, spans binary")
        .groupBy("range")
        .applyInArrow(_repeated_windows, "block int, places binary, windows binary")
    )
    return blocks.groupBy("_block").cogroup(found.groupBy("block")).applyInArrow(cut, result).drop("_block")


def _bounds(docs: DataFrame, text_column: str, total: int, n_stretches: int) -> np.ndarray:
    """First bytes of the suffixes that divide a sample of all suffixes into equal stretches."""
    if n_stretches == 1:
        return np.zeros(0, f"S{GRAM}")
    share = min(1.0, n_stretches * SAMPLED * 64 / total)
    at = F.pmod(F.xxhash64(text_column, F.lit("place")), F.greatest(F.length(text_column) - GRAM, F.lit(1))).cast("int")
    # A long text is as likely in the sample as all shorter ones of its length together.
    drawn = F.pmod(F.xxhash64(text_column), F.lit(1 << 30)) / float(1 << 30) < F.octet_length(text_column) * (share / 64)
    start = F.substring(F.col(text_column), at + 1, F.lit(GRAM)).alias("start")
    rows = docs.where(drawn).select(start, F.xxhash64(text_column).alias("text")).distinct().collect()
    starts = np.sort(np.array([r["start"].encode()[:GRAM] for r in rows], f"S{GRAM}"))
    return np.unique(starts[np.arange(1, n_stretches) * len(starts) // n_stretches]) if len(starts) else starts


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place and hash of every anchor, and the first and last start of the windows it stands for."""
    none = np.zeros(0, np.int64)
    if len(data) < WINDOW:
        return none, none.astype(np.uint64), none, none
    hashes = tokens.mix(data.astype(np.uint64) + np.uint64(1))
    eight = None
    for size in (1, 2, 4, 8):
        hashes = hashes[:-size] * (_ODD ** np.uint64(size)) + hashes[size:]
        eight = hashes if size == 4 else eight
    hashes = tokens.mix(hashes[: len(eight) - 16] * (_ODD ** np.uint64(8)) + eight[16:])
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < BEFORE + 1:
        step = min(width, BEFORE + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    inside = np.zeros(len(data) + 1, np.int8)
    long = np.flatnonzero(np.diff(bounds) >= WINDOW)
    inside[bounds[long]] += 1
    inside[bounds[long + 1] - WINDOW + 1] -= 1
    starts = np.flatnonzero(np.cumsum(inside[: len(least)], dtype=np.int8))
    if not len(starts):
        return none, none.astype(np.uint64), none, none
    place = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    return place[new], hashes[place[new]], starts[new], starts[np.r_[new[1:], len(starts)] - 1]


class _Block:
    """The documents of one block in an order that only their ids and texts decide."""

    def __init__(self, table: pa.Table, id_column: str, text_column: str):
        batch = table.combine_chunks()
        texts = pa.chunked_array(batch[text_column]).combine_chunks() if batch.num_rows else pa.array([], pa.string())
        ids = batch[id_column].to_pandas()
        order = np.argsort(ids.fillna(0).to_numpy(np.int64), kind="stable")
        sorted_ids = ids.to_numpy()[order]
        if len(order) and len(np.unique(ids.dropna())) < len(ids):
            keyed = [(0 if i != i or i is None else int(i), t or "", n) for n, (i, t) in enumerate(zip(ids, texts.to_pylist()))]
            order = np.array([n for _, _, n in sorted(keyed)])
            sorted_ids = ids.to_numpy()[order]
        self.table = batch.take(pa.array(order))
        self.data, self.bounds = tokens.text_bytes(texts.take(pa.array(order)))
        self.block = int(batch["_block"][0].as_py()) if batch.num_rows else 0
        self.named = np.array([i == i and i is not None for i in sorted_ids], bool)
        self.ids = np.array([int(i) if ok else 0 for i, ok in zip(sorted_ids, self.named)], np.int64)

    def _anchors(self):
        place, grams, first, last = anchors(self.data, self.bounds)
        owner = np.searchsorted(self.bounds, place, side="right") - 1
        keep = self.named[owner]
        return place[keep], tokens.mix(grams[keep]), first[keep], last[keep], owner[keep]

    def _buckets(self, grams: np.ndarray, n_buckets: int) -> np.ndarray:
        return ((grams & np.uint64(0xFFFFFFFF)) % np.uint64(n_buckets)).astype(np.int64)

    def _distinct(self, grams: np.ndarray, owner: np.ndarray, n_buckets: int):
        """The order of the grams by bucket and hash, and where each distinct one begins."""
        bucket, short = self._buckets(grams, n_buckets), grams >> np.uint64(32)
        order = np.argsort((bucket.astype(np.uint64) << np.uint64(32)) | short, kind="stable")
        bucket, short = bucket[order], short[order]
        new = np.flatnonzero(np.r_[True, (short[1:] != short[:-1]) | (bucket[1:] != bucket[:-1])])
        return order, new, bucket[new], short[new]

    def _smallest_equal(self, place: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """For each anchor, the first one with the same bytes around it and the same windows.

        Documents are in the order of their ids, so it stands in the smallest document.
        """
        spans = np.stack([place - last, place - first], axis=1).astype(np.uint8)
        rows = np.ascontiguousarray(np.concatenate([spans, _around(self.data, place)], axis=1))
        _, one, group = np.unique(rows.view(f"S{rows.shape[1]}").ravel(), return_index=True, return_inverse=True)
        return one[group]

    def gram_messages(self, n_buckets: int) -> pa.Table:
        _, grams, _, _, owner = self._anchors()
        if not len(grams):
            return _NO_GRAMS
        order, new, bucket, short = self._distinct(grams, owner, n_buckets)
        ids = self.ids[owner[order]]
        many = np.minimum.reduceat(ids, new) < np.maximum.reduceat(ids, new)
        parts = _runs(bucket)
        return pa.table(
            {
                "bucket": pa.array(bucket[parts[:-1]].astype(np.int32)),
                "block": pa.array(np.full(len(parts) - 1, self.block, np.int32)),
                "grams": [_planes(np.diff(short[a:b], prepend=np.uint64(0)), 4) for a, b in zip(parts, parts[1:])],
                "many": [np.packbits(many[a:b]).tobytes() for a, b in zip(parts, parts[1:])],
            },
            schema=_NO_GRAMS.schema,
        )

    def suffix_messages(self, shared: pa.Table, n_buckets: int, bounds: np.ndarray, shares: int = 1) -> pa.Table:
        place, grams, first, last, owner = self._anchors()
        if not len(grams) or not shared.num_rows:
            return _NO_SUFFIXES
        order, new, bucket, _ = self._distinct(grams, owner, n_buckets)
        parts = _runs(bucket)
        marks = dict(zip(shared["bucket"].to_pylist(), shared["shared"].to_pylist()))
        wanted = np.zeros(len(new), bool)
        for a, b in zip(parts, parts[1:]):
            if bits := marks.get(int(bucket[a])):
                wanted[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
        chosen = np.sort(order[np.repeat(wanted, np.diff(np.r_[new, len(order)]))])
        chosen = chosen[self._smallest_equal(place[chosen], first[chosen], last[chosen]) == np.arange(len(chosen))]
        place, first, last, ids = place[chosen], first[chosen], last[chosen], self.ids[owner[chosen]]
        text = _around(self.data, place)
        stretch = np.searchsorted(bounds, np.ascontiguousarray(text[:, BEFORE : BEFORE + GRAM]).view(f"S{GRAM}").ravel())
        target = stretch * shares + (grams[chosen] % np.uint64(shares)).astype(np.int64)
        order = np.argsort(target, kind="stable")
        parts = _runs(target[order])
        spans = np.stack([place - last, place - first], axis=1).astype(np.uint8)
        cut = [order[a:b] for a, b in zip(parts, parts[1:])]
        return pa.table(
            {
                "range": pa.array(np.array([target[c[0]] for c in cut], np.int32)),
                "block": pa.array(np.full(len(cut), self.block, np.int32)),
                "suffixes": [text[c].tobytes() for c in cut],
                "docs": [_planes(np.diff(ids[c], prepend=0).astype(np.uint64), 8) for c in cut],
                "places": [_planes(np.diff(place[c], prepend=0).astype(np.uint64), 8) for c in cut],
                "spans": [spans[c].tobytes() for c in cut],
            },
            schema=_NO_SUFFIXES.schema,
        )

    def without(self, found: pa.Table, schema: pa.Schema) -> pa.Table:
        change = np.zeros(len(self.data) + 1, np.int32)
        windows = np.zeros(len(self.data) + 1, np.uint32)
        for places, bits in zip(found["places"].to_pylist(), found["windows"].to_pylist()):
            windows[_whole(places, 8).astype(np.int64)] = np.frombuffer(bits, np.uint32)
        place, grams, first, last, owner = self._anchors()
        _, group, times = np.unique(grams, return_inverse=True, return_counts=True)
        again = np.flatnonzero(times[group] > 1)
        if len(again):
            place, first, last, owner = place[again], first[again], last[again], owner[again]
            one = self._smallest_equal(place, first, last)
            later = self.ids[owner] > self.ids[owner[one]]
            np.add.at(change, first[later], 1)
            np.add.at(change, last[later] + WINDOW, -1)
            windows[place[~later]] = windows[place[one[~later]]]
        place = np.flatnonzero(windows)
        for before in range(BEFORE + 1):
            starts = place[(windows[place] >> np.uint32(before)) & np.uint32(1) > 0] - before
            np.add.at(change, starts, 1)
            np.add.at(change, starts + WINDOW, -1)
        removed = np.cumsum(change[:-1]) > 0
        begins = removed.copy()
        begins[1:] &= ~removed[:-1] | np.isin(np.arange(1, len(removed)), self.bounds)
        count = lambda marks: np.diff(np.r_[0, np.cumsum(marks, dtype=np.int64)][self.bounds])
        kept = [self.data[a:b][~removed[a:b]].tobytes() for a, b in zip(self.bounds, self.bounds[1:])]
        columns = [*self.table.columns]
        columns += [
            pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()),
            pa.array(np.diff(self.bounds)),
            pa.array(count(removed)),
            pa.array(count(begins)),
            pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
        ]
        return pa.table(columns, names=schema.names).cast(schema)


def _shared_grams(table: pa.Table) -> pa.Table:
    """For each block, which of its anchor hashes also occur in another document."""
    grams = [np.cumsum(_whole(g, 4)) for g in table["grams"].to_pylist()]
    many = [np.unpackbits(np.frombuffer(m, np.uint8), count=len(g)) for m, g in zip(table["many"].to_pylist(), grams)]
    every = np.concatenate(grams)
    order = np.argsort(every, kind="stable")
    new = np.flatnonzero(np.r_[True, np.diff(every[order]) > 0])
    sizes = np.diff(np.r_[new, len(every)])
    shared = np.empty(len(every), bool)
    shared[order] = np.repeat((sizes > 1) | (np.maximum.reduceat(np.concatenate(many)[order], new) > 0), sizes)
    ends = np.cumsum([len(g) for g in grams])
    return pa.table(
        {
            "block": table["block"],
            "bucket": table["bucket"],
            "shared": [np.packbits(x).tobytes() for x in np.split(shared, ends[:-1])],
        }
    )


def _repeated_windows(table: pa.Table) -> pa.Table:
    """For each suffix that has any, the windows that also stand in a smaller document."""
    text = np.frombuffer(b"".join(table["suffixes"].to_pylist()), np.uint8).reshape(-1, BEFORE + WINDOW)
    docs = np.concatenate([np.cumsum(_whole(d, 8)).astype(np.int64) for d in table["docs"].to_pylist()])
    places = [np.cumsum(_whole(p, 8)) for p in table["places"].to_pylist()]
    spans = np.frombuffer(b"".join(table["spans"].to_pylist()), np.uint8).reshape(-1, 2)
    windows = repeated_windows(text, docs, spans[:, 0], spans[:, 1])
    out = {"block": [], "places": [], "windows": []}
    at = 0
    for block, place in zip(table["block"].to_pylist(), places):
        bits = windows[at : at + len(place)]
        at += len(place)
        if bits.any():
            out["block"].append(block)
            out["places"].append(_planes(place[bits > 0], 8))
            out["windows"].append(bits[bits > 0].tobytes())
    return pa.table(out, schema=pa.schema({"block": pa.int32(), "places": pa.binary(), "windows": pa.binary()}))


def repeated_windows(text: np.ndarray, docs: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Bit ``n`` of a row's result: a smaller document has the window from ``n`` bytes before the anchor.

    ``text`` holds the bytes around each anchor; row ``i`` stands for its windows ``low[i]`` to
    ``high[i]``. The rows are sorted by what follows the anchor and, apart from that, by what
    precedes it, read backwards. Two windows are equal if both orders have them together.
    """
    n = len(text)
    after, after_common = _sorted_suffixes(text[:, BEFORE:])
    ahead, ahead_common = _sorted_suffixes(text[:, BEFORE - 1 :: -1])
    result = np.zeros(n, np.uint32)
    right, left = np.empty(n, np.int64), np.empty(n, np.int64)
    for before in range(BEFORE + 1):
        right[after] = np.cumsum(after_common < WINDOW - before)
        left[ahead] = np.cumsum(ahead_common < before)
        rows = np.flatnonzero((low <= before) & (before <= high))
        if not len(rows):
            continue
        same = right[rows] * (n + 1) + left[rows]
        order = np.argsort(same, kind="stable")
        new = np.flatnonzero(np.r_[True, np.diff(same[order]) > 0])
        smallest = np.minimum.reduceat(docs[rows][order], new)
        rows = rows[order]
        later = docs[rows] > np.repeat(smallest, np.diff(np.r_[new, len(rows)]))
        result[rows[later]] |= np.uint32(1 << before)
    return result


def _sorted_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The alphabetical order of the rows, and how many bytes each shares with the row before it.

    Multikey sort: all rows by their first eight bytes, then only rows still equal by the next.
    """
    n, width = text.shape
    wide = np.zeros((n, -(-width // 8) * 8), np.uint8)
    wide[:, :width] = text
    keys = wide.view(">u8").astype(np.uint64)
    order = np.argsort(keys[:, 0], kind="stable")
    new = np.r_[True, np.diff(keys[order, 0]) > 0]
    for column in range(1, keys.shape[1]):
        equal = np.flatnonzero(~new | ~np.r_[new[1:], True])
        if not len(equal):
            break
        group, key = np.cumsum(new)[equal], keys[order[equal], column]
        by = np.lexsort((key, group))
        order[equal] = order[equal][by]
        group, key = group[by], key[by]
        new[equal] = np.r_[True, (group[1:] != group[:-1]) | (key[1:] != key[:-1])]
    ordered = wide[order, :width]
    differ = ordered[1:] != ordered[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return order, np.r_[-1, common]


def _around(data: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The bytes from ``BEFORE`` ahead of each place to ``WINDOW`` after it."""
    padded = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(WINDOW, np.uint8)])
    return np.lib.stride_tricks.sliding_window_view(padded, BEFORE + WINDOW)[place]


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and the end."""
    return np.r_[np.flatnonzero(np.r_[True, values[1:] != values[:-1]]), len(values)] if len(values) else np.zeros(1, np.int64)


def _planes(values: np.ndarray, width: int) -> bytes:
    """Unsigned values with all first bytes together, then all second ones: zeros compress well."""
    return values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()


def _whole(planes: bytes, width: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(f"<u{width}").ravel().astype(np.uint64)


_NO_GRAMS = pa.schema(
    {"bucket": pa.int32(), "block": pa.int32(), "grams": pa.binary(), "many": pa.binary()}
).empty_table()
_NO_SUFFIXES = pa.schema(
    {"range": pa.int32(), "block": pa.int32(), "suffixes": pa.binary(), "docs": pa.binary(), "places": pa.binary(), "spans": pa.binary()}
).empty_table()
