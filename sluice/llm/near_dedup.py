"""Near-duplicate documents by weighted-Jaccard similarity of their word shingles.

Each distinct text gets a BagMinHash signature of its shingle multiset. Equal runs of signature
components (bands) put texts into common buckets, the exact multiset overlap of the texts in a
bucket is then computed, and linked texts form classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm import tokens
from sluice.session import materialize, run_folder, ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 20 bands of 4 components: two texts of similarity 0.8 share no bucket once in 40,000 pairs.
BANDS = 20
BAND_SIZE = 4
#: 64-bit words of the parity map that tells how many shingles two texts differ by, at least.
PARITY_WORDS = 16

_STEP = np.uint64(0x9E3779B97F4A7C15)


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """The class of every document: ``(doc_id, class_id, n_links, n_copies)``.

    Documents are linked if the multisets of their runs of ``shingle_words`` words overlap by
    ``similarity`` or more (size of the intersection over size of the union, with repeats). A class
    holds the documents that links connect; ``class_id`` is its smallest id. ``n_links`` counts the
    different texts found linked to the document's text, ``n_copies`` the documents with exactly
    its text. Links between texts that other links already connect need not all be counted.

    A text of fewer words than a shingle is one shingle. A text that is NULL or has no word is like
    no other: its document is a class of its own with no copies but itself. Documents with a NULL
    id are left out, as no result could name them; documents that repeat an id give one row for
    each different text. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "near-duplicates")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    signed = texts.select("id", F.unhex(F.md5("text")).alias("digest"), "text").mapInArrow(
        _signer(shingle_words), "id long, digest binary, n_shingles long, bands array<long>, sketch array<long>, parity array<long>"
    )
    signed.write.parquet(f"{folder}/signed")
    signed = spark.read.schema(signed.schema).parquet(f"{folder}/signed")

    # One text stands for all its exact copies, so that large groups of copies cost one row.
    distinct = signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("n_copies"), F.max("n_shingles").alias("n")
    )
    distinct = materialize(distinct)
    keys = (
        signed.select("digest", "id", "bands")
        .join(distinct.select("digest", "id", "n"), ["digest", "id"])
        .dropDuplicates(["digest", "id"])
        .select("digest", "n", F.posexplode("bands").alias("band", "key"))
    )
    crowded = keys.groupBy("band", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    buckets = materialize(keys.join(crowded, ["band", "key"]))

    wanted = distinct.select("digest", "id").join(buckets.select("digest"), "digest", "left_semi")
    bags = (
        texts.select("id", F.unhex(F.md5("text")).alias("digest"), "text")
        .join(wanted, ["digest", "id"])
        .dropDuplicates(["digest", "id"])
        .select("digest", "text")
        .mapInArrow(_bagger(shingle_words), "digest binary, bag array<long>")
    )
    bags.write.parquet(f"{folder}/bags")
    bags = spark.read.schema(bags.schema).parquet(f"{folder}/bags")

    # First every text of a bucket against the text of it that meets most others. That connects
    # most of a group of near copies; what is left are pairs of different classes in one bucket.
    central = buckets.groupBy("digest").agg(F.sum("size").alias("met"))
    leaders = buckets.join(central, "digest").groupBy("band", "key").agg(F.max(F.struct("met", "digest")).alias("top"))
    first = buckets.join(leaders, ["band", "key"]).select(F.col("top.digest").alias("a"), F.col("digest").alias("b"))
    first = first.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = materialize(_verified(first, bags, similarity))
    classes = connected(links)
    member = buckets.select("band", "key", "digest", "n").join(classes, F.col("digest") == F.col("node"), "left")
    member = materialize(member.select("band", "key", "digest", "n", F.coalesce("label", "digest").alias("label")))
    # Of two texts of different classes one at least is outside the largest class of their bucket.
    shares = member.groupBy("band", "key", "label").agg(F.count(F.lit(1)).alias("size"))
    mixed = shares.groupBy("band", "key").agg(
        F.count(F.lit(1)).alias("n_labels"), F.max(F.struct("size", "label")).alias("largest")
    )
    member = member.join(mixed.where("n_labels > 1"), ["band", "key"]).select(
        "band", "key", "digest", "n", "label", (F.col("label") == F.col("largest.label")).alias("main")
    )
    traits = signed.join(distinct.select("digest", "id"), ["digest", "id"]).select("digest", "sketch", "parity")
    member = materialize(member.join(traits.dropDuplicates(["digest"]), "digest"))
    other = member.select(
        "band", "key", *(F.col(c).alias(f"{c}_b") for c in ("digest", "n", "sketch", "parity", "label", "main"))
    )
    rest = (
        member.where(~F.col("main"))
        .join(other, ["band", "key"])
        .where((F.col("label") != F.col("label_b")) & (F.col("main_b") | (F.col("digest") < F.col("digest_b"))))
        .where(F.least("n", "n_b") >= F.lit(similarity) * F.greatest("n", "n_b"))
        .where(_unequal_places("sketch", "sketch_b") <= _most_unequal(similarity))
        .where(_least_difference("parity", "parity_b") <= _most_different(similarity, "n", "n_b"))
        .select(F.least("digest", "digest_b").alias("a"), F.greatest("digest", "digest_b").alias("b"))
        .distinct()
        .join(first, ["a", "b"], "left_anti")
    )
    late = materialize(_verified(rest, bags, similarity))
    of_a, of_b = (classes.select(F.col("node").alias(c), F.col("label").alias(f"label_{c}")) for c in "ab")
    bridges = late.join(of_a, "a", "left").join(of_b, "b", "left")
    merged = connected(bridges.select(F.coalesce("label_a", "a").alias("a"), F.coalesce("label_b", "b").alias("b")))
    merged = merged.select(F.col("node").alias("label"), F.col("label").alias("joined"))
    links = links.union(late)

    degree = links.select(F.explode(F.array("a", "b")).alias("digest")).groupBy("digest").agg(
        F.count(F.lit(1)).alias("n_links")
    )
    named = distinct.join(classes, F.col("digest") == F.col("node"), "left").select(
        "digest", "id", "n_copies", F.coalesce("label", "digest").alias("label")
    )
    named = named.join(merged, "label", "left").withColumn("label", F.coalesce("joined", "label")).drop("joined")
    first_ids = named.groupBy("label").agg(F.min("id").alias("class_id"))
    named = named.join(first_ids, "label").join(degree, "digest", "left")
    rows = signed.select("id", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest")).distinct()
    return rows.join(named.drop("id"), "digest", "left").select(
        F.col("id").alias("doc_id"),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies of an earlier one: the smallest id of each class stays.

    Documents with a NULL id stay. Of rows that repeat the kept id, one stays.
    """
    kept = near_duplicates(docs.select("doc_id", "text")).where("doc_id = class_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))


def connected(links: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node that links ``(a, b)`` connect each node with.

    Every round gives each node the smallest label of its neighbours and then its label's own
    label, so that the number of rounds grows with the logarithm of the longest chain. Labels are
    looked up from one row for each label, whatever the number of nodes that share it.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label")))
    while True:
        offers = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("offer"))
        better = labels.join(offers, F.col("node") == F.col("a")).select(
            "node", F.col("label").alias("old"), F.least("label", "offer").alias("via")
        )
        targets = labels.select(F.col("node").alias("via"), F.col("label").alias("next"))
        step = materialize(
            better.join(targets, "via", "left").select("node", "old", F.least("via", F.coalesce("next", "via")).alias("label"))
        )
        labels = step.select("node", "label")
        if step.where("label < old").isEmpty():
            return labels


def _unequal_places(a: str, b: str) -> Column:
    """In how many places two signatures differ, told from four bits of each place."""
    total = F.lit(0)
    for j in range(BANDS * BAND_SIZE // 16):
        x = F.col(a)[j].bitwiseXOR(F.col(b)[j])
        x = x.bitwiseOR(F.shiftright(x, 1))
        x = x.bitwiseOR(F.shiftright(x, 2))
        total = total + F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return total


def _most_unequal(similarity: float) -> int:
    """Differing places that a linked pair stays below but for about one pair in 100,000."""
    places, chance = BANDS * BAND_SIZE, (1 - similarity) * 15 / 16
    return int(np.ceil(places * chance + 4.5 * np.sqrt(places * chance * (1 - chance))))


def _least_difference(a: str, b: str) -> Column:
    """A number of shingles that two texts differ by at least.

    Every shingle of a text turns one bit of its parity map. Those that both texts have cancel out,
    and each of the others changes one bit at most.
    """
    total = F.lit(0)
    for j in range(PARITY_WORDS):
        total = total + F.bit_count(F.col(a)[j].bitwiseXOR(F.col(b)[j]))
    return total


def _most_different(similarity: float, a: str, b: str) -> Column:
    """The most shingles that linked texts of so many shingles can differ by."""
    return F.lit((1 - similarity) / (1 + similarity)) * (F.col(a) + F.col(b)) + F.lit(1e-6)


def _verified(pairs: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose shingle multisets overlap enough."""
    left = bags.select(F.col("digest").alias("a"), F.col("bag").alias("bag_a"))
    right = bags.select(F.col("digest").alias("b"), F.col("bag").alias("bag_b"))
    common = F.size(F.array_intersect("bag_a", "bag_b"))
    return (
        pairs.join(right, "b")
        .join(left, "a")
        .where(common >= F.lit(similarity) * (F.size("bag_a") + F.size("bag_b") - common) - F.lit(1e-9))
        .select("a", "b")
    )


def _shingles_of(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles with their texts and counts, ordered by text."""
    data, bounds = tokens.text_bytes(batch.column("text"))
    first, last, owner = tokens.word_spans(data, bounds)
    found, owner = tokens.shingles(tokens.word_hashes(data, first, last), owner, size)
    if not len(found):
        return found, owner, owner
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.flatnonzero(np.r_[True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])])
    return found[new], owner[new], np.diff(np.r_[new, len(found)])


def _members(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each text's shingle multiset as a set: the n-th repeat of a shingle is a member of its own."""
    repeat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return tokens.mix(np.repeat(found, counts) + repeat.astype(np.uint64) * _STEP)


def _parity(members: np.ndarray, owner: np.ndarray, n_bags: int) -> np.ndarray:
    """For each bag a map of bits, each turned as often as members fall on it."""
    turned = np.zeros(n_bags * PARITY_WORDS, np.uint64)
    place = (members >> np.uint64(32)) % np.uint64(PARITY_WORDS * 64)
    word = owner * PARITY_WORDS + (place >> np.uint64(6)).astype(np.int64)
    np.bitwise_xor.at(turned, word, np.uint64(1) << (place & np.uint64(63)))
    return turned.reshape(n_bags, PARITY_WORDS)


def _signer(shingle_words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in tokens.steps(whole, "text"):
                found, owner, counts = _shingles_of(batch, shingle_words)
                marks = bag_min_hash(found, owner, counts, batch.num_rows, BANDS * BAND_SIZE)
                bits = marks.view(np.uint64).reshape(batch.num_rows, BANDS, BAND_SIZE)
                keys = np.zeros(bits.shape[:2], np.uint64)
                for j in range(BAND_SIZE):
                    keys = tokens.mix(keys * _STEP + bits[:, :, j])
                nibbles = (tokens.mix(marks.view(np.uint64)) & np.uint64(15)).reshape(batch.num_rows, -1, 16)
                sketch = (nibbles << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(axis=2, dtype=np.uint64)
                sizes = np.bincount(owner, weights=counts, minlength=batch.num_rows).astype(np.int64)
                parity = _parity(_members(found, counts), np.repeat(owner, counts), batch.num_rows)
                yield pa.record_batch(
                    [
                        batch.column("id").cast(pa.int64()),
                        batch.column("digest"),
                        pa.array(sizes),
                        _lists(keys),
                        _lists(sketch),
                        _lists(parity),
                    ],
                    ["id", "digest", "n_shingles", "bands", "sketch", "parity"],
                )

    return sign


def _lists(rows: np.ndarray) -> pa.Array:
    """A row of 64-bit values as a list of long."""
    at = pa.array(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32))
    return pa.ListArray.from_arrays(at, pa.array(rows.ravel().view(np.int64)))


def bag_min_hash(
    items: np.ndarray, owner: np.ndarray, counts: np.ndarray, n_bags: int, size: int
) -> np.ndarray:
    """``size`` BagMinHash values of each bag, as an array ``(n_bags, size)``.

    Two bags have an equal value at any place with the probability of their weighted Jaccard
    similarity. An item's weight axis is cut at 1, 2, 4, 8, ...; each piece below the item's count
    holds a Poisson process whose points arrive in order, each with a place in the signature and a
    weight. A point counts if its weight lies below the item's count. A place keeps its earliest
    point, so a process ends once it is later than all places of its bag. All points come from
    hashes of the item, the piece and the point's number: equal items make equal points.

    A bag without items has infinite values.
    """
    values = np.full(n_bags * size, np.inf)
    pieces = 1 + np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64)
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    seed = tokens.mix(np.repeat(items, pieces) + piece.astype(np.uint64) * _STEP)
    bag, weight = np.repeat(owner, pieces), np.repeat(counts, pieces).astype(float)
    low = np.where(piece > 0, 2.0 ** (piece - 1), 0.0)
    width = np.maximum(low, 1.0)
    time = np.zeros(len(seed))
    point = 0
    while len(seed):
        point += 1
        drawn = tokens.mix(seed + np.array([point], np.uint64) * _STEP)
        time = time - np.log((drawn >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54) / (width * size)
        drawn = tokens.mix(drawn ^ _STEP)
        place = ((drawn >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        counted = low + width * ((drawn & np.uint64(0xFFFFFFFF)).astype(float) * 2.0**-32) < weight
        np.minimum.at(values, (bag * size + place.astype(np.int64))[counted], time[counted])
        going = time < values.reshape(n_bags, size).max(axis=1)[bag]
        seed, bag, weight, low, width, time = (x[going] for x in (seed, bag, weight, low, width, time))
    return values.reshape(n_bags, size)


def _bagger(shingle_words: int):
    def bag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in tokens.steps(whole, "text"):
                found, owner, counts = _shingles_of(batch, shingle_words)
                members = _members(found, counts)
                sizes = np.bincount(owner, weights=counts, minlength=batch.num_rows).astype(np.int32)
                at = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
                yield pa.record_batch(
                    [batch.column("digest"), pa.ListArray.from_arrays(at, pa.array(members.view(np.int64)))],
                    ["digest", "bag"],
                )

    return bag
