"""The corpus operators against plain versions of their rules, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluice.llm import (
    decontamination,
    language_id,
    licenses,
    lm_score,
    mixing,
    near_dedup,
    quality,
    sentence_dedup,
    substring_dedup,
    tokens,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality string, kept_text string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, NULLs, blanks, repeated rows and a long text."""
    base, passage = prose(1, 120), prose(2, 60)
    texts = [
        (1, base),
        (2, base),
        (3, base.replace(base.split()[60], "changed", 1)),
        (4, prose(3, 80) + " " + passage),
        (5, passage + " " + prose(4, 80)),
        (6, None),
        (7, ""),
        (8, " \n\t "),
        (9, "Hi."),
        (9, "Hi."),
        (10, "é" * 70 + " ende"),
        (11, "x" + "é" * 70),
        (12, prose(5, 20_000)),
        (None, base),
    ]
    rows = [(i, t, None if i == 4 else "en", "s", None, "old", "old") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_signatures_estimate_weighted_overlap():
    items = tokens.mix(np.arange(60, dtype=np.uint64))
    draw = np.random.default_rng(0)
    a, b = draw.integers(1, 12, 60), draw.integers(1, 12, 60)
    owner = np.repeat([0, 1], 60)
    marks = near_dedup.bag_min_hash(np.r_[items, items], owner, np.r_[a, b], 2, 20_000)
    assert abs((marks[0] == marks[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.015


def test_near_duplicates(docs, nothing):
    found = {(r.doc_id, r.class_id, r.n_copies) for r in near_dedup.near_duplicates(docs).collect()}
    assert {(1, 1, 2), (2, 1, 2), (3, 1, 1), (4, 4, 1), (5, 5, 1), (6, 6, 1), (7, 7, 1), (8, 8, 1), (12, 12, 1)} <= found
    assert len(found) == 12
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_classes_of_a_chain_of_near_copies(spark):
    """Texts that drift apart step by step: far ends share a class through the links between them."""
    words, rows, draw = prose(11, 150).split(), [], random.Random(5)
    for i in range(60):
        at = draw.randrange(150)
        words = [*words[:at], f"new{i}", *words[at + 1 :]]
        rows.append((i, " ".join(words)))
    bags = [{tuple(t.split()[k : k + 5]) for k in range(146)} for _, t in rows]
    group = list(range(60))
    for a in range(60):
        for b in range(a):
            if len(bags[a] & bags[b]) >= 0.8 * len(bags[a] | bags[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == dict(enumerate(group))


def test_parity_never_exceeds_the_difference():
    draw = np.random.default_rng(3)
    for n in (1, 20, 400, 5000):
        a, b = (tokens.mix(draw.choice(2 * n, n, replace=False).astype(np.uint64)) for _ in range(2))
        maps = near_dedup._parity(np.r_[a, b], np.repeat([0, 1], n), 2)
        assert np.bitwise_count(maps[0] ^ maps[1]).sum() <= len(np.setxor1d(a, b))


@pytest.mark.parametrize("block_bytes", [substring_dedup.BLOCK_BYTES, 5000])
def test_repeated_bytes_equal_a_plain_search(docs, nothing, monkeypatch, block_bytes):
    """Also with a block for nearly every text, and several ranges for each stretch of the order."""
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(substring_dedup, "RANGE_BYTES", 4 * block_bytes)
    monkeypatch.setattr(substring_dedup, "STRETCHES", 3)
    rows = docs.where("doc_id is not null").select("doc_id", "text").distinct().collect()
    seen: dict[bytes, int] = {}
    expected = {}
    for doc_id, text in sorted((r.doc_id, r.text or "") for r in rows):
        data, gone = text.encode(), bytearray(len(text.encode()))
        for k in range(len(data) - 49):
            if seen.setdefault(data[k : k + 50], doc_id) < doc_id:
                gone[k : k + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        expected[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    result = substring_dedup.remove_repeats(docs)
    found = result.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert len(found) == docs.count()
    assert {r.doc_id: tuple(r)[1:] for r in found if r.doc_id is not None} == expected
    assert [r.n_removed for r in found if r.doc_id is None] == [0]
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_equal_suffixes_of_a_block_are_sent_once():
    def sent(copies: int) -> int:
        texts = [prose(6, 200) + "." * 60] * copies
        block = substring_dedup._Block(pa.table({"doc_id": range(copies), "text": texts, "_block": [0] * copies}), "doc_id", "text")
        grams = block.gram_messages(1)
        every = pa.table({"bucket": grams["bucket"], "shared": [b"\xff" * len(g.as_py()) for g in grams["grams"]]})
        return sum(len(x.as_py()) for x in block.suffix_messages(every, 1, np.zeros(0, "S24"))["suffixes"])

    assert sent(100) < 3 * sent(1)


def test_repeated_sentences(spark, nothing):
    shared = "One two three four. Five six seven eight! Nine ten eleven twelve?"
    rows = [(1, f"Alpha beta. {shared} Omega."), (2, f"Gamma delta.\n{shared}"), (3, None), (4, "")]
    found = sentence_dedup.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == {
        (1, 5, 0, rows[0][1]),
        (2, 4, 3, "Gamma delta.\n"),
        (3, 0, 0, ""),
        (4, 0, 0, ""),
    }
    assert sentence_dedup.remove_repeated_spans(nothing).count() == 0


def test_repeated_short_lines_are_removed(spark):
    lines = "".join(f"n{i}.\n" for i in range(50))
    texts = spark.createDataFrame([(1, lines), (2, lines), (3, "n1.\nn3.\nn5.\n")], "doc_id long, text string")
    found = sentence_dedup.remove_repeated_spans(texts).collect()
    assert {(r.doc_id, r.n_removed, r.kept_text) for r in found} == {(1, 0, lines), (2, 50, ""), (3, 0, "n1.\nn3.\nn5.\n")}


def test_repeats_that_begin_in_mid_sentence_are_removed(spark):
    passage = prose(21, 80)
    rows = [(i, f"{prose(30 + i, 20 + i)} {passage} {prose(50 + i, 20)}") for i in range(12)]
    found = sentence_dedup.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = {r.doc_id: len(r.kept_text.split()) for r in found}
    assert left[0] == 120 and all(left[i] < 40 + i + 40 for i in range(1, 12))


def test_sentences_hold_the_whole_text():
    texts = ["One two. Three\tfour!\nFive \n six", None, " \n ", "", "é ü? ß", prose(8, 500)]
    found = sentence_dedup.split_sentences(pa.array(texts)).to_pylist()
    assert found[:5] == [["One two. ", "Three\tfour!\n", "Five \n ", "six"], [], [], [], ["é ü? ", "ß"]]
    assert "".join(found[5]) == texts[5] and 500 / 12 < len(found[5]) < 500 / 4
    rounds = sentence_dedup.split_sentences(pa.array(["a b c " * 60, "c " + "a b c " * 60])).to_pylist()
    assert len(set(rounds[0][1:-1])) == 1 and set(rounds[0][1:-1]) == set(rounds[1][1:-1])


def test_reordered_passage_is_found(spark, docs, nothing):
    words = prose(9, 40).split()
    moved = " ".join(words[20:] + ["between"] + words[:20])
    texts = spark.createDataFrame([(1, "start " + moved.upper() + ", end"), (2, " ".join(words[:12])), (3, None)], "doc_id long, text string")
    passages = spark.createDataFrame([(7, " ".join(words)), (8, None), (9, "")], "item_id long, text string")
    found = decontamination.contaminated(texts, passages).collect()
    assert [tuple(r) for r in found] == [(1, 7, 1.0, 2, 20)]
    assert decontamination.contaminated(texts, passages.limit(0)).count() == 0
    assert decontamination.contaminated(nothing, passages).count() == 0
    in_blocks = decontamination.contaminated(texts, passages, passage_bytes=100).collect()
    assert [tuple(r) for r in in_blocks] == [(1, 7, 1.0, 2, 20)]
    assert decontamination.without_contaminated(docs, passages).count() == docs.count()


def test_greedy_tiles_take_the_longest_match_first():
    # Of a passage of ten words, the text has the first ones at place 0 and those from 3 at place 20.
    pairs = [(t, t) for t in range(3)] + [(20 + k, 3 + k) for k in range(4)]
    text, passage = (np.array(x) for x in zip(*pairs))
    assert decontamination.greedy_tiles(text, passage, 4, 10) == [7]
    # Shared runs of three words make matches of words 0-4 and 3-8: the second leaves 0-2.
    assert decontamination.greedy_tiles(text, passage, 3, 10) == [6, 3]


def test_languages_of_held_out_texts(spark, data_dir, nothing):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))
    model = language_id.train(table.where(fold != 0))
    told = language_id.identify(table.where((fold == 0) & (F.length("text") > 40)), model)
    right = told.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = language_id.identify(spark.createDataFrame([(None,), ("",), ("12 34",)], "text string"), model).collect()
    assert {(r.lang_pred, r.lang_score) for r in odd} == {("und", 0.0)}
    assert language_id.identify(nothing, language_id.train(nothing)).count() == 0


def test_phrases_equal_a_plain_parse():
    text = "abracadabra abra cadabra"
    table = language_id.automaton(text)
    for query in ("abra", "cadab", "xyz", "raca dab", "aaaa"):
        phrases, at = 0, 0
        while at < len(query):
            end = at + 1
            while end <= len(query) and query[at:end] in text:
                end += 1
            phrases, at = phrases + 1, max(end - 1, at + 1)
        codes = np.frombuffer(query.encode("utf-32-le"), np.uint32)
        if set(query) <= set(text):
            assert language_id.phrase_counts(codes, np.array([0, len(query)]), table)[0] == phrases


def test_quality_counts(docs, nothing):
    rows = {r.doc_id: r.quality for r in quality.assess(docs).collect()}
    assert rows[1].n_words == 120 and rows[1].n_repeat_words == 0
    assert rows[6].n_words == rows[8].n_words == 0 and not rows[6].kept
    one = quality.assess(docs.limit(1).withColumn("text", F.lit("a b c\na b c\n#x"))).first().quality
    assert (one.n_words, one.word_chars, one.n_symbols, one.n_dup_lines, one.n_repeat_words) == (7, 8, 1, 1, 6)
    assert quality.assess(nothing).count() == 0


def test_license_notices(spark, nothing):
    rows = [(1, "text\nLicensed under the Apache License, version 2.0"), (2, "All rights reserved."), (3, None), (4, "rights")]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.first_line) for r in found} == {(1, "Apache-2.0", 2), (2, "proprietary", 1)}
    assert licenses.scan(nothing).count() == 0


def test_license_paragraphs_over_several_lines(spark):
    rows = []
    for i, (name, at) in enumerate([("MIT", 2), ("GPL-3.0", 1), ("BSD", 0)]):
        notice = licenses.NOTICES[name][at]
        rows.append((2 * i, f"Copyright (c) 2020 A. Person\n\n{textwrap.fill(notice, 60)}\n\n{prose(i, 50)}"))
        rows.append((2 * i + 1, f"{prose(i, 30)}\n{prose(i, 9)} {notice} {prose(i, 50)}"))
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.n_lines, r.first_line) for r in found} == {
        (0, "MIT", 1, 3), (1, "MIT", 1, 2), (2, "GPL-3.0", 1, 3), (3, "GPL-3.0", 1, 2), (4, "BSD", 1, 3), (5, "BSD", 1, 2)
    }


def test_lattice_sums_all_segmentations():
    pieces = lm_score.Pieces([b" ", b" a", b"a", b"b", b"ab", b" ab"], np.array([1, 2, 3, 4, 5, 6.0]))
    p = dict(zip([b" ", b" a", b"a", b"b", b"ab", b" ab"], np.array([1, 2, 3, 4, 5, 6]) / 21))
    total = p[b" ab"] + p[b" a"] * p[b"b"] + p[b" "] * p[b"ab"] + p[b" "] * p[b"a"] * p[b"b"]
    text = np.frombuffer(b" ab", np.uint8)[None]
    assert np.isclose(np.exp(lm_score.forward(pieces, text)[-1, 0]), total)
    used = lm_score.expected_counts(pieces, text, np.array([2.0]))
    assert np.isclose(used[np.flatnonzero(pieces.order == 3)[0]], 2 * (p[b" a"] + p[b" "] * p[b"a"]) * p[b"b"] / total)


def test_scores_are_those_of_a_plain_forward_pass(spark, monkeypatch):
    """A made-up vocabulary of all bytes and a few longer pieces."""
    names = [*(bytes([b]) for b in range(256)), b" a", b"ab", b" ab", b"ba", b"aba"]
    weights = np.array([1.0] * 256 + [9, 8, 7, 6, 5])
    monkeypatch.setattr(lm_score, "read_pieces", lambda path: lm_score.Pieces(names, weights))
    rows = [(1, "ab AB aba"), (2, "abab c\tab"), (3, None), (4, "ba xyz abba")]

    def ways(word, p):
        ahead = [1.0]
        for end in range(1, len(word) + 1):
            ahead.append(sum(ahead[s] * p.get(word[s:end], 0) for s in range(end)))
        return ahead

    start = dict(zip(names, weights / weights.sum()))
    counts = {name: p * lm_score.PRIOR * len(names) for name, p in start.items()}
    for _, text in rows[:3]:
        for word in (b" " + w.lower().encode() for w in (text or "").split()):
            ahead, back = ways(word, start), ways(word[::-1], {name[::-1]: p for name, p in start.items()})
            for s in range(len(word)):
                for e in range(s + 1, len(word) + 1):
                    if word[s:e] in counts:
                        counts[word[s:e]] += ahead[s] * start[word[s:e]] * back[len(word) - e] / ahead[-1]
    ends = 3 + lm_score.PRIOR
    total = sum(counts.values()) + ends
    fitted = {name: n / total for name, n in counts.items()}
    scored = lm_score.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 4, "made up")
    found = {r.doc_id: r.score for r in scored.collect()}
    for doc_id, text in rows:
        words = [b" " + w.lower().encode() for w in (text or "").split()]
        assert np.isclose(found[doc_id], np.log10([ends / total, *(ways(w, fitted)[-1] for w in words)]).sum())


def test_long_words_have_the_same_lattice(monkeypatch):
    draw = np.random.default_rng(1)
    pieces = lm_score.Pieces([bytes([b]) for b in range(97, 101)] + [b"ab", b"abc", b"dd", b"cab"], np.arange(1.0, 9.0))
    text = draw.integers(97, 101, (3, 60)).astype(np.uint8)
    times = np.array([1.0, 2.0, 5.0])
    logs, counts = lm_score.word_logs(pieces, text), lm_score.expected_counts(pieces, text, times)
    monkeypatch.setattr(lm_score, "LONG", 10)
    assert np.allclose(lm_score.word_logs(pieces, text), logs)
    assert np.allclose(lm_score.expected_counts(pieces, text, times), counts)
    # A word of a megabyte takes seconds.
    assert lm_score.word_logs(pieces, draw.integers(97, 101, (1, 1 << 20)).astype(np.uint8))[0] < -1e6


def test_likelihoods(docs, nothing):
    rows = lm_score.score(docs, F.col("doc_id") != 2).collect()
    assert len(rows) == docs.count() and all(r.score < 0 and r.base_score < 0 for r in rows)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[2].n_tokens == by_id[2].n_known == 121 and by_id[6].n_tokens == 1
    assert lm_score.score(nothing, F.lit(True)).count() == 0


def test_mixture_meets_targets(spark, nothing):
    draw = random.Random(3)
    rows = [(i, "word " * 60, draw.choice("aab"), draw.choice(["en", "en", "de", None]), draw.choice("xyz")) for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    mixed = mixing.mix(table, F.col("topic"), {"source": {"a": 0.5, "b": 0.5}, "lang": {"de": 0.4}}, keep=0.4)
    shares = mixed.agg(
        *(F.sum(F.when(F.expr(c), F.col("mix_probability")).otherwise(0)) / F.sum("mix_probability") for c in ("source = 'a'", "lang = 'de'"))
    ).first()
    assert abs(shares[0] - 0.5) < 0.01 and abs(shares[1] - 0.4) < 0.01
    assert abs(mixed.where("mix_kept").count() / 6000 - 0.4) < 0.03
    assert mixing.mix(nothing, F.lit("t")).count() == 0


def test_toxicity_of_held_out_texts_comes_from_training(spark, nothing):
    """The insults are made up for the test. Those of the scored texts have endings that no training text has."""
    draw = random.Random(5)
    rows = []
    for i in range(1500):
        words = [f"w{draw.randrange(300)}" for _ in range(60)]
        if toxic := i % 3 == 0:
            ending = draw.choice(["er", "ig", "!"] if i < 1200 else ["en", "os", ""])
            words[draw.randrange(60)] = draw.choice(["Blorkhead", "zumpfül"]) + ending
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame([*rows, (2000, None, None)], "doc_id long, text string, toxic int")

    def right(epochs):
        chosen, share = toxicity.sample_labels(table.where("doc_id < 1200 or toxic is null"))
        net = toxicity.train(table.drop("toxic").join(chosen, "doc_id"), share, epochs=epochs)
        scored = toxicity.score(table.where("doc_id between 1200 and 1999"), net)
        return scored.agg(F.avg(((F.col("toxicity") >= 0.5) == (F.col("toxic") == 1)).cast("int"))).first()[0]

    assert right(toxicity.EPOCHS) > 0.95
    assert right(0) < 0.8
    none, share = toxicity.sample_labels(table.limit(0))
    assert toxicity.score(nothing, toxicity.train(table.limit(0), share)).count() == 0 == none.count()


def test_training_labels_are_bounded_and_even(spark):
    labels = spark.range(1000).selectExpr("id as doc_id", "case when id % 7 = 0 then 1 when id % 7 < 6 then 0 end as toxic")
    chosen, share = toxicity.sample_labels(labels, training_docs=100)
    assert sorted(r["toxic"] for r in chosen.collect()) == [0] * 50 + [1] * 50
    assert share == 143 / 858
    assert chosen.collect() == toxicity.sample_labels(labels.orderBy(F.desc("doc_id")), training_docs=100)[0].collect()


def test_every_label_is_learned_from(spark):
    """Made-up insults that one text in a hundred has; a sample of 6,000 labels would hold few of each."""
    rows = spark.range(20_000).selectExpr("id as doc_id", "int(id % 2 = 0) as toxic")
    chosen, share = toxicity.sample_labels(rows)
    assert chosen.count() == 20_000 and share == 0.5
    texts = chosen.selectExpr(
        "concat_ws(' ', 'so', if(toxic = 1, 'blork', 'fine') || hash(doc_id div 20), 'said') as text", "toxic"
    )
    net = toxicity.train(texts, share)
    scored = toxicity.score(texts, net)
    assert scored.agg(F.avg(((F.col("toxicity") >= 0.5) == (F.col("toxic") == 1)).cast("int"))).first()[0] > 0.95


def test_slopes_of_the_network_are_those_of_its_loss():
    """Each weight is moved a little; 110 texts, more than a training group has."""
    texts = pa.array([" ".join(f"t{i}w{k}" for k in range(i % 6)) for i in range(110)])
    toxic, read, net = (np.arange(110) % 2).astype(np.float32), toxicity.words(texts), toxicity.start(3)
    for name in ("table", "output", "offset"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    net.filters = [k.astype(np.float64) for k in net.filters]

    def loss():
        p = 1 / (1 + np.exp(-net.logits(read)))
        return -np.log(np.where(toxic == 1, p, 1 - p)).sum()

    rows, of_table, slopes = net.slopes(read, toxic)
    table = np.zeros_like(net.table)
    table[rows] = of_table
    draw = random.Random(1)
    for weight, slope in zip(net.weights(), [table, *slopes]):
        places = np.flatnonzero(slope) if slope is table else np.arange(slope.size)
        for at in draw.sample(places.tolist(), min(8, len(places))):
            before = weight.ravel()[at]
            sides = []
            for step in (1e-4, -1e-4):
                weight.ravel()[at] = before + step
                sides.append(loss())
            weight.ravel()[at] = before
            assert abs((sides[0] - sides[1]) / 2e-4 - slope.ravel()[at]) < 0.02 + 0.02 * abs(slope.ravel()[at])


def test_each_language_has_its_own_toxicity_threshold():
    """Made-up languages: the words of one are also those of its toxic texts, only fewer of them."""
    draw = random.Random(2)
    texts, toxic, languages = [], [], []
    for i in range(1200):
        language, is_toxic = "ab"[i % 2], i % 4 < 2
        words = [f"{language}{draw.randrange(200)}" for _ in range(30)]
        if is_toxic or language == "b":
            words[draw.randrange(30)] = "blork"
        if is_toxic and language == "b":
            words[:2] = ["blork", "zumpf"]
        texts.append(" ".join(words)), toxic.append(is_toxic), languages.append(language)
    net = toxicity.fit(pa.array(texts), np.array(toxic, np.float32), languages, 0.5)
    read = toxicity.words(pa.array(texts))
    assert (net.languages(read) == [("ab").index(name) for name in languages]).mean() > 0.99
    assert ((net.scores(read) >= 0.5) == toxic).mean() > 0.95 and len(set(net.thresholds)) > 1
    assert net.languages(toxicity.words(pa.array(["", None]))).tolist() == [2, 2]


def test_texts_that_repeat_one_word_are_tiled_in_bounded_steps(spark, monkeypatch):
    """A long text and a passage of one word, made up for the test, match at every combination of places."""
    draw = random.Random(4)
    words = lambda n, of: " ".join(draw.choice(of) for _ in range(n))
    texts = ["na " * 20_000, words(400, "ab"), words(400, "abc") + " " + words(90, "xyz"), "na " * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    passages = spark.createDataFrame([(1, "na " * 1000), (2, words(60, "ab")), (3, texts[2][300:500])], "item_id long, text string")
    whole = sorted(map(tuple, decontamination.contaminated(docs, passages).collect()))
    assert whole[0] == (0, 1, 1.0, 1, 1000) and (2, 3) in {r[:2] for r in whole}
    held = decontamination.Passages(passages.toArrow(), decontamination.TILE_WORDS)
    found = []
    for pairs in (1 << 20, 50):
        monkeypatch.setattr(decontamination, "PAIRS", pairs)
        search = decontamination._search(type("Held", (), {"value": held}), 0.3)
        found.append([b.to_pydict() for b in search([docs.where("doc_id > 0").toArrow().combine_chunks().to_batches()[0]])])
    assert found[0] == found[1]
