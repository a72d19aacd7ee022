"""The corpus jobs over whole tables: one row per document, folds, plain counts, and the pipeline's stages."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from sluice.llm import queries
from sluice.sources.tables import read_table

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    rows = read_table(spark, root, "documents").select("doc_id", "text").collect()
    return root, {r["doc_id"]: r["text"] for r in rows}, Counter(r["doc_id"] for r in rows)


def fold(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 5


def test_quality_counts_equal_plain_ones(spark, tables):
    root, texts, times = tables
    got = queries.quality_verdicts(spark, root).collect()
    assert Counter(r["doc_id"] for r in got) == times
    for r in got:
        text = texts[r["doc_id"]] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r[1:6]) == expected, r["doc_id"]
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_likelihoods_have_the_plain_base(spark, tables):
    root, texts, times = tables
    words = {d: [*WORD.findall((t or "").translate(LOWER)), None] for d, t in texts.items()}
    known = Counter(w for d, own in words.items() if fold(d) != 1 for w in own for _ in range(times[d]))
    total = known.total()
    got = queries.text_likelihoods(spark, root).collect()
    assert Counter(r["doc_id"] for r in got) == times
    for r in got:
        own = words[r["doc_id"]]
        base = sum(math.log10((known[w] + 0.5) / (total + 0.5 * (len(known) + 1))) for w in own)
        counts = (fold(r["doc_id"]) == 1, len(own), sum(known[w] > 0 for w in own), total)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == counts
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0


def test_learned_labels_cover_every_document(spark, tables):
    root, texts, times = tables
    for query in (queries.document_languages, queries.toxicity_scores):
        got = query(spark, root).collect()
        assert Counter(r["doc_id"] for r in got) == times
        assert all(r["held_out"] == (fold(r["doc_id"]) == 0) and 0 <= r["score"] <= 1 for r in got)


def test_pipeline_keeps_documents_without_copies_or_benchmarks(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, root, "documents")
    passages = [" ".join(r["text"].split()) for r in read_table(spark, root, "benchmark").collect() if r["text"]]
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        before = {r["doc_id"] for r in kept.select("doc_id").collect()}
        after = stage(spark, kept, root)
        if name != "mixture":
            assert after.columns == docs.columns
        path = f"{corpus_pipeline.run_folder(spark, 'stages')}/{name.replace(' ', '_')}"
        after.write.parquet(path)
        kept = spark.read.parquet(path)
        ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
        assert len(ids) == len(set(ids)) and set(ids) <= before and len(ids) > len(before) / 4, name
        if name == "benchmarks":
            texts = [" ".join(r["text"].split()) for r in kept.select("text").collect()]
            assert len(texts) == len(set(texts)) and not any(p in t for p in passages if len(p) > 50 for t in texts)
