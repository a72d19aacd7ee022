"""Term search, largest inner products and vector codes against plain versions over every row."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from sluice.llm import ranked_search, top_products, vector_codes

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_search(docs, queries, k):
    counts = {d: Counter(terms(t)) for d, t in docs}
    n_docs, n_terms = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    holding = Counter(term for c in counts.values() for term in c)
    out = []
    for item, text in queries:
        scores = []
        for d, c in counts.items():
            m = 75 + 25 * c.total() * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text)
                if c[t]
            )
            scores.append((-score, d))
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return sorted(out)


@pytest.mark.parametrize("n_docs,k,query_block", [(0, 3, 5), (40, 3, 5), (900, 20, 2000)])
def test_search_finds_the_best_documents(spark, n_docs, k, query_block):
    # Made-up texts: common and rare words, copies, odd characters, no words at all.
    draw = random.Random(n_docs)
    words = ["the", "The", "of", "Ünder", "ünder", "x1", *(f"w{i}" for i in range(60))]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [None, "", " ,.- ", "İstanbul K 5", "the " * 3000]
    texts += [" ".join(draw.choices(words, weights, k=draw.randint(1, 40))) for _ in range(max(0, n_docs - 10))]
    texts += texts[5:10]
    docs = [(i * 7 % 1009, t) for i, t in enumerate(texts)] if n_docs else []
    queries = [(i, " ".join(draw.choices(words, weights, k=8)) + ", the w59") for i in range(12)] + [(12, None), (13, "absent"), (14, "K")]
    # The extra columns have names that the search uses itself.
    frame = spark.createDataFrame([(d, t, 1, "x") for d, t in docs], "doc_id long, text string, rank int, terms string")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = ranked_search.search(frame.repartition(3), asked, k, query_block=query_block)
    assert sorted(map(tuple, got.collect())) == plain_search(docs, queries, k)


# Made-up vectors: ties, copies, opposite and empty ones, and some that are not to be used.
def made_up_vectors(n, seed):
    draw = random.Random(seed)
    rows = [(i, [draw.gauss(0, 0.2) for _ in range(32)], draw.choice([None, 1, 2])) for i in range(n)]
    rows += [(n + i, list(rows[0][1]), 1) for i in range(30)] if n else []
    rows += [(2000, None, 1), (2001, [0.1, None] * 16, 1), (2002, [math.nan] * 32, 2), (2003, [math.inf] * 32, None)]
    rows += [(2004, [-x for x in rows[0][1]], 3), (2005, [], 1), (2006, [0.5] * 20, None), (2020, [1e30] + [0.0] * 31, 2)] if n else []
    return rows


def usable(rows, scale):
    kept = {}
    for i, vector, label in rows:
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole = [max(-(2**26), min(2**26, math.floor(x * scale))) for x in vector]
            kept[i] = (whole + [0] * (32 - len(whole)), label)
    return kept


SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("n,query_block", [(0, 10), (8, 10), (600, 10), (600, 1000)])
def test_largest_inner_products(spark, n, query_block):
    rows = made_up_vectors(n, 3)
    kept = usable(rows, 64)
    expected = []
    for q in (i for i in kept if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(kept[q][0], v)), i) for i, (v, _) in kept.items() if i != q)
        expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:20])]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = top_products.search(table, table.where("vec_id % 20 = 0"), query_block=query_block)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def plain_codes(kept, parts=16, rounds=2):
    cut = {i: [v[p * len(v) // parts : (p + 1) * len(v) // parts] for p in range(parts)] for i, (v, _) in kept.items()}
    books = [[cut[i][p] for i in sorted(kept)[:64]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = {}
            for i in cut:
                own.setdefault(nearest(cut[i][p], book)[1], []).append(cut[i][p])
            books[p] = [[sum(c) // len(own[e]) for c in zip(*own[e])] if e in own else entry for e, entry in enumerate(book)]
    found = {i: [nearest(part, books[p]) for p, part in enumerate(cut[i])] for i in cut}
    errors = {i: sum(d for d, _ in f) for i, f in found.items()}
    by_label = Counter()
    for i, (_, label) in kept.items():
        by_label[label] += errors[i]
    told = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {(i, "".join(f"{e:02x}" for _, e in f), errors[i], by_label[kept[i][1]], told) for i, f in found.items()}


@pytest.mark.parametrize("n", [0, 8, 400])
def test_codes_name_the_nearest_entries(spark, n):
    rows = made_up_vectors(n, 4)
    got = vector_codes.encode(spark.createDataFrame(rows, SCHEMA).repartition(4)).drop("label").collect()
    assert {tuple(r) for r in got} == plain_codes(usable(rows, 256)) and len(got) == len(usable(rows, 256))
