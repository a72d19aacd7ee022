"""Previews, estimates and schema changes of topics against exact plain versions."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from sluice.plans import  topics


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def messages(spark, root):
    return topics.topics(spark, root).collect()


def test_preview_shows_the_first_messages_in_order(spark, root, messages):
    own = sorted((m["partition"], m["offset"], m["timestamp"]) for m in messages if m["topic"] == "notes-seq")
    text = {(m["partition"], m["offset"]): m["value"] and m["value"].decode() for m in messages if m["topic"] == "notes-seq"}
    got = topics.topic_preview(spark, root, "notes-seq", 30).collect()
    assert [(r["partition"], r["offset"], r["timestamp"]) for r in got] == own[:30]
    assert all(r["value"] == text[r["partition"], r["offset"]] for r in got)
    assert topics.topic_preview(spark, root, "no such topic").isEmpty()


def test_distinct_keys_are_close_to_their_number(spark, root, messages):
    keys, rows = defaultdict(set), Counter()
    for m in messages:
        group = m["topic"], m["timestamp"].date()
        rows[group] += 1
        if m["key"] is not None:
            keys[group].add(bytes(m["key"]))
    got = {(r["topic"], r["day"]): r for r in topics.topic_distinct_keys_approx(spark, root).collect()}
    assert {group: r["rows"] for group, r in got.items()} == rows
    assert all(abs(r["distinct_keys"] - len(keys[group])) <= 0.05 * len(keys[group]) for group, r in got.items())


def test_size_quantiles_have_their_ranks(spark, root, messages):
    sizes = defaultdict(list)
    for m in messages:
        if m["value"] is not None:
            sizes[m["topic"]].append(len(m["value"]))
    got = {r["topic"]: r for r in topics.message_size_quantiles_approx(spark, root).collect()}
    assert got.keys() == sizes.keys()
    for topic, own in sizes.items():
        own.sort()
        assert (got[topic]["rows"], got[topic]["max_size"]) == (len(own), own[-1])
        for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            size = got[topic][name]
            assert size in own and bisect_left(own, size) / len(own) - 0.01 <= share <= bisect_right(own, size) / len(own) + 0.01
