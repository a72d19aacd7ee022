"""Impact of catalog changes and use of columns against plain versions over the small tables."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from sluice.plans import catalog, lineage
from sluice.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def root(data_dir, request):
    return os.path.join(data_dir, request.param)


def rows(spark, root, name):
    return read_table(spark, root, name).collect()


def test_change_impact(spark, root):
    names = {r["db_id"]: r["name"] for r in rows(spark, root, "meta_dbs")}
    columns, keys, there = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in rows(spark, root, "meta_columns"):
        columns[r["cd_id"]].add((r["column_name"], r["type_name"]))
    for r in rows(spark, root, "meta_partition_keys"):
        keys[r["tbl_id"]].add((r["pkey_name"], r["pkey_type"]))
    for r in rows(spark, root, "meta_tbls"):
        if names.get(r["db_id"]) is not None and r["tbl_name"] is not None:
            there[f"{names[r['db_id']]}.{r['tbl_name']}"] |= columns[r["cd_id"]] | keys[r["tbl_id"]]
    published = [r for r in rows(spark, root, "published_nodes") if r["key"].startswith("hive://gold.")]
    change = {}
    for r in published:
        if r["label"] == "Table":
            name = r["key"][12:].replace("/", ".", 1)
            if name not in there:
                change[name] = "dropped"
            elif any(
                c["label"] == "Column" and c["key"].startswith(r["key"] + "/") and (c["key"][len(r["key"]) + 1 :], c["detail"]) not in there[name]
                for c in published
            ):
                change[name] = "columns"
    closure = lineage.lineage_upstream_closure(spark, root).collect()
    expected = {(r["ancestor"], r["object_name"], change[r["ancestor"]], r["distance"]) for r in closure if r["ancestor"] in change}
    got = lineage.catalog_change_impact(spark, root).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_column_usage(spark, root):
    reads, words = defaultdict(set), defaultdict(set)
    for r in lineage.lineage_parents(spark, root).collect():
        for parent in r["parents"]:
            reads[parent].add(r["object_name"])
    for r in lineage.sql_normalize(spark, root).collect():
        words[r["object_name"]] |= set(re.findall(r"\w+", r["normalized"] or ""))
    expected = Counter()
    for key in {(r["schema_name"], r["table_name"], r["column_name"], r["is_partition"]) for r in catalog.catalog_extract(spark, root).collect()}:
        readers = reads[f"{key[0]}.{key[1]}"]
        expected[(*key, len(readers), sum((key[2] or "").lower() in words[o] for o in readers))] += 1
    assert Counter(map(tuple, lineage.catalog_column_usage(spark, root).collect())) == expected
