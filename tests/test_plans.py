"""Physical plan properties that matter at scale: pushed filters, pruned reads, no Python."""

from __future__ import annotations

import os

import pytest

from sluice.operators import catalog_lineage, graph
from sluice.plans import catalog, topics
from sluice.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _broadcast_joins(df) -> list[str]:
    return [line.split("BroadcastHashJoin ")[1] for line in _plan(df).splitlines() if "BroadcastHashJoin " in line]


@pytest.mark.parametrize(
    "job",
    [
        catalog.catalog_extract,
        catalog.catalog_description_changes,
        catalog.catalog_column_type_changes,
        catalog.catalog_stale_nodes,
    ],
    ids=lambda f: f.__name__,
)
def test_only_schemas_are_broadcast(spark, data_dir, job):
    assert all(join.startswith("[db_id#") for join in _broadcast_joins(job(spark, os.path.join(data_dir, "sf0.001"))))


def test_saved_steps_of_a_graph_search_are_not_broadcast(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c")], "src string, dst string")
    saved = graph._cut(edges)
    assert not _broadcast_joins(saved.join(edges, "src")) and not _broadcast_joins(edges.join(saved, "src", "left_anti"))


def test_changed_tables_broadcast_only_schemas(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    changed = catalog_lineage.changed_tables(read_table(spark, root, "published_nodes"), catalog.metastore(spark, root))
    assert all(join.startswith("[db_id#") for join in _broadcast_joins(changed))
