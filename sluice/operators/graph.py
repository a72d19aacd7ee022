"""Iterative graph algorithms over edge DataFrames ``(src, dst)``.

Each algorithm is a loop of joins and aggregations that touches only the frontier of new facts
(semi-naive evaluation), so an iteration costs in proportion to what changed, not to the whole
graph. Every few iterations the state is written below the session's checkpoint folder, which
both cuts the query plan and makes a lost executor's work recoverable from files. The loop ends
when a frontier is empty; the number of iterations is bounded by the graph's diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import run_folder


def _cut(df: DataFrame) -> DataFrame:
    """Write a table below the shared checkpoint folder and go on from its files.

    The plan ends there, and so do the optimizer's size estimates: a checkpoint would keep those,
    and in a loop of joins they multiply from round to round. Joins with the table are merge joins: a
    graph's packed files look small enough to be broadcast long after its rows are not.
    """
    path = f"{run_folder(df.sparkSession, 'graph')}/step"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).hint("merge")


def bfs_levels(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Breadth-first levels from labelled seeds along ``src -> dst`` edges.

    ``seeds`` has ``(node, label)``. Returns ``(node, depth, label)`` for every reachable node:
    its least number of steps from any seed and the smallest label among the seeds it reaches
    in that many steps.
    """
    edges = _cut(edges.select("src", "dst").distinct())
    frontier = _cut(seeds.groupBy("node").agg(F.min("label").alias("label")))
    # The visited set is the union of checkpointed levels: a wide but shallow plan.
    levels = [frontier.select("node", F.lit(0).alias("depth"), "label")]
    depth = 0
    while True:
        depth += 1
        visited = _union(levels)
        step = (
            frontier.join(edges, frontier["node"] == edges["src"])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("label"))
            .join(visited.select("node").hint("merge"), "node", "left_anti")
        )
        step = _cut(step)
        if step.isEmpty():
            break
        levels.append(step.select("node", F.lit(depth).alias("depth"), "label"))
        frontier = step
    return _union(levels)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reachability(edges: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Transitive closure with distances: ``(src, dst, distance)`` for every path of 1+ steps.

    ``distance`` is the least number of edges. A node on a cycle reaches itself. With ``sources``,
    a table of ``node``, only paths from these are followed.
    """
    base = _cut(edges.select("src", "dst").distinct())
    first = base if sources is None else base.join(sources.select(F.col("node").alias("src")), "src", "left_semi")
    found = [_cut(first.withColumn("distance", F.lit(1)))]
    frontier = found[0]
    distance = 1
    while True:
        distance += 1
        f = frontier.select(F.col("src").alias("_a"), F.col("dst").alias("_m"))
        e = base.select(F.col("src").alias("_m"), F.col("dst").alias("_b"))
        step = (
            f.join(e, "_m")
            .select(F.col("_a").alias("src"), F.col("_b").alias("dst"))
            .distinct()
            .join(_union(found).select("src", "dst").hint("merge"), ["src", "dst"], "left_anti")
            .withColumn("distance", F.lit(distance))
        )
        step = _cut(step)
        if step.isEmpty():
            break
        found.append(step)
        frontier = step
    return _union(found)


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components ignoring direction: ``(node, component)``, the smallest node name.

    Minimum-label propagation: each round, every node takes the smallest label among itself and
    its neighbours; only nodes whose label fell send it on.
    """
    und = _cut(
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    labels = _cut(nodes.select("node").distinct().withColumn("component", F.col("node")))
    changed = labels
    while True:
        offers = (
            changed.join(und, changed["node"] == und["src"])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("component").alias("offer"))
        )
        proposed = labels.join(offers, "node", "left").select(
            "node", "component", F.least("component", F.coalesce("offer", "component")).alias("_c")
        )
        # Pointer jumping: a node also takes its label's own label, so long chains collapse in
        # a logarithmic number of rounds instead of one hop per round.
        jumped = proposed.alias("a").join(
            proposed.select(F.col("node").alias("_via"), F.col("_c").alias("_via_c")).hint("merge"),
            F.col("_c") == F.col("_via"),
            "left",
        ).select("node", "component", F.least("_c", F.coalesce("_via_c", "_c")).alias("_new"))
        step = _cut(jumped)
        better = step.where(F.col("_new") < F.col("component")).select("node", F.col("_new").alias("component"))
        if better.isEmpty():
            break
        labels = step.select("node", F.col("_new").alias("component"))
        changed = better
    return labels


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-7) -> DataFrame:
    """PageRank with rank of nodes without out-edges spread evenly; ranks sum to 1.

    The rank vector solves ``r = c + d * M r`` with one scalar ``c`` for all nodes, so it is
    proportional to ``y = sum_k (d M)^k 1``. The sum is built term by term, each term one join of
    the previous term with the edges; on an acyclic graph the terms reach zero after as many
    steps as the longest path, and through cycles they shrink by at least ``d`` per step. Since
    every ``y`` is at least 1, stopping when a term's total falls below ``tol`` leaves each rank
    within about ``2 * tol / (1 - d)`` relative of the exact solution. Ranks are ``y / sum(y)``.
    """
    node_ids = _cut(nodes.select("node").distinct())
    e = edges.select("src", "dst").distinct()
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("_deg")).hint("merge")
    weighted = _cut(e.join(outdeg, "src").select("src", "dst", (F.lit(damping) / F.col("_deg")).alias("w")))
    term = node_ids.select("node", F.lit(1.0).alias("mass"))
    y, unsaved = None, [term]
    while True:
        for _ in range(4):
            term = (
                term.join(weighted, term["node"] == weighted["src"])
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("mass") * F.col("w")).alias("mass"))
            )
            unsaved.append(term)
        # The terms so far go into one saved sum, so no term is worked out twice.
        tagged = _cut(_union([t.withColumn("k", F.lit(k)) for k, t in enumerate(unsaved)]))
        parts = [tagged.select("node", "mass")] if y is None else [y, tagged.select("node", "mass")]
        y = _cut(_union(parts).groupBy("node").agg(F.sum("mass").alias("mass")))
        term = tagged.where(F.col("k") == len(unsaved) - 1).select("node", "mass")
        unsaved = []
        total = term.agg(F.sum("mass")).first()[0]
        if not total or total < tol:
            break
    y = y.withColumnRenamed("mass", "y")
    total = y.agg(F.sum("y")).first()[0]
    return y.select("node", (F.col("y") / F.lit(total)).alias("rank"))


def longest_paths(edges: DataFrame) -> DataFrame:
    """The longest way to each node: ``(node, length)``, NULL on a cycle and behind one.

    ``edges`` has ``(src, dst, weight)``; an edge without ``src`` says how long the way to ``dst`` is
    at least, and every node without other edges into it needs one. In each round, a node passes
    what it knows on along its edges. A node with no way in is then done with. One with a single
    way in leaves its edges to the node before it, so that long chains fold up in a logarithmic
    number of rounds. Once no round removes an edge, all that are left come from cycles.
    """
    known = _cut(edges.groupBy("src", "dst").agg(F.max("weight").alias("weight")))
    left = known.where("src is not null").count()
    while left:
        into = known.groupBy(F.col("dst").alias("_via")).agg(
            F.max(F.when(F.col("src").isNull(), F.col("weight"))).alias("_least"),
            F.count("src").alias("_ways"),
            F.max(F.when(F.col("src").isNotNull(), F.struct("src", "weight"))).alias("_way"),
        )
        passed = known.join(into, F.col("src") == F.col("_via"))
        start = F.struct(F.lit(None).cast("string").alias("src"), (F.col("weight") + F.col("_least")).alias("weight"))
        before = F.when(F.col("_ways") > 1, F.struct("src", "weight")).when(
            F.col("_ways") == 1,
            F.struct(F.col("_way.src").alias("src"), (F.col("weight") + F.col("_way.weight")).alias("weight")),
        )
        moved = passed.select("dst", F.explode(F.array(start, before)).alias("_e")).where("_e.weight is not null")
        known = _cut(
            known.where("src is null")
            .unionByName(moved.select("_e.src", "dst", "_e.weight"))
            .groupBy("src", "dst")
            .agg(F.max("weight").alias("weight"))
        )
        before_round, left = left, known.where("src is not null").count()
        if left == before_round:
            break
    least = F.max(F.when(F.col("src").isNull(), F.col("weight")))
    return known.groupBy(F.col("dst").alias("node")).agg(F.when(F.count("src") == 0, least).alias("length"))


def mutual_groups(edges: DataFrame) -> DataFrame:
    """Nodes that reach each other: ``(node, group)``, the smallest name among them.

    Every node learns the smallest name among all that reach it and among all that it reaches.
    Where the two are equal, that node is in the group. The others are searched again, without the
    edges between nodes that learned different names: these lead from one group to another.
    """
    edges = _cut(edges.select("src", "dst").where("src != dst").distinct())
    done = []
    while not edges.isEmpty():
        both = _cut(
            edges.select(F.lit(0).alias("way"), "src", "dst").unionByName(
                edges.select(F.lit(1).alias("way"), F.col("dst").alias("src"), F.col("src").alias("dst"))
            )
        )
        ends = both.select("way", F.explode(F.array("src", "dst")).alias("node")).distinct()
        names = _smallest_names(ends, both)
        found = _cut(
            names.groupBy("node").agg(
                F.max(F.when(F.col("way") == 0, F.col("name"))).alias("above"),
                F.max(F.when(F.col("way") == 1, F.col("name"))).alias("below"),
            )
        )
        done.append(found.where("above = below").select("node", F.col("above").alias("group")))
        open_ = found.where("above != below")
        a = open_.select(F.col("node").alias("src"), "above", "below")
        b = open_.select(F.col("node").alias("dst"), "above", "below")
        rest = _cut(edges.join(a, "src").join(b.hint("merge"), ["dst", "above", "below"]).select("src", "dst"))
        alone = open_.join(rest.select(F.explode(F.array("src", "dst")).alias("node")).hint("merge"), "node", "left_anti")
        done.append(alone.select("node", F.col("node").alias("group")))
        edges = rest
    if not done:
        return edges.select(F.col("src").alias("node"), F.col("dst").alias("group"))
    return _union(done)


def _smallest_names(ends: DataFrame, steps: DataFrame) -> DataFrame:
    """For each ``(way, node)`` the smallest name on any path into it, its own included."""
    names = ends.withColumn("name", F.col("node"))
    while True:
        offers = (
            names.join(steps, (names["way"] == steps["way"]) & (names["node"] == steps["src"]))
            .groupBy(names["way"], F.col("dst").alias("node"))
            .agg(F.min("name").alias("offer"))
        )
        told = names.join(offers, ["way", "node"], "left").withColumn("_new", F.least("name", "offer"))
        # What the named node itself has learned holds here too, so names travel ever further.
        via = told.select("way", F.col("node").alias("_new"), F.col("_new").alias("_next")).hint("merge")
        step = _cut(told.join(via, ["way", "_new"], "left").select("way", "node", "name", F.least("_new", "_next").alias("_new")))
        names = step.select("way", "node", F.col("_new").alias("name"))
        if step.where("_new != name").isEmpty():
            return names


def layers(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The layer of each node, from 1, above all that lead to it; nodes on one cycle share theirs.

    Cycles are looked for only among nodes that have one both before and behind them.
    """
    edges = _cut(edges.select("src", "dst").where("src != dst").distinct())
    start = F.lit(None).cast("string").alias("src")
    found = _cut(_steps_to(nodes.select("node").distinct(), edges))
    behind = found.where("length is null").select("node")
    solved = found.where("length is not null")
    if behind.isEmpty():
        return solved.select("node", F.col("length").alias("layer"))
    inner = _within(edges, behind)
    groups = mutual_groups(_ahead_of_cycles(behind, inner))
    named = _cut(behind.join(groups, "node", "left").select("node", F.coalesce("group", "node").alias("group")))
    a = named.select(F.col("node").alias("src"), F.col("group").alias("_a"))
    b = named.select(F.col("node").alias("dst"), F.col("group").alias("_b"))
    between = inner.join(a, "src").join(b, "dst").where("_a != _b")
    above = edges.join(solved.select(F.col("node").alias("src"), "length"), "src").join(b, "dst")
    contracted = (
        named.select(start, F.col("group").alias("dst"), F.lit(1).cast("bigint").alias("weight"))
        .unionByName(between.select(F.col("_a").alias("src"), F.col("_b").alias("dst"), F.lit(1).cast("bigint").alias("weight")))
        .unionByName(above.select(start, F.col("_b").alias("dst"), (F.col("length") + 1).alias("weight")))
    )
    stages = longest_paths(contracted).select(F.col("node").alias("group"), F.col("length").alias("layer")).hint("merge")
    return solved.select("node", F.col("length").alias("layer")).unionByName(
        named.join(stages, "group").select("node", "layer")
    )


def _steps_to(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``longest_paths`` counted in nodes."""
    one = F.lit(1).cast("bigint").alias("weight")
    first = nodes.select(F.lit(None).cast("string").alias("src"), F.col("node").alias("dst"), one)
    return longest_paths(first.unionByName(edges.select("src", "dst", one)))


def _ahead_of_cycles(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The edges between nodes from which a cycle can be reached."""
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return _within(edges, _steps_to(nodes, back).where("length is null").select("node"))


def cyclic_edges(edges: DataFrame) -> DataFrame:
    """The edges on cycles, or on ways from one cycle to another: all that a search for cycles needs."""
    edges = _cut(edges.select("src", "dst").distinct())
    others = edges.where("src != dst")
    nodes = others.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    behind = _cut(_steps_to(nodes, others).where("length is null").select("node"))
    return _ahead_of_cycles(behind, _within(others, behind)).unionByName(edges.where("src = dst"))


def _within(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """The edges between two of the nodes."""
    return edges.join(nodes.select(F.col("node").alias("src")).hint("merge"), "src", "left_semi").join(
        nodes.select(F.col("node").alias("dst")).hint("merge"), "dst", "left_semi"
    )
