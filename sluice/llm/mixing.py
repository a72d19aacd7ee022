"""Sampling a corpus so that its sources, languages and topics have target shares of the words.

Iterative proportional fitting ("raking") scales the words of every combination of the three until
all three sets of shares hold at once. Only the table of combinations is fitted; documents meet its
result in one join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.expressions import blank_separated
from sluice.session import materialize

MARGINS = ("source", "lang", "topic")
#: A target share is the present share to this power, scaled to sum to 1: large groups give way.
FLATTEN = 0.7
#: Share of all words that the sample holds on average.
KEEP = 0.5
#: Fitting ends when every share is this close to its target, relative to the target.
TOLERANCE = 1e-3
#: Combinations up to this number are sent to all tasks; more are joined by their keys.
SENT_CELLS = 20_000


def text_form(text: Column) -> Column:
    """A topic that a text shows by its form alone: table, markup, notice or prose by length."""
    size = F.length(text)
    marks = size - F.length(F.translate(text, "|", ""))
    signs = size - F.length(F.translate(text, "#*$%&<>{}=", ""))
    return (
        F.when(marks * 20 > size, "table")
        .when(signs * 20 > size, "markup")
        .when(text.contains("icense") | text.contains("rights reserved"), "notice")
        .when(size < 600, "short prose")
        .when(size < 4000, "prose")
        .otherwise("long prose")
    )


def mix(
    docs: DataFrame,
    topic: Column,
    targets: dict[str, dict[str, float]] | None = None,
    keep: float = KEEP,
    text_column: str = "text",
) -> DataFrame:
    """``docs`` with ``mix_weight``, ``mix_probability`` and ``mix_kept``.

    ``targets`` gives the share of words of each value of ``source``, ``lang`` or ``topic``. A margin
    without targets gets its present shares to the power ``FLATTEN``; so do values that a given
    margin doesn't name, within what the named ones leave. ``mix_weight`` is the factor that scales
    a combination's share to the fitted one. A document is kept with ``mix_probability``, which is
    in proportion to the weight and at most 1; the same id and text are always decided alike. The
    probabilities keep the share ``keep`` of all words, or all that the weights allow.

    NULL values of a margin are a value of their own. Texts that are NULL or blank have no words:
    they are kept with the probability of their combination, or 0 if it has no word at all.
    """
    spark = docs.sparkSession
    words = F.size(blank_separated(F.col(text_column)))
    keys = {"_source": F.col("source"), "_lang": F.col("lang"), "_topic": topic}
    keyed = docs.withColumns({k: F.coalesce(v.cast("string"), F.lit("\0")) for k, v in keys.items()})
    cells = keyed.groupBy(*keys).agg(F.sum(F.when(F.col(text_column).isNotNull(), words).otherwise(0)).alias("words"))
    cells = fit(materialize(cells.where("words > 0")), list(keys), _targets(targets or {}))
    cells = _probabilities(cells, keep).select(*keys, "mix_weight", "mix_probability")
    cells = materialize(cells)
    if cells.count() <= SENT_CELLS:
        cells = F.broadcast(cells)
    draw = F.pmod(F.xxhash64(F.lit("mix"), "doc_id", text_column), F.lit(1 << 40)) / F.lit(float(1 << 40))
    mixed = keyed.drop("mix_weight", "mix_probability", "mix_kept").join(cells, list(keys), "left")
    return mixed.withColumns(
        {
            "mix_weight": F.coalesce("mix_weight", F.lit(0.0)),
            "mix_probability": F.coalesce("mix_probability", F.lit(0.0)),
            "mix_kept": draw < F.coalesce("mix_probability", F.lit(0.0)),
        }
    ).drop(*keys)


def _targets(targets: dict[str, dict[str, float]]) -> dict[str, dict[str, float]]:
    unknown = set(targets) - set(MARGINS)
    if unknown:
        raise ValueError(f"no such margins: {', '.join(sorted(unknown))}")
    return {f"_{margin}": shares for margin, shares in targets.items()}


def fit(cells: DataFrame, margins: list[str], targets: dict[str, dict[str, float]]) -> DataFrame:
    """``cells`` with ``fitted``, each cell's share of the words once all margins have their targets.

    Every round scales the cells of each value of each margin to the value's target. The loop ends
    when a round changes no share by more than ``TOLERANCE``, or no longer brings the shares nearer:
    then no weights satisfy all targets at once, as when a value occurs with one other value only.
    """
    total = F.sum("words").over(Window.partitionBy(F.lit(0)))
    cells = cells.withColumn("fitted", F.col("words") / total)
    for margin in margins:
        share = cells.groupBy(margin).agg(F.sum("fitted").alias("share"))
        given = targets.get(margin, {})
        named = reduce(lambda c, kv: F.when(F.col(margin) == kv[0], F.lit(float(kv[1]))).otherwise(c), given.items(), F.lit(None))
        rest = F.when(named.isNull(), F.pow("share", F.lit(FLATTEN)))
        everything = Window.partitionBy(F.lit(0))
        left = F.greatest(F.lit(1.0) - F.coalesce(F.sum(named).over(everything), F.lit(0.0)), F.lit(0.0))
        target = F.coalesce(named, rest / F.sum(rest).over(everything) * left)
        share = share.select(margin, target.alias("target"))
        scaled = F.col("target") / F.sum("target").over(everything)
        cells = cells.join(share.select(margin, scaled.alias(f"target{margin}")), margin)
    cells, nearest = materialize(cells), float("inf")
    while True:
        off = F.lit(0.0)
        for margin in margins:
            ratio = F.col(f"target{margin}") / F.sum("fitted").over(Window.partitionBy(margin))
            cells = cells.withColumn("_ratio", ratio).withColumn("fitted", F.col("fitted") * F.col("_ratio"))
            cells = cells.withColumn(f"off{margin}", F.abs(F.col("_ratio") - 1)).drop("_ratio")
            off = F.greatest(off, f"off{margin}")
        cells = materialize(cells)
        distance = cells.agg(F.max(off)).first()[0] or 0.0
        if distance <= TOLERANCE or distance >= nearest * 0.999:
            return cells.select(*margins, "words", "fitted")
        nearest = distance


def _probabilities(cells: DataFrame, keep: float) -> DataFrame:
    """Adds the weight of each cell and the probability that keeps ``keep`` of all words.

    Probabilities are weights times one factor, cut at 1. With the cells in falling order of their
    weights, the factor follows from how many of them are cut; sums run over the cells only.
    """
    total = cells.agg(F.sum("words")).first()[0] or 0
    cells = cells.withColumn("mix_weight", F.col("fitted") * F.lit(float(total)) / F.col("words"))
    by_weight = cells.groupBy("mix_weight").agg(F.sum("words").alias("words"))
    above = Window.partitionBy(F.lit(0)).orderBy(F.desc("mix_weight"))
    before = above.rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("words").over(before), F.lit(0))
    rest = F.lit(float(total)) - F.coalesce(F.sum(F.col("words") * F.col("mix_weight")).over(before), F.lit(0.0))
    factor = (F.lit(float(keep * total)) - full) / rest
    fitting = by_weight.select("mix_weight", factor.alias("factor")).where("factor > 0 and factor * mix_weight <= 1")
    factor = fitting.agg(F.max_by("factor", "mix_weight")).first()[0]
    chance = F.lit(1.0) if factor is None else F.least(F.lit(1.0), F.col("mix_weight") * F.lit(factor))
    return cells.withColumn("mix_probability", chance)
