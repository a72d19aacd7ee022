"""Quality rules for texts: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.expressions import blank_separated, bound

SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with is in it for on was as are this by from or an at "
    "der die das und ist nicht ein eine zu den mit von auf im für sich des dem "
    "le la les et est un une des du en que qui dans pour par sur pas au avec "
    "el los las de y es que en un una por con no se del al su para como lo"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``value`` lies between ``low`` and ``high``, bounds included."""

    name: str
    value: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("length", "n_words", low=50),
    Rule("repeated_words", "n_repeat_words / n_words", high=0.5),
    Rule("word_length", "word_chars / n_words", low=2, high=20),
    Rule("symbols", "n_symbols / n_words", high=0.3),
    Rule("stop_words", "n_stop_words / n_words", low=0.02),
    Rule("repeated_lines", "n_dup_lines / n_lines", high=0.5),
)
BASE_RULES = ("length", "repeated_words")


def assess(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_column: str = "text") -> DataFrame:
    """``docs`` with ``quality``: a struct of the text's counts, ``failed`` rules and ``kept``.

    Words are runs without ASCII white space. ``n_repeat_words`` counts the words in any three-word
    window that the text holds at least twice, ``n_dup_lines`` the lines with a word that equal an
    earlier line. A ratio over nothing is 0. A text that is NULL counts as empty. ``kept`` is true if
    no rule fails. Each row is judged alone; other columns stay, one named ``quality`` is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    counted = docs.withColumn("quality", bound(text, lambda t: bound(blank_separated(t), lambda w: _counts(t, w))))
    failed = F.array_compact(F.array(*(F.when(~_passes(rule), F.lit(rule.name)) for rule in rules)))
    return counted.withColumn("quality", F.col("quality").withField("failed", failed)).withColumn(
        "quality", F.col("quality").withField("kept", F.size("quality.failed") == 0)
    )


def _passes(rule: Rule) -> Column:
    parts = [F.col(f"quality.{name.strip()}").cast("double") for name in rule.value.split("/")]
    value = parts[0] if len(parts) == 1 else F.coalesce(F.try_divide(*parts), F.lit(0.0))
    low = F.lit(True) if rule.low is None else value >= rule.low
    return low if rule.high is None else low & (value <= rule.high)


def _counts(text: Column, words: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bound(
        lines,
        lambda kept: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.size(kept).cast("long").alias("n_lines"),
            (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).alias("n_repeat_words"),
        ),
    )


def _repeat_words(words: Column) -> Column:
    """Words in a three-word window that occurs at least twice.

    A number for each window has a hash of its words above its place, so that sorting the numbers
    makes equal windows neighbours. Neighbours with equal hashes are compared word by word.
    """
    place_bits = F.ceil(F.log2(F.size(words) + F.lit(1.0))).cast("int")
    places = F.pow(F.lit(2.0), place_bits).cast("long")

    def hashed(size: Column) -> Column:
        numbers = F.transform(
            F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(-size) + i,
        )
        return bound(F.sort_array(numbers), lambda s: covered(s, size))

    def covered(numbers: Column, size: Column) -> Column:
        def equal(x: Column, y: Column) -> Column:
            a, b = (n.bitwiseAND(size - 1).cast("int") for n in (x, y))
            same = F.lit(True)
            for j in range(3):
                same = same & (F.get(words, a + j) == F.get(words, b + j))
            return F.coalesce((x.bitwiseXOR(y) < size) & (x.bitwiseXOR(y) >= 0) & same, F.lit(False))

        repeated = F.filter(numbers, lambda x, k: equal(x, F.get(numbers, k + 1)) | equal(x, F.get(numbers, k - 1)))
        at = F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(size - 1)))
        return bound(
            at,
            lambda p: F.aggregate(
                F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))),
                F.lit(0).cast("long"),
                lambda total, step: total + step,
            ),
        )

    return bound(places, hashed)
