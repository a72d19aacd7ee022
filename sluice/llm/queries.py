"""Jobs over a folder of tables: each takes ``(spark, root)`` and returns one row for each result.

``root`` holds ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (
    decontamination,
    language_id,
    licenses,
    lm_score,
    mixing,
    near_dedup,
    quality,
    ranked_search,
    sentence_dedup,
    substring_dedup,
    top_products,
    toxicity,
    vector_codes,
)
from sluice.sources.tables import read_table


def fold() -> Column:
    """One of five folds, from the id's text alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near copies, with its number of links and exact copies."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every text, learned from the labelled documents of four folds of five."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(fold() != 0))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(fold() == 0, F.lit(False)).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses when text that an earlier one has is removed."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the share of it that they hold."""
    return decontamination.contaminated(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    )


def mixture_sample(spark: SparkSession, root: str) -> DataFrame:
    """Every document's sampling probability and whether the mixture holds it."""
    docs = read_table(spark, root, "documents")
    return mixing.mix(docs, mixing.text_form(F.col("text"))).select(
        "doc_id", "source", "lang", "mix_weight", "mix_probability", "mix_kept"
    )


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document has a notice of."""
    return licenses.scan(read_table(spark, root, "documents"))


def repeated_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the runs of sentences that occur earlier in the corpus."""
    return sentence_dedup.remove_repeated_spans(read_table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each text's counts and whether it passes the quality rules."""
    judged = quality.assess(read_table(spark, root, "documents").select("doc_id", "text"))
    base = F.exists("quality.failed", lambda name: name.isin(*quality.BASE_RULES))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id", *(f"quality.{c}" for c in counts), base.alias("base_failed"), "quality.kept", "quality.failed"
    )


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Each text's log10 probability, learned from the documents of four folds of five."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return lm_score.score(docs, fold() != 1).select(
        "doc_id",
        F.coalesce(fold() == 1, F.lit(False)).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every text, learned from the labelled documents of four folds of five.

    Each language has a threshold of its own. Which training texts are in which language is told by
    cross-parsing, as in ``document_languages``.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    languages = language_id.train(docs.where(fold() != 0))
    docs = docs.drop("lang")
    labels, share = toxicity.sample_labels(read_table(spark, root, "labels").where(fold() != 0))
    labelled = language_id.identify(docs.where(fold() != 0).join(labels.hint("merge"), "doc_id"), languages)
    network = toxicity.train(labelled, share, language_column="lang_pred")
    return toxicity.score(docs, network).select(
        "doc_id",
        F.coalesce(fold() == 0, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its terms."""
    return ranked_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    table = read_table(spark, root, "embeddings")
    return top_products.search(table, table.where(F.col("vec_id") % 20 == 0))


def coded_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's code, with its own error and that of all vectors with its label."""
    return vector_codes.encode(read_table(spark, root, "embeddings"))
