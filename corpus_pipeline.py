"""A training corpus from raw documents, stage by stage.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder of tables, works on all that
the stage before it kept and is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import decontamination, language_id, mixing, near_dedup, substring_dedup
from sluice.session import run_folder
from sluice.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that can be told; those without a ``lang`` get the one found."""
    found = language_id.identify(docs, language_id.train(docs)).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_dedup.keep_one_of_each(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without passages that an earlier document has; documents with nothing left go."""
    left = substring_dedup.remove_repeats(docs).where("trim(kept_text) != ''")
    return left.withColumns({"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.without_contaminated(docs, read_table(spark, root, "benchmark")).select(docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A sample whose sources, languages and topics have balanced shares, with its weights."""
    mixed = mixing.mix(docs, mixing.text_form(F.col("text")))
    return mixed.where("mix_kept").drop("mix_kept")


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("repeated text", without_repeats),
    ("benchmarks", without_benchmarks),
    ("mixture", mixture),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` of ``root``."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, root)
        kept.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(kept.schema).parquet(f"{folder}/{number}")
    return docs
