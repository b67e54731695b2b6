"""From raw documents to token ids: language, near duplicates, benchmark passages, tokens.

Every stage reads all documents that the one before it kept. ``run`` writes each stage's result as Parquet
under the session's checkpoint folder and reads it back, so a lost executor costs no more than its own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnscale.llm import bpe, decontaminate, language, near_duplicates
from learnscale.llm.queries import multilingual_ranks
from learnscale.session import work_path
from learnscale.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language stays doubtful."""
    return language.keep_identified(docs, language.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    return decontaminate.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, and whether they decode to its text."""
    both = docs.select("doc_id", "text", bpe.round_trip(docs, multilingual_ranks()).alias("r"))
    same = F.col("r.raw") == F.coalesce("text", F.lit("")).cast("binary")
    return both.select("doc_id", F.col("r.ids").alias("tokens"), F.size("r.ids").cast("long").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus_{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
