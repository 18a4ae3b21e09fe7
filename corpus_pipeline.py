"""From raw documents to training shards, stage by stage.

Each stage is written as Parquet and read again before the next one starts, so a lost executor
or a stopped run costs one stage at most. Documents no stage objects to pass unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.decontaminate import drop_leaks
from tidemark.llm.langid import keep_identified
from tidemark.llm.mixing import mix_documents
from tidemark.llm.rows import read_corpus
from tidemark.llm.sharding import shard_documents
from tidemark.llm.simhash import drop_near_duplicates
from tidemark.session import new_run_dir

SHARDS = 8


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that have a recognisable language."""
    return keep_identified(docs, docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return drop_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or thins each source until it has its share of the words."""
    return mix_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the shard each document is to be written to."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir`` and returns the sharded corpus."""
    docs = read_corpus(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
