"""Prepare a folder's documents for language-model training, stage by stage.

Every stage takes the documents that the one before it kept, written as Parquet
and read again, and ``run`` returns the last one's result: token ids per document.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm import contamination, passages, quality, simhash, tokens
from chatpulse.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn by importance resampling towards those labelled as good."""
    return quality.resample(docs, spark.read.parquet(f"{folder}/labels.parquet")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs)
    copies = materialize(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with passages that occur earlier in the corpus cut out of their texts."""
    return passages.without_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return contamination.without_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text and the text decoded from them: ``doc_id, n_tokens, ids, text``."""
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE))
    decoded = tokens.encode(docs, ranks, decoded=True)
    return decoded.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality filter", keep_good_documents),
    ("near-duplicate documents", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_leaks),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "corpus")
    return docs
