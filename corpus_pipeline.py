"""Prepare a text corpus for training: keep good documents, remove copies and repeats, mix, and encode.

Each stage takes the session, the documents that the stage before it kept, and the folder of tables, and
returns the documents with its decisions carried out. ``run`` writes and rereads them between stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm import byte_bpe, mixing, quality_cnn, repeated_spans, shingle_join
from pitchlake.llm.textbytes import read_corpus
from pitchlake.session import new_workspace, ship_package


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality network rejects."""
    ship_package(spark)
    network = quality_cnn.fit_quality(docs, read_corpus(spark, sf_dir, "labels"))
    return quality_cnn.score_quality(docs, network).where("quality_kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate component."""
    ship_package(spark)
    return shingle_join.without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes that occur elsewhere out of every text."""
    ship_package(spark)
    return _measured(repeated_spans.without_repeats(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    return _measured(mixing.mix_documents(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    ship_package(spark)
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = byte_bpe.encode_documents(docs.select("doc_id", "lang", "source", "text"), tokenizer_file, verify=True)
    return encoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), "decodes")


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated strings", cut_repeats),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables and return the encoded corpus."""
    docs = read_corpus(spark, sf_dir)
    folder = new_workspace(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
