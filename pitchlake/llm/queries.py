"""Ready-to-run corpus jobs: each reads tables of a folder and returns one row for each input row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm import block_search, byte_bpe, conversation_trie, mixing, piece_bpe, prefix_fingerprint, quality_cnn, quality_rules, repeated_spans, shingle_join, site_style_tree, warc_derivatives
from pitchlake.llm.textbytes import held_out, read_corpus
from pitchlake.session import checkpoint_root


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document by the byte-level network, to drop junk from a corpus."""
    documents = read_corpus(spark, tables_dir)
    network = quality_cnn.fit_quality(documents, read_corpus(spark, tables_dir, "labels"))
    scored = quality_cnn.score_quality(documents.select("doc_id", "text"), network)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         F.col("quality_kept").cast("int").alias("predicted"))


def run_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and how like it stays to an edited version and to its neighbour."""
    return prefix_fingerprint.fingerprint_documents(read_corpus(spark, tables_dir))


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether base limits and learned rules keep it."""
    documents = read_corpus(spark, tables_dir).select("doc_id", "text")
    rules = quality_rules.fit_rules(documents, read_corpus(spark, tables_dir, "labels"))
    return quality_rules.apply_rules(documents, rules).select("doc_id", *quality_rules.COUNTS[:5], "base_failed", "kept")


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix by source weights takes of every document."""
    checkpoint_root(spark)
    sizes = mixing.with_sizes(read_corpus(spark, tables_dir).select("doc_id", "source", "text")).drop("text").checkpoint()
    return mixing.mix_sizes(sizes).select("doc_id", "size", "source_size", "target", "taken", "source")


def run_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 200-byte strings that occur elsewhere."""
    return repeated_spans.removal_digests(repeated_spans.mark_repeats(read_corpus(spark, tables_dir).select("doc_id", "text")))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, by 5-word shingles and a similarity of 0.8."""
    found = shingle_join.near_duplicates(read_corpus(spark, tables_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_shingles", "component_id")


def run_warc_derivatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata and plain-text conversion records of every web page's response record."""
    responses = warc_derivatives.page_responses(read_corpus(spark, tables_dir, "pages"))
    return warc_derivatives.derive_records(responses)


def run_page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page, without the furniture of its site."""
    pages = read_corpus(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = site_style_tree.extract_articles(pages)
    return found.select("page_id", "url", F.col("article").alias("text"), F.length("article").cast("long").alias("n_chars"))


def run_token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode every document with a byte-level BPE tokenizer and decode it again, with digests of both.

    Without ``tokenizer_file`` it is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return byte_bpe.round_trip_digests(read_corpus(spark, tables_dir), tokenizer_file)


def run_ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find items that a corpus gives away."""
    return block_search.search(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "benchmark"))


def run_conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beginnings that conversations share, and the text that storing each once would save."""
    turns = conversation_trie.turn_digests(read_corpus(spark, tables_dir, "conversations"))
    return conversation_trie.prefix_trie(conversation_trie.with_shared_openings(turns))


def run_piece_round_trip(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode every document with a SentencePiece model and decode it again, with digests of both.

    Without ``model_file`` it is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_bpe.round_trip_digests(read_corpus(spark, tables_dir), model_file)
