"""Ready-made corpus jobs: each takes a session and the folder of the input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stationlake.llm import (
    conversations,
    divergence,
    neighbours,
    packing,
    passages,
    pieces,
    private,
    quality,
    rules,
    sketches,
    urls,
    wrappers,
)
from stationlake.sources.tables import read_table


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in passages of 35 or more words found twice."""
    return passages.passage_digest(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to three quarters."""
    return sketches.near_duplicates(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as pieces of 2048-token sequences.

    ``tokenizers`` is the folder of the vocabulary files (default: ``$TOKENIZER_DIR``).
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out."""
    return quality.judged_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document, and whether it is kept."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return rules.apply_rules(docs, rules.learn_rules(docs, labels))


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return private.find_private(read_table(spark, folder, "documents"))


URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow and block."""
    listed = spark.createDataFrame(list(URL_RULES.items()), "rule string, verdict string")
    return urls.judge_urls(read_table(spark, folder, "pages"), listed)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return neighbours.near_vectors(read_table(spark, folder, "embeddings"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations that no other one continues, rendered as text."""
    return conversations.render_chats(read_table(spark, folder, "conversations"))


def piece_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids; ``tokenizers`` as for ``packed_sequences``."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_documents(read_table(spark, folder, "documents"), model)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return wrappers.extract_articles(read_table(spark, folder, "pages"))


def source_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in vocabulary, and in which terms."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))
