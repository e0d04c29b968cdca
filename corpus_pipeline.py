"""Filter, deduplicate, redact and pack a document corpus, stage by stage.

Every stage takes ``(spark, docs, sf_dir)``: the session, what the stage before
it kept, and the folder of the input tables. All but the last return the columns
of ``documents``. ``run`` writes each stage's result as Parquet under the
session's shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm.packing import pack_documents
from stationlake.llm.passages import remove_repeated_passages
from stationlake.llm.private import redact
from stationlake.llm.quality import learn_quality, score_quality
from stationlake.llm.sketches import near_duplicates
from stationlake.sources.tables import read_table, shared_scratch

MIN_QUALITY = 0.7


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores under ``MIN_QUALITY``."""
    model = learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where(F.col("score") >= MIN_QUALITY).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near-duplicates.

    Rows that repeat both id and text count once; of rows that share only an id,
    each is judged by its text. Rows without an id stay.
    """
    dropped = near_duplicates(docs, with_hash=True).where("NOT kept").select("doc_id", F.col("text_hash").alias("text hash"))
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.length("text"))
    return (
        docs.withColumn("text hash", F.xxhash64("text"))
        .join(dropped, ["doc_id", "text hash"], "left_anti")
        .withColumn("copy number", F.row_number().over(same))
        .where("`copy number` = 1")
        .select(docs.columns)
    )


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 or more words that occur more than once."""
    return _recounted(remove_repeated_passages(docs), docs)


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return _recounted(redact(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all texts into 2048-token sequences, with the vocabulary in ``$TOKENIZER_DIR``."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _recounted(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with ``n_chars`` counted anew."""
    return changed.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("private data", redact_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    folder = shared_scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
