"""From raw documents to tokens for training, in five stages.

Each stage takes all documents that the one before kept and is written as Parquet before the next reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.llm import bpe, jaccard, mixing, secrets, toxicity
from vitalwatch.llm.jobs import VOCABULARY, table
from vitalwatch.llm.storage import use_small_batches, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels, doesn't reject."""
    use_small_batches(spark)
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"))
    return toxicity.scored(docs, model).where("predicted = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80 % or more."""
    use_small_batches(spark)
    return jaccard.deduplicated(docs, n=5, percent=80)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked."""
    use_small_batches(spark)
    return secrets.redacted(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents left out or repeated so that the sources have their target shares."""
    return mixing.repeated(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, ids)``: each document's tokens."""
    use_small_batches(spark)
    return bpe.encode(docs, bpe.rank_table(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("mask secrets", mask_secrets),
    ("mix sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "stage")
    return docs
