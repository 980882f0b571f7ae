"""From raw documents to token ids of a deduplicated mix, one stored stage at a time.

Every stage is a function of (spark, docs, data_dir) that returns the documents which go on to the
next; the last returns their token ids. A stage reads what the one before it has written, so a
run survives lost executors without going back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnflow.llm import bpe, exact_dedup, mixing, simhash, toxicity
from txnflow.llm.staging import staged
from txnflow.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon accepts."""
    return toxicity.drop_toxic(docs, toxicity.learn_lexicon(docs, read_table(spark, data_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents by their sources' weights; one that is taken twice is two rows."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the mix, checked by decoding them."""
    return bpe.encode_documents(docs, bpe.default_tokenizer(), keep_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
