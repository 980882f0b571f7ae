"""Shared inputs of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnflow.operators.decode import decode_messages, kept_messages, strict_decode, well_formed
from txnflow.session import use_utc, work_dir
from txnflow.sources.tables import read_table
from txnflow.sources.topic import read_topic


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, data_dir)


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_messages(messages(spark, data_dir))


def formed(spark: SparkSession, data_dir: str) -> DataFrame:
    return well_formed(messages(spark, data_dir))


def kept(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Kept messages; without ``distinct`` copies stay, for aggregations that fold them per
    message id."""
    return kept_messages(messages(spark, data_dir), distinct=distinct)


def strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return strict_decode(messages(spark, data_dir))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, for results used several times."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
