"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.session import work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps start from the stored rows: they see the same rows on every read, and a lost
    executor costs no recomputation of what came before.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str, **columns: Column) -> DataFrame:
    """Stage ``columns`` of ``df`` with a ``row_id`` that tells repeated rows apart."""
    picked = [c.alias(k) for k, c in columns.items()]
    return staged(df.select(F.monotonically_increasing_id().alias("row_id"), *picked), name)


def packed(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that helper columns cannot clash with them."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns])
