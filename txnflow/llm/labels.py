"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def learnable(doc_id: Column) -> Column:
    """Whether labels of this document may be learned from; the others are held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1


def held_out(doc_id: Column) -> Column:
    return F.coalesce(~learnable(doc_id), F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, ones: int, zeros: int) -> DataFrame:
    """(doc_id, text, label) of at most ``ones`` and ``zeros`` ids that may be learned from.

    Which ones is random but fixed. If labels contradict each other for one id, the larger holds.
    """
    known = labels.where(learnable(labels["doc_id"]) & labels[label].isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    order = F.xxhash64("doc_id")
    sample = known.where("label = 1").orderBy(order).limit(ones).union(known.where("label = 0").orderBy(order).limit(zeros))
    # The sample's size is bounded by the two arguments, so it can be sent to every task.
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
