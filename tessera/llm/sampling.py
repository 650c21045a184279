"""Bounded samples: which labelled rows a classifier may learn from, and tables small enough to broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the third of the documents that no classifier learns from; false where the id is null."""
    remainder = F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 3
    return F.coalesce(remainder == 1, F.lit(False))


def training_rows(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """``doc_id`` and label of at most ``per_label`` documents of each label value, none of them held out.

    They are the ones with the smallest hashed ids, so the same table always gives the same sample.  A document
    labelled more than once counts with its largest label.
    """
    known = rows.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out())
    one = known.groupBy("doc_id").agg(F.max(label).alias(label))
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    return one.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_label).drop("_rank")


def training_texts(documents: DataFrame, rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """``doc_id``, whole text and label of the sample; ``per_label`` bounds what is broadcast."""
    sample = training_rows(rows, label, per_label)
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
