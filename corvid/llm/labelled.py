"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """A row's fold by the CRC-32 of its id as text, for splits that never change."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``text`` and ``label`` of the documents of up to ``rows`` labelled ids, chosen by a hash of the id.

    Only the chosen ids travel, as a broadcast table of at most ``rows`` rows, so the
    texts are filtered where they are read.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull())
    chosen = known.select(id_column, F.col(label).alias("label")).orderBy(F.xxhash64(id_column), id_column).limit(rows)
    texts = docs.select(id_column, F.col(text_column).alias("text"))
    return texts.join(F.broadcast(chosen), id_column).select("text", "label")


def even_labels(labels: DataFrame, label: str, rows: int, id_column: str = "doc_id") -> DataFrame:
    """The id and label of about ``rows`` rows, as many of each label as there are, so that rare ones are learned too."""
    known = labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull()).select(id_column, label)
    kinds = known.agg(F.count_distinct(label)).first()[0]
    turn = F.row_number().over(Window.partitionBy(label).orderBy(F.xxhash64(id_column), id_column))
    return known.select(id_column, label, turn.alias("turn")).where(F.col("turn") <= max(1, rows // max(1, kinds))).drop("turn")
