"""Text quality by a support vector machine on naive Bayes features.

A text's features are the n-grams it holds, each counted once: words, word pairs
and runs of up to three word shapes (capitals, digits, punctuation, length, and
whether the word repeats the last one).  They are hashed into a fixed number of
columns.  Each column is scaled by the log ratio of its frequencies in the two
classes, and a linear model with hinge loss is fitted on top by dual coordinate
descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from corvid.llm.batches import WordGroup, byte_set, slices, text_groups
from corvid.llm.rolling import mix

COLUMN_BITS = 18
IN_WORD = ~byte_set((0x20, 0x20), (0x09, 0x0D))
UPPER, DIGIT = byte_set((0x41, 0x5A)), byte_set((0x30, 0x39))
MARK = byte_set((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))


def _shapes(group: WordGroup, words: np.ndarray) -> np.ndarray:
    """A small integer per word that tells what it looks like, whatever its letters."""
    shape = np.minimum(group.ends - group.starts, 24) // 4
    for table, most in ((UPPER, 2), (DIGIT, 2), (MARK, 3)):
        sums = np.concatenate([[0], np.cumsum(table[group.data], dtype=np.int32)])
        shape = shape * (most + 1) + np.minimum(sums[group.ends] - sums[group.starts], most)
    return (shape * 2 + (np.diff(words, prepend=np.uint64(0)) == 0)).astype(np.uint64)


def ngram_columns(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted columns of the n-grams that each text holds."""
    shift, flags = np.uint64(64 - COLUMN_BITS), np.zeros(1 << COLUMN_BITS, bool)
    for _, part in text_groups(texts):
        group = WordGroup(part, IN_WORD)
        words = group.fingerprints()
        shapes = _shapes(group, words)
        grams = [(1, words), (2, words[:-1] * np.uint64(3) + words[1:])]
        grams += [(n, sum(shapes[i:len(shapes) - n + 1 + i] << np.uint64(16 * i) for i in range(n))) for n in (1, 2, 3)]
        hashed = [(n, (mix(g + np.uint64(i)) >> shift).astype(np.int32)) for i, (n, g) in enumerate(grams) if len(words) >= n]
        for first, end in zip(group.first_word.tolist(), group.first_word[1:].tolist()):
            for n, columns in hashed:
                flags[columns[first:max(first, end - n + 1)]] = True
            found = np.flatnonzero(flags)
            flags[found] = False
            yield found


@dataclass
class QualityModel:
    """One weight per column, and the weight of having a text at all."""

    weights: np.ndarray
    bias: float

    def score(self, columns: np.ndarray) -> float:
        """Between 0 and 1; from 0.5 on, the text is on the good side of the plane."""
        margin = self.weights[columns].sum() / np.sqrt(len(columns)) + self.bias if len(columns) else self.bias
        return float(1 / (1 + np.exp(-np.clip(3 * margin, -500, 500))))


def log_count_ratios(rows: list[np.ndarray], positive: np.ndarray, least: int = 3) -> np.ndarray:
    """Per column, the log ratio of its smoothed frequencies in the two classes; 0 if under ``least`` texts hold it."""
    counts = [np.ones(1 << COLUMN_BITS), np.ones(1 << COLUMN_BITS)]
    for columns, label in zip(rows, positive.tolist()):
        counts[label][columns] += 1
    ratio = np.log(counts[1] / (positive.sum() + 2)) - np.log(counts[0] / ((~positive).sum() + 2))
    return np.where(counts[0] + counts[1] >= 2 + least, ratio, 0)


def dual_coordinate_descent(rows: list[np.ndarray], ratios: np.ndarray, positive: np.ndarray, cost: float, passes: int) -> QualityModel:
    """Fit the linear hinge-loss model by updating one text's dual variable at a time."""
    rng = np.random.default_rng(0)
    values = [ratios[c] / np.sqrt(max(1, len(c))) for c in rows]
    squares = np.array([v @ v for v in values]) + 1
    sign, dual = np.where(positive, 1.0, -1.0), np.zeros(len(rows))
    # each class weighs as much as the other, however rare it is
    most = cost * len(rows) / 2 / np.where(positive, max(1, positive.sum()), max(1, (~positive).sum()))
    weights, bias = np.zeros(1 << COLUMN_BITS), 0.0
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            gradient = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - gradient / squares[i], 0), most[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
    return QualityModel(weights * ratios, bias)


def fit_quality(labelled: DataFrame, cost: float = 1.0, passes: int = 15) -> QualityModel:
    """Fit on ``text`` and ``label`` (1 good, 0 bad), a bounded sample: its n-gram columns are gathered on the driver.

    Without rows the model scores every text 0.5.
    """

    def columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = pa.array([c.astype(np.int32).tobytes() for c in ngram_columns(batch.column("text"))], pa.binary())
            yield pa.record_batch([found, batch.column("label")], ["columns", "label"])

    table = labelled.select("text", F.col("label").cast("int").alias("label")).mapInArrow(columns, "columns binary, label int").toArrow()
    rows = [np.frombuffer(c.as_py(), np.int32) for c in table["columns"]]
    positive = table["label"].to_numpy() == 1
    order = sorted(range(len(rows)), key=lambda i: (rows[i].tobytes(), positive[i]))  # the same model for any partitioning
    rows, positive = [rows[i] for i in order], positive[order]
    return dual_coordinate_descent(rows, log_count_ratios(rows, positive), positive, cost, passes)


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on), from the whole text.

    Columns of these names are replaced.  Null and empty texts get the score of a
    text without features.  Repeated rows stay, and an empty table gives an empty one.
    """
    shared, kept = docs.sparkSession.sparkContext.broadcast(model), docs.drop("score", "predicted")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = np.array([shared.value.score(c) for c in ngram_columns(batch.column(text_column))])
            predicted = pa.array((scores >= 0.5).astype(np.int32))
            yield batch.append_column("score", pa.array(scores, pa.float64())).append_column("predicted", predicted)

    return kept.mapInArrow(score, StructType([*kept.schema, StructField("score", DoubleType()), StructField("predicted", IntegerType())]))
