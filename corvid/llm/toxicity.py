"""Toxic texts by gradient-boosted trees over a few dense features, with calibrated scores.

The lexicon is learned: words and word stems that turn up in toxic texts far more
often than in others.  An entry counts once per preceding word, so that the copies
of one text don't make its words look toxic.  A text's features are the density and
number of its lexicon words, how many stand near a second-person pronoun, and its
rates of capitals, punctuation and obfuscated words.  Isotonic regression on texts
that the trees have not seen turns their output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from corvid.llm.batches import WordGroup, byte_set, text_groups
from corvid.llm.repeats import staged
from corvid.llm.rolling import Spans, mix

#: Letters, digits and characters outside ASCII; in the second table also what replaces letters inside words.
PLAIN = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
DISGUISED = PLAIN | byte_set((0x21, 0x21), (0x24, 0x24), (0x2A, 0x2A), (0x40, 0x40), (0x5F, 0x5F))
UPPER, LETTER = byte_set((0x41, 0x5A)), byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
MARK = byte_set((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
SHOUT = byte_set((0x21, 0x21), (0x3F, 0x3F))
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split()
STEM_BYTES = (3, 5, 64)
NEAR_WORDS = 5
FEATURES = [
    "word_density", "stem_density", "short_stem_density", "words_found", "stems_found", "short_stems_found", "near_second_person",
    "capitals", "marks", "shouts", "obfuscated", "log_words",
]


def _stems(group: WordGroup) -> list[np.ndarray]:
    """Per length of STEM_BYTES, a fingerprint of each word's beginning; 0 for a shorter word, the longest length takes all."""
    spans, length = Spans(group.data), group.ends - group.starts
    found = []
    for n in STEM_BYTES:
        stem = mix(spans.of(group.starts, np.minimum(group.starts + n, group.ends)) + np.uint64(n))
        found.append(stem if n == STEM_BYTES[-1] else np.where(length >= n, stem, 0))
    return found


def learned_lexicon(labelled: DataFrame, least: int = 8, ratio: float = 30.0, size: int = 20_000) -> np.ndarray:
    """Fingerprints of up to ``size`` words and stems that are ``ratio`` times as frequent in toxic contexts as in others."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for offset, texts in text_groups(batch.column("text")):
                group = WordGroup(texts, PLAIN, lower=True)
                stems = _stems(group)
                before = np.concatenate([[np.uint64(0)], stems[-1][:-1]])
                label = np.repeat(labels[offset:offset + len(texts)], group.words_per_text()).astype(np.int32)
                for stem in stems:
                    rows = np.unique(np.rec.fromarrays([stem, before, label]))
                    columns = [pa.array(np.ascontiguousarray(rows[f]).view(np.int64)) for f in ("f0", "f1")]
                    yield pa.record_batch([*columns, pa.array(np.ascontiguousarray(rows["f2"]))], ["stem", "before", "label"])

    once = labelled.mapInArrow(contexts, "stem long, before long, label int").where("stem != 0").distinct()
    counts = once.groupBy("stem").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))
    share = labelled.agg(F.count_if(F.col("label") == 0) / F.greatest(F.lit(1), F.count_if(F.col("label") == 1))).first()[0] or 1.0
    weight = F.col("toxic") * F.lit(float(share)) / (F.col("clean") + 0.5)
    chosen = counts.where((F.col("toxic") >= least) & (weight >= ratio)).orderBy(F.desc("toxic"), "stem").limit(size)
    return np.sort(np.array([r[0] for r in chosen.select("stem").collect()], np.int64).view(np.uint64))


def dense_features(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """One row of FEATURES per text."""
    pronouns = np.sort(_stems(WordGroup([" ".join(SECOND_PERSON).encode()], PLAIN))[-1])
    rows = [np.zeros((0, len(FEATURES)))]
    for _, part in text_groups(texts):
        group = WordGroup(part, PLAIN, lower=True)
        raw = WordGroup(part, DISGUISED)

        def per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[edges])

        short, stem, word = (_among(s, lexicon) for s in _stems(group))
        close = np.convolve(_among(_stems(group)[-1], pronouns), np.ones(2 * NEAR_WORDS + 1), "same") > 0 if len(word) else word
        inside = np.concatenate([[0], np.cumsum(~LETTER[raw.data], dtype=np.int64)])
        middle = np.minimum(raw.starts + 1, raw.ends), np.maximum(raw.ends - 1, raw.starts)
        mixed = (inside[middle[1]] > inside[middle[0]]) & LETTER[raw.data[raw.starts]] & LETTER[raw.data[np.maximum(raw.ends - 1, 0)]]
        words = np.maximum(1, group.words_per_text())
        size = np.maximum(1, np.diff(group.offsets) - 1)
        found = [per_text(hits, group.first_word) for hits in (word, stem, short)]
        rows.append(np.column_stack([
            *(f / words for f in found), *found,
            per_text((word | stem) & close, group.first_word),
            per_text(UPPER[raw.data], raw.offsets) / np.maximum(1, per_text(LETTER[raw.data], raw.offsets)),
            per_text(MARK[raw.data], raw.offsets) / size, per_text(SHOUT[raw.data], raw.offsets) / size,
            per_text(mixed, raw.first_word) / words, np.log1p(group.words_per_text()),
        ]))
    return np.concatenate(rows)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def with_features(docs: DataFrame, lexicon: np.ndarray, text_column: str = "text") -> DataFrame:
    """``docs`` with its features in the array ``_features``, without the text."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = dense_features(batch.column(text_column), shared.value)
            column = pa.FixedSizeListArray.from_arrays(pa.array(features.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
            yield batch.drop_columns([text_column]).append_column("_features", column)

    others = [f for f in docs.schema if f.name != text_column]
    return docs.mapInArrow(measured, StructType([*others, StructField("_features", ArrayType(DoubleType()))]))


@dataclass
class ToxicityModel:
    lexicon: np.ndarray
    trees: PipelineModel | None
    calibration: IsotonicRegressionModel | None


def _columns(featured: DataFrame) -> DataFrame:
    return featured.withColumns({f"_{name}": F.col("_features")[i] for i, name in enumerate(FEATURES)}).drop("_features")


def _raw_score(trees: PipelineModel, featured: DataFrame) -> DataFrame:
    inner = ["_vector", "rawPrediction", "probability", "prediction", *(f"_{name}" for name in FEATURES)]
    return trees.transform(_columns(featured)).withColumn("_raw", vector_to_array("probability")[1]).drop(*inner)


def fit_toxicity(labelled: DataFrame, trees: int = 15, depth: int = 3) -> ToxicityModel:
    """Fit on ``text`` and ``label`` (1 toxic, 0 not), a bounded sample.

    A quarter of the texts calibrates; the others give the lexicon and grow the trees.
    Where the calibrating texts lack a label, as a rare one may, the trees' own
    probabilities are the scores.  With one label only (or none) there is nothing to learn,
    and every text scores 0.
    """
    labelled = labelled.select("text", F.col("label").cast("int").alias("label"))
    labelled = staged(labelled.withColumn("_part", F.pmod(F.xxhash64("text"), F.lit(4))), "toxicity-sample")
    lexicon = learned_lexicon(labelled.where("_part > 0"))
    featured = staged(with_features(labelled, lexicon), "toxicity-features")
    grown = featured.where("_part > 0")
    if grown.select("label").distinct().count() < 2:
        return ToxicityModel(lexicon, None, None)
    assembler = VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="_vector")
    boosted = GBTClassifier(featuresCol="_vector", labelCol="label", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1)
    model = Pipeline(stages=[assembler, boosted]).fit(_columns(grown))
    unseen = featured.where("_part = 0")
    both = unseen.select("label").distinct().count() == 2
    calibration = IsotonicRegression(featuresCol="_raw", labelCol="label").fit(_raw_score(model, unseen)) if both else None
    return ToxicityModel(lexicon, model, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``docs`` without its text, with ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from 0.5 on).

    The whole text counts.  Columns of these names are replaced; null and empty texts
    are texts without words.  Repeated rows stay, and an empty table gives an empty one.
    """
    kept = docs.drop("score", "predicted").select(F.struct(*(c for c in docs.columns if c not in (text_column, "score", "predicted"))).alias("_row"), text_column)
    featured = with_features(kept, model.lexicon, text_column)
    if model.trees is None:
        scored = featured.withColumn("score", F.lit(0.0))
    else:
        scored = _raw_score(model.trees, featured).withColumn("score", F.col("_raw"))
        if model.calibration is not None:
            scored = model.calibration.transform(scored.drop("score")).withColumnRenamed("prediction", "score")
    return scored.select("_row.*", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
