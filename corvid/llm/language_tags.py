"""Language of every word in mixed text by a linear-chain conditional random field.

A word's features are its beginning and end (affixes), its byte trigrams, and the
word itself (the lexicon), hashed into columns.  Transitions between the languages
of neighbouring words are learned from chains that switch language, spliced from
short runs of texts in known languages.  Forward-backward gives each word's
probabilities; a text's language is the one with the largest mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from corvid.llm.batches import WordGroup, byte_set, text_groups
from corvid.llm.rolling import Spans, mix

LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LETTER = regex.compile(r"\p{L}")
COLUMN_BITS = 16
#: Bytes of the prefixes and suffixes that serve as features.
AFFIXES = (2, 3, 4)
SEGMENT = 128
UNKNOWN = "und"


def _features(group: WordGroup) -> tuple[np.ndarray, np.ndarray]:
    """Columns of the affixes and the word (one row per word), and of the trigram at each byte."""
    spans, shift = Spans(group.data), np.uint64(64 - COLUMN_BITS)
    bounds = [(group.starts, group.ends)]
    for n in AFFIXES:
        bounds += [(group.starts, np.minimum(group.starts + n, group.ends)), (np.maximum(group.ends - n, group.starts), group.ends)]
    columns = [(mix(spans.of(*b) + np.uint64(i)) >> shift).astype(np.int32) for i, b in enumerate(bounds)]
    wide = group.data.astype(np.uint32)
    trigrams = (wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * np.uint32(0x9E3779B1) >> np.uint32(32 - COLUMN_BITS)
    return np.stack(columns, 1), trigrams


def _trigram_range(group: WordGroup) -> tuple[np.ndarray, np.ndarray]:
    return group.starts, np.maximum(group.ends - 2, group.starts)


def forward_backward(emission: np.ndarray, transition: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of chains that lie end to end; ``first`` marks where one starts.

    All segments of SEGMENT words advance together.  What enters a segment follows
    from the products of the segments around it, so the result is that of one pass.
    """
    n, labels = emission.shape
    parts = -(-n // SEGMENT)
    e = np.ones((parts * SEGMENT, labels))
    e[:n] = emission
    start = np.ones(parts * SEGMENT, bool)
    start[:n] = first
    e, start = e.reshape(parts, SEGMENT, labels), start.reshape(parts, SEGMENT, 1)

    def onward(message: np.ndarray, matrix: np.ndarray, restart: np.ndarray) -> np.ndarray:
        return np.where(restart, message.sum(-1, keepdims=True), message @ matrix)

    product = np.broadcast_to(np.eye(labels), (parts, labels, labels))
    for t in range(SEGMENT):
        product = onward(product, transition, start[:, t, None]) * e[:, t, None]
        product = product / product.sum((1, 2), keepdims=True)
    entering, leaving = np.ones((parts, labels)), np.ones((parts, labels))
    for s in range(1, parts):
        entering[s] = entering[s - 1] @ product[s - 1]
        entering[s] /= entering[s].sum()
    for s in range(parts - 1, 0, -1):
        leaving[s - 1] = product[s] @ leaving[s]
        leaving[s - 1] /= leaving[s - 1].sum()
    forward, backward = np.empty_like(e), np.empty_like(e)
    for t in range(SEGMENT):
        entering = onward(entering, transition, start[:, t]) * e[:, t]
        entering /= entering.sum(1, keepdims=True)
        forward[:, t] = entering
    for t in range(SEGMENT - 1, -1, -1):
        backward[:, t] = leaving
        leaving = onward(leaving * e[:, t], transition.T, start[:, t])
        leaving /= leaving.sum(1, keepdims=True)
    return forward.reshape(-1, labels)[:n], backward.reshape(-1, labels)[:n]


def _normal(x: np.ndarray) -> np.ndarray:
    return x / x.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # column x language, for affixes and words
    trigram_weights: np.ndarray
    transition: np.ndarray  # log scale

    def emission(self, group: WordGroup, columns: np.ndarray, trigrams: np.ndarray) -> np.ndarray:
        scores = sum(self.weights[c] for c in columns.T)
        sums = np.zeros((len(trigrams) + 1, self.weights.shape[1]))
        np.cumsum(self.trigram_weights[trigrams], axis=0, out=sums[1:])
        first, end = _trigram_range(group)
        scores = scores + sums[end] - sums[first]
        return np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30))

    def word_probabilities(self, group: WordGroup) -> np.ndarray:
        """Per word, the probability of each language."""
        if not len(group.starts):
            return np.zeros((0, self.weights.shape[1]))
        first = np.zeros(len(group.starts) + 1, bool)
        first[group.first_word] = True
        forward, backward = forward_backward(self.emission(group, *_features(group)), np.exp(self.transition), first[:-1])
        return _normal(forward * backward)


def fit_languages(labelled: DataFrame, run_words: int = 16, passes: int = 40, rate: float = 0.3) -> LanguageModel:
    """Fit on ``text`` and ``label`` (the language), a bounded sample of texts.

    Whole texts are cut into runs of ``run_words`` words, which are spliced into chains
    of several languages.  The conditional likelihood of their languages is raised by
    adaptive gradient steps.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, labels = [], []
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                group = WordGroup([(text.as_py() or "").encode()], LETTERS, lower=True)
                for start in range(0, len(group.starts), run_words):
                    words = zip(group.starts[start:start + run_words].tolist(), group.ends[start:start + run_words].tolist())
                    texts.append(b" ".join(group.data[s:e].tobytes() for s, e in words))
                    labels.append(label)
            yield pa.record_batch([pa.array(texts, pa.binary()), pa.array(labels, pa.string())], ["run", "label"])

    found = sorted((r["label"], r["run"]) for r in labelled.mapInArrow(cut, "run binary, label string").toArrow().to_pylist() if r["run"])
    languages = sorted({label for label, _ in found})
    size, rng = max(1, len(languages)), np.random.default_rng(0)
    model = LanguageModel(languages, *(np.zeros((1 << COLUMN_BITS, size)) for _ in range(2)), np.zeros((size, size)))
    if size == 1:
        return model
    order = rng.permutation(len(found))
    group = WordGroup([found[i][1] for i in order], LETTERS)
    true = np.repeat([languages.index(found[i][0]) for i in order], group.words_per_text())
    first = np.zeros(len(true), bool)
    first[group.first_word[:-1:8]] = True  # eight runs make a chain
    columns, trigrams = _features(group)
    begin, end = _trigram_range(group)
    of_word = np.repeat(np.arange(len(true)), end - begin)
    trigram_at = trigrams[np.arange(len(of_word)) + np.repeat(begin - np.concatenate([[0], np.cumsum(end - begin)[:-1]]), end - begin)]
    inner = np.flatnonzero(~first[1:])
    seen = np.zeros((size, size))
    np.add.at(seen, (true[inner], true[inner + 1]), 1)
    parameters = [model.weights, model.trigram_weights, model.transition]
    squares = [np.full_like(p, 1e-8) for p in parameters]
    for _ in range(passes):
        emission, transition = model.emission(group, columns, trigrams), np.exp(model.transition)
        forward, backward = forward_backward(emission, transition, first)
        error = -_normal(forward * backward)
        error[np.arange(len(true)), true] += 1
        pairs = forward[inner, :, None] * transition * (emission * backward)[inner + 1, None]
        gradients = [np.empty_like(model.weights), np.empty_like(model.weights), seen - (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)]
        for label in range(size):
            own = np.repeat(error[:, label], columns.shape[1])
            gradients[0][:, label] = np.bincount(columns.ravel(), own, 1 << COLUMN_BITS)
            gradients[1][:, label] = np.bincount(trigram_at, error[of_word, label], 1 << COLUMN_BITS)
        for parameter, square, gradient in zip(parameters, squares, gradients):
            gradient -= 0.01 * parameter
            square += gradient**2
            parameter += rate * gradient / np.sqrt(square)
    return model


SPANS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))


def _language_spans(language: np.ndarray, group: WordGroup, names: np.ndarray) -> pa.Array:
    """Per text, its runs of words of one language."""
    text_of = group.text_of_word()
    starts = np.flatnonzero((np.diff(language, prepend=-2) != 0) | (np.diff(text_of, prepend=-1) != 0))
    ends = np.append(starts[1:], len(language))[:len(starts)]
    base = group.first_word[text_of[starts]]
    columns = pa.array(starts - base, pa.int64()), pa.array(ends - base, pa.int64()), pa.array(names[language[starts]].tolist(), pa.string())
    offsets = np.searchsorted(starts, group.first_word).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, fields=list(SPANS.value_type))).cast(SPANS)


def tag_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` without its text, with ``lang_pred`` and ``score``, the language's mean probability over all words.

    ``lang_spans`` lists the runs of words in one language: ``first`` and ``end`` word, from 0, and ``lang``.
    A text that is null or has no letters gets ``und`` and 0.  Columns of the new names
    are replaced; repeated rows stay, and an empty table gives an empty one.
    """
    shared, kept = docs.sparkSession.sparkContext.broadcast(model), docs.drop("lang_pred", "score", "lang_spans")

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            predicted, scores, spans = [], [], []
            for _, texts in text_groups(batch.column(text_column)):
                group = WordGroup(texts, LETTERS, lower=True)
                sums = np.zeros((len(group.starts) + 1, max(1, len(names) - 1)))
                words = shared.value.word_probabilities(group)
                np.cumsum(words, axis=0, out=sums[1:])
                spans.append(_language_spans(words.argmax(1) if len(names) > 1 else np.full(len(words), -1), group, names))
                mean = np.diff(sums[group.first_word], axis=0) / np.maximum(1, group.words_per_text())[:, None]
                known = np.array([len(names) > 1 and LETTER.search(t.decode()) is not None for t in texts])
                predicted += names[np.where(known, mean.argmax(1), -1)].tolist()
                scores.append(np.where(known, np.clip(mean.max(1), 0, 1), 0))
            columns = pa.array(predicted, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))
            tagged = batch.drop_columns([text_column]).append_column("lang_pred", columns[0]).append_column("score", columns[1])
            yield tagged.append_column("lang_spans", pa.concat_arrays([pa.array([], SPANS), *spans]))

    new = StructType.fromDDL("lang_pred string, score double, lang_spans array<struct<first: bigint, end: bigint, lang: string>>")
    return kept.mapInArrow(tag, StructType([*(f for f in kept.schema if f.name != text_column), *new]))
