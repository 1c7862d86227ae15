"""Held-out accuracy of the fitted models on texts made up for the test, and their odd rows."""

from __future__ import annotations

import random

import numpy as np

from corvid.llm.batches import WordGroup
from corvid.llm.language_tags import LETTERS, fit_languages, forward_backward, tag_languages
from corvid.llm.quality import fit_quality, score_quality
from corvid.llm.toxicity import fit_toxicity, score_toxicity

ODD = [(-1, None), (-2, ""), (-3, " \n"), (-3, " \n"), (-4, "?!"), (-5, "12")]
WORDS = {
    "en": "the house with many windows and that street under them".split(),
    "de": "das haus mit vielen fenstern und diese straße unter ihnen".split(),
    "fr": "la maison avec beaucoup de fenêtres et cette rue sous elles".split(),
}


def sentences(rng, n, words, extra=()):
    return [" ".join(rng.choice(extra) if extra and rng.random() < 0.1 else rng.choice(words) for _ in range(40)) for _ in range(n)]


def scored(df):
    rows = df.collect()
    assert all(0 <= r["score"] <= 1 for r in rows)
    return {r["doc_id"]: r for r in rows}


def test_quality(spark):
    rng = random.Random(1)
    good, junk = sentences(rng, 120, WORDS["en"]), [t.upper().replace(" ", "!! ") for t in sentences(rng, 120, WORDS["en"])]
    model = fit_quality(spark.createDataFrame([(t, 1) for t in good[:80]] + [(t, 0) for t in junk[:80]], "text string, label int"))
    docs = spark.createDataFrame([*ODD, *enumerate(good[80:] + junk[80:])], "doc_id long, text string").selectExpr("*", "'x' as score")
    got = scored(score_quality(docs, model))
    assert [got[i]["predicted"] for i in range(80)] == [1] * 40 + [0] * 40
    unlearned = fit_quality(spark.createDataFrame([], "text string, label int"))
    assert {r["score"] for r in score_quality(docs, unlearned).collect()} == {0.5}


def test_toxicity(spark):
    rng = random.Random(2)
    clean, toxic = sentences(rng, 200, WORDS["en"]), sentences(rng, 200, WORDS["en"], ["grumblefop", "Snarkwit"])
    toxic = [t + " you snarkwit" for t in toxic]
    model = fit_toxicity(spark.createDataFrame([(t, 0) for t in clean[:160]] + [(t, 1) for t in toxic[:160]], "text string, label int"), trees=3)
    docs = spark.createDataFrame([*ODD, *enumerate(clean[160:] + toxic[160:])], "doc_id long, text string").selectExpr("*", "'x' as probability")
    got = scored(score_toxicity(docs, model))
    assert [got[i]["predicted"] for i in range(80)] == [0] * 40 + [1] * 40
    assert got[-1]["probability"] == "x" and got[-1]["predicted"] == 0
    unlearned = fit_toxicity(spark.createDataFrame([("a", 0)], "text string, label int"))
    assert {r["score"] for r in score_toxicity(docs, unlearned).collect()} == {0.0}


def test_toxicity_with_a_rare_label(spark):
    rng = random.Random(5)
    clean, toxic = sentences(rng, 300, WORDS["en"]), [t + " you snarkwit" for t in sentences(rng, 12, WORDS["en"], ["Snarkwit"])]
    calibrated = set()
    for known in (12, 1, 2, 3):  # few ones may all fall into one part
        model = fit_toxicity(spark.createDataFrame([(t, 0) for t in clean] + [(t, 1) for t in toxic[:known]], "text string, label int"), trees=3)
        calibrated.add(model.calibration is not None)
        if model.trees is not None and known > 2:
            got = scored(score_toxicity(spark.createDataFrame(list(enumerate(toxic + clean[:50])), "doc_id long, text string"), model))
            assert min(got[i]["score"] for i in range(known)) > max(got[i]["score"] for i in range(12, 62))
    assert calibrated == {True, False}


def test_languages(spark):
    rng = random.Random(3)
    texts = [(t, lang) for lang, words in WORDS.items() for t in sentences(rng, 60, words)]
    model = fit_languages(spark.createDataFrame(texts, "text string, label string"), passes=15)
    mixed = " ".join(WORDS["en"] + WORDS["de"] + WORDS["fr"])
    words = model.word_probabilities(WordGroup([mixed.encode()], LETTERS, lower=True)).argmax(1)
    assert np.mean([model.languages[w] == lang for w, lang in zip(words, [x for x in WORDS for _ in WORDS[x]])]) > 0.85
    held = [(i, t, lang) for i, (lang, ws) in enumerate(WORDS.items()) for t in sentences(rng, 1, ws)]
    got = scored(tag_languages(spark.createDataFrame([*((*r, None) for r in ODD), *held], "doc_id long, text string, lang string"), model))
    assert all(got[i]["lang_pred"] == lang for i, _, lang in held)
    assert {got[i]["lang_pred"] for i, _ in ODD} == {"und"}
    spans = scored(tag_languages(spark.createDataFrame([(1, mixed), (2, ""), (3, mixed)], "doc_id long, text string"), model))
    runs = [tuple(s) for s in spans[1]["lang_spans"]]
    assert spans[2]["lang_spans"] == [] and spans[3]["lang_spans"] == spans[1]["lang_spans"]
    assert [r[0] for r in runs[1:]] == [r[1] for r in runs[:-1]] and runs[-1][1] == len(words)
    assert [lang for first, end, lang in runs for _ in range(first, end)] == [model.languages[w] for w in words]


def test_forward_backward_equals_word_by_word_sums():
    rng = np.random.default_rng(4)
    emission, transition, first = rng.random((700, 3)) + 0.1, rng.random((3, 3)) + 0.1, rng.random(700) < 0.01
    first[0] = True
    forward, backward = forward_backward(emission, transition, first)
    a, b = np.zeros((700, 3)), np.ones((700, 3))
    for t in range(700):
        a[t] = emission[t] * (1 if first[t] else a[t - 1] @ transition)
        a[t] /= a[t].sum()
    for t in range(698, -1, -1):
        b[t] = 1 if first[t + 1] else transition @ (emission[t + 1] * b[t + 1])
        b[t] /= b[t].sum()
    normal = lambda x: x / x.sum(1, keepdims=True)
    assert np.allclose(normal(forward * backward), normal(a * b))
