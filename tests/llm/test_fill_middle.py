"""Rearranged texts against a plain version on whole strings, with made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from corvid.llm import fill_middle
from corvid.llm.fill_middle import FramedText, fill_in_middle, frame_texts, output_sha256, restored_sha256, stored_frames, unit_starts

SCHEMA = "doc_id long, text string, form int, kept string"


def expected(doc_id: int, text: str) -> tuple:
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digits = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_match_whole_strings(spark):
    rng = random.Random(3)
    bits = ["word", "A", " ", "\n", "é", "日本", "🙂", "1", "<", "P>", "\x00", "kept "]
    texts = ["".join(rng.choice(bits) for _ in range(rng.choice([1, 2, 5, 60]))) for _ in range(150)]
    texts += [None, "", "a <P> b", "<M>", "x" * 200_000, "long words " * 20_000, "é" * 70_000, *texts[:3]]
    rows = [(i, t, -1, "clash") for i, t in enumerate(texts)] + [(5, texts[5], -1, "clash")]
    filled = fill_in_middle(spark.createDataFrame(rows, SCHEMA))
    got = filled.select(
        "*", frame_texts(F.col("output")).alias("text"), output_sha256(F.col("output")).alias("new"),
        restored_sha256(F.col("output"), F.col("form")).alias("old"),
    ).collect()
    assert len(got) == len(rows) and {r["form"] for r in got} == {"plain", "psm", "spm"}
    for r in got:
        text = texts[r["doc_id"]] or ""
        want = expected(r["doc_id"], text)
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["text"]) == want
        assert r["kept"] == "clash"
        assert r["new"] == hashlib.sha256(want[-1].encode()).hexdigest()
        assert r["old"] == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("frame_bytes", [1, 2, 5, 64])
def test_cuts_at_every_unit(frame_bytes):
    text = "abc déf  gh🙂ijklmnop q\nrst"
    data, units, chars = zip(*stored_frames(text.encode(), frame_bytes))
    framed = FramedText(list(data), fill_middle.np.array(units), fill_middle.np.array(chars))
    parts = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    assert len(unit_starts(text.encode())) == units[-1] == len(parts)
    end = (len(data), 0, 0)
    for k in range(len(parts) + 1):
        cut = framed.cut(k)
        assert cut[2] == len("".join(parts[:k]))
        halves = [b"".join(map(fill_middle._decompress, framed.between(*ends))) for ends in (((0, 0, 0), cut), (cut, end))]
        assert halves == ["".join(parts[:k]).encode(), "".join(parts[k:]).encode()]


def test_no_texts(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
