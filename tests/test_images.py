"""Image jobs against their SQL statements, plus hand-made pixels at the level edges."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corvid.operators import images as img
from corvid.plans import images
from tests.compare import assert_same

CASES = [
    ("image_pixels", images.IMAGE_PIXELS_SQL),
    ("pixel_color_names", images.PIXEL_COLOR_NAMES_SQL),
    ("image_color_histogram", images.IMAGE_COLOR_HISTOGRAM_SQL),
    ("image_coverage", images.IMAGE_COVERAGE_SQL),
    ("annotate_images", images.ANNOTATE_IMAGES_SQL),
    ("most_colored_images", images.MOST_COLORED_IMAGES_SQL),
    ("least_colored_images", images.LEAST_COLORED_IMAGES_SQL),
    ("ranked_image_colors", images.RANKED_IMAGE_COLORS_SQL),
    ("image_color_shares", images.IMAGE_COLOR_SHARES_SQL),
    ("color_signature_count", images.COLOR_SIGNATURE_COUNT_SQL),
    ("top_images_by_color", images.TOP_IMAGES_BY_COLOR_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(images, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(images, name)(spark, odd_dir), odd_dir, sql)


def _bgra(b, g, r, a):
    return bytes([b, g, r, a])


def test_level_edges_and_alpha(spark):
    # Pixels at the channel level boundaries 84/85 and 169/170 and alpha 127/128.
    data = b"".join(
        [
            _bgra(0, 0, 84, 255),     # red 84 is low -> Black
            _bgra(0, 0, 85, 255),     # red 85 is mid -> Red
            _bgra(0, 0, 169, 255),    # still mid -> Red
            _bgra(0, 0, 170, 255),    # high -> Red
            _bgra(170, 170, 170, 128),  # alpha 128 is opaque -> White
            _bgra(170, 170, 170, 127),  # alpha 127 is transparent -> None
            _bgra(85, 85, 85, 255),   # Gray
            _bgra(0, 85, 170, 255),   # red high, green mid, blue low -> Orange
        ]
    )
    rows = [("file:/x/A1.png", 4, bytearray(data)), ("file:/x/RGB.png", 3, bytearray(b"\x00\x00\xff" * 2)),
            ("file:/x/EMPTY.png", 4, bytearray(b"")), ("file:/x/ZERO.png", 0, bytearray(b"\x01"))]
    df = spark.createDataFrame(rows, "origin string, nChannels int, data binary")
    colors = [r.color for r in img.pixel_color_names(df).filter(F.col("origin") == "file:/x/A1.png")
              .orderBy("position").collect()]
    assert colors == ["Black", "Red", "Red", "Red", "White", "None", "Gray", "Orange"]
    cov = {r.origin: (r.coloredPixelCount, r.totalPixelCount, r.coloredRatio) for r in img.image_coverage(df).collect()}
    assert cov["file:/x/A1.png"] == (7, 8, 7 / 8)
    assert cov["file:/x/RGB.png"] == (0, 2, 0.0)
    assert cov["file:/x/EMPTY.png"] == (0, 0, 0.0)
    assert cov["file:/x/ZERO.png"] == (0, 0, 0.0)
    hist = img.color_histogram(df).groupBy("origin").agg(F.sum("pixelCount").alias("n"))
    assert {r.origin: r.n for r in hist.collect()} == {"file:/x/A1.png": 8, "file:/x/RGB.png": 2}


def brute_pixels(channels: int, data: bytes) -> list[str]:
    n = len(data) // channels if channels > 0 and data else 0
    return [data[i * channels:(i + 1) * channels].hex().upper() for i in range(n)]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([0, 1, 3, 4]), st.binary(max_size=41)), min_size=1, max_size=12))
def test_pixels_and_coverage_match_brute_force(spark, images):
    # Arbitrary bytes, including lengths that leave a partial pixel at the end.
    rows = [(f"file:/x/I{i}.png", c, bytearray(b)) for i, (c, b) in enumerate(images)]
    df = spark.createDataFrame(rows, "origin string, nChannels int, data binary")
    got = sorted((r.origin, r.position, r.pixel) for r in img.image_pixels(df).collect())
    want = sorted((o, p, px) for o, c, b in rows for p, px in enumerate(brute_pixels(c, bytes(b))))
    assert got == want
    cov = {r.origin: (r.coloredPixelCount, r.totalPixelCount) for r in img.image_coverage(df).collect()}
    for o, c, b in rows:
        pixels = brute_pixels(c, bytes(b))
        colored = sum(1 for px in pixels if c == 4 and int(px[6:8], 16) >= 128)
        assert cov[o] == (colored, len(pixels))
    named = sorted((r.origin, r.position, r.color) for r in img.pixel_color_names(df).collect())
    assert named == sorted((o, p, brute_color(px)) for o, p, px in want)
    # Colour counts of an image add up to its coloured pixels, and with 'None' to all its pixels.
    sums: dict[str, list[int]] = {}
    for r in img.color_histogram(df).collect():
        colored_and_all = sums.setdefault(r.origin, [0, 0])
        colored_and_all[0] += 0 if r.color == "None" else r.pixelCount
        colored_and_all[1] += r.pixelCount
    for origin, (colored, total) in cov.items():
        assert sums.get(origin, [0, 0]) == [colored, total]


#: Colour of each red/green/blue level triple: L is 0-84, M 85-169, H 170-255.
CELL_NAMES = {
    "LLL": "Black", "LLM": "Blue", "LLH": "Blue", "LML": "Green", "LMM": "Green", "LMH": "Blue",
    "LHL": "Green", "LHM": "Green", "LHH": "Blue", "MLL": "Red", "MLM": "Purple", "MLH": "Purple",
    "MML": "Green", "MMM": "Gray", "MMH": "Purple", "MHL": "Green", "MHM": "Green", "MHH": "Blue",
    "HLL": "Red", "HLM": "Pink", "HLH": "Purple", "HML": "Orange", "HMM": "Orange", "HMH": "Pink",
    "HHL": "Yellow", "HHM": "Yellow", "HHH": "White",
}


def brute_color(pixel_hex: str) -> str:
    if len(pixel_hex) != 8 or int(pixel_hex[6:8], 16) < 128:
        return "None"
    blue, green, red = (int(pixel_hex[k:k + 2], 16) for k in (0, 2, 4))
    level = "".join("L" if v <= 84 else "M" if v <= 169 else "H" for v in (red, green, blue))
    return CELL_NAMES[level]


def test_every_level_cell_gets_its_colour(spark):
    levels = {"L": (0, 84), "M": (85, 169), "H": (170, 255)}
    data = b"".join(
        bytes([levels[cell[2]][k], levels[cell[1]][k], levels[cell[0]][k], 255]) for cell in CELL_NAMES for k in (0, 1)
    )
    df = spark.createDataFrame([("file:/x/CELLS.png", 4, bytearray(data))], "origin string, nChannels int, data binary")
    got = [r.color for r in img.pixel_color_names(df).orderBy("position").collect()]
    assert got == [name for name in CELL_NAMES.values() for _ in (0, 1)]


def test_images_of_several_blocks(spark):
    # the middle of the image differs, so a pixel taken from another block would show
    sizes = {n: bytes(k * 7 % 251 for k in range(n * 4 + 3)) for n in (4095, 4096, 4097, 9000)}
    df = spark.createDataFrame([(str(n), 4, bytearray(b)) for n, b in sizes.items()], "origin string, nChannels int, data binary")
    got = sorted((r.origin, r.position, r.pixel) for r in img.image_pixels(df).collect())
    assert got == sorted((str(n), i, px) for n, b in sizes.items() for i, px in enumerate(brute_pixels(4, b)))
    colored = {r.origin: r.coloredPixelCount for r in img.image_coverage(df).collect()}
    assert colored == {str(n): sum(px[6] >= "8" for px in brute_pixels(4, b)) for n, b in sizes.items()}
