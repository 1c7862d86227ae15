"""Image colour analyses over decoded image rows (origin, nChannels, data, ...).

An image is reduced to small per-image facts as early as possible: coverage
is a per-row projection (no shuffle), and the colour histogram explodes pixels
only inside a task and pre-aggregates them there, so at most eleven rows per
image cross the shuffle.  Joins to metadata carry those small rows, never the
image bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.images import NO_COLOR, color_of_pixel, colored_pixel_count, pixel_blocks, pixel_count, pixel_hex_array
from corvid.functions.strings import file_stem
from corvid.operators.ranking import top_k, top_n_per_group


def image_pixels(images: DataFrame) -> DataFrame:
    """One row per pixel: 0-based ``position`` and ``pixel`` as upper-case hex of its bytes."""
    blocks = images.select("origin", "nChannels", F.inline(pixel_blocks("data", "nChannels")))
    pixels = blocks.select("origin", "first", F.posexplode(pixel_hex_array("bytes", "nChannels")).alias("place", "pixel"))
    return pixels.select("origin", (F.col("first") + F.col("place")).alias("position"), "pixel")


def pixel_color_names(images: DataFrame) -> DataFrame:
    """``image_pixels`` plus the pixel's colour name."""
    return image_pixels(images).withColumn("color", color_of_pixel("pixel"))


def color_histogram(images: DataFrame) -> DataFrame:
    """Pixels of each colour name per image, ``None`` included."""
    return pixel_color_names(images).groupBy("origin", "color").agg(F.count(F.lit(1)).alias("pixelCount"))


def image_coverage(images: DataFrame) -> DataFrame:
    """Coloured pixels, all pixels and their ratio for every image; a map-only projection."""
    total = pixel_count("data", "nChannels").cast("long")
    colored = colored_pixel_count("data", "nChannels")
    return images.select(
        "origin",
        colored.alias("coloredPixelCount"),
        total.alias("totalPixelCount"),
        (colored / F.greatest(total, F.lit(1))).alias("coloredRatio"),
    )


def annotation_keys(images: DataFrame, metadata: DataFrame) -> DataFrame:
    """``origin`` -> ``hexcode``, ``annotation``, ``group`` for images whose file stem
    equals a metadata ``hexcode`` (exact, case-sensitive).  Reads only ``origin``."""
    keyed = images.select("origin", file_stem("origin", ".png").alias("hexcode"))
    return keyed.join(metadata.select("hexcode", "annotation", "group"), "hexcode", "inner").select(
        "origin", "hexcode", "annotation", "group"
    )


def annotate(coverage: DataFrame, metadata: DataFrame) -> DataFrame:
    """Coverage rows joined to metadata by file stem = ``hexcode`` (exact, case-sensitive)."""
    keyed = coverage.withColumn("hexcode", file_stem("origin", ".png"))
    return keyed.join(metadata.select("hexcode", "annotation", "group"), "hexcode", "inner").select(
        "origin", "hexcode", "annotation", "group", "coloredPixelCount", "totalPixelCount", "coloredRatio"
    )


def most_colored(annotated: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` images with the most coloured pixels; ties to the smaller origin."""
    return top_k(annotated, [F.desc("coloredPixelCount"), F.asc("origin")], k).select(
        "origin", "annotation", "coloredPixelCount"
    )


def least_colored(annotated: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` images with the smallest coloured share; ties to the smaller origin."""
    return top_k(annotated, [F.asc("coloredRatio"), F.asc("origin")], k).select("origin", "annotation", "coloredRatio")


def ranked_colors(histogram: DataFrame, annotated: DataFrame) -> DataFrame:
    """Coloured-pixel counts per (annotation, colour), images sharing an annotation merged,
    with ``rank`` = 1 + number of the annotation's colours with a larger count.

    ``annotated`` needs only ``origin`` and ``annotation`` (``annotation_keys`` suffices).
    """
    counts = (
        histogram.filter(F.col("color") != NO_COLOR)
        .join(annotated.select("origin", "annotation"), "origin", "inner")
        .groupBy("annotation", "color")
        .agg(F.sum("pixelCount").cast("long").alias("count"))
    )
    w = Window.partitionBy("annotation").orderBy(F.desc("count"))
    return counts.withColumn("rank", F.rank().over(w))


def color_shares(ranked: DataFrame, k: int = 3) -> DataFrame:
    """Per annotation the ``k`` largest colours (ties by name) and their percentage of all
    its coloured pixels, to 2 places.  A group holds at most ten colours."""
    with_total = ranked.withColumn("__total", F.sum("count").over(Window.partitionBy("annotation")))
    top = top_n_per_group(with_total, ["annotation"], [F.desc("count"), F.asc("color")], k)
    return top.select(
        "annotation", "color", "count", F.round(F.lit(100.0) * F.col("count") / F.col("__total"), 2).alias("percentage")
    )


def color_signature_count(ranked: DataFrame, signature: Sequence[str]) -> DataFrame:
    """Number of annotations whose colours, ordered by rank then name, start with ``signature``.

    Each annotation's list holds at most ten colours, so gathering it is bounded.
    """
    lists = ranked.groupBy("annotation").agg(
        F.sort_array(F.collect_list(F.struct("rank", "color"))).getField("color").alias("colors")
    )
    n = len(signature)
    wanted = F.array(*[F.lit(c) for c in signature])
    matches = (F.size("colors") >= n) & (F.slice("colors", 1, n) == wanted)
    return lists.agg(F.count_if(matches).alias("count"))


def top_images_by_color(annotated: DataFrame, histogram: DataFrame, group: str, color: str, k: int = 5) -> DataFrame:
    """Images of a metadata group with the most pixels of ``color`` (0 when none)."""
    of_color = histogram.filter(F.col("color") == color).select("origin", "pixelCount")
    in_group = annotated.filter(F.col("group") == group).select("origin", "annotation")
    scored = in_group.join(of_color, "origin", "left").select(
        "origin", "annotation", F.coalesce(F.col("pixelCount"), F.lit(0).cast("long")).alias("pixelCount")
    )
    return top_k(scored, [F.desc("pixelCount"), F.asc("origin")], k)
