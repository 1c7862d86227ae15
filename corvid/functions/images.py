"""Pixel expressions over the ``data`` bytes of an image row.

Images are stored row-major with ``nChannels`` bytes per pixel; four-channel
pixels are in the order blue, green, red, alpha.  Everything here is a native
Column expression, so no Python runs per pixel.  An image is first cut into
blocks of at most ``BLOCK_PIXELS`` pixels, so memory for what is derived from its
pixels doesn't grow with the image.  A block's bytes are turned into hex once and
cut into pixels with regular expressions rather than with an array lambda per
pixel, which Spark would interpret element by element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Colour names of the 27 cells of the red/green/blue level cube, each channel
#: Low (0-84), Mid (85-169) or High (170-255); listed red-major in the order
#: LLL, LLM, LLH, LML, ..., HHH (red, green, blue).
COLOR_NAMES = [
    "Black", "Blue", "Blue", "Green", "Green", "Blue", "Green", "Green", "Blue",
    "Red", "Purple", "Purple", "Green", "Gray", "Purple", "Green", "Green", "Blue",
    "Red", "Pink", "Purple", "Orange", "Orange", "Pink", "Yellow", "Yellow", "White",
]

#: Pixels that are turned into hex text at a time.
BLOCK_PIXELS = 4096

#: Name given to transparent pixels and to pixels that are not four bytes.
NO_COLOR = "None"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pixel_count(data: Column | str = "data", channels: Column | str = "nChannels") -> Column:
    """``floor(len(data) / nChannels)``, and 0 when there are no channels or no bytes."""
    d, c = _col(data), _col(channels)
    n = F.floor(F.length(d) / c).cast("int")
    return F.when((c > 0) & (F.length(d) > 0), n).otherwise(F.lit(0))


def pixel_blocks(data: Column | str = "data", channels: Column | str = "nChannels") -> Column:
    """The image's whole pixels as an array of blocks: position of the ``first`` pixel, and the ``bytes``."""
    d, c = _col(data), _col(channels)
    n = pixel_count(d, c)
    starts = F.when(n > 0, F.sequence(F.lit(0), n - 1, F.lit(BLOCK_PIXELS))).otherwise(F.array().cast("array<int>"))

    def block(first: Column) -> Column:
        size = F.least(F.lit(BLOCK_PIXELS), n - first) * c
        return F.struct(first.alias("first"), F.substring(d, first * c + 1, size).alias("bytes"))

    return F.transform(starts, block)


def _pixel_hex_text(data: Column, channels: Column) -> Column:
    """Hex of the image's whole pixels: a trailing partial pixel is cut off."""
    return F.substring(F.hex(data), 1, pixel_count(data, channels) * channels * 2)


def pixel_hex_array(data: Column | str = "data", channels: Column | str = "nChannels") -> Column:
    """Array of the pixels of one block, each the upper-case hex of its ``nChannels`` bytes in stored order."""
    d, c = _col(data), _col(channels)
    # Split after every 2 * nChannels hex digits (\G anchors each piece at the end of the last).
    every_pixel = F.concat(F.lit("(?<=\\G.{"), (c * 2).cast("string"), F.lit("})"))
    pieces = F.split(_pixel_hex_text(d, c), every_pixel)
    # An empty text splits into one empty piece; an image without pixels gets an empty array.
    return F.when(pixel_count(d, c) > 0, F.array_remove(pieces, "")).otherwise(F.array().cast("array<string>"))


def _level(byte_hex: Column) -> Column:
    # Two upper-case hex digits compare like the byte values they encode.
    return F.when(byte_hex < F.lit("55"), 0).when(byte_hex < F.lit("AA"), 1).otherwise(2)


def color_of_pixel(pixel_hex: Column | str) -> Column:
    """Colour name of one pixel given as hex (``BBGGRRAA``), or ``None`` when it is not
    four bytes or its alpha is below 128."""
    p = _col(pixel_hex)
    blue, green, red, alpha = (F.substring(p, k, 2) for k in (1, 3, 5, 7))
    cell = _level(red) * 9 + _level(green) * 3 + _level(blue)
    names = F.array(*[F.lit(n) for n in COLOR_NAMES])
    opaque_rgba = (F.length(p) == 8) & (alpha >= F.lit("80"))
    return F.when(opaque_rgba, F.get(names, cell)).otherwise(F.lit(NO_COLOR))


def colored_pixel_count(data: Column | str = "data", channels: Column | str = "nChannels") -> Column:
    """Number of pixels that get a colour name: four-channel pixels with alpha of 128 or more.

    Every opaque RGBA pixel falls in one of the 27 named cells, so only the alpha
    byte has to be read: its first hex digit is 8 to F exactly when it is 128 or
    more.  Two regular expressions keep that digit of every pixel and drop the
    ones from 0 to 7; the length of what is left is the count.
    """
    d, c = _col(data), _col(channels)

    def opaque(block: Column) -> Column:
        alpha_high_digits = F.regexp_replace(F.hex(block["bytes"]), "......(.).", "$1")
        return F.length(F.regexp_replace(alpha_high_digits, "[0-7]", "")).cast("long")

    total = F.aggregate(pixel_blocks(d, c), F.lit(0).cast("long"), lambda n, block: n + opaque(block))
    return F.when(c == 4, total).otherwise(F.lit(0).cast("long"))
