"""Fill-in-the-middle training texts, cut from seekable compressed storage.

A text is stored as independent zstandard frames.  Each frame carries the number
of units and characters up to its end, so a cut after any unit is found by
decompressing one frame.  A unit is a run of ASCII letters or any other character.

The rearranged text is again a list of frames: markers, stored frames taken over
as they are, and the parts of the cut frames.  Whole texts are never unpacked;
digests stream the frames in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.llm.repeats import staged

FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

_compress = zstandard.ZstdCompressor().compress
_decompress = zstandard.ZstdDecompressor().decompress
#: Markers are frames of their own.  A rearranged text never holds their characters, so they are found again by their bytes.
_MARKERS = {marker: _compress(marker) for marker in (PREFIX, SUFFIX, MIDDLE)}


def _whole_text(frames: list[bytes]) -> str:
    """The text of all frames.  Tasks import this by name, since a decompressor can't be sent to them."""
    return b"".join(map(_decompress, frames)).decode()

FRAMES = "array<struct<data: binary, units: bigint, chars: bigint>>"
_FRAMES = pa.list_(pa.struct([("data", pa.binary()), ("units", pa.int64()), ("chars", pa.int64())]))
_FILLED = pa.struct([("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.list_(pa.binary()))])


def unit_starts(text: bytes) -> np.ndarray:
    """Byte positions where the units of a UTF-8 text start."""
    data = np.frombuffer(text, np.uint8)
    letter = (data | 32) - np.uint8(97) < 26
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


def _characters(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def stored_frames(text: bytes, frame_bytes: int = FRAME_BYTES) -> Iterator[tuple[bytes, int, int]]:
    """The frames of a UTF-8 text: compressed data, and the units and characters up to the frame's end."""
    units = chars = start = 0
    while start < len(text):
        end = start + frame_bytes
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        part = text[start:end]
        goes_on = text[max(start - 1, 0):start].isalpha() and part[:1].isalpha()
        units += len(unit_starts(part)) - goes_on
        chars += _characters(part)
        yield _compress(part), units, chars
        start = end


class FramedText:
    """A stored text that is cut without unpacking more than the frames with the cuts."""

    def __init__(self, data: list[bytes], units: np.ndarray, chars: np.ndarray):
        self.data, self.units, self.chars = data, units, chars

    def cut(self, after: int) -> tuple[int, int, int]:
        """Where the unit number ``after`` starts: its frame, the byte within it, and the characters before it."""
        frame = int(np.searchsorted(self.units, after, side="right"))
        chars = int(self.chars[frame - 1]) if frame else 0
        if frame == len(self.data):
            return frame, 0, chars
        part = _decompress(self.data[frame])
        # Counted from the frame's end, because its first letters may belong to the unit before.
        byte = int(unit_starts(part)[after - int(self.units[frame])])
        return frame, byte, chars + _characters(part[:byte])

    def between(self, first: tuple[int, int, int], last: tuple[int, int, int]) -> list[bytes]:
        """The frames of the text from one cut to another."""
        (frame, byte, _), (end_frame, end_byte, _) = first, last
        if frame == end_frame:
            return [_compress(_decompress(self.data[frame])[byte:end_byte])] if byte < end_byte else []
        head = [_compress(_decompress(self.data[frame])[byte:])] if byte else [self.data[frame]]
        tail = [_compress(_decompress(self.data[end_frame])[:end_byte])] if end_byte else []
        return head + self.data[frame + 1:end_frame] + tail


def rearranged(text: FramedText, form: str, first: int, second: int) -> tuple[int | None, int | None, list[bytes]]:
    """Characters of the prefix and the middle, and the frames of the rearranged text."""
    if form == "plain":
        return None, None, text.data
    start, end = (0, 0, 0), (len(text.data), 0, 0)
    a, b = text.cut(first), text.cut(second)
    prefix, middle, suffix = text.between(start, a), text.between(a, b), text.between(b, end)
    opening = [_MARKERS[PREFIX], *prefix], [_MARKERS[SUFFIX], *suffix]
    ordered = opening if form == "psm" else opening[::-1]
    return a[2], b[2] - a[2], [*ordered[0], *ordered[1], _MARKERS[MIDDLE], *middle]


def restored_frames(output: list[bytes], form: str) -> list[bytes]:
    """The frames of the original text, in order, from those of its rearranged form."""
    if form == "plain":
        return output
    prefix, suffix, middle = (output.index(_MARKERS[m]) for m in (PREFIX, SUFFIX, MIDDLE))
    prefix_end, suffix_end = (suffix, middle) if form == "psm" else (middle, prefix)
    return output[prefix + 1:prefix_end] + output[middle + 1:] + output[suffix + 1:suffix_end]


def _digest(frames: list[bytes]) -> str:
    digest = hashlib.sha256()
    for frame in frames:
        digest.update(_decompress(frame))
    return digest.hexdigest()


def store_texts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with its text replaced by ``frames``, and with ``has_markers``: whether the text holds a marker.

    A null or empty text has no frames.  Columns named like the new ones are replaced.
    """

    @F.arrow_udf(FRAMES)
    def frames(texts: pa.Array) -> pa.Array:
        return pa.array([list(stored_frames(t.as_py() or b"")) for t in texts.cast(pa.binary())], _FRAMES)

    text = F.col(text_column)
    others = [c for c in docs.columns if c not in (text_column, "frames", "has_markers")]
    marked = F.coalesce(text.rlike("<[PSM]>"), F.lit(False))
    return docs.select(*others, frames(text).alias("frames"), marked.alias("has_markers"))


def _draw(id_column: str, seed: int, place: int) -> Column:
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digits, 8 * place + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1,
    moved_percent: int = 90, suffix_first_percent: int = 20,
) -> DataFrame:
    """``docs`` with its text replaced by a rearranged one, for training a model to fill gaps.

    Two places, drawn evenly by a hash of the id, cut a text into prefix, middle and
    suffix.  ``form`` is "psm" or "spm" by the order of the parts (the middle always
    comes last), or "plain" if the text stays as it is: because it is null or empty,
    already holds a marker, or falls outside ``moved_percent``.

    New columns: ``n`` (units), ``form``, ``prefix_chars`` and ``middle_chars`` (null if
    plain) and ``output``, the frames of the new text; ``frame_texts`` unpacks them.
    Columns named like these are replaced.  Repeated rows and rows with a null id come
    out alike, each on its own, and an empty table gives an empty one.
    """

    @F.arrow_udf("prefix_chars long, middle_chars long, output array<binary>")
    def fill(frames: pa.Array, form: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        edges, parts = frames.offsets.to_pylist(), frames.values
        units, chars = (parts.field(name).to_numpy(zero_copy_only=False) for name in ("units", "chars"))
        filled = []
        for start, end, how, a, b in zip(edges, edges[1:], form.to_pylist(), first.to_pylist(), second.to_pylist()):
            data = parts.field("data")[start:end].to_pylist()
            filled.append(rearranged(FramedText(data, units[start:end], chars[start:end]), how, a, b))
        return pa.array([dict(zip(("prefix_chars", "middle_chars", "output"), f)) for f in filled], _FILLED)

    new = ["n", "form", "prefix_chars", "middle_chars", "output", "frames", "has_markers"]
    stored = staged(store_texts(docs, text_column), "text-frames")
    others = [F.col(c) for c in stored.columns if c not in new]
    n = F.coalesce(F.try_element_at("frames.units", F.lit(-1)), F.lit(0))
    places = [_draw(id_column, seed, i) % (n + 1) for i in (0, 1)]
    form = (
        F.when((n == 0) | F.col("has_markers") | (_draw(id_column, seed, 2) % 100 >= moved_percent), "plain")
        .when(_draw(id_column, seed, 3) % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    filled = fill(F.col("frames"), form, F.least(*places), F.greatest(*places))
    return stored.select(F.struct(*others).alias("kept"), n.alias("n"), form.alias("form"), filled.alias("filled")).select(
        "kept.*", "n", "form", "filled.*"
    )


def frame_texts(frames: Column) -> Column:
    """The text that a column of frames holds."""

    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        return pa.array([_whole_text(row) for row in rows.to_pylist()], pa.string())

    return text(frames)


def output_sha256(output: Column) -> Column:
    """SHA-256 of the rearranged text, streamed frame by frame."""

    @F.arrow_udf("string")
    def digest(rows: pa.Array) -> pa.Array:
        return pa.array([_digest(row) for row in rows.to_pylist()], pa.string())

    return digest(output)


def restored_sha256(output: Column, form: Column) -> Column:
    """SHA-256 of the original text, rebuilt from the rearranged one and its form."""

    @F.arrow_udf("string")
    def digest(rows: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([_digest(restored_frames(r, f)) for r, f in zip(rows.to_pylist(), forms.to_pylist())], pa.string())

    return digest(output, form)
