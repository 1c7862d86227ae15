"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The six ASCII white-space characters: space, tab, newline, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last``; NULL when either part is NULL (``concat``, not ``concat_ws``)."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def signed_int_text(n: Column | str) -> Column:
    """An integer as text with an explicit sign: ``+3``, ``+0``, ``-2``."""
    return F.format_string("%+d", _col(n))


def is_nonblank(s: Column | str) -> Column:
    """True when the text has a character above U+0020 (what a JVM ``trim`` would keep)."""
    return _col(s).rlike("[^\\x00-\\x20]")


def has_unicode_digit(s: Column | str) -> Column:
    """True when the text contains any Unicode decimal digit (category Nd)."""
    return _col(s).rlike("\\p{Nd}")


def utf16_length(s: Column | str) -> Column:
    """Length in UTF-16 code units: code points plus one per supplementary character."""
    c = _col(s)
    supplementary = F.regexp_replace(c, "[^\\x{10000}-\\x{10FFFF}]", "")
    return F.length(c) + F.length(supplementary)


def file_stem(path: Column | str, extension: str = ".png") -> Column:
    """Characters after the last ``/`` and before a final ``extension``; empty if none."""
    ext = extension.replace(".", "\\.")
    return F.regexp_extract(_col(path), f"([^/]*){ext}$", 1)
