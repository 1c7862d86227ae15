"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from corvid.functions.images import (
    COLOR_NAMES,
    color_of_pixel,
    colored_pixel_count,
    pixel_count,
    pixel_hex_array,
)
from corvid.functions.strings import (
    ASCII_WHITESPACE,
    file_stem,
    full_name,
    has_unicode_digit,
    is_nonblank,
    signed_int_text,
    utf16_length,
)
from corvid.functions.timeutil import (
    epoch_millis_to_ntz,
    epoch_seconds_to_ntz,
    local_wall_time,
    truncate_to_hour,
)

__all__ = [
    "ASCII_WHITESPACE",
    "COLOR_NAMES",
    "color_of_pixel",
    "colored_pixel_count",
    "epoch_millis_to_ntz",
    "epoch_seconds_to_ntz",
    "file_stem",
    "full_name",
    "has_unicode_digit",
    "is_nonblank",
    "local_wall_time",
    "pixel_count",
    "pixel_hex_array",
    "signed_int_text",
    "truncate_to_hour",
    "utf16_length",
]
