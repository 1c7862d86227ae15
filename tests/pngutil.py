"""A minimal PNG writer for building test images."""

from __future__ import annotations

import struct
import zlib


def png(width: int, height: int, color_type: int, rows: list[bytes]) -> bytes:
    """An 8-bit PNG from raw scanlines (RGBA for type 6, RGB for 2, grey for 0)."""
    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    raw = b"".join(b"\x00" + r for r in rows)
    header = struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
