"""Uncompressed 24-bit BMP: header columns evaluated in the JVM, and the
numpy decoder and encoder used inside Arrow tasks.

A raster is top-down rows of B, G, R bytes without padding. An image is
readable when the content starts with ``BM``, declares 24 bits per pixel and
no compression, has width > 0 and height != 0 (a negative height means the
rows are stored top-down), and holds every 4-byte padded pixel row from its
declared data offset.
"""

from __future__ import annotations

import struct

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 54


def _byte(content: Column, offset: int) -> Column:
    """Unsigned byte at a 0-based offset, null past the end."""
    return F.conv(F.hex(F.substring(content, offset + 1, 1)), 16, 10).try_cast("long")


def _u16(content: Column, offset: int) -> Column:
    return _byte(content, offset) + _byte(content, offset + 1) * 256


def _u32(content: Column, offset: int) -> Column:
    return (
        _byte(content, offset)
        + _byte(content, offset + 1) * 256
        + _byte(content, offset + 2) * 65536
        + _byte(content, offset + 3) * 16777216
    )


def _i32(content: Column, offset: int) -> Column:
    raw = _u32(content, offset)
    return F.when(raw >= F.lit(2**31), raw - F.lit(2**32)).otherwise(raw)


def header_columns(content: Column) -> Column:
    """Struct ``<width int, height int, readable boolean>`` read from BMP bytes.

    ``height`` is the absolute value of the declared height. Everything runs
    as JVM expressions, so jobs that only need image sizes never call Python.
    A junk header declaring sizes whose pixel area overflows 64 bits is simply
    unreadable (``try_multiply``), never an arithmetic error.
    """
    width = _i32(content, 18)
    height = _i32(content, 22)
    abs_height = F.abs(height)
    stride = F.floor((width * 3 + 3) / 4) * 4
    readable = (
        F.coalesce(
            (F.length(content) >= HEADER_BYTES)
            & (F.substring(content, 1, 2) == F.lit(bytearray(b"BM")))
            & (_u16(content, 28) == 24)
            & (_u32(content, 30) == 0)
            & (width > 0)
            & (height != 0)
            & (F.length(content) >= F.try_add(_u32(content, 10), F.try_multiply(stride, abs_height))),
            F.lit(False),
        )
    )
    return F.struct(
        F.when(readable, width.cast("int")).alias("width"),
        F.when(readable, abs_height.cast("int")).alias("height"),
        readable.alias("readable"),
    )


def decode(content: bytes | None) -> np.ndarray | None:
    """Decode BMP bytes to an ``H x W x 3`` uint8 BGR array, or None."""
    if content is None or len(content) < HEADER_BYTES or content[:2] != b"BM":
        return None
    offset = struct.unpack_from("<I", content, 10)[0]
    width, height = struct.unpack_from("<ii", content, 18)
    bits = struct.unpack_from("<H", content, 28)[0]
    compression = struct.unpack_from("<I", content, 30)[0]
    if bits != 24 or compression != 0 or width <= 0 or height == 0:
        return None
    rows = abs(height)
    stride = (width * 3 + 3) // 4 * 4
    if len(content) < offset + stride * rows:
        return None
    buf = np.frombuffer(content, dtype=np.uint8, count=stride * rows, offset=offset)
    pixels = buf.reshape(rows, stride)[:, : width * 3].reshape(rows, width, 3)
    if height > 0:
        pixels = pixels[::-1]
    return np.ascontiguousarray(pixels)


def encode(pixels: np.ndarray) -> bytes:
    """Encode an ``H x W x 3`` (BGR) or ``H x W`` (grey) uint8 array as BMP."""
    if pixels.ndim == 2:
        pixels = np.repeat(pixels[:, :, None], 3, axis=2)
    rows, width = pixels.shape[:2]
    stride = (width * 3 + 3) // 4 * 4
    body = np.zeros((rows, stride), dtype=np.uint8)
    body[:, : width * 3] = pixels[::-1].reshape(rows, width * 3)
    size = HEADER_BYTES + body.size
    header = struct.pack(
        "<2sIHHIIiiHHIIiiII", b"BM", size, 0, 0, HEADER_BYTES, 40, width, rows, 1, 24, 0,
        body.size, 2835, 2835, 0, 0,
    )
    return header + body.tobytes()
