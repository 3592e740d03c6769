"""Pluggable image codecs.

A codec turns bytes into an ``H x W x 3`` BGR uint8 array (or None when the
bytes are not an image of its format) and back. The built-in codec is
uncompressed 24-bit BMP. A JPEG/PNG codec is offered when an imaging library
is installed on the workers; jobs take the codec as an argument, and it is
pickled to the executors with the task.
"""

from __future__ import annotations

import importlib.util

import numpy as np

from tubetally.functions import bmp


class BmpCodec:
    name = "bmp"

    def decode(self, content: bytes | None) -> np.ndarray | None:
        return bmp.decode(content)

    def encode(self, pixels: np.ndarray) -> bytes:
        return bmp.encode(pixels)


class PillowCodec:
    """JPEG/PNG through Pillow, when it is installed. Decoding falls back to BMP
    for bodies Pillow does not read."""

    def __init__(self, fmt: str = "JPEG", quality: int = 95):
        self.name = fmt.lower()
        self.fmt = fmt
        self.quality = quality

    def decode(self, content: bytes | None) -> np.ndarray | None:
        import io

        from PIL import Image

        if not content:
            return None
        try:
            with Image.open(io.BytesIO(content)) as im:
                rgb = np.asarray(im.convert("RGB"))
            return np.ascontiguousarray(rgb[:, :, ::-1])
        except Exception:
            return bmp.decode(content)

    def encode(self, pixels: np.ndarray) -> bytes:
        import io

        from PIL import Image

        rgb = pixels[:, :, ::-1] if pixels.ndim == 3 else pixels
        buf = io.BytesIO()
        Image.fromarray(np.ascontiguousarray(rgb)).save(buf, format=self.fmt, quality=self.quality)
        return buf.getvalue()


def default_codec():
    """BMP, the codec that needs no imaging library."""
    return BmpCodec()


def reply_codec():
    """JPEG when Pillow is importable, else BMP."""
    if importlib.util.find_spec("PIL") is None:
        return BmpCodec()
    return PillowCodec("JPEG")
