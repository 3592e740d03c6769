"""Captions drawn onto images."""

from __future__ import annotations

import numpy as np

# Glyphs of the characters that captions use: seven rows from the top, five pixels as bits.
GLYPHS = {
    "0": (14, 17, 19, 21, 25, 17, 14),
    "1": (4, 12, 4, 4, 4, 4, 14),
    "2": (14, 17, 1, 2, 4, 8, 31),
    "3": (31, 2, 4, 2, 1, 17, 14),
    "4": (2, 6, 10, 18, 31, 2, 2),
    "5": (31, 16, 30, 1, 1, 17, 14),
    "6": (6, 8, 16, 30, 17, 17, 14),
    "7": (31, 1, 2, 4, 8, 8, 8),
    "8": (14, 17, 17, 14, 17, 17, 14),
    "9": (14, 17, 17, 15, 1, 2, 12),
    "C": (14, 17, 16, 16, 16, 17, 14),
    "a": (0, 0, 14, 1, 15, 17, 15),
    "f": (6, 9, 8, 28, 8, 8, 8),
    "l": (12, 4, 4, 4, 4, 4, 14),
    "n": (0, 0, 22, 25, 17, 17, 17),
    "o": (0, 0, 14, 17, 17, 17, 14),
    "s": (0, 0, 14, 16, 14, 1, 30),
    "t": (8, 8, 28, 8, 8, 9, 6),
    "u": (0, 0, 17, 17, 17, 19, 13),
    ":": (0, 12, 12, 0, 12, 12, 0),
    ",": (0, 0, 0, 0, 12, 4, 8),
    ".": (0, 0, 0, 0, 0, 12, 12),
}


def draw_caption(img: np.ndarray, text: str, x: int, y: int, color=(0, 255, 0)) -> None:
    """Draw ``text`` in place with its lower left corner at ``(x, y)``, clipped to the image.

    Characters without a glyph leave a gap.
    """
    height, width = img.shape[:2]
    for i, character in enumerate(text):
        for row, bits in enumerate(GLYPHS.get(character, ())):
            for column in range(5):
                px, py = x + 6 * i + column, y - 6 + row
                if bits >> (4 - column) & 1 and 0 <= px < width and 0 <= py < height:
                    img[py, px] = color
