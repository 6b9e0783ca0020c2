"""Letters of many words at once as numbers, for models that judge words."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

ALPHABET = 32
EDGE = 31


def letter_codes(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the letters of all words in a row, an edge mark before each word and at the end, and those marks' places.

    Words are lower-case.  a to z have a code each and other letters share the
    remaining ones; ASCII digits and punctuation are left out.
    """
    points = np.frombuffer("\n".join(["", *words, ""]).encode("utf-32-le", "replace"), "<u4")
    plain = (points >= 97) & (points <= 122)
    points = points[keep := plain | (points == 10) | (points >= 0xAA)]
    codes = np.where(plain[keep], points - 96, np.where(points == 10, EDGE, 27 + points % 4)).astype(np.int32)
    return codes, np.flatnonzero(codes == EDGE)
