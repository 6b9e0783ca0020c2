"""Bounded extracts of long texts to learn from."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PASSAGE = re.compile(r"[^.!?\n]{1,400}(?:\S{0,100}[.!?\n]+|\s|$)|.", re.DOTALL)


def draw_passages(text: str, max_chars: int) -> str:
    """The text itself if it is short; otherwise sentences drawn from all over it, in their order."""
    if len(text) <= max_chars:
        return text
    passages = PASSAGE.findall(text)
    order = np.random.default_rng(len(text)).permutation(len(passages))
    sizes = np.array([len(p) for p in passages])[order]
    chosen = np.sort(order[np.cumsum(sizes) <= max_chars])
    return "".join(passages[i] for i in chosen)


def drawn_passages(text: Column, max_chars: int) -> Column:
    """``draw_passages`` of a text column; NULL stays NULL."""

    @F.arrow_udf(T.StringType())
    def draw(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else draw_passages(t, max_chars) for t in texts.to_pylist()], pa.string())

    return draw(text)
