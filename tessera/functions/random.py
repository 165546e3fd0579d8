"""Reproducible randomness keyed by row content, independent of partitioning.

``DataFrame.randomSplit`` and ``sample`` depend on how rows fall into partitions, so the
same seed can select different rows after a repartition. A keyed uniform is a hash of
``seed:key``: the same row always draws the same number on any layout or engine.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2**32)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_uniform(key, seed) -> Column:
    """Uniform draw in [0, 1): the first 8 hex digits of md5('seed:key') over 2^32."""
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def keyed_uniforms(keys: np.ndarray, seed) -> np.ndarray:
    """The draws of ``keyed_uniform`` for an array of integer keys inside a task."""
    start = hashlib.md5(f"{seed}:".encode(), usedforsecurity=False)

    def draw(key: int) -> int:
        text = start.copy()
        text.update(b"%d" % key)
        return int.from_bytes(text.digest()[:4])

    return np.fromiter(map(draw, keys.tolist()), float, len(keys)) / TWO_POW_32


def keyed_normal(key, seed, mean: float = 0.0, stddev: float = 1.0) -> Column:
    """Normal draw by Box-Muller from two keyed uniforms."""
    u1 = F.greatest(keyed_uniform(key, f"{seed}/a"), F.lit(1e-12))
    u2 = keyed_uniform(key, f"{seed}/b")
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return F.lit(mean) + F.lit(stddev) * z
