"""Deterministic pseudo-random numbers derived from row content.

Sampling and splitting must not depend on partitioning, row order or the
executor that happens to process a row, so draws come from a 64-bit hash of
the row's identity and a tag rather than from a random generator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def unit_hash(tag: str, *cols: Column | str) -> Column:
    """A double in [0, 1) fixed by ``tag`` and the values of ``cols``."""
    h = F.xxhash64(F.lit(tag), *cols)
    return (h.bitwiseAND(F.lit(_MANTISSA))).cast("double") / F.lit(float(1 << 53))


def long_hash(tag: str, *cols: Column | str) -> Column:
    """A non-negative 63-bit integer fixed by ``tag`` and ``cols``."""
    return F.xxhash64(F.lit(tag), *cols).bitwiseAND(F.lit((1 << 63) - 1))
