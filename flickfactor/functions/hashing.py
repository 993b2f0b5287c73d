"""Seeded pseudo-randomness that depends only on values, never on partitioning.

Every random choice (split membership, sampled users, initial factors,
mini-batch assignment) is a hash of a purpose string, a seed and the row's
own keys. A retried or re-planned task therefore draws the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK63 = (1 << 63) - 1
_TWO63 = float(1 << 63)


def hash63(purpose: str, seed: int, *keys) -> Column:
    """Non-negative 63-bit hash of (purpose, seed, keys...)."""
    cols = [F.lit(purpose), F.lit(int(seed))] + [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(*cols).bitwiseAND(F.lit(_MASK63))


def uniform01(purpose: str, seed: int, *keys) -> Column:
    """Uniform draw in (0, 1] from the same hash."""
    return (hash63(purpose, seed, *keys).cast("double") + F.lit(1.0)) / F.lit(_TWO63)
