"""Seeded pseudo-random draws that do not depend on partitioning.

``rand(seed)`` changes with the partition layout; a hash of the seed and a stable
row key gives the same draw for the same row at any parallelism.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK_53 = (1 << 53) - 1


def uniform(seed: int, stream: int, *keys: Column) -> Column:
    """A draw in [0, 1) from a 64-bit hash of (seed, stream, keys)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(int(stream)), *keys)
    return h.bitwiseAND(F.lit(_MASK_53)).cast("double") / float(1 << 53)
