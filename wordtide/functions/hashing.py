"""Hash-based values that are deterministic across retries and repartitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_hash(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a deterministic number strictly between 0 and 1."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12)
    return (bits + 0.5) / float(2**52)


def fingerprint(*columns: Column | str) -> Column:
    """Hash the column values into a 128-bit join key."""
    return F.unhex(F.md5(F.to_json(F.struct(*columns))))
