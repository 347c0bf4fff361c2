"""Deterministic, hash-based random values.

Each value is a hash of the row's key, so it does not depend on row order or partitioning, and a task retried
after an executor loss selects the same rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(key: Column | str, salt: str, seed: int) -> Column:
    """Return a uniformly distributed 64-bit hash of the key. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), key)


def uniform(key: Column | str, salt: str, seed: int) -> Column:
    """Return a deterministic uniform value in [0, 1) for each key."""
    return F.shiftrightunsigned(seeded_hash(key, salt, seed), 11) / 2.0**53
