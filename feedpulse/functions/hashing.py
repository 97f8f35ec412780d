"""Feature hashing: names to the indices of a fixed space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEATURE_SPACE = 1_000_000


def hash_index(name: Column, space: int = FEATURE_SPACE) -> Column:
    """An index from 1 to ``space`` for a name, the same everywhere."""
    return (F.pmod(F.xxhash64(name), F.lit(space)) + 1).cast("int")
