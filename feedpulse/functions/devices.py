"""Device and platform expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def platform(did: str | Column = "did") -> Column:
    """'ios' for device ids in UUID form (they contain '-'), else 'android'."""
    c = F.col(did) if isinstance(did, str) else did
    return F.when(c.contains("-"), F.lit("ios")).otherwise(F.lit("android"))


def has_device(did: str | Column = "did") -> Column:
    c = F.col(did) if isinstance(did, str) else did
    return c.isNotNull() & (c != "")
