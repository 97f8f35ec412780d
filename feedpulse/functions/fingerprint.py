"""128-bit similarity fingerprints of token lists.

Each token gives two 64-bit hashes, computed by Spark.  Bit i of the
fingerprint is set when at least half of the tokens have bit i set, so
near-duplicate texts have fingerprints a few bits apart.  A text without
tokens has all bits set; callers leave such texts out before comparing.

The votes are counted with numpy in an Arrow-batched pandas UDF.  The
fingerprint is returned as two signed 64-bit halves (for Hamming distance
with ``bit_count``), the 128-character bit string, and band keys for
candidate search.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MASK64 = (1 << 64) - 1
FINGERPRINT_TYPE = T.StructType([T.StructField("hi", T.LongType()), T.StructField("lo", T.LongType()),
                                 T.StructField("bits", T.StringType()),
                                 T.StructField("bands", T.ArrayType(T.LongType()))])
# Bands for candidate search: bit i belongs to band i mod N_BANDS.  Two
# fingerprints at most N_BANDS - 1 bits apart agree on a whole band.
N_BANDS = 5


def fingerprint_of(low, high) -> tuple[int, int, str, list[int]]:
    """The fingerprint of tokens given by their low and high hashes."""
    hashes = np.array([low, high], np.int64).T
    if len(hashes):
        ones = np.unpackbits(np.ascontiguousarray(hashes).view(np.uint8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        bits = (2 * ones >= len(hashes)).astype(np.uint8)
    else:
        bits = np.ones(128, dtype=np.uint8)
    value = int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
    hi, lo = value >> 64, value & MASK64
    to_signed = lambda v: v - (1 << 64) if v >= 1 << 63 else v
    bands = []
    for b in range(N_BANDS):
        key = 0
        for i in range(b, 128, N_BANDS):
            key = (key << 1) | int(bits[i])
        bands.append(key)
    return to_signed(hi), to_signed(lo), format(value, "0128b"), bands


@F.pandas_udf(FINGERPRINT_TYPE)
def _fingerprint_udf(low: pd.Series, high: pd.Series) -> pd.DataFrame:
    rows = [fingerprint_of(*pair) for pair in zip(low, high)]
    return pd.DataFrame(rows, columns=["hi", "lo", "bits", "bands"])


def fingerprint(tokens: Column) -> Column:
    """Struct (hi, lo, bits, bands) of an array<string> column; null counts as no tokens."""
    known = F.coalesce(tokens, F.array().cast("array<string>"))
    return _fingerprint_udf(F.transform(known, lambda t: F.xxhash64(t)), F.transform(known, lambda t: F.xxhash64(F.concat(t, F.lit("\n")))))


def word_tokens(text: Column) -> Column:
    """Lower-cased word tokens of a tag-free text."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def hamming(hi1: Column, lo1: Column, hi2: Column, lo2: Column) -> Column:
    return F.bit_count(hi1.bitwiseXOR(hi2)) + F.bit_count(lo1.bitwiseXOR(lo2))
