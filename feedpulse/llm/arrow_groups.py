"""Rows of one key together, for Arrow functions over sorted partitions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def by_key(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` and sorted by them, as ``whole_groups`` expects."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups of ``key``, with the rows at which groups begin
    and the row count at the end.  A group that crosses batches is put together."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        new = pa.Table.from_batches([batch])
        keys = new[key].combine_chunks()
        last = pc.index(keys, keys[-1]).as_py() if keys[-1].is_valid else len(keys) - keys.null_count
        if held and (last or held[-1][key][-1] != keys[0]):
            yield _bounded(pa.concat_tables([*held, new.slice(0, last)]), key)
            held = []
        elif last:
            yield _bounded(new.slice(0, last), key)
        held.append(new.slice(last))
    if held:
        yield _bounded(pa.concat_tables(held), key)


def _bounded(table: pa.Table, key: str) -> tuple[pa.Table, np.ndarray]:
    ids = table[key].combine_chunks()
    ids = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids
    values = np.asarray(ids)
    return table, np.flatnonzero(np.r_[True, values[1:] != values[:-1], True])
