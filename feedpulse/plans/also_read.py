"""For every article, the articles its readers also read.

Articles meet through the devices that read both.  The pairs themselves are
never shuffled, as a device with many articles has too many of them: articles
are dealt into blocks, each block gets the lists of the devices that read any
of its articles, and counts and ranks the neighbours there.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import config
from feedpulse.functions.dates import to_date
from feedpulse.functions.devices import has_device
from feedpulse.operators.versions import replaced
from feedpulse.sources.events import events_in_days
from feedpulse.sources.tables import Tables

BLOCKS = 64   # a device's list is copied to as many at most


def _order(found: np.ndarray, common: np.ndarray, readers: np.ndarray, most: int | None) -> np.ndarray:
    """Places of the ``most`` nearest, by common^2 / readers, then common, then number."""
    square = common * common
    at = np.arange(len(found))
    if most and len(found) > most:
        ratio = square / readers
        at = np.flatnonzero(ratio >= np.partition(ratio, -most)[-most])
    # Whole part and 62 binary digits keep equal and unequal ratios apart.
    whole, rest = np.divmod(square[at], readers[at])
    high, rest = np.divmod(rest << 31, readers[at])
    low = (rest << 31) // readers[at]
    return at[np.lexsort((found[at], -common[at], -low, -high, -whole))][:most]


def _neighbours(least: int, k: int | None):
    """For one block's lists: each of its items with its neighbours in order."""

    def rank(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        lists = group["items"].chunk(0)
        coded = lists.flatten().dictionary_encode()
        by_name = pc.array_sort_indices(coded.dictionary)
        names = coded.dictionary.take(by_name)
        number = np.empty(len(names), np.int64)
        number[by_name.to_numpy()] = np.arange(len(names))
        items = number[coded.indices.to_numpy()]
        readers = np.zeros(len(names), np.int64)
        readers[items] = group["readers"].chunk(0).flatten().to_numpy()
        sizes = lists.value_lengths().to_numpy()
        device = np.repeat(np.arange(len(sizes)), sizes)
        here = group["blocks"].chunk(0).flatten().to_numpy() == group["block"][0].as_py()
        own, by = items[here], device[here]
        read = np.split(items[np.lexsort((items, device))], np.cumsum(sizes)[:-1])

        # Items with the same readers have the same neighbours.
        order = np.lexsort((by, sizes[by], own))
        own, by = own[order], by[order]
        alike = defaultdict(list)
        for one in np.split(np.arange(len(own)), np.flatnonzero(np.diff(own)) + 1):
            if len(one) >= least:
                alike[tuple(by[one].tolist())].append(own[one[0]])

        common = np.zeros(len(names), np.int64)
        out = [(np.empty(0, np.int64),) * 4]
        for devices, members in alike.items():
            # A neighbour is in ``least`` lists, so in one of those left without the longest ``least - 1``.
            cut = len(devices) - least + 1
            found = []
            for d in devices[:cut]:
                found.append(read[d][common[read[d]] == 0])
                common[read[d]] += 1
            found = np.concatenate(found)
            for d in devices[cut:]:
                place = np.searchsorted(read[d], found).clip(max=len(read[d]) - 1)
                common[found] += read[d][place] == found
            shared = common[found]
            common[found] = 0
            found, shared = found[shared >= least], shared[shared >= least]
            best = _order(found, shared, readers[found], k and k + 1)   # one of them may be the item itself
            found, shared = found[best], shared[best]
            for item in members:
                other = np.flatnonzero(found != item)[:k]
                out.append((np.full(len(other), item), np.arange(1, len(other) + 1), found[other], shared[other]))
        item, place, other, shared = map(np.concatenate, zip(*out))
        return pa.table({"a": names.take(pa.array(item)), "rank": pa.array(place, pa.int32()), "b": names.take(pa.array(other)), "common": shared,
                         "similarity": shared / np.sqrt(readers[item] * readers[other])})

    return rank


def shared_readers(reads: DataFrame, blocks: int = BLOCKS, least: int = 1, k: int | None = None) -> DataFrame:
    """(a, rank, b, common, similarity): devices that read both, for distinct ``reads`` (did, item).

    Each pair with ``least`` common devices comes once, with a < b; given ``k``, every a comes with its ``k`` nearest b."""
    readers = reads.groupBy("item").agg(F.count("*").alias("readers")).where(F.col("readers") >= least)
    own = reads.join(readers, "item").withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int"))
    lists = own.groupBy("did").agg(F.collect_list(F.struct("item", "readers", "block")).alias("read")).where(F.size("read") > 1)
    lists = lists.select(F.col("read.item").alias("items"), F.col("read.readers").alias("readers"), F.col("read.block").alias("blocks"))
    met = lists.select(F.explode(F.array_distinct("blocks")).alias("block"), "items", "readers", "blocks")
    near = met.groupBy("block").applyInArrow(_neighbours(least, k), "a string, rank int, b string, common long, similarity double")
    return near.where("a < b") if k is None else near


def also_read(actions: DataFrame, start, end, k: int = 50, least: int = 2) -> DataFrame:
    """Per item its ``k`` nearest others by common / sqrt(readers * readers).

    Both must share ``least`` devices.  Repeated clicks count once."""
    clicks = events_in_days(actions, start, end).where((F.col("event_id") == config.CLICK) & has_device("did") & has_device("news_id"))
    reads = clicks.select("did", F.col("news_id").alias("item")).distinct()
    return shared_readers(reads, least=least, k=k).select(F.col("a").alias("item"), "rank", F.col("b").alias("neighbour"), "common", "similarity")


def also_read_job(spark: SparkSession, root: str, days=None, store: str | None = None) -> DataFrame:
    """The served lists after they have been replaced."""
    end = config.default_as_of().date()
    start, end = map(to_date, days) if days else (end - dt.timedelta(days=30), end)
    return replaced(also_read(Tables(spark, root).actions, start, end), store, "also-read")


ALSO_READ_SQL = """
with r as (
  select distinct did, news_id as item from actions
  where event_id = '020103' and did <> '' and news_id <> ''
    and time >= epoch_ms(timestamp '2026-10-01') and time < epoch_ms(timestamp '2026-10-31')
),
n as (select item, count(*) as readers from r group by item),
p as (
  select a.item, b.item as neighbour, count(*) as common
  from r a join r b on a.did = b.did and a.item <> b.item group by a.item, b.item having count(*) >= 2
)
select p.item,
       cast(row_number() over (partition by p.item order by p.common * p.common / y.readers desc, common desc, neighbour) as integer) as rank,
       neighbour, common, common / sqrt(x.readers * y.readers) as similarity
from p join n x on x.item = p.item join n y on y.item = p.neighbour
qualify rank <= 50
"""
