"""A log-frequency Bloom filter of fixed size, filled by many tasks and broadcast to the workers.

An item seen c times is inserted once for each level 1 ... 1 + floor(log_base(c)). Its level is read back by probing
level after level until one is missing, so a count is known up to a factor ``base`` and is never underestimated. With
every count 1 it is a plain membership filter. All bits of an item lie in one segment, so each segment is filled by one
task from a stream of items, and the driver only joins the finished segments. A filter has about 64 bits per item up to a
limit set by the caller, which bounds what is broadcast; beyond it, more items make false hits more frequent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.llm.storage import stored
from brisa.llm.words import mix

SEGMENT_BITS = 8  # 256 segments
MAX_LEVEL = 64
AT_ONCE = 1 << 24  # bytes of a filter that the driver fetches in one job; a larger one comes part by part, to save memory


class CountFilter:
    def __init__(self, log2_bits: int, probes: int = 2, base: float = 2.0, bits: np.ndarray | None = None):
        self.log2_bits, self.probes, self.base, self.bits = log2_bits, probes, base, bits

    def level_of(self, counts: np.ndarray) -> np.ndarray:
        """1 + floor(log_base(count)), for counts of 1 or more."""
        return 1 + np.floor(np.log(np.maximum(counts, 1)) / np.log(self.base) + 1e-9).astype(np.int64)

    def count_of(self, levels: np.ndarray) -> np.ndarray:
        """The middle of the counts that share a level; 0 for level 0."""
        low = self.base ** (levels - 1.0)
        return np.where(levels > 0, np.maximum(low, (low + self.base * low - 1) / 2), 0.0)

    def places(self, items: np.ndarray, level: int, probe: int) -> np.ndarray:
        """Bit number within the item's segment."""
        salt = np.uint64((level * 8 + probe + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(items + salt) & np.uint64((1 << self.log2_bits - SEGMENT_BITS) - 1)).astype(np.int64)

    def levels(self, items: np.ndarray) -> np.ndarray:
        """The level of each item; 0 if it was not inserted."""
        found = np.zeros(len(items), np.int64)
        active = np.arange(len(items))
        base = (items >> np.uint64(64 - SEGMENT_BITS)).astype(np.int64) << self.log2_bits - SEGMENT_BITS
        for level in range(1, MAX_LEVEL):
            for probe in range(self.probes):
                at = base[active] + self.places(items[active], level, probe)
                active = active[(self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1]
            if not len(active):
                break
            found[active] = level
        return found

    def fill(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Segments with the bits of a stream of (item, count) rows."""
        size = 1 << self.log2_bits - SEGMENT_BITS
        segments: dict[int, np.ndarray] = {}
        for batch in batches:
            items = batch.column(0).to_numpy().view(np.uint64)
            top = self.level_of(batch.column(1).to_numpy())
            number = (items >> np.uint64(64 - SEGMENT_BITS)).astype(np.int64)
            for level in range(1, int(top.max(initial=0)) + 1):
                has = top >= level
                for probe in range(self.probes):
                    at = self.places(items[has], level, probe)
                    for k in np.unique(number[has]):
                        bits = segments.setdefault(int(k), np.zeros(size // 8, np.uint8))
                        mine = at[number[has] == k]
                        np.bitwise_or.at(bits, mine >> 3, np.uint8(1) << (mine & 7).astype(np.uint8))
        for k, bits in segments.items():
            yield pa.RecordBatch.from_pydict({"segment": pa.array([k], pa.int32()), "bits": [bits.tobytes()]})

    def build(self, counted: DataFrame) -> CountFilter:
        """The filter holding every row of ``counted``, a stored table: a 64-bit item and how often it was seen."""
        log2_bits = min(self.log2_bits, max(16, (64 * counted.count()).bit_length()))
        if log2_bits < self.log2_bits:
            return CountFilter(log2_bits, self.probes, self.base).build(counted)
        item, count = counted.columns
        rows = counted.select(F.col(item).cast("long").alias("item"), F.col(count).cast("long").alias("count"))
        dealt = rows.repartition(64, F.shiftrightunsigned("item", 64 - SEGMENT_BITS))
        bits = np.zeros(1 << self.log2_bits - 3, np.uint8)
        size = len(bits) >> SEGMENT_BITS
        filled = dealt.mapInArrow(self.fill, "segment int, bits binary")
        for row in filled.collect() if len(bits) <= AT_ONCE else filled.toLocalIterator():
            bits[row.segment * size : (row.segment + 1) * size] = np.frombuffer(row.bits, np.uint8)
        return CountFilter(self.log2_bits, self.probes, self.base, bits)


def seen_twice(items: DataFrame, log2_bits: int = 29) -> CountFilter:
    """A membership filter (64 MB at most) of the 64-bit values that occur in two rows or more of a one-column frame.

    It only saves work: rows that it lets through by mistake are sorted out by the exact steps that follow.
    """
    item = items.columns[0]
    counted = items.groupBy(item).count().where("count > 1").select(item, F.lit(1).alias("count"))
    return CountFilter(log2_bits, probes=3).build(stored(counted, "seen-twice"))
