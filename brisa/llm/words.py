"""Words of whole texts as arrays: a 64-bit hash per word, and hashes of runs of consecutive words.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return. The
functions work on an Arrow string column without building a Python object per word, so a task's memory stays within a
few times the size of one Arrow batch. They run inside Arrow-based Spark functions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
BASE = np.uint64(0x9E3779B97F4A7C1B)  # odd, and 3 modulo 8
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SLICE_BYTES = 1 << 20
KEPT_POWERS: dict[int, np.ndarray] = {}
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser); a bijection."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64. Those for one slice are kept for the next."""
    kept = KEPT_POWERS.get(int(base))
    if kept is None or len(kept) < n:
        kept = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        kept[0] = 1
        kept = np.multiply.accumulate(kept)
        if n <= SLICE_BYTES + 1:
            KEPT_POWERS[int(base)] = kept
    return kept[:n]


def slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of text, or one row if its text alone is longer."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(batch.schema.get_field_index(column)))
        row = 0
        while row < len(batch):
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, side="right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, one text after another, and each text's bounds. A null text has none."""
    if column.null_count:
        column = column.fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type)
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    first = int(bounds[0])
    return np.frombuffer(data, np.uint8)[first : int(bounds[-1])], bounds.astype(np.int64) - first


def word_spans(data: np.ndarray, bounds: np.ndarray, spaces: bytes = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and the number of the first word of each text (with the total at the end)."""
    inside = np.ones(len(data) + 1, bool)
    inside[:-1] = ~np.isin(data, np.frombuffer(spaces, np.uint8))
    inside[-1] = False
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside & (~before | cut))
    ends = np.flatnonzero(before & (~inside | cut))
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of all texts, and the bounds of each text's words. ``lower`` folds A-Z to a-z first."""
    data, bounds = text_bytes(column)
    starts, ends, first = word_spans(data, bounds)
    return span_hashes(LOWER[data] if lower else data, starts, ends), first


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), out=sums[1:])
    value = (sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data) + 1)[starts]
    return mix(value + (ends - starts).astype(np.uint64))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words; runs may reach over the end of a text."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * BASE + words[k : k + n]
    return mix(out)


def run_owner(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run inside one text, its first word's number and its text's number."""
    counts = np.maximum(0, np.diff(first) - length + 1)
    text = np.repeat(np.arange(len(counts)), counts)
    begin = np.cumsum(counts) - counts
    return np.arange(len(text)) - begin[text] + first[:-1][text], text
