"""Similarity join on word shingles: which texts share most of their n-word sequences.

A text's set holds its distinct shingles of ``size`` consecutive words, after folding A-Z to lower case. Two texts link
when the intersection is at least ``threshold`` of the union (Jaccard similarity).

Texts are brought together without losing a link. Two linked sets differ in at most d shingles, where d follows from
the threshold and the set sizes. Dealt by hash into more than d parts, the sets therefore agree in at least one whole
part, and that part's content is a key under which both appear. Unrelated texts with a common passage differ elsewhere
in almost every part, so frequent passages do not bring them together. Such a group of candidates first sees a sketch of
each set, about 3 bits per shingle. From two sketches follows how many shingles differ at least, so sets that are too far
from all others leave the group, and no link is lost. Among the rest a T-occurrence search runs over an inverted index of
the shingles: the short lists are merged, texts that can still reach the needed overlap are probed in the long lists by
binary search, and the exact similarity decides. Large groups are searched in pairs of blocks of bounded size. Shingles
are compared by the upper 48 bits of their hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.llm.components import components
from brisa.llm.filters import CountFilter
from brisa.llm.storage import bound_batches, free_name, stored
from brisa.llm.words import BASE, mix, run_hashes, slices, word_hashes
from brisa.sources.tables import read_table

BLOCK = 2000  # texts of one side of a block pair
TURNS = 2  # a text is in several groups; the groups are searched in turns, so that fewer copies of it are on disk at once
FILTER_BITS = 29  # log2; a filter that is too full lets through texts that share no key, which the join by key sorts out
COMPARED = 1 << 21  # 64-bit words of sketches that are compared at once
LONG_LIST_WEIGHT = 1.0  # cost of a probe against that of merging a list entry; higher: fewer lists count as long


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text; a text of fewer words is one shingle, one without words has none."""
    words, first = word_hashes(column, lower=True)
    runs = run_hashes(words, size)
    out = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if 0 < end - start < size:
            out.append(run_hashes(words[start:end], end - start) + np.uint64(end - start))
        else:
            out.append(np.unique(runs[start : max(start, end - size + 1)]))
    return out


@cache
def schemes(threshold: float) -> list[tuple[int, int, int]]:
    """Largest set size, most differing shingles of a linked pair, and number of parts, by size class."""
    out, upper, lower = [], 1.0, 0
    while upper < 1e12:
        upper = max(upper * threshold**-3, upper + 1)
        differ = int((1 - threshold) / (1 + threshold) * 2 * int(upper) + 1e-6)
        empty = (differ + 1) * np.exp(-lower * threshold / (differ + 1))  # parts that the smallest set leaves empty
        out.append((int(upper), differ, differ + 1 + int(np.ceil(empty + 3 * np.sqrt(empty))) if differ else 0))
        lower = int(upper)
    return out


def keys_by_scheme(shingles: np.ndarray, threshold: float) -> list[tuple[np.ndarray, int]]:
    """Keys of a set, and how many of them at least any set has too that differs and links. One entry per scheme.

    The union with a linked set has at most len(shingles) / threshold shingles, and the two differ in a share of
    1 - threshold of it. Each of these changes one part, all other parts agree.
    """
    known = schemes(threshold)
    own = next(k for k, (upper, _, _) in enumerate(known) if len(shingles) <= upper)
    most = int((1 - threshold) / threshold * len(shingles) + 1e-6)
    out = []
    for number in (own, own + 1) if len(shingles) / threshold + 1e-6 >= known[own][0] + 1 else (own,):
        _, differ, parts = known[number]
        if not parts or not len(shingles):
            continue  # so small that only equal sets link
        part = (shingles % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        filled, begin = np.unique(part[order], return_index=True)
        content = np.zeros(parts, np.uint64)
        content[filled] = np.add.reduceat(mix(shingles[order]), begin)
        if len(filled) > differ:  # then a linked set agrees in parts that aren't empty
            content, number_of, least = content[filled], filled, len(filled) - min(differ, most)
        else:  # the other set may leave out its empty parts, so nothing is known but that one key is common
            number_of, least = np.arange(parts), 1
        keys = mix(content + number_of.astype(np.uint64) * BASE + np.uint64(number + 1))
        out.append((keys, least))
    return out


def part_keys(shingles: np.ndarray, threshold: float) -> np.ndarray:
    """Keys of a set. Any two different sets that link have a key in common."""
    return np.concatenate([np.zeros(0, np.uint64), *(keys for keys, _ in keys_by_scheme(shingles, threshold))])


def keys_to_search(shingles: np.ndarray, threshold: float, shared) -> np.ndarray:
    """The keys that other sets have too. None of a scheme in which they are fewer than a link would leave."""
    out = [np.zeros(0, np.uint64)]
    for keys, least in keys_by_scheme(shingles, threshold):
        keys = keys[shared.levels(keys) > 0]
        out.append(keys if len(keys) >= least else keys[:0])
    return np.concatenate(out)


def to_bytes(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of each shingle: enough to tell the shingles of two texts apart, in three quarters of the space."""
    return (shingles >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def from_bytes(content: bytes) -> np.ndarray:
    padded = np.zeros((len(content) // 6, 8), np.uint8)
    padded[:, :6] = np.frombuffer(content, np.uint8).reshape(-1, 6)
    return padded.reshape(-1).view("<u8")


def sketch(shingles: np.ndarray) -> bytes:
    """A bit for each of 2**k places: whether an odd number of shingles falls there.

    A shingle that only one of two sets has flips one bit, so at least as many shingles differ as bits do.
    """
    places = 1 << max(6, (2 * len(shingles)).bit_length())
    at = ((shingles >> np.uint64(16)) & np.uint64(places - 1)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=places) & 1, bitorder="little").tobytes()


def set_number(shingles: np.ndarray) -> int:
    """An id made from the content of a set."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def keys_of(size: int, threshold: float):
    """The keys of each different set of a slice, with the set's number."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            known, out, numbers = set(), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for shingles in shingle_sets(batch.column(0), size):
                if (number := set_number(shingles)) not in known:
                    known.add(number)
                    out.append(part_keys(shingles, threshold))
                    numbers.append(np.full(len(out[-1]), number))
            yield pa.RecordBatch.from_pydict({"key": np.concatenate(out).view(np.int64), "set_id": np.concatenate(numbers)})

    return run


def sets_of(size: int, threshold: float, shared, names: list[str]):
    """Each text's set: an id made from its content and its size; for sets with a shared key also keys and sketch."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            known, ids, sizes, keys, sketches = set(), [], [], [], []
            for shingles in shingle_sets(batch.column(len(names)), size):
                number = set_number(shingles)
                ids.append(number if len(shingles) else None)
                sizes.append(len(shingles))
                own = keys_to_search(shingles, threshold, shared.value) if number not in known else np.zeros(0, np.uint64)
                known.add(number)
                keys.append(own.view(np.int64) if len(own) else None)
                sketches.append(sketch(shingles) if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(names)], pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                [*names, "set_id", "n_shingles", "keys", "sketch"],
            )

    return run


def near_others(sketches: list[bytes], sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Which sets may link with another one. Only those are left out whose sketches or sizes differ too much from all others."""
    near, lengths = np.zeros(len(sizes), bool), np.array([len(x) // 8 for x in sketches])
    bits, seen = np.zeros((len(sizes), lengths.max()), np.uint64), np.zeros(0, np.int64)
    for length in np.unique(lengths)[::-1]:
        while bits.shape[1] > length:  # half as many places: two of them fall together
            half = bits.shape[1] // 2
            bits = bits[:, :half] ^ bits[:, half:]
        new = np.flatnonzero(lengths == length)
        bits[new] = np.frombuffer(b"".join(sketches[k] for k in new), "<u8").reshape(len(new), length)
        for queries, among in ((new, np.append(seen, new)), (seen, new)):
            step = max(1, COMPARED // (len(among) * int(length)))
            for start in range(0, len(queries), step):
                rows = queries[start : start + step]
                rows = rows[~near[rows]]
                differ = np.bitwise_count(bits[rows][:, None] ^ bits[among][None]).sum(axis=2, dtype=np.int64)
                differ = np.maximum(differ, np.abs(sizes[rows][:, None] - sizes[among]))
                most = (1 - threshold) / (1 + threshold) * (sizes[rows][:, None] + sizes[among]) + 1e-6
                found = (differ <= most) & (rows[:, None] != among)
                near[rows[found.any(axis=1)]] = True
                near[among[found.any(axis=0)]] = True
        seen = np.append(seen, new)
    return near


def near_in_group(threshold: float):
    """The sets of a group that may link with another one in it."""

    def run(group: pa.Table) -> pa.Table:
        near = near_others(group.column("sketch").to_pylist(), group.column("n_shingles").to_numpy(), threshold)
        return group.select(["group", "i", "j", "set_id"]).filter(pa.array(near))

    return run


def contents_of(size: int, wanted):
    """The shingles of the sets in the filter ``wanted``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = {set_number(shingles): shingles for shingles in shingle_sets(batch.column(0), size)}
            ids = np.array(list(sets), np.int64)
            ids = ids[wanted.value.levels(ids.view(np.uint64)) > 0]
            yield pa.RecordBatch.from_pydict({"set_id": ids, "shingles": pa.array([to_bytes(sets[k]) for k in ids.tolist()], pa.binary())})

    return run


class ShingleIndex:
    """Inverted lists of a group of sets, and T-occurrence search in them."""

    def __init__(self, sets: list[np.ndarray], threshold: float):
        self.sets, self.threshold, self.n = sets, threshold, len(sets)
        self.sizes = np.array([len(x) for x in sets])
        owner = np.repeat(np.arange(self.n), self.sizes)
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        self.owner = owner[order]
        self.shingles, self.start = np.unique(values[order], return_index=True)
        self.end = np.append(self.start[1:], len(values))
        self.entries = np.repeat(np.arange(len(self.start)), self.end - self.start) * self.n + self.owner

    def search(self, query: int, among: np.ndarray) -> np.ndarray:
        """The sets marked in ``among`` that link with set ``query``."""
        lists = np.searchsorted(self.shingles, self.sets[query])
        lists = lists[np.argsort(self.end[lists] - self.start[lists], kind="stable")]
        longest = int(self.end[lists[-1]] - self.start[lists[-1]])
        needed = int(np.ceil(self.threshold * len(lists) - 1e-6))
        n_long = min(needed - 1, int(needed / (LONG_LIST_WEIGHT * np.log2(longest + 1) + 1)))
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        length = self.end[short] - self.start[short]
        at = np.arange(length.sum()) + np.repeat(self.start[short] - np.cumsum(length) + length, length)
        hits = np.bincount(self.owner[at], minlength=self.n)
        found = np.flatnonzero((hits >= needed - n_long) & among)
        if n_long and len(found):
            wanted = long[:, None] * self.n + found[None, :]
            place = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
            hits[found] += (self.entries[place] == wanted).sum(axis=0)
        union = len(lists) + self.sizes[found] - hits[found]
        return found[hits[found] / union >= self.threshold]


def linked_in_group(threshold: float):
    """Links that connect the same sets of a group as all its links do: each set reached is searched for once."""

    def run(group: pa.Table) -> pa.Table:
        ids = group.column("set_id").to_numpy()
        index = ShingleIndex([from_bytes(x.as_py()) for x in group.column("shingles")], threshold)
        left, a, b = np.ones(len(ids), bool), [], []
        for seed in range(len(ids)):
            if not left[seed]:
                continue
            left[seed], reached = False, [seed]
            while reached and left.any():
                query = reached.pop()
                found = index.search(query, left)
                left[found] = False
                reached += found.tolist()
                a += [ids[query]] * len(found)
                b += ids[found].tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def shingle_classes(docs: DataFrame, size: int = 5, threshold: float = 0.8, *others: str) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id reachable by links), one row per row of ``docs``.

    Long columns of ``docs`` named in ``others`` are carried along.

    Equal texts, and texts with equal sets, are in one class. Null, empty and blank texts have no shingles and are each
    a class of their own. A null doc_id gets a class like any other row, but never names one that has another id.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    names = ["doc_id", *others]
    docs = docs.select(*(F.col(c).cast("long").alias(c) for c in names), F.col("text").cast("string").alias("text"))
    # Keys of one set only, however many copies its text has, bring no texts together: their shingles aren't stored.
    keys = docs.select("text").mapInArrow(keys_of(size, threshold), "key long, set_id long").groupBy("key")
    keys = keys.agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).where("first < last")
    keys = stored(keys.select("key", F.lit(1).alias("count")), "shared-keys")
    shared = spark.sparkContext.broadcast(CountFilter(FILTER_BITS, probes=3).build(keys))
    schema = ", ".join(f"`{c}` long" for c in names) + ", set_id long, n_shingles long, keys array<long>, sketch binary"
    sets = stored(docs.mapInArrow(sets_of(size, threshold, shared, names), schema), "text-sets")
    shared.destroy()

    keyed = sets.where("keys is not null").select("set_id", F.explode("keys").alias("key"))
    agreed = keyed.groupBy("key").agg(F.min("set_id").alias("group"), F.max("set_id").alias("last")).where("group < last")
    members = stored(keyed.join(agreed, "key").select("group", "set_id").distinct(), "shingle-groups")
    blocks = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own, other = F.pmod(F.xxhash64("set_id"), F.col("blocks")), F.explode(F.expr("sequence(0, blocks - 1)"))
    pairs = members.join(blocks, "group").select("group", "set_id", own.alias("own"), other.alias("other"))
    pairs = pairs.select("group", "set_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    known = sets.where("sketch is not null").groupBy("set_id").agg(F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    pairs = pairs.join(known, "set_id").groupBy("group", "i", "j")
    pairs = stored(pairs.applyInArrow(near_in_group(threshold), "group long, i long, j long, set_id long"), "near-sets")

    wanted = stored(pairs.select("set_id").distinct().withColumn("count", F.lit(1)), "sets-to-compare")
    wanted = spark.sparkContext.broadcast(CountFilter(FILTER_BITS, probes=3).build(wanted))
    content = stored(docs.select("text").mapInArrow(contents_of(size, wanted), "set_id long, shingles binary"), "shingle-sets")
    wanted.destroy()
    content = content.groupBy("set_id").agg(F.first("shingles").alias("shingles"))
    found = []
    for turn in range(TURNS):
        groups = pairs.where(F.pmod(F.xxhash64("group", "i", "j"), F.lit(TURNS)) == turn).join(content, "set_id").groupBy("group", "i", "j")
        found.append(stored(groups.applyInArrow(linked_in_group(threshold), "a long, b long"), "shingle-links"))

    labels = components(reduce(DataFrame.unionByName, found)).withColumnRenamed("node", "set_id")
    rooted = sets.select(*names, "set_id", "n_shingles").join(labels, "set_id", "left")
    rooted = rooted.select(*names, "n_shingles", F.coalesce("component", "set_id").alias("root"))
    smallest = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return rooted.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"), *others
    )


def drop_near_copies(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without near copies: of each class the row with the smallest doc_id stays.

    All columns are kept. Of rows that repeat both an id and a text one stays. Texts without words are no copies of each
    other. A row with a null id stays unless its class has a row with an id.
    """
    key = free_name(docs, "row_key")
    rows = docs.withColumn(key, F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    plain = rows.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), key)
    classes = shingle_classes(plain, size, threshold, key)
    gone = classes.where("component_id < coalesce(doc_id, component_id + 1)").select(key).distinct()
    return rows.join(gone, key, "left_anti").dropDuplicates([key]).drop(key)


def similar_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Classes of documents that share at least 90% of their three-word shingles."""
    return shingle_classes(read_table(spark, tables, "documents"), size=3, threshold=0.9)
