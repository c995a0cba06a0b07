"""Splitting documents into shards of nearly equal bytes, with equal texts kept together.

The groups are balanced by Karmarkar-Karp differencing: the two partial partitions with the largest spread are combined,
the fullest parts of one with the emptiest of the other, until one partition is left. Groups that stand out are placed
first, by one task. All others are dealt into buckets, each differenced by its own task. A bucket starts from its share
of the loads placed first, so that its groups fill the gaps. Only a group larger than a whole shard, such as a page
copied millions of times, is split, by doc_id.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from brisa.llm.storage import stored
from brisa.sources.tables import read_table

SHARDS = 40
BUCKET_GROUPS = 10_000
MOST_LARGE = 200_000  # groups placed first, at any input size
ROW_BYTES = 16  # counted for each row besides its text


def differencing(loads: np.ndarray) -> np.ndarray:
    """Combine partial partitions (rows of ``loads``: the load of each of k parts) into one with even loads.

    Returns for each row and part the part of the result that it goes to.
    """
    n, k = loads.shape
    order = np.argsort(-loads, axis=1, kind="stable")
    sums = {i: loads[i][order[i]] for i in range(n)}
    # Parts are chained: ``head`` and ``tail`` of each part's entries, linked by ``after``. Entry i * k + part.
    after = np.full(n * k, -1, np.int64)
    head = {i: i * k + order[i] for i in range(n)}
    tail = {i: head[i].copy() for i in range(n)}
    heap = [(-int(sums[i][0] - sums[i][-1]), i) for i in range(n)]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        after[tail[a]] = head[b][::-1]
        total, ends = sums[a] + sums.pop(b)[::-1], tail.pop(b)[::-1]
        del head[b]
        by_load = np.argsort(-total, kind="stable")
        sums[a], head[a], tail[a] = total[by_load], head[a][by_load], ends[by_load]
        heapq.heappush(heap, (-int(sums[a][0] - sums[a][-1]), a))
    result = np.zeros(n * k, np.int64)
    at = head[heap[0][1]] if heap else np.zeros(0, np.int64)
    part = np.arange(len(at))
    while len(at):
        result[at] = part
        at, part = after[at], part[after[at] >= 0]
        at = at[at >= 0]
    return result.reshape(n, k)


def place_large(shards: int):
    """Shards of the groups that are placed first."""

    def run(groups: pa.Table) -> pa.Table:
        groups = groups.sort_by([("bytes", "descending"), ("group", "ascending"), ("piece", "ascending")])
        loads = np.zeros((len(groups), shards), np.int64)
        loads[:, 0] = groups.column("bytes").to_numpy()
        return groups.append_column("shard", pa.array(differencing(loads)[:, 0], pa.int32()))

    return run


def fill_bucket(placed: np.ndarray, rest: int):
    """Shards of a bucket's groups, given the bytes ``placed`` in each shard before and those of all buckets, ``rest``."""
    shards = len(placed)

    def run(groups: pa.Table) -> pa.Table:
        groups = groups.sort_by([("bytes", "descending"), ("group", "ascending"), ("piece", "ascending")])
        sizes = groups.column("bytes").to_numpy()
        loads = np.zeros((len(groups) + 1, shards), np.int64)
        loads[1:, 0] = sizes
        # Each bucket starts at another shard, so that what they leave uneven doesn't add up in one.
        order = np.roll(np.arange(shards), groups.column("bucket")[0].as_py() % shards)
        loads[0] = placed[order] * (sizes.sum() / rest)
        part = differencing(loads)
        shard_of = np.empty(shards, np.int32)
        shard_of[part[0]] = order
        return groups.drop_columns("bucket").append_column("shard", pa.array(shard_of[part[1:, 0]]))

    return run


def shard_places(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size`` (bytes), ``text_crc32``, ``shard`` and ``slot`` (0, 1, ... in the shard) for each row.

    A row counts its text's UTF-8 bytes (null: none) and 16 more. Equal texts share a shard, as long as together they
    are no larger than one; larger groups are split into pieces of about a quarter of a shard. Rows with a null doc_id
    are placed like others. An empty input gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("group"),
    )
    rows = stored(rows.withColumn("draw", F.xxhash64("doc_id", "group")), "shard-sizes")
    whole = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    total, n_groups = whole.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.count("*")).first()
    # Fewer groups than shards can be larger than a shard, so this table is small at any input size.
    huge = whole.where(F.col("bytes") * shards > total).select(
        "group", F.ceil(F.col("bytes") * 4 * shards / max(total, 1)).alias("pieces"))
    rows = rows.join(F.broadcast(huge), "group", "left").withColumn(
        "piece", F.coalesce(F.pmod("draw", "pieces"), F.lit(0))).drop("pieces")

    # A bucket evens out groups up to its own part of a shard. What is larger than a quarter of that goes first.
    buckets = max(1, -(-n_groups // BUCKET_GROUPS))
    limit = total / min(4 * shards * buckets, MOST_LARGE)
    groups = stored(rows.groupBy("group", "piece").agg(F.sum("size").alias("bytes")), "shard-groups")
    schema = "group long, piece long, bytes long, shard int"
    large = stored(groups.where(F.col("bytes") > limit).groupBy().applyInArrow(place_large(shards), schema), "shard-large")
    loads = np.zeros(shards, np.int64)
    for shard, size in large.groupBy("shard").agg(F.sum("bytes")).collect():
        loads[shard] = size
    small = groups.where(F.col("bytes") <= limit).withColumn("bucket", F.pmod(F.xxhash64("group", "piece"), F.lit(buckets)))
    small = small.groupBy("bucket").applyInArrow(fill_bucket(loads, total - int(loads.sum())), schema)
    large = F.broadcast(large.drop("bytes"))
    others = rows.join(large, ["group", "piece"], "left_anti").join(small.drop("bytes"), ["group", "piece"])
    placed = rows.join(large, ["group", "piece"]).unionByName(others).drop("piece")

    # Slots count up through chunks of a shard: offsets of the chunks, then row numbers within each.
    placed = stored(placed.withColumn("chunk", F.pmod("draw", F.lit(buckets))), "shard-rows")
    chunks = placed.groupBy("shard", "chunk").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(W.partitionBy("shard").orderBy("chunk")) - F.col("rows")
    number = F.row_number().over(W.partitionBy("shard", "chunk").orderBy("draw", "doc_id")) - 1
    slots = placed.withColumn("number", number).join(chunks.select("shard", "chunk", before.alias("before")), ["shard", "chunk"])
    return slots.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("number")).alias("slot"))


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    rows = shard_places(read_table(spark, tables, "documents"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
