"""Scoring texts with a word bigram model held in a log-frequency Bloom filter.

Counts of all words and word pairs, quantised by powers of 1.5, go into filters of bounded size that are broadcast to the
workers. The items are dealt to as many filters as they need, and a worker reads one filter after the other. A word's
probability mixes how often it followed the word before it with how often it occurs at all; both counts come from
repeated membership probes. After a word that was never seen, only the latter counts. Next to the model's score, a plain add-one score from exact word counts is given. For it the most frequent words, which make up most
of any text, are looked up in a small broadcast table and all other words through a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.llm.filters import CountFilter
from brisa.llm.storage import bound_batches, stored
from brisa.llm.words import mix, slices, word_hashes
from brisa.sources.tables import read_table

LOG2_BITS = 29  # 64 MB for each filter
PROBES = 4
COUNT_BASE = 1.5
LEVEL_BITS = 12  # of a filter for each level of an item, for fewer than 1% false hits
TURN_SLICES = 32  # slices of text for which a worker goes through several filters
FREQUENT = 100_000
PAIR_WEIGHT = 0.6
END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, and for the place before its first word


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, what stands before each, and the texts' bounds."""
    words, first = word_hashes(column, lower=True)
    items = np.insert(words, first[1:], END)
    bounds = first + np.arange(len(first))
    before = np.append(END, items[:-1])[: len(items)]
    return items, before, bounds


def pair(before: np.ndarray, items: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0xD1342543DE82EF95) + items)


def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words (order 1) and pairs (order 2) of each slice with their counts."""
    for batch in slices(batches, "text"):
        items, before, _ = tokens(batch.column(0))
        for order, values in ((1, items), (2, pair(before, items))):
            distinct, counts = np.unique(values, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(distinct), order, np.int32)), pa.array(distinct.view(np.int64)), pa.array(counts, pa.int64())],
                ["order", "item", "count"],
            )


def levels_in(filters: list, asked: list[np.ndarray]) -> list[np.ndarray]:
    """The levels of several arrays of items. Of more than one filter, a worker holds only one at a time."""
    found = [np.zeros(len(items), np.int64) for items in asked]
    for number, shared in enumerate(filters):
        # ``value`` would keep each filter in memory until the task ends.
        counts = shared.load_from_path(shared._path) if len(filters) > 1 and shared._path else shared.value
        for items, levels in zip(asked, found):
            mine = (items >> np.uint64(1)) % np.uint64(len(filters)) == number
            levels[mine] = counts.levels(items[mine])
        del counts
    return found


def with_counts(batches: Iterable[pa.RecordBatch], filters: list) -> Iterator[tuple]:
    """Slices of texts with their tokens, and how often each token, the one before it and both together were seen."""
    count_of = CountFilter(0, base=COUNT_BASE).count_of
    for turn in batched(slices(batches, "text"), TURN_SLICES if len(filters) > 1 else 1):
        split = [tokens(batch.column(2)) for batch in turn]
        single = [np.unique(items) for items, _, _ in split]
        pairs = [np.unique(pair(before, items)) for items, before, _ in split]
        levels = levels_in(filters, single + pairs)
        for k, (batch, (items, before, bounds)) in enumerate(zip(turn, split)):
            known, together = count_of(levels[k]), count_of(levels[len(turn) + k])
            which = np.searchsorted(single[k], items)
            context = known[np.searchsorted(single[k], before)]
            together = np.minimum(together[np.searchsorted(pairs[k], pair(before, items))], context)
            yield batch, items, bounds, single[k], which, known[which], context, together


def scored(filters: list, frequent, n_tokens: int, n_words: int):
    """The model's score of each text, and what exact counts say about its frequent words; other words are listed."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, exact = frequent.value
        for batch, items, bounds, single, which, known, context, together in with_counts(batches, filters):
            alone = (known + 1) / (n_tokens + n_words + 1)
            score = np.log10(PAIR_WEIGHT * together / np.maximum(context, 1) + (1 - PAIR_WEIGHT * (context > 0)) * alone)

            place = np.minimum(np.searchsorted(words, single), max(len(words) - 1, 0))
            hit = words[place] == single if len(words) else np.zeros(len(single), bool)
            count = np.where(hit, exact[place], 0) if len(words) else np.zeros(len(single))
            base = np.log10((count + 1) / (n_tokens + n_words + 1))
            rest = ~hit[which]
            upto = np.append(0, np.cumsum(rest))[bounds]
            total = lambda x: np.diff(np.append(0, np.cumsum(x))[bounds])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(bounds)), pa.array(total(~rest)), pa.array(total(np.where(rest, 0, base[which]))),
                 pa.array(total(score)), pa.ListArray.from_arrays(pa.array(upto.astype(np.int32)), pa.array(items[rest].view(np.int64)))],
                ["doc_id", "held_out", "n_tokens", "n_known", "base", "score", "rare"],
            )

    return run


def language_scores(docs: DataFrame, held_out: Column, log2_bits: int = LOG2_BITS) -> DataFrame:
    """Log10 probabilities of all texts under a model of those for which ``held_out`` is false.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one word frequencies) and ``score`` (the model), one row per row of ``docs``.
    A null or empty text is an end alone. With nothing to learn from, every token has probability 1.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), F.col("text").cast("string").alias("text"))
    counts = docs.where("not held_out").select("text").mapInArrow(counted, "order int, item long, count long")
    counts = counts.groupBy("order", "item").agg(F.sum("count").alias("count"))
    counts = stored(counts, "ngram-counts")
    words = counts.where("order = 1").select("item", "count")
    n_tokens, n_words = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top = words.orderBy(F.desc("count"), "item").limit(FREQUENT)
    rows = top.toPandas().sort_values("item", key=lambda x: x.to_numpy().view(np.uint64))
    frequent = spark.sparkContext.broadcast((rows["item"].to_numpy(np.int64).view(np.uint64), rows["count"].to_numpy(np.float64)))
    levels = F.sum(1 + F.floor(F.log("count") / math.log(COUNT_BASE) + 1e-9))
    n_filters = max(1, -(-(counts.agg(levels).first()[0] or 0) * LEVEL_BITS // (1 << log2_bits)))
    filters = []
    for number in range(n_filters):
        part = counts.where(F.shiftrightunsigned("item", 1) % n_filters == number).select("item", "count")
        filters.append(spark.sparkContext.broadcast(CountFilter(log2_bits, PROBES, COUNT_BASE).build(part)))

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, rare array<long>"
    found = docs.mapInArrow(scored(filters, frequent, n_tokens, n_words), schema)
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    for shared in (*filters, frequent):
        shared.destroy()
    rare = found.select("row", F.explode("rare").alias("item")).join(words, "item", "left")
    rare = rare.groupBy("row").agg(
        F.count("count").alias("more_known"),
        F.sum(F.log10((F.coalesce("count", F.lit(0)) + 1) / F.lit(float(n_tokens + n_words + 1)))).alias("more"),
    )
    return found.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score",
    )


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents by a model that learns from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return language_scores(read_table(spark, tables, "documents"), held_out)
