"""Removing passages that repeat earlier documents, down to single windows of a fixed number of words.

A word goes if it lies in a window of ``window`` consecutive words that also starts in a document with a smaller id.

Windows are compared through anchors. Of the five-word sequences in a window, the one with the smallest hash is its
anchor, so equal windows have equal anchors, and neighbouring windows mostly share theirs. Only anchors seen more than
once matter. Neighbouring windows with one anchor form a run. First, runs are compared whole: all but the earliest
document's copy of a run goes. Then single windows are compared, but only between the runs left over that share an
anchor and differ. The earliest holder of a window is always among those, so no repeat is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.llm.filters import CountFilter, seen_twice
from brisa.llm.storage import bound_batches, free_name, stored
from brisa.llm.words import BASE, mix, run_hashes, run_owner, slices, text_bytes, word_hashes, word_spans
from brisa.sources.tables import read_table

WINDOW = 13
ANCHOR = 5


def runs(column: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Windows and runs of a column of texts: the windows' hashes, first words and texts; the runs' bounds and anchors."""
    words, first = word_hashes(column)
    at, text = run_owner(first, window)
    grams = run_hashes(words, ANCHOR)
    anchor = grams[at]
    for k in range(1, window - ANCHOR + 1):
        anchor = np.minimum(anchor, grams[at + k])
    changes = np.ones(len(at), bool)
    changes[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(changes)
    return run_hashes(words, window)[at], at - first[text], text, np.append(begin, len(at)), mix(anchor[begin])


def anchors_of(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_pydict({"anchor": runs(batch.column(0), window)[4].view(np.int64)})

    return run


def held_runs(hashes: np.ndarray, bounds: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run's content, which covers all its windows and their places, and one of the run in its own document."""
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
    content = mix(np.add.reduceat(mix(hashes + place.astype(np.uint64) * BASE), bounds[:-1]))
    return content, mix(content * BASE + owner)


def repeated_runs(window: int, shared):
    """A row per run whose anchor was seen more than once."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, at, text, bounds, anchors = runs(batch.column(2), window)
            begin = bounds[:-1]
            content, held = held_runs(hashes, bounds, batch.column(0).to_numpy().view(np.uint64)[text[begin]])
            take = np.flatnonzero(shared.value.levels(anchors) > 0)
            owner = pa.array(text[begin[take]])
            values = [x[take].view(np.int64) for x in (anchors, content, held, at[begin], np.diff(bounds))]
            columns = [batch.column(0).take(owner), batch.column(1).take(owner), *map(pa.array, values)]
            yield pa.RecordBatch.from_arrays(columns, ["row_key", "rank", "anchor", "run", "held", "start", "windows"])

    return run


def windows_of(window: int, wanted):
    """The single windows of the runs in the filter ``wanted``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, at, text, bounds, _ = runs(batch.column(2), window)
            _, held = held_runs(hashes, bounds, batch.column(0).to_numpy().view(np.uint64)[text[bounds[:-1]]])
            take = np.flatnonzero(np.repeat(wanted.value.levels(held) > 0, np.diff(bounds)))
            owner = pa.array(text[take])
            columns = [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(at[take]), pa.array(hashes[take].view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["row_key", "rank", "start", "window"])

    return run


def cut(batch: pa.RecordBatch, text_at: int, spans_at: int, window: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The texts without the words in their spans, and the words before and removed. Null texts stay null."""
    column = batch.column(text_at)
    data, bounds = text_bytes(column)
    starts, _, first = word_spans(data, bounds)
    spans = batch.column(spans_at)
    counts = np.nan_to_num(pc.list_value_length(spans).to_numpy(zero_copy_only=False)).astype(np.int64)
    flat = spans.flatten()
    begin = flat.field("start").to_numpy() + np.repeat(first[:-1], counts)
    covered = np.zeros(len(starts) + 1, np.int64)
    np.add.at(covered, begin, 1)
    np.add.at(covered, begin + flat.field("windows").to_numpy() + window - 1, -1)
    gone = np.cumsum(covered)[:-1] > 0
    # A removed word takes the white space after it along, up to the next word or the end of the text.
    text = np.repeat(np.arange(len(column)), np.diff(first))
    follows = np.minimum(np.append(starts[1:], len(data)), bounds[text + 1])
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, starts[gone], 1)
    np.add.at(edges, follows[gone], -1)
    keep = np.cumsum(edges)[:-1] == 0
    upto = np.append(0, np.cumsum(keep))[bounds]
    kept = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(upto.astype(np.int64)), pa.py_buffer(data[keep].tobytes()))
    kept = pc.if_else(column.is_valid(), kept, pa.scalar(None, pa.large_string()))
    removed = np.diff(np.append(0, np.cumsum(gone))[first])
    return kept.cast(pa.string()), np.diff(first), removed


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows and columns of ``docs`` with repeated passages taken out of ``text``, plus ``n_words`` and ``n_removed``.

    Removed words take the white space that follows along; everything else stays as it is. A document that repeats
    earlier ones entirely is left with an empty text. Null texts stay null and have no words. A null doc_id counts as
    larger than any id, and rows with one id never cut each other. Columns of ``docs`` named like an added one are replaced.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    docs = docs.drop("n_words", "n_removed").withColumn("text", F.col("text").cast("string"))
    key, spans_name = free_name(docs, "row_key"), free_name(docs, "spans")
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    row_key = F.xxhash64(F.col("doc_id").cast("long"), "text")
    shared = spark.sparkContext.broadcast(seen_twice(docs.select("text").mapInArrow(anchors_of(window), "anchor long")))
    texts = docs.select(row_key.alias("row_key"), rank.alias("rank"), "text")
    schema = "row_key long, rank long, anchor long, run long, held long, start long, windows long"
    found = stored(texts.mapInArrow(repeated_runs(window, shared), schema), "repeated-runs")
    shared.destroy()
    first = stored(found.groupBy("anchor", "run").agg(F.min("rank").alias("first")), "first-runs")
    whole = found.drop("held").join(first, ["anchor", "run"]).where("rank > first").select("row_key", "start", "windows")

    differ = first.join(first.groupBy("anchor").count().where("count > 1").select("anchor"), "anchor")
    left = found.select("anchor", "run", "rank", "held").join(differ, ["anchor", "run"]).where("rank = first")
    left = stored(left.select("held", F.lit(1).alias("count")), "held-runs")
    wanted = spark.sparkContext.broadcast(CountFilter(29, probes=3).build(left))
    single = texts.mapInArrow(windows_of(window, wanted), "row_key long, rank long, start long, window long")
    single = stored(single, "single-windows")
    wanted.destroy()
    earliest = single.groupBy("window").agg(F.min("rank").alias("first"), F.max("rank").alias("last")).where("first < last")
    partial = single.join(earliest, "window").where("rank > first")
    partial = partial.select("row_key", "start", F.lit(1).cast("long").alias("windows"))

    spans = whole.unionByName(partial).groupBy(F.col("row_key").alias(key))
    spans = spans.agg(F.collect_set(F.struct("start", "windows")).alias(spans_name))
    rows = docs.withColumn(key, row_key).join(spans, key, "left").drop(key)
    text_at, spans_at = docs.columns.index("text"), len(docs.columns)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            kept, words, removed = cut(batch, text_at, spans_at, window)
            columns = [*batch.columns[:text_at], kept, *batch.columns[text_at + 1 : spans_at], pa.array(words, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:spans_at], "n_words", "n_removed"])

    schema = docs.withColumns({"n_words": F.lit(None).cast("long"), "n_removed": F.lit(None).cast("long")}).schema
    return rows.mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document once 13-word passages of earlier documents are gone, as counts and a checksum."""
    rows = without_repeats(read_table(spark, tables, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
