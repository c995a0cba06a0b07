"""Dropping lines that an earlier document already has, such as menus, notices and headings.

A line's key is the line without outer white space and with A-Z in lower case. Keys of ten characters or more that are in
two documents or more stay in the document with the smallest id only.

Only hashes of keys, documents and positions are moved. They are dealt by ranges of the hash and sorted by hash, document
and position, so the first occurrence of a key comes first and is carried on to the others. What leaves that step is a
bitmap per document: 64 lines to a word, and words whose lines all stay are left out. Keys that make up a good part of all
lines would not fit into one range; there are few of them, and their first documents are found by a plain aggregate.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisa.llm.storage import free_name, stored
from brisa.sources.tables import read_table

SPACES = " \t\n\x0b\x0c\r"
SHORTEST = 10  # characters of the shortest key that is dropped
FREQUENT = 1000  # a key with more than one in so many lines is handled apart
LAST = (1 << 63) - 1


def line_key(line: Column) -> Column:
    """The line without outer white space, A-Z in lower case and all other letters as they are."""
    bare = F.btrim(line, F.lit(SPACES))
    plain = F.octet_length(bare) == F.char_length(bare)  # ASCII only, where the fast function does the same
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def line_bitmaps(docs: DataFrame, shortest: int = SHORTEST, frequent: int = FREQUENT) -> DataFrame:
    """``row_key`` and ``dropped`` of each row of ``docs`` that loses lines.

    ``row_key`` is the hash of doc_id and text. ``dropped`` is an array of (word, bits) in order: bit b of word w is set if
    line 64 * w + b, counted from 0, goes. A null doc_id counts as larger than any id, and rows with one id never take
    lines from each other.
    """
    rank, text = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)), F.coalesce(F.col("text").cast("string"), F.lit(""))
    row = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    lines = docs.select(row.alias("row_key"), rank.alias("rank"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    lines = lines.select("row_key", "rank", "at", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= shortest)
    hashes = F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("more")
    lines = stored(lines.select(*hashes, "rank", "row_key", "at"), "line-hashes")

    # The sketch errs by less than one in 2,000 lines of its own size, so no frequent key is missed; rarer ones do no harm.
    sketch = lines.agg(F.expr(f"approx_top_k(hash, {2 * frequent}, {16 * frequent})").alias("top"), F.count("*").alias("n"))
    often = sketch.select(F.inline("top"), "n").where(F.col("count") * frequent > F.col("n")).select(F.col("item").alias("hash"))
    often = F.broadcast(stored(often, "frequent-lines"))  # fewer than 2 * frequent rows
    hot = lines.join(often, "hash")
    first = F.broadcast(hot.groupBy("hash", "more").agg(F.min("rank").alias("first")))
    gone = hot.join(first, ["hash", "more"]).where("rank > first").select("row_key", "at")

    dealt = lines.join(often, "hash", "left_anti").repartitionByRange("hash")
    holders = Window.partitionBy("hash", "more").orderBy("rank", "row_key", "at")
    later = dealt.withColumn("first", F.first("rank").over(holders)).where("rank > first").select("row_key", "at")

    bit = F.expr("shiftleft(1L, at % 64)")
    words = gone.unionByName(later).groupBy("row_key", F.expr("at div 64").cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def without_repeated_lines(docs: DataFrame, shortest: int = SHORTEST, frequent: int = FREQUENT) -> DataFrame:
    """The rows and columns of ``docs`` with repeated lines taken out of ``text``, plus ``n_lines`` and ``n_dropped``.

    Lines end at \\n; those that stay are joined by it again, unchanged. A null or empty text is one empty line and comes
    back as an empty text. A document all of whose lines go is left with an empty text too. Repeated rows lose the same
    lines. Columns of ``docs`` named like an added one are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    key, bits = free_name(docs, "row_key"), free_name(docs, "bits")
    marks = line_bitmaps(docs, shortest, frequent)
    before = lambda i: F.coalesce(F.get("dropped", i - 1)["word"], F.lit(-1))
    filled = F.transform("dropped", lambda m, i: F.concat(F.array_repeat(F.lit(0).cast("long"), m["word"] - before(i) - 1), F.array(m["bits"])))
    marks = marks.select(F.col("row_key").alias(key), F.flatten(filled).alias(bits))
    rows = docs.withColumn(key, F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))).join(marks, key, "left")
    lines = F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n")
    stays = lambda _, i: F.getbit(F.coalesce(F.get(bits, F.floor(i / 64).cast("int")), F.lit(0).cast("long")), i % 64) == 0
    kept = F.when(F.col(bits).isNull(), lines).otherwise(F.filter(lines, stays))
    dropped = F.coalesce(F.aggregate(bits, F.lit(0).cast("long"), lambda n, word: n + F.bit_count(word)), F.lit(0).cast("long"))
    rows = rows.withColumns({"n_lines": F.size(lines).cast("long"), "n_dropped": dropped, "text": F.array_join(kept, "\n")})
    return rows.select(*docs.columns, "n_lines", "n_dropped")


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document once lines of earlier documents are gone, as counts and a checksum."""
    rows = without_repeated_lines(read_table(spark, tables, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
