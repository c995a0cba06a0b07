"""Mixing sources to target weights, with exact amounts per source and a random mix in every output shard.

Sources share a budget of words by weight, none beyond a multiple of its own size. Each source's documents are put in a
random order and cut into blocks; a source gives whole passes over its blocks, then blocks of one more pass until its
target is met. How many blocks of each source go to which output shard follows from a splitting tree: the blocks of a
node are divided between its two halves by a draw without replacement from all of them (a multivariate hypergeometric
draw), down to single shards. Each shard then takes the next blocks of every source, so the shards are disjoint, and
puts its rows in a random order. Everything is drawn from hashes: the same input gives the same mix.

A source of n documents has about sqrt(n) blocks of sqrt(n) documents, so the tables of blocks stay small and no window
covers all rows of a source. Where the last pass ends, a few documents are exchanged so that their sizes add up to the
target. The number of shards grows with the root of the mix, and so does the number of parts that a shard is written in:
no task holds more than about PART_WORDS words, and the tree stays small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from brisa.llm.storage import free_name, stored
from brisa.sources.tables import read_table

WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"
SPREAD = 1 << 62  # positions in the random order are 0 ... SPREAD - 1
PART_WORDS = 8_000_000  # of a shard's part, which one task writes
EXCHANGES = 3
ALIKE = 4  # documents of the same size that can be exchanged

# Divides the blocks of a node: each block in turn goes left with probability (places left) / (blocks left).
DIVIDE_BLOCKS = """
aggregate(quotas, named_struct('places', places, 'blocks', blocks, 'took', cast(array() as array<bigint>)),
  (all, quota) -> aggregate(if(quota > 0, sequence(1L, quota), cast(array() as array<bigint>)),
    named_struct('places', all.places, 'blocks', all.blocks, 'took', 0L),
    (one, i) -> if(pmod(xxhash64({seed}, first_shard, shards, one.blocks), 1073741824) / 1073741824D * one.blocks < one.places,
      named_struct('places', one.places - 1, 'blocks', one.blocks - 1, 'took', one.took + 1),
      named_struct('places', one.places, 'blocks', one.blocks - 1, 'took', one.took)),
    one -> named_struct('places', one.places, 'blocks', one.blocks, 'took', concat(all.took, array(one.took))))).took
"""


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds ``target``: the words each source (``source``, ``source_size``) gives.

    Sources in code point order, null last, have the ``weights`` in turn. Together they give ``share`` times all words,
    and none gives more than ``most`` times its size; what exceeds that is shared out again by weight.
    """
    by_name, by_need = W.orderBy(F.col("source").asc_nulls_last()), W.orderBy("need", F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
    weighed = weighed.withColumn("most", most * F.col("source_size")).withColumn("need", F.col("most") / F.col("weight"))
    rest = W.orderBy("need", F.col("source").asc_nulls_last()).rowsBetween(W.currentRow, W.unboundedFollowing)
    earlier = F.coalesce(F.sum("most").over(by_need.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    budget = share * F.sum("source_size").over(W.partitionBy())
    weighed = weighed.withColumn("level", (budget - earlier) / F.sum("weight").over(rest))
    level = F.min_by(F.when(F.col("level") < F.col("need"), F.col("level")), F.when(F.col("level") < F.col("need"), F.col("need")))
    level = level.over(W.partitionBy())
    target = F.coalesce(F.least("most", F.col("weight") * level), F.col("most"))
    return weighed.withColumn("target", target).drop("weight", "most", "need", "level")


def shard_starts(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """``source`` and ``starts``: for each shard, the number of the first of the source's blocks that it takes."""
    named = F.array_sort(F.collect_list(F.struct(F.col("source").isNull().alias("none"), "source", "quota")))
    root = quotas.agg(named.alias("all")).select(
        F.expr("transform(all, x -> x.source)").alias("sources"), F.expr("transform(all, x -> x.quota)").alias("quotas"),
        F.lit(0).alias("first_shard"), F.lit(shards).alias("shards"),
    )
    nodes = root
    for _ in range(max(0, shards - 1).bit_length()):
        nodes = nodes.withColumn("blocks", F.expr("aggregate(quotas, 0L, (a, b) -> a + b)"))
        nodes = nodes.withColumn("places", F.expr("cast(round(blocks * floor(shards / 2) / shards) as bigint)"))
        nodes = nodes.withColumn("took", F.expr(DIVIDE_BLOCKS.format(seed=seed)))
        halves = F.expr("""filter(array(
            named_struct('at', first_shard, 'n', cast(floor(shards / 2) as int), 'q', took),
            named_struct('at', cast(first_shard + floor(shards / 2) as int), 'n', cast(shards - floor(shards / 2) as int),
                         'q', zip_with(quotas, took, (a, b) -> a - b))), x -> x.n > 0)""")
        nodes = nodes.select("sources", F.explode(halves).alias("half"))
        nodes = nodes.select("sources", F.col("half.q").alias("quotas"), F.col("half.at").alias("first_shard"), F.col("half.n").alias("shards"))
    pairs = nodes.select("first_shard", F.explode(F.arrays_zip(F.col("sources").alias("source"), F.col("quotas").alias("quota"))).alias("x"))
    pairs = pairs.select("first_shard", "x.source", F.coalesce(F.sum("x.quota").over(
        W.partitionBy("x.source").orderBy("first_shard").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("start"))
    listed = F.array_sort(F.collect_list(F.struct("first_shard", "start")))
    return pairs.groupBy("source").agg(F.transform(listed, lambda x: x["start"]).alias("starts"))


def exchanged(near: DataFrame) -> DataFrame:
    """``source`` and ``flips``: places of documents to take or leave contrary to ``taken``, so that no ``gap`` is left.

    ``near`` has a row for each document (``source``, ``place``, ``size``, ``taken``) and the words that its source still
    lacks. In each turn the source takes one document more, leaves one out, or both, whatever brings it closest. Only a
    few documents of each size are looked at, so a source's window grows with its distinct sizes, not with its rows.
    """
    few = near.groupBy("source", "gap", "taken", "size", F.pmod("place", F.lit(ALIKE)).alias("one")).agg(F.min("place").alias("place"))
    few = few.select("source", "gap", "size", "place", "taken", F.col("taken").alias("first")).where("size > 0")
    for _ in range(EXCHANGES):
        few = stored(few, "mixing-exchanges")
        none = few.select("source", "gap", F.lit(0).cast("long").alias("size"), F.lit(-1).cast("long").alias("place")).distinct()
        document = F.struct("size", "place").alias("document")
        leave = few.where("taken").select("source", "gap", "size", "place").union(none).select("source", "gap", (F.col("size") + F.col("gap")).alias("at"), document, F.lit(True).alias("leave"))
        take = few.where("not taken").select("source", "gap", "size", "place").union(none).select("source", "gap", F.col("size").cast("double").alias("at"), document, F.lit(False).alias("leave"))
        by_size, offered = W.partitionBy("source"), F.when(~F.col("leave"), F.col("document"))
        pairs = leave.union(take).withColumns({
            "below": F.max(offered).over(by_size.orderBy("at")), "above": F.min(offered).over(by_size.orderBy(F.desc("at"))),
        })
        pairs = pairs.where("leave").select("source", "gap", "at", F.col("document.place").alias("out"), F.explode(F.array("below", "above")).alias("into"))
        pairs = pairs.where("into is not null").withColumn("left", F.col("at") - F.col("into.size"))
        best = pairs.groupBy("source").agg(F.min(F.struct(F.abs("left").alias("miss"), "left", F.col("into.place").alias("into"), "out")).alias("best"))
        few = with_source(few, best)
        better = F.col("best.miss") < F.abs("gap")
        flip = better & F.col("place").isin(F.col("best.into"), F.col("best.out"))
        few = few.select("source", F.when(better, F.col("best.left")).otherwise(F.col("gap")).alias("gap"), "size", "place", (F.col("taken") != flip).alias("taken"), "first")
    return few.where("taken != first").groupBy("source").agg(F.collect_list("place").alias("flips"))


def planned(docs: DataFrame, weights: tuple[float, ...], share: float, most: float, shards: int | None, part_words: int,
            seed: int, name: str) -> tuple[DataFrame, int]:
    """The rows of ``mixing_plan`` and the number of parts that all shards have together."""
    text, source = F.col("text").cast("string"), F.col("source").cast("string")
    place = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), F.xxhash64(text)), F.lit(SPREAD))
    slim = docs.select(source.alias("source"), word_count(text).alias("size"), place.alias("place"))
    slim = stored(slim.groupBy("source", "place").agg(F.sum("size").alias("size")), "mixing-sizes")
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.sqrt(F.count("*"))).alias("blocks"))
    plan = source_targets(sizes, weights, share, most).withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)))
    plan = stored(plan.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "mixing-targets")
    all_parts = max(1, math.ceil((plan.agg(F.sum("target")).first()[0] or 0) / part_words))
    shards = shards or math.ceil(math.sqrt(all_parts))
    parts = math.ceil(all_parts / shards)

    # The last pass of a source ends within one block: ``gap`` words are left for it.
    block = F.floor(F.col("place") / F.lit(float(SPREAD)) * F.col("blocks"))
    placed = with_source(slim, plan.select("source", "blocks", "rest").where("rest > 0")).withColumn("block", block)
    words = placed.groupBy("source", "block", "rest").agg(F.sum("size").alias("words"))
    words = words.withColumn("before", F.sum("words").over(W.partitionBy("source").orderBy("block")) - F.col("words"))
    last = words.where("before <= rest and before + words > rest")
    last = stored(last.select("source", F.col("block").alias("last"), (F.col("rest") - F.col("before")).alias("gap")), "mixing-last")

    # In that block the documents that fit are taken in order; exchanges fill the gap that remains.
    near = with_source(placed, last).where("block = last")
    near = near.withColumn("upto", F.sum("size").over(W.partitionBy("source").orderBy("place")))
    fits = F.col("upto") <= F.col("gap")
    full = near.groupBy("source", "last", "gap").agg(F.coalesce(F.max(F.when(fits, F.col("place"))), F.lit(-1)).alias("cut"), F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0)).alias("filled"))
    full = stored(full.select("source", "last", "cut", (F.col("gap") - F.col("filled")).alias("gap")), "mixing-cuts")
    taken = (F.col("block") < F.col("last")) | (F.col("place") <= F.col("cut"))
    flips = exchanged(with_source(placed, full).select("source", "place", "size", "gap", taken.alias("taken")))
    plan = with_source(with_source(plan, full.drop("gap"), "left"), flips, "left")

    quota = (F.col("passes") * F.col("blocks") + F.coalesce(F.col("last") + 1, F.lit(0))).cast("long")
    plan = stored(plan.withColumn("quota", quota), "mixing-quotas")
    plan = stored(with_source(plan, shard_starts(plan.select("source", "quota"), shards, seed)), "mixing-plan")

    row, own = free_name(docs, "source_plan"), F.col(free_name(docs, "source_plan"))
    rows = docs.join(plan.select(F.struct("*").alias(row)), source.eqNullSafe(own["source"]))
    block = F.floor(place / F.lit(float(SPREAD)) * own["blocks"])
    within = F.coalesce((block < own["last"]) | ((block == own["last"]) & (place <= own["cut"])), F.lit(False))
    copies = own["passes"] + (within != F.coalesce(F.array_contains(own["flips"], place), F.lit(False))).cast("long")

    def draw(k: Column) -> Column:
        # Documents that came in by exchange may lie behind the last block; they go to any of the source's blocks.
        number = F.when(k * own["blocks"] + block < own["quota"], k * own["blocks"] + block).otherwise(F.pmod(place, own["quota"]))
        order = F.pmod(F.xxhash64(F.lit(seed), place, k), F.lit(SPREAD))
        steps = F.array(*(F.lit(1 << i) for i in reversed(range(shards.bit_length()))))
        passed = lambda at, step: (at + step <= shards) & (F.get(own["starts"], at + step - 1) <= number)
        shard = F.aggregate(steps, F.lit(0), lambda at, step: F.when(passed(at, step), at + step).otherwise(at)) - 1
        part = (shard * parts + F.floor(order / F.lit(float(SPREAD)) * parts)).cast("int")
        return F.struct(shard.alias("shard"), part.alias("part"), order.alias("order"))

    draws = F.transform(F.when(copies > 0, F.sequence(F.lit(0).cast("long"), copies - 1)).otherwise(F.array().cast("array<bigint>")), draw)
    mix = F.struct(word_count(text).alias("size"), own["source_size"].alias("source_size"), own["target"].alias("target"), draws.alias("draws"))
    return rows.withColumn(name, mix).drop(row), shards * parts


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                shards: int | None = None, part_words: int = PART_WORDS, seed: int = 17, name: str = "mix") -> DataFrame:
    """The rows of ``docs`` with a struct column ``name``: what each row gives to the mix.

    It holds ``size`` (words of ``text``), ``source_size``, ``target`` (words its source gives) and ``draws``, an array
    with the shard, the part (numbered through all shards) and the place in the random order of each copy taken; empty if
    the row is left out. Whole documents are taken, so a source misses its target by a part of one document at most, mostly by
    far less. Null and empty texts have size 0. Rows with a null source form a source. Rows that repeat a doc_id and a
    text are drawn together. An empty table gives no rows. A column called ``name`` is replaced. Without ``shards``, their
    number follows from the words of the mix.
    """
    return planned(docs, weights, share, most, shards, part_words, seed, name)[0]


def with_source(frame: DataFrame, facts: DataFrame, how: str = "inner") -> DataFrame:
    """``frame`` joined with ``facts`` on ``source``, where null matches null. Shared columns are taken once."""
    facts = facts.drop(*(set(facts.columns) & set(frame.columns) - {"source"})).withColumnRenamed("source", "of_source")
    return frame.join(facts, F.col("source").eqNullSafe(F.col("of_source")), how).drop("of_source")


def mixed_rows(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
               shards: int | None = None, part_words: int = PART_WORDS, seed: int = 17) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row per copy taken, shard after shard, each in its random order.

    Each part of a shard is a partition of its own. Nulls, empty texts and repeated rows are treated as in ``mixing_plan``.
    """
    mix, draw = free_name(docs, "mix"), free_name(docs, "draw")
    rows, parts = planned(docs, weights, share, most, shards, part_words, seed, mix)
    rows = rows.withColumn(draw, F.explode(F.col(mix)["draws"])).drop(mix)
    return rows.repartitionById(parts, F.col(draw)["part"]).sortWithinPartitions(F.col(draw)["order"]).drop(draw)


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes, with sources weighed 5, 2, 1 in turn, and which
    shards its copies are in."""
    rows = mixing_plan(read_table(spark, tables, "documents").select("doc_id", "text", "source"))
    taken = F.col("mix.size") * F.size("mix.draws")
    return rows.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken.alias("taken"), F.col("mix.draws.shard").alias("shards"))
