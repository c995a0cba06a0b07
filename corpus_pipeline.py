"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. The first four return documents, with the columns they came
with; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.llm.mixing import mixed_rows
from brisa.llm.ngram_join import drop_near_copies
from brisa.llm.packing import packed, read_tokenizer
from brisa.llm.passages import without_repeats
from brisa.llm.storage import stored
from brisa.llm.toxicity import without_toxic
from brisa.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject. It learns from the labelled ones among ``docs``."""
    return without_toxic(docs, read_table(spark, tables, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return drop_near_copies(docs)


def drop_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of 13 words or more that an earlier one has. What is left empty by that goes."""
    rows = without_repeats(docs).where("n_removed = 0 or n_removed < n_words").drop("n_words", "n_removed")
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns) if "n_chars" in docs.columns else rows


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """A weighted mix of the sources; documents of sources with a large share appear more than once."""
    return mixed_rows(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents as token ids in sequences of 2,048."""
    return packed(docs, read_tokenizer())


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near copies", drop_copies),
    ("drop repeated passages", drop_passages),
    ("mix sources", mix),
    ("pack sequences", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table of documents in the folder ``tables``, each result written before the next stage."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
