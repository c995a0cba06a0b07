"""A search index over documents: where each word occurs, and how much it tells about a document.

The written index has one folder per group of words, and is sorted by word inside it. Looking a word up reads its folder, and
there only the parts whose range of words includes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.operators.joins import join_totals
from brisa.session import fresh_dir
from brisa.sources.tables import read_text, spread

WORD = r"[\p{L}\p{M}\p{N}]+"
FOLDERS = 64
INDEX_SCHEMA = "word string, doc_id long, n long, line_ids array<long>, weight double, folder int"


def words(text: Column) -> Column:
    """The upper-case words of a text: its longest runs of letters, marks and numbers of any script."""
    return F.regexp_extract_all(F.upper(text), F.lit(WORD), F.lit(0))


def folder_of(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


def word_places(lines: DataFrame) -> DataFrame:
    """Per word and document: ``n`` occurrences, and the ids of the lines that hold it, ascending."""
    places = lines.select("doc_id", "line_id", F.explode(words(F.col("value"))).alias("word"))
    return places.groupBy("word", "doc_id").agg(F.count("*").alias("n"), F.array_sort(F.collect_set("line_id")).alias("line_ids"))


def write_index(lines: DataFrame, path: str) -> None:
    """Index the documents of ``lines`` (``doc_id, line_id, value``) below ``path``, in the folder ``index``.

    A word weighs its occurrences in the document times the logarithm of how rare documents with it are. The places of words
    are stored before they are weighed, so that texts are read once for them.
    """
    spark = lines.sparkSession
    word_places(spread(lines)).write.parquet(f"{path}/places")
    places = spark.read.parquet(f"{path}/places")
    places.groupBy("word").agg(F.count("*").alias("docs")).write.parquet(f"{path}/words")
    totals = spark.read.parquet(f"{path}/words").withColumn("rows", F.col("docs"))
    documents = lines.agg(F.count_distinct("doc_id")).first()[0]
    weighed = join_totals(places, totals, "word", "rows").withColumn("weight", F.col("n") * F.log(F.lit(documents) / F.col("docs")))
    rows = weighed.drop("docs").withColumn("folder", folder_of(F.col("word")))
    keys = ["folder", "word", "doc_id"]
    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).write.partitionBy("folder").parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def search(spark: SparkSession, path: str, text: str) -> DataFrame:
    """Documents that hold all words of ``text``, with their summed ``weight``, greatest first. Without words there are none."""
    asked = spark.range(1).select(F.explode(F.array_distinct(words(F.lit(text)))).alias("word"))
    asked = asked.withColumn("folder", folder_of(F.col("word"))).collect()
    found = read_index(spark, path).where(F.col("folder").isin([r.folder for r in asked]) & F.col("word").isin([r.word for r in asked]))
    hits = found.groupBy("doc_id").agg(F.sum("weight").alias("weight"), F.count("*").alias("words"))
    return hits.where(F.col("words") == len(asked)).select("doc_id", "weight").orderBy(F.desc("weight"), "doc_id")


def text_search_index(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The search index of all text lines, as written."""
    path = out_dir or fresh_dir(spark, "search-index")
    write_index(read_text(spark, base_dir).select("doc_id", "line_id", "value"), path)
    return read_index(spark, path).drop("folder")


TEXT_SEARCH_INDEX_SQL = r"""
WITH w AS (
  SELECT doc_id, line_id, unnest(regexp_extract_all(upper(replace(value, 'ß', 'SS')), '[\p{L}\p{M}\p{N}]+')) AS word FROM text_lines
), p AS (
  SELECT word, doc_id, count(*) AS n, list_sort(list(DISTINCT line_id)) AS line_ids FROM w GROUP BY word, doc_id
)
SELECT word, doc_id, n, line_ids, n * ln((SELECT count(DISTINCT doc_id) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight FROM p
"""
