"""Queries and jobs over text lines: tokens, adjacent pair counts, document statistics and boilerplate lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.functions.text import adjacent_pairs, pair_total, tokens, trimmed_line
from brisa.operators import counting
from brisa.operators.joins import join_totals
from brisa.operators.relational import add_and_keep
from brisa.operators.sketches import approx_distinct
from brisa.operators.topk import top_k_global
from brisa.session import fresh_dir
from brisa.sources.files import read_lines
from brisa.sources.sinks import write_counts
from brisa.sources.tables import read_text, spread

# Relative standard deviation of the distinct-count sketches; 2% allowed error is four deviations.
DISTINCT_RSD = 0.005

# DuckDB text of the tokens of each line; 'ß' is spelt out first because DuckDB's upper keeps it one letter.
TOKENS_SQL = (
    r"list_transform(regexp_extract_all(upper(replace(value, 'ß', 'SS')), '[^ \t\n\r\f]+'), "
    r"lambda x: regexp_replace(x, '[^a-zA-Z0-9]+', ' ', 'g'))"
)
LINE_TOKENS_SQL = f"WITH t AS (SELECT line_id, doc_id, line_no, value, {TOKENS_SQL} AS tokens FROM text_lines)"
PAIRS_SQL = LINE_TOKENS_SQL + """
, p AS (SELECT line_id, doc_id, unnest(list_transform(range(1, len(tokens)), lambda i: tokens[i] || tokens[i + 1])) AS pair
        FROM t)
"""


def line_token_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's scrubbed upper-case tokens in line order, and how many there are."""
    lines = spread(read_text(spark, base_dir).select("line_id", "value"))
    return counting.with_tokens(lines).select("line_id", "tokens", "n_tokens")


LINE_TOKEN_ARRAYS_SQL = LINE_TOKENS_SQL + " SELECT line_id, tokens, CAST(len(tokens) AS INT) AS n_tokens FROM t"


def pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjacent token pairs within each line, counted over all lines."""
    return counting.pair_counts(spread(read_text(spark, base_dir).select("value")))


PAIR_COUNTS_SQL = PAIRS_SQL + " SELECT pair, count(*) AS n FROM p GROUP BY pair"


def pair_count_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pair counts written as a Parquet table and as 'pair<TAB>n' text sorted by pair across the part files.

    The text output is made from the written table, so the counting runs once.
    """
    return _deliver_pairs(spark, pair_counts(spark, base_dir), out_dir or fresh_dir(spark, "pair_count"))


def _deliver_pairs(spark: SparkSession, counts: DataFrame, out_dir: str) -> DataFrame:
    counts.write.parquet(f"{out_dir}/table")
    counts = spark.read.parquet(f"{out_dir}/table")
    write_counts(counts, f"{out_dir}/text", "pair", "n")
    return counts


def pair_count_of_files(spark: SparkSession, text_path: str, out_dir: str | None = None) -> DataFrame:
    """The pair count job over plain text files: ``text_path`` is a file, a folder or a pattern.

    Lines end at LF, CR or CR LF. Outputs are those of :func:`pair_count_job`.
    """
    counts = counting.pair_counts(spread(read_lines(spark, text_path)))
    return _deliver_pairs(spark, counts, out_dir or fresh_dir(spark, "pair_count"))


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each token over all lines and the number of lines holding it."""
    return counting.token_counts(spread(read_text(spark, base_dir).select("value")))


TOKEN_COUNTS_SQL = LINE_TOKENS_SQL + """
, u AS (SELECT line_id, unnest(tokens) AS token FROM t)
SELECT token, count(*) AS n, count(DISTINCT line_id) AS lines FROM u GROUP BY token
"""


def top_pairs(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent pairs: n descending, then pair ascending by code point."""
    top = top_k_global(pair_counts(spark, base_dir), [F.col("n").desc(), F.col("pair")], k)
    return top.select(F.col("rank").cast("int"), "pair", "n")


TOP_PAIRS_SQL = PAIRS_SQL + """
SELECT CAST(rank AS INT) AS rank, pair, n FROM (
  SELECT pair, n, row_number() OVER (ORDER BY n DESC, pair) AS rank FROM (SELECT pair, count(*) AS n FROM p GROUP BY pair))
WHERE rank <= 100
"""


def pair_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each pair: the documents holding it and its total occurrences."""
    lines = spread(read_text(spark, base_dir).select("doc_id", "value"))
    return counting.pair_document_frequency(lines)


PAIR_DOCUMENT_FREQUENCY_SQL = PAIRS_SQL + " SELECT pair, count(DISTINCT doc_id) AS docs, count(*) AS n FROM p GROUP BY pair"


def repeated_lines(spark: SparkSession, base_dir: str, min_docs: int = 3) -> DataFrame:
    """Boilerplate: trimmed non-empty lines found verbatim in at least ``min_docs`` documents."""
    raw = read_text(spark, base_dir).select("doc_id", "value")
    lines = add_and_keep(raw, {"line_text": trimmed_line("value")}, lambda r: F.length(r["line_text"]) > 0).drop("value")
    per_doc = lines.groupBy("line_text", "doc_id").agg(F.count(F.lit(1)).alias("rows"))
    per_line = per_doc.groupBy("line_text").agg(F.count(F.lit(1)).alias("docs"), F.sum("rows").alias("rows"))
    return per_line.where(F.col("docs") >= min_docs)


REPEATED_LINES_SQL = r"""
SELECT line_text, count(DISTINCT doc_id) AS docs, count(*) AS rows FROM (
  SELECT doc_id, regexp_replace(value, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS line_text FROM text_lines)
WHERE length(line_text) > 0 GROUP BY line_text HAVING count(DISTINCT doc_id) >= 3
"""


def document_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: lines, lines without a token, tokens, adjacent pairs, characters and the last line number."""
    lines = counting.with_tokens(spread(read_text(spark, base_dir).select("doc_id", "line_no", "value")))
    return lines.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("n_tokens") == 0).alias("empty_lines"),
        F.sum("n_tokens").cast("bigint").alias("tokens"),
        F.sum(pair_total("n_tokens")).cast("bigint").alias("pairs"),
        F.sum(F.char_length("value")).cast("bigint").alias("characters"),
        F.max("line_no").alias("max_line_no"),
    )


DOCUMENT_STATS_SQL = LINE_TOKENS_SQL + """
SELECT doc_id, count(*) AS lines, count(*) FILTER (WHERE len(tokens) = 0) AS empty_lines,
  CAST(sum(len(tokens)) AS BIGINT) AS tokens, CAST(sum(greatest(len(tokens) - 1, 0)) AS BIGINT) AS pairs,
  CAST(sum(length(value)) AS BIGINT) AS characters, max(line_no) AS max_line_no
FROM t GROUP BY doc_id
"""


def approx_distinct_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct tokens and pairs (within 2% at four standard errors) with exact occurrence totals.

    Tokens and pairs are tagged in one pass and one aggregate gives both: the distinct estimates from hash-bucketed
    sketches (see :func:`brisa.operators.sketches.approx_distinct`) and the exact totals as per-bucket counts.
    """
    lines = spread(read_text(spark, base_dir).select("value")).select(tokens("value").alias("t"))
    tagged = F.concat(
        F.transform("t", lambda x: F.struct(F.lit(True).alias("is_token"), x.alias("item"))),
        F.transform(adjacent_pairs("t"), lambda x: F.struct(F.lit(False).alias("is_token"), x.alias("item"))),
    )
    items = lines.select(F.inline(tagged))
    per_tag = approx_distinct(items, "item", ["is_token"], DISTINCT_RSD, total="total")
    got = {r["is_token"]: (r["distinct"], r["total"]) for r in per_tag.collect()}
    tokens_, pairs_ = got.get(True, (0, 0)), got.get(False, (0, 0))
    row = (tokens_[0], pairs_[0], tokens_[1], pairs_[1])
    return spark.createDataFrame([row], "distinct_tokens bigint, distinct_pairs bigint, total_tokens bigint, total_pairs bigint")


PAIR_COUNT_JOB_SQL = PAIR_COUNTS_SQL


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def pair_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbouring tokens with how often they stand together, how often chance would bring them together, and a t-score.

    Set phrases have a high score. Pairs and both sides' totals are counted once and stored; very frequent tokens, which
    begin or end a large share of all pairs, are joined by broadcast (:func:`brisa.operators.joins.join_totals`).
    """
    token = spread(read_text(spark, base_dir).select("value")).select(tokens("value").alias("t"))
    rest = F.greatest(F.size("t") - 1, F.lit(0))
    both = F.zip_with(F.slice("t", 1, rest), F.slice("t", 2, rest), lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    pairs = token.select(F.inline(both)).groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))
    pairs = _stored(pairs, "token-pairs")
    for side in ("first", "second"):
        totals = pairs.groupBy(side).agg(F.sum("n").alias(f"n_{side}"), F.count(F.lit(1)).alias("pairs"))
        totals = _stored(totals, "token-totals")
        pairs = join_totals(pairs, totals, side, "pairs")
    total = totals.agg(F.sum("n_second")).first()[0] or 0
    expected = F.col("n_first").cast("double") * F.col("n_second") / F.lit(float(total))
    out = pairs.select("first", "second", "n", expected.alias("expected"))
    return out.withColumn("t_score", (F.col("n") - F.col("expected")) / F.sqrt("n"))


PAIR_COLLOCATIONS_SQL = LINE_TOKENS_SQL + """
, p AS (SELECT unnest(list_transform(range(1, len(tokens)), lambda i: {'a': tokens[i], 'b': tokens[i + 1]})) AS p FROM t),
c AS (SELECT p.a AS first, p.b AS second, count(*) AS n FROM p GROUP BY ALL),
e AS (SELECT *, sum(n) OVER (PARTITION BY first) * sum(n) OVER (PARTITION BY second) / sum(n) OVER () AS expected FROM c)
SELECT first, second, n, CAST(expected AS DOUBLE) AS expected, (n - expected) / sqrt(n) AS t_score FROM e
"""
