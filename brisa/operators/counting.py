"""Keyed counts over text lines and route lines.

All counts are grouped aggregates with a map-side partial step, so a key that holds a third of all rows still sends
one row per task through the shuffle. Distinct counts per key (documents per pair, departures per arrival) are done
in two grouping steps, first on (key, other) and then on key, so no task has to hold all the distinct values of a
hot key at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.functions.routes import BUCKETS, bucket_of, departure_city, normalise_place, route_fields
from brisa.functions.text import adjacent_pairs, distinct_marks, tokens

# Lines of a document from which on it may be too long for one task, and how many of the longest are spread over tasks.
LONG_DOCUMENT = 100_000
LONGEST = 1000

# Tasks that count pairs per document, for each partition of lines: they hold several hash tables of pairs at a time.
PARTS = 4


def with_tokens(lines: DataFrame, col: str = "value") -> DataFrame:
    """Add ``tokens`` (array<string>) and ``n_tokens`` (int) to each line."""
    return lines.withColumn("tokens", tokens(col)).withColumn("n_tokens", F.size("tokens").cast("int"))


def pair_counts(lines: DataFrame, col: str = "value", sep: str = "") -> DataFrame:
    """``pair, n``: adjacent token pairs within each line, counted over all lines."""
    pairs = lines.select(tokens(col).alias("_t")).select(F.explode(adjacent_pairs("_t", sep)).alias("pair"))
    return pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))


def token_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """``token, n, lines``: occurrences of each token and the number of lines holding it.

    Each line's tokens are sorted and the first copy of each is marked, so one explode and one aggregate give both
    counts. Token arrays are projected before the generators that read them, so each line is tokenised once.
    """
    marks = lines.select(F.array_sort(tokens(col)).alias("_s")).select(F.inline(distinct_marks("_s")))
    return marks.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.sum("first").cast("bigint").alias("lines"))


def pair_document_frequency(lines: DataFrame, col: str = "value", doc: str = "doc_id") -> DataFrame:
    """``pair, docs, n``: documents holding each pair and its total occurrences.

    Lines are brought together by document and pairs are counted there, so the shuffle carries each line once instead of
    a row for each of its pairs. Pairs of very long documents are shuffled, as one task would get all their lines.
    """
    parts = PARTS * lines.rdd.getNumPartitions()

    def per_document(rows: DataFrame) -> DataFrame:
        pairs = rows.select(doc, tokens(col).alias("_t")).select(doc, F.explode(adjacent_pairs("_t")).alias("pair"))
        return pairs.groupBy("pair", doc).agg(F.count(F.lit(1)).alias("n"))

    sizes = lines.groupBy(doc).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LONG_DOCUMENT)
    longest = [row[0] for row in sizes.orderBy(F.desc("n")).limit(LONGEST).collect()]
    if longest:
        known = F.col(doc).isin([d for d in longest if d is not None])
        is_long = F.when(F.col(doc).isNull(), F.lit(None in longest)).otherwise(known)
        per_doc = per_document(lines.where(~is_long).repartition(parts, doc)).unionByName(per_document(lines.where(is_long)))
    else:
        per_doc = per_document(lines.repartition(parts, doc))
    return per_doc.groupBy("pair").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("n"))


def line_counts(routes: DataFrame, col: str = "line") -> DataFrame:
    """``line, n``: identical raw lines counted byte for byte (no trim, no case folding)."""
    return routes.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def route_counts(routes: DataFrame, col: str = "line", buckets: int = BUCKETS) -> DataFrame:
    """``line, city, bucket, n``: identical raw lines counted, with the routing city and bucket of each.

    The city and its hash are computed once per distinct line, after the counting.
    """
    counts = line_counts(routes, col).withColumn("city", departure_city(col))
    return counts.select(col, "city", bucket_of("city", buckets).alias("bucket"), "n")


def normalized_routes(routes: DataFrame, col: str = "line") -> DataFrame:
    """Rows with a normalised route, as the input columns plus ``departure, arrival``.

    Each place is normalised once in a projection; a generator over a zero-or-one element array then keeps the
    lines with both places. Filters on ``departure`` or ``arrival`` stay above the generator instead of being pushed
    into the scan, where they would repeat the regular expressions.
    """
    carried = list(routes.columns)
    fields = routes.select(*carried, route_fields(col).alias("_f"))
    placed = fields.select(
        *carried,
        normalise_place(F.col("_f")[0]).alias("_d"),
        normalise_place(F.try_element_at("_f", F.lit(2))).alias("_a"),
        (F.size("_f") == 2).alias("_comma"),
    )
    one = F.filter(
        F.array(F.struct(*[F.col(c) for c in carried], F.col("_d").alias("departure"), F.col("_a").alias("arrival"),
                         F.col("_comma").alias("_comma"))),
        lambda r: r["_comma"] & (F.length(r["departure"]) > 0) & (F.length(r["arrival"]) > 0),
    )
    return placed.select(F.inline(one)).drop("_comma")


def normalized_route_counts(routes: DataFrame, col: str = "line") -> DataFrame:
    """``departure, arrival, n``: rows per normalised route."""
    norm = normalized_routes(routes.select(col), col)
    return norm.groupBy("departure", "arrival").agg(F.count(F.lit(1)).alias("n"))


def reciprocal_pairs(route_totals: DataFrame) -> DataFrame:
    """``a, b, n_ab, n_ba`` for city pairs served both ways, from ``departure, arrival, n``.

    Both directions of a pair meet in one grouping keyed by the ordered pair, with no self-join.
    """
    dep, arr = F.col("departure"), F.col("arrival")
    a = F.least(dep, arr)
    b = F.greatest(dep, arr)
    keyed = route_totals.where(dep != arr).select(a.alias("a"), b.alias("b"), (dep == a).alias("forward"), "n")
    both = keyed.groupBy("a", "b").agg(
        F.sum(F.when(F.col("forward"), F.col("n"))).alias("n_ab"),
        F.sum(F.when(~F.col("forward"), F.col("n"))).alias("n_ba"),
    )
    return both.where(F.col("n_ab").isNotNull() & F.col("n_ba").isNotNull())
