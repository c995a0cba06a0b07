"""Queries and jobs over route lines: raw line counts routed to buckets, per-city views and normalised routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.functions.weather import utc_date
from brisa.functions.routes import BUCKETS, bucket_of, departure_city, rejection_reason
from brisa.operators import counting
from brisa.operators.relational import add_and_keep
from brisa.operators.topk import top_k
from brisa.session import fresh_dir
from brisa.sources import commits
from brisa.sources.files import read_lines
from brisa.sources.sinks import write_bucketed, write_table
from brisa.sources.tables import read_routes, spread

# Share of all route records a line must reach to be reported as a heavy hitter.
HEAVY_SHARE = 0.01

# DuckDB text of the routing city and bucket of a line.
CITY_SQL = (
    "CASE WHEN instr(regexp_replace(line, '[^a-zA-Z0-9,]', '', 'g'), ',') > 0 "
    "THEN split_part(regexp_replace(line, '[^a-zA-Z0-9,]', '', 'g'), ',', 1) END"
)


def _bucket_sql(city: str) -> str:
    folded = f"list_reduce(list_prepend(1::BIGINT, list_transform(string_split({city}, ''), lambda c: ascii(c)::BIGINT)), lambda h, c: (h * 31 + c) % 4294967296)"
    signed = f"(CASE WHEN {folded} >= 2147483648 THEN {folded} - 4294967296 ELSE {folded} END)"
    return f"CASE WHEN {city} IS NOT NULL THEN CAST((({signed} % 9) + 9) % 9 AS INT) END"


ROUTE_COUNTS_SQL = f"""
WITH c AS (SELECT line, count(*) AS n FROM route_lines GROUP BY line), k AS (SELECT line, n, {CITY_SQL} AS city FROM c)
SELECT line, city, {_bucket_sql('city')} AS bucket, n FROM k
"""

NORMALISED_SQL = r"""
WITH s AS (SELECT line_id, line, logged_at, string_split(line, ',') AS parts FROM route_lines),
r AS (SELECT line_id, line, logged_at,
        lower(trim(regexp_replace(parts[1], '\s+', ' ', 'g'))) AS departure,
        lower(trim(regexp_replace(parts[2], '\s+', ' ', 'g'))) AS arrival
      FROM s WHERE len(parts) >= 2),
nr AS (SELECT * FROM r WHERE length(departure) > 0 AND length(arrival) > 0)
"""


def route_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identical raw lines counted, with the routing city and its bucket."""
    return counting.route_counts(read_routes(spark, base_dir).select("line"))


def route_count_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count identical lines and route every line of one departure city to one of nine bucket outputs.

    The counts are written once as a Parquet table; the per-bucket 'line<TAB>n' text outputs (sorted by line, lines
    with no city in a separate output) are made from it, and the table is returned.
    """
    return _deliver_routes(spark, route_counts(spark, base_dir), out_dir or fresh_dir(spark, "route_count"))


def _deliver_routes(spark: SparkSession, counts: DataFrame, out_dir: str) -> DataFrame:
    counts.write.parquet(f"{out_dir}/table")
    counts = spark.read.parquet(f"{out_dir}/table")
    write_bucketed(counts, f"{out_dir}/text", "line", "bucket", "n")
    return counts


def route_count_of_files(spark: SparkSession, text_path: str, out_dir: str | None = None) -> DataFrame:
    """The route count job over plain text files: ``text_path`` is a file, a folder or a pattern.

    Lines end at LF, CR or CR LF. Outputs are those of :func:`route_count_job`.
    """
    counts = counting.route_counts(read_lines(spark, text_path).withColumnRenamed("value", "line"))
    return _deliver_routes(spark, counts, out_dir or fresh_dir(spark, "route_count"))


def route_departure_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per routing city: its bucket, its route rows and its distinct raw lines."""
    counts = counting.line_counts(read_routes(spark, base_dir).select("line"))
    with_city = add_and_keep(counts, {"city": departure_city("line")}, lambda r: r["city"].isNotNull())
    per_city = with_city.groupBy("city").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_lines"))
    return per_city.select("city", bucket_of("city", BUCKETS).alias("bucket"), "rows", "distinct_lines")


ROUTE_DEPARTURE_BUCKETS_SQL = f"""
WITH rc AS ({ROUTE_COUNTS_SQL})
SELECT city, min(bucket) AS bucket, sum(n)::BIGINT AS rows, count(*) AS distinct_lines FROM rc WHERE city IS NOT NULL GROUP BY city
"""


def route_bucket_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bucket (and one row for lines without a city): cities, distinct lines and route rows."""
    counts = counting.line_counts(read_routes(spark, base_dir).select("line"))
    per_city = counts.groupBy(departure_city("line").alias("city")).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_lines")
    )
    with_bucket = per_city.withColumn("bucket", bucket_of("city", BUCKETS))
    return with_bucket.groupBy("bucket").agg(
        F.count("city").alias("cities"), F.sum("distinct_lines").alias("distinct_lines"), F.sum("rows").alias("rows")
    )


ROUTE_BUCKET_LOAD_SQL = f"""
WITH rc AS ({ROUTE_COUNTS_SQL})
SELECT bucket, count(DISTINCT city) AS cities, count(*) AS distinct_lines, sum(n)::BIGINT AS rows FROM rc GROUP BY bucket
"""


def top_routes_per_city(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """For each routing city, its ``k`` most frequent raw lines (n descending, then line by code point)."""
    counts = counting.line_counts(read_routes(spark, base_dir).select("line"))
    with_city = add_and_keep(counts, {"city": departure_city("line")}, lambda r: r["city"].isNotNull())
    top = top_k(with_city, ["city"], [F.col("n").desc(), F.col("line")], k)
    return top.select("city", F.col("rank").cast("int"), "line", "n")


TOP_ROUTES_PER_CITY_SQL = f"""
WITH rc AS ({ROUTE_COUNTS_SQL})
SELECT city, CAST(rank AS INT) AS rank, line, n FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY n DESC, line) AS rank FROM rc WHERE city IS NOT NULL)
WHERE rank <= 3
"""


def normalized_route_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per normalised (departure, arrival), merging spelling variants of a route."""
    return counting.normalized_route_counts(spread(read_routes(spark, base_dir).select("line")))


NORMALIZED_ROUTE_COUNTS_SQL = NORMALISED_SQL + "SELECT departure, arrival, count(*) AS n FROM nr GROUP BY ALL"


def approx_city_pair_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route volume per normalised city pair.

    The counts are exact: a grouped count with map-side partial aggregation already holds bounded memory per task,
    and an exact count meets any over-count allowance.
    """
    return normalized_route_counts(spark, base_dir)


def reciprocal_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """City pairs served in both directions, with the count each way."""
    return counting.reciprocal_pairs(normalized_route_counts(spark, base_dir))


RECIPROCAL_ROUTES_SQL = NORMALISED_SQL + """
, c AS (SELECT departure, arrival, count(*) AS n FROM nr GROUP BY ALL)
SELECT x.departure AS a, x.arrival AS b, x.n AS n_ab, y.n AS n_ba
FROM c x JOIN c y ON x.departure = y.arrival AND x.arrival = y.departure WHERE x.departure < x.arrival
"""


def route_line_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines that cannot be read as a departure and an arrival, written to a quarantine table with the reason.

    The table is committed with a marker. A rerun on the same lines returns it; new lines get a table of their own.
    """
    out_dir = out_dir or fresh_dir(spark, "route_quarantine")
    key = commits.content_key("quarantine", read_routes(spark, base_dir).select("line_id", "line"))
    if not commits.is_committed(spark, out_dir, key):
        attempt = commits.new_attempt()
        routes = read_routes(spark, base_dir).select("line_id", "line")
        rejected = add_and_keep(routes, {"reason": rejection_reason("line")}, lambda r: r["reason"].isNotNull())
        write_table(rejected, commits.part_path(out_dir, "quarantine", key, attempt))
        commits.commit(spark, out_dir, key, attempt)
    return spark.read.parquet(commits.part_path(out_dir, "quarantine", key, commits.attempt_of(spark, out_dir, key)))


ROUTE_LINE_VALIDATION_SQL = NORMALISED_SQL + r"""
SELECT line_id, line,
  CASE WHEN length(trim(regexp_replace(line, '\s+', ' ', 'g'))) = 0 THEN 'blank'
       WHEN instr(line, ',') = 0 THEN 'no_comma' ELSE 'empty_city' END AS reason
FROM route_lines WHERE line_id NOT IN (SELECT line_id FROM nr)
"""


def route_arrival_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per normalised arrival: route rows and the distinct departures reaching it."""
    norm = counting.normalized_routes(spread(read_routes(spark, base_dir).select("line")))
    pairs = norm.groupBy("arrival", "departure").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("arrival").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("departures"))


ROUTE_ARRIVAL_COUNTS_SQL = NORMALISED_SQL + "SELECT arrival, count(*) AS n, count(DISTINCT departure) AS departures FROM nr GROUP BY arrival"


def daily_route_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of logging and normalised departure: route rows and distinct arrivals."""
    norm = counting.normalized_routes(spread(read_routes(spark, base_dir).select("line", "logged_at")))
    norm = norm.withColumn("day", utc_date(F.col("logged_at")))
    per = norm.groupBy("day", "departure", "arrival").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("day", "departure").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("arrivals"))


DAILY_ROUTE_VOLUME_SQL = NORMALISED_SQL + """
SELECT CAST(logged_at AS DATE) AS day, departure, count(*) AS n, count(DISTINCT arrival) AS arrivals FROM nr GROUP BY 1, 2
"""


def approx_top_routes(spark: SparkSession, base_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Raw lines making up at least ``share`` of all route records, with their counts and share.

    Counts are exact (partial aggregation per task, then one shuffle of per-task counts); the total is one scalar
    aggregate brought to the driver.
    """
    routes = read_routes(spark, base_dir).select("line")
    total = routes.count()
    counts = counting.line_counts(routes)
    heavy = counts.where(F.col("n") >= F.lit(share * total))
    return heavy.select("line", "n", (F.col("n") / F.lit(float(total) if total else None)).alias("share"))


APPROX_TOP_ROUTES_SQL = """
SELECT line, count(*) AS n, count(*) / (SELECT count(*) FROM route_lines) AS share FROM route_lines GROUP BY line
HAVING count(*) >= 0.01 * (SELECT count(*) FROM route_lines)
"""

ROUTE_COUNT_JOB_SQL = ROUTE_COUNTS_SQL
APPROX_CITY_PAIR_VOLUME_SQL = NORMALIZED_ROUTE_COUNTS_SQL


def route_bucket_skew_split(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """How the route count job's bucket outputs are laid out: per bucket, its part files and lines.

    Runs the route count job, then reads its per-bucket text outputs back with the name of the file each line is in.
    A hub city's bucket is spread over several range-partitioned part files instead of one task's single file;
    ``max_file_lines`` against ``lines`` shows how evenly.
    """
    out_dir = out_dir or fresh_dir(spark, "route_skew")
    route_count_job(spark, base_dir, out_dir)
    text = spark.read.text(f"{out_dir}/text/buckets").withColumn("file", F.input_file_name())
    per_file = text.groupBy("bucket", "file").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy(F.col("bucket").cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").alias("lines"), F.max("n").alias("max_file_lines")
    )
