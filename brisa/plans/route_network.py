"""The routes as a network of cities: which hubs matter most, and where to change between cities without a direct route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.operators.network import node_ranks, one_stop_pairs
from brisa.plans.route_queries import NORMALISED_SQL, normalized_route_counts
from brisa.session import fresh_dir


def route_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per normalised departure and arrival, counted once and written to the work folder."""
    counts = normalized_route_counts(spark, base_dir)
    path = fresh_dir(spark, "route-edges")
    counts.selectExpr("departure AS source", "arrival AS target", "n AS weight").write.parquet(path)
    return spark.read.parquet(path)


def city_hub_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city with its records out and in, and its rank in the network: high where highly ranked cities lead to it.

    The rank is the share of time of a traveller who follows routes by their number of records, and starts anew at any
    city after 15% of the stays and wherever no route leads on.
    """
    edges = route_edges(spark, base_dir)
    ends = F.array(
        F.struct(F.col("source").alias("city"), F.col("weight").alias("out"), F.lit(0).cast("long").alias("in")),
        F.struct(F.col("target").alias("city"), F.lit(0).cast("long").alias("out"), F.col("weight").alias("in")),
    )
    loads = edges.select(F.inline(ends)).groupBy("city").agg(F.sum("out").alias("departures"), F.sum("in").alias("arrivals"))
    return loads.join(node_ranks(edges).withColumnRenamed("node", "city"), "city").select("city", "departures", "arrivals", "rank")


def one_stop_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every two cities without a direct route: in how many cities one can change, and the busiest such connection."""
    return one_stop_pairs(route_edges(spark, base_dir)).select(
        F.col("source").alias("departure"), F.col("target").alias("arrival"), F.col("stops").alias("vias"),
        F.col("stop").alias("best_via"), F.col("first_weight").alias("n_first"), F.col("second_weight").alias("n_second"),
    )


ONE_STOP_CONNECTIONS_SQL = NORMALISED_SQL + """
, c AS (SELECT departure, arrival, count(*) AS n FROM nr GROUP BY ALL)
SELECT x.departure, y.arrival, count(*) AS vias, first(x.arrival ORDER BY least(x.n, y.n) DESC, x.arrival) AS best_via,
  first(x.n ORDER BY least(x.n, y.n) DESC, x.arrival) AS n_first, first(y.n ORDER BY least(x.n, y.n) DESC, x.arrival) AS n_second
FROM c x JOIN c y ON x.arrival = y.departure
WHERE x.departure <> x.arrival AND y.departure <> y.arrival AND x.departure <> y.arrival
  AND (x.departure, y.arrival) NOT IN (SELECT (departure, arrival) FROM c)
GROUP BY x.departure, y.arrival
"""
