"""Departures to expect per city and month of the coming year, from the years before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.functions.weather import utc_date
from brisa.operators.counting import normalized_routes
from brisa.session import fresh_dir
from brisa.sources.tables import read_routes, spread

FIRST_YEAR, FORECAST_YEAR = 2009, 2018
YEARS = FORECAST_YEAR - FIRST_YEAR  # years that a forecast knows


def monthly_departures(routes: DataFrame) -> DataFrame:
    """Per departure city ``years``, its departures as one array of twelve months for each year from FIRST_YEAR to FORECAST_YEAR.

    Cities without a departure before FORECAST_YEAR are left out.
    """
    day = utc_date(F.col("logged_at"))
    rows = normalized_routes(routes).select(F.col("departure").alias("city"), F.year(day).alias("year"), F.month(day).alias("month"))
    rows = rows.where(F.col("year").between(FIRST_YEAR, FORECAST_YEAR))
    counts = rows.groupBy("city", "year", "month").agg(F.count("*").alias("n"))
    # At most one entry per month of the period and city.
    cities = counts.groupBy("city").agg(F.map_from_entries(F.collect_list(F.struct(F.col("year") * 12 + F.col("month"), "n"))).alias("n"), F.min("year").alias("first"))
    months = lambda year: F.array(*[F.coalesce(F.try_element_at("n", F.lit(year * 12 + m)), F.lit(0)) for m in range(1, 13)])
    years = F.array(*[months(y) for y in range(FIRST_YEAR, FORECAST_YEAR + 1)])
    return cities.where(F.col("first") < FORECAST_YEAR).select("city", years.alias("years"))


def plain_forecasts(year: int) -> Column:
    """For the year with number ``year``: month by month its ``actual`` departures, the ``usual`` month of all years before it,
    and the same month of the year ``before``."""
    total = F.aggregate(F.flatten(F.slice("years", 1, year)), F.lit(0).cast("long"), lambda a, b: a + b)
    pairs = F.arrays_zip(F.sequence(F.lit(1), F.lit(12)).alias("month"), F.col("years")[year].alias("actual"), F.col("years")[year - 1].alias("before"))
    return F.transform(pairs, lambda p: F.struct(p["month"].alias("month"), p["actual"].alias("actual"), p["before"].alias("before"), (total / (12 * year)).alias("usual")))


def departure_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast and actual departures of each city in each month of 2018.

    The forecast lies between the city's usual month and the same month of the year before. Where between is the same for all
    cities: it is the place with the least squared error when each earlier year is forecast from those before it. So the
    forecast follows last year if cities have seasons or change, and the long mean if months differ by chance alone.
    """
    path = fresh_dir(spark, "monthly-departures")
    monthly_departures(spread(read_routes(spark, base_dir).select("line", "logged_at"))).write.parquet(path)
    cities = spark.read.parquet(path)
    past = cities.select(F.inline(F.flatten(F.array(*[plain_forecasts(y) for y in range(1, YEARS)]))))
    apart = F.col("before") - F.col("usual")
    sums = past.agg(F.sum((F.col("actual") - F.col("usual")) * apart), F.sum(apart * apart)).first()
    share = min(1.0, max(0.0, sums[0] / sums[1])) if sums[1] else 0.0
    rows = cities.select("city", F.inline(plain_forecasts(YEARS)))
    return rows.select("city", "month", F.col("actual").alias("departures"), (F.col("usual") + share * apart).alias("forecast"))
