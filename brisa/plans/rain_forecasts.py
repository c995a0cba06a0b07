"""Tomorrow's rain from today's readings: a regression on pairs of neighbouring days at one station."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisa.functions.weather import SENTINELS, valid
from brisa.operators.dedupe import latest_values
from brisa.operators.models import logistic_regression, positive_score
from brisa.session import fresh_dir
from brisa.sources.tables import read_weather

READINGS = ["TEMP", "DEWP", "SLP", "STP", "VISIB", "WDSP", "MXSPD", "MAX", "MIN", "PRCP"]
FLAGS = ["R", "F", "S", "Th"]
TEST_YEAR = 2018
PENALTY = 0.01


def day_pairs(weather: DataFrame) -> DataFrame:
    """Station-days with a known R whose station has a row for the day before: ``R`` of the day, and ``before``, a struct of
    the readings and flags of the day before (missing codes are null)."""
    cur = latest_values(weather, [*READINGS, *FLAGS])
    known = [valid(c, SENTINELS[c]).alias(c) if c in SENTINELS else F.col(c) for c in [*READINGS, *FLAGS]]
    station = Window.partitionBy("STNCDE").orderBy("obs_date")
    rows = cur.select("STNCDE", "YEARMODA", "obs_date", "R", F.struct("obs_date", *known).alias("row"))
    rows = rows.withColumn("before", F.lag("row").over(station)).drop("row")
    return rows.where((F.date_diff("obs_date", "before.obs_date") == 1) & F.col("R").isNotNull())


def with_inputs(pairs: DataFrame, means: dict[str, float]) -> DataFrame:
    """Add the numbers that the model reads: each reading, or its mean where it is missing, whether it is missing, the flags
    and the season. A missing reading drops no row."""
    inputs = {f"x_{c}": F.coalesce(F.col(f"before.{c}").cast("double"), F.lit(means[c])) for c in means}
    inputs |= {f"gone_{c}": F.col(f"before.{c}").isNull().cast("double") for c in means}
    season = 2 * math.pi * F.dayofyear("obs_date") / 365.25
    return pairs.withColumns(inputs | {"x_sin": F.sin(season), "x_cos": F.cos(season)})


def next_day_rain_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance of rain for every station-day of 2018 from the readings of the day before, learned on 2009-2017.

    The means that stand in for missing readings come from the training pairs too, so nothing measured on or after the
    day of a forecast enters it. Without training pairs the chance is null.
    """
    path = fresh_dir(spark, "day-pairs")
    day_pairs(read_weather(spark, base_dir)).write.parquet(path)
    pairs = spark.read.parquet(path)
    train, test = pairs.where(F.year("obs_date") < TEST_YEAR), pairs.where(F.year("obs_date") == TEST_YEAR)
    columns = [*READINGS, *FLAGS]
    found = train.agg(F.count("*").alias("n"), *[F.avg(f"before.{c}").alias(c) for c in columns]).first()
    result = ["STNCDE", "YEARMODA", "R", F.col("before.R").alias("R_before")]
    if not found.n:
        return test.select(*result, F.lit(None).cast("double").alias("probability"), F.lit(None).cast("int").alias("prediction"))
    means = {c: found[c] if found[c] is not None else 0.0 for c in columns}
    names = [f"{kind}_{c}" for c in columns for kind in ("x", "gone")] + ["x_sin", "x_cos"]
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    learned = assembler.transform(with_inputs(train, means)).select("features", (F.col("R") == 1).cast("double").alias("label"))
    model = logistic_regression(PENALTY).fit(learned.persist())
    learned.unpersist()
    scored = model.transform(assembler.transform(with_inputs(test, means))).withColumn("chance", positive_score("probability"))
    return scored.select(*result, F.col("chance").alias("probability"), (F.col("chance") > 0.5).cast("int").alias("prediction"))
