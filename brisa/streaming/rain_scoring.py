"""The rain regression at work: fitted and saved once, then applied to weather records as they arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.functions.weather import IMPUTED_NAMES, SENTINELS
from brisa.operators.cleaning import CLEANED_SOURCES, valid_means
from brisa.operators.models import LOGISTIC_FEATURES, logistic_regression, positive_score
from brisa.plans.model_queries import cleaned_rows
from brisa.session import fresh_dir
from brisa.sources import commits
from brisa.sources.tables import WEATHER_SCHEMA, read_weather, table_path
from brisa.streaming.common import read_batches, read_stream, run_to_end, write_batch

SCORED_YEAR = 2018
SCORED_SCHEMA = "STNCDE int, YEARMODA int, ingested_at timestamp, R int, probability double, prediction int"


def fit_scorer(spark: SparkSession, base_dir: str) -> PipelineModel:
    """The rain regression of the cleaned 2009-2017 rows, as a pipeline that takes raw records.

    Its first step puts the mean of all valid 2009-2017 values in place of a missing code. These means are part of the
    pipeline, so the saved model needs nothing else to score a record.
    """
    weather = read_weather(spark, base_dir).where(F.col("src_year").between(2009, SCORED_YEAR - 1))
    codes = {c: SENTINELS[c] for c in CLEANED_SOURCES}
    means = valid_means(weather.withColumn("all", F.lit(1)), codes, "all").first()
    mean_of = {c: "NULL" if not means or means[f"mean_{c}"] is None else f"{means[f'mean_{c}']!r}D" for c in codes}
    filled = [f"CASE WHEN {c} = {code}D THEN {mean_of[c]} ELSE {c} END AS {IMPUTED_NAMES[c]}" for c, code in codes.items()]
    fill = SQLTransformer(statement=f"SELECT *, {', '.join(filled)} FROM __THIS__")
    assembler = VectorAssembler(inputCols=LOGISTIC_FEATURES, outputCol="features", handleInvalid="keep")
    train = cleaned_rows(spark, base_dir, LOGISTIC_FEATURES).where(F.col("split") == "train")
    train = assembler.transform(train).select("features", (F.col("R") == 1).cast("double").alias("label")).persist()
    model = logistic_regression().fit(train)
    train.unpersist()
    return PipelineModel([fill, assembler, model])


def saved_scorer(spark: SparkSession, base_dir: str, out_dir: str) -> PipelineModel:
    """The model saved below ``out_dir``; fitted and saved first if there is none."""
    if not commits.is_committed(spark, out_dir, "model"):
        attempt = commits.new_attempt()
        fit_scorer(spark, base_dir).save(commits.part_path(out_dir, "models", "model", attempt))
        commits.commit(spark, out_dir, "model", attempt)
    return PipelineModel.load(commits.part_path(out_dir, "models", "model", commits.attempt_of(spark, out_dir, "model")))


def score_records(model: PipelineModel, records: DataFrame) -> DataFrame:
    """Raw records with the chance of rain; a record with a null among the model's features has none."""
    scored = model.transform(records)
    known = F.lit(True)
    for c in LOGISTIC_FEATURES:
        known = known & F.col(c).isNotNull()
    scored = scored.withColumn("chance", F.when(known, positive_score("probability")))
    return scored.select(
        "STNCDE", "YEARMODA", "ingested_at", "R", F.col("chance").alias("probability"), (F.col("chance") > 0.5).cast("int").alias("prediction")
    )


def rain_scoring_stream(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Score the 2018 file's records as they arrive, with the saved rain model.

    Each micro-batch is scored and written exactly once. Calling the job again with the same ``out_dir`` loads the saved
    model and goes on where it stopped, so a record gets the same probability whatever batch it comes in.
    """
    out_dir = out_dir or fresh_dir(spark, "rain_scoring")
    model = saved_scorer(spark, base_dir, out_dir)
    stream = read_stream(spark, table_path(base_dir, "weather_raw"), WEATHER_SCHEMA, max_files_per_trigger)
    arriving = stream.where(F.col("src_year") == SCORED_YEAR)
    run_to_end(arriving, lambda b, i: write_batch(score_records(model, b), f"{out_dir}/scored", i), f"{out_dir}/checkpoint")
    return read_batches(spark, f"{out_dir}/scored", SCORED_SCHEMA)
