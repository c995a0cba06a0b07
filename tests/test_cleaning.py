from pyspark.sql import functions as F

from brisa.functions.weather import SENTINELS
from brisa.operators.cleaning import CLEAN_COLUMNS, clean_weather, impute_sentinels, sentinel_profile, valid_means
from brisa.sources.tables import read_weather


def test_imputation_golden(spark):
    # Made-up readings for the test: two yearly files, sentinels, and a null.
    rows = [
        (2014, 10.0, 0.5),
        (2014, 20.0, 99.99),
        (2014, 9999.9, 0.0),
        (2014, None, 0.25),
        (2015, 40.0, 99.99),
        (2015, 9999.9, 99.99),
    ]
    df = spark.createDataFrame(rows, "src_year int, DEWP double, PRCP double").withColumn("i", F.monotonically_increasing_id())
    sentinels = {"DEWP": SENTINELS["DEWP"], "PRCP": SENTINELS["PRCP"]}
    out = impute_sentinels(df, sentinels, {"DEWP": "DEW", "PRCP": "PRCPN"}).orderBy("i").collect()
    assert [(r["DEW"], r["PRCPN"]) for r in out] == [
        (10.0, 0.5),
        (20.0, 0.25),
        (15.0, 0.0),
        (None, 0.25),
        (40.0, None),
        (40.0, None),
    ]


def test_imputation_keeps_rows_valid_values_and_means(spark, odd):
    weather = read_weather(spark, odd)
    means = {r["src_year"]: r for r in valid_means(weather).collect()}
    cleaned = clean_weather(weather, keep=["src_year", "DEWP"])
    assert cleaned.count() == weather.count()
    bad = cleaned.where((F.col("DEWP") != SENTINELS["DEWP"]) & ~F.col("DEW").eqNullSafe(F.col("DEWP"))).count()
    assert bad == 0
    filled = cleaned.where(F.col("DEWP") == SENTINELS["DEWP"]).select("src_year", "DEW").distinct().collect()
    for r in filled:
        assert r["DEW"] == means[r["src_year"]]["mean_DEWP"]
    assert cleaned.columns[:19] == CLEAN_COLUMNS


def test_max_wind_is_raw_unless_asked(spark, odd):
    weather = read_weather(spark, odd).where(F.col("MXSPD") == SENTINELS["MXSPD"])
    if weather.isEmpty():
        return
    assert clean_weather(weather).where(F.col("MXSPD") == SENTINELS["MXSPD"]).count() == weather.count()
    assert clean_weather(weather, impute_max_wind=True).where(F.col("MXSPD") == SENTINELS["MXSPD"]).count() == 0


def test_profile_law(spark, odd):
    prof = sentinel_profile(read_weather(spark, odd))
    assert prof.where(F.col("rows") != F.col("nulls") + F.col("sentinels") + F.col("valid")).count() == 0
    assert prof.select("column").distinct().count() == len(SENTINELS)
