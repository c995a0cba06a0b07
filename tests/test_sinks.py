import glob
import os
import tempfile

from pyspark.sql import functions as F

from brisa.plans import route_queries, text_queries, weather_jobs
from brisa.sources import files, sinks


def _scratch():
    return tempfile.mkdtemp(prefix="brisa-test-")


def _part_lines(folder):
    out = []
    for path in sorted(glob.glob(f"{folder}/part-*")):
        with open(path, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_csv_round_trip_and_scans(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame(
        [(1, "010000", 0.25), (2, None, 99.99), (3, "", None)], "STNCDE int, FRSHTT string, PRCP double"
    )
    out = _scratch() + "/csv"
    sinks.write_csv(df, out, single_file=True)
    assert len(glob.glob(f"{out}/part-*")) == 1
    as_text = files.read_csv(spark, out, options=sinks.CSV_OPTIONS)
    assert dict(as_text.dtypes)["STNCDE"] == "string"
    assert as_text.where(F.col("FRSHTT") == "010000").count() == 1
    typed = files.read_csv(spark, out, schema="STNCDE int, FRSHTT string, PRCP double", options=sinks.CSV_OPTIONS)
    assert sorted(typed.collect()) == sorted(df.collect())


def test_read_years_tags_each_file(spark):
    root = _scratch()
    for year in (2014, 2015, 2016):
        spark.createDataFrame([(year, 1.0)], "y int, v double").write.option("header", True).csv(f"{root}/{year}.csv")
    stacked = files.read_years(spark, root + "/{year}.csv", 2014, 2016, schema="y int, v double")
    assert stacked.where(F.col("y") != F.col("src_year")).count() == 0
    assert stacked.count() == 3


def test_read_lines(spark):
    root = _scratch()
    with open(f"{root}/a.txt", "w", encoding="utf-8") as fh:
        fh.write("one two\n\nthree\n")
    assert [r["value"] for r in files.read_lines(spark, f"{root}/a.txt").collect()] == ["one two", "", "three"]


def test_year_outputs_are_sorted_per_year(spark, sf_mid):
    out = _scratch() + "/hot"
    weather_jobs.hot_days_job(spark, sf_mid, out)
    years = sorted(os.listdir(out))
    assert [y for y in years if y.startswith("src_year=")] == [f"src_year={y}" for y in range(2014, 2019)]
    for y in range(2014, 2019):
        rows = [line.split(",") for line in _part_lines_csv(f"{out}/src_year={y}")]
        assert rows
        keys = [(int(r[1]), int(r[0])) for r in rows]
        assert keys == sorted(keys)


def _part_lines_csv(folder):
    lines = []
    for path in sorted(glob.glob(f"{folder}/part-*")):
        with open(path, encoding="utf-8") as fh:
            body = fh.read().split("\n")[1:-1]
        lines.extend(body)
    return lines


def test_pair_count_text_is_sorted_and_complete(spark, sf_small):
    out = _scratch() + "/pairs"
    counts = text_queries.pair_count_job(spark, sf_small, out)
    lines = _part_lines(f"{out}/text")
    keys = [line.rsplit("\t", 1)[0] for line in lines]
    assert [k.encode() for k in keys] == sorted(k.encode() for k in keys)
    assert len(lines) == counts.count()
    assert sum(int(line.rsplit("\t", 1)[1]) for line in lines) == counts.agg(F.sum("n")).first()[0]


def test_route_buckets_each_hold_one_city_set(spark, sf_small):
    out = _scratch() + "/routes"
    counts = route_queries.route_count_job(spark, sf_small, out)
    buckets = sorted(d for d in os.listdir(f"{out}/text/buckets") if d.startswith("bucket="))
    assert buckets and all(0 <= int(b.split("=")[1]) <= 8 for b in buckets)
    routed = sum(len(_part_lines(f"{out}/text/buckets/{b}")) for b in buckets)
    unrouted = len(_part_lines(f"{out}/text/unrouted"))
    assert routed + unrouted == counts.count()
    per_city = counts.where(F.col("city").isNotNull()).groupBy("city").agg(F.countDistinct("bucket").alias("b"))
    assert per_city.where(F.col("b") != 1).count() == 0
    assert counts.agg(F.sum("n")).first()[0] == spark.read.parquet(f"{sf_small}/route_lines.parquet").count()
    for b in buckets:
        keys = [line.rsplit("\t", 1)[0].encode() for line in _part_lines(f"{out}/text/buckets/{b}")]
        assert keys == sorted(keys)


def test_curve_sink(spark):
    out = _scratch() + "/curve"
    df = spark.createDataFrame([(1, 0.0, 0.5), (0, 0.0, 0.0), (2, 1.0, 1.0)], "point int, fpr double, tpr double")
    sinks.write_curve(df, out)
    assert _part_lines(out) == ["(0.0,0.0)", "(0.0,0.5)", "(1.0,1.0)"]


def test_clean_job_without_test_year(spark, sf_small):
    from brisa.plans.weather_jobs import CLEAN_SCHEMA, weather_clean_job

    # Input without the 2018 file, written to a scratch table folder.
    base = _scratch()
    spark.read.parquet(f"{sf_small}/weather_raw.parquet").where(F.col("src_year") < 2018).write.parquet(
        f"{base}/weather_raw.parquet"
    )
    out = weather_clean_job(spark, base, _scratch() + "/clean")
    assert out.where(F.col("split") == "test").count() == 0
    assert out.count() > 0 and out.columns == [f.name for f in CLEAN_SCHEMA.fields] + ["split"]


def test_bucket_skew_report_accounts_for_every_routed_line(spark, sf_small):
    report = route_queries.route_bucket_skew_split(spark, sf_small).collect()
    counts = route_queries.route_counts(spark, sf_small)
    routed = counts.where(F.col("bucket").isNotNull()).groupBy("bucket").count().collect()
    assert {r["bucket"]: r["lines"] for r in report} == {r["bucket"]: r["count"] for r in routed}
    assert all(r["max_file_lines"] <= r["lines"] and r["files"] >= 1 for r in report)


def test_new_input_gets_new_tables_in_the_same_folder(spark, sf_small, odd):
    from brisa.plans import route_queries, weather_jobs
    from brisa.session import fresh_dir

    for job in (weather_jobs.weather_ingest_validate, route_queries.route_line_validation):
        out = fresh_dir(spark, "same-folder")
        first, second, again = (job(spark, base, out) for base in (odd, sf_small, odd))
        assert first.count() != second.count()
        assert sorted(first.inputFiles()) == sorted(again.inputFiles()) != sorted(second.inputFiles())
