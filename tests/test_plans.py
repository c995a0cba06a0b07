"""Physical-plan properties the queries rely on at scale."""

import re

from brisa.operators.cleaning import clean_weather
from brisa.plans import route_queries, text_queries, weather_reports
from brisa.sources.tables import read_weather


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan):
    return [line for line in plan.split("\n") if "Exchange" in line and "Broadcast" not in line]


def test_top_k_limits_each_task_before_the_shuffle(spark, sf_small):
    plan = _plan(weather_reports.hottest_days_top10(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_current_rows_scan_reads_only_needed_columns(spark, sf_small):
    df = weather_reports.heat_wave_runs(spark, sf_small)
    plan = _plan(df)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", _formatted(df))
    assert schemas and all(set(s.split(",")) == {"STNCDE:int", "YEARMODA:int", "TEMP:double", "ingested_at:timestamp"} for s in schemas)
    assert len(_exchanges(plan)) == 2


def _formatted(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_yearly_means_are_broadcast_after_a_size_check(spark, sf_small):
    plan = _plan(clean_weather(read_weather(spark, sf_small)))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_each_line_is_tokenised_once(spark, sf_small):
    for df in (
        text_queries.pair_counts(spark, sf_small),
        text_queries.token_counts(spark, sf_small),
        text_queries.pair_document_frequency(spark, sf_small),
    ):
        assert _plan(df).count("regexp_extract_all") == 1


def test_route_regexes_stay_out_of_the_scan(spark, sf_small):
    for df in (
        route_queries.reciprocal_routes(spark, sf_small),
        route_queries.top_routes_per_city(spark, sf_small),
        route_queries.route_departure_buckets(spark, sf_small),
    ):
        scans = [line for line in _plan(df).split("\n") if "FileScan" in line]
        assert scans and all("regexp_replace" not in line for line in scans)


def test_wet_spells_reuse_one_partitioning(spark, sf_small):
    plan = _plan(weather_reports.wet_spell_longest(spark, sf_small))
    assert len(_exchanges(plan)) == 2


def test_two_step_distinct_counts_shuffle_on_key_pairs_then_keys(spark, sf_small):
    plan = _plan(route_queries.route_arrival_counts(spark, sf_small))
    keys = [re.search(r"hashpartitioning\(([^)]*)\)", line) for line in _exchanges(plan)]
    parts = [k.group(1) for k in keys if k]
    assert any("arrival" in p and "departure" in p for p in parts)
    assert any("arrival" in p and "departure" not in p for p in parts)


def test_pair_document_frequency_shuffles_lines_instead_of_pairs(spark, sf_small):
    plan = _plan(text_queries.pair_document_frequency(spark, sf_small))
    keys = [re.search(r"hashpartitioning\(([^)]*)\)", line).group(1) for line in _exchanges(plan)]
    assert len(keys) == 2 and keys[0].startswith("pair#") and keys[1].startswith("doc_id#")
    assert "doc_id" not in keys[0]
