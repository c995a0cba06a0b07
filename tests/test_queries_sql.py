"""Every query that has reference SQL is compared with DuckDB on the odd tables (nulls, repeats, repeated keys)."""

import importlib
import inspect

import pytest

from oracle import assert_matches

MODULES = [
    "brisa.plans.weather_jobs",
    "brisa.plans.weather_reports",
    "brisa.plans.metric_queries",
    "brisa.plans.text_queries",
    "brisa.plans.route_queries",
    "brisa.plans.route_network",
    "brisa.plans.station_climate",
    "brisa.plans.upsert",
    "brisa.plans.history",
    "brisa.plans.search_index",
    "brisa.plans.model_queries",
]


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_") and attr.isupper():
                fn = attr[: -len("_SQL")].lower()
                target = getattr(mod, fn, None)
                if callable(target) and list(inspect.signature(target).parameters)[:2] == ["spark", "base_dir"]:
                    out.append((name, fn, attr))
    return out


@pytest.mark.parametrize("module,fn,sql", _pairs())
def test_matches_sql_on_odd_tables(spark, odd, module, fn, sql):
    mod = importlib.import_module(module)
    assert_matches(getattr(mod, fn)(spark, odd), getattr(mod, sql), odd)


def test_every_sql_module_has_pairs():
    assert len(_pairs()) >= 55
