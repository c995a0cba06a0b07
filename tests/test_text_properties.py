"""Tokens and pairs against a plain-Python version of the same rules, over generated lines."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brisa.functions.text import adjacent_pairs, tokens

# Letters, digits, the five separators, punctuation and a few non-ASCII letters (accents, sharp s, Greek, CJK).
ALPHABET = "abcXYZ019 \t\n\r\f-.,'()%—éüßΩλ空雨"


def _tokens(line: str) -> list[str]:
    return [re.sub(r"[^a-zA-Z0-9]+", " ", piece) for piece in re.findall(r"[^ \t\n\r\f]+", line.upper())]


def _pairs(line: str) -> list[str]:
    t = _tokens(line)
    return [a + b for a, b in zip(t, t[1:])]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=40))
def test_tokens_and_pairs_match_plain_python(spark, lines):
    # Generated text, made up for the test.
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, value string")
    got = df.select("i", tokens("value").alias("t")).select("i", "t", adjacent_pairs("t").alias("p")).collect()
    for row in got:
        line = lines[row["i"]]
        assert row["t"] == _tokens(line), line
        assert row["p"] == _pairs(line), line


def test_pair_total_law(spark, sf_small):
    text = spark.read.parquet(f"{sf_small}/text_lines.parquet")
    t = text.select(tokens("value").alias("t"))
    law = t.agg(F.sum(F.greatest(F.size("t") - 1, F.lit(0)))).first()[0]
    pairs = t.select(F.explode(adjacent_pairs("t"))).count()
    assert pairs == law
