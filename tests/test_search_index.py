"""The search index against SQL, and searches against a plain scan of the lines."""

import pytest

from brisa.plans import search_index
from brisa.session import fresh_dir
from oracle import assert_matches

LINES = [  # made-up lines
    (1, 10, "Straße, ÉCLAIR & co"), (2, 10, "straße again; 中文 42"), (3, 20, "STRASSE éclair"), (4, 30, ""), (5, 30, "... -"), (6, 20, "co\tco co"),
]


@pytest.fixture(scope="module")
def index(spark):
    path = fresh_dir(spark, "test-index")
    search_index.write_index(spark.createDataFrame(LINES, "line_id long, doc_id long, value string"), path)
    return path


def test_index_matches_sql(spark, sf_small):
    assert_matches(search_index.text_search_index(spark, sf_small), search_index.TEXT_SEARCH_INDEX_SQL, sf_small)


def test_places(spark, index):
    rows = {(r.word, r.doc_id): (r.n, r.line_ids) for r in search_index.read_index(spark, index).collect()}
    assert rows["STRASSE", 10] == (2, [1, 2]) and rows["CO", 20] == (3, [6]) and rows["中文", 10] == (1, [2])
    assert len(rows) == 9


@pytest.mark.parametrize("text,found", [("strasse", [10, 20]), ("Co éclair", [20, 10]), ("42 co co", [10]), ("42 nowhere", []), ("-", [])])
def test_search(spark, index, text, found):
    assert [r.doc_id for r in search_index.search(spark, index, text).collect()] == found


def test_a_lookup_reads_one_folder(spark, index):
    plan = search_index.search(spark, index, "strasse")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(folder" in plan or "PartitionFilters: [(folder" in plan or "PartitionFilters: [folder" in plan
    assert "EqualTo(word,STRASSE)" in plan or "In(word, [STRASSE])" in plan


def test_no_lines(spark):
    path = fresh_dir(spark, "test-index")
    search_index.write_index(spark.createDataFrame([], "line_id long, doc_id long, value string"), path)
    assert search_index.search(spark, path, "word").isEmpty()
