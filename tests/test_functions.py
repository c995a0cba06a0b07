from pyspark.sql import functions as F

from brisa.functions import routes as R
from brisa.functions import text as X
from brisa.functions import weather as W


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_tokens_and_pairs_golden(spark):
    # Made-up text lines for the test.
    cases = {
        "the cat the cat": {"THECAT": 2, "CATTHE": 1},
        "Hello, world!": {"HELLO WORLD ": 1},
        "a - b": {"A ": 1, " B": 1},
        "don't stop": {"DON TSTOP": 1},
        "straße café": {"STRASSECAF ": 1},
        "solo": {},
        "": {},
        "  \t\r\n ": {},
    }
    for line, want in cases.items():
        pairs = _one(spark, line, X.adjacent_pairs(X.tokens("v")))
        got = {}
        for p in pairs:
            got[p] = got.get(p, 0) + 1
        assert got == want, line


def test_pairs_never_cross_lines_and_keys_collide(spark):
    df = spark.createDataFrame([("ab c",), ("a bc",)], "v string")
    got = df.select(F.explode(X.adjacent_pairs(X.tokens("v"))).alias("p")).groupBy("p").count().collect()
    assert [(r["p"], r["count"]) for r in got] == [("ABC", 2)]


def test_tokens_split_on_all_five_separators(spark):
    assert _one(spark, "a\tb\nc\rd\fe f", X.tokens("v")) == ["A", "B", "C", "D", "E", "F"]


def test_distinct_marks_flags_first_copy(spark):
    def marks(line):
        df = spark.createDataFrame([(line,)], "v string").select(F.array_sort(X.tokens("v")).alias("s"))
        return df.select(X.distinct_marks("s").alias("m")).first()["m"]

    got = marks("b a b c a b")
    assert [(m["token"], m["first"]) for m in got] == [("A", 1), ("A", 0), ("B", 1), ("B", 0), ("B", 0), ("C", 1)]
    assert marks("") == []


def test_route_city_hash_bucket_golden(spark):
    # Made-up route lines for the test.
    cases = [
        ("New York, Miami", "NewYork", 957858382, 1),
        ("New York,Miami", "NewYork", 957858382, 1),
        ("Miami, Boston", "Miami", 102965024, 2),
        ("Seattle, Miami", "Seattle", 1080900999, 0),
        ("Denver, Miami", "Denver", -1364012073, 0),
        ("Boston, Miami", "Boston", -1411887826, 8),
        (",Miami", "", 1, 1),
        ("no comma", None, None, None),
        ("", None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "line string")
    city = R.departure_city("line")
    rows = df.select("line", city.alias("c"), R.city_hash(city).alias("h"), R.bucket_of(city).alias("b")).collect()
    got = {r["line"]: (r["c"], r["h"], r["b"]) for r in rows}
    for line, c, h, b in cases:
        assert got[line] == (c, h, b), line


def test_city_keeps_case_and_drops_non_ascii(spark):
    assert _one(spark, "Köln-Süd, X", R.departure_city("v")) == "KlnSd"
    assert _one(spark, "AB, X", R.departure_city("v")) != _one(spark, "Ab, X", R.departure_city("v"))


def test_normalised_route_merges_variants(spark):
    # Made-up spellings of one route for the test.
    variants = ["A,B", " A , B ", "A, B, X1", "a,b\t", "A  ,  B", "  a   ,b,c,d"]
    df = spark.createDataFrame([(v,) for v in variants], "line string")
    got = {(r["r"]["departure"], r["r"]["arrival"]) for r in df.select(R.route_parts("line").alias("r")).collect()}
    assert got == {("a", "b")}
    assert _one(spark, "New   York , Los  Angeles", R.route_parts("v"))["departure"] == "new york"


def test_rejection_reasons(spark):
    cases = {"": "blank", "   \t": "blank", "A to B": "no_comma", ",B": "empty_city", "A,  ": "empty_city", "A,B": None}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r["line"]: r["why"] for r in df.select("line", R.rejection_reason("line").alias("why")).collect()}
    assert got == cases


def test_yearmoda_dates(spark):
    import datetime as dt

    cases = {
        20140228: dt.date(2014, 2, 28),
        20120229: dt.date(2012, 2, 29),
        20130229: None,
        20140230: None,
        20141301: None,
        20140100: None,
        2014011: None,
        -20140101: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "YEARMODA int")
    got = {r["YEARMODA"]: r["d"] for r in df.select("YEARMODA", W.yearmoda_date("YEARMODA").alias("d")).collect()}
    assert got == cases
    inside = {r["YEARMODA"]: r["p"] for r in spark.createDataFrame([(20081231,), (20090101,), (20181231,), (20190101,)], "YEARMODA int").select("YEARMODA", W.in_period("YEARMODA").alias("p")).collect()}
    assert inside == {20081231: False, 20090101: True, 20181231: True, 20190101: False}


def test_numeric_reads_malformed_text_as_null(spark):
    assert _one(spark, "0.12G", W.numeric("v")) is None
    assert _one(spark, "100.1", W.numeric("v")) == 100.1
