"""Quality rules for texts: fixed limits, and robust outliers among texts of the same language and source.

Four statistics of each text are transformed to roughly normal scales. For every language and source, the minimum
covariance determinant gives a centre and covariance that outliers can't shift: starting from medians, the three quarters
of the texts nearest to the centre are taken, centre and covariance are computed anew from them, and so on. A text is
rejected when its Mahalanobis distance to its group is beyond a limit. All steps are DataFrame operations on a small
table of statistics; groups only ever meet in aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.llm.storage import stored
from brisa.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
NEAREST = 0.75  # share of a group that centre and covariance are computed from
STEPS = 4
LEAST_ROWS = 100  # smaller groups of a language are judged together
LIMIT = 6.5  # Mahalanobis distance
MOST_BROADCAST = 50_000  # groups; a row of their table takes about 200 bytes
# Statistics and the standard deviation that each has at least; most texts have no repeats or symbols at all. In a group
# without any, LIMIT lies at 4% symbols, 42% repeated lines and 27% repeated words (squares of the limit's root shares).
STATISTICS = {"word_length": 0.08, "symbol_share": 0.03, "line_repeats": 0.1, "word_repeats": 0.08}


def nested(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of REPEAT_WINDOW words that occur twice or more in the text."""
    n = REPEAT_WINDOW
    hashes = F.when(F.size(words) > n, F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.xxhash64(F.slice(words, i, n))))

    def covered(windows: Column) -> Column:
        sorted_windows = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            near = lambda x, j, k: F.coalesce(F.get(s, j + k)["h"] == x["h"], F.lit(False))
            twice = F.filter(F.transform(s, lambda x, j: F.when(near(x, j, -1) | near(x, j, 1), x["i"])), lambda i: i.isNotNull())
            start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
            add = lambda a, i: F.struct((a["n"] + i + n - F.greatest(a["end"], i)).alias("n"), (i + n).alias("end"))
            return F.aggregate(F.array_sort(twice), start, add, lambda a: a["n"])

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(nested(sorted_windows, places))

    return F.coalesce(nested(hashes, covered), F.lit(0))


def text_statistics(text: Column) -> Column:
    """Word, character, symbol and repeat counts of a text as a struct; all 0 for a null text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    return F.struct(
        nested(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        nested(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeats"))).alias("l"),
    )


def triangle(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]


def distance(x: list[Column], group: Column) -> Column:
    """Squared Mahalanobis distance to a group with ``centre`` and the rows of its covariance's Cholesky factor."""
    solved: list[Column] = []
    for i in range(len(x)):
        rest = reduce(lambda a, j: a - group[f"c{i}{j}"] * solved[j], range(i), x[i] - group[f"m{i}"])
        solved.append(rest / group[f"c{i}{i}"])
    return reduce(lambda a, b: a + b, (y * y for y in solved))


def factored(groups: DataFrame, floors: list[float]) -> DataFrame:
    """Replaces covariances v00, v10, v11, ... by the Cholesky factor c00, c10, ...; each variance first grows by its floor."""
    for i, j in triangle(len(floors)):
        value = F.coalesce(F.col(f"v{i}{j}"), F.lit(0.0)) + (floors[i] ** 2 if i == j else 0.0)
        value = reduce(lambda a, k: a - F.col(f"c{i}{k}") * F.col(f"c{j}{k}"), range(j), value)
        groups = groups.withColumn(f"c{i}{j}", F.sqrt(F.greatest(value, F.lit(1e-12))) if i == j else value / F.col(f"c{j}{j}"))
    return groups.drop(*(f"v{i}{j}" for i, j in triangle(len(floors))))


def with_group(rows: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` joined with a stored table of one row per ``group``; it is broadcast unless there are very many groups."""
    return rows.join(F.broadcast(groups) if groups.count() <= MOST_BROADCAST else groups, "group", how)


def robust_groups(rows: DataFrame, floors: list[float]) -> DataFrame:
    """Centre and covariance factor (struct ``fit``) of each ``group`` of ``rows``, which have statistics x0, x1, ..."""
    size = len(floors)
    x = [F.col(f"x{i}") for i in range(size)]
    middles = rows.groupBy("group").agg(*(F.percentile_approx(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(f"q{i}") for i, c in enumerate(x)))
    spread = {f"v{i}{j}": ((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35) ** 2 if i == j else F.lit(0.0) for i, j in triangle(size)}
    fits = factored(middles.select("group", *(F.col(f"q{i}")[1].alias(f"m{i}") for i in range(size)), *(v.alias(k) for k, v in spread.items())), floors)
    for _ in range(STEPS):
        fits = stored(fits.select("group", F.struct(*(c for c in fits.columns if c != "group")).alias("fit")), "robust-fit")
        near = with_group(rows, fits).withColumn("distance", distance(x, F.col("fit"))).drop("fit")
        bound = stored(near.groupBy("group").agg(F.percentile_approx("distance", NEAREST, 1000).alias("bound")), "robust-bound")
        near = with_group(near, bound).where("distance <= bound")
        covariances = (F.covar_pop(x[i], x[j]).alias(f"v{i}{j}") for i, j in triangle(size))
        fits = factored(near.groupBy("group").agg(*(F.avg(c).alias(f"m{i}") for i, c in enumerate(x)), *covariances), floors)
    return stored(fits.select("group", F.struct(*(c for c in fits.columns if c != "group")).alias("fit")), "robust-fit")


def judged(docs: DataFrame, limit: float = LIMIT, name: str = "quality") -> DataFrame:
    """``doc_id`` and the struct ``name`` for each row of ``docs``: its statistics, ``base_failed``, ``distance``, ``kept``.

    Fixed limits: at least 20 words, and at most 30% of them in repeated windows of eight words. Texts that pass are
    compared with those of their language and source; nulls form groups too, and small groups of a language are judged
    together. A null or empty text fails. Repeated rows each count.
    """
    lang, source = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("lang", "source"))
    rows = docs.select("doc_id", lang.alias("lang"), source.alias("source"), text_statistics(F.col("text")).alias("s"))
    rows = rows.select("doc_id", "lang", "source", "s.w.*", "s.word_chars", "s.n_symbols", F.col("s.l.repeats").alias("n_dup_lines"), F.col("s.l.n").alias("n_lines"))
    words, failed = F.greatest("n_words", F.lit(1)), (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    statistics = {
        "word_length": F.log(F.greatest("word_chars", F.lit(1)) / words),
        "symbol_share": F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        "line_repeats": F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
        "word_repeats": F.sqrt(F.col("n_repeat_words") / words),
    }
    rows = rows.withColumn("base_failed", failed).withColumns({f"x{i}": statistics[s] for i, s in enumerate(STATISTICS)})
    rows = stored(rows, "text-statistics")
    sizes = stored(rows.where("not base_failed").groupBy("lang", "source").agg(F.count("*").alias("rows")), "group-sizes")
    group = F.when(F.col("rows") >= LEAST_ROWS, F.struct("lang", F.col("source"))).otherwise(F.struct("lang", F.lit(None).cast("string").alias("source")))
    rows = rows.join(sizes, ["lang", "source"], "left").withColumn("group", F.xxhash64(group["lang"], group["source"], group["source"].isNull()))

    x, floors = [F.col(f"x{i}") for i in range(len(STATISTICS))], list(STATISTICS.values())
    fits = robust_groups(rows.where("not base_failed").select("group", *x), floors)
    rows = with_group(rows, fits, "left").withColumn("distance", F.sqrt(distance(x, F.col("fit"))))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit)
    facts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance"]
    return rows.select("doc_id", F.struct(*facts, kept.alias("kept")).alias(name))


def ruled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics of all documents, the fixed limits, and which documents are kept."""
    rows = judged(read_table(spark, tables, "documents"))
    return rows.select("doc_id", *(f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")))
