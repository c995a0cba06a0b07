"""Sentinel handling: per-file means of valid values, imputation, the cleaned 19-column layout and a quality profile.

Means are computed per yearly file (``src_year``) in one grouped aggregate for all columns and all years, then
attached to the rows with a size-checked broadcast join; no mean travels through the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.functions.weather import IMPUTED_NAMES, SENTINELS, valid
from brisa.operators.joins import checked_join

# Columns whose sentinel codes the cleaner replaces; MXSPD and SNDP stay raw in the cleaned layout.
CLEANED_SOURCES = ["DEWP", "SLP", "STP", "VISIB", "WDSP", "GUST", "MAX", "MIN", "PRCP"]

# The cleaned layout, in order.
CLEAN_COLUMNS = [
    "STNCDE", "YEARMODA", "TEMP", "DEW", "SLVP", "STAP", "VISB", "WINDSPD", "MXSPD", "GUSTSPD",
    "MINIMUM", "MAXIMUM", "PRCPN", "F", "R", "S", "H", "Th", "To",
]

TEST_YEAR = 2018


def valid_means(
    df: DataFrame,
    sentinels: Mapping[str, float] = SENTINELS,
    by: str | Sequence[str] = "src_year",
    prefix: str = "mean_",
) -> DataFrame:
    """Mean of each column's values that are neither null nor its sentinel, per group; null when none is valid."""
    by = [by] if isinstance(by, str) else list(by)
    aggs = [F.avg(valid(c, s)).alias(f"{prefix}{c}") for c, s in sentinels.items()]
    return df.groupBy(*by).agg(*aggs)


def impute_sentinels(
    df: DataFrame,
    sentinels: Mapping[str, float] = SENTINELS,
    names: Mapping[str, str] = IMPUTED_NAMES,
    by: str = "src_year",
    means: DataFrame | None = None,
) -> DataFrame:
    """Add, for each sentinel column, a renamed copy with the sentinel replaced by its group's mean.

    Comparison with the sentinel is numeric; nulls stay null; a group without a valid value gives null.
    """
    if means is None:
        means = valid_means(df, sentinels, by, prefix="_mean_")
    else:
        means = means.select(by, *[F.col(f"mean_{c}").alias(f"_mean_{c}") for c in sentinels])
    joined = checked_join(df, means, on=by, how="left")
    filled = {
        names[c]: F.when(F.col(c) == F.lit(s), F.col(f"_mean_{c}")).otherwise(F.col(c)) for c, s in sentinels.items()
    }
    return joined.withColumns(filled).drop(*[f"_mean_{c}" for c in sentinels])


def clean_weather(
    weather: DataFrame, impute_max_wind: bool = False, test_year: int = TEST_YEAR, keep: Sequence[str] = ()
) -> DataFrame:
    """Impute each yearly file with its own means and project the 19 cleaned columns plus ``split``.

    ``split`` is 'test' for ``test_year`` and 'train' otherwise. MXSPD is copied raw unless ``impute_max_wind``.
    ``keep`` names input columns (such as ``src_year``) to carry after ``split``.
    """
    sources = CLEANED_SOURCES + (["MXSPD"] if impute_max_wind else [])
    sentinels = {c: SENTINELS[c] for c in sources}
    imputed = impute_sentinels(weather, sentinels, {c: IMPUTED_NAMES[c] for c in sources})
    cols = [F.col("MAXSPD").alias("MXSPD") if (c == "MXSPD" and impute_max_wind) else F.col(c) for c in CLEAN_COLUMNS]
    split = F.when(F.col("src_year") == F.lit(test_year), F.lit("test")).otherwise(F.lit("train")).alias("split")
    return imputed.select(*cols, split, *keep)


def split_by_year(df: DataFrame, test_year: int = TEST_YEAR, column: str = "src_year") -> tuple[DataFrame, DataFrame]:
    """Time holdout: rows before ``test_year`` train, rows of ``test_year`` test."""
    return df.where(F.col(column) < test_year), df.where(F.col(column) == test_year)


def sentinel_profile(df: DataFrame, sentinels: Mapping[str, float] = SENTINELS, by: str = "src_year") -> DataFrame:
    """Per group and column: rows, nulls, sentinel codes, valid values and the valid share.

    One grouped aggregate counts everything; the wide result is then unpivoted to one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c, s in sentinels.items():
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        aggs.append(F.count_if(F.col(c) == F.lit(s)).alias(f"{c}__sentinels"))
    wide = df.groupBy(by).agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(f"{c}__nulls").alias("nulls"), F.col(f"{c}__sentinels").alias("sentinels"))
            for c in sentinels
        ]
    )
    long = wide.select(by, "rows", F.inline(entries))
    return long.select(
        by,
        "column",
        "rows",
        "nulls",
        "sentinels",
        (F.col("rows") - F.col("nulls") - F.col("sentinels")).alias("valid"),
        ((F.col("rows") - F.col("nulls") - F.col("sentinels")) / F.col("rows")).alias("valid_share"),
    )
