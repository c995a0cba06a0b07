"""Column expressions for weather records: sentinel codes, day numbers and numeric parsing."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value codes of the sentinel-coded weather columns, as delivered in the raw files.
SENTINELS = {
    "DEWP": 9999.9,
    "SLP": 9999.9,
    "STP": 9999.9,
    "VISIB": 999.9,
    "WDSP": 999.9,
    "MXSPD": 999.9,
    "GUST": 999.9,
    "MAX": 9999.9,
    "MIN": 9999.9,
    "PRCP": 99.99,
    "SNDP": 999.9,
}

# Names given to the imputed copies of the raw columns in the cleaned layout.
IMPUTED_NAMES = {
    "DEWP": "DEW",
    "SLP": "SLVP",
    "STP": "STAP",
    "VISIB": "VISB",
    "WDSP": "WINDSPD",
    "GUST": "GUSTSPD",
    "MAX": "MAXIMUM",
    "MIN": "MINIMUM",
    "PRCP": "PRCPN",
    "MXSPD": "MAXSPD",
    "SNDP": "SWNDP",
}

# First and last day of the observation period.
PERIOD_START = _dt.date(2009, 1, 1)
PERIOD_END = _dt.date(2018, 12, 31)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid(c: str | Column, sentinel: float) -> Column:
    """The value when it is neither null nor the sentinel code, else null."""
    c = _col(c)
    return F.when(c != F.lit(sentinel), c)


def is_measured(c: str | Column, sentinel: float) -> Column:
    """True when the value is present and not the sentinel code; never null."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(sentinel))


def yearmoda_date(c: str | Column = "YEARMODA") -> Column:
    """The calendar date a yyyyMMdd integer denotes, or null when it is not a real date."""
    c = _col(c)
    year = F.floor(c / 10000).cast("int")
    month = (F.floor(c / 100) % 100).cast("int")
    day = (c % 100).cast("int")
    first = F.when((c > 0) & year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1)))
    return F.when((day >= 1) & (day <= F.dayofmonth(F.last_day(first))), F.date_add(first, day - 1))


def period_date(c: str | Column = "YEARMODA") -> Column:
    """Like :func:`yearmoda_date`, but null outside the observation period."""
    d = yearmoda_date(c)
    return F.when(d.between(F.lit(PERIOD_START), F.lit(PERIOD_END)), d)


def in_period(c: str | Column = "YEARMODA") -> Column:
    """True when a yyyyMMdd integer is a real date inside the observation period; never null."""
    return F.coalesce(period_date(c).isNotNull(), F.lit(False))


def numeric(c: str | Column) -> Column:
    """Read a text measure as a double; malformed text gives null instead of an error."""
    return _col(c).try_cast("double")


def utc_date(time: Column) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))
