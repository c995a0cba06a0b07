"""Column expressions for route lines shaped '<departure>,<rest>'.

Two readings of a line are used:

* the routing city: delete every character outside ASCII letters, digits and the comma, then take the text before
  the first comma (case kept); its bucket is a 32-bit polynomial string hash modulo the bucket count;
* the normalised route: departure = text before the first comma, arrival = text up to the next comma; both with
  white space runs collapsed to one space, trimmed and lower-cased, so spelling variants of a route merge.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default number of route output buckets.
BUCKETS = 9

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def departure_city(c: str | Column) -> Column:
    """ASCII letters and digits of the text before the first comma; null when the line has no comma left."""
    kept = F.regexp_replace(_col(c), "[^a-zA-Z0-9,]", "")
    return F.when(F.instr(kept, ",") > 0, F.substring_index(kept, ",", 1))


def city_hash(c: str | Column) -> Column:
    """Signed 32-bit hash: h = 1, then h = 31*h + code of each character, wrapping at 32 bits.

    The fold runs in bigint modulo 2^32 so that it never overflows, and is turned signed at the end.
    """
    chars = F.filter(F.split(_col(c), ""), lambda x: x != F.lit(""))
    folded = F.aggregate(
        chars,
        F.lit(1).cast("bigint"),
        lambda h, ch: (h * F.lit(31) + F.ascii(ch).cast("bigint")) % F.lit(_TWO_32),
    )
    # Shift into the signed range with one reference to the fold, so it is computed once.
    return ((folded + F.lit(_TWO_31)) % F.lit(_TWO_32) - F.lit(_TWO_31)).cast("int")


def bucket_of(c: str | Column, n: int = BUCKETS) -> Column:
    """Bucket 0..n-1 of a routing city, null for a null city."""
    c = _col(c)
    return F.when(c.isNotNull(), F.pmod(city_hash(c), F.lit(n)))


def normalise_place(c: str | Column) -> Column:
    """A city name with white space runs collapsed to one space, trimmed and lower-cased (Unicode rules)."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def route_fields(c: str | Column) -> Column:
    """array<string> of the text before the first comma, and up to the next comma when there is one."""
    return F.slice(F.split(_col(c), ",", 3), 1, 2)


def route_parts(c: str | Column) -> Column:
    """struct<departure, arrival> of a line's normalised route, or null when it has none."""
    c = _col(c)
    parts = F.split(c, ",", 3)
    dep = normalise_place(parts.getItem(0))
    arr = normalise_place(F.element_at(parts, 2))
    ok = (F.instr(c, ",") > 0) & (F.length(dep) > 0) & (F.length(arr) > 0)
    return F.when(ok, F.struct(dep.alias("departure"), arr.alias("arrival")))


def rejection_reason(c: str | Column) -> Column:
    """Why a line has no normalised route ('blank', 'no_comma' or 'empty_city'), or null when it has one."""
    c = _col(c)
    return (
        F.when(F.length(F.trim(F.regexp_replace(c, r"\s+", " "))) == 0, F.lit("blank"))
        .when(F.instr(c, ",") == 0, F.lit("no_comma"))
        .when(route_parts(c).isNull(), F.lit("empty_city"))
    )
