"""Column expressions that turn a line of text into scrubbed tokens and adjacent token pairs.

A line is upper-cased with full Unicode rules (so 'ß' becomes 'SS'), split on runs of space, tab, LF, CR and form
feed, and inside each piece every run of characters outside ASCII letters and digits becomes one space, without
trimming. A punctuation-only piece such as '-' therefore becomes the token ' '. Neighbouring tokens are joined
with no separator, so 'ab c' and 'a bc' both give the pair 'ABC'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate pieces of a line, and the pattern of one piece.
SEPARATORS = " \t\n\r\f"
PIECE_PATTERN = r"[^ \t\n\r\f]+"
NON_ALNUM_RUN = "[^a-zA-Z0-9]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scrub(c: str | Column) -> Column:
    """Replace each run of characters outside ASCII letters and digits by one space; no trim."""
    return F.regexp_replace(_col(c), NON_ALNUM_RUN, " ")


def tokens(c: str | Column) -> Column:
    """array<string> of the scrubbed, upper-cased tokens of a line, in line order."""
    pieces = F.regexp_extract_all(F.upper(_col(c)), F.lit(PIECE_PATTERN), 0)
    return F.transform(pieces, lambda t: scrub(t))


def adjacent_pairs(arr: str | Column, sep: str = "") -> Column:
    """array<string> of each token joined with the next one; n tokens give max(n - 1, 0) pairs.

    Pass a column reference to an already computed token array: the array is read several times.
    """
    arr = _col(arr)
    m = F.greatest(F.size(arr) - 1, F.lit(0))
    if sep:
        return F.zip_with(F.slice(arr, 1, m), F.slice(arr, 2, m), lambda a, b: F.concat(a, F.lit(sep), b))
    return F.zip_with(F.slice(arr, 1, m), F.slice(arr, 2, m), lambda a, b: F.concat(a, b))


def pair_total(n_tokens: str | Column) -> Column:
    """Number of adjacent pairs of a line with ``n_tokens`` tokens."""
    return F.greatest(_col(n_tokens) - 1, F.lit(0))


def distinct_marks(sorted_arr: str | Column) -> Column:
    """array<struct<token, first>> over a line's tokens already sorted (``array_sort``), with first = 1 on the
    first copy of each token.

    Sorting makes the per-line distinct count O(n log n) instead of O(n^2) for very long lines. Pass a column
    reference, not an expression: the array is read twice.
    """
    srt = _col(sorted_arr)
    prev = F.slice(F.concat(F.array(F.lit(None).cast("string")), srt), 1, F.size(srt))
    return F.zip_with(
        srt,
        prev,
        lambda x, p: F.struct(x.alias("token"), F.when(x.eqNullSafe(p), 0).otherwise(1).alias("first")),
    )


def trimmed_line(c: str | Column) -> Column:
    """The line without leading and trailing space, tab, CR and LF; inner spacing and case kept."""
    return F.regexp_replace(_col(c), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
