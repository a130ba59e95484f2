"""Column expressions that read the loosely typed review fields.

Every function returns a native Spark ``Column`` so the parsing stays inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed vote pair: two non-negative integers in square brackets,
# separated by a comma, with optional blanks around each number ("[2, 3]", "[2,3]").
VOTE_PAIR_PATTERN = r"^\[[ \t]*([0-9]+)[ \t]*,[ \t]*([0-9]+)[ \t]*\]\z"

# The review year is read from the last four characters of the date text.
YEAR_PATTERN = r"^[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present_rating(overall: str | Column = "overall") -> Column:
    """The rating when it is neither NULL nor NaN, else NULL."""
    return F.nanvl(_col(overall), F.lit(None).cast("double"))


def is_present(value: str | Column) -> Column:
    """True when a double is neither NULL nor NaN."""
    c = _col(value)
    return c.isNotNull() & ~F.isnan(c)


def vote_pair_ok(helpful: str | Column = "helpful") -> Column:
    """True when the vote text is a well-formed pair whose numbers fit a bigint."""
    return helpful_votes(helpful).isNotNull()


def _vote_part(helpful: Column, index: int) -> Column:
    return F.regexp_extract(helpful, VOTE_PAIR_PATTERN, index).try_cast("bigint")


def helpful_votes(helpful: str | Column = "helpful") -> Column:
    """Helpful votes from text such as ``[2, 3]``; NULL for anything else."""
    h = _col(helpful)
    first, second = _vote_part(h, 1), _vote_part(h, 2)
    return F.when(h.rlike(VOTE_PAIR_PATTERN) & first.isNotNull() & second.isNotNull(), first)


def total_votes(helpful: str | Column = "helpful") -> Column:
    """Total votes from text such as ``[2, 3]``; NULL for anything else."""
    h = _col(helpful)
    first, second = _vote_part(h, 1), _vote_part(h, 2)
    return F.when(h.rlike(VOTE_PAIR_PATTERN) & first.isNotNull() & second.isNotNull(), second)


def review_year(review_time: str | Column = "reviewTime") -> Column:
    """Last four characters of the date text as an integer when they are digits."""
    tail = F.right(_col(review_time), F.lit(4))
    return F.when(tail.rlike(YEAR_PATTERN), tail.cast("int"))


def year_readable(review_time: str | Column = "reviewTime") -> Column:
    """True when the last four characters of the date text are digits."""
    return F.right(_col(review_time), F.lit(4)).rlike(YEAR_PATTERN)


def _readable_seconds(unix_time: str | Column) -> Column:
    """Epoch seconds within the years 1 to 9999, else NULL."""
    seconds = F.nanvl(_col(unix_time), F.lit(None).cast("double"))
    return F.when(seconds.between(-62_135_596_800, 253_402_300_799), seconds)


def review_ts(unix_time: str | Column = "unixReviewTime") -> Column:
    """Epoch seconds as a timestamp; NULL for NULL, NaN and times beyond the calendar."""
    return F.timestamp_seconds(_readable_seconds(unix_time))


def review_date(unix_time: str | Column = "unixReviewTime") -> Column:
    """UTC calendar day of the epoch seconds, independent of the session time zone."""
    seconds = _readable_seconds(unix_time)
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
