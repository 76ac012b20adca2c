"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark's own functions, so the
logic stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale: half stars from 0.5 to 5.0.
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# A catalogue title ends in " (YYYY)": any text, one blank, then digits, blanks
# or '-' in parentheses at the very end.  The name part is greedy, so the last
# parenthesised group is the year.  (?s) lets the name hold line breaks and \z
# anchors at the true end of the string.
TITLE_YEAR_PATTERN = r"(?s)^(.*) \(([0-9 \-]*)\)\z"


def col_or_name(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(rating="rating") -> Column:
    """True for a half-star value in 0.5..5; NULL and anything else is False."""
    r = col_or_name(rating)
    return F.coalesce(r.isin(VALID_RATINGS), F.lit(False))


def title_matches(title="title") -> Column:
    return F.coalesce(col_or_name(title).rlike(TITLE_YEAR_PATTERN), F.lit(False))


def title_name(title="title") -> Column:
    """The title without its year, or NULL when the title has no year group."""
    t = col_or_name(title)
    return F.when(title_matches(t), F.regexp_extract(t, TITLE_YEAR_PATTERN, 1))


def title_year_group(title="title") -> Column:
    t = col_or_name(title)
    return F.when(title_matches(t), F.regexp_extract(t, TITLE_YEAR_PATTERN, 2))


def title_year(title="title") -> Column:
    """The year group as INT when it holds only digits, else NULL."""
    g = title_year_group(title)
    return F.when(g.rlike(r"^[0-9]+$"), g.try_cast("int"))


def calendar_year(epoch_seconds="timestamp") -> Column:
    """UTC calendar year of epoch seconds, independent of the session time zone.

    The calendar repeats every 400 years (146,097 days), so any BIGINT has a year;
    it is NULL only where the year itself exceeds an INT.
    """
    day = floor_divide(col_or_name(epoch_seconds).cast("long"), 86400)
    cycle = floor_divide(day, 146097)
    in_cycle = F.year(F.date_from_unix_date((day - cycle * 146097).cast("int")))
    return (in_cycle + cycle * 400).try_cast("int")


def calendar_month(epoch_seconds="timestamp") -> Column:
    """UTC calendar month (1 to 12) of epoch seconds, independent of the session time zone."""
    day = floor_divide(col_or_name(epoch_seconds).cast("long"), 86400)
    return F.month(F.date_from_unix_date((day - floor_divide(day, 146097) * 146097).cast("int")))


def floor_divide(value: Column, by: int) -> Column:
    """Exact floor(value / by) of a BIGINT, without a detour through doubles."""
    whole = F.call_function("div", value, F.lit(by).cast("long"))
    return whole - F.when(value % by < 0, 1).otherwise(0)


def draw_digest(seed: int, *keys) -> Column:
    """Lower-case hex MD5 of ``seed:key1:key2...`` with integers in decimal."""
    parts = [F.lit(str(seed))] + [col_or_name(k).cast("string") for k in keys]
    return F.md5(F.concat_ws(":", *parts))


def exact_fraction(p) -> Fraction:
    """A fraction parameter as an exact rational (0.1 is one tenth, not a double)."""
    if isinstance(p, Fraction):
        return p
    return Fraction(Decimal(str(p)))


def ceil_times(n: Column, p) -> Column:
    """ceil(n * p) computed exactly: p is taken as a decimal, not a double."""
    frac = Decimal(str(p))
    return F.ceil(n.cast("decimal(38,0)") * F.lit(frac)).cast("long")


def ceil_times_int(n: int, p) -> int:
    frac = exact_fraction(p)
    return -((-n * frac.numerator) // frac.denominator)
