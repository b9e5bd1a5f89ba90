"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PER_100K = 100000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_name(c: str | Column) -> Column:
    """Community key: upper-cased with trailing blanks removed; NULL stays NULL.

    Names of one community come from separately kept sources with different
    case and trailing spaces, so every join on a community uses this form.
    """
    return F.upper(F.rtrim(col_of(c)))


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that gives NULL for a zero or NULL denominator instead of raising."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def rate_per_100k(count: str | Column, population: str | Column) -> Column:
    """count x 100,000 / population as a double; NULL for a 0 or NULL population."""
    return F.try_divide(
        (col_of(count) * F.lit(PER_100K)).cast("double"), col_of(population).cast("double")
    )


def round_half_away(x: str | Column, places: int = 0) -> Column:
    """Round half away from zero to ``places`` decimals."""
    return F.round(col_of(x), places)


def rate_rounded_2(count: str | Column, population: str | Column) -> Column:
    """Rate per 100,000 rounded to 2 places without double-rounding surprises.

    The rate is scaled to hundredths before rounding to a whole number, so a
    value such as 1.005 rounds the same way as its exact decimal quotient
    (multiplying before dividing keeps the quotient exact where possible).
    """
    scaled = F.try_divide(
        (col_of(count) * F.lit(PER_100K * 100)).cast("double"), col_of(population).cast("double")
    )
    return F.round(scaled, 0) / F.lit(100.0)


def whole_rate(count: str | Column, population: str | Column) -> Column:
    """Rate per 100,000 rounded half away from zero to a whole number (BIGINT)."""
    return F.round(rate_per_100k(count, population), 0).cast("bigint")


def pct_change(before: str | Column, after: str | Column) -> Column:
    """(after - before) / before x 100; NULL when either side is NULL or before is 0."""
    b = col_of(before)
    return F.try_divide((col_of(after) - b).cast("double") * F.lit(100.0), b.cast("double"))


def strict_bands(x: str | Column, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``x`` by open intervals (bounds[i], bounds[i+1]) -> labels[i].

    With one more label than intervals, the last label covers
    ``x > bounds[-1]``.  Values on a bound, outside every interval, or NULL
    get no label (NULL): every comparison is strict and there is no default.
    """
    c = col_of(x)
    n_closed = len(bounds) - 1
    if len(labels) not in (n_closed, n_closed + 1):
        raise ValueError("labels must number len(bounds) - 1 or len(bounds)")
    expr = None
    for i, label in enumerate(labels):
        if i < n_closed:
            cond = (c > F.lit(bounds[i])) & (c < F.lit(bounds[i + 1]))
        else:
            cond = c > F.lit(bounds[-1])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def contains_any(text: str | Column, keywords: Sequence[str]) -> Column:
    """True when ``text`` contains any keyword as a substring, ignoring case.

    NULL text gives false, so a row is counted at most once however many
    keywords it holds.
    """
    t = F.upper(col_of(text))
    cond = None
    for k in keywords:
        hit = F.coalesce(F.contains(t, F.lit(k.upper())), F.lit(False))
        cond = hit if cond is None else (cond | hit)
    return cond


def utc_wall_clock(ts: str | Column) -> Column:
    """Shift a timestamp so that calendar fields read in the session time zone
    are those of its UTC wall clock.  Identity when the session runs in UTC."""
    return F.to_utc_timestamp(col_of(ts), F.current_timezone())


def utc_year(ts: str | Column) -> Column:
    return F.year(utc_wall_clock(ts))


def utc_month(ts: str | Column) -> Column:
    return F.month(utc_wall_clock(ts))


def utc_instant(year: str | Column, month: str | Column, day: int = 1) -> Column:
    """The UTC instant at midnight starting the given calendar day."""
    return F.make_timestamp(
        col_of(year), col_of(month), F.lit(day), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a double (microsecond precision)."""
    return (F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))).cast("double") / F.lit(
        3600.0 * 1e6
    )


def decimal_text(x: str | Column) -> Column:
    """Plain decimal text of a double with six places (no exponent notation)."""
    return col_of(x).cast("decimal(38,6)").cast("string")


def equation_text(slope: str | Column, intercept: str | Column) -> Column:
    """'Y = <slope>X + <intercept>'; NULL when either part is NULL."""
    return F.concat(
        F.lit("Y = "), decimal_text(slope), F.lit("X + "), decimal_text(intercept)
    )


def split_types(text: str | Column) -> Column:
    """Split a comma-separated type list: trim, upper-case, drop empty parts.

    Source order and repeats are kept; NULL text gives an empty array.
    """
    parts = F.split(F.coalesce(col_of(text), F.lit("")), ",")
    cleaned = F.transform(parts, lambda p: F.upper(F.trim(p)))
    return F.filter(cleaned, lambda p: F.length(p) > 0)
