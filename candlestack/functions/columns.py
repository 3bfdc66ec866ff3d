"""Reusable column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.  Divisions use ``try_divide`` because the
session runs with ANSI mode on, where ``x / 0`` raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six numeric bar columns, in the order bar files carry them.
NUMERIC_COLUMNS = ["high", "low", "open", "close", "volume", "adj_close"]

# The same columns in the order bar tables present them.
BAR_VALUE_COLUMNS = ["open", "high", "low", "close", "volume", "adj_close"]

# The four price columns used by candles and lag features.
PRICE_COLUMNS = ["high", "low", "open", "close"]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value passes through."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: str | Column) -> Column:
    """True when a value is NULL or NaN."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def daily_return(open_: str | Column = "open", close: str | Column = "close") -> Column:
    """Intraday return in percent: (close - open) / open * 100.

    NULL when open is NULL or 0, or close is NULL.
    """
    o, c = col_of(open_), col_of(close)
    return F.try_divide(c - o, F.when(o != 0, o)) * F.lit(100.0)


def fraction_return(start_open: Column, end_close: Column) -> Column:
    """(end close - start open) / start open, NULL on a zero or NULL open."""
    return F.try_divide(end_close - start_open, F.when(start_open != 0, start_open))


def advancement() -> Column:
    """Money advancement of a bar: (close - open) * volume."""
    return (F.col("close") - F.col("open")) * F.col("volume")


def safe_corr(y: str | Column, x: str | Column) -> Column:
    """Pearson correlation over the rows where both sides are non-NULL.

    NULL when fewer than two such rows or either side has zero variance,
    instead of the division error plain ``corr`` raises under ANSI mode.
    The regr_* aggregates already skip incomplete pairs.
    """
    y, x = col_of(y), col_of(x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    denom = F.sqrt(sxx * syy)
    r = F.try_divide(F.regr_sxy(y, x), F.when(denom > 0, denom))
    return F.when(F.regr_count(y, x) >= 2, clip_unit(r))


def clip_unit(r: Column) -> Column:
    """Clamp a correlation to [-1, 1] (rounding can push a perfectly
    collinear pair a hair past 1); NULL stays NULL, which the built-in
    ``greatest``/``least`` would not guarantee because they skip NULLs."""
    return F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def split_bucket(company: str | Column = "company_name", date: str | Column = "date",
                 seed: int = 42) -> Column:
    """Reproducible 0..99 bucket of a (company, day) row.

    The first 8 hex digits of MD5("company|YYYY-MM-DD|seed") read as a
    number, modulo 100.  It depends only on the row's key, never on
    partitioning or row order, so the split is stable across runs and
    cluster sizes.
    """
    key = F.concat_ws("|", col_of(company), F.date_format(col_of(date), "yyyy-MM-dd"),
                      F.lit(str(seed)))
    hex8 = F.substring(F.md5(key), 1, 8)
    return F.pmod(F.conv(hex8, 16, 10).cast("long"), F.lit(100))
