"""Per-bar technical indicators over each company's series.

A company's series is its current bars in date order.  Every indicator is
a window function over ``Window.partitionBy("company_name").orderBy("date")``
with a row frame.  Indicators that look at the previous bar (RSI, MFI)
first add lagged helper columns with ``with_series_helpers``; both steps
use the same window spec, so stacking any number of indicators costs one
shuffle and one sort.  Frames count bars, not days; frames at the start of
a series are partial.  The current bar table holds one row per company and
day, so a company's partition is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack.functions.columns import daily_return
from candlestack.operators.curate import CURRENT_BARS_CTE


def series_window():
    """A company's series: its bars in date order."""
    return Window.partitionBy("company_name").orderBy("date")


def last_bars(n: int, series=None):
    """Frame of the bar and its ``n - 1`` predecessors."""
    series = series or series_window()
    if n < 1:
        raise ValueError("a frame needs at least one bar")
    return series.rowsBetween(-(n - 1), 0)


def typical_price(divide: bool = True) -> Column:
    tp = F.col("high") + F.col("low") + F.col("close")
    return tp / F.lit(3.0) if divide else tp


def with_series_helpers(bars: DataFrame, series=None) -> DataFrame:
    """Adds the lag-based inputs of RSI and MFI.

    ``_chg`` is close minus the previous close.  ``_pos_flow`` and
    ``_neg_flow`` carry a bar's money flow (typical price x volume) when the
    typical price rose or fell from the previous bar, else 0; the ``_raw``
    pair uses the undivided typical price of the legacy variant.
    Unused helpers are pruned by the optimizer.
    """
    series = series or series_window()
    cols = [F.col(c) for c in bars.columns]
    out = [F.col("close") - F.lag("close").over(series)]
    for divide in (True, False):
        tp = typical_price(divide)
        prev = F.lag(tp).over(series)
        flow = F.coalesce(tp * F.col("volume"), F.lit(0.0))
        out.append(F.when(tp > prev, flow).otherwise(F.lit(0.0)))
        out.append(F.when(tp < prev, flow).otherwise(F.lit(0.0)))
    names = ["_chg", "_pos_flow", "_neg_flow", "_pos_flow_raw", "_neg_flow_raw"]
    return bars.select(*cols, *[e.alias(n) for e, n in zip(out, names)])


def close_change(series=None, sign: int = 1, column: str = "close") -> Column:
    """A value (close by default) minus the previous bar's (``sign=-1``: previous minus current)."""
    series = series or series_window()
    prev = F.lag(column).over(series)
    return (F.col(column) - prev) if sign > 0 else (prev - F.col(column))


def moving_average(column: str = "close", n: int = 5, series=None) -> Column:
    """Mean of the non-NULL values among the last ``n`` bars."""
    series = series or series_window()
    return F.avg(column).over(last_bars(n, series))


def momentum(n: int = 5, series=None) -> Column:
    """close minus the close ``n`` bars earlier."""
    series = series or series_window()
    return F.col("close") - F.lag("close", n).over(series)


def rolling_volatility(n: int = 4, series=None) -> Column:
    """Population deviation of the last ``n`` closes; NULL until all ``n``
    exist and are non-NULL."""
    series = series or series_window()
    frame = last_bars(n, series)
    return F.when(F.count("close").over(frame) == n, F.stddev_pop("close").over(frame))


def _index(gain: Column, loss: Column) -> Column:
    total = gain + loss
    return F.try_divide(gain, F.when(total != 0, total)) * F.lit(100.0)


def rsi(n: int = 14, series=None) -> Column:
    """Relative strength index from simple sums (needs ``with_series_helpers``).

    Over the changes of the last ``n`` bars, G sums gains and L the sizes
    of losses; rsi = 100 * G / (G + L).  NULL for a flat frame or when the
    frame holds no change.
    """
    series = series or series_window()
    chg = F.col("_chg")
    frame = last_bars(n, series)
    gain = F.sum(F.when(chg > 0, chg).when(chg.isNotNull(), F.lit(0.0))).over(frame)
    loss = F.sum(F.when(chg < 0, -chg).when(chg.isNotNull(), F.lit(0.0))).over(frame)
    return _index(gain, loss)


def intraday_momentum_index(n: int = 14, series=None) -> Column:
    """100 * G / (G + L) over the last ``n`` bars, G summing close - open on
    up bars and L summing open - close on down bars; NULL for a flat frame."""
    series = series or series_window()
    frame = last_bars(n, series)
    move = F.col("close") - F.col("open")
    gain = F.sum(F.when(move > 0, move).otherwise(F.lit(0.0))).over(frame)
    loss = F.sum(F.when(move < 0, -move).otherwise(F.lit(0.0))).over(frame)
    return _index(gain, loss)


def money_flow_index(n: int = 14, series=None) -> Column:
    """100 * P / (P + N) over the last ``n`` bars (needs ``with_series_helpers``).

    P and N sum the money flows of bars whose typical price rose or fell
    from the previous bar."""
    series = series or series_window()
    frame = last_bars(n, series)
    return _index(F.sum("_pos_flow").over(frame), F.sum("_neg_flow").over(frame))


def money_flow_index_as_written(n: int = 14, series=None) -> Column:
    """The legacy variant: ``n + 1`` bars, an undivided typical
    price and 100 / (1 + P / N), NULL when N is 0."""
    series = series or series_window()
    frame = last_bars(n + 1, series)
    pos = F.sum("_pos_flow_raw").over(frame)
    neg = F.sum("_neg_flow_raw").over(frame)
    return F.try_divide(F.lit(100.0), F.lit(1.0) + F.try_divide(pos, F.when(neg != 0, neg)))


def _per_bar(bars: DataFrame, name: str, expr: Column) -> DataFrame:
    return bars.select("company_name", "date", expr.alias(name))


def day_change_table(bars: DataFrame, as_written: bool = False, column: str = "close") -> DataFrame:
    """Change of any bar column from the previous bar, named ``<column>_change``."""
    return _per_bar(bars, f"{column}_change", close_change(sign=-1 if as_written else 1, column=column))


def moving_average_table(bars: DataFrame, n: int = 5) -> DataFrame:
    return _per_bar(bars, "daily_average", moving_average("close", n))


def rolling_volatility_table(bars: DataFrame, n: int = 4) -> DataFrame:
    return _per_bar(bars, "volatility", rolling_volatility(n))


def momentum_table(bars: DataFrame, n: int = 5) -> DataFrame:
    return _per_bar(bars, "momentum", momentum(n))


def rsi_table(bars: DataFrame, n: int = 14) -> DataFrame:
    return _per_bar(with_series_helpers(bars), "rsi", rsi(n))


def imi_table(bars: DataFrame, n: int = 14, as_written: bool = False) -> DataFrame:
    return _per_bar(bars, "imi", intraday_momentum_index(n + 1 if as_written else n))


def mfi_table(bars: DataFrame, n: int = 14, as_written: bool = False) -> DataFrame:
    expr = money_flow_index_as_written(n) if as_written else money_flow_index(n)
    return _per_bar(with_series_helpers(bars), "mfi", expr)


def indicator_panel(bars: DataFrame) -> DataFrame:
    """Every per-bar indicator in one table, computed with one shuffle."""
    h = with_series_helpers(bars)
    return h.select(
        "company_name",
        "date",
        daily_return().alias("daily_return"),
        close_change().alias("close_change"),
        moving_average("close", 5).alias("daily_average"),
        momentum(5).alias("momentum"),
        rsi(14).alias("rsi"),
        intraday_momentum_index(14).alias("imi"),
        money_flow_index(14).alias("mfi"),
        rolling_volatility(4).alias("volatility"),
    )



def drawdown(bars: DataFrame, series=None) -> DataFrame:
    """Per bar: the running peak close of the company so far and the
    drawdown from it, close / peak - 1 (0 at a new high, NULL before the
    first non-NULL close)."""
    series = series or series_window()
    peak = F.max("close").over(series.rowsBetween(Window.unboundedPreceding, 0))
    return bars.select(
        "company_name", "date", "close", peak.alias("peak_close"),
        (F.try_divide(F.col("close"), F.when(peak != 0, peak)) - F.lit(1.0)).alias("drawdown"),
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Per company: the deepest drawdown and the date it was reached (the
    earliest such date on ties)."""
    d = drawdown(bars).where(F.col("drawdown").isNotNull())
    return d.groupBy("company_name").agg(
        F.min("drawdown").alias("max_drawdown"),
        F.min_by("date", F.struct("drawdown", "date")).alias("trough_date"),
    )


def bollinger_bands(bars: DataFrame, n: int = 20, width: float = 2.0, series=None) -> DataFrame:
    """Moving average of close over the last ``n`` bars with bands ``width``
    population deviations above and below; NULL until ``n`` closes exist."""
    series = series or series_window()
    frame = last_bars(n, series)
    full = F.count("close").over(frame) == n
    mid = F.avg("close").over(frame)
    sd = F.stddev_pop("close").over(frame)
    return bars.select(
        "company_name", "date",
        F.when(full, mid).alias("middle_band"),
        F.when(full, mid + F.lit(width) * sd).alias("upper_band"),
        F.when(full, mid - F.lit(width) * sd).alias("lower_band"),
    )


# Reference SQL (DuckDB dialect) for the per-bar tables; tests compare.
_SERIES_SQL = "PARTITION BY company_name ORDER BY date"


def _frame_sql(n: int) -> str:
    return f"({_SERIES_SQL} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


DAY_CHANGE_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT company_name, date, close - lag(close) OVER ({_SERIES_SQL}) AS close_change FROM current_bars"""

DAY_CHANGE_AS_WRITTEN_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT company_name, date, lag(close) OVER ({_SERIES_SQL}) - close AS close_change FROM current_bars"""

MOVING_AVERAGE_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT company_name, date, avg(close) OVER {_frame_sql(5)} AS daily_average FROM current_bars"""

ROLLING_VOLATILITY_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT company_name, date,
       CASE WHEN count(close) OVER {_frame_sql(4)} = 4 THEN stddev_pop(close) OVER {_frame_sql(4)} END
         AS volatility
FROM current_bars"""

MOMENTUM_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT company_name, date, close - lag(close, 5) OVER ({_SERIES_SQL}) AS momentum FROM current_bars"""

RSI_SQL = f"""WITH {CURRENT_BARS_CTE},
changes AS (SELECT company_name, date, close - lag(close) OVER ({_SERIES_SQL}) AS chg FROM current_bars),
sums AS (
  SELECT company_name, date,
         sum(CASE WHEN chg > 0 THEN chg WHEN chg IS NOT NULL THEN 0 END) OVER {_frame_sql(14)} AS g,
         sum(CASE WHEN chg < 0 THEN -chg WHEN chg IS NOT NULL THEN 0 END) OVER {_frame_sql(14)} AS l
  FROM changes
)
SELECT company_name, date, (g * 100) / NULLIF(g + l, 0) AS rsi FROM sums"""


def _imi_sql(n: int) -> str:
    return f"""WITH {CURRENT_BARS_CTE},
sums AS (
  SELECT company_name, date,
         sum(CASE WHEN close > open THEN close - open ELSE 0 END) OVER {_frame_sql(n)} AS g,
         sum(CASE WHEN open > close THEN open - close ELSE 0 END) OVER {_frame_sql(n)} AS l
  FROM current_bars
)
SELECT company_name, date, (g * 100) / NULLIF(g + l, 0) AS imi FROM sums"""


INTRADAY_MOMENTUM_INDEX_SQL = _imi_sql(14)
INTRADAY_MOMENTUM_INDEX_AS_WRITTEN_SQL = _imi_sql(15)


def _flows_sql(n: int, divide: bool) -> str:
    tp = "(high + low + close) / 3" if divide else "(high + low + close)"
    return f"""WITH {CURRENT_BARS_CTE},
typical AS (
  SELECT company_name, date, {tp} AS tp, volume,
         lag({tp}) OVER ({_SERIES_SQL}) AS prev_tp
  FROM current_bars
),
flows AS (
  SELECT company_name, date,
         CASE WHEN tp > prev_tp THEN coalesce(tp * volume, 0) ELSE 0 END AS pos,
         CASE WHEN tp < prev_tp THEN coalesce(tp * volume, 0) ELSE 0 END AS neg
  FROM typical
),
sums AS (
  SELECT company_name, date, sum(pos) OVER {_frame_sql(n)} AS p, sum(neg) OVER {_frame_sql(n)} AS n
  FROM flows
)"""


MONEY_FLOW_INDEX_SQL = _flows_sql(14, True) + """
SELECT company_name, date, (p * 100) / NULLIF(p + n, 0) AS mfi FROM sums"""

MONEY_FLOW_INDEX_AS_WRITTEN_SQL = _flows_sql(15, False) + """
SELECT company_name, date, 100 / NULLIF(1 + p / NULLIF(n, 0), 0) AS mfi FROM sums"""

INDICATOR_PANEL_SQL = f"""WITH {CURRENT_BARS_CTE},
helpers AS (
  SELECT *,
         close - lag(close) OVER ({_SERIES_SQL}) AS chg,
         (high + low + close) / 3 AS tp,
         lag((high + low + close) / 3) OVER ({_SERIES_SQL}) AS prev_tp
  FROM current_bars
),
sums AS (
  SELECT company_name, date,
         CASE WHEN open IS NULL OR open = 0 THEN NULL ELSE (close - open) / open * 100 END AS daily_return,
         chg AS close_change,
         avg(close) OVER {_frame_sql(5)} AS daily_average,
         close - lag(close, 5) OVER ({_SERIES_SQL}) AS momentum,
         sum(CASE WHEN chg > 0 THEN chg WHEN chg IS NOT NULL THEN 0 END) OVER {_frame_sql(14)} AS rg,
         sum(CASE WHEN chg < 0 THEN -chg WHEN chg IS NOT NULL THEN 0 END) OVER {_frame_sql(14)} AS rl,
         sum(CASE WHEN close > open THEN close - open ELSE 0 END) OVER {_frame_sql(14)} AS ig,
         sum(CASE WHEN open > close THEN open - close ELSE 0 END) OVER {_frame_sql(14)} AS il,
         sum(CASE WHEN tp > prev_tp THEN coalesce(tp * volume, 0) ELSE 0 END) OVER {_frame_sql(14)} AS mp,
         sum(CASE WHEN tp < prev_tp THEN coalesce(tp * volume, 0) ELSE 0 END) OVER {_frame_sql(14)} AS mn,
         CASE WHEN count(close) OVER {_frame_sql(4)} = 4 THEN stddev_pop(close) OVER {_frame_sql(4)} END
           AS volatility
  FROM helpers
)
SELECT company_name, date, daily_return, close_change, daily_average, momentum,
       (rg * 100) / NULLIF(rg + rl, 0) AS rsi,
       (ig * 100) / NULLIF(ig + il, 0) AS imi,
       (mp * 100) / NULLIF(mp + mn, 0) AS mfi,
       volatility
FROM sums"""


DRAWDOWN_SQL = f"""WITH {CURRENT_BARS_CTE},
peaks AS (
  SELECT company_name, date, close,
         max(close) OVER ({_SERIES_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_close
  FROM current_bars
)
SELECT company_name, date, close, peak_close, close / NULLIF(peak_close, 0) - 1 AS drawdown FROM peaks"""

MAX_DRAWDOWN_SQL = f"""WITH {CURRENT_BARS_CTE},
peaks AS (
  SELECT company_name, date,
         close / NULLIF(max(close) OVER ({_SERIES_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1
           AS drawdown
  FROM current_bars
)
SELECT company_name, min(drawdown) AS max_drawdown, arg_min(date, (drawdown, date)) AS trough_date
FROM peaks WHERE drawdown IS NOT NULL GROUP BY company_name"""

BOLLINGER_BANDS_SQL = f"""WITH {CURRENT_BARS_CTE},
frames AS (
  SELECT company_name, date, count(close) OVER {_frame_sql(20)} AS n, avg(close) OVER {_frame_sql(20)} AS mid,
         stddev_pop(close) OVER {_frame_sql(20)} AS sd
  FROM current_bars
)
SELECT company_name, date,
       CASE WHEN n = 20 THEN mid END AS middle_band,
       CASE WHEN n = 20 THEN mid + 2.0 * sd END AS upper_band,
       CASE WHEN n = 20 THEN mid - 2.0 * sd END AS lower_band
FROM frames"""
