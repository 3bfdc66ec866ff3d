"""Calendar aggregations and candles.

All of these are grouped aggregates with partial (map-side) aggregation,
keyed by company and a calendar bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack.operators.curate import CURRENT_BARS_CTE


def _means(bars: DataFrame, keys: list) -> DataFrame:
    return bars.groupBy(*keys).agg(F.avg("open").alias("avg_open"), F.avg("close").alias("avg_close"))


def weekly_mean(bars: DataFrame, as_written: bool = False) -> DataFrame:
    """Mean open and close per company and ISO week.

    The year is the ISO week-numbering year, so 2019-12-30 is in week 1 of
    2020.  ``as_written=True`` pairs the calendar year with the ISO week
    number (the legacy layout), which files 2019-12-30 under
    2019 week 1 together with early January 2019.
    """
    year = F.year("date") if as_written else F.extract(F.lit("YEAROFWEEK"), F.col("date"))
    keys = ["company_name", year.cast("int").alias("year"), F.weekofyear("date").cast("int").alias("week")]
    return _means(bars, keys)


def monthly_mean(bars: DataFrame) -> DataFrame:
    keys = ["company_name", F.year("date").alias("year"), F.month("date").alias("month")]
    return _means(bars, keys)


def yearly_mean(bars: DataFrame) -> DataFrame:
    return _means(bars, ["company_name", F.year("date").alias("year")])


def month_over_month_change(bars: DataFrame, column: str = "close") -> DataFrame:
    """Monthly mean of ``column`` and its change from the company's previous
    month with bars (months without bars are skipped, not filled)."""
    avg_name = f"avg_{column}"
    monthly = bars.groupBy("company_name", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.avg(column).alias(avg_name)
    )
    w = Window.partitionBy("company_name").orderBy("year", "month")
    return monthly.select(
        "company_name", "year", "month", avg_name,
        (F.col(avg_name) - F.lag(avg_name).over(w)).alias(f"{avg_name}_change"),
    )


def candlesticks(bars: DataFrame) -> DataFrame:
    """Candlestick chart data for every bar.

    label is "d MMM" (9 Mar); direction is up when close >= open; body is
    close - open; the wicks run from the body to high and low.  A NULL
    price makes the values computed from it NULL (the built-in
    ``greatest``/``least`` would skip the NULL instead).
    """
    o, c, h, lo = F.col("open"), F.col("close"), F.col("high"), F.col("low")
    body_known = o.isNotNull() & c.isNotNull()
    top = F.when(body_known, F.greatest(o, c))
    bottom = F.when(body_known, F.least(o, c))
    return bars.select(
        "company_name",
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.date_format("date", "d MMM").alias("label"),
        F.when(c >= o, F.lit("up")).when(c < o, F.lit("down")).alias("direction"),
        (c - o).alias("body"),
        (h - top).alias("upper_wick"),
        (bottom - lo).alias("lower_wick"),
    )


def _candle_aggs(open_col: str, close_col: str, date_col: str, n_col=None):
    """first open, highest high, lowest low, last close, total volume.

    ``min_by``/``max_by`` skip rows whose ordering is NULL, so ordering by
    the date only where the price is present picks the first non-NULL open
    and the last non-NULL close.
    """
    first_open = F.min_by(open_col, F.when(F.col(open_col).isNotNull(), F.col(date_col)))
    last_close = F.max_by(close_col, F.when(F.col(close_col).isNotNull(), F.col(date_col)))
    n = F.count(F.lit(1)) if n_col is None else F.sum(n_col)
    return [
        first_open.alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_close.alias("close"),
        F.sum("volume").alias("volume"),
        n.alias("n_bars"),
    ]


CANDLE_COLUMNS = ["company_name", "unit", "period_start", "open", "high", "low", "close", "volume", "n_bars"]


def monthly_candles(bars: DataFrame) -> DataFrame:
    keyed = bars.withColumn("period_start", F.trunc("date", "month"))
    return keyed.groupBy("company_name", "period_start").agg(*_candle_aggs("open", "close", "date"))


def resample_bars(bars: DataFrame) -> DataFrame:
    """Month and year candles per company.

    Year candles are rolled up from the month candles (first non-NULL open,
    last non-NULL close, extremes, sums), so the bar table is shuffled
    once and the second aggregate runs on a table twelve times smaller.
    """
    month = monthly_candles(bars)
    year = (
        month.withColumn("year_start", F.trunc("period_start", "year"))
        .groupBy("company_name", F.col("year_start").alias("period_start"))
        .agg(*_candle_aggs("open", "close", "period_start", n_col="n_bars"))
    )
    return (
        month.withColumn("unit", F.lit("month"))
        .unionByName(year.withColumn("unit", F.lit("year")))
        .select(*CANDLE_COLUMNS)
    )


# Reference SQL (DuckDB dialect) for the results above; tests compare.
WEEKLY_MEAN_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT company_name, CAST(isoyear(date) AS INTEGER) AS year, CAST(week(date) AS INTEGER) AS week,
       avg(open) AS avg_open, avg(close) AS avg_close
FROM current_bars GROUP BY ALL"""

WEEKLY_MEAN_AS_WRITTEN_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT company_name, CAST(year(date) AS INTEGER) AS year, CAST(week(date) AS INTEGER) AS week,
       avg(open) AS avg_open, avg(close) AS avg_close
FROM current_bars GROUP BY ALL"""

MONTHLY_MEAN_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT company_name, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       avg(open) AS avg_open, avg(close) AS avg_close
FROM current_bars GROUP BY ALL"""

YEARLY_MEAN_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT company_name, CAST(year(date) AS INTEGER) AS year, avg(open) AS avg_open, avg(close) AS avg_close
FROM current_bars GROUP BY ALL"""

MONTH_OVER_MONTH_CHANGE_SQL = f"""WITH {CURRENT_BARS_CTE},
monthly AS (
  SELECT company_name, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         avg(close) AS avg_close
  FROM current_bars GROUP BY ALL
)
SELECT company_name, year, month, avg_close,
       avg_close - lag(avg_close) OVER (PARTITION BY company_name ORDER BY year, month) AS avg_close_change
FROM monthly"""

CANDLESTICKS_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT company_name, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       strftime(date, '%-d %b') AS label,
       CASE WHEN close >= open THEN 'up' WHEN close < open THEN 'down' END AS direction,
       close - open AS body,
       high - CASE WHEN open IS NOT NULL AND close IS NOT NULL THEN greatest(open, close) END AS upper_wick,
       CASE WHEN open IS NOT NULL AND close IS NOT NULL THEN least(open, close) END - low AS lower_wick
FROM current_bars"""


def _candles_sql(unit: str) -> str:
    return f"""SELECT company_name, '{unit}' AS unit, CAST(date_trunc('{unit}', date) AS DATE) AS period_start,
       arg_min(open, date) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS close,
       sum(volume) AS volume, count(*) AS n_bars
FROM current_bars GROUP BY company_name, date_trunc('{unit}', date)"""


RESAMPLE_BARS_SQL = f"""WITH {CURRENT_BARS_CTE}
{_candles_sql("month")}
UNION ALL
{_candles_sql("year")}"""
