"""Profiling of the bar table: counts, gaps, summaries, first and last bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack.functions.columns import BAR_VALUE_COLUMNS, NUMERIC_COLUMNS
from candlestack.operators.curate import CURRENT_BARS_CTE
from candlestack.operators.indicators import series_window


def missing_counts(bars: DataFrame) -> DataFrame:
    """Per company: bar count and, per numeric column, the bars where the
    value is missing (the current bar table already holds NaN as NULL)."""
    return bars.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("n_bars"),
        *[F.count_if(F.col(c).isNull() | F.isnan(c)).alias(f"missing_{c}") for c in NUMERIC_COLUMNS],
    )


def gaps(bars: DataFrame) -> DataFrame:
    """Days between each bar and the previous bar of its company."""
    return bars.select(
        "company_name",
        F.lag("date").over(series_window()).alias("prev_date"),
        "date",
    ).withColumn("gap_days", F.datediff("date", "prev_date"))


def mean_sampling_gap(bars: DataFrame) -> DataFrame:
    """Mean days between a company's consecutive bars: its gaps add up to the
    days from its first bar to its last."""
    span = F.datediff(F.max("date"), F.min("date"))
    n_gaps = F.count(F.lit(1)) - 1
    return bars.groupBy("company_name").agg(
        (span / F.when(n_gaps > 0, n_gaps)).alias("mean_gap_days"), n_gaps.alias("n_gaps")
    )


def trading_gaps(bars: DataFrame, min_days: int = 5) -> DataFrame:
    """Consecutive bars more than ``min_days`` calendar days apart."""
    g = gaps(bars).where(F.col("gap_days") > min_days)
    return g.select(
        "company_name",
        F.col("prev_date").alias("gap_start"),
        F.col("date").alias("gap_end"),
        F.col("gap_days").cast("int"),
    )


def trading_stretches(bars: DataFrame, max_days: int = 5) -> DataFrame:
    """Longest runs of bars of a company that are at most ``max_days`` calendar
    days apart: first and last date and number of days with a bar."""
    starts = F.coalesce(F.col("gap_days") > max_days, F.lit(True)).cast("int")
    nth = F.sum(starts).over(Window.partitionBy("company_name").orderBy("date"))
    return gaps(bars).withColumn("nth", nth).groupBy("company_name", "nth").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("n_days")
    ).drop("nth")


def _weekdays_until(day) -> Column:
    """Mondays to Fridays from Monday 1900-01-01 up to and including ``day``."""
    days = F.datediff(day, F.lit("1900-01-01").cast("date"))
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)) + 1, F.lit(5))


def trading_halts(bars: DataFrame, min_weekdays: int = 5) -> DataFrame:
    """Stretches of at least ``min_weekdays`` weekdays without a bar, between
    two consecutive bars of a company; holidays count as weekdays."""
    lost = _weekdays_until(F.date_sub("date", 1)) - _weekdays_until(F.col("prev_date"))
    halts = gaps(bars).where(F.col("prev_date").isNotNull()).withColumn("weekdays_lost", lost.cast("int"))
    return halts.where(F.col("weekdays_lost") >= min_weekdays).select(
        "company_name", F.col("prev_date").alias("gap_start"), F.col("date").alias("gap_end"), "weekdays_lost"
    )


def intraday_range_stats(bars: DataFrame) -> DataFrame:
    """Per company and month: mean and greatest (high - low) / close."""
    daily = F.try_divide(F.col("high") - F.col("low"), F.when(F.col("close") != 0, F.col("close")))
    return bars.groupBy("company_name", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.avg(daily).alias("mean_range"), F.max(daily).alias("max_range")
    )


def summary_stats(bars: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min and max per company and column.

    One aggregation computes all columns' statistics (partial aggregates
    travel through the shuffle, not the rows); ``stack`` then turns the
    wide row into one row per column.  Values are typed doubles, unlike
    ``DataFrame.describe``.
    """
    columns = columns or NUMERIC_COLUMNS
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__stddev"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    wide = bars.groupBy("company_name").agg(*aggs)
    parts = ", ".join(
        f"'{c}', `{c}__n`, `{c}__mean`, `{c}__stddev`, `{c}__min`, `{c}__max`" for c in columns
    )
    stacked = f"stack({len(columns)}, {parts}) AS (column_name, n, mean, stddev, min, max)"
    return wide.selectExpr("company_name", stacked)


def row_count(bar_rows: DataFrame) -> DataFrame:
    """Per company: raw rows (all versions and repeats) and current bars.

    The rows are first counted per (company, day), which is also the grain
    of the current bar table, so one aggregation feeds both counts.
    """
    named = bar_rows.where(F.col("company_name").isNotNull())
    per_day = named.groupBy("company_name", F.to_date("date").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("company_name").agg(
        F.sum("n").alias("n_rows"), F.count("date").alias("n_bars")
    )


def head_tail(bars: DataFrame, n: int = 40) -> DataFrame:
    """The ``n`` earliest and ``n`` latest bars of each company."""
    first = Window.partitionBy("company_name").orderBy(F.col("date").asc())
    last = Window.partitionBy("company_name").orderBy(F.col("date").desc())
    cols = ["date", *BAR_VALUE_COLUMNS]

    def side(w, label):
        return (
            bars.withColumn("nth", F.row_number().over(w))
            .where(F.col("nth") <= n)
            .select("company_name", F.lit(label).alias("position"), F.col("nth").cast("int"), *cols)
        )

    return side(first, "first").unionByName(side(last, "last"))


# Reference SQL (DuckDB dialect) for the results above; tests compare.
MISSING_COUNTS_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT company_name, count(*) AS n_bars,
       CAST(count_if(high IS NULL) AS BIGINT) AS missing_high, CAST(count_if(low IS NULL) AS BIGINT) AS missing_low,
       CAST(count_if(open IS NULL) AS BIGINT) AS missing_open, CAST(count_if(close IS NULL) AS BIGINT) AS missing_close,
       CAST(count_if(volume IS NULL) AS BIGINT) AS missing_volume, CAST(count_if(adj_close IS NULL) AS BIGINT) AS missing_adj_close
FROM current_bars GROUP BY company_name"""

_GAPS_CTE = f"""{CURRENT_BARS_CTE},
gaps AS (
  SELECT company_name, lag(date) OVER (PARTITION BY company_name ORDER BY date) AS prev_date, date,
         date - lag(date) OVER (PARTITION BY company_name ORDER BY date) AS gap_days
  FROM current_bars
)"""

MEAN_SAMPLING_GAP_SQL = f"""WITH {_GAPS_CTE}
SELECT company_name, avg(gap_days) AS mean_gap_days, count(gap_days) AS n_gaps FROM gaps GROUP BY company_name"""

TRADING_GAPS_SQL = f"""WITH {_GAPS_CTE}
SELECT company_name, prev_date AS gap_start, date AS gap_end, CAST(gap_days AS INTEGER) AS gap_days
FROM gaps WHERE gap_days > 5"""

SUMMARY_STATS_SQL = f"WITH {CURRENT_BARS_CTE}\n" + "\nUNION ALL\n".join(
    f"""SELECT company_name, '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean,
       stddev_samp({c}) AS stddev, min({c}) AS min, max({c}) AS max
FROM current_bars GROUP BY company_name"""
    for c in NUMERIC_COLUMNS
)

ROW_COUNT_SQL = f"""WITH {CURRENT_BARS_CTE},
bars AS (SELECT company_name, count(*) AS n_bars FROM current_bars GROUP BY company_name)
SELECT r.company_name, count(*) AS n_rows, coalesce(max(b.n_bars), 0) AS n_bars
FROM bar_rows r LEFT JOIN bars b USING (company_name)
WHERE r.company_name IS NOT NULL GROUP BY r.company_name"""

HEAD_TAIL_SQL = f"""WITH {CURRENT_BARS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY company_name ORDER BY date) AS first_n,
            row_number() OVER (PARTITION BY company_name ORDER BY date DESC) AS last_n
  FROM current_bars
)
SELECT company_name, 'first' AS position, CAST(first_n AS INTEGER) AS nth, date,
       open, high, low, close, volume, adj_close
FROM ranked WHERE first_n <= 40
UNION ALL
SELECT company_name, 'last' AS position, CAST(last_n AS INTEGER) AS nth, date,
       open, high, low, close, volume, adj_close
FROM ranked WHERE last_n <= 40"""
