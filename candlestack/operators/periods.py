"""Statistics over requested date ranges (periods).

A period has ``start_date`` and ``end_date``, both inclusive; a period that
ends before it starts selects nothing.  Bars are matched to periods with a
bucketed range join: each period is expanded to the calendar months it
touches, bars and periods are equi-joined on the month, and the exact
range test runs after the join.  That keeps the join an equi-join (hash
or broadcast) instead of a nested loop, and the expansion is bounded by
the months a period spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack.functions.columns import fraction_return
from candlestack.operators.curate import CURRENT_BARS_CTE
from candlestack.operators.ranking import with_bucket_offsets


def period_months(periods: DataFrame) -> DataFrame:
    """(period_id, start_date, end_date, month) for every month a valid
    period touches."""
    valid = periods.where(F.col("end_date") >= F.col("start_date"))
    months = F.sequence(
        F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("INTERVAL 1 MONTH")
    )
    return valid.select("period_id", "start_date", "end_date", F.explode(months).alias("_month"))


def bars_in_periods(bars: DataFrame, periods: DataFrame) -> DataFrame:
    """Every (period, bar) pair where the bar's date lies in the period."""
    pm = period_months(periods)
    keyed = bars.withColumn("_month", F.trunc("date", "month"))
    joined = keyed.join(pm, "_month")
    return joined.where(F.col("date").between(F.col("start_date"), F.col("end_date"))).drop("_month")


def _earliest_latest():
    return [
        F.min("date").alias("start_bar_date"),
        F.max("date").alias("end_bar_date"),
        F.min_by("open", "date").alias("open_start"),
        F.max_by("close", "date").alias("close_end"),
    ]


def period_average(bars: DataFrame, periods: DataFrame, columns: tuple[str, ...] = ("open", "close")) -> DataFrame:
    """Per period and company: bars, and the mean of each of ``columns`` as ``avg_<column>``."""
    pb = bars_in_periods(bars, periods)
    return pb.groupBy("period_id", "company_name").agg(
        F.count(F.lit(1)).alias("n_bars"), *[F.avg(c).alias(f"avg_{c}") for c in columns]
    )


def period_return(bars: DataFrame, periods: DataFrame) -> DataFrame:
    """(close of the latest bar in the period - open of the earliest) / that
    open, as a fraction; NULL when that open is NULL or 0 or that close is
    NULL."""
    pb = bars_in_periods(bars, periods)
    agg = pb.groupBy("period_id", "company_name").agg(*_earliest_latest())
    return agg.withColumn("period_return", fraction_return(F.col("open_start"), F.col("close_end")))


def monthly_return(bars: DataFrame) -> DataFrame:
    """The period return of every company and calendar month with a bar."""
    months = bars.groupBy("company_name", F.trunc("date", "month").alias("period_start")).agg(*_earliest_latest())
    return months.select("company_name", "period_start", fraction_return(F.col("open_start"), F.col("close_end")).alias("period_return"))


def period_return_as_written(bars: DataFrame, periods: DataFrame) -> DataFrame:
    """Period return that needs bars dated exactly on both period ends."""
    pb = bars_in_periods(bars, periods)
    on_start = F.col("date") == F.col("start_date")
    on_end = F.col("date") == F.col("end_date")
    agg = pb.groupBy("period_id", "company_name").agg(
        F.max(on_start).alias("_has_start"),
        F.max(on_end).alias("_has_end"),
        F.max(F.when(on_start, F.col("open"))).alias("_open"),
        F.max(F.when(on_end, F.col("close"))).alias("_close"),
    )
    ret = F.when(F.col("_has_start") & F.col("_has_end"), fraction_return(F.col("_open"), F.col("_close")))
    return agg.select("period_id", "company_name", ret.alias("period_return"))


def _best_first():
    return F.struct(F.col("period_return").isNull(), -F.col("period_return"), F.col("company_name"))


def best_period_return(bars: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period, the company with the greatest period return (NULLs last,
    ties to the least name)."""
    r = period_return(bars, periods)
    best = F.min_by(F.struct("company_name", "period_return"), _best_first()).alias("b")
    return r.groupBy("period_id").agg(best).select(
        "period_id", F.col("b.company_name").alias("company_name"), F.col("b.period_return").alias("period_return")
    )


def period_leaderboard(bars: DataFrame, periods: DataFrame) -> DataFrame:
    """All companies with a non-NULL period return, ranked within each period."""
    r = period_return(bars, periods).where(F.col("period_return").isNotNull()).select("period_id", "company_name", "period_return")
    r = with_bucket_offsets(r, "period_id", "period_return", width=0.001)
    w = Window.partitionBy("period_id", "_bucket").orderBy(F.col("period_return").desc(), F.col("company_name"))
    position = (F.col("_above") + F.row_number().over(w)).cast("int")
    return r.select("period_id", position.alias("position"), "company_name", "period_return")


def period_volatility(bars: DataFrame, periods: DataFrame, n: int = 5) -> DataFrame:
    """Per period and company, over the bars inside the period only:
    the sample deviation of the ``n``-bar moving average of close, and the
    gaps from the mean close to the greatest high and least low."""
    pb = bars_in_periods(bars, periods)
    w = Window.partitionBy("period_id", "company_name").orderBy("date").rowsBetween(-(n - 1), 0)
    with_ma = pb.withColumn("_ma", F.avg("close").over(w))
    return with_ma.groupBy("period_id", "company_name").agg(
        F.stddev_samp("_ma").alias("volatility"),
        (F.max("high") - F.avg("close")).alias("high_gap"),
        (F.avg("close") - F.min("low")).alias("low_gap"),
    )


def period_scorecard(bars: DataFrame, periods: DataFrame, n: int = 5) -> DataFrame:
    """Everything above for each period and company, from one range join."""
    pb = bars_in_periods(bars, periods)
    w = Window.partitionBy("period_id", "company_name").orderBy("date").rowsBetween(-(n - 1), 0)
    with_ma = pb.withColumn("_ma", F.avg("close").over(w))
    agg = with_ma.groupBy("period_id", "company_name").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.avg("open").alias("avg_open"),
        F.avg("close").alias("avg_close"),
        *_earliest_latest(),
        F.stddev_samp("_ma").alias("volatility"),
        F.max("high").alias("_max_high"),
        F.min("low").alias("_min_low"),
    )
    return agg.select(
        "period_id",
        "company_name",
        "n_bars",
        "avg_open",
        "avg_close",
        fraction_return(F.col("open_start"), F.col("close_end")).alias("period_return"),
        "volatility",
        (F.col("_max_high") - F.col("avg_close")).alias("high_gap"),
        (F.col("avg_close") - F.col("_min_low")).alias("low_gap"),
    )


# Reference SQL (DuckDB dialect) for the results above; tests compare.
PERIOD_BARS_CTE = f"""{CURRENT_BARS_CTE},
period_bars AS (
  SELECT p.period_id, p.start_date, p.end_date, b.*
  FROM current_bars b JOIN periods p ON b.date BETWEEN p.start_date AND p.end_date
),
period_ends AS (
  SELECT period_id, company_name, min(date) AS start_bar_date, max(date) AS end_bar_date
  FROM period_bars GROUP BY ALL
),
period_returns AS (
  SELECT e.period_id, e.company_name, e.start_bar_date, e.end_bar_date,
         s.open AS open_start, l.close AS close_end,
         CASE WHEN s.open IS NULL OR s.open = 0 THEN NULL ELSE (l.close - s.open) / s.open END AS period_return
  FROM period_ends e
  JOIN period_bars s ON s.period_id = e.period_id AND s.company_name = e.company_name
                    AND s.date = e.start_bar_date
  JOIN period_bars l ON l.period_id = e.period_id AND l.company_name = e.company_name
                    AND l.date = e.end_bar_date
),
period_vol AS (
  SELECT period_id, company_name, stddev_samp(ma) AS volatility,
         max(high) - avg(close) AS high_gap, avg(close) - min(low) AS low_gap
  FROM (
    SELECT *, avg(close) OVER (PARTITION BY period_id, company_name ORDER BY date
                               ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma
    FROM period_bars
  ) m GROUP BY ALL
)"""

PERIOD_AVERAGE_SQL = f"""WITH {PERIOD_BARS_CTE}
SELECT period_id, company_name, count(*) AS n_bars, avg(open) AS avg_open, avg(close) AS avg_close
FROM period_bars GROUP BY ALL"""

PERIOD_RETURN_SQL = f"""WITH {PERIOD_BARS_CTE}
SELECT period_id, company_name, start_bar_date, end_bar_date, open_start, close_end, period_return
FROM period_returns"""

PERIOD_RETURN_AS_WRITTEN_SQL = f"""WITH {PERIOD_BARS_CTE},
pairs AS (SELECT DISTINCT period_id, company_name, start_date, end_date FROM period_bars)
SELECT p.period_id, p.company_name,
       CASE WHEN s.open IS NULL OR s.open = 0 THEN NULL ELSE (e.close - s.open) / s.open END AS period_return
FROM pairs p
LEFT JOIN current_bars s ON s.company_name = p.company_name AND s.date = p.start_date
LEFT JOIN current_bars e ON e.company_name = p.company_name AND e.date = p.end_date"""

BEST_PERIOD_RETURN_SQL = f"""WITH {PERIOD_BARS_CTE}
SELECT period_id, company_name, period_return FROM (
  SELECT *, row_number() OVER (PARTITION BY period_id ORDER BY period_return DESC NULLS LAST, company_name) AS rn
  FROM period_returns
) t WHERE rn = 1"""

PERIOD_LEADERBOARD_SQL = f"""WITH {PERIOD_BARS_CTE}
SELECT period_id,
       CAST(row_number() OVER (PARTITION BY period_id ORDER BY period_return DESC, company_name) AS INTEGER)
         AS position,
       company_name, period_return
FROM period_returns WHERE period_return IS NOT NULL"""

PERIOD_VOLATILITY_SQL = f"""WITH {PERIOD_BARS_CTE}
SELECT period_id, company_name, volatility, high_gap, low_gap FROM period_vol"""

PERIOD_SCORECARD_SQL = f"""WITH {PERIOD_BARS_CTE},
averages AS (
  SELECT period_id, company_name, count(*) AS n_bars, avg(open) AS avg_open, avg(close) AS avg_close
  FROM period_bars GROUP BY ALL
)
SELECT a.period_id, a.company_name, a.n_bars, a.avg_open, a.avg_close, r.period_return,
       v.volatility, v.high_gap, v.low_gap
FROM averages a
JOIN period_returns r USING (period_id, company_name)
JOIN period_vol v USING (period_id, company_name)"""
