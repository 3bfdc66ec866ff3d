"""Per-company and per-date reports, returned as tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack.functions.columns import NUMERIC_COLUMNS, advancement, daily_return, fraction_return, safe_corr
from candlestack.operators.correlation import corr_matrix
from candlestack.operators.curate import CURRENT_BARS_CTE
from candlestack.operators.indicators import indicator_panel, series_window
from candlestack.operators.profile import head_tail, summary_stats

# Default analysis range of the company and market reports, both ends inclusive.
REPORT_START = dt.date(2019, 4, 18)
REPORT_END = dt.date(2019, 5, 16)


def _range_summary(bars: DataFrame, start: dt.date, end: dt.date, n: int = 5) -> DataFrame:
    """Mean open and close, moving-average volatility and return of each
    company over [start, end]; the moving average sees only in-range bars."""
    inside = bars.where(F.col("date").between(F.lit(start), F.lit(end)))
    w = Window.partitionBy("company_name").orderBy("date").rowsBetween(-(n - 1), 0)
    a = inside.withColumn("_ma", F.avg("close").over(w)).groupBy("company_name").agg(
        F.avg("open").alias("avg_open"),
        F.avg("close").alias("avg_close"),
        F.stddev_samp("_ma").alias("volatility"),
        F.min_by("open", "date").alias("_open"),
        F.max_by("close", "date").alias("_close"),
    )
    return a.select(
        "company_name", "avg_open", "avg_close", "volatility",
        fraction_return(F.col("_open"), F.col("_close")).alias("period_return"),
    )


def company_summary(bars: DataFrame, start: dt.date = REPORT_START, end: dt.date = REPORT_END) -> DataFrame:
    """One row per company: size, sampling gap, close statistics, missing
    cells, high/low correlation and the range averages, volatility and
    return."""
    missing = sum((F.when(F.col(c).isNull(), 1).otherwise(0) for c in NUMERIC_COLUMNS), F.lit(0))
    gapped = bars.withColumn("_gap", F.datediff("date", F.lag("date").over(series_window())))
    whole = gapped.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.avg("_gap").alias("mean_gap_days"),
        F.avg("close").alias("close_mean"),
        F.stddev_samp("close").alias("close_stddev"),
        F.min("close").alias("close_min"),
        F.max("close").alias("close_max"),
        F.sum(missing).cast("long").alias("missing_cells"),
        safe_corr("high", "low").alias("corr_high_low"),
    )
    return whole.join(_range_summary(bars, start, end), "company_name", "left")


def company_report(bars: DataFrame) -> dict[str, DataFrame]:
    """The per-company report and its companion tables, all lazy."""
    return {
        "summary": company_summary(bars),
        "indicators": indicator_panel(bars),
        "summary_stats": summary_stats(bars),
        "head_tail": head_tail(bars),
        "corr_matrix": corr_matrix(bars),
    }


def market_report(bars: DataFrame, start: dt.date = REPORT_START, end: dt.date = REPORT_END) -> DataFrame:
    """Per date: the best company of the day, the upside/downside totals and
    ratio, and the best company over [start, end] repeated on every row.

    The daily winner and the advancement sums come from one aggregation by
    date.  The range winner is a one-row scalar subquery, evaluated once.
    """
    r = daily_return()
    adv = advancement()
    best_first = F.struct(r.isNull(), -r, F.col("company_name"))
    daily = bars.groupBy("date").agg(
        F.min_by(F.struct(F.col("company_name"), r.alias("ret")), best_first).alias("b"),
        F.coalesce(F.sum(F.when(adv > 0, adv)), F.lit(0.0)).alias("total_upside"),
        F.coalesce(F.sum(F.when(adv < 0, -adv)), F.lit(0.0)).alias("total_downside"),
    )
    rng = _range_summary(bars, start, end).select("company_name", "period_return")
    ordering = F.struct(F.col("period_return").isNull(), -F.col("period_return"), F.col("company_name"))
    period_best = rng.select(
        F.min_by(F.struct("company_name", "period_return"), ordering).alias("p")
    ).scalar()
    d = F.col("total_downside")
    return daily.select(
        "date",
        F.col("b.company_name").alias("best_company"),
        F.col("b.ret").alias("best_daily_return"),
        "total_upside",
        "total_downside",
        F.try_divide(F.col("total_upside"), F.when(d != 0, d)).alias("upside_downside_ratio"),
        period_best["company_name"].alias("period_best_company"),
        period_best["period_return"].alias("period_best_return"),
    )


# Reference SQL (DuckDB dialect) for the report tables; tests compare.
_RANGE_CTE = f"""{CURRENT_BARS_CTE},
in_range AS (
  SELECT *, avg(close) OVER (PARTITION BY company_name ORDER BY date
                             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma
  FROM current_bars WHERE date BETWEEN DATE '{REPORT_START}' AND DATE '{REPORT_END}'
),
range_ends AS (
  SELECT company_name, min(date) AS d0, max(date) AS d1, avg(open) AS avg_open, avg(close) AS avg_close,
         stddev_samp(ma) AS volatility
  FROM in_range GROUP BY company_name
),
range_summary AS (
  SELECT e.company_name, e.avg_open, e.avg_close, e.volatility,
         CASE WHEN s.open IS NULL OR s.open = 0 THEN NULL ELSE (l.close - s.open) / s.open END AS period_return
  FROM range_ends e
  JOIN in_range s ON s.company_name = e.company_name AND s.date = e.d0
  JOIN in_range l ON l.company_name = e.company_name AND l.date = e.d1
)"""

COMPANY_REPORT_SQL = f"""WITH {_RANGE_CTE},
gapped AS (
  SELECT *, date - lag(date) OVER (PARTITION BY company_name ORDER BY date) AS gap FROM current_bars
),
whole AS (
  SELECT company_name, count(*) AS n_bars, avg(gap) AS mean_gap_days,
         avg(close) AS close_mean, stddev_samp(close) AS close_stddev,
         min(close) AS close_min, max(close) AS close_max,
         CAST(sum({" + ".join(f"CASE WHEN {c} IS NULL THEN 1 ELSE 0 END" for c in NUMERIC_COLUMNS)}) AS BIGINT)
           AS missing_cells,
         CASE WHEN regr_count(high, low) >= 2 AND regr_sxx(high, low) > 0 AND regr_syy(high, low) > 0
              THEN regr_sxy(high, low) / sqrt(regr_sxx(high, low) * regr_syy(high, low)) END AS corr_high_low
  FROM gapped GROUP BY company_name
)
SELECT w.*, r.avg_open, r.avg_close, r.volatility, r.period_return
FROM whole w LEFT JOIN range_summary r USING (company_name)"""

MARKET_REPORT_SQL = f"""WITH {_RANGE_CTE},
returns AS (
  SELECT date, company_name,
         CASE WHEN open IS NULL OR open = 0 THEN NULL ELSE (close - open) / open * 100 END AS r,
         (close - open) * volume AS adv
  FROM current_bars
),
best AS (
  SELECT date, company_name AS best_company, r AS best_daily_return FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY r DESC NULLS LAST, company_name) AS rn FROM returns
  ) t WHERE rn = 1
),
sums AS (
  SELECT date, coalesce(sum(CASE WHEN adv > 0 THEN adv END), 0) AS total_upside,
         coalesce(sum(CASE WHEN adv < 0 THEN -adv END), 0) AS total_downside
  FROM returns GROUP BY date
),
period_best AS (
  SELECT company_name AS period_best_company, period_return AS period_best_return FROM (
    SELECT *, row_number() OVER (ORDER BY period_return DESC NULLS LAST, company_name) AS rn FROM range_summary
  ) t WHERE rn = 1
)
SELECT b.date, b.best_company, b.best_daily_return, s.total_upside, s.total_downside,
       s.total_upside / NULLIF(s.total_downside, 0) AS upside_downside_ratio,
       p.period_best_company, p.period_best_return
FROM best b JOIN sums s USING (date) LEFT JOIN period_best p ON TRUE"""
