"""Runnable jobs: each takes a SparkSession and the folder holding the
tables (``bar_rows``, ``csv_lines``, ``companies``, ``periods``,
``watch_pairs`` as Parquet) and returns the job's result as a lazy
DataFrame.

Most jobs start from the current bar table (``current_bars``): one row per
company and trading day, the latest downloaded version of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestack.operators import (
    adjustments,
    approx,
    audit,
    backtest,
    calendar,
    correlation,
    features,
    history,
    indicators,
    periods,
    predictive_power,
    profile,
    returns,
    risk,
)
from candlestack.operators.curate import current_bars as curate
from candlestack.plans import forecasting, merge, nightly, reports
from candlestack.sources import csv_text, tables
from candlestack.sources.universe import load_universe as stack_universe


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate(tables.bar_rows(spark, tables_dir))


def _periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.periods(spark, tables_dir)


# Loading and curation ------------------------------------------------------

def curate_current_bars(spark, tables_dir):
    """The current bar table: one row per company and day, from its latest download."""
    return _bars(spark, tables_dir)


def load_bar_files(spark, tables_dir):
    """Typed bars of the arrived CSV files whose header is the expected one."""
    return csv_text.load_bar_files(tables.csv_lines(spark, tables_dir))


def bad_header_files(spark, tables_dir):
    """Arrived files rejected because their header is not the expected one."""
    return csv_text.bad_header_files(tables.csv_lines(spark, tables_dir))


def adjusted_bars(spark, tables_dir):
    """Prices of every current bar, adjusted for all dividends paid after it."""
    return adjustments.adjusted_bars(tables.bar_rows(spark, tables_dir))


def bars_as_of(spark, tables_dir):
    """Every version of every bar, with the time from which and to which it was held."""
    return history.bar_history(tables.bar_rows(spark, tables_dir))


def nightly_refresh(spark, tables_dir):
    """What the arrived files change, per company, and where it stands afterwards."""
    return nightly.nightly_refresh(tables.bar_rows(spark, tables_dir), tables.csv_lines(spark, tables_dir))


def load_universe(spark, tables_dir):
    """Every loaded bar row of a listed company, with its company_id; duplicates kept."""
    return stack_universe(tables.bar_rows(spark, tables_dir), tables.companies(spark, tables_dir))


def merge_new_files(spark, tables_dir):
    """The current bars with the accepted arrived files upserted; newest version wins."""
    return merge.merge_new_files(tables.bar_rows(spark, tables_dir), tables.csv_lines(spark, tables_dir))


def bar_quality_quarantine(spark, tables_dir):
    """Loaded rows failing a validity check, with the first failed check."""
    return audit.bar_quality_quarantine(tables.bar_rows(spark, tables_dir))


def file_load_audit(spark, tables_dir):
    """Per loaded file: rows, distinct lines, date coverage, missing cells, double loads."""
    return audit.file_load_audit(tables.bar_rows(spark, tables_dir))


def restatement_audit(spark, tables_dir):
    """Company days delivered in several versions and how their values were restated."""
    return audit.restatement_audit(tables.bar_rows(spark, tables_dir))


def universe_coverage(spark, tables_dir):
    """The company list against the current bars: missing, unlisted and covered companies."""
    return audit.universe_coverage(_bars(spark, tables_dir), tables.companies(spark, tables_dir))


# Profiling -----------------------------------------------------------------

def missing_counts(spark, tables_dir):
    """Per company: bars, and bars missing each numeric value."""
    return profile.missing_counts(_bars(spark, tables_dir))


def mean_sampling_gap(spark, tables_dir):
    """Per company: mean calendar days between consecutive bars."""
    return profile.mean_sampling_gap(_bars(spark, tables_dir))


def summary_stats(spark, tables_dir):
    """Per company and numeric column: count, mean, sample deviation, min and max."""
    return profile.summary_stats(_bars(spark, tables_dir))


def row_count(spark, tables_dir):
    """Per company: raw rows (all versions) and current bars."""
    return profile.row_count(tables.bar_rows(spark, tables_dir))


def head_tail(spark, tables_dir):
    """The 40 earliest and 40 latest bars of each company."""
    return profile.head_tail(_bars(spark, tables_dir))


def trading_gaps(spark, tables_dir):
    """Consecutive bars of a company more than five calendar days apart."""
    return profile.trading_gaps(_bars(spark, tables_dir))


def trading_halts(spark, tables_dir):
    """Stretches of five or more weekdays on which a company has no bar."""
    return profile.trading_halts(_bars(spark, tables_dir))


def intraday_range_stats(spark, tables_dir):
    """Per company and month: mean and greatest daily range relative to the close."""
    return profile.intraday_range_stats(_bars(spark, tables_dir))


# Correlation ---------------------------------------------------------------

def column_corr(spark, tables_dir):
    """Per company: Pearson correlation of high with low."""
    return correlation.column_corr(_bars(spark, tables_dir))


def corr_matrix(spark, tables_dir):
    """Per company: the 6 x 6 correlation matrix of the numeric columns, long form."""
    return correlation.corr_matrix(_bars(spark, tables_dir))


def cross_symbol_corr(spark, tables_dir):
    """Per listed pair: correlation of two companies' columns over shared dates."""
    return correlation.cross_symbol_corr(_bars(spark, tables_dir), tables.watch_pairs(spark, tables_dir))


def return_correlation_matrix(spark, tables_dir):
    """Correlation of daily returns for every company pair with 60+ shared days."""
    return correlation.return_correlation_matrix(_bars(spark, tables_dir))


# Calendar aggregations and candles -----------------------------------------

def weekly_mean(spark, tables_dir):
    """Mean open and close per company and ISO week."""
    return calendar.weekly_mean(_bars(spark, tables_dir))


def weekly_mean_as_written(spark, tables_dir):
    """Mean open and close per company, calendar year and ISO week number."""
    return calendar.weekly_mean(_bars(spark, tables_dir), as_written=True)


def monthly_mean(spark, tables_dir):
    """Mean open and close per company and month."""
    return calendar.monthly_mean(_bars(spark, tables_dir))


def yearly_mean(spark, tables_dir):
    """Mean open and close per company and year."""
    return calendar.yearly_mean(_bars(spark, tables_dir))


def month_over_month_change(spark, tables_dir):
    """Monthly mean close per company and its change from the previous month with bars."""
    return calendar.month_over_month_change(_bars(spark, tables_dir))


def candlesticks(spark, tables_dir):
    """Candlestick chart data for every bar: label, direction, body and wicks."""
    return calendar.candlesticks(_bars(spark, tables_dir))


def resample_bars(spark, tables_dir):
    """Month and year candles per company."""
    return calendar.resample_bars(_bars(spark, tables_dir))


# Periods -------------------------------------------------------------------

def period_average(spark, tables_dir):
    """Per requested period and company: bars, mean open and mean close."""
    return periods.period_average(_bars(spark, tables_dir), _periods(spark, tables_dir))


def period_return(spark, tables_dir):
    """Per requested period and company: return from first open to last close."""
    return periods.period_return(_bars(spark, tables_dir), _periods(spark, tables_dir))


def period_return_as_written(spark, tables_dir):
    """Period return needing bars dated exactly on both period ends."""
    return periods.period_return_as_written(_bars(spark, tables_dir), _periods(spark, tables_dir))


def best_period_return(spark, tables_dir):
    """Per requested period: the company with the highest period return."""
    return periods.best_period_return(_bars(spark, tables_dir), _periods(spark, tables_dir))


def period_leaderboard(spark, tables_dir):
    """Per requested period: every company ranked by period return."""
    return periods.period_leaderboard(_bars(spark, tables_dir), _periods(spark, tables_dir))


def period_volatility(spark, tables_dir):
    """Per period and company: moving-average volatility and extreme gaps."""
    return periods.period_volatility(_bars(spark, tables_dir), _periods(spark, tables_dir))


def period_scorecard(spark, tables_dir):
    """Per period and company: bars, means, return, volatility and gaps together."""
    return periods.period_scorecard(_bars(spark, tables_dir), _periods(spark, tables_dir))


# Indicators ----------------------------------------------------------------

def day_change(spark, tables_dir):
    """Close minus the previous bar's close."""
    return indicators.day_change_table(_bars(spark, tables_dir))


def day_change_as_written(spark, tables_dir):
    """Previous bar's close minus close."""
    return indicators.day_change_table(_bars(spark, tables_dir), as_written=True)


def moving_average(spark, tables_dir):
    """Trailing five-bar mean close."""
    return indicators.moving_average_table(_bars(spark, tables_dir))


def rolling_volatility(spark, tables_dir):
    """Population deviation of the last four closes."""
    return indicators.rolling_volatility_table(_bars(spark, tables_dir))


def momentum(spark, tables_dir):
    """Close minus the close five bars earlier."""
    return indicators.momentum_table(_bars(spark, tables_dir))


def rsi(spark, tables_dir):
    """Fourteen-bar relative strength index."""
    return indicators.rsi_table(_bars(spark, tables_dir))


def intraday_momentum_index(spark, tables_dir):
    """Fourteen-bar intraday momentum index."""
    return indicators.imi_table(_bars(spark, tables_dir))


def intraday_momentum_index_as_written(spark, tables_dir):
    """Intraday momentum index over fifteen bars."""
    return indicators.imi_table(_bars(spark, tables_dir), as_written=True)


def money_flow_index(spark, tables_dir):
    """Fourteen-bar money flow index."""
    return indicators.mfi_table(_bars(spark, tables_dir))


def money_flow_index_as_written(spark, tables_dir):
    """Money flow index over fifteen bars as 100 / (1 + P / N)."""
    return indicators.mfi_table(_bars(spark, tables_dir), as_written=True)


def drawdown(spark, tables_dir):
    """Per bar: running peak close and the drawdown from it."""
    return indicators.drawdown(_bars(spark, tables_dir))


def max_drawdown(spark, tables_dir):
    """Per company: deepest drawdown and the date reached."""
    return indicators.max_drawdown(_bars(spark, tables_dir))


def bollinger_bands(spark, tables_dir):
    """Per bar: 20-bar mean close with two-deviation bands."""
    return indicators.bollinger_bands(_bars(spark, tables_dir))


def indicator_panel(spark, tables_dir):
    """Every per-bar indicator in one table."""
    return indicators.indicator_panel(_bars(spark, tables_dir))


# Returns and rankings ------------------------------------------------------

def daily_return(spark, tables_dir):
    """Intraday return of every bar, in percent."""
    return returns.daily_returns(_bars(spark, tables_dir))


def excess_daily_return(spark, tables_dir):
    """Daily return next to the market mean return of the date."""
    return returns.excess_daily_return(_bars(spark, tables_dir))


def best_daily_return(spark, tables_dir):
    """Per date: the company with the best daily return."""
    return returns.best_daily_return(_bars(spark, tables_dir))


def daily_return_ranks(spark, tables_dir):
    """Every bar's return rank among the companies of its date."""
    return returns.daily_return_ranks(_bars(spark, tables_dir))


def top_movers_daily(spark, tables_dir):
    """Per date: the five biggest gainers and losers."""
    return returns.top_movers_daily(_bars(spark, tables_dir))


def upside_downside_ratio(spark, tables_dir):
    """Per date: positive over negative money advancement."""
    return returns.upside_downside_ratio(_bars(spark, tables_dir))


def upside_downside_ratio_complete(spark, tables_dir):
    """The ratio only on dates every company traded with usable values."""
    return returns.upside_downside_ratio_complete(_bars(spark, tables_dir))


def upside_downside_ratio_as_written(spark, tables_dir):
    """The legacy ratio: signed downside, the first company's gains counted as downside."""
    return returns.upside_downside_ratio_as_written(_bars(spark, tables_dir))


# Reports -------------------------------------------------------------------

def company_report(spark, tables_dir):
    """Per company: size, sampling, close statistics, missing cells, correlation, range figures."""
    return reports.company_summary(_bars(spark, tables_dir))


def market_report(spark, tables_dir):
    """Per date: best company, upside/downside, and the best company over the report range."""
    return reports.market_report(_bars(spark, tables_dir))


def risk_report(spark, tables_dir):
    """Per company: volatility, sensitivity to the market, and losses on its worst days."""
    return risk.risk_report(_bars(spark, tables_dir))


def rsi_backtest(spark, tables_dir):
    """Per company: buying oversold and selling overbought, compared with holding."""
    return backtest.rsi_backtest(_bars(spark, tables_dir))["summary"]


def rotation_backtest(spark, tables_dir):
    """Per month: holding the ten companies that gained most the month before, compared with holding all."""
    return backtest.rotation_backtest(_bars(spark, tables_dir))["months"]


def indicator_predictive_power(spark, tables_dir):
    """Per year: how well each indicator ranks companies by their next gain."""
    return predictive_power.indicator_predictive_power(_bars(spark, tables_dir))


# Features and forecasting --------------------------------------------------

def lag_features(spark, tables_dir):
    """Previous three bars' prices and the date three bars back."""
    return features.lag_features(_bars(spark, tables_dir))


def next_close_label(spark, tables_dir):
    """The next bar's close, the forecasting target."""
    return features.next_close_label(_bars(spark, tables_dir))


def feature_table(spark, tables_dir):
    """Label and 19 features per bar; incomplete rows dropped."""
    return features.feature_table(_bars(spark, tables_dir))


def feature_table_as_written(spark, tables_dir):
    """Legacy feature layout: yearly resets, momentum 0, fifteen-bar IMI, zeros for NULLs."""
    return features.feature_table_as_written(_bars(spark, tables_dir))


def train_test_split(spark, tables_dir):
    """Reproducible 80/20 split of the feature rows."""
    return features.train_test_split(features.feature_table(_bars(spark, tables_dir)))


def feature_vectors(spark, tables_dir):
    """The 19 features of each feature row packed into one array."""
    return features.feature_vectors(features.feature_table(_bars(spark, tables_dir)))


def fit_regression(spark, tables_dir):
    """One least-squares model per company: n_train, intercept, coefficients."""
    return forecasting.forecast_next_close(_bars(spark, tables_dir))["models"]


def predict_next_close(spark, tables_dir):
    """Predicted next close for every held-out row of a company with a model."""
    return forecasting.forecast_next_close(_bars(spark, tables_dir))["predictions"]


def regression_metrics(spark, tables_dir):
    """Per company: n_test, RMSE and R^2 on its held-out rows."""
    return forecasting.forecast_next_close(_bars(spark, tables_dir))["metrics"]


def prediction_series(spark, tables_dir):
    """Actual and predicted next close by date, ordered for charting."""
    preds = forecasting.forecast_next_close(_bars(spark, tables_dir))["predictions"]
    return preds.orderBy("company_name", "date")


def forecast_next_close(spark, tables_dir):
    """The whole forecast job; returns the held-out predictions."""
    return forecasting.forecast_next_close(_bars(spark, tables_dir))["predictions"]


def forecast_as_written(spark, tables_dir):
    """The legacy forecast run: zero-filled yearly features, Spark's random split."""
    return forecasting.forecast_as_written(_bars(spark, tables_dir))["predictions"]


def time_split_forecast(spark, tables_dir):
    """Evaluation holding out each company's latest fifth of rows."""
    return forecasting.time_split_forecast(_bars(spark, tables_dir))


def walk_forward_forecast(spark, tables_dir):
    """Yearly refit on all earlier rows, predicting each year."""
    return forecasting.walk_forward(_bars(spark, tables_dir))


def forecast_with_mfi(spark, tables_dir):
    """Evaluation with the money flow index as a twentieth feature."""
    return forecasting.forecast_with_mfi(_bars(spark, tables_dir))["metrics"]


def next_session_forecast(spark, tables_dir):
    """Every company's next close, predicted from its latest bar."""
    return forecasting.next_session_forecast(_bars(spark, tables_dir))


def direction_forecast(spark, tables_dir):
    """Every company's chance that its next close is higher."""
    return forecasting.direction_forecast(_bars(spark, tables_dir))["forecast"]


def compare_forecast_models(spark, tables_dir):
    """Errors of three forecasting models per company on the same held-out rows."""
    return forecasting.compare_models(_bars(spark, tables_dir))


# Approximate statistics ----------------------------------------------------

def approx_return_quantiles(spark, tables_dir):
    """Per company: approximate 5/25/50/75/95th percentiles of daily returns."""
    return approx.approx_return_quantiles(_bars(spark, tables_dir))


def approx_summary_percentiles(spark, tables_dir):
    """Per company and column: approximate quartiles."""
    return approx.approx_summary_percentiles(_bars(spark, tables_dir))


def approx_active_companies(spark, tables_dir):
    """Per year: approximate number of companies with bars."""
    return approx.approx_active_companies(_bars(spark, tables_dir))
