"""Model inputs for next-close forecasting.

The feature row of a bar holds its four prices, the previous three bars'
prices, momentum, the intraday momentum index and the rolling volatility;
the label is the next bar's close.  Everything is computed with one
window spec over the company series (one shuffle, one sort).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack.functions.columns import PRICE_COLUMNS, split_bucket
from candlestack.operators.curate import CURRENT_BARS_CTE
from candlestack.operators.indicators import (
    series_window,
    intraday_momentum_index,
    last_bars,
    momentum,
    money_flow_index,
    rolling_volatility,
    with_series_helpers,
)

LAGS = (1, 2, 3)

# Model features, in the order they enter the vector.
FEATURES = [
    "high", "high1", "high2", "high3",
    "low", "low1", "low2", "low3",
    "open", "open1", "open2", "open3",
    "close", "close1", "close2", "close3",
    "momentum",
    "imi",
    "volatility",
]

# The same list with the money flow index as a twentieth feature.
FEATURES_WITH_MFI = [*FEATURES, "mfi"]


def _lag_columns(same_year: bool = False) -> list[Column]:
    cols = []
    for p in PRICE_COLUMNS:
        for k in LAGS:
            v = F.lag(p, k).over(series_window())
            if same_year:
                v = F.when(F.year(F.lag("date", k).over(series_window())) == F.year("date"), v)
            cols.append(v.alias(f"{p}{k}"))
    return cols


def lag_features(bars: DataFrame) -> DataFrame:
    """Previous one to three bars' prices, and the date three bars back."""
    return bars.select(
        "company_name", "date", *_lag_columns(), F.lag("date", 3).over(series_window()).alias("date3")
    )


def next_close_label(bars: DataFrame) -> DataFrame:
    return bars.select("company_name", "date", F.lead("close").over(series_window()).alias("label"))


def feature_rows(bars: DataFrame, with_mfi: bool = False) -> DataFrame:
    """Label and features of every bar, NULL where the series is too short.
    A company's latest bar has no label; ``is_latest`` marks it."""
    src = with_series_helpers(bars) if with_mfi else bars
    extra = [money_flow_index(14).alias("mfi")] if with_mfi else []
    names = FEATURES_WITH_MFI if with_mfi else FEATURES
    wide = src.select(
        "company_name",
        "date",
        F.lead("close").over(series_window()).alias("label"),
        *PRICE_COLUMNS,
        *_lag_columns(),
        momentum(5).alias("momentum"),
        intraday_momentum_index(14).alias("imi"),
        rolling_volatility(4).alias("volatility"),
        *extra,
        F.lead("date").over(series_window()).isNull().alias("is_latest"),
    )
    return wide.select("company_name", "date", "label", *names, "is_latest")


def feature_table(bars: DataFrame, with_mfi: bool = False) -> DataFrame:
    """Label and features per bar; rows with any NULL are dropped."""
    return feature_rows(bars, with_mfi).drop("is_latest").dropna()


def feature_table_as_written(bars: DataFrame) -> DataFrame:
    """Features in the legacy layout.

    Lags, label and volatility restart every calendar year, momentum is the
    constant 0, the index uses a fifteen-bar frame over the whole series,
    and every NULL becomes 0 (so a year's last bar has label 0).  The year
    reset is expressed on the company window (a lagged value counts only if
    it falls in the same year), so it shares the single shuffle.
    """
    same_year_next = F.year(F.lead("date").over(series_window())) == F.year("date")
    frame = last_bars(4)
    vol_ok = (F.count("close").over(frame) == 4) & (F.year(F.lag("date", 3).over(series_window())) == F.year("date"))
    wide = bars.select(
        "company_name",
        "date",
        F.when(same_year_next, F.lead("close").over(series_window())).alias("label"),
        *PRICE_COLUMNS,
        *_lag_columns(same_year=True),
        F.lit(0.0).alias("momentum"),
        intraday_momentum_index(15).alias("imi"),
        F.when(vol_ok, F.stddev_pop("close").over(frame)).alias("volatility"),
    )
    return wide.select("company_name", "date", "label", *FEATURES).fillna(0.0)


def with_split(features: DataFrame, test_percent: int = 20, seed: int = 42) -> DataFrame:
    """Adds ``split``: "test" for a reproducible ``test_percent`` of rows.

    The bucket is a hash of (company, date, seed), so membership never
    depends on partitioning, row order or cluster size.
    """
    test = split_bucket("company_name", "date", seed) < test_percent
    return features.withColumn("split", F.when(test, "test").otherwise("train"))


def with_time_split(features: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Adds ``split``: per company, rows after the first floor(0.8 n) by date
    are "test"."""
    w = Window.partitionBy("company_name").orderBy("date")
    n = F.count(F.lit(1)).over(Window.partitionBy("company_name"))
    cut = F.floor(n * F.lit(train_fraction))
    return features.withColumn("split", F.when(F.row_number().over(w) > cut, "test").otherwise("train"))


def train_test_split(features: DataFrame) -> DataFrame:
    return with_split(features).select("company_name", "date", "split")


def feature_vectors(features: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Packs the features, in list order, into one array column."""
    names = names or FEATURES
    return features.select("company_name", "date", "label", F.array(*names).alias("features"))


# Reference SQL (DuckDB dialect) for the results above; tests compare.
_W = "PARTITION BY company_name ORDER BY date"
_LAGS_SQL = ",\n       ".join(f"lag({p}, {k}) OVER ({_W}) AS {p}{k}" for p in PRICE_COLUMNS for k in LAGS)

LAG_FEATURES_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT company_name, date,
       {_LAGS_SQL},
       lag(date, 3) OVER ({_W}) AS date3
FROM current_bars"""

NEXT_CLOSE_LABEL_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT company_name, date, lead(close) OVER ({_W}) AS label FROM current_bars"""

FEATURE_ROWS_CTE = f"""{CURRENT_BARS_CTE},
wide AS (
  SELECT company_name, date, lead(close) OVER ({_W}) AS label, high, low, open, close,
         {_LAGS_SQL},
         close - lag(close, 5) OVER ({_W}) AS momentum,
         (sum(CASE WHEN close > open THEN close - open ELSE 0 END)
            OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) * 100)
         / NULLIF(sum(CASE WHEN close > open THEN close - open ELSE 0 END)
                    OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
                  + sum(CASE WHEN open > close THEN open - close ELSE 0 END)
                    OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW), 0) AS imi,
         CASE WHEN count(close) OVER ({_W} ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) = 4
              THEN stddev_pop(close) OVER ({_W} ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) END AS volatility
  FROM current_bars
),
feature_rows AS (
  SELECT company_name, date, label, {", ".join(FEATURES)} FROM wide
  WHERE label IS NOT NULL AND {" AND ".join(f"{f} IS NOT NULL" for f in FEATURES)}
)"""

FEATURE_TABLE_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT * FROM feature_rows"""

_WY = "PARTITION BY company_name, year(date) ORDER BY date"
FEATURE_TABLE_AS_WRITTEN_SQL = f"""WITH {CURRENT_BARS_CTE},
wide AS (
  SELECT company_name, date, lead(close) OVER ({_WY}) AS label, high, low, open, close,
         {",".join(f"lag({p}, {k}) OVER ({_WY}) AS {p}{k}" for p in PRICE_COLUMNS for k in LAGS)},
         CAST(0.0 AS DOUBLE) AS momentum,
         (sum(CASE WHEN close > open THEN close - open ELSE 0 END)
            OVER ({_W} ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) * 100)
         / NULLIF(sum(CASE WHEN close > open THEN close - open ELSE 0 END)
                    OVER ({_W} ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)
                  + sum(CASE WHEN open > close THEN open - close ELSE 0 END)
                    OVER ({_W} ROWS BETWEEN 14 PRECEDING AND CURRENT ROW), 0) AS imi,
         CASE WHEN count(close) OVER ({_WY} ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) = 4
              THEN stddev_pop(close) OVER ({_WY} ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) END AS volatility
  FROM current_bars
)
SELECT company_name, date, coalesce(label, 0) AS label,
       {", ".join(f"coalesce({f}, 0) AS {f}" for f in FEATURES)}
FROM wide"""

SPLIT_SQL = (
    "CASE WHEN ('0x' || substr(md5(company_name || '|' || strftime(date, '%Y-%m-%d') || '|42'), 1, 8))::BIGINT"
    " % 100 < 20 THEN 'test' ELSE 'train' END"
)

TRAIN_TEST_SPLIT_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT company_name, date, {SPLIT_SQL} AS split FROM feature_rows"""

FEATURE_VECTORS_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT company_name, date, label, [{", ".join(FEATURES)}] AS features FROM feature_rows"""
