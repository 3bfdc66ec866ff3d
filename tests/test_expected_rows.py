"""Rows worked out by hand for model inputs and reports, with nulls and ties."""

import datetime as dt
import math

import pytest

from candlestack.operators import calendar, features, profile
from candlestack.plans import forecasting, reports

D = dt.date
SCHEMA = "company_name string, date date, open double, high double, low double, close double, volume double, adj_close double"


def day(n):
    """Weekdays from Monday, 15 April 2019 on."""
    return D(2019, 4, 15) + dt.timedelta(n + n // 5 * 2)


def rising(name, closes, opens=None, high_missing=()):
    """Made-up bars that open 1 below their close, with a high 1 above and a low 2 below it."""
    opens = opens or {}
    return [
        (name, day(i), opens.get(i, c - 1.0), None if i in high_missing else c + 1.0, c - 2.0, float(c), 100.0, float(c)) for i, c in enumerate(closes)
    ]


@pytest.fixture(scope="module")
def series(spark):
    """Company A has eight bars; in B the fifth high is missing, in C the last close."""
    a = rising("A", [10, 11, 12, 13, 14, 15, 17, 16], {6: 18.0})
    b = rising("B", range(20, 31), high_missing=[5])
    c = [(*row[:5], None, *row[6:]) if i == 6 else row for i, row in enumerate(rising("C", range(1, 8)))]
    return spark.createDataFrame(a + b + c, SCHEMA).repartition(5)


def by_key(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_feature_table(series):
    got = by_key(features.feature_table(series), "company_name", "date")
    # A bar needs five bars before it and one after; a missing high takes the three bars after it along.
    assert set(got) == {("A", day(5)), ("A", day(6)), ("B", day(9))}
    names = ["label", *features.FEATURES]
    assert list(got["A", day(5)].asDict()) == ["company_name", "date", *names]
    assert [got["A", day(5)][n] for n in names] == [
        17, 16, 15, 14, 13, 13, 12, 11, 10, 14, 13, 12, 11, 15, 14, 13, 12, 5, 100, pytest.approx(math.sqrt(1.25)),
    ]
    # Seven bars so far: six gained 1 between open and close, the last lost 1.
    assert [got["A", day(6)][n] for n in ("label", "open", "momentum", "imi", "volatility")] == [
        16, 18, 6, pytest.approx(600 / 7), pytest.approx(math.sqrt(2.1875)),
    ]


def test_feature_vectors(series):
    got = by_key(features.feature_vectors(features.feature_table(series)), "company_name", "date")["A", day(5)]
    assert got.label == 17 and got.features[:-1] == [16, 15, 14, 13, 13, 12, 11, 10, 14, 13, 12, 11, 15, 14, 13, 12, 5, 100]


def test_lag_features(series):
    got = by_key(features.lag_features(series), "company_name", "date")
    assert len(got) == 8 + 11 + 7
    assert list(got["A", day(0)])[2:] == [None] * 13
    assert list(got["A", day(2)])[2:] == [12, 11, None, 9, 8, None, 10, 9, None, 11, 10, None, None]
    assert list(got["B", day(6)])[2:] == [None, 25, 24, 23, 22, 21, 24, 23, 22, 25, 24, 23, day(3)]


def test_candlesticks(spark):
    """Made-up bars: up, flat, down, and one value missing in turn."""
    prices = [(10, 15, 8, 12), (10, 11, 9, 10), (10, 12, 5, 7), (None, 12, 5, 7), (10, None, 5, 7), (10, 12, None, 7), (10, 12, 5, None)]
    bars = spark.createDataFrame([("A", D(2020, 3, 9 + i), *[None if p is None else float(p) for p in own], 1.0, 1.0) for i, own in enumerate(prices)], SCHEMA)
    got = [tuple(r)[1:] for r in calendar.candlesticks(bars).orderBy("date").collect()]
    assert got == [
        (D(2020, 3, 9), 2020, 3, "9 Mar", "up", 2, 3, 2), (D(2020, 3, 10), 2020, 3, "10 Mar", "up", 0, 1, 1), (D(2020, 3, 11), 2020, 3, "11 Mar", "down", -3, 2, 2),
        (D(2020, 3, 12), 2020, 3, "12 Mar", None, None, None, None), (D(2020, 3, 13), 2020, 3, "13 Mar", "down", -3, None, 2),
        (D(2020, 3, 14), 2020, 3, "14 Mar", "down", -3, 2, None), (D(2020, 3, 15), 2020, 3, "15 Mar", None, None, None, None),
    ]


def test_row_count(spark):
    """A day loaded three times is one bar; a row without a date is none; rows without a company don't count."""
    rows = [("A", dt.datetime(2020, 1, 1))] * 3 + [("A", dt.datetime(2020, 1, 2)), ("A", None), ("a", None), (None, dt.datetime(2020, 1, 1))]
    got = profile.row_count(spark.createDataFrame(rows, "company_name string, date timestamp_ntz")).collect()
    assert {tuple(r) for r in got} == {("A", 5, 2), ("a", 1, 0)}


def test_head_tail(series):
    got = {tuple(r)[:4] for r in profile.head_tail(series.where("company_name = 'A'"), 3).collect()}
    assert got == {("A", "first", i + 1, day(i)) for i in range(3)} | {("A", "last", i + 1, day(7 - i)) for i in range(3)}
    short = profile.head_tail(series.where("company_name = 'A'")).collect()
    assert len(short) == 16 and {r.nth for r in short if r.position == "last"} == set(range(1, 9))


@pytest.fixture(scope="module")
def market(spark):
    """Made-up bars of three companies around the report's range, 18 April to 16 May 2019."""
    rows = [
        ("A", D(2019, 4, 17), 10.0, 12.0, 9.0, 11.0, 10.0, 1.0), ("A", D(2019, 4, 18), 10.0, 12.0, 9.0, 11.0, 10.0, 1.0), ("A", D(2019, 5, 16), 10.0, 14.0, 8.0, 12.0, 5.0, None),
        ("B", D(2019, 4, 18), 20.0, 23.0, 19.0, 22.0, None, 1.0), ("B", D(2019, 5, 17), 0.0, 90.0, 1.0, 50.0, 2.0, 1.0), ("C", D(2019, 4, 18), 10.0, 11.0, 7.0, 8.0, 30.0, 1.0),
        ("C", D(2019, 5, 16), 5.0, 13.0, None, 12.0, 1.0, 1.0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_market_report(market):
    got = {r.date: tuple(r)[1:] for r in reports.market_report(market).collect()}
    # Over the range A gained 12 / 10 - 1, as much as C, and B 22 / 20 - 1; A comes first by name.
    best = ("A", pytest.approx(0.2))
    assert got == {
        D(2019, 4, 17): ("A", 10, 10, 0, None, *best),
        # A and B both gained 10 %; B's volume is unknown and C lost 2 on each of 30.
        D(2019, 4, 18): ("A", 10, 10, 60, pytest.approx(1 / 6), *best),
        D(2019, 5, 16): ("C", 140, 17, 0, None, *best),
        D(2019, 5, 17): ("B", None, 100, 0, None, *best),
    }


def test_company_report(market):
    got = {r.company_name: r.asDict() for r in reports.company_summary(market).collect()}
    assert set(got) == {"A", "B", "C"}
    want = {
        # Five-bar means within the range: 11, then 11.5.
        "A": dict(n_bars=3, mean_gap_days=14.5, close_mean=34 / 3, close_stddev=math.sqrt(1 / 3), close_min=11, close_max=12, missing_cells=1, corr_high_low=-1.0,
                  avg_open=10, avg_close=11.5, volatility=math.sqrt(0.125), period_return=0.2),
        "B": dict(n_bars=2, mean_gap_days=29, close_mean=36, close_stddev=math.sqrt(392), close_min=22, close_max=50, missing_cells=1, corr_high_low=-1.0,
                  avg_open=20, avg_close=22, volatility=None, period_return=0.1),
        "C": dict(n_bars=2, mean_gap_days=28, close_mean=10, close_stddev=math.sqrt(8), close_min=8, close_max=12, missing_cells=1, corr_high_low=None,
                  avg_open=7.5, avg_close=10, volatility=math.sqrt(2), period_return=0.2),
    }
    for name, row in want.items():
        assert {k: v for k, v in got[name].items() if k != "company_name"} == {k: None if v is None else pytest.approx(v) for k, v in row.items()}


def test_prediction_series(spark):
    """Closes that rise by 1 each bar are predicted exactly, for held-out bars only."""
    bars = spark.createDataFrame(rising("A", range(10, 110)), SCHEMA)
    split = {r.date: r.split for r in features.train_test_split(features.feature_table(bars)).collect()}
    got = {r.date: r for r in forecasting.forecast_next_close(bars)["predictions"].collect()}
    assert set(got) == {date for date, part in split.items() if part == "test"} and len(got) > 5
    close = {day(i): 10 + i for i in range(100)}
    assert all(r.label == close[date] + 1 and r.prediction == pytest.approx(r.label) for date, r in got.items())
