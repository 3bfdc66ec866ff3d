"""Expected rows worked out by hand from what each job promises."""

import datetime as dt

import pytest

from candlestack.operators import calendar, indicators, periods, profile, returns
from candlestack.sources import universe

D = dt.date
SCHEMA = "date date, high double, low double, open double, close double, volume double, adj_close double, company_name string"


@pytest.fixture(scope="module")
def bars(spark):
    """Made-up bars of three companies; 2021-03-08 is a Monday."""
    rows = [
        (D(2021, 3, 1), 12.0, 8.0, 9.0, 10.0, 100.0, 10.0, "A"), (D(2021, 3, 8), 15.0, 10.0, 10.0, 20.0, 200.0, 20.0, "A"),
        (D(2021, 3, 15), 16.0, 8.0, 20.0, 10.0, 300.0, 10.0, "A"), (D(2021, 3, 23), None, 8.0, 10.0, 0.0, None, 10.0, "A"),
        (D(2021, 3, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, "B"), (D(2021, 3, 8), 2.0, 2.0, 2.0, 3.0, 2.0, 2.0, "B"), (D(2021, 3, 15), 9.0, 3.0, 3.0, 2.0, 3.0, 9.0, "B"),
        (D(2021, 4, 1), None, None, None, None, None, None, "C"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_trading_halts(bars):
    # 9 to 22 March 2021 without the 15th: the week after the 15th and Monday the 22nd are lost.
    assert rows(profile.trading_halts(bars)) == [("A", D(2021, 3, 15), D(2021, 3, 23), 5)]
    assert len(rows(profile.trading_halts(bars, min_weekdays=4))) == 5


def test_weekdays_lost_equal_counting_them(spark):
    days = [D(2021, 1, 1) + dt.timedelta(n) for n in (0, 1, 2, 3, 5, 9, 16, 17, 24, 31, 38, 45, 53)]
    bars = spark.createDataFrame([(d, *[1.0] * 6, "A") for d in days], SCHEMA)
    between = {(a, b): sum((a + dt.timedelta(i)).weekday() < 5 for i in range(1, (b - a).days)) for a, b in zip(days, days[1:])}
    assert {(r.gap_start, r.gap_end): r.weekdays_lost for r in profile.trading_halts(bars, 0).collect()} == between


def test_intraday_range_stats(bars):
    assert rows(profile.intraday_range_stats(bars)) == [
        ("A", 2021, 3, pytest.approx((0.4 + 0.25 + 0.8) / 3), 0.8), ("B", 2021, 3, pytest.approx(1.0), 3.0), ("C", 2021, 4, None, None),
    ]


def test_mean_sampling_gap(bars):
    assert rows(profile.mean_sampling_gap(bars)) == [("A", pytest.approx(22 / 3), 3), ("B", 7.0, 2), ("C", None, 0)]


def test_changes_and_averages_of_any_column(spark, bars):
    change = indicators.day_change_table(bars.where("company_name = 'A'"), column="volume")
    assert [r.volume_change for r in change.sort("date").collect()] == [None, 100.0, 100.0, None]
    march = spark.createDataFrame([(7, "march", D(2021, 3, 2), D(2021, 3, 31))], "period_id int, label string, start_date date, end_date date")
    assert rows(periods.period_average(bars, march, ("high",))) == [(7, "A", 3, 15.5), (7, "B", 2, 5.5)]


def test_counts_and_ranks(bars):
    missing = {r.company_name: (r.n_bars, r.missing_high, r.missing_close) for r in profile.missing_counts(bars).collect()}
    assert missing == {"A": (4, 1, 0), "B": (3, 0, 0), "C": (1, 1, 1)}
    ranks = {(r.company_name, r.date.day): (r.return_rank, r.n_ranked) for r in returns.daily_return_ranks(bars).collect()}
    # On the 8th A gains 100 % and B 50 %; on the 15th A loses half and B a third.
    assert ranks[("A", 8)] == (1, 2) and ranks[("B", 8)] == (2, 2) and ranks[("A", 15)] == (2, 2) and ranks[("C", 1)] == (None, 0)
    year = {r.company_name: r.avg_close for r in calendar.yearly_mean(bars).collect()}
    assert year == {"A": 10.0, "B": 2.0, "C": None}


def test_load_universe_keeps_every_row_of_listed_companies(spark, bars):
    raw = bars.selectExpr("*", "'f' as file_name", "2 as line_no", "timestamp_ntz'2021-01-01' as loaded_at")
    listed = spark.createDataFrame([(1, "B"), (2, "B"), (3, "b")], "company_id bigint, company_name string")
    assert sorted(r.company_id for r in universe.load_universe(raw.union(raw), listed).collect()) == [1] * 6 + [2] * 6
