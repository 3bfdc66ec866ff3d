"""Ranks by buckets: ties, neighbouring buckets, far values and missing ones."""

import datetime as dt

from candlestack.operators.periods import period_leaderboard
from candlestack.operators.returns import daily_return_ranks

DAY = dt.date(2024, 1, 2)
BARS = "company_name string, date date, open double, close double"


def test_ranks_across_and_inside_buckets(spark):
    closes = {"a": 101.0, "b": 101.0, "c": 101.001, "d": 900.0, "e": 950.0, "f": 99.0, "g": None, "h": 1.0, "i": 100.0}
    bars = spark.createDataFrame([(name, DAY, 100.0, close) for name, close in closes.items()], BARS)
    found = {r.company_name: (r.return_rank, r.n_ranked) for r in daily_return_ranks(bars).collect()}
    ranks = {"e": 1, "d": 2, "c": 3, "a": 4, "b": 4, "i": 6, "f": 7, "h": 8, "g": None}
    assert found == {name: (rank, 8) for name, rank in ranks.items()}


def test_a_date_without_returns_ranks_nothing(spark):
    bars = spark.createDataFrame([("a", DAY, 0.0, 1.0), ("b", DAY, None, 1.0)], BARS)
    assert {(r.return_rank, r.n_ranked) for r in daily_return_ranks(bars).collect()} == {(None, 0)}


def test_leaderboard_breaks_ties_by_name(spark):
    closes = {"b": 110.0, "a": 110.0, "c": 110.01, "d": 5000.0, "e": 6000.0, "f": 50.0, "g": None}
    bars = spark.createDataFrame([(name, DAY, 100.0, close) for name, close in closes.items()], BARS)
    periods = spark.createDataFrame([(7, DAY, DAY), (8, DAY, DAY)], "period_id bigint, start_date date, end_date date")
    found = [(r.period_id, r.position, r.company_name) for r in period_leaderboard(bars, periods).collect()]
    assert sorted(found) == [(p, i + 1, name) for p in (7, 8) for i, name in enumerate("edcabf")]
