"""Rotation, predictive power and direction forecasts against plain Python."""

import datetime as dt
from statistics import mean

import numpy as np
import pytest
from candlestack.operators import backtest
from candlestack.operators.curate import current_bars
from candlestack.plans import forecasting
from candlestack.sources import tables

BARS = "company_name string, date date, open double, high double, low double, close double, volume double, adj_close double"


@pytest.fixture(scope="module")
def bars(spark, small_dir):
    return current_bars(tables.bar_rows(spark, small_dir)).cache()


def made(spark, rows):
    """Bars with only an open and a close."""
    return spark.createDataFrame([(c, dt.date.fromisoformat(d), o, o, o, x, 1.0, x) for c, d, o, x in rows], BARS)


def test_rotation_by_hand(spark):
    rows = [
        ("a", "2020-01-02", 10.0, 11.0), ("a", "2020-01-31", 11.0, 12.0), ("b", "2020-01-03", 10.0, 12.0), ("c", "2020-01-03", 10.0, 11.0), ("d", "2020-01-03", None, 99.0),
        ("a", "2020-02-03", 10.0, 15.0), ("c", "2020-02-03", 10.0, 5.0),  # b has no bar in February
        ("c", "2020-04-01", 10.0, 20.0),  # nothing is known of March
        ("a", "2020-05-01", 0.0, 20.0),  # no return in May
    ]
    found = backtest.rotation_backtest(made(spark, rows), n_held=2)
    assert sorted((str(r.period_start), r.company_name) for r in found["held"].collect()) == [("2020-02-01", "a"), ("2020-02-01", "b"), ("2020-05-01", "c")]
    assert [(str(r[0]), *r[1:]) for r in sorted(found["months"].collect())] == [("2020-02-01", 2, 0.25, 0.0, 1.25, 1.0), ("2020-05-01", 1, 0.0, 0.0, 1.25, 1.0)]
    assert backtest.rotation_backtest(made(spark, rows).limit(0))["months"].count() == 0


def mean_ranks(values):
    return [sum(v < x for v in values) + (sum(v == x for v in values) + 1) / 2 for x in values]


def test_direction_forecast_without_train_rows(spark):
    out = forecasting.direction_forecast(made(spark, [("a", "2020-01-02", 1.0, 2.0)]))
    assert [tuple(r) for r in out["forecast"].collect()] == [("a", dt.date(2020, 1, 2), None)]
