"""Adjusted histories, backtests, risk and nightly refreshes, against plain
Python over the stored tables and rows worked out by hand."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from candlestack import jobs
from candlestack.operators import adjustments, backtest, history, risk
from candlestack.operators.curate import current_bars
from candlestack.operators.indicators import indicator_panel
from candlestack.sources import tables
from tests.conftest import data_dir
from tests.frames import diff_rows, rows_of_spark

D = dt.date
ROWS = "date timestamp_ntz, open double, high double, low double, close double, volume double, adj_close double, company_name string, file_name string, line_no int, loaded_at timestamp_ntz"


def number(x):
    return None if x is None or math.isnan(x) else x


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored_dir(request):
    return data_dir(request.param)


def plain_current(rows):
    """The newest row of each company and date."""
    best = {}
    for r in rows:
        if r.date is not None and r.company_name is not None:
            key, version = (r.company_name, r.date.date()), (r.loaded_at, r.file_name, r.line_no)
            if key not in best or version > best[key][0]:
                best[key] = version, r
    series = defaultdict(list)
    for (name, date), (_, r) in sorted(best.items()):
        series[name].append((date, r))
    return series


def usable(r):
    close, adjusted = number(r.close), number(r.adj_close)
    return close is not None and adjusted is not None and close > 0 and adjusted > 0


def test_adjusted_bars_match_a_plain_loop(spark, stored_dir):
    rows = tables.bar_rows(spark, stored_dir).collect()
    downloads = defaultdict(dict)
    for r in rows:
        if r.date is not None and r.company_name is not None and usable(r):
            held = downloads[r.company_name, r.loaded_at, r.file_name]
            if r.date.date() not in held or held[r.date.date()][0] <= r.line_no:
                held[r.date.date()] = r.line_no, r.adj_close / r.close
    of_company = defaultdict(list)
    for (name, *version), held in sorted(downloads.items(), reverse=True):
        of_company[name].append(held)
    want = {}
    for name, series in plain_current(rows).items():
        adjustment, steps = 1.0, {}
        good = [date for date, r in series if usable(r)]
        for before, date in zip(good, good[1:]):
            both = next((held for held in of_company[name] if before in held and date in held), None)
            steps[date] = both[before][1] / both[date][1] if both else 1.0
        for date, r in reversed(series):
            want[name, date] = r, adjustment
            adjustment *= steps.get(date, 1.0)
    got = adjustments.adjusted_bars(tables.bar_rows(spark, stored_dir)).collect()
    assert len(got) == len(want)
    for g in got:
        r, adjustment = want[g.company_name, g.date]
        assert g.adjustment == pytest.approx(adjustment, rel=1e-9)
        for c in ("open", "high", "low", "close"):
            assert g[c] == (None if number(r[c]) is None else pytest.approx(r[c] * adjustment, rel=1e-9))


def test_adjustment_of_overlapping_downloads(spark):
    """Made-up downloads: file a (days 1 to 3) is older than b (days 2 to 4); day 5 stands alone in c."""
    def row(day, close, adjusted, file, line, loaded):
        return (dt.datetime(2020, 1, day), 10.0, 10.0, 10.0, close, 1.0, adjusted, "A", file, line, dt.datetime(2020, 2, loaded))

    rows = [
        row(1, 10.0, 8.0, "a", 2, 1), row(2, 10.0, 9.0, "a", 3, 1), row(3, 10.0, 10.0, "a", 4, 1),
        row(2, 10.0, 6.0, "b", 2, 2), row(3, 10.0, 7.5, "b", 3, 2), row(3, 10.0, 8.0, "b", 4, 2), row(4, 10.0, 10.0, "b", 5, 2), row(5, 20.0, 20.0, "c", 2, 3),
    ]
    got = {r.date.day: r.adjustment for r in adjustments.adjusted_bars(spark.createDataFrame(rows, ROWS)).collect()}
    # 5 has no download with 4; 3 to 4 is 0.8 and 2 to 3 is 0.6 / 0.8 in b; 1 to 2 is 8 / 9 in a.
    assert got == {5: 1.0, 4: 1.0, 3: pytest.approx(0.8), 2: pytest.approx(0.6), 1: pytest.approx(0.6 * 8 / 9)}


def test_backtest_matches_a_plain_loop(spark, stored_dir):
    rsi = {(r.company_name, r.date): r.rsi for r in jobs.rsi(spark, stored_dir).collect()}
    want, trades = {}, set()
    for name, series in plain_current(tables.bar_rows(spark, stored_dir).collect()).items():
        bought, gain, buys, sells, closes = None, 1.0, 0, 0, []
        for i, (date, r) in enumerate(series):
            close, index = number(r.close), rsi[name, date]
            if close is None or close <= 0:
                continue
            closes.append(close)
            if i < 14 or index is None:
                continue
            if bought is None and round(index, 6) < 30:
                bought, buys = (date, close), buys + 1
            elif bought and round(index, 6) > 70:
                gain, sells = gain * close / bought[1], sells + 1
                trades.add((name, *bought, date, close))
                bought = None
        if bought:
            gain *= closes[-1] / bought[1]
            trades.add((name, *bought, None, None))
        want[name] = (buys, sells, pytest.approx(gain - 1), pytest.approx(closes[-1] / closes[0] - 1) if closes else None)
    found = backtest.rsi_backtest(current_bars(tables.bar_rows(spark, stored_dir)))
    assert {tuple(r) for r in found["trades"].collect()} == trades and trades
    assert {r.company_name: tuple(r)[1:] for r in found["summary"].collect()} == want


def test_risk_by_hand(spark):
    """Made-up returns in per cent; company D never has any."""
    returns = {"A": [1, -2, 3, -4] * 10 + [-9], "B": [5, 5], "C": [2]}
    bars = [(name, D(2020, 1, 1) + dt.timedelta(i), 100.0, 100.0 + r) for name, own in returns.items() for i, r in enumerate(own)]
    bars += [("D", D(2020, 1, 1), 0.0, 5.0), ("D", D(2020, 1, 2), None, 5.0), ("A", D(2021, 1, 1), 100.0, None)]
    got = {r.company_name: r for r in risk.risk_report(spark.createDataFrame(bars, "company_name string, date date, open double, close double")).collect()}
    assert set(got) == {"A", "B", "C"}
    # 41 returns: three worst days, -9 and two of the ten -4.
    assert (got["A"].n_returns, got["A"].value_at_risk, got["A"].expected_shortfall) == (41, -4.0, pytest.approx(-17 / 3))
    assert (got["B"].volatility, got["B"].value_at_risk, got["B"].beta) == (0.0, 5.0, 0.0)
    assert (got["C"].volatility, got["C"].beta, got["C"].expected_shortfall) == (None, None, 2.0)
    # The market is A alone from the third day on, and the mean of all before.
    own = returns["A"]
    market = [8 / 3, 1.5, *own[2:]]
    mean, middle = sum(own) / 41, sum(market) / 41
    beta = sum((a - mean) * (m - middle) for a, m in zip(own, market)) / sum((m - middle) ** 2 for m in market)
    assert got["A"].beta == pytest.approx(beta)


def test_history_restores_the_bars_of_any_time(spark, stored_dir):
    rows = tables.bar_rows(spark, stored_dir)
    past = history.bar_history(rows).cache()
    loads = sorted(r[0] for r in rows.select("loaded_at").distinct().collect())
    for time in (loads[0], loads[len(loads) // 3], loads[len(loads) // 2] + dt.timedelta(seconds=1), loads[-1], loads[0] - dt.timedelta(days=1)):
        held = current_bars(rows.where(F.col("loaded_at") <= F.lit(time).cast("timestamp_ntz"))).drop("file_name", "line_no", "loaded_at")
        assert not diff_rows(rows_of_spark(history.as_of(past, time)), rows_of_spark(held), ["company_name", "date"])
    spans = {}
    for r in past.orderBy("valid_from").collect():
        spans.setdefault((r.company_name, r.date), []).append((r.valid_from, r.valid_to, tuple(r)[4:]))
    assert any(len(own) > 1 for own in spans.values())
    for own in spans.values():
        assert own[-1][1] is None
        assert all(a[1] == b[0] and a[2] != b[2] for a, b in zip(own, own[1:]))
