"""Forecasting models per company: the next session, regression trees, and their comparison."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from candlestack import jobs
from candlestack.operators.curate import current_bars
from candlestack.operators.features import FEATURES
from candlestack.operators.trees import fit_trees, tree_prediction
from candlestack.sources import tables
from tests.conftest import data_dir


def features_of(series):
    """The 19 features of a company's last bar, from its (open, high, low, close) in date order."""
    value = lambda column, k: series[-1 - k][column] if len(series) > k else None
    close = [value(3, k) for k in range(4)]
    moves = [c - o for o, _, _, c in series[-14:] if c is not None and o is not None]
    gain, loss = sum(m for m in moves if m > 0), -sum(m for m in moves if m < 0)
    imi = 100 * gain / (gain + loss) if gain + loss else None
    momentum = None if None in (value(3, 0), value(3, 5)) else value(3, 0) - value(3, 5)
    return [*(value(c, k) for c in (1, 2, 0, 3) for k in range(4)), momentum, imi, None if None in close else float(np.std(close))]


def test_next_session_against_numpy(spark):
    folder = data_dir("sf0.01")
    got = {r.company_name: r for r in jobs.next_session_forecast(spark, folder).collect()}
    rows, series = {}, {}
    for r in jobs.feature_table(spark, folder).collect():
        rows.setdefault(r.company_name, []).append([1.0, *(r[f] for f in FEATURES), r.label])
    for r in current_bars(tables.bar_rows(spark, folder)).orderBy("date").collect():
        series.setdefault(r.company_name, []).append((r.date, r.close, (r.open, r.high, r.low, r.close)))
    assert set(got) == {name for name, own in rows.items() if len(own) >= 20}
    known = 0
    for name, r in got.items():
        a = np.array(rows[name])
        date, close, _ = series[name][-1]
        assert (r.date, r.close, r.n_train) == (date, close, len(a))
        x = features_of([bar for *_, bar in series[name]])
        if None in x:
            assert r.prediction is None
            continue
        weights, *_ = np.linalg.lstsq(a[:, :-1], a[:, -1], rcond=None)
        assert r.prediction == pytest.approx(np.array([1.0, *x]) @ weights, rel=1e-5)
        known += 1
    assert known > len(got) / 2


def plain_tree(rows, depth):
    """Predictions of a greedy tree that tries every value of every feature as a threshold."""
    mean = sum(y for *_, y in rows) / len(rows)
    error = lambda part: sum((y - sum(v for *_, v in part) / len(part)) ** 2 for *_, y in part)
    best = None
    for f in range(len(rows[0]) - 1):
        for cut in sorted({r[f] for r in rows})[:-1]:
            parts = [r for r in rows if r[f] <= cut], [r for r in rows if r[f] > cut]
            total = error(parts[0]) + error(parts[1])
            if total < (best[0] if best else error(rows)) - 1e-9:
                best = total, f, cut, parts
    if not depth or best is None:
        return lambda x: mean
    _, f, cut, parts = best
    low, high = (plain_tree(part, depth - 1) for part in parts)
    return lambda x: low(x) if x[f] <= cut else high(x)


def test_trees_match_a_greedy_search(spark):
    """Made-up rows of three companies; values repeat, so every one of them is a possible threshold."""
    pick = random.Random(3)
    rows = []
    for name in ("A", "B", "flat"):
        for a, b in itertools.product(range(8), range(5)):
            label = 0.0 if name == "flat" else 10.0 * (a > 3) + (b > 1) * a + pick.random() + (name == "B") * b * b
            rows.append((name, dt.date(2020, 1, 1), label, float(a), float(b)))
    train = spark.createDataFrame(rows, "company_name string, date date, label double, a double, b double").repartition(5)
    trees = fit_trees(train, ["a", "b"], depth=3)
    got = {(r.company_name, r.a, r.b): r.p for r in train.join(trees, "company_name").withColumn("p", tree_prediction(["a", "b"], 3)).collect()}
    for name in ("A", "B", "flat"):
        own = plain_tree([(a, b, y) for n, _, y, a, b in rows if n == name], 3)
        assert all(got[name, a, b] == pytest.approx(own((a, b))) for n, _, _, a, b in rows if n == name)


def test_equal_cuts_go_to_the_first_feature(spark):
    """Made-up rows whose second feature parts them just as the first does."""
    pick = random.Random(5)
    rows = [("A", pick.random(), float(i), -float(i)) for i in range(40)]
    trees = fit_trees(spark.createDataFrame(rows, "company_name string, label double, a double, b double"), ["a", "b"])
    assert {n.feature for n in trees.first().nodes} == {0, None}


def test_trees_shuffle_rows_once(spark):
    rows = spark.createDataFrame([("A", float(i), float(i)) for i in range(4)], "company_name string, label double, a double")
    plan = fit_trees(rows, ["a"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Scan parquet" not in plan


def test_model_comparison_keeps_its_laws(spark):
    folder = data_dir("sf0.01")
    got = jobs.compare_forecast_models(spark, folder).collect()
    rows, held_out = {}, {(r.company_name, r.date): r.split == "test" for r in jobs.train_test_split(spark, folder).collect()}
    for r in jobs.feature_table(spark, folder).collect():
        rows.setdefault(r.company_name, ([], []))[held_out[r.company_name, r.date]].append([1.0, *(r[f] for f in FEATURES), r.label])
    want = {name for name, (train, test) in rows.items() if len(train) >= 20 and test}
    assert {(r.company_name, r.model) for r in got} == set(itertools.product(want, ["last_close", "linear", "tree"])) and len(got) == 3 * len(want)
    metrics = {r.company_name: r for r in jobs.regression_metrics(spark, folder).collect()}
    by_company = {}
    for r in got:
        train, test = (np.array(part) for part in rows[r.company_name])
        by_company.setdefault(r.company_name, []).append(r)
        assert (r.n_train, r.n_test) == (len(train), len(test))
        if r.model == "last_close":
            assert r.rmse == pytest.approx(np.sqrt(np.mean((test[:, 1 + FEATURES.index("close")] - test[:, -1]) ** 2)))
        elif r.model == "linear":
            weights, *_ = np.linalg.lstsq(train[:, :-1], train[:, -1], rcond=None)
            least = np.sqrt(np.mean((train[:, :-1] @ weights - train[:, -1]) ** 2))
            assert r.train_rmse == pytest.approx(least, rel=1e-6, abs=1e-9)
            assert (r.rmse, r.r2) == pytest.approx((metrics[r.company_name].rmse, metrics[r.company_name].r2))
        else:
            assert r.train_rmse <= np.std(train[:, -1]) * (1 + 1e-12)
            assert r.train_rmse < 0.5 * np.std(train[:, -1]) or len(train) < 100
    for own in by_company.values():
        assert [r.model for r in own if r.is_best] == [min(own, key=lambda r: (r.rmse, r.model)).model]
