"""Per-company least-squares fits, scoring and evaluation, checked against
numpy on the same rows and against planted coefficients."""

import datetime as dt
import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from candlestack import jobs
from candlestack.operators.features import FEATURES, feature_table, with_split, with_time_split
from candlestack.operators.forecast import fit_regression, predict, regression_metrics
from candlestack.operators.curate import current_bars
from candlestack.plans import forecasting
from candlestack.sources import tables
from tests.conftest import data_dir


def _feature_frame(spark, n_rows, n_companies=3, seed=0, noise=0.0):
    """Made-up feature rows whose label is an exact linear function of them."""
    rng = np.random.default_rng(seed)
    coef = rng.normal(size=len(FEATURES))
    rows = []
    for c in range(n_companies):
        x = rng.normal(loc=100, scale=10, size=(n_rows, len(FEATURES)))
        y = 3.5 + x @ coef + noise * rng.normal(size=n_rows)
        for i in range(n_rows):
            day = dt.date(2020, 1, 1) + dt.timedelta(days=i)
            rows.append((f"C{c}", day, float(y[i]), *map(float, x[i])))
    schema = "company_name string, date date, label double, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema), coef


def test_planted_coefficients_are_recovered(spark):
    df, coef = _feature_frame(spark, 200)
    models = {r.company_name: r for r in fit_regression(df).collect()}
    assert set(models) == {"C0", "C1", "C2"}
    for m in models.values():
        assert m.n_train == 200
        assert math.isclose(m.intercept, 3.5, abs_tol=1e-6)
        assert np.allclose(m.coefficients, coef, atol=1e-8)
    preds = predict(df, fit_regression(df))
    metrics = {r.company_name: r for r in regression_metrics(preds).collect()}
    for r in metrics.values():
        assert r.rmse < 1e-6 and r.r2 > 1 - 1e-9


def test_too_few_rows_and_dependent_columns(spark):
    df, _ = _feature_frame(spark, 25, n_companies=1)
    few = df.where(F.col("date") < F.lit("2020-01-20").cast("date"))
    assert fit_regression(few).count() == 0
    # A constant feature and a duplicated feature make the design singular;
    # the fit must still reach the least squared error.
    singular = df.withColumn("imi", F.lit(50.0)).withColumn("volatility", F.col("close"))
    m = fit_regression(singular).collect()[0]
    pdf = singular.toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf[FEATURES].to_numpy(float)])
    y = pdf["label"].to_numpy(float)
    best, *_ = np.linalg.lstsq(x, y, rcond=None)
    ours = np.concatenate([[m.intercept], m.coefficients])
    sse_best = float(np.sum((y - x @ best) ** 2))
    sse_ours = float(np.sum((y - x @ ours) ** 2))
    assert sse_ours <= sse_best * (1 + 1e-6) + 1e-9


def test_fits_reach_least_squared_error_on_stored_bars(spark):
    tables_dir = data_dir("sf0.01")
    feats = with_split(feature_table(current_bars(tables.bar_rows(spark, tables_dir))))
    train = feats.where("split = 'train'").toPandas()
    models = {r.company_name: r for r in jobs.fit_regression(spark, tables_dir).collect()}
    counts = train.groupby("company_name").size()
    assert set(models) == set(counts[counts >= 20].index)
    for name, m in models.items():
        part = train[train.company_name == name]
        x = np.column_stack([np.ones(len(part)), part[FEATURES].to_numpy(float)])
        y = part["label"].to_numpy(float)
        best, *_ = np.linalg.lstsq(x, y, rcond=None)
        sse_best = float(np.sum((y - x @ best) ** 2))
        sse_ours = float(np.sum((y - x @ np.concatenate([[m.intercept], m.coefficients])) ** 2))
        assert m.n_train == len(part)
        assert sse_ours <= sse_best * (1 + 1e-6) + 1e-9, name


def test_scoring_and_metrics_follow_their_definitions(spark):
    tables_dir = data_dir("sf0.01")
    out = forecasting.forecast_next_close(current_bars(tables.bar_rows(spark, tables_dir)))
    models = {r.company_name: r for r in out["models"].collect()}
    test_rows = with_split(out["features"]).where("split = 'test'").toPandas()
    preds = out["predictions"].toPandas()
    want_rows = test_rows[test_rows.company_name.isin(models)]
    assert len(preds) == len(want_rows)
    merged = preds.merge(want_rows, on=["company_name", "date"], suffixes=("", "_f"))
    for _, r in merged.head(200).iterrows():
        m = models[r.company_name]
        expected = m.intercept + float(np.dot(m.coefficients, r[FEATURES].to_numpy(float)))
        assert math.isclose(r.prediction, expected, rel_tol=1e-9, abs_tol=1e-9)
    metrics = {r.company_name: r for r in out["metrics"].collect()}
    for name, g in preds.groupby("company_name"):
        err = g.prediction - g.label
        sst = float(((g.label - g.label.mean()) ** 2).sum())
        m = metrics[name]
        assert m.n_test == len(g)
        assert math.isclose(m.rmse, math.sqrt(float((err ** 2).mean())), rel_tol=1e-9)
        if sst > 0:
            assert math.isclose(m.r2, 1 - float((err ** 2).sum()) / sst, rel_tol=1e-6, abs_tol=1e-9)


def test_time_split_holds_out_latest_fifth(spark):
    df, _ = _feature_frame(spark, 50, n_companies=2)
    split = with_time_split(df).toPandas().sort_values(["company_name", "date"])
    for _, g in split.groupby("company_name"):
        assert list(g.split) == ["train"] * 40 + ["test"] * 10


def test_walk_forward_uses_only_earlier_years(spark):
    tables_dir = data_dir("sf0.01")
    feats = feature_table(current_bars(tables.bar_rows(spark, tables_dir))).toPandas()
    got = jobs.walk_forward_forecast(spark, tables_dir).toPandas()
    name = feats.groupby("company_name").size().idxmax()
    part = feats[feats.company_name == name].sort_values("date")
    years = pd.DatetimeIndex(part.date).year
    target = sorted(set(years))[-1]
    train = part[years < target]
    x = np.column_stack([np.ones(len(train)), train[FEATURES].to_numpy(float)])
    best, *_ = np.linalg.lstsq(x, train.label.to_numpy(float), rcond=None)
    now = part[years == target]
    want = np.column_stack([np.ones(len(now)), now[FEATURES].to_numpy(float)]) @ best
    ours = got[(got.company_name == name) & (pd.DatetimeIndex(got.date).year == target)].sort_values("date")
    assert len(ours) == len(now)
    assert np.allclose(ours.prediction.to_numpy(float), want, rtol=1e-6, atol=1e-6)


def test_split_rule_is_the_md5_bucket(spark):
    tables_dir = data_dir("sf0.001")
    rows = jobs.train_test_split(spark, tables_dir).collect()
    for r in rows[:500]:
        h = hashlib.md5(f"{r.company_name}|{r.date.isoformat()}|42".encode("utf-8")).hexdigest()
        assert r.split == ("test" if int(h[:8], 16) % 100 < 20 else "train")


def test_as_written_forecast_scores_only_held_out_rows(spark):
    tables_dir = data_dir("sf0.001")
    preds = jobs.forecast_as_written(spark, tables_dir)
    assert preds.columns == ["company_name", "date", "label", "prediction"]
    n_feat = jobs.feature_table_as_written(spark, tables_dir).count()
    assert 0 < preds.count() < n_feat


def test_mllib_linear_regression_agrees_with_grouped_fit(spark):
    from pyspark.ml.regression import LinearRegression

    from candlestack.operators.forecast import assemble_features, fit_estimator

    tables_dir = data_dir("sf0.01")
    feats = with_split(feature_table(current_bars(tables.bar_rows(spark, tables_dir))))
    counts = feats.where("split = 'train'").groupBy("company_name").count().orderBy(F.desc("count")).first()
    one = feats.where(F.col("company_name") == counts["company_name"])
    train, test = one.where("split = 'train'"), one.where("split = 'test'")
    model = fit_estimator(train, LinearRegression(regParam=0.0, solver="normal", standardization=True))
    mllib = {r.date: r.prediction for r in model.transform(test).select("date", "prediction").collect()}
    ours = {r.date: r.prediction for r in predict(test, fit_regression(train)).collect()}
    assert set(mllib) == set(ours) and mllib
    # Both minimise the same squared error; nearly collinear lags leave the
    # coefficients, but not the predictions, loosely determined.
    scale = max(abs(v) for v in ours.values())
    assert max(abs(mllib[d] - ours[d]) for d in ours) <= 1e-3 * scale
    vectors = assemble_features(test).first()
    assert len(vectors.features) == len(FEATURES)


def test_fits_from_many_partial_factors(spark):
    tables_dir = data_dir("sf0.01")
    feats = with_split(feature_table(current_bars(tables.bar_rows(spark, tables_dir)))).where("split = 'train'")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    # Tiny Arrow batches split every company-year into several partial factors.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        models = {r.company_name: r for r in fit_regression(feats).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    train = feats.toPandas()
    for name, m in models.items():
        part = train[train.company_name == name]
        x = np.column_stack([np.ones(len(part)), part[FEATURES].to_numpy(float)])
        y = part["label"].to_numpy(float)
        best, *_ = np.linalg.lstsq(x, y, rcond=None)
        sse_best = float(np.sum((y - x @ best) ** 2))
        sse_ours = float(np.sum((y - x @ np.concatenate([[m.intercept], m.coefficients])) ** 2))
        assert m.n_train == len(part)
        assert sse_ours <= sse_best * (1 + 1e-6) + 1e-9, name
