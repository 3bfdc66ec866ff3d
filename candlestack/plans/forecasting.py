"""End-to-end forecast jobs: features, split, per-company fit, scoring,
evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack.operators.features import (
    FEATURES,
    FEATURES_WITH_MFI,
    feature_rows,
    feature_table,
    feature_table_as_written,
    with_split,
    with_time_split,
)
from candlestack.operators.predictive_power import SIGNALS, signals
from candlestack.sources.scratch import stored
from candlestack.operators.trees import fit_trees, tree_prediction
from candlestack.operators.forecast import (
    fit_regression,
    linear_prediction,
    predict,
    regression_metrics,
    walk_forward_forecast,
)


def forecast(features: DataFrame, split: DataFrame | None = None, names: list[str] | None = None,
             min_rows: int = 20) -> dict[str, DataFrame]:
    """Fit on the train rows, score the test rows, evaluate.

    ``split`` is the feature table with a ``split`` column; by default the
    reproducible hash split.  The split table feeds the fit, the scoring and
    the metrics, so it is written once and read back.
    """
    names = names or FEATURES
    split = stored(split if split is not None else with_split(features))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    models = fit_regression(train, names, min_rows)
    predictions = predict(test, models, names)
    return {
        "features": features,
        "models": models,
        "predictions": predictions,
        "metrics": regression_metrics(predictions),
    }


def forecast_next_close(bars: DataFrame) -> dict[str, DataFrame]:
    return forecast(feature_table(bars))


def forecast_with_mfi(bars: DataFrame) -> dict[str, DataFrame]:
    feats = feature_table(bars, with_mfi=True)
    return forecast(feats, names=FEATURES_WITH_MFI)


def time_split_forecast(bars: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    feats = feature_table(bars)
    out = forecast(feats, split=with_time_split(feats, train_fraction))
    return regression_metrics(out["predictions"], keep_n_train=out["models"])


def forecast_as_written(bars: DataFrame, seed: int = 42) -> dict[str, DataFrame]:
    """The legacy forecast run: year-reset, zero-filled features and
    Spark's own seeded 80/20 ``randomSplit``.

    ``randomSplit`` membership depends on partitioning, so results are
    reproducible only for a fixed input layout.
    """
    feats = feature_table_as_written(bars)
    train, test = feats.randomSplit([0.8, 0.2], seed=seed)
    split = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    return forecast(feats, split=split)


def walk_forward(bars: DataFrame) -> DataFrame:
    return walk_forward_forecast(feature_table(bars))


def next_session_forecast(bars: DataFrame, min_rows: int = 20) -> DataFrame:
    """Each company's next, not yet traded close, predicted from its latest
    bar by a model of its whole history.

    Companies with fewer than ``min_rows`` complete rows have no model and no
    row here; a latest bar that lacks a feature has no prediction.
    """
    rows = feature_rows(bars)
    models = fit_regression(rows.drop("is_latest").dropna(), FEATURES, min_rows)
    latest = rows.where("is_latest").join(models, "company_name")
    return latest.select("company_name", "date", "close", "n_train", linear_prediction(FEATURES).alias("prediction"))


def compare_models(bars: DataFrame, depth: int = 5, min_rows: int = 20) -> DataFrame:
    """Errors of three ways to forecast the next close, per company, on the
    same train and held-out rows: the last close, the linear model, and a
    regression tree. The one with the least error on held-out rows is best."""
    rows = stored(with_split(feature_table(bars)))
    train = rows.where(F.col("split") == "train")
    models = fit_regression(train, FEATURES, min_rows).join(fit_trees(train, FEATURES, depth), "company_name")
    predictions = {"last_close": F.col("close"), "linear": linear_prediction(FEATURES), "tree": tree_prediction(FEATURES, depth)}
    scored = rows.join(models, "company_name").select("company_name", "split", "label", *[p.alias(name) for name, p in predictions.items()])
    is_test = F.col("split") == "test"

    def errors(name: str):
        error = (F.col(name) - F.col("label")) ** 2
        return F.struct(F.lit(name).alias("model"), F.sqrt(F.avg(F.when(~is_test, error))).alias("train_rmse"), F.avg(F.when(is_test, error)).alias("mse"))

    found = scored.groupBy("company_name").agg(
        F.count_if(~is_test).alias("n_train"), F.count_if(is_test).alias("n_test"), F.var_pop(F.when(is_test, F.col("label"))).alias("spread"),
        F.array(*map(errors, predictions)).alias("models"),
    ).select("company_name", "n_train", "n_test", "spread", F.inline("models"))
    place = F.row_number().over(Window.partitionBy("company_name").orderBy("mse", "model"))
    r2 = 1 - F.try_divide("mse", F.nullif("spread", F.lit(0.0)))
    return found.where("n_test > 0").select(
        "company_name", "model", "n_train", "n_test", "train_rmse", F.sqrt("mse").alias("rmse"), r2.alias("r2"), (place == 1).alias("is_best")
    )


def direction_forecast(bars: DataFrame) -> dict[str, DataFrame]:
    """Every company's chance that its next close is higher, by one logistic
    regression learned from the train rows of all companies.

    ``forecast`` has the latest bar of each company, with a null probability
    where a feature is missing; ``evaluation`` has the model's mean log loss
    on the test rows. Without train rows there are no probabilities.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    higher = (F.col("next_close") > F.col("close")).cast("double")
    rows = stored(with_split(signals(bars).withColumn("label", higher)))
    known = rows.dropna(subset=["label", *SIGNALS])
    train = VectorAssembler(inputCols=SIGNALS, outputCol="features").transform(known.where("split = 'train'")).select("features", "label")
    chance = F.lit(None).cast("double")
    if not train.isEmpty():
        model = LogisticRegression(regParam=0.0, maxIter=200, tol=1e-11).fit(train)
        odds = sum((F.col(s) * float(w) for s, w in zip(SIGNALS, model.coefficients)), F.lit(float(model.intercept)))
        chance = F.when(F.greatest(*[F.col(s).isNull() for s in SIGNALS]), None).otherwise(1 / (1 + F.exp(-odds)))
    scored = known.where("split = 'test'").select("label", chance.alias("p"))
    loss = -F.avg(F.ln(F.when(F.col("label") == 1, F.col("p")).otherwise(1 - F.col("p"))))
    return {
        "forecast": rows.where("next_date is null").select("company_name", "date", chance.alias("probability")),
        "evaluation": stored(scored.agg(F.count("*").alias("n_test"), loss.alias("log_loss"))),
    }
