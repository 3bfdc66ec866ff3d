"""One least-squares linear model per company, fitted as a distributed
tall-skinny QR.

Every input partition factors its own rows map-side, before any shuffle:
for each (company, year) it holds, the QR decomposition of
``[1, features, label]`` yields a small triangular factor R (21 x 21 for 19
features) that keeps everything least squares needs from those rows, like
a partial aggregate.  Only these factors are shuffled to the company;
stacking a company's factors and factoring them again gives the factor of
all its rows, from which the coefficients follow with one small
least-squares solve.  No task ever holds a company's rows, only the rows of
its input partition or a stack of factors, and QR keeps the accuracy of a
direct solve (errors grow with the condition number of the data, not its
square, which matters because lagged prices are nearly collinear).
Dependent columns are handled by a minimum-norm solve, which still attains
the least squared error.  Scoring and metrics are plain Spark expressions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack.operators.features import FEATURES

MIN_TRAIN_ROWS = 20

MODEL_SCHEMA = "company_name string, n_train long, intercept double, coefficients array<double>"

FACTOR_SCHEMA = "company_name string, chunk int, n long, width int, r array<double>"


def _factor(a: np.ndarray) -> np.ndarray:
    """Triangular factor R of ``a`` (rows of [1, x, y])."""
    return np.linalg.qr(a, mode="r")


def solve_factor(r: np.ndarray) -> tuple[float, np.ndarray]:
    """Intercept and coefficients from the factor of [1, x, y]: the least
    squares solution of R[:, :-1] b = R[:, -1]."""
    b, *_ = np.linalg.lstsq(r[:, :-1], r[:, -1], rcond=None)
    return float(b[0]), b[1:]


def _partial_factors_fn(features: list[str]):
    width = len(features) + 2

    def factors(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            years = pd.to_datetime(pdf["date"]).dt.year.to_numpy()
            a = np.column_stack([np.ones(len(pdf)), pdf[features].to_numpy(dtype=float),
                                 pdf["label"].to_numpy(dtype=float)])
            out = {"company_name": [], "chunk": [], "n": [], "width": [], "r": []}
            for (name, year), idx in pdf.groupby([pdf["company_name"], years]).indices.items():
                out["company_name"].append(name)
                out["chunk"].append(int(year))
                out["n"].append(len(idx))
                out["width"].append(width)
                out["r"].append(_factor(a[idx]).ravel().tolist())
            yield pd.DataFrame(out)

    return factors


def chunk_factors(rows: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Partial QR factors of the rows: one per (company, year) in each input
    batch, computed where the rows are, with no shuffle."""
    features = features or FEATURES
    keyed = rows.select("company_name", "date", "label", *features)
    return keyed.mapInPandas(_partial_factors_fn(features), FACTOR_SCHEMA)


def _unflatten(pdf: pd.DataFrame) -> list[np.ndarray]:
    return [np.asarray(r, dtype=float).reshape(-1, int(w)) for r, w in zip(pdf["r"], pdf["width"])]


def _combine_fn(min_rows: int):
    def combine(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        n = int(pdf["n"].sum())
        if n < min_rows:
            return pd.DataFrame(columns=["company_name", "n_train", "intercept", "coefficients"])
        b0, beta = solve_factor(_factor(np.vstack(_unflatten(pdf))))
        return pd.DataFrame(
            {"company_name": [key[0]], "n_train": [n], "intercept": [b0], "coefficients": [beta.tolist()]}
        )

    return combine


def fit_regression(train: DataFrame, features: list[str] | None = None,
                   min_rows: int = MIN_TRAIN_ROWS) -> DataFrame:
    """Per company with at least ``min_rows`` training rows: n_train,
    intercept and coefficients in feature order."""
    factors = chunk_factors(train, features)
    return factors.groupBy("company_name").applyInPandas(_combine_fn(min_rows), MODEL_SCHEMA)


def linear_prediction(features: list[str]) -> Column:
    """intercept + sum(coefficients[i] * feature_i), evaluated in the JVM."""
    terms = [F.col("coefficients")[i] * F.col(f) for i, f in enumerate(features)]
    total = F.col("intercept")
    for t in terms:
        total = total + t
    return total


def predict(rows: DataFrame, models: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Adds ``prediction`` to rows of companies that have a model.

    The model table is one small row per company; the join is keyed by
    company and left to the planner (broadcast when the table is small).
    """
    features = features or FEATURES
    scored = rows.join(models.select("company_name", "intercept", "coefficients"), "company_name")
    return scored.select("company_name", "date", "label", linear_prediction(features).alias("prediction"))


def regression_metrics(predictions: DataFrame, keep_n_train: DataFrame | None = None) -> DataFrame:
    """Per company: n_test, RMSE and R^2 (NULL when the labels are constant).

    R^2 uses the sum of squared deviations of the label from its test mean,
    computed from the label's population variance times the count.
    """
    err = F.col("prediction") - F.col("label")
    a = predictions.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(err * err).alias("_mse"),
        F.var_pop("label").alias("_var"),
    )
    r2 = F.lit(1.0) - F.try_divide(F.col("_mse"), F.when(F.col("_var") > 0, F.col("_var")))
    out = a.select("company_name", "n_test", F.sqrt("_mse").alias("rmse"), r2.alias("r2"))
    if keep_n_train is not None:
        out = keep_n_train.select("company_name", "n_train").join(out, "company_name")
    return out


WALK_FORWARD_MODEL_SCHEMA = (
    "company_name string, year int, n_train long, intercept double, coefficients array<double>"
)


def _walk_forward_fn(min_rows: int):
    def models(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        out = {"company_name": [], "year": [], "n_train": [], "intercept": [], "coefficients": []}
        acc, n = None, 0
        for year, part in pdf.groupby("chunk", sort=True):
            # The model for this year uses the factors of every earlier year.
            if acc is not None and n >= min_rows:
                b0, beta = solve_factor(acc)
                out["company_name"].append(key[0])
                out["year"].append(int(year))
                out["n_train"].append(n)
                out["intercept"].append(b0)
                out["coefficients"].append(beta.tolist())
            stack = _unflatten(part) if acc is None else [acc, *_unflatten(part)]
            acc = _factor(np.vstack(stack))
            n += int(part["n"].sum())
        return pd.DataFrame(out) if out["year"] else pd.DataFrame(columns=list(out))

    return models


def walk_forward_forecast(features_df: DataFrame, features: list[str] | None = None,
                          min_rows: int = MIN_TRAIN_ROWS) -> DataFrame:
    """Refit each company's model every calendar year on all its earlier rows
    and predict that year's rows.

    Year factors are computed once; a company's models for successive years
    come from folding its year factors in order, and predictions are a join
    of the rows with their year's model.
    """
    features = features or FEATURES
    factors = chunk_factors(features_df, features)
    models = factors.groupBy("company_name").applyInPandas(_walk_forward_fn(min_rows), WALK_FORWARD_MODEL_SCHEMA)
    rows = features_df.select("company_name", "date", F.year("date").alias("year"), "label", *features)
    scored = rows.join(models, ["company_name", "year"])
    return scored.select("company_name", "date", "label", linear_prediction(features).alias("prediction"))


def assemble_features(rows: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Packs the features, in list order, into an MLlib vector column
    ``features`` next to company_name, date and label."""
    from pyspark.ml.feature import VectorAssembler

    features = features or FEATURES
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    return assembler.transform(rows.select("company_name", "date", "label", *features)).select(
        "company_name", "date", "label", "features"
    )


def fit_estimator(train: DataFrame, estimator, features: list[str] | None = None):
    """Fit any MLlib regressor on ``train`` through a feature assembler.

    This is the extension point for models other than least squares: the
    estimator (``LinearRegression``, ``GBTRegressor``, ...) is fitted once,
    distributed by MLlib, on whatever rows are passed, for example one
    company's training rows or a pooled table.  Returns the fitted
    ``PipelineModel``; its ``transform`` adds ``prediction``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler

    features = features or FEATURES
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    return Pipeline(stages=[assembler, estimator]).fit(train)
