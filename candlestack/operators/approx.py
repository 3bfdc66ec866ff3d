"""Approximate statistics: sketches that merge across partitions.

``percentile_approx`` keeps a Greenwald-Khanna summary per group and
returns actual input values with rank error at most n / accuracy;
``approx_count_distinct`` is HyperLogLog++.  Both aggregate partially
before the shuffle, so a hot company costs one sketch, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.functions.columns import NUMERIC_COLUMNS, daily_return

# Rank error 1 / ACCURACY of n, well inside a 1% tolerance.
ACCURACY = 10_000

RETURN_FRACTIONS = [0.05, 0.25, 0.5, 0.75, 0.95]
QUARTILES = [0.25, 0.5, 0.75]


def approx_return_quantiles(bars: DataFrame, fractions=RETURN_FRACTIONS) -> DataFrame:
    r = bars.select("company_name", daily_return().alias("r")).where(F.col("r").isNotNull())
    q = r.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("r", list(fractions), ACCURACY).alias("q")
    )
    names = [f"p{int(round(f * 100)):02d}" for f in fractions]
    return q.select("company_name", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_summary_percentiles(bars: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Approximate quartiles of each numeric column per company, one row per
    company and column with a non-NULL value."""
    columns = columns or NUMERIC_COLUMNS
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.percentile_approx(c, QUARTILES, ACCURACY).alias(f"{c}__q")]
    wide = bars.groupBy("company_name").agg(*aggs)
    parts = ", ".join(
        f"'{c}', `{c}__n`, `{c}__q`[0], `{c}__q`[1], `{c}__q`[2]" for c in columns
    )
    stacked = f"stack({len(columns)}, {parts}) AS (column_name, n, q25, q50, q75)"
    return wide.selectExpr("company_name", stacked).where(F.col("n") > 0)


def approx_active_companies(bars: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate count of distinct companies with a bar, per calendar year."""
    return bars.groupBy(F.year("date").alias("year")).agg(
        F.approx_count_distinct("company_name", rsd).alias("n_companies")
    )
