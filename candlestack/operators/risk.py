"""Risk of each company from its daily returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.operators.returns import excess_daily_return


def risk_report(bars: DataFrame, worst: int = 20) -> DataFrame:
    """Per company with a return: volatility, sensitivity to the market
    (``beta``), and what its worst days cost.

    ``value_at_risk`` is the least bad of the worst days' returns and
    ``expected_shortfall`` their mean; one day in ``worst``, rounded up, counts
    as such. The market's return is the mean of all companies' that date.
    ``beta`` is null where the market did not move. A company has at most one
    return per calendar day, so its returns fit into one row.
    """
    returns = excess_daily_return(bars).where(F.col("daily_return").isNotNull())
    market = F.var_pop("market_return")
    found = returns.groupBy("company_name").agg(
        F.count("*").alias("n_returns"), F.stddev_samp("daily_return").alias("volatility"),
        F.try_divide(F.covar_pop("daily_return", "market_return"), F.nullif(market, F.lit(0.0))).alias("beta"),
        F.sort_array(F.collect_list("daily_return")).alias("sorted"),
    )
    lowest = F.slice("sorted", F.lit(1), F.ceil(F.col("n_returns") / worst).cast("int"))
    found = found.withColumn("lowest", lowest)
    mean = F.aggregate("lowest", F.lit(0.0), lambda a, x: a + x) / F.size("lowest")
    return found.select("company_name", "n_returns", "volatility", "beta", F.element_at("lowest", -1).alias("value_at_risk"), mean.alias("expected_shortfall"))
