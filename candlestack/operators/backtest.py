"""Trading on indicators, simulated over each company's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack.operators.indicators import rsi, series_window, with_series_helpers
from candlestack.operators.periods import monthly_return
from candlestack.sources.scratch import stored

#: Buy below and sell above these values of the relative strength index.
OVERSOLD, OVERBOUGHT = 30.0, 70.0


def signal_trades(bars: DataFrame, buy: Column, sell: Column) -> DataFrame:
    """Trades at the close of the bars where ``buy`` or ``sell`` is true, one
    position at a time.

    A company is held after a bar if and only if the last signal up to it said
    buy, so trades are where the signal changes, and no state needs to be kept.
    One row per purchase: its date and price, and those of the sale, null
    while it is not sold.
    """
    series = series_window()
    signal = F.when(F.col("close") > 0, F.when(buy, 1).when(sell, 0))
    before = F.last("signal", ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, -1))
    trades = bars.select("company_name", "date", "close", signal.alias("signal"))
    trades = trades.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("signal") != F.col("before"))
    sale = [F.lead(c).over(series).alias(f"sell_{n}") for c, n in (("date", "date"), ("close", "price"))]
    trades = trades.select("company_name", F.col("date").alias("buy_date"), F.col("close").alias("buy_price"), *sale, "signal")
    return trades.where("signal = 1").drop("signal")


def rsi_trades(bars: DataFrame, n: int = 14) -> DataFrame:
    """Trades that buy a company when it is oversold and sell it when it is
    overbought, from the first bar whose index covers ``n`` changes."""
    index = with_series_helpers(bars).select("company_name", "date", "close", F.round(rsi(n), 6).alias("rsi"), F.row_number().over(series_window()).alias("nth"))
    ready = F.col("nth") > n
    return signal_trades(index, ready & (F.col("rsi") < OVERSOLD), ready & (F.col("rsi") > OVERBOUGHT))


def backtest_summary(bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Per company: purchases, sales, what the trades returned, and what holding
    it from its first to its last close returned. Unsold purchases count at
    the last close."""
    priced = F.when(F.col("close") > 0, F.col("close"))
    ends = bars.groupBy("company_name").agg(
        F.min_by(priced, F.when(priced.isNotNull(), F.col("date"))).alias("first"), F.max_by(priced, F.when(priced.isNotNull(), F.col("date"))).alias("last")
    )
    gain = F.coalesce("sell_price", "last") / F.col("buy_price")
    done = trades.join(ends, "company_name").groupBy("company_name").agg(
        F.count("*").alias("n_buys"), F.count("sell_date").alias("n_sells"), F.product(gain).alias("gain")
    )
    none = F.lit(0).cast("bigint")
    return ends.join(done, "company_name", "left").select(
        "company_name", F.coalesce("n_buys", none).alias("n_buys"), F.coalesce("n_sells", none).alias("n_sells"),
        (F.coalesce("gain", F.lit(1.0)) - 1).alias("strategy_return"), (F.col("last") / F.col("first") - 1).alias("hold_return"),
    )


def rsi_backtest(bars: DataFrame) -> dict[str, DataFrame]:
    """The simulated ``trades`` and their ``summary`` per company."""
    trades = rsi_trades(bars)
    return {"trades": trades, "summary": backtest_summary(bars, trades)}


def rotation_backtest(bars: DataFrame, n_held: int = 10) -> dict[str, DataFrame]:
    """Holding, each month, the ``n_held`` companies that gained most in the
    calendar month before, against holding every company.

    ``held`` has the companies of each month with their gain before
    (``past_return``) and in it (``period_return``); ``months`` compares the
    returns and what they compound to. A held company without a return in
    the month neither gains nor loses.
    """
    monthly = stored(monthly_return(bars))
    market = monthly.groupBy("period_start").agg(F.coalesce(F.avg("period_return"), F.lit(0.0)).alias("market_return"))
    best = Window.partitionBy("period_start").orderBy(F.col("past_return").desc(), "company_name")
    held = monthly.where("period_return is not null").select(
        F.add_months("period_start", 1).alias("period_start"), "company_name", F.col("period_return").alias("past_return")
    )
    held = held.withColumn("place", F.row_number().over(best)).where(F.col("place") <= n_held)
    held = held.join(market.select("period_start"), "period_start", "left_semi")
    held = stored(held.join(monthly, ["period_start", "company_name"], "left"))
    months = held.groupBy("period_start").agg(F.count("*").alias("n_held"), F.avg(F.coalesce("period_return", F.lit(0.0))).alias("portfolio_return"))
    so_far = Window.orderBy("period_start")  # one row per month
    values = [F.product(F.col(f"{of}_return") + 1).over(so_far).alias(f"{of}_value") for of in ("portfolio", "market")]
    return {"held": held, "months": months.join(market, "period_start").select("period_start", "n_held", "portfolio_return", "market_return", *values)}
