"""One dividend-adjusted history per company out of many downloads.

Every download is adjusted for the dividends paid up to its own day, so
``adj_close`` jumps wherever the current bars change from one download to the
next. What two bars of the same download say about each other stays true: the
change of adj_close / close between them is the dividend paid in between.
Multiplying these steps from the latest bar backwards gives one consistent
adjustment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack.functions.columns import nan_to_null
from candlestack.operators.curate import current_bars, keyed_rows


def _usable(rows: DataFrame) -> DataFrame:
    """Rows that state an adjustment: close and adj_close above 0."""
    return rows.where((F.col("close") > 0) & (F.col("adj_close") > 0))


def dividend_steps(bar_rows: DataFrame, bars: DataFrame) -> DataFrame:
    """Per company and date of a usable current bar: how the adjustment changes
    from the usable current bar before it, by the latest download that has both.

    Dates that no download shares with their predecessor are left out.
    """
    series = Window.partitionBy("company_name").orderBy("date")
    dates = _usable(bars).select("company_name", "date", F.lag("date").over(series).alias("before"))
    values = [nan_to_null(c).alias(c) for c in ("close", "adj_close")]
    rows = keyed_rows(bar_rows).select("company_name", F.to_date("date").alias("date"), "file_name", "loaded_at", "line_no", *values)
    rows = _usable(rows).join(dates, ["company_name", "date"])
    # A download holds each date once but for repeated lines; the last line counts.
    download = Window.partitionBy("company_name", "file_name", "loaded_at").orderBy("date", "line_no")
    rows = rows.withColumn("last_line", F.coalesce(F.lead("date").over(download) != F.col("date"), F.lit(True))).where("last_line")
    factor = F.col("adj_close") / F.col("close")
    rows = rows.withColumn("factor", factor)
    step = F.lag("factor").over(download) / F.col("factor")
    steps = rows.select("company_name", "date", "file_name", "loaded_at", "before", step.alias("step"), F.lag("date").over(download).alias("held"))
    newest = F.max_by("step", F.struct("loaded_at", "file_name")).alias("step")
    return steps.where("held = before").groupBy("company_name", "date").agg(newest)


def adjusted_bars(bar_rows: DataFrame) -> DataFrame:
    """Current bars with prices adjusted for all dividends paid after them.

    ``adjustment`` is 1 for a company's latest bars and gets smaller with every
    dividend further back.
    """
    bars = current_bars(bar_rows)
    rows = bars.select("company_name", "date", "open", "high", "low", "close").join(dividend_steps(bar_rows, bars), ["company_name", "date"], "left")
    later = Window.partitionBy("company_name").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("adjustment", F.coalesce(F.product(F.coalesce("step", F.lit(1.0))).over(later), F.lit(1.0)))
    prices = [(F.col(c) * F.col("adjustment")).alias(c) for c in ("open", "high", "low", "close")]
    return rows.select("company_name", "date", "adjustment", *prices)
