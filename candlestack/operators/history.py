"""The bar table at any past time, kept as one row per span of time in which a
company's day held the same numbers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack.functions.columns import BAR_VALUE_COLUMNS, nan_to_null
from candlestack.operators.curate import keyed_rows


def bar_history(bar_rows: DataFrame) -> DataFrame:
    """Every version of every current bar: ``valid_from`` is the load that
    brought its numbers, ``valid_to`` the one that replaced them by others,
    null while they hold.

    Loads that repeat the numbers held start no new row. All versions of a
    company's day meet in one group, which the number of its loads bounds.
    """
    day = Window.partitionBy("company_name", "date")
    versions = keyed_rows(bar_rows).select("company_name", F.to_date("date").alias("date"), "loaded_at", "file_name", "line_no", *[nan_to_null(c).alias(c) for c in BAR_VALUE_COLUMNS])
    # Of the rows loaded at one time, the last file's last line counts.
    following = F.lead("loaded_at").over(day.orderBy("loaded_at", "file_name", "line_no"))
    versions = versions.withColumn("following", following).where(F.col("following").isNull() | (F.col("following") > F.col("loaded_at")))
    by_time = day.orderBy("loaded_at")
    same = F.row_number().over(by_time) > 1
    for c in BAR_VALUE_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(by_time))
    kept = versions.withColumn("same", same).where(~F.col("same"))
    return kept.select("company_name", "date", F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(by_time).alias("valid_to"), *BAR_VALUE_COLUMNS)


def as_of(history: DataFrame, time: dt.datetime | Column) -> DataFrame:
    """The bars as they stood at ``time``, from ``bar_history``; loads at that very time count."""
    time = time if isinstance(time, Column) else F.lit(time).cast("timestamp_ntz")
    held = (F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))
    return history.where(held).select("company_name", "date", *BAR_VALUE_COLUMNS)
