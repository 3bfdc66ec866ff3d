"""Stacking the loaded bar rows of the listed companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def load_universe(bar_rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Every bar row of a company on the list, with its company_id.

    Names match exactly.  Nothing is deduplicated: repeated rows and
    overlapping downloads all stay, NaN stays NaN.  A name listed under two
    ids yields both.
    """
    listed = companies.select("company_id", "company_name")
    rows = bar_rows.where(F.col("company_name").isNotNull()).join(listed, "company_name")
    return rows.select(
        "company_id", "company_name", F.to_date("date").alias("date"),
        "open", "high", "low", "close", "volume", "adj_close", "file_name", "line_no", "loaded_at",
    )


# Reference SQL (DuckDB dialect) for the stacked table; tests compare.
LOAD_UNIVERSE_SQL = """SELECT c.company_id, b.company_name, CAST(b.date AS DATE) AS date,
       b.open, b.high, b.low, b.close, b.volume, b.adj_close, b.file_name, b.line_no, b.loaded_at
FROM bar_rows b JOIN companies c ON b.company_name = c.company_name"""
