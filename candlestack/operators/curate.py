"""The current bar table: one row per company and trading day.

A company's history is downloaded many times and downloads overlap, so a
(company, day) arrives in several versions.  The current value is the
version with the latest ``loaded_at``, then the greatest ``file_name``,
then the greatest ``line_no``; rows equal in those three are copies of
one another, so the choice is deterministic and independent of row order
and of how often a file was loaded.

Scale: the dedupe is keyed by (company, day), so even the hottest company
spreads over many reducers, and rows are sorted only after the shuffle, in
portions whose size does not depend on the input's files.  After curation a company holds at most one
row per calendar day, which bounds every per-company window downstream
(about 8,000 rows for 32 years of weekdays) no matter how many raw rows
the company had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack.functions.columns import BAR_VALUE_COLUMNS, NUMERIC_COLUMNS, nan_to_null

# Ordering that picks the current version of a (company, day).
VERSION_ORDER = ["loaded_at", "file_name", "line_no"]

CURRENT_COLUMNS = ["company_name", "date", *BAR_VALUE_COLUMNS, "file_name", "line_no", "loaded_at"]


def keyed_rows(bar_rows: DataFrame) -> DataFrame:
    """Rows that can be placed in a series: non-NULL date and company_name."""
    return bar_rows.where(F.col("date").isNotNull() & F.col("company_name").isNotNull())


def latest_versions(rows: DataFrame, key: list[str], payload: list[str],
                    order: list[str] | None = None) -> DataFrame:
    """Keep, per ``key``, the payload of the row that is greatest by ``order``.

    Written as ``row_number() == 1`` over the key.  The rows are dealt by key
    first: otherwise Spark looks for each input split's newest rows before
    the shuffle, and sorts the whole split in memory for it.  Unlike an aggregate over a struct of the payload, the
    optimizer prunes payload columns a query never reads down to the
    Parquet scan.  Rows tied on ``order`` are copies, so which one
    survives does not matter.
    """
    order = order or VERSION_ORDER
    newest = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    ranked = rows.repartition(*key).select(*key, *payload, F.row_number().over(newest).alias("_version_rank"))
    return ranked.where(F.col("_version_rank") == 1).drop("_version_rank")


def current_bars(bar_rows: DataFrame) -> DataFrame:
    """Current bars: company_name, date, the six numbers (NaN as NULL),
    and the file_name, line_no and loaded_at of the chosen version."""
    rows = keyed_rows(bar_rows).select(
        "company_name",
        F.to_date("date").alias("date"),
        *[nan_to_null(c).alias(c) for c in NUMERIC_COLUMNS],
        "file_name",
        "line_no",
        "loaded_at",
    )
    payload = [*NUMERIC_COLUMNS, "file_name", "line_no", "loaded_at"]
    return latest_versions(rows, ["company_name", "date"], payload).select(*CURRENT_COLUMNS)


def unkeyed_rows(bar_rows: DataFrame) -> DataFrame:
    """Rows set aside by curation because date or company_name is NULL."""
    return bar_rows.where(F.col("date").isNull() | F.col("company_name").isNull())


# Reference SQL over the stored tables (DuckDB dialect), stating the same
# result independently of the DataFrame code; tests compare the two.
# CURRENT_BARS_CTE defines ``current_bars`` for the other statements.
CURRENT_BARS_CTE = """current_bars AS (
  SELECT company_name, date, high, low, open, close, volume, adj_close, file_name, line_no, loaded_at
  FROM (
    SELECT company_name,
           CAST(date AS DATE) AS date,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
           CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
           file_name, line_no, loaded_at,
           row_number() OVER (PARTITION BY company_name, CAST(date AS DATE)
                              ORDER BY loaded_at DESC, file_name DESC, line_no DESC) AS version_rank
    FROM bar_rows
    WHERE date IS NOT NULL AND company_name IS NOT NULL
  ) ranked
  WHERE version_rank = 1
)"""

CURRENT_BARS_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT company_name, date, open, high, low, close, volume, adj_close, file_name, line_no, loaded_at
FROM current_bars"""
