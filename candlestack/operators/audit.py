"""Load audits and data-quality checks on the raw bar rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.functions.columns import NUMERIC_COLUMNS, is_missing, nan_to_null
from candlestack.operators.curate import CURRENT_BARS_CTE

# Quarantine reasons, in the order they are tested.
QUALITY_REASONS = ["missing_key", "missing_value", "nonpositive_price", "bad_range", "negative_volume"]


def _first_failed_check():
    o, h, lo, c, v = (F.col(x) for x in ["open", "high", "low", "close", "volume"])
    missing_key = F.col("date").isNull() | F.col("company_name").isNull()
    missing_value = F.lit(False)
    for x in NUMERIC_COLUMNS:
        missing_value = missing_value | is_missing(x)
    nonpositive = (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0)
    bad_range = (lo > h) | (o < lo) | (o > h) | (c < lo) | (c > h)
    return (
        F.when(missing_key, "missing_key")
        .when(missing_value, "missing_value")
        .when(nonpositive, "nonpositive_price")
        .when(bad_range, "bad_range")
        .when(v < 0, "negative_volume")
    )


def with_quality_reason(bar_rows: DataFrame) -> DataFrame:
    """Adds ``reason``: the first failed check, NULL for a valid row."""
    return bar_rows.withColumn("reason", _first_failed_check())


def bar_quality_quarantine(bar_rows: DataFrame) -> DataFrame:
    """Rows failing a validity check, once per (file_name, line_no, loaded_at).

    Rows equal in those three columns are copies, so deduplicating on them
    loses nothing.
    """
    bad = with_quality_reason(bar_rows).where(F.col("reason").isNotNull())
    return bad.groupBy("file_name", "line_no", "loaded_at").agg(
        F.first("company_name").alias("company_name"),
        F.first(F.to_date("date")).alias("date"),
        F.first("reason").alias("reason"),
    )


def valid_rows(bar_rows: DataFrame) -> DataFrame:
    """Rows passing every check: what a strict load passes on to curation."""
    return with_quality_reason(bar_rows).where(F.col("reason").isNull()).drop("reason")


def file_load_audit(bar_rows: DataFrame) -> DataFrame:
    """One row per loaded file (file_name, loaded_at): size, coverage,
    missing cells and whether it was loaded twice.

    Distinct lines are counted as bits: 64 neighbouring lines of a file share
    one number, so a task holds a fraction of its rows, and no text, which
    would have to be sorted, is aggregated before the first shuffle.
    """
    file, counts = ["file_name", "loaded_at"], ["n_rows", "n_missing_cells"]
    missing = sum((F.when(is_missing(c), 1).otherwise(0) for c in NUMERIC_COLUMNS), F.lit(0))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("line_no").bitwiseAND(63))
    dates = F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")
    rows = bar_rows.select(
        *file, "company_name", F.shiftright("line_no", 6).alias("block"), bit.alias("lines"), F.lit(1).alias("n_rows"),
        missing.alias("n_missing_cells"), F.to_date("date").alias("first_date"), F.to_date("date").alias("last_date"),
    )
    sums = [F.sum(c).alias(c) for c in counts]
    blocks = rows.groupBy(*file, "block", "company_name").agg(F.bit_or("lines").alias("lines"), *sums, *dates)
    least = F.min("company_name").alias("company_name")
    blocks = blocks.groupBy(*file, "block").agg(F.bit_or("lines").alias("lines"), least, *sums, *dates)
    n_lines = F.coalesce(F.sum(F.bit_count("lines")), F.lit(0)).alias("n_lines")
    return blocks.groupBy(*file).agg(n_lines, least, *sums, *dates).select(
        "file_name", "loaded_at", "company_name", "n_rows", "n_lines",
        (F.col("n_rows") > F.col("n_lines")).alias("loaded_twice"),
        "first_date", "last_date", "n_missing_cells",
    )


def restatement_audit(bar_rows: DataFrame) -> DataFrame:
    """Company days delivered in two or more versions (distinct file_name and
    loaded_at), with how adj_close, close and volume were restated.

    "Values not all equal" is tested as min < max, which needs no distinct
    count.
    """
    rows = bar_rows.where(F.col("date").isNotNull() & F.col("company_name").isNotNull()).select(
        "company_name",
        F.to_date("date").alias("date"),
        "file_name",
        "loaded_at",
        nan_to_null("adj_close").alias("adj_close"),
        nan_to_null("close").alias("close"),
        nan_to_null("volume").alias("volume"),
    )
    a = rows.groupBy("company_name", "date").agg(
        F.count_distinct("file_name", "loaded_at").alias("n_versions"),
        F.count_distinct("adj_close").alias("n_adj_close_values"),
        F.min("adj_close").alias("min_adj_close"),
        F.max("adj_close").alias("max_adj_close"),
        (F.coalesce(F.max("close") > F.min("close"), F.lit(False))).alias("close_restated"),
        (F.coalesce(F.max("volume") > F.min("volume"), F.lit(False))).alias("volume_restated"),
    )
    return a.where(F.col("n_versions") >= 2)


def universe_coverage(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Compare the company list with the current bars.

    status is ``no_bars`` for a listed company without bars, ``not_listed``
    for bars of a company missing from the list, else ``ok``.  A company
    listed twice is represented by its least company_id.  Bars are
    aggregated once per company and then full-outer-joined with the list.
    """
    listing = companies.groupBy("company_name").agg(
        F.min_by(F.struct("company_id", "listed_on", "delisted_on"), F.col("company_id")).alias("c")
    ).select("company_name", "c.company_id", "c.listed_on", "c.delisted_on")
    d = F.col("date")
    outside = (d < F.col("listed_on")) | (d > F.col("delisted_on"))
    per_company = bars.select("company_name", "date").join(listing, "company_name", "left").groupBy(
        "company_name"
    ).agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.coalesce(outside, F.lit(False))).alias("n_outside_listing"),
    )
    both = per_company.join(listing.select("company_name", "company_id"), "company_name", "full_outer")
    n_bars = F.coalesce(F.col("n_bars"), F.lit(0)).cast("long")
    status = F.when(n_bars == 0, "no_bars").when(F.col("company_id").isNull(), "not_listed").otherwise("ok")
    return both.select(
        "company_name",
        "company_id",
        status.alias("status"),
        n_bars.alias("n_bars"),
        "first_date",
        "last_date",
        F.coalesce(F.col("n_outside_listing"), F.lit(0)).cast("long").alias("n_outside_listing"),
    )


# Reference SQL (DuckDB dialect) for the results above; tests compare.
def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))"


BAR_QUALITY_QUARANTINE_SQL = f"""SELECT DISTINCT file_name, line_no, loaded_at, company_name, CAST(date AS DATE) AS date,
  CASE
    WHEN date IS NULL OR company_name IS NULL THEN 'missing_key'
    WHEN {" OR ".join(_missing_sql(c) for c in NUMERIC_COLUMNS)} THEN 'missing_value'
    WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive_price'
    WHEN low > high OR open < low OR open > high OR close < low OR close > high THEN 'bad_range'
    WHEN volume < 0 THEN 'negative_volume'
  END AS reason
FROM bar_rows
WHERE date IS NULL OR company_name IS NULL
   OR {" OR ".join(_missing_sql(c) for c in NUMERIC_COLUMNS)}
   OR open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
   OR low > high OR open < low OR open > high OR close < low OR close > high
   OR volume < 0"""

FILE_LOAD_AUDIT_SQL = f"""SELECT file_name, loaded_at, min(company_name) AS company_name,
       count(*) AS n_rows, count(DISTINCT line_no) AS n_lines,
       count(*) > count(DISTINCT line_no) AS loaded_twice,
       min(CAST(date AS DATE)) AS first_date, max(CAST(date AS DATE)) AS last_date,
       CAST(sum({" + ".join(f"CASE WHEN {_missing_sql(c)} THEN 1 ELSE 0 END" for c in NUMERIC_COLUMNS)}) AS BIGINT)
         AS n_missing_cells
FROM bar_rows GROUP BY file_name, loaded_at"""

RESTATEMENT_AUDIT_SQL = """WITH rows AS (
  SELECT company_name, CAST(date AS DATE) AS date, file_name, loaded_at,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM bar_rows WHERE date IS NOT NULL AND company_name IS NOT NULL
),
versions AS (SELECT company_name, date, count(*) AS n_versions
             FROM (SELECT DISTINCT company_name, date, file_name, loaded_at FROM rows) v GROUP BY ALL),
vals AS (
  SELECT company_name, date, count(DISTINCT adj_close) AS n_adj_close_values,
         min(adj_close) AS min_adj_close, max(adj_close) AS max_adj_close,
         count(DISTINCT close) > 1 AS close_restated, count(DISTINCT volume) > 1 AS volume_restated
  FROM rows GROUP BY ALL
)
SELECT company_name, date, n_versions, n_adj_close_values, min_adj_close, max_adj_close,
       close_restated, volume_restated
FROM versions JOIN vals USING (company_name, date) WHERE n_versions >= 2"""

UNIVERSE_COVERAGE_SQL = f"""WITH {CURRENT_BARS_CTE},
listing AS (
  SELECT company_name, company_id, listed_on, delisted_on FROM (
    SELECT *, row_number() OVER (PARTITION BY company_name ORDER BY company_id) AS rn FROM companies
  ) c WHERE rn = 1
),
per_company AS (
  SELECT b.company_name, count(*) AS n_bars, min(b.date) AS first_date, max(b.date) AS last_date,
         CAST(count_if(b.date < l.listed_on OR b.date > l.delisted_on) AS BIGINT) AS n_outside_listing
  FROM current_bars b LEFT JOIN listing l USING (company_name) GROUP BY b.company_name
)
SELECT coalesce(p.company_name, l.company_name) AS company_name, l.company_id,
       CASE WHEN p.company_name IS NULL THEN 'no_bars' WHEN l.company_id IS NULL THEN 'not_listed' ELSE 'ok' END
         AS status,
       coalesce(p.n_bars, 0) AS n_bars, p.first_date, p.last_date,
       CAST(coalesce(p.n_outside_listing, 0) AS BIGINT) AS n_outside_listing
FROM per_company p FULL OUTER JOIN listing l USING (company_name)"""
