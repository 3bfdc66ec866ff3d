"""Reading the stored tables.

Each table is one Parquet dataset under a tables folder that the caller
names.  Readers return lazy scans, so Catalyst prunes columns and pushes
filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Schema of loaded bar rows (DDL): one row per data line of a loaded CSV file.
BAR_ROWS_SCHEMA = (
    "date timestamp_ntz, high double, low double, open double, close double, "
    "volume double, adj_close double, company_name string, file_name string, "
    "line_no int, loaded_at timestamp_ntz"
)

# Schema of raw lines of arrived CSV files (DDL).
CSV_LINES_SCHEMA = "file_name string, line_no int, line string, received_at timestamp_ntz"

# Schemas of the dimension tables (DDL).
COMPANIES_SCHEMA = (
    "company_id bigint, company_name string, file_stem string, listed_on date, delisted_on date"
)
PERIODS_SCHEMA = "period_id bigint, label string, start_date date, end_date date"
WATCH_PAIRS_SCHEMA = (
    "pair_id bigint, company_a string, company_b string, column_a string, column_b string"
)

# Declared schemas let a scan start without a schema-inference job.
SCHEMAS = {
    "bar_rows": BAR_ROWS_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "companies": COMPANIES_SCHEMA,
    "periods": PERIODS_SCHEMA,
    "watch_pairs": WATCH_PAIRS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazy scan of table ``name`` stored under ``tables_dir``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def bar_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bar_rows")


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_lines")


def companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "companies")


def periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "periods")


def watch_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watch_pairs")
