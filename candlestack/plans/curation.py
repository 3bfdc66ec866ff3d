"""Writing the current bar table once, for reports to read many times.

Every job can curate ``bar_rows`` on the fly, but a desk that runs many
reports over the same loads curates once and stores the result.  The table
is written partitioned by year, so reports over a date range read only the
years they need (partition pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.operators.curate import CURRENT_COLUMNS, current_bars
from candlestack.sources import tables

# Schema of a stored current bar table (DDL), without its partition column.
CURRENT_TABLE_SCHEMA = (
    "company_name string, date date, open double, high double, low double, close double, "
    "volume double, adj_close double, file_name string, line_no int, loaded_at timestamp_ntz"
)


def write_current_bars(spark: SparkSession, tables_dir: str, target: str) -> None:
    """Curate ``bar_rows`` of ``tables_dir`` and store the current table at
    ``target`` (Parquet, one folder per year).  ``target`` must not exist
    yet: each curation is a new version in its own folder, and nothing
    already stored is replaced."""
    bars = current_bars(tables.bar_rows(spark, tables_dir)).withColumn("year", F.year("date"))
    bars.repartition("year", "company_name").write.mode("errorifexists").partitionBy("year").parquet(target)


def read_current_bars(spark: SparkSession, target: str) -> DataFrame:
    """The stored current table, in the column order of ``current_bars``,
    plus its partition column ``year``: filter on ``year`` (next to
    ``date``) and only those years' files are read."""
    return spark.read.schema(f"{CURRENT_TABLE_SCHEMA}, year int").parquet(target).select(*CURRENT_COLUMNS, "year")
