"""Reading bar CSV files straight from storage with Spark's CSV reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from candlestack.functions.columns import NUMERIC_COLUMNS

# Header and types of a bar file, bound by position.
BAR_FILE_SCHEMA = StructType(
    [
        StructField("Date", TimestampType()),
        StructField("High", DoubleType()),
        StructField("Low", DoubleType()),
        StructField("Open", DoubleType()),
        StructField("Close", DoubleType()),
        StructField("Volume", DoubleType()),
        StructField("Adj Close", DoubleType()),
        StructField("company_name", StringType()),
    ]
)


def load_bars_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed scan of bar CSV files with the fixed header.

    ``enforceSchema=False`` makes Spark check every file's header against
    the schema, so a file whose columns come in another order fails the
    read instead of loading prices into the wrong columns.  Unparseable
    cells become NULL.  Many paths are read as one scan, which is how a
    universe of company files is stacked (duplicates kept).
    """
    raw = (
        spark.read.schema(BAR_FILE_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", "yyyy-MM-dd[ HH:mm:ss]")
        .csv(paths)
    )
    return raw.select(
        F.col("company_name"),
        F.to_date("Date").alias("date"),
        F.col("High").alias("high"),
        F.col("Low").alias("low"),
        F.col("Open").alias("open"),
        F.col("Close").alias("close"),
        F.col("Volume").alias("volume"),
        F.col("`Adj Close`").alias("adj_close"),
        F.col("_metadata.file_path").alias("file_name"),
    ).select("company_name", "date", *NUMERIC_COLUMNS, "file_name")
