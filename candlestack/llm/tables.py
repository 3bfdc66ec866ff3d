"""Spark helpers shared by the corpus operators: row numbers, fixed-size key
filters and joins that spread hot groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.sources.scratch import new_folder, stored

__all__ = ["free_name", "join_groups", "key_filter", "new_folder", "numbered", "possibly_in", "read_table", "stored"]

#: A group counts as hot when it holds more than this share of all rows, so
#: there are never more than HOT_GROUPS hot groups to broadcast.
HOT_GROUPS = 10_000

#: Rows of 64 bits in a key filter: a fixed 2 MB of bits, whatever the data's size.
FILTER_ROWS = 1 << 18


#: Marks the column of row numbers that ``numbered`` added.
NUMBERED = "row_numbers"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a number for each row (``_row``), so that repeated rows and
    null ids stay apart. A table that has its numbers keeps them; any other
    column of that name is replaced.

    Numbers depend on how a scan is split, which may change from one read to
    the next. So they are given once and stored with the rows.
    """
    if "_row" in df.columns and df.schema["_row"].metadata.get(NUMBERED):
        return df
    return stored(df.withColumn("_row", F.monotonically_increasing_id().alias("_row", metadata={NUMBERED: True})))


def _place(key: str) -> tuple[Column, Column]:
    """Row and bit of a key in a filter."""
    code = F.xxhash64(key)
    return F.pmod(F.shiftrightunsigned(code, 6), F.lit(FILTER_ROWS)), code.bitwiseAND(63).cast("int")


def key_filter(keys: DataFrame, key: str) -> DataFrame:
    """A fixed-size set of the values in column ``key``.

    It may admit values that are not in the set, never the reverse; an exact
    join or grouping follows wherever it is used.
    """
    slot, bit = _place(key)
    keys = keys.select(slot.alias("_slot"), bit.alias("_bit"))
    return keys.groupBy("_slot").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))


def possibly_in(df: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """Rows whose ``key`` is in a key filter; its size is fixed, so it is broadcast."""
    slot, bit = _place(key)
    found = df.withColumn("_bit", bit).join(F.broadcast(members), slot == F.col("_slot"))
    return found.where("getbit(_bits, _bit) = 1").select(*df.columns)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Left-join rows to the facts of their group, however large a group is.

    ``groups`` has one row per ``key`` with its number of rows in ``size``;
    ``total`` is the number of all rows. Groups above a 1/HOT_GROUPS share
    are at most HOT_GROUPS many: they are broadcast, and their rows are then
    dealt out by all their values instead of by key.
    """
    facts = [c for c in groups.columns if c != key]
    hot = groups.where(F.col(size) * HOT_GROUPS > total).select(key, F.struct(*facts).alias("_hot"))
    rows = rows.join(F.broadcast(hot), key, "left")
    # Both sides compute _spread from their values: a constant would be dropped from the join's key.
    spread = F.when(F.col("_hot").isNotNull(), F.xxhash64(*rows.drop("_hot").columns)).otherwise(F.xxhash64(key))
    rows = rows.withColumn("_spread", spread)
    rest = groups.select(key, F.struct(*facts).alias("_rest"), F.xxhash64(key).alias("_spread"))
    fact = F.coalesce("_hot", "_rest")
    joined = rows.join(rest, [key, "_spread"], "left").withColumn("_fact", fact)
    return joined.select(*[c for c in rows.columns if c not in ("_hot", "_spread")], *[F.col(f"_fact.{c}").alias(c) for c in facts])
