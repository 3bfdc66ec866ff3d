"""Exact duplicate documents by progressive refinement, in Spark expressions only.

Texts are compared after turning each run of white space into one space.
Rows are grouped by length and then by a hash of the first characters; only
rows whose group still holds others are hashed in full. Which groups survive
travels as a filter of fixed size, so no text is ever shuffled, and the
final grouping by the full hash is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.llm.tables import join_groups, key_filter, numbered, possibly_in, read_table, stored

#: Characters hashed before whole texts are.
PREFIX = 200

#: Groups of equal texts, for comparison in tests (DuckDB dialect).
EXACT_DUPLICATES_SQL = r"""
with texts as (
  select doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) as text_sha256 from documents
)
select doc_id, min(doc_id) over same as keep_id, count(*) over same as group_size,
  doc_id is not distinct from min(doc_id) over same as kept, text_sha256
from texts window same as (partition by text_sha256)
"""


def one_spaced(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text that occurs more than once: its SHA-256, how often it
    occurs (``group_size``), the smallest id (``keep_id``) and the number of
    the first row with that id (``keep_row``, see ``numbered``)."""
    texts = numbered(docs).select("_row", F.col(id_col).alias("doc_id"), one_spaced(F.col(text_col)).alias("text"))
    size = F.octet_length("text")
    prefix = F.xxhash64(size, F.left("text", F.lit(PREFIX)))
    heads = stored(texts.select(F.xxhash64(size).alias("size_key"), prefix.alias("prefix_key")))

    def repeated(rows: DataFrame, key: str) -> DataFrame:
        return key_filter(rows.groupBy(key).count().where("count > 1"), key)

    same_size = possibly_in(heads, "size_key", repeated(heads, "size_key"))
    survivors = possibly_in(texts.withColumn("prefix_key", prefix), "prefix_key", repeated(same_size, "prefix_key"))
    best = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row"))
    groups = survivors.groupBy(F.sha2("text", 256).alias("text_sha256")).agg(best.alias("best"), F.count("*").alias("group_size"))
    groups = groups.where("group_size > 1")
    return groups.select("text_sha256", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best._row").alias("keep_row"))


def marked_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its group; ``stays`` marks the one row of
    each group that stays. Null texts are empty texts. A null id stays only
    where the group has no other; of rows that repeat an id, the first stays.
    ``_row`` is the row's number in ``docs`` if that is ``numbered``."""
    docs = numbered(docs)
    groups = stored(duplicate_groups(docs, id_col, text_col))
    rows = docs.select("_row", F.col(id_col).alias("doc_id"), F.sha2(one_spaced(F.col(text_col)), 256).alias("text_sha256"))
    rows = join_groups(rows, groups, "text_sha256", "group_size", max(1, docs.count()))
    alone = F.col("group_size").isNull()
    return rows.select(
        "_row", "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"), (alone | (F.col("keep_row") == F.col("_row"))).alias("stays"), "text_sha256",
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of equal texts it belongs to."""
    marks = marked_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return marks.select("doc_id", "keep_id", "group_size", F.col("stays").alias("kept"), "text_sha256")
