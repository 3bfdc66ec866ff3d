"""The training-corpus pipeline: toxic documents go, then exact copies, near
copies and benchmark passages, and what is left is packed into sequences.

Every stage takes the documents that its predecessor kept and is written as
Parquet before the next one reads it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.llm import decontamination, exact_duplicates, near_duplicates, packing, toxicity
from candlestack.llm.tables import numbered, read_table, stored


def _staying(docs: DataFrame, mark: Callable[[DataFrame, str, str], DataFrame]) -> DataFrame:
    """The documents that ``mark`` lets stay. They are numbered as one column, so no name of theirs can clash."""
    rows = numbered(docs.select(F.struct("*").alias("document")))
    gone = mark(rows, "document.doc_id", "document.text").where("not stays").select("_row")
    return rows.join(gone, "_row", "left_anti").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents go that are more likely toxic than not, by a model learnt from
    all labels. Null and empty texts stay; repeated rows are judged alike."""
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity(model, spark)("text")["score"] <= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of equal texts stays, so also one of all null and
    empty texts and one of repeated rows."""
    return _staying(docs, exact_duplicates.marked_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document stays of each group linked by sharing 80 % of five-word
    shingles. Texts without words are linked with nothing and stay."""
    return _staying(docs, lambda rows, doc_id, text: near_duplicates.near_duplicates(rows, id_col=doc_id, text_col=text))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item go; null and empty texts stay."""
    return decontamination.remove_contamination(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 1024 tokens; a null or empty text is one piece, its end mark."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("drop benchmark passages", drop_benchmark_passages),
    ("pack", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
