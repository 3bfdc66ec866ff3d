import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from candlestack.llm.tables import join_groups, numbered

SPLIT = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def many_files(spark, tmp_path):
    """Sixty made-up texts, each three times, in files that one scan may read together or apart."""
    rows = [(i, " ".join(f"w{i % 60}x{j}" for j in range(40))) for i in range(180)]
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(12, "doc_id").write.parquet(f"{tmp_path}/docs")
    yield spark.read.parquet(f"{tmp_path}/docs")
    spark.conf.unset(SPLIT)


def test_numbers_outlast_another_split(spark, many_files):
    rows = numbered(many_files)
    before = {r._row: r.doc_id for r in rows.select("_row", "doc_id").collect()}
    spark.conf.set(SPLIT, "1k")
    again = {r._row: r.doc_id for r in numbered(rows).select("_row", "doc_id").collect()}
    assert len(before) == 180 and again == before


@pytest.mark.parametrize("name", ["exact_duplicates", "near_duplicates"])
def test_one_copy_stays_when_scans_are_split_anew(spark, many_files, monkeypatch, name):
    module = getattr(corpus_pipeline, name)
    mark = {"exact_duplicates": "marked_duplicates", "near_duplicates": "near_duplicates"}[name]
    marked = getattr(module, mark)

    def then_split_anew(docs, *names, **columns):
        marks = corpus_pipeline.stored(marked(docs, *names, **columns))
        spark.conf.set(SPLIT, "1k")
        return marks

    monkeypatch.setattr(module, mark, then_split_anew)
    stage = {"exact_duplicates": corpus_pipeline.drop_exact_copies, "near_duplicates": corpus_pipeline.drop_near_copies}[name]
    kept = [r.doc_id for r in stage(spark, many_files, "").collect()]
    assert sorted(kept) == list(range(60))


def test_rows_of_a_hot_group_are_dealt_out(spark):
    """Half of all rows share one key; the join must not send them to one task."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(20_000).select("id", F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("key"))
        groups = rows.where("id % 3 < 2").groupBy("key").agg(F.count("*").alias("size"), F.max("id").alias("top"))
        joined = join_groups(rows, groups, "key", "size", 20_000)
        tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert len(tasks) == 8 and max(tasks) < 1.2 * 20_000 / 8
        plain = rows.join(groups, "key", "left").select(joined.columns)
        assert joined.exceptAll(plain).count() == plain.exceptAll(joined).count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
