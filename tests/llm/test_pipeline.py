import corpus_pipeline
import pytest
from tests.conftest import data_dir

# Made-up documents with every kind of row that a stage drops or keeps.
ROWS = [
    (1, "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu", "en", "a", 1), (2, "alpha  beta gamma delta epsilon zeta eta theta iota kappa lambda mu", "en", "a", 1),
    (3, None, None, None, None), (4, "", "en", "a", 0), (None, "only text", "en", "a", 9), (5, "x" * 200_000, "en", "b", 2), (5, "x" * 200_000, "en", "b", 2),
]
#: Columns of the documents' own that are named like helper columns.
CLASHING = ["_n", "_row", "_found", "_toxic", "document"]


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
@pytest.mark.parametrize("count", [0, len(ROWS)])
def test_each_stage_takes_odd_rows(spark, small_dir, name, count):
    docs = spark.createDataFrame(ROWS[:count], "doc_id bigint, text string, lang string, source string, n_chars bigint").selectExpr("*", "'x' as score", *(f"7 as {c}" for c in CLASHING))
    out = dict(corpus_pipeline.STAGES)[name](spark, docs, small_dir)
    rows = out.collect()
    assert (out.columns == docs.columns) == (name != "pack")
    assert name == "pack" or all(r[c] == 7 for r in rows for c in CLASHING)
    if name == "drop exact copies":
        assert len(rows) == max(0, count - 3)


def test_whole_run(spark):
    folder = data_dir("sf0.01")
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {p.doc_id for p in pieces}
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert 0 < len(kept) < spark.read.parquet(f"{folder}/documents.parquet").count()
    clean = [d for d, toxic in labels.items() if not toxic]
    assert sum(d in kept for d in clean) > 0.6 * len(clean)
