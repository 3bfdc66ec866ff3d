import numpy as np
import pyarrow as pa

from candlestack.llm import quality as ql
from tests.conftest import data_dir


def test_held_out_documents(spark):
    """Labels that took no part in learning are predicted, though no bad document was ever labelled."""
    folder = data_dir("sf0.1")
    rows = ql.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    assert np.mean([r.predicted for r in rows if r.quality == 1]) > 0.95
    assert np.mean([r.predicted for r in rows if r.quality == 0]) < 0.1


def test_prior_and_risk_on_known_mixtures():
    random = np.random.default_rng(1)
    for share in (0.3, 0.7):
        good = random.normal(0, 1, (3000, 4)).astype(np.float32)
        every = np.where(random.random((4000, 1)) < share, random.normal(0, 1, (4000, 4)), random.normal(5, 1, (4000, 4))).astype(np.float32)
        model = ql.scaled(good)
        rows = ql._design(good, model).astype(float), ql._design(every, model).astype(float), np.ones(4000)
        prior = ql.estimated_prior(*rows, lambda w, cuts: np.array([(rows[1] @ w >= c).mean() for c in cuts]))
        assert abs(prior - share) < 0.1
        model = ql.fit(model, *rows, prior)
        score = lambda x: ql._design(x.astype(np.float32), model) @ model.weights > 0
        assert score(random.normal(0, 1, (500, 4))).mean() > 0.95 > 0.05 > score(random.normal(5, 1, (500, 4))).mean()


def test_every_document_counts_in_the_mixture(spark):
    """The cells' sums are those of all documents, however these are spread over tasks."""
    texts = [f"Text {i}. " * (i % 7) + "| 1" * (i % 5) for i in range(300)] + [None, ""]
    x = ql.features(pa.array(texts))
    model = ql.scaled(x[:50])
    rows = spark.createDataFrame([(row.tobytes(),) for row in x], "x binary").repartition(9)
    means, n = ql.mixture(rows, model)
    weights = np.linspace(-1, 1, means.shape[1])
    score = ql._design(x, model).astype(float) @ weights
    assert np.allclose(ql.share_reaching(rows, model, weights, score[:3] - 1e-6), [(score >= c - 1e-6).mean() for c in score[:3]])
    assert n.sum() == len(texts) and np.allclose((means * n[:, None]).sum(0), ql._design(x, model).sum(0), rtol=1e-4)


def test_features_do_not_depend_on_the_batch():
    texts = ["One two two three.\n", None, "", "x" * 1_300_000, "é É 12 | % one one one", "a b a b", " "]
    together = ql.features(pa.array(texts))
    alone = np.concatenate([ql.features(pa.array([t], pa.string())) for t in texts])
    assert np.allclose(together, alone) and together.shape == (len(texts), ql.FEATURES)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "s"), (2, "", "s"), (None, "text", "s"), (2, "more text", "s")], "doc_id int, text string, score string")
    none = ql.fit_quality(docs, spark.createDataFrame([], "doc_id int"))
    assert none is None and {r[0] for r in docs.select(ql.quality(none, spark)("text")).collect()} == {0.5}
    model = ql.fit_quality(docs, spark.createDataFrame([(2,), (None,), (2,), (9,)], "doc_id int"))
    assert all(0 <= r[0] <= 1 for r in docs.select(ql.quality(model, spark)("text")).collect())
