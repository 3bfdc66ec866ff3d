"""Text quality by positive-unlabelled learning.

Only trusted good documents are labelled; everything else is a mixture. The
classifier minimises the non-negative unbiased risk

    prior * E_good[loss(f, 1)] + max(0, E_all[loss(f, 0)] - prior * E_good[loss(f, 0)])

where ``prior``, the share of good text in the mixture, is estimated from
the data. Texts are described by how characters follow one another by kind
and by how words repeat, which holds for any language.

The good documents are a sample of bounded size. The mixture is all documents:
each task adds up the features of documents that lie in the same cell of the
feature space, so the classifier sees every document at the price of a fixed
number of cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.llm.tables import key_filter, possibly_in, read_table, stored
from candlestack.llm.toxicity import held_out
from candlestack.llm.words import CHUNK_BYTES, SPACED, find_words, first_alike, mixed, portions, text_bytes

#: Most labelled documents that the classifier is fitted on.
SAMPLE = 20_000
#: Cells of the feature space: sides of this many planes, and levels of the distance from good text.
PLANES, LEVELS = 8, 16

_KINDS = np.full(256, 7, np.int64)  # outside ASCII
_KINDS[:128] = 6  # symbols and control characters
for _kind, _chars in enumerate([b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\t\n\v\f\r", b".,;:'\"-()?"]):
    _KINDS[list(_chars)] = _kind
KINDS = 8
FEATURES = KINDS * KINDS + 6


class Model(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def features(texts: pa.Array) -> np.ndarray:
    """One row of features per text; memory is bounded by a portion of the texts or the longest one."""
    parts = portions(pa.RecordBatch.from_arrays([texts], ["text"]), 0)
    return np.concatenate([_features(part.column(0)) for part in parts])


def _features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of character pairs by kind, then word repetition, word length and size."""
    data, offsets = text_bytes(texts)
    n = len(offsets) - 1
    length = np.maximum(np.diff(offsets), 1)
    pairs = np.zeros(n * KINDS * KINDS)
    text = np.repeat(np.arange(n), np.diff(offsets))
    for at in range(0, len(data), CHUNK_BYTES):
        kind, own = _KINDS[data[at : at + CHUNK_BYTES + 1]], text[at : at + CHUNK_BYTES + 1]
        same = own[1:] == own[:-1]
        cell = (own[:-1] * KINDS + kind[:-1]) * KINDS + kind[1:]
        low = int(own[0]) * KINDS * KINDS if len(own) else 0
        found = np.bincount(cell[same] - low)
        pairs[low : low + len(found)] += found
    words = find_words(data, offsets, SPACED)
    count = np.diff(words.first)
    of = np.repeat(np.arange(n), count)
    total = np.maximum(count, 1)

    def repeated(code: np.ndarray, of: np.ndarray) -> np.ndarray:
        seen = first_alike(mixed(code ^ mixed(of.astype(np.uint64) + np.uint64(1)))) != np.arange(len(code))
        return np.bincount(of[seen], minlength=n) / total

    next_same = (words.code[1:] == words.code[:-1]) & (of[1:] == of[:-1])
    two = words.code[1:] * np.uint64(3) + words.code[:-1] if len(of) else words.code
    word_bytes = np.bincount(of, weights=words.end - words.start, minlength=n)
    extra = [
        repeated(words.code, of), repeated(two, of[1:]), np.bincount(of[1:][next_same], minlength=n) / total,
        np.minimum(word_bytes / total, 40) / 10, np.log1p(count) / 10, count == 0,
    ]
    return np.column_stack([pairs.reshape(n, -1) / length[:, None], *extra]).astype(np.float32)


def _design(x: np.ndarray, model: Model) -> np.ndarray:
    """Standard deviations from good text, their size whatever the side, and a constant."""
    z = np.clip((x - model.centre) / model.scale, -6, 6)
    return np.concatenate([z, np.abs(z), np.ones((len(z), 1), z.dtype)], 1)


def _descend(step, width: int, steps: int = 600, rate: float = 0.03) -> np.ndarray:
    """Minimise by Adam; ``step`` maps weights to their gradient."""
    w, m, v = np.zeros(width), np.zeros(width), np.zeros(width)
    for t in range(1, steps + 1):
        g = step(w) + 1e-3 * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def estimated_prior(good: np.ndarray, every: np.ndarray, n: np.ndarray, reaching: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> float:
    """Share of good documents in the mixture, whose rows stand for ``n`` documents each.

    A classifier of good against all documents ranks them; wherever the top
    of that ranking is purely good, the mixture's share there over the good
    documents' share is the prior. The smallest such ratio, with an allowance
    for chance, is taken. ``reaching`` tells which share of all documents
    reaches each of some scores, given the classifier's weights.
    """
    share = n / n.sum()

    def gradient(w: np.ndarray) -> np.ndarray:
        return every.T @ (share * _sigmoid(every @ w)) - good.T @ _sigmoid(-(good @ w)) / len(good)

    w = _descend(gradient, good.shape[1], steps=200)
    cuts = np.quantile(good @ w, np.linspace(0, 0.9, 46))
    a = np.array([(good @ w >= c).mean() for c in cuts])
    b = reaching(w, cuts)
    slack = np.sqrt(np.log(40) / (2 * len(good))) + np.sqrt(np.log(40) / (2 * n.sum()))
    best = int(np.argmin((b + slack) / a))
    return float(np.clip(b[best] / a[best], 0.05, 0.98))


def scaled(good: np.ndarray) -> Model:
    """A model without weights that measures features by their spread in good text."""
    return Model(good.mean(0), good.std(0) + 0.02 * np.abs(good.mean(0)) + 1e-3, np.zeros(0))


def fit(model: Model, good: np.ndarray, every: np.ndarray, n: np.ndarray, prior: float) -> Model:
    """Fit on designs (see ``_design``) of trusted good documents and of the
    mixture, whose rows stand for ``n`` documents each."""
    share = n / n.sum()

    def gradient(w: np.ndarray) -> np.ndarray:
        p, u = _sigmoid(good @ w), _sigmoid(every @ w)
        risk_bad = share @ np.logaddexp(0, every @ w) - prior * np.logaddexp(0, good @ w).mean()
        bad = every.T @ (share * u) - prior * (good.T @ p) / len(good)
        if risk_bad < 0:  # the estimate of a risk cannot be negative: step back from overfitting
            return -bad
        return bad - prior * (good.T @ (1 - p)) / len(good)

    return model._replace(weights=_descend(gradient, good.shape[1]))


def _cells(design: np.ndarray) -> np.ndarray:
    """The cell of each document: its side of fixed random planes and its distance from good text."""
    planes = np.random.default_rng(5).normal(size=(FEATURES, PLANES))
    side = (design[:, :FEATURES] @ planes > 0) @ (1 << np.arange(PLANES))
    far = np.minimum(2 * np.log2(1 + design[:, FEATURES:-1].mean(1) * 4), LEVELS - 1).astype(np.int64)
    return side * LEVELS + far


def _read(rows: pa.Array, model: Model) -> np.ndarray:
    """Designs of documents from their stored features."""
    return _design(np.frombuffer(b"".join(rows.to_pylist()), np.float32).reshape(-1, FEATURES), model).astype(float)


def mixture(rows: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The mean design of all documents in each cell, and how many they are; ``rows`` holds features (``x``)."""
    width = 2 * FEATURES + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((LEVELS << PLANES, width + 1))
        for batch in batches:
            design = _read(batch.column(0), model)
            np.add.at(total, _cells(design), np.column_stack([design, np.ones(len(design))]))
        cell = np.flatnonzero(total[:, -1])
        sums = pa.ListArray.from_arrays(pa.array(np.arange(0, len(cell) * (width + 1) + 1, width + 1, dtype=np.int32)), pa.array(total[cell].reshape(-1)))
        yield pa.RecordBatch.from_arrays([pa.array(cell), sums], ["cell", "sums"])

    cells = rows.select("x").mapInArrow(add, "cell bigint, sums array<double>")
    sums = cells.groupBy("cell").agg(*(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width + 1))).toPandas()
    sums = sums.sort_values("cell").to_numpy(float)[:, 1:]
    return sums[:, :-1] / sums[:, -1:], sums[:, -1]


def share_reaching(rows: DataFrame, model: Model, weights: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Which share of all documents scores at least each of ``cuts``."""
    score = F.arrow_udf(lambda x: pa.array(_read(x, model) @ weights), "double")
    scored = rows.select(score("x").alias("score"))
    counts = scored.agg(F.count("*"), *(F.count_if(F.col("score") >= float(c)) for c in cuts)).first()
    return np.array(counts[1:]) / counts[0]


def _sampled(df: DataFrame, id_col: str, size: int, total: int) -> DataFrame:
    """About ``size`` of ``total`` rows, always the same ones."""
    if total <= size:
        return df
    return df.where(F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1 << 30)) < int(size / total * (1 << 30)))


def _rows(texts: pa.Array) -> pa.Array:
    return pa.array([row.tobytes() for row in features(texts)], pa.binary())


def fit_quality(docs: DataFrame, good: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text") -> Model | None:
    """Learn from the ids in ``good`` and from all of ``docs`` as unlabelled text.

    Of the good documents about ``sample``, drawn by a hash of the id, are
    used, and never more, even if ids repeat. None without good documents.
    """
    rows = stored(docs.select(F.col(id_col).alias("_id"), F.arrow_udf(_rows, "binary")(text_col).alias("x")))
    good = good.select(F.col(id_col).alias("_id")).where("_id is not null").distinct()
    good = _sampled(good, "_id", sample, good.count())
    known = possibly_in(rows, "_id", key_filter(good, "_id")).join(good, "_id", "left_semi")
    trusted = np.array([np.frombuffer(r.x, np.float32) for r in known.select("x").orderBy("x").limit(sample).collect()])
    if not len(trusted):
        return None
    model = scaled(trusted)
    trusted, (every, n) = _design(trusted, model).astype(float), mixture(rows, model)
    prior = estimated_prior(trusted, every, n, lambda weights, cuts: share_reaching(rows, model, weights, cuts))
    return fit(model, trusted, every, n, prior)


def quality(model: Model | None, spark: SparkSession):
    """A function of a text column: the probability that the text is good.
    Null texts count as empty; without a model all scores are 0.5."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        model = shared.value
        if model is None:
            return pa.array(np.full(len(texts), 0.5))
        return pa.array(_sigmoid(_design(features(texts), model) @ model.weights))

    return judge


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    test = held_out(F.col("doc_id"), 3, 1)
    good = read_table(spark, tables_dir, "labels").where("quality = 1").where(~test)
    model = fit_quality(docs.where(~test), good)
    scored = docs.select("doc_id", test.alias("held_out"), quality(model, spark)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
