"""Toxic passages by maximum-scoring segment search.

Tokens are words and their first four and five bytes, so inflected forms
count together. Each gets the log-odds of occurring in toxic rather than
clean documents under a Dirichlet prior; tokens without clear evidence lower
the running score a little. One linear scan finds all maximal segments, and
their scores are judged against the extreme-value law that the best segment
of clean text follows, so long texts are not toxic by length alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.llm.tables import key_filter, possibly_in, read_table
from candlestack.llm.words import LETTERS, Words, find_words, mixed, portions, stems, text_bytes

STEMS = (4, 5)
#: Weight of the prior, in documents, spread as tokens are over all classes.
PRIOR = 5.0
#: Log-likelihood ratio that a token's counts must reach against no difference.
EVIDENCE = 20.0
#: What a token without evidence adds to the running score.
DRIFT = -1.0


class Model(NamedTuple):
    """Token scores by hash, and the calibration: weights of the best segment's
    score, of the logarithm of the text's length, and a constant."""

    codes: np.ndarray
    scores: np.ndarray
    weights: tuple[float, float, float]


def _tokens(data: np.ndarray, words: Words) -> list[np.ndarray]:
    """Hashes of each word at every level; levels do not mix."""
    levels = [words.code, *(stems(data, words, n) for n in STEMS)]
    return [mixed(x + np.uint64(i)) for i, x in enumerate(levels)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, toxic) to the number of toxic and clean documents with each token."""
    for batch in (part for whole in batches for part in portions(whole, 0)):
        data, offsets = text_bytes(batch.column(0))
        words = find_words(data, offsets, LETTERS)
        toxic = np.repeat(batch.column(1).to_numpy(zero_copy_only=False).astype(bool), np.diff(words.first))
        doc = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
        for codes in _tokens(data, words):
            order = np.lexsort((doc, codes))
            code, of, bad = codes[order], doc[order], toxic[order]
            new = np.concatenate([[True], (code[1:] != code[:-1]) | (of[1:] != of[:-1])]) if len(code) else np.zeros(0, bool)
            code, bad = code[new], bad[new]
            start = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])) if len(code) else np.zeros(0, np.int64)
            n = np.diff(np.concatenate([start, [len(code)]]))
            n_bad = np.add.reduceat(bad.astype(np.int64), start) if len(code) else n
            yield pa.RecordBatch.from_arrays([pa.array(code[start].view(np.int64)), pa.array(n_bad), pa.array(n - n_bad)], ["code", "toxic", "clean"])


def token_scores(counts: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """Log-odds of each token with clear evidence, under a Dirichlet prior
    proportional to the token's share of all documents."""
    both = F.col("toxic") + F.col("clean")
    prior = PRIOR * both / (n_toxic + n_clean)
    a, b = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(a / (n_toxic + PRIOR - a)) - F.log(b / (n_clean + PRIOR - b))

    def surplus(count: str, of: int) -> Column:
        expected = both * of / (n_toxic + n_clean)
        return F.when(F.col(count) > 0, 2 * F.col(count) * F.log(F.col(count) / expected)).otherwise(0.0)

    scored = counts.select("code", odds.alias("score"), (surplus("toxic", n_toxic) + surplus("clean", n_clean)).alias("evidence"))
    return scored.where(F.col("evidence") > EVIDENCE).select("code", "score")


def segments(before: list[float], after: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first and last token, score), given the
    running score before and after each token that raises it."""
    found: list[tuple[int, int, float, float]] = []
    for i, (low, high) in enumerate(zip(before, after)):
        first = i
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j -= 1
            if j < 0 or found[j][3] >= high:
                found.append((first, i, low, high))
                break
            first, low = found[j][0], found[j][2]
            del found[j:]
    return [(a, b, high - low) for a, b, low, high in found]


def passages(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray, list[list[tuple[int, int, float]]]]:
    """Words of each text, the score of its best segment, and all segments (first and last word, score)."""
    parts = portions(pa.RecordBatch.from_arrays([texts], ["text"]), 0)
    n_words, best, found = zip(*(_passages(part.column(0), model) for part in parts))
    return np.concatenate(n_words), np.concatenate(best), [own for part in found for own in part]


def _passages(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray, list[list[tuple[int, int, float]]]]:
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets, LETTERS)
    score = np.full(len(words.code), DRIFT)
    if len(model.codes):
        for codes in _tokens(data, words):
            place = np.minimum(np.searchsorted(model.codes, codes), len(model.codes) - 1)
            known = np.where(model.codes[place] == codes, model.scores[place], DRIFT)
            score = np.where(np.abs(known) > np.abs(score), known, score)
    running = np.concatenate([[0.0], np.cumsum(score)])
    raising = np.flatnonzero(score > 0)
    bounds = np.searchsorted(raising, words.first).tolist()
    best, found = np.zeros(len(offsets) - 1), []
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        at = raising[a:b]
        own = segments(running[at].tolist(), running[at + 1].tolist()) if b > a else []
        found.append([(int(at[x] - words.first[i]), int(at[y] - words.first[i]), s) for x, y, s in own])
        best[i] = max((s for _, _, s in own), default=0.0)
    return np.diff(words.first), best, found


def calibrated(n_words: np.ndarray, best: np.ndarray, weights: tuple[float, float, float]) -> np.ndarray:
    """Probability that a text is toxic.

    The best segment of n clean words follows an extreme-value law whose
    location grows with log n; what counts is how far a score lies above it.
    """
    z = weights[0] * best + weights[1] * np.log1p(n_words) + weights[2]
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _calibrate(best: np.ndarray, log_length: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[float, float, float]:
    """Weights by logistic regression on binned documents: Newton steps with a weak prior."""
    w = np.zeros(3)
    design = np.stack([best, log_length, np.ones_like(best)], 1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (toxic - (toxic + clean) * p) - 0.01 * w
        curve = (design * ((toxic + clean) * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(3)
        w = w + np.clip(np.linalg.solve(curve, slope), -1, 1)
        # By the extreme-value law, length counts against a text, and no more than the score counts for it.
        w[1] = np.clip(w[1], -max(w[0], 0.0), 0.0)
    return tuple(w.tolist())


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Learn from every labelled document; ``labels`` has one 0/1 label per id
    (the highest counts if it has more; null labels and ids are left out).
    Without any labels all scores are 0.5."""
    labels = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg((F.max(label_col) > 0).alias("toxic"))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    likely = possibly_in(texts, "_id", key_filter(labels, "_id"))
    # Labels may grow with the documents, so the plan does not rest on their fitting a broadcast.
    known = likely.join(labels.hint("shuffle_hash"), "_id").select("text", "toxic")
    total = {r.toxic: r["count"] for r in labels.join(texts.select("_id"), "_id").groupBy("toxic").count().collect()}
    n_toxic, n_clean = total.get(True, 0), total.get(False, 0)
    counts = known.mapInArrow(_count, "code bigint, toxic bigint, clean bigint").groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    if not (n_toxic and n_clean):
        return Model(np.empty(0, np.uint64), np.empty(0), (0.0, 0.0, 0.0))
    # Every token with clear evidence is kept: sixteen bytes each.
    tokens = token_scores(counts, n_toxic, n_clean).toArrow()
    codes, scores = tokens["code"].to_numpy().view(np.uint64), tokens["score"].to_numpy()
    order = np.argsort(codes)
    model = Model(codes[order], scores[order], (0.0, 0.0, 0.0))
    bins = likely.select("_id", _extremes(model)("text").alias("x")).join(labels, "_id").groupBy("x.best", "x.log_length")
    bins = bins.agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good")).toPandas()
    return model._replace(weights=_calibrate(*(bins[c].to_numpy(float) for c in ("best", "log_length", "bad", "good"))))


def _extremes(model: Model):
    """The best segment's score and the logarithm of the length, in steps coarse enough to count by."""

    @F.arrow_udf("struct<best: double, log_length: double>")
    def extremes(texts: pa.Array) -> pa.Array:
        n_words, best, _ = passages(texts, model)
        columns = [np.round(np.minimum(best, 200) * 2) / 2, np.round(np.log1p(n_words) * 2) / 2]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["best", "log_length"])

    return extremes


def toxicity(model: Model, spark: SparkSession):
    """A function of a text column: the probability ``score`` that the text
    is toxic, and its ``passages`` (first and last word, score). Null texts
    count as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<score: double, passages: array<struct<first: bigint, last: bigint, score: double>>>")
    def judge(texts: pa.Array) -> pa.Array:
        model = shared.value
        n_words, best, found = passages(texts, model)
        score = calibrated(n_words, best, model.weights)
        rows = [[{"first": a, "last": b, "score": s} for a, b, s in own] for own in found]
        kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(score), pa.array(rows, kind)], ["score", "passages"])

    return judge


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the ids kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    test = held_out(F.col("doc_id"), 5, 0)
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~test))
    scored = docs.select("doc_id", test.alias("held_out"), toxicity(model, spark)("text").alias("t"))
    score = F.col("t.score")
    return scored.select("doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "t.passages")
