import hashlib
import re

import pytest

from candlestack.llm import decontamination as dc

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, size):
    """(words, words in windows, ids of items) by trying every window everywhere."""
    own, hit, ids = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        n = min(size, len(w))
        for window in {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else ():
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) == window:
                    hit.update(range(i, i + n))
                    ids.add(item or "")
    return len(own), len(hit), sorted(ids)


ITEMS = [("b", "One two, three four!"), ("a", "two three four five"), ("10", "Ünder the"), ("9", "solo"), (None, "x y z"), ("e", ""), ("n", None), ("b", "one two three four")]
TEXTS = [None, "", "one", "ONE-two three", "zero one two three four five six", "ünder the Ünder THE", "solo solo", "x y z x y", "a" * 5000 + " solo",
         "two three", "one two three one two three four"]


@pytest.mark.parametrize("block", [1_000_000, 2])
def test_equals_trying_every_window(spark, monkeypatch, block):
    monkeypatch.setattr(dc, "BLOCK_WINDOWS", block)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, items string")
    found = dc.with_benchmark_hits(docs, spark.createDataFrame(ITEMS, "item_id string, text string"), size=3)
    for r in found.withColumn("hit", dc.hit_words()).collect():
        assert (r["_found"]["n_words"], r.hit, r["_found"]["items"]) == brute(r.text, ITEMS, 3), r.text


def test_removing_documents_or_passages(spark):
    docs = spark.createDataFrame([(1, "keep, one two three! rest"), (2, "clean"), (3, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([("a", "one two three")], "item_id string, text string")
    assert {r.doc_id for r in dc.remove_contamination(docs, items).collect()} == {2, 3}
    cut = {r.doc_id: r.text for r in dc.remove_contamination(docs, items, spans_only=True).collect()}
    assert cut == {1: "keep, ! rest", 2: "clean", 3: None}
    assert dc.remove_contamination(docs, items.limit(0)).count() == 3
    assert dc.remove_contamination(docs.limit(0), items).count() == 0


def test_stored_documents(spark, small_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    items = [tuple(r) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text").collect()]
    items = [(str(i), t) for i, t in items]
    seen = 0
    for r in dc.benchmark_overlap(spark, small_dir).collect():
        if r.contaminated or r.doc_id % 10 == 0:
            n, hit, ids = brute(docs[r.doc_id], items, 10)
            assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest())
            seen += r.contaminated
    assert seen
