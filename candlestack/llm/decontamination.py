"""Find and remove benchmark passages in training documents.

The benchmark's n-grams are hashed and broadcast; every document's token
windows are looked up among them, and hits are confirmed word by word. A
benchmark with more windows than one broadcast should hold is taken in
several blocks, each of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from candlestack.llm.tables import free_name, read_table, stored
from candlestack.llm.words import LETTERS, Words, find_words, portions, text_bytes, windows

#: Benchmark windows broadcast at a time (about 100 bytes each).
BLOCK_WINDOWS = 1_000_000
FOUND = "struct<n_words: bigint, runs: array<struct<start: bigint, end: bigint>>, items: array<string>>"


def _spelled(data: np.ndarray, words: Words, at: int, size: int) -> bytes:
    spans = zip(words.start[at : at + size].tolist(), words.end[at : at + size].tolist())
    return b" ".join(data[a:b].tobytes() for a, b in spans).lower()


def _window_rows(size: int):
    """(item, text) to one row per distinct window of the item."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            words = find_words(data, offsets, LETTERS)
            out = []
            for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                n = min(size, b - a)
                codes = windows(words.code[a:b], n).view(np.int64).tolist() if n else []
                out += [(i, code, n, _spelled(data, words, a + k, n)) for k, code in enumerate(codes)]
            item, code, n, spelled = map(list, zip(*out)) if out else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(item, pa.int64())), pa.array(code, pa.int64()), pa.array(n, pa.int32()), pa.array(spelled, pa.binary())],
                ["item", "code", "size", "words"],
            )

    return rows


class WindowSet:
    """Windows of one length: sorted hashes, their words and their items."""

    def __init__(self, rows: list[tuple[int, bytes, str]]):
        by_words: dict[tuple[int, bytes], set[str]] = {}
        for code, words, item in rows:
            by_words.setdefault((code & (2**64 - 1), words), set()).add(item)
        keys = sorted(by_words)
        self.codes = np.array([k for k, _ in keys], np.uint64)
        self.words = [w for _, w in keys]
        self.items = [sorted(by_words[k]) for k in keys]
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.codes >> np.uint64(44)] = True

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of ``codes`` that are in the set, and where in it."""
        some = np.flatnonzero(self.likely[codes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.codes, codes[some]), len(self.codes) - 1)
        same = self.codes[place] == codes[some]
        return some[same], place[same]

    def items_of(self, place: int, words: bytes) -> list[str] | None:
        """Items with exactly these words, among the entries with the hash found at ``place``."""
        while place < len(self.codes) and self.words[place] != words:
            place += 1
            if place == len(self.codes) or self.codes[place] != self.codes[place - 1]:
                return None
        return self.items[place]


def _finder(sets):
    """A function of texts and what earlier blocks found in them; ``sets`` is a broadcast {length: WindowSet}."""

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array, before: pa.Array) -> pa.Array:
        parts = portions(pa.RecordBatch.from_arrays([texts, before], ["text", "before"]), 0)
        return pa.concat_arrays([find_in(*part.columns) for part in parts])

    def find_in(texts: pa.Array, before: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        words = find_words(data, offsets, LETTERS)
        count = np.diff(words.first)
        text_of = np.repeat(np.arange(len(count)), count)
        cover = np.zeros(len(text_of) + 1, np.int64)
        items: dict[int, set[str]] = {}
        for i, row in enumerate(before.to_pylist() if before.null_count < len(before) else ()):
            if row and row["items"]:
                items[i] = set(row["items"])
                for run in row["runs"]:
                    cover[words.first[i] + run["start"]] += 1
                    cover[words.first[i] + run["end"]] -= 1
        for size, known in sets.value.items():
            at, place = known.find(windows(words.code, size))
            inside = text_of[at] == text_of[at + size - 1]
            for a, p in zip(at[inside].tolist(), place[inside].tolist()):
                if (own := known.items_of(p, _spelled(data, words, a, size))) is not None:
                    items.setdefault(int(text_of[a]), set()).update(own)
                    cover[a] += 1
                    cover[a + size] -= 1
        return _found(np.cumsum(cover[:-1]) > 0, words.first, items)

    return find


def _found(hit: np.ndarray, first: np.ndarray, items: dict[int, set[str]]) -> pa.Array:
    """Runs of hit words within each text, and each text's items."""
    cut = np.zeros(len(hit) + 1, bool)
    cut[first] = True
    begins, closes = hit.copy(), hit.copy()
    begins[1:] &= ~hit[:-1] | cut[1:-1]
    closes[:-1] &= ~hit[1:] | cut[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    offsets = np.searchsorted(start, first)
    base = np.repeat(first[:-1], np.diff(offsets))
    runs = pa.StructArray.from_arrays([pa.array(start - base), pa.array(end - base)], ["start", "end"])
    names = pa.array([sorted(items.get(i, ())) for i in range(len(first) - 1)], pa.list_(pa.string()))
    runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs)
    return pa.StructArray.from_arrays([pa.array(np.diff(first)), runs, names], ["n_words", "runs", "items"])


def with_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, size: int = 10, text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", name: str = "_found",
) -> DataFrame:
    """``docs`` with a column ``name``: the number of words, the runs of words
    that lie in a benchmark window, and the items those windows come from.

    A window is ``size`` consecutive words of an item; a shorter item is one
    window. Words are ASCII letters and digits, lower-cased, and all other
    characters outside ASCII. Null texts have no words, a null item id is
    the empty string, and an empty benchmark hits nothing.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")), F.col(item_text_col))
    found = stored(items.mapInArrow(_window_rows(size), "item string, code bigint, size int, words binary").distinct())
    blocks = max(1, -(-found.count() // BLOCK_WINDOWS))
    docs = docs.withColumn(name, F.lit(None).cast(FOUND))
    for block in range(blocks):
        rows: dict[int, list] = {}
        for r in found.where(F.pmod("code", F.lit(blocks)) == block).toLocalIterator():
            rows.setdefault(r["size"], []).append((r["code"], bytes(r["words"]), r["item"]))
        sets = docs.sparkSession.sparkContext.broadcast({n: WindowSet(x) for n, x in rows.items()})
        docs = docs.withColumn(name, _finder(sets)(F.col(text_col), F.col(name)))
        if block + 1 < blocks:
            docs = stored(docs)
            sets.unpersist()
    return docs


def hit_words(found: str = "_found") -> Column:
    """Number of words that lie in benchmark windows."""
    return F.aggregate(f"{found}.runs", F.lit(0).cast("bigint"), lambda n, run: n + run["end"] - run["start"])


@F.arrow_udf(StringType())
def without_runs(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Texts without the words of their runs and what lies between those words."""
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets, LETTERS)
    out = []
    for i, row in enumerate(found.to_pylist()):
        at, parts = int(offsets[i]), []
        for run in row["runs"]:
            parts.append(data[at : words.start[words.first[i] + run["start"]]].tobytes())
            at = int(words.end[words.first[i] + run["end"] - 1])
        out.append(b"".join([*parts, data[at : offsets[i + 1]].tobytes()]).decode())
    return pa.array(out, pa.string())


def remove_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10, spans_only: bool = False, text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark window or, with
    ``spans_only``, all of them with just the passages cut out."""
    hits = free_name(docs, "_found")
    found = with_benchmark_hits(docs, benchmark, size, text_col, name=hits)
    hit = F.size(f"{hits}.runs") > 0
    if spans_only:
        found = found.withColumn(text_col, F.when(hit, without_runs(text_col, hits)).otherwise(F.col(text_col)))
    else:
        found = found.where(~hit)
    return found.drop(hits)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in ten-word windows of benchmark items, and which."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"))
    n_hit = hit_words()
    return found.select(
        "doc_id", "_found.n_words", n_hit.alias("n_hit"), F.size("_found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("_found.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
