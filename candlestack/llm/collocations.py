"""Collocations: phrases of a few words that occur together more often than
their parts would suggest.

Frequent phrases are found by partitioning. A phrase that occurs ``least``
times over SHARDS shards occurs ``least`` / SHARDS times, rounded up, in one of
them. So each shard is mined completely at that lower support, level by level
(a phrase can only be frequent where its shorter parts are), the phrases found
in any shard are united, and one more pass counts all of these exactly.

Mining compares phrases by 64-bit hashes and only decides what is worth
counting. What it found is passed on as a set of fixed size that may admit too
much, never too little, so counts do not depend on it. Counted phrases are
lists of word codes (64-bit hashes of language and word); words are spelt out
only for the phrases that are returned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlestack.llm.tables import join_groups, read_table, stored
from candlestack.llm.words import find_words, mixed, portions, text_bytes, windows

#: Parts of the text that are mined on their own. With ``least`` or more of
#: them, mining could not rule out any phrase.
SHARDS = 9

#: Bytes of text whose words and phrases are held at a time.
PORTION = 2 << 20

#: Characters that end a piece of text; no phrase goes across them.
BREAKS = b".,;:!?\n\v\f\r"
_BREAK = np.isin(np.arange(256), list(BREAKS))
_IN_WORD = ~np.isin(np.arange(256), list(BREAKS + b" \t"))

#: Numbers of 64 bits in a set of hashes: a fixed 8 MB, whatever the data's size.
SLOTS = 1 << 20


def hash_set(hashes: DataFrame, column: str) -> np.ndarray:
    """A set of 64-bit hashes as bits: the upper 20 bits of a hash choose a number, the lower 6 a bit in it."""
    bits = hashes.select(F.shiftrightunsigned(column, 44).alias("slot"), F.col(column).bitwiseAND(63).cast("int").alias("bit"))
    found = bits.groupBy("slot").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    out = np.zeros(SLOTS, np.uint64)
    out[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def _holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (bits[(hashes >> np.uint64(44)).astype(np.int64)] >> (hashes & np.uint64(63))) & np.uint64(1) == 1


class Portion(NamedTuple):
    """Words of some texts in order: code, first and last byte, language, and the piece each lies in."""

    code: np.ndarray
    start: np.ndarray
    end: np.ndarray
    lang: np.ndarray
    piece: np.ndarray
    data: np.ndarray
    langs: list[str]

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``size`` words, and whether it lies in one piece."""
        hashes = windows(self.code, size) if size > 1 else self.code
        return hashes, self.piece[: len(hashes)] == self.piece[size - 1 :]


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[Portion]:
    for batch in (part for whole in batches for part in portions(whole, 1, PORTION)):
        data, offsets = text_bytes(batch.column(1))
        words = find_words(data, offsets, _IN_WORD)
        if not len(words.code):
            continue
        langs = batch.column(0).dictionary_encode()
        names = langs.dictionary.to_pylist()
        salt = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in names], np.uint64)
        text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
        lang = langs.indices.to_numpy(zero_copy_only=False)[text]
        piece = np.cumsum(_BREAK[data])[words.start] + text
        yield Portion(mixed(words.code ^ salt[lang]), words.start, words.end, lang, piece, data, names)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for p in _portions(batches):
        code, first, n = np.unique(p.code, return_index=True, return_counts=True)
        spelt = [p.data[a:b].tobytes().lower().decode(errors="replace") for a, b in zip(p.start[first].tolist(), p.end[first].tolist())]
        lang = pa.DictionaryArray.from_arrays(pa.array(p.lang[first]), pa.array(p.langs, pa.string())).dictionary_decode()
        yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), lang, pa.array(spelt), pa.array(n)], ["code", "lang", "word", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """Every word of each language in ``texts`` (lang, text) with its code and number of occurrences."""
    words = texts.mapInArrow(_count_words, "code bigint, lang string, word string, n bigint")
    return words.groupBy("code", "lang", "word").agg(F.sum("n").alias("n"))


def mined_phrases(texts: DataFrame, size: int, shorter: np.ndarray, least: int) -> DataFrame:
    """Hashes of the phrases of ``size`` words that reach their share of
    ``least`` in some shard; ``shorter`` holds those with one word less."""
    known = texts.sparkSession.sparkContext.broadcast(shorter)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        for p in _portions(batches):
            hashes, whole = p.phrases(size)
            part = _holds(known.value, p.phrases(size - 1)[0])
            found, n = np.unique(hashes[whole & part[:-1] & part[1:]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.full(len(n), shard, np.int8)), pa.array(n.astype(np.int32))], ["hash", "shard", "n"])

    local = texts.mapInArrow(mine, "hash bigint, shard tinyint, n int").groupBy("hash", "shard").agg(F.sum("n").alias("n"))
    return local.where(F.col("n") >= -(-least // SHARDS)).select("hash")


def counted_phrases(texts: DataFrame, candidates: dict[int, np.ndarray], least: int) -> DataFrame:
    """Phrases among the ``candidates`` (a set of hashes per number of words)
    that occur ``least`` times, with their exact counts over all texts."""
    sets = texts.sparkSession.sparkContext.broadcast(candidates)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for p in _portions(batches):
            for size, known in sets.value.items():
                hashes, whole = p.phrases(size)
                at = np.flatnonzero(whole & _holds(known, hashes))
                _, first, n = np.unique(hashes[at], return_index=True, return_counts=True)
                codes = p.code[at[first][:, None] + np.arange(size)].reshape(-1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(codes) + 1, size, dtype=np.int32)), pa.array(codes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([lists, pa.array(n)], ["phrase", "a"])

    return texts.mapInArrow(count, "phrase array<bigint>, a bigint").groupBy("phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases with language, and the score of their weakest cut into two parts (counts ``l`` and ``r``)."""
    parts = words.select(F.array("code").alias("part"), "lang", F.col("n").alias("f"))
    parts = stored(parts.unionByName(phrases.select(F.col("phrase").alias("part"), F.lit(None).cast("string").alias("lang"), F.col("a").alias("f"))))
    cuts = phrases.select("phrase", "a", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    total = max(1, words.agg(F.sum("n")).first()[0] or 0)

    def counted(rows: DataFrame, part, name: str) -> DataFrame:
        """Common words are parts of very many phrases; no part is in more phrases than it has occurrences."""
        facts = parts.select("part", F.col("lang").alias(f"{name}_lang"), F.col("f").alias(name))
        return join_groups(rows.withColumn("part", part), facts, "part", name, total).drop("part")

    cuts = counted(cuts, F.slice("phrase", F.lit(1), F.col("k")), "l")
    cuts = counted(cuts, F.slice("phrase", F.col("k") + 1, F.size("phrase") - F.col("k")), "r")
    # Decimals of 38 digits keep the products exact; ``div`` rounds down.
    score = F.expr("(cast(a as decimal(38, 0)) * a * 1000000) div (cast(l as decimal(38, 0)) * r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("phrase").agg(F.any_value("a").alias("a"), F.max("l_lang").alias("lang"), weakest).select("phrase", "a", "lang", "cut.*")


def _best(phrases: DataFrame, top: int) -> DataFrame:
    """Phrases whose score is among the ``top`` of their language, with all equal
    ones. Scores are whole millionths, so counting phrases by score is enough
    to find the least one, however many phrases a language has."""
    above = Window.partitionBy("lang").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = phrases.groupBy("lang", "score").agg(F.count("*").alias("n"))
    levels = levels.withColumn("above", F.coalesce(F.sum("n").over(above), F.lit(0))).where(F.col("above") < top)
    return phrases.join(levels.select("lang", "score"), ["lang", "score"], "left_semi")


def _not_covered(phrases: DataFrame, covered: int) -> DataFrame:
    """Phrases without those of which ``covered`` per cent or more occur inside one longer phrase."""
    inner = F.expr("flatten(transform(sequence(2, size(phrase) - 1), n -> transform(sequence(1, size(phrase) - n + 1), i -> slice(phrase, i, n))))")
    longer = phrases.where(F.size("phrase") > 2).select(F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    longer = longer.groupBy("phrase").agg(F.max("longer").alias("longer"))
    kept = F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))
    return phrases.join(longer, "phrase", "left").where(kept).drop("longer")


def collocations(docs: DataFrame, top: int = 2000, least: int = 10, longest: int = 3, covered: int = 50, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` collocations of each language: phrases of two to ``longest``
    words that occur at least ``least`` times.

    ``score`` is a² / (l r) in millionths, rounded down, where ``a``, ``l`` and
    ``r`` count the phrase and its two parts, cut where that is lowest; ``n``
    counts all words of the language. Phrases that mostly (``covered`` per
    cent) occur inside one longer phrase are left out. Equal scores are
    ordered by ``a``, then by the phrase's bytes.

    ASCII letters are compared in lower case. A null language is ``und``; null
    and empty texts have no words; repeated rows count each time; other columns
    are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words = stored(word_counts(texts))
    frequent = words.where(F.col("n") >= least)
    candidates, shorter = {}, hash_set(frequent, "code")
    for size in range(2, longest + 1):
        candidates[size] = shorter = hash_set(mined_phrases(texts, size, shorter, least), "hash")
    phrases = stored(counted_phrases(texts, candidates, least))
    scored = stored(_best(stored(_not_covered(_scored(phrases, frequent), covered)), top))
    spelt = scored.select("phrase", F.posexplode("phrase").alias("i", "code")).join(frequent.select("code", "word"), "code")
    spelt = spelt.groupBy("phrase").agg(F.array_join(F.sort_array(F.collect_list(F.struct("i", "word")))["word"], " ").alias("spelt"))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "spelt")).cast("bigint")
    found = scored.join(spelt, "phrase").withColumn("rank", place).where(F.col("rank") <= top).join(sizes, "lang")
    return found.select("lang", "rank", F.col("spelt").alias("phrase"), "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
