import random
import re
from collections import Counter

import pytest

from candlestack.llm import collocations as co
from candlestack.llm.tables import read_table


def plain_collocations(rows, top, least, longest=3, covered=50):
    """The definition, phrase by phrase; ``rows`` are (lang, text)."""
    count, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                count.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    frequent = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    longer = Counter()
    for (lang, *words), a in frequent.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                longer[lang, *words[i : i + size]] = max(longer[lang, *words[i : i + size]], a)
    found = {}
    for p, a in frequent.items():
        if 100 * longer[p] < covered * a:
            cuts = [(count[p[: k + 1]], count[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), l, r))
    return {
        (lang, i + 1, phrase.decode(), -a, l, r, n[lang], -score)
        for lang, own in found.items() for i, (score, a, phrase, l, r) in enumerate(sorted(own)[:top])
    }


def made_up_texts(seed, size):
    """Random texts of few words, so that phrases, ties and repeated rows are common."""
    pick = random.Random(seed)
    words = ["The", "the", "cat", "sat", "ÉTÉ", "été", "🙂", "a", "b", "mat", "x-y", " "]
    gaps = [" "] * 12 + ["  ", "\t", ".", ", ", "\n", ";", "! "]
    texts = ["".join(pick.choice(words) + pick.choice(gaps) for _ in range(pick.randrange(40))) for _ in range(size)]
    return [(pick.choice(["en", "en", "fr", None, ""]), text) for text in texts] + [("en", None), ("en", ""), ("de", "only once"), ("en", texts[0])] * 2


@pytest.mark.parametrize("top, least, longest", [(2000, 10, 3), (7, 12, 3), (2000, 20, 4)])
def test_matches_the_definition(spark, top, least, longest):
    rows = made_up_texts(least, 50 * least)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, word string, code int").repartition(12)
    got = co.collocations(docs, top, least, longest).collect()
    assert {tuple(r) for r in got} == plain_collocations(rows, top, least, longest) and len(got) > 10
    assert len(got) == len(set(got))


def test_no_documents(spark):
    assert co.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_stored_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").select("lang", "text")
    assert {tuple(r) for r in co.document_collocations(spark, small_dir).collect()} == plain_collocations([tuple(r) for r in docs.collect()], 2000, 10)


def test_scores_beyond_64_bits(spark):
    phrases = spark.createDataFrame([([1, 2], 3 * 10**9)], "phrase array<bigint>, a bigint")
    words = spark.createDataFrame([(1, "en", 4 * 10**9), (2, "en", 5 * 10**9)], "code bigint, lang string, n bigint")
    assert co._scored(phrases, words).first().score == 450_000
