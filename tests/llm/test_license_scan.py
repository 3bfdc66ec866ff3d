import re

import pytest

from candlestack.llm import license_scan as ls
from tests.conftest import data_dir

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain(text):
    """(words, sorted places of exact phrases, labels) by comparing at every word."""
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for label, phrase in ls.PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(places)


NOTICE = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the"
TEXTS = {
    1: None, 2: "", 3: "Released under the MIT License. under the mit license", 4: "K underİ the MIT license, CC-BY-NC 4.0 cc by nc by nc", 5: "Apache License, Version 2.0",
    6: NOTICE, 7: NOTICE.replace("free of charge", "free of any charge"), 8: "permission is hereby granted", 9: "Licensed under the GNU General Public License, version 3.",
    10: "cc by " * 20_000 + "cc by nc", 11: "under the mit", 12: "GNU General Public License version 4 licensed under the gnu general public license version",
}


HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General
 * Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""


@pytest.mark.parametrize("change", [("", ""), ("redistribute it", "pass it on"), ("Free Software", "Software"), ("WITHOUT WARRANTY", "WITHOUT A WARRANTY")])
def test_standard_headers_by_version(spark, change):
    headers = {"gpl-2": ("", "2"), "gpl-3": ("", "3"), "lgpl-2.1": ("Lesser ", "2.1"), "lgpl-3": ("Lesser ", "3"), "agpl-3": ("Affero ", "3"), "": ("", "4")}
    texts = [(label, HEADER.format(*parts)) for label, parts in headers.items()] + [("mit", WARRANTY)]
    docs = spark.createDataFrame([(label, text.replace(*change) if change[0] else text, 7) for label, text in texts], "license string, text string, _row int")
    rows = ls.with_licenses(docs).collect()
    assert len(rows) == len(texts) and {r["_row"] for r in rows} == {7}
    for r in rows:
        assert {p["label"] for p in r.places} == ({r.license} if r.license else set())


def test_places_and_labels(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in TEXTS.items()] + [(3, TEXTS[3], "x"), (None, "cc by nc", "x")], "doc_id int, text string, label string")
    rows = ls.with_licenses(docs).collect()
    for r in rows:
        n, places = plain(TEXTS[r.doc_id] if r.doc_id else "cc by nc")
        assert (r.words, [(p["first"], p["label"]) for p in r.places if p["exact"]]) == (n, places)
    labels = {r.doc_id: {p["label"] for p in r.places} for r in rows}
    assert labels[6] == labels[7] == {"mit"} and labels[9] == {"gpl-3"} and not labels[8] and not labels[12]
    assert sum(r.doc_id == 3 for r in rows) == 2
    assert ls.with_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_stored_documents(spark, scale):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir(scale)}/documents.parquet").collect()}
    for r in ls.document_licenses(spark, data_dir(scale)).collect():
        n, places = plain(texts[r.doc_id])
        first = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (n, len(places), min(first, default=None), max(first, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
