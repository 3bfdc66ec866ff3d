"""All passwords, tokens and keys here are made up for the tests."""

import base64
import bz2
import gzip
import re
import urllib.parse
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from candlestack.llm import secrets

SECRET = "password = 'hunter2hunter2'"
PLAIN = {
    "assign": r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
    r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    "access": r"(AKIA[A-Z0-9]+)",
    "hex": r"([0-9a-f]+)",
}
LEAST = {"assign": 6, "access": 20, "hex": 24}


def plain_spans(text):
    """Every match of the plain patterns, the too short ones dropped afterwards."""
    found = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if len(m[1]) >= LEAST[k]]
    return [(start, k, end) for start, _, end, k in sorted(found)]


def packed(code):
    return base64.b64encode(code).decode()


WRAPPERS = {
    "percent": lambda t: urllib.parse.quote(t, safe=""),
    "escape": lambda t: "".join(f"\\u{ord(c):04x}" for c in t),
    "base64": lambda t: packed(t.encode()),
    "base64>gzip": lambda t: packed(gzip.compress(t.encode())),
    "base64>zlib": lambda t: packed(zlib.compress(t.encode())),
    "base64>bzip2": lambda t: packed(bz2.compress(t.encode())),
}


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["token", "API_KEY", "ſecret", "secret", "=", ": ", '"', "'", "abc", "0123456789abcdef", "AKIA", "ABCDEFGH12345678", " ", "é", "\n", "x.y", "🙂"]), max_size=14))
def test_readable_secrets_match_the_plain_patterns(parts):
    text = "".join(parts)
    assert [s[:3] for s in secrets.find_secrets(text) if not s[3]] == plain_spans(text)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(sorted(WRAPPERS)), min_size=1, max_size=4), st.sampled_from(["", "é🙂 ", "100% sure: "]))
def test_nested_secret_is_placed_in_the_given_text(wrappers, before):
    inner = SECRET
    for name in wrappers:
        inner = WRAPPERS[name](f"see {inner} here" if name != "escape" else inner)
    text = f"{before}<{inner}> and so on"
    hidden = [s for s in secrets.find_secrets(text) if s[1] == "assign" and s[3]]
    assert hidden and all(len(before) < s[0] < s[2] <= len(before) + 1 + len(inner) for s in hidden)
    assert ">".join(reversed(wrappers)) in {s[3] for s in hidden}
    if wrappers == ["percent"]:
        start = text.index("password")
        assert {(s[0], s[2]) for s in hidden} == {(start, text.index("hunter2hunter2") + 14)}


def test_base64_span_covers_the_secret_alone():
    text = packed(f"nothing here, {SECRET}, nothing there".encode())
    (start, _, end, _), = [s for s in secrets.find_secrets(text) if s[1] == "assign"]
    assert base64.b64decode(text[start - start % 4 : end + -end % 4]).decode().strip(" ,n") == SECRET


def test_search_ends_on_large_and_repeating_layers(monkeypatch):
    monkeypatch.setattr(secrets, "MOST_INFLATED", 10_000)
    bomb = packed(gzip.compress(b"a" * 1_000_000))
    assert secrets.find_secrets(f"x {bomb}") == [(2, "oversized", 2 + len(bomb), "base64>gzip")]
    assert secrets.find_secrets("%2525252525 \\u005cu0041 " + "QUFB" * 9) == []
    assert secrets.find_secrets(None) == secrets.find_secrets("") == []


def test_redaction(spark):
    code = packed(SECRET.encode())
    docs = spark.createDataFrame([(1, f"a {SECRET} b"), (2, None), (3, ""), (4, f"see {code}."), (5, "plain")], "id int, text string")
    got = {r.id: r.t for r in docs.select("id", secrets.redacted("text").alias("t")).collect()}
    assert got.pop(4).startswith("see [assign]")
    assert got == {1: "a [assign]' b", 2: None, 3: "", 5: "plain"}


def test_secrets_of_stored_documents(spark, mid_dir):
    rows = {r.doc_id: r for r in secrets.document_secrets(spark, mid_dir).collect()}
    assert sum(r.n_assign for r in rows.values()) > 10
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect()
    assert len(rows) == len(docs)
    for doc_id, text in docs:
        spans = plain_spans(text or "")
        assert [rows[doc_id][f"n_{k}"] for k in PLAIN] == [sum(s[1] == k for s in spans) for k in PLAIN]
        assert set(rows[doc_id].spans.split(",")) >= {f"{k}:{a}:{b}" for a, k, b in spans}
