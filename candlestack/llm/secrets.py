"""Secrets in texts, also inside encoded parts: passwords and tokens that are
assigned, access keys, and long hexadecimal strings.

A worklist starts with the text itself. Every layer taken from it is scanned,
and whatever it holds in an encoding (per-cent and character escapes, base64,
gzip, zlib or bzip2 inside base64) is unwrapped into further layers, until
none is new. Layers seen before are skipped, so texts that decode to
themselves end too. Each layer can place its characters in the one around
it, so a secret's span always refers to the given text.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from candlestack.llm.tables import read_table

#: Kinds of secrets; the last number is the least length of the group that holds the secret.
KINDS = {
    "assign": (re.compile(r"(?ai:(?:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"), 1, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
}
#: Encoded parts that inflate to more characters than this, all of a text's together,
#: are not read but reported whole, as kind "oversized".
MOST_INFLATED = 1 << 26

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"\\u[dD][89abAB][0-9A-Fa-f]{2}\\u[dD][c-fC-F][0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});")
#: The shortest secret has twelve characters, which are sixteen in base64.
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
BINARY = re.compile(r"[\x00-\x08\x0E-\x1F\x7F]")


class Layer(NamedTuple):
    """A decoded text (none if too large to read), the encodings around it, and a
    function from a span in it to one in the given text."""

    text: str | None
    encodings: tuple[str, ...]
    place: Callable[[int, int], tuple[int, int]]


def matches(text: str) -> Iterator[tuple[int, str, int]]:
    """Start, kind and end of every secret that is readable in ``text``; matches of one kind do not overlap."""
    for kind, (pattern, group, least) in KINDS.items():
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                yield m.start(), kind, m.end()


def _characters(escapes: str) -> Iterator[tuple[str, int]]:
    """Characters that a run of per-cent escapes spells, and the length of each one's escapes."""
    for char in bytes.fromhex(escapes.replace("%", "")).decode("utf-8", "surrogateescape"):
        known = not "\udc80" <= char <= "\udcff"
        yield (char if known else "�"), 3 * (len(char.encode()) if known else 1)


def _escaped(escape: str) -> str:
    if escape[0] == "&":
        code = int(escape[3:-1], 16) if escape[2] in "xX" else int(escape[2:-1])
    elif len(escape) == 12:
        code = 0x10000 + ((int(escape[2:6], 16) & 0x3FF) << 10) + (int(escape[8:], 16) & 0x3FF)
    else:
        code = int(escape[2:], 16)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "�"


def _replaced(layer: Layer, encoding: str, pattern: re.Pattern, read: Callable[[str], Iterator[tuple[str, int]]]) -> Layer:
    """``layer`` with every escape read; the text between escapes stays."""
    parts, ours, theirs, size, at = [], [0], [0], 0, 0
    for m in pattern.finditer(layer.text):
        parts.append(layer.text[at : m.start()])
        size, at = size + m.start() - at, m.start()
        for char, length in read(m[0]):
            parts.append(char)
            ours += [size, size + 1]
            theirs += [at, at + length]
            size, at = size + 1, at + length
    parts.append(layer.text[at:])

    def place(start: int, end: int) -> tuple[int, int]:
        a, b = bisect_right(ours, start) - 1, bisect_right(ours, end) - 1
        return layer.place(theirs[a] + start - ours[a], theirs[b] + end - ours[b])

    return Layer("".join(parts), (*layer.encodings, encoding), place)


def _inflated(data: bytes, room: int) -> tuple[bytes, str]:
    """What compressed bytes hold, up to ``room``, and their format; bytes of no known format are returned as they are."""
    for name, magic, opened in (
        ("gzip", b"\x1f\x8b", lambda: zlib.decompressobj(31)), ("zlib", b"\x78", zlib.decompressobj), ("bzip2", b"BZh", bz2.BZ2Decompressor)
    ):
        if data.startswith(magic):
            try:
                return opened().decompress(data, room), name
            except (zlib.error, OSError, ValueError):
                pass
    return data, ""


def unwrapped(layer: Layer, room: int) -> Iterator[Layer]:
    """Layers directly inside ``layer``. One that inflates to ``room`` bytes or more is not read."""
    if "%" in layer.text and PERCENT.search(layer.text):
        yield _replaced(layer, "percent", PERCENT, _characters)
    if ("\\" in layer.text or "&#" in layer.text) and ESCAPE.search(layer.text):
        yield _replaced(layer, "escape", ESCAPE, lambda e: iter([(_escaped(e), len(e))]))
    for m in BASE64.finditer(layer.text):
        code = m[0].rstrip("=").replace("-", "+").replace("_", "/")
        try:
            data = base64.b64decode(code + "=" * (-len(code) % 4))
        except binascii.Error:
            continue
        plain, packed = _inflated(data, room)
        try:
            text = plain.decode() if len(plain) < room or not packed else None
        except UnicodeDecodeError:
            continue
        if text and BINARY.search(text):
            continue
        first, last = m.span()

        def place(start: int, end: int, text=text, packed=packed, first=first, last=last) -> tuple[int, int]:
            if packed:
                return layer.place(first, last)
            a = len(text[:start].encode())
            b = a + len(text[start:end].encode())
            return layer.place(first + a * 4 // 3, first + -(-b * 4 // 3))

        yield Layer(text, (*layer.encodings, "base64", *[packed] * bool(packed)), place)


def find_secrets(text: str | None) -> list[tuple[int, str, int, str]]:
    """Start, kind, end and encodings (empty where readable) of all secrets in a text, in order."""
    text = text or ""
    found: dict[tuple[int, str, int], str] = {}
    work, seen, room = [Layer(text, (), lambda a, b: (a, b))], {text}, MOST_INFLATED
    while work:
        layer = work.pop(0)
        for start, kind, end in matches(layer.text):
            start, end = layer.place(start, end)
            found.setdefault((start, kind, end), ">".join(layer.encodings))
        for inner in unwrapped(layer, room):
            if inner.text is None:
                start, end = inner.place(0, 0)
                found.setdefault((start, "oversized", end), ">".join(inner.encodings))
            elif inner.text not in seen:
                room = max(1, room - len(inner.text) * (inner.encodings[-1] != "base64"))
                seen.add(inner.text)
                work.append(inner)
    order = [*KINDS, "oversized"]
    return sorted(((*span, encodings) for span, encodings in found.items()), key=lambda s: (s[0], order.index(s[1]), s[2]))


SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("kind", StringType()), StructField("end", LongType()), StructField("encodings", StringType())]))


@F.arrow_udf(SPANS)
def secret_spans(texts: pa.Array) -> pa.Array:
    """Secrets of each text (see ``find_secrets``); none in null and empty texts. Positions count code points."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("encodings", pa.string())]))
    names = ("start", "kind", "end", "encodings")
    return pa.array([[dict(zip(names, s)) for s in find_secrets(t.as_py())] for t in texts], kind)


@F.arrow_udf(StringType())
def redacted(texts: pa.Array) -> pa.Array:
    """Texts with every secret, or the encoded part that holds it, replaced by its kind in brackets; null stays null."""

    def redact(text: str | None) -> str | None:
        parts, at = [], 0
        for start, kind, end, _ in find_secrets(text):
            if start >= at:
                parts += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        return text if text is None else "".join(parts) + text[at:]

    return pa.array([redact(t.as_py()) for t in texts], pa.string())


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many are readable, a digest of those, and all spans."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", secret_spans("text").alias("s"))
    readable = F.filter("s", lambda s: s["encodings"] == "")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter(readable, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, KINDS), F.sha2(listed(readable).cast("binary"), 256).alias("base_sha256"), listed(F.col("s")).alias("spans"))
