"""Word hashing over whole Arrow text columns, shared by the corpus operators.

A batch of texts is one byte buffer. Words are found with byte classes (every
separator used here is an ASCII character, so UTF-8 never splits inside a
character) and each word gets a 64-bit hash: a polynomial over randomly coded
bytes, read off running sums. No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at a time; bounds the temporary arrays whatever a text's length.
CHUNK_BYTES = 1 << 20
#: Bytes of text whose words are held at a time (or one longer text).
PORTION_BYTES = 4 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_CODES = np.random.default_rng(20240607).integers(0, 2**64, 256, dtype=np.uint64)
_WHITE = [0x20, *range(0x09, 0x0E)]
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[ord("A") : ord("Z") + 1] += 32


#: White-space characters outside ASCII, as the numbers their UTF-8 bytes spell.
_SPACES = [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SPACES2, _SPACES3 = (
    [x for x in (int.from_bytes(chr(c).encode()) for c in _SPACES) if x.bit_length() == 8 * n] for n in (2, 3)
)


def _in_words(separators) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words between white space.
SPACED = _in_words(_WHITE)
#: Words of ASCII letters, digits and any non-ASCII characters (after lower-casing).
LETTERS = _in_words(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122))


class Words(NamedTuple):
    """Words of a batch in text order; ``first`` has one entry per text plus the total."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def _scales(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse, grown on demand."""
    if len(_tables.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 4096)
        _tables["up"] = _powers(size, int(_ODD))
        _tables["down"] = _powers(size, pow(int(_ODD), -1, 2**64))
    return _tables["up"], _tables["down"]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and each text's offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def portions(batch: pa.RecordBatch, column: int, size: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``size`` bytes of text each."""
    length = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    edges = np.flatnonzero(np.diff(np.cumsum(length, dtype=np.int64) // size)) + 1
    for a, b in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
        yield batch.slice(a, b - a)


def _chunks(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, fold: np.ndarray):
    """Stretches of about CHUNK_BYTES that end where a word or a text ends:
    position, folded bytes, which of them lie in words, and the texts' bounds."""
    at, size = 0, len(data)
    while at < size:
        stop = min(size, at + CHUNK_BYTES)
        text_end = int(offsets[np.searchsorted(offsets, stop)])
        while stop < text_end:
            inside = in_word[fold[data[stop - 1 : stop + 4096]]]
            ends = np.flatnonzero(inside[:-1] & ~inside[1:])
            stop = min(text_end, stop + (int(ends[0]) if len(ends) else len(inside) - 1))
            if len(ends):
                break
        chars = fold[data[at:stop]]
        bounds = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, stop, "right")] - at
        yield at, chars, in_word[chars], bounds
        at = stop


def _codes_of(chars: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    up, down = _scales(len(chars))
    running = np.zeros(len(chars) + 1, dtype=np.uint64)
    np.cumsum(_CODES[chars] * up[: len(chars)], out=running[1:])
    return mixed((running[end] - running[start]) * down[start])


def _joined(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], offsets: np.ndarray) -> Words:
    if not parts:
        return Words(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    start, end, code = (np.concatenate(x) for x in zip(*parts))
    return Words(start, end, code, np.searchsorted(start, offsets))


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    """Words of every text, ASCII letters lower-cased, with a hash of each word."""
    parts = []
    for at, chars, inside, bounds in _chunks(data, offsets, in_word, _LOWER):
        cut = np.zeros(len(chars) + 1, dtype=bool)
        cut[bounds] = True
        begins, closes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | cut[1:-1]
        closes[:-1] &= ~inside[1:] | cut[1:-1]
        start, end = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        parts.append((start + at, end + at, _codes_of(chars, start, end)))
    return _joined(parts, offsets)


def find_pieces(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Texts cut after each word: every piece is white space and the word after
    it, in its own case. White space behind the last word is a piece of its own."""
    parts = []
    for at, chars, inside, bounds in _chunks(data, offsets, SPACED, _SAME):
        end = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        end = end[~_unicode_space_before(chars, end)]
        edge = np.zeros(len(chars) + 1, dtype=bool)
        edge[end] = edge[bounds] = edge[[0, -1]] = True
        edges = np.flatnonzero(edge)
        start, end = edges[:-1], edges[1:]
        parts.append((start + at, end + at, _codes_of(chars, start, end)))
    return _joined(parts, offsets)


def _unicode_space_before(chars: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each position is white space outside ASCII."""
    found = np.zeros(len(at), dtype=bool)
    some = np.flatnonzero((chars[at - 1] >= 0x80) & (at >= 3))
    p = at[some]
    last = (chars[p - 3].astype(np.int64) << 16) | (chars[p - 2].astype(np.int64) << 8) | chars[p - 1]
    found[some] = np.isin(last, _SPACES3) | np.isin(last & 0xFFFF, _SPACES2)
    found[np.flatnonzero((at == 2) & (chars[at - 1] >= 0x80))] = True  # the chunk's first character: joining is always right
    return found


def first_alike(codes: np.ndarray) -> np.ndarray:
    """For each code, the position of one entry with the same code (the same for all alike)."""
    out = np.empty(len(codes), dtype=np.int64)
    bits = max(8, int(2 * len(codes)).bit_length())
    todo, key, table = np.arange(len(codes)), codes, np.empty(1 << bits, dtype=np.int64)
    while len(todo):
        slot = (key >> np.uint64(64 - bits)).astype(np.int64)
        table[slot] = todo
        there = table[slot]
        alike = codes[there] == codes[todo]
        out[todo[alike]] = there[alike]
        todo = todo[~alike]
        key = mixed(key[~alike] + _ODD)
    return out


def windows(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; entry i starts at word i."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    weights = _powers(size + 1, int(_ODD))[1:]
    total = codes[:n] * weights[0]
    for j in range(1, size):
        total += codes[j : n + j] * weights[j]
    return mixed(total)


def stems(data: np.ndarray, words: Words, size: int) -> np.ndarray:
    """Hash of the first ``size`` bytes of each word; the word's own hash if it is shorter."""
    up, _ = _scales(size)
    length = words.end - words.start
    total = np.zeros(len(length), np.uint64)
    for j in range(size):
        inside = length > j
        total[inside] += _CODES[_LOWER[data[words.start[inside] + j]]] * up[j]
    return mixed(total)
