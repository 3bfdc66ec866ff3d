"""Pack tokenized documents into training sequences of a fixed window.

Best-fit decreasing: documents longer than a window are first cut into full
windows; the rest, longest first, each go into the open window with the
least room that still holds them. A segment tree over the remaining
capacities finds that window in logarithmic time.

Every input partition is tokenized and packed where it is read: nothing is
shuffled, memory holds one group of piece lengths, and a lost task is simply
run again. Padding is a fraction of one window per group.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from candlestack.llm.tables import read_table
from candlestack.llm.words import SPACED, find_pieces, first_alike, portions, text_bytes

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 0
#: Pieces packed together; bounds a task's memory.
GROUP_PIECES = 500_000


class RoomTree:
    """Open windows by remaining capacity, with the tightest fit found in O(log window)."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(window + 1)]

    def put(self, room: int, sequence: int, offset: int) -> None:
        self.open[room].append((sequence, offset))
        i = room + self.leaves
        while i and not self.any[i]:
            self.any[i] = 1
            i >>= 1

    def take(self, need: int) -> tuple[int, int, int] | None:
        """Remove and return (room, sequence, offset) of the tightest window with room for ``need``."""
        i = need + self.leaves
        if not self.any[i]:
            while i > 1 and (i & 1 or not self.any[i + 1]):
                i >>= 1
            if i <= 1:
                return None
            i += 1
            while i < self.leaves:
                i = 2 * i if self.any[2 * i] else 2 * i + 1
        room = i - self.leaves
        sequence, offset = self.open[room].pop()
        if not self.open[room]:
            self.any[i] = 0
            i >>= 1
            while i and not (self.any[2 * i] or self.any[2 * i + 1]):
                self.any[i] = 0
                i >>= 1
        return room, sequence, offset


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence number and offset of every piece (1 to ``window`` long), and the number of sequences."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, made = RoomTree(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        room, at, start = tree.take(n) or (window, made, 0)
        made += at == made
        sequence[i], offset[i] = at, start
        if room > n:
            tree.put(room - n, at, start + n)
    return sequence, offset, made


#: The string that marks the end of a text in the vocabulary.
SPECIAL = "<|endoftext|>"


class WordEncoder:
    """Token ids of words, by a byte-level BPE rank file.

    SPECIAL is one token wherever it stands; its id follows those in the file.

    Ids of recent words are kept in a table of fixed size, found by the
    word's 64-bit hash; a newer word takes the place of an older one.
    """

    SLOTS, KEPT = 1 << 20, 12

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding(
            os.path.basename(ranks_file), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: max(ranks.values()) + 1}
        )
        self.token_bytes = np.zeros(max(ranks.values()) + 2, np.int64)
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))
        self.token_bytes[-1] = len(SPECIAL)
        self.codes = np.zeros(self.SLOTS, np.uint64)
        self.sizes = np.zeros(self.SLOTS, np.int64)
        self.ids = np.zeros((self.SLOTS, self.KEPT), np.uint32)

    def encode(self, code: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where each word's begin and how many they are."""
        slot = (code % np.uint64(self.SLOTS)).astype(np.int64)
        size = np.where(self.codes[slot] == code, self.sizes[slot], 0)
        old, new = np.flatnonzero(size), np.flatnonzero(size == 0)
        kept = self.ids[slot[old]][np.arange(self.KEPT) < size[old, None]]
        ids, begin, size[new] = self._merge(data, start[new], end[new])
        at = np.empty(len(code), np.int64)
        at[old] = np.cumsum(size[old]) - size[old]
        at[new] = len(kept) + begin
        ids = np.concatenate([kept, ids])
        new = new[(size[new] > 0) & (size[new] <= self.KEPT)]
        self.codes[slot[new]], self.sizes[slot[new]] = code[new], size[new]
        self.ids[slot[new]] = ids[np.minimum(at[new, None] + np.arange(self.KEPT), len(ids) - 1)] if len(new) else 0
        return ids, at, size

    def _merge(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode words. Those with white space before them and none after can
        be encoded as one text: no token reaches over such a bound."""
        size = np.zeros(len(start), np.int64)
        joined = ~SPACED[data[start]] & SPACED[data[end - 1]] if len(start) else np.zeros(0, bool)
        some, length = np.flatnonzero(joined), (end - start)[joined]
        ends = np.cumsum(length)
        text = data[np.repeat(start[some] - ends + length, length) + np.arange(length.sum())].tobytes().decode()
        ids = self.encoding.encode_to_numpy(text, allowed_special="all") if text else np.empty(0, np.uint32)
        covered = np.cumsum(self.token_bytes[ids])
        last = np.searchsorted(covered, ends)
        if len(ends) and not (covered[np.minimum(last, len(covered) - 1)] == ends).all():
            some, ids, last = some[:0], ids[:0], last[:0]  # a word ends in white space outside ASCII
            joined[:] = False
        size[some] = np.diff(last + 1, prepend=0)
        rest = np.flatnonzero(~joined)
        parts = [self.encoding.encode_to_numpy(data[a:b].tobytes().decode(), allowed_special="all") for a, b in zip(start[rest].tolist(), end[rest].tolist())]
        size[rest] = np.fromiter(map(len, parts), np.int64, len(parts))
        at = np.empty(len(start), np.int64)
        order = np.concatenate([some, rest])
        at[order] = np.cumsum(size[order]) - size[order]
        return np.concatenate([ids, *parts]), at, size


def token_ids(texts: pa.Array, encoder: WordEncoder) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by END_OF_DOCUMENT, and each text's offsets.

    BPE never merges over the start of white space, so each distinct word
    (with the space before it) is encoded once per batch.
    """
    data, offsets = text_bytes(texts)
    pieces = find_pieces(data, offsets)
    alike = first_alike(pieces.code)
    firsts = np.flatnonzero(alike == np.arange(len(alike)))
    ids, begin, size = encoder.encode(pieces.code[firsts], data, pieces.start[firsts], pieces.end[firsts])
    word = np.empty(len(alike), np.int64)
    word[firsts] = np.arange(len(firsts))
    word = word[alike]
    length = size[word]
    ends = np.concatenate([[0], np.cumsum(length)])
    source = np.repeat(begin[word] - ends[:-1], length) + np.arange(ends[-1])
    text_ends = ends[pieces.first]
    out = np.full(ends[-1] + len(offsets) - 1, END_OF_DOCUMENT, np.uint32)
    bounds = text_ends + np.arange(len(text_ends))
    is_token = np.ones(len(out), bool)
    is_token[bounds[1:] - 1] = False
    out[is_token] = ids[source]
    return out, bounds


_encoders: dict[str, WordEncoder] = {}


def encoder_of(ranks_file: str) -> WordEncoder:
    """The worker process's encoder: loaded once, reused by the tasks after."""
    if ranks_file not in _encoders:
        _encoders[ranks_file] = WordEncoder(ranks_file)
    return _encoders[ranks_file]


PIECES = (
    "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)


def _cut(ids: np.ndarray, offsets: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Full windows of every document, then what is left of it."""
    tokens = np.diff(offsets)
    count = -(-tokens // window)
    doc = np.repeat(np.arange(len(tokens)), count)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * window
    length = np.minimum(tokens[doc] - start, window)
    at = offsets[doc] + start
    view = memoryview(ids.astype("<u4").tobytes())
    crc = [zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
    return {"doc": doc, "start": start, "length": length, "ids_crc32": np.array(crc, np.int64), "doc_tokens": tokens[doc]}


def pack_documents(docs: DataFrame, ranks_file: str, window: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: where its tokens start in the document, how many
    they are, their checksum, and the sequence and offset they were put at.

    A null text is an empty document: one piece holding only
    END_OF_DOCUMENT. Null and repeated ids are kept as they are; other
    columns are ignored; an empty table gives no rows. ``ranks_file`` must be
    readable on the executors.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(ranks_file)
        base, made = TaskContext.get().partitionId() << 40, 0
        held: list[tuple[pa.Array, dict[str, np.ndarray]]] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal made
            if not held:
                return
            sequence, offset, used = best_fit_decreasing(np.concatenate([p["length"] for _, p in held]), window)
            at = 0
            for ids, p in held:
                n = len(ids)
                columns = [p[c] for c in ("start", "length", "ids_crc32", "doc_tokens")]
                columns += [sequence[at : at + n] + base + made, offset[at : at + n]]
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=names)
                at += n
            made += used
            held.clear()

        for batch in (part for whole in batches for part in portions(whole, 1)):
            if batch.num_rows:
                p = _cut(*token_ids(batch.column(1), encoder), window)
                held.append((batch.column(0).take(pa.array(p.pop("doc"))), p))
            if sum(len(ids) for ids, _ in held) >= GROUP_PIECES:
                yield from packed()
        yield from packed()

    rows = docs.select(id_col, text_col)
    schema = f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, {PIECES}"
    names = [id_col, *(c.split()[0] for c in PIECES.split(", "))]
    return rows.mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
