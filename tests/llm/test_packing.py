import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlestack.llm.packing import best_fit_decreasing, encoder_of, pack_documents, token_ids
from candlestack.llm.words import portions

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD_TEXTS = [
    None, "", " ", "a", "  two  spaces ", "line\n\nbreak \n\nx", "　wide   x", "it's we'll 12½3 \t\r\n", "<|endoftext|> is one token", "a <|endoftext|>  b<|endoftext|><|endoftext|>c <|endoftext| >",
    "é" * 3000, "word " * 5000, "  x", "é \U0001f600 日本語 テスト",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from([*" \n\t\u00a0\u3000\u0085 ab'sé1½.́日", "<|endoftext|>"]), max_size=30).map("".join), max_size=8))
def test_ids_equal_the_tokenizers(tokenizer, texts):
    ids, offsets = token_ids(pa.array(texts, pa.string()), encoder_of(RANKS))
    for i, text in enumerate(texts):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_tightest_open_window_is_used(lengths):
    sequence, offset, made = best_fit_decreasing(np.array(lengths, np.int64), 16)
    room, where = [], {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [r for r in room if r >= lengths[i]]
        if fits:
            assert 16 - offset[i] == min(fits)
            room.remove(16 - offset[i])
        else:
            assert offset[i] == 0
        room.append(16 - offset[i] - lengths[i])
        where.setdefault(int(sequence[i]), []).append((int(offset[i]), lengths[i]))
    assert made == len(where)
    for parts in where.values():
        parts.sort()
        assert [a for a, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]]


def test_every_token_lies_in_one_piece(spark, tokenizer):
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(3, "a", "y"), (None, "no id", "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length string").repartition(3)
    out = pack_documents(docs, RANKS, window=64).toPandas()
    texts = {i: t for i, t, _ in rows}
    for doc_id, pieces in out[out.doc_id.notna() & (out.doc_id != 3)].groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[int(doc_id)] or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = pieces.sort_values("start")
        assert pieces.length.sum() == len(ids) == pieces.doc_tokens.iloc[0]
        for p in pieces.itertuples():
            assert zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32
    assert len(out[out.doc_id == 3]) == 2 and out.doc_id.isna().sum() == 1
    for _, s in out.groupby("sequence_id"):
        s = s.sort_values("offset")
        assert s.length.sum() <= 64 and s.offset.tolist() == [0, *s.length.cumsum()[:-1]]


def test_no_documents_give_no_pieces(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), RANKS).count() == 0


def test_portions_cover_a_batch():
    texts = [None, "a" * 10, "", "b" * 25, "c", "d" * 9, None]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["i", "t"])
    parts = list(portions(batch, 1, 10))
    assert len(parts) > 2 and [t for p in parts for t in p.column(1).to_pylist()] == texts
    assert [p.num_rows for p in portions(batch.slice(0, 0), 1)] == [0]
