"""Near-duplicate documents by word shingles, for corpora of any size.

1. Every text becomes a set of hashed shingles and a MinHash signature of 48
   values of 16 bits. Rows with equal sets collapse into one node.
2. Multi-index Hamming join: a signature is split into 8 chunks of 6 values.
   Signatures that differ in at most 15 values have, by the pigeonhole
   principle, a chunk with at most one difference, so each chunk is entered
   six times with one value left out. Nodes that meet under a key are
   candidates. (At a similarity of 0.8 one pair in 5,000 shares no key.)
3. Nodes that share a key also share its smallest node, the hub. Each hub's
   neighbourhood is compared on full sets in blocks of bounded size, first
   with the hub in every block. Only nodes that this leaves unlinked with the
   hub are compared with the other blocks. A spanning forest of the links
   found is returned, never all pairs.
4. Links are joined into components by alternating large and small stars.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.llm.tables import join_groups, key_filter, numbered, possibly_in, read_table, stored
from candlestack.llm.words import SPACED, find_words, mixed, portions, text_bytes, windows

CHUNKS, PER_CHUNK = 8, 6
VALUES = CHUNKS * PER_CHUNK
#: Nodes of a neighbourhood compared at once (with as many of another block).
BLOCK = 256
#: Shingles hashed at a time, which bounds the temporary arrays.
SLICE = 1 << 19

_random = np.random.default_rng(77)
_FACTORS = _random.integers(0, 2**64, VALUES, dtype=np.uint64) | np.uint64(1)
_MASKS = _random.integers(0, 2**64, VALUES, dtype=np.uint64)
_WEIGHTS = _random.integers(0, 2**64, PER_CHUNK, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, and each text's offsets.

    A text with fewer words than a shingle has one shingle of all of them;
    a text without words has none.
    """
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets, SPACED)
    runs, first = windows(words.code, size), words.first
    parts, count = [], np.zeros(len(first) - 1, np.int64)
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if b - a >= size:
            one = np.sort(runs[a : b - size + 1])
            one = one[np.concatenate([[True], one[1:] != one[:-1]])]
        elif b > a:
            one = windows(words.code[a:b], b - a)
        else:
            continue
        parts.append(one)
        count[i] = len(one)
    return np.concatenate(parts) if parts else np.empty(0, np.uint64), np.concatenate([[0], np.cumsum(count)])


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code of each whole set and its MinHash signature (16 bits a value); sets must not be empty."""
    sets = len(offsets) - 1
    code, signature = np.zeros(sets, np.uint64), np.zeros((sets, VALUES), np.uint16)
    at = 0
    while at < sets:
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE, "right")) - 1)
        x, starts = shingles[offsets[at] : offsets[stop]], offsets[at:stop] - offsets[at]
        code[at:stop] = np.add.reduceat(mixed(x), starts)
        for k in range(VALUES):
            least = np.minimum.reduceat((x ^ _MASKS[k]) * _FACTORS[k], starts)
            signature[at:stop, k] = mixed(least) & np.uint64(0xFFFF)
        at = stop
    return mixed(code ^ np.diff(offsets).astype(np.uint64)), signature


def _sketch(size: int):
    @F.arrow_udf("struct<n: bigint, code: bigint, signature: binary>")
    def sketch(texts: pa.Array) -> pa.Array:
        parts = portions(pa.RecordBatch.from_arrays([texts], ["text"]), 0)
        return pa.concat_arrays([sketch_of(part.column(0)) for part in parts])

    def sketch_of(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, size)
        n = np.diff(offsets)
        some = np.flatnonzero(n)
        codes, signature = signatures(shingles, np.concatenate([offsets[some], offsets[-1:]]))
        code, rows = np.zeros(len(n), np.uint64), [None] * len(n)
        code[some] = codes
        for i, row in zip(some.tolist(), signature):
            rows[i] = row.tobytes()
        return pa.StructArray.from_arrays(
            [pa.array(n), pa.array(code.view(np.int64), mask=n == 0), pa.array(rows, pa.binary())], ["n", "code", "signature"]
        )

    return sketch


def _chunk_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, signature) to the keys under which a node is entered."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, CHUNKS, PER_CHUNK)
        values = mixed(values.astype(np.uint64) + np.uint64(1)) * _WEIGHTS
        place = np.arange(VALUES, dtype=np.uint64).reshape(CHUNKS, PER_CHUNK)
        keys = mixed((values.sum(2, keepdims=True) - values) ^ mixed(place + np.uint64(1)))
        nodes = np.repeat(batch.column(0).to_numpy(), VALUES)
        yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).view(np.int64)), pa.array(nodes)], ["key", "node"])


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set it is linked with, directly or through others of the list."""
    n = np.array([len(s) for s in sets], np.int64)
    shingle, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), n)
    order = np.argsort(shingle, kind="stable")
    shingle, owner = shingle[order], owner[order]
    new = np.concatenate([[True], shingle[1:] != shingle[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    both = np.zeros((len(sets), len(sets)), np.float32)
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 8193, 8192))
    for a, b in zip(edges[:-1], edges[1:]):
        present = np.zeros((len(sets), 8192), np.float32)
        present[owner[a:b], column[a:b] % 8192] = 1
        both += present @ present.T
    links = 100 * both.astype(np.int64) >= percent * (n[:, None] + n - both.astype(np.int64))
    np.fill_diagonal(links, True)
    label = np.arange(len(sets))
    while True:
        least = np.where(links, label, len(sets)).min(1)
        if (least == label).all():
            return label
        label = least


def _compare(percent: int):
    """Compares the sets of a cell: the node that each is linked with (or itself), and whether it is cut off from the hub."""

    def compare(group: pa.Table) -> pa.Table:
        nodes, hub = group["node"].to_numpy(), group["hub"].to_numpy()
        label = linked([np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()], percent)
        with_hub = label[nodes == hub]
        loose = label != with_hub[0] if len(with_hub) else np.zeros(len(nodes), bool)
        return pa.table({"hub": hub, "node": nodes, "other": nodes[label], "loose": loose})

    return compare


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Point every neighbour of a node (with ``both_ways`` the larger ones, else the smaller) at the least of them."""
    near = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if both_ways else edges
    least = near.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    near = join_groups(near, least.withColumn("m", F.least("u", "m")), "u", "n", max(1, edges.count()))
    if both_ways:
        moved = near.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = near.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
    return moved.where("u <> v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Each linked node ``u`` with the least node ``v`` that it can reach; edges have ``u`` > ``v``."""
    edges, before = stored(edges.distinct()), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges
        before = now
        edges = stored(_star(stored(_star(edges, True)), False))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its number of distinct shingles of ``size`` words,
    the smallest id it is linked with directly or through others
    (``component_id``), and whether it is the row that stays (``stays``: one
    row of each component, its first with that id).

    Two documents are linked when their shingle sets overlap by ``percent``
    of their union or more. Null texts are empty; empty texts are linked with
    nothing. Null ids are never a component's id unless it has no other.
    ``_row`` is the row's number in ``docs`` if that is ``numbered``.
    """
    texts = numbered(docs).select("_row", F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    marks = stored(texts.withColumn("s", _sketch(size)("text")).select("_row", "doc_id", "s.*"))
    best = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row")
    nodes = stored(
        marks.where("n > 0").groupBy("code")
        .agg(F.min(best).alias("best"), F.count("*").alias("copies"), F.any_value("signature").alias("signature"))
        .withColumn("node", F.col("best._row"))
    )
    keys = nodes.select("node", "signature").mapInArrow(_chunk_keys, "key bigint, node bigint")
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("met")).where("met > 1")
    near = join_groups(keys, hubs, "key", "met", VALUES * max(1, nodes.count())).where("hub is not null")
    near = stored(near.select("hub", "node").distinct())
    edges = components(_links(texts, near, size, percent))
    return _components_of(marks, nodes, edges)


def _links(texts: DataFrame, near: DataFrame, size: int, percent: int) -> DataFrame:
    """Links within each hub's neighbourhood, compared block by block on full sets.

    A group of copies of one text is linked through its hub, in time
    proportional to its size. What grows faster is the number of nodes that
    are near a hub without a link to it, times the size of its neighbourhood.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in portions(whole, 1)):
            shingles, at = shingle_sets(batch.column(1), size)
            rows = [shingles[a:b].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["node", "shingles"])

    def compared(cells: DataFrame) -> DataFrame:
        some = possibly_in(texts, "_row", key_filter(cells.select("node").distinct(), "node")).select(F.col("_row").alias("node"), "text")
        cells = cells.join(some.mapInArrow(sets, "node bigint, shingles binary"), "node")
        return cells.groupBy("hub", "i", "j").applyInArrow(_compare(percent), "hub bigint, node bigint, other bigint, loose boolean")

    total, place = max(1, near.count()), F.xxhash64("node")
    count = near.groupBy("hub").agg(F.count("*").alias("met"))
    blocks = F.ceil(F.col("met") / BLOCK)
    own = F.when(F.col("node") == F.col("hub"), F.sequence(F.lit(0).cast("bigint"), blocks - 1)).otherwise(F.array(F.pmod(place, blocks)))
    cells = join_groups(near, count, "hub", "met", total).select("hub", F.explode(own).alias("i"), F.lit(0).alias("j"), "node")
    first = stored(compared(cells).where("loose or node <> other"))
    links = first.where("node <> other")

    loose = first.where("loose").select("hub", "node", "loose")
    left = loose.groupBy("hub").agg(F.count("*").alias("n_loose")).join(count.where(F.col("met") > BLOCK), "hub")
    rest = join_groups(near, left, "hub", "met", total).where("met is not null").join(loose, ["hub", "node"], "left")
    # Blocks of loose nodes come first; each of them meets every other block.
    rest = rest.withColumn("a", F.ceil(F.col("n_loose") / BLOCK)).withColumn("b", F.ceil((F.col("met") - F.col("n_loose")) / BLOCK))
    rest = rest.withColumn("own", F.when(F.col("loose"), F.pmod(place, "a")).otherwise(F.col("a") + F.pmod(place, "b")))
    others = F.explode(F.expr("if(loose, filter(sequence(0L, a + b - 1), o -> o <> own), sequence(0L, a - 1))"))
    cells = rest.withColumn("with", others).select("hub", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"), "node")
    links = links.unionByName(compared(cells).where("node <> other"))
    return links.select(F.greatest("node", "other").alias("u"), F.least("node", "other").alias("v"))


def _components_of(marks: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Every document with the id of its component, from its node's place in it."""
    node = nodes.select("code", "node", "best", "copies").join(edges.withColumnRenamed("u", "node"), "node", "left")
    node = node.withColumn("root", F.coalesce("v", "node"))
    first = node.groupBy("root").agg(F.min("best").alias("first"), F.count("*").alias("members")).where("members > 1")
    node = join_groups(node, first, "root", "members", max(1, nodes.count()))
    groups = stored(node.select("code", "copies", F.coalesce("first", "best").alias("first")))
    out = join_groups(marks.select("_row", "doc_id", "n", "code"), groups, "code", "copies", max(1, marks.count()))
    own = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row")
    first = F.coalesce("first", own)
    return out.select("_row", "doc_id", F.col("n").alias("n_shingles"), first["doc_id"].alias("component_id"), (first["_row"] == F.col("_row")).alias("stays"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 80 % of their two-word shingles."""
    found = near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"), size=2)
    kept: Column = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))
