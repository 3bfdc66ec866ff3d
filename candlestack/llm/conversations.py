"""Repair the structure of conversations: an optional system turn, then user
and assistant in turn, ending with the assistant.

Every turn is kept, given another role or deleted, and empty turns may be
inserted, each at a cost. The cheapest repair is the lightest derivation of
the role grammar from the turns. An agenda pops items (turns read so far, last
role) in order of (cost, audit), where the audit names the edits so far by
their initials. Adding an edit never lowers either, so an item is final when
it is popped, and the search ends with the goal item.

Only one letter per turn, its role and its fault, is gathered for the search;
texts are read once more when the repairs are carried out, as a stream.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from candlestack.llm.words import portions

KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
#: Added for a turn that stays although it breaks off.
CUT_OFF = 1

#: Roles that may follow the last one ("" before the first turn), as initials.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Edits that end a conversation properly after its last turn.
ENDING = {"": "", "s": "II", "u": "I", "a": ""}

#: A turn's letter stands for its role's initial (others: -) and its first fault.
INITIALS = "sua-"
FAULTS = ["none", "blank", "duplicate", "truncated"]
#: Turns searched at a time; audits within a block are plain strings.
BLOCK = 256
#: Turn numbers whose letters are gathered in one group before conversations are put together.
SPAN = 1000

WHITE = " \t\n\v\f\r"
COUNTS = ["blank", "duplicate", "truncated", "illegal", "cost"]
REPAIR = StructType([*(StructField(c, LongType()) for c in COUNTS), StructField("audit", StringType())])


def _inserted(role: str) -> str:
    """The role of a turn inserted or given a new role after ``role``; system turns are never made up."""
    return NEXT[role][-1]


@lru_cache(maxsize=None)
def deductions(letter: str, role: str) -> list[tuple[str, int, str]]:
    """Ways to go on from ``role`` by one turn: the new last role, cost and edits.

    Up to two turns are inserted before it; more would only repeat a pair.
    """
    initial, fault = INITIALS[(ord(letter) - 65) // 4], FAULTS[(ord(letter) - 65) % 4]
    ways: dict[str, tuple[int, str]] = {}
    for inserts in range(3):
        cost, edits = inserts * INSERT, "I" * inserts
        found = [(role, cost + DELETE, edits + "D")]
        if fault in ("none", "truncated"):
            stay = cost + CUT_OFF * (fault == "truncated")
            found.append((_inserted(role), stay + REROLE, edits + "R"))
            if initial in NEXT[role]:
                found.append((initial, stay + KEEP, edits + "K"))
        for to, *way in found:
            ways[to] = min(ways.get(to, tuple(way)), tuple(way))
        role = _inserted(role)
    return [(to, *way) for to, way in ways.items()]


def lightest_repair(letters: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; of equally cheap ones, the audit that sorts first.

    Audits of the same turns end with the last turn's edit, so none is the
    beginning of another. At a block's end they can thus be replaced by their
    ranks, which keeps long conversations linear.
    """
    done: list[dict[str, tuple]] = []
    start = {"": (0, 0)}
    for at in range(0, max(1, len(letters)), BLOCK):
        block, last = letters[at : at + BLOCK], at + BLOCK >= len(letters)
        agenda = [(cost, rank, "", 0, role, role) for role, (cost, rank) in start.items()]
        heapq.heapify(agenda)
        final: dict[tuple[int, str], tuple] = {}
        while agenda:
            cost, rank, audit, i, role, origin = heapq.heappop(agenda)
            if (i, role) in final:
                continue
            final[i, role] = (cost, rank, audit, origin)
            if role == "goal":
                break
            if i < len(block):
                for to, more, edits in deductions(block[i], role):
                    if (i + 1, to) not in final:
                        heapq.heappush(agenda, (cost + more, rank, audit + edits, i + 1, to, origin))
            elif last:
                heapq.heappush(agenda, (cost + INSERT * len(ENDING[role]), rank, audit + ENDING[role], i + 1, "goal", origin))
        ends = {role: value for (i, role), value in final.items() if i == len(block) + last}
        done.append(ends)
        order = sorted(ends, key=lambda role: ends[role][1:3])
        start = {role: (ends[role][0], order.index(role)) for role in order}
    role, parts = "goal", []
    for ends in reversed(done):
        parts.append(ends[role][2])
        role = ends[role][3]
    return done[-1]["goal"][0], "".join(reversed(parts))


@lru_cache(maxsize=1 << 12)
def _judged(letters: str) -> tuple:
    """Faults by kind, illegal neighbours, and the lightest repair."""
    fault = [sum(letters.count(chr(65 + 4 * r + f)) for r in range(len(INITIALS))) for f in (1, 2, 3)]
    roles = "".join(INITIALS[(ord(c) - 65) // 4] for c in letters)
    illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
    return (*fault, illegal, *lightest_repair(letters))


@F.arrow_udf(REPAIR)
def _repair(letters: pa.Array) -> pa.Array:
    rows = [dict(zip(REPAIR.names, _judged(x))) for x in letters.to_pylist()]
    return pa.array(rows, pa.struct([*((c, pa.int64()) for c in COUNTS), ("audit", pa.string())]))


def _turns(conversations: DataFrame) -> DataFrame:
    """The four columns used, nulls in role and text as one space, and ``code``, alike for turns with equal role and text."""
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    turns = conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role, text)
    return turns.withColumn("code", F.md5(F.concat_ws(":", F.length("role").cast("string"), "role", "text").cast("binary")))


def _letter(seen: Column) -> Column:
    solid = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(solid == "", 1).when(seen, 2).when(~solid.isin(".", "!", "?"), 3).otherwise(0)
    role = F.coalesce(F.nullif(F.instr(F.lit(INITIALS[:3]), F.left("role", F.lit(1))), F.lit(0)), F.lit(4)) - 1
    return F.char(65 + 4 * role + fault)


def conversation_repairs(conversations: DataFrame) -> DataFrame:
    """One row per conversation of ``conversations`` (conv_id, turn, role, text).

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault, ``illegal`` neighbours
    whose roles cannot follow each other. ``cost`` and ``audit`` state the
    cheapest repair: Keep, Rerole, Delete or Insert for each turn in order.

    Turns without a number come first; turns that share a number are taken in
    order of a hash of their role and text. A null role or text counts as one
    space, a null id as an id of its own. Other columns are ignored, and an
    empty table has no conversations.
    """
    turns = _turns(conversations)
    same = Window.partitionBy("conv_id", "code").orderBy(F.col("turn").asc_nulls_first())
    facts = turns.select("conv_id", "turn", "code", _letter(F.lit(False)).alias("plain"), _letter(F.lit(True)).alias("again"))
    letter = F.when(F.row_number().over(same) == 1, F.col("plain")).otherwise(F.col("again"))
    facts = facts.select("conv_id", "turn", F.struct("turn", "code", letter.alias("letter")).alias("t"))
    spans = facts.groupBy("conv_id", F.floor(F.col("turn") / SPAN).alias("span")).agg(
        F.array_join(F.sort_array(F.collect_list("t"))["letter"], "").alias("letters"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.array_size(F.collect_set("turn")).alias("numbers"),
    )
    whole = spans.groupBy("conv_id").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("span", "letters")))["letters"], "").alias("letters"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).cast("bigint").alias("gaps"),
    )
    return whole.withColumn("r", _repair("letters")).select("conv_id", "gaps", "r.*")


def _carry_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns behind their conversation's audit to repaired turns; only one conversation's audit is held."""
    audit, at, place, last = "", 0, 0, ""
    for batch in (part for whole in batches for part in portions(whole, 3)):
        rows: list[tuple] = []

        def insert(conv_id: int | None) -> None:
            nonlocal at, place, last
            while audit[at : at + 1] == "I":
                last = _inserted(last)
                rows.append((conv_id, place, ROLES[last], "", "I"))
                at, place = at + 1, place + 1

        for conv_id, repair, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if repair is not None:
                audit, at, place, last = repair, 0, 0, ""
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    last = role[:1] if edit == "K" else _inserted(last)
                    rows.append((conv_id, place, role if edit == "K" else ROLES[last], text, edit))
                    place += 1
            insert(conv_id)
        if rows:
            kinds = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["conv_id", "place", "role", "text", "edit"])


def repaired_turns(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns left by ``repairs`` (see ``conversation_repairs``): their
    ``place`` from 0, role, text and edit. Each conversation's turns come
    together and in order, so they can be read as a stream."""
    turns = _turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    nothing = {c: F.lit(None).cast(turns.schema[c].dataType) for c in ("turn", "role", "text", "code")}
    both = repairs.select("conv_id", "audit").withColumns(nothing).unionByName(turns)
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "code")
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return both.select("conv_id", "audit", "role", "text").mapInArrow(_carry_out, f"conv_id {kind}, place bigint, role string, text string, edit string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from ``repaired_turns``
    as they come; conversations without turns have no row."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, kind = None, None, None

        def ended(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "repaired_sha256"])

        for batch in batches:
            rows, kind = [], batch.schema.field(0).type
            for conv_id, place, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if place == 0:
                    if digest is not None:
                        rows.append((now, digest.hexdigest()))
                    now, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield ended(rows)
        if digest is not None:
            yield ended([(now, digest.hexdigest())])

    return repaired.mapInArrow(digests, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
