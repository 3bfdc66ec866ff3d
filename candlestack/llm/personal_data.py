"""Personal data in texts, in Spark expressions only.

Regular expressions propose spans, checksums and ranges confirm them, and
words in front of a span raise its score: some kinds count only with such a
word. Each pattern consumes what it has read or looks ahead a bounded way, so
it runs in linear time on any text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.llm.tables import free_name, read_table

#: Characters before a span in which words speak for it.
CONTEXT = 40
#: Score from which a span counts.
ENOUGH = 0.5

LOCAL = "[A-Za-z0-9._%+-]"

#: Countries by the length of their account numbers (IBAN), which tells where a number ends.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = "|".join(rf"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items())


class Kind(NamedTuple):
    """A kind of personal data: its pattern, a text that every match holds (if
    any), its score by itself, and the words that raise the score.

    A pattern may consume only the first ``head`` characters of a span and look
    ahead for the whole of it (group 1), so that a span that is not confirmed
    hides none that begins within it."""

    name: str
    pattern: str
    holds: str
    score: float
    words: str
    head: int = 0


#: The first four kinds are found wherever they stand; their order breaks ties.
KINDS = [
    Kind("email", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, "mail|contact|kontakt|correo|courriel"),
    Kind("ip", r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", ".", 0.6, r"\bip\b|address|host|server|adresse"),
    Kind("card", r"[0-9](?<![0-9][0-9])(?:[\x20-]?[0-9]){11,}+", "", 0.7, "card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", 0.7, r"phone|\btel|call|mobil|fax|llam|appel"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=({IBAN})(?![A-Za-z0-9]))[A-Z0-9]{{4}}", "", 0.8, "iban|account|konto|compte|cuenta", 4),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", 0.3, r"\bssn\b|social security"),
]
BASE = [kind.name for kind in KINDS[:4]]
SPAN = "start: int, rank: int, end: int, kind: string, score: double"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    def weighted(digit: Column, i: Column) -> Column:
        n = digit.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(n > 9, n - 9).otherwise(n)

    each = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), weighted)
    return F.aggregate(each, F.lit(0), lambda total, n: total + n) % 10 == 0


def mod97(iban: Column) -> Column:
    """Whether an account number has valid check digits: letters count 10 to 35."""
    compact = F.replace(iban, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.split(turned, "(?!^)(?!$)"), F.lit(0), step) == 1


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("bigint") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return mod97(value) if kind == "iban" else F.lit(True)


def _spans_of(text: Column, rank: int, kind: Kind) -> Column:
    """Confirmed spans of one kind. What lies between matches gives their positions and context."""
    pieces, found = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1 if kind.head else 0))
    matches = F.zip_with(
        found, pieces, lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT)).alias("before"))
    )
    none = f"array<struct<{SPAN}, value: string>>"

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + F.coalesce(F.length(match["value"]), F.lit(0))
        score = F.when(F.lower(match["before"]).rlike(kind.words), F.lit(min(1.0, kind.score + 0.3))).otherwise(F.lit(kind.score))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"), score.alias("score"), match["value"].alias("value"))
        return F.struct((start + kind.head if kind.head else end).alias("at"), F.array_append(state["spans"], span).alias("spans"))

    state = F.struct(F.lit(0).alias("at"), F.array().cast(none).alias("spans"))
    spans = F.aggregate(matches, state, add, lambda state: state["spans"])
    spans = F.filter(spans, lambda s: s["value"].isNotNull() & (s["score"] >= ENOUGH) & _confirmed(kind.name, s["value"]))
    spans = F.transform(spans, lambda s: F.struct(*(s[c.split(":")[0]].alias(c.split(":")[0]) for c in SPAN.split(", "))))
    some = text.rlike(kind.pattern)
    return F.when(text.contains(kind.holds) & some if kind.holds else some, spans).otherwise(F.array().cast(f"array<struct<{SPAN}>>"))


def personal_data(text: Column) -> Column:
    """Spans of personal data in a text, by start and kind: positions in
    characters (end exclusive), kind and score. A null text has none."""
    text = F.coalesce(text, F.lit(""))
    return F.sort_array(F.concat(*(_spans_of(text, i, kind) for i, kind in enumerate(KINDS))))


def without_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span replaced by its kind in angle brackets; of
    overlapping spans the first is replaced."""
    text = F.col(text_col)
    spans = free_name(docs, "_spans")

    def cut(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        out = F.array_append(state["out"], F.concat(between, F.lit("<"), s["kind"], F.lit(">")))
        return F.when(s["start"] < state["at"], state).otherwise(F.struct(s["end"].alias("at"), out.alias("out")))

    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    rest = F.aggregate(spans, state, cut, lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return docs.withColumn(spans, personal_data(text)).withColumn(text_col, F.when(F.size(spans) > 0, rest).otherwise(text)).drop(spans)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["rank"] < len(BASE))
    counts = [F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE]
    return docs.select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("found")).alias("spans"), F.col("found").alias("scored_spans"))
