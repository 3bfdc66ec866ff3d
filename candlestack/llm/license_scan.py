"""License notices in texts by diagonal voting, in Spark expressions only.

Every run of three words of a text is looked up among the runs of known
notices. A hit at word i of the text and word j of a notice votes for the
diagonal i - j, which is where the notice would begin. Neighbouring diagonals
are merged, since an inserted or missing word shifts the rest, and a span
counts when enough of the notice is there. The notices are a constant of
this module, so they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlestack.llm.tables import numbered, read_table

#: Words in a run.
RUN = 3
#: Diagonals this close belong to one placing of a notice.
SHIFT = 3
#: Share of a notice's runs that must be found.
ENOUGH = 0.6

#: Phrases that count only word for word.
PHRASES = [("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc")]

#: Parts of well-known license notices, in lower case without punctuation; these may be inexact.
#: Words in brackets tell a license from its relatives, so they must be found.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("gpl-2", "licensed under [the gnu general public license version 2]"),
    ("gpl-3", "licensed under [the gnu general public license version 3]"),
    ("lgpl-3", "licensed under [the gnu lesser general public license version 3]"),
    ("agpl-3", "licensed under [the gnu affero general public license version 3]"),
    ("gpl-2", "you can redistribute it and or modify it under the terms of [the gnu general public] license as published by the free software foundation either [version 2 of] the license or at your option any later version"),
    ("gpl-3", "you can redistribute it and or modify it under the terms of [the gnu general public] license as published by the free software foundation either [version 3 of] the license or at your option any later version"),
    ("lgpl-2.1", "you can redistribute it and or modify it under the terms of [the gnu lesser general public] license as published by the free software foundation either [version 2 1 of] the license or at your option any later version"),
    ("lgpl-3", "you can redistribute it and or modify it under the terms of [the gnu lesser general public] license as published by the free software foundation either [version 3 of] the license or at your option any later version"),
    ("agpl-3", "you can redistribute it and or modify it under the terms of [the gnu affero general public] license as published by the free software foundation either [version 3 of] the license or at your option any later version"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("cc-by-sa", "licensed under [cc by sa 4 0]"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
]


def folded(text: Column) -> Column:
    """Text with ASCII letters in lower case; null is empty.

    ``lower`` may change other letters too. That makes no difference to
    ASCII notices but for two characters that would turn into ASCII.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.coalesce(text, F.lit(""))
    odd = text.contains("K") | text.contains("İ")
    return F.when(odd, F.translate(text, upper, upper.lower())).otherwise(F.lower(text))


def words_of(text: Column) -> Column:
    """Words of a text: ASCII letters and digits, lower-cased, and all characters outside ASCII."""
    return F.filter(F.split(folded(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def notice_runs(spark: SparkSession) -> DataFrame:
    """Every run of every phrase and notice, with its place (``at``) and whether it must be found (``telling``)."""
    rows = []
    for i, (label, text) in enumerate([*PHRASES, *NOTICES]):
        exact = i < len(PHRASES)
        words = text.replace("[", "").replace("]", "").split()
        telling, inside = set(), False
        for at, word in enumerate(text.split()):
            inside |= word.startswith("[")
            telling |= {at} if inside else set()
            inside &= not word.endswith("]")
        runs = len(words) - RUN + 1
        must = [telling.issuperset(range(at, at + RUN)) for at in range(runs)]
        needed = runs if exact else int(ENOUGH * runs + 0.999)
        rows += [(i, label, exact, runs, needed, sum(must), at, must[at], words[at : at + RUN]) for at in range(runs)]
    schema = "notice int, label string, exact boolean, runs int, needed int, n_telling int, at int, telling boolean, run array<string>"
    notices = spark.createDataFrame(rows, schema)
    return notices.withColumn("code", F.xxhash64(*(F.col("run")[i] for i in range(RUN))))


def license_places(texts: DataFrame) -> DataFrame:
    """Where notices stand in ``texts`` (_row, text): label, first word,
    ``coverage`` of the notice, and whether it is an exact phrase."""
    words = texts.select("_row", words_of(F.col("text")).alias("words")).where(F.size("words") >= RUN)
    shifted = [F.slice("words", i + 1, F.size("words") - (RUN - 1)).alias(f"w{i}") for i in range(RUN)]
    def coded(w: Column) -> Column:
        run = [w[f"w{i}"] for i in range(RUN)]
        return F.struct(F.xxhash64(*run).alias("code"), F.array(*run).alias("words"))

    # Each run goes on with its own words alone, so a text takes time in proportion to its length.
    runs = F.transform(F.arrays_zip(*shifted), coded)
    runs = words.select("_row", F.posexplode(runs).alias("i", "r")).select("_row", "i", "r.code", F.col("r.words").alias("found"))
    found = runs.join(F.broadcast(notice_runs(texts.sparkSession)), "code").where("found = run")
    facts = ["_row", "notice", "label", "exact", "runs", "needed", "n_telling"]
    votes = found.groupBy(*facts, (F.col("i") - F.col("at")).alias("diagonal")).agg(F.count("*").alias("votes"), F.count_if("telling").alias("told"))
    near = Window.partitionBy("_row", "notice").orderBy("diagonal")
    fresh = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(near) > SHIFT, F.lit(True))
    votes = votes.withColumn("fresh", fresh.cast("int")).withColumn("placing", F.sum("fresh").over(near))
    placed = votes.groupBy(*facts, "placing").agg(F.sum("votes").alias("votes"), F.sum("told").alias("told"), F.max_by("diagonal", "votes").alias("first"))
    coverage = F.least(F.lit(1.0), F.col("votes") / F.col("runs"))
    return placed.where("votes >= needed and told >= n_telling").select("_row", "label", "exact", F.greatest("first", F.lit(0)).cast("bigint").alias("first"), coverage.alias("coverage"))


def with_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with its words counted (``words``) and the places of license notices (``places``).

    ``places`` holds (first word, label, exact, coverage) in order; it is empty
    for null and empty texts and those without a notice. Columns of ``docs``
    with those two names are replaced; all others stay.
    """
    rows, text = numbered(docs.select(F.struct("*").alias("document"))), F.col("document")[text_col]
    kept = [F.col("document")[c].alias(c) for c in docs.columns if c not in (text_col, "words", "places")]
    places = license_places(rows.select("_row", text.alias("text")))
    places = places.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("first", "label", "exact", "coverage"))).alias("places"))
    counted = rows.select("_row", F.struct(*kept, F.size(words_of(text)).cast("bigint").alias("words")).alias("document"))
    none = F.array().cast(places.schema["places"].dataType)
    return counted.join(places, "_row", "left").select("document.*", F.coalesce("places", none).alias("places"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = with_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("places", lambda p: p["exact"])
    found = found.withColumn("base", base)

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(places)["label"])), ",")

    first = F.col("base")["first"]
    return found.select(
        "doc_id", F.col("words").alias("n_words"), F.size("base").cast("bigint").alias("n_base"), F.array_min(first).alias("first_word"),
        F.array_max(first).alias("last_word"), labels("base").alias("base_labels"), labels("places").alias("labels"),
        F.coalesce(F.array_max(F.col("places")["coverage"]), F.lit(0.0)).alias("score"),
    )
