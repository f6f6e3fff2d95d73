"""License scan: every passage that holds a license notice, by an exact set-similarity join.

A passage matches a notice when it has at least ``THRESHOLD`` of the notice's
distinct words within a window little longer than the notice.  Line breaks do not
matter.  Comparing every window with every notice is avoided:

* words are ordered by how many documents have them, rarest first;
* of a notice with ``n`` words of which ``k`` must be present, any match has one
  of the ``n - k + 1`` rarest; only the surroundings of those are joined with the notices;
* pairs drop out when the surroundings have too few of the notice's words;
* the words of every window around what remains are counted exactly.

Notices share words, so one passage can match several; it counts for the closest.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.workspace import materialize

THRESHOLD = 0.8
#: Words of a text that are searched together.
BLOCK = 1024

#: Words that name a license wherever they stand one after another.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

#: Opening sentences of common license notices, and short forms that stand in for them.
NOTICES = [
    ("agpl-3", "licensed under the gnu affero general public license version 3"),
    ("all-rights-reserved", "all rights reserved"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose is hereby granted"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "released under the mit license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
]


def plain(text: Column) -> Column:
    """The text's words (runs of letters, digits and non-ASCII characters) in lower case, a space around each."""
    return F.concat(
        F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "), F.lit(" ")
    )


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.filter(F.split(plain(text), " "), lambda word: word != "")


def words_by_rarity(texts: DataFrame, vocabulary: set[str]) -> list[str]:
    """The vocabulary in order of how many rows of ``texts`` (array ``words``) have each word, rarest first."""
    found = texts.select(F.explode(F.array_intersect("words", F.lit(sorted(vocabulary)))).alias("word"))
    counts = {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def find_notices(
    docs: DataFrame, keys: list[str], text: str = "text", notices: list[tuple[str, str]] = NOTICES, threshold: float = THRESHOLD
) -> DataFrame:
    """Every passage that holds a notice: ``keys``, ``block``, ``label``, ``first`` and ``last`` word, ``containment``, ``closeness``.

    ``closeness`` is the share of common words among those of the notice and the
    passage together.  Blocks overlap, so that each has all passages which touch
    one that begins in it; a passage near an edge is found in both blocks.
    """
    vocabulary = {word for _, notice in notices for word in notice.split()}
    order = words_by_rarity(docs.select(words(F.col(text)).alias("words")), vocabulary)
    prefixes = []
    for label, notice in notices:
        own = sorted(set(notice.split()), key=order.index)
        needed, width = ceil(threshold * len(own)), ceil(len(notice.split()) / threshold)
        prefixes += [(word, label, own, needed, width) for word in own[: len(own) - needed + 1]]
    names = ("prefix", "label", "notice", "needed", "width")
    entries = [F.struct(*[F.lit(value).alias(name) for name, value in zip(names, entry)]) for entry in prefixes]
    # A few dozen rows that depend on the notices alone.
    index = docs.sparkSession.range(1).select(F.inline(F.array(*entries)))

    rarest = sorted({prefix[0] for prefix in prefixes})
    reach = max(prefix[-1] for prefix in prefixes)
    held = docs.select(*keys, words(F.col(text)).alias("words")).where(F.arrays_overlap("words", F.lit(rarest)))
    starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(BLOCK))
    blocks = F.transform(
        starts,
        lambda start: F.struct(
            F.greatest(start - 3 * reach, F.lit(0)).alias("from"),
            F.slice("words", F.greatest(start - 3 * reach, F.lit(0)) + 1, BLOCK + 6 * reach).alias("words"),
        ),
    )
    held = held.select(*keys, F.posexplode(blocks).alias("block", "part")).where(F.arrays_overlap("part.words", F.lit(rarest)))

    def surroundings(word: Column, at: Column) -> Column:
        begin = F.greatest(at - reach, F.lit(0))
        near = F.slice("part.words", begin + 1, 2 * reach + 1)
        return F.when(word.isin(rarest), F.struct(word.alias("word"), (at - begin).alias("at"), begin.alias("begin"), near.alias("near")))

    found = F.filter(F.transform("part.words", surroundings), lambda hit: hit.isNotNull())
    found = held.select(*keys, "block", F.col("part.from").alias("from"), F.inline(found))
    pairs = found.join(F.broadcast(index), F.col("word") == F.col("prefix"))
    pairs = pairs.where(F.size(F.array_intersect("notice", "near")) >= F.col("needed"))

    def common(start: Column, length: Column) -> Column:
        return F.size(F.array_intersect("notice", F.slice("near", start + 1, length)))

    windows = F.sequence(F.greatest(F.col("at") - F.col("width") + 1, F.lit(0)), F.col("at"))
    most = F.array_max(F.transform(windows, lambda start: common(start, F.col("width"))))
    pairs = pairs.withColumn("most", most).where(F.col("most") >= F.col("needed"))
    # The passage is the shortest stretch with as many of the notice's words as any window has.
    full = F.filter(windows, lambda start: common(start, F.col("width")) == F.col("most"))

    def shortest(start: Column) -> Column:
        lengths = F.filter(F.sequence(F.lit(1), F.col("width")), lambda length: common(start, length) == F.col("most"))
        return F.struct(F.array_min(lengths).alias("length"), start.alias("start"))

    pairs = pairs.withColumn("passage", F.array_min(F.transform(full, shortest)))
    first, length = F.col("from") + F.col("begin") + F.col("passage.start"), F.col("passage.length")
    return pairs.select(
        *keys,
        "block",
        "label",
        first.alias("first"),
        (first + length - 1).alias("last"),
        (F.col("most") / F.size("notice")).alias("containment"),
        (F.col("most") / (F.size("notice") + length - F.col("most"))).alias("closeness"),
    )


def closest_notices(notices: DataFrame, keys: list[str]) -> DataFrame:
    """What ``find_notices`` found, once each, without passages that lie mostly in one with a closer notice."""

    def closer(own: Column, other: Column) -> Column:
        both = F.least(own["last"], other["last"]) - F.greatest(own["first"], other["first"]) + 1
        return (other["closeness"] > own["closeness"]) & (2 * both > own["last"] - own["first"] + 1)

    found = notices.groupBy(*keys, "block").agg(
        F.collect_set(F.struct("label", "first", "last", "containment", "closeness")).alias("found")
    )
    kept = F.filter("found", lambda own: ~F.exists("found", lambda other: closer(own, other)))
    kept = found.select(*keys, "block", F.inline(kept))
    return kept.where(F.floor(F.col("first") / BLOCK) == F.col("block")).drop("block")


def _places(text: Column, found: Column, phrase: str) -> Column:
    """Positions in ``found`` (the words of ``text``) where the phrase begins."""
    parts = phrase.split()

    def begins(word: Column, at: Column) -> Column:
        same = word == parts[0]
        for i, part in enumerate(parts[1:], 1):
            same = same & F.get(found, at + i).eqNullSafe(F.lit(part))
        return F.when(same, at)

    places = F.filter(F.transform(found, begins), lambda at: at.isNotNull())
    return F.when(F.contains(text, F.lit(f" {phrase} ")), places).otherwise(F.array().cast("array<int>"))


def document_licenses(spark: SparkSession, raw_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    docs = spark.read.parquet(f"{raw_dir}/documents.parquet").select("doc_id", "text")
    # Rows that repeat an id are told apart by their text.
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    keys = ["doc_id", "text_hash"]
    notices = closest_notices(find_notices(docs, keys), keys)
    notices = notices.groupBy(F.col("doc_id").alias("d"), F.col("text_hash").alias("h")).agg(
        F.collect_set("label").alias("noticed"), F.max("containment").alias("containment")
    )
    notices = materialize(notices, "notices")

    based = docs.select("doc_id", "text_hash", plain(F.col("text")).alias("plain"))
    based = based.withColumn("words", F.filter(F.split("plain", " "), lambda word: word != ""))
    based = based.select(
        "doc_id",
        "text_hash",
        F.size("words").cast("long").alias("n_words"),
        *[_places(F.col("plain"), F.col("words"), phrase).alias(label) for label, phrase in PHRASES.items()],
    )
    joined = based.join(notices, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")), "left")
    places = F.concat(*[F.col(f"`{label}`") for label in PHRASES])
    named = F.array_compact(F.array(*[F.when(F.size(f"`{label}`") > 0, F.lit(label)) for label in sorted(PHRASES)]))
    noticed = F.coalesce("noticed", F.array().cast("array<string>"))
    return joined.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        F.array_join(named, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, noticed)), ",").alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
