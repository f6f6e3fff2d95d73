"""Source divergence audit: which sources of a language differ in their words, and by which words.

* **Terms:** one ``bytes.translate`` lowers A-Z and blanks every other ASCII character
  but letters, ``bytes.split`` gives the terms, and a ``Counter`` for each document
  their frequencies.  Tasks add these up for each source before anything is shuffled.
* **Shares:** a term's smoothed share of a source or language is a whole number of
  billionths, so all sums are exact and do not depend on the order of rows.
* **Divergence:** the squared difference of two shares over the second one, rounded
  down, and added up over all terms for a pair of sources.  Only terms that a source
  has are looked at: two sources that lack a term differ by the same amount for every
  such term, and terms that only one of them has are grouped by their share.

NULL texts have no terms; a NULL language or source is the empty string.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.text import utf8_values
from ordermart.workspace import materialize

#: A language keeps the terms found in at least this many of its documents.
LEAST_DOCUMENTS = 3
#: Terms reported for each source.
TOP_TERMS = 200

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Bytes of a text that are split at once, and distinct terms that a task holds before it passes them on.
_STEP, _HELD = 1 << 20, 500_000


def term_counts(text: bytes) -> Counter[bytes]:
    """How often each term occurs in a text."""
    plain, found, start = text.translate(_LETTERS), Counter(), 0
    while start < len(plain):
        end = plain.find(b" ", start + _STEP)
        end = len(plain) if end < 0 else end
        found.update(plain[start:end].split())
        start = end
    return found


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term`` with its occurrences ``n`` and documents ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (total, documents) in groups.items():
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(total), pa.string()),
                        pa.array([source] * len(total), pa.string()),
                        pa.array(list(total), pa.binary()).cast(pa.string()),
                        pa.array(total.values(), pa.int64()),
                        pa.array([documents[term] for term in total], pa.int64()),
                    ],
                    names=["lang", "source", "term", "n", "docs"],
                )
            groups.clear()

        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8_values(batch.column(2))):
                total, documents = groups.setdefault((lang, source), (Counter(), Counter()))
                own = term_counts(text)
                total.update(own)
                documents.update(own.keys())
            if sum(len(total) for total, _ in groups.values()) > _HELD:
                yield from passed_on()
        yield from passed_on()

    counted = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column) -> Column:
    """Billionths, and one more, that ``count + 1`` is of ``total``."""
    billions = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)")
    return F.call_function("div", billions, total.cast("decimal(20,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    """Squared difference of two shares over the second, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value``, ``rank`` over documents with ``lang``, ``source`` and ``text``.

    Part ``pair`` has one row for every other source of the language; part ``term``
    the terms that a source uses more than its language does.  Equal values rank by item.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = count_terms(docs)
    terms = counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", F.col("n").alias("own"))).alias("sources")
    )
    kept = materialize(terms.where(F.col("docs") >= least_documents).select("lang", "term", "n", "sources"), "terms")
    held = kept.select("lang", "term", "n", F.inline("sources"))

    # One row for each source: its total for shares, and the share of a term that it lacks.
    langs = kept.groupBy("lang").agg(F.count("*").alias("kinds"), F.sum("n").alias("words"))
    sizes = held.groupBy("lang", "source").agg(F.sum("own").alias("own_words"), F.count("*").alias("own_kinds"))
    groups = docs.select("lang", "source").distinct().join(langs, "lang", "left").join(sizes, ["lang", "source"], "left")
    groups = groups.na.fill(0, ["kinds", "words", "own_words", "own_kinds"]).withColumn("total", F.col("own_words") + F.col("kinds"))
    groups = groups.withColumn("lacking", F.when(F.col("kinds") > 0, share(F.lit(0), F.col("total"))))
    groups = materialize(groups.withColumn("lang_total", F.col("words") + F.col("kinds")), "sources")

    used = held.join(groups.select("lang", "source", "total", "lang_total", "lacking"), ["lang", "source"])
    shares = [share(F.col("own"), F.col("total")).alias("p"), share(F.col("n"), F.col("lang_total")).alias("q")]
    used = materialize(used.select("lang", "source", "term", *shares, "lacking"), "shares")
    above = used.where(F.col("p") > F.col("q"))
    term_rows = _ranked(above.select("lang", "source", F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value")), "term")

    pairs = _pair_divergence(used, groups)
    return _ranked(pairs, "pair").unionByName(term_rows.where(F.col("rank") <= top_terms))


def _pair_divergence(used: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (each other source of the language) and ``value`` over all kept terms."""
    p, q, lack_p, lack_q = F.col("p"), F.col("other_p"), F.col("lacking"), F.col("other_lacking")
    others = groups.select("lang", F.col("source").alias("item"), F.col("lacking").alias("other_lacking"), F.col("own_kinds").alias("other_kinds"))
    differ = F.col("source") != F.col("item")

    # As if no source had any term of another, less the terms that either has.
    neither = groups.join(others, "lang").where(differ).select(
        "lang", "source", "item",
        F.coalesce((F.col("kinds") - F.col("own_kinds") - F.col("other_kinds")) * divergence(lack_p, lack_q), F.lit(0)).alias("value"),
    )
    # As if the other source lacked every term of this one, in both directions.
    levels = used.groupBy("lang", "source", "p").agg(F.count("*").alias("terms")).join(others, "lang").where(differ)
    one = levels.select("lang", "source", "item", (F.col("terms") * divergence(p, lack_q)).alias("value"))
    other = levels.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), (F.col("terms") * divergence(lack_q, p)).alias("value"))
    # Terms that both have were taken for missing twice.
    having = used.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "lacking")).alias("having"))
    having = having.where(F.size("having") > 1).select("lang", "having", F.inline("having"))
    both = having.select(
        "lang", "source", "p", "lacking",
        F.inline(F.transform("having", lambda h: F.struct(h["source"].alias("item"), h["p"].alias("other_p"), h["lacking"].alias("other_lacking")))),
    ).where(differ)
    both = both.select(
        "lang", "source", "item",
        (divergence(p, q) - divergence(p, lack_q) - divergence(lack_p, q) + divergence(lack_p, lack_q)).alias("value"),
    )
    parts = neither.unionByName(one).unionByName(other).unionByName(both)
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How every source's words differ from those of the other sources and of its whole language."""
    return audit_sources(spark.read.parquet(f"{raw_dir}/documents.parquet"))
