"""Benchmark decontamination: find documents that hold passages of benchmark items.

An item counts as leaked where ten of its consecutive words (all of them, if it
has fewer) stand in a document in the same order.  The search is a set join
with a prefix filter:

* a window is a set of three-word shingles (shorter windows: one shingle);
* shingles are ordered by rarity over all documents;
* full containment means that a window's rarest shingle must be in the document,
  so only that one (its prefix) is looked up;
* the shingle's place gives the window's place: windows that would begin before
  the text or end after it are dropped, and the rest are compared word by word.

Items are read in blocks of at most ``BLOCK_WORDS`` words.  A block's index is
sent to the executors; the documents never move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.text import alnum_words, utf8_values
from ordermart.workspace import materialize

WINDOW = 10
SHINGLE = 3
#: Words of benchmark items that are searched for at once; bounds what is broadcast.
BLOCK_WORDS = 1_000_000
#: Word comparisons in one numpy step.
_STEP = 1 << 20


class WindowIndex:
    """The distinct windows of some items, and the shingles to look them up by."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        self.words: dict[bytes, int] = {}
        self.items = sorted({name for name, _ in items})
        number = {name: i for i, name in enumerate(self.items)}
        holders: dict[tuple[int, ...], set[int]] = {}
        for name, text in items:
            ids = [self.words.setdefault(word, len(self.words) + 1) for word in alnum_words(text)]
            for start in range(max(len(ids) - window, 0) + 1 if ids else 0):
                holders.setdefault(tuple(ids[start : start + window]), set()).add(number[name])
        self.groups = []
        for length in sorted({len(ids) for ids in holders}):
            windows = [ids for ids in holders if len(ids) == length]
            self.groups.append(
                {
                    "windows": np.array(windows, np.int64),
                    "holders": [np.array(sorted(holders[ids])) for ids in windows],
                    "shingle": min(SHINGLE, length),
                }
            )
        self.shingles = np.unique(np.concatenate([self._codes(g["windows"], g["shingle"]).ravel() for g in self.groups]))

    def _codes(self, ids: np.ndarray, size: int) -> np.ndarray:
        """One number for each shingle of ``size`` known words; 0 where a word is unknown."""
        span = ids.shape[-1] - size + 1
        codes, known = np.zeros(ids.shape[:-1] + (max(span, 0),), np.int64), True
        if span > 0:
            for i in range(size):
                part = ids[..., i : i + span]
                codes = codes * (len(self.words) + 1) + part
                known = known & (part > 0)
        return np.where(known, codes, 0)

    def word_ids(self, words: list[bytes]) -> np.ndarray:
        known = self.words.get
        return np.fromiter((known(word, 0) for word in words), np.int64, len(words))

    def count_shingles(self, ids: np.ndarray, totals: np.ndarray) -> None:
        for size in {g["shingle"] for g in self.groups}:
            codes = self._codes(ids, size)
            codes = codes[codes > 0]
            at = np.minimum(np.searchsorted(self.shingles, codes), len(self.shingles) - 1)
            np.add.at(totals, at[self.shingles[at] == codes], 1)

    def order_by_rarity(self, totals: np.ndarray) -> None:
        """Choose each window's rarest shingle as its prefix."""
        for g in self.groups:
            codes = self._codes(g["windows"], g["shingle"])
            rarity = totals[np.searchsorted(self.shingles, codes)]
            offset = rarity.argmin(axis=1)
            prefix = codes[np.arange(len(codes)), offset]
            order = np.argsort(prefix, kind="stable")
            g["order"], g["offset"] = order, offset[order]
            g["prefix"], g["first"], g["count"] = np.unique(prefix[order], return_index=True, return_counts=True)

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, set[int]]:
        """Which words stand inside a window, and which items own those windows."""
        inside, found = np.zeros(len(ids) + 1, np.int64), set()
        for g in self.groups:
            length = g["windows"].shape[1]
            codes = self._codes(ids, g["shingle"])
            places = np.flatnonzero(codes)
            at = np.minimum(np.searchsorted(g["prefix"], codes[places]), len(g["prefix"]) - 1)
            hit = g["prefix"][at] == codes[places]
            places, at = places[hit], at[hit]
            step = max(_STEP // (length * int(g["count"].max())), 1)
            for i in range(0, len(places), step):
                counts = g["count"][at[i : i + step]]
                within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                entry = np.repeat(g["first"][at[i : i + step]], counts) + within
                start = np.repeat(places[i : i + step], counts) - g["offset"][entry]
                fits = (start >= 0) & (start + length <= len(ids))
                start, window = start[fits], g["order"][entry[fits]]
                same = (ids[start[:, None] + np.arange(length)] == g["windows"][window]).all(axis=1)
                np.add.at(inside, start[same], 1)
                np.add.at(inside, start[same] + length, -1)
                for w in np.unique(window[same]):
                    found.update(g["holders"][w].tolist())
        return np.cumsum(inside[:-1]) > 0, found


def _shingle_totals(docs: DataFrame, text: str, index: WindowIndex) -> np.ndarray:
    """How often each shingle of the index occurs over all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(shared.value.shingles), np.int64)
        for batch in batches:
            for value in utf8_values(batch.column(0)):
                shared.value.count_shingles(shared.value.word_ids(alnum_words(value or b"")), totals)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], names=["shingle", "n"])

    counted = docs.select(F.col(text).cast("string")).mapInArrow(count, "shingle long, n long")
    totals = np.zeros(len(index.shingles), np.int64)
    rows = counted.groupBy("shingle").agg(F.sum("n").alias("n")).toPandas()
    totals[rows["shingle"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return totals


def _search(spark: SparkSession, index: WindowIndex, text: Column, before: Column) -> Column:
    """Add this index's hits to ``before``: words, hit intervals as flat start and end list, and items."""
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf("n_words long, spans array<long>, items array<string>")
    def search(texts: pa.Array, spans: pa.Array, items: pa.Array) -> pa.Array:
        sizes, all_spans, all_items = [], [], []
        for value, old_spans, old_items in zip(utf8_values(texts), spans.to_pylist(), items.to_pylist()):
            words = alnum_words(value or b"")
            inside, found = shared.value.find(shared.value.word_ids(words))
            for start, end in zip(old_spans[::2], old_spans[1::2]):
                inside[start:end] = True
            sizes.append(len(words))
            all_spans.append(np.flatnonzero(np.diff(np.r_[False, inside, False])))
            all_items.append(sorted({*old_items, *(shared.value.items[i] for i in found)}))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(all_spans, pa.list_(pa.int64())), pa.array(all_items, pa.list_(pa.string()))],
            names=["n_words", "spans", "items"],
        )

    return search(text.cast("string"), before["spans"], before["items"])


def _blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[str, bytes]]]:
    """The items in blocks of bounded size; an item above the bound is a block of its own."""
    block, size = [], 0
    rows = items.where(F.col(text).isNotNull()).select(F.coalesce(F.col(key).cast("string"), F.lit("")), F.col(text))
    for name, value in rows.toLocalIterator():
        words = len(alnum_words(value.encode()))
        if block and size + words > BLOCK_WORDS:
            yield block
            block, size = [], 0
        if words:
            block.append((name, value.encode()))
            size += words
    if block:
        yield block


def find_leaks(
    docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text", out: str = "leaks"
) -> DataFrame:
    """``docs`` with struct column ``out``: ``n_words``, ``spans`` and ``items``.

    ``spans`` lists the start and end of each run of words found in an item;
    ``items`` the ids of the items found, sorted.  A NULL text has no words.
    Rows of ``docs`` are never dropped or merged.
    """
    spark = docs.sparkSession
    none = F.struct(
        F.lit(None).cast("long").alias("n_words"), F.array().cast("array<long>").alias("spans"), F.array().cast("array<string>").alias("items")
    )
    found, first = docs, True
    for block in _blocks(items, item_key, item_text):
        index = WindowIndex(block)
        index.order_by_rarity(_shingle_totals(docs, text, index))
        if not first:
            # One index at a time in the executors' memory.
            found = materialize(found, "leaks")
        found = found.withColumn(out, _search(spark, index, F.col(text), none if first else F.col(out)))
        first = False
    if first:
        words = F.size(F.regexp_extract_all(F.col(text), F.lit(r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)")))
        found = found.withColumn(out, none.withField("n_words", F.greatest(words, F.lit(0)).cast("long")))
    return found


def document_leaks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How much of every document is in the benchmark, and in which items."""
    docs = spark.read.parquet(f"{raw_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{raw_dir}/benchmark.parquet").select("item_id", "text")
    spans = F.col("leaks.spans")
    # Taking each edge minus the total so far leaves the summed lengths after every end.
    hit = F.aggregate(spans, F.lit(0).cast("long"), lambda total, edge: edge - total)
    return (
        find_leaks(docs, items)
        .select("doc_id", "leaks")
        .withColumn("n_hit", hit)
        .select(
            "doc_id",
            "leaks.n_words",
            "n_hit",
            F.size("leaks.items").cast("long").alias("n_items"),
            F.sha2(F.array_join("leaks.items", ",").cast("binary"), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
        )
    )


def drop_leaked(spark: SparkSession, docs: DataFrame, raw_dir: str) -> DataFrame:
    """The documents without any passage of a benchmark item."""
    columns = [F.col(name).alias(f"c{i}") for i, name in enumerate(docs.columns)]
    items = spark.read.parquet(f"{raw_dir}/benchmark.parquet").select("item_id", "text")
    found = find_leaks(docs.select(*columns), items, f"c{docs.columns.index('text')}")
    return found.where(F.size("leaks.spans") == 0).select(*[F.col(f"c{i}").alias(n) for i, n in enumerate(docs.columns)])
