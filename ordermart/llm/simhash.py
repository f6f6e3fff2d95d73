"""SimHash near-duplicates: fingerprints, and their groups within a few differing bits.

Equal fingerprints are merged first, so copies cost one row.  Two fingerprints
that differ in at most ``k`` of 64 bits agree on at least one of ``k + 1``
bands, so each is compared only with those that share a band.  More distinct
fingerprints call for longer keys: ``k + 2`` or more bands are made, and every
choice of bands that must agree is a key.

Within a key, a Gray-order hierarchical index finds the links:

* fingerprints are sorted by their rank in the Gray code, which puts those that
  differ in few bits next to each other;
* each run of eight becomes an upper node with the bits that all of them share
  (a mask and a pattern), runs of eight nodes the next level, up to one root;
* two nodes whose shared bits already differ in more than ``k`` places are
  dropped with everything below them; the rest are opened level by level.

A key held by very many fingerprints is cut into slices, and each pair of
slices is searched in a task of its own, so no task grows with a hot key.
Links reach Spark as one row for each linked fingerprint and key, and groups are
their connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.components import connected_components
from ordermart.llm.text import spaced_words, utf8_values
from ordermart.workspace import materialize

SHINGLE = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints of one key that are searched in one task; larger keys are cut into slices.
SLICE = 4096

_FANOUT = 8
_PAIRS = 1 << 19
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """64 majority bits over the hashes of all word shingles, repeats included; 0 without words."""
    words = spaced_words(text)
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    if len(hashes) < 512:
        ones = np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    else:
        ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of every whole text as a signed 64-bit integer; a NULL text has no words."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint(value or b"", shingle) for value in utf8_values(texts)], np.uint64)
        return pa.array(values.view(np.int64))

    return compute(text.cast("string"))


def band_masks(distinct: int, max_bits: int = MAX_BITS) -> list[int]:
    """Bit masks of the keys: any two fingerprints within ``max_bits`` agree under one of them.

    The fewest keys are made that still leave about sixteen fingerprints or fewer to a key.
    """
    for bands in range(max_bits + 1, max_bits + 5):
        agree = bands - max_bits
        if distinct <= 16 << (64 * agree // bands):
            break
    edges = [64 * i // bands for i in range(bands + 1)]
    parts = [((1 << end) - 1) ^ ((1 << start) - 1) for start, end in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, agree)]


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected binary Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Labels:
    """Disjoint sets over array positions; a set is named by its smallest member."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def flatten(self) -> np.ndarray:
        while True:
            above = self.parent[self.parent]
            if np.array_equal(above, self.parent):
                return self.parent
            self.parent = above

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            root = self.flatten()
            high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            apart = high != low
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, high[apart], low[apart])


def link(codes: np.ndarray, groups: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For every code, the position of its linked set's first member.

    ``groups`` holds the key of each code; only codes of one key are compared.
    """
    order = np.lexsort((_gray_rank(codes), groups))
    codes, groups = codes[order], groups[order]
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    # A level: shared mask, pattern, first child and end of children in the level below.
    levels = [(np.full(len(codes), full), codes, None, None)]
    owner = groups
    while True:
        begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        sizes = np.diff(np.r_[begins, len(owner)])
        if sizes.max() == 1:
            break
        within = np.arange(len(owner)) - np.repeat(begins, sizes)
        first = np.flatnonzero(within % _FANOUT == 0)
        mask, pattern = levels[-1][:2]
        all_ones = np.bitwise_and.reduceat(mask & pattern, first)
        all_zeros = np.bitwise_and.reduceat(mask & ~pattern, first)
        levels.append((all_ones | all_zeros, all_ones, first, np.r_[first[1:], len(owner)]))
        owner = owner[first]

    labels = _Labels(len(codes))
    roots = np.arange(len(owner))
    stack = [(len(levels) - 1, roots, roots)] if len(levels) > 1 else []
    while stack:
        level, a, b = stack.pop()
        if len(a) > _PAIRS // _FANOUT**2:
            half = len(a) // 2
            stack += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        _, _, first, end = levels[level]
        wide, deep = end[a] - first[a], end[b] - first[b]
        counts = wide * deep
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        deep = np.repeat(deep, counts)
        x, y = np.repeat(first[a], counts) + at // deep, np.repeat(first[b], counts) + at % deep
        mask, pattern = levels[level - 1][:2]
        leaf = level == 1
        near = (x < y) if leaf else (x <= y)
        near &= np.bitwise_count((pattern[x] ^ pattern[y]) & mask[x] & mask[y]) <= max_bits
        x, y = x[near], y[near]
        if leaf:
            labels.join(x, y)
        elif len(x):
            stack.append((level - 1, x, y))
    found = np.empty(len(codes), np.int64)
    found[order] = order[labels.flatten()]
    return found


def _linked(cells: DataFrame, max_bits: int) -> DataFrame:
    """Links within every ``cell`` of ``code`` values: each fingerprint ``a`` with one other member ``b`` of its set."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(keys: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
            first = link(codes.view(np.uint64), keys, max_bits) if len(codes) else np.zeros(0, np.int64)
            other = np.flatnonzero(first != np.arange(len(codes)))
            return pa.RecordBatch.from_arrays([pa.array(codes[other]), pa.array(codes[first[other]])], names=["a", "b"])

        keys, codes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            keys = np.r_[keys, batch.column(0).to_numpy()]
            codes = np.r_[codes, batch.column(1).to_numpy()]
            # Rows come sorted by key; all but the last key are complete.
            done = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            if done >= 1 << 16:
                yield links(keys[:done], codes[:done])
                keys, codes = keys[done:], codes[done:]
        yield links(keys, codes)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(search, "a long, b long")


def near_duplicate_classes(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``component`` of every fingerprint: the smallest fingerprint that a chain of links reaches.

    ``codes`` holds distinct fingerprints in column ``code``.
    """
    masks = band_masks(codes.count(), max_bits)
    keys = [F.xxhash64(F.lit(i), F.col("code").bitwiseAND(F.lit(_signed(mask)))) for i, mask in enumerate(masks)]
    keyed = codes.select("code", F.explode(F.array(*keys)).alias("key"))
    crowded = keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > SLICE)
    crowded = materialize(crowded.select("key", F.ceil(F.col("n") / SLICE).cast("int").alias("slices")), "crowded")
    own = F.pmod(F.xxhash64("code"), F.col("slices")).cast("int")
    # A slice meets every slice of its key, itself included, in the cell named by the two.
    cell = F.transform(
        F.sequence(F.lit(0), F.col("slices") - 1), lambda i: F.xxhash64("key", F.least(own, i), F.greatest(own, i))
    )
    cells = keyed.join(crowded, "key", "left").select(
        F.explode(F.when(F.col("slices").isNull(), F.array("key")).otherwise(cell)).alias("cell"), "code"
    )
    return connected_components(_linked(cells, max_bits))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def group_near_duplicates(docs: DataFrame, key: str, code: str, out: str = "component", max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with ``out``, the smallest ``key`` among the rows that a chain of near fingerprints reaches.

    ``docs`` is read more than once: pass a table whose fingerprints are stored.
    NULL keys never name a group unless it has no other.
    """
    merged = materialize(docs.groupBy(F.col(code).alias("code")).agg(F.min(key).alias("first")), "fingerprints")
    classes = near_duplicate_classes(merged.select("code"), max_bits)
    members = merged.join(classes, merged["code"] == classes["node"], "left").select(
        merged["code"], "first", F.coalesce("component", merged["code"]).alias("class")
    )
    members = materialize(members, "members")
    names = members.groupBy("class").agg(F.min("first").alias("__name"))
    named = materialize(members.join(names, "class").select(F.col("code").alias("__code"), "__name"), "named")
    return docs.join(named, docs[code] == named["__code"]).drop("__code").withColumnRenamed("__name", out)


def document_near_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{raw_dir}/documents.parquet")
    coded = materialize(docs.select("doc_id", fingerprints(F.col("text")).alias("code")), "simhash")
    grouped = group_near_duplicates(coded, "doc_id", "code", "component_id")
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, raw_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id; a NULL id comes last."""
    columns = [F.col(name).alias(f"c{i}") for i, name in enumerate(docs.columns)]
    key, text = (F.col(f"c{docs.columns.index(name)}") for name in ("doc_id", "text"))
    # Ids can be missing or repeated, so rows go by a number that is given once, in the stored table.
    rows = docs.select(*columns).withColumns({"code": fingerprints(text), "row": F.monotonically_increasing_id()})
    rows = materialize(rows, "simhash")
    first = F.min(F.struct(key.isNull(), key, F.xxhash64(text), "row"))
    merged = materialize(rows.groupBy("code").agg(first.alias("first")), "fingerprints")
    classes = near_duplicate_classes(merged.select("code"))
    members = merged.join(classes, merged["code"] == classes["node"], "left")
    kept = members.groupBy(F.coalesce("component", "code")).agg(F.min("first")["row"].alias("row"))
    # The rows to drop are the fewer, often few enough to be sent to every task.
    dropped = materialize(rows.select("row").join(kept, "row", "left_anti"), "near_duplicates")
    return rows.join(dropped, "row", "left_anti").select(
        *[F.col(f"c{i}").alias(name) for i, name in enumerate(docs.columns)]
    )
