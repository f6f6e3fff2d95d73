"""Token ids in a compressed binary store with random access to single documents.

Each document's ids are one zstandard frame of its own.  All frames share a
dictionary that is trained on the id arrays of a bounded sample of short
documents, so even a text of a few words packs well.  Frames lie back to back in
blocks; a block carries the hash of its dictionary and an index of document
ids, frame offsets and token positions.

Store layout (Parquet tables below one folder, so any file system that Spark
writes to will do):

* ``dictionary``: hash and bytes of the shared dictionary;
* ``blocks``: frames and their index, with the first and last document id, in ascending order of id;
* ``starts``: for each part of the order, the number of tokens before it.
"""

from __future__ import annotations

import hashlib
import os
import unicodedata
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermart.workspace import workspace

#: Documents, and their largest length in characters, that the dictionary is trained on.
SAMPLE_DOCUMENTS = 2000
SAMPLE_CHARACTERS = 4000
DICTIONARY_BYTES = 64 * 1024
#: A block is closed when its frames reach this size.  Spark copies a block for every frame cut out of it.
BLOCK_BYTES = 1 << 16
END_ID = 1
#: Bytes of text encoded at once: distinct words are encoded once for each step.
_STEP = 1 << 23


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str) -> Tokenizer:
    """One for each Python worker, which keeps it from task to task."""
    return Tokenizer.from_str(tokenizer_json)


@lru_cache(maxsize=1)
def _marked_letters() -> str:
    """Letters such as İ whose normal form in lower case ends in a mark, which is encoded with what follows it."""
    letters = filter(str.isalpha, map(chr, range(0x10000)))
    return "".join(c for c in letters if not unicodedata.normalize("NFC", c).lower()[-1].isalpha())


class Encoder:
    """Token ids of whole texts, each followed by the end id.

    ``by_word`` is for vocabularies that drop white space and end every word of
    letters with ``</w>``: each distinct word of a few megabytes of text is then
    encoded only once, which gives the same ids.
    """

    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool):
        self.tokenizer = _tokenizer(tokenizer_json)
        self.end_id, self.by_word = end_id, by_word
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            reach = (ends[start - 1] if start else 0) + _STEP
            stop = max(int(np.searchsorted(ends, reach)), start + 1)
            yield from self._encode(texts.slice(start, stop - start))
            start = stop

    def _encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        if not self.by_word:
            for found in self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False):
                yield np.array([*found.ids, self.end_id], np.uint32)
            return
        # A full stop or comma is encoded apart from a letter before it.
        spaced = pc.replace_substring_regex(pc.replace_substring(texts, "\n", " "), rf"([^\PL{_marked_letters()}])([.,]) ", r"\1 \2 ")
        words = pc.split_pattern(spaced, " ")
        coded = words.flatten().dictionary_encode()
        table, begins, sizes = self._encode_words(coded.dictionary)
        at = coded.indices.to_numpy()
        counts = sizes[at]
        flat = table[np.repeat(begins[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        edges = np.r_[0, np.cumsum(counts)][words.offsets.to_numpy() - words.offsets[0].as_py()]
        for start, end in zip(edges, edges[1:]):
            yield np.append(flat[start:end], np.uint32(self.end_id))

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of some words back to back, with the place of each word's first id and their number."""
        marked = pc.match_substring_regex(words, f"[{_marked_letters()}]")
        plain = pc.and_not(pc.utf8_is_alpha(words), marked).to_numpy(zero_copy_only=False)
        # Words of letters are encoded as one text and cut where a token ends a word.
        joined = " ".join(words.filter(pa.array(plain)).to_pylist())
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != plain.sum():
            plain, ids, ends = np.zeros(len(words), bool), ids[:0], ends[:0]
        rest = self.tokenizer.encode_batch_fast(words.filter(pa.array(~plain)).to_pylist(), add_special_tokens=False)
        others = [found.ids for found in rest]
        sizes = np.zeros(len(words), np.int64)
        sizes[plain] = np.diff(ends, prepend=0)
        sizes[~plain] = [len(found) for found in others]
        begins = np.zeros(len(words), np.int64)
        begins[plain] = ends - sizes[plain]
        begins[~plain] = len(ids) + np.cumsum(sizes[~plain]) - sizes[~plain]
        return np.r_[ids, np.fromiter(chain.from_iterable(others), np.uint32)], begins, sizes


def _train_dictionary(docs: DataFrame, text: str, encoder: Encoder, dtype: str) -> bytes:
    """A dictionary for the id arrays of short documents; empty if there are too few to train one."""
    size = F.length(text)
    short = docs.where((size > 0) & (size <= SAMPLE_CHARACTERS)).select(text)
    # Choose by hash before any sorting, so that tasks send the driver a few rows each; copies count once.
    chosen = F.pmod(F.xxhash64(text), F.lit(docs.count() // SAMPLE_DOCUMENTS + 1)) == 0
    texts = [row[0] for row in short.where(chosen).distinct().orderBy(F.xxhash64(text), text).limit(SAMPLE_DOCUMENTS).collect()]
    samples = [ids.astype(dtype).tobytes() for ids in encoder.encode(pa.array(texts, pa.string()))]
    wanted = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    try:
        return zstandard.train_dictionary(wanted, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_tokens(
    docs: DataFrame, path: str, tokenizer_json: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID, by_word: bool = False
) -> None:
    """Encode every whole text and write the store to the new folder ``path``.

    Documents are stored in ascending order of ``key``, NULL first; rows that
    share a key follow the checksum of their text.  A NULL text is empty.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    encoder = Encoder(tokenizer_json, end_id, by_word)
    dtype = "<u2" if max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"
    dictionary = _train_dictionary(docs, "text", encoder, dtype)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, dictionary, dtype)], "hash string, bytes binary, dtype string").coalesce(1).write.parquet(
        f"{path}/dictionary"
    )
    shared = spark.sparkContext.broadcast((tokenizer_json, dictionary))
    fields = ["part", "dictionary", "first", "last", "keys", "offsets", "starts", "frames"]
    types = [pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        coder = Encoder(shared.value[0], end_id, by_word)
        trained = shared.value[1]
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        part = TaskContext.get().partitionId()
        keys, offsets, starts, frames = [], [0], [0], []

        def block() -> pa.RecordBatch:
            known = [key for key in keys if key is not None] or [None]
            row = [part, name, known[0], known[-1], keys, offsets, starts, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=fields)

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), coder.encode(batch.column(1))):
                frames.append(packer.compress(ids.astype(dtype).tobytes()))
                keys.append(doc)
                starts.append(starts[-1] + len(ids))
                offsets.append(offsets[-1] + len(frames[-1]))
                if offsets[-1] >= BLOCK_BYTES:
                    yield block()
                    keys, offsets, starts, frames = [], [0], starts[-1:], []
        if keys:
            yield block()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("key"), F.xxhash64("text")]
    ordered = docs.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    schema = "part int, dictionary string, first long, last long, keys array<long>, offsets array<int>, starts array<long>, frames binary"
    ordered.mapInArrow(pack, schema).write.parquet(f"{path}/blocks")

    sizes = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.max(F.element_at("starts", -1)).alias("n"))
    # One row for each part, so this window is as small as the number of partitions.
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes.select("part", F.coalesce(before, F.lit(0)).alias("before")).write.parquet(f"{path}/starts")


def read_frames(spark: SparkSession, path: str, key: int | None = None) -> DataFrame:
    """``key``, ``start`` (tokens before it in the store), ``n_tokens`` and the packed ``frame`` of each document.

    With ``key``, the scan skips blocks whose first and last key cannot enclose it, and only its frame is cut out.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    if key is not None:
        blocks = blocks.where((F.col("first") <= key) & (F.col("last") >= key))
    starts = spark.read.parquet(f"{path}/starts")
    rows = F.transform(
        "keys",
        lambda doc, i: F.struct(
            doc.alias("key"),
            (F.get("starts", i) + F.col("before")).alias("start"),
            (F.get("starts", i + 1) - F.get("starts", i)).alias("n_tokens"),
            F.substring("frames", F.get("offsets", i) + 1, F.get("offsets", i + 1) - F.get("offsets", i)).alias("frame"),
        ),
    )
    if key is not None:
        rows = F.filter(rows, lambda row: row["key"] == key)
    return blocks.join(F.broadcast(starts), "part").select(F.explode(rows).alias("row")).select("row.*")


def _unpacker(spark: SparkSession, path: str):
    saved = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(saved["bytes"]).hexdigest() != saved["hash"]:
        raise ValueError(f"the dictionary in {path} does not match its hash")
    shared, dtype = spark.sparkContext.broadcast(bytes(saved["bytes"])), saved["dtype"]

    def unpack(frames: pa.Array) -> Iterator[np.ndarray]:
        trained = shared.value
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        for frame in frames.to_pylist():
            yield np.frombuffer(reader.decompress(frame), dtype)

    return unpack


def token_ids(spark: SparkSession, path: str, frame: Column) -> Column:
    """The ids of a packed frame as an array."""
    unpack = _unpacker(spark, path)

    @F.arrow_udf("array<long>")
    def ids(frames: pa.Array) -> pa.Array:
        return pa.array([found.astype(np.int64) for found in unpack(frames)], pa.list_(pa.int64()))

    return ids(frame)


def ids_checksum(spark: SparkSession, path: str, frame: Column) -> Column:
    """Unsigned CRC-32 of a packed frame's ids as little-endian 32-bit integers."""
    unpack = _unpacker(spark, path)

    @F.arrow_udf("long")
    def checksum(frames: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(found.astype("<u4").tobytes()) for found in unpack(frames)], pa.int64())

    return checksum(frame)


def document_tokens(spark: SparkSession, raw_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of every document to a new store, and describe them as read back.

    ``tokenizer`` is the path of a tokenizer file whose vocabulary drops white
    space; by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = workspace(spark, "tokens", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{raw_dir}/documents.parquet")
    write_tokens(docs, path, definition, by_word=True)
    return read_frames(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", ids_checksum(spark, path, F.col("frame")).alias("ids_crc32")
    )
