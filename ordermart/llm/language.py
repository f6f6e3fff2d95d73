"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  One binary classifier per bit tells
the languages whose codeword has a 1 there from those with a 0; a wrong bit
or two still leaves the right codeword nearest.

* **Features:** one byte trigram centred on each letter byte of the lower-cased
  text, hashed into a fixed number of buckets.
* **Training:** one distributed pass counts the buckets of each language over
  all labelled rows.  The counts (languages x buckets, whatever the corpus
  size) are all that reaches the driver, and give every bit's log-likelihood
  ratio weights in closed form.
* **Decoding:** each codeword's loss is the exponential loss of its bits,
  weighted by how reliable each bit's classifier is for that language.  The
  codeword with the least loss wins; a runner-up close to it flags ambiguity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from math import ceil, erf, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.text import utf8_values

BUCKET_BITS = 16
UNDETERMINED = "und"

#: Bytes looked at in one numpy step, so very long texts need little memory.
_STEP = 1 << 18
#: Letters in the snippet for which a bit's reliability is stated.
_SNIPPET = 20
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _buckets(text: bytes) -> Iterator[np.ndarray]:
    """Hashed trigrams, one per letter byte, in steps of bounded size."""
    padded = np.frombuffer(b" " + text.translate(_LETTERS) + b" ", np.uint8)
    for start in range(0, len(padded) - 2, _STEP):
        part = padded[start : start + _STEP + 2].astype(np.uint32)
        middle = part[1:-1]
        code = (part[:-2] << 16) | (middle << 8) | part[2:]
        yield (code[middle != 32] * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def count_buckets(labelled: DataFrame, text: str, label: str) -> DataFrame:
    """Trigram buckets of each language: ``label``, ``bucket``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, lang in zip(utf8_values(batch.column(0)), batch.column(1).to_pylist()):
                total = totals.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                for buckets in _buckets(value):
                    if len(buckets) > 4096:
                        total += np.bincount(buckets, minlength=len(total))
                    else:
                        np.add.at(total, buckets, 1)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(total[seen])],
                names=["label", "bucket", "n"],
            )

    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(
        F.col(text).cast("string").alias("text"), F.col(label).cast("string").alias("label")
    )
    return rows.mapInArrow(count, "label string, bucket int, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n"))


def codewords(classes: int) -> np.ndarray:
    """A matrix of +1 and -1 with one distinct row per class.

    Up to seven classes get the exhaustive code (every way to split them in
    two).  More classes get seeded random splits, about ten per doubling.
    """
    if classes < 2:
        return np.ones((classes, 0))
    if classes <= 7:
        splits = [(1, *rest) for rest in product((1, -1), repeat=classes - 1) if -1 in rest]
        return np.array(splits, float).T
    bits = ceil(10 * log2(classes))
    rng = np.random.default_rng(classes)
    while True:
        code = rng.choice([-1.0, 1.0], (classes, bits))
        if len(np.unique(code, axis=0)) == classes and (np.abs(code.sum(axis=0)) < classes).all():
            return code


@dataclass
class LanguageModel:
    """Codewords, bucket weights of each bit's classifier, and the weight of each bit for each language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, text: bytes) -> tuple[str, float]:
        """The nearest language and its lead over the next one, from 0 (tie) to 1."""
        total, letters = np.zeros(self.codes.shape[1]), 0
        for buckets in _buckets(text):
            total += self.weights[buckets].sum(axis=0, dtype=np.float64)
            letters += len(buckets)
        if not letters or not self.languages:
            return UNDETERMINED, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        margins = np.clip(total / letters, -20, 20)
        loss = (self.trust * np.exp(-self.codes * margins)).sum(axis=1)
        best, second = np.argsort(loss, kind="stable")[:2]
        return self.languages[best], float(1 - loss[best] / loss[second])


def train(labelled: DataFrame, text: str = "text", label: str = "lang") -> LanguageModel:
    """Fit the classifiers on every row with a text and a label."""
    counts = count_buckets(labelled, text, label).toPandas()
    languages = sorted(counts["label"].unique())
    share = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    for i, lang in enumerate(languages):
        own = counts[counts["label"] == lang]
        share[i, own["bucket"]] += own["n"]
    share /= share.sum(axis=1, keepdims=True)

    codes = codewords(len(languages))
    weights = np.zeros((1 << BUCKET_BITS, codes.shape[1]), np.float32)
    trust = np.ones(codes.shape)
    for bit in range(codes.shape[1]):
        ones = codes[:, bit] > 0
        ratio = np.log(share[ones].mean(axis=0)) - np.log(share[~ones].mean(axis=0))
        mean = share @ ratio
        spread = np.sqrt(np.maximum(share @ ratio**2 - mean**2, 1e-12))
        # Probability that the bit comes out right on a short snippet of each language.
        trust[:, bit] = [0.5 + 0.5 * erf(z * sqrt(_SNIPPET / 2)) for z in codes[:, bit] * mean / spread]
        weights[:, bit] = ratio / max(np.abs(mean).mean(), 1e-9)
    trust = np.maximum(trust, 1e-6)
    return LanguageModel(languages, codes, weights, trust / np.maximum(trust.sum(axis=1, keepdims=True), 1e-9))


def detect(spark: SparkSession, model: LanguageModel, text: Column, ambiguous_below: float = 0.1) -> Column:
    """Struct column ``lang``, ``score``, ``ambiguous`` for every whole text.

    ``lang`` is ``und`` with score 0 for a NULL text or one without any letter.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def decode(texts: pa.Array) -> pa.Array:
        found = []
        for value in utf8_values(texts):
            has_letter = value is not None and any(map(str.isalpha, value.decode("utf-8", "replace")))
            found.append(shared.value.decode(value) if has_letter else (UNDETERMINED, 0.0))
        scores = [score for _, score in found]
        return pa.StructArray.from_arrays(
            [
                pa.array([lang for lang, _ in found], pa.string()),
                pa.array(scores, pa.float64()),
                pa.array([score < ambiguous_below for score in scores], pa.bool_()),
            ],
            names=["lang", "score", "ambiguous"],
        )

    return decode(text.cast("string"))


def document_languages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predicted language of every document.

    A fifth of the documents, chosen by a checksum of their id, is held out:
    the classifiers never see it, so its labels measure the accuracy.  A row
    without an id is held out too.  Rows without a text or label teach nothing.
    """
    docs = spark.read.parquet(f"{raw_dir}/documents.parquet").select("doc_id", "text", "lang")
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    docs = docs.withColumn("held_out", F.crc32(key.cast("binary")) % 5 == 0)
    model = train(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", detect(spark, model, F.col("text")).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"
    )
