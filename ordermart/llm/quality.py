"""Quality rules: surface counts of each text, and n-gram perplexity bands per language.

The perplexity comes from a character four-gram model with modified
Kneser-Ney smoothing, one model per language label and one for all languages
together.  Each short passage counts with the better of the two, so a clean text
that changes language halfway is not taken for noise:

1. Spark counts the four-grams of every text.  Characters fall into 64
   classes, so a language has at most 64^4 distinct four-grams, and in practice
   a few hundred thousand, whatever the size of the corpus.
2. Each language's model is a set of sorted arrays of hashed n-grams with their
   log probabilities, searched by bisection.
3. A language's band is the median log perplexity of its documents, minus and
   plus a multiple of their spread, wider for short texts.  Text above the band does not read like the
   language; text below it repeats itself or is set in one pattern.

A second model knows the order of words.  It has each language's frequent words, and
classes for all others by their capital and their punctuation mark.  A text whose words
do not foretell the next ones, as those of clean texts do, has them in no order.

A text is scored as if the models had not read it: n-grams that no other text has
count as unseen.  The band of a language with few documents leans towards that of
all documents, the more the fewer it has.

When the models of all languages together pass ``MODEL_ENTRIES``, languages are
scored in groups whose models stay below it, one group after another.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.text import ASCII_SPACE, utf8_values
from ordermart.workspace import materialize

ORDER = 4
#: Distinct four-grams whose models are sent to the executors at once (about 20 bytes each).
MODEL_ENTRIES = 8_000_000
#: Half the width of a band, in robust standard deviations of log perplexity.
BAND_WIDTH = 6.0
#: Characters that are read by one model, either their language's or the common one.
PASSAGE = 64
#: A text's log perplexity moves towards its language's median as if it had this many more
#: characters of median text, so a short text is not rejected for a few odd words.
PRIOR_CHARACTERS = 300
#: A language's own band counts as much as that of all documents when it has this many.
PRIOR_DOCUMENTS = 30

#: Words with at least this share of a language's words are told apart by the model of their order.
WORD_SHARE = 1 / 1000
#: As ``PRIOR_CHARACTERS``, for the order of words.
PRIOR_WORDS = 100

_BITS = 6
_WORD_BITS = 10
_STEP = 1 << 20
_SYMBOLS = b"#*$%&|<>"
_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _character_class(byte: int) -> int:
    """0 space, 1-26 letters, 27 capital, 28 digit, 29 punctuation, 30 markup, 31 lead byte, 32-63 later bytes."""
    char = chr(byte)
    if byte >= 128:
        return 31 if byte >= 0xC0 else 32 + byte % 32
    if "a" <= char <= "z":
        return byte - 96
    if "A" <= char <= "Z":
        return 27
    if char.isdigit():
        return 28
    if byte <= 32 or byte == 127:
        return 0
    return 30 if byte in _SYMBOLS else 29


_CLASSES = bytes(_character_class(b) for b in range(256))


def _ngrams(text: bytes) -> Iterator[np.ndarray]:
    """The packed four-gram that ends at each byte, in steps of bounded size."""
    classes = np.frombuffer(bytes(ORDER - 1) + text.translate(_CLASSES), np.uint8)
    for start in range(0, len(classes) - ORDER + 1, _STEP):
        part = classes[start : start + _STEP + ORDER - 1].astype(np.uint32)
        size = len(part) - ORDER + 1
        yield reduce(lambda code, i: (code << _BITS) | part[i : i + size], range(1, ORDER), part[:size])


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct codes of all parts with their summed counts."""
    codes = np.concatenate([codes for codes, _ in parts])
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], np.concatenate([counts for _, counts in parts])[order]
    starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    return codes[starts], np.add.reduceat(counts, starts)


def count_ngrams(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Four-gram counts of each language over every text: ``lang``, ``code``, ``n``."""
    # Texts meet at three spaces, so that none continues the one before.
    return _count_codes(docs, text, lang, lambda label, texts: _ngrams(b"   ".join(texts)))


def _count_codes(docs: DataFrame, text: str, lang: str, read: Callable[[str, list[bytes]], Iterable[np.ndarray]]) -> DataFrame:
    """How often each language has every packed n-gram that ``read`` finds in some of its texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def add(label: str, texts: list[bytes]) -> None:
            parts = [np.unique(codes, return_counts=True) for codes in read(label, texts)]
            totals[label] = _merge([*parts, *([totals[label]] if label in totals else [])])

        waiting: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for batch in batches:
            for value, label in zip(utf8_values(batch.column(0)), batch.column(1).to_pylist()):
                if value:
                    waiting.setdefault(label, []).append(value)
                    sizes[label] = sizes.get(label, 0) + len(value)
                    if sizes[label] >= _STEP:
                        add(label, waiting.pop(label))
                        sizes[label] = 0
        for label, texts in waiting.items():
            add(label, texts)
        for label, (codes, counts) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(codes), pa.string()), pa.array(codes.astype(np.int32)), pa.array(counts)],
                names=["lang", "code", "n"],
            )

    rows = docs.select(F.col(text).cast("string").alias("text"), _label(F.col(lang)).alias("lang"))
    return rows.mapInArrow(count, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))


_IN_WORD = np.array([byte not in ASCII_SPACE for byte in range(256)])
_ENDS_PART = np.array([byte in b".,;:!?" for byte in range(256)])


class WordClasses(dict):
    """Numbers of frequent words; other words get one of four numbers for their looks."""

    def __init__(self, words: Iterable[bytes] = ()):
        super().__init__((word, i) for i, word in enumerate(words, 4))

    def __reduce__(self):
        return WordClasses, (list(self),)

    def numbers(self, text: bytes) -> np.ndarray:
        """The number of each word of a text."""
        words = text.split()
        found = np.fromiter(map(self.get, words, repeat(0)), np.uint32, len(words))
        letters = np.frombuffer(text, np.uint8)
        edges = np.flatnonzero(np.diff(_IN_WORD[letters], prepend=False, append=False))
        first, last = letters[edges[::2]], letters[edges[1::2] - 1]
        capital = (first >= 65) & (first <= 90)
        for i in np.flatnonzero((first >= 128) & (found == 0)):
            capital[i] = words[i][:4].decode(errors="ignore")[:1].isupper()
        return np.where(found > 0, found, capital + 2 * _ENDS_PART[last]).astype(np.uint32)

    def pairs(self, text: bytes) -> np.ndarray:
        """Each word's number packed behind that of the word before it."""
        numbers = self.numbers(text)
        return (numbers[:-1] << np.uint32(_WORD_BITS)) | numbers[1:]


def frequent_words(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, WordClasses]:
    """The words with a share of ``WORD_SHARE`` or more among all words of each language: 1000 at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}

        def counted() -> pa.RecordBatch:
            labels = [label for label, words in found.items() for _ in range(len(words))]
            words, times = (list(chain.from_iterable(part)) for part in (found.values(), map(Counter.values, found.values())))
            found.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(labels, pa.string()), pa.array(words, pa.binary()), pa.array(times, pa.int64())], names=["lang", "word", "n"]
            )

        for batch in batches:
            for value, label in zip(utf8_values(batch.column(0)), batch.column(1).to_pylist()):
                words = (value or b"").split()
                own = found.setdefault(label, Counter())
                own.update(words)
                # No word is empty, so the empty one stands for all.
                own[b""] += len(words)
            if sum(map(len, found.values())) > _STEP:
                yield counted()
        yield counted()

    rows = docs.select(F.col(text).cast("string").alias("text"), _label(F.col(lang)).alias("lang"))
    counts = rows.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts = materialize(counts, "words")
    totals = counts.where(F.octet_length("word") == 0).select("lang", F.col("n").alias("total"))
    frequent = counts.where(F.octet_length("word") > 0).join(totals, "lang").where(F.col("n") >= F.col("total") * WORD_SHARE)
    words: dict[str, list[bytes]] = {row["lang"]: [] for row in totals.collect()}
    for row in frequent.select("lang", "word").collect():
        words[row["lang"]].append(bytes(row["word"]))
    return {label: WordClasses(sorted(own)) for label, own in words.items()}


def _label(lang: Column) -> Column:
    return F.coalesce(lang.cast("string"), F.lit(""))


class KneserNey:
    """Interpolated modified Kneser-Ney probabilities in sorted arrays of packed n-grams."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, order: int = ORDER, bits: int = _BITS):
        self.order, self.bits = order, bits
        by_code = np.argsort(codes)
        grams, counts = codes[by_code].astype(np.uint32), counts[by_code].astype(np.float64)
        #: How often each n-gram, and each context, occurs in all texts.
        self.seen = [found[1::2] for found in occurrences(grams, counts, order, bits)]
        tables = {order: (grams, counts)}
        for n in range(order - 1, 0, -1):
            # Lower orders count the distinct characters that stand before the n-gram.
            grams, left = np.unique(grams & np.uint32((1 << bits * n) - 1), return_counts=True)
            tables[n] = (grams, left.astype(np.float64))
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for n in range(1, order + 1):
            self.levels.append(self._level(n, *tables[n]))

    def _level(self, n: int, grams: np.ndarray, counts: np.ndarray):
        with_count = [max(np.count_nonzero(counts == k), 1) for k in (1, 2, 3, 4)]
        base = with_count[0] / (with_count[0] + 2 * with_count[1])
        discounts = [k - (k + 1) * base * with_count[k] / with_count[k - 1] for k in (1, 2, 3)]
        discounts = np.array([0.0, *(min(max(d, 0.1), k - 0.1) for k, d in zip((1, 2, 3), discounts))])
        taken = discounts[np.minimum(counts, 3).astype(int)]
        contexts = grams >> np.uint32(self.bits)
        starts = np.flatnonzero(np.r_[True, contexts[1:] != contexts[:-1]])
        totals = np.add.reduceat(counts, starts)
        backoff = np.add.reduceat(taken, starts) / totals
        spread = np.diff(np.r_[starts, len(grams)])
        lower = np.exp(self.log_probability(grams & np.uint32((1 << self.bits * (n - 1)) - 1), n - 1))
        found = (counts - taken) / np.repeat(totals, spread) + np.repeat(backoff, spread) * lower
        return grams, np.log(found).astype(np.float32), contexts[starts], np.log(backoff).astype(np.float32)

    def log_probability(self, grams: np.ndarray, n: int | None = None) -> np.ndarray:
        """Log probability of each n-gram's last character after the ones before it."""
        n = self.order if n is None else n
        if n == 0:
            return np.full(len(grams), -self.bits * np.log(2))
        known, logs, contexts, backoff = self.levels[n - 1]
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        out = logs[at].astype(np.float64)
        missing = np.flatnonzero(known[at] != grams)
        if len(missing):
            rest = grams[missing]
            context = rest >> np.uint32(self.bits)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            weight = np.where(contexts[at] == context, backoff[at], 0.0)
            out[missing] = weight + self.log_probability(rest & np.uint32((1 << self.bits * (n - 1)) - 1), n - 1)
        return out

    def log_probability_without(self, grams: np.ndarray, own: list[tuple[np.ndarray, ...]], n: int | None = None) -> np.ndarray:
        """Log probabilities of a text's n-grams, where those that no other text has count as unseen.

        ``own`` has what ``occurrences`` finds in the text, for every order.
        """
        n = self.order if n is None else n
        if n == 0:
            return np.full(len(grams), -self.bits * np.log(2))
        known, logs, contexts, backoff = self.levels[n - 1]
        seen, context_seen = self.seen[n - 1]
        codes, counts, own_contexts, context_counts = own[n - 1]
        at = np.searchsorted(known, grams)
        out = logs[at].astype(np.float64)
        missing = np.flatnonzero(seen[at] <= (counts if grams is codes else counts[np.searchsorted(codes, grams)]))
        if len(missing):
            rest = grams[missing]
            context = rest >> np.uint32(self.bits)
            at = np.searchsorted(contexts, context)
            others = context_seen[at] > context_counts[np.searchsorted(own_contexts, context)]
            rest = rest & np.uint32((1 << self.bits * (n - 1)) - 1)
            out[missing] = np.where(others, backoff[at], 0.0) + self.log_probability_without(rest, own, n - 1)
        return out


def occurrences(grams: np.ndarray, counts: np.ndarray, order: int = ORDER, bits: int = _BITS) -> list[tuple[np.ndarray, ...]]:
    """For every order from 1: the sorted n-grams, their counts, their contexts and the counts of those."""
    found = []
    for n in range(order, 0, -1):
        if n < order:
            grams, counts = _merge([(grams & np.uint32((1 << bits * n) - 1), counts)])
        contexts = grams >> np.uint32(bits)
        starts = np.flatnonzero(np.r_[True, contexts[1:] != contexts[:-1]])
        found.append((grams, counts, contexts[starts], np.add.reduceat(counts, starts)))
    return found[::-1]


def log_perplexity(text: bytes, models: list[KneserNey]) -> float:
    """Mean negative log probability of a character; each passage counts under the model that suits it best.

    The models must have been made from texts that include this one.
    """
    own = occurrences(*_merge([np.unique(codes, return_counts=True) for codes in _ngrams(text)]))
    grams = own[-1][0]
    known = [model.log_probability_without(grams, own) for model in models]
    total = 0.0
    for codes in _ngrams(text):
        at = np.searchsorted(grams, codes)
        passages = np.arange(0, len(codes), PASSAGE)
        total -= np.maximum.reduce([np.add.reduceat(logs[at], passages) for logs in known]).sum()
    return float(total) / max(len(text), 1)


def word_order(text: bytes, classes: WordClasses, model: KneserNey) -> float | None:
    """How much better words are foretold by the one before them than alone, as a mean log ratio; NULL below two words.

    Words in random order have a low one, whatever words they are.
    """
    grams, counts = np.unique(classes.pairs(text), return_counts=True)
    if not len(grams):
        return None
    known = model.log_probability_without(grams, occurrences(grams, counts, 2, _WORD_BITS))
    words, times = model.levels[0][0], model.seen[0][0]
    alone = np.log(times[np.searchsorted(words, grams & np.uint32((1 << _WORD_BITS) - 1))] / times.sum())
    return float(((known - alone) * counts).sum() / counts.sum())


def surface_measures(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, markup symbols, repeated lines, words in repeated five-word windows."""
    words = text.split()
    inside = np.frombuffer(text.translate(None, ASCII_SPACE), np.uint8)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        int(np.count_nonzero((inside & 0xC0) != 0x80)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
    )


def _repeated_words(words: list[bytes], window: int = 5) -> int:
    size = len(words) - window + 1
    if size < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(size, np.uint64)
    for i in range(window):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + size]
        keys ^= keys >> np.uint64(29)
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(keys, twice)
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[i : i + size] |= starts
    return int(np.count_nonzero(covered))


def measure(
    spark: SparkSession, models: dict[str | None, KneserNey], orders: dict[str, tuple[WordClasses, KneserNey]], text: Column, lang: Column
) -> Column:
    """Struct column of the surface measures, ``log_ppl`` and ``word_order`` (NULL without a word or a model).

    ``models`` has each language's model, and at None the one of all languages;
    ``orders`` has each language's frequent words and the model of their order.
    """
    shared = spark.sparkContext.broadcast((models, orders))

    @F.arrow_udf(f"{_MEASURES}, log_ppl double, word_order double")
    def judge(texts: pa.Array, langs: pa.Array) -> pa.Array:
        counts, scores, orders = [], [], []
        models, known = shared.value
        for value, label in zip(utf8_values(texts), langs.to_pylist()):
            found = surface_measures(value or b"")
            model = models.get(label)
            counts.append(found)
            scores.append(log_perplexity(value, [model, models[None]]) if model and found[0] else None)
            orders.append(word_order(value, *known[label]) if label in known and found[0] else None)
        columns = np.array(counts, np.int64).reshape(-1, 5)
        return pa.StructArray.from_arrays(
            [*(pa.array(columns[:, i]) for i in range(5)), pa.array(scores, pa.float64()), pa.array(orders, pa.float64())],
            names=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_ppl", "word_order"],
        )

    return judge(text.cast("string"), _label(lang))


def score_documents(docs: DataFrame, text: str = "text", lang: str = "lang", out: str = "measures") -> DataFrame:
    """``docs`` with struct column ``out``: surface measures and log perplexity under its language's model."""
    spark = docs.sparkSession
    counts = materialize(count_ngrams(docs, text, lang), "ngrams")
    words = spark.sparkContext.broadcast(frequent_words(docs, text, lang))
    pairs = materialize(
        _count_codes(docs, text, lang, lambda label, texts: [np.concatenate([words.value[label].pairs(own) for own in texts])]), "pairs"
    )
    entries = counts.select("lang").unionAll(pairs.select("lang"))
    sizes = sorted((row["lang"], row["n"]) for row in entries.groupBy("lang").agg(F.count("*").alias("n")).collect())
    groups: list[list[str]] = [[]]
    room = MODEL_ENTRIES
    for label, size in sizes:
        if size > room and groups[-1]:
            groups.append([])
            room = MODEL_ENTRIES
        groups[-1].append(label)
        room -= size
    pooled = counts.groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    pooled = KneserNey(pooled["code"].to_numpy(), pooled["n"].to_numpy()) if len(pooled) else None
    scored = []
    for i, group in enumerate(groups):
        table = counts.where(F.col("lang").isin(group)).toPandas()
        models = {
            label: KneserNey(own["code"].to_numpy(), own["n"].to_numpy()) for label, own in table.groupby("lang")
        }
        models[None] = pooled
        orders = {
            label: (words.value[label], KneserNey(own["code"].to_numpy(), own["n"].to_numpy(), 2, _WORD_BITS))
            for label, own in pairs.where(F.col("lang").isin(group)).toPandas().groupby("lang")
        }
        # The first group also takes languages without any text.
        others = [label for later in groups[1:] for label in later]
        mine = F.lit(True) if len(groups) == 1 else _label(F.col(lang)).isin(group) if i else ~_label(F.col(lang)).isin(others)
        scored.append(docs.where(mine).withColumn(out, measure(spark, models, orders, F.col(text), F.col(lang))))
    return reduce(DataFrame.unionByName, scored)


def language_bands(scored: DataFrame, value: Column, lang: str = "lang") -> dict[str, tuple[float, float]]:
    """Median of ``value`` and half the band's width for each language."""
    quartiles = (
        scored.where(value.isNotNull())
        .rollup(_label(F.col(lang)).alias("label"))
        .agg(F.percentile_approx(value, [0.25, 0.5, 0.75], 10_000).alias("q"), F.count("*").alias("n"))
        .collect()
    )
    found = {row["label"]: (row["q"][1], row["q"][2] - row["q"][0], row["n"]) for row in quartiles if row["n"]}
    all_middle, all_spread, _ = found.pop(None, (0.0, 0.0, 0))
    bands = {}
    for label, (middle, spread, n) in found.items():
        share = n / (n + PRIOR_DOCUMENTS)
        middle, spread = share * middle + (1 - share) * all_middle, share * spread + (1 - share) * all_spread
        # Quartiles lie 1.349 standard deviations apart in a normal distribution.
        bands[label] = (middle, BAND_WIDTH * max(spread, 0.01) / 1.349)
    return bands


def with_verdict(scored: DataFrame, lang: str = "lang", measures: str = "measures") -> DataFrame:
    """``scored`` with ``base_failed`` and ``kept``.

    A text fails the base rules with under ten words, or with over a fifth of
    its words in five-word windows that it repeats.  It is kept when it passes
    them, its perplexity is inside its language's band, and its words are not in an
    order that foretells less than that of the language's other texts.
    """
    m = F.col(measures)

    def band(value: Column, prior: int, size: Column) -> tuple[Column, Column]:
        found = language_bands(scored, value, lang) or {"": (0.0, 0.0)}
        middle, reach = (F.map_from_arrays(F.lit(list(found)), F.lit([b[i] for b in found.values()]))[_label(F.col(lang))] for i in (0, 1))
        reach = reach * (1 + prior / F.greatest(size, F.lit(1)))
        return middle - reach, middle + reach

    lowest_order, _ = band(m["word_order"], PRIOR_WORDS, m["n_words"])
    inside = m["log_ppl"].between(*band(m["log_ppl"], PRIOR_CHARACTERS, m["word_chars"])) & (m["word_order"] >= lowest_order)
    failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & F.coalesce(inside, F.lit(False)))


def document_quality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Surface counts, perplexity and verdict for every document."""
    docs = spark.read.parquet(f"{raw_dir}/documents.parquet").select("doc_id", "text", "lang")
    # The bands need every score first; the scores alone are small.
    scored = materialize(score_documents(docs).drop("text"), "quality")
    return with_verdict(scored).select("doc_id", "measures.*", "base_failed", "kept")


def drop_low_quality(spark: SparkSession, docs: DataFrame, raw_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    columns = [F.col(name).alias(f"c{i}") for i, name in enumerate(docs.columns)]
    text, lang = (f"c{docs.columns.index(name)}" for name in ("text", "lang"))
    scored = materialize(score_documents(docs.select(*columns), text, lang), "quality")
    kept = with_verdict(scored, lang).where("kept")
    return kept.select(*[F.col(f"c{i}").alias(name) for i, name in enumerate(docs.columns)])
