"""Jobs over the corpus tables, against plain brute force over every row."""

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from ordermart.llm import decontamination, licenses, mixing, quality, sharding, simhash, warc

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}


@pytest.fixture(scope="module")
def docs(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/documents.parquet").orderBy("doc_id").collect()


def places(words, phrase):
    return [i for i in range(len(words) - len(phrase) + 1) if words[i : i + len(phrase)] == phrase]


def test_surface_counts(spark, sf_small, docs):
    found = {r.doc_id: r for r in quality.document_quality(spark, sf_small).collect()}
    for doc in docs:
        text = doc.text or ""
        words, lines = SPACED.findall(text), [line for line in text.split("\n") if SPACED.search(line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(5)}
        r = found[doc.doc_id]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_license_phrases(spark, sf_small, docs):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    found = {r.doc_id: r for r in licenses.document_licenses(spark, sf_small).collect()}
    for doc in docs:
        words = ALNUM.findall((doc.text or "").translate(LOWER))
        at = {label: places(words, phrase.split()) for label, phrase in phrases.items()}
        starts = [i for found_at in at.values() for i in found_at]
        r = found[doc.doc_id]
        labels = sorted(label for label in at if at[label])
        assert (r.n_words, r.n_base, r.first_word) == (len(words), len(starts), min(starts, default=None))
        assert r.last_word == max(starts, default=None)
        assert r.base_labels == ",".join(labels) and set(labels) <= set(r.labels.split(","))


def test_benchmark_passages(spark, sf_small, docs):
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{sf_small}/benchmark.parquet").collect():
        words = ALNUM.findall((item.text or "").translate(LOWER))
        for i in range(max(len(words) - 10, 0) + 1 if words else 0):
            windows[tuple(words[i : i + 10])].add(str(item.item_id))
    sizes = {len(window) for window in windows}
    found = {r.doc_id: r for r in decontamination.document_leaks(spark, sf_small).collect()}
    for doc in docs:
        words, hit, items = ALNUM.findall((doc.text or "").translate(LOWER)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (window := tuple(words[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    items |= windows[window]
        r = found[doc.doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words), len(hit), len(items), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()


def test_fingerprints_and_their_groups(spark, sf_small, docs):
    prints = {}
    for doc in docs:
        words = SPACED.findall((doc.text or "").translate(LOWER))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        ones = Counter(b for s in shingles for h in [xxhash.xxh64_intdigest(s.encode(), 42)] for b in range(64) if h >> b & 1)
        prints[doc.doc_id] = sum(1 << b for b, n in ones.items() if 2 * n > len(shingles))
    group = {doc: doc for doc in prints}
    order = sorted(prints)
    for i, a in enumerate(order):
        for b in order[i + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {doc: low if own == high else own for doc, own in group.items()}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.document_near_duplicates(spark, sf_small).collect()}
    assert found == {doc: (f"{prints[doc]:016x}", group[doc]) for doc in prints}


def test_shards_hold_every_row_once_and_evenly(spark, sf_small, docs):
    rows = sharding.document_shards(spark, sf_small).collect()
    texts = {doc.doc_id: (doc.text or "").encode() for doc in docs}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(8)) and all(sorted(own) == list(range(len(own))) for own in slots.values())
    if rows[0].law == "rows":
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_mix_targets(spark, sf_small, docs):
    size = {doc.doc_id: len(SPACED.findall(doc.text or "")) for doc in docs}
    source = {doc.doc_id: doc.source for doc in docs}
    totals = Counter()
    for doc, n in size.items():
        totals[source[doc]] += n
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted(totals, key=lambda s: (s is None, s or "")))}
    targets, left, open_ = {}, 1.5 * sum(totals.values()), set(totals)
    while open_:
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * totals[s]}
        targets |= {s: 2 * totals[s] for s in full} if full else share
        left -= sum(2 * totals[s] for s in full)
        open_ = open_ - full if full else set()
    for r in mixing.document_mix(spark, sf_small).collect():
        assert (r.size, r.source_size) == (size[r.doc_id], totals[source[r.doc_id]]) and 0 <= r.taken <= 2 * r.size
        assert r.target == pytest.approx(targets[source[r.doc_id]])


def test_archived_pages(spark, sf_small):
    first, expected = {}, {}
    for page in spark.read.parquet(f"{sf_small}/pages.parquet").orderBy("page_id").collect():
        payload = (page.html or "").encode()
        kept = first.setdefault(payload, page.page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        own = kept == page.page_id
        expected[page.page_id] = (len(payload), digest, "response" if own else "revisit", None if own else kept)
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.archived_pages(spark, sf_small).collect()}
    assert found == expected
