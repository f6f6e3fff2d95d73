"""Each corpus operator on small made-up rows, against brute force or an exact round trip."""

import base64
import hashlib
import os
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermart.llm import chat, decontamination, language, licenses, mixing, quality, sharding, simhash, tokens, warc
from ordermart.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"

#: Made-up texts: NULL, empty, no letters, copies, one very long text and plain sentences.
ODD_TEXTS = [None, "", " \n ", "123 !!", "une phrase", "une phrase", "mot " * 50_000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, None if i == 1 else "fr", None if i == 2 else "a", len(text or "")) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[-2]], DOCS)


@pytest.fixture(scope="module")
def odd_dir(odd_docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd"))
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    odd_docs.limit(0).write.parquet(f"{folder}/none/documents.parquet")
    for where in (folder, f"{folder}/none"):
        odd_docs.limit(0).select(F.col("doc_id").alias("item_id"), "text").write.parquet(f"{where}/benchmark.parquet")
    return folder


JOBS = [
    language.document_languages,
    quality.document_quality,
    decontamination.document_leaks,
    tokens.document_tokens,
    licenses.document_licenses,
    sharding.document_shards,
    simhash.document_near_duplicates,
    mixing.document_mix,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_odd_and_missing_rows_keep_one_row_each(spark, odd_dir, odd_docs, job):
    assert sorted(r.doc_id for r in job(spark, odd_dir).collect()) == sorted(r.doc_id for r in odd_docs.collect())
    assert job(spark, f"{odd_dir}/none").collect() == []


STAGES = [quality.drop_low_quality, simhash.drop_near_duplicates, decontamination.drop_leaked, mixing.draw_mix, sharding.shard_corpus]


@pytest.mark.parametrize("stage", STAGES, ids=lambda stage: stage.__name__)
def test_stages_keep_columns_with_clashing_names(spark, odd_dir, odd_docs, stage):
    extra = odd_docs.withColumns({name: F.lit(1) for name in ("code", "measures", "component", "kept", "size", "copies", "hilbert")})
    out = stage(spark, extra, odd_dir)
    assert out.columns[: len(extra.columns)] == extra.columns
    assert {r.doc_id for r in out.collect()} <= set(range(len(ODD_TEXTS)))


def test_held_out_languages_are_found(spark, sf_small):
    labels = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang")
    held = language.document_languages(spark, sf_small).where("held_out").join(labels, "doc_id").collect()
    assert len(held) > 20 and np.mean([r.lang == r.lang_pred for r in held]) > 0.95


def test_kneser_ney_probabilities_sum_to_one():
    codes, counts = quality._merge([np.unique(c, return_counts=True) for c in quality._ngrams(b"the then than this that " * 3)])
    model = quality.KneserNey(codes, counts)
    context = codes[5] >> np.uint32(6) << np.uint32(6)
    assert np.exp(model.log_probability(context + np.arange(64, dtype=np.uint32))).sum() == pytest.approx(1, abs=1e-4)


def test_rare_languages_have_a_band_too(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text", "lang")
    clean = docs.where("lang = 'en' and length(text) > 600").orderBy("doc_id").limit(3).withColumn("lang", F.lit("rare"))
    # Made-up noise: random letters, in words of seven.
    letters = np.random.default_rng(5).integers(97, 123, (200, 7), np.uint8)
    noise = spark.createDataFrame([(-1, " ".join(bytes(word).decode() for word in letters), "rarer")], docs.schema)
    scored = quality.materialize(quality.score_documents(docs.unionByName(clean).unionByName(noise)), "scored")
    rare = quality.with_verdict(scored).where("lang like 'rare%'").collect()
    assert sorted((r.lang, r.base_failed, r.kept) for r in rare) == [("rare", False, True)] * 3 + [("rarer", False, False)]


def test_repeated_windows_are_counted_with_their_first_copy():
    assert quality.surface_measures(b"a b c d e x a b c d e")[4] == 10
    assert quality.surface_measures("é# b\n\nx\nx".encode()) == (4, 5, 1, 1, 0)


def test_leaks_match_brute_force(spark):
    item = [f"w{i}" for i in range(14)]
    docs = [" ".join(item[2:13]), "W3. " + " ".join(item[4:13]), "x tiny item y", "a " + " ".join(item) + " " + " ".join(item[:10])]
    rows = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, "Tiny, item"), (3, None)], "item_id long, text string")
    found = {r.doc_id: r.leaks for r in decontamination.find_leaks(rows, items).collect()}
    assert [(found[i]["spans"], found[i]["items"]) for i in range(4)] == [([0, 11], ["1"]), ([0, 10], ["1"]), ([1, 3], ["2"]), ([1, 25], ["1"])]


def test_items_searched_in_blocks_give_the_same_leaks(spark, sf_small, monkeypatch):
    whole = sorted(decontamination.document_leaks(spark, sf_small).collect())
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 600)
    assert sorted(decontamination.document_leaks(spark, sf_small).collect()) == whole
    assert any(r.contaminated for r in whole)


def test_linked_fingerprints_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(7)
    codes = rng.integers(-(2**63), 2**63 - 1, 300)
    near = [int(c) ^ sum(1 << int(b) for b in rng.integers(0, 62, rng.integers(1, 5))) for c in codes[:150] for _ in range(2)]
    codes = sorted({*codes.tolist(), *near})
    parent = {c: c for c in codes}

    def root(c):
        return c if parent[c] == c else root(parent[c])

    for a, b in combinations(codes, 2):
        if ((a ^ b) & (2**64 - 1)).bit_count() <= 3 and root(a) != root(b):
            parent[max(root(a), root(b))] = min(root(a), root(b))
    expected = {(c, root(c)) for c in codes if root(c) != c}
    frame = spark.createDataFrame([(c,) for c in codes], "code long")
    assert {tuple(r) for r in simhash.near_duplicate_classes(frame).collect()} == expected
    # Keys above the slice size are searched in several tasks.
    monkeypatch.setattr(simhash, "SLICE", 1)
    assert {tuple(r) for r in simhash.near_duplicate_classes(frame).collect()} == expected


def test_unrelated_documents_without_an_id_or_with_one_id_all_stay(spark):
    # Made-up texts: four unrelated ones, and copies of two of them.
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    docs = spark.createDataFrame([(None, a), (None, b), (7, c), (7, d), (8, c), (None, d), (None, b), (7, c)], "doc_id long, text string")
    kept = simhash.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(a, None), (b, None), (c, 7), (d, 7)]


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select("id", (F.col("id") + 1).alias("next"))
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 61)}


def test_stored_ids_equal_the_tokenizers(spark, sf_small):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start = 0
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").orderBy("doc_id").collect()
    for doc, found in zip(docs, tokens.document_tokens(spark, sf_small).orderBy("doc_id").collect(), strict=True):
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(found) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_words_encoded_once_give_the_tokenizers_ids():
    # Made-up texts of random letters, marks, digits and punctuation of many scripts, with words of one letter.
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    rng = np.random.default_rng(11)
    scripts = [(32, 127), (160, 0x250), (0x300, 0x370), (0x370, 0x530), (0x590, 0x700), (0x900, 0xE00), (0x1E00, 0x2070), (0x3040, 0x3100), (0xAC00, 0xAD00), (0xFB00, 0xFB50), (0x1F600, 0x1F650)]
    texts = ["İSTANBULDAYİ. Aİ, \u0958. \u0958x,\n\u0958\u0307."]
    for _ in range(4000):
        low, high = scripts[rng.integers(len(scripts))]
        pool = [*map(chr, rng.integers(low, high, 8)), *" .,\n İaI'"]
        texts.append("".join(rng.choice(pool, rng.integers(1, 40))))
    by_word, whole = (tokens.Encoder(definition, 1, kind).encode(pa.array(texts)) for kind in (True, False))
    wrong = [text for text, a, b in zip(texts, by_word, whole, strict=True) if a.tolist() != b.tolist()]
    assert not wrong


def test_one_document_is_read_without_the_other_blocks(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setattr(tokens, "BLOCK_BYTES", 2000)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokens.write_tokens(spark.read.parquet(f"{sf_small}/documents.parquet"), str(tmp_path / "t"), file.read(), by_word=True)
    every = {r.key: bytes(r.frame) for r in tokens.read_frames(spark, str(tmp_path / "t")).collect()}
    one = tokens.read_frames(spark, str(tmp_path / "t"), 17)
    assert [(r.key, bytes(r.frame)) for r in one.collect()] == [(17, every[17])]
    assert "LessThanOrEqual(first,17)" in one._jdf.queryExecution().executedPlan().toString()


def test_archive_gives_back_exact_records(spark, tmp_path):
    pages = [(3, "http://a", "same"), (1, "http://b\r\nX: y", "same"), (2, None, None), (4, "http://c", "é")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archive(warc.page_records(table), table.select(warc.page_payload("html").alias("p")), str(tmp_path / "a"))
    records = warc.read_archive(spark, str(tmp_path / "a")).collect()
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 3
    for r in records:
        head, body = bytes(r.record).split(b"\r\n\r\n", 1)
        size = int(head.rpartition(b"Content-Length: ")[2])
        assert len(body) == size + 4 and body.endswith(b"\r\n\r\n")
        assert base64.b32encode(hashlib.sha1(bytes(r.payload)).digest()) in head
    assert sorted("revisit" in r.header for r in records) == [False, False, False, True]


def test_chat_marks_in_texts_survive_a_round_trip(spark):
    # Made-up turns that imitate the template's own marks.
    turns = [("user", "a<|end|>b<\\|c"), ("user", "|<"), ("assistant", "<|next|>\\"), (None, None), ("assistant", "")]
    rows = spark.createDataFrame([(1, i, *turn) for i, turn in enumerate(turns)], "conv_id long, turn long, role string, text string")
    made = chat.format_conversations(rows)
    back = made.select(
        chat.read_turns(F.col("formatted")).alias("turns"), chat.read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("said"), "formatted"
    ).first()
    assert [tuple(t) for t in back.turns] == [(role or "", text or "") for role, text in turns]
    assert back.said == "<|next|>\\" and back.formatted.count(chat.ROLE) == 4


def test_notices_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(licenses, "BLOCK", 16)
    lines = ["Licensed under CC BY-NC 4.0.", "licensed under cc by", "This work is licensed under the GNU General Public License, v3", "all rights"]
    texts = [*lines, "\n".join(lines), " filler".join(lines * 3), "x " * 45 + lines[2]]
    expected = set()
    for key, text in enumerate(texts):
        held = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        for label, notice in licenses.NOTICES:
            own, width = set(notice.split()), -(-len(notice.split()) * 5 // 4)
            most = max(len(own & set(held[i : i + width])) for i in range(len(held)))
            if most >= 0.8 * len(own):
                expected.add((key, label, most / len(own)))
    found = licenses.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ["doc_id"])
    best = found.groupBy("doc_id", "label").agg(F.max("containment"))
    assert {tuple(r) for r in best.collect()} == expected and expected


def labels_of(spark, folder, texts):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return [r.labels for r in licenses.document_licenses(spark, str(folder)).orderBy("doc_id").collect()]


def test_wrapped_notices_are_found_and_scattered_words_are_not(spark, tmp_path):
    bsd = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that"
    isc = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted"
    scattered = "all " + "other words " * 700 + "rights " + "and more " * 700 + "reserved"
    assert labels_of(spark, tmp_path, [bsd, isc, scattered, "word " * 1022 + bsd]) == ["bsd", "isc", "", "bsd"]


def test_every_notice_of_a_line_is_kept_but_one_passage_has_one_label(spark, tmp_path):
    both = "All rights reserved. Licensed under the Apache License, Version 2.0."
    agpl = "This work is licensed under the GNU Affero General Public License, version 3"
    texts = [both, agpl, agpl.replace("Affero ", ""), "Licensed under CC BY-SA 4.0", f"{agpl}. {both}"]
    assert labels_of(spark, tmp_path, texts) == [
        "all-rights-reserved,apache-2", "agpl-3", "gpl-3", "cc-by-sa", "agpl-3,all-rights-reserved,apache-2"
    ]


def test_flow_moves_shared_documents_to_the_source_that_lacks_them():
    flow = mixing.route({("a",): 10, ("a", "b"): 10}, {"a": 15, "b": 8})
    assert sum(flow[("a",)].values()) + flow[("a", "b")]["a"] == 15 and flow[("a", "b")]["b"] == 8


def test_mix_is_near_its_targets_and_repeats(spark, sf_small):
    rows = mixing.document_mix(spark, sf_small).collect()
    assert sorted(rows) == sorted(mixing.document_mix(spark, sf_small).collect())
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)


@pytest.mark.parametrize(("sides", "bits"), [(2, 3), (3, 2)])
def test_hilbert_curve_visits_neighbours(spark, sides, bits):
    side = 1 << bits
    cells = spark.range(side**sides).select(*[(F.floor(F.col("id") / side**i) % side).cast("int").alias(f"x{i}") for i in range(sides)])
    placed = cells.select(sharding.hilbert_index([F.col(c) for c in cells.columns], bits).alias("at"), *cells.columns).orderBy("at").collect()
    assert [r[0] for r in placed] == list(range(side**sides))
    assert all(sum(abs(x - y) for x, y in zip(a[1:], b[1:])) == 1 for a, b in zip(placed, placed[1:]))


def test_written_shards_let_filters_skip_data(spark, tmp_path):
    # Made up: every mix of four languages, eight sources and 64 lengths, in no order.
    rows = spark.range(2048).select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit("l"), F.col("id") % 4).alias("lang"),
        F.concat(F.lit("s"), F.floor(F.col("id") / 4) % 8).alias("source"),
        F.floor(F.col("id") / 32).alias("n_chars"),
    ).orderBy(F.rand(1))
    stored = str(tmp_path / "rows")
    rows.write.parquet(stored)
    sharding.write_shards(sharding.shard_corpus(spark, spark.read.parquet(stored), ""), str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert {tuple(r) for r in back.select(*rows.columns).collect()} == {tuple(r) for r in rows.collect()}
    assert [r["count"] for r in back.groupBy("shard").count().collect()] == [256] * 8
    files = [pq.ParquetFile(f).metadata.row_group(0) for f in (tmp_path / "shards").glob("shard=*/*.parquet")]
    names = [files[0].column(i).path_in_schema for i in range(files[0].num_columns)]
    for name, value in (("lang", "l1"), ("source", "s5"), ("n_chars", 40)):
        ranges = [group.column(names.index(name)).statistics for group in files]
        assert sum(found.min <= value <= found.max for found in ranges) <= len(files) * 0.6
