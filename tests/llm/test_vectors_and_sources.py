"""Whitening, source divergence and line deduplication against plain brute force over every row."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ordermart.llm import divergence, lines, whitening
from ordermart.sinks.publish import ensure_database

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}


@pytest.mark.parametrize("values", [[5.0, 5, 5], [9, 1, 1, 1, 1], [3, 2, 1, 0, 0], list(range(40)), [1e9, 1, 1e-3], [1 + 1e-9, 1, 1]])
def test_axes_are_those_of_the_largest_eigenvalues(values):
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))
    matrix = turn * np.array(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    axes = whitening.main_axes(matrix, 4)
    assert np.allclose(axes.T @ axes, np.eye(axes.shape[1]), atol=1e-13)
    found = np.einsum("ij,ik,kj->j", axes, matrix, axes)
    expected = np.sort(values)[::-1][:4]
    assert np.allclose(found, expected, atol=1e-13 * max(values)) and np.allclose(matrix @ axes, axes * found, atol=1e-12 * max(values))


def check_whitened(rows, vectors):
    """``rows`` of the job against numpy over ``vectors``, a list for each id."""
    x = {key: np.floor(np.array(v, float) * 1024).astype(int) + 100_000 for key, v in vectors.items()}
    every = np.array(list(x.values()), float)
    total, n = sum(x.values()), len(x)
    values, axes = np.linalg.eigh(np.cov(every.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    found = defaultdict(dict)
    for r in rows:
        found[r.vec_id][r.component] = r
        assert (r.n, r.deviation) == (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], total)))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
    assert found.keys() == x.keys()
    for component in range(1, min(8, len(total)) + 1):
        own = np.array([found[key][component].whitened for key in x])
        expected = (every - total / n) @ axes[:, component - 1] / np.sqrt(values[component - 1])
        assert min(abs(own - expected).max(), abs(own + expected).max()) < 1e-7


def test_whitened_embeddings(spark, sf_small):
    table = spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()
    check_whitened(whitening.whitened_embeddings(spark, sf_small).collect(), {r.vec_id: r.embedding for r in table})


def test_vectors_without_numbers_are_left_out(spark, tmp_path):
    # Made-up vectors: NULL, with a NULL, NaN or infinite entry, short, empty, and with huge entries.
    odd = [(1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("-inf"), 1.0]), (5, [2.0, -1.0]), (6, [0.5]), (7, []), (8, [1.0, 3.0])]
    spark.createDataFrame(odd, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/a/embeddings.parquet")
    rows = whitening.whitened_embeddings(spark, f"{tmp_path}/a").collect()
    check_whitened(rows, {5: [2, -1], 6: [0.5, 0], 7: [0, 0], 8: [1, 3]})

    for name, vectors, expected in [
        ("same", [(1, [1.0, 2.0]), (1, [1.0, 2.0])], [(1, 1), (1, 1), (1, 2), (1, 2)]),
        ("huge", [(1, [1e300, 2.0]), (2, [-1e300, 2.0])], [(1, 1), (1, 2), (2, 1), (2, 2)]),
        ("null", [(1, None)], []),
        ("none", [], []),
    ]:
        spark.createDataFrame(vectors, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        rows = whitening.whitened_embeddings(spark, f"{tmp_path}/{name}").collect()
        assert sorted((r.vec_id, r.component) for r in rows) == expected
        if name == "same":
            assert {(r.whitened, r.explained, r.deviation) for r in rows} == {(None, 0.0, 0)}


def audited(docs):
    """The whole report by its definition, for rows of language, source and text."""
    groups, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        words = Counter(TERM.findall((text or "").translate(LOWER)))
        groups[lang or "", source or ""].update(words)
        holders[lang or ""].update(words.keys())
    report = set()
    for lang in {lang for lang, _ in groups}:
        kept = {term for term, n in holders[lang].items() if n >= 3}
        own = {source: counts for (of, source), counts in groups.items() if of == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        whole, each = shares(sum(own.values(), Counter())), {source: shares(counts) for source, counts in own.items()}
        for source, p in each.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()) for other, q in each.items() if other != source]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if own[source][t] and p[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", sorted(terms)[:200])):
                report |= {(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(sorted(items), 1)}
    return report


def test_source_divergence(spark, sf_small, sf_odd):
    for folder in (sf_small, sf_odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "source", "text")
        rows = divergence.source_divergence(spark, folder).collect()
        assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == audited(docs.collect())


def test_sources_without_terms_and_long_texts(spark, monkeypatch):
    # Made-up texts: none, empty, without letters, repeated, ties, and one longer than a step.
    monkeypatch.setattr(divergence, "_STEP", 64)
    monkeypatch.setattr(divergence, "_HELD", 5)
    docs = [("en", "a", "Red red-blue É1é"), ("en", "b", "red blue"), ("en", "b", "red blue"), ("en", None, None), ("en", "c", "é " * 300 + "blue"),
            (None, "a", ""), (None, "b", "12 3"), ("fr", "a", "seul"), ("en", "a", "É é")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "lang string, source string, text string, term int")
    assert {tuple(r) for r in divergence.audit_sources(frame).collect()} == audited(docs)
    assert divergence.audit_sources(frame.limit(0)).collect() == []


def deduplicated(docs):
    """Lines, dropped lines and digest of the rest for rows of id and text, by definition."""
    texts = [(key, [(line, line.strip(" \t\n\x0b\f\r").translate(LOWER)) for line in (text or "").split("\n")]) for key, text in docs]
    holders = defaultdict(set)
    for key, parts in texts:
        for _, plain in parts:
            holders[plain].add(float("inf") if key is None else key)
    found = []
    for key, parts in texts:
        kept = [line for line, plain in parts if len(plain) < 10 or min(holders[plain]) == (float("inf") if key is None else key)]
        found.append((key, len(parts), len(parts) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return Counter(found)


def test_repeated_lines(spark, sf_small, sf_odd):
    for folder in (sf_small, sf_odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        expected = deduplicated(docs)
        assert sum(row[2] * n for row, n in expected.items()) > 0
        assert Counter(map(tuple, lines.document_lines(spark, folder).collect())) == expected


#: Made-up texts: NULL, empty, short lines, white space and case, letters beyond ASCII, repeats within a text, and without or with equal ids.
LINES = [
    (3, "Élan vital du jour\nshort\nA line of some length "),
    (1, "\ta LINE of some length\nshort\nélan vital du jour\n"),
    (2, "A line of some length\x0b\nA line of some length"),
    (5, "only here, but twice\nonly here, but twice"),
    (7, None), (8, ""), (9, "\n\n"),
    (None, "A line of some length\nwithout any id at all"), (None, "without any id at all"), (4, "without any id at all"),
    (6, "two rows with one id"), (6, "two rows with one id\nélan vital du jour"), (6, "two rows with one id"),
    (10, "x" * 200_000 + "\n" + "many lines of one text\n" * 5000), (11, "many lines of one text"),
]


def test_odd_lines(spark, tmp_path, monkeypatch):
    frame = spark.createDataFrame([(*row, 1, 2) for row in LINES], "doc_id long, text string, keeper int, at int")
    for name, rows in (("a", frame), ("none", frame.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
    assert Counter(map(tuple, lines.document_lines(spark, f"{tmp_path}/a").collect())) == deduplicated(LINES)
    assert lines.document_lines(spark, f"{tmp_path}/none").collect() == []


def test_later_batches_meet_the_lines_of_earlier_sessions(spark, tmp_path):
    # Made-up batches; every third line is new, and a batch is taken in again after a restart.
    store, seen = str(tmp_path / "store"), {}
    ensure_database(spark, lines.DATABASE)
    for number in range(9):
        rows = [(100 * number + i, f"this is line {i * (number % 3 + 1)}") for i in range(20)]
        batch = lines.text_lines(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
        for key, line in rows:
            seen.setdefault(line, key)
        for _ in range(2):
            for table in spark.catalog.listTables(lines.DATABASE):
                spark.sql(f"DROP TABLE {lines.DATABASE}.{table.name}")
            runs = lines.LineRuns(spark, store, 3)
            keepers = runs.add(batch)
            gone = lines.dropped_lines(batch, keepers, lines.KEY, 20).collect()
            assert {r.doc for r in gone} == {key for key, line in rows if seen[line] != key}
    assert {level for level, _ in runs.runs} == {"0", "2"}
