"""Fill-in-the-middle, whitening and source mixing against brute force, on small made-up rows."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlake.llm import infill, mixing, whitening

# Made up: empty, very long, repeated and sentinel-bearing texts in several scripts.
TEXTS = ["", None, "a", "plain words here", "é漢字😀 mixed " * 9, "holds <P> itself", "half <P and <S", "x" * 300_000, " \t\n", "two\x0bwords here"]
DOC_SCHEMA = "doc_id long, source string, text string, group string, n int, form string"  # the last three clash inside


def documents(spark, copies=8):
    rows = [(i, [None, "b", "a", "z", "é", "solo"][i % 5], TEXTS[i % len(TEXTS)], "g", 1, "f") for i in range(copies * len(TEXTS))]
    rows += [rows[3], rows[3], (None, "a", "no id at all", "g", 1, "f"), (10**12, "solo", "lonely " * 7, "g", 1, "f")]
    return rows, spark.createDataFrame(rows, DOC_SCHEMA)


def expected_infill(doc_id, text):
    draw = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(draw[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    parts = {"<P>": text[:a], "<M>": text[a:b], "<S>": text[b:]}
    form, order = ("spm", ("<S>", "<P>", "<M>")) if h[3] % 100 < 20 else ("psm", ("<P>", "<S>", "<M>"))
    return form, a, b - a, "".join(s + parts[s] for s in order)


def test_fill_in_middle_cuts_and_restores_every_text(spark):
    rows, docs = documents(spark)
    filled = infill.fill_in_middle(docs)
    got = Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in filled.collect())
    assert got == Counter((r[0], len(r[2] or ""), *expected_infill(r[0], r[2] or "")) for r in rows)
    assert {form for _, _, form, *_ in got} == {"plain", "psm", "spm"}
    restored = infill.restore_texts(filled).collect()
    assert Counter((r.doc_id, r.restored) for r in restored) == Counter((r[0], r[2] or "") for r in rows)
    assert all(r.restored_sha256 == sha256(r.restored.encode()).hexdigest() for r in restored)
    assert infill.restore_texts(infill.fill_in_middle(docs.limit(0))).count() == 0


def test_fill_in_middle_digests_come_from_the_documents_table(spark, scratch):
    rows, docs = documents(spark, 2)
    docs.write.parquet(f"{scratch}/documents.parquet")
    for r in infill.document_infill(spark, scratch).collect():
        texts = [t or "" for i, _, t, *_ in rows if i == r.doc_id]
        assert r.restored_sha256 == sha256(texts[0].encode()).hexdigest()
        assert r.output_sha256 == sha256(expected_infill(r.doc_id, texts[0])[3].encode()).hexdigest()


@pytest.mark.parametrize("low, high", [(0, 1), (-300, 200), (10**9, 10**9 + 5), (-2**62, 2**62)])
def test_bit_planes_give_exact_cross_products(low, high):
    x = np.random.default_rng(3).integers(low, high, (700, 6))
    assert (whitening.cross_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitening_matches_a_plain_covariance(spark, scratch):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) * [1, 2, 3, 4, 5, 6] + 1000).tolist()
    rows = [(i, v, 0.5) for i, v in enumerate(vectors)] + [(900 + i, vectors[0], 0.5) for i in range(40)]
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf"), 0, 0, 0, 0, 0]]
    other = [(5000, [1.0, 2.0], 0.5), (5001, [3.0, 2.0], 0.5), (None, [3.0, 9.0], 0.5), (5002, [7.0], 0.5)]
    table = spark.createDataFrame(rows + [(2000 + i, v and [None if c is None else float(c) for c in v], 0.5) for i, v in enumerate(odd)] + other, "vec_id long, embedding array<double>, n double")
    table.write.parquet(f"{scratch}/embeddings.parquet")
    got = {(r.vec_id, r.component): r for r in whitening.embedding_whitening(spark, scratch).collect()}
    x = np.floor(256 * np.array([v for _, v, _ in rows])).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for c in range(4):
        expected = (x - sums / n) @ axes[:, -1 - c] / np.sqrt(values[-1 - c])
        found = np.array([got[r[0], c + 1].whitened for r in rows])
        assert np.allclose(found * np.sign(found[0] * expected[0]), expected, atol=1e-8)
        assert abs(got[0, c + 1].explained / (values[-1 - c] / values.sum()) - 1) < 1e-9
    deviation = ((n * x.astype(object) - sums) ** 2).sum(axis=1)
    assert [got[r[0], 1].deviation for r in rows] == deviation.tolist()
    assert all(r.identity_error < 1e-9 for r in got.values())
    assert {i for i, _ in got} == {r[0] for r in rows} | {5000, 5001, None}
    assert whitening.whiten_vectors(spark, table.limit(0)).count() == 0


def test_whitening_stays_precise_when_dimensions_differ_by_orders():
    rng = np.random.default_rng(9)
    x = np.column_stack([np.ones(500, np.int64), rng.integers(0, 10**9, 500), rng.integers(0, 10**6, 500), rng.integers(0, 200, 500)])
    model = whitening.fit_axes(whitening.cross_products(x), None)
    w = model.project(model.centred(x[:, 1:]))
    assert w.shape[1] == 3 and np.abs(w.T @ w / 500 - np.eye(3)).max() < 1e-4


def test_permutation_reaches_every_place():
    for n in (1, 2, 3, 64, 65, 1000):
        assert sorted(mixing.permute(np.arange(n), np.full(n, n), np.full(n, 77, np.uint64))) == list(range(n))


def test_quotas_split_exactly():
    quotas = np.array([1000, 0, 17, 400])
    dealt = mixing.split_quotas(quotas, 13, np.random.default_rng(1))
    assert (dealt.sum(axis=0) == quotas).all() and np.ptp(dealt.sum(axis=1)) <= 1


def test_targets_pass_on_what_a_source_cannot_give():
    assert mixing.share_out(np.array([10, 100, 100]), np.array([5.0, 2, 1]), 315, 2).tolist() == [20, 196 + 2 / 3, 98 + 1 / 3]


def test_mix_meets_targets_and_writes_whole_pieces(spark, scratch, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 5)
    rows, docs = documents(spark)
    mixed = mixing.mix_sources(spark, docs, shard_words=60)
    found = mixed.collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((r[0], r[2]) for r in rows)
    given, sizes, targets = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert r.size == len((r.text or "").encode().split())
        seen = Counter((p.copy, w) for p in r.pieces for w in range(p.first_word, p.first_word + p.words))
        assert max(seen.values(), default=1) == 1 and all(c < 2 and w < r.size for c, w in seen)
        given[r.source] += len(seen)
        sizes[r.source] += r.size
        targets[r.source] = r.target
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    expected = mixing.share_out(np.array([sizes[s] for s in names]), np.resize([5.0, 2, 1], len(names)), 1.5 * sum(sizes.values()), 2)
    assert [given[s] for s in names] == np.rint(expected).tolist() and np.allclose([targets[s] for s in names], expected)
    again = mixing.mix_sources(spark, docs.repartition(7, "text"), shard_words=60)
    assert sorted(map(str, again.collect())) == sorted(map(str, found))

    mixing.write_mix(mixed, f"{scratch}/mix")
    written = spark.read.parquet(f"{scratch}/mix")
    assert written.agg(F.sum("words")).first()[0] == sum(given.values())
    assert written.where(F.regexp_count("text", F.lit(mixing.WORD)) != F.col("words")).count() == 0
    assert written.select("shard").distinct().count() > 1
    assert mixing.mix_sources(spark, docs.limit(0)).count() == 0


def test_mix_counts_words_of_the_documents_table(spark, scratch):
    rows, docs = documents(spark, 2)
    docs.write.parquet(f"{scratch}/documents.parquet")
    out = mixing.document_mix(spark, scratch).collect()
    assert len(out) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in out)
