"""Periodic runs, whitening and fingerprint trees on small invented rows, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from test_corpus import no_docs, odd_docs, prose
from tidemark.llm import fingerprint_trees, periodic_runs, queries, whitening


def runs_by_definition(words: list[str], shortest: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            part = words[start:start + length]
            if end > start and length >= max(shortest, 2 * period) and \
                    all(part[p:] != part[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random) -> list[str]:
    words: list[str] = []
    size = rng.randint(0, 70)
    while len(words) < size:
        if words and rng.random() < 0.5:
            words += words[-rng.randint(1, 15):] * rng.randint(1, 3)
        else:
            words += rng.choices("abcdefgh"[:rng.choice([1, 2, 3, 8])], k=rng.randint(1, 8))
    return words


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_runs_match_their_definition(shortest):
    rng = random.Random(shortest)
    for _ in range(1500):
        words = repetitive(rng)
        assert periodic_runs.text_runs([w.encode() for w in words], shortest) == \
            runs_by_definition(words, shortest), words


def test_runs_of_a_table_and_texts_without_them(spark):
    rng = random.Random(4)
    verse = prose(rng, 8)
    text = f"{prose(rng, 300)}\t{verse}  {verse}\n{verse} {prose(rng, 20)}"
    docs = spark.createDataFrame([(1, text, 0)], "doc_id long, body string, runs int")
    found = periodic_runs.find_runs(docs, ["doc_id"], "body").first()
    assert [tuple(r) for r in found.runs] == [(300, 24, 8)] and found.n_words == 344
    words = text.split()
    assert found.collapsed == " ".join(words[:308] + words[324:])
    odd = {r.doc_id: r for r in periodic_runs.find_runs(odd_docs(spark), ["doc_id"]).collect() if r.doc_id}
    assert [(len(odd[i].runs), odd[i].collapsed) for i in (2, 3, 4, 7)] == [(0, ""), (0, ""), (0, ""), (0, "é")]
    assert [tuple(r) for r in odd[6].runs] == [(0, 30_000, 1)] and odd[6].collapsed == "word"
    assert periodic_runs.find_runs(no_docs(spark), ["doc_id"]).count() == 0


def test_repetition_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 6 + "x " + "c d e " * 4), (2, None)], "doc_id long, text string")
    first, second = queries.repetition_report(docs).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 2, 0, 12, 2, 6000) and tuple(second)[:6] == (2, 0, None, None, None, None)


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>, n int, copies int")


@pytest.mark.parametrize("weighted", [False, True])
def test_whitening_matches_numpy(spark, weighted):
    rng = np.random.default_rng(3)
    base = (rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5)) * 40).astype(int) + 1_000_000
    picks = np.concatenate([np.arange(60), np.zeros(40, int)])        # one vector is 41 rows
    rows = vectors(spark, [(i, base[k].tolist(), 1, 1) for i, k in enumerate(picks)])
    white, fit, error = whitening.whiten(rows, ["vec_id"], components=3, weighted=weighted)
    fitted = base[picks] if weighted else base
    centred = fitted - fitted.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fitted))
    want = (base[picks] - fitted.mean(axis=0)) @ directions[:, :1:-1] / np.sqrt(values[:1:-1])
    got = {r.vec_id: r for r in white.collect()}
    found = np.array([got[i].whitened for i in range(100)])
    assert np.allclose(found * np.sign(found[0] * want[0]), want, atol=1e-8) and error < 1e-10
    assert fit.n == len(fitted) and np.isclose(fit.total, values.sum())
    exact = ((len(fitted) * base[picks] - fitted.sum(axis=0)) ** 2).sum(axis=1)
    assert [got[i].deviation for i in range(100)] == exact.tolist()


def test_whitening_of_odd_rows(spark):
    rows = [(1, [1, 5], 1, 1), (None, [2, 5], 1, 1), (3, [3, 5], None, 1), (3, [3, 5], 1, 1), (4, None, 1, 1),
            (5, [], 1, 1), (6, [1, None], 1, 1), (7, [1, 2, 3], 1, 1)]
    white, fit, error = whitening.whiten(vectors(spark, rows), ["vec_id"])
    assert sorted(r.vec_id or 0 for r in white.collect()) == [0, 1, 3, 3]
    assert (fit.n, len(fit.variances), round(error, 9)) == (3, 1, 0)    # the second entry never varies
    same, fit, _ = whitening.whiten(vectors(spark, [(1, [4, 4], 1, 1), (2, [4, 4], 1, 1)]), ["vec_id"])
    assert [r.whitened for r in same.collect()] == [[], []] and fit.n == 1
    far = [(1, [2**40, 0], 1, 1), (2, [-2**40, 1], 1, 1)]
    assert [r.deviation for r in whitening.whiten(vectors(spark, far), ["vec_id"])[0].collect()] == [None, None]
    none, fit, _ = whitening.whiten(vectors(spark, []), ["vec_id"])
    assert none.count() == 0 and fit is None


def test_embeddings_that_are_not_finite_are_left_out(spark, tmp_path):
    rows = [(1, [0.5, 0.25]), (2, [0.5, float("nan")]), (3, [float("inf"), 0.0]), (4, [None, 0.0]), (5, None),
            (6, [-0.5, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert {(r.vec_id, r.component, r.n) for r in queries.whitened_embeddings(spark, str(tmp_path)).collect()} == \
        {(1, 1, 2), (6, 1, 2)}


def fingerprint_by_definition(text: str) -> int:
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(len(words) - 3, 1))]
    return sum(1 << b for b in range(64) if words and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_spark_and_their_definition(spark):
    rng = random.Random(8)
    for text in ["", " \n", "One", "é Ü b", *(prose(rng, rng.randint(1, 90)) for _ in range(50))]:
        assert fingerprint_trees.fingerprint(text) == fingerprint_by_definition(text)
    text = "Größe of four words"
    in_spark = spark.sql(f"select xxhash64('{text.lower()}')").first()[0]
    assert fingerprint_trees.fingerprint(text) == in_spark % 2**64


def chains(values: np.ndarray, radius: int) -> np.ndarray:
    """The smallest value that steps of at most ``radius`` bits reach from each."""
    near = [np.flatnonzero(np.bitwise_count(values ^ v) <= radius) for v in values]
    own = values.view(np.int64).copy()
    while True:
        new = np.array([own[n].min() for n in near])
        if (new == own).all():
            return own
        own = new


@pytest.mark.parametrize("shard, part", [(fingerprint_trees.SHARD, fingerprint_trees.PART), (8, 50)])
def test_links_connect_all_fingerprints_within_the_radius(spark, monkeypatch, shard, part):
    """Also with small shards, of which some are searched in parts."""
    monkeypatch.setattr(fingerprint_trees, "SHARD", shard)
    monkeypatch.setattr(fingerprint_trees, "PART", part)
    rng = np.random.default_rng(6)
    values = list(rng.integers(0, 2**64, 300, dtype=np.uint64))
    while len(values) < 1500:            # families, by flips of up to five bits
        flips = rng.choice(64, rng.integers(1, 6), replace=False).astype(np.uint64)
        values.append(values[rng.integers(len(values))] ^ np.bitwise_or.reduce(np.uint64(1) << flips))
    values = np.unique(np.array(values, np.uint64))
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = [(r.a, r.b) for r in fingerprint_trees.near_fingerprints(frame).collect()]
    assert all((a ^ b).bit_count() <= 4 or ((a ^ b) % 2**64).bit_count() <= 4 for a, b in links)
    group = {int(v): int(v) for v in values.view(np.int64)}

    def top(v):
        while group[v] != v:
            v = group[v]
        return v
    for a, b in links:
        low, high = sorted((top(a), top(b)))
        group[high] = low
    assert [top(int(v)) for v in values.view(np.int64)] == chains(values, 4).tolist()


def test_fingerprint_duplicates_of_odd_rows(spark):
    found = fingerprint_trees.near_duplicates(odd_docs(spark), ["doc_id"]).collect()
    assert len(found) == 10
    own = {r.doc_id: (r.fingerprint, r.component_id) for r in found if r.doc_id}
    assert [own[i] for i in (2, 3, 4)] == [(0, 2)] * 3 and own[1][1] == 1
    assert sorted(r.component_id for r in found if r.doc_id is None) == [1, 2]
    assert fingerprint_trees.near_duplicates(no_docs(spark), ["doc_id"]).count() == 0
