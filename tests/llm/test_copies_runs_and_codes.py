"""Near copies, repeated runs and vector codes against brute force, on small tables made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from caddie.llm.minhash_dedup import min_max_values, near_duplicates
from caddie.llm.repeated_runs import run_digests, with_repeated_runs
from caddie.llm.shingles import shingle_sets
from caddie.llm.topk_search import quantised
from caddie.llm.vector_codes import decode_vectors, encode_vectors, learn_codebooks
from corpus_support import ODD_TEXTS, documents, edited_copies, sentence, word_groups, words


def test_near_duplicates_equal_brute_force(spark):
    texts = [*ODD_TEXTS, *edited_copies(random.Random(3), (4, 20, 30, 120))]
    docs = documents(spark, texts)
    got = near_duplicates(docs).collect()
    assert len(got) == len(texts) + 1
    want = {(i, size, group, i == group) for i, (size, group) in word_groups(texts, 3, 85).items()}
    assert {tuple(r) for r in got} == want
    assert near_duplicates(docs.limit(0)).count() == 0


def test_many_pages_of_one_template_stay_apart(spark):
    """All pages share more than half of their words, but no two are similar enough to be linked."""
    rng = random.Random(8)
    frame = sentence(rng, 60)
    texts = [f"{frame} {sentence(rng, 30)}" for _ in range(300)]
    assert near_duplicates(documents(spark, texts)).where("component_id <> doc_id").count() == 0


def test_both_ends_of_a_permutation_estimate_the_similarity():
    import pyarrow as pa

    rng = random.Random(4)
    base = sentence(rng, 400).split()
    other = [*base[:300], *sentence(rng, 100).split()]
    a, b = shingle_sets(pa.array([" ".join(base), " ".join(other)]), 3)
    similarity = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    for values in min_max_values([a, b], 2000):
        assert abs((values[0] == values[1]).mean() - similarity) < 0.05


def plain_runs(ws: list[str]) -> list[tuple[int, int, int]]:
    """All runs of at least twelve words, by comparing every word with those before it."""
    found = {}
    for p in range(1, len(ws) // 2 + 1):
        start = None
        for k in range(len(ws) - p + 1):
            if k < len(ws) - p and ws[k] == ws[k + p]:
                start = k if start is None else start
            elif start is not None:
                if k - start + p >= max(12, 2 * p):
                    found.setdefault((start, k - start + p), p)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def test_repeated_runs_equal_brute_force(spark):
    rng = random.Random(6)
    texts = [t for t in ODD_TEXTS if len(t or "") < 9000]
    for _ in range(150):
        ws = [rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.randint(0, 90))]
        at, period = rng.randint(0, 40), rng.randint(1, 12)
        for i in range(at + period, min(at + 6 * period, len(ws))):
            ws[i] = ws[i - period]
        texts.append(" ".join(ws))
    docs = documents(spark, texts)
    found = with_repeated_runs(docs)
    rows = found.collect()
    assert len(rows) == len(texts) + 1 and found.columns == [*docs.columns, "repetition"]
    for r in rows:
        ws = words(r.text)
        runs = plain_runs(ws)
        assert [(x.start, x.length, x.period) for x in r.repetition.runs] == sorted(runs, key=lambda x: (x[0], x[2]))
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert r.repetition.collapsed == " ".join(w for i, w in enumerate(ws) if i not in dropped)
    for r in run_digests(found).collect():
        runs = plain_runs(words(texts[r.doc_id]))
        best = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
    assert with_repeated_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [32, 21])
def test_vector_codes_equal_plain_search(spark, size):
    rng = random.Random(7)
    vectors = [[rng.gauss(0, 0.2) for _ in range(size)] for _ in range(400)]
    vectors[9] = vectors[8]
    odd = [(900, None), (901, [None] * size), (902, [float("nan")] * size), (None, vectors[0]), (903, []), (904, [1.0])]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<float>").selectExpr("*", "'x' AS code")
    whole = quantised(table, "vec_id", "embedding", 256, keep=("code",))
    known = {r.vec_id: np.array(r.vector) for r in whole.collect() if len(r.vector) == size}
    matrix = np.stack([known[i] for i in range(400)])
    books = np.array_split(matrix[:20], 4, axis=1)
    parts = np.array_split(matrix, 4, axis=1)
    for turn in range(3):
        distance = [np.square(p[:, None] - b).sum(axis=2) for p, b in zip(parts, books, strict=True)]
        chosen = [d.argmin(axis=1) for d in distance]
        if turn < 2:
            books = [
                np.stack([p[c == e].sum(axis=0) // (c == e).sum() if (c == e).any() else b[e] for e in range(20)])
                for p, b, c in zip(parts, books, chosen, strict=True)
            ]
    learned = learn_codebooks(whole, parts=4, entries=20)
    assert all((a == b).all() for a, b in zip(learned, books, strict=True))
    codes = encode_vectors(whole, learned)
    got = {r.vec_id: r for r in decode_vectors(codes, learned).collect()}
    assert sorted(got) == list(range(400))
    for i, r in got.items():
        assert r.code == "".join(f"{c[i]:02x}" for c in chosen)
        assert r.error == sum(d[i].min() for d in distance)
        assert r.vector == [x for b, c in zip(books, chosen, strict=True) for x in b[c[i]]]
    assert learn_codebooks(whole.limit(0)) == [] and encode_vectors(whole.limit(0), []).count() == 0
