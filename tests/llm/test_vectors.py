"""Vector codes and clusters against plain restatements, over small made-up vectors and the test tables."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import pytest

from marketlens.llm import centroids, vector_codes
from marketlens.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<float>, label int, code string, cluster string"


def whole(rows, scale):
    """Rows with finite vectors, as whole numbers."""
    return [(r.vec_id, [math.floor(scale * x) for x in r.embedding], r.label) for r in rows if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]


def gap(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def nearest(vector, points):
    return min((gap(vector, p), n) for n, p in enumerate(points))


def floor_mean(vectors):
    return [sum(c) // len(vectors) for c in zip(*vectors, strict=True)]


def joined(numbers):
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def plain_codes(rows, parts, entries, rounds):
    if not rows:
        return []
    width = len(rows[0][1]) // parts
    starts = {}
    for i, v, _ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1])):
        starts.setdefault(i, v)
    books = [[v[p * width : (p + 1) * width] for v in list(starts.values())[:entries]] for p in range(parts)]
    for at in range(rounds + 1):
        found = [[nearest(v[p * width : (p + 1) * width], books[p]) for p in range(parts)] for _, v, _ in rows]
        if at == rounds:
            break
        for p in range(parts):
            mine = defaultdict(list)
            for (_, v, _), f in zip(rows, found, strict=True):
                mine[f[p][1]].append(v[p * width : (p + 1) * width])
            for entry, some in mine.items():
                books[p][entry] = floor_mean(some)
    by_label = defaultdict(int)
    for (_, _, label), f in zip(rows, found, strict=True):
        by_label[label] += sum(d for d, _ in f)
    name = joined(x for book in books for entry in book for x in entry)
    return [(i, label, "".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f), by_label[label], name) for (i, _, label), f in zip(rows, found, strict=True)]


def plain_clusters(rows, k, rounds):
    if not rows:
        return []
    starts = {}
    for i, v, _ in sorted(rows, key=lambda r: r[1]):
        starts.setdefault(hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest(), v)
    points = [starts[h] for h in sorted(starts)[:k]]
    for at in range(rounds + 1):
        found = [nearest(v, points) for _, v, _ in rows]
        if at < rounds:
            for c in {c for _, c in found}:
                points[c] = floor_mean([v for (_, v, _), (_, mine) in zip(rows, found, strict=True) if mine == c])
    of = [sum(d for d, c in found if c == n) for n in range(len(points))]
    return [(i, c, d, of[c], sum(of), joined(points[c])) for (i, _, _), (d, c) in zip(rows, found, strict=True)]


def same(found, expected):
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


@pytest.fixture(scope="module")
def odd(spark):
    """Ties, repeated rows and ids, null ids and labels, and vectors that take no part."""
    nan, inf = float("nan"), float("inf")
    vectors = [[0.1 * ((i * k) % 7) - 0.3 for k in range(1, 9)] for i in range(40)]
    rows = [(i % 30, v, i % 3 or None, "x", "y") for i, v in enumerate(vectors)]
    rows += [(None, vectors[3], 1, "x", "y"), rows[5], rows[5], (50, None, 1, "x", "y"), (51, [nan] * 8, 1, "x", "y")]
    rows += [(52, [inf] + [0.0] * 7, 1, "x", "y"), (53, [None] + [0.0] * 7, 1, "x", "y"), (54, [-5.0] * 8, 2, "x", "y")]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize(("parts", "entries", "rounds"), [(4, 6, 2), (8, 64, 1), (1, 1, 0)])
def test_codes_of_odd_vectors(odd, parts, entries, rounds):
    same(vector_codes.compressed(odd, parts, entries, rounds), plain_codes(whole(odd.collect(), 256), parts, entries, rounds))


@pytest.mark.parametrize(("k", "rounds"), [(5, 3), (1, 1), (64, 2)])
def test_clusters_of_odd_vectors(odd, k, rounds):
    same(centroids.clustered(odd, k, rounds, dimensions=8), plain_clusters(whole(odd.collect(), 64), k, rounds))


def test_all_vectors_of_the_tables(spark, sf001):
    rows = read_table(spark, sf001, "embeddings").collect()
    same(vector_codes.vector_codes_job(spark, sf001), plain_codes(whole(rows, 256), 16, 64, 2))
    same(centroids.vector_clusters_job(spark, sf001), plain_clusters(whole(rows, 64), 16, 3))


def test_no_vectors(spark, odd):
    for none in (odd.where("false"), odd.where("embedding is null")):
        assert vector_codes.compressed(none).columns[:4] == ["vec_id", "label", "code", "error"]
        assert vector_codes.compressed(none).count() == 0
        assert centroids.clustered(none, dimensions=8).count() == 0
    assert centroids.clustered(odd).count() == 0  # none has 64 components


def test_only_vectors_that_may_move_are_looked_at_again(spark, monkeypatch):
    """Two far groups: their members stay where they are without another look."""
    looked = []
    real = centroids._looked_at

    def spy(rows, *args):
        looked.append(rows.count())
        return real(rows, *args)

    monkeypatch.setattr(centroids, "_looked_at", spy)
    vectors = spark.createDataFrame([(i, [i % 2 * 100.0 + i % 10 / 10, 0.0]) for i in range(200)], "vec_id long, embedding array<double>")
    same(centroids.clustered(vectors, 2, 4, dimensions=2), plain_clusters([(r.vec_id, [math.floor(64 * x) for x in r.embedding], None) for r in vectors.collect()], 2, 4))
    assert looked[0] == 200 and looked[-1] == 0


def test_vectors_that_cannot_be_exact_end_the_job(spark):
    huge = spark.createDataFrame([(1, [1e30] * 16, 1)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(Exception, match="too large"):
        vector_codes.compressed(huge)
    mixed = spark.createDataFrame([(1, [1.0] * 16, 1), (2, [1.0] * 32, 1)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(Exception, match="expected vectors of 16"):
        vector_codes.compressed(mixed)
