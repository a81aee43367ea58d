"""Compressed vectors against k-means by plain loops, on small vectors made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from cratedig.llm import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def by_loops(vectors, parts, size, rounds):
    """Codes, errors and codebooks of ``{id: vector}``, each distance evaluated."""
    whole = {k: [math.floor(4096 * x) for x in v] for k, v in sorted(vectors.items())}
    length = len(next(iter(whole.values()))) // parts
    cut = {k: [tuple(v[n * length:(n + 1) * length]) for n in range(parts)] for k, v in whole.items()}
    books = [[cut[k][n] for k in list(cut)[:size]] for n in range(parts)]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry, strict=True)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for n, book in enumerate(books):
            own = [[] for _ in book]
            for v in cut.values():
                own[nearest(v[n], book)[1]].append(v[n])
            books[n] = [tuple(sum(x) // len(g) for x in zip(*g, strict=True)) if g else book[k] for k, g in enumerate(own)]
    found = {k: [nearest(v[n], books[n]) for n in range(parts)] for k, v in cut.items()}
    return {k: (bytes(n for _, n in f), sum(d for d, _ in f)) for k, f in found.items()}, books


@pytest.mark.parametrize(("parts", "size", "count"), [(8, 16, 300), (2, 5, 40), (4, 16, 7), (1, 1, 3)])
def test_codes_equal_plain_loops(spark, scratch, parts, size, count):
    rng = random.Random(count)
    # Few different values, so that many distances tie.
    vectors = {k * 3 + 1: [float(np.float32(rng.choice([-1, -0.3, 0, 0.1, 0.5]) + rng.choice([0, 1e-4]))) for _ in range(16)] for k in range(count)}
    rows = [(k, v, 1, "c") for k, v in vectors.items()]
    rng.shuffle(rows)
    codes, books = vector_codes.compress(spark.createDataFrame(rows, VECTORS).repartition(5), f"{scratch}/c", parts=parts, size=size, rounds=4)
    want, want_books = by_loops(vectors, parts, size, 4)
    assert {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()} == want
    assert [[tuple(e) for e in b] for b in books.tolist()] == want_books


def test_odd_vectors_have_a_defined_result(spark, scratch):
    whole = [0.5, -0.25, 1.0, 2.0]
    rows = [
        (1, whole, None, "x"), (1, whole, None, "x"), (None, [0.0] * 4, 2, None), (2, None, 1, "x"), (3, [0.5, None, 1.0, 1.0], 1, "x"),
        (4, [0.5, float("nan"), 1.0, 1.0], 1, "x"), (5, [float("-inf")] * 4, 1, "x"), (6, [1.0] * 6, 1, "x"), (7, [], 1, "x"),
    ]
    frame = spark.createDataFrame(rows, VECTORS)
    codes, books = vector_codes.compress(frame, f"{scratch}/c", parts=2)
    assert codes.columns == ["vec_id", "label", "code", "error"] and books.shape == (2, 3, 2)
    assert Counter((r.vec_id, r.error) for r in codes.collect()) == {(1, 0): 2, (None, 0): 1, (6, None): 1, (7, None): 1}
    codes, books = vector_codes.compress(frame.limit(0), f"{scratch}/d")
    assert codes.count() == 0 and books.size == 0 and codes.columns == ["vec_id", "label", "code", "error"]
    with pytest.raises(Exception, match="beyond"):
        vector_codes.compress(spark.createDataFrame([(1, [1e9, 0.0], 1, "x")], VECTORS), f"{scratch}/e", parts=1)
