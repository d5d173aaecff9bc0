"""Vector codes against a plain Lloyd iteration."""

import numpy as np
import pytest

from tidemark.llm import codes

VECTORS = "vec_id long, embedding array<float>, label int, code string, error string"


def plain(x, parts, entries, rounds):
    """Every point compared with every entry, in id order."""
    books, own = [], []
    for p in np.split(x, parts, axis=1):
        book = p[:entries].copy()
        for step in range(rounds + 1):
            away = ((p[:, None] - book[None]) ** 2).sum(2)
            near = away.argmin(1)
            if step < rounds:
                book = np.array([p[near == e].sum(0) // max(1, (near == e).sum()) if (near == e).any() else b for e, b in enumerate(book)])
        books.append(book)
        own.append((near, away.min(1)))
    return ["".join(f"{n[i]:02x}" for n, _ in own) for i in range(len(x))], sum(e for _, e in own), np.stack(books)


@pytest.mark.parametrize("spacing", [1, 40])
def test_tree_search_equals_brute_force(spacing):
    rng = np.random.default_rng(spacing)
    for rows, entries in ((1, 1), (3, 2), (700, 16), (65, 5), (900, 16)):
        x = rng.integers(-3, 4, (rows, 4)) * spacing + rng.integers(0, 2, (rows, 4))
        book = np.concatenate([x[:entries], x[:1]])  # the last entry repeats the first
        own = np.full(rows, -1)
        sums, counts = codes.nearest(codes.Tree.build(x, 8), book, own)
        want = ((x[:, None] - book[None]) ** 2).sum(2).argmin(1)
        assert own.tolist() == want.tolist()
        assert counts.tolist() == np.bincount(want, minlength=len(book)).tolist()
        assert sums.tolist() == [x[want == e].sum(0).tolist() for e in range(len(book))]


def test_codes_equal_plain_lloyd(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(12, 16))[rng.integers(0, 12, 900)] + rng.normal(size=(900, 16)) * 0.1).astype(np.float32)
    x[300:600] = x[7]  # a third are copies
    rows = [(i, v.tolist(), i % 3 or None, "mine", None) for i, v in enumerate(x)]
    odd = [(-1, None, 1), (-2, [float("nan")] * 16, 1), (-3, [None] + [0.0] * 15, 1), (-4, [], 1), (-5, [1.0, 2.0], 1), (-6, [float("inf")] * 16, 1)]
    table = spark.createDataFrame(rows + [(*r, None, None) for r in odd], VECTORS).repartition(3)
    found, books = codes.compress_vectors(table, rounds=4, block=200, leaf=8)
    want, error, want_books = plain(np.floor(x.astype(float) * 4096).astype(np.int64), 8, 16, 4)
    got = sorted(found.collect(), key=lambda r: r["vec_id"])
    assert [r["vec_id"] for r in got] == list(range(900))
    assert [r["code"] for r in got] == want and [r["error"] for r in got] == error.tolist()
    assert np.array_equal(books, want_books)
    assert [r["label"] for r in got] == [r[2] for r in rows]


def test_few_repeated_and_no_vectors(spark):
    rows = [(5, [0.5, 0.25, 1.0], 1, None, None), (5, [0.5, 0.25, 1.0], 1, None, None), (None, [0.0, 0.0, 0.0], None, None, None)]
    found, books = codes.compress_vectors(spark.createDataFrame(rows, VECTORS), parts=2)
    assert sorted((r["vec_id"] or 0, r["code"], r["error"]) for r in found.collect()) == [(0, "0202", 0), (5, "0000", 0), (5, "0000", 0)]
    assert books[:, 0].tolist() == [[2048, 1024], [4096, 0]]
    found, books = codes.compress_vectors(spark.createDataFrame(rows, VECTORS).limit(0))
    assert found.collect() == [] and books.size == 0
    with pytest.raises(Exception, match="too large"):
        codes.compress_vectors(spark.createDataFrame([(1, [1e30] * 8, 1, None, None)], VECTORS))
