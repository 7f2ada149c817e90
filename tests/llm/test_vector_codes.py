"""Vector codes against plain k-means over all points."""

from __future__ import annotations

import numpy as np
import pytest

from cuenca.llm import vector_codes
from cuenca.llm.vector_codes import assign, compress_vectors, grow_balls, with_label_error


def plain(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    whole = np.floor(np.array(vectors) * 1024).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.array_split(whole, parts, axis=1):
        book = part[:entries].copy()

        def nearest():
            return ((part[:, None] - book) ** 2).sum(2).argmin(1)

        for _ in range(rounds):
            own = nearest()
            for entry in np.unique(own):
                book[entry] = part[own == entry].sum(0) // (own == entry).sum()
        codes.append(nearest())
        errors = errors + ((part - book[codes[-1]]) ** 2).sum(1)
        books.append(book)
    return np.stack(codes, 1), errors, books


def clumps(seed, count=900, width=12):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 1, (30, width))
    points = centres[rng.integers(0, 30, count)] + rng.normal(0, 0.05, (count, width))
    points[100:400] = points[100]  # a large group of copies
    points[5] = points[3]
    return points.astype(np.float32).astype(float)


@pytest.mark.parametrize("width,parts,entries", [(12, 4, 40), (10, 4, 3)])
def test_equals_plain_k_means(spark, monkeypatch, width, parts, entries):
    monkeypatch.setattr(vector_codes, "BLOCK", 150)
    points = clumps(1, width=width)
    odd = [(-1, None, 1, "z"), (-2, [None] * width, 1, "z"), (-3, [float("inf")] * width, 1, "z"), (-4, [0.0], 1, "z")]
    rows = [(i, p.tolist(), None if i % 7 == 0 else i % 3, "z") for i, p in enumerate(points)]
    vectors = spark.createDataFrame(odd + rows, "vec_id bigint, embedding array<double>, label int, error string").repartition(3)
    codes, books = compress_vectors(vectors, parts, entries)
    found = with_label_error(codes).toPandas().sort_values("vec_id")
    code, error, expected = plain(points, parts, entries, 4)
    assert found["vec_id"].tolist() == list(range(len(points)))
    assert all((a == b).all() for a, b in zip(books, expected))
    assert np.array_equal(np.array(found["code"].tolist()), code)
    assert np.array_equal(found["error"], error)
    labels = np.array([-1 if i % 7 == 0 else i % 3 for i in range(len(points))])
    assert found["label_error"].tolist() == [error[labels == own].sum() for own in labels]


def test_trees_hold_every_point_and_skip_most_comparisons():
    points = np.floor(clumps(3, 2_000) * 1024)
    tree = grow_balls(points)
    assert sorted(tree.order) == list(range(2_000))
    for ball, (begin, end) in enumerate(zip(tree.begin, tree.end)):
        own = points[tree.order[begin:end]]
        assert np.array_equal(tree.sums[ball], own.sum(0))
        assert np.sqrt(((own - own.mean(0)) ** 2).sum(1)).max() <= tree.radii[ball] + 1e-6
    entries = points[:50]
    count, total, chosen = assign(tree, points, entries, each=True)
    assert np.array_equal(chosen, ((points[:, None] - entries) ** 2).sum(2).argmin(1))
    assert np.array_equal(count, np.bincount(chosen, minlength=50)) and np.array_equal(total.sum(0), points.sum(0))


def test_odd_tables(spark):
    schema = "vec_id bigint, embedding array<float>"
    codes, books = compress_vectors(spark.createDataFrame([], schema))
    assert with_label_error(codes).count() == 0 and books == []
    line = [(i, [2.0 ** (i % 40), 0.0, 1e30, -1e30]) for i in range(300)] + [(None, [1.0] * 4), (7, [1.0] * 4)]
    codes, _ = compress_vectors(spark.createDataFrame(line, schema))
    assert codes.count() == 302
