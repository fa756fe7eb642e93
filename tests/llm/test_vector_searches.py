"""Vector searches against loops over all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from detectable.llm import hard_negatives, topk_search
from detectable.llm.vectors import integer_vectors


def odd_rows():
    """Random vectors, equal and nearly equal ones, and rows that take no part."""
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(10)], i % 3) for i in range(300)]
    rows += [(i, [0.5, -0.25] * 5, i % 4) for i in range(300, 420)]
    rows += [(i, [0.5 + rng.gauss(0, 0.01), -0.25] * 5, i % 4) for i in range(420, 470)]
    rows += [(400, [0.5, -0.25] * 5, 0), (500, None, 1), (None, [1.0] * 10, 1), (600, [float("nan")] * 10, 1)]
    return rows + [(700, [None] + [1.0] * 9, 1), (800, [float("inf")] * 10, 1), (850, [0.1] * 10, None), (900, [0.5], 1), (950, [], 1)]


def whole_vectors(rows, scale):
    """By id, the floor of each scaled component as a 32-bit number read as a double."""
    usable = [r for r in rows if r[0] is not None and r[1] is not None and all(v is not None and math.isfinite(v) for v in r[1])]
    return {i: [math.floor(scale * float(np.float32(v))) for v in x] for i, x, _ in usable}


def frame(spark, rows):
    return spark.createDataFrame([(*r, -1) for r in rows], "vec_id long, embedding array<float>, label int, rank int")


@pytest.mark.parametrize("blocks", [(1024, 4096), (3, 40)])
def test_nearest_vectors_are_exact(spark, monkeypatch, blocks):
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(topk_search, "ROW_BLOCK", blocks[1])
    x = whole_vectors(odd_rows(), 1024)
    vectors = integer_vectors(frame(spark, odd_rows()))
    assert {r.vec_id: r.x for r in vectors.collect()} == x
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk_search.nearest(vectors.where("vec_id % 20 = 0"), vectors).collect()}
    expected = {}
    for q in [i for i in x if i % 20 == 0]:
        best = sorted((-sum(a * b for a, b in zip(x[q], x[v])), v) for v in x if v != q and len(x[v]) == len(x[q]))[:10]
        expected |= {(q, i + 1): (v, -s) for i, (s, v) in enumerate(best)}
    assert got == expected


def test_nearest_among_few(spark):
    few = integer_vectors(spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 1.0]), (2, [-1.0, 0.0]), (3, [1.0])], "vec_id long, embedding array<float>"))
    got = topk_search.nearest(few, few).collect()
    assert sorted((r.query_id, r.vec_id) for r in got) == [(a, b) for a in range(3) for b in range(3) if a != b]
    assert topk_search.nearest(few.limit(0), few).count() == topk_search.nearest(few, few.limit(0)).count() == 0


def test_cover_tree_holds_all_rows_within_its_radii():
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.integers(-50, 50, (200, 6)), np.tile(rng.integers(-50, 50, 6), (5, 1)), rng.integers(0, 2, (60, 6))])
    tree = hard_negatives.build_tree(np.arange(len(x)), np.zeros(len(x)), x)
    assert sorted(tree.vec_id) == list(range(len(x))) and (x[tree.vec_id] == tree.x).all()
    squares = (tree.x**2).sum(1)
    longer = np.column_stack([tree.x, np.sqrt(squares.max() - squares)])
    below = {}
    for i in range(len(x) - 1, -1, -1):
        children = range(tree.first_child[i], tree.first_child[i + 1])
        assert all(c > i for c in children)
        below[i] = [i, *(j for c in children for j in below[c])]
        assert np.linalg.norm(longer[below[i]] - longer[i], axis=1).max() <= tree.radius[i] + 1e-3
    assert len(below[0]) == len(x)


def plain_hard_negatives(rows, scale=256):
    label = {i: (k + 1) % 10 if i % 7 == 0 else k for i, _, k in sorted((r for r in rows if r[0] is not None and r[2] is not None), reverse=True, key=lambda r: r[0])}
    x = {i: v for i, v in whole_vectors(rows, scale).items() if i in label}
    out = set()
    for a in [i for i in x if i % 50 == 0]:
        scores = sorted((-sum(p * q for p, q in zip(x[a], x[i])), i) for i in x if i != a and len(x[i]) == len(x[a]))
        for positive, p in [(-s, i) for s, i in scores if label[i] == label[a]][:5]:
            fit = [(-s, i) for s, i in scores if label[i] != label[a] and 50 * positive <= 100 * -s <= 95 * positive][:3]
            out |= {(a, p, rank, i, positive, s) for rank, (s, i) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("sizes", [(2048, 4, 1024), (32, 2, 3)])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, tmp_path, sizes):
    for name, value in zip(("TREE_ROWS", "TREES", "ANCHORS"), sizes):
        monkeypatch.setattr(hard_negatives, name, value)
    frame(spark, odd_rows()).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = [tuple(r) for r in hard_negatives.hard_negative_report(spark, str(tmp_path)).collect()]
    assert len(got) == len(set(got)) > 50 and set(got) == plain_hard_negatives(odd_rows())


def test_hard_negatives_of_given_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
        assert {tuple(r) for r in hard_negatives.hard_negative_report(spark, folder).collect()} == plain_hard_negatives(rows)


def test_hard_negatives_of_empty_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, label long, x array<long>")
    one = spark.createDataFrame([(1, 1, [1, 2]), (2, 2, [1, 2])], empty.schema)
    assert hard_negatives.hard_negatives(empty, one).count() == hard_negatives.hard_negatives(one, empty).count() == hard_negatives.hard_negatives(one, one).count() == 0
