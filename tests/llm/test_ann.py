import numpy as np
import pytest

from tidewater.llm import ann


def brute(rows, queries, k):
    ids, points = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    out = {}
    for q in queries:
        distances = np.sqrt(((points - points[list(ids).index(q)]) ** 2).sum(1))
        out[q] = [(int(ids[i]), distances[i]) for i in np.lexsort((ids, distances)) if ids[i] != q][:k]
    return out


def points(count, size=10, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, size)) * 2
    rows = (centres[rng.integers(12, size=count)] + rng.normal(size=(count, size)) * 0.5).astype(np.float32).astype(float)
    rows[count // 2:count // 2 + count // 4] = rows[0]  # a quarter of the rows are one vector
    return [(i, row.tolist()) for i, row in enumerate(rows)]


def test_all_cells_give_the_exact_answer(spark, monkeypatch):
    monkeypatch.setattr(ann, "TILE_ROWS", 50)
    monkeypatch.setattr(ann, "TILE_QUERIES", 7)
    rows = points(600)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for row in ann.nearest_vectors(frame, frame.where("vec_id % 20 = 0"), share=1.0).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    want = brute(rows, range(0, 600, 20), 10)
    assert {q: [i for i, _ in own] for q, own in found.items()} == {q: [i for i, _ in own] for q, own in want.items()}
    assert all(a[1] == pytest.approx(b[1], abs=1e-12) for q in want for a, b in zip(found[q], want[q]))


def test_recall_with_few_cells(spark):
    rows = points(3000, seed=4)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = ann.nearest_vectors(frame, frame.where("vec_id % 50 = 0"), share=0.3).collect()
    want = brute(rows, range(0, 3000, 50), 10)
    limit = {q: own[-1][1] + 1e-9 for q, own in want.items()}
    assert sum(row.score <= limit[row.query_id] for row in found) >= 0.9 * 10 * len(want)


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [0.0, 0.0]), (1, None), (2, [1.0, None]), (3, [1.0, float("nan")]), (4, [float("inf"), 1.0]), (5, [1.0]), (None, [1.0, 1.0]),
            (100, [1.0, 2.0]), (101, [1.0, 2.0]), (102, [4.0, 6.0])]
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    got = sorted(map(tuple, ann.nearest_vectors(frame, frame.where("vec_id % 100 = 0")).collect()))
    assert got == [(100, 1, 101, 0.0), (100, 2, 102, 5.0)]
    assert ann.nearest_vectors(frame.limit(0), frame).count() == 0


def test_cells_come_in_order_of_summed_distance():
    rng = np.random.default_rng(2)
    left, right, counts = rng.random(6), rng.random(5), rng.integers(0, 4, 30)
    sums = (left[:, None] + right).ravel()
    want = [cell for cell in np.argsort(sums) if counts[cell]]
    assert ann.nearest_cells(left, right, counts, np.inf).tolist() == want
    some = ann.nearest_cells(left, right, counts, 10)
    assert counts[some].sum() >= 10 > counts[some[:-1]].sum()
