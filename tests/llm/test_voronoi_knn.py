import numpy as np
import pytest

from marketframe.llm import voronoi_knn as V

SCHEMA = "vec_id long, v array<long>, rank int"


def plain(queries, rows, k):
    """Best rows of each query by comparing it with all of them."""
    out = {}
    for q, a in queries.items():
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q)
        out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def answers(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("per_task", [(2048, 65536), (5, 60)])
def test_equals_a_full_comparison(spark, per_task):
    rng = np.random.default_rng(8)
    centres = rng.integers(-900, 900, (6, 12))
    rows = [(i, (centres[i % 6] // (1 + i % 3) + rng.integers(-40, 40, 12)).tolist()) for i in range(500)]
    rows += [(600 + i, rows[3][1]) for i in range(90)] + [(700, [5, 5]), (701, []), (702, [0] * 12), (10, rows[10][1])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    queries = dict(r for r in rows if r[0] % 10 == 0)
    got = answers(V.top_products(frame.where("vec_id % 10 = 0"), frame, 7, per_task))
    assert got == plain(queries, rows, 7)


def test_groups_far_apart_are_not_compared(spark):
    rng = np.random.default_rng(3)
    centres = np.eye(8, dtype=int) * 5000
    rows = [(i, (centres[i % 8] + rng.integers(-9, 9, 8)).tolist()) for i in range(800)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    got = answers(V.top_products(frame.where("vec_id < 320"), frame, 3, (10, 100)))
    assert got == plain(dict(rows[:320]), rows, 3)
    data = V.dealt(frame, centres.astype(float))
    held = V.summary(data, 8)
    assert held[0].tolist() == [100] * 8
    floors, near = V.reach(centres.astype(float), held, held, V.leading(data, 4), 3)
    assert near.tolist() == np.eye(8, dtype=bool).tolist() and (floors > 20_000_000).all()


def test_groups_far_apart_get_few_rows(spark):
    rows = [(i, [1000 * (i % 2 * 2 - 1), i % 7]) for i in range(400)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    got = answers(V.top_products(frame.where("vec_id < 40"), frame, 3, (10, 100)))
    assert got == plain(dict(rows[:40]), rows, 3)


def test_copies_of_a_query_leave_its_neighbours_in(spark):
    rows = [(i, [1000 - i, 10]) for i in range(30)] + [(0, [1000, 10])] * 11 + [(50 + i, [-1000, i]) for i in range(30)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    for copies in (frame, frame.repartition(7)):
        got = answers(V.top_products(copies.where("vec_id = 0"), copies, 5))
        assert got == plain({0: [1000, 10]}, rows, 5)


def test_best_scores_of_different_ids():
    ids = np.array([[4, 4], [4, 4], [7, 7], [9, 9]])
    best = V.best_by_id(ids, np.array([[5.0, 1], [6, 2], [3, 8], [1, 0]]), 3)
    assert best[0].tolist() == [[4, 7], [7, 4], [9, 9]] and best[1].tolist() == [[6, 8], [3, 2], [1, 0]]


def test_large_numbers_stay_exact():
    a = np.array([[2 ** 30 + 1, 3], [5, -(2 ** 30)]])
    assert V.products(a, a).tolist() == [[(2 ** 30 + 1) ** 2 + 9, 5 * (2 ** 30 + 1) - 3 * 2 ** 30]] + [[5 * (2 ** 30 + 1) - 3 * 2 ** 30, 25 + 2 ** 60]]


def test_few_and_odd_vectors(spark):
    rows = [(0, [0.5, -0.0001]), (1, [None, 1.0]), (2, None), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [1.0, 1.0]), (None, [1.0, 1.0])]
    whole = V.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {r.vec_id: r.v for r in whole.collect()} == {0: [512, -1], 5: [1024, 1024]}
    assert answers(V.top_products(whole, whole, 10)) == {0: [(5, 512 * 1024 - 1024)], 5: [(0, 512 * 1024 - 1024)]}
    assert V.top_products(whole.where("vec_id = 0"), whole.where("vec_id = 0"), 10).count() == 0
    for q, r in ((whole.limit(0), whole), (whole, whole.limit(0))):
        assert V.top_products(q, r).count() == 0


def test_query_over_stored_embeddings(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    rows = [(r.vec_id, [int(np.floor(1024 * float(x))) for x in r.embedding]) for r in stored]
    got = answers(V.nearest_embeddings(spark, sf001))
    assert got == plain({i: v for i, v in rows if i % 100 == 0}, rows, 10)
