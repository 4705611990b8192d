"""Neighbours found against all inner products."""

import numpy as np

from fieldwork.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def plain(rows, query, k):
    own = dict(rows)[query]
    scores = [(-float(np.dot(np.float32(v).astype(float), np.float32(own).astype(float))), i) for i, v in rows if i != query]
    return [i for _, i in sorted((round(s, 12), i) for s, i in scores)[:k]]


def test_recall_on_clusters(spark):
    pick = np.random.default_rng(2)
    centres = pick.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + 0.3 * pick.normal(size=16)).tolist()) for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in nearest_neighbours(df, df.where("vec_id % 50 = 0"), k=10).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    assert len(found) == 60 and all(sorted(f) == list(range(1, 11)) for f in found.values())
    assert np.mean([len(set(f.values()) & set(plain(rows, q, 10))) / 10 for q, f in found.items()]) >= 0.9


def test_ties_copies_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.5]) for i in range(40)] + [(40, [2.0, 1.0]), (41, [-1.0, 0.0])]
    odd = [(50, None), (51, [0.0, 0.0]), (52, [float("nan"), 1.0]), (53, [None, 1.0]), (54, [float("inf"), 1.0]), (55, []), (None, [1.0, 1.0]), (56, [9.0])]
    df = spark.createDataFrame([*rows, *odd, rows[0]], SCHEMA)
    out = nearest_neighbours(df, df, k=5).collect()
    assert {r["query_id"] for r in out} == set(range(42))
    for q in (0, 3, 20, 40, 41):
        assert [r["vec_id"] for r in sorted(out, key=lambda r: r["rank"]) if r["query_id"] == q] == plain(rows, q, 5)


def test_fewer_rows_than_asked_for_and_none(spark):
    df = spark.createDataFrame([(1, [1.0]), (2, [2.0])], SCHEMA)
    assert {(r["query_id"], r["vec_id"]) for r in nearest_neighbours(df, df).collect()} == {(1, 2), (2, 1)}
    assert nearest_neighbours(df.limit(0), df.limit(0)).count() == 0
