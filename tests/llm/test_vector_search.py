"""Nearest vectors against a comparison with all. All vectors are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from seamline.llm import vector_search

SCHEMA = "vec_id long, embedding array<double>, id int, leaf string, vector string, rank int"


def exact(rows, k=5):
    """(query, rank) -> (id, score) for keys divisible by 10."""
    good = [(i, np.array(v, float)) for i, v, *_ in rows
            if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for q, a in good:
        if q % 10 == 0:
            near = sorted((-round(float(a @ b / np.sqrt(a @ a) / np.sqrt(b @ b)), 12), i) for i, b in good
                          if i != q and len(b) == len(a))[:k]
            out |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(near, 1)}
    return out


def found(spark, rows):
    df = spark.createDataFrame([(*r, 1, "x", "y", 2) for r in rows], SCHEMA).repartition(5)
    got = vector_search.nearest_vectors(df, F.col("vec_id") % 10 == 0).collect()
    return {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got}, len(got)


def test_clusters_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 16))
    x = centres[rng.integers(0, 40, 5000)] + 0.4 * rng.standard_normal((5000, 16))
    x[1000:2500] = x[0]  # one vector fills a third of the table
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(5000, None), (5010, [0.0] * 16), (5020, [None] + [1.0] * 15), (5030, [float("nan")] * 16), (None, [1.0] * 16),
             (5040, []), (5050, [1.0, 2.0]), (5051, [2.0, 1.0]), (5060, [3.0, -1.0])]
    want = exact(rows)
    got, n = found(spark, rows)
    assert n == len(got) == len(want)
    assert all(abs(got[key][1] - want[key][1]) < 1e-9 for key in want if got[key][0] == want[key][0])
    assert sum(got[key][0] == want[key][0] for key in want) >= 0.95 * len(want)
    copies = [q for q in range(1000, 2500, 10)]
    assert all(got[q, rank] [0] == want[q, rank][0] for q in copies for rank in range(1, 6))


def test_fewer_than_wanted(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [2.0, 2.0]), (2, [2.0, 2.0])]
    got, n = found(spark, rows)
    assert n == 2 and [got[0, 1][0], got[0, 2][0]] == [1, 2] and abs(got[0, 1][1] - 0.5 ** 0.5) < 1e-15
    assert found(spark, [(0, [1.0])]) == ({}, 0)
    assert found(spark, []) == ({}, 0)
