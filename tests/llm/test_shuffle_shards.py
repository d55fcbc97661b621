"""The random matrix against NumPy's law, and shuffles against exact sizes."""

from __future__ import annotations

from collections import Counter

import numpy as np

from ledgerline.llm import shuffle_shards as shuffle


def test_draws_follow_the_hypergeometric_law():
    rng, other = np.random.default_rng(1), np.random.default_rng(2)
    for good, bad, n in ((5, 5, 4), (1000, 300, 700), (3, 4000, 50), (7, 1, 7)):
        got = np.array([shuffle.hypergeometric(rng, good, bad, n) for _ in range(4000)])
        want = other.hypergeometric(good, bad, n, 4000)
        assert abs(got.mean() - want.mean()) < 0.12 * max(1, want.std())
        assert abs(got.std() - want.std()) < 0.1 * max(0.5, want.std())
    assert abs(shuffle.hypergeometric(rng, 4 * 10**10, 4 * 10**10, 10**7) - 5 * 10**6) < 20_000


def test_matrix_has_exact_sums():
    sizes = [0, 17, 400, 3, 1001]
    matrix = shuffle.draw_matrix(sizes, 8, np.random.default_rng(3))
    assert matrix.sum(axis=1).tolist() == sizes
    assert sorted(set(matrix.sum(axis=0).tolist())) == [177, 178]


def test_shards_are_exact_and_slots_gapless(spark):
    rows = [(i if i % 3 else None, "same", i) for i in range(1003)]  # a third of the ids are null
    rows += rows[:5]
    df = spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(7)
    orders = []
    for seed in (1, 2):
        got = shuffle.shuffle_into_shards(df, 8, seed).collect()
        assert Counter(r.shard for r in got) == {j: 126 for j in range(8)}
        assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
        for j in range(8):
            assert sorted(r.slot for r in got if r.shard == j) == list(range(126))
        orders.append({r.doc_id: (r.shard, r.slot) for r in got if r.doc_id})
    assert sum(orders[0][i] == orders[1][i] for i in orders[0]) < 10


def test_small_and_empty_tables(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "doc_id long, text string")
    assert shuffle.shuffle_into_shards(df).count() == 2
    assert shuffle.shuffle_into_shards(df.limit(0)).count() == 0
