"""Mixing sources to target weights, against plain Python."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import mixing

SCHEMA = "doc_id bigint, source string, size bigint"


def targets(sizes: dict, share=1.5, weights=(5, 2, 1), passes=2) -> dict:
    """Hold sources at their limits and share out the rest until none is above."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    budget, held = share * sum(sizes.values()), {}
    while True:
        open_ = [s for s in names if s not in held]
        if not open_:
            return held
        unit = (budget - sum(held.values())) / sum(weight[s] for s in open_)
        over = [s for s in open_ if unit * weight[s] > passes * sizes[s]]
        if not over:
            return held | {s: unit * weight[s] for s in open_}
        held |= {s: passes * sizes[s] for s in over}


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 900, "c": 50, None: 400},
    {"a": 0, "b": 10},
    {"only": 70},
    {"a": 1, "b": 1, "c": 100_000, "d": 3, "é": 5, "z": 2},
])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r["source"]: r["target"] for r in mixing.source_targets(mixing.weigh_by_name(rows)).collect()}
    assert got == pytest.approx(targets(sizes))


def test_each_source_gives_its_target(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"s{i % 7}" if i % 11 else None, i * 7919 % 97) for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix(docs).collect()
    assert sorted((r["doc_id"], r["source"], r["size"]) for r in got) == sorted(rows)
    sizes, taken = {}, {}
    for r in got:
        assert 0 <= r["copies"] <= 2
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
    want = targets(sizes)
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
    assert all(abs(taken[s] - want[s]) <= 2 * 97 for s in sizes)
    assert sum(taken.values()) <= 1.5 * sum(sizes.values())
    again = mixing.mix(docs.repartition(3)).collect()
    assert sorted((r["doc_id"], r["copies"]) for r in again) == sorted((r["doc_id"], r["copies"]) for r in got)


def test_any_part_of_the_order_is_mixed(spark):
    docs = spark.createDataFrame([(i, "a" if i % 4 else "b", 10) for i in range(2000)], SCHEMA)
    takes = mixing.in_order(mixing.mix(docs, weights=(1, 1))).collect()
    half = takes[:len(takes) // 2]
    share = sum(r["source"] == "b" for r in takes) / len(takes)
    assert sum(r["source"] == "b" for r in half) / len(half) == pytest.approx(share, abs=0.01)
    assert [r["time"] for r in takes] == sorted(r["time"] for r in takes)


def test_the_end_is_found_among_many_equal_times(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FEW", 3)
    rows = [(0.5, 1)] * 50 + [(i / 1000, 2) for i in range(1, 400)] + [(0.7, 4)] * 9
    takes = spark.createDataFrame(rows, "time double, size bigint")
    for budget in (0, 1, 2, 300, 797, 798, 847, 848, 850, 883, 884, 5000):
        end = mixing._end_of_mix(takes, budget)
        fitting = [t for t in {t for t, _ in rows} if sum(n for u, n in rows if u <= t) <= budget]
        assert {t for t, _ in rows if t <= end} == set(fitting)


def test_odd_rows(spark):
    rows = [(1, None, None), (1, None, None), (2, "a", " \t\n"), (3, "a", "one\x0btwo\x1fthree  "), (4, "b", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    sized = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    assert [r["size"] for r in sized.collect()] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, _, t in rows]
    got = mixing.mix(sized).collect()
    assert sorted(r["doc_id"] for r in got) == [1, 1, 2, 3, 4]
    assert mixing.mix(sized.limit(0)).count() == 0


def test_digest_columns(spark, sf_small):
    got = mixing.mixed_documents(spark, sf_small)
    assert got.dtypes == [("doc_id", "bigint"), ("size", "bigint"), ("source_size", "bigint"), ("target", "double"),
                          ("taken", "bigint")]
    assert got.where("taken > 2 * size").count() == 0
