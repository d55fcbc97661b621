"""Periodic runs, against a search over every period and start."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.llm import periodic_runs, text


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Maximal stretches of every period, without those that a shorter period explains."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def collapse(words: list, runs: list) -> list:
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return [w for i, w in enumerate(words) if i not in gone]


def found_in(texts: list[list[int]]) -> list[list[tuple[int, int, int]]]:
    codes = text.mix(np.array([w for t in texts for w in t], np.uint64))
    at = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    start, length, period = periodic_runs.runs(codes, at)
    row = np.searchsorted(at, start, side="right") - 1
    return [sorted((int(s - at[i]), int(n), int(q)) for s, n, q, r in zip(start, length, period, row) if r == i)
            for i in range(len(texts))]


piece = st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 9), st.integers(0, 8))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(piece, max_size=4), min_size=1, max_size=3))
def test_runs_of_built_texts(texts):
    texts = [[w for words, n, cut in t for w in (words * n)[:max(len(words) * n - cut, 1)]] for t in texts]
    assert found_in(texts) == [sorted(all_runs(t)) for t in texts]


@pytest.mark.parametrize("period", [1, 2, 3, 4, 5, 7, 8, 9, 15, 16, 17, 31, 33, 64, 100])
@pytest.mark.parametrize("before", [0, 1, 5, 18])
def test_shortest_runs_of_each_period(period, before):
    length = max(6, 4 * period)
    words = [1000 + i for i in range(before)] + [i % period for i in range(length)] + [5000, 5001]
    assert found_in([words]) == [[(before, length, period)]]
    assert found_in([words[:before + length - 1] + [5000]]) == [[]]


def test_wavelet_tree():
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 17, 64, 65):
        values = rng.permutation(n)
        tree = periodic_runs.WaveletTree(values)
        low, above = rng.integers(0, n, 200), rng.integers(0, n, 200)
        high = low + rng.integers(0, n + 1 - low)
        want = [min((v for v in values[a:b] if v > x), default=-1) for a, b, x in zip(low, high, above)]
        assert tree.successor(low, high, above).tolist() == want


def test_reports(spark):
    texts = {
        1: "so it goes " * 40, 2: None, 3: "", 4: " \n\t ", 5: "a a a a a", 6: "a\x0ba\ta  a\na a b b b b b b b ",
        7: "é ü " * 5 + "x " + "é ü " * 5, 8: "word " * 300_000, 9: "one two three four five",
    }
    rows = [(i, t, "x") for i, t in texts.items()] + [(1, texts[1], "again")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    got = periodic_runs.run_report(docs).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(r[0] for r in rows)
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")
        runs = [(0, 300_000, 1)] if r["doc_id"] == 8 else all_runs(words)
        best = max(runs, key=lambda x: (x[1], -x[0], -x[2]), default=None)
        assert r["n_runs"] == len(runs)
        assert (r["start"], r["length"], r["period"]) == (best or (None,) * 3)
        assert r["exponent_milli"] == (best and 1000 * best[1] // best[2])
        lines = "".join("%d,%d,%d\n" % x for x in sorted(runs, key=lambda x: (x[0], x[2])))
        assert r["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert r["collapsed_sha256"] == hashlib.sha256(" ".join(collapse(words, runs)).encode()).hexdigest()
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
