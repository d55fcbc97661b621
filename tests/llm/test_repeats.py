"""Repeated bytes and words against a search of every window."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np

from ledgerline.llm import bwt, passages, substrings


def _texts(rng, joined):
    shared = ["".join(rng.choice("ab é\n") for _ in range(rng.randint(80, 260))) for _ in range(6)]
    texts = [None, "", "x" * 700, " "]
    for _ in range(70):
        parts = [rng.choice(shared)[rng.randint(0, 9):] if rng.random() < 0.5 else
                 "".join(rng.choice("abcdefgh ") for _ in range(rng.randint(1, 150))) for _ in range(rng.randint(1, 5))]
        texts.append(joined.join(parts))
    texts += texts[20:25] * 3
    rng.shuffle(texts)
    return texts


def _covered(items, window, places, keep_first):
    gone = defaultdict(set)
    for i, symbols in items.items():
        for k in range(len(symbols) - window + 1):
            found = places[tuple(symbols[k:k + window])]
            if (found[0] < (i, k)) if keep_first else len(found) > 1:
                gone[i].update(range(k, k + window))
    return gone


def _check(items, window, keep_first):
    places = defaultdict(list)
    for i in sorted(items):
        for k in range(len(items[i]) - window + 1):
            places[tuple(items[i][k:k + window])].append((i, k))
    return _covered(items, window, places, keep_first)


def test_removed_bytes_match_a_search_of_every_string(spark):
    texts = _texts(random.Random(10), "")
    items = {i: list((t or "").encode()) for i, t in enumerate(texts)}
    gone = _check(items, 100, True)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = substrings.remove_earlier_strings(docs.repartition(5)).collect()
    assert len(got) == len(texts) and sum(map(len, gone.values())) > 5000
    for r in got:
        removed = {k for s in r.removed for k in range(s.start, s.end)}
        assert removed == gone[r.doc_id], r.doc_id
        assert bytes(r.kept) == bytes(b for k, b in enumerate(items[r.doc_id]) if k not in removed)
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:])) and r.n_bytes == len(items[r.doc_id])


def test_removed_words_match_a_search_of_every_passage(spark):
    rng = random.Random(11)
    texts = [t and re.sub("(.)", r"\1 ", t) for t in _texts(rng, "\t")]
    items = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in enumerate(texts)}
    gone = _check(items, 35, False)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = passages.remove_repeated_passages(docs.repartition(5)).collect()
    assert len(got) == len(texts) and sum(map(len, gone.values())) > 5000
    for r in got:
        assert r.kept == " ".join(w for k, w in enumerate(items[r.doc_id]) if k not in gone[r.doc_id]), r.doc_id
        assert (r.n_words, r.n_removed) == (len(items[r.doc_id]), len(gone[r.doc_id]))


def test_merged_transforms_equal_a_sort_of_all_rotations():
    rng = np.random.default_rng(12)
    texts = [np.append(rng.integers(1, 4, n), 0).astype(np.uint16) for n in (50, 1, 200, 33)]
    entries, interval = bwt.merge([bwt.transform(t) for t in texts], 6)
    starts = [(i, k) for i, t in enumerate(texts) for k in bwt.transform(t).order.tolist()]
    read = [tuple(np.roll(texts[i], -k)[:6].tolist()) + () if len(texts[i]) >= 6 else
            tuple(np.resize(np.roll(texts[i], -k), 6).tolist()) for i, k in (starts[e] for e in entries)]
    assert read == sorted(read)
    assert [a != b for a, b in zip(read, read[1:])] == (np.diff(interval) != 0).tolist()


def test_rows_without_id_and_empty_tables(spark):
    long = "word " * 60
    docs = spark.createDataFrame([(None, long), (1, "a"), (None, long)], "doc_id long, text string")
    for remove in (substrings.remove_earlier_strings, passages.remove_repeated_passages):
        got = remove(docs).collect()
        assert sorted(len(r.kept) for r in got if r.doc_id is None)[0] >= 299
        assert remove(docs.limit(0)).count() == 0
