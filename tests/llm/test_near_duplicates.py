"""Near duplicates against all pairs, and components against a plain search."""

from __future__ import annotations

import random
import re

import numpy as np

from ledgerline.llm import near_duplicates as near
from ledgerline.llm.components import components


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _reach(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_groups_match_all_pairs(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "One", "a b c", "a b c d e", "A b c d e f", "one"]
    for _ in range(12):  # chains of copies that drift apart
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([30, 120, 400]))]
        for _ in range(12):
            texts.append(" ".join(words))
            words = [w if rng.random() > 0.012 else f"x{rng.randrange(5000)}" for w in words]
    texts += [texts[20].upper(), texts[20].replace(" ", "\t"), " ".join(f"z{i}" for i in range(40_000))]
    rows = list(enumerate(texts, start=3))
    rng.shuffle(rows)
    got = near.near_duplicates(spark.createDataFrame(
        [(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")).collect()
    sets = {i: _shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = _reach(sets, links)
    assert len(got) == len(rows) and len(links) > 100
    for r in got:
        assert (r.n_shingles, r.component_id, r.kept) == (
            len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id), r


def test_rows_without_or_with_repeated_ids(spark):
    text = " ".join("abcdefghijkl")
    rows = [(None, text), (1, text), (2, text), (2, "other words here"), (5, "other words here"), (7, None), (7, None)]
    got = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.component_id, r.kept) for r in got) == [
        ("1", 1, True), ("2", 1, False), ("2", 1, False), ("5", 1, False),
        ("7", 7, True), ("7", 7, True), ("None", None, True)]
    assert near.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_fill_and_estimate_similarity():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 62, 900).astype(np.uint64)
    one, b = a[:1], np.concatenate([a[100:], rng.integers(0, 1 << 62, 100).astype(np.uint64)])
    got = near.sketch([a, b, one, np.empty(0, np.uint64), a[:3]], 120)
    assert (got[[0, 1, 2, 4]] != 0).all()
    assert abs((got[0] == got[1]).mean() - 0.8) < 0.15


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(200, 260)] + [(5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == _reach({x for link in links for x in link}, links)


def test_removed_documents_are_near_one_that_stays(spark):
    # Made up: each text shares nearly all shingles with the next; the ends of the chain share none.
    words = [f"w{i}" for i in range(400)]
    chain = {i: " ".join(words[i * 10:i * 10 + 160]) for i in range(25)}
    copies = {100 + i: chain[0] if i % 2 else f"start{i} " + chain[0] for i in range(12)}
    others = {200: None, 201: "", 202: "a text of its own with a few words more"}
    texts = chain | copies | others

    def shared(a, b):
        sets = [{tuple(x.split()[i:i + 5]) for i in range(len(x.split()) - 4)} for x in (texts[a], texts[b])]
        return 100 * len(sets[0] & sets[1]) >= 85 * len(sets[0] | sets[1])

    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(None, chain[0], 1)], "doc_id long, text string, node int")
    left = near.remove_near_duplicates(docs)
    assert left.columns == docs.columns
    left = [r.doc_id for r in left.collect()]
    assert None in left and set(others) <= set(left)
    staying = [i for i in left if i is not None and i not in others]
    assert 5 < len(staying) < 20
    for i in set(texts) - set(others):
        alike = [j for j in staying if j != i and shared(i, j)]
        assert (not alike) if i in staying else alike, i
