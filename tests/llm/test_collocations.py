"""Collocations, against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from ledgerline.llm import collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def mined(rows: list[tuple], least: int = 10, top: int = 2000) -> list[tuple]:
    """All result rows for (lang, text) rows."""
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", folded):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        ranked = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            if len(phrase) == 2 and any(100 * n >= 50 * a for p, n in around(f, phrase, least)):
                continue
            cuts = [(10 ** 6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def around(f: Counter, pair: tuple, least: int):
    return [(p, n) for p, n in f.items() if len(p) == 3 and n >= least and pair in (p[:2], p[1:])]


def prose(seed: int, n: int) -> str:
    """Made up: words of a few letters, some of them in fixed phrases."""
    rng = random.Random(seed)
    fixed = ["New York City", "ad hoc", "ad hoc", "à la carte", "x x x x", "once upon a time"]
    words = [rng.choice(fixed) if rng.random() < 0.1 else rng.choice("abcdefgh") * rng.randint(1, 2) for _ in range(n)]
    return "".join(w + rng.choice([" "] * 9 + [". ", ",", "\n", "\t "]) for w in words)


def test_all_columns(spark):
    rows = [(random.Random(i).choice(["en", "fr", None, "und"]), prose(i, 200)) for i in range(60)]
    rows += [("en", None), (None, ""), ("de", " ,.\n"), ("de", "one"), ("en", prose(99, 20_000))]
    docs = spark.createDataFrame([(lang, t, "x") for lang, t in rows], "lang string, text string, first string")
    got = collocations.collocations(docs.repartition(5))
    assert got.columns == COLUMNS
    want = mined(rows)
    assert len(want) > 300
    assert sorted(map(tuple, got.collect())) == want
    # Small groups split the most frequent first words by the words behind them.
    assert sorted(map(tuple, collocations.collocations(docs, top=7, budget=300).collect())) == mined(rows, top=7)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark):
    row = spark.sql("SELECT 3000000000000L AS a, 4000000000000L AS l, 5000000000001L AS r")
    got = row.select(collocations._score("a", "l", "r")).first()[0]
    assert got == 10 ** 6 * 3000000000000 ** 2 // (4000000000000 * 5000000000001)


def test_groups_keep_to_the_budget():
    sizes = np.array([5, 5, 0, 25, 3, 9, 1, 10, 11])
    groups = collocations.plan_groups(sizes, 10)
    assert groups.parts.tolist() == [1, 1, 1, 3, 1, 1, 1, 1, 2]
    held = Counter()
    for base, parts, size in zip(groups.base, groups.parts, sizes):
        for i in range(int(parts)):
            held[int(base) + i] += size / int(parts)
    assert max(held.values()) <= 10
