"""Benchmark passages in documents, against a search word by word."""

from __future__ import annotations

import re

from ledgerline.llm import decontaminate

DOCS = "doc_id long, text string, n_words string"
ITEMS = "item_id long, text string, source string"


def _words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def _plain(text, items):
    words, hit, found = _words(text), set(), set()
    for item, other in items:
        other = _words(other)
        n = min(10, len(other))
        for k in range(len(other) - n + 1 if n else 0):
            for i in range(len(words) - n + 1):
                if words[i:i + n] == other[k:k + n]:
                    hit.update(range(i, i + n))
                    found |= {item} - {None}
    return hit, sorted(found)


def test_findings_match_plain_search(spark):
    long = " ".join(f"w{i}" for i in range(25))
    items = [(1, long), (2, "Short item É2"), (3, None), (4, ""), (5, " ".join(f"w{i}" for i in range(5, 16))),
             (6, "Short item É2"), (None, "no id here"), (5, "again a row of item five")]
    texts = [None, "", long.upper().replace(" ", ", "), "x " + long[8:60] + " y", "short-item; é2 SHORT item É2",
             "short item É2", "there is no id here", long + " z " + long, "clean words only " * 3000, "w5 w6 w7", "."]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate([*texts, texts[2]])], DOCS)
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], ITEMS)
    for block_words in (1000, 12):  # at once, and in several passes
        got = {r.doc_id: r for r in decontaminate.find_items(docs, benchmark, block_words=block_words).collect()}
        assert len(got) == len(texts) + 1
        for i, t in enumerate([*texts, texts[2]]):
            hit, found = _plain(t, items)
            assert {k for s in got[i].hit_spans for k in range(s.start, s.end)} == hit, t
            assert got[i].item_ids == found and got[i].n_words == len(_words(t))


def test_empty_tables(spark):
    none, docs = spark.createDataFrame([], ITEMS), spark.createDataFrame([(1, "a b", None)], DOCS)
    assert decontaminate.find_items(docs, none).first().hit_spans == []
    assert decontaminate.find_items(docs.limit(0), none).count() == 0
