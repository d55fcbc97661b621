"""Quality rules against plain string code, and adaptive limits per group."""

from __future__ import annotations

import re
from collections import Counter

from ledgerline.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def _plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside))


def test_counts_match_plain_code_on_odd_texts(spark):
    long = " ".join(f"w{i % 700}é" for i in range(30_000))
    texts = [None, "", " \n\t ", "\n\n", "a", "a b c d e f g h " * 3, "x\nx\n x\n\nx \ny", "ü|ö # & b\r\nb\r\n",
             "one two three\n", "one two three", "  wide \x0b space\x0c<", long, "same line\n" * 50, "\ntail"]
    rows = [(i, t, "en", "s", "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        want = _plain(t)
        assert tuple(got[i][c] for c in quality.COUNTS) == want, repr(t and t[:40])
        assert got[i].base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_limits_follow_the_language_and_source(spark):
    def text(i, mark):
        return " ".join(f"word{i}x{k}{mark}" for k in range(40))

    rows = [(i, text(i, "#" if i % 2 else ""), "en", "code" if i % 2 else "prose", None) for i in range(200)]
    rows += [(1000, text(1000, "#"), "en", "prose", None), (1001, text(1001, "#"), None, None, None),
             (1002, text(1002, ""), "en", "prose", None), (1002, text(1002, ""), "en", "prose", None)]
    got = quality.judge(spark.createDataFrame(rows, SCHEMA), min_group=50).collect()
    kept = {(r.doc_id, r.kept) for r in got}
    assert len(got) == len(rows)
    assert all((i, True) in kept for i in range(200))  # symbols are normal in one source
    assert (1000, False) in kept and (1002, True) in kept  # and not in the other
    assert (1001, True) in kept  # too small a group: judged by all documents, where they are common


def test_empty_table(spark):
    got = quality.judge(spark.createDataFrame([], SCHEMA))
    assert got.count() == 0 and got.columns[-2:] == ["base_failed", "kept"]
