"""Joins behind a bitmap give what plain joins give."""

from __future__ import annotations

import pytest

from ledgerline.llm import prefilter


@pytest.mark.parametrize("bits", [15, 17, 26])
def test_joins_equal_plain_ones(spark, monkeypatch, bits):
    monkeypatch.setattr(prefilter, "BITS", bits)  # with few bits, most rows pass the bitmap by chance
    rows = spark.createDataFrame([(i % 5000 if i % 97 else None, f"t{i}") for i in range(12_000)], "id long, `a.b` string")
    keys = spark.createDataFrame([(i * 3, i) for i in range(3000)] + [(None, 0), (3, 1)], "id long, other int")
    for keys in (keys, keys.limit(0)):
        wanted = {r.id for r in keys.collect()} - {None}
        want = sorted((r["a.b"], r.id) for r in rows.collect() if r.id in wanted)
        assert sorted((r["a.b"], r.id) for r in prefilter.semi_join(rows, keys, "id").collect()) == want
        others = prefilter.anti_join(rows, keys, "id")
        assert others.columns == rows.columns and others.count() == 12_000 - len(want)
        assert not {r.id for r in others.collect()} & wanted
        maybe, rest = prefilter.split(rows, keys, "id")
        assert maybe.count() + rest.count() == 12_000 and maybe.count() >= len(want)
