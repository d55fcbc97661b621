"""The stages of the corpus pipeline on a small corpus made up for the test."""

from __future__ import annotations

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(8)

    def prose(n):
        return "\n".join(" ".join(f"word{rng.randrange(10**6)}" for _ in range(20)) for _ in range(n))

    clean = {i: prose(5) for i in range(30)}
    question = prose(1)
    one_line = " ".join(clean[3].split())
    near = one_line.split(" ")
    near[50] = "changed"
    # 96 shingles each, of which 10 differ: 86 of 106 are shared, 81 percent.
    alike = " ".join(clean[4].split()).split(" ")
    alike[30] = alike[60] = "changed"
    texts = clean | {40: "too short", 41: clean[1].replace(" ", " # "), 42: clean[2], 43: one_line, 44: " ".join(near),
                     48: " ".join(alike), 45: f"{prose(2)}\n{question}", 46: f"{prose(2)}\n{clean[5].splitlines()[0]}.", 47: None}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, left = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id: r.text for r in docs.collect()})
    assert set(texts) - set(left[0]) == {40, 41, 47}
    assert set(left[0]) - set(left[1]) == {42} and len(left[1][46].splitlines()) == 2
    assert set(left[1]) - set(left[2]) == {43, 44, 48}
    assert set(left[2]) - set(left[3]) == {45}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(left[3])
