"""What task processes take while they read many texts."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest

from ledgerline.llm import decontaminate, near_duplicates, quality


@pytest.mark.parametrize("operator", ["sketches", "sets", "measure", "scan"])
def test_memory_does_not_grow_with_the_texts_of_a_batch(spark, monkeypatch, operator):
    docs = spark.createDataFrame([], "doc_id long, text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, run, schema: run)  # to run it in this process
    if operator == "sketches":
        run = near_duplicates._sketches(docs, 5, 35, 5)
    elif operator == "sets":
        run = near_duplicates._sets(docs, 5)
    elif operator == "measure":
        run = quality.measure(docs)
    else:
        index = decontaminate.build_index([(1, " ".join(f"w{i}" for i in range(12)))])
        run = decontaminate.scan(docs, spark.sparkContext.broadcast(index), ["doc_id"])
    texts = [" ".join(f"w{k * i % 9973}" for i in range(300)) for k in range(1, 3001)]  # 5 MB, made up for the test
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    tracemalloc.start()
    rows = sum(out.num_rows for out in run(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(texts)
    assert peak < 40 << 20
