"""Token ids against the tokenizer itself; packing against exhaustive search."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerline.llm import packing
from ledgerline.llm.bin_packing import best_fit, fix_dominating
from ledgerline.llm.tokens import Encoder, encoder


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


TEXTS = [None, "", " ", "a", "  a  b \n c", "a<|endoftext|>b  c d", "\xa0 x \xa0y  ", "it's  'll x's", "\n\n  \n a b",
         "wide　 space 12  34", "é ñ—  !!  ? ", "soft\xad hyphen", "tab \t b", "日本 語 text 🙂 ok", "word " * 7000]


def _ids(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


def test_ids_equal_those_of_the_tokenizer(vocabulary):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(vocabulary)
    for _ in range(2):  # the second time with all pieces known
        assert encoder(vocabulary).encode(TEXTS) == [_ids(tokenizer, t) for t in TEXTS]


def test_remembered_pieces_stay_few(vocabulary):
    texts = [" ".join(f"w{i}x{k}" for i in range(10_000)) for k in range(20)]
    coder = Encoder(vocabulary)
    tracemalloc.start()
    for text in texts:
        assert len(coder.encode([text])[0]) > 40_000
    grown = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert grown < 15 << 20


def _fewest(lengths, capacity):
    """Fewest bins by trying every place for every item."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            left = list(rooms)
            left.remove(room)
            place(i + 1, [*left, room - lengths[i]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    lengths = sorted(lengths, reverse=True)
    place(0, [])
    return best


def test_fixed_bins_belong_to_a_best_packing():
    rng, fixed_any = random.Random(2), 0
    for _ in range(400):
        capacity = rng.choice([10, 17, 30])
        lengths = [rng.randint(1 + capacity // rng.choice([3, 5, 10]), capacity) for _ in range(rng.randint(1, 8))]
        fixed, rest = fix_dominating(Counter(lengths), capacity)
        n = sum(b.count for b in fixed)
        assert n + _fewest(list(Counter(rest).elements()), capacity) == _fewest(lengths, capacity), lengths
        fixed_any += n
    assert fixed_any > 400


def test_every_item_is_packed_once():
    rng = random.Random(3)
    for _ in range(200):
        counts = {n: rng.randint(1, 50) for n in rng.sample(range(1, 101), rng.randint(1, 40))}
        packed, bins = Counter(), best_fit(counts, 100)
        for count, items in bins:
            assert count > 0 and sum(n * k for n, k in items) <= 100
            for n, k in items:
                packed[n] += count * k
        assert packed == counts
        rooms = []  # the same rule, item by item
        for n in sorted(Counter(counts).elements(), reverse=True):
            fits = [r for r in rooms if r >= n]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else 100) - n)
        assert sum(b.count for b in bins) == len(rooms)


def test_places_are_gapless_and_pieces_rebuild_documents(spark, vocabulary):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(vocabulary)
    texts = TEXTS + ["same text here"] * 300 + ["odd lengths " * k for k in range(1, 150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    pieces = packing.cut_documents(docs, vocabulary, 64)
    got = packing.pack(pieces, 64, bucket_rows=50).collect()
    ids = [_ids(tokenizer, t) + bytes(4) for t in texts]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, data in enumerate(ids):
        at = 0
        for k, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            part = data[4 * at:4 * (at + r.length)]
            assert (r.piece, r.start, r.ids_crc32) == (k, at, zlib.crc32(part))
            assert r.length == 64 or k == 0
            at += r.length
        assert 4 * at == len(data)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= sum(len(x) // 4 for x in ids) / 64 * 1.02 + 1


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.cut_documents(docs, vocabulary, with_ids=True)).count() == 0
