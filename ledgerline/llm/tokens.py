"""Token ids of whole texts, with the vocabulary file of a public tokenizer.

With byte-level vocabularies that split words as GPT-2 does, a space before a
visible character always begins a new token.  So a text can be cut there, and
as most pieces repeat, their ids are remembered and only new pieces encoded.
"""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
import tiktoken

#: Pieces remembered per task process, about 200 bytes each.  Most repeats are of
#: few pieces, so remembering more costs memory in every process and saves no time.
MAX_KNOWN = 50_000

#: How these vocabularies split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ODD_SPACE = re.compile(r" (?:\s|$)")
_CUT = re.compile(r" (?=\S)")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file."""
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (32, 173)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _load(path: str) -> tiktoken.Encoding:
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    added = {t["content"]: t["id"] for t in content["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i
             for token, i in content["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        self._encoding = _load(path)
        self._added = sorted(self._encoding.special_tokens_set)
        n = self._encoding.n_vocab
        self._sizes = np.zeros(n, np.int64)
        for token in self._encoding.token_byte_values():
            self._sizes[self._encoding.encode_single_token(token)] = len(token)
        self._known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces, each behind a space, in one go."""
        ids = self._encoding.encode_to_numpy(" " + " ".join(pieces), disallowed_special=()).astype("<u4")
        ends = np.cumsum([len(x.encode()) + 1 for x in pieces])
        cuts = 4 * (np.searchsorted(np.cumsum(self._sizes[ids]), ends) + 1)
        data, start = ids.tobytes(), 0
        for piece, end in zip(pieces, cuts.tolist()):
            self._known[piece] = data[start:end]
            start = end

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        if len(self._known) > MAX_KNOWN:
            self._known.clear()
        firsts, rests, found, gaps, new = [], [], [], [], set()
        for text in texts:
            text = text or ""
            if any(x in text for x in self._added):  # added tokens may span spaces
                first, rest = text, []
            else:
                first, *rest = _CUT.split(text) if _ODD_SPACE.search(text) else text.split(" ")
            ids = list(map(self._known.get, rest))
            unknown = [i for i, known in enumerate(ids) if known is None] if None in ids else []
            new.update(rest[i] for i in unknown)
            for column, value in zip((firsts, rests, found, gaps), (first, rest, ids, unknown)):
                column.append(value)
        if new:
            self._learn(list(new))
        for rest, ids, unknown in zip(rests, found, gaps):
            for i in unknown:
                ids[i] = self._known[rest[i]]
        return [self._whole(first) + b"".join(ids) for first, ids in zip(firsts, found)]


@cache
def encoder(path: str) -> Encoder:
    """The encoder of this process, which later tasks find with its pieces known."""
    return Encoder(path)
