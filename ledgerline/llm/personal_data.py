"""Personal data in texts, also where it is disguised.

Addresses and numbers are found twice: in the text as it is, and in a plain
reading of it.  The plain reading comes from a chain of transducers, which
replace look-alike letters, spelled digits, and words or brackets that stand
for ``@`` and ``.``.  Each keeps for every character the place it came from, so
a find in the plain reading maps back to the characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import text as kernel
from ledgerline.sources.tables import table_file

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int]


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right, searched from each ``@``, so in linear time."""
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        before = text[done:at]
        start = at - len(before) + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = at = domain.end() if domain else at + 1


def _luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find(text: str) -> dict[str, list[Span]]:
    """Personal data that stands in the text undisguised."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    if "@" in text:
        found["email"] = list(emails(text))
    for m in _CARD.finditer(text):
        if 13 <= m.end() - m.start() and 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            found["card"].append(m.span())
    if "." in text:
        found["ip"] = [m.span() for m in _IP.finditer(text)
                       if all(len(x) <= 3 and int(x or 0) <= 255 for x in (y.lstrip("0") for y in m[0].split(".")))]
    if "+" in text:
        found["phone"] = [m.span() for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


class Reading(NamedTuple):
    """A text and, for each character, the source span that it stands for."""

    text: str
    start: list[int]
    end: list[int]


def transduce(r: Reading, pattern: re.Pattern, output: Callable[[re.Match], str]) -> Reading:
    """Replace every match; each new character stands for the whole match."""
    texts, start, end, done = [], [], [], 0
    for m in pattern.finditer(r.text):
        if m.end() == m.start():
            continue
        new = output(m)
        texts += [r.text[done:m.start()], new]
        start += r.start[done:m.start()] + [r.start[m.start()]] * len(new)
        end += r.end[done:m.start()] + [r.end[m.end() - 1]] * len(new)
        done = m.end()
    return Reading("".join([*texts, r.text[done:]]), start + r.start[done:], end + r.end[done:])


# Cyrillic and Greek letters that look like a Latin one.
_LOOKS = dict(zip("АВЕКМНОРСТУХаеорсухіјѕԁԛԝ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧοναι",
                  "ABEKMHOPCTYXaeopcyxijsdqw" "ABEZHIKMNOPTYXovai"))
# Other look-alikes are compatibility forms: wide, circled and mathematical ones.
_ODD = re.compile(r"[Ͱ-ԯ٠-٩۰-۹․①-⓿﹒﹫！-～"
                  r"\U0001D400-\U0001D7FF­​-‍⁠﻿]")
_NUMBERS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"plus": "+"}
_UNIT = "(?:" + "|".join(_NUMBERS) + r"|\+?[0-9])"
_BRACKETED = re.compile(r"(?:(?<!\s)\s+)?(?:\[\s*(at|dot|@|\.)\s*\]|\(\s*(at|dot|@|\.)\s*\)|\{\s*(at|dot|@|\.)\s*\})\s*", re.I)
#: A dot that is spoken or in brackets.
_DOT = r"(?:\s+dot\s+|\s*[\[({]\s*(?:dot|\.)\s*[\])}]\s*)"
_SPOKEN_DOT = re.compile(_DOT, re.I)
# The four numbers of an address, each of up to three digits.
_OCTET = r"(?:[0-9]{1,3}|" + _UNIT + r"(?:[ -]?" + _UNIT + r"){0,2})"
_SPOKEN_IP = re.compile(rf"\b{_OCTET}(?:(?:{_DOT}|\.){_OCTET}){{3}}\b", re.I)
_NUMBER_DOT = re.compile(r"(?<=[0-9])\s+dot\s+(?=[0-9])", re.I)
_SPELLED = re.compile(rf"\b(?:{_UNIT}(?:\s+dot\s+(?={_UNIT}\b)|[ ,.-]{{1,2}}|\b)){{7,}}", re.I)
_NUMBER = re.compile("|".join(_NUMBERS) + "|[0-9+]", re.I)
# After a written dot, "at" is often just a word and the dot the end of a sentence.
_ENDINGS = r"(?:com|org|net|edu|gov|info|(?-i:[a-z]{2}|[A-Z]{2}))"
# An address has at most 64 characters before the "@" and 253 behind it, which bounds its parts.
_LABELS = rf"[A-Za-z0-9-]+(?:(?:{_DOT}|\.)[A-Za-z0-9-]+){{0,125}}"
_SPOKEN = re.compile(
    rf"(?<![^\s<(:])([A-Za-z0-9._%+-]++(?:{_DOT}[A-Za-z0-9._%+-]++){{0,31}}+)(?:"
    rf"(?:\s*@\s+|\s*[\[({{]\s*(?:at|@)\s*[\])}}]\s*)({_LABELS}(?:{_DOT}[a-z]{{2,}}|\.(?:{_ENDINGS}|(?-i:[a-z]{{2,}}))))"
    rf"|(?:\s+at\s+(?!(?:the|an?|this|that|each|every|polka)\s)|\s*@)({_LABELS}(?:{_DOT}[a-z]{{2,}}|\.{_ENDINGS})))\b", re.I)


def _plain_letter(m: re.Match) -> str:
    c = m[0]
    if c in _LOOKS:
        return _LOOKS[c]
    plain = unicodedata.normalize("NFKC", c)
    if plain.isdigit():
        return str(unicodedata.digit(plain[0])) if len(plain) == 1 else plain
    if unicodedata.category(c) == "Cf":
        return ""  # invisible
    return plain if plain.isascii() else c


def _spoken_address(m: re.Match) -> str:
    return _SPOKEN_DOT.sub(".", f"{m[1]}@{m[2] or m[3]}")


def _spoken_ip(m: re.Match) -> str:
    if not _SPOKEN_DOT.search(m[0]):
        return m[0]
    return "".join(_NUMBERS.get(x.lower(), x) for x in re.findall(_NUMBER.pattern + r"|\.", _SPOKEN_DOT.sub(".", m[0]), re.I))


def _spelled_number(m: re.Match) -> str:
    number = "".join(_NUMBERS.get(x.lower(), x) for x in _NUMBER.findall(m[0]))
    if number[0] != "+" and 10 <= len(number) <= 15 and not (len(number) >= 13 and _luhn(number)):
        number = f"+{number}"  # a number read out loud
    return f"{number} " if m[0][-1].isspace() else number


# Parts that each match of a transducer holds.  They begin with rare characters, so clean text is searched fast.
_MARK = r"[\s\[({](?:dot\s|(?<=[\[({])\s*(?:at|dot|@|\.)\s*[\])}])"
_HAS_MARK = re.compile(_MARK, re.I)
_HAS_DIGITS = re.compile(rf"[\s,.+-](?:(?:{'|'.join(_NUMBERS)}|[0-9])[\s,.+-]+(?:dot\s+\+?)?){{3}}", re.I)
_HAS_AT = re.compile(r"[\s@](?:(?<=@)|at\s+[a-z0-9-]+\.[a-z0-9-])", re.I)

#: Parts of which a text needs one, what the transducer replaces, and by what.
_CHAIN = [
    ((_ODD,), _ODD, _plain_letter),
    ((_HAS_MARK,), _SPOKEN_IP, _spoken_ip),
    ((_HAS_MARK,), _NUMBER_DOT, lambda m: "."),
    ((_HAS_DIGITS,), _SPELLED, _spelled_number),
    ((_HAS_AT, _HAS_MARK), _SPOKEN, _spoken_address),
    ((_HAS_MARK,), _BRACKETED, lambda m: "@" if (m[1] or m[2] or m[3]).lower() in ("at", "@") else "."),
]


def disguised(text: str) -> dict[str, list[Span]]:
    """Personal data that only the plain reading of the text shows."""
    r = None
    for parts, pattern, output in _CHAIN:
        now = r.text if r else text
        if any(part.search(now) for part in parts) and pattern.search(now):
            r = transduce(r or Reading(text, list(range(len(text))), list(range(1, len(text) + 1))), pattern, output)
    if r is None:
        return {}
    found = {}
    for kind, spans in find(r.text).items():
        found[kind] = []
        for a, b in spans:
            start, end = r.start[a], r.end[b - 1]
            end = start + len(text[start:end].rstrip(" ,.-"))
            if text[start:end] != r.text[a:b]:
                found[kind].append((start, end))
    return found


def detect(text: str | None) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """Undisguised finds, and further ones.

    Of those that overlap an undisguised one of their kind, only longer ones
    that cover it whole are added: with one look-alike letter in an address,
    the plain find is just the part behind that letter.
    """
    text = text or ""
    base, more = find(text), {}
    for kind, spans in disguised(text).items():
        more[kind] = [(a, b) for a, b in spans if all(b <= x or y <= a or a <= x < y <= b for x, y in base[kind])]
    return base, more


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of each document.

    A span has its ``kind``, its ``start`` and ``end`` (in characters, the end
    not included) and whether it was ``disguised``; spans are ordered by kind,
    as in :data:`KINDS`, and start.  A null text has none.  Only ``doc_id`` and
    ``text`` are read.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in kernel.slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                base, more = detect(text)
                rows.append([(kind, a, b, hidden) for kind in KINDS for a, b, hidden in sorted(
                    [(*s, False) for s in base[kind]] + [(*s, True) for s in more.get(kind, ())])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(
                    [[dict(zip(("kind", "start", "end", "disguised"), s)) for s in r] for r in rows], pa.list_(span))],
                names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint,disguised:boolean>>")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(table_file(tables, "documents")))
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def count(kind):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("bigint")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in KINDS),
        F.sha2(listed(plain), 256).alias("base_sha256"), listed("spans").alias("spans"),
        (F.size("spans") - F.size(plain)).cast("bigint").alias("n_disguised"))
