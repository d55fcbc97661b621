"""Personal data, plain and disguised.  All names and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

from ledgerline.llm import personal_data as pii


def _plain(text):
    def digits(s):
        return re.sub("[^0-9]", "", s)

    def luhn(d):
        return sum(int(c) if i % 2 == 0 else (2 * int(c)) // 10 + (2 * int(c)) % 10 for i, c in enumerate(d[::-1])) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) < 256 for x in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return {k: [m.span() for m in re.finditer(p, text) if ok(m[0])] for k, (p, ok) in rules.items()}


def test_plain_finds_equal_the_patterns():
    rng = random.Random(9)
    parts = ["a.b@c.de", "@", ".", "_x", "a@b", "1.2.3.4", "256.1.1.1", "4111 1111-1111 1111", "4111111111111112", "+1 (415) 555-0100",
             "+", " ", "-", "7", "0012.3.4.5", "é", "\n", "x@y.z_q@r.s", "+12", "٣"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert pii.find(text) == _plain(text), text


def test_disguised_finds_map_back_to_the_source():
    cases = {
        "mail jane.doe [at] example [dot] com now": ("email", "jane.doe [at] example [dot] com"),
        "mail jane at example dot org, please": ("email", "jane at example dot org"),
        "write to jаne@exаmple.com today": ("email", "jаne@exаmple.com"),  # two Cyrillic letters
        "é call plus one four one five five five five zero one zero zero ok": (
            "phone", "plus one four one five five five five zero one zero zero"),
        "card ４１１１ 1111 1111 1111.": ("card", "４１１１ 1111 1111 1111"),
        "at １０.0.0.1 is": ("ip", "１０.0.0.1"),
    }
    for text, (kind, source) in cases.items():
        base, more = pii.detect(text)
        assert [text[a:b] for a, b in more[kind]] == [source], (text, more)
        assert not [s for s in more[kind] if s in base[kind]]


def test_a_single_disguise_is_enough():
    cases = {
        "ask jane @ example.com": ("email", "jane @ example.com"),
        "ask jane at example.com": ("email", "jane at example.com"),
        "ask jane at example dot ca now": ("email", "jane at example dot ca"),
        "ask jane dot doe at mail dot example dot museum.": ("email", "jane dot doe at mail dot example dot museum"),
        "ask jane [at] example [dot] museum": ("email", "jane [at] example [dot] museum"),
        "call 4 one 5 five 5 5 five 0 one 9": ("phone", "4 one 5 five 5 5 five 0 one 9"),
        "call four one five dot five five five dot zero one zero zero dot the": (
            "phone", "four one five dot five five five dot zero one zero zero"),
        "call +1 415 dot 555 dot 0100": ("phone", "+1 415 dot 555 dot 0100"),
        "host 192 dot 168 dot 0 dot 1 is up": ("ip", "192 dot 168 dot 0 dot 1"),
        "host one nine two dot one six eight dot zero dot one": ("ip", "one nine two dot one six eight dot zero dot one"),
        "host 192[.]168[.]0[.]1": ("ip", "192[.]168[.]0[.]1"),
    }
    for text, (kind, source) in cases.items():
        more = pii.detect(text)[1]
        assert [(k, text[a:b]) for k, spans in more.items() for a, b in spans] == [(kind, source)], (text, more)


def test_one_look_alike_letter_anywhere_hides_no_part():
    looks = dict(zip("aeopcyx", "аеорсух"))  # Cyrillic letters
    address = "joey.pax@example.com"
    for i, c in enumerate(address):
        if c in looks:
            text = f"write to {address[:i]}{looks[c]}{address[i + 1:]} today"
            base, more = pii.detect(text)
            assert (9, 9 + len(address)) in more["email"], text
            assert base["email"] == [m for m in _plain(text)["email"]]


def test_fast_search_skips_no_match():
    rng = random.Random(4)
    parts = ["one", "5", "+", "plus", " ", " ", " ", "  ", ", ", "-", ".", " dot ", "[.]", " ( dot ) ", " at ", "@", " @ ", "{at}", "\n", "jane", "de", "12"]
    found = 0
    for _ in range(60_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(2, 16)))
        for needed, pattern, _output in pii._CHAIN:
            if pattern.search(text):
                found += 1
                # A written address of numbers needs no other reading.
                assert any(p.search(text) for p in needed) or pattern is pii._SPOKEN_IP, (pattern.pattern, text)
    assert found > 1000


def test_words_that_look_like_a_disguise_stay_alone():
    for text in ("look at the dot matrix", "we arrived at home.The door was open", "it is 3 dot 5 or 4 dot 1", "thanks @john.smith",
                 "error at java.lang.String", "1 2 3 4 5 6 7 8 9 10"):
        assert not any(pii.detect(text)[1].values()), text


def test_clean_text_and_plain_finds_stay_alone():
    for text in ("look at the polka dot dress", "meet at noon. dot the i", "one two three four", "Он пришёл в дом", "f(at) and x[.]",
                 "one, two, three and four or five", "jane@example.com at home dot", ""):
        assert not any(pii.detect(text)[1].values()), text


def test_nulls_and_very_long_texts(spark):
    rows = [(1, None), (2, ""), (3, "1" * 300_000), (4, "a" * 300_000 + "@"), (5, "@" * 100_000), (None, "a@b.cd"), (6, "a@b.cd"), (6, "a@b.cd")]
    got = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), len(r.spans)) for r in got) == sorted((str(i), int(t == "a@b.cd")) for i, t in rows)


def test_numbers_of_very_many_digits():
    assert pii.find("1.2.3." + "0" * 5000 + "4")["ip"] == [(0, 5007)]
    assert pii.find("1.2.3." + "9" * 5000)["ip"] == []
