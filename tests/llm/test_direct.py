"""Counts, patterns and passages against direct versions; all credentials and personal data are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import string
from collections import Counter

import pytest

from consentlake.llm import packing, personal_data, quality_rules, repeated_passages, secrets_scan

SPACE = " \t\n\v\f\r"
BASE64 = string.ascii_letters + string.digits + "+/"


def made_up(pick, pieces, n):
    return "".join(pick.choice(pieces) for _ in range(pick.randrange(n)))


def test_quality_counts():
    pick = random.Random(1)
    for _ in range(2_000):
        text = made_up(pick, ["a", "b", "é", "#", "$", " ", " ", "\n", "\t", "a b a b c ", "x y", "B"], 40)
        words = [w for w in re.split(f"[{SPACE}]+", text) if w]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if line.strip(SPACE)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert quality_rules.measure(text.encode())[:5] == expected


def matches(pattern, text, keeps):
    return [m.span() for m in re.finditer(pattern, text) if keeps(m)]


def test_secret_patterns():
    pick = random.Random(2)
    pieces = ["password", "ToKeN", "api_key", "APIKEY", "secret", '"', "'", " ", ":", "=", "abc", "ab12", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "é", "\n", "."]
    for _ in range(3_000):
        text = made_up(pick, pieces, 16)
        assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        expected = [(*s, "assign") for s in matches(assign, text, lambda m: len(m[1]) >= 6)]
        expected += [(*s, "access") for s in matches("AKIA[A-Z0-9]+", text, lambda m: len(m[0]) >= 20)]
        expected += [(*s, "hex") for s in matches("[0-9a-f]+", text, lambda m: len(m[0]) >= 24)]
        assert sorted(secrets_scan.pattern_spans(text, text.encode().lower())) == sorted(expected)


def passes_luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_patterns():
    pick = random.Random(3)
    pieces = ["ann", "@", "mail", ".", "example", "+", "1", "22", "555", "4111", " ", "-", "(", ")", "1111", "256", "\n", "é", "4111 1111 1111 1111"]

    def digits(m):
        return re.sub(r"\D", "", m[0])

    for _ in range(5_000):
        text = made_up(pick, pieces, 18)
        found = {
            "email": matches(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text, lambda m: True),
            "ip": matches(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
            "card": matches(r"[0-9]([\x20-]?[0-9])+", text, lambda m: 14 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
            "phone": matches(r"\+[0-9][\x20().0-9-]+[0-9]", text, lambda m: 10 <= len(digits(m)) <= 15),
        }
        expected = sorted((*span, kind) for kind, own in found.items() for span in own)
        assert sorted(personal_data.pattern_spans(text)) == expected


def test_packed_ids_equal_the_library():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = packing.Encoder(packing.read_ranks())
    pick = random.Random(4)
    for _ in range(500):
        text = made_up(pick, ["the ", "don't", " 12", "\n\n", "é", "漢字", "Word", "  ", "...", "😀", "\t"], 30)
        ids = library.encode(text, add_special_tokens=False).ids
        assert encode(text.encode()) == b"".join(i.to_bytes(4, "little") for i in ids)


@pytest.mark.parametrize("length", [20, 40, 64, 300, 5_000])
def test_long_secrets_are_found_whole(length):
    pick = random.Random(length)
    found = 0
    for _ in range(20):
        secret = "".join(pick.choices(BASE64, k=length - 2)) + "a1"
        text = f"Some words before it. The credential for the build server: {secret} and some more words after it."
        found += any(text[a:b] == secret for a, b, _ in secrets_scan.scan(text.encode())[1])
    assert found >= 17


def test_every_line_of_a_private_key_is_found_and_code_is_left_alone():
    pick = random.Random(7)
    lines = ["".join(pick.choices(BASE64, k=64)) for _ in range(24)]
    text = "see below\n-----BEGIN RSA PRIVATE KEY-----\n" + "\n".join(lines) + "\n-----END RSA PRIVATE KEY-----\nthat was it"
    assert {text[a:b] for a, b, _ in secrets_scan.scan(text.encode())[1]} == set(lines)
    with open(secrets_scan.__file__, encoding="utf-8") as code:
        assert not [kind for *_, kind in secrets_scan.scan(code.read().encode())[1] if kind == "novel"]


def test_passages_without_marks_have_the_same_spans_in_any_text():
    pick = random.Random(5)
    for n in (50, 60, 400):
        passage = " ".join("".join(pick.choices(string.ascii_lowercase, k=5)) for _ in range(n))
        around = [" ".join("".join(pick.choices(string.ascii_lowercase, k=6)) for _ in range(30)) for _ in range(4)]
        texts = [f"{around[0]} {passage} {around[1]}", f"{around[2]}.\n{passage}\n{around[3]}"]
        shared = [s for s in repeated_passages.spans(texts[0].encode()) if s["hash"] in {t["hash"] for t in repeated_passages.spans(texts[1].encode())}]
        covered = {i for s in shared for i in range(s["start"], s["end"])}
        assert len(covered) >= n - 40 and covered <= set(range(30, 30 + n))
    assert repeated_passages.spans(b"word " * 200)
    closed = 'one two (three four.) five six "seven eight!" nine'.split()
    assert repeated_passages.sentence_ends([w.encode() for w in closed]) == [4, 8, 9]
