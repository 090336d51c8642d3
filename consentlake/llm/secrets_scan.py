"""Finding passwords, tokens and keys in texts.

Fixed patterns find assignments to telling names, access key ids and long
hexadecimal strings. Further strings near a telling word are judged by their
novelty: how many bytes they add to the compressed text around them. The
compressor (zstandard) is primed with a dictionary of code identifiers, so
names, words and whatever the surrounding text repeats cost next to nothing,
while a secret costs as much as random characters of its alphabet would in its
place. Strings count whole, however long they are, and after a find the
search goes on with the string right behind it, so all lines of a key are found.
"""

from __future__ import annotations

import builtins
import keyword
import random
import re
import string
import sys
from functools import lru_cache

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm.texts import annotate, table

KINDS = ("assign", "access", "hex", "novel")
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}+")  # only whole runs are matched, as each match takes all it can

SENSITIVE = re.compile(r"(?:passw|secret|token|credential|private|auth|bearer|api.?key|access.?key)[a-z_-]*", re.IGNORECASE)
SENSITIVE_HINTS = (b"passw", b"secret", b"token", b"credential", b"private", b"auth", b"bearer", b"key")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=~!@#$%^&*-]{12,}+")
REACH = 48
ADJOINING = 4
AROUND = 512

# A secret costs at least this share of what random strings cost, and two bytes; short strings compress unevenly.
NOVELTY = 0.85
SLACK = 2
RANDOM_STRINGS = 3
HEXADECIMAL = "0123456789abcdef"
ALPHABETS = (string.ascii_lowercase, string.ascii_uppercase, string.digits)

Span = tuple[int, int, str]


def pattern_spans(text: str, folded: bytes) -> list[Span]:
    """Every (start, end, kind) that the fixed patterns find; ``folded`` is the text in lower case."""
    spans: list[Span] = []
    if any(name in folded for name in NAMES):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"akia" in folded:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    """Spans by start, then by kind as listed."""
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


@lru_cache(maxsize=1)
def compressor() -> zstandard.ZstdCompressor:
    """A compressor that knows the identifiers of common code."""
    identifiers = sorted({*keyword.kwlist, *dir(builtins), *sys.stdlib_module_names, *dir(str), *dir(dict)})
    primed = zstandard.ZstdCompressionDict(" ".join(identifiers).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=19, dict_data=primed, write_content_size=False, write_checksum=False)


def random_strings(value: str) -> list[str]:
    """Random strings as long as ``value`` and of its alphabet; always the same ones for the same value.

    The alphabet has all letters of a case and all digits if the value has one of them, and the value's own symbols.
    """
    alphabet = HEXADECIMAL
    if not set(value) <= set(HEXADECIMAL):
        symbols = sorted(set(value).difference(*ALPHABETS))
        alphabet = "".join([*(a for a in ALPHABETS if not set(a).isdisjoint(value)), *symbols])
    pick = random.Random(value)
    return ["".join(pick.choices(alphabet, k=len(value))) for _ in range(RANDOM_STRINGS)]


def is_novel(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` compresses as badly between what surrounds it as random characters do."""
    around = (text[max(0, start - AROUND) : start] + text[end : end + AROUND]).encode()
    compress = compressor().compress
    known = len(compress(around))

    def added(value: str) -> int:
        return len(compress(around + value.encode())) - known

    value = text[start:end]
    own = added(value)
    if own < NOVELTY * len(value) / 2:  # no alphabet of more than 16 characters costs so little
        return False
    return own >= NOVELTY * min(len(value), *map(added, random_strings(value))) + SLACK


def novel_spans(text: str, known: list[Span]) -> list[Span]:
    """Strings near a telling word, not found by a pattern, that do not compress, and those that adjoin them.

    A string without a digit or with only digits is a word or a number, not a secret.
    """
    judged: dict[int, bool] = {}
    found: list[Span] = []
    for word in SENSITIVE.finditer(text):
        limit = word.end() + REACH
        for match in CANDIDATE.finditer(text, word.end()):
            start, end = match.span()
            if start > limit:
                break
            if start not in judged:
                value = match[0]
                mixed = any(map(str.isdigit, value)) and any(map(str.isalpha, value))
                free = all(end <= s or e <= start for s, e, _ in known)
                judged[start] = mixed and free and is_novel(text, start, end)
                if judged[start]:
                    found.append((start, end, "novel"))
            if judged[start]:
                limit = max(limit, end + ADJOINING)
    return found


def scan(text: bytes | None) -> tuple[list[Span], list[Span]]:
    """What the patterns find in one text, and that with the novel strings."""
    if not text:
        return [], []
    decoded, folded = text.decode(), text.lower()
    base = pattern_spans(decoded, folded)
    more = novel_spans(decoded, base) if any(hint in folded for hint in SENSITIVE_HINTS) else []
    return base, in_order([*base, *more])


def listed(spans: list[Span]) -> str:
    """Spans as text: kind:start:end, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def with_secrets(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``row`` (the kept columns), ``base`` and ``spans`` of every whole text.

    Both list spans as kind:start:end, counted in characters. NULL and empty
    texts have none; repeated rows are scanned each.
    """

    def compute(texts: list) -> list[list]:
        found = [scan(t) for t in texts]
        return [[listed(base) for base, _ in found], [listed(every) for _, every in found]]

    return annotate(docs, compute, "base string, spans string", keep, text)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets every document holds, and where."""
    found = with_secrets(table(spark, folder, "documents"), ["doc_id"])
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("row.doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")
