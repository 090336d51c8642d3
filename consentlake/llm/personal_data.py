"""Finding and masking personal data: e-mail and IP addresses, card and phone numbers.

Fixed patterns find what is written in the usual way. A character tagger
(``tagger``) finds further spans in other spellings. It is trained on the
patterns' own finds in a bounded sample for each kind, some of them respelled
(numbers without a country code, addresses with blanks or a written "at").

All four kinds contain a digit or an at sign, or its written form next to
other parts of an address, so the tagger reads every stretch of text around
those, in overlapping windows. Each place takes its tag from the window that
shows most of its surroundings; spans are put together over the whole text.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm.tagger import Tagger, encode
from consentlake.llm.texts import annotate, column, table
from consentlake.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number can only start where no digit precedes it, which keeps long runs of digits cheap.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WIDTH = 64
STRIDE = 32
MARK = re.compile(r"[0-9@]|\(at\)|\[at\]")
MARGIN = 32
SAMPLE_DOCUMENTS = 1_000
SAMPLE_CHARACTERS = 20_000

Span = tuple[int, int, str]


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    return 14 <= len(digits := _digits(text)) <= 19 and luhn(digits)


def _is_phone(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Every (start, end, kind) that the fixed patterns find, leftmost first and apart within a kind."""
    spans, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (match := DOMAIN.match(text, at)):
            done = match.end()
            spans.append((start, done, "email"))
        at = text.find("@", max(at + 1, done))
    for kind, pattern, holds in (("ip", IP, _is_ip), ("card", CARD, _is_card), ("phone", PHONE, _is_phone)):
        spans += [(*m.span(), kind) for m in pattern.finditer(text) if holds(m[0])]
    return in_order(spans)


def in_order(spans: Iterable[Span]) -> list[Span]:
    """Spans by start, then by kind as listed."""
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def listed(spans: Iterable[Span]) -> str:
    """Spans as text: kind:start:end, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def stretches(text: str) -> list[tuple[int, int]]:
    """The parts of a text that may hold personal data, with some text around."""
    found: list[list[int]] = []
    for match in MARK.finditer(text):
        start, end = max(0, match.start() - MARGIN), min(len(text), match.end() + MARGIN)
        if found and start <= found[-1][1]:
            found[-1][1] = end
        else:
            found.append([start, end])
    return [(a, b) for a, b in found]


def windows(start: int, end: int) -> list[int]:
    """Where the overlapping windows over one stretch begin."""
    return list(range(start, max(start + 1, end - STRIDE), STRIDE))


def respelled(value: str, kind: str, pick: random.Random) -> str:
    """The same kind of data in a spelling that the fixed patterns may miss."""
    if kind == "email":
        return value.replace("@", pick.choice([" @ ", " (at) ", "[at]", "@ "]))
    if kind == "phone":
        digits = _digits(value)[-10:]
        return pick.choice(["({}) {}-{}", "{}-{}-{}", "{} {} {}"]).format(digits[:3], digits[3:6], digits[6:])
    if kind == "card":
        return pick.choice([".", "  ", "/"]).join(re.findall("..?.?.?", _digits(value)))
    return value


def examples(texts: Iterable[str], seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Labelled windows: codes and tags, from the patterns' finds and respelled copies of them."""
    pick = random.Random(seed)
    cut, tags = [], []
    for text in texts:
        for variant in range(3):
            parts, labels, at = [], [], 0
            for start, end, kind in pattern_spans(text):
                if start < at:
                    continue
                value = text[start:end] if variant == 0 or pick.random() < 0.3 else respelled(text[start:end], kind, pick)
                parts += [text[at:start], value]
                labels += [np.zeros(start - at, np.int64), np.full(len(value), KINDS.index(kind) + 1)]
                at = end
            if variant and not at:
                break
            whole = "".join([*parts, text[at:]])
            label = np.concatenate([*labels, np.zeros(len(text) - at, np.int64)])
            for start, end in stretches(whole):
                shift = pick.randrange(STRIDE)
                for first in windows(max(0, start - shift), end):
                    cut.append(whole[first : first + WIDTH])
                    tags.append(np.pad(own := label[first : first + WIDTH], (0, WIDTH - len(own))))
    return encode(cut, WIDTH), np.array(tags, dtype=np.int64).reshape(-1, WIDTH)


def sample(docs: DataFrame, text: str = "text", documents: int = SAMPLE_DOCUMENTS) -> list[str]:
    """The beginnings of at most ``documents`` different texts in which the patterns find something.

    Every kind of data has an equal part of them, the first in the order of a
    hash of the text, so neither the order of the rows nor copies matter.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    content = docs.select(F.substring(column(text), 1, SAMPLE_CHARACTERS).alias("text")).where(F.col("text").rlike("[0-9@]"))
    hashed = content.withColumn("hash", F.xxhash64("text"))

    def kinds(texts: list) -> list[list]:
        return [[sorted({kind for _, _, kind in pattern_spans(t.decode())}) for t in texts]]

    found = annotate(hashed, kinds, "kinds array<string>", ["hash"]).select("row.hash", F.explode("kinds").alias("kind")).distinct().checkpoint()
    chosen = {r["hash"] for kind in KINDS for r in found.where(F.col("kind") == kind).orderBy("hash").limit(documents // len(KINDS)).collect()}
    rows = hashed.where(F.col("hash").isin(*chosen)).dropDuplicates(["hash"]).collect() if chosen else []
    return [r["text"] for r in sorted(rows, key=lambda r: r["hash"])]


def train(docs: DataFrame, text: str = "text", documents: int = SAMPLE_DOCUMENTS) -> Tagger | None:
    """A tagger fitted on at most ``documents`` documents; None if the patterns find nothing in any."""
    codes, tags = examples(sample(docs, text, documents))
    if not tags.any():
        return None
    tagger = Tagger(len(KINDS) + 1)
    tagger.fit(codes, tags)
    return tagger


def _plausible(text: str, kind: str) -> bool:
    """The least that a tagged span must show to count as its kind."""
    if kind == "email":
        return re.fullmatch(r"[\w.%+-]+\s?(@|\(at\)|\[at\])\s?[\w-]+(\.[\w-]+)+", text.replace(" (at)", "(at)")) is not None
    if kind == "ip":
        return text.count(".") == 3 and re.fullmatch(r"[0-9.]+", text) is not None and _is_ip(text)
    if kind == "card":
        return re.fullmatch(r"[0-9][0-9 ./-]+[0-9]", text) is not None and _is_card(text)
    return re.fullmatch(r"[+(0-9][0-9 ()./-]+[0-9]", text) is not None and _is_phone(text) and re.search("[^0-9]", text) is not None


def whole_words(text: str, start: int, end: int) -> tuple[int, int]:
    """A tagged span without blanks at its ends, widened to the words it cuts."""
    value = text[start:end]
    start += len(value) - len(value.lstrip())
    end -= len(value) - len(value.rstrip(" .,;"))
    if start >= end:
        return start, start
    joins = "._-"
    while start and (text[start - 1].isalnum() or text[start - 1] in joins):
        start -= 1
    while end < len(text) and (text[end].isalnum() or (text[end] in joins and text[end + 1 : end + 2].isalnum())):
        end += 1
    return start, end


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The spans that the tagger finds in each text."""
    places = [(i, first, a, b) for i, text in enumerate(texts) for a, b in stretches(text) for first in windows(a, b)]
    found: list[list[Span]] = [[] for _ in texts]
    open_span: tuple[int, int, int, int] | None = None  # text, start, end, tag

    def close() -> None:
        if open_span and open_span[3]:
            i, start, end, tag = open_span
            start, end = whole_words(texts[i], start, end)
            if start < end and _plausible(texts[i][start:end], KINDS[tag - 1]):
                found[i].append((start, end, KINDS[tag - 1]))

    for at in range(0, len(places), 2048):
        part = places[at : at + 2048]
        tags = tagger.tag(encode([texts[i][first : first + WIDTH] for i, first, _, _ in part], WIDTH))
        for (i, first, a, b), own in zip(part, tags, strict=True):
            # The middle of a window counts, and its outer half where no other window goes.
            low = 0 if first == a else STRIDE // 2
            high = WIDTH if first + STRIDE >= b - STRIDE else WIDTH - STRIDE // 2
            own = own[: min(high, b - first)]
            edges = [low, *(np.flatnonzero(np.diff(own[low:])) + low + 1).tolist(), len(own)]
            for start, end in zip(edges, edges[1:], strict=False):
                if start >= end:
                    continue
                tag = int(own[start])
                if open_span and open_span[0] == i and open_span[2] == first + start and open_span[3] == tag:
                    open_span = (i, open_span[1], first + end, tag)
                else:
                    close()
                    open_span = (i, first + start, first + end, tag)
    close()
    return found


def all_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text what the patterns find, and that with the tagger's further spans."""
    base = [pattern_spans(t) for t in texts]
    more = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
    return [
        (own, in_order([*own, *(s for s in extra if all(s[1] <= o[0] or o[1] <= s[0] for o in own))]))
        for own, extra in zip(base, more, strict=True)
    ]


def with_spans(docs: DataFrame, tagger: Tagger | None, keep: list[str], text: str = "text") -> DataFrame:
    """``row`` (the kept columns), ``base`` and ``spans`` (as ``listed``), and the ``masked`` text.

    Places count characters. A NULL text has no spans and stays NULL.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    masks = text in keep

    def compute(texts: list) -> list[list]:
        strings = [(t or b"").decode() for t in texts]
        found = all_spans(strings, shared.value)
        masked = [None if not masks or t is None else mask(s, every) for t, s, (_, every) in zip(texts, strings, found, strict=True)]
        return [[listed(base) for base, _ in found], [listed(every) for _, every in found], masked]

    return annotate(docs, compute, "base string, spans string, masked string", keep, text)


def mask(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets."""
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data every document holds, and where."""
    docs = table(spark, folder, "documents")
    found = with_spans(docs, train(docs), ["doc_id"])
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("row.doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def without_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """All documents with all their columns, personal data masked in the text."""
    found = with_spans(docs, train(docs, text), docs.columns, text)
    return found.select(*[(F.col("masked") if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns])
