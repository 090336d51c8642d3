"""Counting a text's tokens by byte-pair merging, without producing them.

Every word starts as a linked list of byte symbols. A heap holds its
adjacent pairs by merge rank; the lowest is popped and merged until no
ranked pair is left. The word's token count is its number of symbols minus
the merges made, so no token identifier is ever looked up.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from functools import lru_cache

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm.texts import annotate, table

CONTEXT_TOKENS = 2048

# Longer pieces rarely come again, and texts without spaces are one piece.
REMEMBERED_BYTES = 32


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class TokenCounter:
    """Counts tokens as a lower-casing word-level BPE tokenizer file defines them.

    Special tokens written out in a text count as one token each. Counts of
    recent words and chunks between spaces are remembered, up to ``remember``
    of each and only those of ``REMEMBERED_BYTES`` or fewer, so the memory
    they take is bounded in every language.
    """

    def __init__(self, definition: str, remember: int = 500_000):
        spec = json.loads(definition)
        model = spec["model"]
        ids = {}

        def number(symbol: str) -> int:
            return ids.setdefault(symbol, len(ids))

        end = model["end_of_word_suffix"] or ""
        self.inner = [number(s) for s in byte_symbols()]
        self.last = [number(s + end) for s in byte_symbols()]
        self.ranks, self.joined = {}, []
        for rank, (left, right) in enumerate(model["merges"]):
            self.ranks[number(left) << 32 | number(right)] = rank
            self.joined.append(number(left + right))
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split)
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]))
        self.remember = remember
        self.known: dict[bytes, int] = {}
        self.merged = lru_cache(remember)(self.merge)

    def merge(self, word: str) -> int:
        """The number of tokens of one word."""
        data = word.encode()
        n = count = len(data)
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self.ranks
        heap = []  # rank of the pair, then the place of its left symbol
        for i in range(n - 1):
            if (rank := ranks.get(symbols[i] << 32 | symbols[i + 1])) is not None:
                heap.append(rank << 32 | i)
        heapq.heapify(heap)
        while heap:
            top = heapq.heappop(heap)
            rank, i = top >> 32, top & 0xFFFFFFFF
            j = after[i]
            if j >= n or symbols[i] < 0 or ranks.get(symbols[i] << 32 | symbols[j]) != rank:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = self.joined[rank], -1
            count -= 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := ranks.get(symbols[i] << 32 | symbols[k])) is not None:
                    heapq.heappush(heap, rank << 32 | i)
            h = before[i]
            if h >= 0 and (rank := ranks.get(symbols[h] << 32 | symbols[i])) is not None:
                heapq.heappush(heap, rank << 32 | h)
        return count

    def chunk(self, chunk: bytes) -> int:
        """The number of tokens of a piece of text between two spaces."""
        text, total = chunk.decode(), 0
        if "<" in text:
            total = len(self.special.findall(text))
            parts = self.special.split(text)
        else:
            parts = [text]
        for part in parts:
            # Lower-casing is per character: a capital sigma never becomes a final one.
            lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.words.findall(lowered):
                total += self.merged(word) if len(word) <= REMEMBERED_BYTES // 4 or len(word.encode()) <= REMEMBERED_BYTES else self.merge(word)
        return total

    def __call__(self, text: bytes | None) -> int:
        if not text:
            return 0
        known, total = self.known, 0
        for chunk in text.split(b" "):
            n = known.get(chunk)
            if n is None:
                n = self.chunk(chunk)
                if len(chunk) <= REMEMBERED_BYTES:
                    if len(known) >= self.remember:
                        known.clear()
                    known[chunk] = n
            total += n
        return total


@lru_cache(maxsize=2)
def counter(definition: str) -> TokenCounter:
    """One counter per worker process and tokenizer."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, definition: str, keep: list[str], text: str = "text") -> DataFrame:
    """``row`` (the kept columns), ``n_bytes`` and ``n_tokens`` of every whole text.

    ``definition`` is the content of a tokenizer's JSON file. NULL and empty
    texts have 0 of both; repeated rows are counted each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def compute(texts: list) -> tuple[list, list]:
        count = counter(shared.value)
        return [len(t or b"") for t in texts], list(map(count, texts))

    return annotate(docs, compute, "n_bytes long, n_tokens long", keep, text)


def token_count_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token count and whether it exceeds a training context."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    counted = count_tokens(table(spark, folder, "documents"), definition, ["doc_id"])
    return counted.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
