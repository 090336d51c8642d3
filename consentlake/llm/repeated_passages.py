"""Removing passages that stand in the corpus more than once.

Texts are cut into sentences, at commas and the like too, so that a passage
quoted in the middle of another sentence still has whole ones. Where no mark
ends a sentence for long, as in lists and tables, it is cut behind words that
their own hash picks, so copies are cut alike whatever surrounds them. From every
sentence on, a span takes the fewest sentences (two at least) that together
have ``MIN_WORDS`` words. Spans are hashed and met across the whole corpus;
all but the first of equal spans are repeats, and every sentence that a
repeat covers is removed.

The first of equal spans is the one in the document with the smallest id,
and in it the earliest. Rows with the same id count as one document. Two
different spans share a 64-bit hash with a probability of about one in ten
million even among a trillion spans.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm.texts import annotate, column, join_counted, table
from consentlake.session import ensure_checkpoint_dir

SENTENCE_ENDS = frozenset(b".!?;:,")
ENDS = tuple(bytes([end]) for end in SENTENCE_ENDS)
CLOSERS = b"\"')]}"
MIN_WORDS = 20
# Sentences of more words are cut: behind one word in CUT_WORDS on average, and at the latest after MOST_WORDS.
LONG_SENTENCE = 20
CUT_WORDS = 4
MOST_WORDS = 80
WORD = re.compile(r"[^ \t-\r]+[ \t-\r]*")
SPANS = "array<struct<start:int, end:int>>"


def sentence_ends(words: list[bytes]) -> list[int]:
    """The number of words up to the end of each sentence; the last one ends with the text."""
    ends: list[int] = []
    marked = [i for i, word in enumerate(words, 1) if word[-1] in SENTENCE_ENDS or (word[-1] in CLOSERS and word.rstrip(CLOSERS)[-1:] in ENDS)]
    start = 0
    for end in [*marked, len(words)]:
        if end - start > LONG_SENTENCE:
            for i in range(start + 1, end):
                if i - start >= MOST_WORDS or xxhash.xxh32_intdigest(words[i - 1]) % CUT_WORDS == 0:
                    ends.append(i)
                    start = i
        if end > start:
            ends.append(end)
        start = end
    return ends


def spans(text: bytes | None, min_words: int = MIN_WORDS) -> list[dict]:
    """The hash of every span of one text, with its first word and the word after its last."""
    words = (text or b"").split()
    if len(words) < min_words:
        return []
    ends = sentence_ends(words)
    starts = [0, *ends[:-1]]
    last = np.maximum(np.searchsorted(ends, np.array(starts) + min_words), np.arange(1, len(ends) + 1))
    digest = xxhash.xxh64_intdigest
    return [
        {"hash": digest(b" ".join(words[start : ends[k]])) - (1 << 63), "start": start, "end": ends[k]}
        for start, k in zip(starts, last.tolist(), strict=True)
        if k < len(ends)
    ]


def repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with repeats: ``doc_id``, ``spans`` and ``first_ids``.

    ``spans`` are the repeated ones as (start, end) in words, in order;
    ``first_ids`` are the documents that keep them. NULL ids and NULL, empty or short texts have none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    schema = "spans array<struct<hash:long, start:int, end:int>>"
    found = annotate(docs.where(column(doc_id).isNotNull()), lambda texts: (list(map(spans, texts)),), schema, [doc_id], text)
    every = found.select(F.col("row").getField(doc_id).alias("doc_id"), F.inline("spans")).checkpoint()
    firsts = (
        every.groupBy("hash")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .checkpoint()
    )
    later = join_counted(every, firsts, "hash", every.count()).where(F.struct("doc_id", "start") != F.col("first"))
    return later.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.array_sort(F.collect_set("first.doc_id")).alias("first_ids"),
    )


def joined(stretches: list) -> list[tuple[int, int]]:
    """(start, end) pairs in order, with overlapping ones put together."""
    done: list[tuple[int, int]] = []
    for start, end in sorted(stretches):
        if done and start <= done[-1][1]:
            done[-1] = (done[-1][0], max(end, done[-1][1]))
        else:
            done.append((start, end))
    return done


def cut_out(text: str, stretches: list) -> str:
    """The text without the given stretches of words; the rest keeps its spacing."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in joined(stretches):
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents with all their columns, repeated passages cut out of the text."""
    found = repeats(docs, doc_id, text).select(F.col("doc_id").alias("_id"), F.col("spans").alias("_spans"))
    packed = docs.select(F.struct("*").alias("row"), column(doc_id).alias("_key"))
    both = packed.join(found, F.col("_key") == F.col("_id"), "left")

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, stretches: pd.Series) -> pd.Series:
        return pd.Series([cut_out(t, [(s["start"], s["end"]) for s in x]) for t, x in zip(texts, stretches, strict=True)], dtype=object)

    old = F.col("row").getField(text)
    new = F.when(F.col("_spans").isNotNull(), cleaned(F.coalesce(old, F.lit("")), F.coalesce("_spans", F.array().cast(SPANS))))
    return both.withColumn("_new", F.coalesce(new, old)).select(
        *[(F.col("_new") if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns]
    )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that repeat passages of earlier ones, with the passages' places and first documents."""
    found = repeats(table(spark, folder, "documents"))
    return found.select("doc_id", F.size("spans").cast("long").alias("n_repeats"), "spans", "first_ids")
