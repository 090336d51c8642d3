"""Packing tokenized documents into training sequences by minimum bin slack.

A sequence is filled with the combination of available lengths that leaves
the least room: a dynamic program keeps, as the bits of one integer, every
total that the lengths seen so far can reach, and the highest bit names the
fullest feasible combination. That combination is removed and the next
sequence is filled.

Only the number of documents of each length matters for this, a table of at
most ``limit`` rows at any corpus size. A combination is used as often as
its lengths last, so the number of different combinations is bounded too.
Documents then find their places by their rank among those of equal length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consentlake.llm.texts import annotate, table
from consentlake.session import ensure_checkpoint_dir

# How the vocabulary's byte-level tokenizer splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


class Encoder:
    """Token ids of whole texts as little-endian unsigned 32-bit integers.

    The ids are those of the byte-level BPE vocabulary in a rank file.
    Written-out special tokens become their ids.
    """

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.library = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=SPECIAL)

    def __call__(self, text: bytes | None) -> bytes:
        if not text:
            return b""
        return self.library.encode_to_numpy(text.decode(), allowed_special="all").astype("<u4").tobytes()


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> Encoder:
    """One encoder per worker process and vocabulary."""
    return Encoder(ranks)


def cut(ids: bytes, limit: int) -> Iterator[tuple[int, bytes]]:
    """(start, ids) of each piece: whole ``limit``-token pieces after a first one that may be shorter."""
    n = len(ids) // 4
    start, end = 0, n % limit or min(n, limit)
    while start < n:
        yield start, ids[4 * start : 4 * end]
        start, end = end, end + limit


def pieces(docs: DataFrame, ranks: bytes, keep: list[str], limit: int = SEQUENCE_TOKENS, text: str = "text", with_ids: bool = False) -> DataFrame:
    """The tokenized pieces of every whole text, each ended by the end-of-document id.

    Columns: ``row`` (the kept columns), ``piece``, ``start``, ``length``,
    ``ids_crc32`` and, if asked for, ``ids`` (little-endian 32-bit). NULL and
    empty texts give one piece with the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def compute(texts: list) -> tuple[list]:
        encode = encoder(shared.value)
        return (
            [
                [
                    {"piece": i, "start": start, "length": len(ids) // 4, "ids_crc32": zlib.crc32(ids), "ids": ids if with_ids else None}
                    for i, (start, ids) in enumerate(cut(encode(text) + end, limit))
                ]
                for text in texts
            ],
        )

    schema = "pieces array<struct<piece:int, start:long, length:long, ids_crc32:long, ids:binary>>"
    cut_up = annotate(docs, compute, schema, keep, text).select("row", F.inline("pieces"))
    return cut_up if with_ids else cut_up.drop("ids")


@dataclass
class Plan:
    """Where pieces of each length go: arrays sorted by (length, first rank)."""

    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    sequence: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    offset: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    copies: np.ndarray = field(default_factory=lambda: np.ones(0, np.int64))


RANK_BITS = 48


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How often to take each length so that the total comes closest to ``room``.

    The longest available length is always taken, so no long piece is left
    for sequences that could not hold another.
    """
    largest = max(length for length, n in counts.items() if n)
    room -= largest
    mask = (1 << room + 1) - 1
    reach, steps = 1, []
    for length in sorted((x for x, n in counts.items() if n and x <= room), reverse=True):
        left, times = min(counts[length] - (length == largest), room // length), 1
        while left > 0:
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= reach << length * times & mask
            left -= times
            times *= 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {largest: 1}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            chosen[length] = chosen.get(length, 0) + times
    return chosen


def plan_sequences(counts: dict[int, int], limit: int = SEQUENCE_TOKENS) -> Plan:
    """Fills sequences until every piece counted in ``counts`` (by length) has a place."""
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    rows, sequence = [], 0
    while left:
        chosen = fullest(left, limit)
        repeats = min(left[length] // times for length, times in chosen.items())
        offset = 0
        for length, times in chosen.items():
            rows.append((length << RANK_BITS | used[length], sequence, offset, times))
            used[length] += repeats * times
            offset += length * times
            left[length] -= repeats * times
            if not left[length]:
                del left[length]
        sequence += repeats
    return Plan(*np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T.copy())


def place(plan: Plan, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of pieces given by length and rank among equals."""
    key = (length << RANK_BITS) | rank
    at = np.searchsorted(plan.keys, key, side="right") - 1
    nth = key - plan.keys[at]
    copies = plan.copies[at]
    return plan.sequence[at] + nth // copies, plan.offset[at] + nth % copies * length


def pack(cut_up: DataFrame, limit: int = SEQUENCE_TOKENS, spread: int = 512) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``limit``.

    Ranks among pieces of equal length are counted within ``spread`` groups
    per length, so that even a length that most pieces share is ranked by
    many tasks. The pieces are numbered and written to the checkpoint folder
    first, so a task that runs again gives every piece the same rank.
    """
    spark = cut_up.sparkSession
    ensure_checkpoint_dir(spark)
    names = cut_up.columns
    dealt = cut_up.withColumn("_group", (F.rand(seed=7) * spread).cast("int")).withColumn("_number", F.monotonically_increasing_id()).checkpoint()
    sizes = dealt.groupBy("length", "_group").count().collect()  # at most limit * spread rows
    totals: dict[int, int] = {}
    first = np.zeros((limit + 1, spread), dtype=np.int64)
    for row in sorted(sizes):
        first[row["length"], row["_group"]] = totals.get(row["length"], 0)
        totals[row["length"]] = totals.get(row["length"], 0) + row["count"]
    shared = spark.sparkContext.broadcast((plan_sequences(totals, limit), first))
    ranked = dealt.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_group").orderBy("_number")) - 1)
    packed = ranked.select(F.struct(*names).alias("piece"), "length", "_group", F.col("_rank").cast("long").alias("_rank"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, starts = shared.value
        for batch in batches:
            length, group, rank = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2, 3))
            sequence, offset = place(plan, length, starts[length, group] + rank)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sequence), pa.array(offset)], names=["piece", "sequence_id", "offset"])

    schema = packed.select("piece").schema.add("sequence_id", "long").add("offset", "long")
    return packed.mapInArrow(run, schema).select("piece.*", "sequence_id", "offset")


def read_ranks(tokenizers: str | None = None) -> bytes:
    """The rank file of the byte-level vocabulary in a folder of tokenizers."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The length, checksum and place in a training sequence of every piece of every document."""
    docs = table(spark, folder, "documents")
    return pack_documents(docs, with_ids=False)


def pack_documents(docs: DataFrame, with_ids: bool = True) -> DataFrame:
    """Tokenizes and packs documents with a ``doc_id`` and a ``text``.

    Every piece has its token ids (``ids``, little-endian 32-bit), unless only
    lengths, places and checksums are asked for. Repeated rows are packed each; an empty table gives no pieces.
    """
    cut_up = pieces(docs, read_ranks(), ["doc_id"], with_ids=with_ids)
    return pack(cut_up.select("row.doc_id", *[c for c in cut_up.columns if c != "row"]))
