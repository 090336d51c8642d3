"""Finding benchmark text in training documents with suffix arrays.

Each batch of training documents is a shard with a suffix array: the places
in its word sequence, sorted by the words that follow. Every suffix of every
benchmark item is looked up in it by binary search, which gives the places
where its first words stand verbatim. From there a match is followed as far
as it goes in any item, so every passage reported stands word for word in the
item named, and no longer common passage holds it.

A place whose first two words start no benchmark suffix cannot match any, so
it is left out before the sort. Benchmark text is handled in blocks of
bounded size, each searched against all documents.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm.texts import annotate, column, table
from consentlake.session import ensure_checkpoint_dir

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW = 10
BLOCK_BYTES = 16 << 20

MATCHES = "array<struct<start:int, end:int, items:array<string>, item:string, item_start:int>>"
ITEM_END = 0xFFFFFFFF


def words(text: bytes | None) -> list[bytes]:
    """The words of a text, A-Z in lower case."""
    return WORD.findall((text or b"").lower())


def suffix_array(ids: np.ndarray, longest: int) -> np.ndarray:
    """All places of ``ids`` in the order of their next ``longest`` numbers, by prefix doubling."""
    rank, known = np.unique(ids, return_inverse=True)[1], 1
    while known < longest:
        following = np.zeros(len(rank), dtype=np.int64)
        following[: max(0, len(rank) - known)] = rank[known:] + 1
        rank, known = np.unique(rank * (len(rank) + 1) + following, return_inverse=True)[1], 2 * known
    return np.argsort(rank, kind="stable")


class Suffixes:
    """The suffixes of a block of benchmark items.

    Documents are searched for the first ``window`` words of each. Only
    suffixes of at least so many words can show a match; an item of fewer
    words counts as one suffix as a whole. Matches are then followed through
    the whole items.
    """

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int = WINDOW):
        self.window = window
        self.number: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        whole: list[int] = []
        self.names: list[str | None] = []
        self.starts: list[int] = []
        for item, text in sorted(items, key=lambda i: (i[0] or "", i[1])):
            ids = [self.number.setdefault(w, len(self.number) + 1) for w in words(text)]
            self.names.append(item)
            self.starts.append(len(whole))
            whole += [*ids, ITEM_END]
            for start in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[start : start + window]), set()).update([item] if item is not None else [])
        keys = sorted(owners)
        self.longest = max(np.diff([*self.starts, len(whole)]), default=0)
        self.order = suffix_array(np.array(whole, dtype=np.int64), self.longest)
        self.whole = np.array(whole, dtype=">u4").tobytes()
        self.lengths = np.array([len(k) for k in keys], dtype=np.int64)
        self.items = [sorted(owners[k]) for k in keys]
        ids = np.zeros((len(keys), window), dtype=">u4")
        for row, key in zip(ids, keys, strict=True):
            row[: len(key)] = key
        self.low = _sortable(ids)
        for row, key in zip(ids, keys, strict=True):
            row[len(key) :] = 0xFFFFFFFF
        self.high = _sortable(ids)
        size = len(self.number) + 1
        self.size = size
        self.single = np.unique([k[0] for k in keys if len(k) == 1]).astype(np.int64)
        self.pairs = np.unique([k[0] * size + k[1] for k in keys if len(k) > 1]).astype(np.int64)

    def search(self, texts: list[list[bytes]]) -> list[list[dict]]:
        """For each text its longest matches."""
        get = self.number.get
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        # Texts lie one after the other, with unknown words between them.
        starts = np.concatenate([[0], np.cumsum(lengths + self.window)])
        ids = np.zeros(starts[-1] + 1, dtype=np.int64)
        for start, text in zip(starts, texts, strict=False):
            ids[start : start + len(text)] = [get(w, 0) for w in text]
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        places = self._candidates(ids)
        if not len(places):
            return found
        keys = _sortable(ids[places[:, None] + np.arange(self.window)].astype(">u4"))
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], places[order]
        first = np.searchsorted(keys, self.low, side="left")
        last = np.searchsorted(keys, self.high, side="right")
        owner = np.searchsorted(starts, places, side="right") - 1
        for suffix in np.flatnonzero(last > first):
            for i in range(first[suffix], last[suffix]):
                start = int(places[i] - starts[owner[i]])
                found[owner[i]].append((start, start + int(self.lengths[suffix]), int(suffix)))
        return [self._passages(f, ids[at : at + n]) if f else [] for f, at, n in zip(found, starts, lengths, strict=False)]

    def follow(self, ids: np.ndarray) -> tuple[int, int]:
        """How many of the first words stand together in some item, and where among all items' words."""
        wanted = ids[: self.longest].astype(">u4")
        key, best = wanted.tobytes(), (0, 0)
        at = bisect_left(self.order, key, key=lambda place: self.whole[4 * place : 4 * place + len(key)])
        for place in self.order[max(0, at - 1) : at + 1].tolist():
            there = np.frombuffer(self.whole[4 * place : 4 * place + len(key)], dtype=">u4")
            differ = np.flatnonzero(there != wanted[: len(there)])
            best = max(best, (int(differ[0]) if len(differ) else len(there), place))
        return best

    def _passages(self, found: list[tuple[int, int, int]], ids: np.ndarray) -> list[dict]:
        """The common passages that no longer one holds, from the (start, end, suffix) of all occurrences."""
        runs = []
        places = {start for start, end, _ in found if end - start == self.window}
        reached = 0
        for start in sorted(places):
            if start + self.window <= reached and reached - self.window + 1 not in places:
                continue  # no match goes on beyond the end of the last one
            length, place = self.follow(ids[start:])
            if start + length > reached:
                reached = start + length
                item = int(np.searchsorted(self.starts, place, side="right")) - 1
                runs.append((start, -reached, self.names[item], place - self.starts[item]))
        for start, end, suffix in found:
            if end - start < self.window:
                runs.append((start, -end, next(iter(self.items[suffix]), None), 0))
        passages: list[dict] = []
        for start, end, item, place in sorted(runs, key=lambda r: r[:2]):
            if not passages or -end > passages[-1]["end"]:
                passages.append({"start": start, "end": -end, "items": set(), "item": item, "item_start": place})
        ends = [p["end"] for p in passages]
        for _, end, suffix in found:
            passages[bisect_left(ends, end)]["items"].update(self.items[suffix])
        return [p | {"items": sorted(p["items"])} for p in passages]

    def _candidates(self, ids: np.ndarray) -> np.ndarray:
        known = np.flatnonzero(ids)
        pair = ids[known] * self.size + ids[np.minimum(known + 1, len(ids) - 1)]
        may = _among(pair, self.pairs)
        if len(self.single):
            may |= _among(ids[known], self.single)
        return known[may]


def _sortable(ids: np.ndarray) -> np.ndarray:
    """Rows of big-endian integers as byte strings, which sort as the rows do."""
    rows = np.array(ids, dtype=">u4", order="C")
    return rows.view(f"S{4 * rows.shape[1]}").ravel()


def _among(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    if not len(members):
        return np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(members, values), len(members) - 1)
    return members[at] == values


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> list[Iterable]:
    """Functions that read the benchmark's items block by block, each of about ``block_bytes``.

    Items are dealt to blocks by their content, so what reaches the driver at
    a time is bounded. Items without a text are left out; those without an id
    are searched for like others, but no match names them.
    """
    items = benchmark.select(column("item_id").cast("string").alias("item"), column("text").cast("binary").alias("text"))
    items = items.dropna(subset="text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes)
    dealt = F.pmod(F.xxhash64("item", "text"), F.lit(max(1, blocks)))
    return [items.where(dealt == block) for block in range(blocks)]


def contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str], window: int = WINDOW, text: str = "text") -> DataFrame:
    """``row`` (the kept columns), ``n_words`` and ``matches`` of every document.

    A match is a passage (``start`` and ``end`` count words) that stands word
    for word in ``item`` from its word ``item_start`` on, and is part of no
    longer one; ``items`` are the ids of all items of which it repeats
    ``window`` words or the whole. Matches may overlap. NULL and empty texts
    have no words and no matches.
    """
    spark = docs.sparkSession
    blocks = benchmark_blocks(benchmark)
    state = docs.select(
        F.struct(*[column(c).alias(c) for c in keep]).alias("row"),
        column(text).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(MATCHES).alias("matches"),
    )
    if not blocks:
        counted = annotate(state, lambda texts: ([len(words(t)) for t in texts],), "n_words long", ["row", "matches"])
        return counted.select("row.row", "n_words", "row.matches")
    for number, block in enumerate(blocks):
        shared = spark.sparkContext.broadcast(Suffixes([tuple(r) for r in block.collect()], window))

        def compute(texts: list, shared=shared) -> tuple[list, list]:
            split = [words(t) for t in texts]
            found = shared.value.search(split)
            return [len(t) for t in split], found

        more = number + 1 < len(blocks)
        carried = ["row", "matches", "text"] if more else ["row", "matches"]
        searched = annotate(state, compute, f"n_words long, found {MATCHES}", carried)
        state = searched.select(
            *[F.col("row").getField(c).alias(c) for c in carried], "n_words", "found"
        ).withColumn("matches", F.concat("matches", "found")).drop("found")
        if more:
            ensure_checkpoint_dir(spark)
            state = state.checkpoint()
    return state.select("row", "n_words", "matches")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), ["doc_id"])
    items = F.array_sort(F.array_distinct(F.flatten(F.col("matches.items"))))
    return found.select(
        "row.doc_id",
        "n_words",
        covered_words().alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def covered_words():
    """The number of words in any match, counted once."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        F.array_sort("matches"),
        start,
        lambda acc, m: F.struct(
            (acc["n"] + F.greatest(m["end"] - F.greatest(m["start"], acc["end"]), F.lit(0))).alias("n"),
            F.greatest(acc["end"], m["end"]).alias("end"),
        ),
        lambda acc: acc["n"],
    )


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark passage, with all their columns.

    NULL and empty texts stay, repeated rows stay each, and an empty benchmark
    leaves all documents.
    """
    return contamination(docs, benchmark, docs.columns).where(F.size("matches") == 0).select("row.*")
