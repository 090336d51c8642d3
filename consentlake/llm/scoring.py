"""Scoring every document with models learned from the training documents.

Two models are learned in one pass: word frequencies, as a plain base, and
the byte model of ``byte_model``. A tenth of the documents, chosen by their
id, is held out from both.

Word counts are met in two ways. Words so frequent that only a bounded
number of them can exist are looked up while a text is read; the long tail
is joined on the word. The byte model's symbols are met likewise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm import byte_model as model
from consentlake.llm.texts import annotate, column, table
from consentlake.session import ensure_checkpoint_dir

HELD_OUT_OF = 10
SMOOTHING = 0.1
FREQUENT_WORDS = 500_000
FREQUENT_SYMBOLS = 8_000_000
WORD, BYTES = 0, 1
# How many counts a worker gathers before it adds equal keys up, and how many sums it keeps.
PENDING = 800_000
MOST_KEYS = 1_000_000
# Rows that leave a worker at once.
AT_ONCE = 50_000


def held_out(doc_id: Column) -> Column:
    """True for the documents no model learns from; those without an id are learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_OF == 0, F.lit(False))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words, and how many each text has."""
    split = [t.split() for t in texts]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(w) for words in split for w in words], dtype=np.uint64).view(np.int64)
    return hashes, np.array([len(words) for words in split], dtype=np.int64)


class Tally:
    """Counts integer keys, in training texts and in all, adding equal ones up from time to time."""

    def __init__(self) -> None:
        # Keys, how often training texts hold them, and how often all do.
        self.parts: list[list[np.ndarray]] = []
        self.pending = 0

    def add(self, keys: np.ndarray, training: bool) -> None:
        distinct, counts = np.unique(keys, return_counts=True)
        self.parts.append([distinct, counts * training, counts])
        self.pending += len(distinct)

    def merge(self) -> list[np.ndarray]:
        """Puts equal keys together; the sums stay here too."""
        keys, *counts = (np.concatenate(column_) for column_ in zip(*self.parts, strict=True))
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
        sums = [np.add.reduceat(c[order], first) if len(first) else c for c in counts]
        self.parts, self.pending = [[keys[first], *sums]], 0
        return self.parts[0]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tallies = {WORD: Tally(), BYTES: Tally()}

    def flush(pending: int, most: int) -> Iterator[pa.RecordBatch]:
        for kind, tally in tallies.items():
            if tally.pending <= pending and most:
                continue
            keys, n, total = tally.merge() if tally.parts else [np.zeros(0, np.int64)] * 3
            if len(keys) <= most:
                continue
            tally.parts = []
            for at in range(0, len(keys), AT_ONCE):
                own = slice(at, at + AT_ONCE)
                kinds = np.full(len(keys[own]), kind, dtype=np.int32)
                yield pa.RecordBatch.from_pydict({"kind": kinds, "key": keys[own], "n": n[own], "total": total[own]})

    for batch in batches:
        texts, held = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for training in (True, False):
            for portion in model.portions((t or b"").lower() for t, h in zip(texts, held, strict=True) if h != training):
                if training:
                    tallies[WORD].add(word_hashes(portion)[0], training)
                tallies[BYTES].add(model.symbols(portion)[0], training)
                yield from flush(PENDING, MOST_KEYS)
    yield from flush(0, 0)


def in_groups(rows: DataFrame, function: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """``function`` over whole groups of symbols or nodes; the column ``part`` names a row's group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(function, model.whole_groups(batches))

    return rows.repartition("part").sortWithinPartitions("part").mapInArrow(run, schema)


def learn_bytes(symbols: DataFrame) -> DataFrame:
    """The log10 probability (``value``) of every symbol (``key``) after its context, with its ``total``.

    ``symbols`` has ``key``, ``n`` (in training texts) and ``total`` (in all
    texts). Only the nodes with one context byte, 65,536 at most, pass
    through the driver.
    """
    grouped = symbols.select(F.shiftright("key", model.SYMBOL_BITS).alias("part"), "key", "n", "total")
    node = "key long, zeros double, ones double, coded double"
    low = in_groups(grouped, model.low_nodes, node).checkpoint()
    middle = low.withColumn("part", F.shiftright("key", model.NODE_BITS))
    high = in_groups(middle, model.middle_nodes, node).groupBy("key").agg(F.sum("zeros"), F.sum("ones"), F.sum("coded")).toPandas()
    base, slope = model.top(*[high[c].to_numpy() for c in high.columns])

    def chances(nodes: pa.Table) -> pa.RecordBatch:
        return model.middle_chances(nodes, base, slope)

    above = in_groups(middle, chances, "key long, base double, slope double").withColumn("part", F.shiftright("key", 8))
    return in_groups(grouped.unionByName(above, allowMissingColumns=True), model.symbol_chances, "key long, value double, total long").checkpoint()


def often_from(symbols: DataFrame, most: int) -> int:
    """The least power of two that at most ``most`` symbols reach with their ``total``."""
    sizes = symbols.groupBy(F.length(F.bin("total")).alias("digits")).count().orderBy(F.desc("digits")).collect()  # 63 rows at most
    least, reached = 1 << 62, 0
    for digits, count in sizes:
        reached += count
        if reached > most:
            break
        least = 1 << digits - 1
    return least


def score(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", frequent_symbols: int = FREQUENT_SYMBOLS) -> DataFrame:
    """The scores of every whole text, A-Z in lower case.

    Columns: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score``, ``score`` (log10 probability of the
    text) and ``bits_per_byte``. A NULL text counts as empty, and an empty
    text has its end as only token. Repeated rows are scored each. With no
    training document the base score is NULL and the byte model gives every
    bit one half.

    The texts are read twice, to count and to score, whatever their number.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    counts = (
        docs.select(column(text).cast("binary").alias("text"), held_out(column(doc_id)).alias("held"))
        .mapInArrow(_counted, "kind int, key long, n long, total long")
        .groupBy("kind", "key")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .checkpoint()
    )
    symbols = learn_bytes(counts.where(F.col("kind") == BYTES))
    words = counts.where(F.col("kind") == WORD).select("key", "n")
    ends = docs.where(~held_out(column(doc_id))).count()
    distinct, total = words.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total += ends
    distinct += ends > 0
    often = max(1, total // FREQUENT_WORDS)  # at most FREQUENT_WORDS words can be more frequent
    frequent = words.where(F.col("n") > often).toArrow().sort_by("key")
    least = often_from(symbols, frequent_symbols)
    values = symbols.where(F.col("total") >= least).select("key", F.col("value").cast("float")).toArrow().sort_by("key")
    known = spark.sparkContext.broadcast((frequent["key"].to_numpy(), frequent["n"].to_numpy()))
    likely = spark.sparkContext.broadcast((values["key"].to_numpy(), values["value"].to_numpy()))
    floor = SMOOTHING
    below = np.log10(total + SMOOTHING * (distinct + 1)) if total else 0.0

    def compute(texts: list) -> list[list]:
        found: list[list] = [[] for _ in range(6)]
        for portion in model.portions((t or b"").lower() for t in texts):
            results = [*model.scores(portion, *likely.value), [len(t) for t in portion], *_base(portion, *known.value, ends, floor)]
            for column_, result in zip(found, results, strict=True):
                column_.extend(result)
        return found

    outputs = "likely double, symbols array<long>, n_bytes long, n_tokens long, common struct<n:long, score:double>, rare array<long>"
    rows = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"), F.monotonically_increasing_id().alias("_row"))
    state = annotate(rows, compute, outputs, ["doc_id", "_row"]).select("row.*", "likely", "symbols", "n_bytes", "n_tokens", "common", "rare").checkpoint()
    rare_words = words.where(F.col("n") <= often).select("key", F.log10((F.col("n") + floor) / floor).alias("word"), F.lit(None).cast("double").alias("symbol"))
    rare_symbols = symbols.where(F.col("total") < least).select("key", F.lit(None).cast("double").alias("word"), F.col("value").alias("symbol"))
    tail = (
        state.select("_row", F.explode("rare").alias("key")).join(rare_words, "key")
        .unionByName(state.select("_row", F.explode("symbols").alias("key")).join(rare_symbols, "key"))
        .groupBy("_row")
        .agg(F.count("word").alias("more_known"), F.sum("word").alias("more_score"), F.sum("symbol").alias("more"))
    )
    own_score = F.col("common.score") + F.coalesce("more_score", F.lit(0.0)) - F.col("n_tokens") * F.lit(float(below))
    scored = state.join(tail, "_row", "left").withColumn("score", F.col("likely") + F.coalesce("more", F.lit(0.0)))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        (F.col("common.n") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        F.when(F.lit(total > 0), own_score).alias("base_score"),
        "score",
        (-F.col("score") * F.lit(float(np.log2(10))) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
    )


def _base(texts: list[bytes], keys: np.ndarray, counts: np.ndarray, ends: int, floor: float) -> list[list]:
    """Tokens, what frequent words and the end give, and the other words, of each text.

    Other words are scored as unseen; the join adds what their counts make up.
    """
    hashes, lengths = word_hashes(texts)
    n = np.zeros(len(hashes), dtype=np.int64)
    if len(keys):
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        n = np.where(keys[at] == hashes, counts[at], 0)
    logs = np.log10(n + floor)
    tokens, common, rare, start = [], [], [], 0
    for length in lengths.tolist():
        own = slice(start, start + length)
        start += length
        tokens.append(length + 1)
        common.append({"n": int(np.count_nonzero(n[own])) + (ends > 0), "score": float(logs[own].sum() + np.log10(ends + floor))})
        rare.append(hashes[own][n[own] == 0])
    return [tokens, common, rare]


def score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score under both models."""
    return score(table(spark, folder, "documents"))
