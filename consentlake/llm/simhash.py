"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

A text's 64-bit fingerprint has each bit that more than half of its word
shingles' hashes have. Texts are linked when their fingerprints differ in at
most ``distance`` bits.

Links are found with vantage-point trees over the distinct fingerprints.
Every node has a vantage point and splits fingerprints by their Hamming
distance to it; each leaf is a shard that one task searches, pruning by the
distance to a further vantage point. The task returns which fingerprints hang
together, never all pairs.

There is one tree more than bits may differ, and each has bits of its own.
Two close fingerprints agree on all bits of at least one tree. By the triangle
inequality they are equally far from all its vantage points, so it never parts
them, and every fingerprint visits one shard per tree however deep the trees
are. Where many fingerprints agree on a tree's bits, its nodes go on to split
them by all 64 bits; there a fingerprint within ``distance`` of a boundary
visits the shards on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm.texts import annotate, column, join_counted, table
from consentlake.operators.components import bipartite_components
from consentlake.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
DISTANCE = 2
SEED = 42

# Fingerprints that a shard holds at most, about, and how many of them the trees are fitted on.
SHARD_SIZE = 16_384
SAMPLED = 16

ALL_BITS = (1 << 64) - 1
# The largest share of a node's fingerprints that may visit one side of a boundary that others cross.
WORTHWHILE = 0.8


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as an unsigned 64-bit integer; 0 if it has no words."""
    found = (text or b"").lower().split()  # bytes fold A-Z only
    if not found:
        return 0
    runs = zip(*(found[i:] for i in range(words)), strict=False) if len(found) > words else [found]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), SEED) for run in runs], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, keep: list[str], words: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """``row`` (the kept columns) and ``fingerprint``, a signed 64-bit integer, of every whole text."""

    def compute(texts: list) -> tuple[pa.Array]:
        values = np.array([fingerprint(t, words) for t in texts], dtype=np.uint64)
        return (pa.array(values.view(np.int64)),)

    return annotate(docs, compute, "fingerprint long", keep, text)


@dataclass
class Forest:
    """The nodes of all trees; the first ones are the roots.

    Fingerprints farther than ``threshold`` from ``vantage``, counting the
    bits of ``mask``, go to the node ``child``, the others to the one after
    it, and those within ``reach`` of the boundary to both. Leaves have no
    child (0).
    """

    roots: int
    vantage: np.ndarray
    mask: np.ndarray
    threshold: np.ndarray
    reach: np.ndarray
    child: np.ndarray

    def shards(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index of point, leaf) for every shard that a point visits."""
        index = np.tile(np.arange(len(points)), self.roots)
        node = np.repeat(np.arange(self.roots), len(points))
        arrived = []
        while len(index):
            leaf = self.child[node] == 0
            arrived.append((index[leaf], node[leaf]))
            index, node = index[~leaf], node[~leaf]
            away = np.bitwise_count((points[index] ^ self.vantage[node]) & self.mask[node]).astype(np.int64)
            beyond = away > self.threshold[node] - self.reach[node]
            within = away <= self.threshold[node] + self.reach[node]
            index = np.concatenate([index[beyond], index[within]])
            node = np.concatenate([self.child[node[beyond]], self.child[node[within]] + 1])
        return tuple(np.concatenate([a[i] for a in arrived]) if arrived else np.zeros(0, np.int64) for i in (0, 1))


def best_split(own: np.ndarray, mask: int, reach: int) -> tuple[int, np.uint64, int]:
    """(size of the larger side, vantage point, threshold) of the most even split found."""
    best = (len(own), own[0], 0)
    for candidate in own[:: max(1, len(own) // 8)][:8]:
        away = np.bincount(np.bitwise_count((own ^ candidate) & np.uint64(mask)), minlength=65)
        upto = np.concatenate([np.zeros(reach + 1, np.int64), np.cumsum(away), np.full(reach, len(own))])
        # Entry d + reach + 1 counts the fingerprints at distance d or less.
        larger = np.maximum(upto[2 * reach + 1 :], len(own) - upto[1 : len(upto) - 2 * reach])
        if larger.min() < best[0]:
            best = (int(larger.min()), candidate, int(larger.argmin()))
        if best[0] < 0.6 * len(own):
            break
    return best


def fit_forest(sample: np.ndarray, distance: int, sampled: int = SAMPLED) -> Forest:
    """Trees that split the sample until no leaf has more than ``sampled`` of it, or splitting stops helping."""
    trees = distance + 1 if len(sample) > sampled else 1  # a single shard holds few fingerprints
    nodes = [(0, 0, 0, 0, 0)] * trees
    waiting = [(tree, sum(1 << b for b in range(tree, 64, trees)), 0, sample) for tree in range(trees)]
    while waiting:
        node, mask, reach, own = waiting.pop()
        if len(own) <= sampled:
            continue
        larger, vantage, threshold = best_split(own, mask, reach)
        if larger == len(own) and not reach:  # all agree on the tree's bits
            mask, reach = ALL_BITS, distance
            larger, vantage, threshold = best_split(own, mask, reach)
        if larger == len(own) or reach and larger > WORTHWHILE * len(own):
            continue
        away = np.bitwise_count((own ^ vantage) & np.uint64(mask)).astype(np.int64)
        child = len(nodes)
        nodes[node] = (int(vantage), mask, threshold, reach, child)
        nodes += [(0, 0, 0, 0, 0)] * 2
        waiting.append((child, mask, reach, own[away > threshold - reach]))
        waiting.append((child + 1, mask, reach, own[away <= threshold + reach]))
    vantage, mask, threshold, reach, child = zip(*nodes, strict=True)
    unsigned = [np.array(values, dtype=np.uint64) for values in (vantage, mask)]
    return Forest(trees, *unsigned, *(np.array(values, dtype=np.int32) for values in (threshold, reach, child)))


def linked(points: np.ndarray, distance: int) -> np.ndarray:
    """For each point the index of one point of its group; groups are linked by ``distance`` or less."""
    if not len(points):
        return np.zeros(0, dtype=np.int64)
    away = np.bitwise_count(points ^ points[0]).astype(np.int64)
    order = np.argsort(away, kind="stable")
    ordered, away = points[order], away[order]
    first = np.searchsorted(away, away - distance)
    last = np.searchsorted(away, away + distance, side="right")
    group = np.full(len(points), -1)
    for start in range(len(points)):
        if group[start] >= 0:
            continue
        group[start], waiting = start, [start]
        while waiting:
            i = waiting.pop()
            a, b = first[i], last[i]
            near = np.flatnonzero(np.bitwise_count(ordered[a:b] ^ ordered[i]) <= distance) + a
            new = near[group[near] < 0]
            group[new] = start
            waiting.extend(new.tolist())
    result = np.empty(len(points), dtype=np.int64)
    result[order] = order[group]
    return result


def fingerprint_groups(fingerprints: DataFrame, distance: int = DISTANCE, shard_size: int = SHARD_SIZE) -> DataFrame:
    """(left, right): each linked distinct ``fingerprint`` and the groups it belongs to within shards.

    The trees are fitted on a sample, ``SAMPLED`` fingerprints for every
    ``shard_size``, so they grow with the table and shards do not.
    """
    spark = fingerprints.sparkSession
    chosen = F.pmod(F.xxhash64("fingerprint", F.lit(SEED)), F.lit(max(1, shard_size // SAMPLED))) == 0
    sample = fingerprints.where(chosen).toArrow().column("fingerprint").to_numpy()
    forest = spark.sparkContext.broadcast(fit_forest(np.sort(sample).view(np.uint64), distance))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy()
            index, shard = forest.value.shards(points.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(points[index])], names=["shard", "fingerprint"])

    def search(key: tuple, shard: pa.Table) -> pa.Table:
        points = shard.column("fingerprint").to_numpy()
        group = linked(points.view(np.uint64), distance)
        several = np.bincount(group, minlength=len(points))[group] > 1
        names = pa.array([f"{key[0].as_py()}:{g}" for g in points[group[several]].tolist()], type=pa.string())
        return pa.table({"left": pa.array(points[several]), "right": names})

    routed = fingerprints.mapInArrow(route, "shard long, fingerprint long")
    return routed.groupBy("shard").applyInArrow(search, "left long, right string")


def components(printed: DataFrame, doc_id: str = "doc_id", distance: int = DISTANCE) -> DataFrame:
    """Each fingerprint, the number of its documents (``n``) and the smallest id that a chain of links reaches from it."""
    documents = [F.min(F.col("row").getField(doc_id)).alias("first_id"), F.count(F.lit(1)).alias("documents")]
    distinct = printed.groupBy("fingerprint").agg(*documents).checkpoint()
    labels, _ = bipartite_components(fingerprint_groups(distinct.select("fingerprint"), distance))
    roots = (
        distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "first_id", "documents", F.coalesce("label", "fingerprint").alias("label"))
        .checkpoint()
    )
    smallest = roots.groupBy("label").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("n"))
    found = join_counted(roots, smallest, "label", roots.count())
    return found.select("fingerprint", F.col("documents").alias("n"), "component_id")


def near_duplicates(docs: DataFrame, keep: list[str], doc_id: str = "doc_id", words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``row`` (the kept columns, the id among them), ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that a chain of links
    reaches, NULLs aside. Texts without words share the fingerprint 0;
    repeated rows and equal texts share theirs. An empty table gives none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    printed = with_fingerprints(docs, keep, words).checkpoint()
    members = components(printed, doc_id, distance).checkpoint()
    return join_counted(printed, members, "fingerprint", printed.count()).select("row", "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest document of its near-duplicate group."""
    found = near_duplicates(table(spark, folder, "documents"), ["doc_id"])
    return found.select("row.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all its columns.

    Documents are told apart by id and text together, so an id may be missing
    or stand for several texts. Rows that share both are in one group anyway.
    A document without an id stays only where its whole group has none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    own, content = column(doc_id), F.coalesce(column(text).cast("binary"), F.lit("").cast("binary"))
    key = F.struct(own.isNull().alias("unnamed"), own.alias("id"), F.sha2(content, 256).alias("digest"))
    printed = with_fingerprints(docs.select(key.alias("_key"), column(text).alias("text")), ["_key"])
    chosen = components(printed, "_key").select(F.col("component_id").alias("_key")).distinct()
    packed = docs.select(key.alias("_key"), F.struct("*").alias("row"))
    # Texts are shuffled once, for both steps. Rows that repeat a key are dropped before it.
    return packed.dropDuplicates(["_key"]).join(chosen, "_key", "left_semi").select("row.*")
