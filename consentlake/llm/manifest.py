"""A Merkle tree over a dataset, with a proof for every row.

Every row has a digest. Rows of one group (a language, say) form a tree in
which ``FAN_OUT`` consecutive nodes at a time become their parent; the groups'
roots form a tree again, and its root stands for the whole dataset. Whoever
has a row, its proof and the root can check the row without the others.

Nodes are worked off in the order of their labels (level, then place), as in
time-forward processing: a node's digest is sent to its parent through a
priority queue, from which the parent takes all its children's digests when
its turn comes. A second sweep in reverse order sends each node's proof suffix
(the digests it needs from its own level up to the root) down to its children.

The queue's outer part is a table. The tree is cut into slabs of a few levels
and at most ``SLAB`` leaves. Messages between nodes of one slab wait in the
memory of one task; those to the slab above or below wait in the shared folder,
where the next pass reads them slab by slab. A pass shrinks the tree by the
size of a slab, so three or four do for any number of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlake.llm.rows import computed, numbered
from consentlake.llm.texts import column
from consentlake.session import ensure_checkpoint_dir

FAN_OUT = 8
SLAB_LEVELS = 3
SLAB = FAN_OUT**SLAB_LEVELS


def digest_of(values: Sequence[Column]) -> Column:
    """The SHA-256 (lowercase hex) of a row: each value as its length in bytes, a colon and the value; '-' where NULL."""
    parts = []
    for value in values:
        written = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(written).cast("string"), F.lit(":"), written), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def joined_digest(digests: Sequence[str]) -> str:
    """The digest of a node with these children."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def height(size: int) -> int:
    """How many levels lie above ``size`` leaves."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FAN_OUT), levels + 1
    return levels


def sweep_up(leaves: Sequence[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The digest of the node ``levels`` above the leaves, and every inner node's children.

    The queue holds (level, node, place, digest): what a node gets from its
    child at that place. Its smallest entries belong to the node whose turn it is.
    """
    if not levels:
        return leaves[0], {}
    queue: list[tuple[int, int, int, str]] = []
    for i, leaf in enumerate(leaves):
        heappush(queue, (1, i // FAN_OUT, i % FAN_OUT, leaf))
    children: dict[tuple[int, int], list[str]] = {}
    while True:
        level, node = queue[0][:2]
        own = []
        while queue and queue[0][:2] == (level, node):
            own.append(heappop(queue)[3])
        children[level, node] = own
        digest = joined_digest(own)
        if level == levels:
            return digest, children
        heappush(queue, (level + 1, node // FAN_OUT, node % FAN_OUT, digest))


def sweep_down(children: dict[tuple[int, int], list[str]], levels: int, suffix: str, leaves: int) -> list[str]:
    """The proof of every leaf: its siblings, level by level, and then ``suffix``, the proof of the slab's top node."""
    if not levels:
        return [suffix] * leaves
    queue = [(-levels, 0, suffix)]
    proofs = [""] * leaves
    while queue:
        level, node, above = heappop(queue)
        own = children[-level, node]
        for place, _ in enumerate(own):
            proof = "".join(own[:place] + own[place + 1 :]) + above
            child = node * FAN_OUT + place
            if level == -1:
                proofs[child] = proof
            else:
                heappush(queue, (level + 1, child, proof))
    return proofs


def recomputed_root(leaf: str, proof: str, places: Sequence[tuple[int, int]]) -> str:
    """The root that a leaf's digest and its proof lead to.

    ``places`` are the leaf's number and the number of leaves in each tree it
    passes, from its own tree to the one over all trees.
    """
    at = 0
    for number, size in places:
        while size > 1:
            place = number % FAN_OUT
            others = min(FAN_OUT, size - number + place) - 1
            left, right = at + 64 * place, at + 64 * others
            leaf = hashlib.sha256(f"{proof[at:left]}{leaf}{proof[left:right]}".encode()).hexdigest()
            at, number, size = right, number // FAN_OUT, -(-size // FAN_OUT)
    return leaf


def _summit(items: list[dict], size: int) -> tuple[str]:
    """The digest of a slab's top node; ``size`` is the number of nodes on the slab's lowest level of the whole tree."""
    leaves = [item["digest"] for item in sorted(items, key=lambda item: item["number"])]
    return (sweep_up(leaves, min(SLAB_LEVELS, height(size)))[0],)


def _proofs(items: list[dict], size: int, suffix: str) -> tuple[list[str]]:
    """The proofs of a slab's leaves, in the order in which they are given."""
    leaves = {item["number"] % SLAB: item["digest"] for item in items}
    levels = min(SLAB_LEVELS, height(size))
    _, children = sweep_up([leaves[i] for i in range(len(leaves))], levels)
    proofs = sweep_down(children, levels, suffix, len(leaves))
    return ([proofs[item["number"] % SLAB] for item in items],)


def climbed(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The slabs of every pass, lowest first, and each tree's root as (``tree``, ``digest``).

    ``leaves`` have ``tree``, ``number``, ``size`` (of the tree), ``digest`` and ``row``.
    """
    passes: list[DataFrame] = []
    nodes, largest = leaves, SLAB + 1
    while largest > 1:
        item = F.struct("number", "digest", *[c for c in nodes.columns if c == "row"])
        slab = F.floor(F.col("number") / SLAB).alias("slab")
        slabs = nodes.groupBy("tree", slab).agg(F.first("size").alias("size"), F.collect_list(item).alias("items")).checkpoint()
        passes.append(slabs)
        slim = slabs.select("tree", "slab", "size", F.transform("items", lambda x: F.struct(x["number"], x["digest"])).alias("items"))
        tops = computed(slim, _summit, ["items", "size"], "digest string", at_once=64)
        nodes = tops.select("tree", F.col("slab").alias("number"), F.ceil(F.col("size") / SLAB).alias("size"), "digest").checkpoint()
        largest = nodes.agg(F.max("size")).first()[0] or 0
    return passes, nodes.select("tree", "digest")


def descended(passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf (``row``, ``digest``, ``number``, ``size``) with its ``proof``.

    ``above`` has, per ``tree``, the ``proof`` of its root and columns that all its leaves get.
    """
    more = [c for c in above.columns if c not in ("tree", "proof")]
    found = above.withColumn("number", F.lit(0).cast("long"))
    for slabs in reversed(passes):
        suffixes = found.select("tree", F.col("number").alias("slab"), F.col("proof").alias("suffix"), *more)
        proven = computed(slabs.join(suffixes, ["tree", "slab"]), _proofs, ["items", "size", "suffix"], "proofs array<string>", at_once=4)
        leaf = F.explode(F.arrays_zip("items", "proofs")).alias("leaf")
        found = proven.select("tree", "size", *more, leaf).select("tree", "size", *more, "leaf.items.*", F.col("leaf.proofs").alias("proof"))
    return found


def manifest(rows: DataFrame, digest: Column, tree: str, order: str, keep: Sequence[str]) -> DataFrame:
    """The place and the proof of every row in the Merkle tree of the dataset.

    Leaves are the rows' digests; those with the same value of column ``tree``
    (NULL is a value too) form one tree, by ``order`` and then by digest, NULLs
    first. Returns ``row`` (the kept columns), ``leaf``, ``subroot`` (of the row's own
    tree), ``root``, ``proof`` (the digests beside the way to the root, joined)
    and ``places``, which ``recomputed_root`` needs too. Repeated rows are leaves
    each. An empty table has no rows and no root.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    name = F.coalesce(F.concat(F.lit("="), column(tree).cast("string")), F.lit(""))
    leaves = rows.select(F.struct(*[column(c).alias(c) for c in keep]).alias("row"), name.alias("tree"), column(order).alias("order"), digest.alias("digest"))
    passes, subroots = climbed(numbered(leaves.checkpoint(), "tree", ["order", "digest"]).drop("order"))

    members = subroots.select(F.lit("").alias("tree"), F.struct(F.col("tree").alias("member")).alias("row"), F.col("tree").alias("order"), "digest")
    upper, roots = climbed(numbered(members, "tree", ["order"]).drop("order"))
    root = roots.first()
    trees = descended(upper, roots.select("tree", F.lit("").alias("proof"))).select(
        F.col("row.member").alias("tree"), "proof", F.col("digest").alias("subroot"), F.struct("number", "size").alias("upper")
    )
    found = descended(passes, trees)
    return found.select(
        "row",
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(root["digest"] if root else None).cast("string").alias("root"),
        "proof",
        F.array(F.struct("number", "size"), "upper").alias("places"),
    )


def with_recomputed_root(proven: DataFrame, received: str) -> DataFrame:
    """``proven`` rows with ``folded_root``, the root that the digest in column ``received`` leads to."""

    def fold(leaf: str, proof: str, places: list[dict]) -> tuple[str]:
        return (recomputed_root(leaf, proof, [(p["number"], p["size"]) for p in places]),)

    return computed(proven, fold, [received, "proof", "places"], "folded_root string")
