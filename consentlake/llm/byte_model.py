"""Scoring texts with a context-tree weighting model of their bytes.

Each byte is eight binary decisions, and every decision has a context tree
over the preceding bytes. A node keeps how often 0 and 1 followed its context
and estimates the next bit from them (Krichevsky-Trofimov). Context-tree
weighting mixes the estimates of all depths, from no context to ``DEPTH``
bytes, each by how well it has coded the training texts.

The tree is built upwards in three steps, and read downwards in the same
three. Three bytes of context name a group of symbols that is worked on in one
piece (depths 3 to 5); two bytes name a group of those groups' nodes (depth
2). The nodes of depths 0 and 1 are few, whatever the texts. What the
levels above a node make of its estimate ``x`` is always ``base + slope * x``,
so two numbers a node carry everything down.

Symbols that only texts outside the training set hold take part with a count
of zero. They change no estimate, and get their own chance like all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DEPTH = 5
END = 0xFF  # no UTF-8 text holds this byte; it ends every text
# The lowest bits that a group's name leaves out: two context bytes and the symbol, and one context byte and the node.
SYMBOL_BITS, NODE_BITS = 24, 16
GROUP_ROWS = 200_000

HALF = 0.5


def symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every symbol of the texts as one integer, and where each text starts.

    From the top, an integer holds the byte before the symbol, those before
    that one, and the symbol. Texts end with ``END``; zeros precede them.
    """
    gap = bytes(DEPTH)
    joined = np.frombuffer(b"".join([part for t in texts for part in (gap, t, bytes([END]))]), dtype=np.uint8)
    lengths = np.array([len(t) + 1 for t in texts], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    inside = np.ones(len(joined), dtype=bool)
    for i in range(DEPTH):
        inside[starts + np.arange(len(texts)) * DEPTH + i] = False
    places = np.flatnonzero(inside)
    keys = joined[places].astype(np.int64)
    for back in range(1, DEPTH + 1):
        keys |= joined[places - back].astype(np.int64) << 8 * (DEPTH + 1 - back)
    return keys, starts


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for x > 0, by Stirling's series above 8."""
    x = np.asarray(x, dtype=np.float64)
    shift = np.zeros_like(x)
    for _ in range(8):
        small = x < 8
        shift = np.where(small, shift + np.log(np.where(small, x, 1.0)), shift)
        x = np.where(small, x + 1, x)
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return (x - HALF) * np.log(x) - x + HALF * math.log(2 * math.pi) + series - shift


def estimate(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The Krichevsky-Trofimov chance of a 1, and the log probability of all bits counted."""
    total = zeros + ones
    coded = log_gamma(zeros + HALF) + log_gamma(ones + HALF) - log_gamma(total + 1.0) - math.log(math.pi)
    return (ones + HALF) / (total + 1.0), coded


def own_weight(coded: np.ndarray, below: np.ndarray) -> np.ndarray:
    """How much a node trusts its own estimate over those of its longer contexts."""
    return 1 / (1 + np.exp(np.clip(below - coded, -700, 700)))


def nodes_of(symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, bit) of the eight decisions that make up each symbol, a row per decision."""
    steps = np.arange(8)[:, None]
    return (1 << steps) | (symbol >> (8 - steps)), symbol >> (7 - steps) & 1


def parents(keys: np.ndarray) -> np.ndarray:
    """The nodes with one context byte less; a node's number is its context, then its place among the decisions."""
    return keys >> 16 << 8 | keys & 0xFF


class Level:
    """The nodes of one depth: the counts of equal keys put together, and the weight of the own estimate."""

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        self.keys, self.inverse = np.unique(keys, return_inverse=True)
        size = len(self.keys)
        self.zeros = np.bincount(self.inverse, zeros, size)
        self.ones = np.bincount(self.inverse, ones, size)
        self.chance, coded = estimate(self.zeros, self.ones)
        if below is None:
            self.weight, self.coded = np.ones(size), coded
        else:
            summed = np.bincount(self.inverse, below, size)
            self.weight = own_weight(coded, summed)
            self.coded = np.logaddexp(coded, summed) - math.log(2)

    def above(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What the next level up is built from."""
        return parents(self.keys), self.zeros, self.ones, self.coded


def ascend(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, coded: np.ndarray | None, depths: int) -> list[Level]:
    """The levels above the given rows, deepest first."""
    levels = [Level(keys, zeros, ones, coded)]
    while len(levels) < depths:
        levels.append(Level(*levels[-1].above()))
    return levels


def descend(levels: list[Level], base: np.ndarray, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``base`` and ``slope`` for each row under the deepest level, given those for each node of the highest."""
    for level in reversed(levels):
        base, slope = base + slope * level.weight * level.chance, slope * (1 - level.weight)
        base, slope = base[level.inverse], slope[level.inverse]
    return base, slope


def symbol_levels(symbol: np.ndarray, n: np.ndarray) -> list[Level]:
    """The levels of 5, 4 and 3 context bytes over whole groups of symbols."""
    node, bit = nodes_of(symbol & 0xFF)
    keys = (symbol & ~np.int64(0xFF) | node).ravel()
    return ascend(keys, (n * (1 - bit)).ravel(), (n * bit).ravel(), None, 3)


def middle_level(nodes: pa.Table) -> Level:
    """The level of 2 context bytes over whole groups of nodes with 3."""
    return Level(parents(nodes["key"].to_numpy()), *(nodes[c].to_numpy() for c in ("zeros", "ones", "coded")))


def _nodes(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, coded: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"key": keys, "zeros": zeros, "ones": ones, "coded": coded})


def low_nodes(symbols: pa.Table) -> pa.RecordBatch:
    """The nodes with 3 context bytes, from symbols (``key``) and their training counts (``n``)."""
    three = symbol_levels(symbols["key"].to_numpy(), symbols["n"].to_numpy())[-1]
    return _nodes(three.keys, three.zeros, three.ones, three.coded)


def middle_nodes(nodes: pa.Table) -> pa.RecordBatch:
    """What nodes with 3 context bytes add to those with one."""
    return _nodes(*middle_level(nodes).above())


def top(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, coded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``base`` and ``slope`` under every node with one context byte, by the node's number."""
    levels = ascend(keys, zeros, ones, coded, 2)
    size = len(levels[-1].keys)
    base, slope = np.zeros(1 << 16), np.zeros(1 << 16)
    base[keys], slope[keys] = descend(levels, np.zeros(size), np.ones(size))
    return base, slope


def middle_chances(nodes: pa.Table, base: np.ndarray, slope: np.ndarray) -> pa.RecordBatch:
    """``base`` and ``slope`` for every node with 3 context bytes, given those of ``top``."""
    level = middle_level(nodes)
    above = parents(level.keys)
    base, slope = descend([level], base[above], slope[above])
    return pa.RecordBatch.from_pydict({"key": nodes["key"].to_numpy(), "base": base, "slope": slope})


def symbol_chances(rows: pa.Table) -> pa.RecordBatch:
    """The log10 probability (``value``) of every symbol after its context.

    ``rows`` hold whole groups: their symbols, and the rows of ``middle_chances``, which have no ``n``.
    """
    is_symbol = rows["n"].is_valid()
    own, above = rows.filter(is_symbol), rows.filter(pc.invert(is_symbol)).sort_by("key")
    symbol = own["key"].to_numpy()
    ones, _ = descend(symbol_levels(symbol, own["n"].to_numpy()), above["base"].to_numpy(), above["slope"].to_numpy())
    _, bit = nodes_of(symbol & 0xFF)
    ones = ones.reshape(bit.shape)
    value = np.log10(np.where(bit == 1, ones, 1 - ones)).sum(axis=0)
    return pa.RecordBatch.from_pydict({"key": symbol, "value": value, "total": own["total"].to_numpy()})


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int = GROUP_ROWS) -> Iterator[pa.Table]:
    """Rows that are sorted by ``part``, in tables of about ``rows`` rows that split no part."""
    held: list[pa.RecordBatch] = []
    new = 0
    for batch in batches:
        held.append(batch)
        new += batch.num_rows
        if new >= rows:
            whole, new = pa.Table.from_batches(held), 0
            part = whole["part"].to_numpy()
            last = int(np.searchsorted(part, part[-1]))
            if last:
                yield whole.slice(0, last)
            held = whole.slice(last).to_batches()
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def scores(texts: list[bytes], keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each text, the sum of the values of its symbols among ``keys`` (sorted), and its other symbols."""
    symbol, starts = symbols(texts)
    order = np.argsort(symbol)  # neighbouring look-ups stay in the processor's cache
    ordered = symbol[order]
    known = np.zeros(len(symbol), dtype=bool)
    found = np.zeros(len(symbol))
    if len(keys):
        at = np.minimum(np.searchsorted(keys, ordered), len(keys) - 1)
        hit = keys[at] == ordered
        known[order] = hit
        found[order] = np.where(hit, values[at], 0.0)
    ends = [*starts[1:].tolist(), len(symbol)]
    others = [symbol[a:b][~known[a:b]] for a, b in zip(starts.tolist(), ends, strict=True)]
    return np.add.reduceat(found, starts), others


def portions(texts: Iterable[bytes], size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The texts in runs of about ``size`` bytes, so that work space stays small."""
    run, held = [], 0
    for text in texts:
        run.append(text)
        held += len(text)
        if held >= size:
            yield run
            run, held = [], 0
    if run:
        yield run
