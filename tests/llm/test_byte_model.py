"""The context-tree model against a direct recursion over its tree."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from consentlake.llm import byte_model as model
from consentlake.llm import scoring

TRAINING = [b"abracadabra", b"abrac", b"", "ä é".encode()]


def decisions(symbol):
    return [(1 << i | symbol >> (8 - i), symbol >> (7 - i) & 1) for i in range(8)]


def contexts(text, at):
    back = (bytes(model.DEPTH) + text)[: at + model.DEPTH][::-1]
    return [back[:depth] for depth in range(model.DEPTH + 1)]


def direct_scores(texts):
    tree, below = {}, defaultdict(set)
    for text in TRAINING:
        for at, symbol in enumerate(text + b"\xff"):
            for context in contexts(text, at):
                for node, bit in decisions(symbol):
                    tree.setdefault((context, node), [0, 0])[bit] += 1
                    if context:
                        below[context[:-1], node].add((context, node))

    def own(n):
        return math.lgamma(n[0] + 0.5) + math.lgamma(n[1] + 0.5) - math.log(math.pi) - math.lgamma(sum(n) + 1)

    def weighted(key):
        return own(tree[key]) if len(key[0]) == model.DEPTH else np.logaddexp(own(tree[key]), sum(map(weighted, below[key]))) - math.log(2)

    def chance(path, node):
        if not path or (path[0], node) not in tree:
            return 0.5
        n = tree[path[0], node]
        estimate = (n[1] + 0.5) / (sum(n) + 1)
        if len(path) == 1:
            return estimate
        weight = 1 / (1 + math.exp(sum(map(weighted, below[path[0], node])) - own(n)))
        return weight * estimate + (1 - weight) * chance(path[1:], node)

    return [
        sum(
            math.log10(p if bit else 1 - p)
            for at, symbol in enumerate(text + b"\xff")
            for node, bit in decisions(symbol)
            for p in [chance(contexts(text, at), node)]
        )
        for text in texts
    ]


@pytest.mark.parametrize("frequent", [0, 20, 1_000])
def test_scores_equal_the_direct_recursion(spark, frequent):
    others = [b"abra", b"zzz", b"abrxa", "é".encode(), b"abracadabra abracadabra"]
    # Ids whose documents are learned from, and ids held out.
    ids = {held: [i for i in range(200) if (zlib.crc32(str(i).encode()) % 10 == 0) == held] for held in (True, False)}
    rows = [*zip(ids[False], TRAINING, strict=False), *zip(ids[True], others, strict=False)]
    docs = spark.createDataFrame([(i, t.decode()) for i, t in rows], "doc_id long, text string")
    scored = {r.doc_id: r.score for r in scoring.score(docs, frequent_symbols=frequent).collect()}
    assert [scored[i] for i, _ in rows] == pytest.approx(direct_scores([t for _, t in rows]), rel=1e-6)


@pytest.mark.parametrize("rows", [1, 7, 100])
def test_groups_stay_whole_in_any_portion(rows):
    part = np.repeat(np.arange(9), [1, 5, 2, 30, 1, 1, 8, 3, 2])
    batches = [pa.RecordBatch.from_pydict({"part": part[at : at + 4]}) for at in range(0, len(part), 4)]
    found = [table["part"].to_numpy() for table in model.whole_groups(iter(batches), rows)]
    assert np.concatenate(found).tolist() == part.tolist()
    assert all(a[-1] != b[0] for a, b in pairwise(found))


@pytest.mark.parametrize("limits", [(800_000, 1_000_000), (3, 5), (0, 1)])
def test_counts_stay_whole_however_often_a_worker_hands_them_on(monkeypatch, limits):
    monkeypatch.setattr(scoring, "PENDING", limits[0])
    monkeypatch.setattr(scoring, "MOST_KEYS", limits[1])
    texts = [b"a b a", None, b"", b"b c" * 5, b"A b a"]
    held = [False, False, True, True, False]
    batches = [pa.RecordBatch.from_pydict({"text": [t], "held": [h]}) for t, h in zip(texts, held, strict=True)]
    found = Counter()
    for batch in scoring._counted(iter(batches)):
        for row in batch.to_pylist():
            found[row["kind"], row["key"], "n"] += row["n"]
            found[row["kind"], row["key"], "total"] += row["total"]
    expected = Counter()
    for text, own in zip(texts, held, strict=True):
        text = (text or b"").lower()
        for kind, keys in ((scoring.WORD, [] if own else scoring.word_hashes([text])[0]), (scoring.BYTES, model.symbols([text])[0])):
            for key in keys.tolist() if len(keys) else []:
                expected[kind, key, "n"] += not own
                expected[kind, key, "total"] += 1
    assert +found == +expected
