"""Merkle manifests against a tree built directly."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from consentlake.llm import manifest

SCHEMA = "doc_id long, text string, lang string, leaf string, `row` string, number int"


def digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def written(*values) -> str:
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def tree(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels: list[list[str]], i: int) -> str:
    proof = ""
    for level in levels[:-1]:
        start = i // 8 * 8
        proof += "".join(level[start:i] + level[i + 1 : start + 8])
        i //= 8
    return proof


# 513 and 1,100 leaves need more than one slab; a language of one document is its own root.
@pytest.mark.parametrize("sizes", [{"en": 1_100, "de": 513, None: 9, "": 8, "zh": 1}, {"en": 3}, {None: 1}])
def test_every_proof_leads_to_the_root(spark, sizes):
    rows = [(i, f"text {i} é", lang, "own", "own", 5) for lang, n in sizes.items() for i in range(n)]
    rows += [(None, None, next(iter(sizes)), None, None, None)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    proven = manifest.manifest(docs, manifest.digest_of([F.col("doc_id"), F.col("text")]), "lang", "doc_id", docs.columns)
    changed = proven.withColumn("received", F.when(F.col("row.doc_id") == 2, F.sha2(F.lit("changed").cast("binary"), 256)).otherwise(F.col("leaf")))
    got = manifest.with_recomputed_root(changed, "received").collect()
    assert len(got) == len(rows)

    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, written(row[0], row[1])))
    names = sorted(groups, key=lambda n: (n is not None, n or ""))
    trees = {n: tree([leaf for *_, leaf in sorted(groups[n])]) for n in names}
    top = tree([trees[n][-1][0] for n in names])
    for r in got:
        own = trees[r.row.lang]
        assert (r.root, r.subroot, r.leaf) == (top[-1][0], own[-1][0], written(r.row.doc_id, r.row.text))
        if r.row.doc_id is not None:
            place = sorted(groups[r.row.lang]).index((True, r.row.doc_id, r.leaf))
            assert r.proof == siblings(own, place) + siblings(top, names.index(r.row.lang))
        assert (r.folded_root == r.root) == (r.row.doc_id != 2)


def test_an_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert manifest.manifest(docs, manifest.digest_of([F.col("text")]), "lang", "doc_id", ["doc_id"]).count() == 0
