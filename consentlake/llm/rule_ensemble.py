"""A quality classifier made of readable rules.

Shallow trees are grown on statistics of labelled texts. Every path from a
root to a node is a rule: a conjunction such as "at most 2% symbols and more
than 10 words". A logistic model with a lasso penalty weighs the rules and
drops most of them. The rest compile to one column expression, so scoring
needs no model server and no Python beyond the statistics.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm.texts import annotate, table
from consentlake.session import ensure_checkpoint_dir

STATISTICS = (
    "words",
    "bytes_per_word",
    "words_per_line",
    "symbol_share",
    "digit_share",
    "capital_share",
    "mark_share",
    "vocabulary",
    "commonest_word",
    "echoed_words",
    "repeated_lines",
)
SYMBOLS = b"#*$%&|<>@^~_=+{}[]\\/"
MARKS = b".,;:!?\"'()-"
DIGITS = b"0123456789"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

TREES = 24
DEPTH = 3
PENALTY = 0.001
TOLERANCE = 1e-4
TASKS = 4
SEED = 7

Condition = tuple[str, bool, float]
Rule = frozenset[Condition]


def statistics(text: bytes | None) -> tuple[float, ...]:
    """The statistics of one text, in the order of ``STATISTICS``; all 0 if it has no words.

    None but the number of words grows with the text alone. The vocabulary is
    therefore a ratio of logarithms: long texts always repeat words.
    """
    words = (text or b"").split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, size = len(words), sum(map(len, words))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    counts = Counter(words)

    def share(characters: bytes) -> float:
        return (len(text) - len(text.translate(None, characters))) / size

    return (
        float(n),
        size / n,
        n / len(lines),
        share(SYMBOLS),
        share(DIGITS),
        share(CAPITALS),
        share(MARKS),
        math.log(len(counts)) / math.log(n) if n > 1 else 1.0,
        max(counts.values()) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
    )


def with_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``row`` (the kept columns) and the statistics of every whole text."""

    def compute(texts: list) -> list:
        return list(zip(*map(statistics, texts), strict=True)) or [[]] * len(STATISTICS)

    return annotate(docs, compute, ", ".join(f"{name} double" for name in STATISTICS), keep, text)


def holds(rule: Rule) -> Column:
    """Whether a rule holds for a row of statistics."""
    condition = F.lit(True)
    for name, above, threshold in sorted(rule):
        condition &= (F.col(name) > threshold) if above else (F.col(name) <= threshold)
    return condition


def tree_rules(node, path: Rule = frozenset()) -> set[Rule]:
    """The rules of all nodes below the root of a fitted tree.

    Of several bounds that a path sets on one statistic from one side, only the tightest is kept.
    """
    found = {path} if path else set()
    if node.subtreeDepth():
        split = node.split()
        name, threshold = STATISTICS[split.featureIndex()], split.threshold()
        for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
            looser = {c for c in path if c[:2] == (name, above)}
            found |= tree_rules(child, (path - looser) | {(name, above, threshold)})
    return found


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; a text's score is the logistic function of the sum of those that hold."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The chance that a text is good, as an expression over its statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total += F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit(labelled: DataFrame, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY) -> RuleEnsemble:
    """Rules and weights learned from rows of statistics with a ``label`` of 0 or 1.

    Without rows of both labels there is nothing to tell apart: the score is
    then the same for every text, near the one label there is, or 0.5.
    """
    labelled = labelled.select(*STATISTICS, F.col("label").cast("double").alias("label")).where("label IN (0, 1)").checkpoint()
    seen = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(seen) < 2:
        return RuleEnsemble(sum(4.0 if label else -4.0 for label in seen), {})
    forest = RandomForestClassifier(
        featuresCol="x", numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", subsamplingRate=0.7, seed=SEED
    ).fit(labelled.select("label", array_to_vector(F.array(*STATISTICS)).alias("x")))
    rules = sorted(set().union(*(tree_rules(tree._java_obj.rootNode()) for tree in forest.trees)), key=sorted)
    if not rules:
        return RuleEnsemble(4.0 if seen[1.0] > seen[0.0] else -4.0, {})
    # Texts for which the same rules hold count as one row with a weight, which gives the same model sooner.
    alike = labelled.groupBy("label", F.array(*[holds(rule).cast("double") for rule in rules]).alias("held")).agg(
        F.count(F.lit(1)).cast("double").alias("n")
    )
    alike = alike.select("label", array_to_vector("held").alias("x"), "n").checkpoint()
    lasso = LogisticRegression(featuresCol="x", weightCol="n", elasticNetParam=1.0, regParam=penalty, tol=TOLERANCE).fit(alike.coalesce(TASKS))
    weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w}
    return RuleEnsemble(float(lasso.intercept), weights)


def scored(docs: DataFrame, labels: DataFrame, learns: Column, keep: list[str], doc_id: str = "doc_id") -> tuple[DataFrame, RuleEnsemble]:
    """``row`` (the kept columns, the id among them), the statistics and ``score`` of every document; and the model.

    ``labels`` have ``doc_id`` and ``quality`` (1: good); only those for which ``learns`` holds
    are used. Only the text decides on a score. NULL and empty texts get that of a text whose
    statistics are all 0; repeated rows are scored alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = with_statistics(docs, keep).checkpoint()
    known = labels.where(learns).select(F.col("doc_id").alias("_id"), F.col("quality").alias("label"))
    model = fit(measured.join(known, F.col("row").getField(doc_id) == F.col("_id")))
    return measured.withColumn("score", model.score()), model


def quality_score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from two thirds of the labels; the others' documents are marked as held out."""

    def held_out(doc_id: Column) -> Column:
        return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))

    found, _ = scored(table(spark, folder, "documents"), table(spark, folder, "labels"), ~held_out(F.col("doc_id")), ["doc_id"])
    return found.select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
