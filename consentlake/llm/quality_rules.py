"""Quality rules whose cutoffs carry a guarantee against rejecting good text.

Each rule compares one measure of a text (symbols, repetition, capitals ...)
with a cutoff. Cutoffs are chosen per stratum on documents that people have
labelled good or bad: of a sequence of cutoffs, the strictest whose share of
rejected good documents is, by an exact binomial test, below the allowed share.

All rules are tightened together. At level ``s`` each cuts off what lies more
than ``s`` spreads above the middle of its stratum, both taken from documents
that are not labelled good. So the sequence is fixed before the good ones are
looked at, and one test covers all rules at once. Levels are tested from the
most lenient to stricter ones and the first one that fails ends the search,
which needs no further correction.

A stratum with enough good labels is tested on its own. The others share one
test on the good documents of all strata. The error probability is shared out
among these tests (Bonferroni). With probability ``1 - error`` the rules
reject at most ``false_rejection`` of the good text of every stratum tested
on its own and, at the level that the others use, of all good text together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm.texts import annotate, table
from consentlake.session import ensure_checkpoint_dir

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long, n_distinct long"

# A rule rejects a text whose measure is above the cutoff.
RULES = {
    "symbols_per_char": lambda: F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
    "repeated_words": lambda: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    "repeated_lines": lambda: F.col("n_dup_lines") / F.greatest("n_words", F.lit(1)),
    "capitals_per_char": lambda: F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
    "recurring_words": lambda: 1 - F.col("n_distinct") / F.greatest("n_words", F.lit(1)),
}

# Measures lie between 0 and 1; cutoffs are the edges of this many equal steps.
STEPS = 200

# The least spread in steps. Sound texts differ more in repetition and capitals than in symbols.
LEAST_SPREAD = {"symbols_per_char": 1, "repeated_words": 4, "repeated_lines": 1, "capitals_per_char": 4, "recurring_words": 1}


def measure(text: bytes | None) -> tuple[int, ...]:
    """The counts of one text, in the order of ``COUNTS``; all 0 for NULL."""
    if not text:
        return (0,) * 7
    words = text.split()
    string = text.decode()
    n = len(words)
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    repeated = 0
    found = Counter(windows)
    if len(found) < len(windows):
        end = 0
        for start, window in enumerate(windows):
            if found[window] > 1:
                repeated += start + WINDOW - max(start, end)
                end = start + WINDOW
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    capitals = sum(map(string.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return (
        n,
        len(string) - sum(map(string.count, SPACE)),
        sum(map(string.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        capitals,
        len(set(words)),
    )


def with_counts(docs: DataFrame, keep: Sequence[str], text: str = "text") -> DataFrame:
    """``row`` (the kept columns) and the counts of every whole text."""
    return annotate(docs, lambda texts: list(zip(*map(measure, texts), strict=True)) or [[]] * 7, COUNTS, keep, text)


def base_failed() -> Column:
    """True for texts that are too short or repeat themselves too much."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def at_most(k: int, n: int, p: float) -> float:
    """The probability of ``k`` or fewer successes in ``n`` trials of chance ``p``, exactly."""
    logs = [
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
        for i in range(k + 1)
    ]
    top = max(logs)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in logs))


def strictest_cutoff(good_by_step: dict[int, int], allowed: float, error: float) -> int | None:
    """The lowest step that may serve as cutoff, or None if not even the highest may.

    ``good_by_step`` counts good documents by the step of their measure; a
    cutoff at step ``s`` rejects those of steps above ``s``.
    """
    n = sum(good_by_step.values())
    chosen, rejected = None, 0
    for step in range(STEPS, -1, -1):
        rejected += good_by_step.get(step + 1, 0)
        if rejected > allowed * n or at_most(rejected, n, allowed) > error:
            break
        chosen = step
    return chosen


def _stratum(name: str, strata: Sequence[str]) -> Column:
    value = F.col("row").getField(name)
    return F.when(value.isin(*strata), value).otherwise(F.lit(""))


def _step(rule: str) -> Column:
    return F.ceil(F.least(RULES[rule](), F.lit(1.0)) * STEPS).cast("int")


def _histograms(measured: DataFrame) -> dict[tuple[str, str], Counter]:
    """How many documents of each (stratum, rule) lie at each step: a table of bounded size."""
    steps = F.array(*[F.struct(F.lit(rule).alias("rule"), _step(rule).alias("step")) for rule in RULES])
    found: dict[tuple[str, str], Counter] = {}
    for row in measured.select("stratum", F.inline(steps)).groupBy("stratum", "rule", "step").count().collect():
        found.setdefault((row["stratum"], row["rule"]), Counter())[row["step"]] = row["count"]
    return found


def _quantile(by_step: Counter, share: float) -> int:
    """The step below or at which ``share`` of the counted documents lie; 0 if there are none."""
    seen, wanted = 0, share * by_step.total()
    for step in sorted(by_step):
        seen += by_step[step]
        if by_step[step] and seen >= wanted:
            return step
    return 0


def choose_cutoffs(
    counted: DataFrame,
    labels: DataFrame,
    strata: Sequence[str],
    stratum: str = "lang",
    false_rejection: float = 0.01,
    error: float = 0.05,
    doc_id: str = "doc_id",
) -> dict[tuple[str, str], float]:
    """The cutoff of each (stratum, rule) that labelled documents justify.

    ``counted`` comes from ``with_counts`` and keeps the id and the stratum;
    it is read twice. ``labels`` has ``doc_id`` and ``quality`` (1: good).
    Only good documents matter: bad ones may always be rejected. Documents
    whose stratum is not in ``strata`` (NULL included) form one stratum of
    their own, named ''. There are no cutoffs if all good labels together are
    too few for the guarantee. What reaches the driver are tables of counts
    of bounded size.
    """
    labelled = labels.where("quality = 1").select(F.col("doc_id").alias("_good")).distinct()
    measured = counted.where(~base_failed()).withColumn("stratum", _stratum(stratum, strata))
    good = measured.join(labelled, F.col("row").getField(doc_id) == F.col("_good"), "left_semi").drop("row").checkpoint()
    every, ours = _histograms(measured), _histograms(good)
    names = [*strata, ""]
    middle, spread = {}, {}
    for key in ((name, rule) for name in names for rule in RULES):
        others = every.get(key, Counter()) - ours.get(key, Counter())
        middle[key] = _quantile(others, 0.5)
        spread[key] = max(LEAST_SPREAD[key[1]], _quantile(others, 0.75) - middle[key])

    away = F.coalesce(
        *[
            F.when(F.col("stratum") == name, F.greatest(*[(_step(rule) - middle[name, rule]) / spread[name, rule] for rule in RULES]))
            for name in names
        ]
    )
    level = F.least(F.greatest(F.ceil(away), F.lit(0)), F.lit(STEPS)).cast("int")
    levels: dict[str, Counter] = {name: Counter() for name in names}
    for row in good.groupBy("stratum", level.alias("level")).count().collect():
        levels[row["stratum"]][row["level"]] = row["count"]

    # Which tests are made depends on the numbers of labels alone, not on what the labelled texts are like.
    alone = [name for name in names if at_most(0, levels[name].total(), false_rejection) <= error / (len(names) + 1)]
    tests = len(alone) + (len(alone) < len(names))
    shared = strictest_cutoff(sum(levels.values(), Counter()), false_rejection, error / tests)
    cutoffs = {}
    for name in names:
        chosen = strictest_cutoff(levels[name], false_rejection, error / tests) if name in alone else shared
        for rule in RULES:
            if chosen is not None and (step := middle[name, rule] + chosen * spread[name, rule]) < STEPS:
                cutoffs[name, rule] = step / STEPS
    return cutoffs


def judge(counted: DataFrame, cutoffs: dict[tuple[str, str], float], strata: Sequence[str], stratum: str = "lang") -> DataFrame:
    """Adds ``base_failed``, ``failed_rules`` (names) and ``kept`` to counted documents."""
    own = _stratum(stratum, strata)
    failed = F.array_compact(
        F.array(
            F.lit(None).cast("string"),
            *[
                F.when((own == value) & (_step(rule) > round(cutoff * STEPS)), F.lit(rule))
                for (value, rule), cutoff in cutoffs.items()
            ],
        )
    )
    return (
        counted.withColumn("base_failed", base_failed())
        .withColumn("failed_rules", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


LANGUAGES = ("en", "de", "fr", "es")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the verdict of the quality rules for every document."""
    ensure_checkpoint_dir(spark)
    counted = with_counts(table(spark, folder, "documents"), ["doc_id", "lang"]).checkpoint()
    judged = judge(counted, choose_cutoffs(counted, table(spark, folder, "labels"), LANGUAGES), LANGUAGES)
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass every quality rule, with all their columns.

    NULL and empty texts have no words and are rejected; repeated rows are
    judged alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    cutoffs = choose_cutoffs(with_counts(docs, ["doc_id", "lang"]).checkpoint(), labels, LANGUAGES)
    return judge(with_counts(docs, docs.columns), cutoffs, LANGUAGES).where("kept").select("row.*")
