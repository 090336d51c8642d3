"""Recognising customer records of one person despite misspelt e-mail addresses.

Records with the same address (case and outer white space aside) belong to one
account. Two accounts may be one person's if one slip before the '@' turns one
address into the other. Such slips are found by an equi-join: both addresses give
the same text once one character is left out of each.

Whether two such accounts are one person is decided by what else their records
say. Each field agrees, disagrees or is missing on one side. How much each
outcome tells is learned from the candidate pairs themselves by expectation
maximisation, as two patterns of agreement (same person, other person) whose
mixture explains the counts best. Linked accounts are then joined into people.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.functions.dates import written_date
from consentlake.operators.components import bipartite_components
from consentlake.operators.joins import keyed_join
from consentlake.plans.zones import checkpointed

FIELDS = ("name", "birth", "phone", "device")
OUTCOMES = ("agree", "differ", "missing")
CERTAINTY = 0.9
LONGEST_NAME = 64  # characters that an address may have before the '@'
ROUNDS = 200

Pattern = tuple[str, ...]


def account(email: Column) -> Column:
    """The address without its spelling's case and outer white space; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(email)), F.lit(""))


def accounts(customer: DataFrame) -> DataFrame:
    """One row per account, with the first and the last of the values that its records give for each field."""
    values = {
        "name": F.lower(F.trim(F.regexp_replace("customername", r"\s+", " "))),
        "birth": written_date(F.col("birthday")).cast("string"),
        "phone": F.right(F.regexp_replace("phone", "[^0-9]", ""), F.lit(10)),
        "device": F.lower("serialnumber"),
    }
    rows = customer.select(account(customer["email"]).alias("account"), *[F.nullif(v, F.lit("")).alias(k) for k, v in values.items()])
    ends = [F.array_compact(F.array(F.min(f), F.max(f))).alias(f) for f in FIELDS]
    return rows.where(F.col("account").isNotNull()).groupBy("account").agg(*ends)


def near_addresses(found: DataFrame) -> DataFrame:
    """Pairs of accounts whose addresses differ by one slip before the '@': a character missing, doubled, replaced or swapped."""
    own = found.select("account").where(F.instr("account", "@").between(2, LONGEST_NAME + 1))
    at = F.instr("account", "@")
    left_out = F.transform(F.sequence(F.lit(1), at), lambda i: F.concat(F.left("account", i - 1), F.substring("account", i + F.when(i < at, 1).otherwise(0), F.length("account"))))
    keys = own.select("account", F.explode(F.array_distinct(left_out)).alias("key"))
    others = keys.select(F.col("account").alias("other"), "key")
    return keys.join(others, "key").where("account < other").select("account", "other").distinct()


def outcome(own: Column, other: Column) -> Column:
    """How two accounts' values of a field compare."""
    return F.when((F.size(own) == 0) | (F.size(other) == 0), "missing").when(F.arrays_overlap(own, other), "agree").otherwise("differ")


def chances(counts: dict[Pattern, int]) -> dict[Pattern, float]:
    """The chance that a pair of each pattern is one person, learned from how often the patterns occur.

    Fields are taken to agree or differ independently of each other within both kinds
    of pairs. The search starts from people who mostly agree with themselves and
    not with others; a few imagined pairs of each kind keep rare outcomes possible.
    """
    start = {True: {"agree": 0.9, "differ": 0.1}, False: {"agree": 0.1, "differ": 0.9}}
    told = {same: [dict(start[same]) for _ in FIELDS] for same in start}
    share = 0.5
    total = sum(counts.values())
    result: dict[Pattern, float] = {}

    def likelihood(pattern: Pattern, same: bool) -> float:
        return math.prod(told[same][i][o] for i, o in enumerate(pattern) if o != "missing")

    for _ in range(ROUNDS if total else 0):
        for pattern in counts:
            one, two = share * likelihood(pattern, True), (1 - share) * likelihood(pattern, False)
            result[pattern] = one / (one + two)
        share = (sum(n * result[p] for p, n in counts.items()) + 1) / (total + 2)
        for same, i in product(told, range(len(FIELDS))):
            seen = {o: 5 * start[same][o] for o in start[same]}
            for pattern, n in counts.items():
                if pattern[i] != "missing":
                    seen[pattern[i]] += n * (result[pattern] if same else 1 - result[pattern])
            told[same][i] = {o: n / sum(seen.values()) for o, n in seen.items()}
    return result


def linked_accounts(customer: DataFrame, certainty: float = CERTAINTY) -> DataFrame:
    """``account`` and ``person``, the first address of all accounts linked to it, for accounts linked to others."""
    found = checkpointed(accounts(customer))
    pairs = near_addresses(found)
    named = [found.select(*[F.col(c).alias(f"{side}_{c}") for c in found.columns]) for side in ("own", "other")]
    both = pairs.join(named[0], F.col("account") == F.col("own_account")).join(named[1], F.col("other") == F.col("other_account"))
    compared = checkpointed(both.select("account", "other", *[outcome(F.col(f"own_{f}"), F.col(f"other_{f}")).alias(f) for f in FIELDS]))
    counts = {tuple(r[f] for f in FIELDS): r["count"] for r in compared.groupBy(*FIELDS).count().collect()}
    # Where all fields are missing, nothing but the address speaks for one person.
    sure = [p for p, chance in chances(counts).items() if chance >= certainty and "agree" in p]
    same = reduce(lambda a, b: a | b, [reduce(lambda a, b: a & b, [F.col(f) == o for f, o in zip(FIELDS, p, strict=True)]) for p in sure], F.lit(False))
    link = F.concat_ws("\n", "account", "other").alias("right")
    edges = compared.where(same).select(F.explode(F.array("account", "other")).alias("left"), link)
    labels, _ = bipartite_components(edges)
    return labels.select(F.col("node").alias("account"), F.col("label").alias("person"))


def linked_customer_records(customer: DataFrame, certainty: float = CERTAINTY, **join_options) -> DataFrame:
    """All customer records, with ``person``: equal for records of one person and never NULL.

    Records without an address belong together only if they are equal in every customer column.
    """
    links = linked_accounts(customer, certainty).select(F.col("account").alias("_account"), F.col("person").alias("_person"))
    own = account(customer["email"])
    alone = F.concat(F.lit("record "), F.sha2(F.to_json(F.struct(*schemas.CUSTOMER_COLUMNS)), 256))
    joined = keyed_join(customer, links, [own], [F.col("_account")], "left", **join_options)
    return joined.withColumn("person", F.coalesce("_person", account(F.col("email")), alone)).drop("_account", "_person")
