"""Repairing the turn structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in alternation, the assistant's last. Turns may be kept,
deleted, given another role or inserted; each edit has a cost. Blank turns and
repeated ones must go; keeping a truncated one costs extra. Of the cheapest
edits, those whose initials (Delete, Insert, Keep, Rerole) come first in ASCII
order are chosen.

The costs from a turn to the end of the conversation form a vector, one number
for each state that a reader of the repaired turns can be in. It follows from
the next turn's vector, backwards. Vectors are stored only at checkpoints,
every ``sqrt(n)`` turns of the table; walking forward, the vectors between two
checkpoints are computed again from the later one, and each step takes the
first edit that they show to be tight.

The stretch between two checkpoints (a piece) is also the unit of work, so a
conversation of any length is spread over many tasks. What a piece does to any
vector is a small table of costs from state to state, found without its
neighbours; a conversation's checkpoints follow from its pieces' tables.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlake.llm.rows import computed, placed
from consentlake.llm.texts import join_counted

SPACE = " \t\n\v\f\r"
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

# What a reader has seen last: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
KEEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
SOUND_PAIRS = ("su", "ua", "au")
NEVER = 1 << 60

Vector = tuple[int, ...]


def with_inserts(costs: list[int]) -> Vector:
    """The costs once turns may be inserted first; two in a row lead back to the same need."""
    for _ in range(2):
        costs = [min(costs[s], INSERT + costs[NEXT[s]]) for s in STATES]
    return tuple(min(c, NEVER) for c in costs)


END = with_inserts([0, NEVER, NEVER, 0])


def edits(mark: str, state: int) -> list[tuple[str, int, int]]:
    """(initial, cost, next state) of what may be done to a turn, in ASCII order.

    A mark is the turn's role initial and its fault: b(lank), d(uplicate), t(runcated) or '-'.
    """
    role, fault = mark
    found = [("D", DELETE, state)]
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        if (state, role) in KEEPS:
            found.append(("K", extra, KEEPS[state, role]))
        found.append(("R", REROLE + extra, NEXT[state]))
    return found


@lru_cache(maxsize=1 << 16)
def before(mark: str, after: Vector) -> tuple[Vector, int]:
    """The vector before a turn, less its smallest cost, and that cost; the vector ``after`` it is given.

    Costs in a vector differ little, so few different ones occur.
    """
    costs = with_inserts([min(cost + after[to] for _, cost, to in edits(mark, s)) for s in STATES])
    least = min(costs)
    return tuple(min(c - least, NEVER) if c < NEVER else NEVER for c in costs), least


def turns(marks: str) -> list[str]:
    """The marks of a piece, one for each turn."""
    return [marks[i : i + 2] for i in range(0, len(marks), 2)]


def transfer(marks: str) -> list[int]:
    """The least cost from every state before a piece to every state after it, row by row."""
    columns = []
    for end in STATES:
        vector, total = tuple(0 if s == end else NEVER for s in STATES), 0
        for mark in reversed(turns(marks)):
            vector, least = before(mark, vector)
            total += least
        columns.append([min(c + total, NEVER) for c in vector])
    return [columns[end][start] for start in STATES for end in STATES]


def checkpoints(transfers: list[list[int]]) -> list[Vector]:
    """The vector after each piece of a conversation, and first the one before them all."""
    vectors = [END]
    for costs in reversed(transfers):
        after = vectors[-1]
        vectors.append(tuple(min(NEVER, *(costs[4 * s + e] + after[e] for e in STATES)) for s in STATES))
    return vectors[::-1]


def walk(marks: str, after: Vector, state: int, last: bool) -> tuple[str, int]:
    """The initials of the edits of one piece, and the state after it.

    Inserts after the final turn belong to the last piece, others to the piece of the turn that follows them.
    """
    own = turns(marks)
    vectors: list[tuple[Vector, int]] = [(after, 0)]
    for mark in reversed(own):
        vectors.append(before(mark, vectors[-1][0]))
    vectors.reverse()
    done = []
    for i, mark in enumerate(own):
        (here, least), (there, _) = vectors[i], vectors[i + 1]
        moved = False
        while not moved:
            options = [(name, cost + there[to] - least, to) for name, cost, to in edits(mark, state)]
            options.insert(1, ("I", INSERT + here[NEXT[state]], NEXT[state]))
            name, _, state = next(o for o in options if o[1] == here[state])
            done.append(name)
            moved = name != "I"
    while last and state not in (START, ASSISTANT):
        done.append("I")
        state = NEXT[state]
    return "".join(done), state


def repaired(items: list[dict], audit: str, state: int) -> list[dict]:
    """The turns (``role``, ``text``) that the edits make of one piece's turns, which are in order."""
    left, made = iter(items), []
    for name in audit:
        turn = {"role": None, "text": ""} if name == "I" else next(left)
        if name == "D":
            continue
        state = KEEPS[state, turn["role"][0]] if name == "K" else NEXT[state]
        made.append({"role": turn["role"] if name == "K" else ROLES[state], "text": turn["text"]})
    return made


def unsound_pairs(initials: str) -> int:
    """How many neighbouring turns have roles that may not follow each other."""
    return sum(initials[i : i + 2] not in SOUND_PAIRS for i in range(len(initials) - 1))


def _marked(rows: DataFrame, total: int) -> DataFrame:
    """``conv``, ``piece``, ``place`` and ``mark`` of every turn."""
    text = F.coalesce("text", F.lit(""))
    initial = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    ending = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    fault = F.when(ending == "", "b").when(~ending.isin(*".!?"), "t").otherwise("-")
    content = F.sha2(F.to_json(F.struct("conv", "role", text.alias("text"))), 256)
    slim = rows.select(
        "conv", "piece", "place", F.when(initial.isin(*"sua"), initial).otherwise("x").alias("initial"), fault.alias("fault"), content.alias("content")
    ).checkpoint()
    filled = slim.where("fault != 'b'").select("content", "place")
    firsts = filled.groupBy("content").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    later = join_counted(filled, firsts, "content", total).where("place != first").select("place", F.lit("d").alias("again"))
    return slim.join(later, "place", "left").select("conv", "piece", "place", F.concat("initial", F.coalesce("again", "fault")).alias("mark"))


def _in_order(*columns: str) -> Column:
    """The grouped rows' columns as an array of structs, by their first column."""
    return F.sort_array(F.collect_list(F.struct(*columns)))


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns in pieces, and a summary of every conversation.

    ``conversations`` have ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are not read. Turns are taken by ``turn`` (NULLs first), then by role
    and text. A NULL text is blank, and a NULL role is none that may stay; rows
    without ``conv_id`` form one conversation.

    The first result has ``conv_id``, ``conv`` (the same as text, never NULL),
    ``piece`` (in order) and ``turns`` (``role``, ``text``). The second has
    ``conv_id``, ``conv``, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbouring roles that may not
    follow each other), ``cost`` and ``audit``, the edits' initials.
    """
    conv = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conv")
    rows = placed(conversations.select(conv, "conv_id", "turn", "role", "text"), ["conv", "turn", "role", "text"])
    total = rows.count()
    rows = rows.withColumn("piece", F.floor(F.col("place") / F.lit(math.isqrt(total) + 1)).cast("long"))

    pieces = _marked(rows, total).groupBy("conv", "piece").agg(F.array_join(_in_order("place", "mark")["mark"], "").alias("marks"))
    pieces = computed(pieces, lambda marks: (transfer(marks),), ["marks"], "costs array<long>").checkpoint()

    def plan(found: list[dict]) -> tuple:
        vectors = checkpoints([p["costs"] for p in found])
        initials = [p["edges"] for p in found]
        seams = sum(a[1] + b[0] not in SOUND_PAIRS for a, b in zip(initials, initials[1:], strict=False))
        after = [{"piece": p["piece"], "after": v, "last": p is found[-1]} for p, v in zip(found, vectors[1:], strict=True)]
        return vectors[0][START], seams, after

    edges = F.concat(F.substring("marks", 1, 1), F.substring("marks", -2, 1)).alias("edges")
    ends = pieces.select("conv", "piece", "costs", edges).groupBy("conv").agg(_in_order("piece", "costs", "edges").alias("found"))
    planned = computed(ends, plan, ["found"], "cost long, seams long, ends array<struct<piece:long, after:array<long>, last:boolean>>")
    planned = planned.drop("found").checkpoint()

    def ways(marks: str, after: list[int], last: bool) -> tuple:
        found = [walk(marks, tuple(after), state, last) for state in STATES]
        faults = marks[1::2]
        return [audit for audit, _ in found], [state for _, state in found], [*map(faults.count, "bdt"), unsound_pairs(marks[::2])]

    known = pieces.select("conv", "piece", "marks").join(planned.select("conv", F.inline("ends")), ["conv", "piece"])
    walked = computed(known, ways, ["marks", "after", "last"], "audits array<string>, states array<int>, counts array<long>").checkpoint()

    def enter(found: list[dict]) -> tuple:
        state, entered = START, []
        for piece in found:
            entered.append({"piece": piece["piece"], "state": state})
            state = piece["states"][state]
        return (entered,)

    links = walked.groupBy("conv").agg(_in_order("piece", "states").alias("found"))
    entries = computed(links, enter, ["found"], "entries array<struct<piece:long, state:int>>").select("conv", F.inline("entries"))
    chosen = walked.join(entries, ["conv", "piece"]).select(
        "conv", "piece", "state", F.get("audits", F.col("state")).alias("audit"), "counts"
    ).checkpoint()

    texts = rows.groupBy("conv", "piece").agg(F.first("conv_id").alias("conv_id"), _in_order("place", "role", "text").alias("items"))
    edited = computed(
        texts.join(chosen.drop("counts"), ["conv", "piece"]),
        lambda items, audit, state: (repaired(items, audit, state),),
        ["items", "audit", "state"],
        "turns array<struct<role:string, text:string>>",
        at_once=64,
    ).select("conv_id", "conv", "piece", "turns")

    numbers = rows.groupBy("conv").agg(
        F.first("conv_id").alias("conv_id"), F.max("turn").alias("newest"), F.min("turn").alias("oldest"), F.countDistinct("turn").alias("numbers")
    )
    # Turn numbers may lie further apart than a bigint can tell.
    missing = F.expr("coalesce(try_cast(cast(newest AS decimal(20)) - oldest + 1 - numbers AS bigint), if(numbers = 0, 0, 9223372036854775807))")
    counts = [F.sum(F.get("counts", F.lit(i))).alias(name) for i, name in enumerate(("blank", "duplicate", "truncated", "unsound"))]
    audits = chosen.groupBy("conv").agg(*counts, F.array_join(_in_order("piece", "audit")["audit"], "").alias("audit"))
    summary = numbers.join(planned, "conv").join(audits, "conv").select(
        "conv_id", "conv", missing.alias("gaps"), "blank", "duplicate", "truncated", (F.col("unsound") + F.col("seams")).alias("illegal"), "cost", "audit"
    )
    return edited, summary


def conversation_digests(edited: DataFrame) -> DataFrame:
    """``conv`` and the SHA-256 of its repaired turns, written ``role:text`` on a line each.

    A conversation's pieces pass through one task in order, one at a time, since a digest depends on all that came before.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, begun = None, None, False

        def finished(names: list[str], digests: list[str]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(digests, pa.string())], names=["conv", "sha256"])

        for batch in batches:
            names, digests = [], []
            for conv, lines in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if conv != current:
                    if state:
                        names.append(current)
                        digests.append(state.hexdigest())
                    current, state, begun = conv, hashlib.sha256(), False
                if lines.is_valid:
                    state.update((b"\n" if begun else b"") + lines.as_py().encode())
                    begun = True
            yield finished(names, digests)
        if state:
            yield finished([current], [state.hexdigest()])

    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    written = edited.select("conv", "piece", F.when(F.size("turns") > 0, lines).alias("lines"))
    return written.repartition("conv").sortWithinPartitions("conv", "piece").select("conv", "lines").mapInArrow(run, "conv string, sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """Every conversation's faults, the cheapest edits and the digest of what they leave."""
    edited, summary = repair(conversations)
    digests = conversation_digests(edited).withColumnRenamed("sha256", "repaired_sha256")
    return summary.join(digests, "conv").drop("conv")
