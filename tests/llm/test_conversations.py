"""Conversation repair against a search over all edits; the turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import Counter, defaultdict

from consentlake.llm import conversations

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
FULL = {"u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string, piece string, place int"


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        stripped = (text or "").strip(" \t\n\v\f\r")
        if not stripped:
            found.append("blank")
        elif (role, text) in seen:
            found.append("duplicate")
        else:
            found.append("" if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns, found):
    """The first of all edit sequences by cost and then by initials."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, audit, "\n".join(f"{r}:{t}" for r, t in out)
        role = NEXT[last]
        heapq.heappush(heap, (cost + 5, audit + "I", i, role, (*out, (FULL[role], ""))))
        if i < len(turns):
            _, name, text = turns[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last, out))
            if found[i] in ("", "truncated"):
                more = cost + 5 * (found[i] == "truncated")
                initial = (name or " ")[:1]
                if initial == role or (initial == "s" and last == ""):
                    heapq.heappush(heap, (more, audit + "K", i + 1, initial, (*out, (name, text))))
                heapq.heappush(heap, (more + 1, audit + "R", i + 1, role, (*out, (FULL[role], text))))


def made_up_turns():
    pick = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Fine. "]
    roles = ["user", "assistant", "system", "tool", "", None]
    rows = []
    for conv, length in [(i, pick.randrange(1, 9)) for i in range(60)] + [(1000, 400), (None, 5)]:
        for turn in range(length):
            text = pick.choice(texts)
            text = f"{turn} {text}" if text and pick.random() < 0.8 else text
            role = pick.choice(roles) if pick.random() < 0.3 else roles[turn % 2]
            rows.append((conv, pick.choice([turn, turn, turn, turn + 3, None]), role, text))
    return rows + rows[:7]


def test_repairs_are_the_cheapest(spark):
    rows = made_up_turns()
    frame = spark.createDataFrame([(*r, "own", 1) for r in rows], SCHEMA)
    got = {r.conv_id: r for r in conversations.repair_report(frame).collect()}
    groups = defaultdict(list)
    for conv, *turn in rows:
        groups[conv].append(turn)
    assert set(got) == set(groups)

    def order(turn):
        return [(v is not None, v if v is not None else 0 if i == 0 else "") for i, v in enumerate(turn)]

    for conv, turns in groups.items():
        turns.sort(key=order)
        found = faults(turns)
        counts = Counter(found)
        numbers = {t[0] for t in turns} - {None}
        initials = [(t[1] or " ")[:1] for t in turns]
        cost, audit, text = cheapest(turns, found)
        r = got[conv]
        assert (r.cost, r.audit) == (cost, audit)
        assert r.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated) == (counts["blank"], counts["duplicate"], counts["truncated"])
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_far_apart_turns_and_an_empty_table(spark):
    frame = spark.createDataFrame([(1, 2**63 - 1, "user", "Hi."), (1, -(2**63), "user", "Hi!")], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(frame).first().gaps == 2**63 - 1
    assert conversations.repair_report(frame.limit(0)).count() == 0
