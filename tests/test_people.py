"""Linking misspelt customers, anonymous groups and column dependencies; all people are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest

from consentlake import schemas
from consentlake.functions.dates import written_date
from consentlake.plans import anonymity, dependencies, linkage

NAMES = "ana bo cleo dan eva finn gus hal ida jon kai lea mia ned ola pia".split()


def customers(spark, rows):
    """Rows of (name, email, phone, birthday, serial); the dates are the row's number."""
    types = schemas.lower_cased(schemas.CUSTOMER_LANDING_SCHEMA)
    return spark.createDataFrame([(*r, i, i, None, None, None) for i, r in enumerate(rows)], types)


def slip(pick, email):
    at = pick.randrange(email.index("@"))
    return email[:at] + pick.choice(["", email[at] * 2, "_"]) + email[at + 1 :]


@pytest.mark.parametrize("options", [{}, {"broadcast_bytes": -1, "hot_key_rows": 20}])
def test_misspelt_people_are_linked_and_namesakes_are_not(spark, options):
    pick = random.Random(9)
    known = []
    for i in range(300):
        name = f"{pick.choice(NAMES)} {pick.choice(NAMES)}"
        born = f"{pick.randrange(1940, 2010)}-{pick.randrange(1, 13):02}-{pick.randrange(1, 29):02}"
        # Numbered addresses of namesakes differ by one character too.
        known.append((name, f"{name.replace(' ', '.')}{i}@mail.example", f"555{i:07}", born, f"dev-{i}"))
    rows = known + [(n, slip(pick, e), None, f"{b[5:7]}/{b[8:]}/{b[:4]}", None) for n, e, _, b, _ in known]
    rows += [(known[0][0], f" {known[0][1].upper()} ", None, None, None), (None,) * 5, ("x", "", None, "", None), ("y", "no-at", None, None, None)]
    rows += [("long", "a" * 5_000 + "@mail.example", None, None, None)]
    got = linkage.linked_customer_records(customers(spark, rows), **options).select("registrationdate", "person").collect()
    person = dict(map(tuple, got))
    assert len(got) == len(rows) and None not in person.values()
    assert sum(person[i] == person[300 + i] for i in range(300)) >= 285
    assert len({person[i] for i in range(300)}) >= 297
    assert person[0] == person[600]
    assert len({person[i] for i in range(601, 605)}) == 4


def test_equal_records_without_an_address_are_one_person(spark):
    one = customers(spark, [("x", None, None, None, None)])
    assert linkage.linked_customer_records(one.union(one)).select("person").distinct().count() == 1
    assert linkage.linked_customer_records(one.limit(0)).count() == 0


@pytest.mark.parametrize("part_people", [10, 40, 10_000])
def test_groups_are_large_apart_and_indivisible(spark, part_people):
    pick = random.Random(part_people)
    rows, truth = [], {}
    for i in range(500):
        born = date(1970, 1, 1) if i % 3 == 0 else date(pick.randrange(1950, 2000), pick.randrange(1, 13), pick.randrange(1, 29))
        written = born.strftime(pick.choice(["%Y-%m-%d", "%m/%d/%Y"])) if i % 25 else pick.choice([None, "", "2001-02-30"])
        at = pick.randrange(-5, 60) * 1_800_000
        rows += [(f"p{i}@x", written, at), (f"P{i}@X", written, at + 5)]
        truth[i] = (born, at) if i % 25 else None
    curated = spark.createDataFrame(rows, "email string, birthday string, registrationdate long")
    got = anonymity.anonymised_customers(curated, part_people=part_people).collect()
    known = [p for p in truth.values() if p]
    (lacking,) = [g for g in got if g.birth_from is None]
    assert lacking.people == 500 - len(known)
    groups = [g for g in got if g.birth_from is not None]
    assert sum(g.people for g in groups) == len(known) and min(g.people for g in groups) >= 10
    for a, b in combinations(groups, 2):
        assert a.birth_to < b.birth_from or b.birth_to < a.birth_from or a.registered_to < b.registered_from or b.registered_to < a.registered_from
    for g in groups:
        own = [p for p in known if g.birth_from <= p[0] <= g.birth_to and g.registered_from <= p[1] <= g.registered_to]
        assert len(own) == g.people
        for axis in (0, 1):
            below = [sum(p[axis] <= value[axis] for p in own) for value in own]
            assert not any(n >= 10 and len(own) - n >= 10 for n in below)


def test_too_few_people_are_not_published(spark):
    few = spark.createDataFrame([(f"p{i}@x", "1990-01-01" if i % 2 else None, i) for i in range(18)], "email string, birthday string, registrationdate long")
    assert anonymity.anonymised_customers(few).count() == 0
    assert anonymity.anonymised_customers(few.limit(0)).count() == 0


def test_dependencies_equal_a_search_over_all_sets(spark):
    pick = random.Random(3)
    rows = []
    for i in range(400):
        a = pick.randrange(30)
        b = pick.randrange(8)
        rows.append((a, a % 7 if i % 150 else 99, b, (a + b) % 5 if a % 9 else None, 1 if i % 200 else None))
    columns = ["a", "b", "c", "d", "e"]
    frame = spark.createDataFrame(rows + rows[:40], "a int, b int, c int, d int, e int")
    rows += rows[:40]
    expected, known = set(), {c: [] for c in columns}
    for size in range(5):
        for own in combinations(columns, size):
            for other in set(columns) - set(own):
                counts = Counter((tuple(r[columns.index(c)] for c in own), r[columns.index(other)]) for r in rows)
                best = {}
                for (key, _), n in counts.items():
                    best[key] = max(best.get(key, 0), n)
                exceptions = len(rows) - sum(best.values())
                if 100 * exceptions <= len(rows) and not any(k <= set(own) for k in known[other]):
                    known[other].append(set(own))
                    expected.add((",".join(own), other, exceptions))
    assert {tuple(r) for r in dependencies.dependencies(frame, columns).collect()} == expected
    assert any(e[0] == "" for e in expected) and any("," in e[0] for e in expected)
    assert dependencies.dependencies(frame.limit(0), columns).count() == 0


def test_only_real_dates_are_read(spark):
    texts = ["2000-02-29", "02/29/2000", "2001-02-29", "13/01/2000", "2000-1-1", " 2000-01-01", "2000-01-01\n", "", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = dict(map(tuple, frame.select("i", written_date(frame["t"])).collect()))
    assert [found[i] for i in range(len(texts))] == [date(2000, 2, 29)] * 2 + [None] * 7


def test_sets_are_counted_without_rows_that_no_other_resembles(spark):
    coded = spark.range(1_000).selectExpr("if(id < 10, 0, id) AS name", "id % 3 AS kind", "1L AS n")
    left, rows = dependencies._sharing(coded, "name")
    assert left == rows.count() == 10
    assert dependencies._sharing(coded, "kind")[1].count() == 1_000
