"""Raw landing lines against Python's own JSON decoder.

The lines below are made up for the test: valid objects, wrong kinds, cut
lines, two objects on a line, escapes, letter-case keys and blanks.
"""

from __future__ import annotations

import json

import pytest

from consentlake import schemas
from consentlake.plans import ingest
from consentlake.sources.landing import scan_feed_lines

LINES = [
    ("customer", '{"email":5,"email":"a@x","phone":"1","phone":7}'),  # of a repeated key the last value counts
    ("accelerometer", '{"user":"a@x","timestamp":5,"x":1,"y":2.5,"z":-1e2}'),
    ("accelerometer", '{"user":"a@x","timestamp":"5","x":"1","y":null}'),
    ("accelerometer", '{"timestamp":7,"User":"b@x","extra":[1,2]}'),
    ("accelerometer", '{"user":"a@x","timestamp":1.5}'),
    ("accelerometer", '{"user":"a@x","timestamp":99999999999999999999}'),
    ("accelerometer", '{"user":"c@x","timestamp":8}{"user":"d@x","timestamp":9}'),
    ("accelerometer", '{"user":"c@x","timest'),
    ("accelerometer", '  {"user":"e@x","timestamp":10}\t'),
    ("accelerometer", '{"user":"e@x"} trailing'),
    ("accelerometer", '{"user":"e@x"}],[{"a":1}'),
    ("accelerometer", '{"user":"e@x"}}, "z":{'),
    ("accelerometer", '[{"user":"e@x"}]'),
    ("accelerometer", "null"),
    ("accelerometer", ""),
    ("accelerometer", "   "),
    ("customer", '{"customerName":"Zo\\u00eb \\"Q\\"","email":"z@x","shareWithResearchAsOfDate":""}'),
    ("customer", '{"customerName":"Ann","sharewithresearchasofdate":5,"registrationDate":-3}'),
    ("step_trainer", '{"sensorReadingTime":1,"serialNumber":"S","distanceFromObject":2147483648}'),
    ("step_trainer", '{"sensorReadingTime":1,"serialNumber":"S","distanceFromObject":-2147483648}'),
    ("step_trainer", '{"sensorReadingTime":1,"serialNumber":7,"distanceFromObject":249.5}'),
    ("step_trainer", '{"sensorReadingTime":"","serialNumber":"S","distanceFromObject":""}'),
    ("customer", '{"distanceFromObject":"","email":["a@x"],"phone":5551234}'),
]


def is_integer(v, bits):
    return isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1)


def fits(v, data_type):
    name = data_type.typeName()
    if name == "string":
        return isinstance(v, str)
    if name == "long":
        return is_integer(v, 64)
    if name == "integer":
        return is_integer(v, 32)
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def first_object(line):
    """Python's reading of a line: the first JSON value, and whether nothing follows it."""
    text = line.strip()
    try:
        value, end = json.JSONDecoder().raw_decode(text)
    except json.JSONDecodeError:
        return None, False
    return value, end == len(text) and isinstance(value, dict)


def expected_row(line, feed):
    """The typed row: values of the wrong kind are NULL, text fields included."""
    value, _ = first_object(line)
    fields = schemas.LANDING_SCHEMAS[feed].fields
    if not isinstance(value, dict):
        return tuple(None for _ in fields)
    out = []
    for f in fields:
        v = value.get(f.name)
        if v is None or not fits(v, f.dataType):
            out.append(None)
        else:
            out.append(float(v) if f.dataType.typeName() == "double" else v)
    return tuple(out)


@pytest.fixture()
def lines(spark):
    rows = [(i, feed, f"{feed}/landing/{feed}-1.json", i + 1, line) for i, (feed, line) in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id bigint, feed string, file_name string, line_no int, line string")


@pytest.mark.parametrize("feed", list(schemas.FEEDS))
def test_scan_matches_python_decoder(lines, feed):
    got = sorted(map(tuple, scan_feed_lines(lines, feed).collect()), key=repr)
    want = sorted((expected_row(l, f) for f, l in LINES if f == feed and l.strip()), key=repr)
    assert got == want


def test_corrupt_lines_are_exactly_the_non_objects(lines):
    got = sorted(r.line_id for r in ingest.corrupt_lines(lines).collect())
    want = [i for i, (_, l) in enumerate(LINES) if l.strip() and not first_object(l)[1]]
    assert got == want


def test_type_mismatches_match_python(lines):
    got = {(r.feed, r.column_name): (r.mismatches, r.missing) for r in ingest.type_mismatches(lines).collect()}
    assert len(got) == 18
    for feed in schemas.FEEDS:
        objects = [first_object(l)[0] for f, l in LINES if f == feed and first_object(l)[1]]
        for field in schemas.LANDING_SCHEMAS[feed].fields:
            mism = sum(1 for o in objects if o.get(field.name) is not None and not fits(o[field.name], field.dataType))
            missing = sum(1 for o in objects if field.name not in o)
            assert got[(feed, field.name.lower())] == (mism, missing), (feed, field.name)


def test_ingest_accounts_for_every_line(lines, scratch):
    report = ingest.ingest_with_quarantine(lines, f"{scratch}/lake", "ingest_lines_test")
    for r in report.collect():
        assert r.loaded + r.quarantined + r.blank == r.lines
    by_feed = {r.feed: r for r in report.collect()}
    assert by_feed["accelerometer"].blank == 2
    assert by_feed["accelerometer"].quarantined == 7
