"""Random JSON lines against Python's decoder: typing, corrupt lines and mismatch counts.

All lines are made up by the test: objects over the declared keys (some in
another letter case), values of every JSON kind, lines cut short, and lines
carrying a second object.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from consentlake import schemas
from consentlake.plans import ingest
from consentlake.sources.landing import scan_feed_lines
from tests.test_json_lines import expected_row, first_object, fits

KEYS = sorted({f.name for feed in schemas.FEEDS for f in schemas.LANDING_SCHEMAS[feed].fields}) + ["User", "EMAIL", "extra"]
VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**70), 2**70),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(alphabet="ab@x.éü \"\\", max_size=6),
    st.integers(0, 999).map(str),
    st.lists(st.integers(0, 3), max_size=2),
    st.dictionaries(st.sampled_from(['a', 'b']), st.integers(0, 3), max_size=2),
)
OBJECTS = st.dictionaries(st.sampled_from(KEYS), VALUES, max_size=6)


@st.composite
def lines(draw):
    text = json.dumps(draw(OBJECTS))
    shape = draw(st.sampled_from(["plain", "padded", "cut", "two", "junk"]))
    if shape == "padded":
        return " " + text + "\t"
    if shape == "cut":
        return text[: draw(st.integers(1, max(1, len(text) - 1)))]
    if shape == "two":
        return text + json.dumps(draw(OBJECTS))
    if shape == "junk":
        return text + " x"
    return text


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.sampled_from(schemas.FEEDS), st.lists(lines(), min_size=1, max_size=25))
def test_random_lines_follow_the_decoder(spark, feed, raw):
    rows = [(i, feed, "f", i + 1, line) for i, line in enumerate(raw)]
    df = spark.createDataFrame(rows, "line_id bigint, feed string, file_name string, line_no int, line string")
    got = sorted(map(tuple, scan_feed_lines(df, feed).collect()), key=repr)
    want = sorted((expected_row(line, feed) for line in raw if line.strip()), key=repr)
    assert got == want
    corrupt = sorted(r.line_id for r in ingest.corrupt_lines(df).collect())
    assert corrupt == [i for i, line in enumerate(raw) if line.strip() and not first_object(line)[1]]
    counts = {(r.feed, r.column_name): (r.mismatches, r.missing) for r in ingest.type_mismatches(df).collect()}
    objects = [first_object(line)[0] for line in raw if first_object(line)[1]]
    for field in schemas.LANDING_SCHEMAS[feed].fields:
        mism = sum(1 for o in objects if o.get(field.name) is not None and not fits(o[field.name], field.dataType))
        missing = sum(1 for o in objects if field.name not in o)
        assert counts[(feed, field.name.lower())] == (mism, missing)
