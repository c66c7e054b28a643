"""The catalog CSV reader against a plain Python model of its rules.

The generated lines are made up for the test: six-field records built from random
pieces, some quoted, some with stray quotes, extra or missing fields and odd ids.
"""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelflow.sources.catalog_csv import HEADER, malformed_catalog_lines, read_catalog_csv

from frames import lines_df

_FIELD = r'(?:"[^"]*"|[^,"]*)'
_RECORD = re.compile(_FIELD + r"(?:," + _FIELD + r")*")
_INT = re.compile(r"[+-]?[0-9]+")


def model_record(line):
    """``("kept", row)``, ``("malformed", None)`` or ``("skipped", None)``."""
    if line in ("", HEADER):
        return "skipped", None
    if not _RECORD.fullmatch(line):
        return "malformed", None
    fields = re.findall(r',("[^"]*"|[^,"]*)', "," + line)
    fields = [f[1:-1] if f.startswith('"') else f for f in fields]
    fields = [f if f != "" else None for f in fields]
    if len(fields) != 6:
        return "malformed", None
    raw_id = fields[0]
    if raw_id is not None:
        if not _INT.fullmatch(raw_id) or not -(2**63) <= int(raw_id) < 2**63:
            return "malformed", None
    return "kept", (None if raw_id is None else int(raw_id), *fields[1:])


pieces = st.sampled_from(
    ["", "Drama", "Drama|Comedy", " es", "$9.99", "a,b", '"', "x", "12", "-3", "99999999999999999999", "日本", "9,99"]
)


@st.composite
def csv_lines(draw):
    count = draw(st.sampled_from([5, 6, 6, 6, 7]))
    fields = []
    for _ in range(count):
        text = draw(pieces)
        if draw(st.booleans()) and '"' not in text:
            text = f'"{text}"'
        fields.append(text)
    return ",".join(fields)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(csv_lines(), min_size=1, max_size=30))
def test_catalog_reader_matches_the_model(spark, lines):
    df = lines_df(spark, lines)
    got = sorted((tuple(r) for r in read_catalog_csv(df).collect()), key=repr)
    expected = sorted((row for kind, row in map(model_record, lines) if kind == "kept"), key=repr)
    assert got == expected
    bad = sorted(r.value for r in malformed_catalog_lines(df).collect())
    assert bad == sorted(line for line in lines if model_record(line)[0] == "malformed")
