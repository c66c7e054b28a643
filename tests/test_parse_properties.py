"""Play parsing against a plain Python model of its rules, on generated lines.

The generated lines are made up for the test: well-formed play lines with random
mutations of the kinds real logs show.
"""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelflow.operators import logs, plays

from frames import lines_df

_INT = re.compile(r"[+-]?[0-9]+")


def model_parse(line):
    """The play rules, line by line in Python."""
    if not line.startswith("[INFO]") or " " not in line:
        return None
    fields = line[line.index(" ") + 1 :].rstrip("|").split("|")
    if len(fields) != 4 or not fields[2].startswith("Play:Movie_"):
        return None
    numbers = []
    for text in (
        fields[1].replace("User:", ""),
        fields[2].replace("Play:Movie_", ""),
        fields[3].replace("Dur:", ""),
    ):
        if not _INT.fullmatch(text):
            return None
        value = int(text)
        if not -(2**63) <= value < 2**63:
            return None
        numbers.append(value)
    return (numbers[0], numbers[1], numbers[2], fields[0])


pieces = st.sampled_from(
    ["", " ", "+", "-", "0", "9", "|", "||", "User:", "Dur:", "Play:Movie_", "x", "٣", "99999999999999999999", ".5", "T"]
)


@st.composite
def play_lines(draw):
    user = draw(st.integers(min_value=-(2**63), max_value=2**63 - 1))
    title = draw(st.integers(min_value=0, max_value=10**12))
    minutes = draw(st.integers(min_value=-500, max_value=500))
    ts = draw(st.sampled_from(["2026-01-05 10:00:00", "2026-02-30 01:02:03", "nope", "", "2026-01-05T10:00:00"]))
    line = f"[INFO] {ts}|User:{user}|Play:Movie_{title}|Dur:{minutes}"
    for _ in range(draw(st.integers(min_value=0, max_value=3))):
        at = draw(st.integers(min_value=0, max_value=len(line)))
        line = line[:at] + draw(pieces) + line[at:]
    return line


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(play_lines(), min_size=1, max_size=40))
def test_parse_plays_matches_the_model(spark, lines):
    got = sorted(tuple(r) for r in plays.parse_plays(logs.info_lines(lines_df(spark, lines))).collect())
    expected = sorted(p for p in map(model_parse, lines) if p is not None)
    assert got == expected
