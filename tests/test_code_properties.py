"""Error-code extraction against a plain Python model, on generated messages.

The generated messages are made up for the test: pipe-separated fields with
labels in any place, repeated, lowercase, empty or padded.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelflow.operators import logs


def model_code(message, label="Code:", default="UNKNOWN"):
    if message is None:
        return default
    for field in message.split("|"):
        if field.startswith(label):
            return field.replace(label, "")
    return default


fields = st.sampled_from(
    ["2026-01-05 10:00:00", "Code:503", "Code: 500", "Code:", "code:502", "Code:5Code:0", "Path:/v1", "", "Req:503a", " Code:1"]
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.lists(fields, min_size=1, max_size=5).map("|".join)), min_size=1, max_size=30))
def test_codes_match_the_model(spark, messages):
    df = spark.createDataFrame([("ERROR", m) for m in messages], "level string, message string")
    got = [r.code for r in logs.extract_error_code(df).collect()]
    assert got == [model_code(m) for m in messages]
