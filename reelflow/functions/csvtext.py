"""Column expressions that split one line of CSV text into fields.

The catalog export is CSV with commas between fields and double quotes around
fields that hold commas.  Splitting happens per line with regular expressions, so
every record is judged on all of its fields whichever columns a caller reads later.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# With a comma put in front of the line, every field is one match: text without commas,
# save for those between double quotes.  The possessive repeats never step back, so the
# length of a line or its number of fields doesn't matter.
_COMMA_FIELD = r',([^,"]*+(?:"[^"]*+"[^,"]*+)*+)'

# A field that is wrapped in quotes as a whole.
_WRAPPED = r'\A"[^"]*"\z'


def csv_fields(line: Column) -> Column:
    """Fields of a well-formed CSV line, wrapping quotes removed, empty fields null.

    Null when the line has an unmatched double quote.  Quotes inside a field stay.
    """
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_COMMA_FIELD), F.lit(1))
    unquoted = F.transform(
        raw,
        lambda f: F.when(f.rlike(_WRAPPED), f.substr(F.lit(2), F.length(f) - 2)).otherwise(f),
    )
    return F.when(quotes % 2 == 0, F.transform(unquoted, lambda f: F.nullif(f, F.lit(""))))
