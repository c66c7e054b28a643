"""Totals that stay well defined when a corrupt value is huge.

A play may carry any minutes value within 64 bits, so a plain ``sum`` can leave
the bigint range; under ANSI mode that fails the whole job.  ``checked_sum`` gives
null for such a group instead, and stays null when it adds up subtotals of which
one already overflowed, so pre-aggregated totals never drop a part silently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def checked_sum(column: str | Column) -> Column:
    """Sum of a bigint column, or null when it (or an input subtotal) overflows."""
    col = F.col(column) if isinstance(column, str) else column
    return F.when(F.count_if(col.isNull()) == 0, F.try_sum(col))
