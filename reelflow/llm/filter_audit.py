"""What each filter of a cleaning pipeline does, over all orders in which they can run.

Each document gets a mask of the filters it fails, and documents with the same mask, part and
labels become one cell with a count.  A cell is then folded across the array of all orders:
walking along one order, the first filter that the mask fails removes the cell's documents
and later ones find them gone.  This gives one weighted struct for each order and step, and
these are added up over the cells of a part.  Cells are few, so nothing but small rows is
shuffled, and no document is looked at twice.

The filters, applied to whole texts (null as empty; words are runs of other characters than
ASCII white space):

* A: fewer than 50 words
* B: distinct words are less than 65% of all words
* C: capital letters A-Z are more than 5% of all characters
* D: holds one of ``#$%&*|``
* E: the text is the same as that of a document with a smaller id, whether removed or not

Rows without an id are never copies of others, and equal ids are not smaller.  Labels of an
id that occurs more than once count if any row has them.  An empty table gives no rows.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
COPY_FILTER = "E"

LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
MARKUP = "[#$%&*|]"
WHITE_SPACE = r"[\x20\x09-\x0D]+"

CELL = ["part", "good", "toxic"]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
STEPS = "array<struct<filter_order: string, step: int, " + ", ".join(f"{c}: bigint" for c in COUNTS) + ">>"


def _bit(name: str) -> int:
    return 1 << FILTERS.index(name)


def text_mask(text: Column) -> Column:
    """Bits of the filters that look at the text alone."""
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    fails = {
        "A": F.size(words) < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
        "C": 100 * (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))) > MOST_CAPITALS_PERCENT * F.length(text),
        "D": text.rlike(MARKUP),
    }
    return sum((F.when(failed, _bit(name)).otherwise(0) for name, failed in fails.items()), F.lit(0))


def mask_cells(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """``part, good, toxic, mask, n``: numbers of documents that fail the same filters."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        # Two 64-bit hashes agree only for equal texts.
        F.xxhash64(body).alias("print_a"),
        F.xxhash64(F.lit(1), body).alias("print_b"),
        text_mask(body).alias("mask"),
    )
    known = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    labelled = rows.join(known, "id", "left").select("id", "part", "print_a", "print_b", "mask", *flags)
    prints = ["print_a", "print_b"]
    same_id = labelled.groupBy("id", *prints, *CELL, "mask").agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.when(F.col("id").isNotNull(), F.struct("id", "n"))).alias("first")
    copies = same_id.groupBy(*prints, *CELL, "mask").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("nameless"), first
    )
    # One row for each text, part and pair of labels, however many copies there are.
    original = F.col("first.id") == F.min("first.id").over(Window.partitionBy(*prints))
    own = F.col("nameless") + F.when(original, F.col("first.n")).otherwise(0)
    counted = copies.select(*CELL, "mask", "n", own.alias("own"))
    split = F.array(
        F.struct(F.col("mask"), F.col("own").alias("n")),
        F.struct((F.col("mask") + _bit(COPY_FILTER)).alias("mask"), (F.col("n") - F.col("own")).alias("n")),
    )
    return counted.select(*CELL, F.inline(split)).groupBy(*CELL, "mask").agg(F.sum("n").alias("n"))


def order_effects(cells: DataFrame) -> DataFrame:
    """``part, filter_order, step`` and the counts of each step, over all orders."""
    mask, n = F.col("mask"), F.col("n")
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    nothing = F.lit(0).cast("long")

    def walk(order: Column) -> Column:
        letters = F.split(order, "")

        def on(state: Column, letter: Column) -> Column:
            bit = F.element_at(F.create_map(*[F.lit(x) for name in FILTERS for x in (name, _bit(name))]), letter)
            fails = mask.bitwiseAND(bit) != 0
            here, gone = state["there"] & fails, ~state["there"] & fails
            alone = fails & (mask == bit)
            # In all orders together, a filter is the first of those failed equally often.
            share = F.lit(factorial(len(FILTERS))) / F.bit_count(mask)
            row = F.struct(
                order.alias("filter_order"),
                (F.size(state["steps"]) + 1).alias("step"),
                F.when(state["there"] & ~fails, n).otherwise(nothing).alias("kept"),
                F.when(here, n).otherwise(nothing).alias("removed"),
                F.when(gone, n).otherwise(nothing).alias("redundant"),
                F.when(alone, n).otherwise(nothing).alias("unique_fails"),
                F.when(here & F.col("good"), n).otherwise(nothing).alias("good_lost"),
                F.when(here & F.col("toxic"), n).otherwise(nothing).alias("toxic_lost"),
                F.when(fails, (n * share).cast("long")).otherwise(nothing).alias("shapley"),
            )
            return F.struct((state["there"] & ~fails).alias("there"), F.array_append(state["steps"], row).alias("steps"))

        start = F.struct(F.lit(True).alias("there"), F.array().cast(STEPS).alias("steps"))
        return F.aggregate(letters, start, on, lambda state: state["steps"])

    effects = cells.select("part", F.inline(F.flatten(F.transform(orders, walk))))
    return effects.groupBy("part", "filter_order", "step").agg(*[F.sum(c).alias(c) for c in COUNTS])


def audit_filters(documents: DataFrame, labels: DataFrame, **columns: str) -> DataFrame:
    """Per part, order of the filters and step: how many documents are ``kept`` after it,
    ``removed`` by it, ``redundant`` (failing it, but removed earlier), failing only it
    (``unique_fails``), good and toxic ones among the removed, and ``shapley``, what its
    filter removes in all orders together."""
    return order_effects(mask_cells(documents, labels, **columns))
