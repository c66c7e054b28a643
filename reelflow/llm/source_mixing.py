"""Mixing sources to target weights by repeating documents a random number of times.

A document of source ``s`` is repeated ``k`` times, with ``k`` from a Poisson
distribution whose mean is the source's repetition rate: its target share of the
mixture, times the size of the mixture, over the size of the source.  ``k`` is found by
inverting the distribution at a uniform number that a hash of the seed and the document
gives, so a rerun or a lost executor repeats the same mixture.  A Poisson variable of a
large mean is the sum of several of a small mean, each with a hash of its own, so any
rate can be inverted from a short table.

The copies are then dealt to random partitions and ordered at random inside them.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.stored import stored

# Largest mean inverted in one go, and the counts its table covers: P(k > 40) at mean 8
# is below 1e-15, finer than the hash's 53 bits can tell.
MAX_MEAN = 8.0
MAX_COUNT = 40

# Exponent of the default weights: below 1 it lifts small sources.
TEMPERATURE = 0.7


def _distribution(mean: Column) -> Column:
    """P(count <= k) for k from 0 to ``MAX_COUNT``, as an array."""
    terms = F.array(*[F.exp(F.lit(float(k)) * F.log(mean) - mean - F.lit(math.lgamma(k + 1))) for k in range(MAX_COUNT + 1)])
    sums = F.aggregate(
        terms,
        F.array().cast("array<double>"),
        lambda done, p: F.concat(done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0.0)) + p)),
    )
    return F.when(mean > 0, sums)


def repetition_rates(sizes: DataFrame, weights: Mapping[str, float] | None, total: float | None) -> DataFrame:
    """Per source: ``_source``, ``_draws`` (variables to add up) and ``_below`` (their
    distribution).  Without ``weights`` a source weighs its size to the power
    ``TEMPERATURE``; sources missing from ``weights`` get no copies."""
    if weights is None:
        weight = F.pow("_size", F.lit(TEMPERATURE))
    else:
        pairs = [F.lit(x) for name, w in weights.items() for x in (name, float(w))]
        named = F.try_element_at(F.create_map(*pairs), F.coalesce("_source", F.lit(""))) if pairs else F.lit(None)
        weight = F.coalesce(named, F.lit(0.0))
    sums = sizes.agg(F.sum(weight).alias("weights"), F.sum("_size").alias("sizes")).first()
    wanted = (sums.sizes if total is None else total) or 0.0
    rate = weight * F.lit(wanted / (sums.weights or 1.0)) / F.col("_size")
    draws = F.greatest(F.ceil(rate / F.lit(MAX_MEAN)), F.lit(1)).cast("int")
    return sizes.select("_source", draws.alias("_draws"), _distribution(rate / draws).alias("_below"))


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) from a hash, with 53 random bits."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str, float] | None = None,
    total: float | None = None,
    seed: int = 0,
    source: str = "source",
    id_col: str = "doc_id",
    text: str = "text",
    copy_col: str | None = "copy",
) -> DataFrame:
    """The mixture: every copy is a row of ``documents``, numbered from 1 in ``copy_col``
    (None: no such column).

    ``total`` is the wanted number of characters (default: as many as there are now); a
    text counts as one character at least.  Rows with a null source form a source of
    their own, weighed as ``""``.  Rows equal in id and text are repeated alike.
    """
    size = F.greatest(F.coalesce(F.length(F.col(text)), F.lit(0)), F.lit(1))
    sizes = documents.groupBy(F.col(source).alias("_source")).agg(F.sum(size).cast("double").alias("_size"))
    rates = repetition_rates(stored(sizes, "source-sizes"), weights, total)

    known = [F.col(f"`{c}`") for c in documents.columns]
    rated = documents.select(F.struct(*known).alias("_row")).join(
        rates, F.col(f"_row.`{source}`").eqNullSafe(F.col("_source")), "left"
    )
    key = [F.lit(seed), F.col(f"_row.`{id_col}`"), F.col(f"_row.`{text}`")]
    count = F.aggregate(
        F.sequence(F.lit(1), F.col("_draws")),
        F.lit(0),
        lambda done, draw: done + F.size(F.filter("_below", lambda below: below <= _uniform(*key, draw))),
    )
    copies = F.when(F.col("_below").isNotNull(), count)
    repeated = rated.select("_row", copies.alias("_copies")).select(
        "_row", F.explode(F.when(F.col("_copies") > 0, F.sequence(F.lit(1), F.col("_copies")))).alias("_copy")
    )
    place = F.xxhash64(F.lit("place"), *key, F.col("_copy"))
    shuffled = repeated.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place")
    columns = [F.col(f"_row.`{c}`").alias(c) for c in documents.columns]
    return shuffled.select(*columns, *([F.col("_copy").alias(copy_col)] if copy_col else []))
