"""Similarity join of texts by the Jaccard index of their word n-grams.

Sets of n-grams are split along chosen paths: all sets draw one of their n-grams by a
shared random order, so two sets draw the same one with a probability equal to their
Jaccard index, and sets that drew the same n-gram go on together.  Groups with more than
``LEAF`` sets are split again, up to ``DEPTH`` times.  What remains is compared by brute
force.  The whole is repeated in independent runs, as many as a pair at the threshold
needs to meet with the wanted probability.

Texts with equal sets form a class that is searched once and counts as often as it
occurs.  A pair is compared only in the first run in which it meets.  Groups that stay
large are compared in blocks, so a task never holds more than two blocks, and a block
reports numbers of links and a few links that keep its groups connected, not all pairs.

Words are runs of letters and digits in lower case.  A text with fewer words than an
n-gram has all its words as its only n-gram; a text without words links with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.block_links import spanning_links
from reelflow.llm.components import connected_components
from reelflow.llm.stored import stored
from reelflow.llm.text_arrays import mix, shingle_hashes, slices
from reelflow.llm.vector_blocks import block_number, members

WIDTH = 5
THRESHOLD = 0.8
RECALL = 0.995
DEPTH = 3
LEAF = 256
BLOCK = 256

# Columns of the matrix in which the sets of a block are compared at a time.
COLUMNS = 4096

SIGNATURE_DDL = "id long, text_print long, print_a long, print_b long, draws array<long>"
SET_DDL = "id long, copies long, leaves array<long>, cells array<struct<leaf: long, run: int, blocks: int>>, grams binary"
FOUND_DDL = "left long, right long, links long"
FOUND = pa.schema([("left", pa.int64()), ("right", pa.int64()), ("links", pa.int64())])


def runs_needed(threshold: float, recall: float, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**depth)) if threshold < 1 else 1


def signatures(texts: list[str], width: int, draws: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text two hashes of its set of n-grams and the n-grams it draws; all zero
    for texts without words."""
    grams, owner = shingle_hashes(texts, width)
    prints, drawn = np.zeros((2, len(texts)), np.uint64), np.zeros((len(texts), draws), np.uint64)
    if len(grams):
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        there = owner[starts]
        prints[0, there] = np.add.reduceat(mix(grams), starts)
        prints[1, there] = np.add.reduceat(mix(~grams), starts)
        keys = mix(np.arange(1, 2 * draws + 1, dtype=np.uint64))
        for k in range(draws):
            ordered = grams * (keys[2 * k] | np.uint64(1)) + keys[2 * k + 1]
            drawn[there, k] = np.minimum.reduceat(ordered, starts)
    return prints[0], prints[1], drawn


def shared_grams(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common n-grams of every two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count[gram] > 1
    owner, gram = owner[common], gram[common]
    gram = (np.cumsum(count > 1) - 1)[gram]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(gram.max(initial=-1)) + 1, COLUMNS):
        start, end = np.searchsorted(gram, (first, first + COLUMNS))
        part = np.zeros((len(sets), min(COLUMNS, int(gram[-1]) + 1 - first)), np.float32)
        part[owner[start:end], gram[start:end] - first] = 1
        total += part @ part.T
    return total


def link_cell(packed: pa.StructArray, run: int, between: bool, threshold: float) -> pa.RecordBatch:
    """Links in one cell: all sets of one block, or (``between``) those of two."""
    _, first = np.unique(packed.field("id").to_numpy(), return_index=True)
    packed = packed.take(pa.array(first))
    ids, copies = packed.field("id").to_numpy(), packed.field("copies").to_numpy()
    block = packed.field("block").to_numpy()
    leaves = packed.field("leaves").flatten().to_numpy().reshape(len(ids), -1)
    sets = [np.frombuffer(g, np.uint64) for g in packed.field("grams").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    shared = shared_grams(sets)
    near = shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-6
    np.fill_diagonal(near, False)
    if between:
        near &= block[:, None] != block
    for earlier in range(run):
        near &= leaves[:, earlier][:, None] != leaves[:, earlier]
    counts = near @ copies
    left, right = spanning_links(near, ids, ids)
    found = [(left, right, np.zeros(len(left), np.int64)), (ids[counts > 0], ids[counts > 0], counts[counts > 0])]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], schema=FOUND)


def _leaves(classes: DataFrame, runs: int) -> DataFrame:
    """``id, copies, leaves``: the group in which each class ends in every run."""
    run = F.explode(F.sequence(F.lit(0), F.lit(runs - 1)))
    rows = classes.select("id", "draws", run.alias("run"))

    def draw(level: int) -> Column:
        return F.get("draws", F.col("run") * DEPTH + level)

    rows = rows.select("id", "run", F.xxhash64("run", draw(0)).alias("leaf"), *[draw(k).alias(f"draw{k}") for k in range(1, DEPTH)])
    for level in range(1, DEPTH):
        crowded = stored(rows.groupBy("leaf").count().where(F.col("count") > LEAF).drop("count"), "crowded-leaves")
        split = rows.join(crowded.withColumn("crowded", F.lit(True)), "leaf", "left")
        deeper = F.when(F.col("crowded"), F.xxhash64("leaf", f"draw{level}")).otherwise(F.col("leaf"))
        rows = split.withColumn("leaf", deeper).drop("crowded")
    ends = rows.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("run", "leaf"))).alias("ends"))
    return ends.select("id", F.col("ends.leaf").alias("leaves"))


def _cells(leaves: DataFrame, runs: int) -> DataFrame:
    """``id, cells``: the groups in which a class may meet another for the first time."""
    rows = leaves.select("id", "leaves", F.posexplode("leaves").alias("run", "leaf"))
    # A group is of no use if all its members have met in one earlier run.
    met = F.lit(False)
    for earlier in range(runs - 1):
        leaf = F.get("leaves", F.lit(earlier))
        met = met | ((F.first("run") > earlier) & (F.min(leaf) == F.max(leaf)))
    groups = rows.groupBy("leaf").agg(F.count(F.lit(1)).alias("size"), met.alias("met")).where("size > 1 and not met")
    useful = stored(groups.select("leaf", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")), "useful-leaves")
    return rows.join(useful, "leaf").groupBy("id").agg(F.collect_list(F.struct("leaf", "run", "blocks")).alias("cells"))


def near_duplicate_texts(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    width: int = WIDTH,
    recall: float = RECALL,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Per row of ``documents``: its id, ``class_id`` (smallest id reachable by links, its
    own included), ``n_links`` (other rows whose Jaccard index reaches ``threshold``) and
    ``kept`` (true for that smallest id).

    Rows without an id link with nothing.
    """
    runs = runs_needed(threshold, recall)
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_print"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for group in slices(batch.column("text").to_pylist()):
                part = batch.slice(done, len(group))
                done += len(group)
                print_a, print_b, drawn = signatures(group, width, runs * DEPTH)
                draws = pa.FixedSizeListArray.from_arrays(pa.array(drawn.view(np.int64).ravel()), runs * DEPTH)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text_print"), pa.array(print_a.view(np.int64)), pa.array(print_b.view(np.int64)), draws.cast(pa.list_(pa.int64()))],
                    names=["id", "text_print", "print_a", "print_b", "draws"],
                )

    signed = stored(rows.mapInArrow(sign, SIGNATURE_DDL), "text-signatures")
    wordy = signed.where("id is not null and not (print_a = 0 and print_b = 0)")
    classes = stored(
        wordy.groupBy("print_a", "print_b").agg(
            F.min(F.struct("id", "text_print")).alias("own"), F.count(F.lit(1)).alias("copies"), F.any_value("draws").alias("draws")
        ).select("own.id", "own.text_print", "print_a", "print_b", "copies", "draws"),
        "text-classes",
    )
    leaves = stored(_leaves(classes, runs), "leaves")
    wanted = (
        _cells(leaves, runs).join(leaves, "id").join(classes.select("id", "text_print", "copies"), "id")
    )
    found = _compare(rows, stored(wanted, "wanted-texts"), threshold, width)

    counts = found.where("links > 0").groupBy(F.col("left").alias("own")).agg(F.sum("links").alias("others"))
    groups = connected_components(found.where("links = 0")).withColumnRenamed("node", "own")
    owned = classes.select("print_a", "print_b", F.col("id").alias("own"), "copies").join(counts, "own", "left").join(groups, "own", "left")
    joined = signed.drop("draws").join(owned, (signed.print_a == owned.print_a) & (signed.print_b == owned.print_b) & signed.id.isNotNull(), "left")
    class_id = F.coalesce("component", "own", "id")
    return joined.select(
        F.col("id").alias(id_col),
        class_id.alias("class_id"),
        (F.coalesce("others", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"),
        F.col("id").eqNullSafe(class_id).alias("kept"),
    )


def _compare(rows: DataFrame, wanted: DataFrame, threshold: float, width: int) -> DataFrame:
    """Compare the wanted texts cell by cell; only their texts are read again."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for group in slices(batch.column("text").to_pylist()):
                part = batch.slice(done, len(group))
                done += len(group)
                grams, owner = shingle_hashes(group, width)
                ends = np.searchsorted(owner, np.arange(len(group) + 1))
                sets = pa.array([grams[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("id", "copies", "leaves", "cells")), sets], names=["id", "copies", "leaves", "cells", "grams"]
                )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, firsts, seconds = (batch.column(c).to_pylist() for c in ("run", "first", "second"))
            for row in range(batch.num_rows):
                yield link_cell(members(batch, "sets", row), runs[row], firsts[row] != seconds[row], threshold)

    texts = rows.join(wanted, ["id", "text_print"]).select("id", "copies", "leaves", "cells", "text")
    sets = texts.mapInArrow(collect, SET_DDL).select("id", "copies", "leaves", "grams", F.inline("cells"))
    placed = sets.withColumn("block", block_number(F.col("id"), F.col("blocks"), "block"))
    # A set meets its own block and every other one.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = placed.withColumn("other", other).select(
        "leaf", "run", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
        F.struct("id", "copies", "leaves", "grams", "block").alias("set"),
    )
    packed = cells.groupBy("leaf", "run", "first", "second").agg(F.collect_list("set").alias("sets"))
    return stored(packed.where(F.size("sets") > 1).mapInArrow(link, FOUND_DDL), "text-links")


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, the smallest id."""
    dropped = near_duplicate_texts(documents, id_col=id_col, **options).where(~F.col("kept")).select(id_col)
    return documents.join(stored(dropped, "near-duplicates"), id_col, "left_anti").select(documents.columns)
