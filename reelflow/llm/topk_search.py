"""Exact search for the vectors with the largest inner products.

Components are turned into whole numbers, ``floor(scale * x)``, and scores are integer
inner products.  Rows are packed into blocks, and every query meets every block once.

A block is searched through an impact-ordered index.  In each dimension the rows are
sorted by value and cut into levels: the postings of one level form a segment.  For a
query a segment has one quantised impact: the most that its level can add to a score
beyond the least value of the dimension.  Segments are taken by descending impact and
added to the rows' scores.  What a row can still gain is bounded by the next segment of
each dimension, and what quantising hides is bounded by the width of the levels.  The
search stops early only if these bounds prove that few rows can still be among the
best; those are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm.vector_blocks import block_number, is_finite, matrix, members, pack

SCALE = 1024
LEVELS = 32
QUERY_BLOCK, ROW_BLOCK = 256, 8192

# Blocks whose scores might get larger are searched in whole numbers of any size.
LARGEST_SCORE = float(1 << 59)

# Rows left to score exactly, as a multiple of k, at which the search may stop.
FEW = 8

# Shares of the postings after which the search asks whether it may stop.
CHECKS = (0.75, 1.0)

FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


class ImpactIndex:
    """Postings of a block of integer vectors by dimension and level."""

    def __init__(self, values: np.ndarray, levels: int = LEVELS):
        self.values = values
        self.low = values.min(axis=0)
        self.step = (values.max(axis=0) - self.low) // levels + 1
        level = (values - self.low) // self.step
        dims = values.shape[1]
        # Row numbers of each segment, by dimension and then level.
        segment = (np.arange(dims) * levels + level).T.ravel()
        order = np.argsort(segment, kind="stable")
        starts = np.searchsorted(segment[order], np.arange(1, dims * levels))
        self.segments = np.split(order % len(values), starts)
        self.sizes = np.array([len(rows) for rows in self.segments])
        self.levels = levels

    def impacts(self, queries: np.ndarray) -> np.ndarray:
        """Most that each level of each dimension adds above the dimension's least
        product, by query."""
        edge = np.arange(self.levels) * self.step[:, None]
        rising = edge + self.step[:, None] - 1
        falling = edge - (self.step[:, None] * self.levels - 1)
        return queries[:, :, None] * np.where(queries[:, :, None] > 0, rising, falling)

    def search(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query the numbers of the rows that can be among its ``k`` best, all of
        them included.

        The queries go through the index together, segments with the largest impact on
        any of them first.
        """
        count = len(self.values)
        if count <= k:
            return [np.arange(count)] * len(queries)
        impact = self.impacts(queries).astype(float)
        flat = impact.reshape(len(queries), -1)
        order = np.argsort(-flat.max(axis=0), kind="stable")
        order = order[self.sizes[order] > 0]
        left = np.where(self.sizes > 0, flat, 0.0)
        hidden = np.abs(queries) @ (self.step - 1).astype(float)
        scores = np.zeros((count, len(queries)))
        by_segment = np.ascontiguousarray(flat.T)
        done = 0
        for cut in np.searchsorted(np.cumsum(self.sizes[order]), np.array(CHECKS) * self.sizes.sum()) + 1:
            for segment in order[done:cut].tolist():
                scores[self.segments[segment]] += by_segment[segment]
            left[:, order[done:cut]] = 0.0
            done = cut
            # What a row can still gain is at most the best segment left in each dimension.
            rest = left.reshape(impact.shape).max(axis=2).sum(axis=1)
            least = np.partition(scores, count - k, axis=0)[count - k] - hidden
            possible = scores + rest >= least - 1e-12 * (np.abs(least) + rest + hidden)
            if possible.sum() <= FEW * k * len(queries):
                break
        return [np.flatnonzero(column) for column in possible.T]


def best_of_large(asked: np.ndarray, values: np.ndarray, asked_ids: np.ndarray, row_ids: np.ndarray, k: int) -> pa.RecordBatch:
    """``best_of_block`` for scaled components of any size, row by row.  A score among the
    best that does not fit 64 bits is an error."""
    whole = np.vectorize(int, otypes=[object])
    asked, values = whole(asked), whole(values)
    found: list[tuple[int, int, int]] = []
    for query_id, query in zip(asked_ids.tolist(), asked):
        scored = sorted((-score, row_id) for score, row_id in zip(values @ query, row_ids.tolist()) if row_id != query_id)
        found += [(query_id, row_id, -score) for score, row_id in scored[:k]]
    return pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], pa.int64()) for c in range(3)], schema=FOUND)


class RowBlock:
    """A block of rows, indexed once for all queries."""

    def __init__(self, rows: pa.StructArray, scale: int):
        self.ids = rows.field("id").to_numpy()
        self.scale = scale
        self.scaled = np.floor(scale * matrix(rows.field("vector")))
        self.largest = max(float(np.abs(self.scaled).max(initial=0)), 1.0)
        self.index: ImpactIndex | None = None

    def best(self, queries: pa.StructArray, k: int) -> pa.RecordBatch:
        """The ``k`` best rows for each query other than the row itself, and ties of the
        last by smaller id."""
        width = self.scaled.shape[1]
        # What only one of two vectors has is multiplied by zero.
        asked = np.floor(self.scale * matrix(queries.field("vector"), width)[:, :width])
        asked_ids = queries.field("id").to_numpy()
        if max(float(np.abs(asked).max(initial=0)), 1.0) * self.largest * max(width, 1) > LARGEST_SCORE:
            return best_of_large(asked, self.scaled, asked_ids, self.ids, k)
        if self.index is None:
            self.index = ImpactIndex(self.scaled.astype(np.int64))
        asked, values = asked.astype(np.int64), self.index.values
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        # A query's own rows are found too and then left out.
        own = int(np.unique(self.ids[np.isin(self.ids, asked_ids)], return_counts=True)[1].max(initial=0))
        for query_id, query, possible in zip(asked_ids, asked, self.index.search(asked, k + own)):
            possible = possible[self.ids[possible] != query_id]
            scores = values[possible] @ query
            best = np.lexsort((self.ids[possible], -scores))[:k]
            found.append((np.full(len(best), query_id), self.ids[possible][best], scores[best]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], schema=FOUND)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = SCALE,
    id_col: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` the ``k`` rows of
    ``vectors`` with the largest scores (all, if fewer), without the query's own id; ties
    go to the smaller id.

    Rows without an id take no part, nor do vectors that are null or hold null or
    non-finite components.  Shorter vectors are filled up with zeros.
    """

    def usable(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector).alias("vector"))
        return rows.where(F.col("id").isNotNull() & is_finite(F.col("vector")))

    rows, asked = usable(vectors), usable(queries)
    row_blocks = -(-rows.count() // ROW_BLOCK) or 1
    query_blocks = -(-asked.count() // QUERY_BLOCK) or 1
    placed = rows.withColumn("row_block", block_number(F.col("id"), row_blocks, "row"))
    posed = asked.withColumn("query_block", block_number(F.col("id"), query_blocks, "query"))
    # Every block of queries goes to every block of rows, which comes before them.
    sent = pack(posed, ["query_block"], ["id", "vector"], "vectors").withColumn(
        "row_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))
    )
    indexed = pack(placed, ["row_block"], ["id", "vector"], "vectors").withColumn("query_block", F.lit(-1))
    both = indexed.unionByName(sent).repartition(row_blocks, "row_block").sortWithinPartitions("row_block", "query_block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block = None, None
        for batch in batches:
            places = zip(batch.column("row_block").to_pylist(), batch.column("query_block").to_pylist())
            for row, (row_block, query_block) in enumerate(places):
                if query_block < 0:
                    number, block = row_block, RowBlock(members(batch, "vectors", row), scale)
                elif row_block == number:  # else no row fell into this block
                    yield block.best(members(batch, "vectors", row), k)

    found = both.mapInArrow(search, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
