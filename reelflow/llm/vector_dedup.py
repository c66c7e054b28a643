"""Near-duplicate vectors by cosine, with inverted lists and product quantisation.

Unit vectors are assigned to the nearest of some centroids, and what is left of them is
coded by one codeword for each part of the space.  Two vectors whose cosine reaches the
threshold are at most ``reach`` apart, which gives bounds that never lose a link:

* A neighbour in another centroid's list lies beyond the plane halfway between the two
  centroids, so only lists whose plane is within reach are probed.
* The distance from a vector to a code, summed from tables, misses the true distance by
  at most the code's own error, which the index keeps.

What passes is compared exactly, in double precision.  The centroids and codewords are
fitted on a sample of at most ``SAMPLE`` vectors; every vector is indexed, and the
sample affects speed but not results.

Equal vectors are searched once and count as often as they occur.  Lists are cut into
blocks, so no task holds more than two blocks, and each block reports the number of
links and a few links that keep its groups connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.block_links import spanning_links
from reelflow.llm.components import connected_components
from reelflow.llm.stored import stored
from reelflow.llm.vector_blocks import block_number, is_finite, matrix, members, pack

SAMPLE = 8192
PARTS = 8
CODEWORDS = 64
BLOCK = 1024

# Room for rounding in the bounds.
SLACK = 1e-6

CODED_DDL = "id long, copies long, label string, vector array<double>, list int, code binary, error double, probes array<int>"
FOUND_DDL = "left long, right long, links long"
FOUND = pa.schema([("left", pa.int64()), ("right", pa.int64()), ("links", pa.int64())])


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of all points to all centres, and each point's nearest centre."""
    squares = (points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T
    return squares, squares.argmin(1)


def fit_centres(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``count`` clusters (fewer if there are fewer points), by k-means."""
    centres = points[:: max(1, len(points) // count)][:count].copy()
    for _ in range(rounds):
        own = nearest(points, centres)[1]
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass(frozen=True)
class Quantiser:
    """Coarse centroids and, for each part of the dimensions, the codewords."""

    centres: np.ndarray
    codewords: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> "Quantiser":
        centres = fit_centres(sample, lists)
        left = sample - centres[nearest(sample, centres)[1]]
        return cls(centres, [fit_centres(part, CODEWORDS) for part in np.array_split(left, min(PARTS, left.shape[1]), axis=1)])

    def encode(self, points: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """List, code and code error of each point, and the lists that can hold a point
        within ``reach``."""
        squares, own = nearest(points, self.centres)
        left = points - self.centres[own]
        codes, error = [], np.zeros(len(points))
        for part, words in zip(np.array_split(left, len(self.codewords), axis=1), self.codewords):
            code = nearest(part, words)[1]
            codes.append(code)
            error += ((part - words[code]) ** 2).sum(1)
        apart = np.sqrt(np.maximum(nearest(self.centres, self.centres)[0], 0))
        beyond = squares - squares[np.arange(len(points)), own][:, None]
        probes = beyond <= 2 * (reach + SLACK) * apart[own] + SLACK
        return own, np.stack(codes, 1).astype(np.uint8), np.sqrt(error), [np.flatnonzero(p) for p in probes]

    def table_distances(self, points: np.ndarray, listed: int, codes: np.ndarray) -> np.ndarray:
        """Distance of each point to each code of one list, looked up in tables."""
        left = points - self.centres[listed]
        total = np.zeros((len(points), len(codes)))
        for k, (part, words) in enumerate(zip(np.array_split(left, len(self.codewords), axis=1), self.codewords)):
            total += nearest(part, words)[0][:, codes[:, k]]
        return np.sqrt(np.maximum(total, 0))


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def link_blocks(quantiser: Quantiser, first: pa.StructArray, second: pa.StructArray, listed: int, same: bool, threshold: float) -> pa.RecordBatch:
    """Links between the vectors of two blocks (or within one): rows with ``links`` give a
    vector's number of links, rows without it tie two linked vectors."""
    ids = [block.field("id").to_numpy() for block in (first, second)]
    copies = [block.field("copies").to_numpy() for block in (first, second)]
    raw = [matrix(block.field("vector"), quantiser.centres.shape[1]) for block in (first, second)]
    units = [_units(block) for block in raw]
    reach = math.sqrt(max(0.0, 2 - 2 * threshold))
    codes = np.frombuffer(b"".join(second.field("code").to_pylist()), np.uint8).reshape(len(second), -1)
    error = second.field("error").to_numpy()
    rows, columns = np.nonzero(quantiser.table_distances(units[0], listed, codes) <= reach + error + SLACK)
    near = np.zeros((len(first), len(second)), bool)
    for start in range(0, len(rows), 1 << 16):
        a, b = rows[start : start + (1 << 16)], columns[start : start + (1 << 16)]
        dots = np.einsum("ij,ij->i", raw[0][a], raw[1][b])
        sizes = np.linalg.norm(raw[0][a], axis=1) * np.linalg.norm(raw[1][b], axis=1)
        near[a, b] = dots / sizes >= threshold
    if same:
        near &= ids[0][:, None] != ids[1]
    counts = [(ids[0], near @ copies[1])] + ([] if same else [(ids[1], copies[0] @ near)])
    left, right = spanning_links(near, *ids)
    found = [(left, right, np.zeros(len(left), np.int64))] + [(i[n > 0], i[n > 0], n[n > 0]) for i, n in counts]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], schema=FOUND)


def near_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Per row of ``vectors``: its id, ``n_links`` (other rows with the same label and a
    cosine of at least ``threshold``), ``component_id`` (smallest id reachable by links,
    its own included) and ``kept`` (true for that smallest id).

    Vectors that are null, zero, without label or id, or hold null or non-finite
    components link with nothing.  Shorter vectors are filled up with zeros.
    """
    values = F.col(vector).cast("array<double>")
    usable = is_finite(F.col(vector)) & F.exists(vector, lambda x: x != 0) & F.col(label).isNotNull() & F.col(id_col).isNotNull()
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.when(usable, F.col(label).cast("string")).alias("label"), F.when(usable, values).alias("vector")
    ).withColumns({"print_a": F.xxhash64("label", "vector"), "print_b": F.xxhash64(F.lit(1), "vector", "label")})
    prints = ["print_a", "print_b"]
    equal = rows.where(F.col("vector").isNotNull()).groupBy(*prints, "label", "vector")
    classes = stored(equal.agg(F.min("id").alias("own"), F.count(F.lit(1)).alias("copies")), "vector-classes")

    found = _find_links(classes, threshold)
    joined = rows.join(classes.select(*prints, "own", "copies"), prints, "left")
    if found is None:
        joined = joined.withColumns({"others": F.lit(0), "component": F.col("id")})
    else:
        counts = found.where("links > 0").groupBy(F.col("left").alias("own")).agg(F.sum("links").alias("others"))
        groups = connected_components(found.where("links = 0")).withColumnRenamed("node", "own")
        joined = joined.join(counts, "own", "left").join(groups, "own", "left")
    links = F.coalesce("others", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    component = F.coalesce("component", "own", "id")
    return joined.select(
        F.col("id").alias(id_col),
        links.cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def _find_links(classes: DataFrame, threshold: float) -> DataFrame | None:
    """Links between distinct vectors: rows with ``links`` give the number of rows linked
    with ``left``, rows without it tie ``left`` and ``right``."""
    known = classes.agg(F.count(F.lit(1)).alias("count"), F.max(F.size("vector")).alias("width")).first()
    if not known["count"]:
        return None
    picked = classes.orderBy(F.xxhash64("own")).limit(SAMPLE).select("vector").toArrow()["vector"]
    sample, width = matrix(picked.combine_chunks(), known.width), known.width
    # The number of lists grows with the root of the number of vectors, as their length does.
    lists = min(len(sample) // 8, round(math.sqrt(known["count"]) / 8))
    quantiser = Quantiser.fit(_units(sample), max(1, lists))
    shared = classes.sparkSession.sparkContext.broadcast(quantiser)
    reach = math.sqrt(max(0.0, 2 - 2 * threshold))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own, codes, error, probes = shared.value.encode(_units(matrix(batch.column("vector"), width)), reach)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array(own, pa.int32()),
                    pa.array([c.tobytes() for c in codes], pa.binary()),
                    pa.array(error),
                    pa.array(probes, pa.list_(pa.int32())),
                ],
                names=[*batch.schema.names, "list", "code", "error", "probes"],
            )

    plain = classes.select(F.col("own").alias("id"), "copies", "label", "vector")
    coded = stored(plain.mapInArrow(encode, CODED_DDL), "coded-vectors")
    sizes = coded.groupBy("label", "list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = coded.join(stored(sizes, "list-sizes"), ["label", "list"]).withColumn("block", block_number(F.col("id"), F.col("blocks"), "block"))
    keys = ["label", "list", "block"]
    blocks = stored(pack(placed, keys, ["id", "copies", "vector", "code", "error"], "members"), "vector-blocks")
    probes = stored(placed.select(*keys, F.explode("probes").alias("other_list")).distinct(), "probes")
    # Both blocks of a pair probe each other, so one of the two directions is enough.
    others = blocks.select("label", F.col("list").alias("other_list"), F.col("block").alias("other_block"))
    pairs = probes.join(others, ["label", "other_list"]).where("struct(list, block) <= struct(other_list, other_block)")
    second = blocks.select("label", F.col("list").alias("other_list"), F.col("block").alias("other_block"), F.col("members").alias("second"))
    full = pairs.join(blocks.withColumnRenamed("members", "first"), keys).join(second, ["label", "other_list", "other_block"])
    same = (F.col("list") == F.col("other_list")) & (F.col("block") == F.col("other_block"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed, equal = batch.column("other_list").to_pylist(), batch.column("same").to_pylist()
            for row in range(batch.num_rows):
                yield link_blocks(shared.value, members(batch, "first", row), members(batch, "second", row), listed[row], equal[row], threshold)

    return stored(full.select("first", "second", "other_list", same.alias("same")).mapInArrow(link, FOUND_DDL), "vector-links")
