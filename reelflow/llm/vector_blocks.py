"""Vectors packed into blocks: one row holds some hundred vectors, as a matrix for numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column, below: float = float("inf")) -> Column:
    """True for vectors that are there and hold only finite numbers of size under ``below``."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(below), F.lit(False))), F.lit(False))


def block_number(id_col: Column, blocks: Column | int, seed: str) -> Column:
    """One of ``blocks`` numbers for each id, evenly."""
    return F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(blocks) if isinstance(blocks, int) else blocks).cast("int")


def pack(rows: DataFrame, keys: list[str], members: list[str], name: str) -> DataFrame:
    """One row per ``keys`` with the array ``name`` of structs of ``members``.  The keys
    must hold a block number that bounds the size of a group."""
    return rows.groupBy(*keys).agg(F.collect_list(F.struct(*members)).alias(name))


def matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Vectors as rows in double precision; shorter ones are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = max(int(lengths.max(initial=0)), width or 0)
    if (lengths == width).all():
        return flat.reshape(len(vectors), width)
    filled = np.zeros((len(vectors), width))
    filled[np.arange(width) < lengths[:, None]] = flat
    return filled


def members(batch: pa.RecordBatch, column: str, row: int) -> pa.StructArray:
    """The structs packed in one row of a batch."""
    packed = batch.column(column)
    start, end = packed.offsets[row].as_py(), packed.offsets[row + 1].as_py()
    return packed.values.slice(start, end - start)
