"""How the tokens of two tokenizers cover the same text.

Both tokenizers cut a text into runs of bytes.  Two tokens are linked if their runs overlap.
Every stretch between two neighbouring cuts, of whichever tokenizer, lies in exactly one token
of each, so the links of a text are its stretches.  Where both cut, a group of tokens ends.

A pair of token ids counts once for each document in which it is linked, over all documents.
Texts are encoded once and their ids stored.  A first pass finds the pairs.  They are dealt to shards by their first id; each shard gets a
minimal perfect hash of its pairs, and the counts of each task are added into dense vectors
indexed by that hash, a few at a time, until one vector is left for each shard.  A second pass
aligns the tokens again and looks the counts up, checking the key behind each number.

A shard holds at most as many pairs as its ids of the one vocabulary can form with those of
the other.  The second pass holds ``TABLE_PAIRS`` pairs at a time and one shard at least; if
there are more, it is repeated for the other shards.

Texts that are null or empty, or that either tokenizer does not give back byte by byte, have
no tokens.
"""

from __future__ import annotations

import hashlib
import json
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.bpe_codec import SPLIT_PATTERN
from reelflow.llm.perfect_hash import PerfectHash
from reelflow.llm.stored import stored
from reelflow.llm.text_arrays import slices

SHARDS = 64
TABLE_PAIRS = 1 << 22

# Vectors added up at a time.
FAN_IN = 16

# Pairs that a task of the first pass holds before it hands them on.
PENDING_PAIRS = 1 << 20

# Tokens aligned in one go, besides a text that has more by itself.
SLICE_TOKENS = 1 << 19

TOKENS_DDL = "id long, a binary, b binary"
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable ones for
    themselves, and the characters from U+0100 on for the others in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


@dataclass
class Alignment:
    """Links of several texts in a row: for each the owner (number of its text) and ids."""

    owner: np.ndarray
    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]


class Aligner:
    """A byte-level BPE tokenizer (a ``tokenizers`` file) and a SentencePiece model."""

    def __init__(self, first: bytes, second: bytes):
        import sentencepiece
        import tiktoken

        spec = json.loads(first)
        letters = byte_letters()
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=second)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_a[rank] = token
        size = self.pieces.get_piece_size()
        self.bytes_b = [self._piece_bytes(k) for k in range(size)]
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        self.packed_a, self.packed_b = (np.min_scalar_type(len(tokens)) for tokens in (self.bytes_a, self.bytes_b))
        # Each id as text, followed by one of the three signs or nothing.
        ids = range(max(len(self.bytes_a), size))
        self.written = [f"{k}{sign}" for k in ids for sign in (",", "|", ";", "")]

    def _piece_bytes(self, k: int) -> bytes:
        piece = self.pieces.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(k) else piece.replace("▁", " ").encode()

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """Packed ids of both tokenizers, none if one of them changes the text."""
        if not text:
            return b"", b""
        whole = " " + text
        data = whole.encode()
        a, b = self.encoding.encode_to_numpy(whole), self.pieces.encode(text)
        if self.lengths_a[a].sum() != len(data) or b"".join(map(self.bytes_b.__getitem__, b)) != data:
            return b"", b""
        return a.astype(self.packed_a).tobytes(), np.array(b, self.packed_b).tobytes()

    def align(self, packed_a: list[bytes], packed_b: list[bytes], write_groups: bool = False) -> Alignment:
        """Links of several texts, given by their packed ids."""
        n_a, n_b = (
            np.array([len(p) for p in packed], np.int64) // kind.itemsize for packed, kind in ((packed_a, self.packed_a), (packed_b, self.packed_b))
        )
        a, b = (np.frombuffer(b"".join(packed), kind).astype(np.int64) for packed, kind in ((packed_a, self.packed_a), (packed_b, self.packed_b)))
        # Both tokenizers have as many bytes in each text, so all texts can be laid in a row.
        ends = np.concatenate([np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])])
        order = np.argsort(ends, kind="stable")
        cuts = np.flatnonzero(np.diff(ends[order], prepend=-1))
        of_a = order < len(a)
        in_a = (np.cumsum(of_a) - of_a)[cuts]
        in_b = cuts - in_a
        owner = np.repeat(np.arange(len(n_a)), n_a)[in_a]
        common = np.diff(np.append(cuts, len(ends))) == 2
        n_groups = np.bincount(owner[common], minlength=len(n_a))
        groups = self._groups(a, b, in_a[common], in_b[common], n_a + n_b) if write_groups else []
        return Alignment(owner, a[in_a], b[in_b], n_a, n_b, n_groups, groups)

    def _groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, sizes: np.ndarray) -> list[str]:
        """For each text its groups, written as ``a1,a2|b1;a3|b2,b3``."""
        signs_a, signs_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        signs_a[last_a], signs_b[last_b] = 1, 2
        # Behind the tokens of a group of the first tokenizer come those of the second.
        before = np.append(0, last_b + 1)[np.cumsum(signs_a) - signs_a]
        through = (last_a + 1)[(np.cumsum(signs_b) - signs_b) // 2]
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + before] = 4 * a + signs_a
        written[np.arange(len(b)) + through] = 4 * b + signs_b
        ends = np.cumsum(sizes)
        written[ends[sizes > 0] - 1] += 1
        words = list(map(self.written.__getitem__, written.tolist()))
        return ["".join(words[end - size : end]) for size, end in zip(sizes.tolist(), ends.tolist())]


@lru_cache(maxsize=1)
def _aligner(first: bytes, second: bytes) -> Aligner:
    """One aligner per Python worker."""
    return Aligner(first, second)


def _pairs(found: Alignment) -> np.ndarray:
    return found.a << 32 | found.b


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``SLICE_TOKENS`` tokens."""
    sizes = np.array([len(a) + len(b) for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())], np.int64)
    number = np.cumsum(sizes) // (4 * SLICE_TOKENS)
    starts = np.flatnonzero(np.diff(number, prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], len(number))):
        yield batch.slice(start, end - start)


def encoded(documents: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """``id, a, b``: the packed ids of both tokenizers for each row of (id, text)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(first, second)
        for batch in batches:
            done = 0
            for group in slices(batch.column("text").to_pylist()):
                a, b = zip(*map(aligner.encode, group))
                part = batch.column("id").slice(done, len(group))
                done += len(group)
                yield pa.RecordBatch.from_arrays([part, pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["id", "a", "b"])

    return documents.mapInArrow(encode, TOKENS_DDL)


def _add_up(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different pairs in order, and the sum of the counts of each."""
    keys, places = np.unique(np.concatenate(pairs), return_inverse=True)
    return keys, np.bincount(places, np.concatenate(counts), len(keys)).astype(np.int64)


def linked_pairs(tokens: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """``shard, task, pairs, counts``: pairs of ids and in how many documents of a task they
    are linked."""

    def packed(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        shard = (pairs >> 32) % SHARDS
        order = np.argsort(shard, kind="stable")
        shards, starts = np.unique(shard[order], return_index=True)
        offsets = pa.array(np.append(starts, len(order)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(c[order])) for c in (pairs, counts)]
        task = np.full(len(shards), TaskContext.get().partitionId(), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(shards), pa.array(task), *lists], names=["shard", "task", "pairs", "counts"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(first, second)
        pairs, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        waiting = 0
        for batch in batches:
            for part in _slices(batch):
                found = aligner.align(part.column("a").to_pylist(), part.column("b").to_pylist())
                # Sorted by pair first, so that equal pairs of a text lie side by side.
                order = np.lexsort((found.owner, _pairs(found)))
                owner, linked = found.owner[order], _pairs(found)[order]
                fresh = np.ones(len(linked), bool)
                fresh[1:] = (linked[1:] != linked[:-1]) | (owner[1:] != owner[:-1])
                linked = linked[fresh]
                starts = np.flatnonzero(np.diff(linked, prepend=-1))
                pairs.append(linked[starts])
                counts.append(np.diff(np.append(starts, len(linked))))
                waiting += len(starts)
                if waiting > PENDING_PAIRS:
                    known, totals = _add_up(pairs, counts)
                    pairs, counts, waiting = [known], [totals], 0
                    if len(known) > PENDING_PAIRS:
                        yield packed(known, totals)
                        pairs, counts = [known[:0]], [totals[:0]]
        known, totals = _add_up(pairs, counts)
        if len(known):
            yield packed(known, totals)

    return tokens.mapInArrow(collect, "shard long, task long, pairs array<long>, counts array<long>")


def _hashes(linked: DataFrame) -> DataFrame:
    """``shard, size, hash``: a perfect hash of the different pairs of each shard."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys")
            for row in range(batch.num_rows):
                table = PerfectHash(keys[row].values.to_numpy())
                columns = [batch.column("shard").slice(row, 1), pa.array([len(table.keys)], pa.int64()), pa.array([pickle.dumps(table)], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["shard", "size", "hash"])

    different = linked.select("shard", F.explode("pairs").alias("pair")).distinct()
    # A shard is bounded by the vocabularies.
    keys = different.groupBy("shard").agg(F.collect_list("pair").alias("keys"))
    return keys.mapInArrow(build, "shard long, size long, hash binary")


def _dense_counts(linked: DataFrame, hashes: DataFrame) -> DataFrame:
    """``shard, counts``: in how many documents each pair is linked, by its number."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                table = pickle.loads(batch.column("hash")[row].as_py())
                total = np.zeros(len(table.keys), np.int64)
                parts = batch.column("parts")[row].values
                at = table.numbers(parts.field("pairs").flatten().to_numpy())
                np.add.at(total, at, parts.field("counts").flatten().to_numpy())
                yield vector(batch, row, total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                vectors = batch.column("parts")[row].values
                yield vector(batch, row, sum(np.frombuffer(v, np.int64) for v in vectors.to_pylist()))

    def vector(batch: pa.RecordBatch, row: int, total: np.ndarray) -> pa.RecordBatch:
        keys = [batch.column(c).slice(row, 1) for c in ("shard", "task")]
        return pa.RecordBatch.from_arrays([*keys, pa.array([total.tobytes()], pa.binary())], names=["shard", "task", "counts"])

    def grouped(table: DataFrame, value) -> DataFrame:
        return table.groupBy("shard", F.floor(F.col("task") / FAN_IN).alias("task")).agg(F.collect_list(value).alias("parts"))

    schema = "shard long, task long, counts binary"
    tasks = (linked.agg(F.max("task")).first()[0] or 0) // FAN_IN
    vectors = grouped(linked, F.struct("pairs", "counts")).join(hashes, "shard").mapInArrow(index, schema)
    while tasks:
        vectors = grouped(vectors, "counts").mapInArrow(add, schema)
        tasks //= FAN_IN
    return vectors.select("shard", "counts")


@dataclass
class PairCounts:
    """Pairs of some shards with their counts, and which of them have the highest count of
    their first id."""

    tables: dict[int, tuple[PerfectHash, np.ndarray, np.ndarray]]

    @classmethod
    def load(cls, rows: Iterable) -> "PairCounts":
        tables = {}
        for row in rows:
            table, counts = pickle.loads(row.hash), np.frombuffer(row.counts, np.int64)
            _, ids = np.unique(table.keys >> 32, return_inverse=True)
            highest = np.zeros(ids.max() + 1, np.int64)
            np.maximum.at(highest, ids, counts)
            tables[row.shard] = table, counts, counts == highest[ids]
        return cls(tables)

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair its count and whether it is a best one; 0 for pairs of other shards."""
        different, places = np.unique(pairs, return_inverse=True)
        counts, best = np.zeros(len(different), np.int64), np.zeros(len(different), np.int64)
        shard = (different >> 32) % SHARDS
        for k, (table, known, top) in self.tables.items():
            at = np.flatnonzero(shard == k)
            number = table.numbers(different[at])
            if (number < 0).any():
                raise ValueError("a text was not aligned as before")
            counts[at], best[at] = known[number], top[number]
        return counts[places], best[places]


def _measured(tokens: DataFrame, first: bytes, second: bytes, rows: list, earlier: bool, last: bool) -> DataFrame:
    """``tokens`` with their measures; those of ``earlier`` shards are added, and the tokens
    are kept unless this is the ``last`` pass."""
    tables = pickle.dumps(rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, known = _aligner(first, second), PairCounts.load(pickle.loads(tables))
        for batch in batches:
            for part in _slices(batch):
                found = aligner.align(part.column("a").to_pylist(), part.column("b").to_pylist(), write_groups=last)
                counts, best = known.look_up(_pairs(found))
                total, tops = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64)
                np.add.at(total, found.owner, counts)
                np.add.at(tops, found.owner, best)
                if earlier:
                    total += part.column("count_sum").to_numpy()
                    tops += part.column("n_best").to_numpy()
                links = np.bincount(found.owner, minlength=part.num_rows)
                columns = dict(zip(MEASURES, (found.n_a, found.n_b, found.n_groups, links, tops, total)))
                if last:
                    columns["groups_sha256"] = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found.groups]
                else:
                    columns |= {c: part.column(c) for c in "ab"}
                yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, columns.values())], names=["id", *columns])

    schema = "id long, " + ", ".join(f"{c} long" for c in MEASURES) + (", groups_sha256 string" if last else ", a binary, b binary")
    return tokens.mapInArrow(measure, schema)


def align_tokens(documents: DataFrame, first: bytes, second: bytes, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id, numbers of tokens of both tokenizers (``n_a``, ``n_b``), of groups
    and of links, how many links are a best one of their first id (``n_best``), the sum of the
    counts of its links, and a digest of its groups.

    ``first`` is the content of a byte-level BPE file and ``second`` that of a SentencePiece
    model; texts are encoded with a space before them, and special tokens as plain text.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    rows = stored(encoded(rows, first, second), "encoded-documents")
    linked = stored(linked_pairs(rows, first, second), "linked-pairs")
    hashes = stored(_hashes(linked), "pair-hashes")
    counted = stored(hashes.join(_dense_counts(linked, hashes), "shard"), "pair-counts")
    passes, size = [[]], 0
    for shard in counted.select("shard", "size").orderBy("shard").collect():
        if passes[-1] and size + shard.size > TABLE_PAIRS:
            passes.append([])
            size = 0
        passes[-1].append(shard.shard)
        size += shard.size
    for k, shards in enumerate(passes, 1):
        tables = counted.where(F.col("shard").isin(shards)).collect()
        rows = _measured(rows, first, second, tables, earlier=k > 1, last=k == len(passes))
        if k < len(passes):
            rows = stored(rows, "measured-tokens")
    return rows.withColumnRenamed("id", id_col)
