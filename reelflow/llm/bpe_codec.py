"""Byte-level BPE encoding and decoding with a SentencePiece model made from ranks.

A rank file lists the vocabulary: base64 of a token's bytes, then its rank.  The model
is serialised from it directly: each token becomes a piece whose characters stand for
its bytes, scored by the negative rank, so the best-scored merge is the lowest-ranked
one.  Text is not normalised.  The split pattern cuts a text into pre-tokens, and each
is encoded on its own; decoding maps ids back to bytes.

Ids are packed as little-endian unsigned 32-bit integers, the layout of token files
that training jobs map into memory (``numpy.frombuffer(ids, "<u4")``).  A null or
empty text has no tokens and decodes to no bytes.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# How the vocabulary's training text was split into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pre-tokens remembered in a task, and the longest one that is remembered.
CACHE_SIZE = 200_000
CACHED_CHARS = 32

# Rows turned into Python objects at a time.
ROWS = 256

# Characters U+0100 to U+01FF stand for the bytes; none of them is white space.
BYTE_CHARS = [chr(0x100 + b) for b in range(256)]
TO_CHARS = {b: c for b, c in enumerate(BYTE_CHARS)}


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file."""
    return {base64.b64decode(t): int(r) for t, r in (line.split() for line in content.splitlines() if line.strip())}


def byte_pieces(data: bytes) -> str:
    return data.decode("latin-1").translate(TO_CHARS)


def serialise_model(ranks: dict[bytes, int]) -> tuple[bytes, list[int]]:
    """The SentencePiece model of a vocabulary, and the rank of each of its piece ids."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    kinds = model.SentencePiece
    model.pieces.add(piece="<unk>", score=0.0, type=kinds.UNKNOWN)
    by_rank = sorted(ranks.items(), key=lambda x: x[1])
    for token, rank in by_rank:
        model.pieces.add(piece=byte_pieces(token), score=-float(rank), type=kinds.NORMAL)
    trainer = model.trainer_spec
    trainer.model_type = trainer.BPE
    trainer.vocab_size = len(model.pieces)
    trainer.unk_id, trainer.bos_id, trainer.eos_id, trainer.pad_id = 0, -1, -1, -1
    normal = model.normalizer_spec
    normal.name = "identity"
    normal.add_dummy_prefix = normal.remove_extra_whitespaces = normal.escape_whitespaces = False
    return model.SerializeToString(), [-1] + [rank for _, rank in by_rank]


class PackedIds(dict):
    """Pre-token -> packed ids, encoded on first use."""

    def __init__(self, ranks: dict[bytes, int]):
        import sentencepiece

        model, rank_of = serialise_model(ranks)
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.rank_of = rank_of
        self.whole = ranks

    def __missing__(self, pre_token: str) -> bytes:
        data = pre_token.encode("utf-8", "replace")
        rank = self.whole.get(data)
        ids = [rank] if rank is not None else [self.rank_of[i] for i in self.processor.encode(byte_pieces(data))]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(pre_token) <= CACHED_CHARS:
            if len(self) >= CACHE_SIZE:
                self.clear()
            self[pre_token] = packed
        return packed


class Encoder:
    """Texts to packed ids."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        import regex

        self.split = regex.compile(pattern)
        self.packed = PackedIds(read_ranks(rank_file))

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        return b"".join(map(self.packed.__getitem__, self.split.findall(text)))


class Decoder:
    """Packed ids to the bytes they stand for."""

    def __init__(self, rank_file: bytes):
        self.token_bytes = {rank: token for token, rank in read_ranks(rank_file).items()}

    def decode(self, ids: bytes | None) -> bytes:
        if not ids:
            return b""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _replace_column(table: DataFrame, old: str | None, source: str, new: str, make: Callable) -> DataFrame:
    """``table`` with the binary column ``new``, computed from ``source`` a few rows at a
    time, and without ``old``.

    Each task makes its own converter, so workers that go on to other work hold none."""
    kept = [c for c in table.columns if c != old]
    schema = T.StructType([*(table.schema[c] for c in kept), T.StructField(new, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                made = pa.array([convert(value) for value in part.column(source).to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), made], names=[*kept, new])

    return table.mapInArrow(run, schema)


def encode(documents: DataFrame, rank_file: bytes, text: str = "text", ids: str = "ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``documents`` with the packed token ids of each whole text in place of the text."""
    return _replace_column(documents, text, text, ids, lambda: Encoder(rank_file, pattern).encode)


def decode(documents: DataFrame, rank_file: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``documents`` with the bytes that the packed token ids in ``ids`` stand for."""
    return _replace_column(documents, None, ids, decoded, lambda: Decoder(rank_file).decode)
