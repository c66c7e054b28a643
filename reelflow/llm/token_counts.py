"""Token counts of a SentencePiece BPE model, from a finite-state transducer.

BPE gives every prefix of a text one last token: the piece ``t`` that ends the prefix
and that the last token before it tolerates (encoding both together leaves them apart).
What follows depends only on the starts of pieces that are still open, so reading one
character is a step between finitely many states, and each step can carry the number
of tokens it adds.  States are made when a text first needs them and kept per Python
worker; the number kept is bounded and the table starts anew beyond it.

Two neighbouring characters that no piece holds side by side can never share a token.
Behind such a pair the state no longer depends on what came before.  A long text is
cut into chunks; a chunk's map from entry state to exit state is therefore its short
``head`` up to the first such pair, then a constant count and exit state.  These maps
compose associatively, and an inclusive prefix scan over them gives the text's count.
A text without such a pair (one letter, spaces or dashes for millions of characters) keeps
its chunks as heads; they are read on from the state before them.

Null texts count as empty, and the empty text has no tokens.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
CHUNK_CHARS = 1 << 16
MAX_STATES = 400_000

# The last token of an empty prefix, and of one that ends in bytes without a piece.
START = -1

# Key of the state before any text: no piece is open.
FRESH = ((), START)


class State(dict):
    """A state: its transitions ``character -> (tokens added, next state)``.

    ``open`` lists the unfinished pieces as (trie node, last token before the piece,
    tokens before the piece relative to now).
    """

    __slots__ = ("open", "last", "machine")

    def __init__(self, machine: "TokenCounter", open_pieces: tuple, last: int):
        self.machine = machine
        self.open = open_pieces
        self.last = last

    def __missing__(self, char: str) -> tuple[int, "State"]:
        step = self.machine.step(self, char)
        self[char] = step
        return step


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk does to any entry state: read the texts of ``head``; then, if ``exit``
    is set, add ``tokens`` and continue in the state with that key."""

    head: tuple[str, ...]
    tokens: int = 0
    exit: tuple | None = None


class TokenCounter:
    """Counts tokens as the model would encode a text, without begin or end tokens."""

    def __init__(self, model: bytes):
        import sentencepiece

        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        normal, trainer = spec.normalizer_spec, spec.trainer_spec
        if (
            trainer.model_type != trainer.BPE
            or not trainer.byte_fallback
            or normal.precompiled_charsmap
            or normal.remove_extra_whitespaces
            or not normal.add_dummy_prefix
        ):
            raise ValueError("only BPE models with byte fallback and unchanged text are supported")
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces: dict[str, int] = {}
        self.scores: list[float] = []
        self.texts: list[str] = []
        for i in range(processor.get_piece_size()):
            text = processor.id_to_piece(i)
            self.texts.append(text)
            self.scores.append(processor.get_score(i))
            special = processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)
            if not special:
                self.pieces[text] = i
        self.trie: list[dict[str, int]] = [{}]
        self.ends: list[int | None] = [None]
        self.neighbours: set[str] = set()
        for text, i in self.pieces.items():
            node = 0
            for char in text:
                if char not in self.trie[node]:
                    self.trie[node][char] = len(self.trie)
                    self.trie.append({})
                    self.ends.append(None)
                node = self.trie[node][char]
            self.ends[node] = i
            self.neighbours.update(text[k : k + 2] for k in range(len(text) - 1))
        self._apart: dict[tuple[int, int], bool] = {}
        self._reset()

    def _reset(self) -> None:
        self.states: dict[tuple, State] = {}

    def _state(self, open_pieces: tuple, last: int) -> State:
        key = (open_pieces, last)
        state = self.states.get(key)
        if state is None:
            state = self.states[key] = State(self, open_pieces, last)
        return state

    def merge(self, text: str) -> list[str]:
        """Plain BPE of a short text: join the best-scored neighbours, leftmost first."""
        parts = list(text)
        while True:
            best, at = None, -1
            for k in range(len(parts) - 1):
                i = self.pieces.get(parts[k] + parts[k + 1])
                if i is not None and (best is None or self.scores[i] > best):
                    best, at = self.scores[i], k
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def apart(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left`` as tokens of an encoding."""
        known = self._apart.get((left, right))
        if known is None:
            texts = [self.texts[right]] if left == START else [self.texts[left], self.texts[right]]
            known = self._apart[left, right] = self.merge("".join(texts)) == texts
        return known

    def step(self, state: State, char: str) -> tuple[int, State]:
        last = state.last
        if last != START and self.texts[last][-1] + char not in self.neighbours:
            last = START
        added, token, grown = None, START, []
        for node, before, count in (*state.open, (0, last, 0)):
            child = self.trie[node].get(char)
            if child is None:
                continue
            end = self.ends[child]
            if added is None and end is not None and self.apart(before, end):
                added, token = count + 1, end
            if self.trie[child]:
                grown.append((child, before, count))
        if added is None:  # no piece: one token for each byte
            return len(char.encode("utf-8", "replace")), self._state((), START)
        return added, self._state(tuple((n, b, c - added) for n, b, c in grown), token)

    def run(self, entry: tuple, texts: tuple[str, ...]) -> tuple[int, tuple]:
        """Tokens added by reading ``texts`` from a state, and where that ends."""
        total = 0
        for text in texts:
            if len(self.states) > MAX_STATES:
                self._reset()
            state = self._state(*entry)
            for char in text:
                added, state = state[char]
                total += added
            entry = state.open, state.last
        return total, entry

    def chunk_map(self, text: str) -> ChunkMap:
        for k in range(1, len(text)):
            if text[k - 1 : k + 1] not in self.neighbours:
                return ChunkMap((text[:k],), *self.run(FRESH, (text[k:],)))
        return ChunkMap((text,))

    def compose(self, first: ChunkMap, second: ChunkMap) -> ChunkMap:
        """The map of both chunks read one after the other."""
        if first.exit is None:
            return ChunkMap(first.head + second.head, second.tokens, second.exit)
        added, state = self.run(first.exit, second.head)
        return ChunkMap(first.head, first.tokens + added + second.tokens, state if second.exit is None else second.exit)

    def scan(self, maps: list[ChunkMap]) -> list[ChunkMap]:
        """Inclusive prefix scan: neighbours are joined, the half as many maps are scanned,
        and the places between are filled in."""
        if len(maps) < 2:
            return maps
        joined = self.scan([self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])])
        between = [self.compose(a, b) for a, b in zip(joined, maps[2::2])]
        found = [maps[0]]
        for k in range(1, len(maps)):
            found.append(joined[k // 2] if k % 2 else between[k // 2 - 1])
        return found

    def count(self, text: str | None, chunk_chars: int = CHUNK_CHARS) -> int:
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        chunks = [text[k : k + chunk_chars] for k in range(0, len(text), chunk_chars)]
        # The state before the first chunk is known.
        first = ChunkMap((), *self.run(FRESH, (chunks[0],)))
        return self.scan([first, *map(self.chunk_map, chunks[1:])])[-1].tokens


@lru_cache(maxsize=2)
def _counter(model: bytes) -> TokenCounter:
    """One counter per Python worker, so that its states serve all its tasks."""
    return TokenCounter(model)


def token_count(text: Column, model: bytes) -> Column:
    """Number of tokens (long) of each whole text; ``model`` is the model file's content."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(model)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)
