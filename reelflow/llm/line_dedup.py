"""Removing lines that occur elsewhere, also with small changes.

A line is normalised to its words in lower case and gets a 64-bit SimHash of them: lines
with mostly the same words differ in few bits.  If two hashes differ in at most three
bits, at least two of five blocks of bits are equal, so hashes are brought together by
each choice of two blocks, and all pairs in such a group that are close enough are found.

Lines with more changes still share short runs of words: each edit breaks at most three
of the runs of three words.  Of these runs about ``RUNS`` are chosen by their hash, the
same ones in lines of the same length, and lines that share one are brought together.
Each is compared with the first of its group; then all lines of a group that are not yet
connected are compared with each other, and only links that connect more lines leave a task.

Pairs of lines whose edit similarity, counted in words, suffices are linked.

Of each connected group of lines only the first occurrence stays, by document id and
then by place.  Lines without words always stay.  Only hashes are shuffled to find the
repeats, and of the texts only the paired lines are compared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm.components import connected_components
from reelflow.llm.stored import stored
from reelflow.llm.text_arrays import mix, slices, word_hashes
from reelflow.llm.vector_blocks import block_number

# Bits in which the hashes of linked lines may differ, and the blocks that are compared.
DISTANCE = 3
BLOCK_EDGES = (0, 13, 26, 39, 52, 64)

# Hashes compared one by one with all others of their group; larger groups are split.
LARGE_GROUP = 1 << 12

# Hashes compared in one go, besides a group that is larger by itself.
HASHES_AT_ONCE = 1 << 18

SIMILARITY = 0.8

# Runs of words chosen of each line.  Lines at the threshold have two fifths of their runs
# of three words in common at least, so about one pair in a hundred shares no chosen run
# at worst.  In lines of few words one edit can break all of them; they have shorter ones too.
RUNS = 12
FEW_WORDS = 9

# Lines of a large group that are compared with each other, or with as many others, in one go.
RUN_BLOCK = 1024

# Columns that tell for each of 256 groups of words whether a line has an odd number of them.
ODD = ("odd0", "odd1", "odd2", "odd3")

# Lines of more words have too many odd groups of 256 to tell them apart, and are compared by
# 2048 groups as well.
MANY_WORDS = 100
WIDE_WORDS = 32

# Edits up to which lines are compared along diagonals, at a cost that grows with the
# square of the edits; beyond it every word is compared with every other.
FEW_EDITS = 32

# Texts of which each pair is compared without first counting what all of them share.
FEW_TEXTS = 8

LINE_DDL = "id long, text_print long, place int, line long, simhash long, words int, flips int, odd0 long, odd1 long, odd2 long, odd3 long, wide binary, runs array<long>"


def line_hashes(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From the word hashes of lines: numbers of the lines that have words, a hash of all
    words in order, and the SimHash."""
    if not len(words):
        return owner, words, words
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    counts = np.diff(np.append(starts, len(words)))
    place = (np.arange(len(words)) - np.repeat(starts, counts)).astype(np.uint64)
    line = mix(np.add.reduceat(mix(words + place * np.uint64(0x9E3779B97F4A7C15)), starts))
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
    simhash = np.packbits(2 * ones > counts[:, None], axis=1).reshape(-1).view(np.uint64)
    return owner[starts], line, simhash


def odd_words(words: np.ndarray, owner: np.ndarray) -> list[np.ndarray]:
    """For each line with words the groups of words, of 256, that it has an odd number of.
    Replacing a word changes two of them at most."""
    if not len(words):
        return [words] * len(ODD)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    bit = np.uint64(1) << (words & np.uint64(63))
    part = (words >> np.uint64(6)) % np.uint64(len(ODD))
    return [np.bitwise_xor.reduceat(np.where(part == k, bit, np.uint64(0)), starts) for k in range(len(ODD))]


def wide_odd_words(words: np.ndarray, owner: np.ndarray) -> list[bytes | None]:
    """As ``odd_words``, of 2048 groups, for each line with more than ``MANY_WORDS`` words."""
    if not len(words):
        return []
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    counts = np.diff(np.append(starts, len(words)))
    many = counts > MANY_WORDS
    row, words = np.repeat(np.cumsum(many) - 1, counts * many), words[np.repeat(many, counts)]
    odd = np.zeros(int(many.sum()) * WIDE_WORDS, np.uint64)
    part = (words >> np.uint64(6)) % np.uint64(WIDE_WORDS)
    np.bitwise_xor.at(odd, row * WIDE_WORDS + part.astype(np.int64), np.uint64(1) << (words & np.uint64(63)))
    found = iter(odd.reshape(-1, WIDE_WORDS))
    return [next(found).tobytes() if m else None for m in many]


def chosen_runs(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the chosen runs of words, and the number of the line of each, in order."""
    found = []
    short = np.bincount(owner)[owner] <= FEW_WORDS if len(owner) else owner.astype(bool)
    for width, there in ((2, short), (3, np.ones(len(owner), bool))):
        at = np.flatnonzero((owner[: 1 - width] == owner[width - 1 :]) & there[: 1 - width])
        if not len(at):
            continue
        runs, line = np.full(len(at), width, np.uint64), owner[at]
        for k in range(width):
            runs = mix(runs + words[at + k])
        # The second, third ... time that a run occurs in a line counts as another run.
        own = runs ^ mix(line.astype(np.uint64) + np.uint64(1))
        order = np.argsort(own)
        starts = np.flatnonzero(np.append(True, own[order][1:] != own[order][:-1]))
        times = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
        runs[order] = mix(runs[order] + times.astype(np.uint64))
        chosen = (runs >> np.uint64(11)) * 2.0**-53 * np.bincount(line)[line] < RUNS
        found.append((runs[chosen], line[chosen]))
    if not found:
        return words[:0], owner[:0]
    runs, line = map(np.concatenate, zip(*found))
    order = np.argsort(line, kind="stable")
    return runs[order], line[order]


def edit_similarity(left: list[str], right: list[str]) -> float:
    """One less the share of words to insert, delete or replace."""
    longest = max(len(left), len(right))
    if not longest:
        return 1.0
    # What both begin and end with needs no edit.
    start = next((k for k, (a, b) in enumerate(zip(left, right)) if a != b), min(len(left), len(right)))
    left, right = left[start:], right[start:]
    end = next((k for k, (a, b) in enumerate(zip(reversed(left), reversed(right))) if a != b), min(len(left), len(right)))
    left, right = left[: len(left) - end], right[: len(right) - end]
    if not left or not right:
        return 1 - max(len(left), len(right)) / longest
    codes = {word: k for k, word in enumerate(dict.fromkeys(left + right))}
    across = np.array([codes[w] for w in right])
    steps = np.arange(len(right) + 1)
    row = steps.copy()
    for word in left:
        best = row + 1
        best[1:] = np.minimum(best[1:], row[:-1] + (across != codes[word]))
        row = np.minimum.accumulate(best - steps) + steps
    return 1 - int(row[-1]) / longest


def alike(left: list[str], right: list[str], similarity: float) -> bool:
    """Whether ``edit_similarity`` is at least ``similarity``, quick for few edits."""
    n, m = len(left), len(right)
    longest = max(n, m, 1)
    # Every word of the longer line without a partner in the other needs an edit.
    shared = (Counter(left) & Counter(right)).total()
    if 1 - (max(n, m) - shared) / longest < similarity:
        return False
    # The furthest word of ``left`` that so many edits reach, by diagonal.
    reached: dict[int, int] = {}
    for edits in range(FEW_EDITS + 1):
        if 1 - edits / longest < similarity:
            return False
        now = {}
        for d in range(max(-n, -edits), min(m, edits) + 1):
            at = max(reached.get(d, -1) + 1, reached.get(d - 1, -1), reached.get(d + 1, -1) + 1) if edits else 0
            at = min(at, n, m - d)
            while at < n and at + d < m and left[at] == right[at + d]:
                at += 1
            now[d] = at
        if now.get(m - n) == n:
            return True
        reached = now
    return edit_similarity(left, right) >= similarity


def _block_masks() -> list[int]:
    """The bits, as signed 64-bit values, of each choice of two blocks."""
    masks = [((1 << high) - (1 << low)) for low, high in zip(BLOCK_EDGES, BLOCK_EDGES[1:])]
    chosen = [a | b for a, b in combinations(masks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in chosen]


def close_pairs(hashes: np.ndarray, groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of different hashes of a group (a run of equal values in ``groups``) that
    differ in at most ``DISTANCE`` bits; a pair may come more than once."""
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    sizes = np.diff(np.append(starts, len(groups)))
    behind = np.repeat(starts + sizes, sizes) - np.arange(len(groups))
    at, step = np.flatnonzero(np.repeat(sizes <= LARGE_GROUP, sizes)), 1
    while len(at := at[behind[at] > step]):
        apart = np.bitwise_count(hashes[at] ^ hashes[at + step])
        near = at[(apart > 0) & (apart <= DISTANCE)]
        yield hashes[near], hashes[near + step]
        step += 1
    for start, size in zip(starts[sizes > LARGE_GROUP], sizes[sizes > LARGE_GROUP]):
        # Of one part more than bits may differ, close hashes have at least one in common.
        large = np.unique(hashes[start : start + size])
        varying = int(np.bitwise_or.reduce(large ^ large[0]))
        bits = [1 << k for k in range(64) if varying >> k & 1]
        for part in range(DISTANCE + 1):
            value = large & np.uint64(sum(bits[part :: DISTANCE + 1]))
            order = np.argsort(value)
            if bits:
                yield from close_pairs(large[order], value[order])


def _close_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of close hashes from rows (mask, simhash) in order of the masked hash."""

    def found(mask: np.ndarray, simhash: np.ndarray) -> Iterator[pa.RecordBatch]:
        for left, right in close_pairs(simhash, mix(mask) ^ (simhash & mask)):
            if len(left):
                ends = np.minimum(left, right), np.maximum(left, right)
                yield pa.RecordBatch.from_arrays([pa.array(e.view(np.int64)) for e in ends], names=["low", "high"])

    waiting, size = [], 0
    for batch in batches:
        waiting.append([batch.column(c).to_numpy().view(np.uint64) for c in ("mask", "simhash")])
        size += batch.num_rows
        if size >= HASHES_AT_ONCE:
            mask, simhash = map(np.concatenate, zip(*waiting))
            # The last group may go on in the next batch.
            ended = np.flatnonzero((mask != mask[-1]) | ((simhash & mask) != (simhash[-1] & mask[-1])))
            cut = ended[-1] + 1 if len(ended) else 0
            yield from found(mask[:cut], simhash[:cut]) if cut else ()
            waiting, size = [[mask[cut:], simhash[cut:]]], 0
    if waiting:
        mask, simhash = map(np.concatenate, zip(*waiting))
        if len(mask):
            yield from found(mask, simhash)


def _pairs(lines: DataFrame) -> DataFrame:
    """``left, right``: lines that may be alike."""
    leaders = stored(lines.groupBy("simhash").agg(F.min("line").alias("leader"), F.count(F.lit(1)).alias("n")), "simhashes")
    same = lines.join(leaders.where("n > 1").drop("n"), "simhash").where("line != leader").select(F.col("leader").alias("left"), F.col("line").alias("right"))
    rows = leaders.select("simhash", F.explode(F.array(*map(F.lit, _block_masks()))).alias("mask"))
    group = [F.col("mask"), F.col("simhash").bitwiseAND(F.col("mask"))]
    close = rows.select("mask", "simhash").repartition(*group).sortWithinPartitions(*group).mapInArrow(_close_hashes, "low long, high long")
    close = stored(close.distinct(), "close-hashes")
    low, high = (leaders.select(F.col("simhash").alias(end), F.col("leader").alias(side)) for end, side in (("low", "left"), ("high", "right")))
    return same.unionByName(close.join(low, "low").join(high, "high").select("left", "right"))


def _shared_runs(occurrences: DataFrame) -> DataFrame:
    """``run, line, first``: lines that share a run with others, and the first of those."""
    runs = occurrences.select("line", F.explode("runs").alias("run"))
    group = Window.partitionBy("run")
    ends = runs.select("run", "line", F.min("line").over(group).alias("first"), F.max("line").over(group).alias("last"))
    return ends.where("first != last").drop("last")


def _differences(left: str, right: str) -> Column:
    """Groups of words that only one of two lines has an odd number of."""
    return sum((F.bit_count(F.col(f"{left}.{c}").bitwiseXOR(F.col(f"{right}.{c}"))) for c in ODD), F.lit(0))


def _likely(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose numbers of words allow them to be alike."""
    for side in ("left", "right"):
        pairs = pairs.join(lines.select(F.col("line").alias(side), F.struct("words", "flips", *ODD).alias(f"{side}_has")), side)
    sized = F.least("left_has.words", "right_has.words") >= similarity * F.greatest("left_has.words", "right_has.words") - 1e-9
    near = _differences("left_has", "right_has") <= F.greatest("left_has.flips", "right_has.flips")
    return pairs.where(sized & near).select("left", "right")


def _unconnected(shared: DataFrame, lines: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """``cell, line, part``: lines with a common run that may be like a line of their cell in
    another group (``part``) of alike lines."""
    part = F.coalesce("component", "line").alias("part")
    placed = shared.join(groups.toDF("line", "component"), "line", "left").select("run", "line", part)
    placed = stored(placed, "grouped-runs")
    # Two lines have been compared already.
    sizes = placed.groupBy("run").agg(F.count(F.lit(1)).alias("size"), F.min("part").alias("low"), F.max("part").alias("high"))
    open_runs = sizes.where("size > 2 and low != high").select("run", F.ceil(F.col("size") / RUN_BLOCK).cast("int").alias("blocks"))
    known = lines.select("line", "words", "flips", *ODD, "wide")
    rows = placed.join(stored(open_runs, "open-runs"), "run").join(known, "line")
    rows = rows.withColumn("block", block_number(F.col("line"), F.col("blocks"), "line"))
    # A line meets its own block and every other one.
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    ends = [F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")]
    keys, columns = ["run", "first", "second"], ["line", "part", "words", "flips", *ODD, "wide"]
    cells = rows.select("run", *ends, *columns).repartition(*keys).sortWithinPartitions(*keys, "words")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in whole_groups(batches, keys):
            line, behind, likely = cells["line"], cells["behind"], with_partners(cells, similarity)
            # Lines with several common runs meet often.  Cells are named by the lines left in
            # them, so that the same lines are compared word by word only once.
            starts = np.flatnonzero(np.append(True, behind[:-1] == 1))
            names = np.add.reduceat(np.where(likely, mix(line.view(np.uint64)), np.uint64(0)), starts)
            cell = np.repeat(names, behind[starts])[likely].view(np.int64)
            yield pa.RecordBatch.from_pydict({"cell": cell, "line": line[likely], "part": cells["part"][likely]})

    return cells.mapInArrow(compare, "cell long, line long, part long").distinct()


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Columns of rows in order of ``keys``, cut only between groups of equal keys, with
    the number of rows from each to the end of its group as ``behind``."""

    def numbered(rows: dict[str, np.ndarray], new: np.ndarray) -> dict[str, np.ndarray]:
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(new)))
        return rows | {"behind": np.repeat(starts + sizes, sizes) - np.arange(len(new))}

    rest: dict[str, np.ndarray] = {}
    for batch in batches:
        rows = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in batch.schema.names}
        rows = {c: np.concatenate([rest[c], v]) if rest else v for c, v in rows.items()}
        new = np.ones(len(rows[keys[0]]), bool)
        if not len(new):
            continue
        new[1:] = np.any([rows[k][1:] != rows[k][:-1] for k in keys], axis=0)
        cut = np.flatnonzero(new)[-1]
        if cut:
            yield numbered({c: v[:cut] for c, v in rows.items()}, new[:cut])
        rest = {c: v[cut:] for c, v in rows.items()}
    if rest:
        yield numbered(rest, np.arange(len(rest[keys[0]])) == 0)


def with_partners(rows: dict[str, np.ndarray], similarity: float) -> np.ndarray:
    """Which lines may be like another one of the same group but a different part.  The
    lines of a group come in order of their numbers of words."""
    part, words, flips, behind, wide = (rows[c] for c in ("part", "words", "flips", "behind", "wide"))
    there = np.flatnonzero([w is not None for w in wide])
    place = np.full(len(part), -1)
    place[there] = np.arange(len(there))
    odd = np.frombuffer(b"".join(wide[there]), np.uint64).reshape(-1, WIDE_WORDS)
    found = np.zeros(len(part), bool)
    at, step = np.arange(len(part)), 1
    while len(at := at[behind[at] > step]):
        # Lines further on have even more words.
        at = at[words[at] >= similarity * words[at + step] - 1e-9]
        a = at[part[at] != part[at + step]]
        b = a + step
        most = np.maximum(flips[a], flips[b])
        near = sum(np.bitwise_count((rows[c][a] ^ rows[c][b]).view(np.uint64)).astype(np.int32) for c in ODD) <= most
        a, b, most = a[near], b[near], most[near]
        both = np.flatnonzero((place[a] >= 0) & (place[b] >= 0))
        near = np.ones(len(a), bool)
        near[both] = np.bitwise_count(odd[place[a[both]]] ^ odd[place[b[both]]]).sum(axis=1, dtype=np.int32) <= most[both]
        found[a[near]] = found[b[near]] = True
        step += 1
    return found


def sharing_enough(texts: list[list[str]], similarity: float) -> Iterator[list[int]]:
    """For each text, as words, the places of those before it that may be alike by the words
    that both have."""
    if len(texts) <= FEW_TEXTS:
        yield from (list(range(k)) for k in range(len(texts)))
        return
    numbers: dict[tuple[str, int], int] = {}
    codes = []
    for words in texts:
        # The second, third ... time that a word occurs in a text counts as another word.
        times: Counter[str] = Counter()
        for word in words:
            codes.append(numbers.setdefault((word, times[word]), len(numbers)))
            times[word] += 1
    sizes = np.array([len(words) for words in texts])
    ends = np.cumsum(sizes)
    order = np.argsort(np.array(codes, np.int64), kind="stable")
    # Texts that have each word, in order, and where each occurrence stands among them.
    holders = np.repeat(np.arange(len(texts)), sizes)[order]
    at = np.empty(len(order), np.int64)
    at[order] = np.arange(len(order))
    first = np.searchsorted(np.array(codes, np.int64)[order], codes)
    for k, (end, size) in enumerate(zip(ends, sizes)):
        own = range(end - size, end)
        before = [holders[first[c] : at[c]] for c in own]
        shared = np.bincount(np.concatenate(before), minlength=k) if k and before else np.zeros(k)
        yield np.flatnonzero(shared >= similarity * np.maximum(sizes[:k], size) - 1e-9).tolist()


def connecting_links(texts: list[str], parts: list[int], similarity: float) -> Iterator[tuple[int, int]]:
    """Places of alike texts, so that these links connect all parts that alike texts connect."""
    root = {p: p for p in parts}

    def top(part: int) -> int:
        while root[part] != part:
            root[part] = part = root[root[part]]
        return part

    split = [t.lower().split() for t in texts]
    for k, others in enumerate(sharing_enough(split, similarity)):
        for other in others:
            a, b = top(parts[other]), top(parts[k])
            if a != b and alike(split[other], split[k], similarity):
                root[a] = b
                yield other, k


def _line_texts(rows: DataFrame, lines: DataFrame, named: DataFrame) -> DataFrame:
    """``line, words``: the text of each line in ``named``."""
    places = lines.join(named, "line").groupBy("own.id", "own.text_print").agg(F.collect_list(F.struct("line", "own.place")).alias("wanted"))
    found = rows.join(stored(places, "paired-lines"), ["id", "text_print"])
    split = found.select(F.split("text", "\n").alias("lines"), F.col("wanted"))
    texts = split.select(F.inline(F.transform("wanted", lambda w: F.struct(w["line"].alias("line"), F.get("lines", w["place"]).alias("words")))))
    return stored(texts.dropDuplicates(["line"]), "line-texts")


def _linked(rows: DataFrame, lines: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs of lines that are similar enough, word by word."""
    pairs = stored(pairs.distinct(), "line-pairs")
    texts = _line_texts(rows, lines, pairs.select(F.explode(F.array("left", "right")).alias("line")).distinct())

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([alike(a.lower().split(), b.lower().split(), similarity) for a, b in zip(left, right)], dtype=bool)

    both = pairs.join(texts.toDF("left", "left_words"), "left").join(texts.toDF("right", "right_words"), "right")
    return both.where(similar("left_words", "right_words")).select("left", "right")


def _linked_cells(rows: DataFrame, lines: DataFrame, cells: DataFrame, similarity: float) -> DataFrame:
    """``left, right``: links that connect what alike lines of the same cell connect."""
    cells = stored(cells, "likely-lines")
    texts = _line_texts(rows, lines, cells.select("line").distinct())
    ordered = cells.join(texts, "line").repartition("cell").sortWithinPartitions("cell")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in whole_groups(batches, ["cell"]):
            line, behind, start, links = found["line"], found["behind"], 0, []
            while start < len(line):
                end = start + behind[start]
                ends = connecting_links(found["words"][start:end].tolist(), found["part"][start:end].tolist(), similarity)
                links += [(line[start + a], line[start + b]) for a, b in ends]
                start = end
            left, right = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], names=["left", "right"])

    return ordered.mapInArrow(link, "left long, right long")


def repeated_lines(documents: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, text_print, places``: for each text the places (from 0) of its lines that
    repeat an earlier one."""
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_print"), F.col(text).alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, prints = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "text_print"))
            done = 0
            for group in slices(batch.column("text").to_pylist()):
                split = [t.split("\n") for t in group]
                counts = np.array([len(s) for s in split])
                texts = [x for s in split for x in s]
                words, word_owner = word_hashes(texts)
                at, line, simhash = line_hashes(words, word_owner)
                # Copies in one slice have the same runs, which are needed once.
                fresh = np.zeros(len(texts), bool)
                fresh[at[np.unique(line, return_index=True)[1]]] = True
                runs, run_owner = chosen_runs(words[fresh[word_owner]], word_owner[fresh[word_owner]])
                ends = np.append(np.searchsorted(run_owner, at), len(runs)).astype(np.int32)
                sizes = np.array([len(texts[k].lower().split()) for k in at], np.int32)
                most = np.maximum(sizes, np.bincount(word_owner, minlength=len(texts))[at])
                flips = (2 * (1 - similarity) * most + 1e-6).astype(np.int32)
                odd = [c.view(np.int64) for c in odd_words(words, word_owner)]
                owner = np.repeat(np.arange(len(group)), counts)[at]
                place = at - (np.cumsum(counts) - counts)[owner]
                columns = (ids[done + owner], prints[done + owner], place.astype(np.int32), line.view(np.int64), simhash.view(np.int64), sizes, flips, *odd)
                wide = pa.array(wide_odd_words(words, word_owner), pa.binary())
                listed = pa.ListArray.from_arrays(pa.array(ends), pa.array(runs.view(np.int64)))
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), wide, listed], names=["id", "text_print", "place", "line", "simhash", "words", "flips", *ODD, "wide", "runs"])
                done += len(group)

    occurrences = stored(rows.where("id is not null and text is not null").mapInArrow(read, LINE_DDL), "lines")
    first = F.min(F.struct("id", "place", "text_print", "words", "flips", *ODD, "wide")).alias("first")
    lines = occurrences.groupBy("line", "simhash").agg(first, F.count(F.lit(1)).alias("copies"))
    own = F.struct("first.id", "first.place", "first.text_print").alias("own")
    lines = stored(lines.select("line", "simhash", own, "copies", *[f"first.{c}" for c in ("words", "flips", *ODD, "wide")]), "distinct-lines")
    shared = stored(_shared_runs(occurrences), "shared-runs")
    firsts = shared.where("line != first").select(F.col("first").alias("left"), F.col("line").alias("right")).distinct()
    links = stored(_linked(rows, lines, _pairs(lines).unionByName(_likely(firsts, lines, similarity)), similarity), "first-links")
    more = _linked_cells(rows, lines, _unconnected(shared, lines, connected_components(links), similarity), similarity)
    groups = connected_components(links.unionByName(more)).withColumnRenamed("node", "line")
    groups = stored(groups, "line-groups")
    grouped = lines.join(groups, "line")
    kept = grouped.groupBy("component").agg(F.min("own").alias("own"))
    alike = groups.join(kept, "component").select("line", "own")
    copied = lines.where("copies > 1").join(groups, "line", "left_anti").select("line", "own")
    repeated = stored(alike.unionByName(copied), "repeated-lines")
    # Rows equal in id and text are one text here and lose the same lines.
    extra = occurrences.join(repeated, "line").where("struct(id, place, text_print) != own")
    return extra.groupBy("id", "text_print").agg(F.collect_set("place").alias("places"))


def drop_repeated_lines(documents: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text: str = "text", removed: str | None = "lines_removed") -> DataFrame:
    """``documents`` with every repeated line taken out of ``text``, and their number in
    ``removed`` (None: no such column).

    All rows stay, even if no line is left (the text is then empty).  Rows with a null id
    or text are returned as they are.
    """
    places = stored(repeated_lines(documents, similarity, id_col, text), "repeated-places")
    known = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row"))
    keyed = known.withColumns({"_id": F.col(f"_row.`{id_col}`").cast("long"), "_print": F.xxhash64(F.col(f"_row.`{text}`"))})
    joined = keyed.join(places.toDF("_id", "_print", "_places"), ["_id", "_print"], "left")
    body = F.col(f"_row.`{text}`")
    rest = F.array_join(F.filter(F.split(body, "\n"), lambda line, place: ~F.array_contains("_places", place)), "\n")
    columns = [F.when(F.col("_places").isNull(), body).otherwise(rest).alias(c) if c == text else F.col(f"_row.`{c}`").alias(c) for c in documents.columns]
    counted = [F.coalesce(F.size("_places"), F.lit(0)).alias(removed)] if removed else []
    return joined.select(*columns, *counted)
