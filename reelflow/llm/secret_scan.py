"""Secrets in texts: known shapes, and strings too random to be words.

Three patterns find the known shapes: assignments of a value to a password-like name,
access key ids, and runs of lower-case hex digits.  Other strings of token characters
are candidates by their randomness: a window slides over the candidate while the counts
of its characters are kept up to date, so the window's Shannon entropy costs constant
work per step.  Windows are judged by the class of characters they hold, since random
hex digits carry at most four bits each and random base64 digits up to six.  Windows
that pass are joined into one span.

The allow list holds shapes that look random and are not secret (UUIDs; paths, dates
and names whose parts are words or numbers).  It silences entropy findings only.

A null text has no findings; offsets are code points, the end exclusive.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")

MIN_VALUE, MIN_ACCESS = 6, 20

# Kinds in the order in which findings with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

# Strings long enough to hold one window.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}")
WINDOW = 24
# Bits per character in a window: random hex digits average 3.3, random base64 digits
# 4.3, and syllables or repeated patterns less.  Random letters of one case with digits
# average 4.1, hardly more than some names, but switch between letters and digits often.
HEX_BITS, MIXED_BITS, ONE_CASE_BITS = 3.0, 4.0, 3.8
ONE_CASE_SWITCHES = 4

ALLOWED = (
    re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"),
    re.compile(r"[-_/+]*([A-Za-z]+|[0-9]+)([-_/+]+([A-Za-z]+|[0-9]+))*[-_/+=]*"),
)

FINDING = "array<struct<kind: string, start: int, end: int, bits: double>>"

# n * log2(n) for the counts a window can have.
_PLOGP = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def window_bits(text: str, window: int = WINDOW) -> Iterator[tuple[int, float]]:
    """(start, bits per character) of each window, from counts kept while it slides.

    With counts ``n_c`` of ``w`` characters the entropy is
    ``log2(w) - sum(n_c log2 n_c) / w``; a step changes two terms of the sum.
    """
    table = _PLOGP if window == WINDOW else [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    counts: Counter[str] = Counter()
    total, bits = 0.0, math.log2(window)
    for k, char in enumerate(text):
        if k >= window:
            old = text[k - window]
            n = counts[old]
            total += table[n - 1] - table[n]
            counts[old] = n - 1
        n = counts[char]
        total += table[n + 1] - table[n]
        counts[char] = n + 1
        if k >= window - 1:
            yield k - window + 1, bits - total / window


def window_classes(text: str) -> Iterator[tuple[int, ...]]:
    """For each window how many lower-case letters, upper-case letters, digits, characters
    beyond hex digits, and switches between a letter and a digit it has.

    The last counts the step into the window.  Only the counts of one window are held.
    """
    low = up = digit = other = switch = 0
    before = deque([(0, 0, 0, 0, 0)], WINDOW + 1)
    last = ""
    for char in text:
        low += char.islower()
        up += char.isupper()
        digit += char.isdigit()
        other += char not in "0123456789abcdefABCDEF"
        switch += last.isalpha() and char.isdigit() or last.isdigit() and char.isalpha()
        now = (low, up, digit, other, switch)
        before.append(now)
        last = char
        if len(before) > WINDOW:
            yield tuple(b - a for a, b in zip(before[0], now))


def random_spans(text: str) -> list[tuple[int, int, float]]:
    """Joined windows of ``text`` whose entropy is that of random digits of their class."""
    spans: list[tuple[int, int, float]] = []
    for (start, bits), (lows, ups, digits, others, switches) in zip(window_bits(text), window_classes(text)):
        end = start + WINDOW
        if not others:
            random = digits and lows + ups and bits >= HEX_BITS
        elif lows and ups:
            random = digits and bits >= MIXED_BITS
        else:
            random = switches >= ONE_CASE_SWITCHES and bits >= ONE_CASE_BITS
        if not random:
            continue
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], end, max(bits, spans[-1][2]))
        else:
            spans.append((start, end, bits))
    return spans


def peak_bits(text: str) -> float:
    """Largest entropy of a window, or of the whole text if it is shorter."""
    return max((bits for _, bits in window_bits(text, min(WINDOW, len(text)))), default=0.0)


def findings(text: str | None) -> list[tuple[str, int, int, float]]:
    """All findings of a text as (kind, start, end, bits), by start and then kind."""
    if not text:
        return []
    found = [("assign", *m.span(), peak_bits(m[2])) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [("access", *m.span(), peak_bits(m[0])) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [("hex", *m.span(), peak_bits(m[0])) for m in HEX_RUN.finditer(text)]
    # Ends of known findings in order of their starts, each with those before it.
    known = sorted((start, end) for _, start, end, _ in found)
    starts, ends = [start for start, _ in known], list(accumulate((end for _, end in known), max))
    for m in CANDIDATE.finditer(text):
        if any(a.fullmatch(m[0]) for a in ALLOWED):
            continue
        for start, end, bits in random_spans(m[0]):
            start, end = start + m.start(), end + m.start()
            earlier = bisect_left(starts, end)
            if not earlier or ends[earlier - 1] <= start:
                found.append(("entropy", start, end, bits))
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def find_secrets(text: Column) -> Column:
    """Array of findings ``(kind, start, end, bits)`` for each whole text."""

    @F.pandas_udf(FINDING)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "bits"), f)) for f in findings(t)] for t in texts], dtype=object)

    return scan(text)


def span_list(found: Column) -> Column:
    """Findings as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def count_kind(found: Column, kind: str) -> Column:
    """Number of findings (long) of one kind."""
    return F.size(F.filter(found, lambda f: f["kind"] == kind)).cast("long")
