"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts every n-gram of every labelled text with Spark; the table of log
probabilities has one row per hash bucket and one column per language, so its size is
fixed by parameters and it is sent to all tasks.  Scoring looks up the n-grams of a
batch of texts as one sparse matrix in row order and sums each text's rows.

A text that is null or has no letter gets the language ``und`` and the score 0; so does
every text if nothing could be learned.  Ties go to the first language by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.text_arrays import characters, slices

UNKNOWN = "und"
ORDERS = (1, 2, 3)
BUCKET_BITS = 15
SMOOTHING = 0.5

# Languages a model may have; with the buckets this bounds the table sent to tasks.
MAX_LANGUAGES = 200

_STEP, _SPREAD = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)

PREDICTION = "struct<lang_pred: string, score: double>"


def ngram_buckets(texts: list[str], orders: tuple[int, ...], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of the texts, in text order, and each text's first place.

    Texts are taken in lower case, with spaces around them so that each has an n-gram
    of every order.
    """
    pad = " " * (max(orders) - 1)
    codes, offsets = characters([f"{pad}{t.lower()} " for t in texts])
    codes = codes.astype(np.uint64)
    buckets = np.empty((len(codes), len(orders)), np.int32)
    for k, n in enumerate(orders):
        hashed = codes + np.uint64(n << 24)
        for step in range(1, n):
            hashed[:-step] = hashed[:-step] * _STEP + codes[step:]
        # The last places of a text would read on into the next: they repeat its last n-gram.
        for step in range(1, n):
            hashed[offsets[1:] - step] = hashed[offsets[1:] - n]
        hashed *= _SPREAD
        buckets[:, k] = hashed >> np.uint64(64 - bits)
    return buckets.ravel(), offsets[:-1] * len(orders)


@dataclass(frozen=True)
class LanguageModel:
    """Languages by name, their log priors, and log P(bucket | language) as a table."""

    languages: list[str]
    priors: np.ndarray
    table: np.ndarray
    orders: tuple[int, ...] = ORDERS
    bits: int = BUCKET_BITS

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """``lang_pred`` and ``score`` (posterior probability) of each text."""
        names, scores = [], []
        for group in slices(texts):
            posterior = self._posterior(group)
            best = posterior.argmax(axis=1)
            lettered = [any(map(str.isalpha, t)) and bool(self.languages) for t in group]
            names += [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
            scores += [float(p[b]) if ok else 0.0 for p, b, ok in zip(posterior, best, lettered)]
        return pd.DataFrame({"lang_pred": pd.Series(names, dtype=object), "score": pd.Series(scores, dtype="float64")})

    def _posterior(self, texts: list[str]) -> np.ndarray:
        if not self.languages:
            return np.zeros((len(texts), 1))
        columns, rows = ngram_buckets(texts, self.orders, self.bits)
        sums = np.stack([np.add.reduceat(column[columns], rows, dtype=np.float64) for column in self.table.T], axis=1)
        logs = sums + self.priors
        odds = np.exp(logs - logs.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def train(
    documents: DataFrame,
    text: str = "text",
    lang: str = "lang",
    orders: tuple[int, ...] = ORDERS,
    bits: int = BUCKET_BITS,
) -> LanguageModel:
    """Learn from all rows with a text and a language.

    Each task adds up its own counts, so a language contributes at most
    ``2 ** bits`` rows per task to the shuffle, and the driver receives at most that
    many rows per language in all.
    """
    labelled = documents.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        for batch in batches:
            frame = pd.DataFrame({"lang": batch.column(0).to_pylist(), "text": batch.column(1).to_pylist()})
            for name, texts in frame.groupby("lang")["text"]:
                rows[name] = rows.get(name, 0) + len(texts)
                for group in slices(texts):
                    found = np.bincount(ngram_buckets(group, orders, bits)[0], minlength=1 << bits)
                    totals[name] = totals.get(name, 0) + found
        for name, found in totals.items():
            used = np.flatnonzero(found)
            # Bucket -1 carries the number of texts.
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([name] * (len(used) + 1), pa.string()),
                    pa.array(np.append(used, -1), pa.int32()),
                    pa.array(np.append(found[used], rows[name]), pa.int64()),
                ],
                names=["lang", "bucket", "n"],
            )

    counted = labelled.mapInArrow(count, "lang string, bucket int, n long")
    sums = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    by_lang = sums.groupBy("lang").agg(
        F.collect_list(F.struct("bucket", "n")).alias("counts")  # at most one entry per bucket
    )
    learned = by_lang.limit(MAX_LANGUAGES + 1).toArrow().sort_by("lang")
    if learned.num_rows > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages; is {lang!r} the language column?")
    table = np.full((1 << bits, learned.num_rows), SMOOTHING)
    texts = np.zeros(learned.num_rows)
    for k, counts in enumerate(learned["counts"]):
        flat = counts.values
        buckets, n = flat.field("bucket").to_numpy(), flat.field("n").to_numpy()
        texts[k] = n[buckets < 0].sum()
        table[buckets[buckets >= 0], k] += n[buckets >= 0]
    logs = np.log(table) - np.log(table.sum(axis=0))
    priors = np.log(texts) - np.log(texts.sum()) if len(texts) else texts
    return LanguageModel(learned["lang"].to_pylist(), priors, logs, orders, bits)


def predict(documents: DataFrame, text: Column, model: LanguageModel, column: str = "language") -> DataFrame:
    """``documents`` with ``column``: the predicted ``lang_pred`` and its ``score``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(PREDICTION)
    def run(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts.tolist())

    return documents.withColumn(column, run(text))
