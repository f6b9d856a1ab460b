"""Quality checks of documents: fixed rules, then a classifier of n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.common import SPACES, hashed_sample, split_in_slices, tally
from moodwire.llm.near_duplicates import mixed, word_hashes

SYMBOLS = "#*$%&|<>"
BLANKS = bytes(32 if chr(b) in SPACES else b for b in range(256))
BITS = 16                  # n-grams of each kind share 2^16 weights
WORD_GRAMS, CHAR_GRAMS = (1, 2), (3,)
CHARS = 1 << 20            # characters of a text looked at together
FACTOR = np.uint64(0x9E3779B97F4A7C15)
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, good double"


def gram_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` neighbours in ``codes``."""
    size = max(0, len(codes) - n + 1)
    out = np.full(size, n, dtype=np.uint64)
    for shift in range(n):
        out = (out + codes[shift:shift + size]) * FACTOR
    return mixed(out)


def word_codes(text: str) -> np.ndarray:
    data = text.encode("utf-8", "surrogatepass").translate(BLANKS)
    return np.concatenate([np.empty(0, np.uint64), *[
        word_hashes(words) for words in split_in_slices(data)]])


def word_grams(words: np.ndarray) -> Iterator[np.ndarray]:
    for n in WORD_GRAMS:
        yield (gram_hashes(words, n) >> np.uint64(64 - BITS)).astype(np.int32)


def char_grams(text: str) -> Iterator[np.ndarray]:
    for n in CHAR_GRAMS:
        for at in range(0, max(1, len(text) - n + 1), CHARS):
            codes = np.frombuffer(text[at:at + CHARS + n - 1].encode("utf-32-le", "surrogatepass"), dtype="<u4")
            yield (gram_hashes(codes.astype(np.uint64), n) >> np.uint64(64 - BITS)).astype(np.int32) + (1 << BITS)


def features(text: str, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's n-grams and the square root of the share that
    each has among its kind.  Texts of any length then have the same length as
    vectors, and frequent n-grams do not drown the others."""
    found = [tally(grams) for grams in (word_grams(words), char_grams(text))]
    return (np.concatenate([buckets for buckets, _ in found]),
            np.concatenate([np.sqrt(n / max(1, n.sum())) for _, n in found]))


@dataclass
class QualityModel:
    """Logistic regression on hashed n-grams.  ``slope`` and ``shift`` turn its
    scores into the log-odds seen on rows it was not fitted on."""
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def score(self, text: str, words: np.ndarray) -> float:
        buckets, values = features(text, words)
        return float(self.weights[buckets] @ values + self.weights[-1])

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.shift, -30, 30)))


def fit_weights(rows: np.ndarray, buckets: np.ndarray, values: np.ndarray, truth: np.ndarray,
                penalty: float = 1e-5, steps: int = 60) -> np.ndarray:
    """Weights per bucket and a constant, by accelerated gradient descent.

    ``rows``, ``buckets`` and ``values`` list the features that are not zero.
    """
    n, weights = len(truth), np.zeros((2 << BITS) + 1)
    # A row's squares sum to two, and one for the constant: a quarter of that bounds the curvature.
    rate, ahead, before = 4 / 3, weights, weights
    for step in range(1, steps + 1):
        z = np.bincount(rows, values * ahead[buckets], n) + ahead[-1]
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - truth
        slope = np.append(np.bincount(buckets, values * error[rows], 2 << BITS), error.sum()) / n + penalty * ahead
        weights = ahead - rate * slope
        ahead, before = weights + (step - 1) / (step + 2) * (weights - before), weights
    return weights


def calibrated(scores: np.ndarray, truth: np.ndarray, steps: int = 30) -> tuple[float, float]:
    """Slope and shift of the logistic curve through held-out scores."""
    x, fit = np.column_stack([scores, np.ones(len(scores))]), np.zeros(2)
    # Targets just short of 0 and 1 keep the curve finite where the classes do not mix.
    good = truth.sum()
    aim = np.where(truth > 0, (good + 1) / (good + 2), 1 / (len(truth) - good + 2))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        fit = fit - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (p - aim))
    return float(fit[0]), float(fit[1])


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int) -> QualityModel | None:
    """Learn from at most ``sample_rows`` labelled documents, chosen by a hash
    of their ids.  Every fifth of them calibrates."""
    chosen = hashed_sample(labels.where("doc_id is not null and quality is not null").select("doc_id", "quality"),
                           "doc_id", sample_rows)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(text or "", word_codes(text or "")) for text in batch["text"]]
            yield batch[["doc_id", "quality"]].assign(buckets=[b.astype("<i4").tobytes() for b, _ in found],
                                                      values=[s.astype("<f8").tobytes() for _, s in found])

    # The sample has a fixed bound, so it is safe to send to every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .mapInPandas(read, "doc_id long, quality int, buckets binary, values binary") \
        .toPandas().sort_values(["doc_id", "buckets"], ignore_index=True)
    truth = (sample["quality"].to_numpy() > 0).astype(np.float64)
    held_out = np.arange(len(truth)) % 5 == 4
    if len(np.unique(truth[~held_out])) < 2 or len(np.unique(truth[held_out])) < 2:
        return None
    buckets = [np.frombuffer(b, dtype="<i4") for b in sample["buckets"]]
    rows, buckets = np.repeat(np.arange(len(truth)), [len(b) for b in buckets]), np.concatenate(buckets)
    values, seen = np.frombuffer(b"".join(sample["values"]), dtype="<f8"), ~held_out[rows]
    number = np.cumsum(~held_out) - 1
    weights = fit_weights(number[rows[seen]], buckets[seen], values[seen], truth[~held_out])
    scores = np.bincount(rows, values * weights[buckets], len(truth)) + weights[-1]
    return QualityModel(weights, *calibrated(scores[held_out], truth[held_out]))


def measures(text: str | None, model: QualityModel | None) -> tuple:
    """The counts the rules need, and the model's score."""
    text = text or ""
    words = word_codes(text)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    _, kind, times = np.unique(gram_hashes(words, 3), return_inverse=True, return_counts=True)
    again, repeated = times[kind] > 1, np.zeros(len(words), dtype=bool)
    for shift in range(3):
        repeated[shift:shift + len(again)] |= again
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), int(repeated.sum()), model.score(text, words) if model else 0.0)


def quality_checks(docs: DataFrame, labels: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                   min_good: float = 0.5, sample_rows: int = 4_000) -> DataFrame:
    """``docs`` with its measures, base_failed and kept.

    n_words, word_chars (characters in words), n_symbols (characters of
    ``SYMBOLS``), n_dup_lines (lines with a word that equal an earlier one) and
    n_repeat_words (words in runs of three that occur again) are counted over
    the whole text.  ``base_failed`` marks texts under ``min_words`` words or
    with more than ``max_repeat_percent`` of them repeated.  ``good`` is the
    probability that a text is of good quality, and a text is kept if it passes
    the rules and ``good`` is ``min_good`` or more.

    ``labels`` has doc_id and quality (0 or 1).  The classifier is fitted on at
    most ``sample_rows`` labelled documents and applied to all.  Without enough
    labels of both kinds ``good`` is null and the rules alone decide.

    A null or empty text has no words and fails.  Repeated rows get equal
    results, null ids are kept as they are, and an empty table gives an empty
    one.  Columns of ``docs`` that have the name of a result are replaced.
    """
    model = fit_quality(docs, labels, sample_rows)
    names = [column.split()[0] for column in MEASURES.split(", ")]

    def check(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = pd.DataFrame([measures(text, model) for text in texts], columns=names)
            out["good"] = model.probability(out["good"].to_numpy(dtype=np.float64)) if model else None
            yield out

    others = [c for c in docs.columns if c not in (*names, "base_failed", "kept")]
    measured = docs.select(*others, F.pandas_udf(check, MEASURES)("text").alias("_measures")).select(*others, "_measures.*")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return measured.withColumn("base_failed", failed) \
                   .withColumn("kept", ~failed & F.coalesce(F.col("good") >= min_good, F.lit(True)))
