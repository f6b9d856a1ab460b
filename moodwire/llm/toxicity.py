"""Toxicity scores from a chain of linear classifiers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.common import hashed_sample, in_slices
from moodwire.llm.near_duplicates import word_hashes

CATEGORIES = ("low_quality", "toxic")
FOLDS, FEATURES, PENALTY = 5, 300, 0.5
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


def word_codes(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct words: runs of letters, A-Z lower-cased."""
    return np.sort(word_hashes(set((text or "").encode("utf-8", "surrogatepass").translate(LETTERS).split())))


def odds(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class Linear:
    """Logistic regression on the presence of some words and on the log-odds
    that earlier classifiers gave."""
    words: np.ndarray
    weights: np.ndarray

    def inputs(self, docs: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        present = np.zeros((len(docs), len(self.words)), dtype=np.float32)
        for row, codes in zip(present, docs):
            if len(codes) and len(self.words):
                spot = np.minimum(np.searchsorted(codes, self.words), len(codes) - 1)
                row[:] = codes[spot] == self.words
        return np.column_stack([present, earlier, np.ones(len(docs))])

    def scores(self, docs: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        return self.inputs(docs, earlier) @ self.weights


def fit_linear(docs: list[np.ndarray], earlier: np.ndarray, truth: np.ndarray) -> Linear:
    """Choose the words whose presence tells the classes apart best, then fit
    by Newton steps with a squared penalty."""
    positive = truth > 0
    count = lambda some: np.unique(np.concatenate([np.empty(0, np.uint64), *some]), return_counts=True)
    words, seen = count(docs)
    hits = np.zeros(len(words))
    found, n = count([d for d, p in zip(docs, positive) if p])
    hits[np.searchsorted(words, found)] = n
    share = seen / max(1, len(docs))
    spread = np.sqrt(np.maximum(positive.sum() * share * (1 - share), 1e-9))
    signal = np.where(seen >= 3, np.abs(hits - positive.sum() * share) / (spread + 0.5), -1)
    model = Linear(np.sort(words[np.argsort(-signal, kind="stable")[:FEATURES]]), np.zeros(0))
    x = model.inputs(docs, earlier)
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], PENALTY)
    penalty[-1] = 0.01
    for _ in range(12):
        p = odds(x @ weights)
        slope = x.T @ (p - truth) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        weights = weights - np.linalg.solve(curve, slope)
    model.weights = weights
    return model


def fit_chain(docs: list[np.ndarray], truth: np.ndarray) -> tuple[list[Linear], float]:
    """One classifier per column of ``truth``, each also given the scores of
    those before it, and the cut-off for the last that suits held-out rows.

    For fitting, earlier scores come from models that did not see the row, so
    later models learn how far to trust them.
    """
    fold, chain, earlier = np.arange(len(docs)) % FOLDS, [], np.zeros((len(docs), 0))
    for wanted in truth.T:
        unseen = np.zeros(len(docs))
        for k in range(FOLDS):
            inside, outside = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            if len(inside) and len(outside):
                part = fit_linear([docs[i] for i in inside], earlier[inside], wanted[inside])
                unseen[outside] = part.scores([docs[i] for i in outside], earlier[outside])
        chain.append(fit_linear(docs, earlier, wanted))
        earlier = np.column_stack([earlier, np.clip(unseen, -8, 8)])
    p = odds(earlier[:, -1])
    cuts = np.arange(0.2, 0.85, 0.05)
    agreement = [2 * (wanted * (p >= c)).sum() / max(1, wanted.sum() + (p >= c).sum()) for c in cuts]
    best = np.flatnonzero(np.isclose(agreement, max(agreement)))
    return chain, float(cuts[best[len(best) // 2]])


def labelled_words(docs: DataFrame, labels: DataFrame, sample_rows: int) -> pd.DataFrame:
    """Word hashes and labels of at most ``sample_rows`` labelled documents,
    chosen by a hash of their ids."""
    chosen = labels.where("doc_id is not null and quality is not null and toxic is not null") \
        .select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")

    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=[word_codes(t).tobytes() for t in batch["text"]]) \
                       .rename(columns={"text": "codes"})

    # The sample has a fixed bound, so it is safe to send to every task.
    return docs.select("doc_id", "text").join(F.broadcast(hashed_sample(chosen, "doc_id", sample_rows)), "doc_id") \
        .mapInPandas(codes, "doc_id long, codes binary, low_quality int, toxic int") \
        .toPandas().sort_values(["doc_id", "codes"], ignore_index=True)


def scorer(docs: DataFrame, labels: DataFrame, sample_rows: int):
    """A function that gives texts their probability for each category and
    whether they are toxic, fitted on labelled documents."""
    sample = labelled_words(docs, labels, sample_rows)
    known = [np.frombuffer(c, dtype=np.uint64) for c in sample["codes"]]
    truth = sample[list(CATEGORIES)].to_numpy(dtype=np.float64)
    chain, cut = fit_chain(known, truth) if truth.any() else ([], 1.0)

    def score(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        codes = [word_codes(t) for t in texts]
        earlier = np.zeros((len(codes), 0))
        for model in chain:
            earlier = np.column_stack([earlier, np.clip(model.scores(codes, earlier), -8, 8)])
        p = odds(earlier) if chain else np.zeros((len(codes), len(CATEGORIES)))
        return p, p[:, -1] >= cut
    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = 6_000) -> DataFrame:
    """doc_id, a probability for each of ``CATEGORIES`` and is_toxic, for every
    row of ``docs``.

    ``labels`` has doc_id, quality and toxic (0 or 1).  The chain is fitted on
    at most ``sample_rows`` labelled documents and applied to whole texts.  A
    null or empty text has no words and gets the classifiers' base rates.
    Without any labels nothing is toxic.  Rows with null ids or repeated ids
    are scored like others, and other columns are ignored.
    """
    score = scorer(docs, labels, sample_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches):
            p, toxic = score(part.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), **dict(zip(CATEGORIES, p.T)), "is_toxic": toxic})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, " + ", ".join(f"{c} double" for c in CATEGORIES) + ", is_toxic boolean")


def drop_toxic(docs: DataFrame, labels: DataFrame, sample_rows: int = 6_000) -> DataFrame:
    """``docs`` without the rows whose text :func:`toxicity_scores` calls toxic.
    Each row is judged by its own text, whatever its id."""
    score = scorer(docs, labels, sample_rows)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches):
            _, toxic = score(part.column("text").to_pylist())
            yield part.filter(pa.array(~toxic))

    return docs.mapInArrow(keep, docs.schema)
