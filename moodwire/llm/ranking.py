"""Ranked search by words: many short questions against every document."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.common import materialize, split_in_slices, tally
from moodwire.llm.search import merge_top_lists

# Letters and digits stay, with A-Z in lower case, and so does every byte of a
# character beyond ASCII.  All else separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
TOUCHED = 1 << 21          # matches of terms and items added up at a time
BLOCK_BYTES = 4 << 20      # text of the items in one index, on average
LENGTH_PERCENT = 75        # how far a document's length discounts its terms
COUNTS = "doc_id long, named boolean, length long, terms binary, counts binary"

RANKED = "item_id long, rank int, doc_id long, score long"


def term_slices(text: str | None) -> Iterator[list[bytes]]:
    return split_in_slices((text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES))


class ItemIndex:
    """For each term the items that hold it and how often."""

    def __init__(self, texts: list[str | None]):
        self.number, postings = {}, []
        for item, text in enumerate(texts):
            held = {}
            for terms in term_slices(text):
                for term in terms:
                    held[term] = held.get(term, 0) + 1
            postings += [(self.number.setdefault(term, len(self.number) + 1), item, n) for term, n in held.items()]
        term, self.item, self.times = np.array(sorted(postings), dtype=np.int64).reshape(-1, 3).T
        # Term numbers begin at 1; ``first`` says where a term's items start.
        self.first = np.searchsorted(term, np.arange(len(self.number) + 2))
        self.items = len(texts)


def count_terms(number: dict[bytes, int]):
    """Length of each document and its counts of the indexed terms."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            terms, counts, lengths = [], [], []
            for text in batch["text"]:
                length, found = 0, []
                for words in term_slices(text):
                    length += len(words)
                    found.append(np.array(list(filter(None, map(number.get, words))), dtype=np.int64))
                held, times = tally(found)
                lengths.append(length)
                terms.append(held.astype("<i4").tobytes())
                counts.append(times.astype("<i8").tobytes())
            yield batch[["doc_id", "named"]].assign(length=lengths, terms=terms, counts=counts)
    return run


def documents_per_term(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(1, dtype=np.int64)
    for batch in batches:
        more = np.bincount(np.frombuffer(b"".join(batch["terms"]), dtype="<i4"), minlength=len(total))
        more[:len(total)] += total
        total = more
    term = np.flatnonzero(total)
    yield pd.DataFrame({"term": term, "docs": total[term]})


def best_documents(index: ItemIndex, weight: np.ndarray, n_docs: int, n_terms: int, k: int):
    """Each item's ``k`` best among the documents a task reads, in heaps.

    A document's terms are looked up in the index, which adds their worth to
    the scores of the items that hold them.
    """
    def batch_scores(batch: pd.DataFrame) -> np.ndarray:
        terms = [np.frombuffer(t, dtype="<i4") for t in batch["terms"]]
        times = np.frombuffer(b"".join(batch["counts"]), dtype="<i8")
        discount = np.array([100 - LENGTH_PERCENT + LENGTH_PERCENT * int(n) * n_docs // n_terms for n in batch["length"]],
                            dtype=np.int64)
        doc, term = np.repeat(np.arange(len(batch)), [len(t) for t in terms]), np.concatenate(terms)
        worth = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * discount[doc]))
        first, found = index.first[term], index.first[term + 1] - index.first[term]
        scores, ends = np.zeros(len(batch) * index.items, dtype=np.int64), np.cumsum(found)
        at = 0
        while at < len(term):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + TOUCHED, side="right")))
            n = found[at:stop]
            posting = np.repeat(first[at:stop] - np.cumsum(n) + n, n) + np.arange(n.sum())
            np.add.at(scores, np.repeat(doc[at:stop], n) * index.items + index.item[posting],
                      np.repeat(worth[at:stop], n) * index.times[posting])
            at = stop
        return scores.reshape(len(batch), index.items)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heaps = [[] for _ in range(index.items)]
        # What a document must beat to enter an item's heap.
        least, latest = np.zeros(index.items, dtype=np.int64), np.full(index.items, np.iinfo(np.int64).min)
        rows = max(1, min(512, TOUCHED // index.items))
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.iloc[start:start + rows]
                scores, ids = batch_scores(part), part["doc_id"].to_numpy()
                enters = (scores > least) | ((scores == least) & (ids[:, None] < latest))
                for doc, item in zip(*np.nonzero(enters)):
                    heap, entry = heaps[item], (int(scores[doc, item]), -int(ids[doc]))
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    elif entry > heap[0]:
                        heapq.heapreplace(heap, entry)
                    if len(heap) == k:
                        least[item], latest[item] = heap[0][0], -heap[0][1]
        task = TaskContext.get().partitionId()
        yield pd.DataFrame([(item, -doc, score, task) for item, heap in enumerate(heaps) for score, doc in heap],
                           columns=["query_id", "vec_id", "score", "shard"], dtype="int64")
    return run


def rank_block(texts: DataFrame, items: list[tuple[int, str | None]], k: int) -> DataFrame:
    """Rank all documents for the items of one block."""
    spark, index = texts.sparkSession, ItemIndex([text for _, text in items])
    counts = materialize(texts.mapInPandas(count_terms(index.number), COUNTS), "term-counts")
    n_docs, n_terms = counts.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    if not n_docs or not index.number:
        return spark.createDataFrame([], RANKED)
    holding = counts.select("terms").mapInPandas(documents_per_term, "term long, docs long").groupBy("term") \
                    .agg(F.sum("docs").alias("docs")).toPandas()  # one row per term of the index at most
    weight = np.zeros(len(index.number) + 1, dtype=np.int64)
    weight[holding["term"]] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding["docs"]]
    lists = materialize(counts.where("named").mapInPandas(
        best_documents(index, weight, n_docs, n_terms, k), "query_id long, vec_id long, score long, shard long"), "ranked")
    tasks = (lists.agg(F.max("shard")).first()[0] or 0) + 1
    names = spark.createDataFrame(list(enumerate(item_id for item_id, _ in items)), "query_id long, item_id long")
    return merge_top_lists(lists, k, tasks).join(F.broadcast(names), "query_id") \
        .select("item_id", "rank", F.col("vec_id").alias("doc_id"), "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` documents that answer each item best: item_id, rank (from 1),
    doc_id and score.  Equal scores rank by doc_id, and scores are above 0.

    Terms are runs of letters, digits and characters beyond ASCII, with only
    A-Z lower-cased.  A term counts more the fewer documents hold it and the
    more often it stands in a document, less so in documents longer than the
    average.  Scores are whole numbers, so they are the same on every cluster.

    The search runs in reverse: the items' terms are indexed, and all documents
    stream through that index once.  Items are dealt over blocks of about
    ``block_bytes`` of text, each with an index of its own, so a task never
    holds more than one block however many items there are.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Null and empty
    texts have no terms.  Documents without an id count in the statistics and
    are never returned; repeated rows are separate documents.  Items that
    repeat an id are asked once, with their smallest text.  Other columns are
    ignored, and no documents or no items give no result.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"),
                        F.col("doc_id").isNotNull().alias("named"), F.col("text").cast("string"))
    asked = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = -(-size // block_bytes), docs.sparkSession.createDataFrame([], RANKED)
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        found = found.union(rank_block(texts, [(row.item_id, row.text) for row in some], k))
    return found
