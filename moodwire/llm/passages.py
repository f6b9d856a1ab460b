"""Remove long passages that also stand elsewhere, byte by byte."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.common import materialize
from moodwire.llm.near_duplicates import mixed
from moodwire.llm.suffixes import common_prefixes, suffix_array

BLOCK = 1 << 20            # bytes of a text looked at together
GROUP_REGIONS = 2048       # regions sorted together, on average
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2 ** 64)
REGION = "text_a long, text_b long, first long, last long, anchor long, region long, times int"
FOUND = "anchor long, region long, first long, last long, passage long"


@lru_cache(maxsize=32)
def powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(size, base, dtype=np.uint64)])


class RollingHash:
    """64-bit hashes of any substrings, from running sums of weighted bytes."""

    codes = np.random.default_rng(20_231).integers(0, 2 ** 64, 256, dtype=np.uint64)

    def __init__(self, text: bytes):
        size = 1 << max(12, len(text).bit_length())
        self.back = powers(INVERSE, size)
        self.sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum(self.codes[np.frombuffer(text, dtype=np.uint8)] * powers(FACTOR, size)[:len(text)], out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])

    def grams(self, size: int) -> np.ndarray:
        """Hashes of all substrings of one size."""
        return mixed((self.sums[size:] - self.sums[:-size]) * self.back[:len(self.sums) - size])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def anchored_regions(length: int, gram: int):
    """Divide the windows of ``length`` bytes of each text into regions.

    A window's anchor is the smallest hash of its ``gram``-byte strings, so
    equal windows have equal anchors wherever they stand.  Neighbouring
    windows with one anchor form a region.
    """
    width = length - gram + 1

    def regions(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        for at in range(0, len(text) - length + 1, BLOCK):
            block = text[at:at + BLOCK + length - 1]
            grams = RollingHash(block).grams(gram)
            anchors = sliding_minimum(grams, width)
            first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
            last = np.r_[first[1:], len(anchors)] - 1
            ends = list(zip(first.tolist(), last.tolist()))
            yield (at + first, at + last, anchors[first],
                   np.array([xxhash.xxh3_64_intdigest(block[a:b + length]) for a, b in ends], dtype=np.uint64),
                   np.array([np.count_nonzero(grams[a:b + width] == anchors[a]) for a, b in ends]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.iloc[at:at + 512]
                found = [list(regions(text)) for text in part["body"]]
                sizes = [sum(len(block[0]) for block in blocks) for blocks in found]
                first, last, anchor, region, times = map(np.concatenate, zip(*[b for blocks in found for b in blocks]))
                yield pd.DataFrame({
                    "text_a": np.repeat(part["text_a"].to_numpy(), sizes), "text_b": np.repeat(part["text_b"].to_numpy(), sizes),
                    "first": first, "last": last, "anchor": anchor.view(np.int64), "region": region.view(np.int64), "times": times})
    return run


def region_texts(length: int):
    """Cut the listed regions out of their texts, once per text and task."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            for text, regions in zip(batch["body"], batch["regions"]):
                key = (regions[0]["anchor"], regions[0]["region"])
                if key not in seen:
                    seen.add(key)
                    yield pd.DataFrame([(r["anchor"], r["region"], r["part"], r["parts"],
                                         text[r["first"]:r["last"] + length]) for r in regions],
                                       columns=["anchor", "region", "part", "parts", "body"])
    return run


def range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values`` from each first to each last place, both included."""
    out, span = np.empty(len(first), dtype=values.dtype), 1
    while True:
        some = np.flatnonzero((last - first + 1 >= span) & (last - first + 1 < 2 * span))
        out[some] = np.minimum(values[first[some]], values[last[some] - span + 1])
        if not len(first) or (last - first + 1).max() < 2 * span:
            return out
        values, span = np.minimum(values[:-span], values[span:]), 2 * span


def sorted_windows(bodies: list[bytes], rolling: RollingHash, starts: np.ndarray, windows: np.ndarray,
                   length: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in an order where equal ``length`` bytes stand together, and
    whether each is followed by the same bytes as the one before it.

    A suffix array is built over words, each with the blank that ends it.  A
    byte's suffix is the rest of its word and a suffix of words, so two
    neighbours share the rest and what their suffixes of words have in common.
    ``windows`` has hashes of the bytes, for words longer than ``length``.
    """
    blob = b"".join(bodies)
    data, ends = np.frombuffer(blob, dtype=np.uint8), np.cumsum([len(b) for b in bodies])
    blank = (data == 32) | (data == 10)
    blank[ends - 1] = True
    word_ends = np.flatnonzero(blank) + 1
    words = [blob[a:b] for a, b in zip(np.r_[0, word_ends[:-1]], word_ends)]
    kinds = [b"", b"", *sorted(set(words))]
    number = {word: n for n, word in enumerate(kinds)}
    closing = np.searchsorted(word_ends, ends) + 1  # each body is closed by symbol 1, all of them by 0
    symbols = np.append(np.insert(np.array([number[w] for w in words]), closing, 1), 0)
    text = symbols.tolist()
    order = suffix_array(text)
    same, order = np.array(common_prefixes(text, order)), np.array(order)
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    # What neighbouring suffixes share in bytes: whole words, then the start of the first that differ.
    at = np.r_[0, np.cumsum(np.array([len(w) for w in kinds])[symbols])]
    shared = at[order + same] - at[order]
    differing, which = np.unique(symbols[order[1:] + same[1:]] * len(kinds) + symbols[order[:-1] + same[1:]], return_inverse=True)
    shared[1:] += np.array([len(commonprefix([kinds[pair // len(kinds)][:length], kinds[pair % len(kinds)][:length]]))
                            for pair in differing.tolist()], dtype=np.int64)[which]

    word = np.searchsorted(word_ends, starts, side="right")
    following = rank[word + 1 + np.searchsorted(ends, starts, side="right")]
    left = word_ends[word] - starts
    rest = np.where(left < length, rolling.between(starts, word_ends[word]), windows)
    places = np.lexsort((following, rest))
    again = np.r_[False, rest[places][1:] == rest[places][:-1]]
    unsure = np.flatnonzero(again & (left[places] < length))
    common = range_minima(shared, following[places[unsure - 1]] + 1, following[places[unsure]])
    again[unsure] = left[places[unsure]] + common >= length
    return places, again


def repeated_windows(length: int):
    """Runs of windows that stand more than once in a group of regions, and
    for anchors dealt over several groups one window of each kind."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["anchor", "region"])
        bodies = list(group["body"])
        sizes = np.array([len(b) for b in bodies])
        begins, counts = np.cumsum(sizes) - sizes, sizes - length + 1
        owner = np.repeat(np.arange(len(bodies)), counts)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts, rolling = begins[owner] + offset, RollingHash(b"".join(bodies))
        windows = rolling.between(starts, starts + length)
        order, same = sorted_windows(bodies, rolling, starts, windows, length)
        same = same[1:]
        again = np.zeros(len(order), dtype=bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        hit = np.flatnonzero(again)
        joined = (np.diff(hit) == 1) & (np.diff(owner[hit]) == 0)
        first, last = hit[np.r_[True, ~joined][:len(hit)]], hit[np.r_[~joined, True][:len(hit)]]
        kinds = order[np.r_[True, ~same]]
        kinds = kinds[group["parts"].to_numpy()[owner[kinds]] > 1]
        rows = np.r_[first, kinds]
        return pd.DataFrame({
            "anchor": group["anchor"].to_numpy()[owner[rows]], "region": group["region"].to_numpy()[owner[rows]],
            "first": offset[rows], "last": offset[np.r_[last, kinds]],
            "passage": pd.array([None] * len(first) + windows[kinds].view(np.int64).tolist(), dtype="Int64")})
    return run


def without_spans(bodies: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Cut spans, which may overlap, out of each text."""
    out = []
    for body, cuts in zip(bodies, spans):
        kept, at, runs, end = [], 0, 0, -1
        for start, stop in sorted((c["start"], c["stop"]) for c in (cuts if cuts is not None else ())):
            if start > end:
                runs += 1
                kept.append(body[at:start])
            at = end = max(end, stop)
        kept.append(body[at:])
        kept = b"".join(kept)
        out.append((kept, len(body) - len(kept), runs))
    return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])


def remove_repeated_passages(docs: DataFrame, length: int = 400, gram: int = 128, group_regions: int = GROUP_REGIONS,
                             text_col: str = "text") -> DataFrame:
    """``docs`` with kept (the remaining bytes), n_bytes, n_removed and n_spans,
    which replace columns of the same names.

    A byte goes if it is covered by ``length`` bytes that also start anywhere
    else, in the same text or another; matches may overlap and never cross
    texts.  Texts are taken as UTF-8, a null text as empty.  Repeated rows are
    copies of each other, so they lose everything if they are long enough.  An
    empty table gives an empty one.

    Regions of windows are first counted by their hashes, which settles copies
    without moving text.  Where different regions share an anchor, at the
    edges of passages, a suffix array over their texts shows which windows
    stand more than once.  An anchor with very many regions is dealt over
    several groups, whose windows then meet by their hashes.
    """
    body = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    key = [F.xxhash64(body).alias("text_a"), F.xxhash64(F.lit(1), body).alias("text_b")]
    texts = docs.select(*key, body.alias("body")).where(F.octet_length("body") >= length)
    marks = materialize(texts.mapInPandas(anchored_regions(length, gram), REGION), "text-regions")
    shared = materialize(marks.groupBy("anchor").agg(
        F.sum("times").alias("seen"), F.max("times").alias("within"), F.count_distinct("region").alias("kinds"))
        .where("seen > 1").drop("seen"), "shared-anchors")
    likely = materialize(marks.drop("times").join(shared, "anchor"), "shared-regions")
    regions = materialize(likely.groupBy("anchor", "region", "kinds", "within").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_a", "text_b", "first", "last")).alias("at")), "regions")
    unsure = regions.where("kinds > 1 or within > 1")
    groups = max(1, unsure.count() // group_regions)
    parts = F.ceil(F.col("kinds") / (2 * group_regions))
    wanted = materialize(unsure.withColumn("parts", parts).groupBy("at.text_a", "at.text_b").agg(F.collect_list(F.struct(
        "anchor", "region", F.pmod("region", "parts").alias("part"), "parts", "at.first", "at.last")).alias("regions")),
        "wanted-regions")
    found = materialize(
        texts.join(wanted, ["text_a", "text_b"]).select("body", "regions")
             .mapInPandas(region_texts(length), "anchor long, region long, part long, parts long, body binary")
             .groupBy(F.pmod(F.xxhash64("anchor", "part"), F.lit(groups)))
             .applyInPandas(repeated_windows(length), FOUND), "repeated-windows")
    met = found.where("passage is not null").groupBy("passage") \
        .agg(F.collect_list(F.struct("anchor", "region", "first", "last")).alias("all")) \
        .where(F.size("all") > 1).select(F.inline("all"))
    copied = regions.where("copies > 1").select("anchor", "region", F.lit(0).cast("long").alias("first"),
                                                (F.col("at.last") - F.col("at.first")).alias("last"))
    runs = materialize(found.where("passage is null").drop("passage").union(met).union(copied)
                       .groupBy("anchor", "region").agg(F.collect_list(F.struct("first", "last")).alias("runs")), "runs")
    span = F.struct((F.col("first") + F.col("run.first")).alias("start"),
                    (F.col("first") + F.col("run.last") + length).alias("stop"))
    spans = materialize(likely.join(runs, ["anchor", "region"]).withColumn("run", F.explode("runs"))
                        .groupBy("text_a", "text_b").agg(F.collect_set(span).alias("spans")), "spans")
    cutter = F.pandas_udf(without_spans, "kept binary, n_removed long, n_spans long")
    cut = docs.select(F.struct("*").alias("row"), *key, body.alias("body")).join(spans, ["text_a", "text_b"], "left") \
              .select("row", F.octet_length("body").cast("long").alias("n_bytes"), cutter("body", "spans").alias("cut"))
    added = {"n_bytes": F.col("n_bytes"), **{c: F.col("cut")[c] for c in ("kept", "n_removed", "n_spans")}}
    return cut.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added],
                      *[column.alias(name) for name, column in added.items()])
