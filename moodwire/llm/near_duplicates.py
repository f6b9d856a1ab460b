"""Groups of documents that share most of their word shingles."""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.common import in_slices, materialize
from moodwire.llm.components import connected_components

BANDS, ROWS = 32, 5
# A pair at the threshold shares a band with a probability of 1 - (1 - 0.8^5)^32,
# all but one in 300,000, and its signatures agree below this share as rarely.
SIGNATURE_SLACK = 0.16
ROW_KEY = "_document_key"
# First every document gets its keys; only those that share one get the rest.
KEYS = "doc_id long, n_shingles long, low long, high long, bands array<long>"
DETAILS = "doc_id long, n_shingles long, signature array<int>, shingles binary"


def word_hashes(words: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a multiply and shift finisher)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct ``width``-word shingles; a
    shorter text is one shingle, and one without words has none."""
    codes = word_hashes((text or "").encode("utf-8", "surrogatepass").lower().split())
    span = min(width, len(codes))
    if not span:
        return codes
    joined = np.full(len(codes) - span + 1, span, dtype=np.uint64)
    for shift in range(span):
        joined = mixed(joined * np.uint64(0x9E3779B97F4A7C15) + codes[shift:shift + len(joined)])
    return np.unique(joined)


def lists(rows: np.ndarray) -> pa.ListArray:
    """One list for each row of a matrix."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def sketch(width: int, schema: str):
    """Shingle set, digest, MinHash signature and band keys of each text, as
    far as ``schema`` names them."""
    names = [column.split()[0] for column in schema.split(", ")]
    rng = np.random.default_rng(20_231)
    factors = rng.integers(0, 2 ** 64, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
    shifts = rng.integers(0, 2 ** 64, BANDS * ROWS, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches):
            sets = [shingle_set(t, width) for t in part.column("text").to_pylist()]
            full = [i for i, s in enumerate(sets) if len(s)]
            minima = np.zeros((len(sets), BANDS * ROWS), dtype=np.uint64)
            if full:
                lengths = [len(sets[i]) for i in full]
                starts, joined = np.cumsum([0, *lengths[:-1]]), np.concatenate([sets[i] for i in full])
                for k, (factor, shift) in enumerate(zip(factors, shifts)):
                    minima[full, k] = np.minimum.reduceat(joined * factor + shift, starts)
            keys = np.zeros((len(sets), BANDS), dtype=np.uint64)
            for row in range(ROWS):
                keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + minima[:, row::ROWS])
            digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            columns = {
                "doc_id": part.column("doc_id"), "n_shingles": [len(s) for s in sets],
                "low": [int.from_bytes(d[:8], "little", signed=True) for d in digests],
                "high": [int.from_bytes(d[8:], "little", signed=True) for d in digests],
                "bands": lists(keys.view(np.int64)),
                "signature": lists((minima >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                "shingles": [s.tobytes() for s in sets]}
            yield pa.RecordBatch.from_pydict({name: columns[name] for name in names})
    return run


def similar(shared: np.ndarray, total: np.ndarray, percent: int) -> np.ndarray:
    """Whether the intersection is ``percent`` of the union or more."""
    return 100 * shared >= percent * (total - shared)


def confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches):
            sets = [[np.frombuffer(s, dtype=np.uint64) for s in part.column(c).to_pylist()] for c in ("set_a", "set_b")]
            shared = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sets)], dtype=np.int64)
            total = np.array([len(a) + len(b) for a, b in zip(*sets)], dtype=np.int64)
            yield part.select(["a", "b"]).filter(pa.array(similar(shared, total, percent)))
    return run


def confirmed(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs a, b that are alike: by size, then by signature, then exactly."""
    def with_column(df: DataFrame, column: str, alias: str) -> DataFrame:
        for side in "ab":
            df = df.join(sketches.select(F.col("doc_id").alias(side), F.col(column).alias(f"{alias}_{side}")), side)
        return df

    agreeing = F.size(F.filter(F.zip_with("sig_a", "sig_b", lambda x, y: x == y), lambda same: same))
    likely = with_column(pairs, "signature", "sig") \
        .where(agreeing >= (percent / 100 - SIGNATURE_SLACK) * BANDS * ROWS).select("a", "b")
    return with_column(materialize(likely, "likely-pairs"), "shingles", "set").mapInArrow(confirm(percent), "a long, b long")


def links_in_tile(percent: int, columns: int = 4096):
    """Exact links between some documents of a family and a block of it: one
    per document and component, found by matrix products over the shingles."""
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        sets = [[np.frombuffer(s, dtype=np.uint64) for s in side["shingles"]] for side in (left, right)]
        flat = [np.concatenate(side) for side in sets]
        owner = [np.repeat(np.arange(len(side)), [len(s) for s in side]) for side in sets]
        common = np.intersect1d(*flat)
        shared = np.zeros((len(left), len(right)), dtype=np.float32)
        for at in range(0, len(common), columns):
            some, dense = common[at:at + columns], []
            for values, owners, side in zip(flat, owner, sets):
                spot = np.minimum(np.searchsorted(some, values), len(some) - 1)
                hit = some[spot] == values
                dense.append(np.zeros((len(side), len(some)), dtype=np.float32))
                dense[-1][owners[hit], spot[hit]] = 1
            shared += dense[0] @ dense[1].T
        sizes = [np.array([len(s) for s in side]) for side in sets]
        alike = similar(shared.astype(np.int64), sizes[0][:, None] + sizes[1][None, :], percent)
        alike &= left["component"].to_numpy()[:, None] != right["component"].to_numpy()[None, :]
        i, j = np.nonzero(alike)
        found = pd.DataFrame({"a": left["doc_id"].to_numpy()[i], "b": right["doc_id"].to_numpy()[j],
                              "component": right["component"].to_numpy()[j]})
        return found.drop_duplicates(["a", "component"])[["a", "b"]]
    return run


def large(table: DataFrame) -> DataFrame:
    """A table with a row per document or bucket, to be joined by a shuffle.
    Its compressed files look small enough to broadcast long after its rows
    have outgrown the driver."""
    return table.hint("merge")


def labelled(nodes: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """Add each doc_id's component over ``links``, itself where it has none."""
    found = connected_components(links).withColumnRenamed("node", "doc_id")
    return nodes.join(large(found), "doc_id", "left").withColumn(name, F.coalesce("component", "doc_id")) \
                .select(*nodes.columns, name)


def missed_links(families: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Links between components of one family that no hub has shown.

    In each family (doc_id, family, component), the documents outside its
    largest component meet all its documents, in blocks of bounded size.
    """
    parts = families.join(sketches.select("doc_id", "n_shingles"), "doc_id").groupBy("family", "component") \
        .agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("mass"))
    blocks = lambda docs, mass: F.greatest(F.ceil(F.sum(docs) / 2048), F.ceil(F.sum(mass) / 1_000_000))
    largest = F.max(F.struct("docs", "component"))["component"]
    opened = materialize(parts.groupBy("family").agg(
        F.count("*").alias("parts"), largest.alias("main"), blocks("docs", "mass").alias("blocks"))
        .where("parts > 1").drop("parts"), "open-families")
    members = materialize(families.join(opened, "family").join(sketches.select("doc_id", "shingles"), "doc_id"),
                          "open-members")
    dealt = F.pmod(F.xxhash64("doc_id"), "blocks")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    left = members.where("component <> main").withColumn("x", dealt).withColumn("y", every)
    right = members.withColumn("y", dealt).withColumn("x", every)
    keys = ["family", "x", "y"]
    pick = [*keys, "doc_id", "component", "shingles"]
    return left.select(pick).groupBy(keys).cogroup(right.select(pick).groupBy(keys)) \
               .applyInPandas(links_in_tile(percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Words are split at ASCII white space and compared with A-Z lower-cased.
    Two documents are linked where their sets of ``shingle_words``-word
    shingles have an intersection of ``percent`` of the union or more.  The
    component is the smallest id reachable over links, and ``kept`` marks that
    document.  A text of fewer words is one shingle.  Texts that are null or
    have no words are linked with nothing.

    Documents with equal sets form one class at once, so copies cost nothing
    further.  Class representatives that share a MinHash band are compared
    with that bucket's hub, the member seen in the fullest buckets.  Where this
    leaves a family of such documents in several components, the stragglers
    are compared exactly with the whole family, so no bucket needs all pairs.

    Rows with a null id take their copies' component if there is one, and are
    always kept.  Repeated rows get equal results.  An empty table gives an
    empty one.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = materialize(texts.mapInArrow(sketch(shingle_words, KEYS), KEYS), "sketches")
    classes = materialize(sketches.where("n_shingles > 0").groupBy("low", "high").agg(F.min("doc_id").alias("first")),
                          "copy-classes")
    firsts = classes.where("first is not null").select(F.col("first").alias("doc_id"))
    rows = sketches.select("doc_id", F.posexplode("bands").alias("band", "key")).join(large(firsts), "doc_id")
    buckets = materialize(rows.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1"),
                          "band-buckets")
    members = materialize(rows.join(large(buckets), ["band", "key"]), "bucket-members")
    known = materialize(members.groupBy("doc_id").agg(F.sum("n").alias("seen")), "candidates")
    hubs = members.join(large(known), "doc_id").groupBy("band", "key") \
        .agg(F.max(F.struct("seen", "doc_id"))["doc_id"].alias("hub"))
    pairs = materialize(members.join(large(materialize(hubs, "hubs")), ["band", "key"]).where("doc_id <> hub")
                        .select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct(), "hub-pairs")
    unique = materialize(texts.join(known.select("doc_id"), "doc_id")
                         .mapInArrow(sketch(shingle_words, DETAILS), DETAILS).dropDuplicates(["doc_id"]), "candidate-sets")
    links = materialize(confirmed(pairs, unique, percent), "links")
    families = labelled(labelled(unique.select("doc_id"), pairs, "family"), links, "component")
    more = missed_links(materialize(families, "families"), unique, percent)
    joined = labelled(firsts, links.union(more), "component_id").withColumnRenamed("doc_id", "first")
    component = classes.join(large(joined), "first", "left").select("low", "high", "component_id")
    return sketches.select("doc_id", "n_shingles", "low", "high").join(large(component), ["low", "high"], "left") \
        .withColumn("component_id", F.coalesce("component_id", "doc_id")) \
        .select("doc_id", "n_shingles", "component_id",
                (F.col("doc_id").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with
    the smallest doc_id.

    Rows that share an id are one document and stay or go together.  Rows with
    a null id are one document where their texts are equal.  Of these one row
    at most stays, and none beside a near copy that has an id.
    """
    # Ids for rows without one: by text, and above all that tables use.
    unnamed = F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 62))
    keyed = docs.withColumn(ROW_KEY, F.coalesce("doc_id", unnamed))
    groups = near_duplicate_groups(keyed, shingle_words, percent, ROW_KEY)
    ids = materialize(groups.groupBy("doc_id").agg(F.max("kept").alias("kept")), "kept-documents")
    dropped = ids.where("not kept").select(F.col("doc_id").alias(ROW_KEY))
    kept = keyed.join(dropped, ROW_KEY, "left_anti")
    return kept.where("doc_id is not null").unionByName(kept.where("doc_id is null").dropDuplicates([ROW_KEY])) \
               .select(docs.columns)
