"""Pack token ids of documents into fixed windows with little padding."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.common import in_slices
from moodwire.llm.tokens import token_bytes, tokenizer_dir

CHUNK_TOKENS = 4_000_000
PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def best_fit(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """Window number and offset of each length; lengths come in falling order.

    The leaves of a segment tree stand for remaining capacities, and a node is
    true while any window below it is open.  The first true leaf from a
    length on is the tightest window that still takes it.
    """
    leaves = 1 << window.bit_length()
    tree, by_room, placed, n_windows = [False] * (2 * leaves), defaultdict(list), [], 0
    for length in lengths:
        at = leaves + length
        if not tree[at]:
            while at > 1 and (at & 1 or not tree[at + 1]):
                at >>= 1
            if at > 1:
                at += 1
                while at < leaves:
                    at = 2 * at if tree[2 * at] else 2 * at + 1
        if at > 1:
            room = at - leaves
            number = by_room[room].pop()
            if not by_room[room]:
                tree[at] = False
                while at > 1:
                    at >>= 1
                    tree[at] = tree[2 * at] or tree[2 * at + 1]
        else:
            room, number, n_windows = window, n_windows, n_windows + 1
        placed.append((number, window - room))
        room -= length
        if room:
            by_room[room].append(number)
            at = leaves + room
            while at and not tree[at]:
                tree[at] = True
                at >>= 1
    return placed


def pack(window: int, end_id: int, folder: str):
    """Tokenize documents and pack them, a bounded chunk of tokens at a time."""
    end = end_id.to_bytes(4, "little")

    def packed(pieces: list[tuple], first: int) -> tuple[pa.RecordBatch, int]:
        pieces.sort(key=lambda p: -p[2])
        placed = best_fit([p[2] for p in pieces], window)
        columns = [*zip(*pieces), [first + number for number, _ in placed], [offset for _, offset in placed]]
        kinds = [pa.binary() if column.endswith(" binary") else pa.int64() for column in PIECE.split(", ")]
        out = pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                         names=[column.split()[0] for column in PIECE.split(", ")])
        return out, first + 1 + max(number for number, _ in placed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, pieces, held = TaskContext.get().partitionId() << 33, [], 0
        for part in in_slices(batches):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                ids = token_bytes(folder, text or "") + end
                n = len(ids) // 4
                pieces += [(doc_id, at, min(window, n - at), ids[4 * at:4 * (at + window)], n)
                           for at in range(0, n, window)]
                held += n
                if held >= CHUNK_TOKENS:
                    out, sequence = packed(pieces, sequence)
                    yield out
                    pieces, held = [], 0
        if pieces:
            yield packed(pieces, sequence)[0]
    return run


def pack_documents(docs: DataFrame, window: int = 2048, end_id: int = 1,
                   tokenizers: str | None = None) -> DataFrame:
    """Cut documents into pieces and place them in sequences of at most
    ``window`` tokens: doc_id, start, length, ids (little-endian 32-bit token
    ids), doc_tokens, sequence_id and offset.

    A document is its token ids and then ``end_id``.  Documents over one
    window are first cut into full windows; best-fit decreasing places what
    remains.  Every task packs what it reads, a few million tokens at a time,
    so nothing is shuffled and memory stays bounded.

    A null text counts as empty and yields the end id alone.  Repeated rows
    and null ids are packed like any others, other columns are ignored, and
    an empty table gives no pieces.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
               .mapInArrow(pack(window, end_id, tokenizer_dir(tokenizers)), PIECE)
