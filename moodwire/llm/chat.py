"""Training sequences from conversations, with shared turns stored once."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.tokens import encoding, token_ids, tokenizer_dir

HEADER, BODY, END = "<|start_header_id|>", "<|end_header_id|>", "<|eot_id|>"
# Strings that chat models of several families read as commands.
CONTROLS = (HEADER, BODY, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>",
            "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_REST = "|".join(re.escape(c[1:]) for c in CONTROLS)
_ESCAPE, _UNESCAPE = (re.compile(rf"([<\[]){slash}(\\*)(?={_REST})") for slash in ("", r"\\"))
SPAN = "struct<start:int,end:int>"
SEQUENCE = (f"sequence_id long, ids array<int>, positions array<int>, loss array<boolean>, "
            f"turns array<struct<start:int,end:int,parent:int,attends:array<{SPAN}>>>, "
            f"conversations array<struct<conv_id:bigint,last:int>>")


def escape(text: str) -> str:
    """Put a backslash into each control string, one more where there are some."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


class Sequence:
    """One token stream: the turns of a prefix tree in depth-first order."""

    def __init__(self, folder: str, first_control: int):
        self.folder, self.control = folder, first_control
        self.ids, self.positions, self.loss, self.turns, self.conversations = [], [], [], [], []
        self.path: list[tuple] = []  # (role, text), turn number and next position of the latest conversation

    def add(self, conv_id, turns: list[tuple[str, str]]) -> None:
        same = 0
        while same < min(len(turns), len(self.path)) and self.path[same][0] == turns[same]:
            same += 1
        del self.path[same:]
        for role, text in turns[same:]:
            head = [self.control, *token_ids(self.folder, escape(role)), self.control + 1]
            body = token_ids(self.folder, escape(text))
            parent, at = (self.path[-1][1], self.path[-1][2]) if self.path else (-1, 0)
            start, size = len(self.ids), len(head) + len(body) + 1
            self.ids += [*head, *body, self.control + 2]
            self.positions += range(at, at + size)
            self.loss += [False] * len(head) + [role == "assistant"] * len(body) + [False]
            attends = []
            if parent >= 0:
                above = self.turns[parent]
                attends = [dict(s) for s in above["attends"]]
                if attends and attends[-1]["end"] == above["start"]:
                    attends[-1]["end"] = above["end"]
                else:
                    attends.append({"start": above["start"], "end": above["end"]})
            self.turns.append({"start": start, "end": start + size, "parent": parent, "attends": attends})
            self.path.append(((role, text), len(self.turns) - 1, at + size))
        self.conversations.append({"conv_id": conv_id, "last": self.path[-1][1]})

    def row(self, number: int) -> pd.DataFrame:
        return pd.DataFrame({"sequence_id": [number], "ids": [self.ids], "positions": [self.positions],
                             "loss": [self.loss], "turns": [self.turns], "conversations": [self.conversations]})


def format_conversations(rows: DataFrame, max_tokens: int = 16_384, max_conversations: int = 2_048,
                         tokenizers: str | None = None) -> DataFrame:
    """Token sequences that hold every conversation of ``rows`` (conv_id, turn,
    role, text).

    Conversations with the same first turns share those tokens: each sequence
    is a prefix tree in depth-first order.  ``positions`` counts along a
    conversation, and a turn attends to its own earlier tokens and to the
    intervals ``attends`` of its ancestors.  ``loss`` marks assistant texts,
    and ``conversations`` names each conversation's last turn; its others
    follow by ``parent``.  Every turn is a header with its role, then its text
    with control strings escaped.

    A sequence is closed once it holds ``max_tokens`` tokens or
    ``max_conversations`` conversations, and the next one repeats the turns
    it shares.  A first turn or a whole conversation that very many have in
    common therefore spreads over tasks.  One conversation is always whole.

    Null roles and texts count as empty.  Equal turn numbers are ordered by
    role and text, repeated rows are repeated turns, and rows without a
    conv_id form one conversation.  Other columns are ignored.  An empty table
    gives no sequences.
    """
    folder = tokenizer_dir(tokenizers)
    empty = lambda c: F.coalesce(c, F.lit(""))
    said = F.sort_array(F.collect_list(F.struct("turn", empty("role").alias("role"), empty("text").alias("text"))))
    talks = rows.groupBy("conv_id").agg(said.alias("said")) \
        .withColumn("path", F.transform("said", lambda t: F.xxhash64(t.role, t.text)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, new = TaskContext.get().partitionId() << 33, lambda: Sequence(folder, encoding(folder).n_vocab)
        open_sequence = new()
        for batch in batches:
            for conv_id, said in zip(batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None), batch["said"]):
                if len(open_sequence.ids) >= max_tokens or len(open_sequence.conversations) >= max_conversations:
                    yield open_sequence.row(number)
                    open_sequence, number = new(), number + 1
                open_sequence.add(conv_id, [(t["role"], t["text"]) for t in said])
        if open_sequence.conversations:
            yield open_sequence.row(number)

    return talks.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id") \
                .select("conv_id", "said").mapInPandas(run, SEQUENCE)


def conversation_digests(sequences: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """What the sequences say, read back from their tokens: per conversation
    conv_id, n_turns, turns_sha256 (role, line break, text and line break of
    each turn), loss_chars, loss_sha256 and formatted_chars."""
    folder = tokenizer_dir(tokenizers)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = encoding(folder)
        control = codec.n_vocab
        decode = lambda ids: codec.decode_bytes([int(i) for i in ids]).decode("utf-8", "surrogatepass")
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, loss, said, digests = list(row.ids), row.loss, [], {}
                for turn in row.turns:
                    start, end = turn["start"], turn["end"]
                    middle = ids.index(control + 1, start)
                    role, text = decode(ids[start + 1:middle]), decode(ids[middle + 1:end - 1])
                    learned = decode([i for i, m in zip(ids[start:end], loss[start:end]) if m])
                    said.append((unescape(role), unescape(text), unescape(learned),
                                 len(HEADER) + len(role) + len(BODY) + len(text) + len(END)))
                for last in {talk["last"] for talk in row.conversations}:
                    path, at = [], last
                    while at >= 0:
                        path.append(said[at])
                        at = row.turns[at]["parent"]
                    path.reverse()
                    sha = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
                    learned = "".join(p[2] for p in path)
                    digests[last] = (len(path), sha("".join(f"{p[0]}\n{p[1]}\n" for p in path)), len(learned),
                                     sha(learned), sum(p[3] for p in path))
                yield pd.DataFrame([(talk["conv_id"], *digests[talk["last"]]) for talk in row.conversations],
                                   columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                            "formatted_chars"])

    return sequences.mapInPandas(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
