"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

RANKS_FILE = "byte_bpe_50k.tiktoken"
WHOLE_FILE = "byte_bpe_50k.json"  # the same vocabulary for the slower library
END_OF_TEXT = "<|endoftext|>"
# How the vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 100_000
# The fast library gives up on white space of about a million characters.
GAP = 10_000
LONG_GAP = re.compile(rf"\s{{{GAP}}}")


def tokenizer_dir(path: str | None) -> str:
    """The folder of vocabulary files: ``path``, or TOKENIZER_DIR if unset."""
    return path or os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=4)
def encoding(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(maxsize=4)
def patient_tokenizer(folder: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(folder, WHOLE_FILE))


def has_long_gap(text: str) -> bool:
    return len(text) >= GAP and LONG_GAP.search(text) is not None


def token_ids(folder: str, text: str, special: bool = False) -> list[int]:
    """The ids of any text.  With ``special`` the end-of-text mark is one id."""
    if has_long_gap(text) and (special or END_OF_TEXT not in text):
        return patient_tokenizer(folder).encode(text, add_special_tokens=False).ids
    return encoding(folder).encode(text, allowed_special="all") if special else encoding(folder).encode_ordinary(text)


def token_bytes(folder: str, text: str) -> bytes:
    """The ids of any text as little-endian 32-bit numbers, encoded in one go.
    The end-of-text mark is one id."""
    if has_long_gap(text):
        ids = np.array(token_ids(folder, text, special=True))
    else:
        ids = encoding(folder).encode_to_numpy(text, allowed_special="all")
    return ids.astype("<u4", copy=False).tobytes()


class WordTokens(dict):
    """Little-endian 32-bit ids of words that follow a space, kept as bytes.

    This pays for texts that share a small vocabulary.  Where many words are
    new, ``token_bytes`` takes about half the time.

    When the cache is full it starts anew, but words that are met again are
    taken over from the last one, so frequent words are encoded once.
    """

    def __init__(self, folder: str):
        super().__init__()
        self.folder, self.last = folder, {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.last = dict(self)
            self.clear()
        ids = self[word] = self.last.get(word) or self.ids(" " + word)
        return ids

    def ids(self, text: str) -> bytes:
        return token_bytes(self.folder, text)

    def text_ids(self, text: str) -> bytes:
        """The ids of a whole text.

        The split pattern starts a new piece at every single space, so a text
        may be cut there.  Where other white space follows a space, the pieces
        depend on their neighbours, and the text is encoded in one go.
        """
        first, *words = text.split(" ")
        if any(not w or w[0].isspace() for w in words) or END_OF_TEXT in text:
            return self.ids(text)
        return self.ids(first) + b"".join(map(self.__getitem__, words))
