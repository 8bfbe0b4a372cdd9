"""Token ids of a byte-level BPE vocabulary, as packed 32-bit numbers."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.json"
BYTES_AT_ONCE = 16 << 20


def vocabulary_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_of() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Encodes many texts at once.

    No token of this vocabulary spans a space between two other characters,
    except that it may begin with it.  So texts can be cut before such spaces
    and each different word encoded once.  Texts in which a space follows white
    space and is followed by more, or ends the text, are encoded whole, as are
    those with a control token.
    """

    space = r"[\s\x0B\x1C-\x1F\x85\p{Z}]"
    whole = rf"{space} (?:{space}|\z)|<\|"

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            d = json.load(f)
        byte_of = _byte_of()
        special = {t["content"]: t["id"] for t in d["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in d["model"]["vocab"].items() if t not in special}
        self.size = len(d["model"]["vocab"])
        self.length = np.zeros(self.size, np.int64)
        self.length[list(ranks.values())] = [len(t) for t in ranks]
        self.bpe = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def _words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, each with a space before it, and where each word's ids end."""
        if pc.any(pc.match_substring_regex(words, rf"^{self.space}|^$|{self.space}\z")).as_py():
            each = [self.bpe.encode_ordinary(" " + w) for w in words.to_pylist()]
            return np.array([i for x in each for i in x], "<u4"), np.cumsum([len(x) for x in each])
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")
        ids = self.bpe.encode_to_numpy(" " + joined[0].as_py(), disallowed_special=())
        ends = np.cumsum(pc.binary_length(words).to_numpy() + 1)
        return ids, np.searchsorted(np.cumsum(self.length[ids]), ends) + 1

    def _cut(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        lists = pc.split_pattern(texts, " ")
        edges = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
        words = lists.flatten().dictionary_encode()
        ids, ends = self._words(words.dictionary)
        code = words.indices.to_numpy()
        n = np.diff(ends, prepend=0)[code]
        through = np.cumsum(n)
        at = np.arange(through[-1], dtype=np.int32) + np.repeat((ends[code] - through).astype(np.int32), n)
        every = ids[at]
        for i, a, z in zip(code[edges[:-1]].tolist(), through[edges[:-1]].tolist(), through[edges[1:] - 1].tolist()):
            first = self.bpe.encode_ordinary(words.dictionary[i].as_py())
            yield np.concatenate([np.array(first, "<u4"), every[a:z]])

    def encode(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        """The ids of each text as little-endian unsigned 32-bit numbers; null counts as empty."""
        texts = pc.fill_null(texts, "")
        size = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // BYTES_AT_ONCE
        for a, z in pairwise([*np.flatnonzero(np.diff(size, prepend=-1)).tolist(), len(texts)]):
            part = texts.slice(a, z - a)
            whole = pc.match_substring_regex(part, self.whole)
            cut = part.filter(pc.invert(whole))
            rest = self._cut(cut) if len(cut) else iter(())
            for text, alone in zip(part, whole.to_pylist()):
                yield np.array(self.bpe.encode(text.as_py(), allowed_special="all"), "<u4") if alone else next(rest)


@cache
def encoder(path: str) -> Encoder:
    """One encoder per Python worker."""
    return Encoder(path)
