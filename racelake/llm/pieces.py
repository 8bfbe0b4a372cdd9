"""SentencePiece tokens that know which bytes of the text they come from.

A model may change a text before it cuts it: its compiled character map
replaces the longest known prefix again and again, and spaces become a
visible mark.  Here every byte of the changed text remembers the bytes it
was made from.  So each piece can be traced back to a span of the original.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece as spm
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOCABULARY = "piece_bpe_32k.model"
MARK = "▁"
# Appended to a model, these bytes switch off all that it does to a text before cutting it.
UNCHANGED = bytes([0x1A, 8, 0x12, 0, 0x18, 0, 0x20, 0, 0x28, 0])
TOKENS_AT_ONCE = 1 << 18
CHARS_AT_ONCE = 1 << 20
WORDS_IN_LINE = 500


def model_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class Normaliser:
    """A text as the model sees it, with the source of every unit.

    A unit is a byte of the changed text, or a space, whose mark takes three.
    """

    def __init__(self, model: bytes):
        library = spm.SentencePieceNormalizer(model_proto=model)
        self.prefix = library.normalize("a") == MARK + "a"
        self.collapse = library.normalize("a  b").count(MARK) == self.prefix + 1
        try:
            self.map = dict(library.Decompile())
        except RuntimeError:  # how the library says that the model has no map
            self.map = {}
        self.longest: dict[str, int] = {}
        for key in self.map:
            self.longest[key[0]] = max(len(key), self.longest.get(key[0], 0))
        self.known = re.compile(f"[{re.escape(''.join(self.longest))}]") if self.map else None

    def _mapped(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The text after the character map; where the source of each of its bytes starts and ends."""
        if not self.map:
            at = np.arange(len(text.encode()) + 1, dtype=np.int32)
            return text, at[:-1], at[1:]
        parts, starts, ends, done, place = [], [], [], 0, 0

        def keep(part: str) -> int:
            n = len(part.encode())
            parts.append(part)
            starts.append(np.arange(place, place + n, dtype=np.int32))
            ends.append(starts[-1] + 1)
            return place + n

        for found in self.known.finditer(text):
            i = found.start()
            if i < done:
                continue
            for n in range(self.longest[text[i]], 0, -1):
                new = self.map.get(text[i:i + n])
                if new is not None and i + n <= len(text):
                    place = keep(text[done:i])
                    size, done = len(text[i:i + n].encode()), i + n
                    parts.append(new)
                    starts.append(np.full(len(new.encode()), place, np.int32))
                    ends.append(starts[-1] + size)
                    place += size
                    break
        keep(text[done:])
        return "".join(parts), np.concatenate(starts), np.concatenate(ends)

    def __call__(self, text: str) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
        """The changed text; for each unit where it ends there, and where its source starts and ends."""
        new, starts, ends = self._mapped(text)
        if self.collapse:
            new = new.rstrip(" " + MARK)
        data = np.frombuffer(new.encode(), np.uint8)
        space = data == 32
        starts, ends = starts[:len(data)], ends[:len(data)]
        if self.collapse:
            kept = ~space | ~np.concatenate(([True], space[:-1]))
            new, space, starts, ends = re.sub(" +", " ", new).lstrip(" "), space[kept], starts[kept], ends[kept]
        width = np.where(space, np.int32(len(MARK.encode())), np.int32(1))
        new = new.replace(" ", MARK)
        if self.prefix and new:
            new = MARK + new
            width, starts, ends = (np.concatenate((x[:1], y)) for x, y in ((np.array([3], np.int32), width), (starts, starts), (starts, ends)))
        return new, np.cumsum(width, dtype=np.int32), starts, ends


class PieceEncoder:
    """Ids and source spans of texts under one model, whose vocabulary must not hold symbols defined by a user."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            model = f.read()
        self.normalise = Normaliser(model)
        self.library = spm.SentencePieceProcessor(model_proto=model + UNCHANGED)
        self.decode = spm.SentencePieceProcessor(model_proto=model).decode
        self.end, self.unknown = self.library.eos_id(), self.library.unk_id()
        pieces = [self.library.id_to_piece(i) for i in range(self.library.vocab_size())]
        self.size = np.array([1 if self.library.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])
        self.words = any(map(self.library.is_byte, range(len(pieces)))) and not any(MARK in p.lstrip(MARK) for p in pieces)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, each with a mark before it, and where each word's ids end; no ids for an empty word."""
        there = [w for w in words if w]
        lines = [MARK + MARK.join(there[i:i + WORDS_IN_LINE]) for i in range(0, len(there), WORDS_IN_LINE)]
        ids = np.array([i for line in self.library.encode(lines, num_threads=1) for i in line], np.int64)
        reach = np.cumsum([len((MARK + w).encode()) if w else 0 for w in words])
        return ids, np.searchsorted(np.cumsum(self.size[ids]), reach, side="right")

    def _ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of changed texts.

        No piece reaches over the start of a word, so each different word is
        cut once.  Texts with other marks than single ones before words are cut whole.
        """
        texts = pa.array(texts, pa.string())
        plain = pc.invert(pc.match_substring_regex(texts, f"^$|^[^{MARK}]|{MARK}{MARK}|{MARK}$"))
        lists = pc.split_pattern(texts.filter(plain), MARK)
        words = lists.flatten().dictionary_encode()
        ids, ends = self._words(words.dictionary.to_pylist())
        code = words.indices.to_numpy()
        n = np.diff(ends, prepend=0)[code]
        through = np.concatenate(([0], np.cumsum(n)))
        every = ids[np.arange(through[-1]) + np.repeat(ends[code] - through[1:], n)]
        spans = pairwise(through[lists.offsets.to_numpy()].tolist())
        for text, cut in zip(texts, plain.to_pylist()):
            yield every[slice(*next(spans))] if cut else np.array(self.library.encode(text.as_py()), np.int64)

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The ids of each text, and where the source of each starts and ends, in bytes.  The last id marks the end."""
        size = np.cumsum([len(t) for t in texts]) // CHARS_AT_ONCE
        for a, z in pairwise([*np.flatnonzero(np.diff(size, prepend=-1)).tolist(), len(texts)]):
            changed = [self.normalise(t) for t in texts[a:z]]
            new = [c[0] for c in changed]
            cut = self._ids(new) if self.words else (np.array(self.library.encode(t), np.int64) for t in new)
            for text, ids, (seen, unit_ends, starts, ends) in zip(texts[a:z], cut, changed):
                width = self.size[ids]
                if (ids == self.unknown).any():
                    width = np.array([len(p.encode()) for p in self.library.encode(seen, out_type=str)])
                to, length = np.cumsum(width), len(text.encode())
                first, last = (np.searchsorted(unit_ends, x, side="right") for x in (to - width, to - 1))
                yield tuple(np.append(x, y).astype(np.int32)
                            for x, y in ((ids, self.end), (starts[first], length), (ends[last], length)))


@cache
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker."""
    return PieceEncoder(path)


ENCODED = "doc_id long, ids array<int>, starts array<int>, ends array<int>"


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    edges = pa.array(np.cumsum([0, *(len(r[1]) for r in rows)]), pa.int32())
    lists = [pa.ListArray.from_arrays(edges, pa.array(np.concatenate([r[i] for r in rows]), pa.int32())) for i in (1, 2, 3)]
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), *lists], ["doc_id", "ids", "starts", "ends"])


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encoder = piece_encoder(path)
    for b in batches:
        rows, tokens = [], 0
        for doc_id, encoded in zip(b["doc_id"].to_pylist(), encoder.encode([t or "" for t in b["text"].to_pylist()])):
            rows.append((doc_id, *encoded))
            tokens += len(rows[-1][1])
            if tokens >= TOKENS_AT_ONCE:
                yield _batch(rows)
                rows, tokens = [], 0
        if rows:
            yield _batch(rows)


def encode_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, ids, starts and ends: the tokens of each text and the bytes of it that each stands for.

    ``docs`` needs doc_id and text.  The ids are those of the sentencepiece
    library, with the model's end id after them.  A token that comes from no
    byte, such as a mark put before the text, has an empty span.  Null texts
    count as empty; they and empty ones give the end id only.  Repeated rows
    and null ids are kept.  An empty table gives an empty result.  A text must
    fit into memory about thirty times.
    """
    path = model_path(model)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda it: _encode(it, path), ENCODED)


def decode_pieces(ids: str | Column, model: str | None = None) -> Column:
    """The text that a list of ids stands for; null for null."""
    path = model_path(model)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        text = piece_encoder(path).decode
        return pa.array([None if x is None else text(x) for x in (row.as_py() for row in lists)], pa.string())

    return decode(ids)
