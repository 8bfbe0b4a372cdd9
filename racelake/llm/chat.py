"""Format conversations for training, with a mask of what is to be learned.

A conversation is rendered as one text in which control strings mark each
turn's role, text and end.  The text is encoded once, with the place of every
token.  Token places and the places of the learned turns are both sorted, so
a binary search finds the tokens of each turn.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from racelake.llm.tokens import vocabulary_path

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
CONTROL = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    """``text`` without ``<|``: every ``<``, backslashes, ``|`` gets one backslash more."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


@cache
def chat_tokenizer(path: str) -> Tokenizer:
    """The vocabulary with the control strings as tokens of their own, one per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    t = Tokenizer.from_file(path)
    t.add_special_tokens([AddedToken(s, normalized=False, special=True) for s in (ROLE, TEXT, END)])
    return t


def render(turns: Sequence[tuple[str | None, str | None]], learned: str) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and where the texts of the ``learned`` role stand in it."""
    parts, places, at = [], [], 0
    for role, text in turns:
        head, body = f"{ROLE}{escape(role or '')}{TEXT}", escape(text or "")
        if role == learned and body:
            places.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), places


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text: role and text."""
    return [(unescape(r), unescape(t)) for r, t in CONTROL.findall(formatted)]


def _format(batches: Iterator[pa.RecordBatch], path: str, learned: str) -> Iterator[pa.RecordBatch]:
    tokenizer = chat_tokenizer(path)
    for b in batches:
        for conv_id, turns in zip(b.column("conv_id"), b.column("turns")):
            text, places = render([(x["role"].as_py(), x["text"].as_py()) for x in turns], learned)
            encoded = tokenizer.encode(text, add_special_tokens=False)
            starts, ends = np.array(encoded.offsets, np.int64).reshape(-1, 2).T
            mask = np.zeros(len(starts), bool)
            for a, z in places:
                mask[np.searchsorted(ends, a, side="right"):np.searchsorted(starts, z, side="left")] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv_id.as_py()], pa.int64()), pa.array([text], pa.string()),
                 *(pa.array([v], pa.list_(pa.int32())) for v in (encoded.ids, starts, ends)),
                 pa.array([mask], pa.list_(pa.bool_()))], ["conv_id", "formatted", "ids", "starts", "ends", "learned"])


FORMATTED = "conv_id long, formatted string, ids array<int>, starts array<int>, ends array<int>, learned array<boolean>"


def format_conversations(turns: DataFrame, learned: str = "assistant", vocabulary: str | None = None) -> DataFrame:
    """One row per conversation: conv_id, formatted, ids, starts, ends, learned.

    ``turns`` needs conv_id, turn, role and text.  starts and ends place each
    token in the formatted text, in characters; learned marks the tokens of the
    ``learned`` role's texts.  Turns are in order of turn, null first; equal
    ones in order of role and text, repeated rows included.  Null roles and
    texts count as empty.  Control strings inside texts are escaped and come
    back in ``parse``.  Rows without conv_id form one conversation.  An empty
    table gives an empty result.  A conversation is one text, so it must fit
    into one task.
    """
    path = vocabulary_path(vocabulary)
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return whole.mapInArrow(lambda it: _format(it, path, learned), FORMATTED)


def learned_text(formatted: str, starts: Sequence[int], ends: Sequence[int], learned: Sequence[bool]) -> str:
    """What the mask covers, in order and without escapes; characters cut into several tokens count once."""
    mask = np.asarray(learned, bool)
    a, z = np.asarray(starts)[mask], np.asarray(ends)[mask]
    if not len(a):
        return ""
    first = np.concatenate(([True], a[1:] > np.maximum.accumulate(z)[:-1]))
    at = np.flatnonzero(first)
    return "".join(unescape(formatted[x:y]) for x, y in zip(a[at].tolist(), np.maximum.reduceat(z, at).tolist()))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for b in batches:
        rows = []
        for r in b.to_pylist():
            turns, loss = parse(r["formatted"]), learned_text(r["formatted"], r["starts"], r["ends"], r["learned"])
            rows.append((r["conv_id"], len(turns), sha("".join(f"{x}\n{t}\n" for x, t in turns)), len(loss), sha(loss),
                         len(r["formatted"])))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)] if rows else [], DIGEST_NAMES if rows else [])


DIGEST_NAMES = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: turns and learned texts, as counts and digests."""
    return formatted.drop("ids").mapInArrow(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
