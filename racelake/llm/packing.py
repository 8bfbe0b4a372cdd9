"""Pack documents into training sequences of one length.

A document is its token ids and an end id.  Full windows are cut off its
front.  What is left of it waits in a shard of an inverted index, scored by
BM25.  All documents are first sorted by the rarest terms that they share with
others, so those that are alike wait in the same shard wherever they were stored.  A waiting document seeds a window; the waiting documents most like it
fill the rest.  The last of them is cut where the window ends and seeds the
next one, so no window but the last of a partition needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.llm.common import stored
from racelake.llm.tokens import encoder, vocabulary_path

SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
K1, B = 1.2, 0.75
UNSHARED = (1 << 16) - 1
Piece = tuple[int | None, int, np.ndarray, int]  # doc_id, start, ids, tokens of the document


def _encode(batches: Iterator[pa.RecordBatch], path: str, end: int, kind: str) -> Iterator[pa.RecordBatch]:
    """Each document's ids with the end id, as binary numbers of ``kind``."""
    for b in batches:
        ids = [np.append(x, np.uint32(end)).astype(kind).tobytes() for x in encoder(path).encode(b.column("text"))]
        yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])


def _documents(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[tuple[int | None, np.ndarray]]:
    for b in batches:
        for doc_id, ids in zip(b.column("doc_id").to_pylist(), b.column("ids")):
            yield doc_id, np.frombuffer(ids.as_buffer(), kind)


def _count(batches: Iterator[pa.RecordBatch], kind: str, window: int, size: int) -> Iterator[pa.RecordBatch]:
    """How many waiting ends of documents hold each id; at -1 their number and at -2 their length."""
    holds, last, n, length = np.zeros(size, np.int64), np.zeros(size, np.int64), 0, 0
    for _, ids in _documents(batches, kind):
        rest = ids[len(ids) // window * window:]
        # Each id counts where it stands last.
        place = np.arange(len(rest))
        last[rest] = place
        holds[rest[last[rest] == place]] += 1
        n, length = n + 1, length + len(rest)
    terms = np.flatnonzero(holds)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(terms, [-1, -2])), pa.array(np.append(holds[terms], [n, length]))],
                                     ["term", "n"])


def _place(batches: Iterator[pa.RecordBatch], kind: str, window: int, rank: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents with a number by which those sort together whose waiting ends share their rarest terms."""
    for b in batches:
        ends = [ids[(len(ids) - 1) // window * window:] for _, ids in _documents([b], kind)]
        if not ends:
            continue
        n = np.fromiter(map(len, ends), np.int64, len(ends))
        ranks, near = rank[np.concatenate(ends)], np.zeros(len(ends), np.uint64)
        for _ in range(4):
            rarest = np.minimum.reduceat(ranks, np.cumsum(n) - n)
            near = near << np.uint64(16) | rarest
            ranks[ranks == np.repeat(rarest, n)] = UNSHARED
        near = (near ^ np.uint64(1 << 63)).view(np.int64)
        yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("ids"), pa.array(near)], ["doc_id", "ids", "near"])


def _rarity(holds: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """The rank of each term that several documents hold, but not most of them; the rarest has 0."""
    rank = np.full(len(holds), UNSHARED, np.uint16)
    shared = np.flatnonzero((holds > 1) & (idf > 0))
    rank[shared[np.argsort(holds[shared], kind="stable")]] = np.minimum(np.arange(len(shared)), UNSHARED)
    return rank


class Shard:
    """An inverted index over waiting documents with their BM25 weights."""

    def __init__(self, pieces: list[Piece], idf: np.ndarray, mean_length: float):
        length = np.fromiter((len(ids) for _, _, ids, _ in pieces), np.int64, len(pieces))
        ids = np.concatenate([ids for _, _, ids, _ in pieces])
        keys, n = np.unique(np.repeat(np.arange(len(pieces)), length) * len(idf) + ids, return_counts=True)
        owner, terms = np.divmod(keys, len(idf))
        telling = idf[terms] > 0
        owner, terms, n = owner[telling], terms[telling], n[telling]
        weights = idf[terms] * n * (K1 + 1) / (n + K1 * (1 - B + B * length[owner] / mean_length))
        self.terms = np.split(terms, np.searchsorted(owner, np.arange(1, len(pieces))))
        order = np.argsort(terms, kind="stable")
        self.owner, self.weights = owner[order], weights[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(idf) + 1))
        self.unused, self.indexed = np.ones(len(pieces), bool), len(pieces)

    def _forget_used(self) -> None:
        """Leaves only unused documents in the index."""
        kept = self.unused[self.owner]
        self.starts = np.append(0, np.cumsum(kept))[self.starts]
        self.owner, self.weights = self.owner[kept], self.weights[kept]

    def neighbours(self, i: int) -> Iterator[int]:
        """Unused documents, most like document ``i`` first; those without a common term last."""
        waiting = np.flatnonzero(self.unused)
        if len(waiting) < 0.7 * self.indexed:
            self._forget_used()
            self.indexed = len(waiting)
        a, b = self.starts[self.terms[i]], self.starts[self.terms[i] + 1]
        n = b - a
        through = np.cumsum(n)
        at = np.arange(n.sum()) + np.repeat(a - through + n, n)
        scores = np.bincount(self.owner[at], self.weights[at], minlength=len(self.unused))
        yield from waiting[np.argsort(-scores[waiting], kind="stable")].tolist()


def _fill(pieces: list[Piece], window: int, idf: np.ndarray, mean_length: float) -> Iterator[list[Piece]]:
    """Full windows, and last the pieces that fill no window."""
    shard, seed, held = Shard(pieces, idf, mean_length), 0, None
    while True:
        if held is None:
            waiting = np.flatnonzero(shard.unused)
            if not len(waiting):
                yield []
                return
            seed = int(waiting[0])
            held, shard.unused[seed] = pieces[seed], False
        filled, room = [held], window - len(held[2])
        for i in shard.neighbours(seed):
            if room == 0:
                break
            doc_id, start, ids, total = pieces[i]
            shard.unused[i], seed = False, i
            filled.append((doc_id, start, ids[:room], total))
            held = (doc_id, start + room, ids[room:], total) if len(ids) > room else None
            room -= len(filled[-1][2])
        else:
            if room:
                yield filled
                return
        if len(filled) == 1:
            held = None
        yield filled


def _pack(batches: Iterator[pa.RecordBatch], kind: str, window: int, shard_size: int,
          idf: np.ndarray, mean_length: float) -> Iterator[pa.RecordBatch]:
    sequence = TaskContext.get().partitionId() << 33
    waiting: list[Piece] = []
    rows: list[tuple] = []
    held = 0

    def add(pieces: list[Piece]) -> None:
        nonlocal sequence, held
        offset = 0
        for doc_id, start, ids, total in pieces:
            rows.append((doc_id, start, ids.astype("<u4").tobytes(), total, sequence, offset))
            offset += len(ids)
        sequence, held = sequence + 1, held + offset

    def batch() -> pa.RecordBatch:
        nonlocal held
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        out = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                         ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])
        rows.clear()
        held = 0
        return out

    for doc_id, ids in _documents(batches, kind):
        full = len(ids) // window * window
        for start in range(0, full, window):
            add([(doc_id, start, ids[start:start + window], len(ids))])
        if full < len(ids):
            waiting.append((doc_id, full, ids[full:], len(ids)))
        if len(waiting) >= shard_size:
            *windows, waiting = _fill(waiting, window, idf, mean_length)
            for pieces in windows:
                add(pieces)
        if held > 1 << 20:
            yield batch()
    if waiting:
        for pieces in _fill(waiting, window, idf, mean_length):
            if pieces:
                add(pieces)
    if rows:
        yield batch()


def pack_documents(docs: DataFrame, window: int = 1024, end: int = 0, shard_size: int = 1024,
                   vocabulary: str | None = None) -> DataFrame:
    """One row per piece of a document: doc_id, start, ids, doc_tokens, sequence_id, offset.

    ``docs`` needs doc_id and text; ``vocabulary`` is the path of a byte-level
    BPE vocabulary, by default the 50k one in TOKENIZER_DIR.  ids holds the
    piece's token ids as little-endian unsigned 32-bit numbers; start counts
    the document's ids before it; offset is its place in the sequence.  A null
    or empty text is a document of the end id alone.  Rows that repeat a
    doc_id are packed one by one.  An empty table gives an empty result.

    Document frequencies and the mean length, which BM25 needs, cover all
    documents; they are as many numbers as the vocabulary has ids.  Neighbours
    come from the same shard of about ``shard_size`` waiting documents.  Shards
    are cut from all documents in the order of their four rarest shared terms;
    a document that is alike only in more common terms can be in another shard.
    """
    path = vocabulary_path(vocabulary)
    size = encoder(path).size
    kind = "<u2" if size <= 1 << 16 else "<u4"
    encoded = stored(docs.select("doc_id", "text").mapInArrow(
        lambda it: _encode(it, path, end, kind), "doc_id long, ids binary"))
    counts = (encoded.select("doc_id", "ids").mapInArrow(lambda it: _count(it, kind, window, size), "term long, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).toPandas())
    stats = dict(zip(counts["term"].tolist(), counts["n"].tolist()))
    n, length = stats.pop(-1, 0), stats.pop(-2, 0)
    holds = np.zeros(size)
    holds[list(stats)] = list(stats.values())
    idf = np.log((n - holds + 0.5) / (holds + 0.5)).astype(np.float32)
    mean = max(1.0, length / max(1, n))
    rank = _rarity(holds, idf)
    placed = (encoded.mapInArrow(lambda it: _place(it, kind, window, rank), "doc_id long, ids binary, near long")
              .withColumn("row", F.monotonically_increasing_id())
              .repartitionByRange("near", "row").sortWithinPartitions("near", "row").select("doc_id", "ids"))
    return placed.mapInArrow(lambda it: _pack(it, kind, window, shard_size, idf, mean), SCHEMA)
