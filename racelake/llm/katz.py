"""A word n-gram language model with Katz backoff.

The model has a table of counts per order, keyed by a word's past (the words
before it) and the word.  Good-Turing estimates take something off counts up
to ``GOOD_TURING``.  What is taken off after a past goes to the words that
never followed it, in proportion to their chance after the next shorter past;
the backoff weights make the chances after each past add up to 1.

Single words have chance (count + 1) / (tokens + words + 1); the last share is
for all unknown words.

Texts stay together in blocks of bounded size.  For each order, a
block sends its different n-grams, packed, to the partitions of the count
table, and gets back what it needs to score its own tokens.  So tokens never
cross the network one by one.  An n-gram is known by a number that the count
table gives it; the next order uses it as a past.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from racelake.llm.common import shuffles_removed
from racelake.session import work_dir

GOOD_TURING = 5
BLOCK_TOKENS = 1_000_000
BYTES_AT_ONCE = 4 << 20
MOST_BUCKETS = 100_000  # Spark's own limit, unless a session raises it
START, END = -1, 2
STEP = np.uint64(0x9E3779B97F4A7C15)
NONE = np.empty(0, np.int64)

BLOCKS = ("block long, doc_id array<long>, learn array<boolean>, size array<long>, known array<long>, base array<double>, "
          "word binary, word_id binary, sent binary, gram_id binary, gram_n binary, gram_p binary")
ASKED = "bucket long, block long, past binary, word binary, n binary, lower_n binary, lower_all binary, split binary"
COUNTED = ("bucket long, block long, n binary, id binary, seen binary, few binary, "
           "totals array<long>, split_past array<long>, split_seen array<long>, split_few array<long>")
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _table(rows: list[dict], ddl: str) -> pa.Table:
    kinds = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary()}
    kinds |= {f"array<{k}>": pa.list_(v) for k, v in kinds.items()}
    return pa.Table.from_pylist(rows, pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ddl.split(", "))]))


def pack(a: np.ndarray) -> bytes:
    """Numbers of 8 bytes, cut to as few as hold them all, compressed: first the lowest byte of each, then the next."""
    a = a.view(np.int64)
    low, high = (int(a.min()), int(a.max())) if len(a) else (0, 0)
    width = next(w for w in (1, 2, 4, 8) if -1 << 8 * w - 1 <= low and high < 1 << 8 * w - 1)
    return bytes([width]) + zstandard.compress(np.ascontiguousarray(a.astype(f"<i{width}").view(np.uint8).reshape(-1, width).T), 1)


def unpack(b: bytes) -> np.ndarray:
    *lower, top = np.frombuffer(zstandard.decompress(memoryview(b)[1:]), np.uint8).reshape(b[0], -1)
    a = top.view(np.int8).astype(np.int64)
    for byte in reversed(lower):
        a <<= 8
        a |= byte
    return a


def pack_steps(a: np.ndarray) -> bytes:
    """Like ``pack``, for numbers that mostly ascend."""
    return pack(np.diff(a, prepend=0))


def unpack_steps(b: bytes) -> np.ndarray:
    return np.cumsum(unpack(b))


def pack_chances(a: np.ndarray) -> bytes:
    """Like ``pack``, for chances: many are equal, so each different one is kept once, the most frequent first."""
    values, code, times = np.unique(a, return_inverse=True, return_counts=True)
    often = np.argsort(-times, kind="stable")
    packed = pack(values[often])
    return len(packed).to_bytes(8, "little") + packed + pack(np.argsort(often)[code])


def unpack_chances(b: bytes) -> np.ndarray:
    end = 8 + int.from_bytes(b[:8], "little")
    return unpack(b[8:end]).view(np.float64)[unpack(b[end:])]


def order_by(*keys: np.ndarray) -> np.ndarray:
    """Like ``lexsort``; a key is sorted together with its places, which is faster, where both fit in 8 bytes."""
    order = np.arange(len(keys[0]))
    bits = len(order).bit_length()
    for key in keys:
        key = key[order]
        if len(key) and -1 <= key.min() and key.max() < (1 << 63 - bits) - 1:
            order = order[np.sort(key + 1 << bits | np.arange(len(key))) & (1 << bits) - 1]
        else:
            order = order[np.argsort(key, kind="stable")]
    return order


def _changes(a: np.ndarray) -> np.ndarray:
    return np.append(True, a[1:] != a[:-1])[:len(a)]


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and the place of each key among them."""
    order = order_by(keys)
    ascending, at = keys[order], np.empty(len(keys), np.int64)
    new = _changes(ascending)
    at[order] = np.cumsum(new) - 1
    return ascending[new], at


def discounts(n: list[int]) -> np.ndarray:
    """The share of each count 1 .. GOOD_TURING that is kept; ``n[r - 1]`` n-grams occur r times.

    Where too few n-grams are there for a Good-Turing estimate, half a count is taken off.
    """
    k, kept = GOOD_TURING, []
    common = (k + 1) * n[k] / max(1, n[0])
    for r in range(1, k + 1):
        d = ((r + 1) * n[r] / (r * max(1, n[r - 1])) - common) / (1 - common) if common < 1 else 0.0
        kept.append(d if 0 < d < 1 else (r - 0.5) / r)
    return np.array(kept)


def _kept(totals: np.ndarray) -> np.ndarray:
    """The share that is kept of the counts 0, 1, .. GOOD_TURING, and of all above."""
    return np.concatenate([[0], discounts(totals[2:].tolist()), [1]])


@dataclass
class Counts:
    """What all blocks share: the count table's partitions, learned texts, and sums over the table of one order.

    Chances by the next shorter past are added up as whole numbers of 1 / ``unit``; for pairs of words that is exact.
    ``lower_kept`` is the share of each count that the next lower order keeps.
    ``totals``: occurrences, n-grams, and n-grams that occur 1, 2, .. GOOD_TURING + 1 times.  The split pasts are those
    that several partitions hold; at most one for each ``block`` tokens of the corpus.
    """

    order: int
    block: int
    buckets: int
    texts: int
    unit: int
    last: bool
    lower_kept: np.ndarray | None = None
    totals: np.ndarray | None = None
    split_past: np.ndarray | None = None
    split_seen: np.ndarray | None = None
    split_few: np.ndarray | None = None


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, one after another, and how many each text has."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string()).fill_null("")))
    words = lists.flatten()
    # White space at either end of a text leaves an empty word there.
    filled = pc.greater(pc.binary_length(words), 0)
    through = np.append(0, np.cumsum(filled.to_numpy(zero_copy_only=False)))
    return words.filter(filled), np.diff(through[lists.offsets.to_numpy() - lists.offsets[0].as_py()])


def _read(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Blocks of whole texts.  ``word`` has a place in ``word_id``, a list of hashes, for each token."""
    made, docs, parts, tokens = TaskContext.get().partitionId() << 32, [], [], 0

    def block() -> pa.RecordBatch:
        ids, learn, size = zip(*docs)
        coded = pa.concat_arrays(parts).dictionary_encode()
        words, is_word = np.zeros(sum(size), np.int64), np.ones(sum(size), bool)
        is_word[np.cumsum(size) - 1] = False
        words[is_word] = coded.indices.to_numpy() + 1
        often = np.argsort(-np.bincount(words), kind="stable")
        hashes = np.frombuffer(b"".join(map(xxh64_digest, coded.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False))), ">i8").astype(np.int64)
        hashes = np.append(END, hashes)[often]
        return _table([{"block": made, "doc_id": ids, "learn": learn, "size": size, "word": pack(np.argsort(often)[words]),
                        "word_id": pack(hashes), "sent": pack(np.argsort(hashes.view(np.uint64)))}], BLOCKS).to_batches()[0]

    for b in batches:
        part = np.cumsum(pc.binary_length(b.column("text")).fill_null(0).to_numpy().astype(np.int64)) // BYTES_AT_ONCE
        for a, z in pairwise([*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), b.num_rows]):
            rows, start, end = b.slice(a, z - a), 0, 0
            words, sizes = _words(rows.column("text"))
            for doc_id, learn, n in zip(rows.column("doc_id").to_pylist(), rows.column("learn").to_pylist(), sizes.tolist()):
                docs.append((doc_id, learn, n + 1))
                tokens, end = tokens + n + 1, end + n
                if tokens >= most:
                    parts.append(words.slice(start, end - start))
                    yield block()
                    made, tokens, start, docs, parts = made + 1, 0, end, [], []
            parts.append(words.slice(start))
    if docs:
        yield block()


class Block:
    """The tokens of a block, its different n-grams of one order, and how they are spread over the count table.

    ``sent`` has the n-grams in the order of the table's partitions.  Words go by ranges of their hashes, so their
    order stays known when the hashes are left behind.
    """

    def __init__(self, row: dict, counts: Counts):
        self.size = np.array(row["size"])
        self.starts = np.cumsum(self.size) - self.size
        self.word = unpack(row["word"])
        if counts.order == 1:
            self.at, self.sent = self.word, unpack(row["sent"])
            self.past_id = self.lower = self.lower_n = self.split = np.zeros(len(self.sent), np.int64)
            if row["word_id"]:
                self.gram_word = unpack(row["word_id"])
                self.bucket = ((self.gram_word.view(np.uint64) >> np.uint64(32)) * np.uint64(counts.buckets) >> np.uint64(32)).astype(np.int64)
            return
        word_id, self.at = unpack(row["word_id"]), self.word
        for _ in range(1, counts.order):
            gram, past = self.at, np.append(0, self.at[:-1] + 1)
            past[self.starts] = 0
            key, self.at = numbered(past * len(word_id) + self.word)
        past, words = np.divmod(key, len(word_id))
        self.past_id = np.append(START, unpack(row["gram_id"]) if row["gram_id"] else word_id)[past]
        gram_n = unpack(row["gram_n"])
        self.past_n = np.append(counts.texts, gram_n)[past]
        self.lower, self.lower_n = np.empty(len(key)), np.empty(len(key), np.int64)
        self.lower[self.at], self.lower_n[self.at] = unpack_chances(row["gram_p"])[gram], gram_n[gram]
        self.gram_word = word_id[words]
        parts = 1 + self.past_n // counts.block
        past, words = ((x.view(np.uint64) * STEP >> np.uint64(32)).astype(np.int64) for x in (self.past_id, self.gram_word))
        self.bucket, self.split = (past + words % parts) % counts.buckets, (parts > 1).astype(np.int64)
        # After a past that was never learned, a word keeps its chance after the shorter past: nothing to ask.
        asked = np.flatnonzero(self.past_n)
        # In the order of the count table, where new numbers ascend.
        keys = (self.past_id, self.bucket) if counts.last else (self.gram_word, self.past_id, self.bucket)
        self.sent = asked[order_by(*(key[asked] for key in keys))]


def _ask(batches: Iterator[pa.RecordBatch], counts: Counts) -> Iterator[pa.RecordBatch]:
    """The different n-grams of each block, with their counts in learned texts, by partition of the count table."""
    for row in (row for b in batches for i in range(b.num_rows) for row in b.slice(i, 1).to_pylist()):
        b = Block(row, counts)
        n = np.bincount(b.at, np.repeat(np.array(row["learn"]), b.size)).astype(np.int64)
        # A learned word's chance after the shorter past is a share of two counts, and these are shorter than the chance.
        lower_n, lower_all = np.where(n > 0, b.lower_n, 0), np.zeros(len(n), np.int64)
        if counts.order > 2:
            kept = counts.lower_kept[np.minimum(lower_n, GOOD_TURING + 1)] * lower_n
            lower_all = np.rint(kept / b.lower).astype(np.int64)
        edges = np.flatnonzero(np.diff(b.bucket[b.sent], prepend=-1))
        asked = [{"bucket": b.bucket[i[0]], "block": row["block"], "past": pack_steps(b.past_id[i]), "word": pack(b.gram_word[i]), "n": pack(n[i]),
                  "lower_n": pack(lower_n[i]), "lower_all": pack(lower_all[i]), "split": pack(b.split[i])} for i in np.split(b.sent, edges[1:]) if len(i)]
        yield from _table(asked, ASKED).to_batches()


def _count(table: pa.Table, counts: Counts) -> pa.Table:
    """One partition of the count table: an answer to each block, and a row of sums."""
    rows = table.to_pylist()
    word, n, split, chance = (np.concatenate([unpack(r[c]) for r in rows]) for c in ("word", "n", "split", "lower_n"))
    past = np.concatenate([unpack_steps(r["past"]) for r in rows])
    if counts.order > 2:
        lower_all = np.maximum(1, np.concatenate([unpack(r["lower_all"]) for r in rows]))
        chance = np.rint(counts.lower_kept[np.minimum(chance, GOOD_TURING + 1)] * chance / lower_all * counts.unit)
    else:
        chance = chance + 1
    order = order_by(word, past)
    new_past = _changes(past[order])
    new = new_past | _changes(word[order])
    gram = np.empty(len(past), np.int64)
    gram[order] = np.cumsum(new) - 1
    total = np.bincount(gram, n).astype(np.int64)
    lower = np.zeros(len(total))
    lower[gram[n > 0]] = chance[n > 0]
    group = np.cumsum(new_past)[new] - 1
    seen = np.bincount(group, lower * (total > 0)).astype(np.int64)
    few = np.stack([np.bincount(group, total == r) for r in range(1, GOOD_TURING + 1)], axis=1).astype(np.int64)
    ids = np.arange(len(total)) * counts.buckets + rows[0]["bucket"]
    if counts.order == 1:
        # Frequent words get small numbers, as each n-gram names its word.
        ids[np.argsort(-total, kind="stable")] = ids.copy()
    out, a = [], 0
    for r in rows:
        g = gram[a:(a := a + len(unpack(r["word"])))]
        runs = np.flatnonzero(_changes(group[g]))
        pasts = group[g[runs]]
        # Only words that never followed a past share what is left there.
        left = np.where(np.logical_or.reduceat(total[g] == 0, runs), seen[pasts], 0)
        out.append({"bucket": r["bucket"], "block": r["block"], "n": pack(total[g]), "id": None if counts.last else pack_steps(ids[g]),
                    "seen": pack(left), "few": pack(few[pasts].reshape(-1))})
    parted = np.unique(group[gram[split > 0]])
    often = np.bincount(np.minimum(total, GOOD_TURING + 2), minlength=GOOD_TURING + 2)[1:GOOD_TURING + 2]
    out.append({"bucket": rows[0]["bucket"], "totals": [total.sum(), (total > 0).sum(), *often], "split_past": past[order][new_past][parted],
                "split_seen": seen[parted], "split_few": few[parted].reshape(-1)})
    return _table(out, COUNTED)


def _add_up(counts: Counts, rows: list) -> Counts:
    """The sums of all partitions of the count table."""
    totals = np.sum([r["totals"] for r in rows], axis=0, dtype=np.int64) if rows else np.zeros(GOOD_TURING + 3, np.int64)
    past, at = np.unique(np.array([p for r in rows for p in r["split_past"]], np.int64), return_inverse=True)
    seen, few = np.zeros(len(past), np.int64), np.zeros((len(past), GOOD_TURING), np.int64)
    np.add.at(seen, at, np.array([x for r in rows for x in r["split_seen"]], np.int64))
    np.add.at(few, at, np.array([x for r in rows for x in r["split_few"]], np.int64).reshape(-1, GOOD_TURING))
    return replace(counts, totals=totals, split_past=past, split_seen=seen, split_few=few)


def _chances(b: Block, n: np.ndarray, answers: list[dict], counts: Counts) -> np.ndarray:
    """The chance of each n-gram's word after its past; ``n`` has the counts in the order sent."""
    past = b.past_id[b.sent]
    new = _changes(b.bucket[b.sent]) | _changes(past)
    runs, run = b.sent[new], np.cumsum(new) - 1
    seen = np.concatenate([NONE, *(unpack(r["seen"]) for r in answers)])
    few = np.concatenate([NONE, *(unpack(r["few"]) for r in answers)]).reshape(-1, GOOD_TURING)
    split = np.flatnonzero(b.split[runs])
    at = np.searchsorted(counts.split_past, b.past_id[runs[split]])
    seen[split], few[split] = counts.split_seen[at], counts.split_few[at]
    kept, all_ = _kept(counts.totals), b.past_n[runs]
    free = few @ (np.arange(1, GOOD_TURING + 1) * (1 - kept[1:-1]))
    all_, free = np.where(free > 0, all_, all_ + 1), np.where(free > 0, free, 1.0)
    left = free / all_ * counts.unit / (counts.unit - seen)
    return np.where(n > 0, kept[np.minimum(n, GOOD_TURING + 1)] * n / all_[run], left[run] * b.lower[b.sent])


def _take(blocks: pa.Table, answers: pa.Table, counts: Counts) -> pa.Table:
    """A block with its n-grams numbered, counted and scored; after the last order, the scores of its texts."""
    row, rows = blocks.to_pylist()[0], sorted(answers.to_pylist(), key=lambda r: r["bucket"])
    b = Block(row, counts)
    sent = np.concatenate([NONE, *(unpack(r["n"]) for r in rows)])
    n, ids, p = np.zeros(len(b.lower), np.int64), np.zeros(len(b.lower), np.int64), b.lower.astype(float)
    n[b.sent] = sent
    if not counts.last:
        ids[b.sent] = np.concatenate([NONE, *(unpack_steps(r["id"]) for r in rows)])
    if counts.order == 1:
        p = (n + 1) / float(counts.totals[0] + counts.totals[1] + 1)
        row |= {"word_id": pack(ids), "sent": None, "known": np.add.reduceat((n > 0)[b.at].astype(np.int64), b.starts),
                "base": np.add.reduceat(np.log10(p)[b.at], b.starts)}
    else:
        p[b.sent] = _chances(b, sent, rows, counts)
        row |= {"gram_id": pack(ids)}
    if not counts.last:
        return _table([row | {"gram_n": pack(n), "gram_p": pack_chances(p)}], BLOCKS)
    score = np.add.reduceat(np.log10(p)[b.at], b.starts)
    texts = zip(row["doc_id"], row["learn"], row["size"], row["known"], row["base"], score)
    names = [c.split()[0] for c in SCORES.split(", ")]
    return _table([dict(zip(names, (i, not learn, *rest))) for i, learn, *rest in texts], SCORES)


def _ask_for_counts(blocks: DataFrame, counts: Counts) -> DataFrame:
    return (blocks.mapInArrow(lambda it: _ask(it, counts), ASKED)
            .groupBy("bucket").applyInArrow(lambda asked: _count(asked, counts), COUNTED))


def _take_counts(blocks: DataFrame, answers: DataFrame, counts: Counts) -> DataFrame:
    if counts.order == 1:
        blocks = blocks.withColumn("word_id", F.lit(None).cast("binary"))
    return (blocks.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(lambda block, found: _take(block, found, counts), SCORES if counts.last else BLOCKS))


def _store(blocks: DataFrame, folder: str, buckets: int) -> DataFrame:
    """``blocks`` written in buckets, so that grouping them by block shuffles their answers alone."""
    spark, name = blocks.sparkSession, "blocks_" + uuid.uuid4().hex
    blocks.write.bucketBy(min(buckets, MOST_BUCKETS), "block").option("path", folder).saveAsTable(name)
    try:
        return spark.table(name)
    finally:
        # The files stay: only their entry in the catalog goes.
        spark.sql(f"DROP TABLE {name}")


def score_texts(docs: DataFrame, held_out: Column, order: int = 2, block: int = BLOCK_TOKENS) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score per row of ``docs``.

    ``docs`` needs doc_id and text; the model learns from rows where
    ``held_out`` is false.  ``order`` is the longest n-gram, at least 2.  A task
    holds about ``block`` tokens at once, or one longer text.  Texts are
    lower-cased in A-Z; tokens are the words and one end.  n_known counts
    tokens that were learned; base_score is the log10 chance by single words,
    score by the whole model.  Null and empty texts have the end alone.  Rows
    that repeat a doc_id and text score alike.  An empty table gives an empty
    result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (~held_out).alias("learn"), F.col("text").cast("binary").alias("text"))
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "language-model")
    rows.mapInArrow(lambda it: _read(it, block), BLOCKS).write.parquet(f"{folder}/0")
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/0")
    tokens, texts = blocks.select(F.explode(F.arrays_zip("size", "learn")).alias("d")).agg(
        F.coalesce(F.sum("d.size"), F.lit(0)), F.count_if("d.learn")).first()
    learned, unit, kept = 0, 1, None
    for k in range(1, order + 1):
        counts = Counts(k, block, 1 + tokens // block, texts, unit, k == order, kept)
        with shuffles_removed(spark):
            _ask_for_counts(blocks, counts).write.parquet(f"{folder}/answers-{k}")
        answers = spark.read.schema(COUNTED).parquet(f"{folder}/answers-{k}")
        counts = _add_up(counts, answers.filter("block IS NULL").select("totals", "split_past", "split_seen", "split_few").collect())
        learned, kept = learned or int(counts.totals[0]), _kept(counts.totals)
        unit = int(counts.totals[0] + counts.totals[1]) + 1 if k == 1 else 1 << 50
        blocks = _take_counts(blocks, answers.filter("block IS NOT NULL"), counts)
        if k < order:
            with shuffles_removed(spark):
                blocks = _store(blocks, f"{folder}/{k}", counts.buckets)
            # The blocks as they were and their answers are no longer needed; this frees their space.
            blocks.limit(0).write.mode("overwrite").parquet(f"{folder}/{k - 1}")
            answers.limit(0).write.mode("overwrite").parquet(f"{folder}/answers-{k}")
    return blocks.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(learned).cast("long").alias("train_tokens"), "base_score", "score")
