"""Token spans, the hash tree and the prefix trie against plain versions, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece as spm
from pyspark.sql import functions as F

from racelake.llm import manifest, pieces, prefixes

# Made-up texts out of parts that models treat specially.
PARTS = [" ", "  ", "a", "the", "ﬁ", "①", "​", "À", "▁", "\n", "日本", "\x00", "é", "　", "</s>", "<s>", "😀", "x" * 70]
TEXTS = ["", " ", "▁", "​", *("".join(random.Random(i).choices(PARTS, k=1 + i % 40)) for i in range(400))]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, item string, tree string, size int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def with_map(folder: str, rule: str, **flags: bool) -> str:
    """The shared model with one of the library's own character maps."""
    spec = spm.SentencePieceNormalizer(rule_name=rule, escape_whitespaces=True, **flags).serialized_normalizer_spec()
    n, size = len(spec), b""
    while n > 127:
        size, n = size + bytes([n & 127 | 128]), n >> 7
    path = f"{folder}/{rule}.model"
    with open(pieces.model_path(), "rb") as old, open(path, "wb") as new:
        new.write(old.read() + b"\x1a" + size + bytes([n]) + spec)
    return path


@pytest.mark.parametrize("rule, prefix, collapse", [(None, True, False), ("nmt_nfkc", True, True), ("nfkc_cf", False, False), ("identity", True, True)])
def test_ids_are_the_librarys_and_spans_cover_the_text(scratch, rule, prefix, collapse):
    path = with_map(scratch, rule, add_dummy_prefix=prefix, remove_extra_whitespaces=collapse) if rule else pieces.model_path()
    library = spm.SentencePieceProcessor(model_file=path)
    for text, (ids, starts, ends) in zip(TEXTS, pieces.PieceEncoder(path).encode(TEXTS), strict=True):
        assert ids.tolist() == library.encode(text, add_eos=True)
        assert (starts <= ends).all() and (np.diff(starts) >= 0).all() and ends[-1] == len(text.encode())
        if rule is None:
            assert starts[0] == 0 and (starts[1:] == ends[:-1]).all()
            for piece, a, z in zip(library.id_to_piece(ids.tolist()), starts, ends):
                seen = text.encode()[a:z].decode(errors="replace").replace(" ", "▁")
                assert piece in (seen, "▁" + seen, "</s>") or piece.startswith("<0x") and z - a == 1


def test_a_replaced_character_keeps_its_place(scratch):
    path = with_map(scratch, "nmt_nfkc", add_dummy_prefix=True, remove_extra_whitespaces=True)
    text = "  a  ﬁne ①"
    (ids, starts, ends), = pieces.PieceEncoder(path).encode([text])
    words = spm.SentencePieceProcessor(model_file=path).id_to_piece(ids.tolist())
    spans = {w: text.encode()[a:z].decode() for w, a, z in zip(words, starts, ends)}
    assert spans["▁fine"] == "  ﬁne" and spans["1"] == "①" and spans["▁a"] == "a"


def test_round_trip_of_a_table(spark):
    rows = [(i, t, *[None] * 6) for i, t in enumerate(TEXTS)] + [(0, "twice"), (0, "twice"), (None, None), (7, "word " * 300_000)]
    df = spark.createDataFrame([(*r, *[None] * (8 - len(r))) for r in rows], DOCS).repartition(3)
    got = pieces.encode_pieces(df).select("doc_id", "ids", pieces.decode_pieces("ids").alias("text")).collect()
    library = spm.SentencePieceProcessor(model_file=pieces.model_path())
    want = sorted((str(r[0]), library.encode(r[1] or "", add_eos=True)) for r in rows)
    assert sorted((str(r["doc_id"]), r["ids"]) for r in got) == want
    assert all(r["text"] == library.decode(r["ids"]) for r in got)
    assert pieces.encode_pieces(df.limit(0)).isEmpty()


def plain_levels(level: list[str], run: int) -> list[list[str]]:
    levels = [level]
    while len(level) > 1:
        level = [sha("".join(level[i:i + run])) for i in range(0, len(level), run)]
        levels.append(level)
    return levels


@pytest.mark.parametrize("run, tallest", [(2, 8), (2, 2), (3, 1)])
def test_proofs_lead_to_the_root(spark, run, tallest):
    rows = [(i, "é" * (i % 5), (None, "en", "de", "", "en")[i % 5] if i < 40 else "en", "s", i) for i in range(75)]
    rows += [(3, None, "xx", None, None), (80, "twice", "de", "s", 5), (80, "twice", "de", "s", 5), (None, None, None, None, None)]
    df = spark.createDataFrame([(*r, None, "clash", 1) for r in rows], DOCS).repartition(4)
    wrong = F.col("doc_id") == 9
    got = manifest.check_documents(df, {"n_chars": F.when(wrong, -1).otherwise(F.col("n_chars"))}, run=run, tallest=tallest).collect()

    def leaf(r):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[3], r[2], r[4], r[1])))

    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(r[2], []).append(leaf(r))
    subroots = {g: plain_levels(x, run)[-1][0] for g, x in groups.items()}
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    root = plain_levels([subroots[g] for g in order], run)[-1][0]
    assert {r["root"] for r in got} == {root}
    assert sorted((r["leaf"], r["subroot"]) for r in got) == sorted((x, subroots[g]) for g, v in groups.items() for x in v)
    assert {r["doc_id"] for r in got if not r["verified"]} == {9}
    for r in got:
        digest = r["leaf"]
        for s in r["siblings"]:
            digest = sha(s["left"] + digest + s["right"])
        assert digest == root


def test_manifest_of_one_row_and_of_none(spark):
    df = spark.createDataFrame([(1, "a", "en", None, 1, None, None, None)], DOCS)
    row, = manifest.check_documents(df).collect()
    assert row["leaf"] == row["subroot"] == row["root"] and row["siblings"] == [] and row["verified"]
    assert manifest.check_documents(df.limit(0)).isEmpty()


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = sum(saved[x] for x in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        if node:
            children.setdefault(node[:-1], []).append(node)
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children.get(n, [])), leaves[n], saved[n],
             sha(",".join(map(str, sorted(c for c in m if len(conversations[c]) == len(n)))))) for n, m in members.items()}


@pytest.mark.parametrize("cells", [1 << 16, 1 << 20])
def test_trie_of_conversations(spark, cells):
    """Made-up turns: shared beginnings, copies, one long conversation, some without turns."""
    pick = random.Random(5)
    conversations = {c: [(pick.choice("ua"), pick.choice(["", "hi", "é", "no"])) for _ in range(pick.randrange(7))] for c in range(-5, 400)}
    conversations |= {c: [("u", "same"), ("a", "same")] for c in range(1000, 1600)}
    conversations[7] = [("u", str(i)) for i in range(2_000)] if cells == 1 << 16 else [("u", "")]
    turns = [(c, i if i else None, r or None, t or None, "clash") for c, x in conversations.items() for i, (r, t) in enumerate(x)]
    df = spark.createDataFrame([*turns, (None, 1, "u", "nobody's", "")], "conv_id long, turn int, role string, text string, prefix string")
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    got = prefixes.prefix_trie(df.repartition(5), ids, max_cells=cells).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_trie(conversations)


def test_trie_of_one_conversation_and_of_none(spark):
    df = spark.createDataFrame([(4, 0, "u", "a")], "conv_id long, turn int, role string, text string")
    assert set(map(tuple, prefixes.prefix_trie(df).collect())) == plain_trie({4: [("u", "a")]})
    assert prefixes.prefix_trie(df.limit(0)).isEmpty()


def test_screening_over_small_batches():
    """A conversation may go on in the next batch."""
    rows = [(c, d, bytes([c if d > 1 else 0, d]) * 8, None, 0, False) for c in range(1, 9) for d in range(5)]
    names = ["conv_id", "depth", "prefix", "parent", "chars", "last"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    cuts = [0, 3, 4, 11, 12, 13, 30, len(rows)]
    batches = [pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[a:z]), types)], names) for a, z in pairwise(cuts)]
    whole = np.zeros(2 * prefixes.SLICE, np.uint8)
    for b in prefixes._merge(iter(sorted(prefixes._sketch(iter(batches), prefixes.SLICE), key=lambda b: b["slice"][0].as_py()))):
        i = b["slice"][0].as_py()
        whole[i * prefixes.SLICE:(i + 1) * prefixes.SLICE] = np.frombuffer(b["counts"][0].as_py(), np.uint8)
    sketch = type("Sent", (), {"value": whole.tobytes()})
    got = pa.Table.from_batches(prefixes._screen(iter(batches), sketch, prefixes.SLICE)).to_pylist()
    assert all(r["alone"] == (r["depth"] > 1) and r["head"] == (r["depth"] == 2) for r in got)
