"""Each text operator against a plain version, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from racelake.llm import chat, exact, katz, licenses, mixing, mtree, packing, passages, quality, simhash, tokens
from racelake.llm.common import mark_possible
from racelake.llm.components import component_roots

DOCS = "doc_id long, text string, source string, lang string, size int, copy int, text_key string"
RNG = np.random.default_rng(3)
VOCABULARY = ["la", "of", "Über", "the", "stone", "rain", "grey,", "tin", "wind.", "sea", "old", "日本"]


def prose(n: int) -> str:
    return " ".join(RNG.choice(VOCABULARY, n))


SHARED = prose(50)
TEXTS = [
    prose(120), SHARED + " " + prose(30), prose(20) + "\n" + SHARED, None, "", "  \n\t ", "one", "one", "one ", "a\tb", "a \n b",
    "la " * 90, prose(3000), "Released under the MIT License.", *[prose(80)] * 4, "x" * 5000,
]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: nulls, empty, blank and long texts, copies, one row stored twice, a null id."""
    data = [(i, t, None if i % 5 == 4 else f"s{i % 3}", "en", 1, 2, "x") for i, t in enumerate(TEXTS)]
    return [*data, data[0], (None, "no id", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def ids(df):
    return sorted((r["doc_id"] for r in df.collect()), key=lambda i: (i is None, i))


def test_mix_reaches_its_targets_and_keeps_the_cap(spark, docs, empty):
    big = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat('w ', cast(1 + id % 40 AS int)) AS text", "if(id % 3 = 0, 'b', if(id % 30 = 1, null, 'a')) AS source")
    got = mixing.mix_amounts(big, mixing.weights_by_position(big)).toPandas()
    by = got.groupby("source", dropna=False).agg(size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert math.isclose(by.target.sum(), 1.5 * got["size"].sum())
    assert (by.target <= 2 * by["size"] + 1e-6).all() and ((by.taken - by.target).abs() <= 40).all()
    assert (got.taken <= 2 * got["size"]).all()
    again = mixing.mix_amounts(big.repartition(7), mixing.weights_by_position(big)).toPandas()
    assert got.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    mixed = mixing.mixed_documents(docs, mixing.weights_by_position(docs))
    amounts = mixing.mix_amounts(docs, mixing.weights_by_position(docs))
    assert mixed.columns == docs.columns
    assert mixed.selectExpr("sum(regexp_count(text, '[^ \\\\t\\\\n]+'))").first()[0] == amounts.selectExpr("sum(taken)").first()[0]
    assert mixing.mixed_documents(empty, mixing.weights_by_position(empty)).count() == 0


def test_exact_copies(docs, rows, empty):
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = {}
    for r in rows:
        groups.setdefault(plain(r[1]), []).append(r[0])
    found = exact.find_copies(docs, fan_in=2).collect()
    assert len(found) == len(rows)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): g for t, g in groups.items()}
    for r in found:
        g = by_digest[r["text_sha256"]]
        assert (r["keep_id"], r["group_size"]) == (min((i for i in g if i is not None), default=None), len(g))
    assert sum(r["kept"] for r in found) == len(groups)
    left = exact.without_copies(docs)
    assert left.columns == docs.columns
    assert ids(left) == sorted((min((i for i in g if i is not None), default=None) for g in groups.values()), key=lambda i: (i is None, i))
    assert exact.without_copies(empty).count() == 0


def test_simhash_links_all_pairs_within_the_limit(spark, docs, empty):
    base = RNG.integers(0, 2**63, 40, dtype=np.uint64)
    near = np.concatenate([base, *(base ^ np.uint64(sum(1 << int(b) for b in RNG.choice(64, k, replace=False))) for k in (1, 3, 4, 5, 8))])
    near = np.unique(near)
    links = simhash.near_links(spark.createDataFrame([(int(x),) for x in near.view(np.int64)], "print long"))
    roots = {r["node"]: r["root"] for r in component_roots(links).collect()}
    parent = {int(x): int(x) for x in near.view(np.int64)}
    changed = True
    while changed:
        changed = False
        for x in near:
            for y in near[np.bitwise_count(near ^ x) <= 4]:
                a, b = int(x.view(np.int64)), int(y.view(np.int64))
                low = min(parent[a], parent[b])
                changed |= parent[a] != low or parent[b] != low
                parent[a] = parent[b] = low
    assert all(roots.get(x, x) == low for x, low in parent.items())
    found = {r["doc_id"]: r for r in simhash.find_near_copies(docs).collect()}
    words = b"one two three four five".split()
    hashes = [xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(2)]
    assert simhash.fingerprint(b"ONE two\nthree four five") & (2**64 - 1) == hashes[0] & hashes[1]
    assert found[3]["fingerprint"] == "0" * 16 and found[5]["component_id"] == 3
    left = simhash.without_near_copies(docs)
    assert left.columns == docs.columns and len(ids(left)) == len({r["component_id"] for r in found.values()})
    assert simhash.without_near_copies(empty).count() == 0


def test_each_group_of_near_copies_keeps_one_row(spark):
    texts = [(None, "rain on grey stone"), (None, "old tin by the sea"), (7, "wind over the hills"), (7, "a quiet road home"),
             (8, "A quiet road home"), (9, "Wind over the hills"), (None, "wind over the HILLS")]
    left = simhash.without_near_copies(spark.createDataFrame(texts, "doc_id long, text string").repartition(3))
    assert {tuple(r) for r in left.collect()} == {*texts[:4]} and left.count() == 4


def test_packing_gives_back_every_token_once(docs, rows, empty):
    tokenizer = Tokenizer.from_file(tokens.vocabulary_path())
    pieces = packing.pack_documents(docs, window=64, shard_size=5).toPandas()
    pieces["n"] = pieces.ids.map(len) // 4
    for _, s in pieces.groupby("sequence_id"):
        s = s.sort_values("offset")
        assert s.offset.tolist() == [0, *np.cumsum(s.n)[:-1]] and s.n.sum() <= 64
    got = Counter()
    for doc_id, p in pieces.groupby("doc_id", dropna=False):
        for start, x in zip(p.start, p.ids):
            got.update((None if doc_id != doc_id else int(doc_id), start + i, int(t)) for i, t in enumerate(np.frombuffer(x, "<u4")))
    want = Counter((r[0], i, t) for r in rows for i, t in enumerate([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0]))
    assert got == want
    assert packing.pack_documents(empty).count() == 0


def test_packing_brings_together_documents_stored_far_apart(spark):
    topics = ["volcano lava", "violin orchestra", "glacier penguin", "senate ballot", "protein enzyme", "harbor sailor", "pepper garlic", "planet comet"]
    df = spark.createDataFrame([(i, f"{topics[i % 8]} the of and {topics[i % 8]}") for i in range(800)], "doc_id long, text string")
    pieces = packing.pack_documents(df.repartitionByRange(8, "doc_id"), window=64, shard_size=8).toPandas()
    found = (pieces.doc_id % 8).groupby(pieces.sequence_id).nunique()
    assert (found == 1).mean() > 0.7 and found.max() <= 3


def test_shards_leave_used_documents_out_of_the_index():
    """Later searches take less time, and still find the neighbours that a plain BM25 finds."""
    pieces = [(i, 0, RNG.integers(0, 40, 30).astype("<u2"), 30) for i in range(50)]
    idf = np.linspace(-0.5, 3, 40).astype(np.float32)
    shard = packing.Shard(pieces, idf, 30.0)
    whole = len(shard.owner)
    shard.unused[:40] = False
    scores = {i: sum(float(idf[t]) * n * 2.2 / (n + 1.2) for t, n in Counter(pieces[i][2].tolist()).items()
                     if idf[t] > 0 and t in pieces[3][2]) for i in range(40, 50)}
    assert list(shard.neighbours(3)) == sorted(scores, key=lambda i: -scores[i])
    assert len(shard.owner) < whole / 2


def test_encoder_agrees_with_the_tokenizer_on_odd_spacing():
    tokenizer, encoder = Tokenizer.from_file(tokens.vocabulary_path()), tokens.encoder(tokens.vocabulary_path())
    parts = [" ", "\n", "\t", "　", "a", "B", "'s", "1", ".", "日", "<|endoftext|>", "\x85"]
    texts = ["".join(RNG.choice(parts, 9)) for _ in range(3000)]
    got = encoder.encode(pa.array(texts))
    assert all(x.tolist() == tokenizer.encode(t, add_special_tokens=False).ids for t, x in zip(texts, got))


def test_katz_numbers_survive_packing():
    for size in (0, 1, 5000):
        whole = RNG.integers(-2**63, 2**63 - 1, size)
        chances = RNG.choice([1.0, 0.25, 1 / 3, 1e-300], size)
        assert (katz.unpack(katz.pack(whole)) == whole).all() and (katz.unpack_steps(katz.pack_steps(whole)) == whole).all()
        assert (katz.unpack_chances(katz.pack_chances(chances)) == chances).all()


def test_katz_sorts_numbers_of_any_size():
    small, large = RNG.integers(-1, 5, 200), RNG.integers(-1 << 63, (1 << 63) - 1, 100).repeat(2)
    for keys in ((small,), (large,), (small, large), (large, small), (small[:0],)):
        assert (katz.order_by(*keys) == np.lexsort(keys)).all()
    for got, want in zip(katz.numbered(large), np.unique(large, return_inverse=True)):
        assert (got == want).all()


def test_katz_learns_nothing_from_texts_held_out(spark):
    df = spark.createDataFrame([(1, " a B\x0ba "), (2, "")], "doc_id long, text string")
    got = {r["doc_id"]: (r["n_tokens"], r["n_known"], r["train_tokens"]) for r in katz.score_texts(df, df.doc_id > 0, 3).collect()}
    assert got == {1: (4, 0, 0), 2: (1, 0, 0)}


def test_katz_leaves_no_tables_in_the_catalog(spark):
    df = spark.createDataFrame([(1, "a b c a b"), (2, "a b"), (3, None)], "doc_id long, text string")
    before = spark.catalog.listTables()
    assert katz.score_texts(df, df.doc_id == 2, 3).count() == 3
    assert spark.catalog.listTables() == before


class PlainKatz:
    """Katz backoff over a few texts, worked out word by word."""

    def __init__(self, texts, order):
        self.n = [Counter() for _ in range(order + 1)]
        for ws in texts:
            for k in range(1, order + 1):
                padded = ["<s>"] * (k - 1) + ws
                self.n[k].update(tuple(padded[i:i + k]) for i in range(len(ws)))
        self.total, self.words = sum(self.n[1].values()), [w for w, in self.n[1]]
        self.kept = [katz.discounts([sum(c == r for c in n.values()) for r in range(1, 7)]) for n in self.n]

    def chance(self, past, word):
        if not past:
            return (self.n[1][word,] + 1) / (self.total + len(self.words) + 1)
        n = self.n[len(past) + 1]
        after = {g[-1]: c for g, c in n.items() if g[:-1] == past}
        if not after:
            return self.chance(past[1:], word)
        kept = {w: c * (self.kept[len(past) + 1][c - 1] if c <= 5 else 1) for w, c in after.items()}
        free, total = sum(after.values()) - sum(kept.values()), sum(after.values())
        free, total = (free, total) if free > 1e-12 else (1, total + 1)
        if word in after:
            return kept[word] / total
        return free / total / (1 - sum(self.chance(past[1:], w) for w in after)) * self.chance(past[1:], word)


@pytest.mark.parametrize(("order", "block"), [(2, 2_000_000), (3, 2_000_000), (2, 150), (3, 150)])
def test_katz_scores_equal_a_plain_model_whose_chances_add_up(spark, docs, empty, order, block):
    small = docs.filter("doc_id <> 0")
    got = katz.score_texts(small, small.doc_id % 4 == 1, order, block).toPandas().set_index("doc_id")
    texts = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), None] for r in small.collect()}
    model = PlainKatz([ws for i, ws in texts.items() if i % 4 != 1], order)
    assert len(got) == len(texts) and set(got.train_tokens) == {model.total}
    for i, ws in texts.items():
        padded = ["<s>"] * (order - 1) + ws
        want = sum(math.log10(model.chance(tuple(padded[j:j + order - 1]), w)) for j, w in enumerate(ws))
        assert math.isclose(got.score[i], want, rel_tol=1e-9) and got.held_out[i] == (i % 4 == 1)
        assert math.isclose(got.base_score[i], sum(math.log10(model.chance((), w)) for w in ws), rel_tol=1e-9)
        assert (got.n_tokens[i], got.n_known[i]) == (len(ws), sum(w in model.words for w in ws))
    for past in list({g[:-1] for g in model.n[order]})[:40]:
        assert math.isclose(sum(model.chance(past, w) for w in [*model.words, "never seen"]), 1, rel_tol=1e-9)
    assert katz.score_texts(empty, empty.doc_id == 1, order).count() == 0


def test_chat_masks_cover_exactly_the_learned_texts(spark):
    # Made-up turns, some with control strings and backslashes as text.
    turns = [(1, 0, "user", "<|end|> hi"), (1, 1, "assistant", "a<\\|b <|text|> 日本🙂\n"), (1, 2, "assistant", " b "), (1, 3, "user", None),
             (2, 0, "assistant", ""), (3, None, None, "x"), (None, 1, "assistant", "left")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = {r["conv_id"]: r for r in chat.format_conversations(df).collect()}
    assert chat.parse(out[1]["formatted"]) == [(r or "", t or "") for c, _, r, t in turns if c == 1]
    read = lambda r: chat.learned_text(r["formatted"], r["starts"], r["ends"], r["learned"])
    assert [read(out[i]) for i in (1, 2, 3, None)] == ["a<\\|b <|text|> 日本🙂\n b ", "", "", "left"]
    assert chat.digest_conversations(chat.format_conversations(df.limit(0))).count() == 0


def test_license_search_equals_comparing_every_line_with_every_template(docs, empty):
    vocabulary = [w for t in licenses.TEMPLATES for w in licenses.split_words(t.text.encode())]
    index = licenses.Templates(licenses.TEMPLATES, Counter(vocabulary), 0.8)
    for _ in range(2000):
        text = licenses.TEMPLATES[RNG.integers(len(licenses.TEMPLATES))].text
        block = {w for w in licenses.split_words(text.encode()) if RNG.random() < 0.85} | {b"other", vocabulary[RNG.integers(len(vocabulary))]}
        want = {(x.label, len(block & t) / len(t)) for x in licenses.TEMPLATES for t in [{*licenses.split_words(x.text.encode())}]
                if len(block & t) >= 0.8 * len(t) - 1e-9 and {*x.needs.encode().split()} <= block and block.isdisjoint(x.never.encode().split())}
        assert set(index.find(block)) == want
    found = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    assert (found[13]["labels"], found[13]["n_base"], found[13]["first_word"]) == ("mit", 1, 3)
    assert found[3]["n_words"] == 0 and found[0]["labels"] == "" and licenses.scan_licenses(empty).count() == 0


def test_license_notices_are_found_across_line_breaks(spark):
    notices = {
        "bsd": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are\n# met:",
        "mpl": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file */",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\n"
               "in the Software without restriction, including without limitation the rights",
        "": "Redistribution in source\n" + "and so on it went\n" * 20 + "binary forms with or without modification are permitted\n" + "and so on it went\n" * 20
            + "provided that the following conditions are met"}
    df = spark.createDataFrame([(i, "int main;\n" + t + "\nreturn 0;") for i, t in enumerate(notices.values())], "doc_id long, text string")
    assert [r["labels"] for r in licenses.scan_licenses(df).orderBy("doc_id").collect()] == [*notices]


def test_a_license_needs_its_own_name(spark):
    """Made-up notices of other licenses, and a text of about 10 MB full of notices."""
    others = ["Licensed under CC BY 4.0", "Released under the BSD license", "the book was released under the same license",
              "This work is licensed under a Creative Commons Attribution 4.0 International License",
              "Licensed under the Educational Community License, Version 2.0", "Licensed under CC BY-NC-SA 4.0"]
    right = {"Released under MIT license": "mit", "licensed under the apache license version 2": "apache", "licensed under CC BY-NC 4.0": "cc-by-nc"}
    long = "Released under the MIT License.\n" * 300_000
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*others, *right, long])], "doc_id long, text string")
    got = {r["doc_id"]: r for r in licenses.scan_licenses(df).collect()}
    assert [got[i]["labels"] for i in range(len(got))] == [""] * len(others) + [*right.values(), "mit"]
    assert (got[len(got) - 1]["n_base"], got[len(got) - 1]["last_word"]) == (300_000, 5 * 299_999 + 3)


def test_columns_may_have_the_names_used_inside(spark):
    df = spark.createDataFrame([(1, "a b", 7, 8, 9), (2, "a  b", 7, 8, 9), (3, "c", 7, 8, 9), (3, "c", 7, 8, 9)],
                               "doc_id long, text string, kept_id int, kept_key int, kept_again int")
    got = exact.without_copies(df)
    assert got.columns == df.columns and sorted(tuple(r) for r in got.collect()) == [(1, "a b", 7, 8, 9), (3, "c", 7, 8, 9)]


def test_rows_that_a_bitmap_rules_out_are_not_named(spark):
    rows = spark.range(20_000).selectExpr("id - 5 AS a", "if(id % 7 = 0, null, id) AS b")
    named = rows.filter("a % 11 = 0")
    got = mark_possible(rows, named, ["a", "b"])
    assert got.filter("a % 11 = 0 AND NOT possible").isEmpty() and got.filter("possible").count() < 1.1 * named.count()
    assert got.count() == 20_000 and mark_possible(rows, named.limit(0), ["a", "b"]).filter("possible").isEmpty()


def test_nearest_vectors_equal_brute_force(spark):
    x = RNG.normal(size=(600, 8)).round(2)
    x[50:90] = x[50]
    data = [(i, v.tolist()) for i, v in enumerate(x)] + [(700, None), (701, [1.0, None]), (702, [float("nan")] * 8), (None, [1.0] * 8), (5, x[5].tolist())]
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in mtree.nearest(df, df.filter("vec_id % 50 = 0"), shard_rows=250, block_rows=5).orderBy("query_id", "rank").collect()]
    whole = np.floor(x * 256)
    want = []
    for q in range(0, 600, 50):
        scores = whole @ whole[q]
        best = [int(i) for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        want += [(q, k + 1, i, int(scores[i])) for k, i in enumerate(best)]
    assert got == want
    assert mtree.nearest(df.limit(0), df).count() == 0 == mtree.nearest(df, df.limit(0)).count()


def test_vectors_stored_repeatedly_hide_no_others(spark):
    data = [(i, [float(20 - i), 1.0]) for i in range(12)]
    df = spark.createDataFrame(data + data[:1] * 9 + data[1:2] * 30 + data[3:4], "vec_id long, embedding array<double>")
    got = mtree.nearest(df, df.filter("vec_id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in got] == [(k, k) for k in range(1, 6)]


def test_quality_model_learns_shapes_and_pairs(spark, docs, empty):
    x = RNG.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.95
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)] + [(11, None)], "doc_id long, quality int")
    scored = quality.score_documents(docs, labels).collect()
    assert len(scored) == docs.count() and all(0 <= r["score"] <= 1 for r in scored)
    assert quality.score_documents(docs, labels.limit(0)).filter("score = 0.5").count() == docs.count()
    assert quality.good_documents(empty, labels).columns == docs.columns


@pytest.mark.parametrize("length", [1, 2, 5, 35])
def test_repeated_passages_equal_counting_every_window(docs, rows, empty, length):
    texts = [(r[0], (r[1] or "").encode().split()) for r in rows]
    counts = Counter(tuple(w[i:i + length]) for _, w in texts for i in range(len(w) - length + 1))
    want = []
    for doc_id, w in texts:
        gone = {j for i in range(len(w) - length + 1) if counts[tuple(w[i:i + length])] > 1 for j in range(i, i + length)}
        want.append((str(doc_id), len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    got = passages.remove_repeated_passages(docs, length).collect()
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_removed"], r["kept_text"]) for r in got) == sorted(want)
    assert passages.remove_repeated_passages(empty, length).count() == 0
