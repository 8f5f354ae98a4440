"""Token counts, encoding, near duplicates, repeated passages and mixing against plain Python."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from innkeep.llm import bpe, mixing, simhash, substrings, token_counts

# Made-up texts: white space of all kinds, special strings, mixed scripts, one very long word.
ODD = [None, "", " ", "\n\n  two  blanks \t", "It's <|endoftext|> here<|startoftext|>", "ΑΣ ς Σ İstanbul",
       "naïve café 12345 ½", "日本語 한국어 👍🏽", "a" * 5000, "x\u001cy z", "don't DON'T we'll"]
SCHEMA = "doc_id long, text string, n_tokens string, token_ids string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "old", "old") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def models():
    names = ("byte_bpe_50k.json", "word_bpe_49k.json")
    return {n: (bpe.default_model(n), Tokenizer.from_file(bpe.default_model(n))) for n in names}


def test_counts_equal_the_library(spark, models):
    path, library = models["byte_bpe_50k.json"]
    got = token_counts.count_tokens(frame(spark, ODD + ODD), path).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in got] == [
        len(library.encode(t or "", add_special_tokens=False).ids) for t in ODD + ODD]
    assert token_counts.count_tokens(frame(spark, []), path).count() == 0


def test_ids_and_decoded_texts_equal_the_library(spark, models):
    path, library = models["word_bpe_49k.json"]
    rows = bpe.decode_documents(bpe.encode_documents(frame(spark, ODD), path), path) \
        .orderBy("doc_id").collect()
    for row, text in zip(rows, ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_links_connect_what_all_pairs_connect(spark):
    draw = np.random.default_rng(3)
    spread = draw.integers(0, 1 << 63, 300, dtype=np.uint64)
    near = spread[:150] ^ (np.uint64(1) << draw.integers(0, 64, 150).astype(np.uint64)) \
        ^ (np.uint64(1) << draw.integers(0, 64, 150).astype(np.uint64))
    dense = spread[0] ^ draw.integers(0, 1 << 11, 1500).astype(np.uint64)  # one crowded group
    codes = np.unique(np.concatenate([spread, near, dense]))
    parent = list(range(len(codes)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, j in zip(*np.nonzero(np.bitwise_count(codes[:, None] ^ codes[None]) <= 3)):
        parent[max(root(i), root(j))] = min(root(i), root(j))
    df = spark.createDataFrame([(int(c),) for c in codes.astype(np.int64)], "code long")
    links = simhash.hamming_links(df, 3).collect()
    mine = {int(c): int(c) for c in codes.astype(np.int64)}

    def top(x):
        while mine[x] != x:
            x = mine[x]
        return x

    for a, b in links:
        assert bin((a ^ b) & (1 << 64) - 1).count("1") <= 3
        mine[top(a)] = top(b)
    assert len({top(x) for x in mine}) == len({root(i) for i in range(len(codes))})


def test_every_plan_finds_all_close_pairs():
    draw = np.random.default_rng(4)
    sample = draw.integers(0, 1 << 63, 500, dtype=np.uint64)
    for rows in (10, 10 ** 6, 10 ** 9):
        masks = simhash.probe_masks(simhash.allocate(sample, rows, 3))
        for _ in range(2000):
            flipped = sum(1 << int(b) for b in draw.choice(64, 3, replace=False))
            assert any(not flipped & (m & (1 << 64) - 1) for m in masks)


def test_near_duplicate_groups_of_odd_texts(spark):
    text = " ".join(f"word{i}" for i in range(400))
    docs = spark.createDataFrame(
        [(5, text), (3, text + " end"), (3, text + " end"), (9, None), (8, ""), (7, "other words here now"),
         (None, text)], "doc_id long, text string")
    groups = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups == {(5, 3), (3, 3), (9, 8), (8, 8), (7, 7), (None, 3)}
    assert simhash.keep_first_of_group(docs).count() == 5
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("group_rows", [1, 250_000])
def test_repeated_passages_as_by_brute_force(spark, group_rows):
    draw = random.Random(6)
    words = lambda n: [draw.choice("abcdefghij") * draw.randint(1, 4) for _ in range(n)]
    shared, texts = words(70), [words(120) for _ in range(4)]
    texts += [words(30) + shared + words(20), shared + words(60), words(9) + shared[5:56], shared[:49]]
    texts += [texts[0], texts[0][:80] + words(5), ["same"] * 200, ["same"] * 60, []]
    rows = [(i, "\n".join(t), "old") for i, t in enumerate(texts)] + [(2, "\n".join(texts[2]), "old"), (99, None, "")]
    seen, want = {}, {}
    for i, t in enumerate(texts):
        gone = set()
        for s in range(len(t) - 49):
            if seen.setdefault(tuple(t[s:s + 50]), i) < i:
                gone |= set(range(s, s + 50))
        want[i] = [w for k, w in enumerate(t) if k not in gone]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed string")
    got = substrings.remove_repeats(docs, group_rows=group_rows).collect()
    assert len(got) == len(rows) and any(r["n_removed"] for r in got)
    for r in got:
        if r["doc_id"] != 99:
            assert r["text"].split() == want[r["doc_id"]]
            assert r["n_removed"] == len(texts[r["doc_id"]]) - len(want[r["doc_id"]])
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), ["a", "b", "c", "d", None][min(i % 11, 4)], "old") for i in range(3000)]
    docs = spark.createDataFrame(rows + [(None, None, "e", "old"), (1, "w w", "b", "old")],
                                 "doc_id long, text string, source string, size string")
    plan = mixing.plan_mix(docs).collect()
    assert len(plan) == 3002
    by = {}
    for r in plan:
        by.setdefault(r["source"], [r["target"], r["source_size"], 0])[2] += r["size"] * r["copies"]
    total = sum(v[1] for v in by.values())
    assert sum(v[0] for v in by.values()) == pytest.approx(1.5 * total)
    assert all(t <= 2 * s and abs(x - t) <= 0.15 * s for t, s, x in by.values())
    assert by["a"][0] == 2 * by["a"][1]
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in plan)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
