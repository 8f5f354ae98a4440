"""Sharding, importance resampling and vector compression against plain Python."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.errors import PythonException

from innkeep.llm import compression, resampling, sharding
from innkeep.session import new_run_dir

DOCS = "doc_id long, text string, source string, size string, virtual_slot string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: one text copied 400 times, long, empty and NULL texts, a repeated row."""
    rows = [(i, "the same old line", "a", "x", "y") for i in range(400)]
    rows += [(1000 + i, f"Word{i} " * (i % 70), None, None, None) for i in range(600)]
    rows += [(5000, "long " * 300_000, "b", "", ""), (5001, "", "b", "", ""), (5002, None, "b", "", ""),
             (None, None, None, None, None), (None, "no id", None, None, None)]
    return spark.createDataFrame(rows + rows[450:451], DOCS)


def test_shards_are_near_equal_and_numbered_without_gaps(spark, docs):
    folder = new_run_dir(spark, "test-shards")
    short = sharding.with_slots(docs.filter("coalesce(doc_id, 0) != 5000"), 512)
    assert sharding.rebalance(spark, folder, sharding.slot_sizes(short, 512), 4) == 1
    placed = sharding.place_in_shards(short, sharding.read_map(spark, folder), ["doc_id", "text"])
    rows = placed.collect()
    assert len(rows) == docs.count() - 1
    loads, numbers = Counter(), {}
    for r in rows:
        assert r["size"] == len((r["text"] or "").encode()) + 1
        loads[r["shard"]] += r["size"]
        numbers.setdefault(r["shard"], []).append(r["slot"])
    assert set(loads) == {0, 1, 2, 3}
    assert max(loads.values()) < 1.02 * min(loads.values())
    assert all(sorted(n) == list(range(len(n))) for n in numbers.values())


def test_rebalancing_moves_few_slots_and_keeps_old_versions(spark):
    folder = new_run_dir(spark, "test-slot-map")
    sizes = [100 + i % 7 for i in range(1024)]
    sharding.rebalance(spark, folder, sizes, 16)
    old = {r["virtual_slot"]: r["shard"] for r in sharding.read_map(spark, folder).collect()}
    assert sharding.plan_map(sizes, 16, [old[s] for s in range(1024)]) == [old[s] for s in range(1024)]

    assert sharding.rebalance(spark, folder, sizes, 17) == 2
    new = {r["virtual_slot"]: r["shard"] for r in sharding.read_map(spark, folder).collect()}
    moved = Counter(new[s] for s in new if new[s] != old[s])
    assert moved[16] == pytest.approx(1024 / 17, abs=3)
    assert sum(moved.values()) < 80
    loads = Counter()
    for s in new:
        loads[new[s]] += sizes[s]
    assert max(loads.values()) < 1.02 * min(loads.values())
    again = {r["virtual_slot"]: r["shard"] for r in sharding.read_map(spark, folder, 1).collect()}
    assert again == old

    # A slot that is larger than a shard should be does not keep the others from spreading.
    assert Counter(sharding.plan_map([10 ** 6] + [1] * 99, 4, [0] * 100)) == {0: 1, 1: 33, 2: 33, 3: 33}

    smaller = sharding.plan_map(sizes, 15, [new[s] for s in range(1024)])
    assert set(smaller) == set(range(15))


def test_written_shards_hold_every_row_once(spark, docs):
    folder = new_run_dir(spark, "test-written-shards")
    short = docs.select("doc_id", "text").filter("coalesce(doc_id, 0) != 5000")
    plan = sharding.plan_map(sharding.slot_sizes(sharding.with_slots(short, 64), 64), 3)
    sharding.store_map(spark, folder, plan)
    sharding.write_shards(short, sharding.read_map(spark, folder), f"{folder}/out", 64)
    back = spark.read.parquet(f"{folder}/out")
    assert {r[0] for r in back.select("shard").distinct().collect()} == {0, 1, 2}
    assert back.select("doc_id", "text").exceptAll(short).isEmpty()
    assert back.count() == short.count()


def test_an_empty_table_has_no_shards(spark, docs):
    folder = new_run_dir(spark, "test-no-shards")
    none = sharding.with_slots(docs.limit(0))
    sharding.rebalance(spark, folder, sharding.slot_sizes(none), 16)
    assert sharding.place_in_shards(none, sharding.read_map(spark, folder), ["doc_id"]).count() == 0


def plain_features(text, longest):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), Counter(crc32(r.encode()) % 10_000 for r in runs)


def buckets_of(text, longest):
    return Counter(int(h) % 10_000 for part in resampling.feature_hashes(text, longest) for h in part)


@pytest.mark.parametrize("longest", [1, 3])
def test_features_equal_those_of_a_regular_expression(longest):
    for text in ("Ab-c'D e\tÄÖ x9\x00y  z", "", None, "one", "a b c a b c", "x" * 10, "É é Z_z {q}"):
        assert buckets_of(text, longest) == plain_features(text, longest)[1]


def test_long_texts_are_cut_between_words(monkeypatch):
    text = "alpha beta, gamma " * 50
    whole = buckets_of(text, 2)
    monkeypatch.setattr(resampling, "PIECE_BYTES", 7)
    assert buckets_of(text, 2) == whole
    assert buckets_of(text, 1) == plain_features(text, 1)[1]


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_plain_python(spark, docs, longest):
    target = spark.createDataFrame([(1, "word5 word6 word7"), (2, None), (3, "")], "item_id long, text string")
    got = resampling.resample(docs, target, percent=25, longest=longest).collect()
    rows = docs.collect()
    corpus, aim = Counter(), Counter()
    for r in rows:
        corpus.update(plain_features(r["text"], longest)[1])
    for r in target.collect():
        aim.update(plain_features(r["text"], longest)[1])
    s_all, t_all = sum(corpus.values()) + 10_000, sum(aim.values()) + 10_000
    expected = []
    for r in rows:
        words, features = plain_features(r["text"], longest)
        weight = sum(n * math.floor(1000 * math.log((aim[b] + 1) * s_all / ((corpus[b] + 1) * t_all)))
                     for b, n in features.items())
        id = "" if r["doc_id"] is None else r["doc_id"]
        h = int(sha256(f"2024:{id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        expected.append((words, sum(features.values()), weight, score, r["doc_id"]))
    fit = sorted((e for e in expected if e[0] >= 20), key=lambda e: (-e[3], e[4]))
    drawn = fit[:len(fit) * 25 // 100]
    found = Counter((r["n_words"], r["n_features"], r["weight"], r["score"], r["doc_id"]) for r in got)
    assert found == Counter(expected)
    ranked = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(drawn) + 1))
    assert [r["doc_id"] for r in ranked] == [e[4] for e in drawn]


def test_nothing_is_drawn_from_an_empty_table(spark, docs):
    assert resampling.resample(docs.limit(0), docs.limit(0)).count() == 0


VECTORS = "vec_id long, embedding array<float>, label int, code string, error string"


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    x = np.floor(np.array(vectors, dtype=np.float64) * 256).astype(np.int64)
    x = x.reshape(len(x), parts, -1)
    books = x[:entries].copy()

    def nearest():
        return ((x[:, None] - books[None]) ** 2).sum(axis=3).argmin(axis=1)

    for _ in range(rounds):
        codes = nearest()
        for part in range(parts):
            for entry in range(len(books)):
                own = x[codes[:, part] == entry, part]
                if len(own):
                    books[entry, part] = own.sum(axis=0) // len(own)
    codes = nearest()
    error = [sum(int(((v[p] - books[c[p], p]) ** 2).sum()) for p in range(parts)) for v, c in zip(x, codes)]
    return codes, error, books.transpose(1, 0, 2)


@pytest.mark.parametrize("count,entries", [(900, 16), (5, 16), (1, 4)])
def test_codes_equal_brute_force(spark, count, entries, monkeypatch):
    draw = np.random.default_rng(3)
    # Clusters and a vector that a third of all rows repeat, among them two of the first entries.
    centres = draw.normal(size=(12, 8))
    vectors = (centres[draw.integers(0, 12, count)] + draw.normal(size=(count, 8)) / 9).astype(np.float32)
    vectors[::3] = vectors[0]
    rows = [(i, v.tolist(), i % 4 or None, "x", "y") for i, v in enumerate(vectors)]
    odd = [(-1, None, 1, "", ""), (-2, [1.0, None] * 4, 1, "", ""), (-3, [float("nan")] * 8, 1, "", ""),
           (-4, [float("inf")] * 8, 1, "", "")]
    monkeypatch.setattr(compression, "BLOCK_ROWS", 100)
    coded, books = compression.compress(spark.createDataFrame(rows + odd, VECTORS), 4, entries)
    codes, error, expected = plain_codes(vectors, 4, entries, 2)
    assert (books == expected).all()
    got = {r["id"]: r for r in compression.label_errors(coded).collect()}
    assert len(got) == count
    for i in range(count):
        same = [e for j, e in enumerate(error) if j % 4 == i % 4]
        assert (got[i]["code"], got[i]["error"], got[i]["label_error"]) == (
            codes[i].tolist(), error[i], sum(same))


def test_whole_subtrees_are_assigned_without_opening_them():
    draw = np.random.default_rng(1)
    centres = np.array([[0, 0], [1000, 0], [0, 1000]], dtype=np.float64)
    points = centres[np.arange(3000) % 3] + draw.integers(-9, 9, (3000, 2))
    roots = np.array([0])
    forest = compression.cover_forest(points, roots)
    assert sorted(forest.order.tolist()) == list(range(3000))
    compared = []
    original = compression._runs
    compression._runs = lambda a, b: compared.append(len(original(a, b))) or original(a, b)
    try:
        codes, _, counts = compression.assign(points, forest, roots, [centres.astype(np.int64)])
    finally:
        compression._runs = original
    assert counts.tolist() == [[1000, 1000, 1000]]
    assert (codes == forest.order % 3).all()
    assert sum(compared) < 50


def test_vectors_too_large_for_exact_distances_stop_the_job(spark):
    huge = spark.createDataFrame([(1, [1e30] * 4, 1, "", "")], VECTORS)
    with pytest.raises((ValueError, PythonException), match="too large"):
        compression.compress(huge, 2, 4)


def test_no_vectors_no_codes(spark):
    coded, books = compression.compress(spark.createDataFrame([], VECTORS), 4, 16)
    assert coded.count() == 0 and books.size == 0
