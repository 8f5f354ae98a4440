"""Vector searches, classifiers and the web archive."""

import base64
import hashlib
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from innkeep.llm import neighbours, quality, topk, toxicity, warc

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(2)
    rows = draw.normal(0, 1, (1500, 16)).astype("f4")
    rows[1000:1100] = rows[0]  # ties
    odd = [(2000, None, ""), (2001, [None] * 16, ""), (2002, [float("nan")] * 16, ""), (2003, [0.0] * 16, "")]
    table = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(rows)] + odd, SCHEMA)
    return rows.astype("f8"), table


def brute(scores, ids, query, k):
    return sorted(((-s, i) for s, i in zip(scores, ids) if i != query))[:k]


def test_exact_search_equals_brute_force(spark, vectors):
    rows, table = vectors
    whole = np.vstack([np.floor(rows * 256), np.zeros(16)])
    ids = [*range(len(rows)), 2003]
    got = topk.top_inner_products(table, table.filter("vec_id % 50 = 0"), 5).collect()
    for query in range(0, len(rows), 50):
        mine = sorted((r["rank"], -r["score"], r["vec_id"]) for r in got if r["query_id"] == query)
        assert [m[1:] for m in mine] == brute(whole @ whole[query], ids, query, 5)
    few = topk.top_inner_products(table.limit(3), table.limit(3), 5)
    assert few.count() == 6 and topk.top_inner_products(table.limit(0), table.limit(0)).count() == 0
    huge = spark.createDataFrame([(1, [1e18], ""), (2, [1e18], "")], SCHEMA)
    assert topk.top_inner_products(huge, huge).first()["score"] == topk.LARGEST


def test_neighbours_reach_the_wanted_recall(spark, vectors):
    rows, table = vectors
    got = neighbours.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), 10).collect()
    hits = 0
    for query in range(0, len(rows), 20):
        mine = {r["vec_id"] for r in got if r["query_id"] == query}
        hits += len(mine & {i for _, i in brute(rows @ rows[query], range(len(rows)), query, 10)})
    assert len(got) == 750 and hits >= 0.9 * 750
    assert sorted((r["rank"], r["vec_id"]) for r in got if r["query_id"] == 0)[0][1] in range(1, 1500)
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("count", [1, 3, 6, 21])
def test_small_tables_return_every_candidate(spark, count):
    rows = np.random.default_rng(count).normal(0, 1, (count, 16))
    table = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(rows)],
                                  "vec_id long, embedding array<double>, score string")
    got = neighbours.nearest_neighbours(table, table, 20).collect()
    for query in range(count):
        mine = sorted((r["rank"], r["vec_id"]) for r in got if r["query_id"] == query)
        expected = [i for _, i in brute(rows @ rows[query], range(count), query, 20)]
        assert mine == list(enumerate(expected, 1))


def test_lonely_queries_and_very_long_vectors(spark):
    """Queries far from all clusters get their rows; one huge vector does not blur the others' order."""
    draw = np.random.default_rng(8)
    rows = np.repeat(draw.normal(0, 1, (4, 16)), 150, axis=0) + draw.normal(0, 0.01, (600, 16))
    rows[:6] = draw.normal(0, 1, (6, 16))
    rows[599] *= 1e12
    table = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(rows)],
                                  "vec_id long, embedding array<double>, score string")
    queries = [*range(6), *range(10, 590, 20)]
    got = neighbours.nearest_neighbours(table, table.filter(F.col("vec_id").isin(queries)), 20).collect()
    assert len(got) == 20 * len(queries)
    hits = sum(r["vec_id"] in {i for _, i in brute(rows @ rows[r["query_id"]], range(600), r["query_id"], 20)}
               for r in got)
    assert hits >= 0.9 * len(got)


def test_small_cells_do_not_cap_the_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ONE_AXIS_ROWS", 0)
    rows = np.random.default_rng(6).normal(0, 1, (1000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[7] *= 10  # crowds the others into few cells
    table = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(rows)],
                                  "vec_id long, embedding array<double>, score string")
    got = neighbours.nearest_neighbours(table, table.filter("vec_id % 50 = 0"), 10).collect()
    hits = sum(r["vec_id"] in {i for _, i in brute(rows @ rows[r["query_id"]], range(1000), r["query_id"], 10)}
               for r in got)
    assert hits >= 0.9 * 200


def test_automaton_finds_one_error():
    trie = toxicity.build_trie({"pathetic": 2.0, "scum": 1.0, "lowei*": 3.0})
    found = {w: toxicity.match(trie, w) for w in (
        "pathetic", "pathetc", "patthetic", "pahtetic", "pathexic", "pathetics", "phteatic", "scum", "scam",
        "loweisch", "lowe", "", "apathetic")}
    assert found["pathetic"] == (2.0, 0) and found["scum"] == (1.0, 0) and found["loweisch"] == (3.0, 0)
    assert all(found[w] == (2.0, 1) for w in (
        "pathetc", "patthetic", "pahtetic", "pathexic", "pathetics", "apathetic"))
    assert all(found[w] == (0.0, 0) for w in ("phteatic", "scam", "lowe", ""))


def lexicon_of(spark, contexts):
    """Lexicon learned from made-up insults, each in as many toxic texts as given, and 400 clean texts."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("aeiou") + draw.choice("bdklmnrst") for _ in range(4))
    texts = [(f"{word()} {term} {word()}", 1) for term, count in contexts.items() for _ in range(count)]
    texts += [(f"{word()} {word()} {word()}", 0) for _ in range(400)]
    return toxicity.learn_lexicon(spark.createDataFrame(texts, "text string, toxic int"), "text", "toxic")


def test_rare_term_beside_a_frequent_one_is_learned(spark):
    # The stem they share adds too little to the frequent term to be kept.
    assert set(lexicon_of(spark, {"grumblewort": 36, "grumpelkin": 6})) == {"grumblewort", "grumpelkin"}
    # A word as long as the stem says nothing about the longer ones.
    assert set(lexicon_of(spark, {"grum": 30, "grumpelkin": 8, "grumblewort": 8})) >= {"grum*"}


def test_misspelled_term_is_found_beside_its_stem(spark):
    lexicon = lexicon_of(spark, {"snotgobbler": 20, "snotgobbling": 20})
    model = toxicity.ToxicityModel(lexicon)
    assert model._match("snotgobbles") == (lexicon["snot*"], 0)
    # Made-up misspellings that break the stem.
    for word, term in (("sntogobbler", "snotgobbler"), ("ssnotgobbling", "snotgobbling"), ("sotgobbler", "snotgobbler")):
        assert model._match(word) == (lexicon[term], 1)


def test_toxicity_of_held_out_texts(spark):
    # Made-up sentences around two made-up insults.
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("aeiou") + draw.choice("bdklmnrst") for _ in range(3))
    rows = []
    for i in range(600):
        text = [word() for _ in range(30)]
        if i % 3 == 0:
            text[draw.randrange(30)] = "grumblewort"
            text[draw.randrange(30)] = "snotgobbler"
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    df = spark.createDataFrame(rows + [(700, None, 0), (701, "x", None)], "doc_id long, text string, toxic int")
    model = toxicity.train(df.filter("doc_id < 400 or doc_id >= 700"))
    scored = toxicity.score_toxicity(df, model).filter("doc_id between 400 and 600").collect()
    assert np.mean([(r["score"] >= 0.5) == r["toxic"] for r in scored]) > 0.98
    used, quoted, clean = model.score(pd.Series([
        "you grumblewrt and snotgobbler", 'the word "grumblewort" means nothing', ""]))
    assert used > 0.5 > quoted and clean < 0.5


def test_quality_of_held_out_texts():
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("aeiou") + draw.choice("bdklmnrst") for _ in range(draw.randint(1, 4)))
    texts = [" ".join(word() + (draw.choice(["###", "$$$"]) if i % 4 == 0 else "") for _ in range(80))
             for i in range(500)]
    labels = np.array([int(i % 4 != 0) for i in range(500)])
    network = quality.ByteNetwork()
    network.fit(pd.Series(texts[:400]), labels[:400], 10)
    scores = network.score(pd.Series(texts[400:] + [None, "", "word " * 200_000]))
    assert np.mean((scores[:100] >= 0.5) == labels[400:]) > 0.95 and np.all((scores >= 0) & (scores <= 1))


def test_long_texts_are_learned_from_by_their_deciding_chunks():
    draw = np.random.default_rng(5)
    text = "".join(map(chr, draw.integers(32, 127, 700_000)))
    network = quality.ByteNetwork()
    chunks = quality.chunks_of(text)
    few = network.deciding(chunks)
    assert len(chunks) > quality.MOST_CHUNKS and len(few) <= quality.HIDDEN
    owner, label = (lambda c: np.zeros(len(c), int)), np.ones(1, "f4")
    for whole, part in zip(network._gradients(chunks, owner(chunks), label), network._gradients(few, owner(few), label)):
        assert np.allclose(whole, part, atol=1e-4)


def test_training_sample_is_bounded_but_keeps_long_texts(spark):
    rows = [(i, "x" * (50_000 if i % 2 else 10), [0, 1, None, 7][i % 4]) for i in range(400)] + [(None, None, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    lengths = [len(r["text"] or "") for r in quality.training_sample(df).collect()]
    assert len(lengths) == 201 and lengths.count(50_000) == 100
    assert quality.training_sample(df, most_rows=9).count() == 9
    some = quality.training_sample(df, most_bytes=1_000_000).collect()
    assert 0 < sum(len(r["text"] or "") for r in some) <= 1_000_000
    assert quality.training_sample(df.limit(0)).count() == 0


def test_archive_round_trip(spark, tmp_path):
    pages = [(3, "http://a/\r\nX: y", "<p>é</p>"), (1, "http://b", "<p>é</p>"), (2, None, None), (4, "http://c", ""),
             (5, "http://d", "z" * 100_000), (None, "http://e", "<p>é</p>")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archive(df, f"{tmp_path}/a")
    rows = {r["id"]: r for r in warc.read_archive(spark, f"{tmp_path}/a")
            .withColumn("record", warc.record_bytes()).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in rows.items()} == {
        1: ("response", None), 3: ("revisit", 1), None: ("revisit", 1), 2: ("response", None),
        4: ("revisit", 2), 5: ("response", None)}
    for id, _, html in pages:
        data = (html or "").encode()
        assert bytes(rows[id]["payload"]) == data and rows[id]["payload_bytes"] == len(data)
        assert rows[id]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
    head, _, body = bytes(rows[5]["record"]).partition(b"\r\n\r\n")
    assert b"Content-Length: 100000" in head and body == b"z" * 100_000 + b"\r\n\r\n"
    warc.write_archive(df.limit(0), f"{tmp_path}/b")
    assert warc.read_archive(spark, f"{tmp_path}/b").count() == 0


def test_damaged_payload_stops_the_read(spark, tmp_path):
    df = spark.createDataFrame([(1, "http://a", "text")], "page_id long, url string, html string")
    warc.write_archive(df, f"{tmp_path}/a")
    # Deliberately corrupted for this test.
    (spark.read.parquet(f"{tmp_path}/a/payloads").withColumn("payload", F.lit("other").cast("binary"))
     .write.parquet(f"{tmp_path}/b/payloads"))
    spark.read.parquet(f"{tmp_path}/a/headers").write.parquet(f"{tmp_path}/b/headers")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, f"{tmp_path}/b").collect()


@pytest.mark.parametrize("old,new", [("sha1:", "sha1:A"), ("Content-Length: 4", "Content-Length: 5")])
def test_header_that_contradicts_its_payload_stops_the_read(spark, tmp_path, old, new):
    df = spark.createDataFrame([(1, "http://a", "text")], "page_id long, url string, html string")
    warc.write_archive(df, f"{tmp_path}/a")
    # Deliberately corrupted for this test.
    (spark.read.parquet(f"{tmp_path}/a/headers").withColumn("header", F.replace("header", F.lit(old), F.lit(new)))
     .write.parquet(f"{tmp_path}/b/headers"))
    spark.read.parquet(f"{tmp_path}/a/payloads").write.parquet(f"{tmp_path}/b/payloads")
    with pytest.raises(Exception, match="header does not match"):
        warc.read_archive(spark, f"{tmp_path}/b").collect()
