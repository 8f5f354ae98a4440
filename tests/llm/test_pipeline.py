"""The stages of the corpus pipeline and the queries over a whole folder, on made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from innkeep.llm import queries, topk

DOCUMENTS = ("doc_id long, text string, lang string, source string, n_chars long, "
             "size string, score string, id string, _id string, _drop string")


def made_up_documents():
    """Clean and insulting texts, copies, a shared passage, and empty, missing and very long ones."""
    draw = random.Random(7)

    def words(n):
        return " ".join(draw.choice("bdfgklmnprst") + draw.choice("aeiou") + draw.choice("bdklmnrst")
                        + draw.choice("aeiou") for _ in range(n))

    texts = {i: words(90) for i in range(200)}
    texts |= {i: f"{words(40)} you pathetic scumbag {words(40)}" for i in range(200, 260)}
    passage = words(70)
    texts |= {300: f"{words(20)} {passage}", 301: f"{passage} {words(30)}",
              310: texts[5], 311: texts[5], 320: None, 321: "", 322: words(150_000), 323: " \n"}
    rows = [(i, t, "en", None if i % 9 == 0 else "ab"[i % 2], len(t or ""), "x", "x", "x", "x", "x")
            for i, t in texts.items()]
    return rows + [rows[7]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = made_up_documents()
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, int(200 <= i < 260)) for i in range(260)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, rows[0][1])], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_toxic_documents_go_and_all_others_stay(spark, folder, docs):
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept) == [i for i in ids(docs) if not 200 <= i < 260]


def test_one_document_of_a_group_of_copies_stays(spark, folder, docs):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    # Texts without words have equal fingerprints, so they count as copies of each other.
    assert ids(kept) == [i for i in ids(docs) if i not in (310, 311, 321, 323)]


def test_shared_passages_stay_once(spark, folder, docs):
    cut = {r["doc_id"]: r for r in corpus_pipeline.drop_repeated_passages(spark, docs, folder).collect()}
    before = {r["doc_id"]: r for r in docs.collect()}
    assert list(cut[0].asDict()) == docs.columns
    assert {i for i in cut if cut[i]["text"] != before[i]["text"]} == {301, 310, 311}
    assert cut[301]["text"] == " ".join(before[301]["text"].split()[70:])
    assert cut[310]["text"] == "" and cut[310]["n_chars"] == 0
    assert cut[301]["n_chars"] == len(cut[301]["text"])


def test_mixing_repeats_or_leaves_out_whole_documents(spark, folder, docs):
    mixed = corpus_pipeline.mix_to_weights(spark, docs.filter("coalesce(doc_id, 0) <> 322"), folder)
    assert mixed.columns == docs.columns
    assert mixed.select("doc_id", "text").distinct().exceptAll(docs.select("doc_id", "text").distinct()).isEmpty()
    assert set(ids(mixed)) <= set(ids(docs)) and mixed.count() > docs.count()


def test_encoding_returns_ids_for_every_document(spark, folder, docs):
    rows = {r["doc_id"]: r for r in corpus_pipeline.encode(spark, docs, folder).collect()}
    assert set(rows) == set(ids(docs))
    assert rows[320]["token_ids"] == rows[321]["token_ids"] == [] and rows[320]["n_tokens"] == 0
    assert rows[322]["n_tokens"] >= 150_000


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_accept_an_empty_table(spark, folder, docs, name, stage):
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_whole_pipeline(spark, folder, docs):
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "lang", "source", "token_ids", "n_tokens"]
    assert set(ids(out)) <= {i for i in ids(docs) if not 200 <= i < 260 and i not in (310, 311, 321, 323)}


COLUMNS = {
    queries.document_toxicity: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.document_quality: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.document_token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.document_near_duplicates: "doc_id bigint, fingerprint string, component_id bigint",
    queries.document_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.document_encodings: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.document_repeats_removed: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    queries.document_shards: ("doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, "
                              "slot bigint, grown_shard int, virtual_slot int"),
    queries.document_resampling: "doc_id bigint, n_features bigint, weight bigint, score bigint, rank bigint",
}


@pytest.mark.parametrize("query", COLUMNS, ids=lambda q: q.__name__)
def test_queries_return_one_row_per_document(spark, folder, docs, query):
    out = query(spark, folder)
    assert ", ".join(f"{n} {t}" for n, t in out.dtypes) == COLUMNS[query]
    assert ids(out) == ids(docs)


def test_fingerprints_and_held_out_rows(spark, folder):
    from zlib import crc32

    prints = {r["doc_id"]: r for r in queries.document_near_duplicates(spark, folder).collect()}
    assert prints[5]["fingerprint"] == prints[310]["fingerprint"] and prints[311]["component_id"] == 5
    assert prints[320]["fingerprint"] == "0" * 16
    held = spark.range(50).select("id", queries.held_out("id")).collect()
    assert all(r[1] == (crc32(str(r[0]).encode()) % 5 == 0) for r in held)


def test_exact_search_skips_blocks_of_clustered_vectors(monkeypatch):
    import numpy as np

    draw = np.random.default_rng(5)
    rows = np.repeat(np.eye(16) * 1000, 256, axis=0) + draw.integers(-20, 20, (4096, 16))
    scored = []
    best = topk.best_columns
    monkeypatch.setattr(topk, "best_columns", lambda keys, k: scored.append(keys.shape[0]) or best(keys, k))
    queries_ = rows[::64]
    topk.search_shard(np.arange(0, 4096, 64), queries_, np.arange(4096), rows, 5)
    assert sum(scored) < 0.2 * len(queries_) * (4096 / topk.BLOCK_ROWS)
