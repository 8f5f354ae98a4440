"""The corpus operators applied to the tables of one folder, each taking ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm import (
    bpe, compression, mixing, neighbours, quality, resampling, sharding, simhash, substrings,
    token_counts, topk, toxicity, warc)
from innkeep.session import new_run_dir
from innkeep.sources.tables import write_table


def text_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Hand texts to Python ``rows`` at a time in this session.

    Spark's default of 10,000 rows takes hundreds of megabytes when texts are long.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table of the folder, with the session set up for long texts."""
    text_batches(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def held_out(id: str = "doc_id") -> Column:
    """True for the fifth of all documents whose labels no model may learn from."""
    return F.crc32(F.col(id).cast("string")) % 5 == 0


def labelled_documents(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000) -> DataFrame:
    """``doc_id, text, quality, toxic`` of at most ``most_rows`` labelled documents to learn from.

    The rows are those whose ids have the smallest hashes. Their bounded number
    lets Spark send the labels to the documents rather than shuffle all texts.
    """
    drawn = labels.filter(~held_out()).orderBy(F.xxhash64("doc_id")).limit(most_rows)
    return (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .select("doc_id", "text", "quality", "toxic").checkpoint())


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, with 1 predicted from 0.5 on."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    model = toxicity.train(labelled_documents(docs, table(spark, source_dir, "labels")))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, source_dir: str, context: int = 1024) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds the context length."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, bpe.default_model("byte_bpe_50k.json"))
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > context).alias("over_limit"))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                         .alias("fingerprint"), "component_id")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mixed corpus takes, with its source's target."""
    docs = table(spark, source_dir, "documents").select("doc_id", "source", "text")
    return mixing.plan_mix(docs).select("doc_id", "size", "source_size", "target",
                                        (F.col("size") * F.col("copies")).alias("taken"))


def document_encodings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids and decoded text of every document, as digests."""
    model = bpe.default_model("word_bpe_49k.json")
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_documents(docs, model).select("doc_id", "token_ids")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.decode_documents(encoded, model).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, then read the archive back: one row per record."""
    folder = new_run_dir(spark, "web-archive")
    warc.write_archive(table(spark, source_dir, "pages"), folder)
    return warc.read_archive(spark, folder).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest rows found for every twentieth embedding."""
    vectors = table(spark, source_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), 20)


def embedding_top_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 best integer inner products of every fiftieth embedding, exactly."""
    vectors = table(spark, source_dir, "embeddings")
    return topk.top_inner_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0), 5)


def document_repeats_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the 50-word passages of earlier ones."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    kept = substrings.remove_repeats(docs.withColumn("n_words", mixing.count_words("text")))
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(mixing.WORD), F.lit(0))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, with 1 predicted from 0.3 on."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    network = quality.train(labelled_documents(docs, table(spark, source_dir, "labels")))
    return quality.score_quality(docs, network).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, source_dir: str, shards: int = 16) -> DataFrame:
    """The shard of every document and its number there; shards hold about equally many bytes."""
    folder = new_run_dir(spark, "shards")
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    slotted = write_table(sharding.with_slots(docs).select(
        "doc_id", "size", crc.alias("text_crc32"), "virtual_slot"), f"{folder}/slotted")
    sharding.rebalance(spark, folder, sharding.slot_sizes(slotted), shards)
    placed = sharding.place_in_shards(slotted, sharding.read_map(spark, folder),
                                      ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_resampling(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the longer documents, drawn towards the benchmark texts: weights, scores, ranks."""
    drawn = resampling.resample(table(spark, source_dir, "documents"),
                                table(spark, source_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding as 16 codebook indexes, with its error and that of its label."""
    coded, books = compression.compress(table(spark, source_dir, "embeddings"))
    stored = write_table(coded, f"{new_run_dir(spark, 'codes')}/codes")
    digits = F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    return compression.label_errors(stored).select(
        F.col("id").alias("vec_id"), F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(compression.codebooks_digest(books)).alias("codebooks_sha256"))
