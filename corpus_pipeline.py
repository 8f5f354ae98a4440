"""Turn raw documents into a token corpus for language-model training.

Toxic documents go, one document of every near-duplicate group stays, long
passages are kept once, sources are mixed to their target weights, and what is
left is encoded. Every stage works on the stored result of the one before, so a
failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm import bpe, mixing, simhash, substrings, toxicity
from innkeep.llm.queries import labelled_documents, table, text_batches
from innkeep.session import new_run_dir
from innkeep.sources.tables import write_table

TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below ``TOXIC_FROM``; the model learns from the labelled ones."""
    model = toxicity.train(labelled_documents(docs, table(spark, sf_dir, "labels")))
    return (toxicity.score_toxicity(docs, model, score="_toxicity")
            .filter(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group whose SimHash fingerprints are at most 3 bits apart."""
    text_batches(spark)
    return simhash.keep_first_of_group(docs, shingle=3, distance=3)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the 50-word passages of earlier ones; emptied documents stay as empty texts."""
    text_batches(spark)
    cut = substrings.remove_repeats(docs, removed="_removed")
    length = F.when(F.col("_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast("long")).drop("_removed")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source meets its target size."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and their number."""
    text_batches(spark)
    encoded = bpe.encode_documents(docs, bpe.default_model("word_bpe_49k.json"))
    return encoded.select("doc_id", "lang", "source", "token_ids",
                          F.size("token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, storing the result of each."""
    folder = new_run_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/stage-{i}")
    return docs
