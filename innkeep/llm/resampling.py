"""Importance resampling towards a target collection by hashed n-grams.

A document's weight is the sum of log ratios between target and corpus over the
hash buckets of its n-grams. Random noise from a hash of its id turns the largest
weights into a draw without replacement.

A table of 256 bytes lower-cases A-Z and blanks separators directly in UTF-8, so
that ``bytes.split`` gives the words. The CRC-32 of an n-gram is continued from
that of its first words, and every task counts its buckets before anything is
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.session import new_run_dir
from innkeep.sources.tables import write_table

BUCKETS = 10_000

# Lower-case for A-Z, a blank for every other ASCII character that is no letter or digit.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
             for b in range(256))

# Words that are counted at a time, so that long texts need no more memory than short ones.
PIECE_BYTES = 1 << 20


def _pieces(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text, in lists; a piece ends where a word does."""
    folded = (text or "").encode("utf-8").translate(FOLD)
    start = 0
    while start < len(folded):
        end = folded.find(b" ", start + PIECE_BYTES)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


def feature_hashes(text: str | None, longest: int) -> Iterator[np.ndarray]:
    """The CRC-32 of every run of 1 to ``longest`` consecutive words, joined by blanks.

    The hash of a run seeds that of the run with one more word.
    """
    last: list[bytes] = []
    for words in _pieces(text):
        words = last + words
        runs = list(map(crc32, words))
        tails = [b" " + word for word in words] if longest > 1 else []
        for length in range(1, longest + 1):
            if length > 1:
                runs = list(map(crc32, tails[length - 1:], runs))
            # Runs that end among the last words of the piece before were hashed there.
            yield np.array(runs[max(len(last) - length + 1, 0):], dtype=np.uint32)
        last = words[len(words) - longest + 1:] if longest > 1 else []


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS,
                  text: str = "text") -> np.ndarray:
    """Features of all texts per bucket; every task sends one row per bucket at most."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for value in batch["text"]:
                for hashes in feature_hashes(value, longest):
                    total += np.bincount(hashes % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    out = np.zeros(buckets, dtype=np.int64)
    parts = docs.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, n long")
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """``floor(1000 * ln(ratio))`` per bucket, from smoothed shares in target and corpus."""
    all_corpus, all_target = (float(c.sum() + len(c)) for c in (corpus, target))
    return np.array([floor(1000 * log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1, text: str = "text") -> DataFrame:
    """Add ``n_words, n_features, weight`` to every row; a text without words weighs 0."""
    buckets = len(gains)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def measure(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            words = features = weight = 0
            for at, hashes in enumerate(feature_hashes(value, longest)):
                features += len(hashes)
                weight += int(gains[hashes % np.uint32(buckets)].sum())
                # Every piece of a text starts with its runs of one word.
                words += 0 if at % longest else len(hashes)
            rows.append((words, features, weight))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    return docs.withColumn("_m", measure(F.col(text))).select(
        *[c for c in docs.columns if c not in ("n_words", "n_features", "weight")], "_m.*")


def gumbel_noise(id: str, seed: int = 2024) -> Column:
    """Thousandths of standard Gumbel noise from a hash of seed and id; a NULL id is an empty text."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0)))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
             longest: int = 1, buckets: int = BUCKETS, id: str = "doc_id",
             text: str = "text") -> DataFrame:
    """``id, n_words, n_features, weight, score, rank`` of every row of ``docs``.

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    those with the highest scores; ``rank`` counts them from 1, ties going to the
    smaller id, and is NULL for all others. Features are counted over all of
    ``docs`` and ``target``. NULL and empty texts have no features and weigh 0;
    an empty target makes all buckets equally likely there. Rows that repeat an
    id share its noise.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets, text),
                         bucket_counts(target, longest, buckets, text))
    scored = weigh(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), gains, longest) \
        .select("id", "n_words", "n_features", "weight",
                (F.col("weight") + gumbel_noise("id")).alias("score"),
                (F.col("n_words") >= least_words).alias("fit"))
    folder = new_run_dir(docs.sparkSession, "resampling")
    stored = write_table(scored, f"{folder}/scored")
    # Ranges of the final order are numbered, stored, and sorted one by one.
    order = [F.desc("fit"), F.desc("score"), F.asc_nulls_last("id")]
    ranges = write_table(stored.repartitionByRange(*order).withColumn("part", F.spark_partition_id()),
                         f"{folder}/ranges")
    sizes = ranges.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.count_if("fit").alias("fit"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.broadcast(sizes.select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0))
                                      .alias("before")))
    drawn = (sizes.agg(F.sum("fit")).first()[0] or 0) * percent // 100
    rank = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return (ranges.join(before, "part").withColumn("rank", rank.cast("long"))
            .select(F.col("id").alias(id), "n_words", "n_features", "weight", "score",
                    F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")))
