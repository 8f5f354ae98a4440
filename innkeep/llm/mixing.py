"""Mix document sources to target shares by repeating or thinning them.

Sizes are summed per source, a repetition rate per source follows, and every
document is emitted ``floor(rate)`` times plus once more with a probability
equal to the rate's fraction, drawn from a hash of its id. Reruns agree, and no
row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# A table of sources up to this many rows is broadcast; a larger one is joined by shuffle.
BROADCAST_SOURCES = 50_000


def count_words(text: str) -> F.Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   most: float) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in code-point order, NULL last, take the ``weights`` in turn and
    split ``share`` times the total size by weight. A target stops at ``most``
    times its source's size; what it cannot take is split again among the
    others. In the end every target is the smaller of its limit and one common
    level times its weight; the level is found with running sums over the
    sources in the order in which they reach their limits.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    every = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(every.rowsBetween(Window.unboundedPreceding, -1)),
                      F.lit(0.0))
    open_weight = F.sum("weight").over(every.rowsBetween(0, Window.unboundedFollowing))
    whole = Window.partitionBy()
    total = F.sum("source_size").over(whole) * F.lit(float(share))
    return (per_source.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("level", (total - full) / open_weight)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level")))
                        .over(whole))
            .select("source", "source_size",
                    F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
             most: float = 2.0, id: str = "doc_id", text: str = "text", source: str = "source",
             seed: int = 17) -> DataFrame:
    """Add ``size, source_size, target, copies`` to every row of ``docs``.

    ``copies`` is how often the mix takes the document. NULL texts have size 0,
    a source without words has target 0 and takes no copies, and a NULL source
    counts as one source. Rows with equal id and size share their draw.
    Existing columns of those four names are replaced.
    """
    sizes = docs.select(F.col(source).alias("source"), count_words(text).alias("size"))
    targets = source_targets(sizes, weights, share, most).select(
        F.col("source").alias("_source"), F.col("source_size").alias("_source_size"),
        F.col("target").alias("_target")).checkpoint()
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id), F.col("size")), 11) \
        / F.lit(float(1 << 53))
    copies = (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("int")
    return (docs.withColumn("size", count_words(text))
            .join(targets, F.col(source).eqNullSafe(F.col("_source")))
            .withColumn("source_size", F.col("_source_size"))
            .withColumn("target", F.col("_target"))
            .withColumn("copies", copies)
            .drop("_source", "_source_size", "_target"))


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each row as often as the plan takes it."""
    planned = plan_mix(docs.select(F.struct(*docs.columns).alias("_row"),
                                   *[F.col(settings.get(k, v)).alias(v) for k, v in
                                     (("id", "doc_id"), ("text", "text"), ("source", "source"))]),
                       **{k: v for k, v in settings.items() if k not in ("id", "text", "source")})
    return (planned.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select("_row.*"))
