"""Ranking that stays parallel: top-k per huge group, and equal bands over a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.sources.tables import write_table


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", spread_by: str | None = None,
                    buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be a total order).

    Ranking in one window per group would sort a hot group in one task. Instead
    rows are first ranked within ``(group, bucket)``, where the bucket is a hash
    of ``spread_by``; only each bucket's top ``k`` survive, so the final
    per-group ranking sees at most ``k x buckets`` rows per group. The result
    is exact because a row outside its bucket's top ``k`` cannot be in the
    group's top ``k``.
    """
    if spread_by is not None:
        bucket = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))
        local = Window.partitionBy(*group, "_bucket").orderBy(*order)
        df = (df.withColumn("_bucket", bucket)
              .withColumn("_local", F.row_number().over(local))
              .filter(F.col("_local") <= k).drop("_bucket", "_local"))
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .filter(F.col(rank_col) <= k))


def equal_bands(df: DataFrame, by: str, key: str, bands: int, folder: str,
                band_col: str = "band") -> DataFrame:
    """Number ``df`` 1..``bands`` from the largest ``by`` down, in bands of equal size.

    Sizes differ by at most one, larger bands first. A window over the whole table
    would sort it in one task. Here ranges of ``by`` are sorted side by side, and
    each starts where the sizes of the ranges before it end. ``key`` spreads equal
    values. The ranges are written to ``folder``, as a second reading might cut them
    elsewhere.
    """
    ranges = write_table(df.repartitionByRange(F.desc(by), F.col(key))
                         .withColumn("_range", F.spark_partition_id()), folder)
    # One row per range.
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
    starts = sizes.select("_range", before.alias("_start"), F.sum("_size").over(Window.partitionBy()).alias("_all"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(F.desc(by), key)) - 1
    small = F.floor(F.col("_all") / bands)
    larger = F.col("_all") % bands
    in_larger = larger * (small + 1)
    band = F.when(F.col("_place") < in_larger, F.floor(F.col("_place") / (small + 1))).otherwise(
        larger + F.floor((F.col("_place") - in_larger) / F.greatest(small, F.lit(1))))
    return (ranges.withColumn("_place", place).join(starts, "_range")
            .withColumn("_place", F.col("_place") + F.col("_start"))
            .withColumn(band_col, (band + 1).cast("int")).select(*df.columns, band_col))
