"""Reproducible Bernoulli sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 30


def keep_with_probability(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of ``key`` and ``seed``.

    Unlike ``DataFrame.sample`` the decision does not depend on partitioning
    or task order, so the same seed and input give the same sample on any
    cluster. Every stratum (for example each channel) is sampled at the same
    rate, independently per row.
    """
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(_BUCKETS)) / F.lit(float(_BUCKETS))
    return df.filter(u < F.lit(fraction))
