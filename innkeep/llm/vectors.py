"""Helpers shared by the vector searches."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """``id, vector`` (as doubles) of the rows whose vector is set and finite throughout."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & F.col("vector").isNotNull()).filter(finite))


def matrix(column: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of a matrix; shorter ones are padded with zeros."""
    if all(len(v) == width for v in column):
        return np.array(column.tolist(), dtype=np.float64).reshape(-1, width)
    out = np.zeros((len(column), width))
    for i, v in enumerate(column):
        out[i, :len(v)] = v
    return out


def best_columns(keys: np.ndarray, k: int) -> np.ndarray:
    """Per row, the positions of the ``k`` largest keys, in no order."""
    if keys.shape[1] <= k:
        return np.tile(np.arange(keys.shape[1]), (len(keys), 1))
    return np.argpartition(keys, keys.shape[1] - k, axis=1)[:, -k:]


def ranked(found: DataFrame, k: int, copies: int = 1) -> DataFrame:
    """The ``k`` best ``query_id, rank, vec_id, score`` per query, ties to the smaller id.

    A pair may be found up to ``copies`` times with the same score.
    """
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    if copies > 1:
        # Thin the rows out before they are shuffled, then drop repeats.
        found = (found.withColumn("rank", F.row_number().over(order))
                 .filter(F.col("rank") <= k * copies).dropDuplicates(["query_id", "vec_id"]))
    return (found.withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
