"""Exact top-k search by integer inner product, with block-at-a-time pruning.

Vectors are dealt into shards. Inside a shard, similar vectors stand together in
blocks, each with the largest and smallest value of every component. These give
an upper bound of any score in the block. A query visits the blocks in the order
of their bounds and stops when the next bound is below its k-th best score.

How much that saves depends on the data. Vectors in clusters skip most blocks. With
random directions every block's bound lies above the best scores, and all are visited.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.vectors import best_columns, matrix, ranked, usable

BLOCK_ROWS = 128

# Vectors in one shard, and queries answered together against one shard.
SHARD_ROWS = 32_768
QUERY_ROWS = 8_192

# Shards that even a small table is dealt into, so that several machines work.
LEAST_SHARDS = 12

LARGEST = np.iinfo(np.int64).max


def whole_steps(column: pd.Series, width: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, kept as exact whole doubles."""
    return np.floor(matrix(column, width) * scale)


def search_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of one shard per query: query positions, row ids and scores."""
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    size = rows.shape[1] * max(np.abs(rows).max(initial=0), 1) * max(np.abs(queries).max(initial=0), 1)
    # Above 2**53 doubles lose units: go on with Python's unbounded integers.
    exact = size < 2 ** 53 and size * len(ids) < 2 ** 62
    kind = np.int64 if exact else object
    whole = (lambda x: x.astype(np.int64)) if exact else (
        lambda x: np.array([[int(v) for v in r] for r in x], dtype=object).reshape(x.shape))
    if not exact:
        queries, rows = whole(queries), whole(rows)
    none = -(2 ** 63) + 1 if exact else -(10 ** 700)
    # One number holds score and id order: larger scores first, then smaller ids.
    place = np.arange(len(ids)).astype(kind)
    near = np.lexsort((np.abs(rows).argmax(axis=1) if exact else place,))
    blocks = [near[i:i + BLOCK_ROWS] for i in range(0, len(near), BLOCK_ROWS)]
    high = np.stack([rows[b].max(axis=0) for b in blocks])
    low = np.stack([rows[b].min(axis=0) for b in blocks])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), k), none, dtype=kind)
    for turn in range(len(blocks)):
        at = visits[:, turn]
        bound = bounds[np.arange(len(queries)), at]
        worst = best.min(axis=1)
        open_ = np.flatnonzero((worst == none) | (whole(bound[:, None])[:, 0] * len(ids) >= worst))
        if not len(open_):
            break
        for b in np.unique(at[open_]):
            who = open_[at[open_] == b]
            block = blocks[b]
            keys = whole(queries[who] @ rows[block].T) * len(ids) - place[block]
            keys[ids[block][None, :] == query_ids[who][:, None]] = none
            both = np.concatenate([best[who], keys], axis=1)
            best[who] = np.take_along_axis(both, best_columns(both, k), axis=1)
    who, slot = np.nonzero(best != none)
    keys = best[who, slot]
    rank = (-keys) % len(ids)
    scores = (keys + rank) // len(ids)
    return who, ids[rank.astype(np.int64)], np.clip(scores, -LARGEST, LARGEST).astype(np.int64)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
                       id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best rows of ``vectors`` per query.

    Components are turned into ``floor(scale * x)``. Rows with the query's own
    id are no candidates; ties go to the smaller id. Rows without id, without
    vector or with NULL or non-finite components take no part. Shorter vectors
    count as padded with zeros, repeated rows as separate candidates, and
    scores beyond 64 bits are cut to the largest ``bigint``.
    """
    rows, asked = usable(vectors, id, vector), usable(queries, id, vector)
    count, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    asking, wide = asked.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(width or 0, wide or 0, 1)
    shards = max(ceil(count / SHARD_ROWS), min(LEAST_SHARDS, ceil(count / BLOCK_ROWS)), 1)
    parts = max(ceil(asking / QUERY_ROWS), 1)

    def deal(df: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        return df.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(own)).cast("int")
                         .alias(names[0]), every.alias(names[1]))

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        query_ids = asked["id"].to_numpy()
        who, found, scores = search_shard(
            query_ids, whole_steps(asked["vector"], width, scale),
            rows["id"].to_numpy(), whole_steps(rows["vector"], width, scale), k)
        return pd.DataFrame({"query_id": query_ids[who], "vec_id": found, "score": scores})

    found = (deal(asked, parts, shards, ("part", "shard")).groupBy("shard", "part")
             .cogroup(deal(rows, shards, parts, ("shard", "part")).groupBy("shard", "part"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    return ranked(found, k)
