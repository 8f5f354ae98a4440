"""Approximate nearest neighbours by cross-polytope hashing.

Vectors are scaled to the unit sphere (one extra component keeps the order of
inner products), turned by fast Hadamard pseudo-rotations and assigned to the
nearest signed axis, once per table. A query visits the cells of the axes it is
nearest to; every row found there is scored exactly. The number of cells is
fitted on a bounded sample against brute force, for a wanted recall.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.vectors import best_columns, matrix, ranked, usable

TABLES = 3

# Vectors and queries of the sample on which the number of probes is fitted.
SAMPLE_ROWS = 8_192
SAMPLE_QUERIES = 256

# Rows and queries that one task compares at once; larger cells are cut into blocks.
CELL_ROWS = 8_192
QUERY_ROWS = 16_384

# Tables with more rows than this join two axes per key, for smaller cells, if the
# nearest of them reach the wanted recall.
ONE_AXIS_ROWS = 20_000_000

# Axes per rotation that a query considers when two axes are joined.
NEAR_AXES = 64


def hadamard(x: np.ndarray) -> np.ndarray:
    """Normalised fast Walsh-Hadamard transform of every row; the width is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        pair = x.reshape(n, width // (2 * step), 2, step)
        x = np.concatenate([pair[:, :, :1] + pair[:, :, 1:], pair[:, :, :1] - pair[:, :, 1:]],
                           axis=2).reshape(n, width)
        step *= 2
    return x / np.sqrt(width)


class CrossPolytope:
    """Signed-axis cells of unit vectors in several tables."""

    def __init__(self, width: int, longest: float, axes: int = 1, seed: int = 5):
        self.longest, self.width, self.axes = longest, width, axes
        self.turned = 1 << (width + 1 - 1).bit_length()
        signs = np.random.default_rng(seed).integers(0, 2, (TABLES, axes, 3, self.turned))
        self.signs = 2.0 * signs - 1.0
        self.cells = (2 * self.turned) ** axes

    def lift(self, rows: np.ndarray, query: bool) -> np.ndarray:
        """Unit vectors whose inner products order as those of the given ones."""
        out = np.zeros((len(rows), self.turned))
        scale = np.linalg.norm(rows, axis=1, keepdims=True) if query else self.longest
        out[:, :self.width] = rows / scale
        if not query:
            out[:, self.width] = np.sqrt(np.maximum(0.0, 1 - (out ** 2).sum(axis=1)))
        return out

    def _turn(self, unit: np.ndarray, table: int, axis: int) -> np.ndarray:
        for signs in self.signs[table, axis]:
            unit = hadamard(unit * signs)
        return np.concatenate([unit, -unit], axis=1)

    def cell_of(self, rows: np.ndarray) -> np.ndarray:
        """The cell of each row in every table."""
        unit, out = self.lift(rows, False), []
        for table in range(TABLES):
            cell = np.zeros(len(rows), dtype=np.int64)
            for axis in range(self.axes):
                cell = cell * 2 * self.turned + self._turn(unit, table, axis).argmax(axis=1)
            out.append(table * self.cells + cell)
        return np.stack(out, axis=1)

    def probes(self, rows: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest cells of each query in every table, nearest first."""
        unit, out = self.lift(rows, True), []
        for table in range(TABLES):
            near, cells = np.zeros((len(rows), 1)), np.zeros((len(rows), 1), dtype=np.int64)
            for axis in range(self.axes):
                turned = self._turn(unit, table, axis)
                most = turned.shape[1] if self.axes == 1 else NEAR_AXES
                at = np.argsort(-turned, axis=1, kind="stable")[:, :most]
                near = (near[:, :, None] + np.take_along_axis(turned, at, axis=1)[:, None]) \
                    .reshape(len(rows), -1)
                cells = (cells[:, :, None] * 2 * self.turned + at[:, None]).reshape(len(rows), -1)
            order = np.argsort(-near, axis=1, kind="stable")[:, :count]
            out.append(table * self.cells + np.take_along_axis(cells, order, axis=1))
        return np.concatenate(out, axis=1)


def fit_probes(index: CrossPolytope, rows: np.ndarray, k: int, recall: float) -> int | None:
    """Fewest probes per table with which sampled queries find ``recall`` of their neighbours.

    None if the cells that a query considers do not hold so many; with one axis
    it considers all cells, which always do.
    """
    queries = rows[:SAMPLE_QUERIES]
    scores = queries @ rows.T
    np.fill_diagonal(scores[:, :len(queries)], -np.inf)
    wanted = best_columns(scores, min(k, max(len(rows) - 1, 1)))
    most = min(index.cells, NEAR_AXES ** index.axes if index.axes > 1 else index.cells)
    probes = index.probes(queries, most).reshape(len(queries), TABLES, most)
    cells = index.cell_of(rows)[wanted]
    # The turn at which each true neighbour's cell is visited first, over the tables.
    turn = np.full(wanted.shape, most)
    for table in range(TABLES):
        for q in range(len(queries)):
            place = np.full(index.cells, most) if index.axes == 1 else None
            mine = probes[q, table] - table * index.cells
            aim = cells[q, :, table] - table * index.cells
            if place is not None:
                place[mine] = np.arange(most)
                seen = place[aim]
            else:
                hit = mine[None, :] == aim[:, None]
                seen = np.where(hit.any(axis=1), hit.argmax(axis=1), most)
            turn[q] = np.minimum(turn[q], seen)
    needed = int(np.quantile(turn, recall, method="higher")) + 1
    return needed if needed <= most else None


def rounded_keys(scores: np.ndarray, k: int) -> np.ndarray:
    """Whole numbers that order each row's scores near its ``k``-th best, ties to the earlier column.

    Scores are rounded to 44 bits of the ``k``-th best one, so that equal vectors
    tie whatever the order of their sums, and however long other vectors are.
    """
    count = scores.shape[1]
    if count <= k:
        return scores
    last = np.abs(np.partition(scores, count - k, axis=1)[:, [count - k]])
    near = np.clip(scores / np.maximum(last, 1e-300), -2, 2)
    return np.rint(near * 2.0 ** 44).astype(np.int64) * (1 << 17) - np.arange(count)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95,
                       id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: rows of ``vectors`` with the largest inner products.

    Scores are exact, in double precision; which rows are found is approximate,
    with about the wanted ``recall``. A query whose cells hold fewer than ``k``
    rows is compared with all rows, so every query gets ``k`` of them, or all if
    there are fewer. Rows with the query's own id are no candidates and ties go to
    the smaller id. Rows without id, without vector,
    with NULL or non-finite components or with length zero take no part.
    Shorter vectors count as padded with zeros; repeated rows count once.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    rows, asked = (usable(df, id, vector).withColumn("norm", norm).filter("norm > 0")
                   for df in (vectors, queries))
    count, width, longest = rows.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max("norm")).first()
    asking, wide = asked.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(width or 1, wide or 1)
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toPandas()
    sample = matrix(drawn["vector"], width)
    for axes in (1,) if count <= ONE_AXIS_ROWS else (2, 1):
        index = CrossPolytope(width, longest or 1.0, axes)
        probes = fit_probes(index, sample, k, recall) if len(sample) > 1 else 1
        if probes:
            break
    parts = max(ceil(asking / QUERY_ROWS), 1)

    @F.pandas_udf("array<long>")
    def own_cells(column: pd.Series) -> pd.Series:
        return pd.Series(list(index.cell_of(matrix(column, width))), dtype=object)

    @F.pandas_udf("array<long>")
    def near_cells(column: pd.Series) -> pd.Series:
        return pd.Series(list(index.probes(matrix(column, width), probes)), dtype=object)

    placed = rows.select("id", "vector", F.explode(own_cells("vector")).alias("cell"))
    sizes = placed.groupBy("cell").agg(
        F.ceil(F.count(F.lit(1)) / CELL_ROWS).cast("int").alias("blocks"))
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    # A cell's blocks are numbered from its first, so rows need no count of their cell.
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks")).cast("int")
    filed = (placed.join(sizes, "cell").select("id", "vector", "cell", block.alias("block"))
             .select("*", every_part.alias("part")))

    def visits(queries: DataFrame, cells: F.Column) -> DataFrame:
        return (queries.select("id", "vector", F.explode(cells).alias("cell")).join(sizes, "cell")
                .select("id", "vector", "cell",
                        F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"),
                        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")))

    def compare(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or rows.empty:
            return pd.DataFrame({"query_id": pd.Series(dtype="int64"),
                                 "vec_id": pd.Series(dtype="int64"),
                                 "score": pd.Series(dtype="float64")})
        rows = rows.drop_duplicates("id").sort_values("id")
        ids, query_ids = rows["id"].to_numpy(), asked["id"].to_numpy()
        a, b = matrix(asked["vector"], width), matrix(rows["vector"], width)
        scores = a @ b.T
        scores[ids[None, :] == query_ids[:, None]] = -np.inf
        at = best_columns(rounded_keys(scores, k), k)
        who = np.repeat(np.arange(len(a)), at.shape[1])
        at = at.ravel()
        other = ids[at] != query_ids[who]
        who, at = who[other], at[other]
        return pd.DataFrame({"query_id": query_ids[who], "vec_id": ids[at],
                             "score": np.einsum("ij,ij->i", a[who], b[at])})

    keys = ("cell", "block", "part")

    def search(sent: DataFrame) -> DataFrame:
        found = (sent.groupBy(*keys).cogroup(filed.groupBy(*keys))
                 .applyInPandas(compare, "query_id long, vec_id long, score double"))
        return ranked(found, k, TABLES)

    found = search(visits(asked, near_cells("vector"))).checkpoint()
    full = found.filter(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = asked.join(full, "id", "left_anti")
    if short.isEmpty():
        return found
    # The cells of the first table hold every row once.
    rest = search(visits(short, F.sequence(F.lit(0), F.lit(index.cells - 1))))
    return found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(rest)
