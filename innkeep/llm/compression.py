"""Vector compression: each part of a vector becomes the index of its nearest codebook entry.

The codebooks are fitted with Lloyd's algorithm. Vectors stay in the partition
where they are read. Blocks of them carry one cover tree per part of the vector.
A node of a tree stands for a run of the block's rows in tree order, so running
sums give the sum of any subtree. If the nearest entry of a node's centre is
nearer than the second by more than twice the node's radius, the triangle
inequality gives the whole subtree to that entry. Other nodes are opened, and
only rows of leaves that stay ambiguous are compared one by one.

Components are whole numbers, so sums, distances and ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.sizes import broadcast_if_small
from innkeep.llm.vectors import matrix, usable
from innkeep.session import new_run_dir
from innkeep.sources.tables import write_table

# Vectors per block, each with its own trees.
BLOCK_ROWS = 16_384

# Nodes with at most this many rows are leaves.
LEAF_ROWS = 8

# Children of one node that get a ball of their own; rows outside all of them form one more child.
MOST_BALLS = 48

# Largest sum of squares that double precision holds exactly.
EXACT = 2.0 ** 53


@dataclass
class Forest:
    """Cover trees over rows; a node is a run of ``order``, and its centre is the run's first row.

    ``level`` numbers the nodes' levels from the roots; a node's children are the
    nodes of the next level inside its run, found through ``child`` and ``children``.
    """
    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    children: np.ndarray


def _square(x: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", x, x)


def cover_forest(points: np.ndarray, roots: np.ndarray) -> Forest:
    """One cover tree for each run of ``points``; ``roots`` holds the starts of the runs.

    Level by level, the balls of the children have half their parent's radius.
    All nodes of a level are split together: in every turn each node takes its
    first row that no ball covers yet as the next centre.
    """
    order = np.arange(len(points))
    starts, ends = roots, np.r_[roots[1:], len(points)]
    levels, made = [], 0
    while len(starts):
        sizes = ends - starts
        node = np.repeat(np.arange(len(starts)), sizes)
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)
        far = _square(points[order[at]] - points[order[np.repeat(starts, sizes)]])
        radius = np.maximum.reduceat(far, np.cumsum(sizes) - sizes)
        split = (sizes > LEAF_ROWS) & (radius > 0)
        reach = radius / 4
        ball = np.full(len(at), MOST_BALLS)
        bare = np.flatnonzero(split[node])
        for turn in range(MOST_BALLS):
            if not len(bare):
                break
            owner = node[bare]
            first = np.r_[True, owner[1:] != owner[:-1]]
            centre = bare[first][np.cumsum(first) - 1]
            covered = _square(points[order[at[bare]]] - points[order[at[centre]]]) <= reach[owner]
            ball[bare[covered]] = turn
            bare = bare[~covered]
        inner = np.flatnonzero(split[node])
        sorted_ = inner[np.lexsort((ball[inner], node[inner]))]
        order[at[inner]] = order[at[sorted_]]
        key = node[sorted_] * (MOST_BALLS + 1) + ball[sorted_]
        opens = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, np.int64)
        parents = node[sorted_[opens]]
        children = np.bincount(parents, minlength=len(starts))
        made += len(starts)
        levels.append((starts, ends, np.sqrt(radius), made + np.cumsum(children) - children, children))
        next_starts = at[inner[opens]]
        closes = np.r_[opens[1:], len(inner)] - 1
        starts, ends = next_starts, (at[inner[closes]] + 1 if len(opens) else next_starts)
    return Forest(order, *(np.concatenate(c) for c in zip(*levels)))


def unique_entries(book: np.ndarray) -> np.ndarray:
    """Entries that no earlier one equals. The others never win a tie, so nothing is assigned to them."""
    seen = np.zeros(len(book), dtype=bool)
    seen[np.unique(book, axis=0, return_index=True)[1]] = True
    return np.flatnonzero(seen)


def assign(points: np.ndarray, forest: Forest, roots: np.ndarray,
           books: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of every row in tree order, and sums and counts per part and entry.

    ``books`` holds the entries of each tree's codebook. Ties go to the lower index.
    """
    entries, width = books[0].shape
    running = np.zeros((len(points) + 1, width))
    np.cumsum(points[forest.order], axis=0, out=running[1:])
    codes = np.zeros(len(points), dtype=np.int64)
    sums, counts = np.zeros((len(roots), entries, width)), np.zeros((len(roots), entries), np.int64)
    for tree, book in enumerate(books):
        live = unique_entries(book)
        near = book[live].astype(np.float64)

        def distances(rows: np.ndarray) -> np.ndarray:
            return _square(rows)[:, None] - 2 * rows @ near.T + _square(near)

        front = np.array([tree])
        while len(front):
            start, end = forest.start[front], forest.end[front]
            far = distances(points[forest.order[start]])
            best = far.argmin(axis=1)
            at = np.arange(len(front))
            nearest = np.sqrt(far[at, best])
            far[at, best] = np.inf
            # A margin far above rounding errors of the roots keeps ties out.
            whole = nearest + 2 * forest.radius[front] < np.sqrt(far.min(axis=1)) * (1 - 1e-12) - 1e-9
            for node, entry in zip(np.flatnonzero(whole), live[best[whole]]):
                codes[start[node]:end[node]] = entry
            np.add.at(sums[tree], live[best[whole]], running[end[whole]] - running[start[whole]])
            np.add.at(counts[tree], live[best[whole]], (end - start)[whole])
            leaf = ~whole & (forest.children[front] == 0)
            rows = _runs(start[leaf], end[leaf])
            for part in np.array_split(rows, len(rows) // 65_536 + 1):
                own = points[forest.order[part]]
                codes[part] = live[distances(own).argmin(axis=1)]
                np.add.at(sums[tree], codes[part], own)
                np.add.at(counts[tree], codes[part], 1)
            opened = front[~whole & ~leaf]
            front = _runs(forest.child[opened], forest.child[opened] + forest.children[opened])
    return codes, sums, counts


def _runs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, the end excluded."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def whole_steps(column: pd.Series, width: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component; too large a component stops the job."""
    steps = np.floor(matrix(column, width) * scale)
    if 4 * width * float(np.abs(steps).max(initial=0)) ** 2 >= EXACT:
        raise ValueError("a vector component is too large for exact distances")
    return steps


def _by_part(steps: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors' parts as rows, one part position after the other, and where each starts."""
    rows = steps.reshape(len(steps), parts, -1).transpose(1, 0, 2).reshape(len(steps) * parts, -1)
    return rows, np.arange(parts) * len(steps)


BLOCK_SCHEMA = "ids binary, no_id binary, labels binary, no_label binary, steps binary, forest array<binary>"


def _blocks(batches: Iterator[pd.DataFrame], width: int, parts: int, scale: int) -> Iterator[pd.DataFrame]:
    """Whole blocks of a partition's vectors with their trees."""

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        steps = whole_steps(rows["vector"], width, scale)
        forest = cover_forest(*_by_part(steps, parts))
        ids, labels = rows["id"], rows["label"]
        out = [ids.fillna(0).astype("int64"), ids.isna(), labels.fillna(0).astype("int64"), labels.isna()]
        arrays = [np.asarray(x).tobytes() for x in out] + [steps.astype(np.int32).tobytes()]
        trees = [np.asarray(x, dtype=kind).tobytes() for x, kind in zip(
            (forest.order, forest.start, forest.end, forest.radius, forest.child, forest.children),
            FOREST_TYPES)]
        return pd.DataFrame([[*arrays, trees]], columns=[c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= BLOCK_ROWS:
            yield block(pd.concat(held, ignore_index=True))
            held, size = [], 0
    if size:
        yield block(pd.concat(held, ignore_index=True))


FOREST_TYPES = (np.int32, np.int32, np.int32, np.float64, np.int32, np.int32)


def _open(row: pd.Series, width: int, parts: int) -> tuple[np.ndarray, np.ndarray, Forest]:
    steps = np.frombuffer(row["steps"], dtype=np.int32).reshape(-1, width).astype(np.float64)
    trees = [np.frombuffer(x, dtype=kind) for x, kind in zip(row["forest"], FOREST_TYPES)]
    points, roots = _by_part(steps, parts)
    return points, roots, Forest(*(t.astype(np.int64) if t.dtype == np.int32 else t for t in trees))


def _lloyd_round(blocks: DataFrame, books: np.ndarray, width: int) -> np.ndarray:
    """The codebooks after one round; sums per part and entry come to the driver."""
    parts = len(books)

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                points, roots, forest = _open(row, width, parts)
                _, sums, counts = assign(points, forest, roots, list(books))
                part, entry = np.nonzero(counts)
                yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry],
                                    "sums": list(sums[part, entry].astype(np.int64))})

    sent = blocks.select("steps", "forest").mapInPandas(
        gather, "part int, entry int, n long, sums array<long>")
    total = sent.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(books.shape[2])])
    moved = books.copy()
    for part, entry, n, *sums in total.collect():
        moved[part, entry] = [s // n for s in sums]
    return moved


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
             scale: int = 256, id: str = "vec_id", vector: str = "embedding",
             label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """``id, label, code, error`` of every usable vector, and the codebooks.

    ``code`` holds an entry's index per part and ``error`` the squared distance
    to the entries, in steps of ``1 / scale``. The codebooks start as the parts
    of the first ``entries`` vectors by id and have the shape part, entry, position.

    Vectors that are NULL or hold NULL or non-finite components are left out.
    Shorter vectors count as padded with zeros, also up to a multiple of
    ``parts``. Repeated rows count each; rows without id come last. With fewer
    vectors than ``entries`` the codebooks are shorter; without any they are empty.
    """
    rows = usable_with_label(vectors, id, vector, label)
    widest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-max(widest, 1) // parts) * parts
    first = rows.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").toPandas()
    books = whole_steps(first["vector"], width, scale).astype(np.int64)
    books = books.reshape(-1, parts, width // parts).transpose(1, 0, 2)
    blocks = write_table(
        rows.mapInPandas(lambda batches: _blocks(batches, width, parts, scale), BLOCK_SCHEMA),
        f"{new_run_dir(vectors.sparkSession, 'compression')}/blocks")
    for _ in range(rounds if books.size else 0):
        books = _lloyd_round(blocks, books, width)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                points, roots, forest = _open(row, width, parts)
                in_order, _, _ = assign(points, forest, roots, list(books))
                codes = np.empty_like(in_order)
                codes[forest.order] = in_order
                codes = codes.reshape(parts, -1)
                near = np.concatenate([book[c] for book, c in zip(books, codes)])
                error = _square(points - near).reshape(parts, -1).sum(axis=0).astype(np.int64)
                ids, labels = (pd.Series(np.frombuffer(row[a], np.int64)).astype("Int64").mask(
                    np.frombuffer(row[b], bool)) for a, b in (("ids", "no_id"), ("labels", "no_label")))
                yield pd.DataFrame({"id": ids, "label": labels,
                                    "code": list(codes.T.astype(np.int32)), "error": error})

    coded = blocks.mapInPandas(encode, "id long, label long, code array<int>, error long")
    return coded, books


def usable_with_label(vectors: DataFrame, id: str, vector: str, label: str) -> DataFrame:
    """``id, vector, label`` of the rows that take part; the id may be NULL."""
    numbered = vectors.select(F.struct(F.col(id).cast("long").alias("id"),
                                       F.col(label).cast("long").alias("label")).alias("_key"), vector)
    return usable(numbered, "_key", vector).select("id.id", "vector", "id.label")


def label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the errors summed over rows with an equal label, NULLs together."""
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    small = broadcast_if_small(sums.checkpoint(), F.lit(16))
    return coded.join(small, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, written in decimal with commas."""
    return sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
