"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprint pairs within ``d`` bits are found by the generalised pigeonhole
principle. The 64 bits are dealt into partitions, correlated bits together, and
partition ``i`` gets a threshold ``t_i`` of -1 or more with
``sum(t_i + 1) = d + 1``. Two fingerprints within ``d`` bits then differ by at
most ``t_i`` bits in some partition. Dynamic programming picks the thresholds
with the least estimated work for the given number of fingerprints, so that a
larger corpus gets longer, more selective keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.components import connected_components

BITS = 64

# Fingerprints that the estimates of bit frequencies and correlations use.
SAMPLE = 4096

# Fingerprints of one key that are compared at once; larger groups are cut into
# blocks of this size and compared block by block.
BLOCK = 1024

# Estimated cost of writing one index entry, in comparisons of two fingerprints.
ENTRY_COST = 20

# Groups up to this size report all their links, larger ones a spanning forest.
SMALL_GROUP = 16


def fingerprint_of(text: str | None, shingle: int, seed: int = 42) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 without words.

    A-Z are lower-cased and words end at ASCII white space. Each shingle,
    repeats included, votes with the bits of its XXH64; a bit is set when more
    than half of the votes set it.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    count = max(len(words) - shingle + 1, 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, count, 1 << 16):
        part = words[start:start + (1 << 16) + shingle - 1]
        runs = (zip(*(part[k:] for k in range(shingle))) if len(part) >= shingle else [part])
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(seed)),
                             dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3,
                 name: str = "fingerprint") -> DataFrame:
    """Add the SimHash of every whole text as a ``bigint`` column ``name``."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn(name, simhash(F.col(text)))


def partition_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bit positions into ``parts`` groups of similar size, correlated bits together."""
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                         bitorder="little").astype(np.float64)
    bits -= bits.mean(axis=0)
    spread = np.sqrt((bits ** 2).sum(axis=0)) + 1e-9
    related = np.abs(bits.T @ bits) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for size in (len(x) for x in np.array_split(np.arange(BITS), parts)):
        group = [free.pop(0)]
        while len(group) < size:
            nearest = max(free, key=lambda b: related[b, group].sum())
            free.remove(nearest)
            group.append(nearest)
        groups.append(sorted(group))
    return groups


def close_share(sample: np.ndarray, group: list[int], most: int) -> list[float]:
    """Estimated share of fingerprint pairs that differ by at most 0, 1, ... ``most`` bits in ``group``.

    The larger of the share observed in the sample and the share that
    independent bits would give, which also covers rates too rare to observe.
    """
    mask = np.uint64(sum(1 << b for b in group))
    half = len(sample) // 2
    far = np.bitwise_count((sample[:half, None] ^ sample[None, half:2 * half]) & mask)
    share = ((sample[:, None] >> np.array(group, dtype=np.uint64)) & np.uint64(1)).mean(axis=0)
    exact = np.zeros(most + 1)
    exact[0] = 1.0
    for p in 2 * share * (1 - share):
        exact = exact * (1 - p) + np.r_[0.0, exact[:-1]] * p
    return [max(float(np.mean(far <= t)) if half else 0.0, float(exact[:t + 1].sum()))
            for t in range(most + 1)]


def allocate(sample: np.ndarray, rows: int, distance: int) -> list[tuple[list[int], int]]:
    """Partitions and thresholds with the least estimated work per fingerprint."""
    best_cost, best = float("inf"), []
    for parts in range(1, distance + 2):
        groups = partition_bits(sample, parts)
        # plans[s]: least cost, and thresholds, of the groups so far with sum(t + 1) = s
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            share = close_share(sample, group, distance)
            cost = [0.0] + [ENTRY_COST * comb(len(group), t) + rows * share[t] * comb(len(group), t)
                            for t in range(distance + 1)]
            grown: dict[int, tuple[float, list[int]]] = {}
            for used, (total, chosen) in plans.items():
                for step in range(distance + 2 - used):
                    option = (total + cost[step], chosen + [step - 1])
                    if used + step not in grown or option[0] < grown[used + step][0]:
                        grown[used + step] = option
            plans = grown
        total, thresholds = plans[distance + 1]
        if total < best_cost:
            best_cost = total
            best = [(g, t) for g, t in zip(groups, thresholds) if t >= 0]
    return best


def probe_masks(plan: list[tuple[list[int], int]]) -> list[int]:
    """Bit masks under which any two fingerprints within the distance agree at least once.

    A partition with threshold ``t`` gives one mask for every way to leave out
    ``t`` of its bits. Masks are returned as signed 64-bit numbers.
    """
    masks = {sum(1 << b for b in group if b not in out)
             for group, t in plan for out in combinations(group, t)}
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in sorted(masks)]


def _small_links(keys: np.ndarray, codes: np.ndarray, distance: int) -> list[np.ndarray]:
    """All links inside many small groups at once: compare each row with the next ones of its key."""
    found = []
    for step in range(1, SMALL_GROUP):
        same = np.flatnonzero(keys[step:] == keys[:-step])
        if not len(same):
            break
        near = same[np.bitwise_count(codes[same] ^ codes[same + step]) <= distance]
        found.append(np.stack([codes[near], codes[near + step]], axis=1))
    return found


def _forest_links(codes: np.ndarray, distance: int) -> np.ndarray:
    """Links that connect a large group's fingerprints exactly as all its links would."""
    rest, links, front = codes, [], []
    while len(rest):
        if not front:
            front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            at = front.pop()
            near = np.bitwise_count(rest ^ at) <= distance
            new = rest[near]
            links += [(at, x) for x in new]
            front += list(new)
            rest = rest[~near]
    return np.array(links, dtype=np.uint64).reshape(-1, 2)


def _link_groups(distance: int):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            if batch.empty:
                continue
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = batch["tile"].iloc[-1]
            open_group = (batch["tile"] == last).to_numpy()
            held = batch[open_group]
            yield _links(batch[~open_group], distance)
        if held is not None:
            yield _links(held, distance)

    return link


def _links(rows: pd.DataFrame, distance: int) -> pd.DataFrame:
    keys = rows["tile"].to_numpy()
    codes = rows["code"].to_numpy().astype(np.uint64)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.array([], int)
    sizes = np.diff(np.r_[starts, len(keys)])
    large = np.repeat(sizes > SMALL_GROUP, sizes)
    found = _small_links(keys[~large], codes[~large], distance)
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        found.append(_forest_links(codes[start:start + size], distance))
    links = np.concatenate(found) if found else np.empty((0, 2), dtype=np.uint64)
    links = links.astype(np.int64)
    return pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})


def hamming_links(codes: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a, b`` that connect all fingerprints within ``distance`` bits of each other.

    ``codes`` has one column, ``code``, of distinct values. Every link between
    two groups of fingerprints is kept, but not every pair inside a dense group:
    the connected components are those of all pairs.
    """
    rows = codes.count()
    drawn = codes.orderBy(F.xxhash64("code")).limit(SAMPLE).toPandas()["code"]
    if rows < 2:
        return codes.select(F.col("code").alias("a"), F.col("code").alias("b")).limit(0)
    masks = probe_masks(allocate(drawn.to_numpy().astype(np.uint64), rows, distance))
    entries = codes.select("code", F.explode(F.array(*map(F.lit, masks))).alias("mask")).select(
        "code", "mask", F.col("code").bitwiseAND(F.col("mask")).alias("part"))
    crowded = (entries.groupBy("mask", "part").agg(F.count(F.lit(1)).alias("size"))
               .filter("size > 1")
               .withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int")))
    block = F.pmod(F.xxhash64("code"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiles = (entries.join(crowded, ["mask", "part"])
             .select("code", "mask", "part", block.alias("own"), other.alias("other"))
             .select("code", F.xxhash64("mask", "part", F.least("own", "other"),
                                        F.greatest("own", "other")).alias("tile")))
    return (tiles.repartition("tile").sortWithinPartitions("tile", "code")
            .mapInPandas(_link_groups(distance), "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text",
                          shingle: int = 3, distance: int = 3) -> DataFrame:
    """``id, fingerprint, component_id`` for every row of ``docs``.

    Rows belong together when a chain of fingerprints, each at most ``distance``
    bits from the next, connects them; ``component_id`` is the smallest id of
    the group. NULL and wordless texts have fingerprint 0 and are linked like
    any other. Repeated rows are all returned. A row without an id joins its
    group, whose ``component_id`` is NULL only if no row has one.
    """
    marked = fingerprints(docs.select(F.col(id), F.col(text)), text, shingle, "_code") \
        .select(F.col(id), "_code").checkpoint()
    codes = marked.groupBy(F.col("_code").alias("code")).agg(F.min(id).alias("first")).checkpoint()
    roots = connected_components(hamming_links(codes.select("code"), distance), "a", "b")
    rooted = codes.join(roots.withColumnRenamed("node", "code"), "code", "left").select(
        "code", "first", F.coalesce("root", "code").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = rooted.join(groups, "root").select(F.col("code").alias("_code"), "component_id")
    return marked.join(labels, "_code").select(
        F.col(id), F.col("_code").alias("fingerprint"), "component_id")


def keep_first_of_group(docs: DataFrame, id: str = "doc_id", text: str = "text",
                        shingle: int = 3, distance: int = 3) -> DataFrame:
    """The document with the smallest id of every near-duplicate group.

    Rows without an id are kept. Rows that share an id stay or go together: they go
    if one of them is a near copy of a document with a smaller id.
    """
    others = (near_duplicate_groups(docs, id, text, shingle, distance)
              .filter(F.col(id) != F.col("component_id")).select(id).distinct())
    return docs.join(others, id, "left_anti")
