"""Removal of long passages that an earlier document already has.

Every position where a repeat could start is a suffix, known by hashes of its
first 10, 20 and 50 words: the path to its node 50 words deep in the corpus's
suffix tree. Prefixes split the suffixes into groups, and a prefix that is too
frequent is made longer, so that each group's subtree fits one task. Walking a
subtree in depth-first order shows every node 50 words deep that several
documents share.

Most suffixes are ruled out beforehand: a 50-word window can only repeat if the
32-word run with the smallest hash inside it repeats as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.sizes import broadcast_if_small
from innkeep.session import new_run_dir
from innkeep.sources.tables import write_table

WINDOW = 50
RUN = 32

# Suffixes per prefix group; a more frequent prefix is made longer.
GROUP_ROWS = 250_000

PATH = ["h10", "h20", "h50"]
LAST = (1 << 63) - 1


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two adjacent runs from the hashes of each."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + (right ^ (right >> np.uint64(29)))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(words: list[bytes]) -> dict[int, np.ndarray]:
    """Hashes of the runs of 10, 20, 32 and 50 words from every position where they fit."""
    h = {1: np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))}

    def grow(size: int, a: int, b: int) -> None:
        places = max(len(words) - size + 1, 0)
        h[size] = _join(h[a][:places], h[b][a:a + places])

    for size, a, b in ((2, 1, 1), (4, 2, 2), (8, 4, 4), (16, 8, 8), (32, 16, 16),
                       (10, 8, 2), (20, 16, 4), (18, 16, 2), (50, 32, 18)):
        grow(size, a, b)
    return h


def window_marks(runs: np.ndarray) -> np.ndarray:
    """The smallest run hash inside every window, from the hashes of its ``RUN``-word runs."""
    low = runs
    for step in (1, 2, 4, 8):
        low = np.minimum(low[:-step], low[step:])
    return np.minimum(low[:-(WINDOW - RUN + 1 - 16)], low[WINDOW - RUN + 1 - 16:])


def _outline(texts: pd.Series) -> pd.DataFrame:
    digests, counts, marks = [], [], []
    for text in texts:
        words = (text or "").encode("utf-8").split()
        counts.append(len(words))
        digests.append(blake2b(b" ".join(words), digest_size=16).digest())
        marks.append(np.unique(window_marks(run_hashes(words)[RUN])).astype(np.int64)
                     if len(words) >= WINDOW else np.empty(0, np.int64))
    return pd.DataFrame({"digest": digests, "words": counts, "marks": marks})


def _suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for id, row, text, marks in zip(batch["id"], batch["row"], batch["text"], batch["marks"]):
            h = run_hashes(text.encode("utf-8").split())
            starts = np.flatnonzero(np.isin(window_marks(h[RUN]).astype(np.int64), marks))
            yield pd.DataFrame({**{f"h{n}": h[n][starts].astype(np.int64) for n in (10, 20, 50)},
                                "id": id, "row": row, "start": starts.astype(np.int32)})


def _walk_subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Suffixes at nodes 50 words deep that a smaller id also has; rows come in tree order."""
    node, first = None, 0
    for batch in batches:
        if batch.empty:
            continue
        paths, ids = batch[PATH].to_numpy(), batch["id"].to_numpy()
        opens = np.r_[True, (paths[1:] != paths[:-1]).any(axis=1)]
        firsts = ids[opens]
        if node is not None and (paths[0] == node).all():
            firsts[0] = first
        at = np.cumsum(opens) - 1
        yield batch.loc[ids > firsts[at], ["id", "row", "start"]]
        node, first = paths[-1], firsts[-1]


def repeated_windows(suffixes: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``id, row, start`` of the suffixes whose first 50 words also start in a smaller ``id``."""
    found, rest = None, suffixes
    for depth in (1, 2):
        prefix = PATH[:depth]
        frequent = (rest.groupBy(*prefix).agg(F.count(F.lit(1)).alias("n"))
                    .filter(F.col("n") > group_rows).select(*prefix).checkpoint())
        none_frequent = frequent.isEmpty()
        # There are few of them, but each stands for many rows, which stay where they are.
        frequent = broadcast_if_small(frequent, F.lit(16))
        grouped = rest if none_frequent else rest.join(frequent, prefix, "left_anti")
        here = (grouped.repartition(*prefix).sortWithinPartitions(*PATH, "id")
                .mapInPandas(_walk_subtrees, "id long, row long, start int"))
        found = here if found is None else found.unionByName(here)
        if none_frequent:
            return found
        rest = rest.join(frequent, prefix, "left_semi")
    # The prefix is as long as it gets: each of these groups is mostly one node,
    # whose first document is found by partial aggregation.
    firsts = rest.groupBy(*PATH).agg(F.min("id").alias("first")).checkpoint()
    return found.unionByName(rest.join(broadcast_if_small(firsts, F.lit(32)), PATH).filter("id > first")
                             .select("id", "row", "start"))


def repeated_spans(docs: DataFrame, id: str = "doc_id", text: str = "text",
                   group_rows: int = GROUP_ROWS) -> DataFrame:
    """``id, row, spans``: the word ranges to remove, per document that has any.

    ``row`` is the hash of the text, which tells rows with the same id apart.
    ``spans`` lists starts and ends in turn, in words, in order.
    """
    outline = F.pandas_udf("digest binary, words int, marks array<long>")(_outline)
    rows = docs.select(F.coalesce(F.col(id), F.lit(LAST)).cast("long").alias("id"),
                       F.xxhash64(text).alias("row"), F.col(text).alias("text"))
    folder = new_run_dir(docs.sparkSession, "repeated-passages")
    seen = write_table(rows.select("id", "row", outline("text").alias("o")).select("id", "row", "o.*")
                       .filter(F.col("words") >= WINDOW), f"{folder}/outlines")
    # A copy of an earlier document goes as a whole; only first copies enter the tree.
    firsts = seen.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")) \
        .filter("n > 1").drop("n").checkpoint()
    # Many rows may share one digest or mark; a small other side spares them the shuffle.
    ranked = seen.join(broadcast_if_small(firsts, F.lit(24)), "digest", "left").withColumn(
        "copy", F.coalesce(F.col("id") > F.col("first"), F.lit(False)))
    copies = ranked.filter("copy").select(
        "id", "row", F.array(F.lit(0), F.col("words")).alias("spans"))
    marks = ranked.filter(~F.col("copy")).select("id", "row", F.explode("marks").alias("mark"))
    shared = (marks.groupBy("mark").agg(F.min("id").alias("a"), F.max("id").alias("b"))
              .filter("a < b").select("mark").checkpoint())
    wanted = (marks.join(broadcast_if_small(shared, F.lit(8)), "mark").groupBy("id", "row")
              .agg(F.collect_set("mark").alias("marks")).checkpoint())
    wanted = broadcast_if_small(wanted, 8 * F.size("marks"))
    suffixes = write_table(
        rows.join(wanted, ["id", "row"]).select("id", "row", "text", "marks").mapInPandas(
            _suffixes, "h10 long, h20 long, h50 long, id long, row long, start int"),
        f"{folder}/suffixes")

    @F.pandas_udf("array<int>")
    def spans(starts: pd.Series) -> pd.Series:
        out = []
        for s in starts:
            s = np.unique(s)
            gaps = np.flatnonzero(np.diff(s) > WINDOW)
            out.append(np.stack([s[np.r_[0, gaps + 1]], s[np.r_[gaps, len(s) - 1]] + WINDOW],
                                axis=1).ravel().astype(np.int32))
        return pd.Series(out, dtype=object)

    partly = (repeated_windows(suffixes, group_rows).groupBy("id", "row")
              .agg(F.collect_list("start").alias("starts"))
              .select("id", "row", spans("starts").alias("spans")))
    return copies.distinct().unionByName(partly)


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text",
                   removed: str = "n_removed", group_rows: int = GROUP_ROWS) -> DataFrame:
    """``docs`` without the words of passages that an earlier document has.

    A word goes when it lies in 50 consecutive words of its document that also
    start somewhere in a document with a smaller id. The kept words of a changed
    text are joined by single blanks, unchanged texts stay as they are, and
    ``removed`` counts the words taken out. All rows are returned. NULL texts have
    no words; rows without an id count as the last ones and rows that share an id
    never shorten each other. An existing column named ``removed`` is replaced.
    """
    spans = repeated_spans(docs, id, text, group_rows).select(
        F.col("id").alias("_repeat_id"), F.col("row").alias("_repeat_row"), F.col("spans").alias("_repeat_spans")).checkpoint()
    spans = broadcast_if_small(spans, 4 * F.size("_repeat_spans"))

    @F.pandas_udf("text string, removed long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out, counts = [], []
        for text, span in zip(texts, spans):
            if span is None:
                out.append(text)
                counts.append(0)
                continue
            words, kept, at = text.encode("utf-8").split(), [], 0
            for start, end in np.asarray(span).reshape(-1, 2).tolist():
                kept += words[at:start]
                at = end
            kept += words[at:]
            out.append(b" ".join(kept).decode("utf-8"))
            counts.append(len(words) - len(kept))
        return pd.DataFrame({"text": out, "removed": counts})

    key = (F.coalesce(F.col(id), F.lit(LAST)).cast("long") == F.col("_repeat_id")) & (
        F.xxhash64(text) == F.col("_repeat_row"))
    return (docs.join(spans, key, "left").withColumn("_repeat_cut", cut(F.col(text), F.col("_repeat_spans")))
            .withColumn(text, F.col("_repeat_cut.text")).withColumn(removed, F.col("_repeat_cut.removed"))
            .drop("_repeat_id", "_repeat_row", "_repeat_spans", "_repeat_cut"))
