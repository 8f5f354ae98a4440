"""Toxicity scores: fuzzy lexicon matches weighed by their context.

The lexicon is learned from labelled documents: whole words and word stems that
are frequent in toxic texts and rare elsewhere. A trie holds it. Each distinct
word of a text is run through the trie together with a Levenshtein automaton, so
misspelled terms are found without trying out spellings. The words around a hit
decide how much it counts: quotation marks and words that talk about words lower
it, other hits nearby raise it. A logistic model turns the hits of a text into
one score.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = regex.compile(r"\p{L}[\p{L}\p{M}\p{N}]*|[\"“”„«»]")
QUOTES = frozenset("\"“”„«»")

# Words that announce a term as quoted or discussed rather than used.
REPORTING = frozenset(
    "said says quote quoted quotes word words term terms called means meaning definition "
    "insult insults slur slurs reported writes wrote wort sagte zitat mot dit citation "
    "palabra dijo cita".split())

# Words on either side of a hit that make up its context.
WINDOW = 8

# Shortest stem that can stand for all words that start with it.
STEM_LETTERS = 4

# Shortest lexicon entry that may match with one error.
FUZZY_LETTERS = 5

# Distinct words a worker remembers the match of.
CACHE_WORDS = 100_000

FEATURES = 6

# Least log-likelihood of a lexicon entry; about one chance word in a million exceeds it.
LEAST_SURPRISE = 12.0


@dataclass
class Node:
    """A trie node; ``weight`` is set where an entry ends, ``stem`` if longer words match too."""
    next: dict[str, "Node"] = field(default_factory=dict)
    weight: float = 0.0
    stem: bool = False
    letters: int = 0


def build_trie(lexicon: dict[str, float]) -> Node:
    """Trie of the entries; one that ends in ``*`` is a stem."""
    root = Node()
    for entry, weight in lexicon.items():
        node = root
        for letter in entry.removesuffix("*"):
            node = node.next.setdefault(letter, Node())
        node.weight = max(node.weight, weight)
        node.stem |= entry.endswith("*")
        node.letters = len(entry.removesuffix("*"))
    return root


def match(root: Node, word: str) -> tuple[float, int]:
    """Weight and number of errors (0 or 1) of the best lexicon entry for ``word``.

    The states of the word's Levenshtein automaton are (letters read, errors);
    they advance together with the trie, and a branch ends when no state is left.
    Whole-word entries may have one wrong, missing, extra or swapped letter.
    Stems match exactly.
    """
    best = (0.0, 0)
    n = len(word)
    stack = [(root, frozenset({(0, 0)}), None, frozenset())]
    while stack:
        node, states, came_by, before = stack.pop()
        if node.weight:
            for at, errors in states:
                whole = at == n or (errors == 0 and at + 1 == n)
                if errors == 0 and (at == n or node.stem):
                    return node.weight, 0
                if whole and node.letters >= FUZZY_LETTERS and not node.stem:
                    best = max(best, (node.weight, 1))
        for letter, child in node.next.items():
            reached = set()
            for at, errors in states:
                if at < n and word[at] == letter:
                    reached.add((at + 1, errors))
                if errors == 0:
                    reached.add((at, 1))
                    if at < n:
                        reached.add((at + 1, 1))
                    if at + 1 < n and word[at + 1] == letter:
                        reached.add((at + 2, 1))
            for at, errors in before:
                # Two swapped letters: read the word's next two in the other order.
                if errors == 0 and at + 1 < n and word[at] == letter and word[at + 1] == came_by:
                    reached.add((at + 2, 1))
            if reached:
                stack.append((child, frozenset(reached), letter, states))
    return best


class ToxicityModel:
    """A lexicon and the weights that turn its hits into a score between 0 and 1."""

    def __init__(self, lexicon: dict[str, float]):
        self.trie = build_trie(lexicon)
        self.starts: dict[int, set[str]] = {}
        self.ends: dict[int, set[str]] = {}
        for entry in lexicon:
            term = entry.removesuffix("*")
            if entry.endswith("*") or len(term) < FUZZY_LETTERS:
                self.starts.setdefault(len(term), set()).add(term)
                continue
            # One error leaves the letters before or those after the middle one intact.
            middle = len(term) // 2
            self.starts.setdefault(middle, set()).add(term[:middle])
            rest = term[middle + 1:]
            self.ends.setdefault(len(rest), set()).add(rest)
        self.weights = np.zeros(FEATURES + 1)
        self.cache: dict[str, tuple[float, int]] = {}

    def _match(self, word: str) -> tuple[float, int]:
        found = self.cache.get(word)
        if found is None:
            if len(self.cache) >= CACHE_WORDS:
                self.cache.clear()
            near = (any(word[:n] in terms for n, terms in self.starts.items())
                    or any(word[-n:] in terms for n, terms in self.ends.items()))
            found = self.cache[word] = match(self.trie, word) if near else (0.0, 0)
        return found

    def features(self, text: str | None) -> np.ndarray:
        """Context-weighted hits of a whole text: strongest, total, exact, misspelled, per word, quoted."""
        words = WORDS.findall((text or "").lower())
        matches = {w: m for w in set(words) if (m := self._match(w))[0]}
        out = np.zeros(FEATURES)
        if not matches:
            return out
        hits = [i for i, w in enumerate(words) if w in matches]
        for i in hits:
            weight, errors = matches[words[i]]
            around = words[max(0, i - WINDOW):i + WINDOW + 1]
            before = words[max(0, i - WINDOW):i]
            marks = sum(w in QUOTES for w in before)
            quoted = marks % 2 == 1 or (not REPORTING.isdisjoint(around) and marks > 0)
            near = bisect_right(hits, i + WINDOW) - bisect_left(hits, i - WINDOW) - 1
            score = weight * (0.8 if errors else 1.0) * (0.2 if quoted else 1.0) * (1 + 0.25 * near)
            out += (0.0, score, not errors and not quoted, bool(errors), 0.0, quoted)
            out[0] = max(out[0], score)
        out[1:4] = np.log1p(out[1:4])
        out[4] = 100 * len(hits) / len(words)
        out[5] = out[5] / len(hits)
        out[4] = np.log1p(out[4])
        return out

    def score(self, texts: pd.Series) -> pd.Series:
        rows = np.array([self.features(t) for t in texts]).reshape(-1, FEATURES)
        return pd.Series(1 / (1 + np.exp(-(rows @ self.weights[1:] + self.weights[0]))))

    def fit(self, texts: pd.Series, labels: np.ndarray, steps: int = 60) -> None:
        """Fit the weights by Newton's method on the regularised logistic loss."""
        rows = np.array([[1.0, *self.features(t)] for t in texts])
        ridge = np.diag([1e-3] + [1e-2] * FEATURES) * max(1.0, len(rows) / 1000)
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(rows @ self.weights, -30, 30)))
            slope = rows.T @ (labels - p) - ridge @ self.weights
            bend = (rows * (p * (1 - p))[:, None]).T @ rows + ridge
            step = np.linalg.solve(bend, slope)
            self.weights += step
            if np.abs(step).max() < 1e-6:
                break


def learn_lexicon(labelled: DataFrame, text: str, label: str, least: int = 3) -> dict[str, float]:
    """Words and stems (``stem*``) typical of texts with label 1, with their weights.

    An entry is counted once per word that precedes it, so copies of one text do
    not make its other words look typical. It must have at least ``least`` such
    contexts in toxic texts, be ten times as frequent there as in the others, and
    do so by more than chance allows for.
    Words that may match with an error stay beside their stem, which matches
    exactly only; shorter ones that a chosen stem covers are left out.
    All entries come to the driver, so the labelled texts should be a bounded sample.
    """
    rows = labelled.filter(F.col(label).isin(0, 1)).select(
        (F.col(label) == 1).alias("toxic"),
        F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))),
                             F.lit(r"\p{L}[\p{L}\p{M}\p{N}]*"), F.lit(0)).alias("words"))
    bad, good = rows.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not bad:
        return {}
    pairs = rows.select("toxic", F.explode(F.arrays_zip(
        F.col("words").alias("word"),
        F.concat(F.array(F.lit("")), F.col("words")).alias("before"))).alias("pair")) \
        .select("toxic", "pair.word", "pair.before").filter("word is not null").distinct()
    stem = F.when(F.length("word") > STEM_LETTERS,
                  F.concat(F.substring("word", 1, STEM_LETTERS), F.lit("*")))
    entries = pairs.select("toxic", "before", F.explode(F.array("word", stem)).alias("entry"))
    counts = (entries.filter("entry is not null").distinct().groupBy("entry")
              .agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good"))
              .filter(F.col("bad") >= least))
    # Log-likelihood that so many of an entry's contexts are toxic by more than chance.
    surprise = F.col("bad") * F.log(
        F.col("bad") * (bad + good) / ((F.col("bad") + F.col("good")) * bad))
    ratio = ((F.col("bad") + 0.5) / (bad + 1)) / ((F.col("good") + 0.5) / (good + 1))
    chosen = (counts.withColumn("ratio", ratio).filter("ratio >= 10")
              .filter(surprise >= LEAST_SURPRISE)
              .orderBy(F.col("bad").desc(), "entry").toPandas())
    found = dict(zip(chosen["entry"], np.log(chosen["ratio"].astype(float))))
    bads = dict(zip(chosen["entry"], chosen["bad"]))
    words = [entry for entry in found if not entry.endswith("*")]
    # A stem earns its place by catching more contexts than the most frequent word it stands for.
    stems = {entry for entry in found if entry.endswith("*") and bads[entry] > 1.2 * max(
        (bads[w] for w in words if len(w) > STEM_LETTERS and w.startswith(entry[:-1])), default=0)}
    return {entry: weight for entry, weight in found.items()
            if entry in stems or (not entry.endswith("*") and (
                len(entry) >= FUZZY_LETTERS or entry + "*" not in stems))}


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", id: str = "doc_id",
          most_rows: int = 4_000) -> ToxicityModel:
    """Learn the lexicon from all labelled rows and the weights from at most ``most_rows`` of them.

    Rows with other labels than 0 and 1 are ignored. Without toxic rows every
    text scores near 0.
    """
    model = ToxicityModel(learn_lexicon(labelled, text, label))
    drawn = (labelled.filter(F.col(label).isin(0, 1)).select(text, label)
             .orderBy(F.xxhash64(F.col(id), F.lit(3))).limit(most_rows).toPandas())
    if len(drawn):
        model.fit(drawn[text], drawn[label].to_numpy(dtype=float))
    model.cache.clear()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   score: str = "score") -> DataFrame:
    """Add the toxicity of every whole text, from 0 to 1; NULL counts as empty.

    An existing column named ``score`` is replaced; other columns and repeated
    rows stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return shared.value.score(texts)

    return docs.withColumn(score, toxicity(F.col(text)))
