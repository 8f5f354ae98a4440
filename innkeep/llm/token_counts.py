"""Token counts of whole texts, without producing the tokens.

Most words of ordinary text are single tokens. Before any text is read, the
vocabulary is run through the merge rules once: a string that comes back as its
own single id is proven to count as one. Texts are then cut into pre-tokens;
proven ones are counted by a dictionary look-up and only the rest is merged.
"""

from __future__ import annotations

import json
from itertools import chain

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.bpe import CACHE_WORDS, MergeTable, _batches, byte_characters, segments

# How byte-level vocabularies of this family cut a text before merging.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class TokenCounter:
    """Counts tokens for byte-level vocabularies such as ``byte_bpe_50k.json``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.table = MergeTable(spec["model"]["vocab"], spec["model"]["merges"])
        special = [t["content"] for t in spec["added_tokens"]]
        self.marks = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.proven = dict.fromkeys(self.whole_tokens(), 1)
        self.known = dict(self.proven)

    def whole_tokens(self) -> list[str]:
        """Vocabulary strings that are one pre-token and merge to exactly their own id."""
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        ids, texts = [], []
        for i, token in enumerate(self.table.tokens):
            try:
                text = bytes(map(byte_of.__getitem__, token)).decode("utf-8")
            except (KeyError, UnicodeDecodeError):
                continue
            if text and PRE_TOKENS.findall(text) == [text]:
                ids.append(i)
                texts.append(text)
        merged, counts = self.table.encode_words([t.encode("utf-8") for t in texts])
        firsts = merged[counts.cumsum() - counts]
        return [t for t, i, n, first in zip(texts, ids, counts, firsts) if n == 1 and first == i]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens per text; a special string inside a text counts as one token."""
        totals = []
        cut = []
        for i, text in enumerate(texts):
            parts = self.marks.split(text) if self.marks and "<|" in text else [text]
            totals.append(len(parts) - 1)
            for part in parts:
                for segment in segments(part):
                    cut.append((i, PRE_TOKENS.findall(segment)))
        new = set(chain.from_iterable(p for _, p in cut)).difference(self.known)
        if len(self.known) + len(new) > CACHE_WORDS + len(self.proven):
            self.known = dict(self.proven)
            new = set(chain.from_iterable(p for _, p in cut)).difference(self.known)
        if new:
            new = list(new)
            _, counts = self.table.encode_words([p.encode("utf-8") for p in new])
            self.known.update(zip(new, counts.tolist()))
        for i, pieces in cut:
            totals[i] += sum(map(self.known.__getitem__, pieces))
        return totals


def count_tokens(docs: DataFrame, model_path: str, text: str = "text",
                 count: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text; NULL and empty texts have none.

    An existing column named ``count`` is replaced; other columns and repeated
    rows stay as they are.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(model_path))

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return pd.Series([n for group in _batches(texts) for n in counter.value.count(group)],
                         dtype="int64")

    return docs.withColumn(count, tokens(F.col(text)))
