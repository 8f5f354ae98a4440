"""Byte-pair encoding in batched numpy rounds, and decoding.

A batch's distinct words lie in one flat symbol array. Every round finds the
lowest-ranked mergeable pair of each unfinished word and merges all its
occurrences at once; pair ranks come from a binary search over the sorted pair
keys. Results are cached per word, so common words are merged once per worker.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_MERGE = np.iinfo(np.int64).max

# Distinct words a worker remembers before it forgets those not in use; bounds its memory.
CACHE_WORDS = 150_000

# Characters of text that are cut into words at a time.
SEGMENT_CHARS = 2_000_000


def default_model(name: str) -> str:
    """Path of a tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others take the
    characters from U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class MergeTable:
    """Vocabulary and merge ranks of a byte-level BPE model, as arrays."""

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str = ""):
        size = max(vocab.values()) + 1
        self.tokens = [""] * size
        for token, i in vocab.items():
            self.tokens[i] = token
        chars = byte_characters()
        self.inner = np.array([vocab[c] for c in chars], dtype=np.int64)
        self.final = np.array([vocab[c + suffix] for c in chars], dtype=np.int64)
        self.size = size
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        cut = len(suffix)
        keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs], dtype=np.int64)
        made = np.array([vocab[(a[:-cut] if cut and a.endswith(suffix) else a) + b]
                         for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int64), made[order]

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; ``NO_MERGE`` where none is defined."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found = self.keys[at] == wanted
        return np.where(found, self.ranks[at], NO_MERGE), self.made[at]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all (non-empty) words in one array, and the number of ids per word."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        raw = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbols = self.inner[raw]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.final[raw[ends]]
        word = np.repeat(np.arange(len(words)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.full(len(symbols), NO_MERGE)
        made = np.zeros(len(symbols), dtype=np.int64)
        stale = np.flatnonzero(word[:-1] == word[1:])
        while len(symbols):
            rank[stale], made[stale] = self.look_up(symbols[stale], symbols[stale + 1])
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(rank, starts)
            best = np.repeat(best, np.diff(np.r_[starts, len(symbols)]))
            finished = best == NO_MERGE
            if finished.any():
                done.append((word[finished], symbols[finished]))
                live = ~finished
                symbols, word, rank, made, best = (
                    x[live] for x in (symbols, word, rank, made, best))
                if not len(symbols):
                    break
            at = _without_overlaps(np.flatnonzero(rank == best))
            symbols[at] = made[at]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            moved = (np.cumsum(keep) - 1)[at]
            symbols, word, rank, made = symbols[keep], word[keep], rank[keep], made[keep]
            # Only pairs that touch a merged symbol have a new rank.
            rank[moved] = NO_MERGE
            touched = np.concatenate([moved, moved[moved > 0] - 1])
            touched = touched[touched < len(symbols) - 1]
            stale = touched[word[touched] == word[touched + 1]]
        words_done = np.concatenate([w for w, _ in done])
        order = np.argsort(words_done, kind="stable")
        ids = np.concatenate([s for _, s in done])[order].astype(np.int32)
        return ids, np.bincount(words_done, minlength=len(words))


def _without_overlaps(at: np.ndarray) -> np.ndarray:
    """Of adjacent positions (as in ``aaa``) every second one, from the left."""
    if len(at) < 2:
        return at
    opens = np.r_[True, np.diff(at) != 1]
    run_start = np.maximum.accumulate(np.where(opens, np.arange(len(at)), 0))
    return at[(np.arange(len(at)) - run_start) % 2 == 0]


def segments(text: str, size: int = SEGMENT_CHARS) -> Iterator[str]:
    """Cut a long text before single blanks between words, where no token can cross."""
    start = 0
    while len(text) - start > size:
        cut = regex.compile(r"(?<=\S)\ (?=\S)").search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class WordEncoder:
    """Encoder for lower-casing word-end vocabularies such as ``word_bpe_49k.json``.

    Texts are NFC-normalised and lower-cased, then cut into contractions,
    letter runs, single digits and symbol runs; white space is dropped.
    """

    WORDS = regex.compile(
        r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+|\n")

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.table = MergeTable(model["vocab"], model["merges"],
                                model.get("end_of_word_suffix") or "")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = self.table.tokens + [""] * (
            1 + max([*self.special.values(), 0]) - len(self.table.tokens))
        for token, i in self.special.items():
            self.tokens[i] = token
        self.marks = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.cache: dict[str, bytes] = {}

    @staticmethod
    def chunks(text: str) -> list[str]:
        """The stretches between white space; unlike str.split, U+001C to U+001F are no white space."""
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return regex.findall(r"\P{White_Space}+", text)
        return text.split()

    @staticmethod
    def normalise(text: str) -> str:
        text = unicodedata.normalize("NFC", text)
        # str.lower picks the final form of a Greek sigma by its context; the model does not.
        return text.replace("Σ", "σ").lower()

    def _learn(self, chunks: Iterable[str]) -> None:
        """Encode white-space-free chunks and remember their ids as packed int32.

        All chunks are normalised and cut as one text, with a line end after each.
        """
        chunks = list(chunks)
        words = self.WORDS.findall(self.normalise("\n".join(chunks) + "\n"))
        place = {w: i for i, w in enumerate(dict.fromkeys(words))}
        codes = np.fromiter(map(place.__getitem__, words), dtype=np.int64, count=len(words))
        chunk_ends = np.flatnonzero(codes == place["\n"])
        ids, counts = self.table.encode_words([w.encode("utf-8") for w in place])
        starts = np.cumsum(counts) - counts
        counts[place["\n"]] = 0
        lengths = counts[codes]
        ends = np.cumsum(lengths)
        packed = ids[np.repeat(starts[codes] - ends + lengths, lengths)
                     + np.arange(ends[-1])].tobytes()
        at = (4 * ends[chunk_ends]).tolist()
        self.cache.update((c, packed[a:b]) for c, a, b in zip(chunks, [0, *at], at))

    def _plain(self, text: str) -> bytes:
        out = []
        for part in segments(text):
            chunks = self.chunks(part)
            try:
                out.append(b"".join(map(self.cache.__getitem__, chunks)))
            except KeyError:
                self.remember(chunks)
                out.append(b"".join(map(self.cache.__getitem__, chunks)))
        return b"".join(out)

    def remember(self, chunks: Iterable[str]) -> None:
        """Make sure that the ids of all ``chunks`` are cached."""
        chunks = set(chunks)
        new = chunks.difference(self.cache)
        if len(self.cache) + len(new) > CACHE_WORDS:
            # Words in use stay; most of them are common ones.
            self.cache = {c: self.cache[c] for c in chunks - new}
        if new:
            self._learn(new)

    def prepare(self, texts: list[str]) -> None:
        """Learn the new words of many texts in one batch of merge rounds."""
        chunks: set[str] = set()
        for text in texts:
            if len(text) <= SEGMENT_CHARS:
                chunks.update(self.chunks(text))
        self.remember(chunks)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of one text."""
        if self.marks and "<|" in text:
            packed = b"".join(
                np.int32(self.special[p]).tobytes() if p in self.special else self._plain(p)
                for p in self.marks.split(text) if p)
        else:
            packed = self._plain(text)
        return np.frombuffer(packed, dtype=np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of the ids, joined by blanks (the model defines no other decoder)."""
        return " ".join(map(self.tokens.__getitem__, ids))


def _batches(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Texts (NULL as empty) in groups of about ``SEGMENT_CHARS`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= SEGMENT_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_documents(docs: DataFrame, model_path: str, text: str = "text",
                     ids: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as an array column ``ids``.

    NULL and empty texts give an empty array. An existing column of that name
    is replaced; other columns and repeated rows stay as they are.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(model_path))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        out = []
        for group in _batches(texts.to_pylist()):
            encoder.value.prepare(group)
            out += map(encoder.value.encode, group)
        ends = np.cumsum([0, *map(len, out)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                        np.concatenate([np.empty(0, np.int32), *out]))

    # Spark would otherwise encode once more inside every Python function that reads the ids.
    return docs.withColumn(ids, encode.asNondeterministic()(F.col(text)))


def decode_documents(docs: DataFrame, model_path: str, ids: str = "token_ids",
                     text: str = "decoded") -> DataFrame:
    """Add the decoded text of an array of token ids; NULL and empty arrays give ''."""
    encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(model_path))

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        values, at = arrays.flatten().to_numpy(zero_copy_only=False), 0
        out = []
        for n in pc.fill_null(pc.list_value_length(arrays), 0).to_pylist():
            out.append(encoder.value.decode(values[at:at + n].tolist()))
            at += n
        return pa.array(out, pa.string())

    return docs.withColumn(text, decode(F.col(ids)))
