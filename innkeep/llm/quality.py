"""Quality scores from a small convolutional network over a text's bytes.

The whole text is cut into overlapping chunks. Learned filters slide over the
bytes of a chunk; their strongest and mean responses feed a hidden layer. Each
hidden unit keeps its largest value over all chunks of the text, and these are
combined into one probability. Training and scoring are plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 256
STRIDE = 192
STEP = 4
SPAN = 3  # steps that one filter covers: 12 bytes
FILTERS = 24
HIDDEN = 16

# Chunks that are computed at a time; bounds the memory of long texts.
MOST_CHUNKS = 2_048

# In training, longer texts are first reduced to the chunks that decide their score.
LONG_CHUNKS = 128


def byte_features() -> np.ndarray:
    """What the filters see of each byte: its kind, and six fixed random numbers that tell bytes apart."""
    codes = np.arange(256)
    kinds = [(codes >= 97) & (codes <= 122), (codes >= 65) & (codes <= 90),
             (codes >= 48) & (codes <= 57), np.isin(codes, [9, 10, 13, 32]), codes >= 128]
    kinds.append(~np.any(kinds, axis=0) & (codes > 0))
    noise = np.random.default_rng(11).normal(0, 1, (256, 6))
    noise[0] = 0
    return np.column_stack([*kinds, noise]).astype(np.float32)


BYTES = byte_features()
WIDTH = BYTES.shape[1]


def chunks_of(text: str | None) -> np.ndarray:
    """The overlapping chunks that cover every byte of the text; at least one, padded with zeros."""
    data = np.frombuffer((text or "").encode("utf-8"), dtype=np.uint8)
    count = 1 + max(0, -(-(len(data) - CHUNK) // STRIDE))
    padded = np.zeros(CHUNK + (count - 1) * STRIDE, dtype=np.uint8)
    padded[:len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STRIDE]


class ByteNetwork:
    """The network's weights, its forward pass and its training."""

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        shape = lambda *s: (draw.normal(0, 1, s) / np.sqrt(s[0])).astype(np.float32)
        self.filters, self.filter_bias = shape(SPAN * STEP * WIDTH, FILTERS), np.zeros(FILTERS, "f4")
        self.hidden, self.hidden_bias = shape(2 * FILTERS, HIDDEN), np.zeros(HIDDEN, "f4")
        self.out, self.out_bias = shape(HIDDEN, 1)[:, 0], np.zeros(1, "f4")

    def weights(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.hidden, self.hidden_bias, self.out, self.out_bias]

    def _responses(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes in steps, and the filters' responses at every step of every chunk."""
        steps = BYTES[chunks].reshape(len(chunks), CHUNK // STEP, STEP * WIDTH)
        places = CHUNK // STEP - SPAN + 1
        parts = self.filters.reshape(SPAN, STEP * WIDTH, FILTERS)
        out = steps[:, :places] @ parts[0]
        for i in range(1, SPAN):
            out += steps[:, i:i + places] @ parts[i]
        out += self.filter_bias
        return steps, np.maximum(out, 0, out=out)

    def _hidden(self, responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.concatenate([responses.max(axis=1), responses.mean(axis=1)], axis=1)
        return pooled, np.maximum(pooled @ self.hidden + self.hidden_bias, 0)

    def _pooled(self, text: str | None) -> np.ndarray:
        chunks, best = chunks_of(text), np.zeros(HIDDEN, "f4")
        for i in range(0, len(chunks), MOST_CHUNKS):
            _, hidden = self._hidden(self._responses(chunks[i:i + MOST_CHUNKS])[1])
            best = np.maximum(best, hidden.max(axis=0))
        return best

    def deciding(self, chunks: np.ndarray) -> np.ndarray:
        """The chunks that hold the largest value of some hidden unit; no others affect the score."""
        best, place = np.full(HIDDEN, -1, "f4"), np.zeros(HIDDEN, np.int64)
        for i in range(0, len(chunks), MOST_CHUNKS):
            _, hidden = self._hidden(self._responses(chunks[i:i + MOST_CHUNKS])[1])
            higher = hidden.max(axis=0) > best
            place[higher] = i + hidden.argmax(axis=0)[higher]
            best = np.maximum(best, hidden.max(axis=0))
        return chunks[np.unique(place)]

    def score(self, texts: pd.Series) -> np.ndarray:
        """Probability of label 1 for each whole text."""
        best = np.zeros((len(texts), HIDDEN), "f4")
        for rows, chunks, owner in _together(texts):
            if chunks is None:
                best[rows[0]] = self._pooled(texts.iloc[rows[0]])
                continue
            _, hidden = self._hidden(self._responses(chunks)[1])
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            best[rows] = np.maximum.reduceat(hidden, starts, axis=0)
        return 1 / (1 + np.exp(-(best @ self.out + self.out_bias[0]).astype(np.float64)))

    def _gradients(self, chunks: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> list:
        steps, responses = self._responses(chunks)
        pooled, hidden = self._hidden(responses)
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        best = np.maximum.reduceat(hidden, starts, axis=0)
        score = 1 / (1 + np.exp(-(best @ self.out + self.out_bias[0])))
        error = (score - labels) / len(labels)
        # Only the chunk that holds a text's largest value of a hidden unit learns from it.
        winner = (hidden == best[owner]) & (hidden > 0)
        to_hidden = (error[:, None] * self.out)[owner] * winner
        to_pooled = to_hidden @ self.hidden.T
        places = responses.shape[1]
        to_response = np.repeat(to_pooled[:, None, FILTERS:] / places, places, axis=1)
        peak = responses.argmax(axis=1)
        row, column = np.indices(peak.shape)
        to_response[row, peak, column] += to_pooled[:, :FILTERS]
        to_response *= responses > 0
        flat = to_response.reshape(-1, FILTERS)
        to_filters = [np.ascontiguousarray(steps[:, i:i + places]).reshape(len(flat), -1).T @ flat
                      for i in range(SPAN)]
        return [np.concatenate(to_filters), flat.sum(axis=0), pooled.T @ to_hidden,
                to_hidden.sum(axis=0), best.T @ error, np.array([error.sum()])]

    def fit(self, texts: pd.Series, labels: np.ndarray, epochs: int = 12, batch: int = 32,
            rate: float = 3e-3, seed: int = 2) -> None:
        """Adam on the logistic loss, over whole texts in random order."""
        cut = [chunks_of(t) for t in texts]
        draw = np.random.default_rng(seed)
        mean, square = ([np.zeros_like(w) for w in self.weights()] for _ in range(2))
        turn, turns = 0, epochs * -(-len(cut) // batch)
        for _ in range(epochs):
            order = draw.permutation(len(cut))
            for i in range(0, len(order), batch):
                chosen = order[i:i + batch]
                parts = [self.deciding(cut[j]) if len(cut[j]) > LONG_CHUNKS else cut[j] for j in chosen]
                owner = np.repeat(np.arange(len(chosen)), list(map(len, parts)))
                slopes = self._gradients(np.concatenate(parts), owner, labels[chosen].astype("f4"))
                turn += 1
                pace = rate * (1 - turn / (turns + 1))
                for w, g, m, v in zip(self.weights(), slopes, mean, square):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= pace * (m / (1 - 0.9 ** turn)) / (np.sqrt(v / (1 - 0.999 ** turn)) + 1e-8)


def _together(texts: pd.Series) -> Iterator[tuple[list[int], np.ndarray | None, np.ndarray | None]]:
    """Short texts in groups that are computed at once; a long text alone, without its chunks."""
    rows, held, size = [], [], 0
    for i, text in enumerate(texts):
        chunks = chunks_of(text)
        if len(chunks) > MOST_CHUNKS:
            yield [i], None, None
            continue
        if size + len(chunks) > MOST_CHUNKS:
            yield rows, np.concatenate(held), np.repeat(np.arange(len(held)), list(map(len, held)))
            rows, held, size = [], [], 0
        rows.append(i)
        held.append(chunks)
        size += len(chunks)
    if rows:
        yield rows, np.concatenate(held), np.repeat(np.arange(len(held)), list(map(len, held)))


def training_sample(labelled: DataFrame, text: str = "text", label: str = "quality", id: str = "doc_id",
                    most_rows: int = 3_000, most_bytes: int = 256_000_000) -> DataFrame:
    """``text, label`` of at most ``most_rows`` labelled texts, of ``most_bytes`` bytes together.

    Rows with other labels than 0 and 1 are ignored. The rows are those whose
    ids have the smallest hashes, whatever their length, and they are whole.
    """
    order = F.xxhash64(F.col(id), F.lit(4))
    drawn = (labelled.filter(F.col(label).isin(0, 1)).select(F.col(text).alias("text"), F.col(label).alias("label"),
                                                             order.alias("_order"))
             .orderBy("_order").limit(most_rows))
    # A window over the few drawn rows only.
    so_far = F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).over(
        Window.orderBy("_order").rowsBetween(Window.unboundedPreceding, 0))
    return drawn.withColumn("_bytes", so_far).filter(F.col("_bytes") <= most_bytes).select("text", "label")


def train(labelled: DataFrame, text: str = "text", label: str = "quality", id: str = "doc_id",
          most_rows: int = 3_000, most_bytes: int = 256_000_000) -> ByteNetwork:
    """Fit the network to a bounded sample of labelled texts (see ``training_sample``)."""
    drawn = training_sample(labelled, text, label, id, most_rows, most_bytes).toPandas()
    network = ByteNetwork()
    if len(drawn):
        # A small sample gets more passes, so that the number of steps stays useful.
        epochs = int(np.clip(36_000 // len(drawn), 12, 60))
        network.fit(drawn["text"], drawn["label"].to_numpy(), epochs)
    return network


def score_quality(docs: DataFrame, network: ByteNetwork, text: str = "text",
                  score: str = "score") -> DataFrame:
    """Add the probability that each whole text is good; NULL counts as empty.

    An existing column named ``score`` is replaced; other columns and repeated
    rows stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts))

    return docs.withColumn(score, quality(F.col(text)))
