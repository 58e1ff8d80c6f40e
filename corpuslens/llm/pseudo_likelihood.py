"""Scoring documents by masked pseudo-likelihood with a small window network.

The network sees ``REACH`` character classes (see ``symbols``) on either side of a masked one and
predicts it; a document's score is the sum of the log-probabilities of all its characters, each
masked in turn.

Every document gives a fixed share of its positions as training windows, so what is learned from
grows with the corpus. Equal windows are counted together and dealt out by hash, which mixes
sources in every task. In each round the tasks train from the same weights on their own windows and
the results are averaged by number of windows. Weights are a few thousand numbers at any scale.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.llm import symbols
from corpuslens.llm.frames import batch_slices, slices, stored
from corpuslens.llm.shingles import mix

REACH = 4
HIDDEN = 32
MASKED = 32  # one position in so many is a training window
ROUNDS = 3  # each over a third of the windows
_BATCH, _CHUNK = 1024, 16384
_OFFSETS = [k for k in range(-REACH, REACH + 1) if k]
_SHAPES = [(len(_OFFSETS) * symbols.SIZE, HIDDEN), (HIDDEN,), (HIDDEN, symbols.SIZE), (symbols.SIZE,)]


class WindowNetwork:
    """One hidden layer over the neighbours' classes; weights live in one flat array."""

    def __init__(self, weights: np.ndarray | None = None):
        if weights is None:
            random = np.random.default_rng(7)
            weights = np.concatenate([random.normal(0, 0.15, np.prod(s)) if len(s) > 1 else np.zeros(s)
                                      for s in _SHAPES])
        self.weights = weights.astype(np.float32)
        ends = np.cumsum([np.prod(s) for s in _SHAPES])[:-1]
        self.parts = [p.reshape(s) for p, s in zip(np.split(self.weights, ends), _SHAPES)]

    def train(self, windows: np.ndarray, counts: np.ndarray, rate: float) -> None:
        """One pass of Adam over windows (rows: neighbours, then the masked class)."""
        mean, square = np.zeros_like(self.weights), np.zeros_like(self.weights)
        inputs, bias, outputs, out_bias = self.parts
        columns = np.arange(len(_OFFSETS)) * symbols.SIZE
        for step, start in enumerate(range(0, len(windows), _BATCH), 1):
            rows, share = windows[start:start + _BATCH], counts[start:start + _BATCH].astype(np.float32)
            at = np.arange(len(rows))
            seen = np.zeros((len(rows), len(inputs)), dtype=np.float32)
            seen[at[:, None], rows[:, :-1] + columns] = 1
            hidden = np.maximum(seen @ inputs + bias, 0)
            error = hidden @ outputs + out_bias
            error = np.exp(error - error.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[at, rows[:, -1]] -= 1
            error *= (share / share.sum())[:, None]
            back = (error @ outputs.T) * (hidden > 0)
            gradient = np.concatenate([(seen.T @ back).ravel(), back.sum(axis=0), (hidden.T @ error).ravel(),
                                       error.sum(axis=0)])
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            self.weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)

    def log_probabilities(self, classes: np.ndarray) -> np.ndarray:
        """Log-probability of each class between its neighbours, leaving out ``REACH`` at either end."""
        inputs, bias, outputs, out_bias = self.parts
        table = inputs.reshape(len(_OFFSETS), symbols.SIZE, HIDDEN)
        # Neighbours are looked up in pairs: half the look-ups for tables that still fit a cache.
        pairs = [(table[k][:, None] + table[k + 1][None]).reshape(-1, HIDDEN) for k in range(0, len(table), 2)]
        pairs[0] = pairs[0] + bias
        classes = classes.astype(np.int32)
        after = classes[:-1] * symbols.SIZE + classes[1:]
        out = np.empty(max(len(classes) - 2 * REACH, 0), dtype=np.float32)
        for start in range(0, len(out), _CHUNK):
            stop = min(start + _CHUNK, len(out))
            hidden = pairs[0][after[start + REACH + _OFFSETS[0]:stop + REACH + _OFFSETS[0]]]
            for pair, offset in zip(pairs[1:], _OFFSETS[2::2]):
                hidden += pair[after[start + REACH + offset:stop + REACH + offset]]
            scores = np.maximum(hidden, 0, out=hidden) @ outputs
            scores += out_bias
            own = scores[np.arange(stop - start), classes[start + REACH:stop + REACH]]
            out[start:stop] = own - np.log(np.exp(np.minimum(scores, 60, out=scores), out=scores).sum(axis=1))
        return out


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batch_slices(batches):
        classes, starts, lengths = symbols.encode(batch.column("text").to_pylist(), REACH)
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        position = place + np.repeat(starts, lengths)
        chosen = mix(place.astype(np.uint64) + np.repeat(lengths, lengths).astype(np.uint64) * np.uint64(1 << 32))
        position = position[chosen % np.uint64(MASKED) == 0]
        window = np.zeros(len(position), dtype=np.int64)
        for offset in [*_OFFSETS, 0]:
            window = window << symbols.BITS | classes[position + offset]
        distinct, counts = np.unique(window, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(counts)], ["window", "n"])


def _train(weights: np.ndarray, rate: float):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = WindowNetwork(weights), 0
        for batch in batches:
            packed, counts = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            order = np.argsort(mix(packed.astype(np.uint64)))
            shifts = symbols.BITS * np.arange(len(_OFFSETS), -1, -1)
            network.train(packed[order, None] >> shifts & (symbols.SIZE - 1), counts[order], rate)
            seen += int(counts.sum())
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(weights), dtype=np.int32)), pa.array(network.weights.astype(float) * seen),
                 pa.array(np.full(len(weights), seen))], ["place", "total", "n"])
    return train


def fit_window_network(docs: DataFrame, text: str = "text") -> WindowNetwork:
    """Trains the network on all documents; only averaged weights come to the driver."""
    windows = stored(docs.select(F.col(text).alias("text")).mapInArrow(_pack, "window bigint, n bigint")
                     .groupBy("window").agg(F.sum("n").alias("n")), "windows")
    network = WindowNetwork()
    for k in range(ROUNDS):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(ROUNDS)) == k)
        trained = part.mapInArrow(_train(network.weights, 0.01 / (1 + k)), "place int, total double, n bigint")
        mean = trained.groupBy("place").agg((F.sum("total") / F.sum("n")).alias("mean")).orderBy("place").toPandas()
        if len(mean):
            network = WindowNetwork(mean["mean"].to_numpy())
    return network


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    network: WindowNetwork | None = None) -> DataFrame:
    """Pseudo-log-likelihood of every document: id, n_symbols, log_likelihood (sum), mean.

    Without a ``network``, one is trained on ``docs``. A null or empty text has no symbols, the sum 0
    and a null mean; repeated rows score alike; other columns are left out.
    """
    network = network or fit_window_network(docs, text)

    @F.arrow_udf("n_symbols bigint, log_likelihood double")
    def score(texts: pa.Array) -> pa.Array:
        n, total = [np.zeros(0, np.int64)], [np.zeros(0)]
        for part in slices(texts):
            classes, starts, lengths = symbols.encode(part.to_pylist(), REACH)
            n.append(lengths)
            total.append(symbols.sums(network.log_probabilities(classes), starts - REACH, lengths))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(n)), pa.array(np.concatenate(total))],
                                          ["n_symbols", "log_likelihood"])

    scored = docs.select(F.col(doc_id).alias("id"), score.asNondeterministic()(F.col(text)).alias("s"))
    return scored.select(F.col("id").alias(doc_id), "s.n_symbols", "s.log_likelihood",
                         F.try_divide("s.log_likelihood", "s.n_symbols").alias("mean_log_likelihood"))
