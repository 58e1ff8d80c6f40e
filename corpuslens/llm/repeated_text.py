"""Removing passages that an earlier document holds too, found with enhanced suffix arrays.

A passage repeats if it is ``SIZE`` bytes or longer. One suffix array of a whole corpus can't be
spread over machines, so passages are first brought together by anchors: of all the short strings in
a window, the one of least hash. Equal windows have equal anchors wherever they stand. Only anchors
that several documents share go on, each with the bytes of the windows that have it. A
task then sorts the suffixes of the different surroundings of its anchors, and the tree of their
common-prefix intervals gives all groups of equal passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.frames import batch_slices
from corpuslens.llm.shingles import mix
from corpuslens.llm.suffix_array import SuffixArray

SIZE = 50
ANCHOR = 24  # bytes of the strings that anchors are chosen from
_WINDOW = SIZE - ANCHOR + 1
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SLICE = 1 << 18  # bytes handled at once, few enough for a processor's cache
_POWERS = _SLICE + 1  # kept by each worker; longer texts need more for a moment
_SPARE = np.uint64(16)  # 48 bits name an anchor: two with one name cost a comparison, never a wrong result
_SURROUNDINGS = 8_000  # handled by one suffix array, unless one anchor has more


@cache
def _kept_powers(base: np.uint64) -> np.ndarray:
    return np.cumprod(np.full(_POWERS, base))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, from the first on, as 64-bit numbers."""
    return _kept_powers(base)[:n] if n <= _POWERS else np.cumprod(np.full(n, base))


class Bytes:
    """The UTF-8 bytes of many texts in a row, and the anchors of their windows."""

    def __init__(self, texts: pa.Array):
        raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts.to_pylist()]
        self.ends = np.cumsum([len(r) for r in raw])
        self.starts = self.ends - [len(r) for r in raw]
        self.data = np.frombuffer(b"".join(raw), dtype=np.uint8)

    def _hashes(self) -> np.ndarray:
        """A hash of the ``ANCHOR`` bytes at each position that has as many."""
        n = len(self.data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((self.data + np.uint64(1)) * _powers(_FACTOR, n), out=sums[1:])
        value = sums[ANCHOR:] - sums[:-ANCHOR]
        value *= _powers(_INVERSE, n - ANCHOR + 1)
        value ^= value >> np.uint64(32)  # high bits alone depend on all bytes
        value *= _FACTOR
        value ^= value >> np.uint64(29)
        return value

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs of neighbouring windows with one anchor: first window, number of windows, anchor, text number.

        Every window of every text is in one run. A run has ``_WINDOW`` windows at most; only where a
        text repeats itself could it be longer, and is divided.
        """
        if len(self.data) < SIZE:
            return (np.zeros(0, np.int64),) * 4
        least = _least(self._hashes())
        inside = np.ones(len(least), dtype=bool)
        for end in self.ends[:-1]:  # windows across two texts are none
            inside[max(end - SIZE + 1, 0):end] = False
        new = np.ones(len(least), dtype=bool)
        new[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
        start = np.flatnonzero(new)
        number = np.diff(np.append(start, len(least)))
        if number.max() > _WINDOW:
            new[[k for a, n in zip(start[number > _WINDOW], number[number > _WINDOW]) if inside[a]
                 for k in range(a, a + n, _WINDOW)]] = True
            start = np.flatnonzero(new)
            number = np.diff(np.append(start, len(least)))
        start, number = start[inside[start]], number[inside[start]]
        return start, number, (least[start] >> _SPARE).astype(np.int64), np.searchsorted(self.ends, start, side="right")


def _least(values: np.ndarray) -> np.ndarray:
    """Minimum of every ``_WINDOW`` neighbours."""
    width = 1
    while width < _WINDOW:
        step = min(width, _WINDOW - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batch_slices(batches, size=_SLICE):
        *_, value, text = Bytes(batch.column("text")).anchors()
        order = np.lexsort((value, text))
        value, text = value[order], text[order]
        new = np.ones(len(value), dtype=bool)
        new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
        ids = batch.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(value[new]), pa.array(ids[text[new]])], ["anchor", "id"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of distinct rows sorted by anchor, those whose anchor other documents have too."""
    anchor, ids, before = np.zeros(0, np.int64), np.zeros(0, np.int64), None
    for batch in batches:
        anchor = np.concatenate([anchor, batch.column("anchor").to_numpy()])
        ids = np.concatenate([ids, batch.column("id").to_numpy()])
        same = anchor[1:] == anchor[:-1]
        keep = np.append(same, False) | np.concatenate([[before is not None and before == anchor[0]], same])
        if len(anchor) > 1:
            yield pa.RecordBatch.from_arrays([pa.array(anchor[:-1][keep[:-1]]), pa.array(ids[:-1][keep[:-1]])],
                                             ["anchor", "id"])
            before = anchor[-2]
        anchor, ids = anchor[-1:], ids[-1:]  # the last row waits for the next
    if len(anchor) and before is not None and before == anchor[0]:
        yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(ids)], ["anchor", "id"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that the windows of each shared anchor cover, once for each document that has them.

    ``place`` is twice the first position of the bytes in the document, and 1 more if they stand elsewhere in it too.
    """
    for batch in batch_slices(batches, size=_SLICE):
        texts = Bytes(batch.column("text"))
        start, number, value, text = texts.anchors()
        shared = batch.column("anchors")
        of = np.repeat(np.arange(len(shared)), shared.value_lengths().to_numpy(zero_copy_only=False))
        known = mix(shared.flatten().to_numpy().astype(np.uint64) + mix(of.astype(np.uint64)))
        keep = np.isin(mix(value.astype(np.uint64) + mix(text.astype(np.uint64))), known)
        start, value, text = start[keep], value[keep], text[keep]
        stop = start + number[keep] + SIZE - 1
        ids = batch.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
        data = texts.data.tobytes()
        around = pa.array([data[a:b] for a, b in zip(start, stop)], pa.binary())
        place = start - texts.starts[text] << 1
        # Equal bytes in one text have equal anchors, which few texts hold twice.
        order = np.lexsort((value, text))
        again = (value[order[1:]] == value[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
        twice = np.sort(order[np.append(again, False) | np.append(False, again)]) if len(order) else order
        keep = np.ones(len(start), dtype=bool)
        if len(twice):
            code = around.take(pa.array(twice)).dictionary_encode().indices.to_numpy().astype(np.int64)
            _, first, count = np.unique(text[twice] * len(twice) + code, return_index=True, return_counts=True)
            keep[twice] = False
            keep[twice[first]] = True
            place[twice[first]] |= count > 1
        yield pa.RecordBatch.from_arrays([pa.array(value[keep]), around.filter(pa.array(keep)), pa.array(ids[text[keep]]),
                                          pa.array(place[keep])], ["anchor", "bytes", "id", "place"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of documents, from surroundings sorted by anchor, bytes and document."""
    waiting: list[pa.Table] = []  # the first document's rows for each different surrounding
    number, last = 0, (None, None, None)
    for batch in batches:
        anchor, ids, place = (batch.column(k).to_numpy() for k in ("anchor", "id", "place"))
        around = batch.column("bytes")
        length = pc.binary_length(around).to_numpy().astype(np.int64)
        new = np.ones(len(anchor), dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | pc.not_equal(around[1:], around[:-1]).to_numpy(
            zero_copy_only=False)
        if (anchor[0], around[0].as_py()) == last[:2]:
            new[0] = False
        run = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
        first = np.where(run < 0, last[2] if last[2] is not None else 0, ids[run])
        last = (anchor[-1], around[-1].as_py(), first[-1])
        later = ids > first  # all around the anchor stands in an earlier document
        yield _spans(ids[later], place[later], 0, length[later])
        own = pa.Table.from_batches([batch]).filter(pa.array(ids == first))
        # A suffix array may start once an anchor is complete.
        cut = int(np.searchsorted(own["anchor"].to_numpy(), anchor[-1]))
        waiting.append(own.slice(0, cut))
        number += len(own)
        if cut and number > _SURROUNDINGS:
            yield _compare(pa.concat_tables(waiting))
            waiting, number = [], len(own) - cut
        waiting.append(own.slice(cut))
    if waiting:
        yield _compare(pa.concat_tables(waiting))


def _spans(ids: np.ndarray, place: np.ndarray, skip: np.ndarray | int, length: np.ndarray) -> pa.RecordBatch:
    """Stretches found ``skip`` bytes after places, each as one number: place and length, which is under 128."""
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(place + 2 * skip << 7 | length)], ["id", "span"])


def _compare(rows: pa.Table) -> pa.RecordBatch:
    """Repeats between different surroundings of the same anchors, in all but the first document of each."""
    anchor = rows["anchor"].to_numpy()
    alone = np.ones(len(anchor), dtype=bool)
    same = anchor[1:] == anchor[:-1]
    alone[1:] &= ~same
    alone[:-1] &= ~same
    rows = rows.filter(pa.array(~alone))
    if not len(rows):
        return _spans(*[np.zeros(0, np.int64)] * 4)
    ids, place, strings = rows["id"].to_numpy(), rows["place"].to_numpy(), rows["bytes"].to_pylist()
    ends = np.cumsum([len(s) for s in strings])
    array = SuffixArray(np.frombuffer(b"".join(strings), dtype=np.uint8), ends, SIZE)
    found = [(np.zeros(0, np.int64),) * 4]
    for length, at in array.maximal_repeats(SIZE):
        row = np.searchsorted(ends, at, side="right")
        later = ids[row] > ids[row].min()
        row, at = row[later], at[later]
        found.append((ids[row], place[row], at - np.where(row, ends[row - 1], 0), np.full(len(row), length)))
    return _spans(*map(np.concatenate, zip(*found)))


def _everywhere(data: bytes, spans: list[int]) -> Iterator[tuple[int, int]]:
    """Start and stop of stretches, at all their places in the text if they have several."""
    for span in set(spans):
        start, several, length = span >> 8, span >> 7 & 1, span & 127
        at, stop, piece = start, start + length, data[start:start + length]
        while several and (at := data.find(piece, at + 1)) >= 0:
            if at > stop:
                yield start, stop
                start = at
            stop = at + length
        yield start, stop


def _cut(text: str | None, first: bool | None, spans: list[int] | None) -> tuple[int, list[tuple[int, int]], bytes]:
    """Number of bytes, maximal removed runs and remaining bytes."""
    data, runs = (text or "").encode("utf-8", "surrogatepass"), []
    found = sorted(_everywhere(data, spans or [])) if first or len(data) < SIZE else [(0, len(data))]
    for start, stop in found:
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(stop, runs[-1][1]))
        else:
            runs.append((start, stop))
    edges = [0, *(e for run in runs for e in run), len(data)]
    return len(data), runs, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Removes each byte in a string of ``SIZE`` bytes that a document of smaller id holds too.

    Returns for each document its id, n_bytes, removed (array of start, stop: bytes, stop exclusive)
    and kept (the remaining bytes, which may end inside a character). Ids are integers; rows without
    one are left out, rows of equal id count as one document's. Null texts are empty; texts under
    ``SIZE`` bytes are never changed; other columns are left out.
    """
    texts = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text")).where("id is not null")
    # Of equal texts only the first goes on; the others are gone as a whole.
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    first = texts.groupBy(digest).agg(F.min("id").alias("id")).select("id", F.lit(True).alias("first")).distinct()
    every = texts.join(first, "id", "left")
    texts = every.where("first").select("id", "text")
    shared = (texts.mapInArrow(_find_anchors, "anchor bigint, id bigint")
              .repartition("anchor").sortWithinPartitions("anchor", "id").mapInArrow(_shared, "anchor bigint, id bigint")
              .groupBy("id").agg(F.collect_list("anchor").alias("anchors")))
    spans = (texts.join(shared, "id").select("id", "text", "anchors")
             .mapInArrow(_surroundings, "anchor bigint, bytes binary, id bigint, place bigint")
             .repartition("anchor").sortWithinPartitions("anchor", "bytes", "id")
             .mapInArrow(_repeats, "id bigint, span bigint")
             .groupBy("id").agg(F.collect_list("span").alias("spans")))

    @F.arrow_udf("n_bytes bigint, removed array<struct<start:bigint,stop:bigint>>, kept binary")
    def cut(texts: pa.Array, first: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [_cut(*row) for row in zip(texts.to_pylist(), first.to_pylist(), spans.to_pylist())]
        n, runs, kept = zip(*rows) if rows else ((), (), ())
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        runs = [[{"start": a, "stop": b} for a, b in r] for r in runs]
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(runs, pa.list_(span)),
                                           pa.array(kept, pa.binary())], ["n_bytes", "removed", "kept"])

    return (every.join(spans, "id", "left").select("id", cut.asNondeterministic()("text", "first", "spans").alias("c"))
            .select(F.col("id").alias(doc_id), "c.n_bytes", "c.removed", "c.kept"))
