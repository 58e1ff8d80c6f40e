"""Packing documents into training sequences: best fit, planned on the histogram of lengths.

Documents are tokenized and cut into pieces once. How many pieces there are of each length (at most
``CAPACITY`` numbers) is all that the plan needs: best fit places whole counts at a time, longest
pieces first, and notes which ranks of a length go to which sequences. Every piece then finds its
slot by its rank within its length. Ranks come from the count of earlier partitions, so a length
shared by most documents needs no single task.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpuslens.llm.frames import SLICE_BYTES, batch_slices, stored

CAPACITY = 4096
END = 1  # token id that ends every document
_CACHED = 400_000  # strings whose ids a task keeps

_BLANK, _LETTER, _MARK, _WHOLE = range(4)
_KIND = np.full(256, _WHOLE, dtype=np.uint8)
_KIND[33:127] = _MARK
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_KIND[[9, 10, 13, 32]] = _BLANK
_KIND[[*b"'<|"]] = _WHOLE  # parts of contractions and of the tokenizer's own marks
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_SEPARATOR = "\x01"  # a token of its own between blanks
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"  # of folded runs
_NEXT_BLANK = re.compile(rb"[ \t\n\r]")


class WordEncoder:
    """Token ids of texts, for a tokenizer that folds case, drops white space and keeps letters and marks apart.

    Such a tokenizer never looks across white space, nor in a word of plain ASCII across the edge of a
    run of letters. So texts are cut into runs, and each different run is tokenized once. The letters of
    Latin-1 behave like those of ASCII. Words with any other character stay whole and as they are: an
    accent may belong to the letter before it.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}  # ids as little-endian 32-bit integers
        self.separator = self.tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        # Folded letters need no normalizing, and a suffix that marks the last token of a word shows where each ends.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        normalizer = self.tokenizer.normalizer
        self.plain = None
        if suffix and (normalizer is None or normalizer.normalize_str(_LETTERS) == _LETTERS):
            self.plain = Tokenizer.from_str(tokenizer_json)
            self.plain.normalizer = None
            vocabulary = self.plain.get_vocab()
            self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.last[[n for token, n in vocabulary.items() if token.endswith(suffix)]] = True

    def _tokenize_letters(self, runs: list[str]) -> list[str]:
        """Keeps the ids of the runs made of folded letters alone; returns the others."""
        letters = [r for r in runs if not r.strip(_LETTERS)] if self.plain else []
        groups = [letters[k:k + 200] for k in range(0, len(letters), 200)]
        for group, found in zip(groups, self.plain.encode_batch_fast([*map(" ".join, groups)], add_special_tokens=False)
                                if groups else []):
            ids = np.array(found.ids, dtype="<u4")
            stops = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            if len(stops) == len(group):
                data = ids.tobytes()
                self.known.update(zip(group, [data[i:j] for i, j in zip([0, *stops], stops)]))
        return [r for r in runs if r not in self.known] if letters else runs

    def _tokenize(self, runs: list[str]) -> None:
        """Keeps the ids of ``runs``; many in one text cost much less than each on its own."""
        runs = self._tokenize_letters(runs)
        apart = [r for r in runs if _SEPARATOR in r] if len(self.separator) == 1 else runs
        if apart:
            for run, found in zip(apart, self.tokenizer.encode_batch_fast(apart, add_special_tokens=False)):
                self.known[run] = np.array(found.ids, dtype="<u4").tobytes()
            runs = [r for r in runs if r not in self.known]
        groups = [runs[k:k + 1000] for k in range(0, len(runs), 1000)]
        joined = [f" {_SEPARATOR} ".join([*group, ""]) for group in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(found.ids, dtype="<u4")
            data, start = ids.tobytes(), 0
            for run, stop in zip(group, (4 * np.flatnonzero(ids == self.separator[0])).tolist()):
                self.known[run] = data[start:stop]
                start = stop + 4

    def _look_up(self, runs: list[str]) -> list[bytes]:
        ids = [*map(self.known.get, runs)]
        missing = [k for k, found in enumerate(ids) if found is None]
        if len(self.known) + len(missing) > _CACHED:
            self.known.clear()
        self._tokenize([runs[k] for k in missing])
        for k in missing:
            ids[k] = self.known[runs[k]]
        return ids

    def _block(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some bytes, and how many of them stand before each of ``edges``, which no run crosses."""
        kind, folded = _KIND[data], _FOLD[data]
        latin = np.flatnonzero(data[:-1] == 0xC3) + 1  # second bytes of U+00C0 to U+00FF
        latin = latin[(data[latin] != 0x97) & (data[latin] != 0xB7)]  # but for two signs
        kind[latin] = kind[latin - 1] = _LETTER
        folded[latin] |= np.where(data[latin] == 0x9F, 0, 0x20).astype(np.uint8)
        first = np.diff(kind == _BLANK, prepend=kind[0] != _BLANK)
        first[edges[edges < len(data)]] = True
        words = np.flatnonzero(first)
        whole = np.maximum.reduceat(kind, words) == _WHOLE
        kind[np.repeat(whole, np.diff(words, append=len(data)))] = _WHOLE
        first[1:] |= kind[1:] != kind[:-1]
        runs = np.flatnonzero(first)
        text = np.where(kind == _WHOLE, data, folded)
        coded = pa.StringArray.from_buffers(len(runs), pa.py_buffer(np.append(runs, len(data)).astype(np.int32)),
                                            pa.py_buffer(text)).dictionary_encode()
        ids = self._look_up(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts, codes = np.cumsum(lengths) - lengths, coded.indices.to_numpy()
        lengths = lengths[codes]
        before = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(starts[codes] - before[:-1], lengths) + np.arange(before[-1])
        return np.frombuffer(b"".join(ids), "<u4")[at], before[np.searchsorted(runs, edges)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with the end token behind it, and where each text's ids end; null is empty."""
        texts = pa.concat_arrays([texts.fill_null("")])
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        raw = memoryview(texts.buffers()[2] or b"")[offsets[0]:offsets[-1]]
        ends = (offsets[1:] - offsets[0]).astype(np.int64)
        found, stops, start, total = [np.zeros(0, "<u4")], np.zeros(len(ends), np.int64), 0, 0
        while start < len(raw):  # a long text is cut at white space
            blank = _NEXT_BLANK.search(raw, start + SLICE_BYTES) if start + SLICE_BYTES < len(raw) else None
            stop = blank.start() if blank else len(raw)
            here = (ends > start) & (ends <= stop)
            ids, stops[here] = self._block(np.frombuffer(raw[start:stop], np.uint8), ends[here] - start)
            stops[here] += total
            found.append(ids)
            start, total = stop, total + len(ids)
        stops = np.maximum.accumulate(stops) if len(stops) else stops  # those of empty texts
        return np.insert(np.concatenate(found), stops, END), stops + np.arange(1, len(stops) + 1)


def _cut(tokenizer, keep_ids: bool):
    fields = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"] + ["ids"] * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        encoder = WordEncoder(tokenizer.value)  # its memory goes with the task
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batch_slices(batches):
            rows = []
            ids, ends = encoder.encode(batch.column("text"))
            first = 0
            for doc, end in zip(batch.column("doc_id").to_pylist(), ends.tolist()):
                for piece, start in enumerate(range(first, end, CAPACITY)):
                    length = min(CAPACITY, end - start)
                    rows.append((doc, piece, start - first, length, zlib.crc32(ids[start:start + length]), part, seen[length]))
                    seen[length] += 1
                first = end
            types = [batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            if keep_ids:  # pieces follow each other as the ids do
                edges = np.cumsum([0, *(r[3] for r in rows)], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(edges), pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, fields)

    return cut


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over counts: slots (length, first rank, pieces a sequence, first sequence, offset).

    ``histogram``: number of pieces of each length. From its first rank on, a slot takes pieces of
    its length for consecutive sequences, the same number for each, until the length's next slot.
    Each step fills a run of equal sequences, so the work depends on the lengths, not on the pieces.
    """
    slots, sequences = [], 0
    free: list[int] = []  # room left, ascending
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: runs of sequences (first, number)

    def leave(room: int, first: int, number: int) -> None:
        if room and number:
            if not runs[room]:
                insort(free, room)
            runs[room].append((first, number))

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect_left(free, length)
            if at < len(free):
                room = free[at]
                first, number = runs[room].pop()
                if not runs[room]:
                    free.pop(at)
            else:
                room, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            each = min(room // length, left)
            used = min(number, left // each)
            slots.append((length, rank, each, first, capacity - room))
            leave(room - each * length, first, used)
            leave(room, first + used, number - used)
            rank, left = rank + each * used, left - each * used
    return slots


def _place(slots: list[tuple[int, int, int, int, int]]):
    by_length: dict[int, np.ndarray] = {}

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        if not by_length and slots:
            table = np.array(slots, dtype=np.int64)
            for length in np.unique(table[:, 0]):
                by_length[int(length)] = table[table[:, 0] == length, 1:]
        length, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        sequence, offset = np.empty_like(rank), np.empty_like(rank)
        for each in np.unique(length):
            rows = np.flatnonzero(length == each)
            table = by_length[int(each)]
            slot = table[np.searchsorted(table[:, 0], rank[rows], side="right") - 1]
            run, nth = np.divmod(rank[rows] - slot[:, 0], slot[:, 1])
            sequence[rows], offset[rows] = slot[:, 2] + run, slot[:, 3] + nth * each
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    return place


def pack_documents(docs: DataFrame, tokenizer_json: str, doc_id: str = "doc_id", text: str = "text",
                   keep_ids: bool = True) -> DataFrame:
    """Packs all documents into sequences of at most ``CAPACITY`` tokens.

    Returns a row for each piece: the document's id, piece (from 0), start (its document's ids before
    it), length, ids_crc32, sequence_id, offset (place in the sequence), and with ``keep_ids`` the
    token ids. Only documents longer than a sequence are cut. A null or empty text is the end token
    alone; repeated rows are packed as often as they come; other columns are left out.
    """
    spark = docs.sparkSession
    kind = docs.select(F.col(doc_id)).schema[0].dataType.simpleString()
    schema = (f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"
              + ", ids array<int>" * keep_ids)
    pieces = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
                    .mapInArrow(_cut(spark.sparkContext.broadcast(tokenizer_json), keep_ids), schema), "pieces")
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    placed = (pieces.join(counts.drop("n"), ["part", "length"])
              .withColumn("slot", _place(plan(histogram))("length", F.col("nth") + F.col("before"))))
    return placed.select(F.col("doc_id").alias(doc_id), "piece", "start", "length", "ids_crc32",
                         "slot.sequence_id", "slot.offset", *["ids"] * keep_ids)
