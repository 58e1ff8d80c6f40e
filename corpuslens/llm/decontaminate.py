"""Benchmark decontamination: find the word windows of benchmark items in documents (Wu-Manber).

Words are the letters of the alphabet. All windows of one length form a pattern table: a shift
table over blocks of two words says how far a search may skip, and the blocks that end a pattern
lead to the patterns to compare. In ordinary text almost every look skips a whole window.

Benchmark items are sent to the tasks in blocks of bounded size; documents flow through one search
step for each block, so the size of the benchmark doesn't matter and documents are never shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.frames import unused_name

WINDOW = 10
BLOCK_BYTES = 32 << 20  # benchmark text sent to the tasks at once

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def words_of(text: str | None) -> list[str]:
    """Words of a text in which only A to Z are lower-cased; none for null."""
    return _WORD.findall((text or "").translate(_LOWER))


class PatternTable:
    """Patterns of ``length`` words each, with the items that hold them."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.default = length - self.block + 1
        self.shift: dict[tuple[str, ...], int] = {}
        self.ending: dict[tuple[str, ...], dict[tuple[str, ...], set[str]]] = defaultdict(dict)

    def add(self, pattern: tuple[str, ...], item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            block = pattern[end - self.block:end]
            self.shift[block] = min(self.shift.get(block, self.default), self.length - end)
        owners = self.ending[pattern[-self.block:]].setdefault(pattern, set())
        if item is not None:
            owners.add(item)

    def search(self, words: list[str]) -> Iterable[tuple[int, set[str]]]:
        """Start and items of every occurrence of a pattern, overlapping ones included."""
        end, length, block, shift, default = self.length, self.length, self.block, self.shift, self.default
        while end <= len(words):
            last = tuple(words[end - block:end])
            skip = shift.get(last, default)
            if not skip:
                found = self.ending[last].get(tuple(words[end - length:end]))
                if found is not None:
                    yield end - length, found
                skip = 1
            end += skip


def pattern_tables(items: Iterable[tuple[str | None, str | None]]) -> list[PatternTable]:
    """Tables of all windows of ``items`` (id, text); an item under ``WINDOW`` words is one window."""
    tables: dict[int, PatternTable] = {}
    for item, text in items:
        words = words_of(text)
        length = min(WINDOW, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            tables.setdefault(length, PatternTable(length)).add(tuple(words[start:start + length]), item)
    return list(tables.values())


def find_windows(tables: list[PatternTable], text: str | None) -> tuple[int, list[int], list[str]]:
    """Number of words of ``text``, positions of the words that are hit, items with occurring windows."""
    words, hit, items = words_of(text), set(), set()
    for table in tables:
        for start, found in table.search(words):
            hit.update(range(start, start + table.length))
            items |= found
    return len(words), sorted(hit), sorted(items)


def _search(items: list[tuple[str | None, str | None]]):
    tables: list[PatternTable] = []

    @F.arrow_udf("n_words bigint, hit array<int>, items array<string>")
    def search(texts: pa.Array) -> pa.Array:
        if not tables:
            tables.extend(pattern_tables(items))
        rows = [find_windows(tables, t.as_py()) for t in texts]
        n, hit, found = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(hit, pa.list_(pa.int32())), pa.array(found, pa.list_(pa.string()))],
            ["n_words", "hit", "items"])

    return search.asNondeterministic()  # so that the optimizer never runs it twice


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                       item_text: str = "text", out: str = "contamination") -> DataFrame:
    """``docs`` with a struct column ``out``: n_words, hit (word positions), items (ids as strings, sorted).

    Texts and items that are null or have no word match nothing. An item without an id still marks
    words. Repeated items count once. An empty benchmark leaves every document clean. A column of
    ``docs`` named ``out`` is replaced, all others pass unchanged.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    steps = [unused_name(docs, f"_block_{k}") for k in range(blocks)]
    for k, step in enumerate(steps):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k)
        docs = docs.withColumn(step, _search([tuple(r) for r in part.collect()])(F.col(text)))
    merged = F.struct(
        F.col(steps[0]).n_words.alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(s).hit for s in steps))))).alias("hit"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(s)["items"] for s in steps))))).alias("items"))
    return docs.withColumn(out, merged).drop(*steps)
