"""Dropping lines that many documents share, such as menus, notices and licenses.

Lines are known by a 64-bit hash. Spark counts the documents of each hash; the hashes of common lines
are then dealt to shards, and each shard becomes a few arrays behind a minimal perfect hash function:
it numbers the shard's hashes without gaps in about three bits each, and at a line's number stand its
hash (to tell strangers), the number of documents and the last of them. Documents send the hashes
of their lines to the shards to be looked up there; a shard that very many lines ask for is copied
to several tasks. No lines are joined, and no table of all lines has to fit anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.frames import batch_slices, stored
from corpuslens.llm.shingles import mix

SHARD_LINES = 1 << 20  # lines in a shard, on average at most
_BLANKS = b" \t\n\v\f\r"
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_NO_ID = -(1 << 63)


class PerfectHash:
    """Numbers n distinct 64-bit integers from 0 to n - 1.

    Each level is a row of bits. An integer whose place no other one takes sets the bit there and is
    done; the others go on to the next level. An integer's number is the count of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        sums = np.cumsum(np.concatenate([*levels, np.zeros(1, bool)]), dtype=np.int64)
        edges = np.cumsum([0, *map(len, levels)])
        self.ranks = [sums[a:b] - 1 for a, b in zip(edges, edges[1:])]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            place = cls._place(keys, len(levels), 2 * len(keys))
            taken = np.bincount(place, minlength=2 * len(keys))
            levels.append(taken == 1)
            keys = keys[taken[place] > 1]
        return cls(levels)

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + mix(np.uint64([level + 1]))) % np.uint64(size)).astype(np.int64)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or that of another for strangers."""
        found, rest = np.full(len(keys), -1), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            place = self._place(keys[rest], level, len(bits))
            hit = bits[place]
            found[rest[hit]] = ranks[place[hit]]
            rest = rest[~hit]
        return found


INDEX = "levels array<binary>, sizes array<int>, hashes binary, documents binary, last binary"


def _index(shard: pa.Table) -> pa.Table:
    """The arrays of one shard."""
    keys = shard["hash"].to_numpy().astype(np.uint64)
    function = PerfectHash.of(keys)
    order = np.argsort(function.number(keys))
    arrays = {"hashes": keys, "documents": shard["documents"].to_numpy(), "last": shard["last"].to_numpy()}
    return pa.table({
        "shard": pa.array([shard["shard"][0].as_py()], pa.int32()), "asked": pa.array([int(arrays["documents"].sum())]),
        "levels": pa.array([[np.packbits(b).tobytes() for b in function.levels]], pa.list_(pa.binary())),
        "sizes": pa.array([[len(b) for b in function.levels]], pa.list_(pa.int32())),
    } | {k: pa.array([v[order].tobytes()]) for k, v in arrays.items()})


class Shard:
    """The arrays of a shard, ready to be asked."""

    def __init__(self, index: dict):
        bits = [np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool)
                for b, n in zip(index["levels"], index["sizes"])]
        self.function = PerfectHash(bits)
        self.hashes = np.frombuffer(index["hashes"], np.uint64)
        self.last = np.frombuffer(index["last"], np.int64)

    def common_elsewhere(self, hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Which lines are common and stand in a document of larger id as well."""
        keys = hashes.astype(np.uint64)
        number = self.function.number(keys)
        return (number >= 0) & (self.hashes[number] == keys) & (self.last[number] > ids)


def line_hashes(text: str | None, min_chars: int) -> list[int | None]:
    """A signed 64-bit hash for each line; none for lines under ``min_chars`` code points.

    Blanks at both ends and the case of A to Z don't count.
    """
    hashes: list[int | None] = []
    for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
        line = line.strip(_BLANKS).translate(_LOWER)
        if len(line) < min_chars or not line.isascii() and len(line.decode("utf-8", "surrogatepass")) < min_chars:
            hashes.append(None)
        else:
            value = xxhash.xxh3_64_intdigest(line)
            hashes.append(value - (value >> 63 << 64))
    return hashes


def _lines(min_chars: int):
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The different lines of each document."""
        for batch in batch_slices(batches):
            found = [np.array([*{*line_hashes(t.as_py(), min_chars)} - {None}], np.int64) for t in batch.column("text")]
            ids = np.repeat(batch.column("id").to_numpy(), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(ids)], ["hash", "id"])

    return lines


def _ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines to drop, from rows sorted so that a shard's arrays come before the lines that ask for it."""
    at, shard = None, None
    for batch in batches:
        number, ids = batch.column("shard").to_numpy(), batch.column("id").fill_null(0).to_numpy()
        hashes, arrays = batch.column("hash"), batch.column("index")
        edges = np.flatnonzero(np.diff(number, prepend=number[:1] - 1) | arrays.is_valid().to_numpy(zero_copy_only=False))
        for start, stop in zip(edges, np.append(edges[1:], len(number))):
            if arrays[start].is_valid:
                at, shard = number[start], Shard(arrays[start].as_py())
                start += 1
            if start < stop and number[start] == at:  # a shard without common lines has no arrays
                asked = hashes[start:stop].to_numpy()
                drop = shard.common_elsewhere(asked, ids[start:stop])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[start:stop][drop]), pa.array(asked[drop])], ["id", "hash"])


def _without(min_chars: int):
    @F.arrow_udf("n_lines bigint, dropped array<int>, kept string")
    def without(texts: pa.Array, drop: pa.Array) -> pa.Array:
        rows = []
        for text, common in zip(texts, drop):
            text, common = text.as_py() or "", {*(common.as_py() or ())}
            gone = [k for k, h in enumerate(line_hashes(text, min_chars)) if h in common] if common else []
            if gone:
                lines, gone_too = text.split("\n"), {*gone}
                rows.append((len(lines), gone, "\n".join(x for k, x in enumerate(lines) if k not in gone_too)))
            else:
                rows.append((text.count("\n") + 1, gone, text))
        n, gone, kept = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(gone, pa.list_(pa.int32())),
                                           pa.array(kept, pa.string())], ["n_lines", "dropped", "kept"])

    return without.asNondeterministic()


def drop_common_lines(docs: DataFrame, min_documents: int = 5, min_chars: int = 40, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Removes lines of ``min_chars`` code points or more that ``min_documents`` rows or more hold.

    The document of largest id keeps its lines, so no line is lost to the corpus. Returns for each row its id,
    n_lines (before), dropped (numbers of the lines removed, from 0) and kept (the other lines). A null
    text is an empty one, which is one empty line. Ids are integers; rows of equal id keep or lose the same
    lines, and a null id counts as less than any other. Other columns are left out. Two lines are taken
    for equal if their 64-bit hashes are.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                        F.coalesce(F.col(doc_id).cast("bigint"), F.lit(_NO_ID)).alias("id"))
    lines = stored(texts.select("id", "text").mapInArrow(_lines(min_chars), "hash bigint, id bigint"), "lines")
    common = stored(lines.groupBy("hash").agg(F.count("*").alias("documents"), F.max("id").alias("last"))
                    .where(F.col("documents") >= min_documents), "common-lines")
    shards = max(tasks, -(-common.count() // SHARD_LINES))
    shard = F.pmod(F.xxhash64("hash"), F.lit(shards)).cast("int").alias("shard")
    index = stored(common.select(shard, "hash", "documents", "last").groupBy("shard")
                   .applyInArrow(_index, f"shard int, asked bigint, {INDEX}"), "line-index")

    # A shard asked for more than twice as often as the mean goes to several tasks: to half of ``tasks`` at most.
    share = 2 * (index.agg(F.sum("asked")).first()[0] or 0) / tasks
    copies = F.greatest(F.lit(1), F.ceil(F.col("asked") / F.lit(max(share, 1)))).cast("int")
    index = index.select("shard", copies.alias("copies"), F.struct("levels", "sizes", "hashes", "documents", "last").alias("index"))
    busy = F.broadcast(index.where("copies > 1").select("shard", "copies"))
    asking = lines.select(shard, "hash", "id").join(busy, "shard", "left").select(
        "shard", F.coalesce(F.pmod(F.xxhash64("id"), "copies"), F.lit(0)).cast("int").alias("copy"), "hash", "id",
        F.lit(None).cast(index.schema["index"].dataType).alias("index"))
    asked = index.select("shard", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"),
                         F.lit(None).cast("bigint").alias("hash"), F.lit(None).cast("bigint").alias("id"), "index")
    drop = (asking.union(asked).repartition("shard", "copy")
            .sortWithinPartitions("shard", "copy", F.col("index").isNull())
            .mapInArrow(_ask, "id bigint, hash bigint").groupBy("id").agg(F.collect_set("hash").alias("drop")))
    return (texts.join(drop, "id", "left").select("doc_id", _without(min_chars)("text", "drop").alias("c"))
            .select(F.col("doc_id").alias(doc_id), "c.n_lines", "c.dropped", "c.kept"))
