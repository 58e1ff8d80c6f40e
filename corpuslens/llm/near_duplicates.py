"""Near-duplicate documents: DartMinHash signatures, banded joining, exact checks, components.

A document is a bag of 5-word shingles; the similarity of two is the weighted Jaccard index, with
the number of times a shingle occurs as its weight. Each unit of a shingle's weight is a region
into which hashed darts fall at hashed times. The earliest dart of each coordinate is the
signature: two documents agree in a coordinate as often as they are similar. The time until which
a document's darts are thrown depends on its total weight, so the work is about the same for all.

Documents that agree in a whole band of coordinates are candidates. To lose no link without
comparing all pairs of a large group, each document is first compared with the hub of each of its
bands; whoever is tied to the same component then needs no further comparison. Only where a band
still holds several components are documents of different components compared.

Before two texts are fetched and compared, their parities are: 1,024 bits, each telling whether an odd
number of a text's shingles fall on it. Every bit in which two texts differ takes a shingle in which they
differ, so too many such bits rule out similarity, and no similar pair is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpuslens.llm.components import connected_components, star_components
from corpuslens.llm.frames import batch_slices, slices, stored
from corpuslens.llm.shingles import mix, shingle_hashes

SIMILARITY = 0.8
BANDS, ROWS = 24, 6  # finds 99.9% of the pairs of similarity 0.8
COORDINATES = BANDS * ROWS
PARITY_WORDS = 16  # of 64 bits


def occurrences(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each shingle, how often the same text held it before: its units of weight, numbered."""
    order = np.lexsort((hashes, text))
    h, t = hashes[order], text[order]
    new = np.concatenate([[True], (h[1:] != h[:-1]) | (t[1:] != t[:-1])]) if len(h) else np.zeros(0, bool)
    first = np.maximum.accumulate(np.where(new, np.arange(len(h)), 0))
    nth = np.empty(len(h), dtype=np.uint64)
    nth[order] = np.arange(len(h)) - first
    return nth


def signatures(hashes: np.ndarray, ends: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """One row of ``coordinates`` 32-bit values for each text; texts without shingles get zeros."""
    shares = np.diff(np.concatenate([[0], ends]))
    earliest = np.full((len(ends), coordinates), np.iinfo(np.uint64).max)
    text = np.repeat(np.arange(len(ends)), shares)
    region = mix(hashes + occurrences(hashes, text) * np.uint64(0xD1342543DE82EF95))
    begin, darts = 0.0, coordinates * (np.log(coordinates) + 3)
    time = np.zeros(len(region))
    thrown = np.zeros(len(region), dtype=np.uint64)
    while len(region):
        # Darts reach a region as a Poisson process: the waiting times are exponential.
        until = darts / shares[text]
        active = np.flatnonzero(time < until)
        while len(active):
            thrown[active] += np.uint64(1)
            dart = mix(region[active] + thrown[active] * np.uint64(0x9E3779B97F4A7C15))
            time[active] -= np.log(((dart >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53)
            # The dart's time orders, its hash names; both in one integer.
            name = mix(dart)
            stamp = time[active].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            where = (name >> np.uint64(32)) % np.uint64(coordinates)
            np.minimum.at(earliest, (text[active], where.astype(np.int64)), stamp | (name & np.uint64(0xFFFFFFFF)))
            active = active[time[active] < until[active]]
        # Texts with an empty coordinate get more darts.
        missing = (earliest == np.iinfo(np.uint64).max).any(axis=1)[text]
        region, text, time, thrown = region[missing], text[missing], time[missing], thrown[missing]
        darts *= 2
    earliest[shares == 0] = 0
    return (earliest & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each band of each signature; bands never share hashes but by chance."""
    rows = signature.reshape(len(signature), BANDS, ROWS).astype(np.uint64)
    total = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for k in range(ROWS):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return total.astype(np.int64)


def parities(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of ``PARITY_WORDS`` integers for each text: which bits an odd number of its shingles fall on."""
    bits = np.zeros((len(ends), PARITY_WORDS), dtype=np.uint64)
    text = np.repeat(np.arange(len(ends)), np.diff(np.concatenate([[0], ends])))
    word = (hashes >> np.uint64(6)) % np.uint64(PARITY_WORDS)
    np.bitwise_xor.at(bits, (text, word.astype(np.int64)), np.uint64(1) << (hashes & np.uint64(63)))
    return bits.view(np.int64)


def may_be_similar(a: str, b: str, least: float) -> Column:
    """False only if texts of the profiles (shingles, parity) in columns ``a`` and ``b`` are less similar."""
    differing = sum(F.bit_count(F.col(a).parity[k].bitwiseXOR(F.col(b).parity[k])) for k in range(PARITY_WORDS))
    both = F.col(a).shingles + F.col(b).shingles
    return differing * (1 + least) <= both * (1 - least) + 1e-6


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batch_slices(batches):
        texts = batch.column("text").to_pylist()
        hashes, ends = shingle_hashes(texts)
        bands = band_hashes(signatures(hashes, ends))
        keys = [hashlib.blake2b((t or "").encode("utf-8", "surrogatepass"), digest_size=16).digest() for t in texts]
        shingles = np.diff(np.concatenate([[0], ends]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(keys, pa.binary()),
             pa.array([list(b) if n else [] for b, n in zip(bands, shingles)], pa.list_(pa.int64())),
             pa.StructArray.from_arrays([pa.array(shingles, pa.int64()),
                                         pa.array(list(parities(hashes, ends)), pa.list_(pa.int64()))],
                                        ["shingles", "parity"])],
            ["id", "copy_of", "bands", "profile"])


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard index of two bags of hashes; 0 if either is empty."""
    (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    common = np.minimum(n[i], m[j]).sum()
    return float(common / (len(a) + len(b) - common)) if len(a) and len(b) else 0.0


@F.arrow_udf(T.DoubleType())
def text_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Similarity of two text columns by their shingles."""
    out, at = [], 0
    for part in slices(left):
        other = right[at:at + len(part)]
        at += len(part)
        bags = []
        for texts in (part.to_pylist(), other.to_pylist()):
            known = {t: k for k, t in enumerate(dict.fromkeys(texts))}
            hashes, ends = shingle_hashes(list(known))
            each = np.split(hashes, ends[:-1])
            bags.append([each[known[t]] for t in texts])
        out += map(weighted_jaccard, *bags)
    return pa.array(out, pa.float64())


def _similar(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar."""
    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", text_similarity.asNondeterministic()("text_a", "text_b").alias("similarity"))
            .where(F.col("similarity") >= least).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          similarity: float = SIMILARITY) -> DataFrame:
    """Each document with the least id of its group of exact and near copies: doc_id, group_id.

    Groups are the components of the relation "same text, or similarity of at least 0.8"; a document
    without copies is a group of its own. Null texts are empty; texts without words are only grouped
    with equal ones. Rows without an id are left out, repeated ids come as often as they occur.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where(F.col("id").isNotNull())
    kind = texts.schema["id"].dataType.simpleString()
    signed = stored(texts.mapInArrow(
        _sign,
        f"id {kind}, copy_of binary, bands array<bigint>, profile struct<shingles: bigint, parity: array<bigint>>"),
        "signatures")
    # Exact copies: from here on, the least document of each text stands for all.
    exact = stored(signed.groupBy("copy_of").agg(F.min("id").alias("first")), "exact-copies")
    bands = (signed.join(exact.select(F.col("first").alias("id")), "id", "left_semi")
             .select("id", F.explode("bands").alias("band")))
    common = stored(bands.groupBy("band").agg(F.count("*").alias("n"), F.min("id").alias("a"), F.max("id").alias("b"))
                    .where("a < b").select("band", "n"), "bands")
    shared = stored(bands.join(common, "band"), "shared-bands")
    # The hub of a band: of its documents, the one that shares bands with most others, as originals do.
    central = shared.join(shared.groupBy("id").agg(F.sum("n").alias("links")), "id")
    hubs = stored(central.groupBy("band").agg(F.max_by("id", F.struct("links", "id")).alias("hub")), "hubs")
    shared = stored(shared.join(hubs, "band").select("band", "id", "hub"), "shared-with-hubs")
    profiles = signed.select("id", "profile")
    compared = (shared.where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
                .join(profiles.toDF("a", "profile_a"), "a").join(profiles.toDF("b", "profile_b"), "b")
                .where(may_be_similar("profile_a", "profile_b", similarity)).select("a", "b"))
    roots = star_components(stored(_similar(compared, texts, similarity), "similar").toDF("member", "hub"))

    # Bands that still hold several components: compare across components.
    members = stored(shared.join(roots.withColumnRenamed("node", "id"), "id", "left")
                     .withColumn("root", F.coalesce("root", "id")), "members")
    mixed = stored(members.groupBy("band").agg(F.min("root").alias("r"), F.max("root").alias("s"))
                   .where("r < s").select("band"), "mixed-bands")
    rest = stored(members.where("id <> hub").join(mixed, "band", "left_semi")
                  .join(profiles, "id").select("band", "id", "root", "profile"), "rest")
    across = (rest.toDF("band", "a", "root_a", "profile_a").join(rest.toDF("band", "b", "root_b", "profile_b"), "band")
              .where("root_a < root_b").where(may_be_similar("profile_a", "profile_b", similarity))
              .select("a", "b").distinct())
    known = rest.select("id", "root").distinct()
    ties = (_similar(across, texts, similarity).join(known.toDF("a", "root_a"), "a").join(known.toDF("b", "root_b"), "b")
            .select("root_a", "root_b").distinct())
    joined = connected_components(ties.toDF("a", "b")).toDF("root", "joined")
    roots = stored(roots.join(joined, "root", "left").select("node", F.coalesce("joined", "root").alias("root"))
                   .union(joined.join(roots, joined["root"] == roots["node"], "left_anti").select("root", "joined")),
                   "roots")
    least = stored(roots.groupBy("root").agg(F.least("root", F.min("node")).alias("least")), "least")
    roots = stored(roots.join(least, "root").select("node", F.col("least").alias("root")).union(
        least.where("root <> least").select("root", "least")).distinct(), "roots")
    named = signed.select("id", "copy_of").join(exact, "copy_of").select(F.col("id").alias("doc"), F.col("first").alias("id"))
    return (named.join(roots.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("doc").alias(doc_id), F.coalesce("root", "id").alias("group_id")))
