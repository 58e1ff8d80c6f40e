"""Jobs over a folder of corpus tables: each applies one operator to its whole table.

Digest columns (hashes of span lists, of kept bytes, of item ids) let results be compared without
moving texts; the operators themselves return the spans, texts and ids.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.llm import (
    centroids,
    common_lines,
    decontaminate,
    infilling,
    near_duplicates,
    packing,
    personal_data,
    perspectives,
    pseudo_likelihood,
    quality,
    repeated_text,
    secret_scan,
)
from corpuslens.sources.tables import read_table


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer of packed sequences, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, a hash of the pattern-and-check spans, all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    spans = docs.select("doc_id", *(s.alias(k) for k, s in personal_data.personal_data(F.col("text")).items()))
    base = F.flatten(F.array(*personal_data.BASE_KINDS))
    every = F.flatten(F.array(*(k.name for k in personal_data.KINDS)))
    return spans.select(
        "doc_id", *(F.size(k).cast("bigint").alias(f"n_{k}") for k in personal_data.BASE_KINDS),
        F.sha2(personal_data.span_list(base), 256).alias("base_sha256"), personal_data.span_list(every).alias("spans"))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    return quality.judge_quality(docs).select("doc_id", "quality.*")


def rotate_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation from the view of each of its speakers, with loss masks."""
    return perspectives.rotate_perspectives(read_table(spark, root, "conversations"))


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in packed sequences of 4,096 tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, tokenizer_file(), keep_ids=False)


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and of which items."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.mark_contamination(docs, read_table(spark, root, "benchmark"))
    hit = F.size("contamination.hit").cast("bigint")
    return found.select("doc_id", "contamination.n_words", hit.alias("n_hit"),
                        F.size("contamination.items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"), F.array_join("contamination.items", ",").alias("items"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of exact and near copies."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents").select("doc_id", "text"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pseudo-log-likelihood under a network trained on all documents."""
    return pseudo_likelihood.score_documents(read_table(spark, root, "documents").select("doc_id", "text"))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind, a hash of the spans in known forms, all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    tagger = secret_scan.fit_secret_tagger(docs)
    found = docs.select("doc_id", secret_scan.find_secrets(F.col("text"), tagger).alias("found"))
    known = F.filter("found", lambda s: s.kind != "learned")

    def number(kind: str):
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, secret_scan.KINDS),
                        F.sha2(personal_data.span_list(known), 256).alias("base_sha256"),
                        personal_data.span_list(F.col("found")).alias("spans"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more that an earlier one holds."""
    cut = repeated_text.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r.stop - r.start)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its cluster, its distance to the centroid, and hashes of the centroids.

    A sum of distances that doesn't fit 64 bits is null.
    """
    found = centroids.cluster_vectors(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
    sums = [i if i < 1 << 63 else None for i in (*found.inertia, sum(found.inertia))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    inertia, digest = (F.array(*map(F.lit, v)) for v in (sums[:-1], digests))
    return found.assigned.select(
        "vec_id", "cluster", "distance", F.get(inertia.cast("array<bigint>"), "cluster").alias("cluster_inertia"),
        F.lit(sums[-1]).cast("bigint").alias("inertia"), F.get(digest.cast("array<string>"), "cluster").alias("centroid_sha256"))


def rearrange_for_infilling(spark: SparkSession, root: str) -> DataFrame:
    """Every document's form and parts for fill-in-the-middle training, with hashes of output and restored text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    made = docs.select("doc_id", infilling.fill_in_middle(F.col("doc_id"), F.col("text")).alias("made"))
    return made.select("doc_id", "made.n", "made.form", "made.prefix_chars", "made.middle_chars",
                       F.sha2("made.output", 256).alias("output_sha256"),
                       F.sha2(infilling.restore("made.output", "made.form"), 256).alias("restored_sha256"))


def drop_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without lines that many documents share."""
    cut = common_lines.drop_common_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", F.size("dropped").cast("bigint").alias("n_dropped"),
                      F.sha2("kept", 256).alias("kept_sha256"))
