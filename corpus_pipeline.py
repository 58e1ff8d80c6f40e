"""Preparing a corpus for training, stage by stage: filter, deduplicate, decontaminate, redact, pack.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame that is written and read
back as the next one's input. All but the last keep the columns of ``docs``; rows may be null,
empty or repeated in any column but count as the operators in ``corpuslens.llm`` define.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.llm import decontaminate, jobs, near_duplicates, packing, personal_data, quality
from corpuslens.llm.frames import numbered_in, stored, unused_name
from corpuslens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    name = unused_name(docs, "quality")
    return quality.judge_quality(docs, out=name).where(F.col(name).kept).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one row of every group of exact and near copies: that of least id, or any if none has an id.

    Rows are told apart by a number of their own, as ids may be missing, repeated or shared by different texts.
    """
    row = unused_name(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
    groups = near_duplicates.near_duplicate_groups(rows, doc_id=row)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    kept = stored(groups.join(rows.select(row, "doc_id"), row).groupBy("group_id").agg(F.min_by(row, order).alias(row))
                  .select(row), "kept-rows")
    return numbered_in(rows, row, kept).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    name = unused_name(docs, "contamination")
    found = decontaminate.mark_contamination(docs, read_table(spark, root, "benchmark"), out=name)
    return found.where(F.size(F.col(name).hit) == 0).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data by the name of its kind, e.g. ``[EMAIL]``."""
    columns = docs.columns
    for kind in personal_data.KINDS:
        docs = docs.withColumn("text", personal_data.redact(F.col("text"), kind))
    return docs.select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs what is left into sequences of 4,096 tokens; the token ids come with each piece."""
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in folder ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), "stage-" + name.replace(" ", "-"))
    return docs
