"""Ranking rows: per group with a limit, or globally over a whole table.

``top_per_group`` uses ``row_number`` over a window partitioned by the group
and filters on the rank; Spark plans a partial group limit before the shuffle
(``WindowGroupLimit``), so a large group sends at most ``k`` rows per input
partition.

``rank_all`` numbers every row of a table in a total order without moving the
table into one partition (which a window without ``partitionBy`` would do).
It sorts with range partitioning, materializes the sorted rows once with a
reliable checkpoint so that partition boundaries stay fixed, counts the rows
of each partition, and adds the running count of earlier partitions to each
row's position inside its partition. Only one small row per partition goes
through a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.session import checkpoint_root

# monotonically_increasing_id() keeps the row number within a partition in its low 33 bits.
_ROW_BITS = 33


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int | None,
                  rank_col: str = "rank") -> DataFrame:
    """Adds ``rank`` (1.., no ties) within each group and keeps ranks up to ``k`` (all if None)."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked if k is None else ranked.where(F.col(rank_col) <= k)


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
             partitions: int | None = None) -> DataFrame:
    """Adds a dense ``rank`` (1..n, BIGINT) following ``order``, which must be total.

    The result is sorted by rank across partitions, so writing it keeps that
    order in file-name order. ``partitions`` sets the number of range
    partitions of the sort (default: ``spark.sql.shuffle.partitions``).
    """
    checkpoint_root(df.sparkSession)  # a clear error when no shared checkpoint folder is set
    sorted_rows = (df.orderBy(*order) if partitions is None
                   else df.repartitionByRange(partitions, *order).sortWithinPartitions(*order))
    ordered = (sorted_rows
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_row", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    ranked = (ordered.join(F.broadcast(offsets), "_part")
              .withColumn(rank_col, (F.col("_offset") + within + 1).cast("bigint"))
              .drop("_part", "_row", "_offset"))
    return ranked.sortWithinPartitions(rank_col)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank; Spark keeps only k rows per partition."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
