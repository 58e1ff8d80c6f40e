"""Batch jobs over the sketch event log: registers, estimates and exact counts.

Events are delivered more than once; sketches and distinct counts are immune
to repeats by construction, so no deduplication pass is needed except where
a report lists events themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.functions import sketch as sk
from corpuslens.functions.time import utc_day, week_start
from corpuslens.operators import sketch as ops
from corpuslens.sources.tables import read_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sketch_events")


def hll_registers_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Legacy registers per site (null site is its own group): ``site, bucket, rank``."""
    return ops.legacy_registers(_events(spark, root), by=["site"])


def distinct_estimate_legacy(spark: SparkSession, root: str) -> DataFrame:
    """One legacy estimate over all usable events (50.112 when there is none)."""
    return ops.legacy_estimates(ops.legacy_registers(_events(spark, root)))


def distinct_estimate_legacy_by_site(spark: SparkSession, root: str) -> DataFrame:
    """A legacy estimate for every site value seen, usable rows or not."""
    registers = ops.legacy_registers(_events(spark, root), by=["site"], keep_empty_groups=True)
    return ops.legacy_estimates(registers, by=["site"])


def distinct_estimate_standard_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Standard HyperLogLog over hashed visitor ids, per non-null site."""
    events = _events(spark, root).where(F.col("site").isNotNull())
    return ops.standard_estimates(ops.standard_registers(events, by=["site"]), by=["site"])


def invalid_sketch_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event whose bit string cannot feed the legacy sketch."""
    events = _events(spark, root)
    bad = events.where(~sk.legacy_usable(F.col("bits")))
    # Repeated deliveries are exact copies, so any one of them stands for the event.
    return bad.groupBy("event_id").agg(F.first("site").alias("site"), F.first("bits").alias("bits"))


def exact_distinct_visitors_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct non-null visitors per non-null site (0 when all are null)."""
    events = _events(spark, root).where(F.col("site").isNotNull())
    return events.groupBy("site").agg(F.count_distinct("visitor").cast("bigint").alias("visitors"))


def approx_distinct_visitors_by_site_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct visitors per site and UTC day with Spark's HyperLogLog++ (relative error ``rsd``)."""
    events = _events(spark, root).where(F.col("site").isNotNull())
    return (events.groupBy("site", utc_day(F.col("sent_at")).alias("day"))
            .agg(F.approx_count_distinct("visitor", rsd).cast("double").alias("estimate")))


def sketch_accuracy_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Legacy and standard estimates per site next to the exact visitor count."""
    exact = exact_distinct_visitors_by_site(spark, root)
    legacy = distinct_estimate_legacy_by_site(spark, root).withColumnRenamed("estimate", "legacy")
    standard = distinct_estimate_standard_by_site(spark, root).withColumnRenamed("estimate", "standard")
    joined = exact.join(legacy, "site", "left").join(standard, "site", "left")

    def error(col: str):
        return F.when(F.col("visitors") > 0, (F.col(col) - F.col("visitors")) / F.col("visitors"))

    return joined.select("site", "visitors", "legacy", "standard",
                         error("legacy").alias("legacy_error"), error("standard").alias("standard_error"))


def weekly_register_merge(spark: SparkSession, root: str) -> DataFrame:
    """Daily standard registers merged by maximum into weekly estimates per site."""
    events = _events(spark, root).where(F.col("site").isNotNull())
    daily = ops.standard_registers(events.withColumn("day", utc_day(F.col("sent_at"))), by=["site", "day"])
    weekly = ops.merge_registers(daily.withColumn("week_start", week_start(F.col("day"))), by=["site", "week_start"])
    return ops.standard_estimates(weekly, by=["site", "week_start"])


def shared_visitors(spark: SparkSession, root: str, lg_entries: int = 14) -> DataFrame:
    """How far the audiences of any two sites overlap: ``site_a, site_b, shared, combined`` (estimates).

    Each site's visitors become one theta sketch of at most 2 ** ``lg_entries`` hashes, exact up to there and
    within about 0.8% beyond. Pairs are then made of sketches, so a visitor of many sites costs no more
    than others, and ``shared`` is off by a share of ``combined``, not of itself.
    """
    # The sketch passes over empty strings, which are visitors like others here.
    visitor = F.concat(F.lit("v"), "visitor")
    audiences = (_events(spark, root).where(F.col("site").isNotNull()).groupBy("site")
                 .agg(F.theta_sketch_agg(visitor, lg_entries).alias("sketch")))
    others = audiences.agg(F.collect_list("site").alias("sites")).select("sites").scalar()
    a = audiences.select(F.col("site").alias("site_a"), F.col("sketch").alias("a"),
                         F.explode(others).alias("site_b")).where("site_a < site_b")
    pairs = a.join(audiences.select(F.col("site").alias("site_b"), F.col("sketch").alias("b")), "site_b")
    return pairs.select("site_a", "site_b",
                        F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("shared"),
                        F.theta_sketch_estimate(F.theta_union("a", "b", lg_entries)).cast("double").alias("combined"))
