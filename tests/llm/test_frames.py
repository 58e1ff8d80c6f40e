"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpuslens.llm.frames import numbered_in, stored


def test_rows_are_chosen_by_number_without_shuffling_them(spark):
    rows = stored(spark.range(0, 200_000, 1, 5).select(F.monotonically_increasing_id().alias("n"), F.col("id").alias("bits")), "rows")
    chosen = stored(rows.where("bits % 7 in (0, 3)").select("n"), "chosen")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "128k")
    try:
        assert "Exchange hashpartitioning" in rows.join(chosen, "n", "left_semi")._jdf.queryExecution().executedPlan().toString()
        found = numbered_in(rows, "n", chosen)
        assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.bits for r in found.collect()) == [k for k in range(200_000) if k % 7 in (0, 3)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
