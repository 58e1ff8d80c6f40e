"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from corpuslens.operators import ranking
from corpuslens.plans import corpus, serving, sketches


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for df in [corpus.keywords_per_document(spark, root), corpus.corpus_tfidf(spark, root),
               serving.live_tfidf(spark, root), sketches.weekly_register_merge(spark, root)]:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_corpus_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(corpus.corpus_size(spark, root))
    assert "PushedFilters: [IsNotNull(file_name)" in plan
    assert "ReadSchema: struct<file_name:string,byte_size:bigint,body:string>" in plan


def test_per_document_top_k_limits_before_the_shuffle(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(corpus.keywords_per_document(spark, root))
    assert "WindowGroupLimit" in plan


def test_terms_are_counted_document_by_document(spark, data_dir):
    plan = _plan(corpus.term_frequency(spark, os.path.join(data_dir, "sf0.001")))
    assert "HashAggregate" not in plan.replace("ObjectHashAggregate", "")  # a table of all terms of a task's documents


def test_latest_version_is_a_partial_aggregation(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(corpus.corpus(spark, root))
    assert "partial_max_by" in plan


def test_global_rank_never_moves_all_rows_to_one_partition(spark):
    df = spark.range(0, 5000, numPartitions=8).select((F.col("id") % 97).alias("n"), F.col("id").cast("string").alias("term"))
    ranked = ranking.rank_all(df, [F.col("n").desc(), F.col("term").asc()])
    rows = ranked.collect()
    assert [r["rank"] for r in rows] == list(range(1, 5001))
    ordered = sorted(rows, key=lambda r: (-r.n, r.term))
    assert [(r.n, r.term) for r in rows] == [(r.n, r.term) for r in ordered]
    big_side = ranked._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in big_side.split("BroadcastExchange")[0]


def test_hot_terms_are_split_over_join_buckets(spark):
    from corpuslens.operators import relevance as rv

    # 3,000 documents that all hold "the"; each also holds one rare term.
    docs = spark.range(3000).select(F.col("id").cast("string").alias("file_name"))
    tf = (docs.select("file_name", F.explode(F.array(F.lit("the"), F.concat(F.lit("r"), "file_name"))).alias("term"))
          .groupBy("file_name", "term").agg(F.count(F.lit(1)).alias("tf")))
    df = rv.document_frequency(tf)
    plain = sorted(tuple(r) for r in tf.join(df, "term").select("file_name", "term", "tf", "df").collect())
    salted = rv.join_tf_df(tf, df, rows_per_bucket=100).select("file_name", "term", "tf", "df")
    assert sorted(tuple(r) for r in salted.collect()) == plain
    # A term without a DF row is split too.
    unserved = df.where("term <> 'the'")
    assert rv.tf_without_df(tf, unserved, rows_per_bucket=100).count() == 3000
    assert rv.hot_terms(df, 100).collect()[0].asDict() == {"term": "the", "_buckets": 30}
    anti = rv.tf_without_df(tf, df.where("term <> 'the'"), rows_per_bucket=100)
    assert sorted(r.file_name for r in anti.collect()) == sorted(str(i) for i in range(3000))
    spread = (tf.join(F.broadcast(rv.hot_terms(df, 100)), "term")
              .select(F.pmod(F.xxhash64("file_name"), F.col("_buckets")).alias("b")).groupBy("b").count().collect())
    assert len(spread) == 30 and max(r["count"] for r in spread) < 200


def test_term_lookup_on_a_stored_snapshot_reaches_the_scan(spark, data_dir, scratch):
    from corpuslens.plans import corpus as jobs

    root = os.path.join(data_dir, "sf0.001")
    served = jobs.refresh_document_frequency(spark, root, scratch)
    lookup = served.where(F.col("term").isin(["ta", "it's"]))
    plan = _plan(lookup)
    assert "PushedFilters: [In(term, [it's,ta])" in plan or "PushedFilters: [IsNotNull(term), In(term" in plan


def test_results_do_not_depend_on_shuffle_partitions(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(sorted(tuple(r) for r in corpus.keywords_per_document(spark, root).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_snapshot_files_are_sorted_by_term(spark, data_dir, scratch):
    import glob

    import pyarrow.parquet as pq

    from corpuslens.plans import corpus as jobs

    jobs.refresh_document_frequency(spark, os.path.join(data_dir, "sf0.01"), scratch)
    parts = glob.glob(os.path.join(scratch.replace("file:", ""), "[0-9]*-*", "*.parquet"))
    assert parts
    for part in parts:
        terms = pq.read_table(part, columns=["term"]).column("term").to_pylist()
        assert terms == sorted(terms, key=lambda t: t.encode("utf-8"))


def test_global_rank_is_the_same_for_any_partition_count(spark):
    df = spark.range(0, 3000, numPartitions=5).select((F.col("id") % 41).alias("n"),
                                                      F.col("id").cast("string").alias("term"))
    order = [F.col("n").desc(), F.col("term").asc()]
    expected = [tuple(r) for r in ranking.rank_all(df, order).collect()]
    for partitions in (1, 3, 13):
        got = [tuple(r) for r in ranking.rank_all(df, order, partitions=partitions).collect()]
        assert got == expected
    assert [r[-1] for r in expected] == list(range(1, 3001))


def test_terms_are_counted_once_per_query(spark, data_dir):
    """Finding hot terms and joining them read the same shuffled counts."""
    from corpuslens.operators import relevance as rv

    root = os.path.join(data_dir, "sf0.01")
    tf, df = serving.running_tf(spark, root), serving.served_df(spark, root)
    for join in (rv.tf_without_df, rv.join_tf_df):
        joined = join(tf, df, key="doc_id", rows_per_bucket=5)  # so few that some terms are hot
        joined.collect()
        assert "ReusedExchange" in _plan(joined)
