"""Laws that tie the jobs to each other, checked on whole tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from corpuslens.plans import corpus, numbers, serving


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables in the test data folder")
    return path


def _one(df, column):
    return df.agg(F.coalesce(F.sum(column), F.lit(0))).first()[0]


def test_token_counts_agree(spark, root, scratch):
    total = corpus.word_totals(spark, root).first().total_words
    assert _one(corpus.word_count(spark, root, f"{scratch}/wc"), "n") == total
    assert _one(corpus.word_count_folded(spark, root, f"{scratch}/wcf"), "n") == total
    assert corpus.tokens_punct(spark, root).count() == total
    assert corpus.tokens_folded(spark, root).count() == total
    assert _one(corpus.term_frequency(spark, root), "tf") == total
    assert _one(corpus.document_statistics(spark, root), "n_tokens") == total


def test_lines_and_documents_agree(spark, root):
    stats = corpus.document_statistics(spark, root)
    assert corpus.read_lines(spark, root).count() == _one(stats, "n_lines")
    assert stats.count() == corpus.corpus_size(spark, root).first().n_docs


def test_document_frequency_is_bounded_by_corpus_size(spark, root):
    n = corpus.corpus_size(spark, root).first().n_docs
    bounds = corpus.document_frequency(spark, root).agg(F.min("df"), F.max("df")).first()
    assert bounds[0] is None or (1 <= bounds[0] and bounds[1] <= n)


def test_served_join_splits_running_counts(spark, root):
    running = serving.running_tf(spark, root).count()
    assert serving.join_tf_df(spark, root).count() + serving.unscored_terms(spark, root).count() == running


def test_number_and_count_line_totals(spark, root, scratch):
    total = numbers.number_sum(spark, root, f"{scratch}/errors").collect()
    per_file = _one(numbers.number_sum_by_file(spark, root), "total")
    assert (total[0].total if total else 0) == per_file
    lines = spark.read.parquet(os.path.join(root, "count_lines.parquet")).count()
    good = numbers.read_count_files(spark, root, f"{scratch}/quarantine").count()
    assert good + numbers.count_file_errors(spark, root).count() == lines
