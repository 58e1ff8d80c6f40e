"""Every job with an exactly stated result equals its reference SQL run by DuckDB.

Runs on the regular tables and on the odd copy (nulls, repeated rows, repeated
keys). Doubles are compared after rounding to six decimals.
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from corpuslens.plans import (
    corpus,
    corpus_sql,
    numbers,
    numbers_sql,
    serving,
    serving_sql,
    sketches,
    sketches_sql,
    texts,
    texts_sql,
    vocabulary,
    vocabulary_sql,
)
from corpuslens.streaming import distinct, ingest, sessions, term_frequency

CASES = [
    ("word_count", corpus.word_count, corpus_sql.WORD_COUNT_SQL),
    ("frequent_words", corpus.frequent_words, corpus_sql.FREQUENT_WORDS_SQL),
    ("frequent_speakers", corpus.frequent_speakers, corpus_sql.FREQUENT_SPEAKERS_SQL),
    ("refresh_document_frequency", corpus.refresh_document_frequency, corpus_sql.REFRESH_DOCUMENT_FREQUENCY_SQL),
    ("corpus_as_of", corpus.corpus_as_of, corpus_sql.CORPUS_AS_OF_SQL),
    ("quarantine_uploads", corpus.quarantine_uploads, corpus_sql.QUARANTINE_UPLOADS_SQL),
    ("read_lines", corpus.read_lines, corpus_sql.READ_LINES_SQL),
    ("corpus_size", corpus.corpus_size, corpus_sql.CORPUS_SIZE_SQL),
    ("top_words", corpus.top_words, corpus_sql.TOP_WORDS_SQL),
    ("term_frequency", corpus.term_frequency, corpus_sql.TERM_FREQUENCY_SQL),
    ("corpus_tfidf", corpus.corpus_tfidf, corpus_sql.CORPUS_TFIDF_SQL),
    ("keywords_per_document", corpus.keywords_per_document, corpus_sql.KEYWORDS_PER_DOCUMENT_SQL),
    ("tfidf_mixed_grammar", corpus.tfidf_mixed_grammar, corpus_sql.TFIDF_MIXED_GRAMMAR_SQL),
    ("corpus_document_keywords", corpus.corpus_document_keywords, corpus_sql.CORPUS_DOCUMENT_KEYWORDS_SQL),
    ("tokens_punct", corpus.tokens_punct, corpus_sql.TOKENS_PUNCT_SQL),
    ("tokens_word", corpus.tokens_word, corpus_sql.TOKENS_WORD_SQL),
    ("tokens_letters_only", corpus.tokens_letters_only, corpus_sql.TOKENS_LETTERS_ONLY_SQL),
    ("documents_to_messages", corpus.documents_to_messages, corpus_sql.DOCUMENTS_TO_MESSAGES_SQL),
    ("document_statistics", corpus.document_statistics, corpus_sql.DOCUMENT_STATISTICS_SQL),
    ("top_terms_per_day", corpus.top_terms_per_day, corpus_sql.TOP_TERMS_PER_DAY_SQL),
    ("daily_upload_summary", corpus.daily_upload_summary, corpus_sql.DAILY_UPLOAD_SUMMARY_SQL),
    ("reupload_tf_inflation", corpus.reupload_tf_inflation, corpus_sql.REUPLOAD_TF_INFLATION_SQL),
    ("distinct_terms_estimate_standard", corpus.distinct_terms_estimate_standard,
     corpus_sql.DISTINCT_TERMS_ESTIMATE_STANDARD_SQL),
    ("count_files_roundtrip", corpus.count_files_roundtrip, corpus_sql.WORD_COUNT_SQL),
    ("sequence_file_roundtrip", corpus.sequence_file_roundtrip, corpus_sql.COUNT_WORD_PAIRS_SQL),
    ("number_sum", numbers.number_sum, numbers_sql.NUMBER_SUM_SQL),
    ("number_token_errors", numbers.number_token_errors, numbers_sql.NUMBER_TOKEN_ERRORS_SQL),
    ("extract_integers", numbers.extract_integers, numbers_sql.EXTRACT_INTEGERS_SQL),
    ("number_sum_by_file", numbers.number_sum_by_file, numbers_sql.NUMBER_SUM_BY_FILE_SQL),
    ("integer_mean", numbers.integer_mean, numbers_sql.INTEGER_MEAN_SQL),
    ("sum_of_products", numbers.sum_of_products, numbers_sql.SUM_OF_PRODUCTS_SQL),
    ("pearson_correlation", numbers.pearson_correlation, numbers_sql.PEARSON_CORRELATION_SQL),
    ("series_statistics", numbers.series_statistics, numbers_sql.SERIES_STATISTICS_SQL),
    ("read_count_files", numbers.read_count_files, numbers_sql.READ_COUNT_FILES_SQL),
    ("count_file_errors", numbers.count_file_errors, numbers_sql.COUNT_FILE_ERRORS_SQL),
    ("hll_registers_legacy", sketches.hll_registers_legacy, sketches_sql.HLL_REGISTERS_LEGACY_SQL),
    ("distinct_estimate_legacy", sketches.distinct_estimate_legacy, sketches_sql.DISTINCT_ESTIMATE_LEGACY_SQL),
    ("distinct_estimate_legacy_by_site", sketches.distinct_estimate_legacy_by_site,
     sketches_sql.DISTINCT_ESTIMATE_LEGACY_BY_SITE_SQL),
    ("distinct_estimate_standard_by_site", sketches.distinct_estimate_standard_by_site,
     sketches_sql.DISTINCT_ESTIMATE_STANDARD_BY_SITE_SQL),
    ("invalid_sketch_events", sketches.invalid_sketch_events, sketches_sql.INVALID_SKETCH_EVENTS_SQL),
    ("exact_distinct_visitors_by_site", sketches.exact_distinct_visitors_by_site,
     sketches_sql.EXACT_DISTINCT_VISITORS_BY_SITE_SQL),
    ("sketch_accuracy_by_site", sketches.sketch_accuracy_by_site, sketches_sql.SKETCH_ACCURACY_BY_SITE_SQL),
    ("weekly_register_merge", sketches.weekly_register_merge, sketches_sql.WEEKLY_REGISTER_MERGE_SQL),
    ("df_snapshot_scan", serving.df_snapshot_scan, serving_sql.DF_SNAPSHOT_SCAN_SQL),
    ("df_drift", serving.df_drift, serving_sql.DF_DRIFT_SQL),
    ("lookup_term", serving.lookup_term, serving_sql.LOOKUP_TERM_SQL),
    ("report_lines", serving.report_lines, serving_sql.REPORT_LINES_SQL),
    ("messages_to_tokens", serving.messages_to_tokens, serving_sql.MESSAGES_TO_TOKENS_SQL),
    ("malformed_messages", serving.malformed_messages, serving_sql.MALFORMED_MESSAGES_SQL),
    ("lookup_document", serving.lookup_document, serving_sql.LOOKUP_DOCUMENT_SQL),
    ("join_tf_df", serving.join_tf_df, serving_sql.JOIN_TF_DF_SQL),
    ("unscored_terms", serving.unscored_terms, serving_sql.UNSCORED_TERMS_SQL),
    ("live_tfidf", serving.live_tfidf, serving_sql.LIVE_TFIDF_SQL),
    ("document_keywords", serving.document_keywords, serving_sql.DOCUMENT_KEYWORDS_SQL),
    ("live_keywords_top5", serving.live_keywords_top5, serving_sql.LIVE_KEYWORDS_TOP5_SQL),
    ("tfidf_as_served_at", serving.tfidf_as_served_at, serving_sql.TFIDF_AS_SERVED_AT_SQL),
    ("ingest_uploads", ingest.ingest_uploads, corpus_sql.INGEST_UPLOADS_SQL),
    ("running_term_frequency", term_frequency.running_term_frequency, serving_sql.RUNNING_TERM_FREQUENCY_SQL),
    ("running_term_frequency_native", term_frequency.running_term_frequency_native,
     corpus_sql.RUNNING_TERM_FREQUENCY_NATIVE_SQL),
    ("running_distinct", distinct.running_distinct, sketches_sql.RUNNING_DISTINCT_SQL),
    ("stale_documents", serving.stale_documents, serving_sql.STALE_DOCUMENTS_SQL),
    ("upload_size_mismatch", corpus.upload_size_mismatch, corpus_sql.UPLOAD_SIZE_MISMATCH_SQL),
    ("corpus_size_by_day", corpus.corpus_size_by_day, corpus_sql.CORPUS_SIZE_BY_DAY_SQL),
    ("df_history", serving.df_history, serving_sql.DF_HISTORY_SQL),
    ("stream_id_collisions", serving.stream_id_collisions, serving_sql.STREAM_ID_COLLISIONS_SQL),
    ("producer_retries", serving.producer_retries, serving_sql.PRODUCER_RETRIES_SQL),
    ("document_revisions", texts.document_revisions, texts_sql.DOCUMENT_REVISIONS_SQL),
    ("search_documents", texts.search_documents, texts_sql.SEARCH_DOCUMENTS_SQL),
    ("speaking_parts", texts.speaking_parts, texts_sql.SPEAKING_PARTS_SQL),
    ("word_pairs", texts.word_pairs, texts_sql.WORD_PAIRS_SQL),
    ("phrase_concordance", vocabulary.phrase_concordance, vocabulary_sql.PHRASE_CONCORDANCE_SQL),
    ("visitor_sessions", sessions.visitor_sessions, sketches_sql.VISITOR_SESSIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, name, job, sql):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables in the test data folder")
    assert_same_rows(job(spark, root), root, sql, f"{name}@{folder}")
