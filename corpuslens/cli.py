"""Command-line runner: one job over a folder of tables, result written as Parquet or shown.

    spark-submit --py-files corpuslens.zip corpuslens/cli.py keywords_per_document /data/tables --out /data/kw
    python -m corpuslens word_totals /data/tables --show 20

With ``--out`` the result goes to a new Parquet folder (an existing folder
fails the write); otherwise the first rows are printed. The session comes
from ``spark-submit`` (or a local one with the recommended settings).
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from corpuslens.plans import corpus, numbers, serving, sketches, texts, vocabulary
from corpuslens.streaming import distinct, ingest, sessions, term_frequency

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # corpus
    "corpus_as_of": corpus.corpus_as_of,
    "quarantine_uploads": corpus.quarantine_uploads,
    "corpus_size": corpus.corpus_size,
    "read_lines": corpus.read_lines,
    "documents_to_messages": corpus.documents_to_messages,
    "document_statistics": corpus.document_statistics,
    "upload_size_mismatch": corpus.upload_size_mismatch,
    "corpus_size_by_day": corpus.corpus_size_by_day,
    # tokens and counts
    "tokens_punct": corpus.tokens_punct,
    "tokens_folded": corpus.tokens_folded,
    "tokens_word": corpus.tokens_word,
    "tokens_letters_only": corpus.tokens_letters_only,
    "word_count": corpus.word_count,
    "word_count_folded": corpus.word_count_folded,
    "word_totals": corpus.word_totals,
    "frequent_words": corpus.frequent_words,
    "frequent_speakers": corpus.frequent_speakers,
    "top_words": corpus.top_words,
    "top_terms_per_day": corpus.top_terms_per_day,
    "daily_upload_summary": corpus.daily_upload_summary,
    "reupload_tf_inflation": corpus.reupload_tf_inflation,
    "count_files_roundtrip": corpus.count_files_roundtrip,
    "sequence_file_roundtrip": corpus.sequence_file_roundtrip,
    # TF-IDF
    "term_frequency": corpus.term_frequency,
    "document_frequency": corpus.document_frequency,
    "refresh_document_frequency": corpus.refresh_document_frequency,
    "corpus_tfidf": corpus.corpus_tfidf,
    "keywords_per_document": corpus.keywords_per_document,
    "tfidf_mixed_grammar": corpus.tfidf_mixed_grammar,
    "corpus_document_keywords": corpus.corpus_document_keywords,
    "approx_distinct_terms": corpus.approx_distinct_terms,
    "distinct_terms_estimate_standard": corpus.distinct_terms_estimate_standard,
    # serving
    "df_snapshot_scan": serving.df_snapshot_scan,
    "df_drift": serving.df_drift,
    "lookup_term": serving.lookup_term,
    "report_lines": serving.report_lines,
    "messages_to_tokens": serving.messages_to_tokens,
    "malformed_messages": serving.malformed_messages,
    "lookup_document": serving.lookup_document,
    "join_tf_df": serving.join_tf_df,
    "unscored_terms": serving.unscored_terms,
    "live_tfidf": serving.live_tfidf,
    "document_keywords": serving.document_keywords,
    "live_keywords_top5": serving.live_keywords_top5,
    "tfidf_as_served_at": serving.tfidf_as_served_at,
    "stale_documents": serving.stale_documents,
    "df_history": serving.df_history,
    "stream_id_collisions": serving.stream_id_collisions,
    "producer_retries": serving.producer_retries,
    # texts
    "corpus_from_text_files": texts.corpus_from_text_files,
    "document_revisions": texts.document_revisions,
    "search_documents": texts.search_documents,
    "speaking_parts": texts.speaking_parts,
    "word_pairs": texts.word_pairs,
    "phrase_concordance": vocabulary.phrase_concordance,
    "spelling_corrections": vocabulary.spelling_corrections,
    # numbers
    "number_sum": numbers.number_sum,
    "number_token_errors": numbers.number_token_errors,
    "extract_integers": numbers.extract_integers,
    "number_sum_by_file": numbers.number_sum_by_file,
    "integer_mean": numbers.integer_mean,
    "sum_of_products": numbers.sum_of_products,
    "pearson_correlation": numbers.pearson_correlation,
    "series_statistics": numbers.series_statistics,
    "read_count_files": numbers.read_count_files,
    "count_file_errors": numbers.count_file_errors,
    # sketches
    "hll_registers_legacy": sketches.hll_registers_legacy,
    "distinct_estimate_legacy": sketches.distinct_estimate_legacy,
    "distinct_estimate_legacy_by_site": sketches.distinct_estimate_legacy_by_site,
    "distinct_estimate_standard_by_site": sketches.distinct_estimate_standard_by_site,
    "invalid_sketch_events": sketches.invalid_sketch_events,
    "exact_distinct_visitors_by_site": sketches.exact_distinct_visitors_by_site,
    "approx_distinct_visitors_by_site_day": sketches.approx_distinct_visitors_by_site_day,
    "sketch_accuracy_by_site": sketches.sketch_accuracy_by_site,
    "weekly_register_merge": sketches.weekly_register_merge,
    "shared_visitors": sketches.shared_visitors,
    # streams, run until the input is drained
    "ingest_uploads": ingest.ingest_uploads,
    "running_term_frequency": term_frequency.running_term_frequency,
    "running_term_frequency_native": term_frequency.running_term_frequency_native,
    "running_distinct": distinct.running_distinct,
    "visitor_sessions": sessions.visitor_sessions,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="corpuslens", description="Run one corpuslens job over a folder of tables.")
    parser.add_argument("job", choices=sorted(JOBS), help="job to run")
    parser.add_argument("tables", help="folder holding uploads.parquet, topic_records.parquet, ...")
    parser.add_argument("--out", help="write the result to this new Parquet folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.getOrCreate()  # master and settings are those of spark-submit
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
