"""Reference SQL (DuckDB dialect) for the serving and speed-layer jobs, used by the tests."""

_PUNCT = r"""'[^ .()#"'',;:?!\r\n-]+'"""


def _served_df(run_filter: str) -> str:
    # DF of the newest succeeded run (by finish time) over the corpus as of its start.
    return r"""
run AS (
    SELECT run_id, started_at FROM df_runs
    WHERE status = 'succeeded' AND finished_at IS NOT NULL """ + run_filter + r"""
    ORDER BY finished_at DESC, run_id DESC LIMIT 1
), accepted AS (
    SELECT * FROM uploads
    WHERE file_name IS NOT NULL AND file_name <> '' AND body IS NOT NULL
      AND (byte_size IS NULL OR byte_size <= 10485760)
      AND uploaded_at <= (SELECT started_at FROM run)
), snap AS (
    SELECT file_name, body AS text FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, upload_id DESC) AS rn
        FROM accepted) WHERE rn = 1
), served AS (
    SELECT term, count(*)::BIGINT AS df FROM (
        SELECT DISTINCT file_name, unnest(regexp_extract_all(text, """ + _PUNCT + r""")) AS term FROM snap)
    GROUP BY term
)"""


def _running_tf(record_filter: str) -> str:
    return r"""
frames AS (
    SELECT topic_partition, msg_offset, string_split_regex(value, '[^A-Za-z0-9_]+') AS pieces
    FROM topic_records WHERE value IS NOT NULL AND starts_with(value, 'BEGIN') """ + record_filter + r"""
), emitted AS (
    SELECT topic_partition, msg_offset, substr(pieces[1], 6) AS doc_id,
           list_filter(pieces[2:], lambda x: x <> '' AND NOT starts_with(x, 'BEGIN')) AS terms
    FROM frames
), running AS (
    SELECT doc_id, term, count(*)::BIGINT AS tf FROM (SELECT doc_id, unnest(terms) AS term FROM emitted)
    GROUP BY doc_id, term
)"""


def _n_docs(upload_filter: str) -> str:
    return r"""
n_docs AS (
    SELECT count(DISTINCT file_name)::BIGINT AS n FROM uploads
    WHERE file_name IS NOT NULL AND file_name <> '' AND body IS NOT NULL
      AND (byte_size IS NULL OR byte_size <= 10485760) """ + upload_filter + r"""
), live AS (
    SELECT r.doc_id, r.term, r.tf, s.df, r.tf * ln(n_docs.n / s.df) AS tfidf
    FROM running r JOIN served s USING (term), n_docs WHERE n_docs.n > 0
)"""


_SERVED = "WITH " + _served_df("")
_LIVE = "WITH " + _served_df("") + "," + _running_tf("") + "," + _n_docs("")

DF_SNAPSHOT_SCAN_SQL = _SERVED + " SELECT term, df FROM served"

LOOKUP_TERM_SQL = _SERVED + """
SELECT term, df FROM served
WHERE term IN ('ta', 'Ta', 'TA', 'notes', 'BEGINNER', 'Straße', 'it''s', 'zzz-none')"""

REPORT_LINES_SQL = _SERVED + " SELECT term || ',' || df AS line FROM served"

MESSAGES_TO_TOKENS_SQL = "WITH " + _running_tf("") + """
SELECT topic_partition, msg_offset, doc_id, unnest(range(1, len(terms) + 1))::BIGINT AS pos, unnest(terms) AS term
FROM emitted"""

MALFORMED_MESSAGES_SQL = """
SELECT topic_partition, msg_offset, value FROM topic_records
WHERE value IS NULL OR NOT starts_with(value, 'BEGIN')"""

RUNNING_TERM_FREQUENCY_SQL = "WITH " + _running_tf("") + " SELECT doc_id, term, tf FROM running"

LOOKUP_DOCUMENT_SQL = "WITH " + _running_tf("") + """
SELECT doc_id, term, tf FROM running WHERE doc_id IN ('notes', 'a', '', 'notes.txt', 'NER')"""

JOIN_TF_DF_SQL = _LIVE + " SELECT doc_id, term, tf, df FROM live"

UNSCORED_TERMS_SQL = _LIVE + """
SELECT doc_id, term, tf FROM running WHERE term NOT IN (SELECT term FROM served)"""

LIVE_TFIDF_SQL = _LIVE + " SELECT doc_id, term, tf, df, tfidf FROM live"

DOCUMENT_KEYWORDS_SQL = _LIVE + """
SELECT row_number() OVER (ORDER BY round(tfidf, 6) DESC, term ASC)::BIGINT AS rank, term, tfidf
FROM live WHERE doc_id = 'notes'"""

LIVE_KEYWORDS_TOP5_SQL = _LIVE + """
SELECT doc_id, rank::INTEGER AS rank, term, tfidf FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(tfidf, 6) DESC, term ASC) AS rank FROM live)
WHERE rank <= 5"""

_AT = "TIMESTAMPTZ '2026-04-15 12:00:00+00'"

TFIDF_AS_SERVED_AT_SQL = ("WITH " + _served_df("AND finished_at <= " + _AT) + ","
                          + _running_tf("AND published_at <= " + _AT) + ","
                          + _n_docs("AND uploaded_at <= " + _AT)
                          + " SELECT doc_id, term, tf, df, tfidf FROM live")

DF_DRIFT_SQL = r"""
WITH runs AS (
    SELECT run_id, started_at, row_number() OVER (ORDER BY finished_at DESC, run_id DESC) AS recency
    FROM df_runs WHERE status = 'succeeded' AND finished_at IS NOT NULL
    QUALIFY recency <= 2
), pair AS (
    SELECT * FROM runs WHERE (SELECT count(*) FROM runs) = 2
), accepted AS (
    SELECT u.*, p.recency FROM uploads u JOIN pair p ON u.uploaded_at <= p.started_at
    WHERE file_name IS NOT NULL AND file_name <> '' AND body IS NOT NULL
      AND (byte_size IS NULL OR byte_size <= 10485760)
), snap AS (
    SELECT recency, file_name, body AS text FROM (
        SELECT *, row_number() OVER (PARTITION BY recency, file_name ORDER BY uploaded_at DESC, upload_id DESC) AS rn
        FROM accepted) WHERE rn = 1
), dfs AS (
    SELECT recency, term, count(*)::BIGINT AS df FROM (
        SELECT DISTINCT recency, file_name, unnest(regexp_extract_all(text, """ + _PUNCT + r""")) AS term FROM snap)
    GROUP BY recency, term
), wide AS (
    SELECT term, coalesce(sum(df) FILTER (WHERE recency = 2), 0)::BIGINT AS df_before,
           coalesce(sum(df) FILTER (WHERE recency = 1), 0)::BIGINT AS df_after
    FROM dfs GROUP BY term
)
SELECT * FROM wide WHERE df_before <> df_after"""

STALE_DOCUMENTS_SQL = r"""
WITH run AS (
    SELECT run_id, started_at FROM df_runs
    WHERE status = 'succeeded' AND finished_at IS NOT NULL
    ORDER BY finished_at DESC, run_id DESC LIMIT 1
), accepted AS (
    SELECT * FROM uploads
    WHERE file_name IS NOT NULL AND file_name <> '' AND body IS NOT NULL
      AND (byte_size IS NULL OR byte_size <= 10485760)
), corpus AS (
    SELECT file_name, upload_id, uploaded_at FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, upload_id DESC) AS rn
        FROM accepted) WHERE rn = 1
)
SELECT c.file_name, c.upload_id, c.uploaded_at, r.run_id AS snapshot_run
FROM corpus c LEFT JOIN run r ON true
WHERE r.started_at IS NULL OR c.uploaded_at > r.started_at"""

DF_HISTORY_SQL = r"""
WITH runs AS (
    SELECT run_id, started_at FROM df_runs WHERE status = 'succeeded' AND finished_at IS NOT NULL
), inst AS (
    SELECT started_at, row_number() OVER (ORDER BY started_at) AS k FROM (SELECT DISTINCT started_at FROM runs)
), accepted AS (
    SELECT * FROM uploads
    WHERE file_name IS NOT NULL AND file_name <> '' AND body IS NOT NULL
      AND (byte_size IS NULL OR byte_size <= 10485760)
), snap AS (
    SELECT k, file_name, body FROM (
        SELECT i.k, a.*, row_number() OVER (PARTITION BY i.k, a.file_name
                                            ORDER BY a.uploaded_at DESC, a.upload_id DESC) AS rn
        FROM inst i JOIN accepted a ON a.uploaded_at <= i.started_at) WHERE rn = 1
), dfs AS (
    SELECT k, term, count(*) AS df FROM (
        SELECT DISTINCT k, file_name, unnest(regexp_extract_all(body, """ + _PUNCT + r""")) AS term FROM snap)
    GROUP BY k, term
), changes AS (
    SELECT coalesce(cur.k, prev.k + 1) AS k, coalesce(cur.term, prev.term) AS term,
           coalesce(cur.df, 0) AS df, coalesce(cur.df, 0) - coalesce(prev.df, 0) AS df_change
    FROM dfs cur FULL OUTER JOIN dfs prev ON cur.k = prev.k + 1 AND cur.term = prev.term
    WHERE coalesce(cur.k, prev.k + 1) <= (SELECT max(k) FROM inst)
)
SELECT r.run_id, r.started_at, c.term, c.df::BIGINT AS df, c.df_change::BIGINT AS df_change
FROM changes c JOIN inst i USING (k)
JOIN (SELECT started_at, min(run_id) AS run_id FROM runs GROUP BY started_at) r ON r.started_at = i.started_at
WHERE c.df_change <> 0"""

STREAM_ID_COLLISIONS_SQL = r"""
WITH names AS (
    SELECT DISTINCT file_name, regexp_extract('BEGIN' || file_name, '^BEGIN([A-Za-z0-9_]*)', 1) AS doc_id
    FROM uploads
    WHERE file_name IS NOT NULL AND file_name <> '' AND body IS NOT NULL
      AND (byte_size IS NULL OR byte_size <= 10485760)
)
SELECT doc_id, count(*)::BIGINT AS n_documents, min(file_name) AS first_name, max(file_name) AS last_name
FROM names GROUP BY doc_id HAVING count(*) > 1"""

PRODUCER_RETRIES_SQL = """
SELECT cur.topic_partition, cur.msg_offset, cur.value
FROM topic_records cur JOIN topic_records prev
  ON prev.topic_partition = cur.topic_partition AND prev.msg_offset = cur.msg_offset - 1
WHERE cur.value IS NOT NULL AND prev.value = cur.value"""

