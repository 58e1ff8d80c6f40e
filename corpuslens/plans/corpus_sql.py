"""Reference SQL (DuckDB dialect) for the corpus jobs, used by the tests as an independent check.

Each constant computes the same result as the job of the same name in
``corpuslens.plans.corpus`` over the tables registered as views under their
table names. Lower-casing is left out: DuckDB's ``lower`` lacks the Unicode
final-sigma rule, so the case-folded jobs are checked against Python instead.
"""

# Accepted uploads and the current corpus (latest accepted upload per name).
_CORPUS = r"""
WITH accepted AS (
    SELECT * FROM uploads
    WHERE file_name IS NOT NULL AND file_name <> '' AND body IS NOT NULL
      AND (byte_size IS NULL OR byte_size <= 10485760)
), corpus AS (
    SELECT file_name, upload_id, uploaded_at, body AS text FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, upload_id DESC) AS rn
        FROM accepted) WHERE rn = 1
)"""

_PUNCT = r"""'[^ .()#"'',;:?!\r\n-]+'"""
_WORD = r"'[A-Za-z0-9_]+'"

_TOKENS = _CORPUS + r""", toks AS (
    SELECT file_name, regexp_extract_all(text, """ + _PUNCT + r""") AS arr FROM corpus
), tokens AS (
    SELECT file_name, unnest(arr) AS term, unnest(range(1, len(arr) + 1)) AS pos FROM toks
), counts AS (
    SELECT term, count(*)::BIGINT AS n FROM tokens GROUP BY term
), tf AS (
    SELECT file_name, term, count(*)::BIGINT AS tf FROM tokens GROUP BY file_name, term
), df AS (
    SELECT term, count(*)::BIGINT AS df FROM tf GROUP BY term
), n_docs AS (
    SELECT count(*)::BIGINT AS n FROM corpus
), scores AS (
    SELECT tf.file_name, tf.term, tf.tf, df.df, tf.tf * ln(n_docs.n / df.df) AS tfidf
    FROM tf JOIN df USING (term), n_docs WHERE n_docs.n > 0
)"""

WORD_COUNT_SQL = _TOKENS + " SELECT term, n FROM counts"

# The (count, word) pairs exchanged as a SequenceFile.
COUNT_WORD_PAIRS_SQL = _TOKENS + " SELECT n, term FROM counts"

FREQUENT_WORDS_SQL = _TOKENS + """
SELECT row_number() OVER (ORDER BY n DESC, term ASC)::BIGINT AS rank, n, term FROM counts"""

FREQUENT_SPEAKERS_SQL = _TOKENS + r"""
SELECT row_number() OVER (ORDER BY n DESC, term ASC)::BIGINT AS rank, n, term FROM counts
WHERE regexp_matches(term, '^\p{Lu}\p{Lu}')"""

TOP_WORDS_SQL = _TOKENS + """
SELECT * FROM (SELECT row_number() OVER (ORDER BY n DESC, term ASC)::BIGINT AS rank, n, term FROM counts)
WHERE rank <= 100"""

CORPUS_AS_OF_SQL = r"""
WITH accepted AS (
    SELECT * FROM uploads
    WHERE file_name IS NOT NULL AND file_name <> '' AND body IS NOT NULL
      AND (byte_size IS NULL OR byte_size <= 10485760)
      AND uploaded_at <= TIMESTAMPTZ '2026-05-01 00:00:00+00'
)
SELECT file_name, upload_id, uploaded_at, body AS text FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, upload_id DESC) AS rn
    FROM accepted) WHERE rn = 1"""

QUARANTINE_UPLOADS_SQL = r"""
SELECT upload_id, file_name,
       CASE WHEN file_name IS NULL OR file_name = '' THEN 'no_name'
            WHEN byte_size > 10485760 THEN 'too_large'
            ELSE 'no_body' END AS reason
FROM uploads
WHERE file_name IS NULL OR file_name = '' OR byte_size > 10485760 OR body IS NULL"""

READ_LINES_SQL = _CORPUS + r""", parts AS (
    SELECT file_name, string_split_regex(text, '\r\n|\r|\n') AS p FROM corpus
), lines AS (
    SELECT file_name, CASE WHEN p[-1] = '' THEN p[1:len(p) - 1] ELSE p END AS l FROM parts
)
SELECT file_name, unnest(range(1, len(l) + 1))::BIGINT AS line_no, unnest(l) AS line FROM lines"""

CORPUS_SIZE_SQL = _CORPUS + " SELECT count(*)::BIGINT AS n_docs FROM corpus"

TERM_FREQUENCY_SQL = _TOKENS + " SELECT file_name, term, tf FROM tf"

REFRESH_DOCUMENT_FREQUENCY_SQL = _TOKENS + " SELECT term, df FROM df"

CORPUS_TFIDF_SQL = _TOKENS + " SELECT file_name, term, tf, df, tfidf FROM scores"

KEYWORDS_PER_DOCUMENT_SQL = _TOKENS + """
SELECT file_name, rank::INTEGER AS rank, term, tfidf FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY round(tfidf, 6) DESC, term ASC) AS rank
    FROM scores) WHERE rank <= 5"""

CORPUS_DOCUMENT_KEYWORDS_SQL = _TOKENS + """
SELECT row_number() OVER (ORDER BY round(tfidf, 6) DESC, term ASC)::BIGINT AS rank, term, tfidf
FROM scores WHERE file_name = 'notes.txt'"""

TFIDF_MIXED_GRAMMAR_SQL = _TOKENS + r""", wtf AS (
    SELECT file_name, term, count(*)::BIGINT AS tf FROM (
        SELECT file_name, unnest(regexp_extract_all(text, """ + _WORD + r""")) AS term FROM corpus)
    GROUP BY file_name, term
)
SELECT wtf.file_name, wtf.term, wtf.tf, df.df, wtf.tf * ln(n_docs.n / df.df) AS tfidf
FROM wtf JOIN df USING (term), n_docs WHERE n_docs.n > 0"""

TOKENS_PUNCT_SQL = _TOKENS + " SELECT file_name, pos::BIGINT AS pos, term FROM tokens"

TOKENS_WORD_SQL = _CORPUS + r""", toks AS (
    SELECT file_name, regexp_extract_all(text, """ + _WORD + r""") AS arr FROM corpus
)
SELECT file_name, unnest(range(1, len(arr) + 1))::BIGINT AS pos, unnest(arr) AS term FROM toks"""

TOKENS_LETTERS_ONLY_SQL = _CORPUS + r""", toks AS (
    SELECT file_name, regexp_extract_all(text, """ + _WORD + r""") AS arr FROM corpus
), words AS (
    SELECT file_name, unnest(range(1, len(arr) + 1))::BIGINT AS pos, unnest(arr) AS term FROM toks
)
SELECT file_name, pos, regexp_replace(term, '[^A-Za-z]', '', 'g') AS term FROM words
WHERE regexp_replace(term, '[^A-Za-z]', '', 'g') <> ''"""

DOCUMENTS_TO_MESSAGES_SQL = _CORPUS + " SELECT file_name, 'BEGIN' || file_name || ' ' || text AS value FROM corpus"

DOCUMENT_STATISTICS_SQL = _CORPUS + r""", parts AS (
    SELECT file_name, text, regexp_extract_all(text, """ + _PUNCT + r""") AS arr,
           string_split_regex(text, '\r\n|\r|\n') AS p FROM corpus
)
SELECT file_name, len(arr)::BIGINT AS n_tokens, len(list_distinct(arr))::BIGINT AS n_terms,
       length(text)::BIGINT AS n_chars,
       (CASE WHEN p[-1] = '' THEN len(p) - 1 ELSE len(p) END)::BIGINT AS n_lines
FROM parts"""

TOP_TERMS_PER_DAY_SQL = r"""
WITH accepted AS (
    SELECT * FROM uploads
    WHERE file_name IS NOT NULL AND file_name <> '' AND body IS NOT NULL
      AND (byte_size IS NULL OR byte_size <= 10485760)
), counts AS (
    SELECT day, term, count(*)::BIGINT AS n FROM (
        SELECT (uploaded_at AT TIME ZONE 'UTC')::DATE AS day,
               unnest(regexp_extract_all(body, """ + _PUNCT + r""")) AS term FROM accepted)
    GROUP BY day, term
)
SELECT day, rank::INTEGER AS rank, term, n FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, term ASC) AS rank FROM counts)
WHERE rank <= 10"""

DAILY_UPLOAD_SUMMARY_SQL = r"""
WITH flagged AS (
    SELECT *, (uploaded_at AT TIME ZONE 'UTC')::DATE AS day,
           coalesce(file_name IS NOT NULL AND file_name <> '' AND body IS NOT NULL
                    AND (byte_size IS NULL OR byte_size <= 10485760), false) AS ok
    FROM uploads
)
SELECT day, count(*)::BIGINT AS uploads,
       count(*) FILTER (WHERE ok)::BIGINT AS accepted,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS rejected,
       count(DISTINCT file_name) FILTER (WHERE ok)::BIGINT AS distinct_names,
       coalesce(sum(strlen(body)) FILTER (WHERE ok), 0)::BIGINT AS accepted_bytes
FROM flagged GROUP BY day"""

REUPLOAD_TF_INFLATION_SQL = r"""
WITH accepted AS (
    SELECT *, len(regexp_extract_all(body, """ + _PUNCT + r"""))::BIGINT AS n_tokens FROM uploads
    WHERE file_name IS NOT NULL AND file_name <> '' AND body IS NOT NULL
      AND (byte_size IS NULL OR byte_size <= 10485760)
), per_name AS (
    SELECT file_name, count(*)::BIGINT AS accepted_uploads, sum(n_tokens)::BIGINT AS stream_tokens,
           arg_max(n_tokens, (uploaded_at, upload_id)) AS corpus_tokens
    FROM accepted GROUP BY file_name
)
SELECT * FROM per_name WHERE stream_tokens <> corpus_tokens"""

DISTINCT_TERMS_ESTIMATE_STANDARD_SQL = _TOKENS + r""", hashed AS (
    SELECT ('0x' || substr(md5(term), 1, 15))::BIGINT AS h FROM (SELECT DISTINCT term FROM tokens)
), regs AS (
    SELECT h >> 54 AS bucket,
           max(CASE WHEN (h & 18014398509481983) = 0 THEN 55
                    ELSE 55 - length(bin(h & 18014398509481983)) END) AS rank
    FROM hashed GROUP BY bucket
), agg AS (
    SELECT count(*) AS present, coalesce(sum(pow(2.0, -rank)), 0) + 64 - count(*) AS denom FROM regs
)
SELECT CASE WHEN present = 0 THEN 0.0
            WHEN 0.709 * 4096 / denom <= 160 AND present < 64 THEN 64 * ln(64.0 / (64 - present))
            ELSE 0.709 * 4096 / denom END AS estimate
FROM agg"""

INGEST_UPLOADS_SQL = _CORPUS + " SELECT file_name, upload_id, text FROM corpus"

RUNNING_TERM_FREQUENCY_NATIVE_SQL = r"""
WITH accepted AS (
    SELECT * FROM uploads
    WHERE file_name IS NOT NULL AND file_name <> '' AND body IS NOT NULL
      AND (byte_size IS NULL OR byte_size <= 10485760)
)
SELECT file_name, term, count(*)::BIGINT AS tf FROM (
    SELECT file_name, unnest(regexp_extract_all(body, """ + _PUNCT + r""")) AS term FROM accepted)
GROUP BY file_name, term"""

UPLOAD_SIZE_MISMATCH_SQL = """
SELECT upload_id, file_name, byte_size, strlen(body)::BIGINT AS body_bytes FROM uploads
WHERE body IS NOT NULL AND byte_size IS NOT NULL AND byte_size <> strlen(body)"""

CORPUS_SIZE_BY_DAY_SQL = r"""
WITH accepted AS (
    SELECT file_name, (uploaded_at AT TIME ZONE 'UTC')::DATE AS day FROM uploads
    WHERE file_name IS NOT NULL AND file_name <> '' AND body IS NOT NULL
      AND (byte_size IS NULL OR byte_size <= 10485760)
), first AS (
    SELECT file_name, min(day) AS day FROM accepted GROUP BY file_name
), per_day AS (
    SELECT d.day, count(f.file_name)::BIGINT AS new_documents
    FROM (SELECT DISTINCT day FROM accepted) d LEFT JOIN first f USING (day) GROUP BY d.day
)
SELECT day, new_documents, (sum(new_documents) OVER (ORDER BY day))::BIGINT AS n_docs FROM per_day"""

