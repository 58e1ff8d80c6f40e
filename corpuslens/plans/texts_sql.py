"""Reference SQL (DuckDB dialect) for the jobs in ``corpuslens.plans.texts``, used by the tests."""

from corpuslens.plans.corpus_sql import _CORPUS, _PUNCT, _TOKENS, READ_LINES_SQL

DOCUMENT_REVISIONS_SQL = _CORPUS + r""", versions AS (
    SELECT upload_id, file_name, regexp_extract_all(body, """ + _PUNCT + r""") AS words,
           row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at, upload_id) AS version FROM accepted
), counts AS (
    SELECT file_name, version, term, count(*) AS n
    FROM (SELECT file_name, version, unnest(words) AS term FROM versions) GROUP BY ALL
), changes AS (
    SELECT file_name, version, term, sum(n) AS n FROM (
        SELECT * FROM counts UNION ALL SELECT file_name, version + 1, term, -n FROM counts) GROUP BY ALL
)
SELECT upload_id, file_name, version, coalesce(sum(n) FILTER (n > 0), 0)::BIGINT AS words_added,
       coalesce(-sum(n) FILTER (n < 0), 0)::BIGINT AS words_removed
FROM versions LEFT JOIN changes USING (file_name, version) GROUP BY upload_id, file_name, version"""

SEARCH_DOCUMENTS_SQL = _TOKENS + r""", searches AS (
    SELECT unnest(['ta ta Straße', 'ORVAL, MAREL', 'it''s 3.14', '?!', 'zzznone']) AS search
), wanted AS (
    SELECT DISTINCT search, unnest(regexp_extract_all(search, """ + _PUNCT + r""")) AS term FROM searches
), matches AS (
    SELECT search, file_name, sum(tfidf) AS score FROM scores JOIN wanted USING (term) GROUP BY search, file_name
)
SELECT search, rank, file_name, score FROM (
    SELECT *, row_number() OVER (PARTITION BY search ORDER BY round(score, 6) DESC, file_name)::INT AS rank
    FROM matches) WHERE rank <= 10"""

SPEAKING_PARTS_SQL = "WITH lines AS (" + READ_LINES_SQL + r"""), labels AS (
    SELECT *, CASE WHEN contains(line, ':') THEN trim(split_part(line, ':', 1), ' ' || chr(9)) END AS label FROM lines
), opened AS (
    SELECT file_name, line_no, line,
           CASE WHEN regexp_matches(label, '^\p{Lu}\p{Lu}') AND NOT regexp_matches(label, '\p{Ll}') THEN label END AS label
    FROM labels
), spoken AS (
    SELECT file_name, label, last_value(label IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no) AS speaker,
           len(regexp_extract_all(CASE WHEN label IS NULL THEN line ELSE substr(line, strpos(line, ':') + 1) END,
                                  """ + _PUNCT + r""")) AS words
    FROM opened
)
SELECT file_name, speaker, count(label)::BIGINT AS speeches, sum(words)::BIGINT AS words
FROM spoken WHERE speaker IS NOT NULL GROUP BY file_name, speaker"""

WORD_PAIRS_SQL = "WITH lines AS (" + READ_LINES_SQL + r"""), words AS (
    SELECT regexp_extract_all(line, """ + _PUNCT + r""") AS w FROM lines
), pairs AS (
    SELECT term, next_term, count(*)::BIGINT AS n FROM (
        SELECT unnest(w[1:len(w) - 1]) AS term, unnest(w[2:]) AS next_term FROM words WHERE len(w) > 1) GROUP BY ALL
)
SELECT term, next_term, n, ln(n::DOUBLE * sum(n) OVER () / (
    (sum(n) OVER (PARTITION BY term))::DOUBLE * sum(n) OVER (PARTITION BY next_term))) AS pmi FROM pairs"""
