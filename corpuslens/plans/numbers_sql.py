"""Reference SQL (DuckDB dialect) for the number, pair and count-file jobs, used by the tests."""

_NUMBER_TOKENS = r"""
WITH toks AS (
    SELECT file_name, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS arr FROM number_lines
), tokens AS (
    SELECT file_name, line_no, unnest(range(1, len(arr) + 1))::BIGINT AS token_index, unnest(arr) AS token
    FROM toks
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN TRY_CAST(token AS BIGINT) END AS value
    FROM tokens
)"""

EXTRACT_INTEGERS_SQL = _NUMBER_TOKENS + """
SELECT file_name, line_no, token_index, value FROM parsed WHERE value IS NOT NULL"""

NUMBER_TOKEN_ERRORS_SQL = _NUMBER_TOKENS + """
SELECT file_name, line_no, token_index, token FROM parsed WHERE value IS NULL"""

NUMBER_SUM_SQL = _NUMBER_TOKENS + """
SELECT sum(value)::BIGINT AS total FROM parsed HAVING count(value) > 0"""

NUMBER_SUM_BY_FILE_SQL = _NUMBER_TOKENS + """, per_file AS (
    SELECT file_name, sum(value)::BIGINT AS total, count(value)::BIGINT AS n_values,
           count(*) FILTER (WHERE value IS NULL)::BIGINT AS n_invalid
    FROM parsed GROUP BY file_name
)
SELECT f.file_name, p.total, coalesce(p.n_values, 0)::BIGINT AS n_values,
       coalesce(p.n_invalid, 0)::BIGINT AS n_invalid
FROM (SELECT DISTINCT file_name FROM number_lines) f LEFT JOIN per_file p USING (file_name)"""

INTEGER_MEAN_SQL = """
SELECT CASE WHEN count(x) > 0 THEN (sum(x) // count(x))::DOUBLE END AS mean FROM pair_samples"""

SUM_OF_PRODUCTS_SQL = """
SELECT sum(x * y)::BIGINT AS sum_xy FROM pair_samples WHERE x IS NOT NULL AND y IS NOT NULL"""

_PEARSON = """CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2
            AND var_pop(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
            AND var_pop(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
       THEN greatest(-1.0, least(1.0, corr(y, x))) END"""

PEARSON_CORRELATION_SQL = "SELECT " + _PEARSON + " AS r FROM pair_samples"

SERIES_STATISTICS_SQL = """
SELECT series,
       count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)::BIGINT AS n_pairs,
       CASE WHEN count(x) > 0 THEN (sum(x) // count(x))::DOUBLE END AS mean_x,
       sum(x * y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)::BIGINT AS sum_xy,
       """ + _PEARSON + """ AS r
FROM pair_samples GROUP BY series"""

_COUNT_LINES = r"""
WITH trimmed AS (
    SELECT *, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM count_lines
), split AS (
    SELECT *, regexp_extract(t, '(?s)^(.*)\t([^\t]*)$', 1) AS term_text,
           regexp_extract(t, '(?s)^(.*)\t([^\t]*)$', 2) AS count_text FROM trimmed
), parsed AS (
    SELECT *, CASE WHEN strpos(t, chr(9)) > 0 AND term_text <> '' AND regexp_full_match(count_text, '[0-9]+')
                   THEN TRY_CAST(count_text AS BIGINT) END AS n
    FROM split
)"""

READ_COUNT_FILES_SQL = _COUNT_LINES + """
SELECT file_name, line_no, term_text AS term, n FROM parsed WHERE n IS NOT NULL"""

COUNT_FILE_ERRORS_SQL = _COUNT_LINES + """
SELECT file_name, line_no, line FROM parsed WHERE n IS NULL"""
