"""Reference SQL (DuckDB dialect) for the jobs in ``corpuslens.plans.vocabulary``, used by the tests."""

from corpuslens.plans.corpus_sql import _PUNCT, _TOKENS

PHRASE_CONCORDANCE_SQL = _TOKENS + r""", phrases AS (
    SELECT phrase, regexp_extract_all(phrase, """ + _PUNCT + r""") AS words
    FROM (SELECT unnest(['ta en', 'ta ta', 'Vertraulich, nur intern', 'it''s', '?!']) AS phrase)
), places AS (
    SELECT file_name, arr, unnest(range(1, len(arr) + 1)) AS pos FROM toks
)
SELECT phrase, file_name, pos::BIGINT AS pos, coalesce(array_to_string(arr[greatest(pos - 5, 1):pos - 1], ' '), '') AS before,
       coalesce(array_to_string(arr[pos + len(words):pos + len(words) + 4], ' '), '') AS after
FROM places JOIN phrases ON len(words) > 0 AND arr[pos] = words[1] AND arr[pos:pos + len(words) - 1] = words"""
