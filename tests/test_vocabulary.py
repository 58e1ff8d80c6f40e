"""Phrases in context and spelling suggestions; uploads and words are made up for the tests."""

from __future__ import annotations

import random

import pytest

from corpuslens.plans import vocabulary
from corpuslens.session import work_dir
from tables import ts, write_tables


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def root(spark) -> str:
    texts = {"a": "ta ta, ta!", "b": "one two three four five six ta - ta seven", "empty": "", "marks": "?! ...",
             "words": "thier their their their their their their their their their their Naïve it's it's"}
    uploads = [(k, n, None, None, ts("2026-01-01"), t) for k, (n, t) in enumerate(texts.items())]
    return write_tables(spark, work_dir(spark, "vocabulary"), uploads=uploads)


def test_phrases_with_their_context(spark, root):
    found = rows(vocabulary.phrase_concordance(spark, root, ("ta ta", "it's", "ta ta", "?!", "Ta", "seven eight")))
    assert found == [
        ("it's", "words", 13, "their their their their Naïve", "it s"), ("it's", "words", 15, "their their Naïve it s", ""),
        ("ta ta", "a", 1, "", "ta"), ("ta ta", "a", 2, "ta", ""), ("ta ta", "b", 7, "two three four five six", "seven")]
    assert vocabulary.phrase_concordance(spark, root, ("?!",)).count() == 0


def test_suggestions_of_a_corpus(spark, root):
    assert rows(vocabulary.spelling_corrections(spark, root)) == [("thier", 1, "their", 10)]


def near(a: str, b: str) -> bool:
    """Whether one insertion, deletion, replacement or swap of neighbours turns ``a`` into ``b``."""
    if len(a) == len(b):
        apart = [k for k in range(len(a)) if a[k] != b[k]]
        return len(apart) == 1 or len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]
    longer, shorter = sorted((a, b), key=len, reverse=True)
    return len(longer) == len(shorter) + 1 and any(longer[:k] + longer[k + 1:] == shorter for k in range(len(longer)))


def test_suggestions_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    words = {"".join(rng.choice("abé😀") for _ in range(rng.randrange(1, 7))): rng.choice([1, 2, 3, 10, 20, 30, 300]) for _ in range(900)}
    expected = []
    for term, n in words.items():
        better = [(-m, other) for other, m in words.items() if m >= 10 * n and near(term, other)]
        if better:
            expected.append((term, n, min(better)[1], -min(better)[0]))
    found = vocabulary.suggest_corrections(spark.createDataFrame(list(words.items()), "term string, n bigint"))
    assert rows(found) == sorted(expected) and len(expected) > 100
