"""Case-folded jobs against a brute force in plain Python.

Python's ``str.lower`` applies the Unicode default full mapping with the
final-sigma rule, which is the lower-casing these jobs promise.
"""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from corpuslens.plans import corpus

PUNCT = re.compile(r"""[^ .()#"',;:?!\r\n-]+""")
LIMIT = 10_485_760


def _python_corpus(root: str) -> dict[str, str]:
    rows = pq.read_table(os.path.join(root, "uploads.parquet")).to_pylist()
    latest: dict[str, tuple] = {}
    for r in rows:
        name, body, size = r["file_name"], r["body"], r["byte_size"]
        if not name or body is None or (size is not None and size > LIMIT):
            continue
        key = (r["uploaded_at"], r["upload_id"])
        if name not in latest or key > latest[name][0]:
            latest[name] = (key, body)
    return {name: body for name, (_, body) in latest.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} tables in the test data folder")
    return root, _python_corpus(root)


def test_word_count_folded(spark, case, scratch):
    root, docs = case
    expected = Counter(t.lower() for text in docs.values() for t in PUNCT.findall(text))
    got = {r.term: r.n for r in corpus.word_count_folded(spark, root, scratch).collect()}
    assert got == dict(expected)


def test_word_totals(spark, case):
    root, docs = case
    tokens = [t for text in docs.values() for t in PUNCT.findall(text)]
    row = corpus.word_totals(spark, root).first()
    assert (row.total_words, row.unique_words) == (len(tokens), len({t.lower() for t in tokens}))


def test_tokens_folded(spark, case):
    root, docs = case
    expected = sorted((name, i + 1, t.lower()) for name, text in docs.items()
                      for i, t in enumerate(PUNCT.findall(text)))
    got = sorted((r.file_name, r.pos, r.term) for r in corpus.tokens_folded(spark, root).collect())
    assert got == expected
