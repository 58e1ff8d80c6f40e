"""Jobs that look into texts, against rows worked out by hand; the uploads are made up for the tests."""

from __future__ import annotations

import math

import pytest

from corpuslens.plans import texts
from tables import ts, write_tables

COLUMNS = ["upload_id", "file_name", "body", "byte_size", "uploaded_at"]


@pytest.fixture(scope="module")
def root(spark) -> str:
    from corpuslens.session import work_dir
    from corpuslens.sources.tables import UPLOADS_SCHEMA
    from pyspark.sql.types import StructType

    schema = UPLOADS_SCHEMA if isinstance(UPLOADS_SCHEMA, StructType) else spark.createDataFrame([], UPLOADS_SCHEMA).schema
    rows = [
        (1, "a", "x x y", None, ts("2026-01-01")), (2, "a", "x z\r\nz", 6, ts("2026-01-02")),
        (3, "a", "z x z", None, ts("2026-01-02")),  # the same words in another order
        (4, "b", None, 1, ts("2026-01-01")), (5, None, "lost", 4, ts("2026-01-01")), (6, "b", "", 0, ts("2026-01-05")),
        (7, "play", "before\nANNA : a a a\nmore\n\tÄÖ-X: \nChor: la\nANNA: end", None, ts("2026-01-03")),
    ]
    filled = [tuple(dict(zip(COLUMNS, r)).get(f.name) for f in schema) for r in rows]
    return write_tables(spark, work_dir(spark, "texts"), uploads=filled)


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_revisions(spark, root):
    assert rows(texts.document_revisions(spark, root)) == [
        (1, "a", 1, 3, 0), (2, "a", 2, 2, 2), (3, "a", 3, 0, 0), (6, "b", 1, 0, 0), (7, "play", 1, 12, 0)]


def test_searches(spark, root):
    found = rows(texts.search_documents(spark, root, ["z z x", "a", "a", "?", "none"]))
    assert [(s, r, f) for s, r, f, _ in found] == [("a", 1, "play"), ("z z x", 1, "a")]
    assert [s for *_, s in found] == pytest.approx([3 * math.log(3), 3 * math.log(3)])
    assert texts.search_documents(spark, root, []).count() == 0


def test_speaking_parts(spark, root):
    assert rows(texts.speaking_parts(spark, root)) == [("play", "ANNA", 2, 5), ("play", "ÄÖ-X", 1, 2)]


def test_word_pairs(spark, root):  # a tab belongs to its word
    found = {r[:2]: r[2:] for r in rows(texts.word_pairs(spark, root))}
    assert {k: n for k, (n, _) in found.items()} == {
        ("z", "x"): 1, ("x", "z"): 1, ("ANNA", "a"): 1, ("a", "a"): 2, ("\tÄÖ", "X"): 1, ("Chor", "la"): 1, ("ANNA", "end"): 1}
    assert found["a", "a"][1] == pytest.approx(math.log(2 * 8 / (2 * 3)))


def test_corpus_from_files(spark, scratch):
    contents = {
        "file:/up/a%20b+c%2520.txt": b"\xef\xbb\xbfText \r\n", "file:/up/_50%.txt": b"", "/up/.x": b"a\xe2\x82b\xf0\x9f\x98\xffc\xc0\xaf",
        "/up/limit": b"x" * 10485760, "/up/over": b"x" * 10485761}
    spark.createDataFrame([(k, p, c) for k, (p, c) in enumerate(contents.items())],
                          "file_id bigint, file_path string, content binary").write.parquet(f"{scratch}/folder_files.parquet")
    found = rows(texts.corpus_from_text_files(spark, scratch, f"{scratch}/out"))
    names = ["a b+c%20.txt", "_50%.txt", ".x", "limit"]
    assert found == [(k, n, c.decode("utf-8", "replace")) for k, (n, c) in enumerate(zip(names, contents.values()))]
    assert rows(spark.read.parquet(f"{scratch}/out/quarantine")) == [(4, "over", "too_large")]
