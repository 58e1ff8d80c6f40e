"""Round trips through count files, SequenceFiles, text reports and whole-file reads."""

from __future__ import annotations

import os

import pytest

from corpuslens.sources import files

ODD_TERMS = [("\ta", 1), ("a\tb", 2), ("c\\", 3), ('q"uote', 4), ("x,y", 5), ("é😀", 6), ("trail\t", 7),
             ("#", 8), ("\\N", 9), ("  inner  ", 10), ("null", 11), ("''", 12), ("\ufeffHello", 13), ("\ufeff", 14)]


def test_count_files_round_trip(spark, scratch):
    df = spark.createDataFrame(ODD_TERMS, "term string, n bigint")
    files.write_counts(df, scratch)
    assert sorted(tuple(r) for r in files.read_counts(spark, scratch).collect()) == sorted(ODD_TERMS)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):  # an earlier export is neither deleted nor mixed with
        files.write_counts(df.limit(1), scratch)
    assert sorted(tuple(r) for r in files.read_counts(spark, scratch).collect()) == sorted(ODD_TERMS)


def test_count_files_fail_on_bad_line(spark, scratch):
    os.makedirs(scratch.replace("file:", ""), exist_ok=True)
    # A count file made up for this test, with one deliberately bad line.
    with open(os.path.join(scratch.replace("file:", ""), "part-0.csv"), "w") as fh:
        fh.write("a\t1\nb\tnot-a-number\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        files.read_counts(spark, scratch).collect()


def test_sequence_file_round_trip(spark, scratch):
    pairs = spark.createDataFrame([(3, "a"), (1, "b"), (2, "tab\there é")], "n bigint, term string")
    files.write_sequence(pairs, scratch)
    back = sorted(tuple(r) for r in files.read_sequence(spark, scratch).collect())
    assert back == [(1, "b"), (2, "tab\there é"), (3, "a")]


def test_sequence_file_rejects_counts_beyond_32_bits(spark, scratch):
    pairs = spark.createDataFrame([(2 ** 31, "big")], "n bigint, term string")
    with pytest.raises(Exception):
        files.write_sequence(pairs, scratch)


def test_text_lines_round_trip(spark, scratch):
    lines = spark.createDataFrame([("a,1",), ("x\ty,2",)], "line string")
    files.write_lines(lines, scratch)
    assert sorted(r.line for r in files.read_text(spark, scratch).collect()) == ["a,1", "x\ty,2"]


def test_read_documents_and_lines(spark, tmp_path):
    corpus_dir = tmp_path / "corpus"
    corpus_dir.mkdir()
    (corpus_dir / "a.txt").write_text("x y\nz")
    (corpus_dir / "my file.txt").write_text("k")
    (corpus_dir / "c++.txt").write_text("p")
    (corpus_dir / "empty.txt").write_text("")
    docs = {r.file_name: r.text for r in files.read_documents(spark, str(corpus_dir)).collect()}
    assert docs == {"a.txt": "x y\nz", "my file.txt": "k", "c++.txt": "p", "empty.txt": ""}
    lines = sorted((r.file_name, r.line_no, r.line) for r in files.read_lines(spark, str(corpus_dir)).collect())
    assert lines == [("a.txt", 1, "x y"), ("a.txt", 2, "z"), ("c++.txt", 1, "p"), ("my file.txt", 1, "k")]


def test_publish_and_read_messages(spark, scratch):
    from corpuslens.operators import messages as msg
    from corpuslens.sources import messages

    docs = spark.createDataFrame([("a.txt", "red fish"), ("b", ""), ("c", "x BEGINNER y")],
                                 "file_name string, text string").repartition(2)
    messages.publish_messages(messages.frames(docs), f"{scratch}/topic")
    records = messages.read_messages(spark, f"{scratch}/topic")
    keys = [(r.topic_partition, r.msg_offset) for r in records.collect()]
    assert len(keys) == len(set(keys)) == 3
    tf = sorted(tuple(r) for r in msg.running_term_frequency(records).collect())
    assert tf == [("a", "fish", 1), ("a", "red", 1), ("a", "txt", 1), ("c", "x", 1), ("c", "y", 1)]


def test_stored_corpus_replaces_by_name(spark, tmp_path, scratch):
    from corpuslens.sources.corpus_store import read_stored_documents, store_documents

    folder = tmp_path / "docs"
    folder.mkdir()
    (folder / "a.txt").write_text("old a")
    (folder / "b.txt").write_text("b")
    store_documents(spark, files.read_documents(spark, str(folder)), scratch, 0)
    newer = spark.createDataFrame([("a.txt", "new a"), ("c.txt", "")], "file_name string, text string")
    store_documents(spark, newer, scratch, 1)
    got = sorted(tuple(r) for r in read_stored_documents(spark, scratch).collect())
    assert got == [("a.txt", "new a"), ("b.txt", "b"), ("c.txt", "")]


def test_size_limit_keeps_large_files_out(spark, tmp_path):
    folder = tmp_path / "sized"
    folder.mkdir()
    (folder / "small.txt").write_text("ab")
    (folder / "large.txt").write_text("abcdefghij")
    (folder / "empty.txt").write_text("")
    docs = {r.file_name: r.text for r in files.read_documents(spark, str(folder), max_bytes=5).collect()}
    assert docs == {"small.txt": "ab", "empty.txt": ""}
    large = files.too_large_documents(spark, str(folder), 5).collect()
    assert [tuple(r) for r in large] == [("large.txt", 10, "too_large")]
