"""Tokenizers, line splitting, case folding and message frames on hand-built rows."""

from __future__ import annotations

import re

from corpuslens.functions import text as tx
from corpuslens.operators import messages as msg
from corpuslens.operators import tokens as tk

ROWS = [
    ("r1", "a\tb c\r\nd"),
    ("r2", "Grüße, Welt!"),
    ("r3", "it's a_b x/y [z] 3.14 e-mail"),
    ("r4", "?!"),
    ("r5", ""),
    ("r6", None),
    ("r7", "ΟΔΟΣ İstanbul STRASSE Straße 😀x #tag"),
]


def _docs(spark):
    return spark.createDataFrame(ROWS, "file_name string, text string")


def _by_doc(rows):
    out = {}
    for r in rows:
        out.setdefault(r.file_name, []).append((r.pos, r.term))
    return {k: [t for _, t in sorted(v)] for k, v in out.items()}


def test_punct_tokens(spark):
    got = _by_doc(tk.token_rows(_docs(spark), "punct").collect())
    assert got["r1"] == ["a\tb", "c", "d"]
    assert got["r2"] == ["Grüße", "Welt"]
    assert got["r3"] == ["it", "s", "a_b", "x/y", "[z]", "3", "14", "e", "mail"]
    assert "r4" not in got and "r5" not in got and "r6" not in got


def test_word_tokens(spark):
    got = _by_doc(tk.token_rows(_docs(spark), "word").collect())
    assert got["r1"] == ["a", "b", "c", "d"]
    assert got["r2"] == ["Gr", "e", "Welt"]
    assert got["r3"] == ["it", "s", "a_b", "x", "y", "z", "3", "14", "e", "mail"]


def test_punct_tokens_match_python_regex(spark):
    # The same grammar written with Python's re module, as an independent check.
    pattern = re.compile(r"""[^ .()#"',;:?!\r\n-]+""")
    got = _by_doc(tk.token_rows(_docs(spark), "punct").collect())
    for name, text in ROWS:
        assert got.get(name, []) == (pattern.findall(text) if text else [])


def test_letters_only_keeps_positions(spark):
    docs = spark.createDataFrame([("d", "a_b 14 x2")], "file_name string, text string")
    rows = sorted((r.pos, r.term) for r in tk.letter_token_rows(docs).collect())
    assert rows == [(1, "ab"), (3, "x")]


def test_fold_case_is_full_unicode_lowercasing(spark):
    got = _by_doc(tk.folded_token_rows(_docs(spark)).collect())
    expected = [t.lower() for t in re.findall(r"""[^ .()#"',;:?!\r\n-]+""", ROWS[6][1])]
    assert got["r7"] == expected
    assert got["r7"][0] == "οδος"  # final sigma
    assert got["r7"][1] == "i̇stanbul"  # dotted capital I becomes i + combining dot


def test_split_lines(spark):
    cases = [("", []), ("a", ["a"]), ("a\n", ["a"]), ("a\r\nb\rc\n\nd", ["a", "b", "c", "", "d"]),
             ("\n", [""]), ("a\n\n", ["a", ""]), ("\tx \r\n", ["\tx "])]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    got = {r.i: r.lines for r in df.select("i", tx.split_lines("t").alias("lines")).collect()}
    for i, (_, lines) in enumerate(cases):
        assert got[i] == lines


def test_frames(spark):
    # Topic records made up for this test; offsets 3 to 8 are deliberately malformed or odd.
    records = spark.createDataFrame(
        [(0, 0, "BEGINa.txt red BEGINNER red"), (0, 1, "BEGINmy-file.txt x"), (0, 2, "BEGINübung.txt x"),
         (0, 3, "BEGIN7 "), (0, 4, "hi"), (0, 5, "HELLOworld x"), (0, 6, None), (0, 7, " BEGINa b"),
         (0, 8, "beginx y")],
        "topic_partition int, msg_offset bigint, value string")
    rows = msg.frame_tokens(records).collect()
    per = {}
    for r in rows:
        per.setdefault(r.msg_offset, (r.doc_id, []))[1].append((r.pos, r.term))
    got = {k: (d, [t for _, t in sorted(v)]) for k, (d, v) in per.items()}
    assert got[0] == ("a", ["txt", "red", "red"])
    assert got[1] == ("my", ["file", "txt", "x"])
    assert got[2] == ("", ["bung", "txt", "x"])
    assert set(got) == {0, 1, 2}
    bad = sorted(r.msg_offset for r in msg.malformed(records).collect())
    assert bad == [4, 5, 6, 7, 8]


def test_frame_round_trip(spark):
    docs = spark.createDataFrame([("n.txt", "x y"), ("e", "")], "file_name string, text string")
    values = sorted(r.v for r in docs.select(tx.frame("file_name", "text").alias("v")).collect())
    assert values == ["BEGINe ", "BEGINn.txt x y"]


def test_no_python_evaluation_in_token_plans(spark):
    plan = tk.token_rows(_docs(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
