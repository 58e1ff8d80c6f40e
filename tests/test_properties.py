"""Column expressions and operators against plain-Python definitions on random input.

Each example is a batch of random rows checked in one Spark job. The text
alphabet favours the characters the grammars treat specially.
"""

from __future__ import annotations

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corpuslens.functions import numbers as nm
from corpuslens.functions import sketch as sk
from corpuslens.functions import text as tx
from corpuslens.operators import corpus as cp
from corpuslens.operators import relevance as rv
from corpuslens.plans.numbers import parse_count_lines
from corpuslens.sources.tables import UPLOADS_SCHEMA

ALPHABET = list(" .()#\"',;:?!-\r\n\t\f/_+0123456789aBzZéßΣΟİ😀 ٣") + ["BEGIN", "BEGINNER", "x"]
TEXT = st.lists(st.sampled_from(ALPHABET), max_size=30).map("".join)
BATCH = st.lists(TEXT, min_size=1, max_size=60)
SETTINGS = settings(max_examples=12, deadline=None, derandomize=True)

PUNCT = re.compile(r"""[^ .()#"',;:?!\r\n-]+""")
WORD = re.compile(r"[A-Za-z0-9_]+")
SPACE = re.compile(r"[^ \t\n\r\f]+")


def _frame(value: str) -> tuple[str, list[str]]:
    # The speed layer's definition: split at non-word runs, drop the marker piece.
    pieces = re.split(r"[^A-Za-z0-9_]+", value)
    return pieces[0][5:], [p for p in pieces[1:] if p and not p.startswith("BEGIN")]


def _lines(text: str) -> list[str]:
    parts = re.split(r"\r\n|\r|\n", text)
    return parts[:-1] if parts[-1] == "" else parts


def _integer(token: str):
    if re.fullmatch(r"[+-]?[0-9]+", token, flags=re.ASCII) and -(2 ** 63) <= int(token) < 2 ** 63:
        return int(token)
    return None


def _count_line(line: str):
    trimmed = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", line)
    if "\t" not in trimmed:
        return None
    term, _, count = trimmed.rpartition("\t")
    if term and re.fullmatch(r"[0-9]+", count, flags=re.ASCII) and int(count) < 2 ** 63:
        return term, int(count)
    return None


def _frame_rows(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")


@SETTINGS
@given(BATCH)
def test_token_grammars(spark, texts):
    df = _frame_rows(spark, texts)
    rows = df.select("i", tx.tokens("t", "punct").alias("p"), tx.tokens("t", "word").alias("w"),
                     tx.tokens("t", "space").alias("s"), tx.token_count("t").alias("n"),
                     F.transform(tx.tokens("t", "punct"), tx.fold_case).alias("f")).collect()
    for r in rows:
        t = texts[r.i]
        assert r.p == PUNCT.findall(t)
        assert r.w == WORD.findall(t)
        assert r.s == SPACE.findall(t)
        assert r.n == len(r.p)
        assert r.f == [x.lower() for x in PUNCT.findall(t)]


@SETTINGS
@given(BATCH)
def test_lines_and_frames(spark, texts):
    values = texts + ["BEGIN" + t for t in texts]
    df = _frame_rows(spark, values)
    rows = df.select("i", tx.split_lines("t").alias("lines"), tx.is_frame("t").alias("ok"),
                     tx.frame_doc_id("t").alias("doc"), tx.frame_terms("t").alias("terms")).collect()
    for r in rows:
        v = values[r.i]
        assert r.lines == _lines(v)
        assert r.ok == v.startswith("BEGIN")
        if r.ok:
            assert (r.doc, r.terms) == _frame(v)


@SETTINGS
@given(st.lists(st.one_of(TEXT, st.integers(-(2 ** 64), 2 ** 64).map(str),
                          st.from_regex(r"[+-]{0,2}[0-9]{1,21}", fullmatch=True)), min_size=1, max_size=60))
def test_integer_tokens_and_count_lines(spark, tokens):
    lines = tokens + [f"{t}\t{u}" for t, u in zip(tokens, reversed(tokens))]
    df = _frame_rows(spark, lines).withColumnRenamed("t", "line")
    rows = (parse_count_lines(df).select("i", "term", "n", nm.parse_integer(F.col("line")).alias("v"))
            .collect())
    for r in rows:
        line = lines[r.i]
        assert r.v == _integer(line)
        expected = _count_line(line)
        assert (None if r.n is None else (r.term, r.n)) == expected


@SETTINGS
@given(st.lists(st.text(alphabet="01 2", min_size=0, max_size=18), min_size=1, max_size=60))
def test_legacy_sketch_fields(spark, bits):
    df = _frame_rows(spark, bits).withColumnRenamed("t", "bits")
    rows = df.select("i", sk.legacy_usable(F.col("bits")).alias("ok"), sk.legacy_bucket(F.col("bits")).alias("b"),
                     sk.legacy_rank(F.col("bits")).alias("r")).collect()
    for r in rows:
        b = bits[r.i]
        usable = len(b) == 16 and set(b) <= {"0", "1"}
        assert r.ok == usable
        if usable:
            tail = b[6:]
            assert r.b == int(b[:6], 2)
            assert r.r == (len(tail) - len(tail.lstrip("0")))


UPLOAD_ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "A", " a", "", None, "b", "notes.txt"]),
              st.integers(0, 5),
              st.sampled_from([None, 0, 10, 10_485_760, 10_485_761]),
              st.one_of(st.none(), TEXT)),
    min_size=0, max_size=40)


@SETTINGS
@given(UPLOAD_ROWS)
def test_corpus_rule_matches_python(spark, rows):
    base = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
    uploads = [(i, name, None, size, base + datetime.timedelta(hours=hour), body)
               for i, (name, hour, size, body) in enumerate(rows)]
    latest = {}
    for uid, name, _, size, at, body in uploads:
        if not name or body is None or (size is not None and size > 10_485_760):
            continue
        if name not in latest or (at, uid) > latest[name][:2]:
            latest[name] = (at, uid, body)
    expected = sorted((n, v[1], v[2]) for n, v in latest.items())
    df = spark.createDataFrame(uploads, UPLOADS_SCHEMA)
    got = sorted((r.file_name, r.upload_id, r.text) for r in cp.current_corpus(df).collect())
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 30), st.sampled_from(["the", "a", "x", "y", "z"])), min_size=1, max_size=80),
       st.integers(1, 6))
def test_salted_join_equals_plain_join(spark, pairs, rows_per_bucket):
    tf = (spark.createDataFrame([(str(d), t) for d, t in pairs], "file_name string, term string")
          .groupBy("file_name", "term").agg(F.count(F.lit(1)).alias("tf")))
    df = rv.document_frequency(tf).where(F.col("term") != "z")
    plain = sorted(tuple(r) for r in tf.join(df, "term").select("file_name", "term", "tf", "df").collect())
    salted = rv.join_tf_df(tf, df, rows_per_bucket=rows_per_bucket).select("file_name", "term", "tf", "df")
    assert sorted(tuple(r) for r in salted.collect()) == plain
    anti = rv.tf_without_df(tf, df, rows_per_bucket=rows_per_bucket).select("file_name", "term", "tf")
    expected_anti = sorted(tuple(r) for r in tf.join(df, "term", "left_anti").select("file_name", "term", "tf").collect())
    assert sorted(tuple(r) for r in anti.collect()) == expected_anti


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.text(alphabet="abcéΣ😀 \t", min_size=1, max_size=4)),
                min_size=0, max_size=80, unique_by=lambda p: p[1]),
       st.integers(1, 6))
def test_global_rank_matches_python(spark, rows, partitions):
    from corpuslens.operators import ranking

    df = spark.createDataFrame(rows, "n bigint, term string").repartition(partitions)
    ranked = ranking.rank_all(df, [F.col("n").desc(), F.col("term").asc()]).collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1].encode("utf-8")))
    assert [(r["rank"], r.n, r.term) for r in ranked] == [(i + 1, n, t) for i, (n, t) in enumerate(expected)]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["s1", "s2"]), st.text(alphabet="01", min_size=16, max_size=16),
                          st.text(alphabet="uvw", min_size=1, max_size=3)), min_size=0, max_size=60))
def test_registers_of_a_union_merge_by_maximum(spark, events):
    from corpuslens.operators import sketch as ops

    df = spark.createDataFrame(events, "site string, bits string, visitor string")
    for profile, column, hashed in [("legacy", "bits", False), ("standard", "visitor", False),
                                    ("legacy", "visitor", True)]:
        per_site = ops.registers(df, column, by=["site"], profile=profile, hashed=hashed)
        merged = sorted(tuple(r) for r in ops.merge_registers(per_site, by=[]).collect())
        whole = sorted(tuple(r) for r in ops.registers(df, column, profile=profile, hashed=hashed).collect())
        assert merged == whole
