"""Fill-in-the-middle examples against a plain-Python version, and back again."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corpuslens.llm import infilling

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
pieces = st.lists(st.sampled_from([" ", "\n", "a", "Ünï", "😀", " ", "\x1f", "\u0085", "<", "<P", "S>", "<M", ">", ","]))


def plainly(doc_id: int | None, text: str | None, rate: int, spm_rate: int) -> tuple:
    text, digest = text or "", hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    units = UNITS.findall(text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(p) for p in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < spm_rate:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_equal_the_plain_version_and_can_be_restored(spark):
    texts = [None, "", " ", "\n\n word", "word  \n", "a text with <S> in it", "naïve 😀 text, ends\there", "x y\x1cz " * 300]
    rows = [(k if k % 97 else None, texts[k % len(texts)], "kept out") for k in range(800)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, form string")
    for rate, spm_rate in ((50, 80), (100, 0), (0, 100)):
        made = docs.withColumn("made", infilling.fill_in_middle(F.col("doc_id"), F.col("text"), 42, rate, spm_rate))
        found = made.select("doc_id", "text", "made.*", infilling.restore("made.output", "made.form").alias("restored"))
        for r in found.collect():
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plainly(r.doc_id, r.text, rate, spm_rate)
            assert r.restored == (r.text or "")


def test_an_empty_table_gives_none(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert docs.select(infilling.fill_in_middle(F.col("doc_id"), F.col("text"))).collect() == []


@settings(derandomize=True, deadline=None, max_examples=300)
@given(pieces.map("".join), st.tuples(*[st.integers(0, 2**32 - 1)] * 4))
def test_any_cut_can_be_put_back(text, draws):
    n, form, _, _, output = infilling.rearrange(text, draws, 100, 50)
    assert n == len(UNITS.findall(text))
    assert infilling.put_back(output, form) == text
