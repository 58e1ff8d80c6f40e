"""Dropping lines that many documents share, against plain dictionaries."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from corpuslens.llm import common_lines

NOTICE = "This made-up notice stands under every page of the site."


def plainly(docs: list[tuple], min_documents: int = 5, min_chars: int = 40) -> list[tuple]:
    def key(line: str) -> str:
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))

    holders = defaultdict(list)
    for doc_id, text in docs:
        for k in {key(x) for x in (text or "").split("\n")}:
            holders[k].append(-1 if doc_id is None else doc_id)
    common = {k: max(v) for k, v in holders.items() if len(k) >= min_chars and len(v) >= min_documents}
    result = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        drop = [n for n, x in enumerate(lines) if common.get(key(x), -1) > (-1 if doc_id is None else doc_id)]
        result.append((doc_id, len(lines), drop, "\n".join(x for n, x in enumerate(lines) if n not in drop)))
    return result


def test_lines_equal_the_plain_version(spark):
    rng = random.Random(5)
    shared = [f"{k} " + "shared line of some length, é " * 2 for k in range(40)] + ["short line", "é" * 39, "é" * 40, ""]
    docs = []
    for k in range(300):
        lines = [rng.choice(["", " \t", "\r"]) + rng.choice([str.upper, str])(rng.choice(shared)) for _ in range(rng.randrange(9))]
        docs.append((k, "\n".join([*lines, f"only in {k} " * 6, *([NOTICE, NOTICE + " "] if k % 3 else [])])))
    docs += [(300, None), (301, ""), (302, "\n"), (7, docs[7][1]), (8, NOTICE), (None, NOTICE + "\nrest"), (None, None)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, n_lines int")
    found = [tuple(r) for r in common_lines.drop_common_lines(table).collect()]
    assert sorted(found, key=repr) == sorted(plainly(docs), key=repr)
    assert sum(len(f[2]) for f in found) > 500


def test_a_line_without_any_larger_id_stays(spark):
    table = spark.createDataFrame([(None, NOTICE)] * 6, "doc_id bigint, text string")
    assert {r.kept for r in common_lines.drop_common_lines(table).collect()} == {NOTICE}


def test_an_empty_table_gives_none(spark):
    assert common_lines.drop_common_lines(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 100_000])
def test_perfect_hash_numbers_keys_without_gaps(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 63, n).astype(np.uint64))
    function = common_lines.PerfectHash.of(keys)
    assert np.array_equal(np.sort(function.number(keys)), np.arange(len(keys)))
    assert sum(map(len, function.levels)) <= 4 * n + 64
