"""Token ids of the word encoder against the tokenizer itself."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from corpuslens.llm import packing
from corpuslens.llm.jobs import tokenizer_file

PIECES = ["a", "B", "é", "É", "'s", "'", "t", "12", ".", ",", ",", " ", "\n", "\t", "\x01", "\x0b", "\x1c", "\xa0", "́", "̇",
          "İ", "I", "ß", "À", "×", "÷", "Σ", "ς", "😀", "<|endoftext|>", "<", "|>", "-", "_", "’s", "中", "re", "LL"]


@pytest.fixture(scope="module")
def plain() -> Tokenizer:
    return Tokenizer.from_str(tokenizer_file())


def check(texts: list[str | None], plain: Tokenizer) -> None:
    ids, ends = packing.WordEncoder(tokenizer_file()).encode(pa.array(texts, pa.string()))
    start = 0
    for text, end, own in zip(texts, ends, plain.encode_batch([t or "" for t in texts], add_special_tokens=False)):
        assert ids[start:end].tolist() == [*own.ids, packing.END], text
        start = end
    assert start == len(ids)


def test_every_letter_before_a_mark(plain):
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha()]
    check([" ".join(f"x{c}, {c}. {c}'s {c}x" for c in letters[k:k + 500]) for k in range(0, len(letters), 500)], plain)


def test_random_texts(plain):
    rng = random.Random(3)
    check([None, "", *("".join(rng.choices(PIECES, k=rng.randrange(30))) for _ in range(10_000)), "", None], plain)


def test_a_long_text_is_cut_at_blanks(plain, monkeypatch):
    monkeypatch.setattr(packing, "SLICE_BYTES", 100)
    monkeypatch.setattr(packing, "_CACHED", 50)
    rng = random.Random(4)
    check(["", " ".join("".join(rng.choices(PIECES, k=9)) for _ in range(2000)), "end", "z" * 500, None], plain)


def test_letters_are_tokenized_without_normalizing(plain, monkeypatch):
    encoder, seen = packing.WordEncoder(tokenizer_file()), []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    monkeypatch.setattr(encoder, "tokenizer", Recorder())
    text = "Plain words, Über façades; 12 more (straße) ÿ"
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == [*plain.encode(text, add_special_tokens=False).ids, packing.END]
    assert seen and not any(c.isalpha() for t in seen for c in t)
