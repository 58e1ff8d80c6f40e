"""Word shingles as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

WORDS = 5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit integers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``WORDS`` words (lower-cased, parted by ASCII blanks), text after text.

    Returns the hashes and the end of each text's share. A text of fewer words, but not none, is one
    shingle; null and blank texts have none.
    """
    parts = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(parts) + b" ", dtype=np.uint8)
    blank = data <= 32
    edge = np.diff(np.concatenate([[True], blank]).astype(np.int8))
    first, after = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)  # of each word
    after = after[:len(first)]
    # A word's hash is a polynomial in its bytes: a difference of running sums, shifted to exponent 0.
    powers = np.cumprod(np.full(len(data), _FACTOR))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)])
    shift = np.cumprod(np.full(len(data), _INVERSE))
    words = mix((sums[after] - sums[first]) * shift[first] + (after - first).astype(np.uint64))

    text_ends = np.cumsum([len(p) + 1 for p in parts])
    word_ends = np.searchsorted(first, text_ends)
    counts = np.diff(np.concatenate([[0], word_ends]))
    shares = np.where(counts > 0, np.maximum(counts - WORDS + 1, 1), 0)
    ends = np.cumsum(shares)
    start = np.arange(ends[-1]) + np.repeat(word_ends - counts - (ends - shares), shares)
    limit = np.repeat(word_ends, shares)
    total = np.zeros(len(start), dtype=np.uint64)
    for k in range(WORDS):
        at = start + k
        total = mix(total + np.where(at < limit, words[np.minimum(at, len(words) - 1)], np.uint64(k)) * _FACTOR)
    return total, ends
