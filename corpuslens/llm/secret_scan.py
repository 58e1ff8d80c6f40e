"""Secret scan: patterns find secrets in known forms, a conditional random field those in others.

The linear-chain CRF tags tokens as beginning, inside or outside a secret. It looks at each token's
shape, the words around it and what kind of file it is in. It learns from a bounded sample of
stretches of text, labelled by the patterns, and then tags whole texts by Viterbi decoding.

Most tokens are outside beyond doubt: where the score of "outside" leads by more than transitions
could ever win back, the best path must pass through it. Decoding runs only between such tokens,
with the same result as over the whole text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.frames import stored

SAMPLE = 500  # different stretches of text with a secret in a known form, and as many others
EPOCHS = 60
WIDTH = 32  # tokens of a training sequence
SHORTEST = 8  # characters of a secret that only the model finds
OUT, BEGIN, INSIDE = range(3)

_FEATURES = 1 << 14
_AROUND = (0, -1, -2, 1)  # the token itself, the two before, the one after
_PER_TOKEN = 1 + 4 * len(_AROUND)
_CACHED_TOKENS = 300_000
_TOKEN = re.compile(r"[A-Za-z0-9]+|[^\sA-Za-z0-9]+")

KINDS = {
    "assign": re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                         re.ASCII),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "hex": re.compile(r"([0-9a-f]{16,})"),
}
_LEAST = {"assign": 12, "access": 18, "hex": 16}
#: Stretches that a text is divided into for the sample, between words where it has any.
_STRETCH = r"(?s).{1,1000}(?!\S)|.{1,1000}"
#: A cheap test for stretches with a known form.
_KNOWN_FORM = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{14}|[0-9a-f]{16}"

_RUN = re.compile(r"(.)\1+")
_CHARACTER_KINDS = {c: "a" if chr(c).islower() else "A" if chr(c).isupper() else "0" if chr(c).isdigit() else "."
                    for c in range(128)}

Span = tuple[int, int, str]


def known_secrets(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Spans in known forms by start and then kind, and the places of the secrets themselves."""
    spans, secrets = [], []
    for kind, pattern in KINDS.items():
        if kind == "assign" and "=" not in text and ":" not in text:
            continue  # most texts, at a fraction of the cost
        for m in pattern.finditer(text):
            if len(m[1]) >= _LEAST[kind]:
                spans.append((m.start(), m.end(), kind))
                secrets.append(m.span(1))
    return sorted(spans, key=lambda s: s[0]), secrets  # a stable sort: kinds stay in order


def describe(token: str, words: frozenset[str]) -> tuple[str, ...]:
    """What the model knows of a token: its shape (``a0`` for ``b7db7a``), length, and word if a common one."""
    shape = _RUN.sub(r"\1", token.translate(_CHARACTER_KINDS) if token.isascii() else "?")[:5]
    word = token.lower() if len(token) < 12 else ""
    return (f"shape {shape} {min(len(token) // 4, 6)}", f"length {min(len(token), 20)}",
            f"hex {not token.strip('0123456789abcdef')}", f"word {word if word in words else '?'}")


def hashed(description: tuple[str, ...], place: int) -> list[int]:
    """Features of a token seen from ``place`` (0: itself, -1: from the one after it, ...)."""
    return [zlib.crc32(f"{place} {name}".encode()) % _FEATURES for name in description]


def _file_feature(text: str) -> int:
    """Files by their share of code-like characters."""
    marks = sum(map(text.count, "={}[]<>;_"))
    return zlib.crc32(f"file {min(200 * marks // (len(text) + 1), 10)}".encode()) % _FEATURES


class SecretTagger:
    """The CRF: a score for each feature and tag, and for each pair of neighbouring tags."""

    def __init__(self, weights: np.ndarray, transitions: np.ndarray, words: frozenset[str]):
        self.weights, self.transitions, self.words = weights, transitions, words
        self.margin = 2 * float(np.ptp(transitions))
        self.rows: dict[str, int] = {}  # of tokens met; many tokens share a row
        self.described: dict[tuple[str, ...], int] = {}
        self.scores = np.zeros((0, len(_AROUND), 3))

    def _row(self, token: str) -> int:
        description = describe(token, self.words)
        if description not in self.described:
            self.described[description] = len(self.scores)
            score = [self.weights[hashed(description, place)].sum(axis=0) for place in _AROUND]
            self.scores = np.concatenate([self.scores, [score]])
        self.rows[token] = self.described[description]
        return self.rows[token]

    def tags(self, tokens: list[str], file_feature: int) -> np.ndarray:
        """The best tags of a text's tokens."""
        if len(self.rows) > _CACHED_TOKENS:
            self.rows.clear()
        known = self.rows
        ids = np.array([known[t] if t in known else self._row(t) for t in tokens], dtype=np.int64)
        score = self.scores[ids, 0] + self.weights[file_feature]
        for k, place in enumerate(_AROUND[1:], 1):
            if place < 0:
                score[-place:] += self.scores[ids[:place], k]
            else:
                score[:-place] += self.scores[ids[place:], k]
        tags = np.zeros(len(ids), dtype=np.int8)
        unsure = np.flatnonzero(score[:, OUT] - score[:, 1:].max(axis=1) <= self.margin)
        for run in np.split(unsure, np.flatnonzero(np.diff(unsure) > 1) + 1) if len(unsure) else []:
            tags[run] = self._decode(score[run])
        return tags

    def _decode(self, score: np.ndarray) -> list[int]:
        """Viterbi decoding of a run of tokens with "outside" on either side."""
        best, back = score[0] + self.transitions[OUT], []
        for row in score[1:]:
            paths = best[:, None] + self.transitions
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        tag = int((best + self.transitions[:, OUT]).argmax())
        tags = [tag]
        for step in reversed(back):
            tag = int(step[tag])
            tags.append(tag)
        return tags[::-1]

    def secrets(self, text: str) -> list[Span]:
        """Spans of the text that the model takes for secrets."""
        tags = self.tags(_TOKEN.findall(text), _file_feature(text))
        if not tags.any():
            return []
        spans: list[Span] = []
        for tag, m in zip(tags, _TOKEN.finditer(text)):
            if tag == INSIDE and spans and spans[-1][1] == m.start():
                spans[-1] = (spans[-1][0], m.end(), "learned")
            elif tag != OUT:
                spans.append((m.start(), m.end(), "learned"))
        return [s for s in spans if s[1] - s[0] >= SHORTEST]


def _common_words(texts: list[str]) -> frozenset[str]:
    """Words of ten texts or more."""
    seen = Counter(w for t in texts for w in {w.lower() for w in _TOKEN.findall(t) if len(w) < 12})
    return frozenset(w for w, n in seen.items() if n >= 10)


def _sequences(texts: list[str], words: frozenset[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features and tags of stretches of ``WIDTH`` tokens: those with secrets, and the first of each text."""
    features, tags = [], []
    for text in texts:
        found = list(_TOKEN.finditer(text))
        secrets = sorted(set(known_secrets(text)[1]))
        tag = np.zeros(len(found), dtype=np.int64)
        starts = np.array([m.start() for m in found], dtype=np.int64)
        for start, end in secrets:
            inside = np.flatnonzero((starts >= start) & (starts < end))
            tag[inside] = INSIDE
            tag[inside[:1]] = BEGIN
        file = _file_feature(text)
        places = {0} | {max(0, int(i) - WIDTH // 2) for i in np.flatnonzero(tag == BEGIN)}
        for place in places:
            if place + WIDTH > len(found):
                place = len(found) - WIDTH
            if place < 0:
                continue
            rows = []
            for i in range(place, place + WIDTH):
                row = [file]
                for k in _AROUND:
                    if 0 <= i + k < len(found):
                        row += hashed(describe(found[i + k][0], words), k)
                rows.append(row + [_FEATURES] * (_PER_TOKEN - len(row)))
            features.append(rows)
            tags.append(tag[place:place + WIDTH])
    return np.array(features, dtype=np.int64).reshape(-1, WIDTH, _PER_TOKEN), np.array(tags).reshape(-1, WIDTH)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def train_tagger(texts: list[str]) -> SecretTagger:
    """Fits the CRF by gradient ascent of the likelihood of the tags that the known forms give."""
    words = _common_words(texts)
    features, tags = _sequences(texts, words)
    weights, transitions = np.zeros((_FEATURES + 1, 3)), np.zeros((3, 3))
    state = [np.zeros_like(weights), np.zeros_like(transitions)]
    n = len(features)
    for _ in range(EPOCHS if n else 0):
        score = weights[features].sum(axis=2)
        forward, backward = score.copy(), np.zeros_like(score)
        for t in range(1, WIDTH):
            forward[:, t] += _log_sum(forward[:, t - 1, :, None] + transitions, 1)
        for t in range(WIDTH - 2, -1, -1):
            backward[:, t] = _log_sum(transitions + (score[:, t + 1] + backward[:, t + 1])[:, None], 2)
        total = _log_sum(forward[:, -1], 1)[:, None, None]
        error = np.eye(3)[tags] - np.exp(forward + backward - total)
        pairs = np.exp(forward[:, :-1, :, None] + transitions + (score + backward)[:, 1:, None] - total[..., None])
        moved = -pairs.sum(axis=(0, 1))
        np.add.at(moved, (tags[:, :-1], tags[:, 1:]), 1)
        flat = np.repeat(error.reshape(-1, 3), features.shape[2], axis=0)
        gradient = np.stack([np.bincount(features.ravel(), flat[:, k], _FEATURES + 1) for k in range(3)], axis=1)
        for value, slope, seen in ((weights, gradient, state[0]), (transitions, moved, state[1])):
            slope = slope / n - 1e-4 * value
            seen += slope ** 2
            value += 0.3 * slope / (np.sqrt(seen) + 1e-8)
        weights[_FEATURES] = 0  # stands for missing neighbours
    if not n:
        weights[:, OUT] = 1.0  # nothing to learn from: everything is outside
    return SecretTagger(weights, transitions, words)


def fit_secret_tagger(docs: DataFrame, text: str = "text") -> SecretTagger:
    """Trains on at most ``SAMPLE`` stretches with a known form and as many others.

    They are chosen by hash among the different stretches of all whole texts, so their place in a
    text and the number of its copies don't matter. Only hashes are compared; then the chosen
    stretches are fetched.
    """
    stretches = (docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(_STRETCH), F.lit(0))).alias("t"))
                 .select("t", F.xxhash64("t").alias("h")))
    hashes = stored(stretches.select(F.col("t").rlike(_KNOWN_FORM).alias("known"), "h").distinct(), "stretches")
    chosen = [r.h for known in (True, False)
              for r in hashes.where(F.col("known") == known).orderBy("h").limit(SAMPLE).collect()]
    fetched = stretches.where(F.col("h").isin(chosen)).dropDuplicates(["h"]).collect() if chosen else []
    return train_tagger([r.t for r in sorted(fetched, key=lambda r: r.h)])


def find_secrets(text: Column, tagger: SecretTagger) -> Column:
    """Spans of a text column: array of (start, end, kind), code points, end exclusive, by start.

    Kinds are assign, access and hex for the known forms, and ``learned`` for what only the model
    finds; a learned span never overlaps one in a known form. A null text has none.
    """
    @F.arrow_udf("array<struct<start:int,end:int,kind:string>>")
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts.to_pylist():
            spans, _ = known_secrets(t or "")
            learned = [s for s in tagger.secrets(t or "") if not any(s[0] < k[1] and k[0] < s[1] for k in spans)]
            rows.append([dict(zip(("start", "end", "kind"), s)) for s in sorted(spans + learned, key=lambda s: s[0])])
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])))

    return find.asNondeterministic()(text)
