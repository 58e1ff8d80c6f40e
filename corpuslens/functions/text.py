"""Column expressions for splitting text into tokens and lines.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it runs inside whole-stage code generation and works the same on batch and
streaming DataFrames.

Three token grammars are supported. Each pattern describes a token (not a
separator), so no empty tokens ever appear:

``punct``
    Maximal runs of characters other than space . ( ) # " ' , ; : ? ! - CR LF.
    Tabs, ``/``, ``_``, digits and non-ASCII letters stay inside tokens. This
    is the grammar of the batch word counts and of document frequency.
``word``
    Maximal runs of ASCII letters, digits and ``_``; every other character
    separates tokens (so ``Grüße`` gives ``Gr`` and ``e``). This is the grammar
    of the speed layer.
``space``
    Maximal runs of characters other than space, tab, LF, CR and form feed.
    Used for the number files.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token patterns (Java regular expressions), one per grammar.
PUNCT_TOKEN = r"""[^ .()#"',;:?!\r\n-]+"""
WORD_TOKEN = r"[A-Za-z0-9_]+"
SPACE_TOKEN = r"[^ \t\n\r\f]+"

GRAMMARS = {"punct": PUNCT_TOKEN, "word": WORD_TOKEN, "space": SPACE_TOKEN}

# A line ends at LF, CR LF or a lone CR.
LINE_BREAK = r"\r\n|\r|\n"

# Every speed-layer message starts with this marker, followed by the file name.
FRAME_MARKER = "BEGIN"
# The speed layer splits a message into maximal runs of word characters. The
# first run is the marker plus the document id; every later run that does not
# start with the marker is a term. As one pattern: a run start (no word
# character before it) not followed by the marker. The first run starts with
# the marker, so the pattern skips it by itself.
FRAME_DOC_ID = r"^BEGIN([A-Za-z0-9_]*)"
FRAME_TERM = r"(?<![A-Za-z0-9_])(?!BEGIN)[A-Za-z0-9_]+"


def _pattern(grammar: str) -> str:
    try:
        return GRAMMARS[grammar]
    except KeyError:
        raise ValueError(f"unknown grammar {grammar!r}; use one of {sorted(GRAMMARS)}") from None


def tokens(text: Column | str, grammar: str = "punct") -> Column:
    """Array of the tokens of ``text`` in order; null text gives null."""
    return F.regexp_extract_all(_col(text), F.lit(_pattern(grammar)), 0)


def token_count(text: Column | str, grammar: str = "punct") -> Column:
    """Number of tokens in ``text`` without building the token array; null gives 0."""
    return F.coalesce(F.regexp_count(_col(text), F.lit(_pattern(grammar))), F.lit(0))


def term_counts(terms: Column) -> Column:
    """How often each different term occurs in an array: array of ``term, tf``.

    Sorted, equal terms stand in runs; a count is the distance between the starts of two runs.
    """
    def counted(sorted_terms: Column) -> Column:
        n = F.size(sorted_terms)
        first = F.filter(F.transform(sorted_terms, lambda t, i: F.when(
            (i == 0) | (F.get(sorted_terms, i - 1) != t), i)), lambda i: i.isNotNull())
        return F.transform(F.array(first), lambda starts: F.transform(starts, lambda i, k: F.struct(
            F.get(sorted_terms, i).alias("term"),
            (F.coalesce(F.get(starts, k + 1), n) - i).cast("bigint").alias("tf"))))[0]

    return F.transform(F.array(F.sort_array(terms)), counted)[0]


def fold_case(term: Column | str) -> Column:
    """Unicode default lower-casing (full mapping, final sigma, no locale)."""
    return F.lower(_col(term))


def letters_only(term: Column | str) -> Column:
    """Keeps only the ASCII letters of a token; may return the empty string."""
    return F.regexp_replace(_col(term), r"[^A-Za-z]", "")


def split_lines(text: Column | str) -> Column:
    """Array of the lines of ``text`` without terminators.

    A terminator at the very end does not start another line, an empty text
    has no lines, and blank lines inside the text are kept.
    """
    parts = F.split(_col(text), LINE_BREAK, -1)
    n = F.size(parts)
    return F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, n - 1)).otherwise(parts)


def is_frame(value: Column | str) -> Column:
    """True when a message is a document frame: non-null and starting with the marker."""
    v = _col(value)
    return F.coalesce(v.startswith(FRAME_MARKER), F.lit(False))


def frame_doc_id(value: Column | str) -> Column:
    """Document id of a frame: the first word run without the five marker characters.

    The id ends at the first non-word character of the file name, so
    ``a.txt`` is known as ``a`` (and ``übung.txt`` as the empty string).
    """
    return F.regexp_extract(_col(value), FRAME_DOC_ID, 1)


def frame_terms(value: Column | str) -> Column:
    """Terms of a frame in order: later word runs, except those starting with the marker."""
    return F.regexp_extract_all(_col(value), F.lit(FRAME_TERM), 0)


def frame(file_name: Column | str, text: Column | str) -> Column:
    """The message for a document: marker, file name, one space, text (null text as empty)."""
    return F.concat(F.lit(FRAME_MARKER), _col(file_name), F.lit(" "), F.coalesce(_col(text), F.lit("")))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
