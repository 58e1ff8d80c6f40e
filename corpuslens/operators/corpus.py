"""The corpus: which uploads are accepted, and which text each document has.

An upload is accepted when it has a non-empty file name, a decoded body and a
declared size that is unknown or within the 10 MiB upload limit. Every
distinct accepted file name (byte for byte; case and blanks matter) is one
document, and its text is the body of its latest accepted upload: greatest
``uploaded_at``, then greatest ``upload_id``. A late-logged upload therefore
never replaces a newer one.

Choosing the latest upload is one aggregation keyed by file name. Spark runs
it as a partial aggregation inside each input partition before the shuffle,
so a name re-uploaded millions of times (one hot file name can hold a large
share of all uploads) sends at most one row per input partition across the
network, never all of its versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The upload limit, in bytes (10 MiB).
MAX_UPLOAD_BYTES = 10_485_760


def is_accepted() -> Column:
    """True for uploads that reach the corpus: named, with a body, within the size limit."""
    name_ok = F.col("file_name").isNotNull() & (F.col("file_name") != F.lit(""))
    size_ok = F.col("byte_size").isNull() | (F.col("byte_size") <= F.lit(MAX_UPLOAD_BYTES))
    return name_ok & F.col("body").isNotNull() & size_ok


def rejection_reason() -> Column:
    """Why an upload never reaches the corpus; null for accepted uploads."""
    no_name = F.col("file_name").isNull() | (F.col("file_name") == F.lit(""))
    return (F.when(no_name, F.lit("no_name"))
            .when(F.col("byte_size") > F.lit(MAX_UPLOAD_BYTES), F.lit("too_large"))
            .when(F.col("body").isNull(), F.lit("no_body")))


def accepted_uploads(uploads: DataFrame) -> DataFrame:
    """The uploads that reach the corpus, re-uploads and double submits included."""
    return uploads.where(is_accepted())


def quarantined_uploads(uploads: DataFrame) -> DataFrame:
    """One row per rejected upload: ``upload_id, file_name, reason``."""
    return (uploads.select("upload_id", "file_name", rejection_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def latest_per_name(uploads: DataFrame, keys: tuple[str, ...] = ("file_name",), texts: bool = True) -> DataFrame:
    """The latest row per key among already accepted uploads.

    Returns ``keys..., upload_id, uploaded_at, text``; without ``texts`` no body is shuffled. The version order is
    ``(uploaded_at, upload_id)``, a total order because ids are unique.
    """
    version = F.struct("uploaded_at", "upload_id")
    if not texts:
        return (uploads.groupBy(*keys).agg(F.max(version).alias("v"))
                .select(*keys, "v.upload_id", "v.uploaded_at"))
    latest = F.max_by(F.struct("upload_id", "uploaded_at", F.col("body").alias("text")), version)
    return (uploads.groupBy(*keys).agg(latest.alias("v"))
            .select(*keys, "v.upload_id", "v.uploaded_at", "v.text"))


def current_corpus(uploads: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """One row per document: ``file_name, upload_id, uploaded_at, text``.

    With ``as_of`` (a timestamp column or literal), only uploads received at or
    before that instant take part: the corpus as it stood then.
    """
    accepted = accepted_uploads(uploads)
    if as_of is not None:
        cutoff = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
        accepted = accepted.where(F.col("uploaded_at") <= cutoff)
    return latest_per_name(accepted)


def document_count(uploads: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """One row ``n_docs``: distinct accepted file names (now, or at ``as_of``).

    Reads only names and acceptance columns; every document counts, with or
    without tokens, and re-uploads count once.
    """
    accepted = accepted_uploads(uploads)
    if as_of is not None:
        cutoff = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
        accepted = accepted.where(F.col("uploaded_at") <= cutoff)
    return accepted.agg(F.count_distinct("file_name").cast("bigint").alias("n_docs"))


def corpus_versions(uploads: DataFrame, cutoffs: list[tuple[Column, Column]]) -> DataFrame:
    """Several point-in-time corpora in one pass.

    ``cutoffs`` lists ``(version, as_of)`` pairs of scalar columns (literals
    or scalar subqueries), one per snapshot wanted; a pair whose ``as_of`` is
    null selects nothing. Each accepted upload is tagged with every version
    whose cutoff is at or after it, and the latest upload per ``(version,
    file_name)`` is kept. Returns ``version, file_name, upload_id,
    uploaded_at, text``.
    """
    at = F.col("uploaded_at")
    tags = F.array(*[F.when(at <= as_of, version) for version, as_of in cutoffs])
    tagged = (accepted_uploads(uploads).withColumn("version", F.explode(tags))
              .where(F.col("version").isNotNull()))
    return latest_per_name(tagged, keys=("version", "file_name"))
