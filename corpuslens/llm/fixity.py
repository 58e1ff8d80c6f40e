"""Fixity audit of web archives: hash trees of two replicas show where they differ.

An archive is a set of files of records, each at an offset. A leaf hashes a record; every level
above hashes the nodes below it by ranges of offsets, ``FAN_OUT`` times as wide each time, up to the
file, and files are joined by ranges of the hash of their names up to the root. So a node never has more
parts than its range allows. Replicas with equal roots are equal. Otherwise the audit goes down
level by level and reads only nodes under a parent that differs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.llm.frames import stored

RANGE = 1 << 16  # bytes of the lowest ranges
FAN_OUT = 1024
_OFFSET_LEVELS = 2  # up to ranges of 64 GiB
_FILE_LEVELS = 2  # 1024**2 ranges of file names


def warc_records(pages: DataFrame, url: str, html: str, page_id: str, captured: str,
                 pages_per_file: int = 1024) -> DataFrame:
    """Pages as WARC resource records: file, offset, record.

    ``captured`` is the date of the archive's records, such as 2026-05-01T00:00:00Z. Record ids derive
    from id, url and page, so replicas written apart agree; repeated rows are one record written again.
    Pages are filed by id, a fixed range of ids in each file. Null urls and pages are empty; pages of
    equal id follow each other by content; pages without an id share the file ``pages-none``.
    """
    body = F.coalesce(F.col(html), F.lit(""))
    uri = F.coalesce(F.col(url), F.lit(""))
    name = F.sha2(F.to_json(F.struct(F.col(page_id).alias("id"), uri.alias("uri"), F.sha2(body, 256).alias("body"))), 256)
    uuid = F.regexp_replace(F.substring(name, 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    record = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), uuid,
                      F.lit(f">\r\nWARC-Date: {captured}\r\nContent-Type: text/html\r\nWARC-Target-URI: "), uri,
                      F.lit("\r\nWARC-Payload-Digest: sha256:"), F.sha2(body, 256), F.lit("\r\nContent-Length: "),
                      F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))
    volume = F.coalesce(F.floor(F.col(page_id) / pages_per_file).cast("string"), F.lit("none"))
    filed = pages.select(F.concat(F.lit("pages-"), volume).alias("file"), F.col(page_id).alias("_id"),
                         record.alias("record"))
    earlier = Window.partitionBy("file").orderBy("_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record").cast("bigint")).over(earlier), F.lit(0))
    return filed.select("file", offset.alias("offset"), "record")


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """Levels of the tree over ``records`` (file, offset, record), leaves first, root last.

    Each level has columns node, parent (of the level above) and hash. Records of equal place are
    parts of one leaf; a null record hashes as an empty one, a null file or offset as '' and 0.
    """
    file, offset = F.coalesce("file", F.lit("")), F.coalesce("offset", F.lit(0)).cast("bigint")
    place = F.struct(file.alias("file"), offset.alias("at"))
    leaves = (records.select(place.alias("node"), F.sha2(F.coalesce("record", F.lit("")), 256).alias("hash"))
              .groupBy("node").agg(F.sha2(F.array_join(F.array_sort(F.collect_list("hash")), ""), 256).alias("hash")))
    levels = []
    for level in range(_OFFSET_LEVELS + 1 + _FILE_LEVELS + 1):
        if level <= _OFFSET_LEVELS:
            width = RANGE if level == 0 else FAN_OUT
            parent = F.struct(F.col("node.file").alias("file"), F.floor(F.col("node.at") / width).alias("at"))
        else:
            bucket = (F.pmod(F.xxhash64("node.file"), F.lit(FAN_OUT ** _FILE_LEVELS))
                      if level == _OFFSET_LEVELS + 1 else F.floor(F.col("node.at") / FAN_OUT))
            parent = F.struct(F.lit("").alias("file"), bucket.cast("bigint").alias("at"))
        levels.append(stored(leaves.select("node", parent.alias("parent"), "hash"), f"hash-tree-{level}"))
        part = F.struct("node", "hash")
        leaves = (levels[-1].groupBy(F.col("parent").alias("node")).agg(F.sha2(F.to_json(
            F.array_sort(F.collect_list(part))), 256).alias("hash")))
    levels.append(stored(leaves.select("node", F.lit(None).cast(leaves.schema["node"].dataType).alias("parent"),
                                       "hash"), "hash-tree-root"))
    return levels


def compare_replicas(left: list[DataFrame], right: list[DataFrame]) -> DataFrame:
    """Records that differ between two trees: file, offset, status (changed, missing or added on the right)."""
    differing = None
    for level in range(len(left) - 1, -1, -1):
        a, b = left[level], right[level]
        if differing is not None:
            under = differing.select(F.col("node").alias("parent"))
            a, b = a.join(under, "parent", "left_semi"), b.join(under, "parent", "left_semi")
        both = (a.select("node", F.col("hash").alias("a")).join(b.select("node", F.col("hash").alias("b")), "node", "full")
                .where(~F.col("a").eqNullSafe(F.col("b"))))
        differing = stored(both, "differing")
        if level and differing.isEmpty():
            differing = differing.limit(0)
            break
    status = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "added").otherwise("changed")
    return differing.select("node.file", F.col("node.at").alias("offset"), status.alias("status"))
