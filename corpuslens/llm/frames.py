"""Small helpers shared by the corpus operators: column names, Arrow slices, tables in the shared folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.session import work_dir

# Text handled at once by a Python task; keeps numpy buffers small whatever the row count of a batch.
SLICE_BYTES = 2 << 20


def unused_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores appended until no column of ``df`` has the name (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a fresh folder under the shared checkpoint folder and reads it back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered_in(df: DataFrame, number: str, chosen: DataFrame) -> DataFrame:
    """The rows of ``df`` whose non-negative ``number`` occurs in the column of that name in ``chosen``.

    Numbers that lie close together, as those of ``monotonically_increasing_id`` do, take about a bit each in
    bitmaps. These are small enough to go to the rows, so that wide rows needn't be shuffled for the choice.
    """
    bucket, bits = unused_name(df, "bucket"), unused_name(df, "bits")
    bitmaps = stored(chosen.groupBy(F.bitmap_bucket_number(number).alias(bucket))
                     .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias(bits)), "bitmaps")
    place = F.bitmap_bit_position(number).cast("int")
    byte = F.conv(F.hex(F.substring(bits, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (df.withColumn(bucket, F.bitmap_bucket_number(number)).join(bitmaps, bucket)
            .where(F.getbit(byte, place % 8) == 1).select(*df.columns))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a string array, each of about ``size`` bytes and one text at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield texts[start:stop]
        start = stop


def batch_slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Record batches cut so that each holds about ``size`` bytes of text."""
    for batch in batches:
        start = 0
        for part in slices(batch.column(column), size):
            yield batch.slice(start, len(part))
            start += len(part)
