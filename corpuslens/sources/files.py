"""File formats the service exchanges: text directories, count files, SequenceFiles.

Count files hold one ``key<TAB>value`` line per row, as the batch jobs export
them. They are written with Spark's CSV writer using tab as separator and
RFC 4180 quoting, so a term that itself contains a tab or a quote is quoted
and reads back unchanged; blanks are never trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpuslens.operators import tokens as tk

_COUNT_CSV = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "header": False,
}

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path``: ``file_name, line_no, line``.

    Whole files are read (``wholetext``) so that line numbers are exact; each
    file is one task, which suits the many small files a corpus directory holds.
    """
    docs = read_documents(spark, path)
    return tk.line_rows(docs)


def decoded_name(encoded: Column) -> Column:
    """A URL-encoded file name decoded once; a '+' stays, and so do names that aren't encoded."""
    return F.coalesce(F.try_url_decode(F.regexp_replace(encoded, r"\+", "%2B")), encoded)


def decoded_text(content: Column | str) -> Column:
    """Bytes as UTF-8 text; each malformed sequence becomes one U+FFFD."""
    return F.make_valid_utf8(F.col(content).cast("string") if isinstance(content, str) else content.cast("string"))


def read_documents(spark: SparkSession, path: str, max_bytes: int | None = None) -> DataFrame:
    """One row per file under ``path``: ``file_name, text`` (UTF-8).

    ``file_name`` is the base name as stored. Zero-byte files are documents with empty text. Files
    larger than ``max_bytes`` are never read; ``too_large_documents`` lists them.
    """
    listed = _listed(spark, path)
    if max_bytes is not None:
        listed = listed.where(F.col("length") <= max_bytes)
    return listed.select("file_name", decoded_text("content").alias("text"))


def too_large_documents(spark: SparkSession, path: str, max_bytes: int) -> DataFrame:
    """Files that ``read_documents`` leaves out for their size: ``file_name, byte_size, reason``."""
    large = _listed(spark, path).where(F.col("length") > max_bytes)
    return large.select("file_name", F.col("length").alias("byte_size"), F.lit("too_large").alias("reason"))


def _listed(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, length, content`` of every file; the content is only read where it is used."""
    files = spark.read.format("binaryFile").load(path)
    name = F.element_at(F.split("path", "/"), -1)
    # Spark reads nothing for a zero-byte file, but its listing has it.
    listed = spark.createDataFrame([(p.rsplit("/", 1)[-1],) for p in files.inputFiles()], "encoded string")
    full = files.select(name.alias("file_name"), "length", "content")
    empty = (listed.select(decoded_name(F.col("encoded")).alias("file_name"))
             .join(full.select("file_name"), "file_name", "left_anti"))
    return full.unionByName(empty.select("file_name", F.lit(0).cast("bigint").alias("length"),
                                         F.lit(b"").alias("content")))


def write_counts(counts: DataFrame, path: str, key: str = "term", value: str = "n") -> str:
    """Writes ``key<TAB>value`` part files to the new folder ``path`` and returns it.

    A folder that exists already fails the write: nobody's files are deleted here, and an export never
    mixes with an earlier one.
    """
    def field(column: str) -> Column:
        text = F.col(column).cast("string")
        # Also quoted: a leading byte order mark, which line readers drop at the start of a file.
        special = text.rlike("[\t\n\r\"]|^\ufeff|^$")
        return F.when(special, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)

    counts.select(F.concat(field(key), F.lit("\t"), field(value)).alias("line")).write.text(path)
    return path


def read_counts(spark: SparkSession, path: str, key: str = "term", value: str = "n",
                key_type: str = "string", value_type: str = "bigint") -> DataFrame:
    """Loads count files with a fixed schema; a malformed line fails the read."""
    schema = f"`{key}` {key_type}, `{value}` {value_type}"
    return spark.read.options(**_COUNT_CSV).option("mode", "FAILFAST").schema(schema).csv(path)


def report_lines(table: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``line``: the columns joined by commas in decimal, unquoted (``term,df`` or ``doc,term,tf``)."""
    cols = columns if columns is not None else table.columns
    return table.select(F.concat_ws(",", *[F.col(c).cast("string") for c in cols]).alias("line"))


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Writes one string column as plain text lines to the new folder ``path``."""
    lines.select(column).write.text(path)


def read_text(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Reads text files back as one string column."""
    return spark.read.text(path).select(F.col("value").alias(column))


def write_sequence(pairs: DataFrame, path: str, key: str = "n", value: str = "term") -> None:
    """Writes ``(key, value)`` as a Hadoop SequenceFile of (IntWritable, Text).

    A key outside the 32-bit range fails the write. Records keep the order of
    ``pairs``. SequenceFiles have no DataFrame writer, so this is the one place
    rows pass through Python.
    """
    checked = pairs.select(
        F.when(F.col(key).between(_INT_MIN, _INT_MAX), F.col(key).cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit("count does not fit 32 bits: "), F.col(key).cast("string"))))
        .alias("k"),
        F.col(value).alias("v"))
    # Naming the Writable classes spares PySpark from sampling a first record (an empty table works).
    checked.rdd.map(lambda r: (r[0], r[1])).saveAsNewAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        keyClass="org.apache.hadoop.io.IntWritable", valueClass="org.apache.hadoop.io.Text")


def read_sequence(spark: SparkSession, path: str, key: str = "n", value: str = "term") -> DataFrame:
    """Reads an (IntWritable, Text) SequenceFile back into ``key BIGINT, value STRING`` rows."""
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.IntWritable", "org.apache.hadoop.io.Text")
    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField(value, T.StringType())])
    return spark.createDataFrame(rdd, schema)
