"""Read input CSV and JSON files as *lines*: ``line_no``, ``file_name`` and ``line_text``.

Loaders parse lines rather than files, so a rejected line can be quarantined verbatim. ``line_no`` orders the input
lines and breaks ties between rows with the same key. For files it is a struct that sorts by path and then by position
in the file. An *archive* stores the input lines as a table, with an integer ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lag,
    lit,
    lpad,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from curbside.operators.joins import null_safe_join
from curbside.workspace import materialize

CRLF = "\r\n"

PART_BITS = 20
"""Each unpacked part file contains at most ``2 ** PART_BITS`` archive lines."""

_LINE_SCHEMA = "line_text string"
_LINE_AND_METADATA_COLUMNS = (
    "line_text",
    "_metadata.file_path",
    "_metadata.file_block_start",
)


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files with a header into typed columns. Without a schema, an extra pass infers the types."""
    return spark.read.csv(path, schema=schema, header=True, inferSchema=schema is None)


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read JSON Lines files into typed columns. Without a schema, an extra pass infers it."""
    return spark.read.json(path, schema=schema)


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Recursively read all lines of a folder's files, including headers and blank lines. Large files are split.

    By default any line break ends a line. If ``line_sep`` is set, only it does, so fields may contain the others.
    """
    raw_df = spark.read.schema(_LINE_SCHEMA).text(
        path, lineSep=line_sep, recursiveFileLookup=True
    )
    return number_lines(raw_df.select(*_LINE_AND_METADATA_COLUMNS))


def stream_lines(
    spark: SparkSession, path: str, max_files: int, line_sep: str | None = None
) -> DataFrame:
    """Stream new files from a folder, read as in :func:`read_lines`. Pass each batch through :func:`number_lines`."""
    raw_df = create_file_stream_reader(spark, _LINE_SCHEMA, max_files).text(
        path, lineSep=line_sep, recursiveFileLookup=True
    )
    return raw_df.select(*_LINE_AND_METADATA_COLUMNS)


def create_file_stream_reader(
    spark: SparkSession, schema: str, max_files: int
) -> DataStreamReader:
    """Return a stream reader that processes each new file once, regardless of its modification time.

    By default Spark skips files more than a week older than the newest, which can miss late-arriving or copied files.
    """
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=max_files, maxFileAge="36500d"
    )


def number_lines(raw_df: DataFrame) -> DataFrame:
    """Add ``line_no`` and ``file_name`` to lines directly after the file scan, without a shuffle.

    The ordering of ``line_no`` is deterministic across scans, but its values are not. Materialize before joining on it.
    """
    # Spark reads each file block sequentially in one task, so the ID increases with the position in the block.
    line_no = struct(
        "file_path", "file_block_start", monotonically_increasing_id().alias("row")
    )
    return raw_df.select(
        line_no.alias("line_no"), col("file_path").alias("file_name"), "line_text"
    )


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file from materialized lines.

    The header line numbers, one per file, are materialized first so that Spark knows their size and broadcasts them.
    """
    headers = (
        lines.groupBy("file_name")
        .agg(F.min("line_no").alias("line_no"))
        .select("line_no")
    )
    return lines.join(materialize(headers, "header-numbers"), "line_no", "anti")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Materialize each file's first line as ``header``, with its ``file_name`` and its line number as ``header_no``."""
    header_aggregates = [
        F.min("line_no").alias("header_no"),
        min_by("line_text", "line_no").alias("header"),
    ]
    return materialize(
        lines.groupBy("file_name").agg(*header_aggregates), "csv-headers"
    )


def unpack_archive(
    archive: DataFrame,
    path: str,
    predicate: Column | None = None,
    part_bits: int = PART_BITS,
) -> None:
    """Append the files of an archive to a folder as plain CSV, with headers and :data:`CRLF` line endings.

    A large file is written in parallel as several parts that each repeat its header. Parts are named after their first
    line number, so reading the folder preserves the archive's order. ``predicate`` can select a range of ``line_no``
    to unpack an archive incrementally.
    """
    block_window = Window.partitionBy(shiftright("line_no", part_bits)).orderBy(
        "line_no"
    )
    is_part_start = ~col("file_name").eqNullSafe(lag("file_name").over(block_window))
    first_line_no = F.max(when(col("opens"), col("line_no"))).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    # Flip the sign bit so that the hex strings sort in numeric order.
    part_name = lpad(F.hex(first_line_no.bitwiseXOR(lit(-(2**63)))), 16, "0")
    parts_df = (
        (archive if predicate is None else archive.filter(predicate))
        .withColumn("opens", is_part_start)
        .withColumn("part", part_name)
    )

    needs_header = col("opens") & (col("line_no") > col("header_no"))
    text = concat_ws(CRLF, when(needs_header, col("header")), "line_text")
    output_df = null_safe_join(
        parts_df, extract_file_headers(archive), ["file_name"]
    ).sortWithinPartitions("part", "line_no")
    output_df.select("part", text).write.partitionBy("part").mode("append").text(
        path, lineSep=CRLF
    )
