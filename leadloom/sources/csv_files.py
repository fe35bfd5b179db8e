"""Read RFC 4180 CSV files with Spark's reader, configured from a quick profiling pass.

The reader fails the whole job if a record exceeds `maxColumns`, and it can split a file across tasks
only when `multiLine` is disabled. The lines are therefore profiled first, inside the JVM, to bound
the record width and identify the files that contain only single-line records.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.text import fill_null
from leadloom.sources.folders import (
    require_existing_path,
    coalesce_small_files,
    source_filename,
)

# Files below this size are not worth splitting across tasks.
MIN_SPLIT_BYTES = 4 << 20

# Cap on the estimated field count of a multiline record. The reader allocates four bytes per field.
MAX_WRAPPED_FIELDS = 1 << 22

# Headroom for `maxColumns`: stray quotes can make the reader merge lines that profiling treats as separate.
_SPARE_FIELDS = 20_000

# For lines up to this size, use the length as an upper bound instead of counting commas.
_SHORT_LINE_BYTES = 20_000

_FILE = "_metadata.file_name"
_LINE_READ_OPTIONS = {"pathGlobFilter": "*.csv", "lineSep": "\n"}

_DIALECT = {
    "header": True,
    "escape": '"',
    # The default is NUL, which would cause NUL characters to be dropped from fields.
    "charToEscapeQuoteEscaping": '"',
    # Column pruning would prevent the reader from detecting a wrong field count.
    "columnPruning": False,
    "columnNameOfCorruptRecord": "malformed",
}

_ENDS_INSIDE_QUOTES = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


class _CsvProfile(NamedTuple):
    """Upper bound on commas per record, files to read line by line, and files with a blank line before the header."""

    width: int
    by_line: list[str]
    late_header: list[str]


def read_records(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read the `*.csv` files as string columns, adding `filename` and `row_no`. Empty fields become null.

    Headers and blank lines are skipped. Records with the wrong field count keep their raw text in `malformed`.
    A file with multiline fields is read by one task. An opening quote with no later quote affects only its own line.
    """
    profile = _profile_files(spark, path)
    last_col = names[-1]
    schema = ", ".join(f"{name} STRING" for name in (*names, "malformed"))
    max_columns = profile.width + _SPARE_FIELDS
    reader = spark.read.schema(schema).options(
        **_LINE_READ_OPTIONS, **_DIALECT, maxColumns=max_columns
    )
    is_blank = F.col("malformed").rlike(r"\A[\x00- ]*+\z")
    is_header = F.col(_FILE).isin(profile.late_header) & (F.col(names[0]) == names[0])

    def read_csv(multi_line: bool) -> DataFrame:
        raw_df = reader.csv(require_existing_path(spark, path), multiLine=multi_line)
        filtered_df = raw_df.filter(F.col(_FILE).isin(profile.by_line) != multi_line)
        return filtered_df.filter(~fill_null(is_blank | is_header, False)).select(
            source_filename(), "*"
        )

    df = coalesce_small_files(read_csv(multi_line=True), path)
    if profile.by_line:
        df = df.union(read_csv(multi_line=False))
    # Lines are split on LF to preserve CRs inside fields, so strip the trailing CR from the last field.
    stripped = F.when(
        F.col(last_col).endswith("\r"),
        F.nullif(F.left(last_col, F.length(last_col) - 1), F.lit("")),
    )
    return df.withColumns(
        {
            "row_no": F.monotonically_increasing_id(),
            last_col: stripped.otherwise(F.col(last_col)),
        }
    )


def _profile_files(spark: SparkSession, path: str) -> _CsvProfile:
    line = F.col("value")
    line_bytes = F.octet_length("value")
    comma_count = line_bytes - F.octet_length(F.replace(line, F.lit(",")))
    lines_df = (
        spark.read.options(**_LINE_READ_OPTIONS)
        .text(require_existing_path(spark, path))
        .filter(line != "")
    )
    lines_df = lines_df.select(
        _FILE,
        "_metadata.file_size",
        F.monotonically_increasing_id().alias("place"),
        F.when(line_bytes > _SHORT_LINE_BYTES, comma_count)
        .otherwise(line_bytes)
        .alias("commas"),
        line.contains('"').alias("quoted"),
        (line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES)).alias("open"),
        (line == "\r").alias("blank"),
    )
    position = F.col("place")
    is_multiline = fill_null(
        F.min(F.when(F.col("open"), position))
        < F.max(F.when(F.col("quoted"), position)),
        False,
    )
    # In a multiline record, only lines containing a quote can contain a field delimiter.
    multiline_width = F.least(
        F.sum(F.when(F.col("quoted"), F.col("commas"))), F.lit(MAX_WRAPPED_FIELDS)
    )
    file_stats_df = lines_df.groupBy("file_name").agg(
        F.greatest(F.max("commas"), F.when(is_multiline, multiline_width)).alias(
            "width"
        ),
        (
            ~is_multiline
            & (F.bool_or("open") | (F.max("file_size") >= MIN_SPLIT_BYTES))
        ).alias("by_line"),
        F.min_by("blank", position).alias("late_header"),
    )
    file_lists = (
        F.collect_list(F.when(F.col(flag), F.col("file_name")))
        for flag in ("by_line", "late_header")
    )
    return _CsvProfile(
        *file_stats_df.agg(fill_null(F.max("width"), 0), *file_lists).first()
    )
