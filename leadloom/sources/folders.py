"""Read landing directories as DataFrames of `filename` and `content`, one row per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.operators.relational import latest_per_key
from leadloom.sources import filesystem

FILES_PER_TASK, BYTES_PER_TASK = 4000, 64 << 20


def require_existing_path(spark: SparkSession, path: str) -> str:
    """Return `path` glob-escaped for Spark's readers, raising if it does not exist. Empty directories are allowed."""
    if not filesystem.exists(spark, str(path)):
        raise FileNotFoundError(f"input path does not exist: {path}")
    return filesystem.escape_glob(str(path))


def source_filename() -> Column:
    """Return each row's source filename, decoded from Spark's percent-encoded metadata."""
    return F.url_decode(
        F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    ).alias("filename")


def coalesce_small_files(df: DataFrame, path: str) -> DataFrame:
    """Coalesce the scan of `path` into fewer partitions to avoid writing many small output files."""
    spark = df.sparkSession
    usage = filesystem.get_disk_usage(spark, str(path))
    num_tasks = max(
        usage.files // FILES_PER_TASK,
        usage.bytes // BYTES_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    return df.coalesce(num_tasks)


def read_folder(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read the full text of each UTF-8 file whose name matches the glob `pattern`.

    Empty files and names that start with '.' or '_' are skipped. Invalid bytes are replaced with U+FFFD.
    """
    # The `binaryFile` source opens small files several times faster than the text source in `wholetext` mode.
    df = spark.read.load(
        require_existing_path(spark, path), "binaryFile", pathGlobFilter=pattern
    ).filter("length > 0")
    text = F.make_valid_utf8(F.col("content").cast("string")).alias("content")
    return coalesce_small_files(df.select(source_filename(), text), path)


def get_latest_files(deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate a file delivery log, keeping the latest delivery for each filename."""
    return latest_per_key(deliveries_df, ["filename"], ["landed_at", "file_id"])
