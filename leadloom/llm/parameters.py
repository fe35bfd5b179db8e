"""Read and write fitted model parameters as a single-row Parquet table on any Spark-supported storage."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import SparkSession

from leadloom.sources.filesystem import escape_glob


def write_parameters(spark: SparkSession, path: str, **parameters: pa.Array) -> None:
    """Write named arrays to a new directory. Raises an error if `path` already exists."""
    columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in parameters.items()
    }
    spark.createDataFrame(pa.table(columns)).coalesce(1).write.parquet(path)


def read_parameters(spark: SparkSession, path: str) -> dict[str, pa.Array]:
    """Read the named arrays saved by `write_parameters`."""
    table = spark.read.parquet(escape_glob(path)).toArrow()
    return {name: table[name][0].values for name in table.column_names}
