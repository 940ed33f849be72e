"""Streaming sources for Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablesieve.sources.filesystem import Location


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using an explicit schema.

    A backlog is processed ``files_per_batch`` files at a time, so an interruption loses at most one batch of work.
    """
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, sep, file_name = path.rpartition("/")
        path = f"{parent_dir}{sep}{{{file_name}}}"
    return reader.parquet(path)
