"""Streaming reads of arriving raw files, with a declared schema.

A raw table arrives as files in a folder.  Files are picked up in batches;
within a batch, arrival order is file name then row position, which the
scan exposes as ``_metadata.file_path`` and ``_metadata.row_index``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrella.sources.tables import RAW_SCHEMAS, is_missing, table_paths

ARRIVAL = "_arrival"


def arriving(
    spark: SparkSession,
    location: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream table ``name`` from ``location``.

    ``location`` holds the table as ``<name>.parquet`` or ``<name>`` (a file
    or a folder of arriving files), or is itself the folder in which the
    table's files arrive.  Spark resolves it, so any storage will do.  Rows carry
    ``_arrival``, a struct (file path, row index) that orders rows within a
    batch.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(_table_location(spark, location, name))
    return df.withColumn(
        ARRIVAL, F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    )


def _table_location(spark: SparkSession, location: str, name: str) -> str:
    for path in table_paths(location, name):
        try:
            spark.read.schema(RAW_SCHEMAS[name]).parquet(path)
            # Spark streams a single file only if it is named by a pattern.
            return f"{path[:-1]}[{path[-1]}]"
        except AnalysisException as err:
            if not is_missing(err):
                raise
    return location
