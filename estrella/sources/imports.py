"""Import of raw CSV exports into typed Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrella.sources.layers import run_concurrently, write_table
from estrella.sources.tables import ORD, read_tables

# File names of exports that do not carry their table's name.
EXPORT_FILES = {"sales_channel": "channel", "shopper": "customer", "retail_store": "store"}

FILLED_SCHEMA = "table_name STRING, column_name STRING, row_count BIGINT, filled BIGINT"


def import_csv(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    files: Mapping[str, str] = EXPORT_FILES,
    schemas: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write each CSV export of ``folder`` as the Parquet table ``<out_dir>/<table>``.

    Rows keep their order, since keys are numbered by first appearance.
    Undeclared columns stay as text, a value that does not fit its declared
    type is an error naming table and column, and a table without a file is
    left out.  Returns one row per column: the file's name, the column, the
    table's rows and the column's non-null values.
    """
    tables = read_tables(spark, folder, fmt="csv", files=files, schemas=schemas)

    def load(name: str) -> DataFrame:
        path = f"{out_dir.rstrip('/')}/{name}"
        write_table(tables[name].sortWithinPartitions(ORD).drop(ORD), path)  # the reader's partitions are in order
        return filled_columns(spark.read.parquet(path), files.get(name, name))

    reports = run_concurrently([lambda name=name: load(name) for name in tables])
    return reduce(DataFrame.unionByName, reports, spark.createDataFrame([], FILLED_SCHEMA))


def filled_columns(table: DataFrame, name: str) -> DataFrame:
    """Rows and non-null values per column, in one pass over ``table``."""
    columns = table.columns
    counts = table.agg(F.count(F.lit(1)).alias("rows"), *[F.count(f"`{c}`").alias(f"n{i}") for i, c in enumerate(columns)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col("rows").alias("row_count"), F.col(f"n{i}").alias("filled"))
        for i, c in enumerate(columns)
    ])))
