"""Raw table schemas and readers that keep file order.

Several warehouse rules depend on the order in which rows arrived: keys are
numbered by first appearance, dimensions keep the first version of a row and
the order bridge keeps the last.  Spark has no row order, so every reader adds
an explicit ordinal column ``_ord``: a 64-bit integer that sorts rows by file
name, then by position inside the file.  It is computed from the scan's own
metadata (``_metadata.file_path`` and ``_metadata.row_index``), so it is a
pure function of the input and is recomputed identically when a task is
retried on another executor.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from estrella.sources.csv_splits import csv_records

ORD = "_ord"

# Row positions inside one file use the low 40 bits of ``_ord``; the file's
# rank by name uses the rest.
ROW_BITS = 40

# Declared schemas of the twelve raw tables of the retail model.
RAW_SCHEMAS: dict[str, str] = {
    "sales_channel": "channel_id BIGINT, code STRING, name STRING",
    "province": "province_id BIGINT, name STRING, code STRING",
    "product_category": "category_id BIGINT, name STRING, parent_id BIGINT",
    "product": (
        "product_id BIGINT, sku STRING, name STRING, category_id BIGINT, "
        "list_price DOUBLE, status STRING, created_at TIMESTAMP_NTZ"
    ),
    "shopper": (
        "customer_id BIGINT, first_name STRING, last_name STRING, email STRING, "
        "phone STRING, segment STRING, created_at TIMESTAMP_NTZ"
    ),
    "address": (
        "address_id BIGINT, line1 STRING, line2 STRING, city STRING, "
        "province_id BIGINT, postal_code STRING, country_code STRING, "
        "created_at TIMESTAMP_NTZ"
    ),
    "retail_store": "store_id BIGINT, name STRING, address_id BIGINT",
    "sales_order": (
        "order_id BIGINT, customer_id BIGINT, channel_id BIGINT, store_id BIGINT, "
        "billing_address_id BIGINT, shipping_address_id BIGINT, "
        "total_amount DOUBLE, created_at STRING"
    ),
    "sales_order_item": (
        "order_item_id BIGINT, order_id BIGINT, product_id BIGINT, "
        "quantity BIGINT, unit_price DOUBLE"
    ),
    "payment": (
        "payment_id BIGINT, order_id BIGINT, amount DOUBLE, created_at TIMESTAMP_NTZ, "
        "method STRING, status STRING, paid_at TIMESTAMP_NTZ, transaction_ref STRING"
    ),
    "shipment": (
        "shipment_id BIGINT, order_id BIGINT, shipped_at TIMESTAMP_NTZ, "
        "delivered_at TIMESTAMP_NTZ"
    ),
    "web_session": (
        "session_id BIGINT, customer_id BIGINT, started_at TIMESTAMP_NTZ, "
        "ended_at TIMESTAMP_NTZ, source STRING, device STRING"
    ),
    "nps_response": (
        "nps_id BIGINT, customer_id BIGINT, channel_id BIGINT, score INT, "
        "responded_at TIMESTAMP_NTZ"
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*:/*")


def _normalise_path(path: str) -> str:
    """Strip the URI scheme so driver listings and scan metadata compare equal."""
    return _SCHEME.sub("/", path)


def _normalise_col(col):
    return F.regexp_replace(col, _SCHEME.pattern, "/")


def table_paths(base_dir: str, name: str, fmt: str = "parquet", dataset_first: bool = False) -> list[str]:
    """Candidate locations of table ``name`` below ``base_dir``.

    A table is either a single file ``<name>.<fmt>`` or a dataset directory
    ``<name>`` (as Spark writes it), tried in that order, or the other way
    round with ``dataset_first`` (for layers this library writes).
    """
    base = base_dir.rstrip("/")
    paths = [f"{base}/{name}.{fmt}", f"{base}/{name}"]
    return paths[::-1] if dataset_first else paths


def is_missing(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None)
    cond = cond() if callable(cond) else None
    if cond is None:
        cond = getattr(err, "getErrorClass", lambda: None)()
    return cond == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def _file_ranks(spark: SparkSession, files: list[str]) -> DataFrame:
    """One short row per file, from the listing that the driver already holds;
    that bounds what is broadcast."""
    return F.broadcast(spark.createDataFrame(list(enumerate(files)), "_file_rank LONG, _file_path STRING"))


def with_file_order(df: DataFrame, ord_col: str = ORD) -> DataFrame:
    """Append ``ord_col``, the row's position in file-name order.

    ``df`` must come straight from a file scan that exposes
    ``_metadata.row_index`` (Parquet, ORC).  Files are ranked by name on the
    driver from the scan's own file listing; no job runs here.
    """
    files = sorted({_normalise_path(f) for f in df.inputFiles()})
    row_index = F.col("_metadata.row_index")
    if len(files) <= 1:
        return df.withColumn(ord_col, row_index)
    ranks = _file_ranks(df.sparkSession, files)
    tagged = df.withColumn("_file_path", _normalise_col(F.col("_metadata.file_path"))).withColumn("_row_index", row_index)
    out = tagged.join(ranks, "_file_path", "left")
    out = out.withColumn(ord_col, F.shiftleft(F.col("_file_rank"), ROW_BITS) + F.col("_row_index"))
    return out.drop("_file_path", "_file_rank", "_row_index")


# Spark's CSV reader turns a quoted empty field into ``emptyValue`` and then
# compares it with ``nullValue``; reading it as this mark and mapping the mark
# back to empty text keeps null (an empty field) and empty text ("") apart.
EMPTY_MARK = "\u0001"

# CSV raw files: one header row, comma separated, quotes doubled inside
# quoted fields, empty field for null; any other text (such as NA) is kept.
CSV_FIELD_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": EMPTY_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}
CSV_OPTIONS = {**CSV_FIELD_OPTIONS, "header": "true", "encoding": "UTF-8", "multiLine": "true"}


def _split_csv(table: DataFrame, path: str, ord_col: str = ORD) -> DataFrame:
    """The rows of ``table``, a CSV scan of ``path``, read split by split.

    All columns are text.  ``ord_col`` orders rows by file name, then by line."""
    spark = table.sparkSession
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value",
        _normalise_col(F.col("_metadata.file_path")).alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__rid"),
    )
    files = sorted({_normalise_path(f) for f in table.inputFiles()})
    ranks = _file_ranks(spark, files).withColumnRenamed("_file_path", "__file")
    fields = ", ".join(f"c{i} STRING" for i in range(len(table.columns)))
    row = F.from_csv("record", fields, CSV_FIELD_OPTIONS).alias("row")
    rows = csv_records(lines, ranks, ROW_BITS, ord_col).select(ord_col, row)
    return rows.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(table.columns)], ord_col)


def _typed_from_text(df: DataFrame, schema: str, table: str) -> DataFrame:
    """Cast the declared columns from text to their types; others stay text.

    Integer ids go through a decimal so ``1.0`` reads as 1.  A fraction, or a
    value that its type cannot hold, is an error naming table and column.
    """
    declared = {f.name: f.dataType for f in StructType.fromDDL(schema).fields}
    cols = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        if name == ORD:
            cols.append(c)
            continue
        c = F.when(c == F.lit(EMPTY_MARK), F.lit("")).otherwise(c)
        kind = declared.get(name, StringType())
        if isinstance(kind, (LongType, IntegerType)):
            d = c.try_cast("decimal(38,6)")
            value = F.when(d == F.floor(d), d).try_cast(kind)
            bad = c.isNotNull() & value.isNull()
            c = F.when(bad, F.raise_error(F.concat(F.lit(f"{table}.{name}: not an integer: "), c))).otherwise(value)
        elif not isinstance(kind, StringType):
            value = c.try_cast(kind)
            bad = c.isNotNull() & value.isNull()
            c = F.when(bad, F.raise_error(F.concat(F.lit(f"{table}.{name}: unreadable value "), c))).otherwise(value)
        cols.append(c.alias(name))
    return df.select(*cols)


def _declared_types(df: DataFrame, schema: str) -> DataFrame:
    """Cast the columns whose type differs from the declared one."""
    declared = {f.name: f.dataType for f in StructType.fromDDL(schema).fields}
    cast = {f.name: F.col(f"`{f.name}`").cast(declared[f.name]) for f in df.schema.fields
            if f.name in declared and f.dataType != declared[f.name]}
    return df.withColumns(cast) if cast else df


def read_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    schema: str | None = None,
    fmt: str = "parquet",
    ordered: bool = True,
    dataset_first: bool = False,
) -> DataFrame | None:
    """Read table ``name`` from ``base_dir``; ``None`` when it does not exist.

    ``schema`` declares column types (bound by name for Parquet); when it is
    omitted the raw schema of the retail model is used if ``name`` is one of
    its tables, else the file's own schema.  Columns that are not declared are
    kept (as text from CSV), and declared ones that the file lacks stay
    absent.  With ``ordered`` the result carries the file-order column ``_ord``.
    """
    if schema is None:
        schema = RAW_SCHEMAS.get(name)
    for path in table_paths(base_dir, name, fmt, dataset_first):
        try:
            reader = spark.read.format(fmt)
            if fmt == "csv":
                reader = reader.options(**CSV_OPTIONS)
            df = reader.load(path)
        except AnalysisException as err:
            if schema is not None and "UNABLE_TO_INFER_SCHEMA" in str(err):  # a table without files yet
                return spark.createDataFrame([], f"{schema}, {ORD} BIGINT" if ordered else schema)
            if is_missing(err):
                continue
            raise
        if fmt == "csv":
            df = _split_csv(df, path)
            df = df if ordered else df.drop(ORD)
            return _typed_from_text(df, schema, name) if schema is not None else df
        if ordered:
            df = with_file_order(df)
        return df if schema is None else _declared_types(df, schema)
    return None


def read_tables(
    spark: SparkSession,
    base_dir: str,
    names=RAW_TABLES,
    fmt: str = "parquet",
    ordered: bool = True,
    files: Mapping[str, str] | None = None,
    schemas: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Read several raw tables; absent tables are left out of the dict.

    ``files`` names the file of each table that is not stored under its own
    name (``{"shopper": "customer"}``), ``schemas`` replaces declared schemas."""
    schemas = {**RAW_SCHEMAS, **(schemas or {})}
    out = {}
    for name in names:
        file = (files or {}).get(name, name)
        df = read_table(spark, base_dir, file, schemas.get(name), fmt, ordered)
        if df is not None:
            out[name] = df
    return out


def require(tables: dict[str, DataFrame], name: str, needed_by: str) -> DataFrame:
    """Return ``tables[name]`` or fail with an error naming the missing table."""
    df = tables.get(name)
    if df is None:
        raise MissingTableError(f"{needed_by} needs table '{name}', which is missing")
    return df


class MissingTableError(RuntimeError):
    """A lookup table needed by a build is absent."""
