"""Erasing the personal data of customers from a published warehouse.

Rows, keys and figures stay; only names, contact data and the lines of
addresses that nobody else uses become null.  The erased ids are published with
the tables, and every later load or refresh applies them to its input, so no
erased value comes back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrella.operators.joins import left_id_join
from estrella.sources.layers import (
    PUBLISHED,
    PUBLISHED_SCHEMA,
    REPLACED,
    AlreadyPublishedError,
    Tables,
    publish,
    published_tables,
    read_parts,
    run_concurrently,
    write_table,
)

CUSTOMER_COLUMNS = ("first_name", "last_name", "email", "phone")
ADDRESS_COLUMNS = ("line1", "line2", "postal_code")

# Tables that hold customer or address data: id column and column prefix.
CUSTOMER_TABLES = {
    ("raw", "shopper"): ("customer_id", ""),
    ("staging", "stg_customer"): ("customer_id", ""),
    ("staging", "stg_sales_order"): ("customer_id", "cust_"),
    ("staging", "stg_web_session"): ("customer_id", "cust_"),
    ("staging", "stg_nps_response"): ("customer_id", "cust_"),
    ("staging", "stg_sales_order_item"): ("ord_customer_id", "ord_cust_"),
    ("staging", "stg_payment"): ("ord_customer_id", "ord_cust_"),
    ("staging", "stg_shipment"): ("ord_customer_id", "ord_cust_"),
    ("warehouse", "dim_customer"): ("customer_natural_key", ""),
}
ADDRESS_TABLES = {
    ("raw", "address"): ("address_id", ""),
    ("staging", "stg_address"): ("address_id", ""),
    ("warehouse", "dim_address"): ("address_natural_key", ""),
}


def private_addresses(orders: DataFrame, stores: DataFrame | None, customers: DataFrame) -> DataFrame:
    """Addresses on orders of ``customers`` only: on no order of anyone else,
    guests included, and of no store."""
    used = orders.withColumn("address_id", F.explode(F.array("billing_address_id", "shipping_address_id")))
    used = left_id_join(used.where(F.col("address_id").isNotNull()), customers, "customer_id", "__id")
    private = used.groupBy("address_id").agg(F.bool_and(F.col("__id").isNotNull()).alias("private")).where("private")
    if stores is not None:
        private = private.join(stores.select("address_id"), "address_id", "left_anti")
    return private.select(F.col("address_id").alias("__id"))


def blanked(table: DataFrame, ids: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """``table`` with ``columns`` null in the rows whose id is among ``ids``."""
    marked = left_id_join(table, ids, id_col, "__id")
    return marked.withColumns({c: F.when(F.col("__id").isNull(), F.col(c)) for c in columns}).select(*table.columns)


DELIVERY = "delivery"
"""Layer that names the deliveries loaded so far."""
ERASED = "erased"
"""Layer of the lists of erased ids, column ``__id``."""
ERASED_INPUTS = {"shopper": ("customer_id", CUSTOMER_COLUMNS), "address": ("address_id", ADDRESS_COLUMNS)}


def erased_lists(tables: Tables) -> Tables:
    return {key: paths for key, paths in tables.items() if key[0] == ERASED}


def still_erased(spark: SparkSession, out: str, tables: Tables, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Raw tables without the values that were erased from ``out`` earlier."""
    raw = dict(raw)
    for name, (id_col, columns) in ERASED_INPUTS.items():
        ids = read_parts(spark, out, tables, ERASED, name)
        if name in raw and ids is not None:
            raw[name] = blanked(raw[name], ids.distinct(), id_col, [c for c in columns if c in raw[name].columns])
    return raw


def erase_customers(spark: SparkSession, out_dir: str, customers: DataFrame) -> None:
    """Erase the customers in column ``customer_id`` from all published tables
    and stored deliveries, also those that only a later delivery brings.

    The changed tables are written anew and published together.  Folders of
    earlier runs that are no longer published still hold the data until their
    owner removes them, see :func:`unpublished_runs`.  If another run publishes
    at the same time, the erasure starts again on top of it.
    """
    out = out_dir.rstrip("/")
    ids = customers.select(F.col("customer_id").alias("__id")).where("__id IS NOT NULL").distinct().checkpoint()
    while True:
        version, published = published_tables(spark, out)
        run, tables = _erased(spark, out, published, ids)
        try:
            return publish(spark, out, run, tables, version + 1)
        except AlreadyPublishedError:
            continue


def _erased(spark: SparkSession, out: str, published: Tables, ids: DataFrame) -> tuple[str, Tables]:
    def read(*keys: tuple[str, str]) -> DataFrame | None:
        return next((read_parts(spark, out, published, *key) for key in keys if key in published), None)

    places = {key: (ids, *place, CUSTOMER_COLUMNS) for key, place in CUSTOMER_TABLES.items()}
    lists = {"shopper": ids}
    orders = read(("staging", "stg_sales_order"), ("raw", "sales_order"))
    if orders is not None:
        stores = read(("staging", "stg_store"), ("raw", "retail_store"))
        lists["address"] = private_addresses(orders, stores, ids).checkpoint()
        places |= {key: (lists["address"], *place, ADDRESS_COLUMNS) for key, place in ADDRESS_TABLES.items()}
    run, tables = uuid.uuid4().hex[:12], dict(published)

    def erase(layer: str, name: str) -> str:
        who, id_col, prefix, columns = places[layer, name]
        table = read((layer, name))
        present = [prefix + c for c in columns if prefix + c in table.columns]
        path = f"runs/{run}/{layer}/{name}"
        write_table(blanked(table, who, id_col, present), f"{out}/{path}")
        return path

    changed = [key for key in places if key in published]
    paths = run_concurrently([lambda key=key: erase(*key) for key in changed])
    for key, path in zip(changed, paths):
        tables[key] = (path,)
        if key[0] == "warehouse":
            tables.pop((REPLACED, key[1]), None)
    for name, erased in lists.items():
        path = f"runs/{run}/{ERASED}/{name}"
        write_table(erased, f"{out}/{path}")
        tables[ERASED, name] = (*published.get((ERASED, name), ()), path)
    return run, tables


def unpublished_runs(spark: SparkSession, out_dir: str) -> list[str]:
    """Run folders of earlier versions that hold no current table.  Their owner
    may remove them once nobody reads those versions any more."""
    versions = spark.read.schema(PUBLISHED_SCHEMA).json(f"{out_dir.rstrip('/')}/{PUBLISHED}")
    folder = F.regexp_extract("path", "^runs/[^/]+", 0)
    last = versions.agg(F.max("version")).first()[0]
    runs = versions.groupBy(folder.alias("folder")).agg(F.max("version").alias("version")).where(F.col("version") < last)
    return sorted(r.folder for r in runs.collect())  # one row per run
