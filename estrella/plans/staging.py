"""The staging layer: thirteen flattened copies of the raw tables.

Each staging table keeps every column of its driving raw table, in order,
followed by the columns of its lookups in join order, prefixed so that the
origin of each column stays visible (``ord_store_addr_province_name`` is the
province name of the address of the store of the line's order).  Joins are
left equi-joins: null or unknown ids keep the driving row with null lookup
columns, and a lookup id found k times repeats the driving row k times.
Values are copied unchanged.

The file-order column ``_ord`` of the driving table is carried along and
stored with the staging table, so warehouse keys can follow first appearance
in the raw data.

Two ways to run the same plans:

* :func:`staging_plans` builds all tables lazily from raw DataFrames, as one
  set of Spark plans (used by the per-table queries);
* :func:`build_staging` writes each table as its own dataset and reads the
  written tables back as lookups for the next ones, so the wide order table
  is computed once and every later plan starts from stored data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrella.functions.columns import without_ord
from estrella.operators.joins import Lookup, flatten, lookup_join, parent_join, shared_key_join
from estrella.sources.layers import (
    SKIPPED,
    WRITTEN,
    AuditRow,
    audit_frame,
    is_empty,
    read_layer_table,
    run_concurrently,
    write_table,
)
from estrella.sources.tables import ORD, RAW_SCHEMAS, MissingTableError, read_tables

# Staging tables in build order, with the raw table that drives each.
STAGING_DRIVERS: dict[str, str] = {
    "stg_address": "address",
    "stg_store": "retail_store",
    "stg_product_category": "product_category",
    "stg_product": "product",
    "stg_customer": "shopper",
    "stg_channel": "sales_channel",
    "stg_province": "province",
    "stg_sales_order": "sales_order",
    "stg_sales_order_item": "sales_order_item",
    "stg_payment": "payment",
    "stg_shipment": "shipment",
    "stg_web_session": "web_session",
    "stg_nps_response": "nps_response",
}
STAGING_TABLES = tuple(STAGING_DRIVERS)

# What the staged orders add to the raw ones, by prefix and in this order.
ADDED_TO_ORDERS = ("channel", "cust", "store", "billing", "shipping")

# The address columns each order role carries.
_ROLE_COLUMNS = ("city", "province_id", "province_name")


def stage_address(address: DataFrame, province: DataFrame | None) -> DataFrame:
    """Address + ``province_name``, ``province_code``; passes through without
    them when the province table is absent."""
    if province is None:
        return address
    return lookup_join(address, province, "province_id", "province_id", "province_", drop_right_key=True)


def stage_store(store: DataFrame, stg_address: DataFrame) -> DataFrame:
    """Store + every staged address column as ``addr_*``."""
    return lookup_join(store, stg_address, "address_id", "address_id", "addr_")


def stage_product_category(category: DataFrame) -> DataFrame:
    """Category + its direct parent as ``parent_category_id``, ``parent_name``,
    ``parent_parent_id``."""
    return parent_join(category, "category_id", "parent_id", "parent_")


def stage_product(product: DataFrame, stg_category: DataFrame) -> DataFrame:
    """Product + ``category_name`` and ``parent_category_name``."""
    names = stg_category.select(
        "category_id",
        F.col("name").alias("category_name"),
        F.col("parent_name").alias("parent_category_name"),
    )
    return shared_key_join(product, names, "category_id")


def _role(stg_address: DataFrame, role: str) -> Lookup:
    missing = [c for c in _ROLE_COLUMNS if c not in stg_address.columns]
    if missing:
        raise MissingTableError(f"stg_sales_order needs table 'province' for the {role} address columns {missing}")
    return Lookup(
        stg_address,
        f"{role}_address_id",
        "address_id",
        columns={c: f"{role}_{c}" for c in _ROLE_COLUMNS},
    )


def stage_sales_order(
    order: DataFrame,
    channel: DataFrame,
    customer: DataFrame,
    stg_store: DataFrame,
    stg_address: DataFrame,
) -> DataFrame:
    """Order + ``channel_*``, ``cust_*``, ``store_*`` (whole staged store) and
    the billing and shipping city and province.

    Every join may move the orders with all columns they have so far, so the
    lookups that add little come first."""
    flat = flatten(
        order,
        [
            _role(stg_address, "billing"),
            _role(stg_address, "shipping"),
            Lookup(customer, "customer_id", "customer_id", "cust_"),
            Lookup(stg_store, "store_id", "store_id", "store_"),
            Lookup(channel, "channel_id", "channel_id", "channel_"),
        ],
    )
    added = [c for c in flat.columns if c not in order.columns]
    return flat.select(*order.columns, *sorted(added, key=lambda c: ADDED_TO_ORDERS.index(c.split("_")[0])))


def stage_sales_order_item(item: DataFrame, stg_product: DataFrame, stg_order: DataFrame) -> DataFrame:
    """Order line + ``prod_*`` (staged product) + ``ord_*`` (staged order)."""
    return flatten(
        item,
        [
            Lookup(stg_product, "product_id", "product_id", "prod_"),
            Lookup(stg_order, "order_id", "order_id", "ord_"),
        ],
    )


def stage_order_child(child: DataFrame, stg_order: DataFrame) -> DataFrame:
    """Payment or shipment + ``ord_*`` (staged order)."""
    return lookup_join(child, stg_order, "order_id", "order_id", "ord_")


def stage_web_session(session: DataFrame, customer: DataFrame) -> DataFrame:
    """Web session + ``cust_*``; anonymous sessions stay."""
    return lookup_join(session, customer, "customer_id", "customer_id", "cust_")


def stage_nps_response(nps: DataFrame, channel: DataFrame, customer: DataFrame) -> DataFrame:
    """Survey response + ``channel_*`` + ``cust_*``."""
    return flatten(
        nps,
        [
            Lookup(channel, "channel_id", "channel_id", "channel_"),
            Lookup(customer, "customer_id", "customer_id", "cust_"),
        ],
    )


def _need(tables: dict[str, DataFrame | None], name: str, table: str) -> DataFrame:
    df = tables.get(name)
    if df is None:
        raise MissingTableError(f"{table} needs table '{name}', which is missing")
    return df


# How each staging table is built from raw tables (r) and staged ones (s).
_BUILDERS: dict[str, Callable[[dict, dict], DataFrame]] = {
    "stg_address": lambda r, s: stage_address(r["address"], r.get("province")),
    "stg_store": lambda r, s: stage_store(r["retail_store"], _need(s, "stg_address", "stg_store")),
    "stg_product_category": lambda r, s: stage_product_category(r["product_category"]),
    "stg_product": lambda r, s: stage_product(r["product"], _need(s, "stg_product_category", "stg_product")),
    "stg_customer": lambda r, s: r["shopper"],
    "stg_channel": lambda r, s: r["sales_channel"],
    "stg_province": lambda r, s: r["province"],
    "stg_sales_order": lambda r, s: stage_sales_order(
        r["sales_order"],
        _need(r, "sales_channel", "stg_sales_order"),
        _need(r, "shopper", "stg_sales_order"),
        _need(s, "stg_store", "stg_sales_order"),
        _need(s, "stg_address", "stg_sales_order"),
    ),
    "stg_sales_order_item": lambda r, s: stage_sales_order_item(
        r["sales_order_item"],
        _need(s, "stg_product", "stg_sales_order_item"),
        _need(s, "stg_sales_order", "stg_sales_order_item"),
    ),
    "stg_payment": lambda r, s: stage_order_child(r["payment"], _need(s, "stg_sales_order", "stg_payment")),
    "stg_shipment": lambda r, s: stage_order_child(r["shipment"], _need(s, "stg_sales_order", "stg_shipment")),
    "stg_web_session": lambda r, s: stage_web_session(r["web_session"], _need(r, "shopper", "stg_web_session")),
    "stg_nps_response": lambda r, s: stage_nps_response(
        r["nps_response"],
        _need(r, "sales_channel", "stg_nps_response"),
        _need(r, "shopper", "stg_nps_response"),
    ),
}


def empty_raw(spark: SparkSession, name: str) -> DataFrame:
    """An empty raw table with its declared schema and the ordinal."""
    return spark.createDataFrame([], f"{RAW_SCHEMAS[name]}, {ORD} BIGINT")


class LazyTables:
    """Tables built on first use and remembered; ``get`` gives ``None`` for a
    table that cannot be built (its driving input is absent)."""

    def __init__(self, build: Callable[[str, LazyTables], DataFrame | None]):
        self._build = build
        self._memo: dict[str, DataFrame | None] = {}

    def get(self, name: str) -> DataFrame | None:
        if name not in self._memo:
            self._memo[name] = self._build(name, self)
        return self._memo[name]

    def __getitem__(self, name: str) -> DataFrame:
        df = self.get(name)
        if df is None:
            raise KeyError(name)
        return df


def staging_plans(raw: dict[str, DataFrame], spark: SparkSession | None = None) -> LazyTables:
    """The thirteen staging tables as lazy plans (with ``_ord``), built on use.

    An absent driving table gives an empty table of the right shape when a
    session is passed, and ``None`` otherwise.
    """

    def build(name: str, staged: LazyTables) -> DataFrame | None:
        driver = STAGING_DRIVERS[name]
        r = raw
        if driver not in raw:
            if spark is None:
                return None
            r = {**raw, driver: empty_raw(spark, driver)}
        return _BUILDERS[name](r, staged)

    return LazyTables(build)


def staged_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One staging table computed from the raw tables in ``raw_dir``."""
    raw = read_tables(spark, raw_dir)
    return without_ord(staging_plans(raw, spark)[name])


# Staging tables grouped so that each group needs only earlier groups.
STAGING_WAVES = (
    ("stg_address", "stg_product_category", "stg_customer", "stg_channel", "stg_province",
     "stg_web_session", "stg_nps_response"),
    ("stg_store", "stg_product"),
    ("stg_sales_order",),
    ("stg_sales_order_item", "stg_payment", "stg_shipment"),
)


def build_staging(
    spark: SparkSession, raw_dir: str, staging_dir: str, fmt: str = "parquet", files: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the raw tables and write all thirteen staging tables; ``files``
    maps raw tables onto other file names."""
    return stage_tables(spark, read_tables(spark, raw_dir, fmt=fmt, files=files), staging_dir)


def by_id(table: DataFrame, id_col: str) -> DataFrame:
    """``table`` kept on the executors' disks in the partitions that a join on ``id_col`` needs."""
    partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return table.repartition(partitions, id_col).persist(StorageLevel.DISK_ONLY)


def stage_tables(spark: SparkSession, raw: dict[str, DataFrame], staging_dir: str) -> DataFrame:
    """Write all thirteen staging tables of the raw tables given (with ``_ord``).

    Each table is written as ``<staging_dir>/<name>`` (replacing the earlier
    one) with its ``_ord`` column, then read back as the lookup for the
    tables built after it.  Tables of one wave of :data:`STAGING_WAVES` are
    independent and are written concurrently.  A table whose driving raw
    table is absent or empty is skipped and its earlier output is kept.  A
    lookup missing while its driving table has rows raises
    :class:`MissingTableError`.

    Returns the audit ``(table_name, status, row_count)``.
    """
    staged: dict[str, DataFrame] = {}
    audit: dict[str, AuditRow] = {}

    def build(name: str):
        driver = STAGING_DRIVERS[name]
        if raw.get(driver) is None:
            return AuditRow(name, SKIPPED, None), None
        if is_empty(raw[driver]):
            # Nothing to write, but later tables still see an empty lookup if it can be planned.
            try:
                return AuditRow(name, SKIPPED, None), _BUILDERS[name](raw, staged)
            except MissingTableError:
                return AuditRow(name, SKIPPED, None), None
        plan = _BUILDERS[name](raw, staged)
        rows = write_table(plan, f"{staging_dir.rstrip('/')}/{name}")
        return AuditRow(name, WRITTEN, rows), read_layer_table(spark, staging_dir, name)

    orders = None
    try:
        for wave in STAGING_WAVES:
            done = run_concurrently([lambda n=n: build(n) for n in wave])
            for name, (row, df) in zip(wave, done):
                audit[name] = row
                if df is not None:
                    staged[name] = df
            if audit.get("stg_sales_order") and orders is None and "stg_sales_order" in staged:
                # Three tables join the wide orders: they are moved to their ids once.
                orders = staged["stg_sales_order"] = by_id(staged["stg_sales_order"], "order_id")
    finally:
        if orders is not None:
            orders.unpersist()
    return audit_frame(spark, [audit[n] for n in STAGING_TABLES])


def stg_address(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each address with its province name and code."""
    return staged_table(spark, raw_dir, "stg_address")


def stg_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each store with its full address and province."""
    return staged_table(spark, raw_dir, "stg_store")


def stg_product_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each product category with its direct parent category."""
    return staged_table(spark, raw_dir, "stg_product_category")


def stg_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each product with its category and parent category names."""
    return staged_table(spark, raw_dir, "stg_product")


def stg_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw customer table, copied unchanged."""
    return staged_table(spark, raw_dir, "stg_customer")


def stg_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw sales channel table, copied unchanged."""
    return staged_table(spark, raw_dir, "stg_channel")


def stg_province(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw province table, copied unchanged."""
    return staged_table(spark, raw_dir, "stg_province")


def stg_sales_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each order with its channel, customer, store and both addresses."""
    return staged_table(spark, raw_dir, "stg_sales_order")


def stg_sales_order_item(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each order line with its product and its flattened order."""
    return staged_table(spark, raw_dir, "stg_sales_order_item")


def stg_payment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each payment with its flattened order."""
    return staged_table(spark, raw_dir, "stg_payment")


def stg_shipment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each shipment with its flattened order (empty without a shipment table)."""
    return staged_table(spark, raw_dir, "stg_shipment")


def stg_web_session(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each web session with its customer."""
    return staged_table(spark, raw_dir, "stg_web_session")


def stg_nps_response(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each survey response with its channel and customer."""
    return staged_table(spark, raw_dir, "stg_nps_response")


# Reference SQL (DuckDB, one view per raw table) stating what each staging
# table holds.  ``row_number() OVER ()`` over a plain scan is the file order.
STAGING_SQL_CTES = r"""
WITH
r_address AS (SELECT row_number() OVER () AS _ord, * FROM address),
r_shopper AS (SELECT row_number() OVER () AS _ord, * FROM shopper),
r_sales_channel AS (SELECT row_number() OVER () AS _ord, * FROM sales_channel),
r_province AS (SELECT row_number() OVER () AS _ord, * FROM province),
r_product_category AS (SELECT row_number() OVER () AS _ord, * FROM product_category),
r_product AS (SELECT row_number() OVER () AS _ord, * FROM product),
r_retail_store AS (SELECT row_number() OVER () AS _ord, * FROM retail_store),
r_sales_order AS (SELECT row_number() OVER () AS _ord, * FROM sales_order),
r_sales_order_item AS (SELECT row_number() OVER () AS _ord, * FROM sales_order_item),
r_payment AS (SELECT row_number() OVER () AS _ord, * FROM payment),
r_web_session AS (SELECT row_number() OVER () AS _ord, * FROM web_session),
r_nps_response AS (SELECT row_number() OVER () AS _ord, * FROM nps_response),
s_address AS (
  SELECT a.*, p.name AS province_name, p.code AS province_code
  FROM r_address a LEFT JOIN province p ON a.province_id = p.province_id),
s_store AS (
  SELECT s.*, COLUMNS(a.* EXCLUDE (_ord)) AS 'addr_\0'
  FROM r_retail_store s LEFT JOIN s_address a ON s.address_id = a.address_id),
s_product_category AS (
  SELECT c.*, p.category_id AS parent_category_id, p.name AS parent_name, p.parent_id AS parent_parent_id
  FROM r_product_category c LEFT JOIN product_category p ON c.parent_id = p.category_id),
s_product AS (
  SELECT p.*, c.name AS category_name, c.parent_name AS parent_category_name
  FROM r_product p LEFT JOIN s_product_category c ON p.category_id = c.category_id),
s_sales_order AS (
  SELECT o.*,
         COLUMNS(c.* EXCLUDE (_ord)) AS 'channel_\0',
         COLUMNS(cu.* EXCLUDE (_ord)) AS 'cust_\0',
         COLUMNS(st.* EXCLUDE (_ord)) AS 'store_\0',
         b.city AS billing_city, b.province_id AS billing_province_id, b.province_name AS billing_province_name,
         sh.city AS shipping_city, sh.province_id AS shipping_province_id, sh.province_name AS shipping_province_name
  FROM r_sales_order o
  LEFT JOIN r_sales_channel c ON o.channel_id = c.channel_id
  LEFT JOIN r_shopper cu ON o.customer_id = cu.customer_id
  LEFT JOIN s_store st ON o.store_id = st.store_id
  LEFT JOIN s_address b ON o.billing_address_id = b.address_id
  LEFT JOIN s_address sh ON o.shipping_address_id = sh.address_id),
s_sales_order_item AS (
  SELECT i.*, COLUMNS(p.* EXCLUDE (_ord)) AS 'prod_\0', COLUMNS(o.* EXCLUDE (_ord)) AS 'ord_\0'
  FROM r_sales_order_item i
  LEFT JOIN s_product p ON i.product_id = p.product_id
  LEFT JOIN s_sales_order o ON i.order_id = o.order_id),
s_payment AS (
  SELECT p.*, COLUMNS(o.* EXCLUDE (_ord)) AS 'ord_\0'
  FROM r_payment p LEFT JOIN s_sales_order o ON p.order_id = o.order_id),
s_web_session AS (
  SELECT w.*, COLUMNS(cu.* EXCLUDE (_ord)) AS 'cust_\0'
  FROM r_web_session w LEFT JOIN r_shopper cu ON w.customer_id = cu.customer_id),
s_nps_response AS (
  SELECT n.*, COLUMNS(c.* EXCLUDE (_ord)) AS 'channel_\0', COLUMNS(cu.* EXCLUDE (_ord)) AS 'cust_\0'
  FROM r_nps_response n
  LEFT JOIN r_sales_channel c ON n.channel_id = c.channel_id
  LEFT JOIN r_shopper cu ON n.customer_id = cu.customer_id)
"""


def _staged_sql(cte: str) -> str:
    return STAGING_SQL_CTES + f"SELECT * EXCLUDE (_ord) FROM {cte}"


STG_ADDRESS_SQL = _staged_sql("s_address")
STG_STORE_SQL = _staged_sql("s_store")
STG_PRODUCT_CATEGORY_SQL = _staged_sql("s_product_category")
STG_PRODUCT_SQL = _staged_sql("s_product")
STG_CUSTOMER_SQL = "SELECT * FROM shopper"
STG_CHANNEL_SQL = "SELECT * FROM sales_channel"
STG_PROVINCE_SQL = "SELECT * FROM province"
STG_SALES_ORDER_SQL = _staged_sql("s_sales_order")
STG_SALES_ORDER_ITEM_SQL = _staged_sql("s_sales_order_item")
STG_PAYMENT_SQL = _staged_sql("s_payment")
STG_WEB_SESSION_SQL = _staged_sql("s_web_session")
STG_NPS_RESPONSE_SQL = _staged_sql("s_nps_response")
