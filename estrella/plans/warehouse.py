"""The warehouse layer: six dimensions, the order bridge and six facts.

Dimensions keep the first row per natural id (in raw file order) and number
the ids 1..N by first appearance; the date dimension numbers the observed
order days in date order.  Facts keep every staged row, number their own id
by first appearance, and swap natural ids for dimension keys: directly for
the order, web-session and survey facts, and through the order bridge (the
last version of each order) for payments, order lines and shipments.

All keys of one run come from the same staging data.  In the job
(:func:`build_warehouse`) dimensions are written first and the facts read
their key maps back from the written dimensions, so a fact key always exists
in the dimension that was published with it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrella.functions.columns import existing, first_present_column, rename_columns, select_existing, without_ord
from estrella.functions.values import required_key, strict_timestamp
from estrella.operators.dedupe import keep_first, keep_last
from estrella.operators.joins import left_id_join
from estrella.operators.keys import first_appearance_keys, number_by_order, resolve_key, sorted_sequence_keys
from estrella.plans.facts import ROWS, KeyedLookups
from estrella.plans.staging import STAGING_DRIVERS, STAGING_SQL_CTES, STAGING_TABLES, LazyTables, empty_raw, staging_plans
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
from estrella.sources.tables import ORD, read_table, read_tables


@dataclass(frozen=True)
class DimensionSpec:
    """One entity dimension: ``<entity>_key``, ``<entity>_natural_key``, attributes."""

    name: str
    source: str
    id_col: str
    entity: str
    attributes: tuple[str, ...] | None = None  # None keeps every staged column
    rename: dict = field(default_factory=dict)

    @property
    def key_col(self) -> str:
        return f"{self.entity}_key"

    @property
    def natural_col(self) -> str:
        return f"{self.entity}_natural_key"


DIMENSIONS: tuple[DimensionSpec, ...] = (
    DimensionSpec("dim_customer", "stg_customer", "customer_id", "customer"),
    DimensionSpec(
        "dim_product",
        "stg_product",
        "product_id",
        "product",
        attributes=("product_name", "category_name", "parent_category_name"),
        rename={"name": "product_name"},
    ),
    DimensionSpec("dim_channel", "stg_channel", "channel_id", "channel"),
    DimensionSpec("dim_store", "stg_store", "store_id", "store"),
    DimensionSpec(
        "dim_address",
        "stg_address",
        "address_id",
        "address",
        attributes=("line1", "line2", "city", "province_id", "province_name", "postal_code", "country_code"),
    ),
)
DIMENSION_BY_NAME = {d.name: d for d in DIMENSIONS}

# Candidate order-date columns of the staged orders, first present wins.
DATE_CANDIDATES = ("created_at", "order_date", "ord_created_at", "created")


def build_dimension(df: DataFrame, spec: DimensionSpec, keys: DataFrame | None = None) -> DataFrame:
    """First row per id, keyed 1..N by first appearance, id renamed, key first.

    Without an id column there is nothing to key or de-duplicate: the
    attributes are projected as they are.  A null id raises an error that
    names the table and column.  With ``keys``, the stored key map, ids keep
    their key and each row its ordinal.
    """
    if spec.id_col not in df.columns:
        if spec.attributes is None:
            return without_ord(df)
        originals = {v: k for k, v in spec.rename.items()}
        return select_existing(df, [originals.get(a, a) for a in spec.attributes])
    first = keep_first(df, spec.id_col)
    first = rename_columns(first, spec.rename)
    if spec.attributes is None:
        attrs = [c for c in first.columns if c not in (spec.id_col, ORD)]
    else:
        attrs = existing(first, spec.attributes)
    keyed = number_by_order(first, ORD, spec.key_col) if keys is None else first.join(keys, spec.id_col)
    return keyed.select(
        spec.key_col,
        required_key(spec.id_col, spec.source).alias(spec.natural_col),
        *attrs,
        *([] if keys is None else [ORD]),
    )


def build_date_dimension(orders: DataFrame) -> DataFrame | None:
    """``date_key, date`` over the calendar days with a readable order time.

    Uses the first present of :data:`DATE_CANDIDATES`; ``None`` when no such
    column exists.  Text must be exactly ``yyyy-MM-dd HH:mm:ss``.
    """
    col = first_present_column(orders, DATE_CANDIDATES)
    if col is None:
        return None
    dtype = dict(orders.dtypes)[col]
    if dtype == "string":
        when = strict_timestamp(col)
    else:
        when = F.col(col)
    days = orders.select(when.cast("date").alias("date"))
    return sorted_sequence_keys(days, "date", "date_key")


def key_map(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """``(natural id, key)`` of a dimension."""
    return dim.select(F.col(spec.natural_col).alias(spec.id_col), spec.key_col)


# Dimension whose key each natural id resolves to.
FOREIGN_KEYS = {
    "customer_id": "dim_customer",
    "channel_id": "dim_channel",
    "store_id": "dim_store",
    "product_id": "dim_product",
}


def resolve_keys(df: DataFrame, ids: list[str], key_maps: dict[str, DataFrame]) -> tuple[DataFrame, list[str]]:
    """Append the dimension key of each id whose dimension exists (left joins).

    Ids whose dimension is absent get no key column at all.
    """
    keys = []
    for id_col in ids:
        dim_name = FOREIGN_KEYS[id_col]
        km = key_maps.get(dim_name)
        if km is None or id_col not in df.columns:
            continue
        spec = DIMENSION_BY_NAME[dim_name]
        df = resolve_key(df, id_col, km, spec.id_col, spec.key_col, spec.key_col)
        keys.append(spec.key_col)
    return df, keys


BRIDGE_IDS = ["customer_id", "channel_id", "store_id"]


def build_order_bridge(stg_order: DataFrame, key_maps: dict[str, DataFrame]) -> DataFrame:
    """Per order id, the customer, channel and store keys of its last version."""
    ids = existing(stg_order, BRIDGE_IDS)
    last = keep_last(stg_order.select("order_id", *ids, ORD), "order_id", keep_order=False)
    last = last.where(F.col("order_id").isNotNull())
    out, keys = resolve_keys(last, ids, key_maps)
    return out.select("order_id", *keys)


@dataclass(frozen=True)
class FactSpec:
    """One fact: own key, inherited and direct dimension keys, payload."""

    name: str
    source: str
    id_col: str
    key_col: str
    payload: tuple[str, ...]
    direct: tuple[str, ...] = ()
    via_bridge: bool = False


FACTS: tuple[FactSpec, ...] = (
    FactSpec(
        "fact_sales_order",
        "stg_sales_order",
        "order_id",
        "order_key",
        payload=("total_amount", "ord_created_at", "created_at", "order_date"),
        direct=("customer_id", "channel_id", "store_id"),
    ),
    FactSpec(
        "fact_payments",
        "stg_payment",
        "payment_id",
        "payment_key",
        payload=("amount", "created_at", "method", "status", "paid_at", "transaction_ref"),
        via_bridge=True,
    ),
    FactSpec(
        "fact_sales_order_item",
        "stg_sales_order_item",
        "order_item_id",
        "order_item_key",
        payload=("quantity", "unit_price"),
        direct=("product_id",),
        via_bridge=True,
    ),
    FactSpec(
        "fact_shipments",
        "stg_shipment",
        "shipment_id",
        "shipment_key",
        payload=("shipped_at", "delivered_at"),
        via_bridge=True,
    ),
    FactSpec(
        "fact_web_sessions",
        "stg_web_session",
        "session_id",
        "session_key",
        payload=("started_at", "ended_at", "source", "device"),
        direct=("customer_id",),
    ),
    FactSpec(
        "fact_nps",
        "stg_nps_response",
        "nps_id",
        "nps_key",
        payload=("score", "responded_at"),
        direct=("customer_id", "channel_id"),
    ),
)
FACT_BY_NAME = {f.name: f for f in FACTS}
FACT_DRIVERS = {STAGING_DRIVERS[f.source]: f for f in FACTS}


def build_fact(df: DataFrame, spec: FactSpec, key_maps: dict[str, DataFrame], bridge: DataFrame | None) -> DataFrame:
    """Every staged row once, with its own key and dimension keys.

    Facts are never filtered or de-duplicated.  Natural ids are dropped, and
    a key whose dimension is absent is omitted rather than null-filled.
    """
    payload = existing(df, spec.payload)
    ids = [c for c in spec.direct if c in df.columns]
    need = [spec.id_col] + (["order_id"] if spec.via_bridge and "order_id" in df.columns else []) + ids
    base = df.select(*dict.fromkeys(need), *payload, ORD)
    own = first_appearance_keys(base, spec.id_col, spec.key_col)
    out = left_id_join(base, own.withColumnRenamed(spec.id_col, "__own"), spec.id_col, "__own").drop("__own")
    keys: list[str] = []
    if spec.via_bridge and bridge is not None and "order_id" in base.columns:
        bkeys = [c for c in bridge.columns if c != "order_id"]
        b = bridge.withColumnRenamed("order_id", "__bo")
        out = left_id_join(out, b, "order_id", "__bo").drop("__bo")
        keys += bkeys
    out, direct_keys = resolve_keys(out, ids, key_maps)
    keys += direct_keys
    return out.select(spec.key_col, *keys, *payload)


WAREHOUSE_TABLES = tuple([d.name for d in DIMENSIONS] + ["dim_date"] + [f.name for f in FACTS])


class _KeyMaps:
    """Key maps of the dimensions of one set of staged tables, built on use."""

    def __init__(self, staged):
        self._staged = staged

    def get(self, dim_name: str) -> DataFrame | None:
        """Keys follow first appearance, so the id column alone gives them."""
        spec = DIMENSION_BY_NAME[dim_name]
        src = self._staged.get(spec.source)
        return None if src is None or spec.id_col not in src.columns else first_appearance_keys(src, spec.id_col, spec.key_col)


def warehouse_plans(staged, raw: dict[str, DataFrame] | None = None) -> LazyTables:
    """Warehouse tables (and ``order_bridge``) as lazy plans, built on use.

    With ``raw``, the facts and the bridge are computed from the raw tables
    instead of the wider staged ones.
    """
    if raw:
        session = next(iter(raw.values())).sparkSession
        raw = {t: empty_raw(session, t) for t in FACT_DRIVERS} | raw
    lookups = None if raw is None else KeyedLookups(raw)

    def build(name: str, out: LazyTables) -> DataFrame | None:
        if name in DIMENSION_BY_NAME:
            spec = DIMENSION_BY_NAME[name]
            src = staged.get(spec.source)
            return None if src is None else build_dimension(src, spec)
        if lookups is not None and name == "order_bridge":
            return lookups.bridge().drop(ROWS)
        if lookups is not None and name in FACT_BY_NAME:
            spec, table = FACT_BY_NAME[name], STAGING_DRIVERS[FACT_BY_NAME[name].source]
            return lookups.fact(raw[table], table, spec.key_col, spec.payload).drop(ORD)
        maps = _KeyMaps(staged)
        orders = staged.get("stg_sales_order")
        if name == "dim_date":
            return None if orders is None else build_date_dimension(orders)
        if name == "order_bridge":
            return None if orders is None else build_order_bridge(orders, maps)
        spec = FACT_BY_NAME[name]
        src = staged.get(spec.source)
        if src is None:
            return None
        return build_fact(src, spec, maps, out.get("order_bridge") if spec.via_bridge else None)

    return LazyTables(build)


def warehouse_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One warehouse table computed from the raw tables in ``raw_dir``."""
    raw = read_tables(spark, raw_dir)
    return warehouse_plans(staging_plans(raw, spark), raw)[name]


def build_warehouse(
    spark: SparkSession, staging_dir: str, warehouse_dir: str, current: dict[str, int] | None = None
) -> DataFrame:
    """Read the staging layer back by name and write dimensions, then facts.

    ``current`` maps the staging tables written by the staging run this
    warehouse belongs to onto their row counts; other stored staging tables
    (kept from earlier runs) are treated as absent, so every table comes
    from the same input.  Without it every stored staging table is used.

    Dimensions (and the date dimension) are written concurrently; key maps
    come from the dimensions as written in this run; the order bridge is
    built once from them and checkpointed (to the shared checkpoint folder);
    then the facts are written concurrently, all sharing the same bridge.
    A table whose staging input is absent or empty is skipped and its
    earlier output kept; the ordinal column never reaches an output.

    Returns the audit ``(table_name, status, row_count)``.
    """
    base = warehouse_dir.rstrip("/")
    names = [n for n in STAGING_TABLES if current is None or n in current]
    staged = {n: read_layer_table(spark, staging_dir, n) for n in names}
    staged = {n: df for n, df in staged.items() if df is not None}
    if current is None:
        checks = run_concurrently([lambda df=df: is_empty(df) for df in staged.values()])
        empty = dict(zip(staged, checks))
    else:
        empty = {n: not current.get(n) for n in staged}
    usable = {n: df for n, df in staged.items() if not empty[n]}
    audit: dict[str, AuditRow] = {}

    def write(name: str, plan: DataFrame | None) -> AuditRow:
        if plan is None:
            return AuditRow(name, SKIPPED, None)
        return AuditRow(name, WRITTEN, write_table(plan, f"{base}/{name}"))

    dims = [(spec.name, build_dimension(usable[spec.source], spec) if spec.source in usable else None)
            for spec in DIMENSIONS]
    orders = usable.get("stg_sales_order")
    dims.append(("dim_date", build_date_dimension(orders) if orders is not None else None))
    for row in run_concurrently([lambda n=n, p=p: write(n, p) for n, p in dims]):
        audit[row.table_name] = row

    maps: dict[str, DataFrame] = {}
    for spec in DIMENSIONS:
        if audit[spec.name].status == WRITTEN and spec.id_col in usable[spec.source].columns:
            maps[spec.name] = key_map(read_layer_table(spark, base, spec.name), spec)
    bridge = build_order_bridge(orders, maps).checkpoint() if orders is not None else None

    facts = [(spec.name, build_fact(usable[spec.source], spec, maps, bridge) if spec.source in usable else None)
             for spec in FACTS]
    for row in run_concurrently([lambda n=n, p=p: write(n, p) for n, p in facts]):
        audit[row.table_name] = row
    return audit_frame(spark, [audit[n] for n in WAREHOUSE_TABLES])


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer dimension keyed by first appearance."""
    return warehouse_table(spark, raw_dir, "dim_customer")


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product dimension with category and parent category names."""
    return warehouse_table(spark, raw_dir, "dim_product")


def dim_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales channel dimension keyed by first appearance."""
    return warehouse_table(spark, raw_dir, "dim_channel")


def dim_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store dimension with its flattened address."""
    return warehouse_table(spark, raw_dir, "dim_store")


def dim_address(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Address dimension with province name."""
    return warehouse_table(spark, raw_dir, "dim_address")


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calendar days on which orders were placed, keyed in date order."""
    orders = read_table(spark, raw_dir, "sales_order", ordered=False)
    days = None if orders is None else build_date_dimension(orders)
    return spark.createDataFrame([], "date_key BIGINT, date DATE") if days is None else days


def order_bridge(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order, the keys its child facts inherit."""
    return warehouse_table(spark, raw_dir, "order_bridge")


def fact_sales_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order fact with customer, channel and store keys."""
    return warehouse_table(spark, raw_dir, "fact_sales_order")


def fact_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment fact with keys inherited from the order."""
    return warehouse_table(spark, raw_dir, "fact_payments")


def fact_sales_order_item(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order line fact with inherited order keys and the product key."""
    return warehouse_table(spark, raw_dir, "fact_sales_order_item")


def fact_shipments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shipment fact with keys inherited from the order (empty without shipments)."""
    return warehouse_table(spark, raw_dir, "fact_shipments")


def fact_web_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Web session fact with the customer key."""
    return warehouse_table(spark, raw_dir, "fact_web_sessions")


def fact_nps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Survey response fact with customer and channel keys."""
    return warehouse_table(spark, raw_dir, "fact_nps")


# Reference SQL (DuckDB) stating what each warehouse table holds, on top of
# the staging statements.
def _first_keys(src: str, id_col: str) -> str:
    return (
        f"SELECT {id_col} AS nk, row_number() OVER (ORDER BY m) AS k FROM "
        f"(SELECT {id_col}, min(_ord) AS m FROM {src} WHERE {id_col} IS NOT NULL GROUP BY {id_col})"
    )


WAREHOUSE_SQL_CTES = (
    STAGING_SQL_CTES
    + f""",
k_customer AS ({_first_keys("r_shopper", "customer_id")}),
k_channel AS ({_first_keys("r_sales_channel", "channel_id")}),
k_store AS ({_first_keys("s_store", "store_id")}),
k_product AS ({_first_keys("s_product", "product_id")}),
bridge AS (
  SELECT l.order_id, kc.k AS customer_key, kch.k AS channel_key, ks.k AS store_key
  FROM (SELECT order_id, customer_id, channel_id, store_id FROM r_sales_order
        WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ord DESC) = 1) l
  LEFT JOIN k_customer kc ON l.customer_id = kc.nk
  LEFT JOIN k_channel kch ON l.channel_id = kch.nk
  LEFT JOIN k_store ks ON l.store_id = ks.nk)
"""
)


def _dim_sql(src: str, id_col: str, entity: str, cols: str) -> str:
    return WAREHOUSE_SQL_CTES + (
        f", f AS (SELECT * FROM {src} QUALIFY row_number() OVER (PARTITION BY {id_col} ORDER BY _ord) = 1)\n"
        f"SELECT row_number() OVER (ORDER BY _ord) AS {entity}_key, {id_col} AS {entity}_natural_key, {cols} FROM f"
    )


DIM_CUSTOMER_SQL = _dim_sql("r_shopper", "customer_id", "customer", "first_name, last_name, email, phone, segment, created_at")
DIM_PRODUCT_SQL = _dim_sql(
    "s_product", "product_id", "product", "name AS product_name, category_name, parent_category_name"
)
DIM_CHANNEL_SQL = _dim_sql("r_sales_channel", "channel_id", "channel", "code, name")
DIM_STORE_SQL = _dim_sql("s_store", "store_id", "store", "* EXCLUDE (_ord, store_id)")
DIM_ADDRESS_SQL = _dim_sql(
    "s_address",
    "address_id",
    "address",
    "line1, line2, city, province_id, province_name, postal_code, country_code",
)
DIM_DATE_SQL = r"""
WITH d AS (
  SELECT DISTINCT CAST(CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                            THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END AS DATE) AS date
  FROM sales_order)
SELECT row_number() OVER (ORDER BY date) AS date_key, date FROM d WHERE date IS NOT NULL
"""
ORDER_BRIDGE_SQL = WAREHOUSE_SQL_CTES + "SELECT * FROM bridge"


def _fact_sql(src: str, id_col: str, key_col: str, keys: str, joins: str, payload: str) -> str:
    return WAREHOUSE_SQL_CTES + (
        f", own AS ({_first_keys(src, id_col)})\n"
        f"SELECT own.k AS {key_col}, {keys}, {payload}\n"
        f"FROM {src} f LEFT JOIN own ON f.{id_col} = own.nk {joins}"
    )


_BRIDGE_KEYS = "b.customer_key, b.channel_key, b.store_key"
_BRIDGE_JOIN = "LEFT JOIN bridge b ON f.order_id = b.order_id"

FACT_SALES_ORDER_SQL = _fact_sql(
    "s_sales_order",
    "order_id",
    "order_key",
    "kc.k AS customer_key, kch.k AS channel_key, ks.k AS store_key",
    "LEFT JOIN k_customer kc ON f.customer_id = kc.nk LEFT JOIN k_channel kch ON f.channel_id = kch.nk "
    "LEFT JOIN k_store ks ON f.store_id = ks.nk",
    "f.total_amount, f.created_at",
)
FACT_PAYMENTS_SQL = _fact_sql(
    "s_payment",
    "payment_id",
    "payment_key",
    _BRIDGE_KEYS,
    _BRIDGE_JOIN,
    "f.amount, f.created_at, f.method, f.status, f.paid_at, f.transaction_ref",
)
FACT_SALES_ORDER_ITEM_SQL = _fact_sql(
    "s_sales_order_item",
    "order_item_id",
    "order_item_key",
    _BRIDGE_KEYS + ", kp.k AS product_key",
    _BRIDGE_JOIN + " LEFT JOIN k_product kp ON f.product_id = kp.nk",
    "f.quantity, f.unit_price",
)
FACT_WEB_SESSIONS_SQL = _fact_sql(
    "s_web_session",
    "session_id",
    "session_key",
    "kc.k AS customer_key",
    "LEFT JOIN k_customer kc ON f.customer_id = kc.nk",
    "f.started_at, f.ended_at, f.source, f.device",
)
FACT_NPS_SQL = _fact_sql(
    "s_nps_response",
    "nps_id",
    "nps_key",
    "kc.k AS customer_key, kch.k AS channel_key",
    "LEFT JOIN k_customer kc ON f.customer_id = kc.nk LEFT JOIN k_channel kch ON f.channel_id = kch.nk",
    "f.score, f.responded_at",
)
