"""Reports over orders: sales by channel, day, month, province and store,
customer value, cohorts, households, and order data quality.

Most reports count *current orders*: each order id once, with the values of
its last row in file order, so re-sent copies count once and amended orders
take their last version.  Order time is ``created_at`` when it is exactly
``yyyy-MM-dd HH:mm:ss`` naming a real calendar time; anything else is
missing.  Money is summed as ``decimal(18,2)``, exact to the cent.

Every report is a handful of grouped aggregates and joins: current orders
come from one grouped ``max`` (combined map-side), lookups such as channels,
provinces and stores are small and broadcast from their statistics, and the
grouping keys of the outputs are low-cardinality.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrella.functions.values import cents_sum, month_start, strict_timestamp
from estrella.operators.dedupe import keep_first, keep_last, last_values
from estrella.operators.graph import connected_components
from estrella.session import fresh_dir
from estrella.sources.layers import read_layer_table, write_table
from estrella.sources.tables import ORD, MissingTableError, read_table

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "channel_id",
    "store_id",
    "billing_address_id",
    "shipping_address_id",
    "total_amount",
    "created_at",
]


def raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """A raw table with its file order; a missing table is an error naming it."""
    df = read_table(spark, raw_dir, name)
    if df is None:
        raise MissingTableError(f"table '{name}' is missing in {raw_dir}")
    return df


def current_orders(orders: DataFrame) -> DataFrame:
    """Last row per order id in file order, plus ``order_at`` (strict order
    time, null when missing or unreadable)."""
    cur = last_values(orders.where(F.col("order_id").isNotNull()), "order_id")
    return cur.withColumn("order_at", strict_timestamp("created_at"))


def first_names(table: DataFrame, id_col: str, name_col: str, alias: str) -> DataFrame:
    """``(id, alias)``: the name of the first row per id in file order."""
    first = keep_first(table.select(id_col, name_col, ORD), id_col, keep_order=False)
    return first.select(id_col, F.col(name_col).alias(alias))


def address_provinces(address: DataFrame) -> DataFrame:
    """``(address_id, province_id)`` of the first row per address id."""
    return keep_first(address.select("address_id", "province_id", ORD), "address_id", keep_order=False)


def _lookup(df: DataFrame, lookup: DataFrame, left_on: str, right_on: str, cols: dict[str, str]) -> DataFrame:
    """Left join picking ``cols`` (old -> new) of ``lookup`` on ids."""
    r = lookup.select(F.col(right_on).alias("__rk"), *[F.col(k).alias(v) for k, v in cols.items()])
    return df.join(r, F.col(left_on) == F.col("__rk"), "left").drop("__rk")


# Reference SQL shared by the order reports (DuckDB, views named as tables).
ORDERS_SQL_CTES = r"""
WITH o AS (SELECT row_number() OVER () AS _ord, * FROM sales_order),
cur AS (
  SELECT *, CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END AS order_at
  FROM o WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ord DESC) = 1),
ch AS (
  SELECT channel_id, name AS channel_name FROM (SELECT row_number() OVER () AS _ord, * FROM sales_channel)
  QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY _ord) = 1),
ap AS (
  SELECT address_id, province_id FROM (SELECT row_number() OVER () AS _ord, * FROM address)
  QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY _ord) = 1)
"""


# --------------------------------------------------------------------- sales


def channel_sales_of(orders: DataFrame, channels: DataFrame) -> DataFrame:
    cur = current_orders(orders)
    agg = cur.groupBy("channel_id").agg(F.count(F.lit(1)).alias("orders"), cents_sum("total_amount").alias("revenue"))
    named = _lookup(agg, first_names(channels, "channel_id", "name", "channel_name"), "channel_id", "channel_id",
                    {"channel_name": "channel_name"})
    return named.select("channel_id", "channel_name", "orders", "revenue")


def channel_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What each sales channel sold: current orders and revenue per channel
    id (null included), named by the channel's first row."""
    return channel_sales_of(raw(spark, raw_dir, "sales_order"), raw(spark, raw_dir, "sales_channel"))


CHANNEL_SALES_SQL = ORDERS_SQL_CTES + """
SELECT cur.channel_id, ch.channel_name, count(*) AS orders,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM cur LEFT JOIN ch ON cur.channel_id = ch.channel_id
GROUP BY cur.channel_id, ch.channel_name
"""


def daily_sales_of(orders: DataFrame) -> DataFrame:
    cur = current_orders(orders).where(F.col("order_at").isNotNull())
    return (
        cur.groupBy(F.col("order_at").cast("date").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            cents_sum("total_amount").alias("revenue"),
            F.countDistinct("customer_id").alias("customers"),
        )
    )


def daily_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily current orders, revenue and distinct buying customers."""
    return daily_sales_of(raw(spark, raw_dir, "sales_order"))


DAILY_SALES_SQL = ORDERS_SQL_CTES + """
SELECT CAST(order_at AS DATE) AS order_date, count(*) AS orders,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM cur WHERE order_at IS NOT NULL GROUP BY 1
"""


def monthly_channel_revenue_of(orders: DataFrame) -> DataFrame:
    cur = current_orders(orders).where(F.col("order_at").isNotNull())
    agg = cur.groupBy(month_start("order_at").alias("month_start"), "channel_id").agg(
        F.count(F.lit(1)).alias("orders"), cents_sum("total_amount").alias("revenue")
    )
    return agg.withColumn("avg_order_value", (F.col("revenue").cast("double") / F.col("orders")))


def monthly_channel_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly orders, revenue and average order value per channel."""
    return monthly_channel_revenue_of(raw(spark, raw_dir, "sales_order"))


MONTHLY_CHANNEL_REVENUE_SQL = ORDERS_SQL_CTES + """
SELECT CAST(date_trunc('month', order_at) AS DATE) AS month_start, channel_id, count(*) AS orders,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_order_value
FROM cur WHERE order_at IS NOT NULL GROUP BY 1, 2
"""


def province_sales_of(orders: DataFrame, address: DataFrame, province: DataFrame) -> DataFrame:
    cur = current_orders(orders)
    with_prov = _lookup(cur, address_provinces(address), "billing_address_id", "address_id",
                        {"province_id": "province_id"})
    agg = with_prov.groupBy("province_id").agg(
        F.count(F.lit(1)).alias("orders"), cents_sum("total_amount").alias("revenue")
    )
    names = first_names(province, "province_id", "name", "province_name")
    out = _lookup(agg, names, "province_id", "province_id", {"province_name": "province_name"})
    return out.select("province_id", "province_name", "orders", "revenue")


def province_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current orders and revenue by the province of the billing address."""
    return province_sales_of(
        raw(spark, raw_dir, "sales_order"), raw(spark, raw_dir, "address"), raw(spark, raw_dir, "province")
    )


PROVINCE_SALES_SQL = ORDERS_SQL_CTES + """
, pv AS (SELECT province_id, name FROM (SELECT row_number() OVER () AS _ord, * FROM province)
         QUALIFY row_number() OVER (PARTITION BY province_id ORDER BY _ord) = 1)
SELECT ap.province_id, pv.name AS province_name, count(*) AS orders,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM cur LEFT JOIN ap ON cur.billing_address_id = ap.address_id
LEFT JOIN pv ON ap.province_id = pv.province_id
GROUP BY ap.province_id, pv.name
"""


def cross_province_shipping_of(orders: DataFrame, address: DataFrame) -> DataFrame:
    cur = current_orders(orders).where(
        F.col("billing_address_id").isNotNull() & F.col("shipping_address_id").isNotNull()
    )
    provs = address_provinces(address)
    both = _lookup(cur, provs, "billing_address_id", "address_id", {"province_id": "billing_province_id"})
    both = _lookup(both, provs, "shipping_address_id", "address_id", {"province_id": "shipping_province_id"})
    agg = both.groupBy("billing_province_id", "shipping_province_id").agg(
        F.count(F.lit(1)).alias("orders"), cents_sum("total_amount").alias("revenue")
    )
    same = F.coalesce(F.col("billing_province_id") == F.col("shipping_province_id"), F.lit(False))
    return agg.withColumn("same_province", same)


def cross_province_shipping(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current orders and revenue per (billing, shipping) province pair."""
    return cross_province_shipping_of(raw(spark, raw_dir, "sales_order"), raw(spark, raw_dir, "address"))


CROSS_PROVINCE_SHIPPING_SQL = ORDERS_SQL_CTES + """
SELECT b.province_id AS billing_province_id, s.province_id AS shipping_province_id, count(*) AS orders,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       coalesce(b.province_id = s.province_id, false) AS same_province
FROM cur LEFT JOIN ap b ON cur.billing_address_id = b.address_id
LEFT JOIN ap s ON cur.shipping_address_id = s.address_id
WHERE billing_address_id IS NOT NULL AND shipping_address_id IS NOT NULL
GROUP BY 1, 2
"""


def store_rank_by_province_of(orders: DataFrame, store: DataFrame, address: DataFrame) -> DataFrame:
    cur = current_orders(orders)
    stores = store.select("store_id", F.col("name").alias("store_name"), "address_id").dropDuplicates(["store_id"])
    sold = cur.join(stores.select(F.col("store_id").alias("__sid")), F.col("store_id") == F.col("__sid"), "left_semi")
    agg = sold.groupBy("store_id").agg(F.count(F.lit(1)).alias("orders"), cents_sum("total_amount").alias("revenue"))
    agg = _lookup(agg, stores, "store_id", "store_id", {"store_name": "store_name", "address_id": "address_id"})
    agg = _lookup(agg, address_provinces(address), "address_id", "address_id", {"province_id": "province_id"})
    w = Window.partitionBy("province_id").orderBy(F.col("revenue").desc(), F.col("store_id").asc())
    return agg.select(
        "province_id", "store_id", "store_name", "orders", "revenue",
        F.row_number().over(w).cast("int").alias("rank_in_province"),
    )


def store_rank_by_province(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores ranked by current-order revenue within their address province."""
    return store_rank_by_province_of(
        raw(spark, raw_dir, "sales_order"), raw(spark, raw_dir, "retail_store"), raw(spark, raw_dir, "address")
    )


STORE_RANK_BY_PROVINCE_SQL = ORDERS_SQL_CTES + """
, agg AS (
  SELECT s.store_id, s.name AS store_name, s.address_id, count(*) AS orders,
         CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
  FROM cur JOIN retail_store s ON cur.store_id = s.store_id
  GROUP BY ALL)
SELECT ap.province_id, agg.store_id, store_name, orders, revenue,
       CAST(row_number() OVER (PARTITION BY ap.province_id ORDER BY revenue DESC, agg.store_id) AS INTEGER)
         AS rank_in_province
FROM agg LEFT JOIN ap ON agg.address_id = ap.address_id
"""


# ----------------------------------------------------------------- customers

DEFAULT_AS_OF = dt.date(2025, 7, 1)


def buying_orders(orders: DataFrame) -> DataFrame:
    """Current orders with a customer and a readable order time."""
    return current_orders(orders).where(F.col("customer_id").isNotNull() & F.col("order_at").isNotNull())


def customer_rfm_of(orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    agg = buying_orders(orders).groupBy("customer_id").agg(
        F.min("order_at").alias("first_order_at"),
        F.max("order_at").alias("last_order_at"),
        F.count(F.lit(1)).alias("orders"),
        cents_sum("total_amount").alias("revenue"),
    )
    recency = F.datediff(F.lit(as_of), F.col("last_order_at").cast("date")).cast("int")
    return agg.withColumn("recency_days", recency)


def customer_rfm(spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per buying customer."""
    return customer_rfm_of(raw(spark, raw_dir, "sales_order"), as_of)


CUSTOMER_RFM_SQL = ORDERS_SQL_CTES + """
SELECT customer_id, min(order_at) AS first_order_at, max(order_at) AS last_order_at, count(*) AS orders,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       CAST(date_diff('day', CAST(max(order_at) AS DATE), DATE '2025-07-01') AS INTEGER) AS recency_days
FROM cur WHERE customer_id IS NOT NULL AND order_at IS NOT NULL GROUP BY customer_id
"""


def cohort_retention_of(orders: DataFrame) -> DataFrame:
    months = buying_orders(orders).select("customer_id", month_start("order_at").alias("month")).distinct()
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = months.join(cohorts, "customer_id").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "customer_id",
    )
    counts = active.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = counts.join(sizes, "cohort_month")
    return out.select(
        "cohort_month", "months_since", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly retention of buying customers by month of first order."""
    return cohort_retention_of(raw(spark, raw_dir, "sales_order"))


COHORT_RETENTION_SQL = ORDERS_SQL_CTES + """
, m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_at) AS DATE) AS month
        FROM cur WHERE customer_id IS NOT NULL AND order_at IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active, count(*) / s.cohort_size AS retention
FROM m JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY c.cohort_month, months_since, s.cohort_size
"""


def first_order_channel_mix_of(orders: DataFrame) -> DataFrame:
    per = buying_orders(orders).groupBy("customer_id").agg(
        F.min(F.struct("order_at", "order_id", "channel_id")).alias("first"),
        F.count(F.lit(1)).alias("n"),
    )
    agg = per.groupBy(F.col("first.channel_id").alias("channel_id")).agg(
        F.count(F.lit(1)).alias("new_customers"),
        F.sum((F.col("n") >= 2).cast("long")).alias("repeat_customers"),
    )
    return agg.withColumn("repeat_rate", F.col("repeat_customers") / F.col("new_customers"))


def first_order_channel_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Channel of each customer's first order and how often they buy again."""
    return first_order_channel_mix_of(raw(spark, raw_dir, "sales_order"))


FIRST_ORDER_CHANNEL_MIX_SQL = ORDERS_SQL_CTES + """
, b AS (SELECT * FROM cur WHERE customer_id IS NOT NULL AND order_at IS NOT NULL),
n AS (SELECT customer_id, count(*) AS n FROM b GROUP BY customer_id),
per AS (SELECT b.customer_id, b.channel_id, n.n FROM b JOIN n USING (customer_id)
        QUALIFY row_number() OVER (PARTITION BY b.customer_id ORDER BY b.order_at, b.order_id) = 1)
SELECT channel_id, count(*) AS new_customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM per GROUP BY channel_id
"""

# Value segments, from the R, F and M scores (1 = worst quintile, 5 = best).
# The first rule that holds names the segment; otherwise ``regular``.
SEGMENT_RULES = [
    ("champions", "r_score >= 4 AND f_score >= 4 AND m_score >= 4"),
    ("loyal", "f_score >= 4"),
    ("big_spenders", "m_score >= 4"),
    ("new", "r_score >= 4 AND orders = 1"),
    ("at_risk", "r_score <= 2 AND f_score >= 3"),
    ("lost", "r_score <= 2"),
]


def customer_value_segments_of(orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """RFM quintile scores and a value segment per buying customer.

    Quintile edges come from one approximate-percentile aggregate (a few
    numbers, brought to the driver as literals), so scoring is a plain
    projection with no global sort.
    """
    rfm = customer_rfm_of(orders, as_of).select(
        "customer_id", "recency_days", "orders", F.col("revenue").cast("double").alias("revenue")
    )
    probes = [0.2, 0.4, 0.6, 0.8]
    edges = rfm.agg(
        F.percentile_approx("recency_days", probes, 10000).alias("r"),
        F.percentile_approx("orders", probes, 10000).alias("f"),
        F.percentile_approx("revenue", probes, 10000).alias("m"),
    ).first()
    if edges is None or edges["r"] is None:
        edges = {"r": [0] * 4, "f": [0] * 4, "m": [0] * 4}

    def score(col: str, cuts, higher_is_better: bool):
        s = F.lit(1)
        for cut in cuts:
            s = s + (F.col(col) > F.lit(cut)).cast("int")
        return s if higher_is_better else F.lit(6) - s

    scored = rfm.select(
        "*",
        score("recency_days", edges["r"], False).alias("r_score"),
        score("orders", edges["f"], True).alias("f_score"),
        score("revenue", edges["m"], True).alias("m_score"),
    )
    seg = F.lit("regular")
    for name, rule in reversed(SEGMENT_RULES):
        seg = F.when(F.expr(rule), F.lit(name)).otherwise(seg)
    return scored.withColumn("segment", seg)


def customer_value_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Buying customers grouped into value segments by recency, frequency and spend."""
    return customer_value_segments_of(raw(spark, raw_dir, "sales_order"))


def household_clusters_of(orders: DataFrame) -> DataFrame:
    links = orders.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.explode(F.array("billing_address_id", "shipping_address_id")).alias("address_id")
    )
    links = links.where(F.col("address_id").isNotNull())
    comp = connected_components(links, "customer_id", "address_id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("household_size"))
    return comp.join(sizes, "component").select(
        "customer_id", F.col("component").alias("household_id"), "household_size"
    )


def household_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers grouped into households that share billing or shipping addresses."""
    return household_clusters_of(raw(spark, raw_dir, "sales_order"))


# ------------------------------------------------------------ approximations


def approx_order_value_quantiles_of(orders: DataFrame) -> DataFrame:
    cur = current_orders(orders)
    agg = cur.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(F.col("total_amount"), [0.5, 0.9, 0.99], 10000).alias("q"),
    )
    return agg.select(
        "channel_id", "orders",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_order_value_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of current order value per channel."""
    return approx_order_value_quantiles_of(raw(spark, raw_dir, "sales_order"))


# -------------------------------------------------------------- data quality


def order_date_verdicts(orders: DataFrame) -> DataFrame:
    """Every order row with ``order_at`` and ``reason`` (null when accepted)."""
    c = F.col("created_at")
    parsed = strict_timestamp(c)
    reason = (
        F.when(c.isNull() | c.rlike(r"^\s*$"), F.lit("missing"))
        .when(parsed.isNull(), F.lit("unparseable"))
    )
    return orders.select(*[x for x in orders.columns], parsed.alias("order_at"), reason.alias("reason"))


def quarantine_order_dates(spark: SparkSession, raw_dir: str, out_dir: str) -> tuple[int, int]:
    """Write accepted orders (with their parsed ``order_at``) to
    ``<out>/sales_order_clean`` and rejected ones (with ``reason``) to
    ``<out>/sales_order_quarantine``; returns the two row counts, which add
    up to the input rows."""
    checked = order_date_verdicts(raw(spark, raw_dir, "sales_order")).drop(ORD)
    base = out_dir.rstrip("/")
    ok = write_table(checked.where(F.col("reason").isNull()).drop("reason"), f"{base}/sales_order_clean")
    bad = write_table(checked.where(F.col("reason").isNotNull()).drop("order_at"), f"{base}/sales_order_quarantine")
    return ok, bad


def quarantine_bad_order_dates(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split orders into clean and quarantined tables; return the quarantined
    rows with their reason."""
    out = out_dir or fresh_dir(spark, "quarantine")
    quarantine_order_dates(spark, raw_dir, out)
    return read_layer_table(spark, out, "sales_order_quarantine").select(*ORDER_COLUMNS, "reason")


QUARANTINE_BAD_ORDER_DATES_SQL = r"""
SELECT *, CASE WHEN created_at IS NULL OR regexp_full_match(created_at, '\s*') THEN 'missing'
               ELSE 'unparseable' END AS reason
FROM sales_order
WHERE created_at IS NULL OR NOT regexp_full_match(created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
   OR try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NULL
"""


def version_changes(df: DataFrame, key: str, first_last: list[str]) -> DataFrame:
    """Ids of ``df`` whose rows are not all identical (null equals null):
    ``versions`` (distinct rows), first and last values of ``first_last`` in
    file order, and ``changed_columns`` (names that differ, ascending).

    Only ids with several rows can differ.  They are found first, by a count, so
    that the wide comparison holds few rows in memory."""
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select(key)
    df = df.join(repeated, key, "left_semi").select(*df.columns)
    cols = [c for c in df.columns if c != ORD]
    others = sorted(c for c in cols if c != key)
    distinct_rows = df.select(*cols).distinct()
    stats = distinct_rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        *[
            (F.countDistinct(c) + F.max(F.col(c).isNull().cast("int"))).alias(f"__d_{c}")
            for c in others
        ],
    ).where(F.col("versions") > 1)
    changed = F.filter(
        F.array(*[F.when(F.col(f"__d_{c}") > 1, F.lit(c)) for c in others]), lambda x: x.isNotNull()
    )
    stats = stats.select(key, "versions", changed.alias("changed_columns"))
    firsts = keep_first(df.select(key, *first_last, ORD), key, keep_order=False)
    lasts = keep_last(df.select(key, *first_last, ORD), key, keep_order=False)
    out = stats.join(firsts.select(key, *[F.col(c).alias(f"first_{c}") for c in first_last]), key)
    out = out.join(lasts.select(key, *[F.col(c).alias(f"last_{c}") for c in first_last]), key)
    return out


def order_amendments_of(orders: DataFrame) -> DataFrame:
    out = version_changes(orders, "order_id", ["channel_id", "store_id"])
    return out.select(
        "order_id", "versions", "first_channel_id", "last_channel_id", "first_store_id", "last_store_id",
        "changed_columns",
    )


def order_amendments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders re-sent with changed values, first and last channel and store."""
    return order_amendments_of(raw(spark, raw_dir, "sales_order"))


def customer_change_log_of(shopper: DataFrame) -> DataFrame:
    out = version_changes(shopper, "customer_id", ["email", "segment"])
    return out.select(
        "customer_id", "versions", "first_email", "last_email", "first_segment", "last_segment", "changed_columns"
    )


def customer_change_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers exported more than once with changed values."""
    return customer_change_log_of(raw(spark, raw_dir, "shopper"))
