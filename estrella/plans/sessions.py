"""Web traffic reports: sources and devices, conversion, attribution, activity.

Sessions are de-duplicated by ``session_id`` (a repeated id is an exact
copy).  Sessions and orders meet through time-bucketed range windows per
customer (see :mod:`estrella.operators.timejoin`), never through a join of
all sessions with all orders of a customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrella.functions.values import cents_sum, normalised_label, seconds_between, source_group
from estrella.operators.stats import exact_median
from estrella.operators.timejoin import event_micros, place, spread
from estrella.plans.orders import buying_orders, raw
from estrella.sources.tables import ORD

DAY_US = 86_400 * 1_000_000
WEEK_US = 7 * DAY_US
SHARE = "decimal(28,15)"


def distinct_sessions(web_session: DataFrame) -> DataFrame:
    """One row per ``session_id``."""
    return web_session.drop(ORD).dropDuplicates(["session_id"])


def sessions_by_source_device_of(web_session: DataFrame) -> DataFrame:
    s = distinct_sessions(web_session).select(
        source_group("source").alias("source_group"),
        F.coalesce(normalised_label("device"), F.lit("unknown")).alias("device"),
        "customer_id",
        F.when(
            F.col("ended_at").isNotNull() & (F.col("ended_at") >= F.col("started_at")),
            seconds_between("started_at", "ended_at") / 60.0,
        ).alias("minutes"),
    )
    agg = s.groupBy("source_group", "device").agg(
        F.count(F.lit(1)).alias("sessions"), F.count("customer_id").alias("identified")
    )
    med = exact_median(s, ["source_group", "device"], "minutes", "median_minutes")
    med = med.select(F.col("source_group").alias("__sg"), F.col("device").alias("__dv"), "median_minutes")
    out = agg.join(med, (F.col("source_group") == F.col("__sg")) & (F.col("device") == F.col("__dv")), "left")
    return out.select("source_group", "device", "sessions", "identified", "median_minutes")


def sessions_by_source_device(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sessions by acquisition source and device, identified share, median duration."""
    return sessions_by_source_device_of(raw(spark, raw_dir, "web_session"))


SOURCE_GROUP_SQL = (
    "CASE WHEN source IS NULL THEN 'unknown' "
    "WHEN regexp_matches(source, '^https?://') THEN lower(regexp_extract(source, '^https?://([^/?]*)', 1)) "
    "ELSE source END"
)

SESSIONS_BY_SOURCE_DEVICE_SQL = f"""
WITH s AS (SELECT * FROM web_session QUALIFY row_number() OVER (PARTITION BY session_id) = 1)
SELECT {SOURCE_GROUP_SQL} AS source_group, coalesce(lower(trim(device)), 'unknown') AS device,
       count(*) AS sessions, count(customer_id) AS identified,
       median(CASE WHEN ended_at >= started_at THEN epoch_us(ended_at - started_at) / 60000000.0 END)
         AS median_minutes
FROM s GROUP BY 1, 2
"""


def session_conversion_of(web_session: DataFrame, orders: DataFrame) -> DataFrame:
    sess = distinct_sessions(web_session).where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("started_at").cast("date").alias("session_date"),
        event_micros("started_at").alias("t"), F.lit(1).alias("is_session"),
    )
    ords = buying_orders(orders).select(
        "customer_id", F.lit(None).cast("date").alias("session_date"),
        event_micros("order_at").alias("t"), F.lit(0).alias("is_session"),
    )
    rows = place(sess, "t", DAY_US).unionByName(spread(ords, "t", DAY_US, -1))
    # Backwards in time, the smallest order time so far is the next order.
    w = Window.partitionBy("customer_id", "__bucket").orderBy(F.desc("t")).rangeBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("__next_order", F.min(F.when(F.col("is_session") == 0, F.col("t"))).over(w))
    per = rows.where(F.col("is_session") == 1)
    agg = per.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("identified_sessions"),
        F.count(F.when(F.col("__next_order") - F.col("t") <= DAY_US, True)).alias("converted"),
    )
    return agg.withColumn("conversion_rate", F.col("converted") / F.col("identified_sessions"))


def session_conversion(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily share of identified sessions followed by an order within 24 hours."""
    return session_conversion_of(raw(spark, raw_dir, "web_session"), raw(spark, raw_dir, "sales_order"))


_ORDERS_FOR_SESSIONS_SQL = r"""
o AS (SELECT row_number() OVER () AS _ord, * FROM sales_order),
cur AS (
  SELECT *, CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END AS order_at
  FROM o WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ord DESC) = 1),
b AS (SELECT * FROM cur WHERE customer_id IS NOT NULL AND order_at IS NOT NULL),
s AS (SELECT * FROM web_session QUALIFY row_number() OVER (PARTITION BY session_id) = 1)
"""

SESSION_CONVERSION_SQL = (
    "WITH "
    + _ORDERS_FOR_SESSIONS_SQL
    + """
SELECT CAST(s.started_at AS DATE) AS session_date, count(*) AS identified_sessions,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM b WHERE b.customer_id = s.customer_id
                        AND b.order_at >= s.started_at AND b.order_at <= s.started_at + INTERVAL 24 HOUR))
         AS converted,
       converted / identified_sessions AS conversion_rate
FROM s WHERE s.customer_id IS NOT NULL GROUP BY 1
"""
)


def _order_session_rows(web_session: DataFrame, orders: DataFrame):
    sess = distinct_sessions(web_session).where(F.col("customer_id").isNotNull()).select(
        "customer_id", event_micros("started_at").alias("t"), "session_id",
        source_group("source").alias("source_group"),
    )
    ords = buying_orders(orders).select(
        "customer_id", event_micros("order_at").alias("t"), "order_id", "total_amount"
    )
    return sess, ords


def last_touch_attribution_of(web_session: DataFrame, orders: DataFrame) -> DataFrame:
    sess, ords = _order_session_rows(web_session, orders)
    s_rows = spread(sess, "t", WEEK_US, +1).select(
        "customer_id", "__bucket", "t",
        F.struct(F.col("t").alias("st"), "session_id", "source_group").alias("touch"),
        F.lit(None).cast("long").alias("order_id"), F.lit(None).cast("double").alias("total_amount"),
    )
    o_rows = place(ords, "t", WEEK_US).select(
        "customer_id", "__bucket", "t", F.lit(None).cast(s_rows.schema["touch"].dataType).alias("touch"),
        "order_id", "total_amount",
    )
    w = Window.partitionBy("customer_id", "__bucket").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    rows = s_rows.unionByName(o_rows).withColumn("__last", F.max("touch").over(w))
    per = rows.where(F.col("order_id").isNotNull()).select(
        F.coalesce(
            F.when(F.col("t") - F.col("__last.st") <= WEEK_US, F.col("__last.source_group")), F.lit("none")
        ).alias("source_group"),
        "total_amount",
    )
    return per.groupBy("source_group").agg(
        F.count(F.lit(1)).alias("orders"), cents_sum("total_amount").alias("revenue")
    )


def last_touch_attribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders credited to the source of the customer's last session in the prior 7 days."""
    return last_touch_attribution_of(raw(spark, raw_dir, "web_session"), raw(spark, raw_dir, "sales_order"))


LAST_TOUCH_ATTRIBUTION_SQL = (
    "WITH "
    + _ORDERS_FOR_SESSIONS_SQL
    + f""",
t AS (
  SELECT b.order_id, b.total_amount,
         (SELECT {SOURCE_GROUP_SQL} FROM s WHERE s.customer_id = b.customer_id
            AND s.started_at >= b.order_at - INTERVAL 7 DAY AND s.started_at <= b.order_at
          ORDER BY s.started_at DESC, s.session_id DESC LIMIT 1) AS touch
  FROM b)
SELECT coalesce(touch, 'none') AS source_group, count(*) AS orders,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM t GROUP BY 1
"""
)


def linear_attribution_of(web_session: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order's credit split equally over its fitting sessions.

    Two running sums per customer and time bucket, no session-order pairs.  A
    session counts from its start until seven days later, so the running count
    at an order is its number ``k`` of fitting sessions.  An order's ``1/k`` and
    ``amount/k`` count from seven days before it until its time, so the running
    sums at a session are its credit.  Shares are decimals: what enters a sum
    leaves it without a rest.  Orders with ``k = 0`` are credited to ``none``.
    """
    sess, ords = _order_session_rows(web_session, orders)
    running = Window.partitionBy("customer_id", "__bucket").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)

    def enter_and_leave(start, end, sign_of: list[str]) -> Column:
        """Two events: the values in ``sign_of`` at ``start``, their negatives just after ``end``."""
        return F.explode(F.array(
            F.struct(start.alias("t"), *[F.col(c).alias(c) for c in sign_of]),
            F.struct((end + 1).alias("t"), *[(-F.col(c)).alias(c) for c in sign_of]),
        ))

    s_rows = spread(sess, "t", WEEK_US, +1).withColumn("__k", F.lit(1)).select(
        "customer_id", "__bucket", enter_and_leave(F.col("t"), F.col("t") + WEEK_US, ["__k"]).alias("e"),
        F.lit(None).cast("long").alias("order_id"), F.lit(None).cast("double").alias("total_amount"),
    ).select("customer_id", "__bucket", "e.*", "order_id", "total_amount")
    o_rows = place(ords, "t", WEEK_US).select(
        "customer_id", "__bucket", "t", F.lit(0).alias("__k"), "order_id", "total_amount"
    )
    counted = s_rows.unionByName(o_rows).withColumn("__k", F.sum("__k").over(running))
    orders_k = counted.where(F.col("order_id").isNotNull()).select("customer_id", "t", "total_amount", "__k")

    none = orders_k.where(F.col("__k") == 0).agg(
        F.count(F.lit(1)).cast("double").alias("orders"), F.sum("total_amount").alias("revenue")
    ).select(F.lit("none").alias("source_group"), "orders", "revenue")

    shares = ["__share", "__amount"]
    o2 = spread(orders_k.where(F.col("__k") > 0), "t", WEEK_US, -1).select(
        "customer_id", "__bucket", "t",
        (F.lit(1.0) / F.col("__k")).cast(SHARE).alias("__share"),
        (F.coalesce("total_amount", F.lit(0.0)) / F.col("__k")).cast(SHARE).alias("__amount"),
    ).select(
        "customer_id", "__bucket", enter_and_leave(F.col("t") - WEEK_US, F.col("t"), shares).alias("e"),
        F.lit(None).cast("string").alias("source_group"), F.lit(0).alias("is_session"),
    ).select("customer_id", "__bucket", "e.*", "source_group", "is_session")
    s2 = place(sess, "t", WEEK_US).select(
        "customer_id", "__bucket", "t", *[F.lit(0).cast(SHARE).alias(c) for c in shares], "source_group",
        F.lit(1).alias("is_session"),
    )
    credited = o2.unionByName(s2).select("is_session", "source_group", *[F.sum(c).over(running).alias(c) for c in shares])
    per_source = credited.where(F.col("is_session") == 1).groupBy("source_group").agg(
        F.sum("__share").cast("double").alias("orders"), F.sum("__amount").cast("double").alias("revenue")
    )
    total = per_source.unionByName(none).groupBy("source_group").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    return total.where(F.col("orders") > 0)


def linear_attribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders split equally across the customer's sessions of the prior 7 days."""
    return linear_attribution_of(raw(spark, raw_dir, "web_session"), raw(spark, raw_dir, "sales_order"))


LINEAR_ATTRIBUTION_SQL = (
    "WITH "
    + _ORDERS_FOR_SESSIONS_SQL
    + f""",
p AS (
  SELECT b.order_id, b.total_amount, s.session_id AS sid,
         CASE WHEN s.session_id IS NOT NULL THEN {SOURCE_GROUP_SQL} END AS sg
  FROM b LEFT JOIN s ON s.customer_id = b.customer_id
    AND s.started_at >= b.order_at - INTERVAL 7 DAY AND s.started_at <= b.order_at),
k AS (SELECT order_id, count(sid) AS n FROM p GROUP BY 1),
c AS (
  SELECT CASE WHEN k.n = 0 THEN 'none' ELSE p.sg END AS source_group,
         CASE WHEN k.n = 0 THEN 1.0 ELSE 1.0 / k.n END AS share, p.total_amount
  FROM p JOIN k USING (order_id))
SELECT source_group, sum(share) AS orders, sum(share * total_amount) AS revenue FROM c GROUP BY 1
"""
)


def approx_daily_active_customers_of(web_session: DataFrame) -> DataFrame:
    s = web_session.select(F.col("started_at").cast("date").alias("session_date"), "customer_id")
    return s.groupBy("session_date").agg(
        F.approx_count_distinct("customer_id", 0.01).cast("double").alias("active_customers")
    )


def approx_daily_active_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct identified customers with a session per day (HyperLogLog++)."""
    return approx_daily_active_customers_of(raw(spark, raw_dir, "web_session"))
