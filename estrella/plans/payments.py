"""Payment reports: outcomes per method, clearing time, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrella.functions.values import normalised_label, seconds_between
from estrella.operators.stats import exact_median
from estrella.plans.orders import current_orders, raw
from estrella.sources.tables import ORD

STATUSES = ("approved", "rejected", "pending", "refunded")


def distinct_payments(payment: DataFrame) -> DataFrame:
    """One row per ``payment_id`` (a repeated id is an exact copy)."""
    return payment.drop(ORD).dropDuplicates(["payment_id"])


def payment_approval_by_method_of(payment: DataFrame) -> DataFrame:
    pays = distinct_payments(payment).withColumn("method", normalised_label("method"))
    counts = [F.sum((F.col("status") == F.lit(s)).cast("long")).alias(s) for s in STATUSES]
    agg = pays.groupBy("method").agg(*counts)
    decided = F.col("approved") + F.col("rejected")
    rate = F.when(decided > 0, F.col("approved") / decided)
    return agg.select("method", *STATUSES, rate.alias("approval_rate"))


def payment_approval_by_method(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment outcomes and approval rate per normalised payment method."""
    return payment_approval_by_method_of(raw(spark, raw_dir, "payment"))


PAYMENT_APPROVAL_BY_METHOD_SQL = """
WITH p AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id) = 1)
SELECT lower(trim(method)) AS method,
       count(*) FILTER (WHERE status = 'approved') AS approved,
       count(*) FILTER (WHERE status = 'rejected') AS rejected,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'refunded') AS refunded,
       CASE WHEN count(*) FILTER (WHERE status IN ('approved', 'rejected')) > 0
            THEN count(*) FILTER (WHERE status = 'approved')
                 / count(*) FILTER (WHERE status IN ('approved', 'rejected')) END AS approval_rate
FROM p GROUP BY 1
"""


def payment_latency_by_method_of(payment: DataFrame) -> DataFrame:
    pays = distinct_payments(payment).where((F.col("status") == "approved") & F.col("paid_at").isNotNull())
    pays = pays.select(
        normalised_label("method").alias("method"),
        (seconds_between("created_at", "paid_at") / 60.0).alias("minutes"),
    )
    agg = pays.groupBy("method").agg(
        F.count(F.lit(1)).alias("approved"),
        F.avg((F.col("minutes") > 24 * 60).cast("double")).alias("share_over_24h"),
    )
    med = exact_median(pays, ["method"], "minutes", "median_minutes")
    out = agg.join(med.withColumnRenamed("method", "__m"), F.col("method").eqNullSafe(F.col("__m")), "left")
    return out.select("method", "approved", "median_minutes", "share_over_24h")


def payment_latency_by_method(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How long approved payments take to clear, per payment method."""
    return payment_latency_by_method_of(raw(spark, raw_dir, "payment"))


PAYMENT_LATENCY_BY_METHOD_SQL = """
WITH p AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id) = 1),
a AS (SELECT lower(trim(method)) AS method, epoch_us(paid_at - created_at) / 60000000.0 AS minutes
      FROM p WHERE status = 'approved' AND paid_at IS NOT NULL)
SELECT method, count(*) AS approved, median(minutes) AS median_minutes,
       avg(CASE WHEN minutes > 1440 THEN 1.0 ELSE 0.0 END) AS share_over_24h
FROM a GROUP BY method
"""


def payment_reconciliation_of(orders: DataFrame, payment: DataFrame) -> DataFrame:
    cur = current_orders(orders).select("order_id", "total_amount")
    pays = distinct_payments(payment).where(F.col("order_id").isNotNull())
    net = pays.groupBy("order_id").agg(
        F.sum(F.when(F.col("status") == "approved", F.col("amount")).otherwise(0.0)).alias("approved_sum"),
        F.sum(F.when(F.col("status") == "refunded", F.col("amount")).otherwise(0.0)).alias("refunded_sum"),
        F.max((F.col("status") == "approved").cast("int")).alias("any_approved"),
    )
    joined = cur.join(net.withColumnRenamed("order_id", "__o"), F.col("order_id") == F.col("__o"), "left")
    net_paid = F.coalesce(F.col("approved_sum"), F.lit(0.0)) - F.coalesce(F.col("refunded_sum"), F.lit(0.0))
    joined = joined.select("order_id", "total_amount", net_paid.alias("net_paid"), "any_approved")
    status = (
        F.when(F.coalesce(F.col("any_approved"), F.lit(0)) == 0, F.lit("unpaid"))
        .when(F.col("net_paid") <= 0.005, F.lit("refunded"))
        .when(F.col("net_paid") < F.col("total_amount"), F.lit("underpaid"))
        .otherwise(F.lit("overpaid"))
    )
    return joined.where(F.abs(F.col("net_paid") - F.col("total_amount")) > 0.005).select(
        "order_id", "total_amount", "net_paid", status.alias("status")
    )


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current orders whose net approved payments do not match the total."""
    return payment_reconciliation_of(raw(spark, raw_dir, "sales_order"), raw(spark, raw_dir, "payment"))


PAYMENT_RECONCILIATION_SQL = r"""
WITH o AS (SELECT row_number() OVER () AS _ord, * FROM sales_order),
cur AS (SELECT order_id, total_amount FROM o WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ord DESC) = 1),
p AS (SELECT * FROM payment WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY payment_id) = 1),
n AS (SELECT order_id,
             sum(CASE WHEN status = 'approved' THEN amount ELSE 0 END)
               - sum(CASE WHEN status = 'refunded' THEN amount ELSE 0 END) AS net_paid,
             bool_or(status = 'approved') AS any_approved
      FROM p GROUP BY order_id),
j AS (SELECT cur.order_id, cur.total_amount, coalesce(n.net_paid, 0.0) AS net_paid,
             coalesce(n.any_approved, false) AS any_approved
      FROM cur LEFT JOIN n ON cur.order_id = n.order_id)
SELECT order_id, total_amount, net_paid,
       CASE WHEN NOT any_approved THEN 'unpaid' WHEN net_paid <= 0.005 THEN 'refunded'
            WHEN net_paid < total_amount THEN 'underpaid' ELSE 'overpaid' END AS status
FROM j WHERE abs(net_paid - total_amount) > 0.005
"""
