"""Delivery reports: travel times by province and the life of every order.

A repeated ``shipment_id`` is an exact copy and counts once.  Times are taken
as delivered: missing or impossible ones are left out of measures, never
corrected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrella.functions.values import seconds_between
from estrella.operators.dedupe import last_values
from estrella.operators.joins import left_id_join
from estrella.operators.stats import exact_median
from estrella.plans.orders import ORDERS_SQL_CTES, address_provinces, current_orders, first_names, raw
from estrella.plans.payments import distinct_payments
from estrella.sources.tables import ORD

SLOW_HOURS = 120


def distinct_shipments(shipment: DataFrame) -> DataFrame:
    """One row per ``shipment_id``, with the place of its first copy."""
    return shipment.dropDuplicates(["shipment_id"])


def delivery_time_by_province_of(
    shipment: DataFrame, orders: DataFrame, address: DataFrame, province: DataFrame
) -> DataFrame:
    """Per province of the shipping address: parcels, those not delivered,
    and the median and slow share of plausible travel times."""
    to = last_values(orders.select("order_id", "shipping_address_id", ORD).where("order_id is not null"), "order_id")
    to = to.select(F.col("order_id").alias("__order"), "shipping_address_id")
    provinces = address_provinces(address).withColumnRenamed("address_id", "__address")
    hours = seconds_between("shipped_at", "delivered_at") / 3600.0
    parcels = left_id_join(distinct_shipments(shipment), to, "order_id", "__order")
    parcels = left_id_join(parcels, provinces, "shipping_address_id", "__address").select(
        "province_id", F.col("delivered_at").isNull().cast("long").alias("open"), F.when(hours >= 0, hours).alias("hours")
    )
    counts = parcels.groupBy("province_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("open").alias("undelivered"),
        F.avg((F.col("hours") > SLOW_HOURS).cast("double")).alias("share_over_5_days"),
    )
    medians = exact_median(parcels, ["province_id"], "hours", "median_hours").withColumnRenamed("province_id", "__p")
    names = first_names(province, "province_id", "name", "province_name").withColumnRenamed("province_id", "__n")
    out = counts.join(medians, F.col("province_id").eqNullSafe(F.col("__p")), "left")
    return out.join(names, F.col("province_id") == F.col("__n"), "left").select(
        "province_id", "province_name", "shipments", "undelivered", "median_hours", "share_over_5_days"
    )


def delivery_time_by_province(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How long parcels travel to each province, and how many never arrived."""
    return delivery_time_by_province_of(
        *[raw(spark, raw_dir, name) for name in ("shipment", "sales_order", "address", "province")]
    )


DELIVERY_TIME_BY_PROVINCE_SQL = ORDERS_SQL_CTES + """,
s AS (SELECT * FROM shipment QUALIFY row_number() OVER (PARTITION BY shipment_id) = 1),
t AS (SELECT ap.province_id, delivered_at, epoch_us(delivered_at - shipped_at) / 3600000000.0 AS hours
      FROM s LEFT JOIN cur ON s.order_id = cur.order_id LEFT JOIN ap ON cur.shipping_address_id = ap.address_id)
SELECT t.province_id, any_value(p.name) AS province_name, count(*) AS shipments,
       count(*) FILTER (WHERE delivered_at IS NULL) AS undelivered,
       median(hours) FILTER (WHERE hours >= 0) AS median_hours,
       avg(CASE WHEN hours > 120 THEN 1.0 ELSE 0.0 END) FILTER (WHERE hours >= 0) AS share_over_5_days
FROM t LEFT JOIN province p ON t.province_id = p.province_id GROUP BY t.province_id
"""


def order_lifecycle_of(orders: DataFrame, payment: DataFrame, shipment: DataFrame) -> DataFrame:
    """One row per current order with its milestones and the stage reached."""
    approved = distinct_payments(payment).where("status = 'approved' and order_id is not null")
    paid = approved.groupBy(F.col("order_id").alias("__paid")).agg(F.min("paid_at").alias("paid_at"))
    parcels = distinct_shipments(shipment).where("order_id is not null").groupBy(F.col("order_id").alias("__sent"))
    sent = parcels.agg(
        F.min("shipped_at").alias("shipped_at"),
        F.when(F.count("delivered_at") == F.count(F.lit(1)), F.max("delivered_at")).alias("delivered_at"),
    )
    placed = current_orders(orders).select("order_id", F.col("order_at").alias("placed_at"))
    out = placed.join(paid, F.col("order_id") == F.col("__paid"), "left")
    out = out.join(sent, F.col("order_id") == F.col("__sent"), "left")
    stage = (
        F.when(F.col("delivered_at").isNotNull(), "delivered")
        .when(F.col("__sent").isNotNull(), "shipped")
        .when(F.col("__paid").isNotNull(), "paid")
        .otherwise("placed")
    )
    return out.select("order_id", "placed_at", "paid_at", "shipped_at", "delivered_at", stage.alias("stage"))


def order_lifecycle(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every order from placing through payment and shipping to delivery."""
    return order_lifecycle_of(*[raw(spark, raw_dir, name) for name in ("sales_order", "payment", "shipment")])


ORDER_LIFECYCLE_SQL = ORDERS_SQL_CTES + """,
p AS (SELECT order_id, min(paid_at) AS paid_at
      FROM (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id) = 1)
      WHERE status = 'approved' GROUP BY order_id),
s AS (SELECT order_id, min(shipped_at) AS shipped_at,
             CASE WHEN bool_and(delivered_at IS NOT NULL) THEN max(delivered_at) END AS delivered_at
      FROM (SELECT * FROM shipment QUALIFY row_number() OVER (PARTITION BY shipment_id) = 1) GROUP BY order_id)
SELECT cur.order_id, order_at AS placed_at, paid_at, shipped_at, delivered_at,
       CASE WHEN delivered_at IS NOT NULL THEN 'delivered' WHEN s.order_id IS NOT NULL THEN 'shipped'
            WHEN p.order_id IS NOT NULL THEN 'paid' ELSE 'placed' END AS stage
FROM cur LEFT JOIN p ON cur.order_id = p.order_id LEFT JOIN s ON cur.order_id = s.order_id
"""
