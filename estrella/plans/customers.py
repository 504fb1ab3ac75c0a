"""Customer marketing: wide profiles and product recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrella.functions.values import cents_sum
from estrella.operators.dedupe import last_values
from estrella.operators.keys import number_by_order
from estrella.plans.nps import latest_response_groups
from estrella.plans.orders import ORDERS_SQL_CTES, current_orders, raw
from estrella.plans.sessions import distinct_sessions
from estrella.session import fresh_dir
from estrella.sources.tables import with_file_order


def customer_360_of(shopper: DataFrame, orders: DataFrame, web_session: DataFrame, nps: DataFrame) -> DataFrame:
    """One row per customer of ``shopper``.  Activity is summed per customer
    first, so a busy customer is one row before any join."""
    by_channel = (
        current_orders(orders)
        .where("customer_id is not null")
        .groupBy("customer_id", "channel_id")
        .agg(F.count(F.lit(1)).alias("n"), cents_sum("total_amount").alias("amount"))
    )
    # The most frequent channel; of equally frequent ones the smallest id.
    favourite = F.max(F.when(F.col("channel_id").isNotNull(), F.struct("n", (-F.col("channel_id")).alias("minus_id"))))
    bought = by_channel.groupBy("customer_id").agg(
        F.sum("n").alias("orders"), F.sum("amount").alias("revenue"), (-favourite["minus_id"]).alias("favourite_channel_id")
    )
    visited = distinct_sessions(web_session).where("customer_id is not null").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.max("started_at").alias("last_session_at")
    )
    answered = latest_response_groups(nps).select("customer_id", F.col("score").alias("last_score"))
    out = last_values(shopper, "customer_id")
    for activity in (bought, visited, answered):
        out = out.join(activity.withColumnRenamed("customer_id", "__c"), F.col("customer_id") == F.col("__c"), "left").drop("__c")
    return out.select(
        "customer_id", "email", "segment",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        "favourite_channel_id",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        "last_session_at", "last_score",
    )


def customer_360(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Segment, orders, spend, favourite channel, visits and last survey score."""
    return customer_360_of(
        *[raw(spark, raw_dir, name) for name in ("shopper", "sales_order", "web_session", "nps_response")]
    )


CUSTOMER_360_SQL = ORDERS_SQL_CTES + """,
c AS (SELECT * FROM (SELECT row_number() OVER () AS _ord, * FROM shopper)
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ord DESC) = 1),
b AS (SELECT customer_id, count(*) AS orders, sum(CAST(total_amount AS DECIMAL(18,2))) AS revenue FROM cur GROUP BY 1),
f AS (SELECT customer_id, channel_id FROM cur WHERE channel_id IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, channel_id) = 1),
w AS (SELECT customer_id, count(DISTINCT session_id) AS sessions, max(started_at) AS last_session_at
      FROM web_session GROUP BY 1),
a AS (SELECT customer_id, score FROM nps_response WHERE score BETWEEN 0 AND 10
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY responded_at DESC, nps_id DESC) = 1)
SELECT c.customer_id, email, segment, coalesce(orders, 0) AS orders,
       CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue, f.channel_id AS favourite_channel_id,
       coalesce(sessions, 0) AS sessions, last_session_at, a.score AS last_score
FROM c LEFT JOIN b USING (customer_id) LEFT JOIN f USING (customer_id) LEFT JOIN w USING (customer_id)
       LEFT JOIN a USING (customer_id)
"""

# Recommendations learn only from purchases before this time.
AS_OF = "2025-06-01 00:00:00"
RECOMMENDED = 10
RANK_BITS = 16


def first_missing(owned: DataFrame, key: str, rank: str, wanted: int, bits: int = RANK_BITS) -> DataFrame:
    """``(key, position, rank)``: per key the ``wanted`` smallest numbers from
    1 on that are not among its distinct ``rank`` values.

    The i-th owned rank r has r - i missing numbers below it.  The j-th
    missing number is therefore j plus the owned ranks with fewer than j
    missing ones below.  Ranks are numbered in ranges of ``2**bits``, offset
    by the count of earlier ranges, so a key with very many of them is spread
    over many tasks.
    """
    ranged = owned.select(key, rank, F.shiftright(rank, bits).alias("__range"))
    sizes = ranged.groupBy(F.col(key).alias("__key"), F.col("__range").alias("__at")).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("__key").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    within = Window.partitionBy(key, "__range").orderBy(rank)
    numbered = ranged.withColumn("__i", F.row_number().over(within)).join(
        sizes, (F.col(key) == F.col("__key")) & (F.col("__range") == F.col("__at"))
    )
    below = F.col(rank) - F.col("__before") - F.col("__i")
    counts = numbered.groupBy(key).agg(*[F.sum((below < j).cast("long")).alias(f"__{j}") for j in range(1, wanted + 1)])
    places = [F.struct(F.lit(j).alias("position"), (F.col(f"__{j}") + j).alias(rank)) for j in range(1, wanted + 1)]
    return counts.select(key, F.inline(F.array(*places)))


def product_recommendations_of(orders: DataFrame, items: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """For every customer who bought before ``as_of``, the ten best selling
    products that the customer has not bought yet."""
    spark = orders.sparkSession
    buyers = current_orders(orders).where(F.col("customer_id").isNotNull() & (F.col("order_at") < F.lit(as_of).cast("timestamp_ntz")))
    lines = items.where("product_id is not null and quantity > 0").select(F.col("order_id").alias("__order"), "product_id")
    bought = lines.join(buyers.select("order_id", "customer_id"), F.col("__order") == F.col("order_id"))
    path = fresh_dir(spark, "recommendations")
    bought.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{path}/bought")
    bought = spark.read.parquet(f"{path}/bought")
    # Stored in order of sales, the place in the files is the sales rank.
    sales = bought.groupBy("product_id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "product_id")
    sales.write.parquet(f"{path}/sales")
    ranked = number_by_order(with_file_order(spark.read.parquet(f"{path}/sales"), "__place"), "__place", "rank")
    ranked = ranked.select("product_id", "rank")
    owned = bought.join(ranked, "product_id").select("customer_id", "rank")
    picks = first_missing(owned, "customer_id", "rank", RECOMMENDED)
    return picks.join(ranked, "rank").select("customer_id", "position", "product_id")


def product_recommendations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten further products for every buying customer."""
    return product_recommendations_of(raw(spark, raw_dir, "sales_order"), raw(spark, raw_dir, "sales_order_item"))


PRODUCT_RECOMMENDATIONS_SQL = ORDERS_SQL_CTES + """,
b AS (SELECT customer_id, product_id FROM sales_order_item i JOIN cur ON i.order_id = cur.order_id
      WHERE product_id IS NOT NULL AND quantity > 0 AND customer_id IS NOT NULL AND order_at < TIMESTAMP '2025-06-01'),
r AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
SELECT customer_id, CAST(row_number() OVER best AS INTEGER) AS position, product_id
FROM (SELECT DISTINCT customer_id FROM b) CROSS JOIN r ANTI JOIN b USING (customer_id, product_id)
WINDOW best AS (PARTITION BY customer_id ORDER BY n DESC, product_id) QUALIFY position <= 10
"""
