"""Steps that keep rows where they are instead of shuffling them again."""

from __future__ import annotations

from pyspark.sql import functions as F

from estrella.operators.joins import lookup_join
from estrella.operators.keys import number_rows
from estrella.plans.staging import by_id, stage_sales_order


def test_rows_of_a_file_are_numbered_in_place(spark):
    rows = spark.range(5, 205, 1, 4).select(F.col("id").alias("o"), F.spark_partition_id().alias("before"))
    got = number_rows(rows, "o", "n", bucket_bits=4).select("o", "n", "before", F.spark_partition_id().alias("after")).collect()
    assert sorted((r.o, r.n) for r in got) == [(o, o - 4) for o in range(5, 205)]
    assert all(r.before == r.after for r in got)


def test_filtered_rows_are_numbered_without_gaps(spark):
    rows = spark.range(100).where("id % 3 = 1").withColumnRenamed("id", "o")
    got = sorted((r.o, r.n) for r in number_rows(rows, "o", "n", bucket_bits=4).collect())
    assert got == [(o, i + 1) for i, o in enumerate(range(1, 100, 3))]


def test_two_files_are_numbered_one_after_the_other(spark):
    rows = spark.range(3).union(spark.range(2).select(F.col("id") + (1 << 40))).toDF("o")
    assert sorted(r.n for r in number_rows(rows, "o", "n").collect()) == [1, 2, 3, 4, 5]


def test_a_join_does_not_move_a_table_kept_by_id(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    orders = by_id(spark.range(50).select(F.col("id").alias("order_id"), (F.col("id") * 2).alias("total")), "order_id")
    try:
        lines = spark.range(200).select(F.col("id").alias("line"), (F.col("id") % 60).alias("order_id"))
        joined = lookup_join(lines, orders, "order_id", "order_id", "ord_")
        assert sum(r.ord_total is None for r in joined.collect()) == sum(i % 60 >= 50 for i in range(200))
        plan = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert plan.count("ENSURE_REQUIREMENTS") == 1  # only the lines
    finally:
        orders.unpersist()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_orders_get_their_widest_lookups_last(spark):
    order = spark.sql("SELECT 1L order_id, 2L customer_id, 3L channel_id, 4L store_id, 5L billing_address_id, 5L shipping_address_id, 0L _ord")
    address = spark.sql("SELECT 5L address_id, 'Lugo' city, 6L province_id, 'Lugo' province_name")
    channel, customer, store = (spark.sql(f"SELECT {i}L {name}_id, '{name}' name") for i, name in ((3, "channel"), (2, "customer"), (4, "store")))
    staged = stage_sales_order(order, channel, customer, store, address)
    assert staged.columns[len(order.columns) :] == [
        "channel_channel_id", "channel_name", "cust_customer_id", "cust_name", "store_store_id", "store_name",
        "billing_city", "billing_province_id", "billing_province_name", "shipping_city", "shipping_province_id", "shipping_province_name",
    ]
    assert staged.first().cust_name == "customer" and staged.first().shipping_city == "Lugo"
    plan = staged._jdf.queryExecution().analyzed().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]  # the first join is printed last
    assert ["__rkey" in line for line in joins] == [False, False, False, True, True]
