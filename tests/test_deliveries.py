"""Order milestones and travel times on hand-written rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from estrella.plans.deliveries import delivery_time_by_province_of, order_lifecycle_of

ORDER = "order_id long, shipping_address_id long, created_at string, _ord long"
PAYMENT = "payment_id long, order_id long, status string, paid_at string"
SHIPMENT = "shipment_id long, order_id long, shipped_at string, delivered_at string, _ord long"


def timed(spark, rows, schema, *times):
    return spark.createDataFrame(rows, schema).withColumns({t: F.col(t).cast("timestamp_ntz") for t in times})


def shipments(spark, rows):
    return timed(spark, [(*r, i) for i, r in enumerate(rows)], SHIPMENT, "shipped_at", "delivered_at")


def test_stages(spark):
    orders = spark.createDataFrame([(i, 1, "2024-01-01 00:00:00" if i else "junk", i) for i in range(5)], ORDER)
    payments = timed(spark, [(1, 1, "approved", None), (2, 2, "rejected", None), (3, None, "approved", None)], PAYMENT, "paid_at")
    sent = shipments(spark, [
        (1, 3, "2024-01-02", "2024-01-03"), (2, 3, "2024-01-01", None),  # one of two parcels is under way
        (3, 4, "2024-01-02", "2024-01-03"), (3, 4, "2024-01-02", "2024-01-03"), (4, None, "2024-01-02", None),
    ])
    rows = {r.order_id: r for r in order_lifecycle_of(orders, payments, sent).collect()}
    assert [rows[i].stage for i in range(5)] == ["placed", "paid", "placed", "shipped", "delivered"]
    assert rows[0].placed_at is None and rows[3].delivered_at is None and rows[3].shipped_at.day == 1


def test_travel_times_leave_out_clock_errors(spark):
    orders = spark.createDataFrame([(1, 7, None, 0), (1, 8, None, 1)], ORDER)  # the last version counts
    address = spark.createDataFrame([(7, 70, 0), (8, 80, 1)], "address_id long, province_id long, _ord long")
    province = spark.createDataFrame([(80, "North", 0)], "province_id long, name string, _ord long")
    sent = shipments(spark, [
        (1, 1, "2024-01-01", "2024-01-03"), (2, 1, "2024-01-01", "2024-01-07"), (3, 1, "2024-01-01", "2023-12-31"),
        (4, 1, "2024-01-01", None), (5, 99, "2024-01-01", None),
    ])
    got = {tuple(r) for r in delivery_time_by_province_of(sent, orders, address, province).collect()}
    assert got == {(80, "North", 4, 1, 96.0, 0.5), (None, None, 1, 1, None, None)}
