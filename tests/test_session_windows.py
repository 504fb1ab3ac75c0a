"""Session and order windows on hand-written rows: both edges and ties."""

from __future__ import annotations

import pytest

from estrella.plans.sessions import last_touch_attribution_of, linear_attribution_of, session_conversion_of

SESSION = "session_id long, customer_id long, started_at timestamp_ntz, source string, _ord long"
ORDER = "order_id long, customer_id long, created_at string, total_amount double, _ord long"


def tables(spark, sessions, orders):
    s = spark.createDataFrame([(i, c, None, src, i) for i, (c, _, src) in enumerate(sessions)], SESSION)
    times = spark.createDataFrame([(i, t) for i, (_, t, _) in enumerate(sessions)], "session_id long, t string")
    s = s.drop("started_at").join(times.selectExpr("session_id", "cast(t as timestamp_ntz) as started_at"), "session_id")
    return s, spark.createDataFrame([(i, c, t, a, i) for i, (c, t, a) in enumerate(orders)], ORDER)


def test_conversion_takes_orders_up_to_24_hours_later(spark):
    sessions = [(1, "2024-01-01 10:00:00", "a"), (2, "2024-01-01 10:00:00", "a"), (3, "2024-01-01 10:00:00", "a"), (4, "2024-01-01 10:00:00", "a")]
    orders = [(1, "2024-01-02 10:00:00", 1.0), (2, "2024-01-02 10:00:01", 1.0), (3, "2024-01-01 10:00:00", 1.0), (4, "2024-01-01 09:59:59", 1.0)]
    (row,) = session_conversion_of(*tables(spark, sessions, orders)).collect()
    assert (row.identified_sessions, row.converted) == (4, 2)


def test_last_touch_takes_sessions_up_to_7_days_before(spark):
    sessions = [(1, "2024-01-01 10:00:00", "a"), (1, "2024-01-08 10:00:00", "b"), (1, "2024-01-08 10:00:00", "c"), (2, "2024-01-01 10:00:00", "a")]
    orders = [(1, "2024-01-08 09:00:00", 1.0), (1, "2024-01-08 10:00:00", 2.0), (2, "2024-01-08 10:00:00", 4.0), (2, "2024-01-08 10:00:01", 8.0)]
    got = {r.source_group: (r.orders, float(r.revenue)) for r in last_touch_attribution_of(*tables(spark, sessions, orders)).collect()}
    assert got == {"a": (2, 5.0), "c": (1, 2.0), "none": (1, 8.0)}  # of two sessions at once the larger id counts


def test_linear_credit_is_split_over_the_same_sessions(spark):
    sessions = [(1, "2024-01-01 10:00:00", "a"), (1, "2024-01-08 10:00:00", "b"), (1, "2024-01-08 10:00:00", "b"), (2, "2024-01-01 10:00:00", "unused")]
    orders = [(1, "2024-01-08 10:00:00", 9.0), (1, "2024-01-08 10:00:01", 4.0), (2, "2024-01-08 10:00:01", 8.0)]
    got = {r.source_group: (r.orders, r.revenue) for r in linear_attribution_of(*tables(spark, sessions, orders)).collect()}
    assert got == {"a": pytest.approx((1 / 3, 3.0)), "b": pytest.approx((5 / 3, 10.0)), "none": (1.0, 8.0)}
