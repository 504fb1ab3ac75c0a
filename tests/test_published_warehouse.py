"""Changes to a published warehouse: later deliveries and erased customers.

All rows are made up for the tests.
"""

from __future__ import annotations

from estrella.plans.erasure import blanked, private_addresses
from estrella.sources.tables import ORD, RAW_SCHEMAS


def _raw(spark, name, rows):
    rows = [(*row, i) for i, row in enumerate(rows)]
    return spark.createDataFrame(rows, f"{RAW_SCHEMAS[name]}, {ORD} BIGINT")


def _customer(i, segment="retail"):
    return i, f"N{i}", "L", f"{i}@example.org", None, segment, None


def _empty_lookups(spark):
    return {name: _raw(spark, name, []) for name in ("province", "address", "retail_store")}


def test_only_addresses_that_nobody_else_uses_are_private(spark):
    orders = spark.createDataFrame(
        [(1, 10, 11), (1, 12, None), (2, 11, 11), (None, 13, 13), (1, 13, 14)],
        "customer_id long, billing_address_id long, shipping_address_id long")
    stores = spark.createDataFrame([(14,), (None,)], "address_id long")
    ids = spark.createDataFrame([(1,)], "__id long")
    private = private_addresses(orders, stores, ids)
    assert sorted(r[0] for r in private.collect()) == [10, 12]
    table = spark.createDataFrame([(10, "a"), (11, "b")], "address_id long, line1 string")
    assert sorted(map(tuple, blanked(table, private, "address_id", ["line1"]).collect())) == [(10, None), (11, "b")]
