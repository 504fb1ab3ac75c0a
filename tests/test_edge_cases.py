"""Edge cases of the warehouse rules on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from estrella.functions.columns import ColumnClashError
from estrella.operators.dedupe import keep_first, keep_last
from estrella.operators.keys import first_appearance_keys, number_by_order
from estrella.plans.staging import STAGING_TABLES, stage_sales_order, staging_plans
from estrella.plans.warehouse import DIMENSION_BY_NAME, build_date_dimension, build_dimension, warehouse_plans
from estrella.sources.tables import MissingTableError


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_keys_follow_first_appearance_not_id_order(spark):
    df = frame(spark, [(30, 0), (10, 1), (30, 2), (20, 3)], "id BIGINT, _ord BIGINT")
    keys = {r.id: r.k for r in first_appearance_keys(df, "id", "k").collect()}
    assert keys == {30: 1, 10: 2, 20: 3}


@pytest.mark.parametrize("bits", [0, 1, 2, 20])
def test_gapless_numbering_is_the_same_for_any_bucket_width(spark, bits):
    import random

    rng = random.Random(5)
    ords = rng.sample(range(10_000), 500)
    df = frame(spark, [(o,) for o in ords], "o BIGINT").repartition(7)
    got = {r.o: r.k for r in number_by_order(df, "o", "k", bucket_bits=bits).collect()}
    want = {o: i + 1 for i, o in enumerate(sorted(ords))}
    assert got == want


def test_dimension_keeps_first_row_and_bridge_keeps_last(spark):
    # made-up customers and orders for the test
    cust = frame(spark, [(7, "a", 0), (7, "b", 1), (8, "c", 2)], "customer_id BIGINT, first_name STRING, _ord BIGINT")
    dim = build_dimension(cust, DIMENSION_BY_NAME["dim_customer"]).collect()
    assert [(r.customer_key, r.customer_natural_key, r.first_name) for r in dim] == [(1, 7, "a"), (2, 8, "c")]
    orders = frame(spark, [(1, 5, 0), (1, None, 1)], "order_id BIGINT, store_id BIGINT, _ord BIGINT")
    last = keep_last(orders, "order_id").collect()
    assert last[0].store_id is None
    first = keep_first(orders, "order_id").collect()
    assert first[0].store_id == 5


def test_null_dimension_id_is_an_error_naming_table_and_column(spark):
    cust = frame(spark, [(None, "x", 0)], "customer_id BIGINT, first_name STRING, _ord BIGINT")
    with pytest.raises(PySparkException, match="customer_id in stg_customer"):
        build_dimension(cust, DIMENSION_BY_NAME["dim_customer"]).collect()


def test_dimension_without_id_column_projects_attributes_only(spark):
    prod = frame(
        spark,
        [("p", "c", "pc", 0), ("p", "c", "pc", 1)],
        "name STRING, category_name STRING, parent_category_name STRING, _ord BIGINT",
    )
    out = build_dimension(prod, DIMENSION_BY_NAME["dim_product"])
    assert out.columns == ["name", "category_name", "parent_category_name"]
    assert out.count() == 2


def test_strict_order_dates_ignore_junk_and_row_order(spark):
    texts = ["2024-03-05 10:00:00", "junk", None, "2024-02-29 08:00:00", "2024-03-05 11:00:00",
             "2023-02-29 08:00:00", "2024-13-01 00:00:00", "05/03/2024 10:00", " 2024-03-06 10:00:00"]
    for order in (texts, list(reversed(texts))):
        df = frame(spark, [(t,) for t in order], "created_at STRING")
        got = [(r.date_key, r.date) for r in build_date_dimension(df).orderBy("date_key").collect()]
        assert got == [(1, dt.date(2024, 2, 29)), (2, dt.date(2024, 3, 5))]


def test_first_present_date_column_wins_even_when_empty(spark):
    df = frame(spark, [(None, "2024-01-01 00:00:00")], "created_at STRING, order_date STRING")
    assert build_date_dimension(df).count() == 0


def _raw(spark):
    # made-up raw tables covering nulls, orphans and repeated lookup keys
    return {
        "sales_channel": frame(spark, [(1, "W", "Web", 0)], "channel_id BIGINT, code STRING, name STRING, _ord BIGINT"),
        "shopper": frame(
            spark,
            [(10, "Ana", 0), (10, "Ana B", 1), (11, "Luis", 2)],
            "customer_id BIGINT, first_name STRING, _ord BIGINT",
        ),
        "address": frame(
            spark, [(100, "Calle 1", 5, 0)], "address_id BIGINT, city STRING, province_id BIGINT, _ord BIGINT"
        ),
        "province": frame(spark, [(5, "Córdoba", "X", 0)], "province_id BIGINT, name STRING, code STRING, _ord BIGINT"),
        "retail_store": frame(spark, [(3, "Centro", 100, 0)], "store_id BIGINT, name STRING, address_id BIGINT, _ord BIGINT"),
        "sales_order": frame(
            spark,
            [(1, 10, 1, None, 100, 100, 5.0, "2024-01-01 00:00:00", 0),
             (2, 99, 7, 3, None, 555, 6.0, None, 1),
             (3, None, None, None, None, None, 7.0, "x", 2)],
            "order_id BIGINT, customer_id BIGINT, channel_id BIGINT, store_id BIGINT, billing_address_id BIGINT, "
            "shipping_address_id BIGINT, total_amount DOUBLE, created_at STRING, _ord BIGINT",
        ),
        "payment": frame(
            spark, [(50, 1, 5.0, 0), (51, 404, 1.0, 1), (52, None, 1.0, 2)],
            "payment_id BIGINT, order_id BIGINT, amount DOUBLE, _ord BIGINT",
        ),
    }


def test_repeated_lookup_key_repeats_rows_and_shares_keys(spark):
    raw = _raw(spark)
    staged = staging_plans(raw)
    so = staged["stg_sales_order"]
    assert so.where("order_id = 1").count() == 2  # customer 10 appears twice
    fact = warehouse_plans(staged)["fact_sales_order"]
    keys = fact.groupBy("order_key").count().collect()
    assert sorted((r.order_key, r["count"]) for r in keys) == [(1, 2), (2, 1), (3, 1)]


def test_unknown_and_null_ids_give_null_keys_and_keep_rows(spark):
    w = warehouse_plans(staging_plans(_raw(spark)))
    fact = {r.order_key: r for r in w["fact_sales_order"].collect()}
    assert fact[2].customer_key is None and fact[2].channel_key is None and fact[2].store_key == 1
    assert fact[3].customer_key is None
    pays = w["fact_payments"].orderBy("payment_key").collect()
    assert len(pays) == 4  # payment 50 repeats once per staged row of order 1
    unknown = [r for r in pays if r.payment_key in (2, 3)]
    assert all(r.customer_key is None and r.channel_key is None and r.store_key is None for r in unknown)


def test_absent_dimension_omits_its_key_column(spark):
    full = staging_plans(_raw(spark))
    staged = {n: full.get(n) for n in STAGING_TABLES if n != "stg_store" and full.get(n) is not None}
    fact = warehouse_plans(staged)["fact_sales_order"]
    assert "store_key" not in fact.columns and "store_id" not in fact.columns
    assert warehouse_plans(staged)["order_bridge"].columns == ["order_id", "customer_key", "channel_key"]


def test_missing_lookup_is_a_named_error(spark):
    raw = _raw(spark)
    raw.pop("sales_channel")
    with pytest.raises(MissingTableError, match="sales_channel"):
        staging_plans(raw)["stg_sales_order"]


def test_address_passes_through_without_province(spark):
    raw = _raw(spark)
    raw.pop("province")
    staged = staging_plans(raw)
    assert staged["stg_address"].columns == ["address_id", "city", "province_id", "_ord"]
    with pytest.raises(MissingTableError, match="province"):
        staged["stg_sales_order"]


def test_prefix_clash_is_an_error(spark):
    raw = _raw(spark)
    orders = raw["sales_order"].withColumn("cust_first_name", F.lit("x"))
    staged = staging_plans(raw)
    with pytest.raises(ColumnClashError):
        stage_sales_order(orders, raw["sales_channel"], raw["shopper"], staged["stg_store"], staged["stg_address"])


@pytest.mark.parametrize("bits", [0, 3, 20])
def test_prefix_max_matches_running_maximum(spark, bits):
    import random

    from estrella.operators.keys import prefix_max_before

    rng = random.Random(9)
    ords = rng.sample(range(5000), 400)
    rows = [(o, rng.choice([None, rng.randint(0, 1000)])) for o in ords]
    df = spark.createDataFrame(rows, "o BIGINT, v BIGINT").repartition(5)
    got = {r.o: r.m for r in prefix_max_before(df, "o", "v", "m", bucket_bits=bits).collect()}
    best, want = None, {}
    for o, v in sorted(rows):
        want[o] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == want


def test_shipments_inherit_keys_from_the_last_order_version(spark):
    raw = _raw(spark)
    # made-up shipments: one of a known order, one of an unknown order
    raw["shipment"] = frame(
        spark,
        [(900, 1, dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 4), 0), (901, 777, None, None, 1)],
        "shipment_id BIGINT, order_id BIGINT, shipped_at TIMESTAMP_NTZ, delivered_at TIMESTAMP_NTZ, _ord BIGINT",
    )
    staged = staging_plans(raw)
    assert staged["stg_shipment"].columns[:4] == ["shipment_id", "order_id", "shipped_at", "delivered_at"]
    assert "ord_store_addr_province_name" in staged["stg_shipment"].columns
    fact = warehouse_plans(staged)["fact_shipments"]
    assert fact.columns == ["shipment_key", "customer_key", "channel_key", "store_key", "shipped_at", "delivered_at"]
    rows = {r.shipment_key: r for r in fact.collect()}
    assert set(rows) == {1, 2}
    assert rows[1].customer_key == 1 and rows[1].channel_key == 1
    assert rows[2].customer_key is None and rows[2].store_key is None
