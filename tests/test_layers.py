"""Staging and warehouse tables against their reference SQL on the test tables."""

from __future__ import annotations

import os

import pytest

from estrella.plans import staging as stg
from estrella.plans import warehouse as wh
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for

CASES = [
    (stg.stg_address, stg.STG_ADDRESS_SQL),
    (stg.stg_store, stg.STG_STORE_SQL),
    (stg.stg_product_category, stg.STG_PRODUCT_CATEGORY_SQL),
    (stg.stg_product, stg.STG_PRODUCT_SQL),
    (stg.stg_customer, stg.STG_CUSTOMER_SQL),
    (stg.stg_channel, stg.STG_CHANNEL_SQL),
    (stg.stg_province, stg.STG_PROVINCE_SQL),
    (stg.stg_sales_order, stg.STG_SALES_ORDER_SQL),
    (stg.stg_sales_order_item, stg.STG_SALES_ORDER_ITEM_SQL),
    (stg.stg_payment, stg.STG_PAYMENT_SQL),
    (stg.stg_web_session, stg.STG_WEB_SESSION_SQL),
    (stg.stg_nps_response, stg.STG_NPS_RESPONSE_SQL),
    (wh.dim_customer, wh.DIM_CUSTOMER_SQL),
    (wh.dim_product, wh.DIM_PRODUCT_SQL),
    (wh.dim_channel, wh.DIM_CHANNEL_SQL),
    (wh.dim_store, wh.DIM_STORE_SQL),
    (wh.dim_address, wh.DIM_ADDRESS_SQL),
    (wh.dim_date, wh.DIM_DATE_SQL),
    (wh.order_bridge, wh.ORDER_BRIDGE_SQL),
    (wh.fact_sales_order, wh.FACT_SALES_ORDER_SQL),
    (wh.fact_payments, wh.FACT_PAYMENTS_SQL),
    (wh.fact_sales_order_item, wh.FACT_SALES_ORDER_ITEM_SQL),
    (wh.fact_web_sessions, wh.FACT_WEB_SESSIONS_SQL),
    (wh.fact_nps, wh.FACT_NPS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, query, sql):
    path = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, path), duck_for(path).execute(sql).fetchdf())
