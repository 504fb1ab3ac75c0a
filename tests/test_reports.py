"""Reporting and data-quality queries against their reference SQL."""

from __future__ import annotations

import os

import pytest

from estrella.plans import customers, deliveries, nps, orders, payments, products, quality, sessions
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for

CASES = [
    (orders.channel_sales, orders.CHANNEL_SALES_SQL),
    (orders.daily_sales, orders.DAILY_SALES_SQL),
    (orders.monthly_channel_revenue, orders.MONTHLY_CHANNEL_REVENUE_SQL),
    (orders.province_sales, orders.PROVINCE_SALES_SQL),
    (orders.cross_province_shipping, orders.CROSS_PROVINCE_SHIPPING_SQL),
    (orders.store_rank_by_province, orders.STORE_RANK_BY_PROVINCE_SQL),
    (orders.customer_rfm, orders.CUSTOMER_RFM_SQL),
    (orders.cohort_retention, orders.COHORT_RETENTION_SQL),
    (orders.first_order_channel_mix, orders.FIRST_ORDER_CHANNEL_MIX_SQL),
    (orders.quarantine_bad_order_dates, orders.QUARANTINE_BAD_ORDER_DATES_SQL),
    (products.category_ancestor_paths, products.CATEGORY_ANCESTOR_PATHS_SQL),
    (products.category_sales_rollup, products.CATEGORY_SALES_ROLLUP_SQL),
    (products.top_products_by_category, products.TOP_PRODUCTS_BY_CATEGORY_SQL),
    (products.basket_size_histogram, products.BASKET_SIZE_HISTOGRAM_SQL),
    (products.product_pair_affinity, products.PRODUCT_PAIR_AFFINITY_SQL),
    (products.unsold_products, products.UNSOLD_PRODUCTS_SQL),
    (payments.payment_approval_by_method, payments.PAYMENT_APPROVAL_BY_METHOD_SQL),
    (payments.payment_latency_by_method, payments.PAYMENT_LATENCY_BY_METHOD_SQL),
    (payments.payment_reconciliation, payments.PAYMENT_RECONCILIATION_SQL),
    (sessions.sessions_by_source_device, sessions.SESSIONS_BY_SOURCE_DEVICE_SQL),
    (sessions.session_conversion, sessions.SESSION_CONVERSION_SQL),
    (sessions.last_touch_attribution, sessions.LAST_TOUCH_ATTRIBUTION_SQL),
    (sessions.linear_attribution, sessions.LINEAR_ATTRIBUTION_SQL),
    (nps.nps_by_channel, nps.NPS_BY_CHANNEL_SQL),
    (nps.nps_monthly_trend, nps.NPS_MONTHLY_TREND_SQL),
    (nps.nps_vs_spend, nps.NPS_VS_SPEND_SQL),
    (deliveries.delivery_time_by_province, deliveries.DELIVERY_TIME_BY_PROVINCE_SQL),
    (deliveries.order_lifecycle, deliveries.ORDER_LIFECYCLE_SQL),
    (customers.customer_360, customers.CUSTOMER_360_SQL),
    (customers.product_recommendations, customers.PRODUCT_RECOMMENDATIONS_SQL),
    (quality.raw_key_profile, quality.RAW_KEY_PROFILE_SQL),
    (quality.referential_integrity_report, quality.REFERENTIAL_INTEGRITY_REPORT_SQL),
    (quality.order_date_gaps, quality.ORDER_DATE_GAPS_SQL),
    (quality.arrival_lateness, quality.ARRIVAL_LATENESS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, query, sql):
    path = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, path), duck_for(path).execute(sql).fetchdf(), rel=1e-7)


def test_fact_key_coverage_counts_null_keys(spark, sf_dir):
    from estrella.plans.warehouse import warehouse_table

    got = {(r.fact_table, r.key_column): (r.rows, r.resolved, r.unresolved) for r in
           quality.fact_key_coverage(spark, sf_dir).collect()}
    fact = warehouse_table(spark, sf_dir, "fact_sales_order").toPandas()
    for key in ("order_key", "customer_key", "channel_key", "store_key"):
        n = len(fact)
        resolved = int(fact[key].notna().sum())
        assert got[("fact_sales_order", key)] == (n, resolved, n - resolved)
