"""Plan checks: no cartesian products, nested-loop joins or Python
evaluation, and results independent of partition count and broadcasting."""

from __future__ import annotations

import pytest

from estrella.plans import nps, orders, payments, products, quality, sessions, staging, warehouse

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")

QUERIES = [
    staging.stg_sales_order_item, staging.stg_payment, staging.stg_nps_response,
    warehouse.dim_customer, warehouse.dim_store, warehouse.dim_date, warehouse.order_bridge,
    warehouse.fact_sales_order, warehouse.fact_payments, warehouse.fact_sales_order_item,
    warehouse.fact_web_sessions, warehouse.fact_nps,
    orders.channel_sales, orders.daily_sales, orders.province_sales, orders.cross_province_shipping,
    orders.store_rank_by_province, orders.customer_rfm, orders.cohort_retention, orders.first_order_channel_mix,
    orders.order_amendments, orders.customer_change_log, orders.approx_order_value_quantiles,
    products.category_sales_rollup, products.top_products_by_category, products.basket_size_histogram,
    products.product_pair_affinity, products.unsold_products, products.approx_top_products,
    payments.payment_approval_by_method, payments.payment_latency_by_method, payments.payment_reconciliation,
    sessions.sessions_by_source_device, sessions.session_conversion, sessions.last_touch_attribution,
    sessions.linear_attribution, sessions.approx_daily_active_customers,
    nps.nps_by_channel, nps.nps_monthly_trend, nps.nps_vs_spend,
    quality.raw_key_profile, quality.referential_integrity_report, quality.arrival_lateness,
    quality.fact_key_coverage, quality.order_date_gaps,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_has_no_cartesian_or_python_nodes(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [b for b in BANNED if b in plan]


@pytest.mark.parametrize("query", [warehouse.fact_sales_order, warehouse.fact_payments, warehouse.fact_sales_order_item])
def test_facts_read_no_lookup_attributes(spark, small_dir, query):
    """Lookups repeat and key the rows of a fact; their other columns are not read."""
    plan = query(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    relations = [line for line in plan.splitlines() if "Project" in line]
    assert not [c for c in ("first_name", "email", "city", "line1", "category_name", "list_price") if any(c in r for r in relations)]


@pytest.mark.parametrize("query", [warehouse.dim_customer, warehouse.fact_payments, warehouse.order_bridge,
                                   sessions.linear_attribution, payments.payment_latency_by_method])
def test_results_do_not_depend_on_partitions_or_broadcasts(spark, sf_dir, query):
    base = sorted(query(spark, sf_dir).collect())
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        other = sorted(query(spark, sf_dir).collect())
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert other == base
