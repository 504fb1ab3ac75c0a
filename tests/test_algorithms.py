"""Queries without reference SQL, checked against brute force or tolerances."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from estrella.operators.stats import exact_median
from estrella.plans import nps, orders, products, sessions


def _raw_pd(sf_dir, name):
    return pd.read_parquet(f"{sf_dir}/{name}.parquet")


def test_households_match_union_find(spark, sf_dir):
    so = _raw_pd(sf_dir, "sales_order")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    customers = set()
    for c, b, s in so[["customer_id", "billing_address_id", "shipping_address_id"]].itertuples(index=False):
        if pd.isna(c):
            continue
        for a in (b, s):
            if not pd.isna(a):
                customers.add(int(c))
                union(("c", int(c)), ("a", int(a)))
    comps = {}
    for c in customers:
        comps.setdefault(find(("c", c)), []).append(c)
    want = {c: (min(m), len(m)) for m in comps.values() for c in m}
    got = {r.customer_id: (r.household_id, r.household_size) for r in orders.household_clusters(spark, sf_dir).collect()}
    assert got == want


def _versions_brute(df, key, cols_first_last):
    out = {}
    cols = list(df.columns)
    for k, g in df.groupby(key, sort=False, dropna=False):
        rows = {tuple(None if pd.isna(v) else v for v in r) for r in g[cols].itertuples(index=False)}
        if len(rows) < 2:
            continue
        changed = sorted(c for c in cols if c != key and g[c].astype(object).where(g[c].notna(), None).nunique(dropna=False) > 1)
        first, last = g.iloc[0], g.iloc[-1]
        out[k] = (len(rows), *[first[c] for c in cols_first_last], *[last[c] for c in cols_first_last], changed)
    return out


def test_order_amendments_match_brute_force(spark, sf_dir):
    want = _versions_brute(_raw_pd(sf_dir, "sales_order"), "order_id", ["channel_id", "store_id"])
    got = {
        r.order_id: (r.versions, r.first_channel_id, r.first_store_id, r.last_channel_id, r.last_store_id,
                     list(r.changed_columns))
        for r in orders.order_amendments(spark, sf_dir).collect()
    }
    norm = lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else int(v)
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g[0] == w[0] and [norm(x) for x in g[1:5]] == [norm(x) for x in w[1:5]] and g[5] == w[5]


def test_customer_change_log_matches_brute_force(spark, sf_dir):
    want = _versions_brute(_raw_pd(sf_dir, "shopper"), "customer_id", ["email", "segment"])
    got = {
        r.customer_id: (r.versions, r.first_email, r.first_segment, r.last_email, r.last_segment, list(r.changed_columns))
        for r in orders.customer_change_log(spark, sf_dir).collect()
    }
    assert got == {k: tuple(v) for k, v in want.items()}


def _current_orders_pd(sf_dir):
    so = _raw_pd(sf_dir, "sales_order")
    return so.groupby("order_id", sort=False).tail(1)


def test_order_value_quantiles_within_rank_tolerance(spark, sf_dir):
    cur = _current_orders_pd(sf_dir)
    got = orders.approx_order_value_quantiles(spark, sf_dir).collect()
    assert len(got) == cur["channel_id"].nunique(dropna=False)
    for r in got:
        vals = np.sort(cur[cur["channel_id"].isna()]["total_amount"] if r.channel_id is None
                       else cur[cur["channel_id"] == r.channel_id]["total_amount"])
        n = len(vals)
        assert r.orders == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vals[lo - 1] <= est <= vals[hi - 1]


def test_top_products_within_tolerance(spark, sf_dir):
    items = _raw_pd(sf_dir, "sales_order_item").drop_duplicates("order_item_id")
    items = items[items["product_id"].notna()]
    counts = items.groupby("product_id").size()
    n = len(items)
    got = products.approx_top_products(spark, sf_dir).orderBy("top_rank").collect()
    assert [r.top_rank for r in got] == list(range(1, min(20, len(counts)) + 1))
    for r in got:
        assert abs(r.est_lines - counts[r.product_id]) <= 0.001 * n
    twentieth = counts.sort_values(ascending=False).iloc[min(19, len(counts) - 1)]
    must = set(counts[counts > twentieth + 0.002 * n].index)
    assert must <= {r.product_id for r in got}
    assert got[0].product_id == counts.idxmax()


def test_daily_active_customers_within_five_percent(spark, sf_dir):
    ws = _raw_pd(sf_dir, "web_session")
    ws["d"] = ws["started_at"].dt.date
    exact = ws.groupby("d")["customer_id"].nunique()
    got = {r.session_date: r.active_customers for r in sessions.approx_daily_active_customers(spark, sf_dir).collect()}
    assert set(got) == set(exact.index)
    for d, e in exact.items():
        assert abs(got[d] - e) <= 0.05 * e


def test_exact_median_matches_numpy_with_ties_and_null_groups(spark):
    rng = random.Random(3)
    rows = []
    for g in ["a", "b", None]:
        n = rng.randint(1, 3000)
        for _ in range(n):
            rows.append((g, float(rng.randint(0, 50)) if g == "a" else rng.random() * 1e3))
    rows.append(("c", None))
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna(subset=["v"])
    want = {(None if pd.isna(k) else k): float(np.median(v["v"])) for k, v in pdf.groupby("g", dropna=False)}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12)


def test_value_segments_cover_every_buying_customer(spark, sf_dir):
    seg = orders.customer_value_segments(spark, sf_dir)
    rfm = orders.customer_rfm(spark, sf_dir)
    assert seg.count() == rfm.count() == seg.select("customer_id").distinct().count()
    names = {r.segment for r in seg.select("segment").distinct().collect()}
    assert names <= {"champions", "loyal", "big_spenders", "new", "at_risk", "lost", "regular"}
    assert seg.where(~F.col("r_score").between(1, 5)).count() == 0


def test_detractor_model_beats_the_base_rate_on_held_out_customers(spark, sf_dir, workdir):
    from estrella.plans.orders import raw

    tables = ("nps_response", "sales_order", "web_session", "shopper", "shipment")
    nps.detractor_features(*[raw(spark, sf_dir, name) for name in tables]).write.parquet(f"{workdir}/features")
    feats = spark.read.parquet(f"{workdir}/features")
    held_out = F.pmod(F.hash("customer_id"), F.lit(3)) == 0
    train = feats.where(~held_out)
    model = nps.fit_detractor_model(train)
    held = nps.detractor_scores(model, feats.where(held_out)).toPandas()
    first = model.transform(feats.where(held_out)).first()
    assert held.set_index("customer_id").detractor_probability[first.customer_id] == pytest.approx(first.probability[1])
    base = train.agg(F.avg("label")).first()[0]
    label, p = held.is_detractor.astype(float), held.detractor_probability.clip(1e-9, 1 - 1e-9)
    loss = -np.mean(label * np.log(p) + (1 - label) * np.log(1 - p))
    base_loss = -np.mean(label * np.log(base) + (1 - label) * np.log(1 - base))
    assert abs(p.mean() - label.mean()) < 0.05
    assert loss < base_loss
    scored = nps.nps_detractor_classifier(spark, sf_dir)
    assert scored.count() == feats.count()
    assert scored.where(~F.col("detractor_probability").between(0, 1)).count() == 0


def test_version_changes_compare_only_ids_with_several_rows(spark):
    rows = spark.createDataFrame(
        [(1, "a", None, 0), (1, "a", None, 1), (2, "a", 1, 2), (2, "b", 1, 3), (3, "c", 1, 4), (None, "d", 1, 5), (None, "e", 1, 6)],
        "id long, name string, size int, _ord long",
    )
    changes = orders.version_changes(rows, "id", ["name"])
    assert [tuple(r) for r in changes.collect()] == [(2, 2, ["name"], "a", "b")]
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    wide = plan[plan.index("Expand"):]
    assert "LeftSemi" in wide
