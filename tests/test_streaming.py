"""Streaming jobs fed in several arrivals, restarted part-way, compared with
the batch answer over the whole table."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
import random
import time

import pyarrow.parquet as pq

from estrella.plans import nps, orders
from estrella.sources.tables import RAW_SCHEMAS, read_table
from estrella.streaming import jobs
from tests.compare import assert_same_rows
from tests.conftest import duck_for


def _arrivals(src_dir: str, name: str, dest: str, parts: int) -> list[str]:
    """Split a table, in row order, into ``parts`` files named in arrival order."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stage(paths: list[str], folder: str, upto: int) -> None:
    """Make the first ``upto`` files visible in ``folder``, oldest first."""
    os.makedirs(folder, exist_ok=True)
    now = time.time()
    for i, p in enumerate(paths[:upto]):
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)
            os.utime(target, (now - 1000 + i, now - 1000 + i))


def _run_twice(run, sf_dir, name, workdir, parts=4):
    src = os.path.join(workdir, "parts")
    os.makedirs(src)
    paths = _arrivals(sf_dir, name, src, parts)
    folder = os.path.join(workdir, "arriving")
    out, ckpt = os.path.join(workdir, "out"), os.path.join(workdir, "ckpt")
    _stage(paths, folder, parts // 2)
    run(folder, out, ckpt)
    _stage(paths, folder, parts)
    return run(folder, out, ckpt)


def test_daily_revenue_follows_amendments_across_restarts(spark, sf_dir, workdir):
    got = _run_twice(lambda f, o, c: jobs.run_daily_revenue(spark, f, o, c, max_files=1), sf_dir, "sales_order", workdir)
    assert_same_rows(got, duck_for(sf_dir).execute(orders.DAILY_SALES_SQL).fetchdf())


def test_order_ingest_drops_only_exact_copies(spark, sf_dir, workdir):
    got = _run_twice(lambda f, o, c: jobs.run_order_ingest(spark, f, o, c, max_files=1), sf_dir, "sales_order", workdir)
    assert_same_rows(got, duck_for(sf_dir).execute("SELECT DISTINCT * FROM sales_order").fetchdf())


def test_hourly_sessions_count_late_rows(spark, sf_dir, workdir):
    got = _run_twice(lambda f, o, c: jobs.run_hourly_sessions(spark, f, o, c, max_files=1), sf_dir, "web_session", workdir)
    sql = """
    WITH s AS (SELECT * FROM web_session QUALIFY row_number() OVER (PARTITION BY session_id) = 1)
    SELECT date_trunc('hour', started_at) AS hour_start, count(*) AS sessions, count(customer_id) AS identified,
           count(*) - count(customer_id) AS anonymous
    FROM s GROUP BY 1"""
    assert_same_rows(got, duck_for(sf_dir).execute(sql).fetchdf())


def test_nps_by_channel_stream_equals_batch(spark, sf_dir, workdir):
    channels = read_table(spark, sf_dir, "sales_channel")
    got = _run_twice(
        lambda f, o, c: jobs.run_nps_by_channel(spark, f, channels, o, c, max_files=1), sf_dir, "nps_response", workdir
    )
    assert_same_rows(got, duck_for(sf_dir).execute(nps.NPS_BY_CHANNEL_SQL).fetchdf())


def test_payment_status_upserts_by_order(spark, sf_dir, workdir):
    got = _run_twice(lambda f, o, c: jobs.run_payment_status(spark, f, o, c, max_files=1), sf_dir, "payment", workdir)
    sql = """
    WITH p AS (SELECT * FROM payment WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY payment_id) = 1)
    SELECT order_id, count(*) AS payments,
           sum(CASE WHEN status = 'approved' THEN amount ELSE 0 END) AS approved_amount,
           sum(CASE WHEN status = 'refunded' THEN amount ELSE 0 END) AS refunded_amount,
           arg_max(status, (created_at, payment_id)) AS last_status, max(created_at) AS last_payment_at
    FROM p GROUP BY order_id"""
    assert_same_rows(got, duck_for(sf_dir).execute(sql).fetchdf(), rel=1e-9)


def test_session_enrichment_once_per_session(spark, sf_dir, workdir):
    shopper = read_table(spark, sf_dir, "shopper")
    got = _run_twice(
        lambda f, o, c: jobs.run_session_enrichment(spark, f, shopper, o, c, max_files=1), sf_dir, "web_session", workdir
    )
    sql = """
    WITH s AS (SELECT * FROM web_session QUALIFY row_number() OVER (PARTITION BY session_id) = 1),
    c AS (SELECT customer_id, segment FROM (SELECT row_number() OVER () AS _ord, * FROM shopper)
          QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ord) = 1)
    SELECT session_id, s.customer_id, started_at,
           CAST(trunc(epoch_us(ended_at - started_at) / 1000000.0) AS BIGINT) AS duration_seconds,
           lower(trim(device)) AS device, c.segment
    FROM s LEFT JOIN c ON s.customer_id = c.customer_id"""
    assert_same_rows(got, duck_for(sf_dir).execute(sql).fetchdf())


def test_late_sessions_are_dropped_after_the_watermark(spark, workdir):
    """Every hour's count lies between that of a watermark that moves with each
    row and that of one that moves two batches later."""
    rng, start = random.Random(4), dt.datetime(2024, 3, 1)
    # Made-up sessions: mostly in order, some up to three days late, some sent twice.
    rows = [(i, None, start + dt.timedelta(minutes=11 * i - rng.choice([0, 0, 0, 900, 4000])), None, "ad", "pc") for i in range(1200)]
    rows = [row for row in rows for _ in range(rng.choice([1, 1, 1, 2]))]
    size = -(-len(rows) // 10)
    for low in range(0, len(rows), size):
        part = spark.createDataFrame(rows[low : low + size], RAW_SCHEMAS["web_session"])
        part.coalesce(1).write.mode("append").parquet(f"{workdir}/web_session")

    def counted(seen_before):
        """Sessions per hour that aren't late given the first ``seen_before(i)`` rows."""
        greatest = [start - dt.timedelta(days=99)]
        for row in rows:
            greatest.append(max(greatest[-1], row[2]))
        hours = defaultdict(set)
        for i, row in enumerate(rows):
            hour = row[2].replace(minute=0)
            if greatest[seen_before(i)] - dt.timedelta(hours=24) < hour + dt.timedelta(hours=1):
                hours[hour].add(row[0])
        return {hour: len(ids) for hour, ids in hours.items()}

    got = jobs.run_late_session_drop(spark, workdir, f"{workdir}/out", f"{workdir}/ckpt", max_files=1)
    got = {r.hour_start: r.sessions for r in got.collect()}
    least, most = counted(lambda i: i), counted(lambda i: max(0, i // size - 1) * size)
    assert least.keys() <= got.keys() <= most.keys()
    assert all(least.get(hour, 0) <= n <= most[hour] for hour, n in got.items())
    assert max(r[2] for r in rows).replace(minute=0) in got  # an hour still open
    assert sum(got.values()) < len({r[0] for r in rows})


def test_unpaid_orders_follow_late_payments_across_restarts(spark, sf_dir, workdir):
    folder = os.path.join(workdir, "arriving")
    for name in ("sales_order", "payment"):
        os.makedirs(f"{workdir}/{name}")
        _stage(_arrivals(sf_dir, name, f"{workdir}/{name}", 3), f"{folder}/{name}", 2 if name == "payment" else 3)
    out, ckpt = f"{workdir}/out", f"{workdir}/ckpt"
    jobs.run_unpaid_orders(spark, folder, out, ckpt)
    _stage([f"{workdir}/payment/payment-{i:03d}.parquet" for i in range(3)], f"{folder}/payment", 3)
    got = jobs.run_unpaid_orders(spark, folder, out, ckpt)
    assert_same_rows(got, duck_for(sf_dir).execute(jobs.UNPAID_ORDERS_SQL).fetchdf())


def test_unpaid_orders_by_hand(spark, workdir):
    # Made-up orders: paid after exactly a day, a second later, by a rejected payment, not yet due, amended.
    def order(i, at):
        return i, None, None, None, None, None, 1.0, at

    def payment(i, order_id, at, status="approved"):
        return i, order_id, 1.0, dt.datetime.fromisoformat(at), "card", status, None, None

    day = "2024-01-01 10:00:00"
    rows = [order(1, day), order(2, day), order(3, day), order(4, "2024-01-09 10:00:01"), order(5, "bad"), order(5, day), order(6, day), order(6, "bad")]
    pays = [payment(1, 1, "2024-01-02 10:00:00"), payment(2, 2, "2024-01-02 10:00:01"), payment(3, 3, day, "rejected"),
            payment(4, None, "2024-01-10 10:00:00")]
    for name, data in (("sales_order", rows), ("payment", pays)):
        spark.createDataFrame(data, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{workdir}/raw/{name}")
    got = jobs.run_unpaid_orders(spark, f"{workdir}/raw", f"{workdir}/out", f"{workdir}/ckpt")
    assert sorted(r.order_id for r in got.collect()) == [2, 3, 5]
    assert sorted(r.order_id for r in jobs.unpaid_orders(spark, f"{workdir}/out").collect()) == [2, 3, 5]
