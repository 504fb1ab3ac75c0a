"""Structured Streaming jobs over arriving raw rows.

Every job keeps its progress in a checkpoint folder (offsets, and state for
de-duplication and aggregation), so a restart after a stop resumes where the
last committed micro-batch ended.  Append outputs use Spark's file sink,
which commits each batch exactly once; upsert outputs use
:class:`~estrella.streaming.sinks.UpsertLog`.

Each ``run_*`` function drains what has arrived (``availableNow`` trigger)
and returns the output as it stands; a long-running deployment passes its
own trigger.  The ``streaming_*`` functions run a job over a raw folder into
fresh folders below the shared work folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estrella.functions.values import money, normalised_label, seconds_between, strict_timestamp
from estrella.operators.timejoin import event_instant, hour_start, micros_to_ntz
from estrella.plans.nps import nps_counts, nps_score
from estrella.plans.orders import ORDER_COLUMNS, first_names, raw
from estrella.session import fresh_dir
from estrella.sources.tables import RAW_SCHEMAS, is_missing
from estrella.streaming.sinks import EPOCH, UpsertLog
from estrella.streaming.sources import ARRIVAL, arriving


def _drain(stream_writer) -> None:
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    base = fresh_dir(spark, label)
    return f"{base}/out", f"{base}/checkpoint"


# ------------------------------------------------------------ order ingest


def run_order_ingest(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Append each arriving order row unless an identical row (all columns,
    null equal to null) arrived before; seen rows are kept in the state."""
    rows = arriving(spark, source, "sales_order", max_files).drop(ARRIVAL).dropDuplicates(ORDER_COLUMNS)
    _drain(rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint))
    return spark.read.schema(RAW_SCHEMAS["sales_order"]).parquet(out)


def streaming_order_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream raw orders into a staged order table without re-sent copies."""
    out, ckpt = _dirs(spark, "order-ingest")
    return run_order_ingest(spark, raw_dir, out, ckpt)


# ------------------------------------------------------ session enrichment


def run_session_enrichment(
    spark: SparkSession, source: str, shopper: DataFrame, out: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Enrich each new session once with its customer's segment (first
    shopper row per customer) and its duration in whole seconds."""
    # The lookup side is computed once and checkpointed, not per micro-batch.
    segments = (
        first_names(shopper, "customer_id", "segment", "segment").withColumnRenamed("customer_id", "__cid").checkpoint()
    )
    sessions = arriving(spark, source, "web_session", max_files).drop(ARRIVAL).dropDuplicates(["session_id"])
    enriched = sessions.join(segments, F.col("customer_id") == F.col("__cid"), "left").select(
        "session_id",
        "customer_id",
        "started_at",
        seconds_between("started_at", "ended_at").cast("long").alias("duration_seconds"),
        normalised_label("device").alias("device"),
        "segment",
    )
    _drain(enriched.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint))
    return spark.read.parquet(out)


def streaming_session_enrichment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream web sessions, each enriched once with segment and duration."""
    out, ckpt = _dirs(spark, "session-enrichment")
    return run_session_enrichment(spark, raw_dir, raw(spark, raw_dir, "shopper"), out, ckpt)


# ---------------------------------------------------------- hourly sessions


def _hour_counts(sessions: DataFrame, hour) -> DataFrame:
    return sessions.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("customer_id").alias("identified"),
        F.sum(F.col("customer_id").isNull().cast("long")).alias("anonymous"),
    )


def run_hourly_sessions(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Hourly session counts that take late rows whenever they arrive."""
    sessions = arriving(spark, source, "web_session", max_files).drop(ARRIVAL).dropDuplicates(["session_id"])
    counts = _hour_counts(sessions, hour_start("started_at"))
    sink = UpsertLog(out, ["hour_start"])
    _drain(counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint))
    return sink.read(spark, counts.schema)


def streaming_hourly_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream web sessions into hourly counts that accept late rows."""
    out, ckpt = _dirs(spark, "hourly-sessions")
    return run_hourly_sessions(spark, raw_dir, out, ckpt)


LATE_DELAY = "24 hours"


def run_late_session_drop(
    spark: SparkSession, source: str, out: str, checkpoint: str, delay: str = LATE_DELAY, max_files: int | None = None
) -> DataFrame:
    """Hourly session counts under an event-time watermark of ``delay``.

    Once the watermark has passed an hour its count is final, and sessions that
    arrive later are discarded.  Hours that are still open are in the result with
    what has arrived so far; the state holds only these.

    The watermark moves between batches, and Spark judges a batch's rows against
    the one reached by the batch before.  A late row may therefore still count in
    the batch that made it late and in the next."""
    sessions = (
        arriving(spark, source, "web_session", max_files)
        .drop(ARRIVAL)
        .withColumn("__ts", event_instant("started_at"))
        .withWatermark("__ts", delay)
        .dropDuplicatesWithinWatermark(["session_id"])
    )
    counts = _hour_counts(sessions, F.window("__ts", "1 hour")).select(
        micros_to_ntz(F.unix_micros(F.col("hour_start.start"))).alias("hour_start"), "sessions", "identified", "anonymous"
    )
    sink = UpsertLog(out, ["hour_start"])
    _drain(counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint))
    return sink.read(spark, counts.schema)


# ----------------------------------------------------------- payment status


def run_payment_status(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Per order: payments, approved and refunded sums, last status, upserted."""
    pays = (
        arriving(spark, source, "payment", max_files)
        .drop(ARRIVAL)
        .dropDuplicates(["payment_id"])
        .where(F.col("order_id").isNotNull())
    )
    agg = pays.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.when(F.col("status") == "approved", F.col("amount")).otherwise(F.lit(0.0))).alias("approved_amount"),
        F.sum(F.when(F.col("status") == "refunded", F.col("amount")).otherwise(F.lit(0.0))).alias("refunded_amount"),
        F.max(F.struct("created_at", "payment_id", "status")).alias("last"),
    )
    shaped = agg.select(
        "order_id", "payments", "approved_amount", "refunded_amount",
        F.col("last.status").alias("last_status"), F.col("last.created_at").alias("last_payment_at"),
    )
    sink = UpsertLog(out, ["order_id"])
    _drain(shaped.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint))
    return sink.read(spark, shaped.schema)


def streaming_payment_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream payments into an up-to-date payment status per order."""
    out, ckpt = _dirs(spark, "payment-status")
    return run_payment_status(spark, raw_dir, out, ckpt)


# ----------------------------------------------------------- nps by channel


def run_nps_by_channel(
    spark: SparkSession, source: str, channels: DataFrame, out: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Continuously updated NPS per channel; names from the channel table."""
    names = first_names(channels, "channel_id", "name", "channel_name").withColumnRenamed("channel_id", "__cid").checkpoint()
    responses = (
        arriving(spark, source, "nps_response", max_files)
        .drop(ARRIVAL)
        .dropDuplicates(["nps_id"])
        .where(F.col("score").between(0, 10))
    )
    counts = responses.groupBy("channel_id").agg(*nps_counts())

    def shape(batch: DataFrame) -> DataFrame:
        named = batch.join(names, F.col("channel_id") == F.col("__cid"), "left")
        return named.select("channel_id", "channel_name", "responses", "promoters", "passives", "detractors", nps_score())

    sink = UpsertLog(out, ["channel_id"], shape)
    _drain(counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint))
    return sink.read(spark, counts.schema)


def streaming_nps_by_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream survey responses into a continuously updated NPS per channel."""
    out, ckpt = _dirs(spark, "nps-by-channel")
    return run_nps_by_channel(spark, raw_dir, raw(spark, raw_dir, "sales_channel"), out, ckpt)


# ------------------------------------------------------------ daily revenue


def version_deltas(histories: DataFrame) -> DataFrame:
    """Retraction of each touched order's previous version and insertion of
    its new one, from the order's version history.

    Every history element carries the timestamp of the micro-batch it
    arrived in (Spark keeps that timestamp in its offset log and reuses it
    when a batch is replayed).  The elements of the newest timestamp are this
    batch's arrivals; the latest element before them is the version the
    order had until now, and the latest element overall is its new version.
    """
    newest = F.array_max(F.transform("history", lambda v: v["tag"]))
    new = F.array_max("history")
    prev = F.array_max(F.filter("history", lambda v: v["tag"] < newest))

    def delta(version, sign: int):
        return F.when(
            version.isNotNull() & version["order_date"].isNotNull(),
            F.struct(
                version["order_date"].alias("order_date"),
                version["customer_id"].alias("customer_id"),
                F.lit(sign).cast("long").alias("d_orders"),
                (version["cents"] * F.lit(sign)).alias("d_cents"),
            ),
        )

    changes = histories.select(F.explode(F.array(delta(prev, -1), delta(new, 1))).alias("d"))
    return changes.where(F.col("d").isNotNull()).select("d.*")


class _DailyRevenueSink:
    """Store the batch's deltas, then recompute and upsert the days they touch."""

    def __init__(self, out: str):
        self.deltas = f"{out.rstrip('/')}/deltas"
        self.daily = UpsertLog(f"{out.rstrip('/')}/daily", ["order_date"])

    def __call__(self, histories: DataFrame, epoch_id: int) -> None:
        spark = histories.sparkSession
        batch = version_deltas(histories).withColumn("order_month", F.trunc("order_date", "month"))
        # The recompute reads only touched months; a month is written by a task for each day.
        path = f"{self.deltas}/batch_epoch={epoch_id}"
        batch.repartition("order_date").write.mode("overwrite").partitionBy("order_month").parquet(path)
        batch = spark.read.schema(batch.schema).parquet(path)  # the stateful step runs once
        months = [r.order_month for r in batch.select("order_month").distinct().collect()]
        if not months:
            return
        days = batch.select("order_date").distinct()
        touched = (
            spark.read.parquet(self.deltas)
            .where(F.col("order_month").isin(months))
            .join(days, "order_date", "left_semi")
        )
        per_customer = touched.groupBy("order_date", "customer_id").agg(
            F.sum("d_orders").alias("n"), F.sum("d_cents").alias("c")
        )
        per_day = per_customer.groupBy("order_date").agg(
            F.sum("n").alias("orders"),
            (F.sum("c").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("revenue"),
            F.sum(((F.col("n") > 0) & F.col("customer_id").isNotNull()).cast("long")).alias("customers"),
        )
        self.daily(per_day, epoch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        days = T.StructType.fromDDL("order_date DATE, orders BIGINT, revenue DECIMAL(18,2), customers BIGINT")
        daily = self.daily.read(spark, days)
        return daily.where(F.col("orders") > 0).select("order_date", "orders", "revenue", "customers")


def run_daily_revenue(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Daily orders, revenue and customers that follow order amendments.

    A streaming aggregation keyed by order id keeps each order's (short)
    version history in Spark's state store; per batch, the sink turns the
    histories of the touched orders into retract/insert deltas, stores them
    by month and recomputes only the days they touch.  Months are partitions
    of the delta table, so a batch reads just the months it changed.
    """
    rows = (
        arriving(spark, source, "sales_order", max_files)
        .where(F.col("order_id").isNotNull())
        .withColumn("__tag", F.current_timestamp())
    )
    version = F.struct(
        F.col("__tag").alias("tag"),
        F.col(f"{ARRIVAL}.file").alias("file"),
        F.col(f"{ARRIVAL}.row").alias("row"),
        strict_timestamp("created_at").cast("date").alias("order_date"),
        F.col("customer_id").alias("customer_id"),
        (money("total_amount") * 100).cast("long").alias("cents"),
    )
    histories = rows.groupBy("order_id").agg(F.collect_list(version).alias("history"))
    sink = _DailyRevenueSink(out)
    _drain(histories.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint))
    return sink.read(spark)


def streaming_daily_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream orders into daily revenue that follows order amendments."""
    out, ckpt = _dirs(spark, "daily-revenue")
    return run_daily_revenue(spark, raw_dir, out, ckpt)


# ------------------------------------------------------------ unpaid orders


PAYMENT_TERM = "24 hours"


def run_unpaid_orders(
    spark: SparkSession, source: str, out: str, checkpoint: str, term: str = PAYMENT_TERM, max_files: int | None = None
) -> DataFrame:
    """Orders without an approved payment within ``term``, followed as orders
    and payments arrive.

    Both tables feed one aggregation per order id, so neither stream waits
    for the other: it keeps the order's last version in file order, its first
    approved payment and its latest payment row.  A payment that arrives late
    therefore still withdraws its order.  An order is listed once its term
    has passed by the latest payment time seen so far.

    ``<out>/orders`` keeps what is known of every order.  After each batch the
    list as it then stands is written to ``<out>/unpaid``; the latest one, which
    is returned, is read by :func:`unpaid_orders`.
    """
    version = F.struct(
        f"{ARRIVAL}.file", f"{ARRIVAL}.row", "customer_id", "total_amount", strict_timestamp("created_at").alias("ordered_at")
    )
    orders = arriving(spark, source, "sales_order", max_files).where(F.col("order_id").isNotNull())
    orders = orders.select("order_id", version.alias("version"))
    payments = arriving(spark, source, "payment", max_files).select(
        "order_id",
        F.when(F.col("status") == "approved", F.col("created_at")).alias("approved_at"),
        F.col("created_at").alias("seen_at"),
    )
    state = (
        orders.unionByName(payments, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(F.max("version").alias("version"), F.min("approved_at").alias("approved_at"), F.max("seen_at").alias("seen_at"))
        .select("order_id", "version.customer_id", "version.total_amount", "version.ordered_at", "approved_at", "seen_at")
    )
    known = UpsertLog(f"{out}/orders", ["order_id"])

    def update_list(batch: DataFrame, epoch_id: int) -> None:
        known(batch, epoch_id)
        latest = known.read(batch.sparkSession, batch.schema)
        due = F.col("ordered_at") + F.expr(f"INTERVAL {term}")
        late = F.col("approved_at").isNull() | (F.col("approved_at") > due)
        unpaid = latest.where(late & (due <= latest.agg(F.max("seen_at")).scalar()))
        unpaid = unpaid.select("order_id", "customer_id", "total_amount", "ordered_at")
        unpaid.write.mode("overwrite").parquet(f"{out}/unpaid/{EPOCH}={epoch_id}")

    _drain(state.writeStream.outputMode("update").foreachBatch(update_list).option("checkpointLocation", checkpoint))
    return unpaid_orders(spark, out)


def unpaid_orders(spark: SparkSession, out: str) -> DataFrame:
    """The current list of unpaid orders below ``out``."""
    schema = "order_id BIGINT, customer_id BIGINT, total_amount DOUBLE, ordered_at TIMESTAMP_NTZ"
    try:
        lists = spark.read.schema(f"{schema}, {EPOCH} BIGINT").parquet(f"{out}/unpaid")
    except AnalysisException as err:
        if is_missing(err):
            return spark.createDataFrame([], schema)
        raise
    # An empty list still has its folder.  Those of earlier lists are not read.
    epochs = [int(file.split(f"{EPOCH}=")[1].split("/")[0]) for file in lists.inputFiles()]
    return lists.where(F.col(EPOCH) == max(epochs, default=-1)).drop(EPOCH)


def streaming_unpaid_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream orders and payments into the list of orders to send a reminder for."""
    out, ckpt = _dirs(spark, "unpaid-orders")
    return run_unpaid_orders(spark, raw_dir, out, ckpt)


UNPAID_ORDERS_SQL = r"""
WITH o AS (
  SELECT order_id, customer_id, total_amount,
    CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END AS ordered_at
  FROM (SELECT row_number() OVER () AS _ord, * FROM sales_order)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ord DESC) = 1)
SELECT order_id, customer_id, total_amount, ordered_at FROM o
WHERE ordered_at + INTERVAL 24 HOUR <= (SELECT max(created_at) FROM payment)
  AND NOT EXISTS (SELECT 1 FROM payment p WHERE p.order_id = o.order_id AND p.status = 'approved'
                  AND p.created_at <= o.ordered_at + INTERVAL 24 HOUR)
"""


__all__ = [
    "run_daily_revenue",
    "run_hourly_sessions",
    "run_late_session_drop",
    "run_nps_by_channel",
    "run_order_ingest",
    "run_payment_status",
    "run_session_enrichment",
    "run_unpaid_orders",
]
