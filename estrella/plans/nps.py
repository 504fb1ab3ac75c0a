"""Net promoter score reports and a detractor-risk model.

Responses are de-duplicated by ``nps_id`` (repeats are exact copies) and
only scores 0 to 10 count: promoters score 9-10, passives 7-8, detractors
0-6, and NPS = 100 x (promoters - detractors) / responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estrella.functions.values import seconds_between
from estrella.plans.orders import current_orders, first_names, raw
from estrella.plans.sessions import distinct_sessions
from estrella.session import fresh_dir
from estrella.sources.tables import ORD


def valid_responses(nps: DataFrame) -> DataFrame:
    """Distinct responses with a score from 0 to 10."""
    return nps.drop(ORD).dropDuplicates(["nps_id"]).where(F.col("score").between(0, 10))


def nps_group(score: Column) -> Column:
    return (
        F.when(score >= 9, F.lit("promoter"))
        .when(score >= 7, F.lit("passive"))
        .otherwise(F.lit("detractor"))
    )


def nps_counts() -> list[Column]:
    s = F.col("score")
    return [
        F.count(F.lit(1)).alias("responses"),
        F.sum((s >= 9).cast("long")).alias("promoters"),
        F.sum(s.between(7, 8).cast("long")).alias("passives"),
        F.sum((s <= 6).cast("long")).alias("detractors"),
    ]


def nps_score() -> Column:
    return (F.lit(100.0) * (F.col("promoters") - F.col("detractors")) / F.col("responses")).alias("nps")


def nps_by_channel_of(nps: DataFrame, channels: DataFrame) -> DataFrame:
    agg = valid_responses(nps).groupBy("channel_id").agg(*nps_counts())
    names = first_names(channels, "channel_id", "name", "channel_name").withColumnRenamed("channel_id", "__cid")
    out = agg.join(names, F.col("channel_id") == F.col("__cid"), "left")
    return out.select("channel_id", "channel_name", "responses", "promoters", "passives", "detractors", nps_score())


def nps_by_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Net promoter score per sales channel (null channel included)."""
    return nps_by_channel_of(raw(spark, raw_dir, "nps_response"), raw(spark, raw_dir, "sales_channel"))


NPS_BY_CHANNEL_SQL = """
WITH r AS (SELECT * FROM nps_response WHERE score BETWEEN 0 AND 10
           QUALIFY row_number() OVER (PARTITION BY nps_id) = 1),
ch AS (SELECT channel_id, name FROM (SELECT row_number() OVER () AS _ord, * FROM sales_channel)
       QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY _ord) = 1)
SELECT r.channel_id, ch.name AS channel_name, count(*) AS responses,
       count(*) FILTER (WHERE score >= 9) AS promoters, count(*) FILTER (WHERE score BETWEEN 7 AND 8) AS passives,
       count(*) FILTER (WHERE score <= 6) AS detractors,
       100.0 * (count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score <= 6)) / count(*) AS nps
FROM r LEFT JOIN ch ON r.channel_id = ch.channel_id GROUP BY r.channel_id, ch.name
"""


def nps_monthly_trend_of(nps: DataFrame) -> DataFrame:
    agg = valid_responses(nps).groupBy(F.trunc(F.col("responded_at").cast("date"), "month").alias("month_start")).agg(
        *nps_counts()
    )
    return agg.select("month_start", "responses", "promoters", "passives", "detractors", nps_score())


def nps_monthly_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Net promoter score per month over all channels."""
    return nps_monthly_trend_of(raw(spark, raw_dir, "nps_response"))


NPS_MONTHLY_TREND_SQL = """
WITH r AS (SELECT * FROM nps_response WHERE score BETWEEN 0 AND 10
           QUALIFY row_number() OVER (PARTITION BY nps_id) = 1)
SELECT CAST(date_trunc('month', responded_at) AS DATE) AS month_start, count(*) AS responses,
       count(*) FILTER (WHERE score >= 9) AS promoters, count(*) FILTER (WHERE score BETWEEN 7 AND 8) AS passives,
       count(*) FILTER (WHERE score <= 6) AS detractors,
       100.0 * (count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score <= 6)) / count(*) AS nps
FROM r GROUP BY 1
"""


def latest_response_groups(nps: DataFrame) -> DataFrame:
    """``(customer_id, nps_group, score)`` from each customer's latest valid
    response (latest ``responded_at``, ties to the larger ``nps_id``)."""
    r = valid_responses(nps).where(F.col("customer_id").isNotNull())
    latest = r.groupBy("customer_id").agg(F.max(F.struct("responded_at", "nps_id", "score")).alias("l"))
    return latest.select("customer_id", nps_group(F.col("l.score")).alias("nps_group"), F.col("l.score").alias("score"))


def nps_vs_spend_of(nps: DataFrame, orders: DataFrame) -> DataFrame:
    groups = latest_response_groups(nps)
    spend = current_orders(orders).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount")
    )
    joined = groups.join(spend.withColumnRenamed("customer_id", "__c"), F.col("customer_id") == F.col("__c"), "left")
    return joined.groupBy("nps_group").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("n").alias("buyers"),
        F.avg(F.coalesce(F.col("n"), F.lit(0))).cast("double").alias("avg_orders"),
        F.avg(F.coalesce(F.col("amount"), F.lit(0.0))).alias("avg_revenue"),
    )


def nps_vs_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order counts and spend of promoters, passives and detractors."""
    return nps_vs_spend_of(raw(spark, raw_dir, "nps_response"), raw(spark, raw_dir, "sales_order"))


NPS_VS_SPEND_SQL = """
WITH r AS (SELECT * FROM nps_response WHERE score BETWEEN 0 AND 10 AND customer_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY nps_id) = 1),
g AS (SELECT customer_id, CASE WHEN score >= 9 THEN 'promoter' WHEN score >= 7 THEN 'passive' ELSE 'detractor' END
             AS nps_group
      FROM r QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY responded_at DESC, nps_id DESC) = 1),
o AS (SELECT row_number() OVER () AS _ord, * FROM sales_order),
cur AS (SELECT * FROM o WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ord DESC) = 1),
sp AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS amount FROM cur
       WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT nps_group, count(*) AS customers, count(sp.n) AS buyers, avg(coalesce(sp.n, 0)) AS avg_orders,
       avg(coalesce(sp.amount, 0.0)) AS avg_revenue
FROM g LEFT JOIN sp USING (customer_id) GROUP BY nps_group
"""

FEATURES = ["orders", "revenue", "sessions", "avg_session_minutes", "responses", "mean_earlier_score",
            "last_delivery_hours", "recent_delivery"]


def detractor_features(
    nps: DataFrame, orders: DataFrame, web_session: DataFrame, shopper: DataFrame, shipment: DataFrame
) -> DataFrame:
    """One row per surveyed customer: behaviour features and the label
    (latest valid answer 0-6).  Only orders, sessions and deliveries up to that answer
    count, and earlier answers enter as their mean, so nothing that follows
    the label is a feature."""
    r = valid_responses(nps).where(F.col("customer_id").isNotNull())
    latest = r.groupBy("customer_id").agg(
        F.max(F.struct("responded_at", "nps_id", "score")).alias("l"),
        F.count(F.lit(1)).alias("responses"),
        F.sum("score").alias("score_sum"),
    )
    latest = latest.select(
        "customer_id",
        F.col("l.responded_at").alias("answered_at"),
        (F.col("l.score") <= 6).cast("double").alias("label"),
        F.col("responses").cast("double").alias("responses"),
        F.when(F.col("responses") > 1, (F.col("score_sum") - F.col("l.score")) / (F.col("responses") - 1))
        .otherwise(F.lit(-1.0))
        .alias("mean_earlier_score"),
    )
    answers = latest.select(F.col("customer_id").alias("__who"), "answered_at")

    def before_answer(events: DataFrame, at: str) -> DataFrame:
        own = (F.col("customer_id") == F.col("__who")) & (F.col(at) <= F.col("answered_at"))
        return events.join(answers, own).groupBy("customer_id")

    spend = before_answer(current_orders(orders), "order_at").agg(
        F.count(F.lit(1)).cast("double").alias("orders"), F.sum("total_amount").alias("revenue")
    )
    visits = before_answer(distinct_sessions(web_session), "started_at").agg(
        F.count(F.lit(1)).cast("double").alias("sessions"),
        F.avg(
            F.when(F.col("ended_at") >= F.col("started_at"), seconds_between("started_at", "ended_at") / 60.0)
        ).alias("avg_session_minutes"),
    )
    buyers = current_orders(orders).select(F.col("order_id").alias("__order"), "customer_id")
    parcels = shipment.dropDuplicates(["shipment_id"]).where("delivered_at >= shipped_at")
    arrived = before_answer(parcels.join(buyers, F.col("order_id") == F.col("__order")), "delivered_at").agg(
        F.max_by(seconds_between("shipped_at", "delivered_at") / 3600.0, "delivered_at").alias("last_delivery_hours"),
        F.max((F.col("delivered_at") > F.col("answered_at") - F.expr("interval 30 days")).cast("double")).alias("recent_delivery"),
    )
    segments = first_names(shopper, "customer_id", "segment", "segment")
    out = latest
    for extra in (spend, visits, arrived, segments):
        out = out.join(extra.withColumnRenamed("customer_id", "__c"), F.col("customer_id") == F.col("__c"), "left")
        out = out.drop("__c")
    out = out.fillna(0.0, subset=[c for c in FEATURES if c not in ("mean_earlier_score",)])
    return out.fillna("unknown", subset=["segment"])


def fit_detractor_model(features: DataFrame):
    """A logistic regression over the features, trained on the executors."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    stages = [
        StringIndexer(inputCol="segment", outputCol="segment_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["segment_ix"], outputCols=["segment_vec"]),
        VectorAssembler(inputCols=FEATURES + ["segment_vec"], outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(features)


def detractor_scores(model, features: DataFrame) -> DataFrame:
    """``customer_id, segment, is_detractor, detractor_probability``.

    The score is written as a plain expression of the fitted weights, so tasks
    carry only numbers, not the model and its training summary."""
    regression, segments = model.stages[-1], model.stages[0].labels
    weights = [float(w) for w in regression.coefficients.toArray()]
    score = F.lit(float(regression.intercept))
    for name, weight in zip(FEATURES, weights):
        score = score + F.col(name) * F.lit(weight)
    for segment, weight in zip(segments, weights[len(FEATURES):]):
        score = score + F.when(F.col("segment") == F.lit(segment), F.lit(weight)).otherwise(F.lit(0.0))
    return features.select(
        "customer_id",
        "segment",
        F.col("label").cast("boolean").alias("is_detractor"),
        (1 / (1 + F.exp(-score))).alias("detractor_probability"),
    )


def nps_detractor_classifier(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each surveyed customer's modelled chance of answering 0 to 6."""
    tables = ("nps_response", "sales_order", "web_session", "shopper", "shipment")
    # Stored once: every step of the fit reads the features again.
    path = fresh_dir(spark, "detractor-features")
    detractor_features(*[raw(spark, raw_dir, name) for name in tables]).write.parquet(path)
    features = spark.read.parquet(path)
    return detractor_scores(fit_detractor_model(features), features)
