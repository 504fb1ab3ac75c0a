"""Data-quality profiles of the raw layer.

The profile and the integrity report read each raw table once and combine
equal values before every shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrella.functions.values import strict_timestamp
from estrella.operators.keys import prefix_max_before
from estrella.operators.timejoin import event_micros
from estrella.plans.staging import staging_plans
from estrella.plans.warehouse import FACTS, warehouse_plans
from estrella.sources.tables import ORD, RAW_SCHEMAS, RAW_TABLES, read_table, read_tables

# Foreign keys between the raw tables: (child table, column, parent table, parent id).
RELATIONS = [
    ("sales_order", "customer_id", "shopper", "customer_id"),
    ("sales_order", "channel_id", "sales_channel", "channel_id"),
    ("sales_order", "store_id", "retail_store", "store_id"),
    ("sales_order", "billing_address_id", "address", "address_id"),
    ("sales_order", "shipping_address_id", "address", "address_id"),
    ("sales_order_item", "order_id", "sales_order", "order_id"),
    ("payment", "order_id", "sales_order", "order_id"),
    ("sales_order_item", "product_id", "product", "product_id"),
    ("web_session", "customer_id", "shopper", "customer_id"),
    ("nps_response", "customer_id", "shopper", "customer_id"),
    ("nps_response", "channel_id", "sales_channel", "channel_id"),
    ("address", "province_id", "province", "province_id"),
    ("product", "category_id", "product_category", "category_id"),
    ("product_category", "parent_id", "product_category", "category_id"),
    ("retail_store", "address_id", "address", "address_id"),
]


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row: rows, distinct first-column keys, exact-copy rows, null cells.

    Rows are grouped whole (null equal to null), then by key, so exact copies
    and hot keys are combined before each shuffle and the table is read once.
    """
    df = df.drop(ORD)
    key = df.columns[0]
    nulls = reduce(lambda a, b: a + b, [F.col(f"`{c}`").isNull().cast("long") for c in df.columns])
    whole = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = whole.groupBy(key).agg(
        F.sum("__copies").alias("__rows"), F.count(F.lit(1)).alias("__whole"), F.sum(nulls * F.col("__copies")).alias("__nulls")
    )
    rows, keys = F.coalesce(F.sum("__rows"), F.lit(0)), F.count(key)
    return per_key.agg(
        rows.alias("row_count"),
        keys.alias("distinct_keys"),
        (rows - keys).alias("repeated_key_rows"),
        (rows - F.coalesce(F.sum("__whole"), F.lit(0))).alias("exact_copy_rows"),
        F.coalesce(F.sum("__nulls"), F.lit(0)).alias("null_cells"),
    ).select(F.lit(name).alias("table_name"), "*")


def raw_key_profile_of(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile_table(n, df) for n, df in tables.items()])


def raw_key_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, distinct keys, repeated keys, exact copies and nulls per raw table."""
    tables = {}
    for name in RAW_TABLES:
        df = read_table(spark, raw_dir, name, ordered=False)
        if df is not None:
            tables[name] = df
    return raw_key_profile_of(tables)


def _profile_sql(name: str) -> str:
    cols = [part.split()[0] for part in RAW_SCHEMAS[name].split(", ")]
    nulls = " + ".join(f"(count(*) - count({c}))" for c in cols)
    return f"""SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {cols[0]}) AS distinct_keys,
  count(*) - count(DISTINCT {cols[0]}) AS repeated_key_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS exact_copy_rows,
  {nulls} AS null_cells
FROM {name}"""


RAW_KEY_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(n) for n in RAW_TABLES)


def referential_integrity_report_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Null, checked and dangling references of every relation whose two
    tables are present.

    Each table is read once and gives its own ids and its references, all as
    ``(parent table, id)``.  One grouped pass brings the references to an id
    together with the id itself; a value held by a third of all rows is one
    row per input partition before that shuffle.
    """
    relations = [r for r in RELATIONS if r[0] in tables and r[2] in tables]
    own_ids = {parent: pid for _, _, parent, pid in relations}
    own = -1
    parts = []
    for name, df in tables.items():
        values = [(parent, col, i) for i, (child, col, parent, _) in enumerate(relations) if child == name]
        if name in own_ids:
            values.append((name, own_ids[name], own))
        if values:
            parts.append(df.select(F.inline(F.array(*[
                F.struct(F.lit(parent).alias("parent"), F.col(col).alias("id"), F.lit(i).alias("source"))
                for parent, col, i in values
            ]))))
    ids = reduce(DataFrame.unionByName, parts).groupBy("parent", "id").agg(
        F.bool_or(F.col("source") == own).alias("known"),
        *[F.count_if(F.col("source") == i).alias(f"n{i}") for i in range(len(relations))],
    )
    counts = ids.select("id", "known", F.inline(F.array(*[
        F.struct(F.lit(i).alias("source"), F.col(f"n{i}").alias("n")) for i in range(len(relations))
    ]))).where("n > 0")
    absent = F.col("id").isNotNull() & ~F.col("known")
    found = counts.groupBy("source").agg(
        F.sum(F.when(F.col("id").isNull(), F.col("n"))).alias("null_refs"),
        F.sum(F.when(F.col("id").isNotNull(), F.col("n"))).alias("checked"),
        F.sum(F.when(absent, F.col("n"))).alias("missing"),
        F.count_if(absent).alias("missing_ids"),
    )
    names = [(i, f"{child}.{col}") for i, (child, col, _, _) in enumerate(relations)]
    report = ids.sparkSession.createDataFrame(names, "source INT, relation STRING").join(found, "source", "left")
    measures = ("null_refs", "checked", "missing", "missing_ids")
    return report.select("relation", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in measures])


def referential_integrity_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Null and dangling foreign keys for every relation between the raw tables."""
    tables = {}
    for name in RAW_TABLES:
        df = read_table(spark, raw_dir, name, ordered=False)
        if df is not None:
            tables[name] = df
    return referential_integrity_report_of(tables)


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{col}' AS relation, count(*) FILTER (WHERE {col} IS NULL) AS null_refs,
  count({col}) AS checked,
  count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pid} FROM {p} WHERE {pid} IS NOT NULL)) AS missing,
  count(DISTINCT {col}) FILTER (WHERE {col} NOT IN (SELECT {pid} FROM {p} WHERE {pid} IS NOT NULL)) AS missing_ids
FROM {c}"""
    for c, col, p, pid in RELATIONS
)


def fact_key_coverage_of(facts: dict[str, DataFrame]) -> DataFrame:
    """Per fact and dimension key: rows, resolved keys, unresolved keys and
    the resolved share.  Unknown or null natural ids become null keys (there
    is no unknown member), so this is where they show up in the warehouse."""
    parts = []
    for name, fact in facts.items():
        keys = [c for c in fact.columns if c.endswith("_key")]
        counts = fact.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(c).alias(c) for c in keys])
        pairs = ", ".join(f"'{k}', `{k}`" for k in keys)
        long = counts.selectExpr(f"'{name}' AS fact_table", "__rows AS rows", f"stack({len(keys)}, {pairs}) AS (key_column, resolved)")
        parts.append(long)
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "fact_table", "key_column", "rows", "resolved",
        (F.col("rows") - F.col("resolved")).alias("unresolved"),
        F.when(F.col("rows") > 0, F.col("resolved") / F.col("rows")).alias("resolved_share"),
    )


def fact_key_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How many fact rows found their dimension key, per fact and key."""
    tables = read_tables(spark, raw_dir)
    plans = warehouse_plans(staging_plans(tables, spark), tables)
    return fact_key_coverage_of({f.name: plans[f.name] for f in FACTS})


def order_date_gaps_of(orders: DataFrame) -> DataFrame:
    """Runs of calendar days, between the first and last order day, on which
    no order has a readable order time; the date dimension leaves them out.

    Days form a small domain (one row per calendar day), so the runs are
    found with one ordered window over the missing days."""
    days = orders.select(strict_timestamp("created_at").cast("date").alias("d")).where(F.col("d").isNotNull()).distinct()
    span = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    missing = calendar.join(days, "d", "left_anti")
    run = F.date_sub(F.col("d"), F.row_number().over(Window.orderBy("d")).cast("int"))
    return (
        missing.withColumn("__run", run)
        .groupBy("__run")
        .agg(F.min("d").alias("gap_start"), F.max("d").alias("gap_end"), F.count(F.lit(1)).cast("int").alias("missing_days"))
        .drop("__run")
    )


def order_date_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calendar days without orders inside the span of the date dimension."""
    return order_date_gaps_of(read_table(spark, raw_dir, "sales_order"))


ORDER_DATE_GAPS_SQL = r"""
WITH d AS (
  SELECT DISTINCT CAST(CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                            THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END AS DATE) AS d
  FROM sales_order),
c AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM d),
m AS (SELECT d FROM c EXCEPT SELECT d FROM d WHERE d IS NOT NULL),
r AS (SELECT d, d - CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS run FROM m)
SELECT min(d) AS gap_start, max(d) AS gap_end, CAST(count(*) AS INTEGER) AS missing_days FROM r GROUP BY run
"""


# Event time of each table whose rows arrive roughly in event order.
EVENT_TIMES = {
    "sales_order": "created_at",
    "payment": "created_at",
    "web_session": "started_at",
    "nps_response": "responded_at",
}

_HOUR_US = 3_600_000_000


def arrival_lateness_of(tables: dict[str, DataFrame]) -> DataFrame:
    """How far rows arrive behind the event time already seen, per table.

    A row is late by ``max(event time of earlier rows in file order) - own
    event time`` when that is positive.  Rows without a readable event time
    are left out.  Knowing the lateness tells a streaming job how long a
    watermark delay it needs."""
    parts = []
    for name, column in EVENT_TIMES.items():
        df = tables.get(name)
        if df is None:
            continue
        when = strict_timestamp(column) if dict(df.dtypes)[column] == "string" else F.col(column)
        events = df.select(ORD, event_micros(when).alias("__t")).where(F.col("__t").isNotNull())
        seen = prefix_max_before(events, ORD, "__t", "__seen")
        late = F.greatest(F.col("__seen") - F.col("__t"), F.lit(0))
        parts.append(
            seen.agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum((late > 0).cast("long")).alias("late_rows"),
                F.sum((late > _HOUR_US).cast("long")).alias("late_over_1h"),
                F.sum((late > 24 * _HOUR_US).cast("long")).alias("late_over_1d"),
                (F.max(late) / F.lit(float(_HOUR_US))).alias("max_late_hours"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def arrival_lateness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per event table: rows that arrive after later events, and how late."""
    return arrival_lateness_of({n: read_table(spark, raw_dir, n) for n in EVENT_TIMES})


def _lateness_sql(name: str, column: str) -> str:
    t = (
        rf"CASE WHEN regexp_full_match({column}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') "
        rf"THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S') END"
        if name == "sales_order"
        else column
    )
    return f"""SELECT '{name}' AS table_name, count(*) AS rows,
  count(*) FILTER (WHERE late > 0) AS late_rows, count(*) FILTER (WHERE late > 3600000000) AS late_over_1h,
  count(*) FILTER (WHERE late > 86400000000) AS late_over_1d, max(late) / 3600000000.0 AS max_late_hours
FROM (SELECT greatest(coalesce(max(t) OVER (ORDER BY _ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t, 0), 0) AS late
      FROM (SELECT _ord, epoch_us({t}) AS t FROM (SELECT row_number() OVER () AS _ord, * FROM {name})) WHERE t IS NOT NULL)"""


ARRIVAL_LATENESS_SQL = "\nUNION ALL\n".join(_lateness_sql(n, c) for n, c in EVENT_TIMES.items())
