"""Reports over products, categories and order lines.

Order lines are de-duplicated by ``order_item_id`` (a repeated id is an
exact copy).  Line measures are aggregated per product or per category
*before* they meet the small category tables, so the hot product that holds
a tenth of all lines is reduced map-side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrella.operators.dedupe import keep_first
from estrella.operators.hierarchy import ancestor_pairs, ancestor_paths
from estrella.plans.orders import raw
from estrella.sources.tables import ORD


def distinct_lines(items: DataFrame) -> DataFrame:
    """One row per ``order_item_id`` (copies are identical, so any will do)."""
    return items.drop(ORD).dropDuplicates(["order_item_id"])


def product_categories(product: DataFrame) -> DataFrame:
    """``(product_id, category_id)`` of the first product row per id."""
    return keep_first(product.select("product_id", "category_id", ORD), "product_id", keep_order=False)


def category_ancestor_paths_of(category: DataFrame) -> DataFrame:
    return ancestor_paths(category.drop(ORD), "category_id", "parent_id", "name")


def category_ancestor_paths(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Root, depth, name path and broken flag of every category."""
    return category_ancestor_paths_of(raw(spark, raw_dir, "product_category"))


CATEGORY_ANCESTOR_PATHS_SQL = """
WITH RECURSIVE walk(category_id, top, nxt, path, seen, depth) AS (
  SELECT category_id, category_id, parent_id, name, [category_id], 0 FROM product_category
  UNION ALL
  SELECT w.category_id, p.category_id, p.parent_id, p.name || ' > ' || w.path,
         list_append(w.seen, p.category_id), w.depth + 1
  FROM walk w JOIN product_category p ON w.nxt = p.category_id
  WHERE NOT list_contains(w.seen, w.nxt))
SELECT category_id, top AS root_id, CAST(depth AS INTEGER) AS depth, path,
       nxt IS NOT NULL AS broken
FROM walk QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY depth DESC) = 1
"""


def category_sales_rollup_of(items: DataFrame, product: DataFrame, category: DataFrame) -> DataFrame:
    lines = distinct_lines(items)
    lines = lines.join(
        product_categories(product).withColumnRenamed("product_id", "__pid"),
        F.col("product_id") == F.col("__pid"),
        "left",
    )
    per_cat = lines.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
    )
    cats = category.drop(ORD)
    pairs = ancestor_pairs(cats, "category_id", "parent_id")
    # Known categories roll up through their ancestors; unknown and null ids
    # count only for themselves.
    rolled = per_cat.join(pairs, F.col("category_id") == F.col("node"), "left").select(
        F.when(F.col("node").isNull(), F.col("category_id")).otherwise(F.col("ancestor")).alias("category_id"),
        "lines", "units", "revenue",
    )
    agg = rolled.groupBy("category_id").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    names = cats.select(F.col("category_id").alias("__cid"), F.col("name").alias("category_name"))
    out = agg.join(names, F.col("category_id") == F.col("__cid"), "left")
    return out.select("category_id", "category_name", "lines", "units", "revenue")


def category_sales_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order line sales rolled up through the category hierarchy."""
    return category_sales_rollup_of(
        raw(spark, raw_dir, "sales_order_item"), raw(spark, raw_dir, "product"), raw(spark, raw_dir, "product_category")
    )


CATEGORY_SALES_ROLLUP_SQL = """
WITH RECURSIVE up(node, anc, nxt, seen) AS (
  SELECT category_id, category_id, parent_id, [category_id] FROM product_category
  UNION ALL
  SELECT u.node, p.category_id, p.parent_id, list_append(u.seen, p.category_id)
  FROM up u JOIN product_category p ON u.nxt = p.category_id
  WHERE NOT list_contains(u.seen, u.nxt)),
lines AS (SELECT * FROM sales_order_item QUALIFY row_number() OVER (PARTITION BY order_item_id) = 1),
pc AS (SELECT product_id, category_id FROM (SELECT row_number() OVER () AS _ord, * FROM product)
       QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ord) = 1),
per AS (SELECT pc.category_id, count(*) AS lines, sum(quantity) AS units, sum(quantity * unit_price) AS revenue
        FROM lines LEFT JOIN pc ON lines.product_id = pc.product_id GROUP BY pc.category_id),
rolled AS (SELECT coalesce(up.anc, per.category_id) AS category_id, lines, units, revenue
           FROM per LEFT JOIN up ON per.category_id = up.node)
SELECT r.category_id, c.name AS category_name, sum(lines) AS lines, sum(units) AS units, sum(revenue) AS revenue
FROM rolled r LEFT JOIN product_category c ON r.category_id = c.category_id
GROUP BY r.category_id, c.name
"""


def top_products_by_category_of(items: DataFrame, product: DataFrame, k: int = 3) -> DataFrame:
    lines = distinct_lines(items).where(F.col("product_id").isNotNull())
    per = lines.groupBy("product_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    per = per.join(
        product_categories(product).withColumnRenamed("product_id", "__pid"),
        F.col("product_id") == F.col("__pid"),
        "left",
    ).drop("__pid")
    w = Window.partitionBy("category_id").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = per.withColumn("rank_in_category", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank_in_category") <= k).select(
        "category_id", "rank_in_category", "product_id", "revenue", "lines"
    )


def top_products_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top three products by line revenue within each category."""
    return top_products_by_category_of(raw(spark, raw_dir, "sales_order_item"), raw(spark, raw_dir, "product"))


TOP_PRODUCTS_BY_CATEGORY_SQL = """
WITH lines AS (SELECT * FROM sales_order_item WHERE product_id IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY order_item_id) = 1),
pc AS (SELECT product_id, category_id FROM (SELECT row_number() OVER () AS _ord, * FROM product)
       QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ord) = 1),
per AS (SELECT l.product_id, pc.category_id, sum(quantity * unit_price) AS revenue, count(*) AS lines
        FROM lines l LEFT JOIN pc ON l.product_id = pc.product_id GROUP BY l.product_id, pc.category_id)
SELECT category_id, CAST(rn AS INTEGER) AS rank_in_category, product_id, revenue, lines FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY revenue DESC, product_id) AS rn FROM per)
WHERE rn <= 3
"""


def basket_size_histogram_of(items: DataFrame) -> DataFrame:
    per_order = distinct_lines(items).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q")
    )
    return per_order.groupBy(F.col("n").alias("lines")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("q").alias("units")
    )


def basket_size_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders by number of distinct order lines, with their units."""
    return basket_size_histogram_of(raw(spark, raw_dir, "sales_order_item"))


BASKET_SIZE_HISTOGRAM_SQL = """
WITH lines AS (SELECT * FROM sales_order_item QUALIFY row_number() OVER (PARTITION BY order_item_id) = 1),
per AS (SELECT order_id, count(*) AS n, sum(quantity) AS q FROM lines GROUP BY order_id)
SELECT n AS lines, count(*) AS orders, sum(q) AS units FROM per GROUP BY n
"""

MIN_SHARED_BASKETS = 3


def product_pair_affinity_of(items: DataFrame, min_baskets: int = MIN_SHARED_BASKETS) -> DataFrame:
    """Pairs of products in at least ``min_baskets`` baskets, with confidence.

    A pair can only reach the threshold if both products do, so products in
    fewer baskets are pruned before the self-join on ``order_id``.  Each
    basket then yields only the pairs of its frequent products; the join is
    an equi-join on the order id, whose oversized partitions adaptive
    execution splits across tasks.
    """
    baskets = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("support"))
    frequent = support.where(F.col("support") >= min_baskets)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select(F.col("order_id").alias("oa"), F.col("product_id").alias("product_a"))
    b = kept.select(F.col("order_id").alias("ob"), F.col("product_id").alias("product_b"))
    pairs = a.join(b, (F.col("oa") == F.col("ob")) & (F.col("product_a") < F.col("product_b")))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    counted = counted.where(F.col("baskets") >= min_baskets)
    sa = frequent.select(F.col("product_id").alias("__a"), F.col("support").alias("__sa"))
    sb = frequent.select(F.col("product_id").alias("__b"), F.col("support").alias("__sb"))
    out = counted.join(sa, F.col("product_a") == F.col("__a")).join(sb, F.col("product_b") == F.col("__b"))
    return out.select(
        "product_a", "product_b", "baskets",
        (F.col("baskets") / F.col("__sa")).alias("confidence_a_b"),
        (F.col("baskets") / F.col("__sb")).alias("confidence_b_a"),
    )


def product_pair_affinity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products bought together in at least three orders, confidence both ways."""
    return product_pair_affinity_of(raw(spark, raw_dir, "sales_order_item"))


PRODUCT_PAIR_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM sales_order_item WHERE product_id IS NOT NULL),
s AS (SELECT product_id, count(*) AS support FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT product_a, product_b, baskets, baskets / sa.support AS confidence_a_b, baskets / sb.support AS confidence_b_a
FROM p JOIN s sa ON p.product_a = sa.product_id JOIN s sb ON p.product_b = sb.product_id
"""


def unsold_products_of(product: DataFrame, items: DataFrame) -> DataFrame:
    first = keep_first(product, "product_id", keep_order=False)
    active = first.where(F.upper(F.trim(F.col("status"))) == F.lit("A"))
    sold = items.where(F.col("product_id").isNotNull()).select(F.col("product_id").alias("__sold")).distinct()
    unsold = active.join(sold, F.col("product_id") == F.col("__sold"), "left_anti")
    return unsold.select("product_id", "sku", "name", "category_id", "list_price", "created_at")


def unsold_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Active catalogue products that never appear on an order line."""
    return unsold_products_of(raw(spark, raw_dir, "product"), raw(spark, raw_dir, "sales_order_item"))


UNSOLD_PRODUCTS_SQL = """
WITH f AS (SELECT * FROM (SELECT row_number() OVER () AS _ord, * FROM product)
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ord) = 1)
SELECT product_id, sku, name, category_id, list_price, created_at FROM f
WHERE upper(trim(status)) = 'A'
  AND product_id NOT IN (SELECT product_id FROM sales_order_item WHERE product_id IS NOT NULL)
"""

TOP_PRODUCT_COUNT = 20


def approx_top_products_of(items: DataFrame, k: int = TOP_PRODUCT_COUNT) -> DataFrame:
    """The ``k`` most frequent products by distinct order lines.

    The per-product counts are exact (a grouped count combined map-side, one
    row per product), which is within any estimate's tolerance; the top-k is
    a bounded ordered take.
    """
    lines = distinct_lines(items).where(F.col("product_id").isNotNull())
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    top = counts.orderBy(F.col("est_lines").desc(), F.col("product_id").asc()).limit(k)
    w = Window.orderBy(F.col("est_lines").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("top_rank"), "product_id", "est_lines")


def approx_top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 20 most frequently sold products by number of order lines."""
    return approx_top_products_of(raw(spark, raw_dir, "sales_order_item"))
