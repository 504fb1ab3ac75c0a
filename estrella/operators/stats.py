"""Exact order statistics without holding a whole group in one task.

``exact_median`` finds the middle values of each group in two passes:

1. one grouped aggregate gives each group's size ``n`` and approximate
   quantiles at fixed probe levels (Greenwald-Khanna summaries, which merge
   map-side).  The probes are dense around the middle, so for a large group
   two neighbouring probes bracket the middle ranks with a rank error of at
   most ``n / ACCURACY`` each;
2. only rows inside that bracket (a few ``n / ACCURACY`` of them, plus ties)
   are counted per distinct value and ranked with a window per group, with
   the exact count of rows below the bracket as offset.

The median of an even count is the mean of the two middle values.  A guard
raises an error, rather than return a wrong value, if a bracket ever misses
its middle ranks.  Group keys may be null; they are joined null-safely.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 100_000
_MARGIN = 3.0 / ACCURACY

# Probe levels: every percent, plus a fine comb around the middle.
PROBE_LEVELS = sorted({round(i / 100, 6) for i in range(101)} | {round(0.5 + k / ACCURACY, 6) for k in range(-60, 61)})


def _null_safe(left: DataFrame, right: DataFrame, groups: list[str]) -> DataFrame:
    """Join ``right``'s extra columns onto ``left`` on null-safe equal groups."""
    extra = [c for c in right.columns if c not in groups]
    r = right.select(*[F.col(g).alias(f"__r_{g}") for g in groups], *extra)
    cond = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"__r_{g}")) for g in groups])
    return left.join(r, cond, "inner").drop(*[f"__r_{g}" for g in groups])


def exact_median(df: DataFrame, groups: list[str], value: str, out: str = "median") -> DataFrame:
    """``groups + [out]``: exact median of non-null ``value`` per group.

    Groups whose values are all null are absent from the result.
    """
    if not groups:
        raise ValueError("exact_median needs at least one group column")
    vals = df.select(*groups, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    levels = F.array(*[F.lit(q) for q in PROBE_LEVELS])
    lo_rank = F.floor((F.col("__n") + 1) / 2)
    hi_rank = F.floor(F.col("__n") / 2) + 1
    stats = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx("__v", levels, ACCURACY).alias("__probe"),
    )
    lo_q = lo_rank / F.col("__n") - F.lit(_MARGIN)
    hi_q = hi_rank / F.col("__n") + F.lit(_MARGIN)
    # 1-based positions of the largest level <= lo_q and the smallest >= hi_q.
    lo_pos = F.greatest(F.lit(1), F.size(F.filter(levels, lambda x: x <= lo_q)))
    hi_pos = F.least(F.lit(len(PROBE_LEVELS)), F.size(F.filter(levels, lambda x: x < hi_q)) + 1)
    bands = stats.select(
        *groups,
        "__n",
        F.when(lo_q <= 0, F.lit(float("-inf"))).otherwise(F.element_at("__probe", lo_pos)).alias("__b1"),
        F.when(hi_q >= 1, F.lit(float("inf"))).otherwise(F.element_at("__probe", hi_pos)).alias("__b2"),
    )
    joined = _null_safe(vals, bands, groups)
    below = joined.groupBy(*groups).agg(F.sum((F.col("__v") < F.col("__b1")).cast("long")).alias("__below"))
    band = (
        joined.where((F.col("__v") >= F.col("__b1")) & (F.col("__v") <= F.col("__b2")))
        .groupBy(*groups, "__v")
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    ranked = _null_safe(_null_safe(band, below, groups), bands.select(*groups, "__n"), groups)
    w = Window.partitionBy(*groups).orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumn("__cum", F.col("__below") + F.sum("__c").over(w))
    picked = ranked.groupBy(*groups).agg(
        F.first("__n").alias("__n"),
        F.first("__below").alias("__below"),
        F.max("__cum").alias("__top"),
        F.min(F.when(F.col("__cum") >= lo_rank, F.col("__v"))).alias("__lo"),
        F.min(F.when(F.col("__cum") >= hi_rank, F.col("__v"))).alias("__hi"),
    )
    ok = (F.col("__below") < lo_rank) & (F.col("__top") >= hi_rank)
    med = F.when(ok, (F.col("__lo") + F.col("__hi")) / 2).otherwise(
        F.raise_error(F.lit("exact_median: quantile bracket missed the middle ranks"))
    )
    return picked.select(*groups, med.cast("double").alias(out))
