"""Exact order statistics that stay distributed for hot groups.

``percentile``/``median`` in Spark gather a group's distinct values into one
aggregation buffer; with one run or battery holding a third of all rows that
buffer lives in a single task.  :func:`exact_median` instead

1. counts rows per (group, coarse value bucket) with partial aggregation,
2. turns that small histogram into cumulative counts per group,
3. finds the bucket holding each middle rank, and
4. ranks only the distinct values of those buckets (pre-aggregated, so a
   value repeated a million times is one row with its count).

It returns what ``median`` returns: the middle value, or the mean of the two
middle values for an even count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, by: list[str], value: str, out: str = "median",
                 bucket_width: float = 1.0) -> DataFrame:
    """One row per group of ``by`` (with a non-null value): ``by`` columns and ``out``."""
    rows = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_x"))
    rows = rows.withColumn("_cb", F.floor(F.col("_x") / F.lit(float(bucket_width))))
    hist = rows.groupBy(*by, "_cb").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*by).orderBy("_cb").rowsBetween(Window.unboundedPreceding, 0)
    cum = (hist.withColumn("_after", F.sum("_c").over(w))
           .withColumn("_n", F.sum("_c").over(Window.partitionBy(*by)))
           .withColumn("_before", F.col("_after") - F.col("_c")))
    ranks = F.array(F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1)
    targets = (cum.select(*by, "_cb", "_before", "_after",
                          F.explode(F.array_distinct(ranks)).alias("_k"))
               .where((F.col("_k") > F.col("_before")) & (F.col("_k") <= F.col("_after")))
               .select(*by, "_cb", "_before", "_k"))
    distinct_vals = rows.join(targets.select(*by, "_cb").distinct(), [*by, "_cb"], "left_semi") \
        .groupBy(*by, "_cb", "_x").agg(F.count(F.lit(1)).alias("_vc"))
    wv = Window.partitionBy(*by, "_cb").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = distinct_vals.withColumn("_hi", F.sum("_vc").over(wv)).withColumn(
        "_lo", F.col("_hi") - F.col("_vc"))
    picked = ranked.join(targets, [*by, "_cb"]).where(
        (F.col("_k") > F.col("_before") + F.col("_lo")) & (F.col("_k") <= F.col("_before") + F.col("_hi")))
    # Each group has one or two target ranks; for two, average their values.
    per_rank = picked.select(*by, "_k", "_x").dropDuplicates([*by, "_k"])
    return per_rank.groupBy(*by).agg(F.avg("_x").alias(out))
