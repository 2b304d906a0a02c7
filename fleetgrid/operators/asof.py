"""As-of joins composed from a union and an ordered window.

Spark's DataFrame API has no as-of join, and a plain window over all rows of
a key would put a whole grid run (or a whole hot battery) into one task.  The
join here splits time into buckets:

1. Left and right rows are tagged with ``bucket = floor(time / width)``.
2. A small per-(key, bucket) table keeps the last right row of each bucket;
   a window over buckets (not rows) carries it forward into every later
   bucket that has left rows.  This table grows with the time span, not with
   the number of rows.
3. Left rows, right rows and these carry-in rows are unioned and one window,
   partitioned by (key, bucket) and ordered by time, takes the last right
   value at or before each left row.

So every window partition holds one bucket of one key, the only shuffle of
row-level data is the one on (key, bucket), and the result does not depend
on the bucket width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgrid.config import ASOF_BUCKET_SECONDS

_SIDE_CARRY, _SIDE_RIGHT, _SIDE_LEFT = 0, 1, 2


def asof_join(left: DataFrame, right: DataFrame, by: list[str], left_time: str,
              right_time: str, values: dict[str, Column], right_order: list[str] | None = None,
              direction: str = "backward", result: str = "asof",
              bucket_seconds: int = ASOF_BUCKET_SECONDS) -> DataFrame:
    """Attach to each left row the right row of the same ``by`` keys nearest in time.

    backward: the right row with the greatest (time, *right_order) whose time
    is at or before the left time (an equal time matches).
    forward: the right row with the smallest time at or after the left time
    (ties broken by the smallest right_order).

    ``values`` maps output names to expressions over ``right``; they are
    returned inside the struct column ``result``, which is null when no right
    row qualifies.  All left columns are kept unchanged.
    """
    right_order = right_order or []
    width = int(bucket_seconds) * 1_000_000
    sign = 1 if direction == "backward" else -1
    if direction not in ("backward", "forward"):
        raise ValueError(f"direction must be backward or forward, not {direction!r}")

    def key_time(col: str) -> Column:
        return F.unix_micros(F.col(col)) * F.lit(sign)

    val = F.struct(*[c.alias(n) for n, c in values.items()])
    order = (F.struct(*[F.col(c) for c in right_order])
             if right_order else F.lit(None).cast("struct<_n:int>"))

    r = right.select(*[F.col(b) for b in by], key_time(right_time).alias("_t"),
                     order.alias("_o"), val.alias("_val")).where(F.col("_t").isNotNull())
    if direction == "forward" and right_order:
        # forward ties pick the smallest order value: negate numeric order keys.
        r = r.withColumn("_o", F.struct(*[(-F.col("_o")[c]).alias(c) for c in right_order]))
    r = r.withColumn("_b", F.floor(F.col("_t") / F.lit(width)))

    l_cols = left.columns
    lrows = left.withColumn("_t", key_time(left_time)).withColumn(
        "_b", F.floor(F.col("_t") / F.lit(width)))

    # Step 2: last right row per (key, bucket), carried into later buckets.
    last_in_bucket = r.groupBy(*by, "_b").agg(
        F.max_by("_val", F.struct("_t", "_o")).alias("_last"),
        F.max(F.struct("_t", "_o")).alias("_last_k"))
    left_buckets = lrows.where(F.col("_t").isNotNull()).select(*by, "_b").distinct() \
        .withColumn("_has_left", F.lit(True))
    buckets = last_in_bucket.join(left_buckets, [*by, "_b"], "full_outer")
    wb = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # Buckets holding only left rows have no summary; leave their struct null so
    # that ``last(ignorenulls)`` skips them instead of carrying an empty one.
    summary = F.when(F.col("_last_k").isNotNull(), F.struct("_last_k", "_last"))
    carry = (buckets.withColumn("_carry", F.last(summary, ignorenulls=True).over(wb))
             .where(F.col("_has_left") & F.col("_carry").isNotNull())
             .select(*by, "_b", F.col("_carry")["_last_k"]["_o"].alias("_o"),
                     F.col("_carry")["_last"].alias("_val"),
                     F.lit(None).cast("long").alias("_t"),
                     F.lit(_SIDE_CARRY).alias("_side")))

    # Step 3: one ordered window per (key, bucket).
    rrows = r.withColumn("_side", F.lit(_SIDE_RIGHT))
    lrows = lrows.withColumn("_side", F.lit(_SIDE_LEFT))
    allrows = lrows.unionByName(rrows, allowMissingColumns=True).unionByName(
        carry, allowMissingColumns=True)
    w = (Window.partitionBy(*by, "_b")
         .orderBy(F.col("_t").asc_nulls_first(), "_side", "_o")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = allrows.withColumn(result, F.last("_val", ignorenulls=True).over(w))
    return found.where(F.col("_side") == _SIDE_LEFT).select(*l_cols, result)
