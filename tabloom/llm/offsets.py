"""Running totals within groups of any size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROWS_A_BUCKET = 2_000


def add_totals_before(df: DataFrame, group: str, key: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` (long) over the rows of the same ``group`` that
    come earlier. Rows are ordered by a hash of ``key``, then by ``key`` and ``value``.

    The order is cut into buckets by the hash's leading digits. Rows are summed within
    their bucket, and buckets by one small row each, so a group that holds most rows is
    spread over many tasks. The number of buckets follows the number of rows and does not
    change the result.
    """
    buckets = max(1, df.count() // _ROWS_A_BUCKET)
    order = F.xxhash64(F.col(f"`{key}`"), F.lit("order"))
    placed = df.withColumns({"_order": order, "_bucket": F.floor(
        (order / F.lit(2.0**64) + 0.5) * buckets).cast("long")})
    sums = placed.groupBy(F.col(f"`{group}`").alias("_group"), F.col("_bucket").alias("_b")).agg(
        F.sum(value).alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_group", "_b", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    inside = (Window.partitionBy(group, "_bucket").orderBy("_order", key, value)
              .rowsBetween(Window.unboundedPreceding, -1))
    summed = placed.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
    joined = summed.join(sums, F.col(f"`{group}`").eqNullSafe(F.col("_group"))
                         & (F.col("_bucket") == F.col("_b")))
    return joined.withColumn(name, F.col(name) + F.col("_base")).drop(
        "_order", "_bucket", "_group", "_b", "_base")
