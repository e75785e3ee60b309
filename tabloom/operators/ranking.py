"""Global positions without a single-task window.

``row_number()`` over an unpartitioned window pulls every row into one task.
These helpers range-partition the rows on the full ordering instead, number
rows inside each partition, and add the row counts of the earlier partitions:
two small aggregates and a broadcast of one row per partition, whatever the
table size. Range bounds come from a sample of the full ordering key, so a hot
leading value is still spread over many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.config import checkpoint_root, work_dir


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(f"`{c}`") if isinstance(c, str) else c for c in cols]


def add_positions(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "row_id",
    partition_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_by`` order,
    restarting at 1 for every ``partition_by`` group.

    Rows equal in every ordering column get consecutive positions in an
    unspecified order. The sorted rows are written once, as Parquet files below the
    session's checkpoint folder. A position is the row's place in its file plus the
    rows of the earlier files, so later steps read only the columns they need, and
    an executor lost on the way changes no position. Set ``num_partitions`` to fix
    the number of files.
    """
    spark = df.sparkSession
    keys = [*_cols(partition_by), *_cols(order_by)]
    path = work_dir(spark, "sorted_rows")
    laid_out = df.repartitionByRange(*([num_partitions] if num_partitions else []), *keys)
    laid_out.sortWithinPartitions(*keys).write.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path).select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    group = list(partition_by)
    renamed = [f"_g{i}" for i in range(len(group))]
    blocks = stored.groupBy(
        F.col("_file").alias("_block"), *[F.col(f"`{g}`").alias(r) for g, r in zip(group, renamed)]
    ).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # Files are named part-<task>-<id>-c<file of that task>; tasks follow the order of the keys.
    in_order = [F.regexp_extract("_block", pattern, 1).cast("bigint") for pattern in (r"^part-(\d+)", r"-c(\d+)")]
    earlier = Window.partitionBy(*renamed).orderBy(*in_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    if not group:
        # One row per file: bounded by the partition count.
        blocks = F.broadcast(blocks)
    cond = [F.col("_file") == F.col("_block")] + [
        F.col(f"`{g}`").eqNullSafe(F.col(r)) for g, r in zip(group, renamed)
    ]
    joined = stored.join(blocks, cond, "inner")
    position = (F.col("_off") + (F.col("_place") - F.col("_first")) + F.lit(1)).cast("bigint")
    keep = [F.col(f"`{c}`") for c in df.columns]
    return joined.select(position.alias(name), *keep)


def totals_before(df: DataFrame, order_by: str, cols: Sequence[str],
                  num_partitions: int | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``<col>_before``: the sum of ``col`` over all rows ordered strictly
    before this one by ``order_by`` (whose values must be distinct), restarting for
    every ``partition_by`` group.

    Range partitions are summed, the partition sums are turned into offsets (one
    row per partition and group), and a window inside each partition adds the rest.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = _cols(partition_by)
    laid_out = (df.repartitionByRange(n, *groups, F.col(order_by))
                .withColumn("_pid", F.spark_partition_id())
                .checkpoint(eager=True))
    renamed = [f"_g{i}" for i in range(len(groups))]
    sums = laid_out.groupBy(F.col("_pid").alias("_bpid"),
                            *[g.alias(r) for g, r in zip(groups, renamed)]).agg(
        *[F.sum(F.col(x)).alias(f"_s_{x}") for x in cols])
    earlier = Window.partitionBy(*renamed).orderBy("_bpid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_bpid", *renamed, *[F.coalesce(F.sum(f"_s_{x}").over(earlier), F.lit(0))
                                               .alias(f"_o_{x}") for x in cols])
    if not groups:
        # One row per partition: bounded by the partition count.
        offsets = F.broadcast(offsets)
    inside = Window.partitionBy("_pid", *groups).orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, -1)
    added = {f"{x}_before": F.col(f"_o_{x}") + F.coalesce(F.sum(x).over(inside), F.lit(0))
             for x in cols}
    joined = laid_out.join(offsets, [F.col("_pid") == F.col("_bpid"), *[
        g.eqNullSafe(F.col(r)) for g, r in zip(groups, renamed)]])
    return joined.withColumns(added).select(*df.columns, *added)
