"""Streaming flight statistics over files of flight rows arriving in a folder.

Rows may arrive days after their flight date. The daily statistics keep every
row (no watermark): their state is one small row per (date, carrier), which is
bounded by calendar days times carriers, not by the number of rows. The
complete aggregate is rewritten per micro-batch, so a replayed batch after a
failure rewrites the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def _source(spark: SparkSession, source_dir: str, schema: StructType, max_files: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .option("maxFileAge", "36500d")
            .parquet(source_dir))


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def daily_carrier_stats(spark: SparkSession, source_dir: str, schema: StructType,
                        checkpoint: str, out_path: str, max_files: int = 4,
                        until_caught_up: bool = True) -> DataFrame | StreamingQuery:
    """Per flight_date and carrier: rows, cancellations, arrival delays counted and
    their mean, maintained as rows arrive. Returns the stored result.

    ``until_caught_up`` processes everything available and stops (a scheduled
    run); otherwise the query keeps running and its handle is returned.
    """
    agg = _source(spark, source_dir, schema, max_files).groupBy("flight_date", "reporting_airline").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
        F.count("arr_delay").alias("n_delays"),
        F.avg("arr_delay").alias("mean_arr_delay"))
    writer = (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_overwrite(out_path)))
    return _run(writer, until_caught_up) or spark.read.parquet(out_path)


def late_quarantine(spark: SparkSession, source_dir: str, schema: StructType, checkpoint: str,
                    out_dir: str, max_days: int = 3, max_files: int = 4,
                    until_caught_up: bool = True) -> DataFrame | tuple[StreamingQuery, StreamingQuery]:
    """Route rows received more than ``max_days`` after their flight date's midnight
    (UTC) to a quarantine table; count on-time rows per flight_date and origin.

    A row without an arrival time or a flight date counts as on time. Two queries over the same source: late rows go unchanged to a Parquet file
    sink (exactly once through its commit log); on-time rows feed a complete
    aggregate. Result: per date and origin, on-time and late row counts. With
    ``until_caught_up=False`` both queries keep running and their handles are returned;
    ``combine_counts`` reads the result so far.
    """
    # Midnight UTC of the flight date plus max_days, whatever the session time zone.
    deadline = F.timestamp_seconds((F.unix_date(F.col("flight_date")) + F.lit(max_days)) * F.lit(86400))
    late = F.coalesce(F.col("received_at") > deadline, F.lit(False))
    rows = _source(spark, source_dir, schema, max_files)
    quarantine = (rows.where(late).writeStream.format("parquet")
                  .option("checkpointLocation", f"{checkpoint}/quarantine")
                  .option("path", f"{out_dir}/quarantine"))
    counts = (rows.where(~late).groupBy("flight_date", "origin")
              .agg(F.count(F.lit(1)).alias("n_on_time"))
              .writeStream.outputMode("complete")
              .option("checkpointLocation", f"{checkpoint}/on_time")
              .foreachBatch(_overwrite(f"{out_dir}/on_time")))
    running = _run(quarantine, until_caught_up), _run(counts, until_caught_up)
    return combine_counts(spark, out_dir, schema) if until_caught_up else running


def combine_counts(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """On-time counts and quarantined-row counts per (flight_date, origin)."""
    on_time = _read_or_empty(spark, f"{out_dir}/on_time",
                             "flight_date date, origin string, n_on_time bigint")
    late = _read_or_empty(spark, f"{out_dir}/quarantine", schema)
    none = F.lit(0).cast("bigint")
    both = on_time.select("flight_date", "origin", "n_on_time", none.alias("n_late")).unionByName(
        late.select("flight_date", "origin", none.alias("n_on_time"), F.lit(1).cast("bigint").alias("n_late")))
    return both.groupBy("flight_date", "origin").agg(F.sum("n_on_time").alias("n_on_time"),
                                                     F.sum("n_late").alias("n_late"))


def _read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # a sink that never received a row has no files yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _run(writer, until_caught_up: bool):
    if until_caught_up:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.start()


DAILY_STATS_SQL = """
SELECT flight_date, reporting_airline, count(*) AS n_rows,
       count(*) FILTER (WHERE cancelled = 1) AS n_cancelled, count(arr_delay) AS n_delays,
       avg(arr_delay) AS mean_arr_delay
FROM flights GROUP BY flight_date, reporting_airline
"""

LATE_COUNTS_SQL = """
SELECT flight_date, origin,
       count(*) FILTER (WHERE NOT (received_at > ((CAST(flight_date AS TIMESTAMP) + INTERVAL 3 DAY) AT TIME ZONE 'UTC'))) AS n_on_time,
       count(*) FILTER (WHERE received_at > ((CAST(flight_date AS TIMESTAMP) + INTERVAL 3 DAY) AT TIME ZONE 'UTC')) AS n_late
FROM flights GROUP BY flight_date, origin
"""
