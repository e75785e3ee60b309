"""Incremental ingest of landed used-car files.

New files are picked up in arrival (modification time) order, each file once;
each micro-batch parses its files with the batch readers, orders the records by
arrival, file name and position, and appends the models not staged yet. Each
batch writes its own folder (``batch_id=<n>``) with overwrite, so a replayed
batch replaces its own output instead of adding a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tabloom.operators import relational as R
from tabloom.plans.cars import CAR_COLUMNS, CAR_SCHEMA, parse_files

STAGED_SCHEMA = StructType([*CAR_SCHEMA.fields, StructField("file_name", StringType())])


def ingest_car_files(spark: SparkSession, landing_root: str, checkpoint: str, staged_path: str,
                     max_files: int = 5000, until_caught_up: bool = True) -> DataFrame | StreamingQuery:
    """Keep the first record seen for each car_model across all files so far.

    Returns the staged table (car_model, year_of_manufacture, price, fuel,
    file_name) after the available files are processed. With ``until_caught_up=False``
    the query keeps running and its handle is returned instead. A batch of up to
    ``max_files`` files costs some seconds however few they are, and its paths pass
    through the driver.
    """
    # Only paths and times are read here; the content of binary files is left out when unused.
    files = (spark.readStream.format("binaryFile")
             .schema("path string, modificationTime timestamp, length long, content binary")
             .option("recursiveFileLookup", True).option("maxFilesPerTrigger", max_files)
             .option("maxFileAge", "36500d")
             .load(landing_root)
             .select(F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_modification_time").alias("landed_at")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # File paths of one micro-batch: bounded by maxFilesPerTrigger.
        landed = batch.select("path", "landed_at").distinct().collect()
        if not landed:
            return
        parsed = parse_files(spark, landing_root, [r.path for r in landed])
        arrival = spark.createDataFrame([(r.path, r.landed_at) for r in landed],
                                        "path string, landed_at timestamp")
        ordered = parsed.join(F.broadcast(arrival), "path")
        first = R.dedupe_first(ordered.drop("path"), ["car_model"],
                               ["landed_at", "file_name", "_format_rank", "_pos"])
        first = first.select(*CAR_COLUMNS, "file_name")
        seen = spark.read.parquet(staged_path).where(F.col("batch_id") < batch_id)
        first = first.join(seen.select("car_model"),
                           first["car_model"].eqNullSafe(seen["car_model"]), "left_anti")
        first.write.mode("overwrite").parquet(f"{staged_path}/batch_id={batch_id}")

    # An empty first part: the table exists even if no file has landed yet.
    spark.createDataFrame([], STAGED_SCHEMA).write.mode("overwrite").parquet(
        f"{staged_path}/batch_id=-1")
    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    if not until_caught_up:
        return writer.start()
    # Spark looks up each file of a batch in a task of its own unless told otherwise.
    lookups = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(lookups)
    spark.conf.set(lookups, str(4 * spark.sparkContext.defaultParallelism))
    try:
        writer.trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(lookups, before)
    return spark.read.parquet(staged_path).drop("batch_id")
