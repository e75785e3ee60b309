"""Relational databases over JDBC: replace a table with declared column types,
insert in batches, and read a table back in parallel ranges.

Connection URLs, table names and credentials are always arguments.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType


def column_types(df: DataFrame) -> str:
    """Declared SQL types for ``createTableColumnTypes``: INTEGER, BIGINT, DOUBLE PRECISION."""
    names = {IntegerType: "INTEGER", LongType: "BIGINT", DoubleType: "DOUBLE PRECISION",
             FloatType: "DOUBLE PRECISION"}
    parts = [f"{f.name} {names[type(f.dataType)]}" for f in df.schema.fields
             if type(f.dataType) in names]
    return ", ".join(parts)


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
               primary_key: str | None = None, batch_size: int = 10_000) -> None:
    """Replace ``table`` with ``df``: drop and create it with declared types (and an
    optional primary key), then insert every row in batches from the executors."""
    writer = (df.write.format("jdbc").mode("overwrite").option("url", url)
              .option("dbtable", table).option("batchsize", batch_size)
              .option("createTableColumnTypes", column_types(df)))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
    if primary_key:
        _execute(df.sparkSession, url, properties,
                 f"ALTER TABLE {table} ADD PRIMARY KEY ({primary_key})")


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: Mapping[str, str] | None = None, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None,
              partitions: int = 8) -> DataFrame:
    """``SELECT *`` from a table; with a numeric partition column the read is split
    into ``partitions`` parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def _execute(spark: SparkSession, url: str, properties: Mapping[str, str] | None, sql: str) -> None:
    """Run one DDL statement through the JVM's JDBC driver manager."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.createStatement().execute(sql)
    finally:
        conn.close()
