"""Writers: CSV, Parquet, formatted text lines, JSON lines and replaced tables.

Every writer writes one part file a task, so no result passes through a single task.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

_ISO_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    mode: str = "errorifexists",
    null_value: str | None = None,
) -> None:
    """CSV as a folder of part files.

    Values are written exactly: padded strings keep their spaces, timestamps are
    ISO-8601 with offset, and empty strings stay distinguishable from nulls.
    """
    writer = (
        df.write.mode(mode)
        .option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", _ISO_TS)
    )
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Columnar staging of a table."""
    df.write.mode(mode).parquet(path)


def write_text(df: DataFrame, line: Column, path: str, mode: str = "errorifexists") -> None:
    """One formatted line per row, e.g. ``format_string("('%s', %d)", word, n)``."""
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_jsonl(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per row and line."""
    df.write.mode(mode).option("timestampFormat", _ISO_TS).json(path)


def table_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete versions of the replaced table at ``path``, newest first.

    All but the first are superseded: their owner may remove them once no result reads them.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    versions = sorted((v.getPath().getName() for v in files.listStatus(folder)), reverse=True)
    return [f"{path}/{v}" for v in versions if files.exists(folder.suffix(f"/{v}/_SUCCESS"))]


def newest_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the replaced table at ``path``, or None."""
    versions = table_versions(spark, path)
    return spark.read.parquet(versions[0]) if versions else None


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Store ``df`` as the newest version of the table at ``path`` and let the catalog name ``name``
    stand for it; return it read by that name.

    Sessions that share the catalog find the table by name, and columns may change from version to
    version. The name moves on only when the new version is complete.
    """
    spark = df.sparkSession
    replace_table(df, path)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{table_versions(spark, path)[0]}`")
    return spark.table(name)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Store a stage's output as the newest version of the table at ``path`` and
    return it read back.

    Every version has its own folder below ``path`` and counts once Spark has marked
    it complete, so a stopped write leaves the previous version in force, and results
    that still read an older version go on working. Old versions are left for the
    owner of ``path`` to remove. Reading back cuts the lineage.
    """
    version = f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(version)
    return df.sparkSession.read.parquet(version)


def store_by_key(df: DataFrame, name: str, path: str, key: str, buckets: int = 200) -> DataFrame:
    """Store a table under a catalog name, cut into ``buckets`` by a hash of ``key`` and sorted by
    it, and return it read back. Tables stored with the same key and number of buckets join on it
    without a shuffle. The name and the folder must be free. Choose buckets so that one fits a task."""
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path)
     .format("parquet").saveAsTable(name))
    return df.sparkSession.table(name)
