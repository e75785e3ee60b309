"""File readers: CSV, JSON lines, XML, Parquet and plain text.

Every reader is a thin, explicit use of Spark's built-in data sources so that
scans stay splittable, column-pruned and vectorised. Readers that must keep a
record's position inside its file (first-record-wins deduplication) add a
``_file`` and ``_pos`` pair built from the scan's ``_metadata`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# CSV options that keep values exactly as written: padded strings stay padded.
_EXACT_CSV = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    infer: bool = True,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Header CSV with inferred types (or all strings), optionally a column subset.

    Inference costs one extra pass over the files; the projection is pushed
    into the CSV scan so unselected columns are never parsed.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", infer)
        .options(**_EXACT_CSV)
        .csv(path)
    )
    return df.select(*[F.col(f"`{c}`") for c in columns]) if columns else df


def read_csv_typed(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | str,
    header: bool = False,
) -> DataFrame:
    """Multi-file CSV with a fixed schema; unparsable fields become null."""
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .options(**_EXACT_CSV)
        .csv(path)
    )


def read_jsonl(
    spark: SparkSession, path: str | Sequence[str], schema: StructType | str | None = None
) -> DataFrame:
    """One JSON record per line."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_xml(
    spark: SparkSession,
    path: str | Sequence[str],
    row_tag: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Each ``row_tag`` element is a row; its named children are the fields."""
    reader = spark.read.option("rowTag", row_tag)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.xml(path)


def read_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Concatenated Parquet files, merging compatible schemas."""
    return spark.read.option("mergeSchema", True).parquet(*_paths(path))


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per text line, blank lines included.

    A line ends at LF or CRLF; a lone CR stays inside the line, and a final line
    break adds no empty line. Columns: ``value`` and ``file_path``.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    return raw.select(
        F.regexp_replace("value", "\r$", "").alias("value"),
        F.col("_metadata.file_path").alias("file_path"),
    )


def _paths(path: str | Sequence[str]) -> list[str]:
    return [path] if isinstance(path, str) else list(path)


def _positioned(df: DataFrame) -> DataFrame:
    """Add ``_file`` and a within-file order key ``_pos``.

    Rows of one file split arrive in file order inside one scan partition, so
    (split start, monotonically increasing id) orders records as in the file.
    The id is taken directly on the scan, before any shuffle.
    """
    return (
        df.withColumn("_file", F.col("_metadata.file_path"))
        .withColumn(
            "_pos",
            F.struct(
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("row"),
            ),
        )
    )


def _string_schema(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def _typed(field: StructField) -> Column:
    """Cast a string field to its declared type; empty or unparsable gives null."""
    text = F.nullif(F.col(f"`{field.name}`"), F.lit(""))
    if isinstance(field.dataType, StringType):
        return text.alias(field.name)
    return text.try_cast(field.dataType).alias(field.name)


def read_folder(
    spark: SparkSession,
    root: str,
    schema: StructType,
    row_tag: str = "row",
    paths: Sequence[str] | None = None,
) -> DataFrame:
    """All CSV (with header), JSON-lines and XML files under ``root`` as one table.

    Each format is read by Spark's own reader with every field as a string, then
    cast to ``schema`` field by field, so an empty, absent or unparsable field
    becomes null while the record's other fields stay. Extra columns:
    ``_format_rank`` (0 csv, 1 json, 2 xml), ``_file`` (full path) and ``_pos``
    (order inside the file). With ``paths``, only those files under ``root`` are
    read (an incremental batch of new files).
    """
    as_text = _string_schema(schema)

    def source(ext: str) -> list[str] | str | None:
        if paths is None:
            return root
        chosen = [p for p in paths if p.lower().endswith(f".{ext}")]
        return chosen or None

    def read(ext: str, reader) -> DataFrame:
        where = source(ext)
        if where is None:
            return spark.createDataFrame([], as_text).select(
                "*", F.lit(None).cast("string").alias("_file"),
                F.lit(None).cast("struct<block:bigint,row:bigint>").alias("_pos"))
        base = spark.read.schema(as_text)
        if paths is None:
            base = base.options(recursiveFileLookup=True, pathGlobFilter=f"*.{ext}")
        return _positioned(reader(base, where))

    csv = read("csv", lambda r, w: r.options(header=True, mode="PERMISSIVE", **_EXACT_CSV).csv(w))
    jsonl = read("json", lambda r, w: r.options(mode="PERMISSIVE", primitivesAsString=True).json(w))
    xml = read("xml", lambda r, w: r.options(rowTag=row_tag, mode="PERMISSIVE").xml(w))
    parts = []
    for rank, part in enumerate((csv, jsonl, xml)):
        parts.append(
            part.select(
                *[_typed(f) for f in schema.fields],
                F.lit(rank).alias("_format_rank"),
                "_file",
                "_pos",
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
