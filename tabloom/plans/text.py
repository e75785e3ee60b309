"""Word counts over folders of plain-text files, and the words that set each file apart."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabloom.operators.profile import word_count
from tabloom.sources.files import read_lines
from tabloom.sources.sinks import write_text
from tabloom.sources.tables import load_table


@F.pandas_udf(StringType())
def python_tuple(word: pd.Series, n: pd.Series) -> pd.Series:
    """``('word', n)`` as Python prints it, with its choice of quotes and its escapes."""
    return pd.Series([repr(pair) for pair in zip(word.tolist(), n.tolist())], dtype=object)


def count_words(spark: SparkSession, folder: str, min_count: int = 3,
                out_path: str | None = None) -> DataFrame:
    """Count space-separated words over every line of every file under ``folder``.

    Lines end at LF or CRLF; each line splits at every single space, keeping
    empty tokens, case and punctuation. Words seen at least ``min_count`` times
    are returned as (word, n) and, with ``out_path``, written one per line as
    Python prints the tuple ``('word', n)``.
    """
    lines = read_lines(spark, folder)
    counts = word_count(lines, "value", min_count)
    if out_path:
        write_text(counts, python_tuple("word", "n"), out_path)
    return counts


# Word counts straight from a table of file bodies (text_files): the same lines and
# tokens as reading the files written from it.
WORD_COUNT_SQL = """
WITH b AS (SELECT CASE WHEN body LIKE '%' || chr(10) THEN substr(body, 1, length(body) - 1)
                       ELSE body END AS body
           FROM text_files WHERE length(body) > 0),
lines AS (SELECT regexp_replace(unnest(string_split(body, chr(10))), chr(13) || '$', '') AS line FROM b),
words AS (SELECT unnest(string_split(line, ' ')) AS word FROM lines)
SELECT word, count(*) AS n FROM words GROUP BY word HAVING count(*) >= 3
"""


def text_file_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each file with the highest n * ln(N / n_files): frequent in the file, rare
    in others. Words are runs of letters, marks and digits in lower case; a word in every file has
    no score. Equal scores are ordered by word."""
    files = load_table(spark, tables_dir, "text_files")
    words = files.select("file_id", F.explode(F.regexp_extract_all(
        "body", F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))).alias("word"))
    counts = words.groupBy("file_id", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    total = files.agg(F.count(F.lit(1)).alias("_files"))  # one row
    scored = counts.join(spread, "word").crossJoin(F.broadcast(total)).withColumn(
        "score", F.round(F.col("n") * F.log(F.col("_files") / F.col("n_files")), 6)).where(F.col("score") > 0)
    order = Window.partitionBy("file_id").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "file_id", "rank", "word", "n", "n_files", "score")


KEYWORDS_SQL = r"""
WITH w AS (SELECT file_id, lower(unnest(regexp_extract_all(body, '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM text_files),
c AS (SELECT file_id, word, count(*) AS n FROM w GROUP BY file_id, word),
s AS (SELECT *, count(*) OVER (PARTITION BY word) AS n_files FROM c),
r AS (SELECT *, round(n * ln((SELECT count(*) FROM text_files) / n_files), 6) AS score FROM s),
k AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY score DESC, word) AS rank FROM r WHERE score > 0)
SELECT file_id, rank, word, n, n_files, score FROM k WHERE rank <= 10
"""
