"""From raw documents to token ids: language, near-duplicates, repeats, mix, tokens.

Each stage is a function of (spark, docs, tables_dir) and returns a DataFrame. ``run``
stores every stage's result as Parquet in the session's shared checkpoint folder, so a
lost executor costs at most the stage in hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.config import work_dir
from tabloom.llm import bpe, language, mixing, simhash, substrings
from tabloom.llm.queries import word_count
from tabloom.sources.tables import load_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _as_documents(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def identify(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters, which have no language; set ``lang`` of all others to the
    language found, so that wrong labels do not stay. If no language could be learnt, labels
    stay and unlabelled texts get ``und``."""
    found = language.identify_languages(docs, language.train_languages(docs))
    return (found.filter(language.has_letters("text"))
            .withColumn("lang", F.coalesce(F.nullif("lang_pred", F.lit(language.UNDETERMINED)),
                                           "lang", "lang_pred")).select(*COLUMNS))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs).select(*COLUMNS)


def drop_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once; texts left without
    words stay as empty documents."""
    return _as_documents(substrings.remove_repeats(docs, window=35))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw from the sources by weight; a document drawn in parts or twice has several rows."""
    sized = docs.withColumn("_words", word_count("text"))
    return _as_documents(mixing.write_out_draws(mixing.draw_blocks(sized, "_words")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace texts by their token ids, packed as little-endian 32-bit integers."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.encode_texts(docs, ranks)


STAGES = [
    ("language ID", identify),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", drop_repeats),
    ("mixing sources to target weights", mix),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = load_table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
