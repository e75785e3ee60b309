"""The operators applied to whole stored tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm import (bpe, chat, language, lattice_dedup, lattice_lm, mixing, secrets, sharding,
                         simhash, substrings, topk)
from tabloom.llm.words import WORD_PATTERN
from tabloom.sources.tables import load_table

_SPACES = r"[\x20\x09-\x0D]+"


def _rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _fold(folds: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    ids = bpe.encode_texts(docs, _rank_file()).select(
        "doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"))
    return bpe.decode_texts(ids, _rank_file()).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out of training."""
    docs = load_table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"))
    model = language.train_languages(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs.drop("lang"), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = load_table(spark, tables_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size"))
    return mixing.draw_blocks(docs, "size").select(
        "doc_id", "size", "source_size", "target",
        F.aggregate("draws", F.lit(0).cast("long"), lambda n, d: n + d["words"]).alias("taken"))


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches by inner product for every 20th vector, in 64ths."""
    vectors = load_table(spark, tables_dir, "embeddings").filter(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                                               & (F.abs(x) < float("inf")))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return topk.top_matches(vectors, vectors.filter("vec_id % 20 = 0"), 20)


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all vectors with a cosine of at least 0.95."""
    return lattice_dedup.link_near_vectors(load_table(spark, tables_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur elsewhere too."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), _SPACES, " "))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"])
    return substrings.remove_repeats(docs, window=35).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2(words, 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicate_texts(load_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document; a seventh of them is held out of training."""
    docs = load_table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.coalesce(_fold(7) == 2, F.lit(False)).alias("held_out"))
    return lattice_lm.score_texts(docs, _rank_file(), ~F.col("held_out"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """What the formatted examples of each conversation hold, read back from them."""
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.sort_array("losses"), lambda x: x["text"]), "")
    examples = chat.format_replies(conversations)
    return examples.groupBy("conv_id").agg(
        chat.read_turns(F.max_by("formatted", "example")).alias("turns"),
        F.collect_list(F.struct("example", chat.read_loss(
            F.col("formatted"), F.col("loss_start"), F.col("loss_end")).alias("text"))).alias("losses"),
        F.sum(F.length("formatted")).alias("formatted_chars")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document among 8, its place there, and its shard among 9."""
    text = F.coalesce("text", F.lit(""))
    docs = load_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.place_rows(docs, sharding.even_topology(8)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"),
        sharding.shard_of(F.col("doc_id"), sharding.even_topology(9)).alias("grown_shard"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets every document holds by each rule, and where; ``spans`` also has those
    that the character models find."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = secrets.train_secret_model(secrets.labelled_runs(docs))
    found = secrets.find_secrets(docs, model).select("doc_id", "secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    ruled = F.filter("secrets", lambda s: s["kind"] != secrets.RANDOM)
    return found.select("doc_id", *map(count, secrets.RULES), F.sha2(listed(ruled), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
