"""Spelling variants of words, found with an index of variable-length grams.

Two words are near if one inserted, deleted or replaced character turns one into the other.
Each word is cut into overlapping grams, one from every position: the shortest one that few
words share, up to a longest length. One edit changes only the grams that cover its place, so
the largest number of grams that cover one place bounds what two near words may not share.
Only the lists of that many grams and one more, rarest first, have to be merged to find all
near words; the edit distance then decides.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.config import materialize

RUN = r"[A-Za-zÀ-ÿ]+"
_START, _END = "\x02", "\x03"
_SHORTEST, _LONGEST = 2, 4
# At most so many grams of a length are common, and known to all tasks.
_COMMON = 1 << 17
_PIECE = 65_536


def word_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row for each run of letters, A-Z in lower case, as ``word``; other columns are kept.
    Long texts are cut where a run ends, so no array holds all their words. Null texts have none."""
    column = F.col(f"`{text}`")
    pieces = F.when(F.length(column) <= _PIECE, F.array(column)).otherwise(F.regexp_extract_all(
        column, F.lit(rf"(?s).{{1,{_PIECE}}}[A-Za-zÀ-ÿ]*"), F.lit(0)))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "word")]
    lower = F.translate("_piece", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(*kept, F.explode(pieces).alias("_piece")).select(
        *kept, F.explode(F.regexp_extract_all(lower, F.lit(RUN), F.lit(0))).alias("word"))


def decompose(word: str, common: dict[str, int]) -> tuple[list[tuple[str, int]], int]:
    """(gram, position) from every position of the marked word, and how many grams one edit can
    change at most. A gram ends as soon as it is not in ``common``."""
    marked = _START + word + _END
    grams, covered = [], [0] * len(marked)
    for start in range(len(marked) - 1):
        end = start + _SHORTEST
        while end < min(start + _LONGEST, len(marked)) and marked[start:end] in common:
            end += 1
        grams.append((marked[start:end], start))
        for at in range(start, end):
            covered[at] += 1
    return grams, max(covered)


def _common_grams(words: DataFrame) -> dict[str, int]:
    """How many places hold each gram that more than a fixed share of all places hold. The share
    bounds their number, whatever the number of words."""
    marked = F.concat(F.lit(_START), "word", F.lit(_END))
    size = F.length("word")
    grams = words.select(F.explode(F.flatten(F.transform(
        F.sequence(F.lit(_SHORTEST), F.lit(_LONGEST)), lambda n: F.transform(
            F.sequence(F.lit(1), size + 3 - n), lambda at: F.substring(marked, at, n))))).alias("gram"))
    places = words.agg(F.sum(size + 1)).first()[0] or 0
    found = grams.groupBy("gram").count().filter(F.col("count") > max(8, places // _COMMON))
    return {gram: n for gram, n in found.collect()}


def near_words(words: DataFrame) -> DataFrame:
    """(a, b), a < b, for all pairs of distinct words exactly one edit apart. Every word has at
    least four characters, so that one edit cannot change all its grams."""
    common = words.sparkSession.sparkContext.broadcast(_common_grams(words))

    def index(batches):
        known = common.value
        for batch in batches:
            out = [[], [], []]
            for word in batch.column(0).to_pylist():
                grams, bound = decompose(word, known)
                rarest = sorted(grams, key=lambda g: (known.get(g[0], 0), g))
                for gram, at in rarest[: bound + 1]:
                    for column, value in zip(out, (gram, at, word)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.string()), pa.array(out[1], pa.int32()),
                                              pa.array(out[2], pa.string())], ["gram", "at", "word"])

    lists = materialize(words.select("word").mapInArrow(index, "gram string, at int, word string"))
    a, b = lists.toDF("gram", "at_a", "a"), lists.toDF("gram", "at_b", "b")
    return a.join(b, [a["gram"] == b["gram"], F.col("a") < F.col("b"),
                      F.abs(F.col("at_a") - F.col("at_b")) <= 1,
                      F.abs(F.length("a") - F.length("b")) <= 1,
                      F.levenshtein("a", "b", 1) == 1]).select("a", "b").distinct()


def group_variants(words: DataFrame, word: str = "word", least_length: int = 5, least_count: int = 3,
                   least_ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word with at least
    ``least_length`` characters that occurs in at least ``least_count`` rows (``n``).

    ``n_near`` counts the words one edit away. ``form`` is the most frequent of them, ties to the
    smaller, if it is at least ``least_ratio`` times as frequent as the word; ``form_n`` is how
    often it occurs. ``root`` is the last form that can be reached over forms, or the word itself.
    Null words are left out.
    """
    if least_length < _LONGEST or least_ratio < 2:
        raise ValueError(f"least_length must be at least {_LONGEST}, least_ratio at least 2")
    counted = materialize(words.select(F.col(f"`{word}`").alias("word")).filter(F.length("word") >= least_length)
                          .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count))
    pairs = materialize(near_words(counted))
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    best = both.join(counted.toDF("near", "near_n"), "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    frequent = -F.col("best.col1") >= F.col("n") * least_ratio
    formed = materialize(counted.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.col1")).alias("form_n")))

    # Each step doubles how far a word sees. A form is at least twice as frequent, so paths are short.
    reached = formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = reached.toDF("root", "next")
        stepped = materialize(reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reached = stepped.select("word", "root")
        if stepped.filter("moved").isEmpty():
            break
    return formed.join(reached, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
