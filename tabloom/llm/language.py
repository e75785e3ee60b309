"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts of up to three bytes. A byte is coded in
the longest context known; a byte unseen there costs an escape and is coded in the
next shorter context, down to a uniform guess. The statistics are frozen, so the code
length of a byte depends only on the bytes just before it and comes from a table. The
language with the shortest code for the whole text wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.keyed import keyed_uniform
from tabloom.llm.words import lower_ascii, text_chunks

UNDETERMINED = "und"
_ORDER = 3
_SPACE = 32
_STRETCH = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """Code lengths in nats. ``symbols`` folds bytes never seen in training into one;
    ``context`` finds the longest known context of three symbols."""

    languages: list[str]
    symbols: np.ndarray  # byte -> symbol
    context: np.ndarray  # three symbols -> context
    lengths: np.ndarray  # context * symbols + symbol -> code length in each language


_UNTAUGHT = LanguageModel([], np.zeros(256, dtype=np.int64), np.zeros(1, dtype=np.int32),
                          np.zeros((1, 0), dtype=np.float32))


def has_letters(text: str) -> Column:
    return F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))


def _grams(column: pa.Array):
    """Per chunk of texts: its rows, and for each byte the three bytes before it and itself,
    packed. Texts start after three spaces. A long text comes in several stretches."""
    for first, end, data, offsets in text_chunks(column):
        size = np.diff(offsets)
        before = np.full(_ORDER, _SPACE, dtype=np.uint8)
        for start in range(0, len(data), _STRETCH) if len(size) == 1 else [0]:
            part = data[start : start + _STRETCH] if len(size) == 1 else data
            own = np.array([0, len(part)]) if len(size) == 1 else offsets
            padded = np.full(len(part) + _ORDER * len(size), _SPACE, dtype=np.uint8)
            padded[:_ORDER] = before
            at = np.arange(len(part)) + np.repeat(_ORDER * np.arange(1, len(size) + 1), np.diff(own))
            padded[at] = lower_ascii(part)
            before = padded[-_ORDER:]
            yield first, end, own, padded, at


def _count_grams(texts: DataFrame) -> DataFrame:
    def count(batches):
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            for first, end, offsets, padded, at in _grams(batch.column(1)):
                gram = np.zeros(len(at), dtype=np.uint32)
                for back in range(_ORDER, -1, -1):
                    gram = gram << np.uint32(8) | padded[at - back]
                own = np.repeat(langs[first:end], np.diff(offsets))
                for lang in set(langs[first:end]):
                    found, n = np.unique(gram[own == lang], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()),
                         pa.array(found.astype(np.int64)), pa.array(n.astype(np.int64))],
                        ["lang", "gram", "n"])

    counted = texts.mapInArrow(count, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train_languages(docs: DataFrame, text: str = "text", lang: str = "lang",
                    key: str = "doc_id", docs_per_language: int = 1000,
                    table_cells: int = 1 << 22) -> LanguageModel:
    """Learn from about ``docs_per_language`` labelled documents of each language,
    drawn by ``key``, or by the text where that is null. Rows without a text or a language
    teach nothing; if no row has both, the model knows no language.

    ``table_cells`` bounds the model: one code length for each language, context and byte, 4 bytes
    each. Contexts of two and three bytes are kept from the most frequent down as far as it goes;
    the others are coded by their last bytes. All contexts of one byte are kept in any case."""
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"),
                           F.col(key).alias("key")).filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return _UNTAUGHT
    share = F.create_map(*[F.lit(x) for k, n in sizes.items()
                           for x in (k, min(1.0, docs_per_language / n))])
    sample = labelled.filter(keyed_uniform("language-model", F.coalesce("key", F.xxhash64("text")))
                             <= share[F.col("lang")])
    grams = _count_grams(sample.select("lang", "text")).toPandas()  # bounded by the sample
    if grams.empty:
        return _UNTAUGHT
    return _fit(grams["lang"].to_numpy(), grams["gram"].to_numpy(), grams["n"].to_numpy(),
                table_cells)


def _fit(lang: np.ndarray, gram: np.ndarray, n: np.ndarray, cells: int) -> LanguageModel:
    languages = sorted(set(lang))
    own = np.searchsorted(languages, lang.astype(str))
    parts = [(gram >> 8 * (_ORDER - i)) & 255 for i in range(_ORDER + 1)]
    symbols = np.zeros(256, dtype=np.int64)
    seen = np.unique(parts[-1])
    symbols[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 1
    coded = [symbols[p] for p in parts]

    # Longer contexts are kept from the most frequent down, as far as the table goes.
    room = max(width + 1, cells // (width * len(languages)))
    known = np.zeros(width**_ORDER, dtype=np.int32)
    lengths = np.full((1, width, len(languages)), np.log(256.0), dtype=np.float32)
    for order in range(_ORDER + 1):
        context = np.zeros(len(gram), dtype=np.int64)
        for symbol in coded[_ORDER - order : _ORDER]:
            context = context * width + symbol
        names, context = np.unique(context, return_inverse=True)
        chosen = np.sort(np.argsort(-np.bincount(context, n), kind="stable")
                         [: max(1, room - len(lengths))])
        place = np.full(len(names), -1)
        place[chosen] = np.arange(len(chosen))
        place, names = place[context], names[chosen]
        count = np.zeros((len(names), width, len(languages)), dtype=np.float32)
        own_rows = place >= 0
        np.add.at(count, (place[own_rows], coded[_ORDER][own_rows], own[own_rows]), n[own_rows])
        shorter = lengths[known[names % width ** max(order - 1, 0)]] if order else lengths[[0]]
        kinds = (count > 0).sum(axis=1, keepdims=True)
        whole = count.sum(axis=1, keepdims=True) + kinds
        with np.errstate(divide="ignore", invalid="ignore"):
            own_lengths = np.where(count > 0, np.log(whole) - np.log(count),
                                   np.where(kinds > 0, np.log(whole) - np.log(kinds), 0) + shorter)
        first = len(lengths)
        lengths = np.concatenate([lengths, own_lengths.astype(np.float32)])
        # Every longer context ends in its suffix: tile, then name the known ones.
        tile = known[: width ** max(order - 1, 0)] if order else known[:1]
        level = np.tile(tile, width if order else 1).copy()
        level[names] = first + np.arange(len(names))
        known[: len(level)] = level
    return LanguageModel(languages, symbols, known, lengths.reshape(-1, len(languages)))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's probability given the text when all
    languages are equally likely beforehand. ``text`` moves to the end.

    A text that is null or has no letter gets ``und`` with score 0, and so does every text
    if the model knows no language. The model and
    its context index (up to 68 MB) are sent to the executors once.
    """
    made = ("lang_pred", "score")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, *made)]
    if not model.languages:
        return docs.select(*kept, F.col(f"`{text}`"), F.lit(UNDETERMINED).alias("lang_pred"),
                           F.lit(0.0).alias("score"))
    laid_out = docs.select(*kept, F.col(f"`{text}`"), has_letters(text).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        m = shared.value
        width = int(m.symbols.max()) + 1
        names = np.array(m.languages, dtype=object)
        for batch in batches:
            texts = batch.column(batch.num_columns - 2)
            cost = np.zeros((len(texts), len(names)))
            for first, end, offsets, padded, at in _grams(texts):
                coded = m.symbols[padded]
                context = m.context[(coded[at - 3] * width + coded[at - 2]) * width + coded[at - 1]]
                each = m.lengths[context.astype(np.int64) * width + coded[at]]
                full = np.flatnonzero(np.diff(offsets))
                if len(full):
                    cost[first + full] += np.add.reduceat(each, offsets[full], axis=0,
                                                          dtype=np.float64)
            best = cost.argmin(axis=1) if len(cost) else np.zeros(0, dtype=int)
            score = 1 / np.exp(cost.min(axis=1, keepdims=True) - cost).sum(axis=1)
            known = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1],
                 pa.array(np.where(known, names[best], UNDETERMINED), pa.string()),
                 pa.array(np.where(known, score, 0.0))],
                [*batch.schema.names[:-1], *made])

    schema = laid_out.drop("score").schema.add("lang_pred", "string").add("score", "double")
    return laid_out.mapInArrow(predict, schema)
