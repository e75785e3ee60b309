"""Language-model scores from a subword lattice.

A public tokenizer gives the subwords, ranked by how early they were merged. A text is
worth the sum over all its segmentations into subwords of the product of their
probabilities, computed by a forward recursion in log space. Probabilities start from the
ranks (Zipf's law) and are then fitted to the distinct training words: each subword gets the
number of times all segmentations together are expected to use it. A word seen in training
is also an edge of its own across the lattice, worth its share of the training tokens.

Subwords do not cross words, so a word has the same score wherever it stands: words are
counted over the corpus, each distinct word is scored once, and its score goes back to the
documents. Words that make more than a millionth of all tokens go to all tasks (there are
fewer than a million of them); the others are joined by hash.
"""

from __future__ import annotations

import base64
import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabloom.config import materialize
from tabloom.llm.words import lower_ascii, span_hashes, text_chunks, word_hashes, word_spans

_FREQUENT = 1_000_000
_CHUNK_BYTES = 1 << 17


class Lattice:
    """All segmentations of words into ``tokens`` (which include all single bytes)."""

    def __init__(self, tokens: list[bytes], scores: np.ndarray):
        self.scores = np.append(scores, -np.inf)  # the last entry: no such subword
        data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        size = np.array([len(t) for t in tokens])
        ends = np.cumsum(size)
        hashes = span_hashes(data, ends - size, ends)
        self.by_size = []
        for n in range(1, int(size.max()) + 1):
            own = np.flatnonzero(size == n)
            own = own[np.argsort(hashes[own])]
            self.by_size.append((hashes[own], own))

    def _paths(self, words: list[bytes]):
        """Words by falling length: lengths, first boundary of each, and for every subword
        size the token that starts at each boundary (or the last entry of scores)."""
        size = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        first = np.concatenate(([0], np.cumsum(size)))[:-1]
        edge = first + np.arange(len(words))
        place = np.arange(len(data)) + np.repeat(np.arange(len(words)), size)
        left = np.repeat(first + size, size) - np.arange(len(data))
        found = []
        for n, (hashes, own) in enumerate(self.by_size[: int(size.max())], 1):
            token = np.full(len(data) + len(words), len(self.scores) - 1)
            at = np.flatnonzero(left >= n)
            if len(own) and len(at):
                each = span_hashes(data, at, at + n)
                near = np.minimum(np.searchsorted(hashes, each), len(own) - 1)
                hit = hashes[near] == each
                token[place[at[hit]]] = own[near[hit]]
            found.append(token)
        return size, edge, found

    def forward(self, size: np.ndarray, edge: np.ndarray, tokens: list[np.ndarray]) -> np.ndarray:
        """Log probability of reaching each boundary from the start of its word."""
        total = np.full(len(tokens[0]), -np.inf)
        total[edge] = 0.0
        for end in range(1, int(size[0]) + 1):
            at = edge[: np.searchsorted(-size, -end, "right")] + end
            for n in range(1, min(end, len(tokens)) + 1):
                total[at] = np.logaddexp(total[at], total[at - n] + self.scores[tokens[n - 1][at - n]])
        return total

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Natural log of each word's probability over all segmentations."""
        order = np.argsort([-len(w) for w in words], kind="stable")
        size, edge, tokens = self._paths([words[i] for i in order])
        out = np.empty(len(words))
        out[order] = self.forward(size, edge, tokens)[edge + size]
        return out

    def expected_counts(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often all segmentations of the counted words are expected to use each subword."""
        order = np.argsort([-len(w) for w in words], kind="stable")
        size, edge, tokens = self._paths([words[i] for i in order])
        before = self.forward(size, edge, tokens)
        after = np.full(len(before), -np.inf)
        after[edge + size] = 0.0
        for left in range(1, int(size[0]) + 1):
            own = slice(0, np.searchsorted(-size, -left, "right"))
            at = edge[own] + size[own] - left
            for n in range(1, min(left, len(tokens)) + 1):
                after[at] = np.logaddexp(after[at], after[at + n] + self.scores[tokens[n - 1][at]])
        weight = np.repeat(np.log(counts[order]) - before[edge + size], size + 1)
        used = np.zeros(len(self.scores))
        for n, token in enumerate(tokens, 1):
            at = np.flatnonzero(token < len(self.scores) - 1)
            share = np.exp(before[at] + self.scores[token[at]] + after[at + n] + weight[at])
            used += np.bincount(token[at], share, minlength=len(used))
        return used[:-1]


def _vocabulary(rank_file: str) -> list[bytes]:
    with open(rank_file, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    return [base64.b64decode(token) for token, _ in sorted(pairs, key=lambda p: int(p[1]))]


@functools.lru_cache(maxsize=2)
def _lattice(tokens: tuple[bytes, ...], scores: bytes) -> Lattice:
    return Lattice(list(tokens), np.frombuffer(scores))


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) for each word of ``text``, A-Z in lower case, with the number of times it
    occurs where ``training`` is true (0 if only elsewhere)."""
    def count(batches):
        for batch in batches:
            training = batch.column(1).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_chunks(batch.column(0)):
                data = lower_ascii(data)
                starts, ends, before = word_spans(data, offsets)
                own = np.repeat(training[first:end], np.diff(before)).astype(np.int64)
                _, at, which = np.unique(word_hashes(data, starts, ends), return_index=True,
                                         return_inverse=True)
                whole = data.tobytes()
                words = [whole[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
                n = np.bincount(which, own, minlength=len(at)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(n)],
                                                 ["word", "n"])

    return (texts.select("text", "training").mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _by_chunk(batch: pa.RecordBatch):
    words, n, start = [b" " + w for w in batch.column(0).to_pylist()], batch.column(1).to_numpy(), 0
    ends = np.cumsum([len(w) for w in words])
    while start < len(words):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + _CHUNK_BYTES)))
        yield words[start:stop], n[start:stop]
        start = stop


def fit_scores(words: DataFrame, tokens: list[bytes]) -> np.ndarray:
    """Natural-log scores of the subwords, from the distinct words seen in training.

    One step of expectation maximisation from Zipf's law over the ranks. Each word counts
    once, because subwords have to spell new words. The sums that reach the driver are as
    many as the vocabulary has subwords.
    """
    start = -np.log(np.arange(1, len(tokens) + 1) + 1.0)
    start -= np.logaddexp.reduce(start)
    shared = words.sparkSession.sparkContext.broadcast((tuple(tokens), start.tobytes()))

    def expect(batches):
        lattice, used = _lattice(*shared.value), np.zeros(len(shared.value[0]))
        for batch in batches:
            for spelled, n in _by_chunk(batch):
                used += lattice.expected_counts(spelled, np.ones(len(n)))
        some = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(used[some])], ["token", "used"])

    sums = (words.filter("n > 0").mapInArrow(expect, "token long, used double")
            .groupBy("token").agg(F.sum("used").alias("used")).toPandas())
    used = np.full(len(tokens), 0.01)
    used[sums["token"].to_numpy(dtype=np.int64)] += sums["used"].to_numpy()
    return np.log(used / used.sum())


def score_texts(docs: DataFrame, rank_file: str, training: Column, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``n_tokens``, ``n_known``, ``train_tokens`` (long), ``base_score``
    and ``score`` (double, log10).

    Tokens are words, A-Z in lower case, and one end for each text. The model learns from
    rows where ``training`` is true. ``score`` is the text's probability: a token seen c
    times is worth (c + W p) / (N + W), with W = V + 1 and p its probability as a new token:
    1 / (V + 2) for the end, and the rest shared by all words as the subword lattice says.
    ``base_score`` is that of an add-one word model: the sum of
    log10((c + 1) / (N + V + 1)), with c the token's count, N the number and V the number of
    distinct training tokens. ``n_known`` counts tokens with c > 0. Null texts are empty.
    Columns that have these names already are replaced.
    """
    made = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    names = [c for c in docs.columns if c not in (text, *made)]
    taught = F.coalesce(training, F.lit(False))
    texts = docs.select(F.col(f"`{text}`").alias("text"), taught.alias("training"))
    ends = docs.filter(taught).count()
    spark, tokens = docs.sparkSession, _vocabulary(rank_file)

    counted = materialize(count_words(texts))
    total = counted.agg(F.sum("n"), F.count(F.when(F.col("n") > 0, 1))).first()
    n, distinct = (total[0] or 0) + ends, total[1] + (ends > 0)
    weight = distinct + 1
    end_share = weight / (distinct + 2)
    new = np.log((weight - end_share) / (n + weight))
    scores = fit_scores(counted, tokens)
    shared = spark.sparkContext.broadcast((tuple(tokens), scores.tobytes()))

    def spell(batches):
        lattice = _lattice(*shared.value)
        for batch in batches:
            for spelled, count in _by_chunk(batch):
                size = np.array([len(w) for w in spelled])
                stop = np.cumsum(size)  # hashed without the space in front
                hashes = span_hashes(np.frombuffer(b"".join(spelled), dtype=np.uint8),
                                     stop - size + 1, stop)
                with np.errstate(divide="ignore"):
                    seen = np.log(count / (n + weight))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(count),
                     pa.array(np.logaddexp(seen, new + lattice.word_scores(spelled)))],
                    ["word", "n", "score"])

    scored = materialize(counted.mapInArrow(spell, "word long, n long, score double"))
    top = scored.filter(F.col("n") * _FREQUENT > n).toPandas().sort_values("word")
    frequent = spark.sparkContext.broadcast(tuple(top[c].to_numpy() for c in ("word", "n", "score")))

    # One table has the numbered rows and their rare words, so that both agree on the numbers.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(
        F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in names]).alias("kept"), F.col(f"`{text}`").alias("text"))

    def look_up(batches):
        words, count, score = frequent.value
        for batch in batches:
            ids, kept = batch.column(0).to_numpy(), batch.column(1)
            for first, end, data, offsets in text_chunks(batch.column(2)):
                data = lower_ascii(data)
                starts, stops, before = word_spans(data, offsets)
                each = word_hashes(data, starts, stops).view(np.int64)
                own = np.repeat(np.arange(end - first), np.diff(before))
                near = np.minimum(np.searchsorted(words, each), max(0, len(words) - 1))
                hit = words[near] == each if len(words) else np.zeros(len(each), dtype=bool)
                near, rows = near[hit], end - first
                sums = [np.bincount(own[hit], w, minlength=rows)
                        for w in (count[near] > 0, np.log10(count[near] + 1.0), score[near])]
                # One row for each text with its sums so far, one for each rare word.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first:end]), kept.slice(first, rows), pa.nulls(rows, pa.int64()),
                     pa.array(np.diff(before) + 1.0), *[pa.array(s.astype(np.float64)) for s in sums]], found.names)
                rare = ids[first:end][own[~hit]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rare), pa.nulls(len(rare), kept.type), pa.array(each[~hit]),
                     *[pa.nulls(len(rare), pa.float64())] * 4], found.names)

    found = StructType().add("row", "long").add("kept", numbered.schema["kept"].dataType).add("word", "long")
    for column in ("tokens", "known", "base", "score"):
        found.add(column, "double")
    sums = materialize(numbered.mapInArrow(look_up, found))
    rare = sums.filter("word IS NOT NULL").select("row", "word").join(
        scored.select("word", "n", F.col("score").alias("own")), "word").groupBy("row").agg(
        F.sum((F.col("n") > 0).cast("double")).alias("rare_known"),
        F.sum(F.log10(F.col("n") + 1.0)).alias("rare_base"), F.sum("own").alias("rare_score"))
    joined = sums.filter("word IS NULL").drop("word").join(rare, "row", "left")

    def add(known: str, rest: str) -> Column:
        return F.col(known) + F.coalesce(rest, F.lit(0.0))

    return joined.select(
        *[F.col(f"kept.`{c}`") for c in names], F.col("tokens").cast("long").alias("n_tokens"),
        (add("known", "rare_known") + float(ends > 0)).cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (add("base", "rare_base") + float(np.log10(ends + 1))
         - F.col("tokens") * float(np.log10(n + distinct + 1))).alias("base_score"),
        ((add("score", "rare_score")) / float(np.log(10))
         + float(np.log10((ends + end_share) / (n + weight)))).alias("score"))
