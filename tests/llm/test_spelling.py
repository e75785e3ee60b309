from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabloom.llm import spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words: list[str | None]) -> dict[str, tuple]:
    counts = {w: n for w, n in Counter(w for w in words if w).items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("letters, common", [("ab", 4), ("abcdé", 50), ("abcdé", 1 << 17)])
def test_matches_a_full_comparison(spark, monkeypatch, letters, common):
    monkeypatch.setattr(spelling, "_COMMON", common)
    draw = random.Random(common)
    base = ["".join(draw.choices(letters, k=draw.randint(3, 9))) for _ in range(300)]
    words = [w for w in base for _ in range(draw.choice((1, 3, 4, 7, 20)))] + [None, "", "a"]
    words += ["aaaaa"] * 500  # one word holds a third of all rows
    found = spelling.group_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"))
    assert {r["word"]: tuple(r) for r in found.collect()} == expected(words)


def test_one_edit_leaves_more_grams_than_the_bound_allows():
    """Whatever is common, near words share a gram among the first ``bound`` + 1 of both."""
    draw = random.Random(5)
    for _ in range(500):
        word = "".join(draw.choices("abc", k=draw.randint(5, 8)))
        at = draw.randrange(len(word))
        other = word[:at] + draw.choice(["", "a", "b" + word[at]]) + word[at + 1:]
        marked = [f"\x02{w}\x03" for w in (word, other)]
        every = sorted({m[i:j] for m in marked for i in range(len(m)) for j in range(i + 2, min(i + 4, len(m)) + 1)})
        common = {g: draw.randint(1, 9) for g in every if draw.random() < 0.6}
        first = []
        for w in (word, other):
            grams, bound = spelling.decompose(w, common)
            assert len(grams) > bound or len(w) < 5
            first.append({g for g, _ in sorted(grams, key=lambda g: (common.get(g[0], 0), g))[: bound + 1]})
        assert first[0] & first[1] or word == other


def test_runs_of_letters(spark, odd_docs, no_docs):
    rows = spelling.word_runs(odd_docs.withColumn("word", F.lit(1)), "text").select("word").collect()
    want = [w.lower() for (t,) in odd_docs.select("text").collect() for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert Counter(r["word"] for r in rows) == Counter(want)
    assert spelling.group_variants(spelling.word_runs(no_docs)).count() == 0
    long = "Ab1" * 100_000 + "z" * 100_000 + " end"
    runs = spelling.word_runs(spark.createDataFrame([(long,)], "text string")).groupBy("word").count().collect()
    assert {r["word"]: r["count"] for r in runs} == {"ab": 100_000, "z" * 100_000: 1, "end": 1}
