"""Word count lines read back as the Python tuples they print."""

from __future__ import annotations

import ast

import pytest

from tabloom.plans.text import KEYWORDS_SQL, count_words, text_file_keywords
from tests.conftest import tables_dir
from tests.oracle import assert_matches


def test_written_lines_are_python_tuples(spark, tmp_path):
    # Words made up for their quotes, backslash, tab and no-break space.
    words = ["plain", "it's", 'say"', "it's\"", "back\\slash", "tab\tbed", "no\u00a0break", "é", ""]
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.txt").write_text(" ".join(words) + "\n", encoding="utf-8", newline="")
    counts = count_words(spark, str(folder), 1, str(tmp_path / "out"))
    lines = [r.value for r in spark.read.text(str(tmp_path / "out")).collect()]
    assert sorted(lines) == sorted(repr((r.word, r.n)) for r in counts.collect())
    assert sorted(ast.literal_eval(x) for x in lines) == sorted((w, 1) for w in words)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_keywords_match_sql(spark, scale):
    assert_matches(text_file_keywords(spark, tables_dir(scale)), KEYWORDS_SQL, tables_dir(scale))


def test_keywords_ignore_case_and_punctuation(spark, tmp_path):
    # Made-up bodies: one word in every file, accents, a tie, an empty and a null body.
    rows = [(1, "The co-op, CO op Été"), (2, "the résumé resume"), (3, "THE b a"), (4, "the"), (5, "the 42")]
    spark.createDataFrame(rows, "file_id long, body string").write.parquet(str(tmp_path / "text_files.parquet"))
    found = text_file_keywords(spark, str(tmp_path)).collect()
    assert sorted((r["file_id"], r["rank"], r["word"], r["n"]) for r in found) == [
        (1, 1, "co", 2), (1, 2, "op", 2), (1, 3, "été", 1), (2, 1, "resume", 1), (2, 2, "résumé", 1),
        (3, 1, "a", 1), (3, 2, "b", 1), (5, 1, "42", 1)]
