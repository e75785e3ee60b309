"""Secrets in texts: fixed rules, and character Markov models for what rules do not know.

Passwords assigned by name, access keys and long hexadecimal strings follow rules. Any other
long run of key characters is judged by two first-order Markov models, one of random strings
and one of ordinary identifiers: the run is a secret if its characters follow each other as
in random strings, measured by the logarithm of the ratio of the two likelihoods.

All work is done by SQL functions within one row. Long texts are searched in pieces that end
where no secret can cross, so positions cost time in proportion to the text.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules by name, in the order in which spans with the same start are listed. The first test of
# ``ASSIGN`` only saves time.
ASSIGN = (r"""(?i)(?=[past])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
_LEAST_ASSIGNED = 6
RULES = ("assign", "access", "hex")
RANDOM = "random"
# Runs of key characters. They hold all matches of the last two rules; the models judge the rest.
RUN = r"(?<!\w)[\w+/=-]{16,}"

# A match has none but these characters, and a space in it stands beside a sign or a space.
_BORDER = (r"""(?:(?<=[^A-Za-z0-9+/_.=\-"':\x20])|(?=[^A-Za-z0-9+/_.=\-"':\x20])"""
           r"|(?<=[A-Za-z0-9]\x20)(?=[A-Za-z0-9])|\z)")
_SIGNS = 94  # printable ASCII characters from 33 on


@dataclass(frozen=True)
class SecretModel:
    """``ratios[a * 94 + b]``: how much likelier sign b follows sign a in random strings than
    in identifiers, as a natural logarithm. Empty if one of the two was never seen."""

    ratios: tuple[float, ...]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _pieces(text: Column, size: int) -> Column:
    """The text in order, cut about every ``size`` characters where no match can cross."""
    cut = rf"(?s).{{1,{size}}}{_BORDER}|.+?{_BORDER}"
    return F.when(F.length(text) <= size, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(cut), F.lit(0)))


def _total(sizes: Column, upto: Column) -> Column:
    return F.aggregate(F.slice(sizes, 1, upto), F.lit(0), lambda n, x: n + x)


def _matches(text: Column, pattern: str) -> Column:
    """array<struct<start, end, found>> of all matches, leftmost first. What lies between them
    gives their positions."""
    def place(found: Column) -> Column:
        def positions(gaps: Column) -> Column:
            def one(m: Column, i: Column) -> Column:
                start = _total(gaps, i + 1) + _total(F.transform(found, F.length), i)
                return F.struct(start.alias("start"), (start + F.length(m)).alias("end"), m.alias("found"))
            return F.transform(found, one)
        return F.when(F.size(found) > 0, _let(F.transform(F.split(text, pattern, -1), F.length), positions))

    return F.coalesce(_let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place), F.array())


def _log_ratio(run: Column, model: SecretModel) -> Column:
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model.ratios)), ",").cast("array<double>")
    start = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0.0).alias("sum"))

    def step(state: Column, sign: Column) -> Column:
        code = F.ascii(sign) - 33
        return F.struct(code.alias("last"), (state["sum"] + F.coalesce(
            F.get(table, state["last"] * _SIGNS + code), F.lit(0.0))).alias("sum"))

    return F.aggregate(F.split(run, ""), start, step, lambda state: state["sum"])


def _spans(text: Column, model: SecretModel, least_ratio: float) -> Column:
    """array<struct<start, rule, end, kind>> within one piece, sorted."""
    def named(kind: str, matches: Column, first: Column = F.lit(0)) -> Column:
        rule = (*RULES, RANDOM).index(kind)
        return F.transform(matches, lambda m: F.struct(
            (m["start"] + first).alias("start"), F.lit(rule).alias("rule"),
            (m["end"] + first).alias("end"), F.lit(kind).alias("kind")))

    # A name's value may be too short, but it still uses up its characters.
    assigned = F.filter(_matches(text, ASSIGN), lambda m: F.length(
        F.regexp_extract(m["found"], ASSIGN, 2)) >= _LEAST_ASSIGNED)

    def judge(runs: Column) -> Column:
        ruled = F.concat(named("assign", assigned), F.flatten(F.transform(runs, lambda r: F.concat(
            named("access", _matches(r["found"], ACCESS), r["start"]),
            named("hex", _matches(r["found"], HEX), r["start"])))))
        if not model.ratios:
            return F.array_sort(ruled)

        def add_random(known: Column) -> Column:
            unknown = F.filter(runs, lambda m: ~F.exists(
                known, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])))
            return F.array_sort(F.concat(known, named(RANDOM, F.filter(
                unknown, lambda m: _log_ratio(m["found"], model) >= least_ratio))))

        return _let(ruled, add_random)

    return _let(_matches(text, RUN), judge)


def labelled_runs(docs: DataFrame, text: str = "text", texts: int = 50_000) -> DataFrame:
    """(run, random): samples to learn from, taken from about ``texts`` texts, drawn by their
    hash. Distinct long runs of key characters that break no
    rule are ordinary; there are few unknown secrets among them. Random strings are those that
    follow the rules for access keys and hexadecimal strings, and digests of the ordinary runs,
    written as such keys usually are: in hexadecimal digits of either case and in Base64."""
    share = min(1.0, texts / max(1, docs.count()))
    drawn = F.pmod(F.xxhash64(F.col(f"`{text}`"), F.lit("sample")), F.lit(2**20)) < round(share * 2**20)
    runs = (docs.filter(drawn)
            .select(F.explode(F.regexp_extract_all(F.col(f"`{text}`"), F.lit(RUN), F.lit(0))).alias("run"))
            .distinct().withColumn("random", F.col("run").rlike(f"{ACCESS}|{HEX}")))
    digest = F.sha2("run", 256)
    made = runs.filter("NOT random").select(F.explode(F.array(
        digest, F.upper(digest), F.regexp_replace(F.base64(F.unhex(digest)), "=", ""))).alias("run"),
        F.lit(True).alias("random"))
    return runs.union(made)


def train_secret_model(samples: DataFrame, run: str = "run", random: str = "random") -> SecretModel:
    """Learn both models from all samples with a run and a label, each pair of neighbouring
    signs counted one time more than seen. At most 2 * 94 * 94 counts reach the Spark driver."""
    signs = F.filter(F.transform(F.split(F.col(f"`{run}`"), ""), lambda s: F.ascii(s) - 33),
                     lambda code: code.between(0, _SIGNS - 1))
    pairs = samples.filter(F.col(f"`{random}`").isNotNull()).select(
        F.col(f"`{random}`").alias("random"), signs.alias("signs")).select("random", F.explode(
            F.zip_with(F.slice("signs", 1, F.greatest(F.size("signs") - 1, F.lit(0))),
                       F.slice("signs", 2, F.greatest(F.size("signs") - 1, F.lit(0))),
                       lambda a, b: a * _SIGNS + b)).alias("pair"))
    counts = {True: [1] * _SIGNS**2, False: [1] * _SIGNS**2}
    seen = set()
    for row in pairs.groupBy("random", "pair").count().collect():
        counts[row["random"]][row["pair"]] += row["count"]
        seen.add(row["random"])
    if len(seen) < 2:
        return SecretModel(())

    def logs(own: list[int]) -> list[float]:
        rows = [sum(own[a * _SIGNS:(a + 1) * _SIGNS]) for a in range(_SIGNS)]
        return [math.log(n / rows[i // _SIGNS]) for i, n in enumerate(own)]

    return SecretModel(tuple(r - o for r, o in zip(logs(counts[True]), logs(counts[False]))))


def find_secrets(docs: DataFrame, model: SecretModel, text: str = "text", least_ratio: float = 5.0,
                 piece: int = 16_384) -> DataFrame:
    """Add ``secrets``: array<struct<start, end, kind>>, in code points, ``end`` exclusive, by
    start and then in the order assign, access, hex, random.

    Matches of a rule do not overlap each other, those of different rules may. ``random`` spans
    are runs that overlap no other span and whose log ratio is at least ``least_ratio``. A null
    or empty text has none, and a column named ``secrets`` is replaced. ``piece`` sets how long
    texts are cut and does not change the result.
    """
    def moved(pieces: Column) -> Column:
        sizes = F.transform(pieces, F.length)
        return _let(sizes, lambda sizes: F.flatten(F.transform(pieces, lambda p, i: _let(
            _total(sizes, i), lambda first: F.transform(_spans(p, model, least_ratio), lambda s: F.struct(
                (s["start"] + first).alias("start"), (s["end"] + first).alias("end"),
                s["kind"].alias("kind")))))))

    return docs.withColumn("secrets", _let(_pieces(F.coalesce(F.col(f"`{text}`"), F.lit("")), piece), moved))
