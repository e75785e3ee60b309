"""Relational operators: projections, filters, joins, deduplication, sorts,
limits, samples and unions.

Skew note: group-wise "first row" and "copies" are expressed as aggregates
(``min`` of an ordering struct, ``count``), which Spark combines partially on the
map side, so one hot key never lands whole in one task. Joins against small
lookups are broadcast only when the lookup's row count is bounded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tabloom.functions.keyed import keyed_uniform
from tabloom.operators.profile import c


def keep_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ordered projection."""
    return df.select(*[c(x) for x in cols])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove named columns (absent names are ignored)."""
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, including names with odd characters."""
    return df.withColumnsRenamed(dict(mapping))


def select_by_type(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the numeric or string columns, minus ``exclude``."""
    wanted = NumericType if kind == "numeric" else StringType
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, wanted) and f.name not in set(exclude)]


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns; a value that does not convert becomes null.

    Floating to integer casts truncate toward zero.
    """
    return df.withColumns({k: c(k).try_cast(v) for k, v in types.items()})


def filter_equals(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Rows where every named column equals its value (nulls never match)."""
    cond = F.lit(True)
    for k, v in values.items():
        cond = cond & (c(k) == F.lit(v))
    return df.where(cond)


def filter_between(df: DataFrame, col: str, lo: object, hi: object) -> DataFrame:
    """Rows with lo <= col <= hi; pushed into the Parquet scan as a range."""
    return df.where(c(col).between(lo, hi))


def drop_sentinel_rows(df: DataFrame, cols: Sequence[str], value: object = 0) -> DataFrame:
    """Drop rows holding an impossible value in any of ``cols``; null rows stay."""
    cond = F.lit(True)
    for x in cols:
        cond = cond & ~c(x).eqNullSafe(F.lit(value))
    return df.where(cond)


def drop_missing(df: DataFrame, how: str = "any", subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with any (or all) nulls among ``subset``."""
    return df.dropna(how=how, subset=list(subset) if subset else None)


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip spaces (not tabs) at both ends of every string column."""
    return df.withColumns({f.name: F.trim(c(f.name)) for f in df.schema.fields
                           if isinstance(f.dataType, StringType)})


def enrich_outer(df: DataFrame, dim: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Full outer equi-join of a large table to a lookup, without skew.

    A sort-merge full outer join puts every row of a frequent key into one
    task. Instead: a left join, which Spark can broadcast or split, plus the
    lookup rows whose key never occurs, found from the distinct keys (a partial
    aggregate). Result: every ``df`` row once, unmatched lookup rows once.
    """
    matched = df.join(dim, c(left_on) == dim[f"`{right_on}`"], "left")
    keys = df.select(c(left_on).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    unmatched = dim.join(keys, dim[f"`{right_on}`"] == keys["_k"], "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def anti_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``other``."""
    return df.join(other.select(*[c(k) for k in key]), list(key), "left_anti")


def attach_features(df: DataFrame, features: DataFrame, key: Sequence[str]) -> DataFrame:
    """Put a table's features beside its rows. Every row of ``df`` stays once for each feature row
    with its key, or once with null features if there is none; null keys never match. If both were
    stored with ``store_by_key`` on the same key, no row is shuffled."""
    return df.join(features, list(key), "left")


def dedupe_count(df: DataFrame, name: str = "copies") -> DataFrame:
    """One row per distinct row (nulls equal to nulls) with its number of copies."""
    return df.groupBy(*[c(x) for x in df.columns]).agg(F.count(F.lit(1)).alias(name))


def dedupe_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep the first row of each key in ``order_by`` order (null keys form a group).

    Written as ``min`` over an (order, row) struct: a mergeable aggregate, so a
    hot key is reduced on the map side instead of sorted in one task.
    """
    order = [c(o) if isinstance(o, str) else o for o in order_by]
    rest = [x for x in df.columns if x not in set(keys)]
    packed = F.struct(F.struct(*order).alias("o"), F.struct(*[c(x) for x in rest]).alias("r"))
    first = df.groupBy(*[c(k) for k in keys]).agg(F.min(packed).alias("_first"))
    return first.select(*[c(k) for k in keys], *[F.col("_first.r").getField(x).alias(x) for x in rest]
                        ).select(*[c(x) for x in df.columns])


def top_groups(df: DataFrame, key: Sequence[str], value: str, k: int,
               min_count: int = 1, name: str = "mean") -> DataFrame:
    """The k groups with the highest mean of ``value`` (over non-null values).

    Groups with fewer than ``min_count`` values or a null key are left out.
    Ties are broken by the key ascending. Output adds ``rank`` 1..k.
    """
    g = (df.groupBy(*[c(x) for x in key])
         .agg(F.count(c(value)).alias("n"), F.avg(c(value)).alias(name))
         .where((F.col("n") >= min_count) & F.col(name).isNotNull()))
    for x in key:
        g = g.where(c(x).isNotNull())
    top = g.orderBy(F.desc(name), *[F.asc(x) for x in key]).limit(k)
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc(name), *[F.asc(x) for x in key])))


def first_n(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """The first n rows in a fixed order (a deliberate prefix or preview)."""
    return df.orderBy(*order_by).limit(n)


def sample_fraction(df: DataFrame, fraction: float, seed: int = 42,
                    key: Sequence[str] | None = None) -> DataFrame:
    """Bernoulli sample without replacement.

    With a key, a row is kept when its keyed draw is below ``fraction``, the
    same rows on every run. Without one, Spark's seeded per-partition sampler is
    used; it is reproducible for the same input files.
    """
    if key:
        return df.where(keyed_uniform("sample", *key, seed=seed) < fraction)
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_n(df: DataFrame, n: int, key: str, purpose: str = "sample", seed: int = 42,
             levels: int = 2) -> DataFrame:
    """Exactly min(n, N) rows: those with the smallest (u(purpose, key), key).

    Exact without a global sort: count rows per bucket of the 32-bit draw
    (at most 65,536 buckets per level), keep whole buckets below the cut, and
    descend into the one bucket holding the cut. Only bucket counts reach the
    driver.
    """
    word = F.floor(keyed_uniform(purpose, key, seed=seed) * F.lit(4294967296.0)).cast("bigint")
    work = df.withColumn("_w", word)
    kept = []
    remaining = n
    lo_word, span = 0, 1 << 32
    for _ in range(levels):
        bits = span.bit_length() - 1
        shift = max(bits - 16, 0)
        in_range = (F.col("_w") >= lo_word) & (F.col("_w") < lo_word + span)
        bucket = F.shiftright(F.col("_w") - F.lit(lo_word), shift)
        counts = sorted(work.where(in_range).groupBy(bucket.alias("b")).count().collect())
        total = 0
        cut = None
        for b, cnt in counts:
            if total + cnt >= remaining:
                cut = b
                break
            total += cnt
        if cut is None:
            kept.append(work.where(in_range))
            remaining = 0
            break
        below = in_range & (bucket < cut)
        kept.append(work.where(below))
        remaining -= total
        lo_word, span = lo_word + (cut << shift), 1 << shift
        if span == 1:
            break
    if remaining > 0:
        tail = work.where((F.col("_w") >= lo_word) & (F.col("_w") < lo_word + span))
        kept.append(tail.orderBy("_w", key).limit(remaining))
    out = kept[0]
    for part in kept[1:]:
        out = out.unionByName(part)
    return out.drop("_w")


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; absent columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
