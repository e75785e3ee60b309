"""Clinical heart-record jobs: profiling, the two cleaning recipes, scaling and
pairwise features over ``heart_records``.

The table is wide (57 columns) rather than long, so every profiler computes
all columns in one aggregate pass and reshapes the single result row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.config import materialize, work_dir
from tabloom.functions.normal import normal_quantile_sql
from tabloom.operators import clean as C
from tabloom.operators import features as FE
from tabloom.operators import profile as P
from tabloom.operators import relational as R
from tabloom.operators.split import split_column, split_exact
from tabloom.sources.files import read_csv_typed
from tabloom.sources.sinks import replace_table, store_by_key, write_csv, write_parquet
from tabloom.sources.tables import load_table

KEY = "record_id"
LABEL = "target"

# Column roles of the registry export.
UNUSED = ["pncaden", "restckm", "exerckm", "thalsev", "thalpul", "earlobe"]
SPARSE = ["restef", "restwm", "exeref", "exerwm"]
BINARY = ["sex", "painloc", "painexer", "relrest", "htn", "smoke", "fbs", "dm", "famhist", "dig",
          "prop", "nitr", "pro", "diuretic", "exang", "xhypo", "target"]
CATEGORICAL = ["cp", "restecg", "proto", "slope", "thal"]
INTEGER = ["age", "cigs", "years", "ekgmo", "ekgday", "ekgyr", "ca", "cmo", "cday", "cyr"]
CONTINUOUS = ["trestbps", "chol", "thalach", "thalrest", "tpeakbps", "tpeakbpd", "dummy",
              "trestbpd", "oldpeak", "thaldur", "thaltime", "met", "rldv5", "rldv5e"]
MEASURES = INTEGER + CONTINUOUS

# Allowed values of the coded columns: a list, or ("range", lo, hi) inclusive.
DOMAINS = {
    **{x: [0, 1] for x in BINARY},
    "cp": ("range", 1, 4),
    "restecg": ("range", 0, 2),
    "proto": ("range", 1, 12),
    "slope": ("range", 1, 3),
    "thal": [3, 6, 7],
}
VALUE_COUNT_COLUMNS = BINARY + CATEGORICAL
TRANSFORM_COLUMNS = ["oldpeak", "cigs", "years", "rldv5e", "ca", "proto", "thal"]
VITALS = ["trestbps", "chol", "thalach", "oldpeak", "thaldur"]
PAIRWISE = ["age", "trestbps", "chol", "thalach", "oldpeak"]

# Rule-based recipe: kept columns, valid ranges, and fills.
RULE_COLUMNS = ["record_id", "age", "sex", "cp", "painloc", "painexer", "exang", "slope", "fbs",
                "prop", "nitr", "pro", "diuretic", "trestbps", "oldpeak", "thaldur", "thalach",
                "smoke", "target"]
RULE_BOUNDS = {"fbs": (None, 1), "prop": (None, 1), "nitr": (None, 1), "pro": (None, 1),
               "diuretic": (None, 1), "trestbps": (100, None), "oldpeak": (0, 4)}
RULE_MEDIAN_FILL = ["painloc", "painexer", "exang", "slope", "fbs", "prop", "nitr", "pro",
                    "diuretic"]
RULE_MEAN_FILL = ["trestbps", "oldpeak", "thaldur", "thalach"]


def heart_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "heart_records")


# ---- cleaning recipes (DataFrame in, DataFrame out) ----------------------------------------

def clean_by_roles(df: DataFrame, keep_unfilled: Sequence[str] = ()) -> DataFrame:
    """Role-based cleaning, each step on the previous step's output:

    1. drop unused and >95%-null columns; 2. null prop outside {0, 1} and proto
    outside 1..12; 3. drop rows with 0 in trestbps, trestbpd or chol (nulls
    stay); 4. cyr typos: 1 -> null, 16 and 26 -> 86; 5. null measure cells
    beyond mean +- 2 std; 6. fill measures with their mean and the other columns
    (except the key, the label and ``keep_unfilled``) with their median;
    7. ca -> sqrt(ca). All values become double; the label stays int.
    """
    out = df.drop(*UNUSED, *SPARSE)
    out = C.enforce_domain(out, {"prop": [0, 1], "proto": ("range", 1, 12)})
    out = R.drop_sentinel_rows(out, ["trestbps", "trestbpd", "chol"], 0)
    out = C.replace_values(out, "cyr", {1: None, 16: 86, 26: 86})
    out = C.mask_outliers(out, MEASURES, k=2.0)
    others = [x for x in out.columns if x not in set(MEASURES) | {KEY, LABEL, *keep_unfilled}]
    out = C.impute(out, mean=MEASURES, median=others, median_kind="linear")
    out = out.withColumn("ca", F.sqrt(F.col("ca")))
    doubles = {x: F.col(x).cast("double") for x in out.columns if x not in (KEY, LABEL)}
    return out.withColumns(doubles).withColumn(LABEL, F.col(LABEL).cast("int"))


def clean_by_rules(df: DataFrame, out_of_bounds: str = "null") -> DataFrame:
    """Rule-based cleaning: the 18 modelling columns, empty rows dropped,
    out-of-range cells nulled (or their rows dropped with
    ``out_of_bounds='drop'``), lower-median and mean fills, unlabelled rows
    dropped last. age, sex, cp and smoke stay as read."""
    return C.clean_by_rules(df, RULE_COLUMNS, KEY, LABEL, RULE_BOUNDS,
                            RULE_MEDIAN_FILL, RULE_MEAN_FILL, out_of_bounds)


# ---- registered jobs -------------------------------------------------------------------------

def heart_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing count and percent for every heart column, highest first."""
    return P.null_profile(heart_records(spark, tables_dir))


def heart_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each value in the binary and categorical columns."""
    return P.value_counts(heart_records(spark, tables_dir), VALUE_COUNT_COLUMNS, "bigint")


def heart_central_tendency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, interpolated median and smallest mode of each measure column."""
    return P.central_tendency(heart_records(spark, tables_dir), MEASURES, median="linear")


def heart_outlier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure values beyond 2 and 3 standard deviations, ranked by count."""
    return P.outlier_counts(heart_records(spark, tables_dir), MEASURES, (2, 3))


def heart_domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null values outside each coded column's allowed set."""
    return P.domain_violations(heart_records(spark, tables_dir), DOMAINS)


def heart_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and points beyond them per continuous column."""
    return P.box_stats(heart_records(spark, tables_dir), CONTINUOUS)


def heart_histograms(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    """20-bin equal-width histograms with densities per continuous column."""
    return P.histogram(heart_records(spark, tables_dir), CONTINUOUS, bins)


def heart_qq_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted continuous values against normal quantiles, with the reference line."""
    return P.qq_table(heart_records(spark, tables_dir), CONTINUOUS)


def heart_transform_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skewness and kurtosis raw, log-transformed and square-rooted."""
    return P.compare_transforms(heart_records(spark, tables_dir), TRANSFORM_COLUMNS)


def heart_leading_rows(spark: SparkSession, tables_dir: str, n: int = 899) -> DataFrame:
    """The first n records by record_id: the usable prefix before the corrupt tail."""
    return R.first_n(heart_records(spark, tables_dir), n, [KEY])


def heart_minmax_scaling(spark: SparkSession, tables_dir: str, test: float = 0.2) -> DataFrame:
    """Min-max parameters fitted on keyed training rows, applied to every row."""
    df = heart_records(spark, tables_dir).select(KEY, *VITALS).withColumn(
        "split", split_column(KEY, test, "split"))
    params = FE.minmax_fit(df.where(F.col("split") == "train"), VITALS)
    return FE.minmax_apply(df, params).select(KEY, "split", *VITALS)


def heart_pairwise_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise products and pairwise maxima of age, trestbps, chol, thalach, oldpeak."""
    df = heart_records(spark, tables_dir).select(KEY, *PAIRWISE)
    out = FE.pairwise_max(FE.pairwise_products(df, PAIRWISE), PAIRWISE)
    return out.drop(*PAIRWISE)


def heart_feature_join(spark: SparkSession, tables_dir: str, buckets: int = 16,
                       root: str | None = None) -> DataFrame:
    """Store the records and their pairwise features as two tables bucketed by record, and put
    each record's features beside its age, sex and diagnosis without a shuffle."""
    root = root or work_dir(spark, "heart_feature_join")
    suffix = root.rstrip("/").rsplit("/", 1)[1].replace("-", "_")
    people = store_by_key(heart_records(spark, tables_dir).select(KEY, "age", "sex", LABEL),
                          f"heart_people_{suffix}", f"{root}/people", KEY, buckets)
    features = store_by_key(heart_pairwise_features(spark, tables_dir), f"heart_features_{suffix}",
                            f"{root}/features", KEY, buckets)
    return R.attach_features(people, features, [KEY])


def heart_approx_median_fill(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Vital signs with nulls filled by a sketch-based approximate median per column."""
    df = heart_records(spark, tables_dir).select(KEY, *VITALS)
    med = C.column_stats(df, {x: F.percentile_approx(F.col(x).cast("double"), 0.5, accuracy)
                              for x in VITALS})
    return df.select(KEY, *[F.coalesce(F.col(x).cast("double"), F.lit(med[x]).cast("double")).alias(x)
                            for x in VITALS])


def heart_clean_by_roles(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Role-based cleaning, stored as a table that replaces the previous one."""
    path = out_path or work_dir(spark, "heart_clean_by_roles", fresh=False)
    return replace_table(clean_by_roles(heart_records(spark, tables_dir)), path)


def heart_clean_by_rules(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Rule-based cleaning, written as header CSV and read back."""
    cleaned = clean_by_rules(heart_records(spark, tables_dir))
    path = out_path or work_dir(spark, "heart_clean_by_rules")
    write_csv(cleaned, path, header=True)
    return read_csv_typed(spark, path, cleaned.schema, header=True)


def heart_feature_screening(spark: SparkSession, tables_dir: str, max_null_pct: float = 95.0,
                            out_path: str | None = None) -> DataFrame:
    """Which record columns are worth modelling: missing share, and for columns that are
    not almost always missing the correlation with the diagnosis.

    The records without the dropped columns are stored as a table. Correlations come from
    one grouped aggregate over (column, value) rows; a constant side gives null.
    """
    records = heart_records(spark, tables_dir)
    candidates = [x for x in records.columns if x not in (KEY, LABEL)]
    stored = replace_table(C.drop_sparse_columns(records, max_null_pct, candidates),
                           out_path or work_dir(spark, "heart_screened"))
    kept = [x for x in candidates if x in stored.columns]
    pairs = P.to_long(stored, kept, ids=[LABEL]).where(~F.isnan("value") & F.col(LABEL).isNotNull())
    y = F.col(LABEL).cast("double")
    related = pairs.groupBy(F.col("column_name").alias("_column")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.try_divide(F.covar_pop("value", y), F.stddev_pop("value") * F.stddev_pop(y)).alias("correlation"))
    found = P.null_profile(records, candidates).withColumn("kept", F.col("column_name").isin(kept)).join(
        related, F.col("column_name") == F.col("_column"), "left")
    return found.select("column_name", "pct_missing", "kept",
                        F.when(F.col("kept"), F.coalesce("_n", F.lit(0))).alias("n_pairs"), "correlation")


def heart_shape_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skewness and kurtosis of every role-cleaned column, flagged at |1| and |2|."""
    cleaned = clean_by_roles(heart_records(spark, tables_dir))
    return P.shape_stats(cleaned, [x for x in cleaned.columns if x != KEY], 1.0, 2.0)


def heart_eda_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole raw-data profile as one long table (section, column_name, item, metric, value).

    Sections: missing, domain, outliers, shape, transform, histogram, box, qq.
    """
    df = heart_records(spark, tables_dir)

    def long(frame: DataFrame, section: str, item: str | None, metrics: Sequence[str]) -> DataFrame:
        item_col = F.col(item).cast("string") if item else F.lit(None).cast("string")
        return frame.select(
            F.lit(section).alias("section"), "column_name", item_col.alias("item"),
            P.long_rows([[("metric", F.lit(m)), ("value", F.col(m).cast("double"))]
                         for m in metrics]))

    parts = [
        long(P.null_profile(df), "missing", None, ["n_missing", "pct_missing", "rank"]),
        long(P.domain_violations(df, DOMAINS), "domain", None, ["n_non_null", "n_violations"]),
        long(P.outlier_counts(df, MEASURES), "outliers", "k", ["n_outliers", "rank"]),
        long(P.shape_stats(df, MEASURES), "shape", None, ["n", "skewness", "kurtosis"]),
        long(P.compare_transforms(df, TRANSFORM_COLUMNS), "transform", "transform",
             ["n", "skewness", "kurtosis"]),
        long(P.histogram(df, CONTINUOUS), "histogram", "bin", ["bin_lo", "bin_hi", "count", "density"]),
        long(P.box_stats(df, CONTINUOUS), "box", None,
             ["q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "n_outliers"]),
        long(P.qq_table(df, CONTINUOUS), "qq", "i", ["value", "z", "line"]),
    ]
    return R.union_by_name(parts)


NULL_PROFILE_SQL = """
WITH m AS (
  UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM heart_records) ON COLUMNS(*)
  INTO NAME column_name VALUE n_missing
), r AS (SELECT count(*) AS n FROM heart_records)
SELECT column_name, CAST(n_missing AS BIGINT) AS n_missing,
       CASE WHEN n = 0 THEN NULL ELSE 100.0 * n_missing / n END AS pct_missing,
       CAST(row_number() OVER (ORDER BY 100.0 * n_missing / n DESC, column_name) AS INTEGER) AS rank
FROM m, r
"""

VALUE_COUNTS_SQL = """
SELECT column_name, CAST(value AS BIGINT) AS value, count(*) AS n
FROM (UNPIVOT (SELECT sex, painloc, painexer, relrest, htn, smoke, fbs, dm, famhist, dig, prop,
                      nitr, pro, diuretic, exang, xhypo, target, cp, restecg, proto, slope, thal
               FROM heart_records)
      ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name, value
"""

DOMAIN_VIOLATIONS_SQL = """
WITH l AS (
  UNPIVOT (SELECT sex, painloc, painexer, relrest, htn, smoke, fbs, dm, famhist, dig, prop, nitr,
                  pro, diuretic, exang, xhypo, target, cp, restecg, proto, slope, thal
           FROM heart_records)
  ON COLUMNS(*) INTO NAME column_name VALUE v
)
SELECT column_name, count(v) AS n_non_null,
       count(*) FILTER (WHERE CASE column_name
           WHEN 'cp' THEN v NOT BETWEEN 1 AND 4
           WHEN 'restecg' THEN v NOT BETWEEN 0 AND 2
           WHEN 'proto' THEN v NOT BETWEEN 1 AND 12
           WHEN 'slope' THEN v NOT BETWEEN 1 AND 3
           WHEN 'thal' THEN v NOT IN (3, 6, 7)
           ELSE v NOT IN (0, 1) END) AS n_violations
FROM l GROUP BY column_name
"""

LEADING_ROWS_SQL = """
SELECT * FROM heart_records ORDER BY record_id LIMIT 899
"""

MINMAX_SCALING_SQL = """
WITH s AS (
  SELECT *, CASE WHEN (('0x' || substr(md5('42|split|' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT
                       + 0.5) / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS split
  FROM heart_records
), p AS (
  SELECT min(trestbps) a0, max(trestbps) a1, min(chol) b0, max(chol) b1, min(thalach) c0,
         max(thalach) c1, min(oldpeak) d0, max(oldpeak) d1, min(thaldur) e0, max(thaldur) e1
  FROM s WHERE split = 'train'
)
SELECT record_id, split,
  CASE WHEN a1 = a0 THEN CASE WHEN trestbps IS NOT NULL THEN 0.0 END ELSE (trestbps - a0) / (a1 - a0) END AS trestbps,
  CASE WHEN b1 = b0 THEN CASE WHEN chol IS NOT NULL THEN 0.0 END ELSE (chol - b0) / (b1 - b0) END AS chol,
  CASE WHEN c1 = c0 THEN CASE WHEN thalach IS NOT NULL THEN 0.0 END ELSE (thalach - c0) / (c1 - c0) END AS thalach,
  CASE WHEN d1 = d0 THEN CASE WHEN oldpeak IS NOT NULL THEN 0.0 END ELSE (oldpeak - d0) / (d1 - d0) END AS oldpeak,
  CASE WHEN e1 = e0 THEN CASE WHEN thaldur IS NOT NULL THEN 0.0 END ELSE (thaldur - e0) / (e1 - e0) END AS thaldur
FROM s, p
"""

PAIRWISE_FEATURES_SQL = """
SELECT record_id,
  CAST(age AS DOUBLE) * trestbps AS age_x_trestbps, CAST(age AS DOUBLE) * chol AS age_x_chol,
  CAST(age AS DOUBLE) * thalach AS age_x_thalach, CAST(age AS DOUBLE) * oldpeak AS age_x_oldpeak,
  CAST(trestbps AS DOUBLE) * chol AS trestbps_x_chol, CAST(trestbps AS DOUBLE) * thalach AS trestbps_x_thalach,
  CAST(trestbps AS DOUBLE) * oldpeak AS trestbps_x_oldpeak, CAST(chol AS DOUBLE) * thalach AS chol_x_thalach,
  CAST(chol AS DOUBLE) * oldpeak AS chol_x_oldpeak, CAST(thalach AS DOUBLE) * oldpeak AS thalach_x_oldpeak,
  CAST(greatest(age, trestbps) AS DOUBLE) AS max_age_trestbps, CAST(greatest(age, chol) AS DOUBLE) AS max_age_chol,
  CAST(greatest(age, thalach) AS DOUBLE) AS max_age_thalach, greatest(age, oldpeak) AS max_age_oldpeak,
  CAST(greatest(trestbps, chol) AS DOUBLE) AS max_trestbps_chol,
  CAST(greatest(trestbps, thalach) AS DOUBLE) AS max_trestbps_thalach,
  greatest(trestbps, oldpeak) AS max_trestbps_oldpeak, CAST(greatest(chol, thalach) AS DOUBLE) AS max_chol_thalach,
  greatest(chol, oldpeak) AS max_chol_oldpeak, greatest(thalach, oldpeak) AS max_thalach_oldpeak
FROM heart_records
"""


def heart_imputation_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far role-based cleaning moves each measure column: non-null count, mean
    and sample std before (raw records) and after (cleaned and filled), and the
    shift of the mean. One long-form aggregate per side, joined on column_name."""
    raw = heart_records(spark, tables_dir)
    cleaned = clean_by_roles(raw)

    def summary(df: DataFrame, tag: str) -> DataFrame:
        return P.to_long(df, MEASURES).groupBy("column_name").agg(
            F.count(F.lit(1)).alias(f"n_{tag}"), F.avg("value").alias(f"mean_{tag}"),
            F.stddev_samp("value").alias(f"std_{tag}"))

    both = summary(raw, "before").join(summary(cleaned, "after"), "column_name", "full")
    return both.select("column_name", "n_before", "mean_before", "std_before", "n_after",
                       "mean_after", "std_after",
                       (F.col("mean_after") - F.col("mean_before")).alias("mean_shift"))

_CONTINUOUS_LONG = """
l AS (UNPIVOT (SELECT CAST(trestbps AS DOUBLE) AS trestbps, CAST(chol AS DOUBLE) AS chol,
                      CAST(thalach AS DOUBLE) AS thalach, CAST(thalrest AS DOUBLE) AS thalrest,
                      CAST(tpeakbps AS DOUBLE) AS tpeakbps, CAST(tpeakbpd AS DOUBLE) AS tpeakbpd,
                      CAST(dummy AS DOUBLE) AS dummy, CAST(trestbpd AS DOUBLE) AS trestbpd,
                      CAST(oldpeak AS DOUBLE) AS oldpeak, CAST(thaldur AS DOUBLE) AS thaldur,
                      CAST(thaltime AS DOUBLE) AS thaltime, CAST(met AS DOUBLE) AS met,
                      CAST(rldv5 AS DOUBLE) AS rldv5, CAST(rldv5e AS DOUBLE) AS rldv5e
               FROM heart_records)
      ON COLUMNS(*) INTO NAME column_name VALUE v),
names AS (SELECT * FROM (VALUES ('trestbps'), ('chol'), ('thalach'), ('thalrest'), ('tpeakbps'),
                                ('tpeakbpd'), ('dummy'), ('trestbpd'), ('oldpeak'), ('thaldur'),
                                ('thaltime'), ('met'), ('rldv5'), ('rldv5e')) t(column_name))
"""

_MEASURES_LONG = """
l AS (UNPIVOT (SELECT CAST(age AS DOUBLE) AS age, CAST(cigs AS DOUBLE) AS cigs,
                      CAST(years AS DOUBLE) AS years, CAST(ekgmo AS DOUBLE) AS ekgmo,
                      CAST(ekgday AS DOUBLE) AS ekgday, CAST(ekgyr AS DOUBLE) AS ekgyr,
                      CAST(ca AS DOUBLE) AS ca, CAST(cmo AS DOUBLE) AS cmo, CAST(cday AS DOUBLE) AS cday,
                      CAST(cyr AS DOUBLE) AS cyr, CAST(trestbps AS DOUBLE) AS trestbps,
                      CAST(chol AS DOUBLE) AS chol, CAST(thalach AS DOUBLE) AS thalach,
                      CAST(thalrest AS DOUBLE) AS thalrest, CAST(tpeakbps AS DOUBLE) AS tpeakbps,
                      CAST(tpeakbpd AS DOUBLE) AS tpeakbpd, CAST(dummy AS DOUBLE) AS dummy,
                      CAST(trestbpd AS DOUBLE) AS trestbpd, CAST(oldpeak AS DOUBLE) AS oldpeak,
                      CAST(thaldur AS DOUBLE) AS thaldur, CAST(thaltime AS DOUBLE) AS thaltime,
                      CAST(met AS DOUBLE) AS met, CAST(rldv5 AS DOUBLE) AS rldv5,
                      CAST(rldv5e AS DOUBLE) AS rldv5e
               FROM heart_records)
      ON COLUMNS(*) INTO NAME column_name VALUE v),
names AS (SELECT * FROM (VALUES ('age'), ('cigs'), ('years'), ('ekgmo'), ('ekgday'), ('ekgyr'),
                                ('ca'), ('cmo'), ('cday'), ('cyr'), ('trestbps'), ('chol'),
                                ('thalach'), ('thalrest'), ('tpeakbps'), ('tpeakbpd'), ('dummy'),
                                ('trestbpd'), ('oldpeak'), ('thaldur'), ('thaltime'), ('met'),
                                ('rldv5'), ('rldv5e')) t(column_name))
"""

HISTOGRAMS_SQL = "WITH " + _CONTINUOUS_LONG + """,
s AS (SELECT column_name, min(v) AS mn, max(v) AS mx, count(v) AS n FROM l GROUP BY 1),
w AS (SELECT column_name, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             ((CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END) - (CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END)) / 20 AS w,
             n FROM s),
c AS (SELECT l.column_name, CAST(least(floor((v - lo) / w), 19) AS INTEGER) AS bin, count(*) AS cnt
      FROM l JOIN w USING (column_name) GROUP BY 1, 2)
SELECT w.column_name, CAST(g.bin AS INTEGER) AS bin, lo + g.bin * w AS bin_lo, lo + g.bin * w + w AS bin_hi,
       CAST(coalesce(cnt, 0) AS BIGINT) AS count, coalesce(cnt, 0) / (n * w) AS density
FROM w CROSS JOIN range(20) g(bin) LEFT JOIN c ON c.column_name = w.column_name AND c.bin = g.bin
"""

BOX_STATS_SQL = "WITH " + _CONTINUOUS_LONG + """,
q AS (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med,
             quantile_cont(v, 0.75) AS q3 FROM l GROUP BY 1),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
w AS (SELECT f.column_name, min(v) FILTER (WHERE v >= lo) AS lw, max(v) FILTER (WHERE v <= hi) AS uw,
             count(*) FILTER (WHERE v < lo OR v > hi) AS n_out
      FROM f JOIN l USING (column_name) GROUP BY 1)
SELECT names.column_name, q1, med AS median, q3, iqr, lw AS lower_whisker, uw AS upper_whisker,
       coalesce(n_out, 0) AS n_outliers
FROM names LEFT JOIN f USING (column_name) LEFT JOIN w USING (column_name)
"""

CENTRAL_TENDENCY_SQL = "WITH " + _MEASURES_LONG + """,
a AS (SELECT column_name, avg(v) AS mean, quantile_cont(v, 0.5) AS median FROM l GROUP BY 1),
m AS (SELECT column_name, v, count(*) AS c FROM l GROUP BY 1, 2),
mo AS (SELECT column_name, min(v) AS mode
       FROM (SELECT *, max(c) OVER (PARTITION BY column_name) AS mc FROM m) WHERE c = mc GROUP BY 1)
SELECT names.column_name, mean, median, mode
FROM names LEFT JOIN a USING (column_name) LEFT JOIN mo USING (column_name)
"""

OUTLIER_COUNTS_SQL = "WITH " + _MEASURES_LONG + """,
s AS (SELECT column_name, avg(v) AS m, stddev_samp(v) AS sd, count(v) AS n FROM l GROUP BY 1),
k AS (SELECT * FROM (VALUES (2), (3)) t(k)),
c AS (SELECT names.column_name, k.k,
             count(l.v) FILTER (WHERE s.n >= 2 AND (l.v < s.m - k.k * s.sd OR l.v > s.m + k.k * s.sd)) AS n_outliers
      FROM names CROSS JOIN k LEFT JOIN s USING (column_name) LEFT JOIN l USING (column_name)
      GROUP BY 1, 2)
SELECT column_name, CAST(k AS INTEGER) AS k, n_outliers,
       CAST(row_number() OVER (PARTITION BY k ORDER BY n_outliers DESC, column_name) AS INTEGER) AS rank
FROM c
"""

TRANSFORM_SHAPES_SQL = """
WITH l AS (UNPIVOT (SELECT CAST(oldpeak AS DOUBLE) AS oldpeak, CAST(cigs AS DOUBLE) AS cigs,
                           CAST(years AS DOUBLE) AS years, CAST(rldv5e AS DOUBLE) AS rldv5e,
                           CAST(ca AS DOUBLE) AS ca, CAST(proto AS DOUBLE) AS proto,
                           CAST(thal AS DOUBLE) AS thal FROM heart_records)
           ON COLUMNS(*) INTO NAME column_name VALUE v),
t AS (SELECT column_name, 'raw' AS transform, v AS x FROM l
      UNION ALL SELECT column_name, 'log', CASE WHEN v + 1e-6 > 0 THEN ln(v + 1e-6) END FROM l
      UNION ALL SELECT column_name, 'sqrt', CASE WHEN v >= 0 THEN sqrt(v) END FROM l),
names AS (SELECT c.column_name, tr.transform
          FROM (VALUES ('oldpeak'), ('cigs'), ('years'), ('rldv5e'), ('ca'), ('proto'), ('thal')) c(column_name),
               (VALUES ('raw'), ('log'), ('sqrt')) tr(transform)),
s AS (SELECT column_name, transform, count(x) AS n,
             CASE WHEN count(x) >= 3 AND var_pop(x) > 0 THEN skewness(x) END AS skewness,
             CASE WHEN count(x) >= 3 AND var_pop(x) > 0 THEN kurtosis_pop(x) END AS kurtosis
      FROM t GROUP BY 1, 2)
SELECT names.column_name, names.transform, coalesce(n, 0) AS n, skewness, kurtosis
FROM names LEFT JOIN s USING (column_name, transform)
"""

CLEAN_BY_RULES_SQL = """
WITH k AS (
  SELECT record_id, age, sex, cp, painloc, painexer, exang, slope, fbs, prop, nitr, pro, diuretic,
         trestbps, oldpeak, thaldur, thalach, smoke, target
  FROM heart_records
  WHERE NOT (age IS NULL AND sex IS NULL AND cp IS NULL AND painloc IS NULL AND painexer IS NULL
             AND exang IS NULL AND slope IS NULL AND fbs IS NULL AND prop IS NULL AND nitr IS NULL
             AND pro IS NULL AND diuretic IS NULL AND trestbps IS NULL AND oldpeak IS NULL
             AND thaldur IS NULL AND thalach IS NULL AND smoke IS NULL AND target IS NULL)),
n AS (
  SELECT record_id, age, sex, cp, painloc, painexer, exang, slope,
         CASE WHEN fbs <= 1 THEN fbs END AS fbs, CASE WHEN prop <= 1 THEN prop END AS prop,
         CASE WHEN nitr <= 1 THEN nitr END AS nitr, CASE WHEN pro <= 1 THEN pro END AS pro,
         CASE WHEN diuretic <= 1 THEN diuretic END AS diuretic,
         CASE WHEN trestbps >= 100 THEN trestbps END AS trestbps,
         CASE WHEN oldpeak BETWEEN 0 AND 4 THEN oldpeak END AS oldpeak,
         thaldur, thalach, smoke, target
  FROM k),
s AS (
  SELECT quantile_disc(painloc, 0.5) AS m1, quantile_disc(painexer, 0.5) AS m2,
         quantile_disc(exang, 0.5) AS m3, quantile_disc(slope, 0.5) AS m4,
         quantile_disc(fbs, 0.5) AS m5, quantile_disc(prop, 0.5) AS m6,
         quantile_disc(nitr, 0.5) AS m7, quantile_disc(pro, 0.5) AS m8,
         quantile_disc(diuretic, 0.5) AS m9, avg(trestbps) AS a1, avg(oldpeak) AS a2,
         avg(thaldur) AS a3, avg(thalach) AS a4
  FROM n)
SELECT record_id, age, sex, cp,
       CAST(coalesce(painloc, m1) AS DOUBLE) AS painloc, CAST(coalesce(painexer, m2) AS DOUBLE) AS painexer,
       CAST(coalesce(exang, m3) AS DOUBLE) AS exang, CAST(coalesce(slope, m4) AS DOUBLE) AS slope,
       CAST(coalesce(fbs, m5) AS DOUBLE) AS fbs, CAST(coalesce(prop, m6) AS DOUBLE) AS prop,
       CAST(coalesce(nitr, m7) AS DOUBLE) AS nitr, CAST(coalesce(pro, m8) AS DOUBLE) AS pro,
       CAST(coalesce(diuretic, m9) AS DOUBLE) AS diuretic,
       coalesce(CAST(trestbps AS DOUBLE), a1) AS trestbps, coalesce(CAST(oldpeak AS DOUBLE), a2) AS oldpeak,
       coalesce(CAST(thaldur AS DOUBLE), a3) AS thaldur, coalesce(CAST(thalach AS DOUBLE), a4) AS thalach,
       smoke, target
FROM n, s WHERE target IS NOT NULL
"""

# Column order of heart_records after the key.
RECORD_COLUMNS = (
    "age sex painloc painexer relrest pncaden cp trestbps htn chol smoke cigs years fbs dm "
    "famhist restecg ekgmo ekgday ekgyr dig prop nitr pro diuretic proto thaldur thaltime met "
    "thalach thalrest tpeakbps tpeakbpd dummy trestbpd exang xhypo oldpeak slope rldv5 rldv5e ca "
    "restckm exerckm restef restwm exeref exerwm thal thalsev thalpul earlobe cmo cday cyr target"
).split()


def _clean_by_roles_sql() -> str:
    """Reference SQL for ``clean_by_roles``, written out from the role lists."""
    kept = [x for x in RECORD_COLUMNS if x not in UNUSED + SPARSE]
    others = [x for x in kept if x not in MEASURES and x != LABEL]

    def step1(x: str) -> str:
        if x == "prop":
            return "CASE WHEN prop IN (0, 1) THEN prop END AS prop"
        if x == "proto":
            return "CASE WHEN proto BETWEEN 1 AND 12 THEN proto END AS proto"
        if x == "cyr":
            return "CASE WHEN cyr = 1 THEN NULL WHEN cyr IN (16, 26) THEN 86 ELSE cyr END AS cyr"
        return x

    d1 = (f"SELECT record_id, {', '.join(step1(x) for x in kept)} FROM heart_records "
          "WHERE trestbps IS DISTINCT FROM 0 AND trestbpd IS DISTINCT FROM 0 AND chol IS DISTINCT FROM 0")
    s1 = ", ".join(f"avg({x}) AS m_{x}, stddev_samp({x}) AS s_{x}" for x in MEASURES)
    masked = ", ".join(
        f"CASE WHEN s_{x} IS NULL THEN {x} WHEN {x} >= m_{x} - 2 * s_{x} AND {x} <= m_{x} + 2 * s_{x} "
        f"THEN {x} END AS {x}" if x in MEASURES else x for x in kept)
    s2 = ", ".join([f"avg({x}) AS f_{x}" for x in MEASURES]
                   + [f"quantile_cont({x}, 0.5) AS f_{x}" for x in others])

    def filled(x: str) -> str:
        if x == LABEL:
            return f"CAST({x} AS INTEGER) AS {x}"
        value = f"coalesce(CAST({x} AS DOUBLE), CAST(f_{x} AS DOUBLE))"
        return f"sqrt({value}) AS {x}" if x == "ca" else f"{value} AS {x}"

    return (f"WITH d1 AS ({d1}), s1 AS (SELECT {s1} FROM d1), "
            f"d2 AS (SELECT record_id, {masked} FROM d1, s1), s2 AS (SELECT {s2} FROM d2) "
            f"SELECT record_id, {', '.join(filled(x) for x in kept)} FROM d2, s2")


CLEAN_BY_ROLES_SQL = _clean_by_roles_sql()

SHAPE_STATS_SQL = "WITH c AS (" + CLEAN_BY_ROLES_SQL + """),
l AS (UNPIVOT (SELECT * EXCLUDE (record_id, target), CAST(target AS DOUBLE) AS target FROM c)
      ON COLUMNS(*) INTO NAME column_name VALUE v),
s AS (SELECT column_name, count(v) AS n,
             CASE WHEN count(v) >= 3 AND var_pop(v) > 0 THEN skewness(v) END AS skewness,
             CASE WHEN count(v) >= 3 AND var_pop(v) > 0 THEN kurtosis_pop(v) END AS kurtosis
      FROM l GROUP BY column_name)
SELECT column_name, n, skewness, kurtosis, coalesce(abs(skewness) > 1, false) AS skew_flag,
       coalesce(abs(kurtosis) > 2, false) AS kurt_flag
FROM s
"""

IMPUTATION_SHIFT_SQL = "WITH c AS (" + CLEAN_BY_ROLES_SQL + "), " + _MEASURES_LONG.replace(
    "l AS", "b AS", 1) + """,
a AS (UNPIVOT (SELECT age, cigs, years, ekgmo, ekgday, ekgyr, ca, cmo, cday, cyr, trestbps, chol,
                      thalach, thalrest, tpeakbps, tpeakbpd, dummy, trestbpd, oldpeak, thaldur,
                      thaltime, met, rldv5, rldv5e FROM c)
      ON COLUMNS(*) INTO NAME column_name VALUE v),
sb AS (SELECT column_name, count(v) AS n_before, avg(v) AS mean_before, stddev_samp(v) AS std_before
       FROM b GROUP BY 1),
sa AS (SELECT column_name, count(v) AS n_after, avg(v) AS mean_after, stddev_samp(v) AS std_after
       FROM a GROUP BY 1)
SELECT column_name, n_before, mean_before, std_before, n_after, mean_after, std_after,
       mean_after - mean_before AS mean_shift
FROM sb FULL JOIN sa USING (column_name)
"""

QQ_TABLE_SQL = "WITH " + _CONTINUOUS_LONG + """,
s AS (SELECT column_name, count(v) AS n, avg(v) AS m, stddev_samp(v) AS sd FROM l GROUP BY 1),
r AS (SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY v) AS i FROM l),
z AS (SELECT r.column_name, r.i, r.v, """ + normal_quantile_sql("r.i / (s.n + 1.0)") + """ AS z, s.m, s.sd
      FROM r JOIN s USING (column_name))
SELECT column_name, CAST(i AS BIGINT) AS i, v AS value, z, m + sd * z AS line FROM z
"""


FEATURE_JOIN_SQL = """
SELECT h.record_id, h.age, h.sex, h.target, f.* EXCLUDE (record_id)
FROM heart_records h LEFT JOIN (""" + PAIRWISE_FEATURES_SQL + """) f ON f.record_id = h.record_id
"""


def heart_train_test_tables(spark: SparkSession, tables_dir: str, test_share: float = 0.1,
                            out_dir: str | None = None) -> DataFrame:
    """Split patients into a training and a test table whose sizes are exact for each diagnosis.

    Records that agree in all but their id are one patient, kept under the lowest id, so nobody
    entered twice is in both tables. The tables hold the kept records as they came."""
    out = out_dir or work_dir(spark, "heart_train_test_tables")
    records = heart_records(spark, tables_dir).where(F.col(LABEL).isNotNull())
    same = [F.nanvl(F.col(f.name), F.lit(None)).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name)
            for f in records.schema.fields if f.name != KEY]
    patients = records.groupBy(*same).agg(F.min(KEY).alias(KEY), F.count(F.lit(1)).alias("n_entries"))
    placed = materialize(split_exact(materialize(patients.select(KEY, LABEL, "n_entries")), KEY, LABEL, test_share,
                                     "strat"))
    for part in ("train", "test"):
        kept = placed.where(F.col("split") == part).select(KEY)
        write_parquet(records.join(kept, KEY, "left_semi"), f"{out}/{part}")
    return placed.select(KEY, F.col(LABEL).cast("int").alias(LABEL), "split", "n_entries")


TRAIN_TEST_TABLES_SQL = """
WITH p AS (SELECT min(record_id) AS record_id, target, count(*) AS n_entries
           FROM (SELECT record_id, """ + ", ".join(
    f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END AS {x}"
    if x in ("thaldur", "thaltime", "met", "oldpeak", "restef", "exeref") else x for x in RECORD_COLUMNS) + """
                 FROM heart_records WHERE target IS NOT NULL)
           GROUP BY """ + ", ".join(RECORD_COLUMNS) + """),
r AS (SELECT *, row_number() OVER (PARTITION BY target ORDER BY substr(md5('42|strat|' || CAST(record_id AS VARCHAR)), 1, 8),
                                   record_id) AS place,
             count(*) OVER (PARTITION BY target) AS n FROM p)
SELECT record_id, target, CASE WHEN place <= ceil(n / 10) THEN 'test' ELSE 'train' END AS split, n_entries FROM r
"""
