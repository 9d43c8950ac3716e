"""Salary data: profiling, outlier handling, imputation, features and a least-squares model.

Numeric columns are all non-string columns except the ``player_id`` key. Every
statistic is exact (linear-interpolation quantiles, sample deviations) and is
fitted in one aggregation over all columns.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.hashing import unit_fraction
from cartwheel.operators import profile as P
from cartwheel.operators.quantiles import cap, exact_quantiles_many, fences, quantiles_by_group
from cartwheel.sources.tables import read_table

KEY = "player_id"


def _players(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "players")


def rename_by_type_of(df: DataFrame) -> DataFrame:
    """Upper-case every name and prefix non-string columns with ``NUM_``; order is kept."""
    names = [
        f.name.upper() if isinstance(f.dataType, T.StringType) else "NUM_" + f.name.upper() for f in df.schema.fields
    ]
    return df.toDF(*names)


def rename_by_type(spark: SparkSession, root: str) -> DataFrame:
    return rename_by_type_of(_players(spark, root))


def _player_cols(spark, root):
    df = _players(spark, root)
    return df, P.numeric_columns(df, exclude=[KEY])


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    return P.profile_columns(_players(spark, root))


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    df, cols = _player_cols(spark, root)
    return P.describe_numeric(df, cols)


def fence_report(df: DataFrame, columns, lower: float = 0.10, upper: float = 0.90) -> DataFrame:
    """Fences of each column and how many values lie strictly outside them."""
    f = fences(df, columns, lower, upper)
    counts = df.agg(
        *[
            F.count_if((F.col(c) < f.getField(c).getField("low")) | (F.col(c) > f.getField(c).getField("up"))).alias(f"n{i}")
            for i, c in enumerate(columns)
        ]
    )
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            f.getField(c).getField("low").alias("low"),
            f.getField(c).getField("up").alias("up"),
            F.col(f"n{i}").alias("n_outside"),
            (F.col(f"n{i}") > 0).alias("has_outliers"),
        )
        for i, c in enumerate(columns)
    ]
    return counts.select(F.inline(F.array(*rows)))


def outlier_fences(spark: SparkSession, root: str, lower: float = 0.10, upper: float = 0.90) -> DataFrame:
    df, cols = _player_cols(spark, root)
    return fence_report(df, cols, lower, upper)


def outlier_cap(spark: SparkSession, root: str, lower: float = 0.10, upper: float = 0.90) -> DataFrame:
    df, cols = _player_cols(spark, root)
    f = fences(df, cols, lower, upper)
    return df.withColumns({c: cap(F.col(c), f.getField(c).getField("low"), f.getField(c).getField("up")) for c in cols})


def fill_group_median(df: DataFrame, value: str, groups: list[str], out: str) -> DataFrame:
    """Fill nulls of ``value`` with the median of its group; flags which rows were filled."""
    medians = quantiles_by_group(df, groups, value, [0.5]).select(*groups, F.col("quantiles")[0].alias("_median"))
    joined = df.join(medians, [df[g].eqNullSafe(medians[g]) for g in groups], "left").select(
        df["*"], medians["_median"]
    )
    return joined.withColumns(
        {out: F.coalesce(F.col(value), F.col("_median")), "imputed": F.col(value).isNull() & F.col("_median").isNotNull()}
    ).drop("_median")


def impute_group_median(spark: SparkSession, root: str) -> DataFrame:
    filled = fill_group_median(_players(spark, root), "Salary", ["Division", "NewLeague"], "salary_filled")
    return filled.select(KEY, "Division", "NewLeague", "salary_filled", (F.col("Salary").isNull() & F.col("salary_filled").isNotNull()).alias("imputed"))


IMPUTE_GROUP_MEDIAN_SQL = """
WITH m AS (SELECT Division, NewLeague, quantile_cont(Salary, 0.5) AS med FROM players GROUP BY 1, 2)
SELECT p.player_id, p.Division, p.NewLeague, coalesce(p.Salary, m.med) AS salary_filled, p.Salary IS NULL AND m.med IS NOT NULL AS imputed
FROM players p LEFT JOIN m ON p.Division IS NOT DISTINCT FROM m.Division AND p.NewLeague IS NOT DISTINCT FROM m.NewLeague"""

# Right-closed experience bins on Years: (0, 3], (3, 6], (6, 11], (11, 25].
EXPERIENCE_BINS = ((0, 3, "Rookie"), (3, 6, "average"), (6, 11, "experienced"), (11, 25, "highly_experienced"))


def right_closed_bins(x, bins) -> F.Column:
    out = None
    for lo, hi, label in bins:
        cond = (x > lo) & (x <= hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def player_feature_columns(df: DataFrame) -> DataFrame:
    c = F.col
    return df.select(
        KEY,
        F.try_divide(c("AtBat").cast("double"), c("Hits")).alias("hits_per_atbat"),
        F.try_divide(c("CHmRun").cast("double"), c("CRuns")).alias("cruns_per_chmrun"),
        F.try_divide(c("Walks").cast("double"), c("Years")).alias("walks_per_year"),
        F.try_divide(c("Errors").cast("double"), c("Years")).alias("errors_per_year"),
        (c("RBI") * c("Assists")).alias("assists_rbi"),
        (c("Years") * c("CHmRun")).alias("years_chmrun"),
        (c("Years") * c("CRuns")).alias("years_cruns"),
        (c("Years") * c("CRBI")).alias("years_crbi"),
        (c("Years") * c("CWalks")).alias("years_cwalks"),
        (c("Years") * c("PutOuts")).alias("years_putouts"),
        right_closed_bins(c("Years"), EXPERIENCE_BINS).alias("experience_level"),
    )


def player_features(spark: SparkSession, root: str) -> DataFrame:
    return player_feature_columns(_players(spark, root))


PLAYER_FEATURES_SQL = """
SELECT player_id, AtBat / nullif(Hits, 0) AS hits_per_atbat, CHmRun / nullif(CRuns, 0) AS cruns_per_chmrun,
       Walks / nullif(Years, 0) AS walks_per_year, Errors / nullif(Years, 0) AS errors_per_year,
       RBI * Assists AS assists_rbi, Years * CHmRun AS years_chmrun, Years * CRuns AS years_cruns,
       Years * CRBI AS years_crbi, Years * CWalks AS years_cwalks, Years * PutOuts AS years_putouts,
       CASE WHEN Years > 0 AND Years <= 3 THEN 'Rookie' WHEN Years > 3 AND Years <= 6 THEN 'average'
            WHEN Years > 6 AND Years <= 11 THEN 'experienced' WHEN Years > 11 AND Years <= 25 THEN 'highly_experienced' END
         AS experience_level
FROM players"""


def robust_scale(df: DataFrame, columns, fit_on: DataFrame | None = None) -> DataFrame:
    """``(x - median) / (q75 - q25)``, dividing by 1 when the range is 0; fitted on ``fit_on``."""
    src = fit_on if fit_on is not None else df
    q = exact_quantiles_many(src, list(columns), [0.25, 0.5, 0.75])
    out = {}
    for c in columns:
        q25, med, q75 = q[c]
        if med is None:
            out[c] = F.lit(None).cast("double")
            continue
        rng = q75 - q25
        out[c] = (F.col(c).cast("double") - F.lit(med)) / F.lit(rng if rng != 0 else 1.0)
    return df.withColumns(out)


def scale_robust(spark: SparkSession, root: str) -> DataFrame:
    df = _players(spark, root)
    return robust_scale(df, P.numeric_columns(df, exclude=[KEY, "Salary"]))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    df, cols = _player_cols(spark, root)
    return P.correlation_long(df, cols)


def correlated_pairs(spark: SparkSession, root: str, threshold: float = 0.90) -> DataFrame:
    df, cols = _player_cols(spark, root)
    order = {c: i for i, c in enumerate(cols)}
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    return P.correlation_long(df, cols).where(
        (pos[F.col("col_a")] < pos[F.col("col_b")]) & (F.abs(F.col("corr")) > threshold)
    )


def split_label(key, seed: int = 42, test_fraction: float = 0.25) -> F.Column:
    """``test`` when the seeded hash fraction of the key is below ``test_fraction``."""
    return F.when(unit_fraction(seed, key) < test_fraction, "test").otherwise("train")


BINARY_POSITIVE = {"League": "N", "Division": "W", "NewLeague": "N"}


def salary_regression(spark: SparkSession, root: str, seed: int = 42, test_fraction: float = 0.25) -> DataFrame:
    """Ordinary least squares on training rows; RMSE and R-squared on each split."""
    df = _players(spark, root).where(F.col("Salary").isNotNull())
    numeric = P.numeric_columns(df, exclude=[KEY, "Salary"])
    data = df.withColumns({f"{c}_bin": (F.col(c) == v).cast("double") for c, v in BINARY_POSITIVE.items()}).withColumn(
        "split", split_label(F.col(KEY), seed, test_fraction)
    )
    features = numeric + [f"{c}_bin" for c in BINARY_POSITIVE]
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(
        data.withColumns({c: F.col(c).cast("double") for c in numeric})
    )
    lr = LinearRegression(featuresCol="features", labelCol="Salary", solver="normal", regParam=0.0, fitIntercept=True)
    model = lr.fit(assembled.where(F.col("split") == "train"))
    scored = model.transform(assembled)
    squared_error = F.pow(F.col("Salary") - F.col("prediction"), 2)
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(squared_error)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.avg(squared_error), F.var_pop("Salary"))).alias("r2"),
    )


# Reference SQL (DuckDB) for the salary-data reports, spelled out from the table's columns.
PLAYER_COLUMNS = (
    "player_id", "AtBat", "Hits", "HmRun", "Runs", "RBI", "Walks", "Years", "CAtBat", "CHits", "CHmRun", "CRuns",
    "CRBI", "CWalks", "League", "Division", "PutOuts", "Assists", "Errors", "Salary", "NewLeague",
)
PLAYER_STRINGS = ("League", "Division", "NewLeague")
PLAYER_NUMERIC = tuple(c for c in PLAYER_COLUMNS if c not in PLAYER_STRINGS and c != KEY)

RENAME_BY_TYPE_SQL = "SELECT " + ", ".join(
    f'{c} AS {c.upper() if c in PLAYER_STRINGS else "NUM_" + c.upper()}' for c in PLAYER_COLUMNS
) + " FROM players"

PROFILE_TABLE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", '{'string' if c in PLAYER_STRINGS else ('double' if c == 'Salary' else 'bigint')}' AS data_type, "
    f"count(*) AS rows, count(*) - count({c}) AS nulls, 100.0 * (count(*) - count({c})) / count(*) AS null_pct FROM players"
    for c in PLAYER_COLUMNS
)

NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, "
    + ", ".join(f"quantile_cont({c}, {p}) AS q{int(round(p * 100)):02d}" for p in (0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99))
    + f", CAST(max({c}) AS DOUBLE) AS max FROM players"
    for c in PLAYER_NUMERIC
)

_FENCES_SQL = "WITH f AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.1) - 1.5 * (quantile_cont({c}, 0.9) - quantile_cont({c}, 0.1)) AS {c}_low, "
    f"quantile_cont({c}, 0.9) + 1.5 * (quantile_cont({c}, 0.9) - quantile_cont({c}, 0.1)) AS {c}_up"
    for c in PLAYER_NUMERIC
) + " FROM players)\n"

OUTLIER_FENCES_SQL = _FENCES_SQL + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c}_low AS low, {c}_up AS up, count(*) FILTER (WHERE {c} < {c}_low OR {c} > {c}_up) AS n_outside, "
    f"count(*) FILTER (WHERE {c} < {c}_low OR {c} > {c}_up) > 0 AS has_outliers FROM players, f GROUP BY {c}_low, {c}_up"
    for c in PLAYER_NUMERIC
)

OUTLIER_CAP_SQL = _FENCES_SQL + "SELECT " + ", ".join(
    c if c in PLAYER_STRINGS or c == KEY
    else f"CASE WHEN {c} < {c}_low THEN {c}_low WHEN {c} > {c}_up THEN {c}_up ELSE CAST({c} AS DOUBLE) END AS {c}"
    for c in PLAYER_COLUMNS
) + " FROM players, f"

_SCALED = tuple(c for c in PLAYER_NUMERIC if c != "Salary")
SCALE_ROBUST_SQL = "WITH q AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.5) AS {c}_m, quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS {c}_r" for c in _SCALED
) + " FROM players) SELECT " + ", ".join(
    f"({c} - {c}_m) / CASE WHEN {c}_r = 0 THEN 1 ELSE {c}_r END AS {c}" if c in _SCALED else c for c in PLAYER_COLUMNS
) + " FROM players, q"


def _corr_sql(a: str, b: str) -> str:
    return (
        f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
        f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END"
    )


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr_sql(a, b)} AS corr FROM players" for a in PLAYER_NUMERIC for b in PLAYER_NUMERIC
)

CORRELATED_PAIRS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr_sql(a, b)} AS corr FROM players"
    for i, a in enumerate(PLAYER_NUMERIC) for b in PLAYER_NUMERIC[i + 1:]
) + ") WHERE abs(corr) > 0.90"
