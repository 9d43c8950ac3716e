"""Clinical screening data: profiling, normality checks, features and outcome models.

A 0 in Glucose, BloodPressure, SkinThickness, Insulin or BMI means "not
measured". Reports state whether they treat those zeros as missing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.classify import binary_metrics, grouped_binary_metrics, stratified_folds, training_rows
from cartwheel.operators.neighbours import exact_knn
from cartwheel.operators.profile import equal_width_histogram
from cartwheel.operators.quantiles import exact_quantiles_many
from cartwheel.plans.players import robust_scale, split_label
from cartwheel.session import reliable_checkpoint
from cartwheel.sources.tables import read_table

KEY = "patient_id"
MEASURES = (
    "Pregnancies", "Glucose", "BloodPressure", "SkinThickness", "Insulin", "BMI", "DiabetesPedigreeFunction", "Age",
)
ZERO_IS_MISSING = ("Glucose", "BloodPressure", "SkinThickness", "Insulin", "BMI")


def _patients(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "patients")


def zeros_to_null(df: DataFrame, columns=ZERO_IS_MISSING) -> DataFrame:
    return df.withColumns({c: F.when(F.col(c) != 0, F.col(c)) for c in columns})


def histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    return equal_width_histogram(_patients(spark, root), MEASURES, bins)


def missing_report(spark: SparkSession, root: str) -> DataFrame:
    df = zeros_to_null(_patients(spark, root))
    fields = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(fields)])
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"n{i}").alias("n_miss"),
            F.bround(F.lit(100.0) * F.col(f"n{i}") / F.col("_rows"), 2).alias("ratio"),
        )
        for i, c in enumerate(fields)
    ]
    return wide.select(F.inline(F.array(*rows))).where(F.col("n_miss") > 0)


def target_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    df = zeros_to_null(_patients(spark, root))
    wide = df.groupBy("Outcome").agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(MEASURES)])
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("mean")) for i, c in enumerate(MEASURES)]
    return wide.select("Outcome", F.inline(F.array(*rows)))


def _moments(df: DataFrame) -> DataFrame:
    """n, population skewness g1 and excess kurtosis g2 of ln(1 + x) per measure."""
    aggs = []
    for i, c in enumerate(MEASURES):
        y = F.log1p(F.col(c).cast("double"))
        aggs.append(
            F.struct(
                F.count(y).alias("n"),
                F.when(F.var_pop(y) > 0, F.skewness(y)).alias("g1"),
                F.when(F.var_pop(y) > 0, F.kurtosis(y)).alias("g2"),
            ).alias(f"c{i}")
        )
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column"), F.col(f"c{i}.n").alias("n"), F.col(f"c{i}.g1").alias("g1"), F.col(f"c{i}.g2").alias("g2"))
        for i, c in enumerate(MEASURES)
    ]
    return wide.select(F.inline(F.array(*rows)))


def jarque_bera_tests(spark: SparkSession, root: str) -> DataFrame:
    m = _moments(_patients(spark, root))
    stat = F.col("n") / 6.0 * (F.col("g1") * F.col("g1") + F.col("g2") * F.col("g2") / 4.0)
    return m.select("column", "n", stat.alias("statistic"), F.exp(-stat / 2.0).alias("p_value"))


def dagostino_k2(n, g1, g2):
    """D'Agostino-Pearson omnibus statistic from n, skewness g1 and excess kurtosis g2."""
    nd = n.cast("double")
    b = 3.0 * (nd * nd + 27.0 * nd - 70.0) * (nd + 1.0) * (nd + 3.0) / ((nd - 2.0) * (nd + 5.0) * (nd + 7.0) * (nd + 9.0))
    w2 = F.sqrt(2.0 * (b - 1.0)) - 1.0
    z1 = F.asinh(g1 * F.sqrt((nd + 1.0) * (nd + 3.0) / (6.0 * (nd - 2.0))) * F.sqrt((w2 - 1.0) / 2.0)) / F.sqrt(F.log(w2) / 2.0)
    u = (g2 + 3.0 - 3.0 * (nd - 1.0) / (nd + 1.0)) / F.sqrt(
        24.0 * nd * (nd - 2.0) * (nd - 3.0) / ((nd + 1.0) * (nd + 1.0) * (nd + 3.0) * (nd + 5.0))
    )
    s = 6.0 * (nd * nd - 5.0 * nd + 2.0) / ((nd + 7.0) * (nd + 9.0)) * F.sqrt(6.0 * (nd + 3.0) * (nd + 5.0) / (nd * (nd - 2.0) * (nd - 3.0)))
    a = 6.0 + (8.0 / s) * (2.0 / s + F.sqrt(1.0 + 4.0 / (s * s)))
    z2 = (1.0 - 2.0 / (9.0 * a) - F.cbrt((1.0 - 2.0 / a) / (1.0 + u * F.sqrt(2.0 / (a - 4.0))))) / F.sqrt(2.0 / (9.0 * a))
    return F.when(n >= 8, z1 * z1 + z2 * z2)


def dagostino_tests(spark: SparkSession, root: str) -> DataFrame:
    m = _moments(_patients(spark, root))
    k2 = dagostino_k2(F.col("n"), F.col("g1"), F.col("g2"))
    return m.select("column", "n", k2.alias("statistic"), F.exp(-k2 / 2.0).alias("p_value"))


# Clinical level cut points (upper bounds, exclusive) and labels.
GLUCOSE_LEVELS = ((53, "very_low"), (70, "low"), (125, "normal"), (None, "high"))
BMI_LEVELS = ((18.5, "underweight"), (25, "normal_weight"), (30, "overweight"), (35, "obesity_class_1"), (None, "obesity_class_2"))
AGE_LEVELS = ((18, "teen"), (25, "young"), (40, "young_adults"), (60, "middle_aged_adults"), (None, "old_adults"))


def _levels(x, cuts):
    out = None
    for bound, label in cuts:
        if bound is None:
            return out.otherwise(label)
        out = F.when(x < bound, label) if out is None else out.when(x < bound, label)
    return out


def one_hot_fixed(label_col: str, values) -> dict:
    """0/1 columns ``<label>_<value>`` for every value except the alphabetically first."""
    return {f"{label_col}_{v}": (F.col(label_col) == v).cast("int") for v in sorted(values)[1:]}


def screening_features(df: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """Zeros to missing, median imputation, level labels and dummies, robust scaling."""
    fit_src = zeros_to_null(fit_on if fit_on is not None else df)
    medians = {c: v[0] for c, v in exact_quantiles_many(fit_src, list(ZERO_IS_MISSING), [0.5]).items()}
    imputed = zeros_to_null(df).withColumns({c: F.coalesce(F.col(c), F.lit(medians[c])) for c in ZERO_IS_MISSING})
    levels = imputed.withColumns(
        {
            "glucose_level": _levels(F.col("Glucose"), GLUCOSE_LEVELS),
            "bmi_level": _levels(F.col("BMI"), BMI_LEVELS),
            "age_level": _levels(F.col("Age"), AGE_LEVELS),
            "ever_pregnant": F.when(F.col("Pregnancies") > 0, 1).otherwise(0),
        }
    )
    dummies = {}
    for name, cuts in (("glucose_level", GLUCOSE_LEVELS), ("bmi_level", BMI_LEVELS), ("age_level", AGE_LEVELS)):
        dummies.update(one_hot_fixed(name, [label for _, label in cuts]))
    encoded = levels.withColumns(dummies)
    fit_levels = None
    if fit_on is not None:
        fit_levels = zeros_to_null(fit_on).withColumns({c: F.coalesce(F.col(c), F.lit(medians[c])) for c in ZERO_IS_MISSING})
    scaled = robust_scale(encoded, MEASURES, fit_on=fit_levels)
    return scaled.select(KEY, *MEASURES, "Outcome", "ever_pregnant", *dummies.keys())


def patient_features(spark: SparkSession, root: str) -> DataFrame:
    return screening_features(_patients(spark, root))


def train_test_split(spark: SparkSession, root: str, seed: int = 42, test_fraction: float = 0.25) -> DataFrame:
    return _patients(spark, root).select(KEY, split_label(F.col(KEY), seed, test_fraction).alias("split"))


TRAIN_TEST_SPLIT_SQL = """
SELECT patient_id, CASE WHEN ('0x' || substr(md5('42:' || CAST(patient_id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 < 0.25
                        THEN 'test' ELSE 'train' END AS split FROM patients"""


def knn_predictions(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    # Materialized once: the neighbour search reads the features several times.
    feats = reliable_checkpoint(patient_features(spark, root).join(train_test_split(spark, root), KEY))
    test = feats.where(F.col("split") == "test")
    train = feats.where(F.col("split") == "train")
    nn = exact_knn(test, train, KEY, MEASURES, k=k, payload="Outcome")
    votes = nn.groupBy(F.col("q").alias(KEY)).agg(F.sum("payload").alias("_pos")).select(
        KEY,
        F.when(F.col("_pos") * 2 > k, 1).otherwise(0).alias("predicted"),
        (F.col("_pos") / F.lit(float(k))).alias("share"),
    )
    # Materialized once: metrics read the predictions several times.
    return reliable_checkpoint(votes)


def knn_outcome_predictions(spark: SparkSession, root: str) -> DataFrame:
    return knn_predictions(spark, root)


def knn_test_metrics(spark: SparkSession, root: str) -> DataFrame:
    scored = knn_predictions(spark, root).join(_patients(spark, root).select(KEY, "Outcome"), KEY)
    return binary_metrics(scored, "predicted", "Outcome", "share")


def cross_validated_gbt(
    data: DataFrame, features, label: str, key: str, folds: int = 5, seed: int = 42, max_iter: int = 60, max_depth: int = 3,
    parallelism: int = 5,
) -> DataFrame:
    """Mean accuracy, F1 and ROC AUC of a boosted-tree classifier over stratified folds.

    Fold fits are independent Spark jobs submitted concurrently; all folds are
    scored into one materialized table and their metrics computed in one pass.
    """
    assembled = training_rows(
        VectorAssembler(inputCols=list(features), outputCol="features")
        .transform(stratified_folds(data, key, label, folds, seed))
        .select(key, label, "fold", "features")
    )

    def fit_and_score(f: int) -> DataFrame:
        gbt = GBTClassifier(labelCol=label, featuresCol="features", maxIter=max_iter, maxDepth=max_depth, stepSize=0.1, seed=seed)
        model = gbt.fit(assembled.where(F.col("fold") != f))
        return model.transform(assembled.where(F.col("fold") == f)).select(
            "fold", label, F.col("prediction").cast("double").alias("prediction"), F.get(vector_to_array("probability"), 1).alias("_score")
        )

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        parts = list(pool.map(fit_and_score, range(folds)))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    per_fold = grouped_binary_metrics(reliable_checkpoint(scored), ["fold"], "prediction", label, "_score")
    res = per_fold.agg(F.avg("accuracy").alias("accuracy"), F.avg("f1").alias("f1"), F.avg("roc_auc").alias("roc_auc"))
    return res.select(
        F.inline(
            F.array(
                F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
                F.struct(F.lit("f1").alias("metric"), F.col("f1").alias("value")),
                F.struct(F.lit("roc_auc").alias("metric"), F.col("roc_auc").alias("value")),
            )
        )
    )


def diabetes_outcome_model(spark: SparkSession, root: str, folds: int = 5, seed: int = 42) -> DataFrame:
    feats = patient_features(spark, root)
    cols = [c for c in feats.columns if c not in (KEY, "Outcome")]
    return cross_validated_gbt(feats.withColumns({c: F.col(c).cast("double") for c in cols}), cols, "Outcome", KEY, folds, seed)


# Reference SQL (DuckDB) for the screening reports.
_NULLED = "SELECT patient_id, Pregnancies, " + ", ".join(
    f"CASE WHEN {c} = 0 THEN NULL ELSE {c} END AS {c}" for c in ZERO_IS_MISSING
) + ", DiabetesPedigreeFunction, Age, Outcome FROM patients"

HISTOGRAM_SQL = "WITH r AS (SELECT " + ", ".join(
    f"CAST(min({c}) AS DOUBLE) AS {c}_lo, CAST(max({c}) AS DOUBLE) AS {c}_hi" for c in MEASURES
) + " FROM patients), g AS (SELECT b FROM range(1, 21) t(b))\n" + " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", CAST(b AS INTEGER) AS bin, {c}_lo + (b - 1) * ({c}_hi - {c}_lo) / 20 AS bin_start,
       {c}_lo + b * ({c}_hi - {c}_lo) / 20 AS bin_end,
       (SELECT count(*) FROM patients WHERE {c} IS NOT NULL AND
          CASE WHEN {c}_hi = {c}_lo THEN b = 1
               WHEN b = 20 THEN {c} >= {c}_lo + 19 * ({c}_hi - {c}_lo) / 20
               ELSE {c} >= {c}_lo + (b - 1) * ({c}_hi - {c}_lo) / 20 AND {c} < {c}_lo + b * ({c}_hi - {c}_lo) / 20 END) AS count
FROM r, g"""
    for c in MEASURES
)

MISSING_REPORT_SQL = f"WITH n AS ({_NULLED})\nSELECT * FROM (" + " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) - count({c}) AS n_miss, round_even(100.0 * (count(*) - count({c})) / count(*), 2) AS ratio FROM n"""
    for c in ("patient_id",) + MEASURES + ("Outcome",)
) + ") WHERE n_miss > 0"

TARGET_NUMERIC_SUMMARY_SQL = f"WITH n AS ({_NULLED})\n" + " UNION ALL ".join(
    f"""SELECT Outcome, '{c}' AS "column", avg({c}) AS mean FROM n GROUP BY Outcome""" for c in MEASURES
)

_MOMENTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(y) AS n, avg(y) AS m1, avg(y * y) AS m2, avg(y * y * y) AS m3, avg(y * y * y * y) AS m4
FROM (SELECT ln(1 + {c}) AS y FROM patients)"""
    for c in MEASURES
)
_G_SQL = f"""WITH m AS ({_MOMENTS_SQL}),
c AS (SELECT "column", n, m2 - m1 * m1 AS v, m3 - 3 * m1 * m2 + 2 * m1 * m1 * m1 AS c3,
             m4 - 4 * m1 * m3 + 6 * m1 * m1 * m2 - 3 * m1 * m1 * m1 * m1 AS c4 FROM m),
g AS (SELECT "column", n, CASE WHEN v > 0 THEN c3 / pow(v, 1.5) END AS g1, CASE WHEN v > 0 THEN c4 / (v * v) - 3 END AS g2 FROM c)
"""

JARQUE_BERA_TESTS_SQL = _G_SQL + """
SELECT "column", n, n / 6.0 * (g1 * g1 + g2 * g2 / 4) AS statistic, exp(-(n / 6.0 * (g1 * g1 + g2 * g2 / 4)) / 2) AS p_value FROM g"""

DAGOSTINO_TESTS_SQL = _G_SQL + """,
b AS (SELECT *, 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9)) AS bb,
             6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))) AS s FROM g),
z AS (SELECT *, sqrt(2 * (bb - 1)) - 1 AS w2, 6 + (8 / s) * (2 / s + sqrt(1 + 4 / (s * s))) AS a,
             (g2 + 3 - 3.0 * (n - 1) / (n + 1)) / sqrt(24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))) AS u FROM b),
k AS (SELECT "column", n,
        CASE WHEN n >= 8 THEN
          pow(asinh(g1 * sqrt((n + 1) * (n + 3) / (6.0 * (n - 2))) * sqrt((w2 - 1) / 2)) / sqrt(ln(w2) / 2), 2)
          + pow((1 - 2 / (9 * a) - cbrt((1 - 2 / a) / (1 + u * sqrt(2 / (a - 4))))) / sqrt(2 / (9 * a)), 2) END AS k2 FROM z)
SELECT "column", n, k2 AS statistic, exp(-k2 / 2) AS p_value FROM k"""

_FEATURES_SQL = f"""WITH n AS ({_NULLED}),
med AS (SELECT {", ".join(f"quantile_cont({c}, 0.5) AS {c}_m" for c in ZERO_IS_MISSING)} FROM n),
i AS (SELECT patient_id, CAST(Pregnancies AS DOUBLE) AS Pregnancies, {", ".join(f"coalesce({c}, {c}_m) AS {c}" for c in ZERO_IS_MISSING)},
             DiabetesPedigreeFunction, CAST(Age AS DOUBLE) AS Age, Outcome FROM n, med),
l AS (SELECT *, CASE WHEN Glucose < 53 THEN 'very_low' WHEN Glucose < 70 THEN 'low' WHEN Glucose < 125 THEN 'normal' ELSE 'high' END AS gl,
             CASE WHEN BMI < 18.5 THEN 'underweight' WHEN BMI < 25 THEN 'normal_weight' WHEN BMI < 30 THEN 'overweight'
                  WHEN BMI < 35 THEN 'obesity_class_1' ELSE 'obesity_class_2' END AS bl,
             CASE WHEN Age < 18 THEN 'teen' WHEN Age < 25 THEN 'young' WHEN Age < 40 THEN 'young_adults'
                  WHEN Age < 60 THEN 'middle_aged_adults' ELSE 'old_adults' END AS al FROM i),
q AS (SELECT {", ".join(f"quantile_cont({c}, 0.5) AS {c}_m, quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS {c}_r" for c in MEASURES)} FROM i),
f AS (SELECT patient_id, {", ".join(f"({c} - {c}_m) / CASE WHEN {c}_r = 0 THEN 1 ELSE {c}_r END AS {c}" for c in MEASURES)}, Outcome,
        CASE WHEN Pregnancies > 0 THEN 1 ELSE 0 END AS ever_pregnant,
        (gl = 'low')::INT AS glucose_level_low, (gl = 'normal')::INT AS glucose_level_normal, (gl = 'very_low')::INT AS glucose_level_very_low,
        (bl = 'obesity_class_1')::INT AS bmi_level_obesity_class_1, (bl = 'obesity_class_2')::INT AS bmi_level_obesity_class_2,
        (bl = 'overweight')::INT AS bmi_level_overweight, (bl = 'underweight')::INT AS bmi_level_underweight,
        (al = 'old_adults')::INT AS age_level_old_adults, (al = 'teen')::INT AS age_level_teen, (al = 'young')::INT AS age_level_young,
        (al = 'young_adults')::INT AS age_level_young_adults
      FROM l, q)
"""

PATIENT_FEATURES_SQL = _FEATURES_SQL + "SELECT * FROM f"

_KNN_SQL = _FEATURES_SQL + f""",
s AS (SELECT f.*, CASE WHEN ('0x' || substr(md5('42:' || CAST(patient_id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 < 0.25
                       THEN 'test' ELSE 'train' END AS split FROM f),
d AS (SELECT t.patient_id AS q, r.patient_id AS nb, r.Outcome AS o,
             row_number() OVER (PARTITION BY t.patient_id ORDER BY {" + ".join(f"pow(t.{c} - r.{c}, 2)" for c in MEASURES)}, r.patient_id) AS rk
      FROM s t JOIN s r ON t.split = 'test' AND r.split = 'train'),
p AS (SELECT q AS patient_id, CASE WHEN sum(o) >= 3 THEN 1 ELSE 0 END AS predicted, sum(o) / 5.0 AS share FROM d WHERE rk <= 5 GROUP BY 1)
"""

KNN_OUTCOME_PREDICTIONS_SQL = _KNN_SQL + "SELECT * FROM p"

KNN_TEST_METRICS_SQL = _KNN_SQL + """,
j AS (SELECT p.*, pa.Outcome FROM p JOIN patients pa USING (patient_id)),
pairs AS (SELECT avg(CASE WHEN a.share > b.share THEN 1.0 WHEN a.share = b.share THEN 0.5 ELSE 0.0 END) AS auc
          FROM j a JOIN j b ON a.Outcome = 1 AND b.Outcome = 0)
SELECT count(*) AS rows, avg((predicted = Outcome)::INT) AS accuracy,
       CASE WHEN sum((predicted = 1 AND Outcome = 1)::INT) * 2 + sum((predicted = 1 AND Outcome = 0)::INT) + sum((predicted = 0 AND Outcome = 1)::INT) > 0
            THEN 2.0 * sum((predicted = 1 AND Outcome = 1)::INT) / (2 * sum((predicted = 1 AND Outcome = 1)::INT) + sum((predicted = 1 AND Outcome = 0)::INT) + sum((predicted = 0 AND Outcome = 1)::INT)) END AS f1,
       (SELECT auc FROM pairs) AS roc_auc
FROM j"""
