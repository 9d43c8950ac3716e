"""Two-arm bidding experiments: assumption checks and the two-sample t-test.

Per experiment the arms ``control`` and ``test`` are compared on one metric
(``Purchase`` by default). Sums, means and variances come from one
conditional aggregation per experiment; tail probabilities are then applied to
those few aggregated rows as JVM calls into Commons Math.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.stats import f_upper_p, normal_quantile, normal_upper_p, student_t_two_sided_p
from cartwheel.operators.quantiles import quantiles_by_group
from cartwheel.operators.ranking import global_row_number, global_running_sum
from cartwheel.sources.tables import read_table

ARMS = ("control", "test")


def _arms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ad_arms")


def pooled_t_test(df: DataFrame, metric: str = "Purchase", group: str = "experiment_id") -> DataFrame:
    def arm(name: str, agg) -> Column:
        return agg(F.when(F.col("bidding") == name, F.col(metric)))

    s = df.groupBy(group).agg(
        F.count_if(F.col("bidding") == "control").alias("_rows1"),
        F.count_if(F.col("bidding") == "test").alias("_rows2"),
        arm("control", F.count).alias("n_control"),
        arm("test", F.count).alias("n_test"),
        arm("control", F.avg).alias("mean_control"),
        arm("test", F.avg).alias("mean_test"),
        arm("control", F.var_samp).alias("_v1"),
        arm("test", F.var_samp).alias("_v2"),
    ).where((F.col("_rows1") > 0) & (F.col("_rows2") > 0))
    n1, n2 = F.col("n_control"), F.col("n_test")
    dfree = n1 + n2 - 2
    s2 = ((n1 - 1) * F.col("_v1") + (n2 - 1) * F.col("_v2")) / dfree
    ok = (n1 >= 2) & (n2 >= 2) & (s2 > 0)
    t = F.when(ok, (F.col("mean_control") - F.col("mean_test")) / F.sqrt(s2 * (F.lit(1.0) / n1 + F.lit(1.0) / n2)))
    return s.select(
        group, "n_control", "n_test", "mean_control", "mean_test", t.alias("t"), dfree.cast("long").alias("df")
    ).withColumn("p_value", student_t_two_sided_p(F.col("t"), F.col("df")))


def t_test(spark: SparkSession, root: str, metric: str = "Purchase") -> DataFrame:
    return pooled_t_test(_arms(spark, root), metric)


def levene(df: DataFrame, metric: str = "Purchase", group: str = "experiment_id") -> DataFrame:
    """Brown-Forsythe (median-centred) Levene test between the two arms."""
    x = df.where(F.col("bidding").isin(*ARMS) & F.col(metric).isNotNull()).select(group, "bidding", F.col(metric).alias("x"))
    med = quantiles_by_group(x, [group, "bidding"], "x", [0.5]).select(group, "bidding", F.col("quantiles")[0].alias("_med"))
    z = x.join(med, [group, "bidding"]).withColumn("z", F.abs(F.col("x") - F.col("_med")))
    per_arm = z.groupBy(group, "bidding").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("z").alias("_zi"), (F.var_pop("z") * F.count(F.lit(1))).alias("_within")
    )
    both = per_arm.groupBy(group).agg(
        F.count(F.lit(1)).alias("_k"),
        F.sum("_n").alias("_N"),
        (F.sum(F.col("_n") * F.col("_zi")) / F.sum("_n")).alias("_z0"),
        F.collect_list(F.struct("_n", "_zi")).alias("_arms"),
        F.sum("_within").alias("_den"),
    ).where(F.col("_k") == 2)
    between = F.aggregate("_arms", F.lit(0.0), lambda acc, a: acc + a["_n"] * F.pow(a["_zi"] - F.col("_z0"), 2))
    stat = F.when(F.col("_den") > 0, (F.col("_N") - 2) / F.lit(1.0) * between / F.col("_den"))
    return both.select(
        group, stat.alias("statistic"), F.lit(1).cast("long").alias("df1"), (F.col("_N") - 2).cast("long").alias("df2")
    ).withColumn("p_value", f_upper_p(F.col("statistic"), F.col("df1"), F.col("df2")))


def levene_test(spark: SparkSession, root: str, metric: str = "Purchase") -> DataFrame:
    return levene(_arms(spark, root), metric)


def _poly(u: Column, coefs) -> Column:
    out = F.lit(0.0)
    for i, c in enumerate(coefs):
        out = out + F.lit(c) * F.pow(u, i)
    return out


def _m(i: Column, n: Column) -> Column:
    return normal_quantile((i.cast("double") - 0.375) / (n.cast("double") + 0.25))


def shapiro_wilk_by(df: DataFrame, value: str, groups: list[str]) -> DataFrame:
    """Shapiro-Wilk W and p-value per group (Royston's approximation; exact for three values).

    Values are ranked within their group by a global range-partitioned sort (no
    single-task window), so one huge group does not land in one task.
    """
    x = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("x"))
    x = x.withColumn("_tie", F.monotonically_increasing_id())
    ranked = global_row_number(x, [*groups, "x", "_tie"], name="_pos")
    starts = ranked.groupBy(*groups).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("n"))
    r = ranked.join(starts, groups).withColumn("i", F.col("_pos") - F.col("_start") + 1)
    n = F.col("n")
    r = r.withColumn("m", _m(F.col("i"), n))
    edge = (F.col("i") <= 2) | (F.col("i") >= n - 1)
    agg = r.groupBy(*groups, "n").agg(
        F.sum(F.col("m") * F.col("m")).alias("S"),
        F.sum(F.when(~edge, F.col("m") * F.col("x")).otherwise(0.0)).alias("T"),
        F.max(F.when(F.col("i") == 1, F.col("x"))).alias("x1"),
        F.max(F.when(F.col("i") == 2, F.col("x"))).alias("x2"),
        F.max(F.when(F.col("i") == n - 1, F.col("x"))).alias("xn1"),
        F.max(F.when(F.col("i") == n, F.col("x"))).alias("xn"),
        (F.var_pop("x") * F.count(F.lit(1))).alias("SS"),
    )
    nd = n.cast("double")
    u = F.lit(1.0) / F.sqrt(nd)
    mn, mn1 = _m(n, n), _m(n - 1, n)
    S = F.col("S")
    an = mn / F.sqrt(S) + _poly(u, (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056))
    an1 = mn1 / F.sqrt(S) + _poly(u, (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633))
    # n > 5: both extreme pairs corrected; 4 <= n <= 5: only the outer pair.
    phi_big = (S - 2 * mn * mn - 2 * mn1 * mn1) / (1 - 2 * an * an - 2 * an1 * an1)
    phi_small = (S - 2 * mn * mn) / (1 - 2 * an * an)
    big = n > 5
    phi = F.when(big, phi_big).otherwise(phi_small)
    a_n1 = F.when(big, an1).otherwise(mn1 / F.sqrt(phi_small))
    a_n = F.when(n == 3, F.lit(math.sqrt(0.5))).otherwise(an)
    inner = F.col("T") / F.sqrt(phi)
    num = F.when(n == 3, a_n * (F.col("xn") - F.col("x1"))).otherwise(
        a_n * (F.col("xn") - F.col("x1")) + a_n1 * (F.col("xn1") - F.col("x2")) + inner
    )
    w = F.least(F.lit(1.0), num * num / F.col("SS"))
    w = F.when((n >= 3) & (F.col("SS") > 0), w)
    L = F.log(nd)
    mu_big = 0.0038915 * F.pow(L, 3) - 0.083751 * L * L - 0.31082 * L - 1.5861
    sg_big = F.exp(0.0030302 * L * L - 0.082676 * L - 0.4803)
    z_big = (F.log(1 - F.col("W")) - mu_big) / sg_big
    gamma = 0.459 * nd - 2.273
    mu_small = 0.544 - 0.39978 * nd + 0.025054 * nd * nd - 0.0006714 * F.pow(nd, 3)
    sg_small = F.exp(1.3822 - 0.77857 * nd + 0.062767 * nd * nd - 0.0020322 * F.pow(nd, 3))
    z_small = (-F.log(gamma - F.log(1 - F.col("W"))) - mu_small) / sg_small
    out = agg.withColumn("W", w)
    # With three values, W is at least 3/4 and its distribution is known.
    p_three = F.greatest(F.lit(0.0), 6 / math.pi * (F.asin(F.sqrt("W")) - math.asin(math.sqrt(0.75))))
    p = F.when(n >= 12, normal_upper_p(z_big)).when(n >= 4, normal_upper_p(z_small)).when(n == 3, p_three)
    return out.select(*groups, "n", "W", F.when(F.col("W") < 1, p).otherwise(F.when(F.col("W").isNotNull(), F.lit(1.0))).alias("p_value"))


def shapiro_wilk(spark: SparkSession, root: str, metric: str = "Purchase") -> DataFrame:
    df = _arms(spark, root).where(F.col("bidding").isin(*ARMS))
    return shapiro_wilk_by(df, metric, ["experiment_id", "bidding"])


def ab_test_report(spark: SparkSession, root: str, metric: str = "Purchase", alpha: float = 0.05) -> DataFrame:
    """Per experiment: arm means, both normality checks, equal variance, the t-test and a verdict."""
    df = _arms(spark, root)
    t = pooled_t_test(df, metric)
    lev = levene(df, metric).select("experiment_id", F.col("p_value").alias("levene_p"))
    sw = shapiro_wilk_by(df.where(F.col("bidding").isin(*ARMS)), metric, ["experiment_id", "bidding"])
    sw = sw.groupBy("experiment_id").agg(
        F.max(F.when(F.col("bidding") == "control", F.col("p_value"))).alias("shapiro_p_control"),
        F.max(F.when(F.col("bidding") == "test", F.col("p_value"))).alias("shapiro_p_test"),
    )
    rep = t.join(lev, "experiment_id", "left").join(sw, "experiment_id", "left")
    normal = (F.col("shapiro_p_control") >= alpha) & (F.col("shapiro_p_test") >= alpha)
    return rep.select(
        "experiment_id", "n_control", "n_test", "mean_control", "mean_test",
        "shapiro_p_control", "shapiro_p_test", normal.alias("normal"),
        "levene_p", F.coalesce(F.col("levene_p") >= alpha, F.lit(False)).alias("equal_variance"),
        "t", F.col("p_value").alias("t_p_value"),
        F.when(F.col("p_value").isNull(), "undetermined")
        .when(F.col("p_value") < alpha, "difference")
        .otherwise("no_difference")
        .alias("verdict"),
    )


# The statistics of the t-test and Levene test (tail probabilities are checked separately).
T_TEST_STATISTICS_SQL = """
WITH s AS (SELECT experiment_id,
             count(*) FILTER (WHERE bidding = 'control') AS r1, count(*) FILTER (WHERE bidding = 'test') AS r2,
             count(Purchase) FILTER (WHERE bidding = 'control') AS n1, count(Purchase) FILTER (WHERE bidding = 'test') AS n2,
             avg(Purchase) FILTER (WHERE bidding = 'control') AS m1, avg(Purchase) FILTER (WHERE bidding = 'test') AS m2,
             var_samp(Purchase) FILTER (WHERE bidding = 'control') AS v1, var_samp(Purchase) FILTER (WHERE bidding = 'test') AS v2
           FROM ad_arms GROUP BY 1),
p AS (SELECT *, ((n1 - 1) * v1 + (n2 - 1) * v2) / (n1 + n2 - 2) AS s2 FROM s WHERE r1 > 0 AND r2 > 0)
SELECT experiment_id, n1 AS n_control, n2 AS n_test, m1 AS mean_control, m2 AS mean_test,
       CASE WHEN n1 >= 2 AND n2 >= 2 AND s2 > 0 THEN (m1 - m2) / sqrt(s2 * (1.0 / n1 + 1.0 / n2)) END AS t,
       CAST(n1 + n2 - 2 AS BIGINT) AS df
FROM p"""

LEVENE_STATISTICS_SQL = """
WITH x AS (SELECT experiment_id, bidding, Purchase AS x FROM ad_arms WHERE bidding IN ('control', 'test') AND Purchase IS NOT NULL),
m AS (SELECT experiment_id, bidding, quantile_cont(x, 0.5) AS med FROM x GROUP BY 1, 2),
z AS (SELECT x.experiment_id, x.bidding, abs(x - med) AS z FROM x JOIN m USING (experiment_id, bidding)),
a AS (SELECT experiment_id, bidding, count(*) AS n, avg(z) AS zi, var_pop(z) * count(*) AS within FROM z GROUP BY 1, 2),
e AS (SELECT experiment_id, count(*) AS k, sum(n) AS nn, sum(n * zi) / sum(n) AS z0, sum(within) AS den FROM a GROUP BY 1 HAVING count(*) = 2),
b AS (SELECT e.experiment_id, sum(a.n * pow(a.zi - e.z0, 2)) AS between FROM e JOIN a USING (experiment_id) GROUP BY 1)
SELECT experiment_id, CASE WHEN den > 0 THEN (nn - 2) * between / den END AS statistic, CAST(1 AS BIGINT) AS df1,
       CAST(nn - 2 AS BIGINT) AS df2
FROM e JOIN b USING (experiment_id)"""


def rank_sums(df: DataFrame, metric: str = "Purchase") -> DataFrame:
    """Rank-sum test between the two arms of each experiment, with mean ranks for ties and a continuity correction.

    Values are counted first; a running count over range partitions gives their ranks,
    so one experiment may hold any share of the rows.
    """
    arms = df.where(F.col("bidding").isin(*ARMS))
    control = F.col("bidding") == ARMS[0]
    sizes = arms.groupBy("experiment_id").agg(
        F.count(F.when(control, F.col(metric))).alias("n_control"), F.count(F.when(~control, F.col(metric))).alias("n_test"),
        F.count_distinct("bidding").alias("_arms"),
    ).where(F.col("_arms") == len(ARMS))
    values = arms.where(F.col(metric).isNotNull()).groupBy("experiment_id", F.col(metric).alias("x")).agg(
        F.count(F.lit(1)).alias("t"), F.count_if(control).alias("c")
    )
    running = global_running_sum(values, ["experiment_id", "x"], "t", name="upto")
    t = F.col("t").cast("double")
    sums = running.groupBy("experiment_id").agg(
        # Ranks over all experiments, less those of the experiments before.
        F.sum(F.col("c") * (F.col("upto") - (t - 1) / 2)).alias("_ranks"), F.min(F.col("upto") - F.col("t")).alias("_before"),
        F.sum(t * t * t - t).alias("_ties"), F.count(F.lit(1)).alias("_distinct"),
    )
    n1, n2 = F.col("n_control").cast("double"), F.col("n_test").cast("double")
    n = n1 + n2
    u = F.coalesce(F.col("_ranks") - F.col("_before") * n1, F.lit(0.0)) - n1 * (n1 + 1) / 2
    spread = F.when((F.col("_distinct") > 1) & (n1 > 0) & (n2 > 0), n1 * n2 / 12 * (n + 1 - F.try_divide(F.col("_ties"), n * (n - 1))))
    z = F.greatest(F.abs(F.col("u_control") - n1 * n2 / 2) - 0.5, F.lit(0.0)) / F.sqrt(spread)
    return (
        sizes.join(sums, "experiment_id", "left").withColumn("u_control", u).withColumn("z", z)
        .select("experiment_id", "n_control", "n_test", "u_control", "z", F.when(F.col("z").isNotNull(), 2 * normal_upper_p(F.col("z"))).alias("p_value"))
    )


def rank_sum_test(spark: SparkSession, root: str, metric: str = "Purchase") -> DataFrame:
    """Compare the arms of each experiment without assuming normal values."""
    return rank_sums(_arms(spark, root), metric)
