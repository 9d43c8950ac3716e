"""Product reviews: ingestion checks, time-weighted ratings and helpfulness ranking.

The export repeats some reviews as identical rows, which count once. Review
age quartiles are cut per product with ties kept together (quartile 1 is the
newest). Helpfulness uses the Wilson lower bound so that a few unanimous
votes do not outrank many mostly-positive ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.stats import bin_by_edges, wilson_lower_bound
from cartwheel.operators.quantiles import QUARTILE_EDGES, quantiles_by_group
from cartwheel.session import new_table_path, write_table
from cartwheel.sources.tables import read_table

HELPFUL_PATTERN = r"^\[\s*([0-9]+)\s*,\s*([0-9]+)\s*\]$"
QUARTILE_WEIGHTS = (28.0, 26.0, 24.0, 22.0)


def distinct_reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviews").dropDuplicates()


def age_quartiles(reviews: DataFrame) -> DataFrame:
    """Add ``quartile`` (1 newest .. 4 oldest) from per-product quartile edges of ``day_diff``."""
    edges = quantiles_by_group(reviews, ["asin"], "day_diff", QUARTILE_EDGES, "_edges")
    return reviews.join(edges, "asin").withColumn("quartile", bin_by_edges(F.col("day_diff"), F.col("_edges"), 3)).drop("_edges")


def review_rating_by_age(spark: SparkSession, root: str) -> DataFrame:
    return (
        age_quartiles(distinct_reviews(spark, root))
        .groupBy("asin", "quartile")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("overall").alias("mean_overall"))
    )


def weighted_ratings(reviews: DataFrame, weights=QUARTILE_WEIGHTS) -> DataFrame:
    q = age_quartiles(reviews).groupBy("asin").agg(
        F.avg("overall").alias("avg_rating"),
        *[F.avg(F.when(F.col("quartile") == i + 1, F.col("overall"))).alias(f"_m{i + 1}") for i in range(4)],
    )
    weighted = sum((F.col(f"_m{i + 1}") * w for i, w in enumerate(weights)), F.lit(0.0)) / 100.0
    return q.select("asin", "avg_rating", weighted.alias("weighted_rating"))


def time_weighted_rating(spark: SparkSession, root: str) -> DataFrame:
    return weighted_ratings(distinct_reviews(spark, root))


_Q_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews),
e AS (SELECT asin, quantile_cont(day_diff, [0.25, 0.5, 0.75]) AS q FROM r GROUP BY 1),
rq AS (SELECT r.*, CAST(1 + (q[1] < day_diff)::INT + (q[2] < day_diff)::INT + (q[3] < day_diff)::INT AS INTEGER) AS quartile
       FROM r JOIN e USING (asin))
"""
REVIEW_RATING_BY_AGE_SQL = _Q_SQL + "SELECT asin, quartile, count(*) AS reviews, avg(overall) AS mean_overall FROM rq GROUP BY 1, 2"
TIME_WEIGHTED_RATING_SQL = _Q_SQL + """
SELECT asin, avg(overall) AS avg_rating,
       (28 * avg(overall) FILTER (WHERE quartile = 1) + 26 * avg(overall) FILTER (WHERE quartile = 2)
        + 24 * avg(overall) FILTER (WHERE quartile = 3) + 22 * avg(overall) FILTER (WHERE quartile = 4)) / 100 AS weighted_rating
FROM rq GROUP BY 1"""


def helpfulness(reviews: DataFrame) -> DataFrame:
    up = F.col("helpful_yes")
    down = F.col("total_vote") - F.col("helpful_yes")
    n = up + down
    return reviews.withColumns(
        {
            "helpful_no": down,
            "score_pos_neg_diff": up - down,
            "score_average_rating": F.when(n > 0, up / n).otherwise(F.lit(0.0)),
            "wilson_lower_bound": wilson_lower_bound(up, n),
        }
    )


def review_helpfulness_scores(spark: SparkSession, root: str) -> DataFrame:
    return helpfulness(distinct_reviews(spark, root)).select(
        "reviewerID", "asin", "unixReviewTime", "helpful_yes", "helpful_no", "score_pos_neg_diff",
        "score_average_rating", "wilson_lower_bound",
    )


_WILSON_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews),
h AS (SELECT *, total_vote - helpful_yes AS helpful_no, helpful_yes - (total_vote - helpful_yes) AS score_pos_neg_diff,
             CASE WHEN total_vote > 0 THEN helpful_yes / total_vote ELSE 0.0 END AS score_average_rating,
             CASE WHEN total_vote > 0 THEN
               (helpful_yes / total_vote + 1.959963984540054 ^ 2 / (2 * total_vote)
                - 1.959963984540054 * sqrt((helpful_yes / total_vote * (1 - helpful_yes / total_vote)
                                            + 1.959963984540054 ^ 2 / (4 * total_vote)) / total_vote))
               / (1 + 1.959963984540054 ^ 2 / total_vote) ELSE 0.0 END AS wilson_lower_bound
      FROM r)
"""
REVIEW_HELPFULNESS_SCORES_SQL = _WILSON_SQL + """
SELECT reviewerID, asin, unixReviewTime, helpful_yes, helpful_no, score_pos_neg_diff, score_average_rating, wilson_lower_bound FROM h"""


def wilson_top_reviews(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    scored = helpfulness(distinct_reviews(spark, root))
    w = Window.partitionBy("asin").orderBy(F.desc("wilson_lower_bound"), F.asc("reviewerID"), F.asc("unixReviewTime"))
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("asin", "rank", "reviewerID", "summary", "helpful_yes", "total_vote", "wilson_lower_bound")
    )


WILSON_TOP_REVIEWS_SQL = _WILSON_SQL + """
SELECT * FROM (SELECT asin, CAST(row_number() OVER (PARTITION BY asin ORDER BY wilson_lower_bound DESC, reviewerID, unixReviewTime) AS INTEGER) AS rank,
                      reviewerID, summary, helpful_yes, total_vote, wilson_lower_bound FROM h) WHERE rank <= 20"""


def validate_reviews(reviews: DataFrame) -> DataFrame:
    """Add ``review_date`` and ``reason`` (null for good rows) to de-duplicated raw reviews."""
    parsed = reviews.withColumn(
        "review_date",
        F.coalesce(F.try_to_date(F.col("reviewTime"), "yyyy-MM-dd"), F.try_to_date(F.col("reviewTime"), "MM dd, yyyy")),
    )
    epoch_day = F.date_from_unix_date(F.floor(F.col("unixReviewTime") / 86400).cast("int"))
    yes = F.regexp_extract(F.col("helpful"), HELPFUL_PATTERN, 1)
    total = F.regexp_extract(F.col("helpful"), HELPFUL_PATTERN, 2)
    helpful_ok = (
        F.coalesce(F.col("helpful").rlike(HELPFUL_PATTERN), F.lit(False))
        & (yes.try_cast("long") == F.col("helpful_yes"))
        & (total.try_cast("long") == F.col("total_vote"))
    )
    reason = (
        F.when(F.col("review_date").isNull(), "unreadable_review_time")
        .when(F.col("review_date") != epoch_day, "date_mismatch")
        .when(~F.coalesce(helpful_ok, F.lit(False)), "helpful_mismatch")
        .when(F.col("helpful_yes") > F.col("total_vote"), "more_helpful_than_votes")
    )
    return parsed.withColumn("reason", reason)


GOOD_COLUMNS = ("reviewerID", "asin", "overall", "review_date", "day_diff", "helpful_yes", "total_vote")


def ingest_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Validate raw reviews: bad rows go to a quarantine table with a reason, good rows to the clean table."""
    checked = validate_reviews(distinct_reviews(spark, root))
    checked = write_table(checked, "reviews_checked")
    write_table(checked.where(F.col("reason").isNotNull()), "reviews_quarantine", new_table_path(spark, "reviews_quarantine"))
    return write_table(checked.where(F.col("reason").isNull()).select(*GOOD_COLUMNS), "reviews_clean")


INGEST_REVIEWS_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews),
p AS (SELECT *, coalesce(TRY_CAST(try_strptime(reviewTime, '%Y-%m-%d') AS DATE), TRY_CAST(try_strptime(reviewTime, '%m %d, %Y') AS DATE)) AS review_date
      FROM r)
SELECT reviewerID, asin, overall, review_date, day_diff, helpful_yes, total_vote FROM p
WHERE review_date IS NOT NULL AND review_date = CAST(to_timestamp(unixReviewTime) AT TIME ZONE 'UTC' AS DATE)
  AND regexp_full_match(helpful, '\\[\\s*([0-9]+)\\s*,\\s*([0-9]+)\\s*\\]')
  AND TRY_CAST(regexp_extract(helpful, '\\[\\s*([0-9]+)\\s*,\\s*([0-9]+)\\s*\\]', 1) AS BIGINT) = helpful_yes
  AND TRY_CAST(regexp_extract(helpful, '\\[\\s*([0-9]+)\\s*,\\s*([0-9]+)\\s*\\]', 2) AS BIGINT) = total_vote
  AND helpful_yes <= total_vote"""
