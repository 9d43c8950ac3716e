"""Running rating count, mean and latest time per film over a stream of ratings.

A versioned table keeps the running count, sum and maximum of every film. Each
micro-batch is reduced to one row per film and added to the stored rows, so the
stream itself keeps no state. Late rows simply update their film. A restart resumes
from the checkpoint without losing or double counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.tables import SCHEMAS, table_path
from cartwheel.streaming.upsert import file_stream, latest, stream_home, upsert_batch

STATS_SCHEMA = "movieId bigint, n_ratings bigint, rating_sum double, last_rated timestamp_ntz"


def _stats(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("rating_sum"), F.max("timestamp").alias("last_rated")
    )


def _added(stats: DataFrame) -> DataFrame:
    """One row per film from its stored row and that of a new batch."""
    return stats.groupBy("movieId").agg(
        F.sum("n_ratings").alias("n_ratings"), F.sum("rating_sum").alias("rating_sum"), F.max("last_rated").alias("last_rated")
    )


def run_rating_stats(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> str:
    """Process every available ratings file under ``source``; return the stats table folder."""
    checkpoint, table = stream_home(spark, "movie_rating_stats", source)
    query = (
        file_stream(spark, source, SCHEMAS["ratings"], max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: upsert_batch(_stats(batch), batch_id, table, ["movieId"], merge=_added))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def movie_rating_stats_stream(spark: SparkSession, root: str) -> DataFrame:
    table = run_rating_stats(spark, table_path(root, "ratings"))
    return latest(spark, table, STATS_SCHEMA).select(
        "movieId", "n_ratings", (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating"), "last_rated"
    )


MOVIE_RATING_STATS_STREAM_SQL = """
SELECT movieId, count(*) AS n_ratings, avg(rating) AS mean_rating, max(timestamp) AS last_rated FROM ratings GROUP BY 1"""
