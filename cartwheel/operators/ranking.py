"""Global ranking without funnelling the table through one task.

An un-partitioned window (``row_number().over(Window.orderBy(...))``) moves
every row into a single task. Here the table is range-partitioned on the full
ordering key, each partition is sorted and numbered locally, and the per
partition row counts (one small row per partition) give each partition's
offset. The ordering key must include a unique tie-breaker so heavy ties are
split across partitions instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import reliable_checkpoint

_PART = "_rank_part"
_LOCAL = "_rank_local"


def global_row_number(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..n in the order of ``order`` (a total order: include a unique key)."""
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        # monotonically_increasing_id is (partition << 33) + position in the sorted partition
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33))
    )
    # Pin the sampled range bounds and the local order: both reads below see the same rows.
    ranged = reliable_checkpoint(ranged)
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PART,
        (F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    # ``offsets`` has one row per partition, a bound set by the partition count.
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col(_LOCAL) + F.lit(1)).cast("long"))
        .drop(_PART, _LOCAL, "_offset")
    )


def global_running_sum(
    df: DataFrame,
    order: Sequence[str | Column],
    value: str,
    name: str = "running",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over all rows up to and including this one, in ``order``.

    ``order`` must be a total order. Rows are range-partitioned, summed within
    each partition (a window per partition id, so each task holds one range),
    and offset by the totals of the earlier partitions (one row per partition).
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).withColumn(_PART, F.spark_partition_id())
    ranged = reliable_checkpoint(ranged)
    local = ranged.withColumn(
        "_local_sum",
        F.sum(value).over(Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)),
    )
    totals = ranged.groupBy(_PART).agg(F.sum(value).alias("_t"))
    offsets = totals.select(
        _PART, F.sum("_t").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)).alias("_offset")
    )
    return (
        local.join(F.broadcast(offsets), _PART)
        .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local_sum"))
        .drop(_PART, "_local_sum", "_offset")
    )


def ranked_slice(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column], skip: int, take: int, name: str = "rank") -> DataFrame:
    """The rows ranked ``skip + 1`` to ``skip + take`` within each group; ``order`` must be a total order."""
    place = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn(name, place.cast("int")).where((F.col(name) <= skip + take) & (F.col(name) > skip))
