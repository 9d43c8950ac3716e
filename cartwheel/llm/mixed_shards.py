"""Shards that all carry the same mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked there. The rank
divided by the source's size spreads every source evenly over the interval from 0
to 1. Sorting all rows by that fraction interleaves the sources in proportion, so
consecutive cuts of equal row count all get the corpus mixture.

Ranks come from range partitions and their row counts, so a source may hold any
share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.ranking import global_row_number
from cartwheel.session import write_table


def mixed_shards(
    docs: DataFrame, shards: int, source_col: str = "source", id_col: str = "doc_id", seed: int = 42
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0) to every row.

    Row counts of shards differ by at most one. All columns of ``docs`` are moved,
    so pass ids and small columns, not texts. Columns named like the helpers here
    (``shard``, ``slot``) are replaced. Rows with a null source form a source of
    their own. Repeated rows each get a slot. An empty table gives no rows.
    """
    order = ["_stratum", "_shuffle", "_tie"]
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = write_table(
        docs.select(
            *columns,
            F.xxhash64(F.col(source_col)).alias("_stratum"),
            F.xxhash64(F.lit(seed), F.col(id_col)).alias("_shuffle"),
            F.xxhash64(*columns).alias("_tie"),
        )
        .repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_place", F.monotonically_increasing_id()),
        "shard-ranks",
    )
    # One row per source and range partition: at most the number of both together.
    runs = ranged.groupBy("_part", "_stratum").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    source = Window.partitionBy("_stratum")
    runs = runs.select(
        "_part", "_stratum", "_first",
        F.coalesce(F.sum("_n").over(source.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_n").over(source).alias("_size"),
    )
    spread = ranged.join(runs, ["_part", "_stratum"]).withColumn(
        "_fraction", (F.col("_before") + F.col("_place") - F.col("_first") + F.lit(0.5)) / F.col("_size")
    )
    ranked = global_row_number(
        spread.select(*columns, "_fraction", *order), ["_fraction", "_shuffle", "_stratum", "_tie"], "_rank", parts
    )
    rows = max(ranged.count(), 1)
    # Place p goes to shard p * shards / rows; shard s begins at the smallest p with p * shards >= s * rows.
    return ranked.withColumn("shard", F.expr(f"int((_rank - 1) * {shards}L div {rows}L)")).select(
        *columns, "shard", F.expr(f"_rank - 1 - (shard * {rows}L + {shards - 1}L) div {shards}L").alias("slot")
    )
