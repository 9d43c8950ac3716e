"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.tables import table_path

# White space that separates words: the space and the ASCII controls tab to carriage return.
SPACES = " \t\n\x0b\f\r"


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def usable_vector(vector: Column) -> Column:
    """True for a vector with components, none of them null or infinite or not a number; else false or null."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole_numbers(vectors: pa.ListArray, scale: int, limit: int) -> np.ndarray:
    """Vectors of one length as rows of the whole numbers floor(scale * x), each clipped to +-limit."""
    sizes = np.unique(vectors.value_lengths().to_numpy(zero_copy_only=False))
    if len(sizes) > 1:
        raise ValueError(f"vectors must all have the same length, not {sizes.tolist()}")
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * scale), -limit, limit).astype(np.int64).reshape(len(vectors), *sizes)


# Size of the bit set of a ``KeyFilter``: 16 MB, whatever the number of keys.
FILTER_BITS = 1 << 27


def key_place(key: Column) -> Column:
    """The number of the bit for a key."""
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))


def key_bits(keys: DataFrame) -> DataFrame:
    """The bits that the single column of ``keys`` sets, 64 to a row: (word, bits)."""
    return (
        keys.select(key_place(F.col(keys.columns[0])).alias("place"))
        .groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 AS int))")).alias("bits"))
    )


def likely_among(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` without nearly all whose ``key`` is not in the single column of ``keys``.

    A join with the bits does it, which never shuffles ``rows``: they are of bounded size.
    """
    bits = F.broadcast(key_bits(keys).select(F.col("word").alias("_word"), F.col("bits").alias("_bits")))
    return (
        rows.withColumn("_place", key_place(F.col(key)))
        .join(bits, F.shiftright("_place", 6) == F.col("_word"))
        .where(F.expr("shiftright(_bits, cast(_place & 63 AS int)) & 1 = 1"))
        .drop("_place", "_word", "_bits")
    )


class KeyFilter:
    """Tells which keys are surely not in the single column of ``keys``; nulls are keys like any other.

    The keys set bits by their hash, in a bit set of fixed size that every task gets. It
    spares most rows a join: only those that pass it have to meet the keys.
    """

    def __init__(self, keys: DataFrame):
        words = key_bits(keys).toArrow()  # at most one row per 64 bits
        bits = np.zeros(FILTER_BITS >> 6, dtype=np.int64)
        bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
        self._bits = keys.sparkSession.sparkContext.broadcast(bits)

    @staticmethod
    def place(key: Column) -> Column:
        """The number of the bit for a key."""
        return key_place(key)

    def holds(self, places: np.ndarray) -> np.ndarray:
        """Whether bits are set; for use in tasks that have ``place`` as a column."""
        return (self._bits.value[places >> 6] >> (places & 63) & 1).astype(bool)

    def may_hold(self, key: Column) -> Column:
        """False where a key is surely not among the keys."""
        return F.arrow_udf(lambda places: pa.array(self.holds(places.to_numpy())), "boolean")(self.place(key))


def attach_to_members(members: DataFrame, groups: DataFrame, keys: Sequence[str], size: str, largest: int = 1000) -> DataFrame:
    """Inner join of ``members`` with one row per group, safe when a few groups hold most rows.

    The ``largest`` groups by ``size`` are broadcast, so their members are never
    shuffled. Every other group holds at most 1/``largest`` of all members and is
    joined by an ordinary shuffle. ``groups`` and ``members`` are read more than
    once and should be written tables. Keys must not be null.
    """
    keys = list(keys)
    hot = groups.orderBy(F.desc(size), *keys).limit(largest)
    hot_keys = F.broadcast(hot.select(*keys))
    return members.join(F.broadcast(hot), keys).unionByName(
        members.join(hot_keys, keys, "left_anti").join(groups.join(hot_keys, keys, "left_anti"), keys)
    )
