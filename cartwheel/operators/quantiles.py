"""Exact quantiles, quantile bins and outlier fences.

Quantiles interpolate linearly at position ``p (n - 1)`` of the sorted values,
which is Spark's ``percentile``. Table-wide figures are attached to rows as
scalar subqueries: Catalyst evaluates them once and inlines the value, with no
join and no round trip through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.stats import bin_by_edges
from cartwheel.operators.ranking import global_running_sum

QUINTILE_EDGES = (0.2, 0.4, 0.6, 0.8)
QUARTILE_EDGES = (0.25, 0.5, 0.75)


# Up to this many distinct values, Spark's exact ``percentile`` (one map entry per
# distinct value, merged in one task) is cheapest; above it the distributed route is used.
MAP_PERCENTILE_LIMIT = 1_000_000


def exact_quantiles_many(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact linearly interpolated quantiles of several columns, returned as numbers.

    One aggregation counts values and estimates distinct values per column. Columns
    with few distinct values then share one ``percentile`` aggregation. Other columns
    are reduced to (value, count), and a range-partitioned running count gives each
    distinct value its rank interval. Only the rows holding the needed ranks (two per
    quantile) reach the driver.
    """
    cols = list(columns)
    stats = df.agg(
        *[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)],
        *[F.approx_count_distinct(F.col(c)).alias(f"d{i}") for i, c in enumerate(cols)],
    ).first()
    out: dict[str, list[float | None]] = {}
    small = [c for i, c in enumerate(cols) if stats[f"n{i}"] and stats[f"d{i}"] <= MAP_PERCENTILE_LIMIT]
    if small:
        row = df.agg(*[F.percentile(F.col(c).cast("double"), list(probs)).alias(f"p{i}") for i, c in enumerate(small)]).first()
        out.update({c: list(row[f"p{i}"]) for i, c in enumerate(small)})
    for i, c in enumerate(cols):
        n = stats[f"n{i}"]
        if not n:
            out[c] = [None] * len(probs)
        elif c not in out:
            out[c] = _distributed_quantiles(df, c, probs, n)
    return out


def _distributed_quantiles(df: DataFrame, column: str, probs: Sequence[float], n: int) -> list[float]:
    x = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    counts = x.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    cum = global_running_sum(counts, ["x"], "c", name="_cum")
    lows = {int(math.floor(p * (n - 1))) for p in probs}
    wanted = sorted(lows | {min(j + 1, n - 1) for j in lows})
    hit = F.lit(False)
    for j in wanted:
        hit = hit | ((F.col("_cum") - F.col("c") <= j) & (F.lit(j) < F.col("_cum")))
    rows = sorted((r["x"], r["_cum"], r["c"]) for r in cum.where(hit).collect())

    def at(j: int) -> float:
        for v, c_end, c in rows:
            if c_end - c <= j < c_end:
                return v
        raise ValueError(j)

    out = []
    for p in probs:
        k = p * (n - 1)
        lo = int(math.floor(k))
        hi = min(lo + 1, n - 1)
        out.append(at(lo) + (at(hi) - at(lo)) * (k - lo))
    return out


def quantiles_by_group(df: DataFrame, keys: Sequence[str], column: str, probs: Sequence[float], name: str = "quantiles") -> DataFrame:
    """Exact linearly interpolated quantiles of ``column`` per group: ``keys`` and an array ``name``.

    Values are counted per group first. A running count over range partitions then
    gives each value its ranks, so one group may hold any share of the rows. Null keys
    form groups of their own; groups without values are left out.
    """
    counts = (
        df.select(*keys, F.col(column).cast("double").alias("_x"))
        .where(F.col("_x").isNotNull())
        .groupBy(*keys, "_x")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    running = global_running_sum(counts, [*keys, "_x"], "_c", name="_upto")
    sizes = running.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg(
        F.sum("_c").alias("_n"), F.min(F.col("_upto") - F.col("_c")).alias("_before")
    )
    same_group = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]

    def quantile(p: float) -> Column:
        position = F.lit(float(p)) * (F.col("_n") - 1)

        def at(place: Column) -> Column:
            return F.min(F.when(F.col("_upto") - F.col("_before") > F.least(place, F.col("_n") - 1), F.col("_x")))

        low = at(F.floor(position))
        return low + (at(F.floor(position) + 1) - low) * F.max(position - F.floor(position))

    return running.join(sizes, same_group).groupBy(*keys).agg(F.array(*[quantile(p) for p in probs]).alias(name))


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> list[float | None]:
    """Exact quantiles of one column (see :func:`exact_quantiles_many`)."""
    return exact_quantiles_many(df, [column], probs)[column]


def quantile_edges(df: DataFrame, column: str | Column, probs: Sequence[float]) -> Column:
    """Literal array of the exact quantiles of ``column`` (fitted once, inlined into the plan)."""
    name = column if isinstance(column, str) else "_q"
    src = df if isinstance(column, str) else df.select(column.alias("_q"))
    values = exact_quantiles(src, name, probs)
    return F.array(*[F.lit(None if v is None else float(v)).cast("double") for v in values])


def quantile_bin(df: DataFrame, column: str, probs: Sequence[float] = QUINTILE_EDGES) -> Column:
    """Bin ``1 + number of quantile edges strictly below the value``; ties share a bin.

    Unlike ``ntile`` this never splits equal values, and repeated edges simply
    leave some bins empty.
    """
    return bin_by_edges(F.col(column), quantile_edges(df, column, probs), len(probs))


def fences(
    df: DataFrame, columns: Sequence[str], lower: float = 0.01, upper: float = 0.99, rounded: bool = False
) -> Column:
    """Literal struct ``{column: {low, up}}`` for several columns, fitted in one aggregation.

    The fit is a single one-row aggregate, so its few numbers are fetched once
    and inlined as literals; every capped column then refers to constants
    instead of repeating a subquery in each expression.
    """
    out = {}
    qs = exact_quantiles_many(df, columns, [lower, upper])
    for c in columns:
        lo, hi = qs[c]
        if lo is None:
            out[c] = {"low": None, "up": None}
            continue
        low, up = lo - 1.5 * (hi - lo), hi + 1.5 * (hi - lo)
        if rounded:
            low, up = _round_half_even(low), _round_half_even(up)
        out[c] = {"low": low, "up": up}
    return literal_struct(out)


def _round_half_even(v: float) -> float:
    return float(round(v))


def literal_struct(values: dict) -> Column:
    """A struct of double literals (nested dicts become nested structs; None becomes null)."""
    fields = []
    for k, v in values.items():
        if isinstance(v, dict):
            fields.append(literal_struct(v).alias(k))
        else:
            fields.append(F.lit(None if v is None else float(v)).cast("double").alias(k))
    return F.struct(*fields)


def cap(value: Column, low: Column, up: Column) -> Column:
    """Clip to ``[low, up]``; null stays null (``least``/``greatest`` would skip nulls)."""
    v = value.cast("double")
    return F.when(v < low, low).when(v > up, up).otherwise(v)


def cap_columns(
    df: DataFrame,
    columns: Sequence[str],
    lower: float = 0.01,
    upper: float = 0.99,
    rounded: bool = False,
    fence_source: DataFrame | None = None,
) -> DataFrame:
    """Replace each of ``columns`` by its value clipped to its fences (as double)."""
    f = fences(fence_source if fence_source is not None else df, columns, lower, upper, rounded)
    return df.withColumns(
        {c: cap(F.col(c), f.getField(c).getField("low"), f.getField(c).getField("up")) for c in columns}
    )
