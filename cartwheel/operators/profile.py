"""Table profiling as DataFrames: each report covers all columns in one aggregation.

Per-column statistics are computed together in a single ``agg`` (one scan, one
partial-aggregate shuffle of a single row per partition) and then reshaped to
long form with ``inline`` over an array of structs, one struct per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.stats import guarded_corr
from cartwheel.operators.quantiles import exact_quantiles_many

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def _long_form(row_structs: list[Column]) -> Column:
    return F.inline(F.array(*row_structs))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: SQL type name, table row count, null count and null percentage."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(df.schema.fields)
    ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("rows"),
            F.col(f"n{i}").alias("nulls"),
            (F.lit(100.0) * F.col(f"n{i}") / F.col("_rows")).alias("null_pct"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return wide.select(_long_form(rows))


DEFAULT_PROBS = (0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)


def describe_numeric(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = DEFAULT_PROBS) -> DataFrame:
    """Count, mean, sample std, min, exact quantiles and max of each column."""
    quantiles = exact_quantiles_many(df, columns, probs)
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs.append(
            F.struct(
                F.count(x).alias("count"),
                F.avg(x).alias("mean"),
                F.when(F.count(x) >= 2, F.stddev_samp(x)).alias("std"),
                F.min(x).alias("min"),
                F.array(*[F.lit(q).cast("double") for q in quantiles[c]]).alias("q"),
                F.max(x).alias("max"),
            ).alias(f"c{i}")
        )
    wide = df.agg(*aggs)
    names = [f"q{int(round(p * 100)):02d}" for p in probs]
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"c{i}.count").alias("count"),
            F.col(f"c{i}.mean").alias("mean"),
            F.col(f"c{i}.std").alias("std"),
            F.col(f"c{i}.min").alias("min"),
            *[F.col(f"c{i}.q").getItem(k).alias(n) for k, n in enumerate(names)],
            F.col(f"c{i}.max").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(_long_form(rows))


def column_roles(df: DataFrame, cat_th: int = 10, car_th: int = 20) -> DataFrame:
    """Label columns categorical, numeric or cardinal from type and exact distinct count."""
    fields = df.schema.fields
    wide = df.agg(*[F.count_distinct(F.col(f"`{f.name}`")).alias(f"d{i}") for i, f in enumerate(fields)])
    rows = []
    for i, f in enumerate(fields):
        d = F.col(f"d{i}")
        if isinstance(f.dataType, T.StringType):
            role = F.when(d > car_th, "cardinal").otherwise("categorical")
        else:
            role = F.when(d < cat_th, "categorical").otherwise("numeric")
        rows.append(F.struct(F.lit(f.name).alias("column"), role.alias("role"), d.alias("distinct")))
    return wide.select(_long_form(rows))


def categorical_columns(df: DataFrame, cat_th: int = 10, car_th: int = 20) -> list[str]:
    """Names of the categorical columns (a bounded, one-row-per-column result)."""
    return [r["column"] for r in column_roles(df, cat_th, car_th).where("role = 'categorical'").collect()]


def long_values(df: DataFrame, columns: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` to (column, value as text) rows, keeping ``extra`` columns."""
    return df.select(
        *extra,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("_kv"),
    ).select(*extra, "_kv.column", "_kv.value")


def value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count and percentage of all rows for every non-null value of every column."""
    total = df.select(F.count(F.lit(1))).scalar()
    return (
        long_values(df, columns)
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("ratio", F.lit(100.0) * F.col("count") / total)
    )


def value_target_means(df: DataFrame, columns: Sequence[str], target: Column) -> DataFrame:
    """Row count and mean target for every non-null value of every column."""
    return (
        long_values(df.withColumn("_target", target), columns, extra=["_target"])
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("count"), F.avg("_target").alias("target_mean"))
    )


def correlation_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair (diagonal included) on complete pairs.

    A first aggregation gives null counts and means. Pairs of null-free columns
    then need only centred cross-product sums (numerically stable, one simple
    sum per pair); pairs involving a column with nulls use the pairwise-complete
    regression moments. Null when fewer than two complete rows exist or a side
    is constant on them.
    """
    cols = list(columns)
    first = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"z{i}") for i, c in enumerate(cols)],
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
    ).first()
    n = first["_n"]
    full = {c for i, c in enumerate(cols) if first[f"z{i}"] == 0}
    mean = {c: first[f"m{i}"] for i, c in enumerate(cols)}
    centred = {c: F.col(c).cast("double") - F.lit(mean[c]) for c in full if mean[c] is not None}
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = {}
    for c in centred:
        aggs[f"s|{c}|{c}"] = F.sum(centred[c] * centred[c])
    for k, (a, b) in enumerate(pairs):
        if a in centred and b in centred:
            if a != b:
                aggs[f"s|{a}|{b}"] = F.sum(centred[a] * centred[b])
        else:
            aggs[f"r|{a}|{b}"] = guarded_corr(F.col(a).cast("double"), F.col(b).cast("double"))
    names = list(aggs)
    # One row of sums: its size is set by the number of columns, not by the data.
    wide = df.agg(*[aggs[k].alias(f"a{i}") for i, k in enumerate(names)]).first()
    got = {k: wide[f"a{i}"] for i, k in enumerate(names)}

    def value(a: str, b: str):
        if f"r|{a}|{b}" in got:
            return got[f"r|{a}|{b}"]
        sxx, syy = got[f"s|{a}|{a}"], got[f"s|{b}|{b}"]
        sxy = sxx if a == b else got[f"s|{a}|{b}"]
        if n < 2 or not sxx or not syy or sxx <= 0 or syy <= 0:
            return None
        return sxy / math.sqrt(sxx * syy)

    rows = []
    for a, b in pairs:
        v = value(a, b)
        rows.append((a, b, v))
        if a != b:
            rows.append((b, a, v))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, corr double")


def equal_width_histogram(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins between each column's min and max; empty bins give 0."""
    ranges = df.select(
        F.struct(*[F.struct(F.min(c).cast("double").alias("lo"), F.max(c).cast("double").alias("hi")).alias(c) for c in columns])
    ).scalar()
    vals = long_values(df, columns).where(F.col("value").isNotNull()).withColumn("x", F.col("value").cast("double"))
    lo = F.lit(None).cast("double")
    hi = F.lit(None).cast("double")
    for c in columns:
        lo = F.when(F.col("column") == c, ranges.getField(c).getField("lo")).otherwise(lo)
        hi = F.when(F.col("column") == c, ranges.getField(c).getField("hi")).otherwise(hi)
    width = (hi - lo) / F.lit(float(bins))
    raw = F.least(F.lit(bins), F.greatest(F.lit(1), (F.floor((F.col("x") - lo) / width) + 1).cast("int")))
    # Settle values that land on an edge by rounding with the same comparisons as the bin definition.
    raw = F.when((raw > 1) & (F.col("x") < lo + (raw - 1) * width), raw - 1).when((raw < bins) & (F.col("x") >= lo + raw * width), raw + 1).otherwise(raw)
    b = F.when(hi == lo, F.lit(1)).otherwise(raw)
    counts = vals.groupBy("column", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.createDataFrame([(c, k) for c in columns for k in range(1, bins + 1)], "column string, bin int")
    lo_g = F.lit(None).cast("double")
    hi_g = F.lit(None).cast("double")
    for c in columns:
        lo_g = F.when(F.col("column") == c, ranges.getField(c).getField("lo")).otherwise(lo_g)
        hi_g = F.when(F.col("column") == c, ranges.getField(c).getField("hi")).otherwise(hi_g)
    w = (hi_g - lo_g) / F.lit(float(bins))
    return (
        grid.join(counts, ["column", "bin"], "left")
        .select(
            "column",
            "bin",
            (lo_g + (F.col("bin") - 1) * w).alias("bin_start"),
            (lo_g + F.col("bin") * w).alias("bin_end"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )
