"""Compress vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors of whole numbers are cut into equal consecutive parts, and every part
position has a codebook of its own. Codebooks are refined in rounds: parts go to
their nearest entry, and entries move to the mean of their parts.

The parts of one position form a trie in lexicographic order, one component a
level. It is walked depth first, and every branch hands down how far its prefix is
from each entry, so parts that begin alike share that work. At a leaf the nearest
entry is known, and the part is added to it as often as the part occurs. Equal parts
are merged by Spark beforehand, which keeps the work small where vectors repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import usable_vector, whole_numbers
from cartwheel.session import write_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Components are clipped here, so that squared distances of 128 components fit 64 bits.
LIMIT = 1 << 27
# A branch of at most so many parts is finished in one step.
SMALL_BRANCH = 64


def lexicographic(parts: np.ndarray) -> np.ndarray:
    """The order that sorts rows by their first component, then by the second, and so on."""
    return np.lexsort(parts.T[::-1])


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part, and the squared distance to it; ties go to the lower entry.

    ``parts`` are distinct rows in lexicographic order.
    """
    nearest = np.zeros(len(parts), dtype=np.int64)
    error = np.zeros(len(parts), dtype=np.int64)

    def finish(rows: np.ndarray, depth: int, reached: np.ndarray) -> None:
        for at in range(0, len(rows), 4096):
            some = rows[at:at + 4096]
            far = reached[at:at + 4096] + ((parts[some, None, depth:] - entries[:, depth:]) ** 2).sum(axis=2)
            nearest[some] = far.argmin(axis=1)
            error[some] = far.min(axis=1)

    branches = [(0, len(parts), 0, np.zeros(len(entries), dtype=np.int64))]
    while branches:
        low, high, depth, reached = branches.pop()
        values = parts[low:high, depth]
        starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
        sizes = np.diff(np.r_[starts, high - low])
        below = reached + (values[starts, None] - entries[:, depth]) ** 2
        small = sizes <= (SMALL_BRANCH if depth + 1 < parts.shape[1] else high - low)
        finish(low + np.flatnonzero(np.repeat(small, sizes)), depth + 1, np.repeat(below[small], sizes[small], axis=0))
        for i in np.flatnonzero(~small)[::-1]:
            start = low + int(starts[i])
            branches.append((start, start + int(sizes[i]), depth + 1, below[i]))
    return nearest, error


def _distinct_parts(parts: int):
    """Rows of vectors to the distinct parts of each position, with how often each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = whole_numbers(batch.column(0), SCALE, LIMIT)
            if vectors.shape[1] % parts:
                raise ValueError(f"{vectors.shape[1]} components can't be cut into {parts} equal parts")
            for position, part in enumerate(np.split(vectors, parts, axis=1)):
                part = part[lexicographic(part)]
                starts = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]).any(axis=1)])
                times = np.diff(np.r_[starts, len(part)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts), position, np.int32)), pa.array(list(part[starts])), pa.array(times)],
                    ["position", "part", "times"],
                )

    return run


def _entry_sums(codebooks: np.ndarray):
    """Distinct parts to the sum of the parts nearest to each entry, each taken as often as it occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(codebooks)
        counts = np.zeros(codebooks.shape[:2], dtype=np.int64)
        for batch in batches:
            positions = batch.column(0).to_numpy()
            for position in np.unique(positions):
                rows = np.flatnonzero(positions == position)
                part = batch.column(1).take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), -1)
                times = batch.column(2).to_numpy()[rows]
                order = lexicographic(part)
                part, times = part[order], times[order]
                nearest, _ = nearest_entries(part, codebooks[position])
                np.add.at(sums[position], nearest, part * times[:, None])
                np.add.at(counts[position], nearest, times)
        position, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(position), pa.array(entry), pa.array(counts[position, entry]), pa.array(list(sums[position, entry]), pa.list_(pa.int64()))],
            ["position", "entry", "times", "total"],
        )

    return run


def fit_codebooks(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> np.ndarray:
    """Codebooks of whole numbers, an array of shape (parts, entries, components of a part).

    They start as the parts of the vectors with the ``entries`` smallest ids. Each
    round replaces an entry by the mean of its parts, rounded down; an entry without
    parts stays. Vectors that are null or empty, or hold null or non-finite
    components, take no part. An id that comes more than once starts one entry, from
    the smallest of its vectors. With fewer ids there are fewer entries, and none for
    an empty table. Components beyond +-32,768 count as that.
    """
    usable = vectors.where(usable_vector(F.col(vector_col))).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    first = [r.id for r in usable.select("id").where("id is not null").distinct().orderBy("id").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), dtype=np.int64)
    rows = usable.where(F.col("id").isin(first)).groupBy("id").agg(F.min("vector").alias("vector")).orderBy("id").collect()
    start = whole_numbers(pa.array([r.vector for r in rows]), SCALE, LIMIT)
    counted = write_table(
        usable.select("vector")
        .mapInArrow(_distinct_parts(parts), "position int, part array<long>, times long")
        .groupBy("position", "part").agg(F.sum("times").alias("times"))
        .sortWithinPartitions("position", "part"),
        "vector-parts",
    )
    codebooks = np.stack(np.split(start, parts, axis=1))
    for _ in range(rounds):
        sums = (
            counted.mapInArrow(_entry_sums(codebooks), "position long, entry long, times long, total array<long>")
            .groupBy("position", "entry")
            .agg(F.sum("times").alias("times"), *(F.sum(F.get("total", F.lit(i))).alias(f"t{i}") for i in range(codebooks.shape[2])))
        )
        codebooks = codebooks.copy()
        for position, entry, times, *total in sums.collect():  # one row per entry
            codebooks[position, entry] = [t // times for t in total]
    return codebooks


def encode_vector(codebooks: np.ndarray, vector: Column) -> Column:
    """Struct of ``codes``, the nearest entry of each part, and ``error``, the sum of their squared distances."""
    kind = pa.struct([("codes", pa.list_(pa.int32())), ("error", pa.int64())])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            if not len(batch):
                yield pa.array([], kind)
                continue
            vectors = whole_numbers(batch, SCALE, LIMIT)
            codes = np.empty((len(vectors), len(codebooks)), dtype=np.int32)
            errors = np.zeros(len(vectors), dtype=np.int64)
            for position, part in enumerate(np.split(vectors, len(codebooks), axis=1)):
                order = lexicographic(part)
                part = part[order]
                new = np.r_[True, (part[1:] != part[:-1]).any(axis=1)]
                nearest, error = nearest_entries(part[new], codebooks[position])
                leaf = np.cumsum(new) - 1
                codes[order, position] = nearest[leaf]
                errors[order] += error[leaf]
            yield pa.StructArray.from_arrays([pa.array(list(codes), kind[0].type), pa.array(errors)], fields=list(kind))

    return F.arrow_udf(run, "codes array<int>, error long")(vector)


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, vector_col: str = "embedding") -> DataFrame:
    """The usable vectors with ``codes`` and ``error`` in place of the vector.

    Columns of the input named ``codes`` or ``error`` are replaced too. Repeated rows
    are coded alike. Null vectors, and those with null or non-finite components, are
    left out.
    """
    others = [F.col(c) for c in vectors.columns if c not in (vector_col, "codes", "error")]
    coded = vectors.where(usable_vector(F.col(vector_col))).select(
        *others, encode_vector(codebooks, F.col(vector_col)).alias("_coded")
    )
    return coded.select(*others, "_coded.codes", "_coded.error")


def decode_vector(codebooks: np.ndarray, codes: Column) -> Column:
    """The vector that codes stand for, in the scale of the original components."""
    tables = [F.array(*(F.array(*(F.lit(float(x) / SCALE) for x in entry)) for entry in book)) for book in codebooks]
    return F.flatten(F.array(*(F.get(table, F.get(codes, F.lit(i))) for i, table in enumerate(tables))))
