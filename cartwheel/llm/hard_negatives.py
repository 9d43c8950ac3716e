"""Hard negatives for contrastive training, with scores bounded from segment summaries.

For an anchor and one of its positives (a close row with the same label), a hard
negative is a row with another label that scores nearly as high, yet clearly lower.

Every vector is stored with the mean and the deviation of its segments, at two
lengths. The product of two segments is its length times the product of the means,
give or take the product of the deviations. Summed over the segments, this bounds a
score without reading the vectors. Long segments are tried first, then short ones on
what is left, and only rows that may still make an anchor's list are scored exactly.

Anchors are taken in blocks of bounded size, each compared with all rows. The lists
that a block finds among its own rows come first. They set the score to beat, so few
rows of the whole table leave a task, whatever its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import usable_vector, whole_numbers
from cartwheel.session import write_table

SCALE = 256
# Components are clipped here, so that scores of up to 8,192 components are exact in float64.
LIMIT = 1 << 20
SEGMENTS = (32, 8)
POSITIVES = 5
NEGATIVES = 3
# A hard negative scores between these percentages of the positive's score.
LOW_PERCENT, HIGH_PERCENT = 50, 95
BLOCK_ANCHORS = 1 << 15
# Pairs of a row and an anchor that are held at once.
TILE = 1 << 21
_LEAST, _MOST = -(1 << 62), 1 << 62


def segment_summary(vectors: np.ndarray, length: int) -> np.ndarray:
    """Per vector: the means of its segments times the root of their length, then their deviations.

    With that factor, the bound of a score is a plain product of two summaries.
    """
    padded = np.pad(vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % length)))
    segments = padded.reshape(len(vectors), padded.shape[1] // length, length)
    means = segments.mean(axis=2)
    deviations = np.sqrt(((segments - means[:, :, None]) ** 2).sum(axis=2))
    return np.hstack([means * math.sqrt(length), deviations])


def score_bounds(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bound of the score of every left with every right vector, from their summaries."""
    half = left.shape[1] // 2
    middle = left[:, :half] @ right[:, :half].T
    spread = left[:, half:] @ right[:, half:].T
    spread += 0.5 + 1e-9 * np.abs(middle)  # rounding errors must not tighten the bounds
    return middle - spread, middle + spread


@dataclass
class Anchors:
    """A block of anchors and the scores that their lists accept.

    ``low`` and ``high`` have a row per list and a column per anchor; a list accepts
    scores from ``low`` to ``high``, and none where ``low`` is above ``high``.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    summaries: list[np.ndarray]
    low: np.ndarray
    high: np.ndarray


def candidates(anchors: Anchors, low: np.ndarray, same_label: bool, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, summaries: list[np.ndarray]):
    """Row number, anchor number and exact score of the pairs that a list may accept."""
    least, most = low.min(axis=0), anchors.high.max(axis=0)
    alive = (labels[:, None] == anchors.labels) == same_label
    alive &= ids[:, None] != anchors.ids
    rows, columns = np.arange(len(ids)), np.arange(len(anchors.ids))
    for mine, theirs in zip(summaries, anchors.summaries):
        some_rows, some_columns = alive.any(axis=1), alive.any(axis=0)
        rows, columns, alive = rows[some_rows], columns[some_columns], alive[np.ix_(some_rows, some_columns)]
        lower, upper = score_bounds(mine[rows], theirs[columns])
        alive &= (upper >= least[columns]) & (lower <= most[columns])
    row, column = np.nonzero(alive)
    if len(row) * 16 < alive.size:
        scores = np.einsum("ij,ij->i", vectors[rows[row]], anchors.vectors[columns[column]])
    else:
        scores = (vectors[rows] @ anchors.vectors[columns].T)[row, column]
    return rows[row], columns[column], scores.astype(np.int64)


def best_of_lists(lists: np.ndarray, scores: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``size`` highest scores of each list, ties by smaller id, sorted by list."""
    order = np.lexsort((ids, -scores, lists))
    lists, scores, ids = lists[order], scores[order], ids[order]
    starts = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1]]) if len(lists) else np.empty(0, np.int64)
    rank = np.arange(len(lists)) - np.repeat(starts, np.diff(np.r_[starts, len(lists)]))
    kept = rank < size
    return lists[kept], scores[kept], ids[kept]


def _search(shared, same_label: bool, size: int):
    """Rows to the best of them for every list of the anchors in the broadcast ``shared``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors: Anchors = shared.value
        low = anchors.low.copy()
        best = [np.empty(0, np.int64)] * 3
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def settle() -> None:
            nonlocal best
            best = best_of_lists(*(np.concatenate(c) for c in zip(best, *found)), size)
            found.clear()
            last = np.flatnonzero(np.r_[best[0][1:] != best[0][:-1], True]) if len(best[0]) else np.empty(0, np.int64)
            full = last[last >= size - 1]
            full = full[best[0][full - size + 1] == best[0][full]]
            low.flat[best[0][full]] = np.maximum(low.flat[best[0][full]], best[1][full])

        step = max(1, TILE // len(anchors.ids))
        for batch in batches:
            ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            vectors = batch.column(2).flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
            summaries = batch.column(3).flatten().to_numpy().reshape(len(ids), -1)
            widths = np.cumsum([s.shape[1] for s in anchors.summaries])[:-1]
            levels = np.split(summaries, widths, axis=1)
            for at in range(0, len(ids), step):
                part = slice(at, at + step)
                row, column, score = candidates(anchors, low, same_label, ids[part], labels[part], vectors[part], [s[part] for s in levels])
                for number in range(len(low)):
                    hit = (score >= low[number, column]) & (score <= anchors.high[number, column])
                    if hit.any():
                        found.append((number * low.shape[1] + column[hit], score[hit], ids[part][row[hit]]))
                if sum(len(f[0]) for f in found) > max(len(best[0]), 1 << 18):
                    settle()
        settle()
        yield pa.RecordBatch.from_arrays(
            [pa.array(best[0] // low.shape[1]), pa.array(anchors.ids[best[0] % low.shape[1]]), pa.array(best[2]), pa.array(best[1])],
            ["list", "anchor_id", "row_id", "score"],
        )

    return run


def _best_rows(rows: DataFrame, anchors: Anchors, same_label: bool, size: int) -> DataFrame:
    """``list``, ``anchor_id``, ``row_id``, ``score`` and ``rank`` of the best rows for every list."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)
    order = Window.partitionBy("anchor_id", "list").orderBy(F.desc("score"), "row_id")
    return (
        rows.mapInArrow(_search(shared, same_label, size), "list long, anchor_id long, row_id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= size)
    )


def _score_to_beat(rows: DataFrame, anchors: Anchors, same_label: bool, size: int) -> np.ndarray:
    """``anchors.low`` raised to the last score of each list that ``rows`` can fill."""
    low = anchors.low.copy()
    last = _best_rows(rows, anchors, same_label, size).where(F.col("rank") == size).select("list", "anchor_id", "score").toArrow()
    at = np.searchsorted(anchors.ids, last.column(1).to_numpy())
    low[last.column(0).to_numpy(), at] = np.maximum(low[last.column(0).to_numpy(), at], last.column(2).to_numpy())
    return low


def _mine_block(rows: DataFrame, block: DataFrame, positives: int, negatives: int, percents: tuple[int, int]) -> DataFrame:
    """Hard negatives for the anchors in ``block``, a bounded part of ``rows``."""
    table = block.orderBy("id").toArrow()  # at most about BLOCK_ANCHORS rows
    ids = table.column("id").to_numpy()
    vectors = np.array(table.column("vector").to_pylist(), dtype=np.float64)
    anchors = Anchors(
        ids, table.column("label").to_numpy(), vectors, [segment_summary(vectors, length) for length in SEGMENTS],
        np.full((1, len(ids)), _LEAST), np.full((1, len(ids)), _MOST),
    )
    anchors.low = _score_to_beat(block, anchors, True, positives)
    closest = write_table(_best_rows(rows, anchors, True, positives), "anchor-positives")

    # One list per positive: the scores that make a hard negative beside it.
    found = closest.select("rank", "anchor_id", "score").toArrow()
    rank, at, score = found.column(0).to_numpy() - 1, np.searchsorted(ids, found.column(1).to_numpy()), found.column(2).to_numpy()
    anchors.low, anchors.high = np.full((positives, len(ids)), _MOST), np.full((positives, len(ids)), _LEAST)
    anchors.low[rank, at] = -((-percents[0] * score) // 100)
    anchors.high[rank, at] = percents[1] * score // 100
    anchors.low = _score_to_beat(block, anchors, False, negatives)
    hard = _best_rows(rows, anchors, False, negatives).withColumn("positive", F.col("list") + 1)
    return hard.select("anchor_id", "positive", "rank", F.col("row_id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        closest.select("anchor_id", F.col("rank").alias("positive"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")),
        ["anchor_id", "positive"],
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negatives(
    vectors: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = POSITIVES, negatives: int = NEGATIVES, percents: tuple[int, int] = (LOW_PERCENT, HIGH_PERCENT),
) -> DataFrame:
    """The hardest negatives for every anchor and each of its closest positives.

    ``anchor`` is a condition on the columns of ``vectors``. A score is the inner
    product of two vectors of whole numbers floor(256 * x). An anchor's positives are
    its highest-scoring rows of the same label. Its negatives for one positive are the
    highest-scoring rows of other labels whose score lies between ``percents`` of the
    positive's. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null id or label, a null or
    empty vector, or null or non-finite components take no part. An id that comes more
    than once counts once, with the smallest of its labels and vectors. Components
    beyond +-4,096 count as that. An empty table gives no rows.
    """
    spark = vectors.sparkSession

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whole = whole_numbers(batch.column(3), SCALE, LIMIT)
                summary = np.hstack([segment_summary(whole, length) for length in SEGMENTS])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], pa.array(list(whole)), pa.array(list(summary))], ["id", "label", "anchor", "vector", "summary"]
                )

    rows = write_table(
        vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable_vector(F.col(vector_col)))
        .groupBy(F.col(id_col).cast("long").alias("id"))
        .agg(F.min(F.struct(F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"), anchor.alias("anchor"))).alias("row"))
        .select("id", "row.label", "row.anchor", "row.vector")
        .mapInArrow(summarised, "id long, label long, anchor boolean, vector array<long>, summary array<double>"),
        "summarised-vectors",
    )
    anchors = rows.where("anchor")
    blocks = math.ceil(anchors.count() / BLOCK_ANCHORS)
    compared = rows.select("id", "label", "vector", "summary")
    result = None
    for number in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).select(*compared.columns)
        found = write_table(_mine_block(compared, block, positives, negatives, percents), "hard-negatives")
        result = found if result is None else result.unionByName(found)
    if result is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return result
