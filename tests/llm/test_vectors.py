"""Vector codes, hard negatives and text fingerprints against brute force on small tables made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import hard_negatives, text_fingerprints, vector_codes
from cartwheel.llm.queries import edited_fingerprints

VECTORS = "vec_id long, embedding array<float>, label int, codes string, error string, row string, score long"


def vector_table(spark, rows):
    """The last four columns clash with names that the operators use."""
    return spark.createDataFrame([(i, v, label, "c", "e", "r", 1) for i, v, label in rows], VECTORS)


def some_vectors(count, size=16, seed=3, spread=1.0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, size))
    rows = [(i, (0.3 * centres[i % 4] + spread * rng.normal(size=size) * 0.1).astype(np.float32).tolist(), i % 4) for i in range(count)]
    copied = [(count + i, rows[5][1], 1) for i in range(count // 3)]
    unusable = [
        (9001, None, 1), (9002, [None] + [0.1] * (size - 1), 1), (9003, [float("nan")] * size, 2),
        (9004, [float("inf")] + [0.0] * (size - 1), 0), (9005, [], 0),
    ]
    return rows + copied, unusable


def test_codes_match_plain_rounds(spark):
    rows, unusable = some_vectors(300)
    table = vector_table(spark, rows + unusable + rows[-1:])
    books = vector_codes.fit_codebooks(table.where("error = 'e'"), parts=4, entries=5, rounds=3)
    got = vector_codes.encode_vectors(table, books).collect()
    whole = np.floor(4096 * np.array([v for _, v, _ in [*rows, rows[-1]]], dtype=np.float64)).astype(np.int64)
    expected, errors = [], 0
    for position, part in enumerate(np.split(whole, 4, axis=1)):
        book = part[:5].copy()
        for _ in range(3):
            nearest = ((part[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
            for e in set(nearest):
                book[e] = part[nearest == e].sum(axis=0) // (nearest == e).sum()
        assert (books[position] == book).all()
        far = ((part[:, None] - book) ** 2).sum(axis=2)
        expected.append(far.argmin(axis=1))
        errors = errors + far.min(axis=1)
    want = sorted((i, codes, int(error)) for (i, _, _), codes, error in zip([*rows, rows[-1]], np.stack(expected, 1).tolist(), errors))
    assert sorted((r.vec_id, r.codes, r.error) for r in got) == want
    assert {"label", "row", "score"} <= set(got[0].asDict())


def test_trie_finds_the_nearest_entries():
    rng = np.random.default_rng(0)
    for high, width in ((2, 1), (3, 4), (3, 9), (1000, 3)):
        parts = np.unique(rng.integers(-high, high, size=(4000, width)), axis=0)
        entries = rng.integers(-high, high, size=(7, width))
        far = ((parts[:, None] - entries) ** 2).sum(axis=2)
        nearest, error = vector_codes.nearest_entries(parts, entries)
        assert (nearest == far.argmin(axis=1)).all() and (error == far.min(axis=1)).all()


def test_codes_of_few_or_no_vectors(spark):
    one = [(7, [0.5, -0.25], 1), (7, [0.5, -0.5], 1)]
    table = vector_table(spark, one)
    books = vector_codes.fit_codebooks(table, parts=2)
    assert books.shape == (2, 1, 1)
    decoded = vector_codes.encode_vectors(table, books).select(vector_codes.decode_vector(books, F.col("codes"))).collect()
    assert [r[0] for r in decoded] == [[0.5, -0.375]] * 2
    empty = table.where("vec_id < 0")
    assert vector_codes.encode_vectors(empty, vector_codes.fit_codebooks(empty)).count() == 0
    with pytest.raises(Exception, match="equal parts"):
        vector_codes.fit_codebooks(table, parts=3)


def plain_negatives(rows):
    ids = np.array([i for i, _, _ in rows])
    labels = np.array([label for _, _, label in rows])
    whole = np.floor(256 * np.array([v for _, v, _ in rows], dtype=np.float64)).astype(np.int64)
    out = set()
    for a in np.flatnonzero(ids % 10 == 0):
        score = whole @ whole[a]
        order = [b for b in np.lexsort((ids, -score)) if b != a]
        for p in [b for b in order if labels[b] == labels[a]][:5]:
            hard = [b for b in order if labels[b] != labels[a] and 50 * score[p] <= 100 * score[b] <= 95 * score[p]]
            out |= {(ids[a], ids[p], rank, ids[n], score[p], score[n]) for rank, n in enumerate(hard[:3], 1)}
    return out


@pytest.mark.parametrize("block", [1 << 15, 7])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    rows, unusable = some_vectors(240, size=40, spread=2.0)
    rows = [(i, v, i // 4 % 3) for i, v, _ in rows]  # close vectors with different labels
    table = vector_table(spark, rows + unusable + [(9006, rows[0][1], None)] + rows[:30])
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) > 50
    assert {tuple(r) for r in got} == plain_negatives(rows) and len(got) == len(set(got))
    assert hard_negatives.hard_negatives(table.where("vec_id < 0"), F.lit(True)).count() == 0


def test_segment_bounds_hold_and_spare_exact_scores():
    rng = np.random.default_rng(5)
    # Vectors whose segments differ in level, which means describe well.
    level = np.repeat(rng.integers(-200, 200, size=(400, 4)), 16, axis=1)
    vectors = (level + rng.integers(-9, 9, size=level.shape)).astype(float)
    scores = vectors @ vectors.T
    for length in (5, 16, 64, 100):
        summary = hard_negatives.segment_summary(vectors, length)
        lower, upper = hard_negatives.score_bounds(summary, summary)
        assert (lower <= scores).all() and (scores <= upper).all()
    summaries = [hard_negatives.segment_summary(vectors, length) for length in hard_negatives.SEGMENTS]
    best = np.sort(scores, axis=1)[:, -6].astype(np.int64)[None]
    ids = np.arange(400)
    block = hard_negatives.Anchors(ids, np.zeros(400, int), vectors, summaries, best, np.full((1, 400), 1 << 62))
    row, column, score = hard_negatives.candidates(block, best, True, ids, np.zeros(400, int), vectors, summaries)
    assert len(row) < 0.1 * scores.size
    assert (score == scores[row, column]).all()
    assert {*zip(*np.nonzero((scores >= best[0]) & (ids[:, None] != ids)))} <= {*zip(row, column)}


TEXTS = [
    None, "", " \n", "One two three", "one TWO\tthree", "three two one one", "a", "the quick brown fox jumps over the lazy dog " * 3,
    "word " * 70000, " ".join(f"w{i}" for i in range(3000)), " ".join(f"w{i}" for i in range(2, 3002)), *["copied text of many rows"] * 60,
]


def test_fingerprints_of_equal_and_close_texts(spark):
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "id long, text string, fingerprint string")
    prints = text_fingerprints.fingerprint_texts(table.drop("fingerprint")).select("id", text_fingerprints.as_hex(F.col("fingerprint")).alias("f"))
    got = {r.id: r.f for r in prints.collect()}
    assert len(got) == len(TEXTS) and all(len(f) == 32 for f in got.values())
    assert got[0] == got[1] == got[2] == "0" * 32
    assert got[3] == got[4] == got[5] != got[6]
    assert 0 < bin(int(got[9], 16) ^ int(got[10], 16)).count("1") < 10
    assert text_fingerprints.fingerprint_texts(table.where("id < 0")).count() == 0


@pytest.mark.parametrize("max_bits", [0, 1, 4, 7])
def test_block_tables_find_all_close_fingerprints(spark, tmp_path, max_bits):
    rng = np.random.default_rng(max_bits)
    seeds = [int.from_bytes(rng.bytes(16), "big") for _ in range(30)]
    near = [s ^ sum(1 << int(b) for b in rng.choice(128, size=rng.integers(0, 10), replace=False)) for s in seeds for _ in range(12)]
    prints = [*seeds, *near, *near[:50], *[near[0]] * 100, 0, 0, 1]

    def signed(x):
        return x - (1 << 64) if x >> 63 else x

    rows = [(i, (signed(p >> 64), signed(p & (1 << 64) - 1))) for i, p in enumerate(prints)]
    table = spark.createDataFrame(rows, "id long, fingerprint struct<high: long, low: long>")
    got = {r.id: r.near_documents for r in text_fingerprints.count_near(table, max_bits).collect()}
    assert got == {i: sum((p ^ q).bit_count() <= max_bits for q in prints) - 1 for i, p in enumerate(prints)}


def test_edited_texts_are_liker_than_other_texts(spark):
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 5000, size=200)) for _ in range(40)]
    rows = [(i, (i + 1) % 40, t, t[: len(t) // 2] + texts[(i + 1) % 40][: len(t) // 2]) for i, t in enumerate(texts)]
    got = edited_fingerprints(spark.createDataFrame(rows, "doc_id long, next_id long, text string, edited string")).collect()
    assert len(got) == 40
    assert all(r.near_edited > r.near_next and r.near_documents == 0 and r.n_chars == len(texts[r.doc_id]) for r in got)
