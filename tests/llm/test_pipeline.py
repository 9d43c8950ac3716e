"""Every stage of the corpus pipeline on small tables made up here, odd rows included."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

COLUMNS = "doc_id long, text string, lang string, key string, row string, masked string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels for texts of which the good ones are long and the poor ones repeat one mark."""
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("ra", "to", "mi", "ken", "sol") for b in ("ver", "lin", "da", "port", "ges")]
    good = [" ".join(rng.choice(words) for _ in range(120)) + "." for _ in range(60)]
    poor = ["# " * rng.randint(5, 60) for _ in range(40)]
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(i, t, None, "k", "r", "m") for i, t in enumerate(good + poor)]
    # Made-up contact data: a near copy, an exact copy, a repeated row, null and empty texts.
    rows += [
        (200, good[0], "x", "k", "r", "m"), rows[5], (201, good[1].upper(), "x", "k", "r", "m"), (202, None, "x", "k", None, "m"), (203, "", None, "k", "r", "m"),
        (204, good[2][:300] + " write to made.up@example.org or call +1 555 010 0123 today " + good[3][:300], "x", "k", "r", "m"),
    ]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(100)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_quality_keeps_good_documents(spark, folder, docs):
    kept = corpus_pipeline.keep_good_documents(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert set(range(60)) <= ids and not ids & {*range(60, 100), 202, 203}


def test_one_of_equal_texts_stays(spark, folder, docs):
    kept = corpus_pipeline.drop_copies(spark, docs, folder)
    assert kept.columns == docs.columns
    texts = {}
    for r in docs.collect():
        text = " ".join((r.text or "").split()) + " " * (r.text or "").endswith(" ")
        texts[text] = min(r.doc_id, texts.get(text, r.doc_id))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(texts.values())
    assert kept.where("doc_id = 202").first().text is None


def test_one_of_near_copies_stays(spark, folder, docs):
    kept = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {*range(60), 202, 204} <= ids and not {200, 201, 203} & ids


def test_personal_data_is_masked(spark, folder, docs):
    masked = corpus_pipeline.mask_personal_data(spark, docs, folder)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    text = masked.where("doc_id = 204").first().text
    assert "[EMAIL]" in text and "[PHONE]" in text and "example.org" not in text and "0123" not in text
    before, after = ({(r.doc_id, r.text) for r in t.where("doc_id != 204").collect()} for t in (docs, masked))
    assert before == after


def test_stages_take_an_empty_table(spark, folder, docs):
    empty = docs.where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0


def test_all_stages_together(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == {*range(60), 204}
    filled = {}
    for p in pieces:
        filled[p.sequence_id] = filled.get(p.sequence_id, 0) + p.length
    assert max(filled.values()) <= 2048
