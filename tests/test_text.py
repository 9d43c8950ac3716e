"""The text pipeline against a plain-Python version on made-up articles with odd rows."""

import re
from collections import Counter

from cartwheel.functions.text import DEFAULT_STOP_WORDS, STRAY_TOKEN
from cartwheel.plans.wiki import prepare, wiki_lemmatize, wiki_rare_word_drop

# Invented articles: punctuation, digits, accents, contractions, tabs, the stray token, null and empty text.
ARTICLES = [
    (1, "Zorbas are ZORBAS, isn't it?\tThe zorba of 2,500 quids."),
    (2, "quids and zorbas â zorba\nzorbas Élan élan co-op"),
    (3, None),
    (4, ""),
    (5, "the of and in to is was it for with"),
    (6, "Quids! quids? zorba... 42 élans"),
    (6, "Quids! quids? zorba... 42 élans"),
]


def _python_prepare(rows, threshold):
    docs = {}
    for i, text in dict.fromkeys(rows):
        if text is None:
            docs[i] = None
            continue
        t = text.lower()
        t = re.sub(r"[^\w\s]", "", t)
        t = re.sub(r"\d", "", t)
        docs[i] = [w for w in t.split() if w not in DEFAULT_STOP_WORDS and w != STRAY_TOKEN]
    counts = Counter(w for toks in docs.values() if toks for w in toks)
    vocab = set(counts)
    lemma = {}
    for w in vocab:
        if len(w) >= 4 and w.endswith("s") and not w.endswith("ss"):
            stem = w[:-3] + "y" if w.endswith("ies") else w[:-1]
            if stem in vocab:
                lemma[w] = stem
    out = {}
    for i, toks in docs.items():
        if toks is None:
            out[i] = None
            continue
        kept = [lemma.get(w, w) for w in toks if counts[w] > threshold]
        out[i] = [w for w in kept if w != STRAY_TOKEN]
    return out


def test_prepare_matches_python(spark):
    df = spark.createDataFrame(ARTICLES, "id long, text string").dropDuplicates()
    for threshold in (0, 1, 2):
        got = {r["id"]: (r["tokens"], r["text"]) for r in prepare(df, threshold=threshold).collect()}
        expected = _python_prepare(ARTICLES, threshold)
        assert set(got) == set(expected)
        for i, toks in expected.items():
            assert got[i][0] == toks
            assert got[i][1] == (None if toks is None else " ".join(toks))


# Made up for the test: copies, two texts under one id, missing ids and texts, and texts that lose every word.
ODD_ARTICLES = [
    (1, "Zorbas are ZORBAS, isn't it?\tThe zorba of 2,500 quids."),
    (2, "quids and zorbas â zorba\nzorbas Élan"),
    (3, None),
    (4, ""),
    (5, "the of 42"),
    (6, "zorba quids"),
    (6, "zorba quids"),
    (7, "quids zorbas"),
    (7, "zorba zorba are"),
    (None, "zorbas quids"),
    (None, None),
    (8, "lonely"),
]


def _odd_root(spark, tmp_path) -> str:
    spark.createDataFrame(ODD_ARTICLES, "id long, text string").write.parquet(f"{tmp_path}/wiki_texts.parquet")
    return str(tmp_path)


def _words(articles) -> list:
    """(id, words) of every article; an article without words has an empty string, one without text has null."""
    return sorted(((r["id"], None if r["tokens"] is None else " ".join(r["tokens"])) for r in articles.collect()), key=str)


def test_lemmatize_reads_the_articles_once(spark, tmp_path):
    lemmatized = wiki_lemmatize(spark, _odd_root(spark, tmp_path), threshold=1)
    assert not [f for f in lemmatized.inputFiles() if "wiki_texts.parquet" in f]
    both = "quids quids zorba zorba zorba zorba zorba zorba are are"
    assert _words(lemmatized) == sorted(
        [(1, "zorba are zorba zorba quids"), (2, "quids zorba zorba zorba"), (3, None), (4, ""), (5, ""), (6, "zorba quids"),
         (7, both), (7, both), (8, ""), (None, ""), (None, None)], key=str)


def test_rare_words_are_dropped_without_shuffling_single_words(spark, tmp_path):
    root = _odd_root(spark, tmp_path)
    kept = wiki_rare_word_drop(spark, root, threshold=1)
    both = "quids zorba zorba zorbas are"
    assert _words(kept) == sorted(
        [(1, "zorbas are zorbas zorba quids"), (2, "quids zorbas zorba zorbas"), (3, None), (4, ""), (5, ""), (6, "zorba quids"),
         (7, both), (7, both), (8, ""), (None, ""), (None, None)], key=str)
    assert not [f for f in kept.inputFiles() if "wiki_texts.parquet" in f]
    assert "hashpartitioning(token" not in kept._jdf.queryExecution().executedPlan().toString()
    # No word is that frequent.
    assert {words for _, words in _words(wiki_rare_word_drop(spark, root, threshold=100))} == {"", None}
