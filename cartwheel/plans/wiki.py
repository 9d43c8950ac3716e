"""Article text preparation and term statistics.

Steps run in a fixed order: clean, tokenize and drop stop words and the stray
token, drop corpus-rare words, lemmatise, drop the stray token again. Corpus
counts are one ``explode`` plus a partially aggregated ``groupBy``; per-article
filtering against the corpus vocabulary is a join on the exploded tokens
followed by an ordered regroup, so nothing depends on a driver-side word list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.text import DEFAULT_STOP_WORDS, STRAY_TOKEN, clean_text, drop_tokens, tokenize
from cartwheel.operators.ranking import ranked_slice
from cartwheel.session import reliable_checkpoint, write_table
from cartwheel.sources.tables import read_table


def distinct_articles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "wiki_texts").dropDuplicates()


def cleaned(articles: DataFrame) -> DataFrame:
    return articles.select("id", clean_text(F.col("text")).alias("text"))


def wiki_text_clean(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(distinct_articles(spark, root))


def tokens_of(clean: DataFrame, stop_words=DEFAULT_STOP_WORDS) -> DataFrame:
    return clean.select("id", drop_tokens(tokenize(F.col("text")), [*stop_words, STRAY_TOKEN]).alias("tokens"))


def wiki_tokens(spark: SparkSession, root: str) -> DataFrame:
    return tokens_of(wiki_text_clean(spark, root))


def _exploded(docs: DataFrame) -> DataFrame:
    return docs.select("id", F.posexplode("tokens").alias("pos", "token"))


def _regroup(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rebuild each article's token array from (id, pos, token) rows, in position order.

    Articles without kept tokens get an empty array; null token arrays stay null.
    """
    rebuilt = kept.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("_pt"))
    return (
        docs.select("id", F.col("tokens").isNull().alias("_null"))
        .join(rebuilt, "id", "left")
        .select(
            "id",
            F.when(F.col("_null"), F.lit(None)).otherwise(
                F.coalesce(F.transform("_pt", lambda s: s["token"]), F.array().cast("array<string>"))
            ).alias("tokens"),
        )
    )


def term_counts(docs: DataFrame) -> DataFrame:
    return docs.select(F.explode("tokens").alias("term")).where(F.col("term") != "").groupBy("term").agg(
        F.count(F.lit(1)).alias("count")
    )


def drop_rare(docs: DataFrame, threshold: int = 1000) -> DataFrame:
    """Keep only tokens whose corpus count is above ``threshold``, in their original order.

    ``docs`` is read more than once and should be materialized.
    """
    # Written first, so that its true size is known: below Spark's broadcast threshold, the tokens need no shuffle to meet it.
    frequent = write_table(
        term_counts(docs).where(F.col("count") > threshold).select(F.col("term").alias("token")), "frequent-words"
    )
    kept = _exploded(docs).join(frequent, "token", "left_semi")
    return _regroup(docs, kept)


def wiki_rare_word_drop(spark: SparkSession, root: str, threshold: int = 1000) -> DataFrame:
    return drop_rare(reliable_checkpoint(wiki_tokens(spark, root)), threshold)


def plural_lemmas(docs: DataFrame, min_length: int = 4) -> DataFrame:
    """A (form, lemma) table from the corpus vocabulary: regular plurals to their singular.

    A word ending in ``s`` (not ``ss``) maps to the word without it when that
    singular also occurs in the corpus; a word ending in ``ies`` maps to ``y``.
    """
    vocab = docs.select(F.explode("tokens").alias("w")).distinct()
    forms = vocab.where((F.length("w") >= min_length) & F.col("w").endswith("s") & ~F.col("w").endswith("ss"))
    stem = F.when(F.col("w").endswith("ies"), F.concat(F.expr("substring(w, 1, length(w) - 3)"), F.lit("y"))).otherwise(
        F.expr("substring(w, 1, length(w) - 1)")
    )
    cand = forms.select(F.col("w").alias("form"), stem.alias("lemma"))
    return cand.join(vocab.withColumnRenamed("w", "lemma"), "lemma", "left_semi").select("form", "lemma")


def lemmatize(docs: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Replace tokens equal to a form by its lemma (exact match); order and repeats stay."""
    ex = _exploded(docs).join(lemmas.withColumnRenamed("form", "token"), "token", "left")
    kept = ex.select("id", "pos", F.coalesce(F.col("lemma"), F.col("token")).alias("token"))
    return _regroup(docs, kept)


def wiki_lemmatize(spark: SparkSession, root: str, threshold: int = 1000) -> DataFrame:
    # Materialized once: the counts, the lemmas and both regroups read the tokens.
    tokens = reliable_checkpoint(wiki_tokens(spark, root))
    return lemmatize(drop_rare(tokens, threshold), plural_lemmas(tokens))


def prepare(articles: DataFrame, stop_words=DEFAULT_STOP_WORDS, threshold: int = 1000, lemmas: DataFrame | None = None) -> DataFrame:
    """Clean, drop stop words, drop rare words, lemmatise and drop the stray token, with ``text`` re-joined.

    Rare-word removal, lemmatising and the final stray-token drop share one
    explode and one ordered regroup of the tokens.
    """
    tokens = tokens_of(cleaned(articles), stop_words)
    # Materialized once: counts, lemmas and the regroup read the tokens.
    tokens = reliable_checkpoint(tokens)
    table = lemmas if lemmas is not None else plural_lemmas(tokens)
    frequent = term_counts(tokens).where(F.col("count") > threshold).select(F.col("term").alias("token"))
    vocabulary = (
        frequent.join(table.withColumnRenamed("form", "token"), "token", "left")
        .select("token", F.coalesce("lemma", "token").alias("kept"))
        .where(F.col("kept") != F.lit(STRAY_TOKEN))
    )
    kept = _exploded(tokens).join(vocabulary, "token").select("id", "pos", F.col("kept").alias("token"))
    return _regroup(tokens, kept).withColumn("text", F.array_join("tokens", " "))


def wiki_text_prep(spark: SparkSession, root: str) -> DataFrame:
    """Prepare every article and write the prepared table."""
    return write_table(prepare(distinct_articles(spark, root)), "wiki_text_prep")


def wiki_term_frequency(spark: SparkSession, root: str) -> DataFrame:
    return term_counts(prepare(distinct_articles(spark, root)))


def term_weights(counts: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` terms by count (ties by term), weighted by the highest count."""
    best = counts.orderBy(F.desc("count"), F.asc("term")).limit(top)
    w = Window.orderBy(F.desc("count"), F.asc("term"))
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "term", "count",
        (F.col("count") / F.max("count").over(Window.partitionBy())).alias("weight"),
    )


def wiki_term_weights(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    return term_weights(term_counts(prepare(distinct_articles(spark, root))), top)


_WS = "[\\t\\n\\x0B\\f\\r\\x1c-\\x1f\\x85\\p{Z}]"
_CLEAN_SQL = f"""
WITH a AS (SELECT DISTINCT id, text FROM wiki_texts),
c AS (SELECT id, regexp_replace(regexp_replace(lower(text), '[^\\p{{L}}\\p{{Nd}}_\\t\\n\\x0B\\f\\r\\x1c-\\x1f\\x85\\p{{Z}}]', '', 'g'), '\\p{{Nd}}', '', 'g') AS text FROM a),
t AS (SELECT id, list_filter(regexp_split_to_array(text, '{_WS}+'),
                             lambda w: w <> '' AND NOT list_contains(['the', 'of', 'and', 'in', 'to', 'is', 'was', 'it', 'for', 'with', 'â'], w)) AS tokens
      FROM c)
"""
WIKI_TEXT_CLEAN_SQL = _CLEAN_SQL + "SELECT * FROM c"
WIKI_TOKENS_SQL = _CLEAN_SQL + "SELECT * FROM t"
_RARE_SQL = _CLEAN_SQL + """,
cnt AS (SELECT w, count(*) AS n FROM (SELECT unnest(tokens) AS w FROM t) GROUP BY 1),
ex AS (SELECT id, unnest(tokens) AS w, generate_subscripts(tokens, 1) AS pos FROM t),
kept AS (SELECT id, list(w ORDER BY pos) AS toks FROM ex JOIN cnt USING (w) WHERE n > 1000 GROUP BY id),
r AS (SELECT t.id, CASE WHEN t.tokens IS NULL THEN NULL ELSE coalesce(kept.toks, []::VARCHAR[]) END AS tokens
      FROM t LEFT JOIN kept USING (id))
"""
WIKI_RARE_WORD_DROP_SQL = _RARE_SQL + "SELECT * FROM r"


def article_keywords(docs: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` words of each article by their count times the log of how few articles hold them."""
    counts = reliable_checkpoint(
        docs.select("id", F.explode("tokens").alias("word")).groupBy("id", "word").agg(F.count(F.lit(1)).alias("count"))
    )
    articles = counts.select(F.count_distinct("id")).first()[0]
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("articles"))
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("count") * F.log(F.lit(float(articles)) / F.col("articles")), 6))
    return ranked_slice(scored, ["id"], [F.desc("score"), "word"], 0, top).select("id", "rank", "word", "count", "articles", "score")


def wiki_article_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Words that set each article apart from the others, for tagging and search."""
    return article_keywords(wiki_tokens(spark, root))


WIKI_ARTICLE_KEYWORDS_SQL = _CLEAN_SQL + """,
words AS (SELECT id, w AS word, count(*) AS count FROM (SELECT id, unnest(tokens) AS w FROM t) GROUP BY 1, 2),
s AS (SELECT *, count(*) OVER (PARTITION BY word) AS articles FROM words),
k AS (SELECT *, round(count * ln((SELECT count(DISTINCT id) FROM words) / articles), 6) AS score FROM s)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY score DESC, word) AS INTEGER) AS rank, word, count, articles, score
FROM k QUALIFY rank <= 10"""
