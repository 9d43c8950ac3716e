"""Quality rules: word counts per document and lines that a whole host repeats.

A line that many different texts of one host contain is a menu, a notice or some
other template text. Such lines are counted over all documents, taken out of each
document, and a document that loses nearly all of its words is rejected as depleted.

Everything is built from DataFrame expressions. Lines travel as 64-bit hashes
with their word counts, never as text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import SPACES, attach_to_members, likely_among
from cartwheel.session import write_table

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
# A line in more than this share of a host's different texts is template text,
MAX_SHARE_OF_HOST = 0.1
# unless so few texts have it that they prove nothing.
MIN_TEXTS = 20
# A document is depleted when more than this share of its words is template text.
MAX_TEMPLATE_SHARE = 0.8

SPACE_RUN = r"[ \t\n\x0B\f\r]+"
SYMBOL = r"[#*$%&|<>]"


def words_of(text: Column) -> Column:
    """The words of a text: what runs of white space separate."""
    return F.array_remove(F.split(text, SPACE_RUN), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where ``body`` uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _beside_equal(ordered: Column, same: Callable[[Column, Column], Column]) -> Column:
    """The elements of a sorted array that are ``same`` as the one before or after."""
    return F.filter(
        ordered,
        lambda x, i: F.coalesce(same(x, F.get(ordered, i + 1)), F.lit(False)) | F.coalesce(same(x, F.get(ordered, i - 1)), F.lit(False)),
    )


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds at least twice.

    Windows are compared by 64-bit hash. First the place of each window replaces
    the low bits of its hash, so that sorting plain numbers puts equal windows side
    by side. The few neighbours that agree in the high bits are then compared by
    their whole hashes. Taken in text order, each repeated window adds the words
    that the one before did not cover.
    """

    def window(w: Column, i: Column) -> Column:
        return F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))

    def places(w: Column, low: Column) -> Column:
        marked = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda _, i: window(w, i).bitwiseAND(-1 - low).bitwiseOR(i))
        likely = bind(F.sort_array(marked), lambda m: _beside_equal(m, lambda a, b: a.bitwiseXOR(b).between(F.lit(0), low)))
        whole = F.transform(
            F.transform(likely, lambda m: m.bitwiseAND(low).cast("int")), lambda i: F.struct(window(w, i).alias("h"), i.alias("i"))
        )
        repeated = bind(F.sort_array(whole), lambda o: _beside_equal(o, lambda a, b: a["h"] == b["h"]))
        return F.sort_array(F.transform(repeated, lambda x: x["i"]))

    def low_bits(w: Column) -> Column:
        return F.pow(F.lit(2), F.length(F.bin(F.size(w)))).cast("long") - 1

    return F.aggregate(
        bind(words, lambda w: bind(low_bits(w), lambda low: places(w, low))),
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda s, p: F.struct((s["n"] + F.least(p - s["last"], F.lit(3))).alias("n"), p.alias("last")),
        lambda s: s["n"].cast("long"),
    )


def line_keys(text: Column, host: Column) -> Column:
    """Number, hash, length and word count of every line that has a word.

    The hash covers the host and the line, trimmed and in lower case, so equal
    keys mean the same line on the same host.
    """
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(F.btrim(line, F.lit(SPACES)).alias("line"), i.alias("i")))
    return F.transform(
        F.filter(lines, lambda x: x["line"] != ""),
        lambda x: F.struct(
            x["i"].alias("line"), F.xxhash64(host, F.lower(x["line"])).alias("key"), F.length(x["line"]).alias("chars"),
            F.size(F.split(x["line"], SPACE_RUN)).alias("words"),
        ),
    )


def drop_lines(text: Column, numbers: Column) -> Column:
    """The text without the lines numbered in ``numbers`` (from 0)."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(numbers, i)), "\n")


def judge_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
    min_words: int = MIN_WORDS, max_repeated_share: float = MAX_REPEATED_SHARE,
    max_share_of_host: float = MAX_SHARE_OF_HOST, min_texts: int = MIN_TEXTS, max_template_share: float = MAX_TEMPLATE_SHARE,
) -> DataFrame:
    """Word statistics, template lines and a verdict for every document.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too few
    words, or too many in repeated three-word windows), ``kept``, ``template_chars``,
    ``template_lines`` (numbers for ``drop_lines``) and ``text_key`` (hash of the text).

    Copies of one text count once per host, so a page is not template text merely
    because it was copied. A null text has no words and fails. A null host is a
    host of its own. Repeated rows are judged alike; an empty table gives no rows;
    other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counted = bind(
        words_of(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    judged = write_table(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("doc_id"),
            counted.alias("counted"),
            F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.xxhash64(text).alias("text_key"),
            F.xxhash64(F.col(host_col)).alias("host"),
            line_keys(text, F.col(host_col)).alias("lines"),
        ),
        "judged-lines",
    )
    found = judged.select("row", "text_key", "host", F.inline("lines"))
    texts_of_host = judged.groupBy("host").agg(F.count_distinct("text_key").alias("host_texts"))
    frequent = write_table(
        found.groupBy("key").agg(F.max("host").alias("host"), F.count_distinct("text_key").alias("texts"), F.count(F.lit(1)).alias("uses"))
        .where(F.col("texts") > min_texts)
        .join(texts_of_host, "host")
        .where(F.col("texts") > F.col("host_texts") * F.lit(max_share_of_host))
        .select("key", "uses"),
        "template-lines",
    )
    template = (
        attach_to_members(found.drop("text_key", "host"), frequent, ["key"], "uses")
        .groupBy("row")
        .agg(F.sum("chars").alias("template_chars"), F.sum("words").alias("template_words"), F.sort_array(F.collect_list("line")).alias("template_lines"))
    )
    words, repeated = F.col("counted.n_words"), F.col("counted.n_repeat_words")
    return (
        judged.join(template, "row", "left")
        .withColumn("base_failed", (words < min_words) | (repeated > words * F.lit(max_repeated_share)))
        .withColumn("template_chars", F.coalesce("template_chars", F.lit(0).cast("long")))
        .withColumn("template_words", F.coalesce("template_words", F.lit(0).cast("long")))
        .select(
            "doc_id", words.alias("n_words"), F.col("counted.word_chars").alias("word_chars"), "n_symbols", "n_dup_lines", repeated.alias("n_repeat_words"),
            "base_failed",
            (~F.col("base_failed") & (F.col("template_words") <= words * F.lit(max_template_share))).alias("kept"),
            "template_chars", F.coalesce("template_lines", F.array().cast("array<int>")).alias("template_lines"), "text_key",
        )
    )


def with_cleaned_text(judged: DataFrame, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``judged`` with ``cleaned``: the text without its template lines, or null where nothing is taken out.

    ``judged`` comes from ``judge_lines`` over ``docs`` and should be a written table.
    Only texts with template lines are read into the result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.struct("doc_id", "text_key")
    # Written first, as it is read twice: to pick the texts that may have changed, and to join them.
    changed = write_table(
        judged.where(F.size("template_lines") > 0).select(key.alias("_key"), "template_lines").dropDuplicates(["_key"]), "changed-documents"
    )
    keyed = docs.select(F.struct(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_key")).alias("_key"), text.alias("_text"))
    cleaned = (
        likely_among(keyed, "_key", changed.select("_key"))
        .join(changed, "_key")
        .dropDuplicates(["_key"])
        .select("_key", drop_lines(F.col("_text"), F.col("template_lines")).alias("cleaned"))
    )
    return judged.withColumn("_key", key).join(cleaned, "_key", "left").drop("_key")
