"""Corpus jobs over the tables of one folder, each with production settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import (
    chat_format,
    exact_copies,
    hard_negatives,
    line_frequency,
    mixed_shards,
    page_text,
    personal_data,
    quality_trees,
    simhash_groups,
    text_fingerprints,
    token_packing,
    unigram_pieces,
    vector_codes,
)
from cartwheel.llm.common import attach_to_members, corpus_table
from cartwheel.session import write_table

SHARDS = 24


def held_out(doc_id) -> F.Column:
    """True for the third of all documents whose labels are kept for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict of every document; held-out labels are never learned."""
    docs = corpus_table(spark, root, "documents")
    labels = corpus_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    model = quality_trees.fit_quality(docs, labels)
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_trees.quality_score(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def template_line_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word counts, the verdict of the quality rules and, where lines are template text, the text without them."""
    docs = corpus_table(spark, root, "documents")
    judged = write_table(line_frequency.judge_lines(docs), "judged-documents")
    return line_frequency.with_cleaned_text(judged, docs).drop("text_key")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what reads back from the formatted text."""
    formatted = chat_format.format_chats(turns)
    turns_text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: chat_format.unescape(s["text"]))
    return formatted.select(
        "conv_id", "formatted", chat_format.parse(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("loss")
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns_text, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal every document to one of 24 shards with equal row counts and the same mixture of sources."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = corpus_table(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return mixed_shards.mixed_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups.simhash_groups(corpus_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2,048 tokens; one row per piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_packing.pack_documents(corpus_table(spark, root, "documents"), tokenizer)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the document that stays for its text."""
    return exact_copies.exact_copies(corpus_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document, and the pattern spans alone as a digest."""
    docs = corpus_table(spark, root, "documents")
    field = personal_data.fit_personal_data(docs)
    found = docs.select("doc_id", personal_data.personal_data(field, F.col("text")).alias("spans"))

    def listed(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["base"])
    counts = [F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = corpus_table(spark, root, "pages")
    return pages.select("page_id", "url", page_text.page_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Unigram subword ids of every document, and the digest of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return unigram_pieces.encode_pieces(corpus_table(spark, root, "documents"), model, decoded_col="decoded").select(
        "doc_id", "pieces", F.size("pieces").cast("long").alias("n_pieces"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Code of every embedding as hex digits, its error, and the error of all embeddings with its label."""
    vectors = corpus_table(spark, root, "embeddings")
    codebooks = vector_codes.fit_codebooks(vectors)
    coded = write_table(
        vector_codes.encode_vectors(vectors, codebooks)
        .withColumn("code", F.array_join(F.transform("codes", lambda i: F.lpad(F.lower(F.hex(i)), 2, "0")), ""))
        .select("vec_id", "code", "error", F.coalesce(F.col("label").cast("string"), F.lit("")).alias("label_key")),
        "vector-codes",
    )
    by_label = coded.groupBy("label_key").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("vectors"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return attach_to_members(coded, by_label, ["label_key"], "vectors").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def anchor_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth embedding, searched among all embeddings."""
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint of every document beside those of its edited text and of another document.

    ``docs`` has ``doc_id``, ``text``, ``edited`` and ``next_id``, the other document.
    """
    version = F.struct(F.col("text"), F.lit(False).alias("is_edited"))
    edited = F.struct(F.col("edited").alias("text"), F.lit(True).alias("is_edited"))
    versions = docs.select(*(c for c in docs.columns if c not in ("text", "edited")), F.inline(F.array(version, edited)))
    described = versions.withColumn("chars", F.length("text").cast("long")).withColumn("sha256", F.when(F.col("is_edited"), F.sha2("text", 256)))
    prints = write_table(text_fingerprints.fingerprint_texts(described), "version-fingerprints")
    originals = prints.where("NOT is_edited")
    counted = text_fingerprints.count_near(originals.select("doc_id", "next_id", F.col("chars").alias("n_chars"), "fingerprint"))
    changed = prints.where("is_edited").select("doc_id", F.col("sha256").alias("edited_sha256"), F.col("fingerprint").alias("edited"))
    following = originals.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next"))
    fingerprint = F.col("fingerprint")
    return counted.join(changed, "doc_id").join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", text_fingerprints.as_hex(fingerprint).alias("fingerprint"),
        text_fingerprints.as_hex(F.col("edited")).alias("edited_fingerprint"),
        text_fingerprints.likeness(fingerprint, F.col("edited")).alias("near_edited"),
        text_fingerprints.likeness(fingerprint, F.col("next")).alias("near_next"), "near_documents",
    )
