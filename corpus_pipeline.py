"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)``, works on all documents that the stage
before it kept, and returns documents with all their columns; the last stage
returns packed pieces. ``run`` writes every stage as Parquet and reads it back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import exact_copies, personal_data, quality_trees, simhash_groups, token_packing
from cartwheel.llm.common import corpus_table
from cartwheel.session import write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality trees reject; a null text counts as empty, and equal texts are judged alike."""
    model = quality_trees.fit_quality(docs, corpus_table(spark, root, "labels"))
    return docs.where(quality_trees.quality_score(model, F.col("text")) >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every group of equal texts; of repeated rows one stays, and null texts count as empty."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group; documents without words are one group."""
    return simhash_groups.drop_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew where something was replaced.

    A null text stays null, and a column ``n_chars`` need not exist.
    """
    masked = personal_data.mask_personal_data(personal_data.fit_personal_data(docs), F.col("text"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), masked.alias("masked"))
    changed = F.col("masked") != F.col("row.text")
    columns = {c: F.col("row")[c] for c in docs.columns} | {"text": F.col("masked")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.length("masked").cast("long")).otherwise(columns["n_chars"])
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of at most 2,048 tokens; a null or empty text is one end token."""
    return token_packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
