"""Exact de-duplication with composable polynomial fingerprints.

A text is read as bytes after every run of white space has become one space.
Chunks of those bytes are hashed on their own, all by one matrix product, and
the chunk hashes combine into the hash of the whole text by shifting the left
part by the length of the right part. A very long text therefore never needs
more than one chunk of working memory, and the parts can be hashed anywhere.

Texts with equal fingerprints are then compared chunk by chunk: per fingerprint
and chunk number the smallest and the largest chunk must be the same bytes.
Both are plain aggregates, combined before the shuffle, so a group of any size
is compared without gathering it. Should different texts ever share a
fingerprint, their group is split by SHA-256.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import KeyFilter, attach_to_members
from cartwheel.session import write_table

# Moduli below 2^31 keep a chunk's sum of byte * power below 2^53, exact in float64.
MODULI = (2147483647, 2147483629)
BASES = (1315423911, 911382323)
CHUNK = 1 << 14


def _powers() -> np.ndarray:
    """Column m holds base^(CHUNK-1-i) modulo MODULI[m] for byte i of a full chunk."""
    out = np.empty((CHUNK, len(MODULI)))
    for m, (base, modulus) in enumerate(zip(BASES, MODULI)):
        power = 1
        for i in range(CHUNK - 1, -1, -1):
            out[i, m] = power
            power = power * base % modulus
    return out


_POWERS: np.ndarray | None = None


def hash_chunk(chunk: bytes) -> tuple[int, int, int]:
    """Fingerprint of at most ``CHUNK`` bytes: one hash per modulus, and the length."""
    global _POWERS
    if _POWERS is None:
        _POWERS = _powers()
    if not chunk:
        return 0, 0, 0
    sums = np.frombuffer(chunk, dtype=np.uint8).astype(np.float64) @ _POWERS[CHUNK - len(chunk):]
    return int(sums[0]) % MODULI[0], int(sums[1]) % MODULI[1], len(chunk)


def combine(left: tuple[int, int, int], right: tuple[int, int, int]) -> tuple[int, int, int]:
    """Fingerprint of the concatenation of two parts."""
    n = right[2]
    return (
        (left[0] * pow(BASES[0], n, MODULI[0]) + right[0]) % MODULI[0],
        (left[1] * pow(BASES[1], n, MODULI[1]) + right[1]) % MODULI[1],
        left[2] + n,
    )


def fingerprint(data: bytes) -> tuple[int, int, int]:
    """Fingerprint of a text of any length, combined from its chunks."""
    total = (0, 0, 0)
    for at in range(0, len(data), CHUNK):
        total = combine(total, hash_chunk(data[at:at + CHUNK]))
    return total


def collapse_spaces(text: bytes) -> bytes:
    """Replace every run of white space by one space."""
    body = b" ".join(text.split())
    if not text:
        return b""
    if not body:
        return b" "
    return (b" " if text[:1].isspace() else b"") + body + (b" " if text[-1:].isspace() else b"")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints, lengths, hashes = [], [], []
        for text in batch.column(1):
            data = collapse_spaces(text.as_py() or b"")
            a, b, n = fingerprint(data)
            prints.append(a << 31 | b)
            lengths.append(n)
            hashes.append(hashlib.sha256(data).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(prints, pa.int64()), pa.array(lengths, pa.int64()), pa.array(hashes, pa.string())],
            ["doc_id", "fingerprint", "length", "text_sha256"],
        )


def _chunks(suspects: KeyFilter):
    """The chunks of every text that may share its fingerprint; the others are not even hashed."""
    names = ["fingerprint", "length", "chunk", "content"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for text in batch.column(1).filter(pa.array(suspects.holds(batch.column(0).to_numpy()))):
                data = collapse_spaces(text.as_py() or b"")
                a, b, n = fingerprint(data)
                for at in range(0, max(n, 1), CHUNK):
                    rows.append((a << 31 | b, n, at // CHUNK, data[at:at + CHUNK]))
                    held += CHUNK if n > CHUNK else n
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    return run


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the document that stays for its text.

    Returns ``doc_id``, ``keep_id`` (smallest id with an equal text), ``group_size``
    (documents with that text), ``kept`` and ``text_sha256`` of the collapsed text.

    A null text counts as empty. Rows that repeat both id and text are one
    document and give one row. A null id sorts after every other id, so such a
    row stays only where its text has no other id. An empty table gives no rows.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    digests = write_table(
        texts.mapInArrow(_digests, "doc_id long, fingerprint long, length long, text_sha256 string"), "copy-digests"
    )
    key = ["fingerprint", "length"]
    shared = digests.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    suspects = attach_to_members(digests.select("doc_id", *key), shared, key, "n").select(
        F.col("doc_id").alias("suspect")
    ).distinct()
    # Texts that pass without a copy do no harm: their chunks meet no others.
    compared = (
        texts.select(KeyFilter.place(F.col("doc_id")).alias("place"), "text")
        .mapInArrow(_chunks(KeyFilter(suspects)), "fingerprint long, length long, chunk long, content binary")
        .groupBy(*key, "chunk")
        .agg(F.min("content").alias("low"), F.max("content").alias("high"))
    )
    # Different texts behind one fingerprint: none are expected, any number is handled.
    collisions = compared.where("low != high").select(*key, F.lit(True).alias("collides")).distinct()
    members = write_table(
        digests.groupBy(*key, "doc_id", "text_sha256")
        .count()
        .join(collisions, key, "left")
        .select(*key, F.when(F.col("collides"), F.col("text_sha256")).otherwise(F.lit("")).alias("variant"), "doc_id", "text_sha256"),
        "copy-members",
    )
    key = [*key, "variant"]
    groups = write_table(
        members.groupBy(*key).agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "copy-groups"
    )
    return attach_to_members(members, groups, key, "group_size").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep, with all columns, the document with the smallest id of every group of equal texts.

    Nulls, empty texts and repeated rows are treated as in ``exact_copies``.
    """
    copies = write_table(exact_copies(docs, id_col, text_col), "exact-copies")
    ids = docs.select(F.col(id_col).cast("long").alias("doc_id"))
    repeated = ids.groupBy("doc_id").count().where("count > 1").select("doc_id")
    # Only rows that are dropped, or share their id with another, have to meet the verdicts.
    doubtful = KeyFilter(copies.where("NOT kept").select("doc_id").unionByName(repeated)).may_hold(F.col(id_col).cast("long"))
    content = F.sha2(F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[ \t\n\x0B\f\r]+", " "), 256)
    verdicts = copies.where("kept").select(F.struct("doc_id", "text_sha256").alias("key"))
    rows = docs.where(doubtful).select(F.struct(F.col(id_col).cast("long").alias("doc_id"), content.alias("text_sha256")).alias("key"), F.struct(*docs.columns).alias("row"))
    judged = rows.join(verdicts, rows["key"].eqNullSafe(verdicts["key"]), "left_semi").dropDuplicates(["key"])
    return docs.where(~doubtful).unionByName(judged.select("row.*"))
