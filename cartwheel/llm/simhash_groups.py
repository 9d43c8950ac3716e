"""Near-duplicate groups by SimHash, found through the anchors of a covering code.

Every document gets a 64-bit fingerprint: each bit is the majority vote of that
bit over the hashes of the document's word shingles. Two fingerprints within
``MAX_BITS`` = 3 differing bits are linked, and linked documents form a group.

To find links without comparing all pairs, each 32-bit half of a fingerprint is
sent to anchors. The anchors of a half are the codewords of the Hamming (31, 26)
code times both values of the 32nd bit: every half lies within covering radius 1
of an anchor. Of two fingerprints with at most 3 differing bits, one half differs
in at most 1 bit. Sending each half to all 17 anchors within 1 + 1 bits hence
brings the two together at the anchor nearest to either of them. At an anchor,
fingerprints are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import KeyFilter, attach_to_members
from cartwheel.llm.components import connected_components
from cartwheel.session import write_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42


def simhash(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles after lower-casing A-Z; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= width:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    count = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8", count=count)
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, count, 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([simhash(t.as_py() or b"") for t in batch.column(1)], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def _near_codewords() -> np.ndarray:
    """Row s: the bits to flip in a 31-bit word with syndrome s to reach each codeword within 2 bits.

    The syndrome is the XOR of the positions (1 to 31) of the set bits. The first
    entry leads to the nearest codeword. Row 0 repeats its only entry.
    """
    masks = np.zeros((32, 16), dtype=np.uint64)
    for s in range(1, 32):
        pairs = [(1 << (a - 1)) | (1 << ((a ^ s) - 1)) for a in range(1, 32) if a < a ^ s]
        masks[s] = [1 << (s - 1), *pairs]
    return masks


_MASKS = _near_codewords()
_CHECKS = np.array([sum(1 << (p - 1) for p in range(1, 32) if p >> j & 1) for j in range(5)], dtype=np.uint64)
_LOW31, _BIT31 = np.uint64((1 << 31) - 1), np.uint64(1 << 31)


def anchors(fingerprints: np.ndarray) -> np.ndarray:
    """The 34 anchors of each 64-bit fingerprint, 17 per half, as an array of shape (n, 34)."""
    out = []
    for half in (0, 1):
        word = (fingerprints >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        body, top = word & _LOW31, word & _BIT31
        syndrome = np.zeros(len(word), dtype=np.int64)
        for j, check in enumerate(_CHECKS):
            syndrome |= (np.bitwise_count(body & check) & 1).astype(np.int64) << j
        codewords = body[:, None] ^ _MASKS[syndrome]
        flipped = (codewords[:, :1] | (top ^ _BIT31)[:, None])
        out.append(np.hstack([codewords | top[:, None], flipped]) | np.uint64(half << 32))
    return np.hstack(out)


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        nodes = batch.column(1).to_numpy(zero_copy_only=False)
        keys = anchors(prints.view(np.uint64))
        fresh = np.ones(keys.shape, dtype=bool)
        for start in (0, 17):  # a codeword itself has one anchor within 2 bits, listed 16 times
            fresh[:, start + 1:start + 16] = keys[:, start + 1:start + 16] != keys[:, start:start + 1]
        row, column = np.nonzero(fresh)
        for at in range(0, len(row), 1 << 17):
            r, c = row[at:at + (1 << 17)], column[at:at + (1 << 17)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[r, c].view(np.int64)), pa.array(prints[r]), pa.array(nodes[r])], ["anchor", "fingerprint", "node"]
            )


def _spread(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint at one anchor, the index of the first one in its linked group.

    Each fingerprint is compared only with those that no group has reached yet,
    so a dense group costs about one pass and never yields all its pairs.
    """
    group = np.arange(len(prints))
    left = np.ones(len(prints), dtype=bool)
    for seed in range(len(prints)):
        if not left[seed]:
            continue
        left[seed] = False
        reached = [seed]
        while reached:
            rest = np.flatnonzero(left)
            if not len(rest):
                break
            near = rest[np.bitwise_count(prints[rest] ^ prints[reached.pop()]) <= max_bits]
            group[near], left[near] = seed, False
            reached.extend(near.tolist())
    return group


def _links_at_anchors(keys: np.ndarray, prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between nodes at the same anchor; rows are sorted by anchor."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    left, right = [], []
    pair = starts[sizes == 2]
    near = np.bitwise_count(prints[pair] ^ prints[pair + 1]) <= max_bits
    left.append(nodes[pair[near]])
    right.append(nodes[pair[near] + 1])
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        group = _spread(prints[start:start + size], max_bits)
        member = np.flatnonzero(group != np.arange(size))
        left.append(nodes[start + member])
        right.append(nodes[start + group[member]])
    return np.concatenate(left), np.concatenate(right)


def _link_rows(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3

        def found(keys, prints, nodes):
            a, b = _links_at_anchors(keys, prints.view(np.uint64), nodes, max_bits)
            pairs = np.unique(np.column_stack([np.maximum(a, b), np.minimum(a, b)]), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["high", "low"])

        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = [np.concatenate(pair) for pair in zip(held, columns)]
            last = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0
            if last > 1 << 16:  # the last anchor may go on in the next batch
                yield found(*(c[:last] for c in held))
                held = [c[last:] for c in held]
        if len(held[0]):
            yield found(*held)

    return run


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bits: int = MAX_BITS
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest id that can be reached over links of at most
    ``max_bits`` (0 to 3) differing bits. A document without links is its own group.

    Null and empty texts have fingerprint zero and link like any other. Repeated
    rows are returned as often as they come. A row with a null id takes part in no
    links of its own but gets the group of an equal fingerprint; if there is none,
    its ``component_id`` is null. An empty table gives no rows, and other columns
    are ignored.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"anchors find links of 0 to {MAX_BITS} bits, not {max_bits}")
    members = write_table(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
        .mapInArrow(_fingerprints, "doc_id long, fingerprint long"),
        "simhash-fingerprints",
    )
    distinct = write_table(
        members.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("size")), "simhash-distinct"
    )
    links = (
        distinct.where("node is not null")
        .select("fingerprint", "node")
        .mapInArrow(_to_anchors, "anchor long, fingerprint long, node long")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_link_rows(max_bits), "high long, low long")
    )
    labels = connected_components(links)
    groups = write_table(
        distinct.join(labels, "node", "left").select(
            "fingerprint", "size", F.coalesce("component", "node").alias("component_id")
        ),
        "simhash-groups",
    )
    return attach_to_members(members, groups, ["fingerprint"], "size").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep, with all columns, the document with the smallest id of every near-duplicate group.

    Documents with a null id are kept: nothing names them as a copy.
    """
    dropped = write_table(
        simhash_groups(docs, id_col, text_col).where("doc_id != component_id").select(F.col("doc_id").alias("_dropped_id")).distinct(),
        "near-copies",
    )
    # Most documents are surely not dropped, and stay where they are.
    doubtful = KeyFilter(dropped).may_hold(F.col(id_col).cast("long"))
    return docs.where(~doubtful).unionByName(docs.where(doubtful).join(dropped, F.col(id_col) == F.col("_dropped_id"), "left_anti"))
