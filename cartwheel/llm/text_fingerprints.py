"""Fingerprints that tell how alike two texts are, and a search for all close ones.

Every distinct word of a text votes on each of 128 bits: for the bits that its hash
sets and against all others, with its length as weight, as long words say more about a
text than short ones. A bit is set where the votes for it prevail. The share of equal
bits of two fingerprints then measures how much of their wording the texts share.

To find all fingerprints within some differing bits, these are cut into more blocks
than bits may differ, so two blocks at least agree. One table per pair of blocks holds
all fingerprints keyed by these two, and only fingerprints under one key are compared.

Everything is built from DataFrame expressions. Two votes share one 64-bit sum, and the
bits are counted in four rows per word, so that each aggregate stays small and fast.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import attach_to_members
from cartwheel.session import write_table

MAX_BITS = 4
SPACE_RUN = r"[ \t\n\x0B\f\r]+"
BITS = 128
_TWO_BITS = (1 << 32) + 1
_QUARTERS = (("_low", 0), ("_low", 16), ("_high", 0), ("_high", 16))


def fingerprint_texts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """``texts`` with ``fingerprint``, a struct of two longs, in place of the text.

    Null and empty texts, and texts of white space alone, have fingerprint zero. Words
    are compared in lower case, and how often or in which order they come does not
    count. Repeated rows are returned as often as they come. No shuffle is needed where
    ``texts`` are already partitioned by one of their other columns.
    """
    others = [c for c in texts.columns if c not in (text_col, "fingerprint")]
    words = F.array_distinct(F.array_remove(F.split(F.lower(text_col), SPACE_RUN), ""))
    numbered = texts.withColumn("_row", F.monotonically_increasing_id())  # before the words, which share their text's number
    exploded = numbered.select(*others, "_row", F.explode_outer(words).alias("_word"))
    hashed = exploded.select(
        *others, "_row", F.coalesce(F.length("_word"), F.lit(0)).cast("long").alias("_weight"),
        F.xxhash64("_word").alias("_low"), F.xxhash64("_word", F.lit(1)).alias("_high"),
    )
    # Each quarter row holds, from bit 0 and from bit 32 on, 16 bits of the hash.
    quarters = F.array(
        *(F.struct(F.lit(i).alias("_quarter"), F.shiftrightunsigned(word, shift).alias("_bits")) for i, (word, shift) in enumerate(_QUARTERS))
    )
    votes = hashed.select(*others, "_row", "_weight", F.inline(quarters)).groupBy(*others, "_row", "_quarter").agg(
        F.sum("_weight").alias("_all"),
        *(F.sum(F.shiftrightunsigned("_bits", i).bitwiseAND(F.lit(_TWO_BITS)) * F.col("_weight")).alias(f"_votes{i}") for i in range(16)),
    )

    def prevail(votes_for: Column, place: int) -> Column:
        return F.shiftleft((votes_for * 2 > F.col("_all")).cast("long"), place)

    prevailing = [
        prevail(half, place)
        for both, i in ((F.col(f"_votes{i}"), i) for i in range(16))
        for half, place in ((both.bitwiseAND(F.lit((1 << 32) - 1)), i), (F.shiftrightunsigned(both, 32), i + 32))
    ]
    bits = F.aggregate(F.array(*prevailing), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))
    found = votes.select(*others, "_row", "_quarter", bits.alias("_bits"))
    words_of_print = [
        F.bit_or(reduce(lambda a, b: a.bitwiseOR(b), (
            F.when(F.col("_quarter") == i, F.shiftleft("_bits", shift)).otherwise(F.lit(0).cast("long"))
            for i, (word, shift) in enumerate(_QUARTERS) if word == name
        ))).alias(name.strip("_"))
        for name in ("_high", "_low")
    ]
    return found.groupBy(*others, "_row").agg(*words_of_print).select(*others, F.struct("high", "low").alias("fingerprint"))


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as 32 lower-case hex digits."""
    return F.lower(F.concat(*(F.lpad(F.hex(fingerprint[word]), 16, "0") for word in ("high", "low"))))


def differing_bits(one: Column, other: Column) -> Column:
    """How many bits of two fingerprints differ."""
    return F.bit_count(one["high"].bitwiseXOR(other["high"])) + F.bit_count(one["low"].bitwiseXOR(other["low"]))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal bits of two fingerprints: 1 for equal ones, about 0.5 for texts without common words."""
    return 1 - differing_bits(one, other) / F.lit(float(BITS))


def _blocks(max_bits: int) -> list[tuple[str, int, int]]:
    """Word, first bit and width of the blocks: two more, at least, than bits may differ."""
    per_word = (max_bits + 3) // 2
    edges = [64 * i // per_word for i in range(per_word + 1)]
    return [(word, low, high - low) for word in ("low", "high") for low, high in zip(edges, edges[1:])]


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs of different fingerprints with at most ``max_bits`` differing bits, each once.

    ``fingerprints`` has a column ``fingerprint`` of distinct values, and its other
    columns are returned with both: as structs ``one`` and ``other``.
    """
    blocks = _blocks(max_bits)

    def value(fingerprint: Column, block: tuple[str, int, int]) -> Column:
        word, low, width = block
        return F.shiftrightunsigned(F.shiftleft(fingerprint[word], 64 - low - width), 64 - width)

    keys = F.array(
        *(
            F.struct(F.lit(i).alias("first"), F.lit(j).alias("second"), value(F.col("fingerprint"), blocks[i]).alias("a"), value(F.col("fingerprint"), blocks[j]).alias("b"))
            for i, j in combinations(range(len(blocks)), 2)
        )
    )
    tables = fingerprints.select(F.struct(*fingerprints.columns).alias("row"), F.inline(keys))
    key = ["first", "second", "a", "b"]
    one, other = F.col("one.fingerprint"), F.col("other.fingerprint")
    # Close fingerprints meet in every table whose blocks agree. The table of the first two such blocks counts.
    agree = [value(one, b) == value(other, b) for b in blocks]
    first = F.coalesce(*(F.when(same, i) for i, same in enumerate(agree)))
    second = F.coalesce(*(F.when(same & (F.col("first") < i), i) for i, same in enumerate(agree)))
    return (
        tables.withColumnRenamed("row", "one")
        .join(tables.withColumnRenamed("row", "other"), key)
        .where((one < other) & (differing_bits(one, other) <= max_bits) & (first == F.col("first")) & (second == F.col("second")))
        .select("one", "other")
    )


def count_near(documents: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with ``near_documents``: how many others have a fingerprint within ``max_bits`` bits.

    ``documents`` has a column ``fingerprint`` and should be a written table, as it is
    read more than once. Equal fingerprints are compared once, whatever their number.
    """
    distinct = write_table(documents.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("documents")), "distinct-fingerprints")
    links = near_links(distinct, max_bits)
    near = links.select(
        F.inline(
            F.array(
                F.struct(F.col("one.fingerprint"), F.col("other.documents").alias("near")),
                F.struct(F.col("other.fingerprint"), F.col("one.documents").alias("near")),
            )
        )
    ).groupBy("fingerprint").agg(F.sum("near").alias("near"))
    counted = write_table(
        distinct.join(near, "fingerprint", "left").select(
            "fingerprint", "documents", (F.coalesce("near", F.lit(0)) + F.col("documents") - 1).alias("near_documents")
        ),
        "near-fingerprints",
    )
    return attach_to_members(documents.drop("near_documents"), counted, ["fingerprint"], "documents").drop("documents")
