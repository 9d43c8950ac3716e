"""Copies, near copies, shards and packing against brute force on small tables made up here."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cartwheel.llm import exact_copies, mixed_shards, simhash_groups, token_packing
from cartwheel.llm.components import connected_components

DOCS = "doc_id long, text string, doc_tokens long, shard string"


def documents(spark, texts):
    """Ids from 5 on; the other columns clash with names that results use."""
    return spark.createDataFrame([(i + 5, t, 7, "x") for i, t in enumerate(texts)], DOCS)


def odd_texts():
    rng = random.Random(1)
    words = ["alpha", "beta", "Gamma", "delta.", "é", "x"]
    base = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(25)]
    long = " ".join(f"w{rng.randint(0, 9999)}" for _ in range(30000))
    changed = long.replace(" ", "\n", 1)
    return [
        None, "", " ", "\t\n", *base, *base[:12], *(t.replace(" ", "  ") for t in base[:6]), "a b", " a b", "a b ",
        long, changed, long[:-1] + "!", "a b", "a b" * 3, *["the same text again"] * 40,
    ]


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies_match_grouping_by_text(spark):
    texts = odd_texts()
    got = {r["doc_id"]: r for r in exact_copies.exact_copies(documents(spark, texts)).collect()}
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[normal(t)].append(i + 5)
    assert len(got) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            r = got[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (min(ids), len(ids), i == min(ids))
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_different_texts_with_one_fingerprint_stay_apart(spark, monkeypatch):
    real = exact_copies._digests

    def colliding(batches):
        for batch in real(batches):
            yield batch.set_column(1, "fingerprint", np_zero(len(batch))).set_column(2, "length", np_zero(len(batch)))

    def colliding_chunks(suspects):
        def run(batches):
            for batch in chunks(suspects)(batches):
                yield batch.set_column(0, "fingerprint", np_zero(len(batch))).set_column(1, "length", np_zero(len(batch)))

        return run

    def np_zero(n):
        import pyarrow as pa

        return pa.array([0] * n, pa.int64())

    chunks = exact_copies._chunks
    monkeypatch.setattr(exact_copies, "_digests", colliding)
    monkeypatch.setattr(exact_copies, "_chunks", colliding_chunks)
    rows = exact_copies.exact_copies(documents(spark, ["a", "b", "a", "c"])).collect()
    assert {r["doc_id"]: r["keep_id"] for r in rows} == {5: 5, 6: 6, 7: 5, 8: 8}


def test_fingerprints_compose():
    rng = np.random.default_rng(0)
    data = rng.integers(0, 256, 70000, dtype=np.uint8).tobytes()
    whole = exact_copies.fingerprint(data)
    for cut in (0, 1, 16384, 50001, 70000):
        assert exact_copies.combine(exact_copies.fingerprint(data[:cut]), exact_copies.fingerprint(data[cut:])) == whole
    for m, (base, modulus) in enumerate(zip(exact_copies.BASES, exact_copies.MODULI)):
        value = 0
        for byte in data:
            value = (value * base + byte) % modulus
        assert value == whole[m]


def test_dropping_copies_keeps_columns_and_one_of_repeated_rows(spark):
    docs = documents(spark, ["a  b", "a b", "c", None, ""])
    kept = exact_copies.drop_exact_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [5, 7, 8]


def brute_simhash(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(prints)
    for a in ids:
        for b in ids:
            if a < b and bin(prints[a] ^ prints[b]).count("1") <= 3:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: root(i) for i in ids}


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(4)
    long = [f"word{rng.randint(0, 400)}" for _ in range(900)]
    texts = odd_texts()[:40]
    for _ in range(60):  # chains of small edits
        long = list(long)
        long[rng.randrange(len(long))] = f"new{rng.randint(0, 99)}"
        texts.append(" ".join(long))
    rows = {r["doc_id"]: r for r in simhash_groups.simhash_groups(documents(spark, texts)).collect()}
    prints = {i + 5: brute_simhash(t) for i, t in enumerate(texts)}
    assert {i: int(r["fingerprint"], 16) for i, r in rows.items()} == prints
    expected = components(prints)
    assert len(set(expected.values())) < len(expected) - 20
    assert {i: r["component_id"] for i, r in rows.items()} == expected
    kept = simhash_groups.drop_near_copies(documents(spark, texts))
    assert {r["doc_id"] for r in kept.collect()} == set(expected.values())


def test_anchors_meet_for_every_pair_within_three_bits():
    rng = random.Random(5)
    prints = np.array([0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(2000))], dtype=np.uint64)
    for bits in range(4):
        flips = [sum(1 << b for b in rng.sample(range(64), bits)) for _ in prints]
        other = prints ^ np.array(flips, dtype=np.uint64)
        pairs = zip(simhash_groups.anchors(prints).tolist(), simhash_groups.anchors(other).tolist())
        assert all(set(a) & set(b) for a, b in pairs)


def test_components_of_a_long_path(spark):
    order = list(range(1, 200))
    random.Random(2).shuffle(order)
    links = [(max(a, b), min(a, b)) for a, b in zip(order, order[1:])] + [(1001, 1000)]
    found = connected_components(spark.createDataFrame(links, "high long, low long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**{i: 1 for i in order}, 1000: 1000, 1001: 1000}


def test_shards_share_the_mixture(spark):
    rows = [(i, "big" if i % 3 else None if i % 2 else f"s{i % 5}", "old") for i in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot string")
    out = mixed_shards.mixed_shards(docs, 7).collect()
    assert sorted(r["doc_id"] for r in out) == list(range(1003))
    shards = defaultdict(list)
    for r in out:
        shards[r["shard"]].append(r)
    sizes = [len(s) for s in shards.values()]
    assert len(shards) == 7 and max(sizes) - min(sizes) <= 1
    for part in shards.values():
        assert sorted(r["slot"] for r in part) == list(range(len(part)))
    for source, n in Counter(r[1] for r in rows).items():
        counts = [sum(r["source"] == source for r in part) for part in shards.values()]
        # A cut can fall between the evenly spread rows of a source, at either end of a shard.
        assert all(abs(c - n / 7) <= 2 for c in counts), (source, counts, n)
    again = mixed_shards.mixed_shards(docs.repartition(5), 7).collect()
    assert {(r["doc_id"], r["shard"]) for r in again} == {(r["doc_id"], r["shard"]) for r in out}


def test_differencing_partitions_every_piece():
    rng = random.Random(3)
    for _ in range(200):
        sizes = [rng.randint(1, 50) for _ in range(rng.randint(1, 14))]
        windows = token_packing.difference(sizes, rng.randint(1, 6))
        assert sorted(i for w in windows for i in w) == list(range(len(sizes)))
        packed = token_packing.pack(sizes, 60)
        assert max(sum(sizes[i] for i in w) for w in packed) <= 60
    # The textbook case: differencing 8, 7, 6, 5, 4 into two leaves a difference of 2.
    assert sorted(sum([8, 7, 6, 5, 4][i] for i in w) for w in token_packing.difference([8, 7, 6, 5, 4], 2)) == [14, 16]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_cached_words_give_the_tokenizer_s_own_ids(tokenizer_file):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as f:
        cached = token_packing.WordTokenizer(f.read())
    rng = random.Random(1)
    # Made-up fragments, among them control tokens in both cases and letters that change when composed or lower-cased.
    parts = ["a", "The", "don't", "'S", "I'LL", "'", " ", "  ", "\n", ".", ",", "!", "...", "23", "a1", "x.y", "é", "ß", "İ", "ı", "ﬁ", "²", "½", "—",
             "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>", "</w>", "#", "&", "\x00", "\x1c", "\x85", "\u0301", "漢", "Ж", "🙂", "\u212a"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 9))) for _ in range(20000)]
    for text, ids in zip(texts, cached.encode(pa.array(texts))):
        assert np.frombuffer(ids, dtype="<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_packed_pieces_hold_every_token_once(spark, tokenizer_file):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file)
    texts = odd_texts() + [
        "İstanbul ΣΑΣ. don't 'TIS it's...", "<|endoftext|> x<|endoftext|>.", "a\x1cb 12.5,7 ...!! 한국어 x́ É́", "日本 “q” – café's",
    ]
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for r in token_packing.pack_documents(documents(spark, texts), tokenizer_file).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted(pieces[i + 5], key=lambda r: r["start"])
        assert [r["start"] for r in own] == list(np.cumsum([0, *(r["length"] for r in own)])[:-1])
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == ids
        assert {r["doc_tokens"] for r in own} == {len(ids)}
    for part in sequences.values():
        part.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in part] == list(np.cumsum([0, *(r["length"] for r in part)])[:-1])
        assert sum(r["length"] for r in part) <= 2048


def test_empty_tables(spark, tokenizer_file):
    none = documents(spark, ["x"]).limit(0)
    assert exact_copies.exact_copies(none).count() == 0
    assert simhash_groups.simhash_groups(none).count() == 0
    assert token_packing.pack_documents(none, tokenizer_file).count() == 0
    assert mixed_shards.mixed_shards(none.withColumnRenamed("shard", "source"), 3).count() == 0


def test_null_ids_do_not_fail(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "z"), (3, "a b c"), (3, "a b c")], "doc_id long, text string")
    rows = {(r["doc_id"], r["keep_id"], r["kept"]) for r in exact_copies.exact_copies(docs).collect()}
    assert rows == {(None, 3, False), (3, 3, True), (None, None, True)}
    groups = [(r["doc_id"], r["component_id"]) for r in simhash_groups.simhash_groups(docs).collect()]
    assert sorted(groups, key=str) == [(3, 3), (3, 3), (None, 3), (None, None)]


def test_rows_without_a_key_are_left_out_before_a_join(spark):
    from cartwheel.llm.common import likely_among

    left = {r["id"] for r in likely_among(spark.range(20000), "id", spark.range(50)).collect()}
    assert left >= set(range(50)) and len(left) < 60
