"""Unigram subword encoding and decoding over a double-array trie.

A text is cut into the pieces with the highest total log score (Viterbi). Pieces
live in a double-array trie: from state s, byte b leads to ``base[s] + b`` if
``check`` there names s. A space is a character of the pieces, shown as the marker
``▁`` in vocabulary files, and one is put before the text. Characters without a
piece become one piece per byte, so every text decodes to itself.

No piece holds a space behind another character. The best pieces of a text are
therefore the best pieces of its words, each with the spaces before it. Words are
encoded many at a time with NumPy and kept in a bounded cache.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

MARKER = "▁"
# Words kept per Python worker; the cache is emptied when full, which changes no result.
CACHED_WORDS = 1_000_000
# How much worse than the rarest piece a character without a piece is.
FALLBACK_PENALTY = 10.0


@dataclass
class Pieces:
    """A vocabulary: the bytes and log score of every piece, and the ids of the 256 byte pieces."""

    text: list[bytes]
    score: list[float]
    byte_ids: list[int]


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece vocabulary file.

    Vocabularies built by merging store the rank of a piece instead of a log score.
    Such scores, recognised by values below -1000, become log probabilities by
    Zipf's law: the piece of rank r has a share in proportion to 1 / (r + 2).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    text, score, byte_ids = [], [], [0] * 256
    for i in range(model.get_piece_size()):
        name = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(name[3:5], 16)] = i
        plain = not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        text.append(name.replace(MARKER, " ").encode() if plain else b"")
        score.append(model.get_score(i))
    if min(score) < -1000:
        total = math.log(sum(1 / (r + 2) for r in range(len(score))))
        score = [-math.log(min(-s, 1e9) + 2) - total for s in score]
    if any(b" " in t.lstrip(b" ") for t in text):
        raise ValueError("a piece holds a space behind another character")
    return Pieces(text, score, byte_ids)


class Trie:
    """Double-array trie over the bytes of all pieces; ``piece`` is the id that ends at a state, or -1."""

    def __init__(self, texts: list[bytes]):
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for i, text in enumerate(texts):
            node = 0
            for byte in text:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][byte]
            if text:
                ends[node] = i
        size = 3 * len(children) + 1024
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        self.piece = np.full(size, -1, np.int64)
        taken = bytearray(size)
        taken[0] = 1
        # States with one way on fill the first gap; the others search on from where gaps are still wide.
        gap, wide, queue = 1, 1, [(0, 0)]
        for node, state in queue:
            labels = sorted(children[node])
            if not labels:
                continue
            if len(labels) == 1:
                gap = taken.index(0, gap)
                base = gap - labels[0] if gap > labels[0] else taken.index(0, labels[0] + 1) - labels[0]
            else:
                base = first = max(wide - labels[0], 1)
                while any(taken[base + b] for b in labels):
                    base += 1
                if base - first > 32:
                    wide = base + labels[0]
            self.base[state] = base
            for b in labels:
                child = children[node][b]
                taken[base + b] = 1
                self.check[base + b] = state
                self.piece[base + b] = ends[child]
                queue.append((child, base + b))


def _words(text: str) -> list[str]:
    """The words of a text, each with the spaces before it; their concatenation is a space and the text."""
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " ":
        return re.findall(" +[^ ]*", " " + text)
    return [" " + word for word in text.split(" ")]


class UnigramEncoder:
    """Viterbi encoder and decoder for one vocabulary."""

    def __init__(self, pieces: Pieces):
        self._pieces = pieces
        self._trie = Trie(pieces.text)
        self._score = np.array(pieces.score)
        self._fallback = min(pieces.score) - FALLBACK_PENALTY
        self._known: dict[str, bytes] = {}
        self._bytes: pa.Array | None = None

    def best_pieces(self, words: list[bytes]) -> list[bytes]:
        """The best pieces of every word, as 32-bit ids, found for all words side by side."""
        sizes = np.array([len(w) for w in words])
        longest, trie = int(sizes.max(initial=0)), self._trie
        data = np.zeros((len(words), longest + 1), dtype=np.int64)
        for i, word in enumerate(words):
            data[i, :len(word)] = np.frombuffer(word, dtype=np.uint8)
        best = np.full((len(words), longest + 1), -np.inf)
        best[:, 0] = 0.0
        came, chosen = np.zeros((2, len(words), longest + 1), dtype=np.int64)
        for start in range(longest):
            first = data[:, start]
            # Texts are cut at character starts only.
            rows = np.flatnonzero((start < sizes) & (first & 0xC0 != 0x80))
            width = 1 + (first[rows] >= 0xC0) + (first[rows] >= 0xE0) + (first[rows] >= 0xF0)
            single = np.zeros(len(words), dtype=bool)
            active, state, at = rows, np.zeros(len(rows), dtype=np.int64), start
            while len(active):
                step = trie.base[state] + data[active, at]
                going = (trie.check[step] == state) & (at < sizes[active])
                active, state, at = active[going], step[going], at + 1
                if not len(active):
                    break
                piece = trie.piece[state]
                ends = piece >= 0
                found, piece = active[ends], piece[ends]
                single[found[at - start == 1 + (first[found] >= 0xC0) + (first[found] >= 0xE0) + (first[found] >= 0xF0)]] = True
                score = best[found, start] + self._score[piece]
                better = score > best[found, at]
                found, piece = found[better], piece[better]
                best[found, at], came[found, at], chosen[found, at] = score[better], start, piece
            lone = ~single[rows]
            found, end = rows[lone], start + width[lone]
            score = best[found, start] + self._fallback
            better = score > best[found, end]
            found, end = found[better], end[better]
            best[found, end], came[found, end], chosen[found, end] = score[better], start, -1
        # Walk back from the ends, all words together, and put the pieces in text order.
        byte_ids = np.array(self._pieces.byte_ids)
        rows, end, steps = np.flatnonzero(sizes > 0), sizes[sizes > 0], []
        while len(rows):
            start, piece = came[rows, end], chosen[rows, end]
            steps.append((rows[piece >= 0], start[piece >= 0], piece[piece >= 0]))
            lone = piece < 0
            for offset in range(4):
                more = lone & (start + offset < end)
                steps.append((rows[more], start[more] + offset, byte_ids[data[rows[more], start[more] + offset]]))
            rows, end = rows[start > 0], start[start > 0]
        word, place, ids = (np.concatenate(c) for c in zip(*steps)) if steps else np.zeros((3, 0), np.int64)
        ids = ids[np.argsort(word * (longest + 1) + place)].astype("<i4").tobytes()
        bounds = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        return [ids[a:b] for a, b in zip([0, *bounds], bounds)]

    def _learn(self, words: set[str]) -> None:
        order = sorted(words, key=len)  # like lengths together keep the table small
        start = 0
        while start < len(order):
            end = start
            while end < len(order) and (end == start or (end - start + 1) * 4 * len(order[end]) < 1 << 20):
                end += 1
            part = order[start:end]
            self._known.update(zip(part, self.best_pieces([w.encode() for w in part])))
            start = end

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of whole texts; an empty text has none."""
        split = [_words(text) for text in texts]
        found = [list(map(self._known.get, words)) for words in split]
        missing = {word for words, ids in zip(split, found) if None in ids for word, i in zip(words, ids) if i is None}
        self._learn(missing)
        for words, ids in zip(split, found):
            if None in ids:
                ids[:] = map(self._known.__getitem__, words)
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        return [np.frombuffer(b"".join(ids), dtype="<i4") for ids in found]

    def decode(self, ids: np.ndarray) -> str:
        """The text whose pieces are ``ids``."""
        return self.decode_lists(pa.array([np.asarray(ids)], pa.list_(pa.int32())))[0].as_py()

    def decode_lists(self, lists: pa.ListArray) -> pa.Array:
        """The text of every list of ids; a null list gives null."""
        if self._bytes is None:
            pieces = list(self._pieces.text)
            for byte, i in enumerate(self._pieces.byte_ids):
                pieces[i] = bytes([byte])
            self._bytes = pa.array(pieces, pa.large_binary())
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        found = pc.fill_null(self._bytes.take(lists.flatten()), b"")
        # The bytes of all pieces lie one behind another, so a text is a longer stretch of them.
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(found).to_numpy(zero_copy_only=False))])
        bounds = ends[np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)].astype(np.int64).tolist()
        data = (found.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
        # Encoding puts a space before a text; ids from the middle of a word have none.
        texts = [data[a + data.startswith(b" ", a, b):b].decode(errors="replace") for a, b in zip(bounds, bounds[1:])]
        return pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))


_ENCODERS: dict[int, UnigramEncoder] = {}


def _encoder(pieces: Pieces, key: int) -> UnigramEncoder:
    """One encoder per Python worker, kept between tasks."""
    if key not in _ENCODERS:
        _ENCODERS[key] = UnigramEncoder(pieces)
    return _ENCODERS[key]


def encode_pieces(
    docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", decoded_col: str | None = None
) -> DataFrame:
    """Piece ids of every whole text: ``doc_id`` and ``pieces`` (array of int).

    ``model_file`` is a SentencePiece vocabulary on Spark's driver. A null or empty
    text has no pieces. Repeated rows and null ids are encoded like any other row,
    an empty table gives no rows, and other columns are ignored. With ``decoded_col``,
    a column of that name holds the text that ``decode_pieces`` would give; both
    happen in one pass, so a worker keeps the vocabulary and its words once.
    """
    pieces = load_pieces(model_file)
    shared, key = docs.sparkSession.sparkContext.broadcast(pieces), hash((tuple(pieces.text), tuple(pieces.score)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, key)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                found = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found), pa.int32()))
                columns = {"doc_id": part.column(0), "pieces": ids}
                if decoded_col:
                    columns[decoded_col] = encoder.decode_lists(ids)
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, "doc_id long, pieces array<int>" + (f", `{decoded_col}` string" if decoded_col else "")
    )


def decode_pieces(table: DataFrame, model_file: str, pieces_col: str = "pieces", text_col: str = "text") -> DataFrame:
    """Every row of ``table`` with the text of its piece ids as a further column ``text_col``.

    Undoes ``encode_pieces``: markers become spaces again and byte pieces the
    characters they spell. Bytes that spell no character, as in ids cut off inside
    one, become U+FFFD. No ids give an empty text, and null gives null.
    """
    pieces = load_pieces(model_file)
    shared, key = table.sparkSession.sparkContext.broadcast(pieces), hash((tuple(pieces.text), tuple(pieces.score)))
    place = table.columns.index(pieces_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, key)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                texts = encoder.decode_lists(part.column(place).cast(pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, text_col])

    return table.mapInArrow(run, StructType([*table.schema.fields]).add(text_col, StringType()))
