"""Packing tokenised documents into fixed windows by Karmarkar-Karp differencing.

Documents are cut into pieces, and pieces are dealt to windows. Whole windows
are cut off long documents first. The remaining pieces are balanced in blocks:
each piece starts as a partial partition of its own, and the two partitions with
the largest imbalance are merged again and again, the fullest windows of one with
the emptiest of the other. The result is a set of windows of almost equal length.
If one exceeds the capacity, the block is packed again with one more window.

Everything happens in the task that read the documents: no shuffle, and no more
memory than one block of pieces.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 2048
END_OF_DOCUMENT = 1
# Pieces in one block, and the most tokens in a piece that is balanced.
BLOCK_PIECES = 384
PIECE_TOKENS = 512
# Cached words per Python worker; the cache is emptied when full, which changes no result.
CACHED_WORDS = 200_000

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Karmarkar-Karp multiway partition of ``sizes`` into at most ``windows`` lists of indexes.

    A partial partition lists its non-empty windows from fullest to emptiest. A
    window is (total, tree of indexes).
    """
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(sizes)
    while len(heap) > 1:
        one, two = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        # Over all windows, place i of one meets place windows-1-i of two; places past the end are empty.
        free_one, free_two = max(0, windows - len(two)), max(0, windows - len(one))
        merged = [(a[0] + b[0], (a[1], b[1])) for a, b in zip(one[free_one:], reversed(two[free_two:]))]
        joined = sorted(one[:free_one] + two[:free_two] + merged, key=lambda w: -w[0])
        spread = joined[0][0] - (joined[-1][0] if len(joined) == windows else 0)
        heapq.heappush(heap, (-spread, made, joined))
        made += 1
    out = []
    for _, tree in heap[0][2] if heap else []:
        members, stack = [], [tree]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack.extend(node)
            else:
                members.append(node)
        out.append(members)
    return out


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Near-equal windows of at most ``capacity``; one more window whenever one would overflow."""
    windows = max(1, -(-sum(sizes) // capacity)) if sizes else 0
    while sizes:
        packed = difference(sizes, windows)
        if max(sum(sizes[i] for i in w) for w in packed) <= capacity:
            return packed
        windows += 1
    return []


class WordTokenizer:
    """Token ids of whole texts, as little-endian unsigned 32-bit bytes, cached by word.

    Valid for tokenizers that drop white space, ignore case, keep runs of letters
    apart from other characters and close every run with a word-end token. Words
    can then be encoded one by one, in lower case and without the punctuation
    behind them. Texts with letters beyond Latin, where case and composition depend
    on context, and texts that spell a control token in any case are encoded whole.
    """

    _PLAIN = r"^[\x00-\x1b\x20-\x{12f}\x{131}-\x{24f}\x{2010}-\x{2027}\x{2030}-\x{205e}\x{20a0}-\x{20bf}]*$"
    _WORD_THEN_MARKS = r"(\pL)([.,!?*#$%&;:]+)(\s|$)"

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self._encoder = Tokenizer.from_str(definition)
        # The same vocabulary for lower-case words already separated by spaces.
        self._words_encoder = Tokenizer.from_str(definition)
        self._words_encoder.normalizer = normalizers.Sequence([])
        self._words_encoder.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self._control = "(?i)" + "|".join(re.escape(t.content) for t in self._encoder.get_added_tokens_decoder().values())
        vocabulary = self._encoder.get_vocab()
        self._closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._words: dict[str, bytes] = {}

    @staticmethod
    def _ids(encoder, text: str) -> np.ndarray:
        return np.array(encoder.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn(self, words: list[str]) -> None:
        letters = [w for w in words if w.isalpha()]
        for at in range(0, len(letters), 10_000):
            part = letters[at:at + 10_000]
            ids = self._ids(self._words_encoder, " ".join(part))
            ends = (4 * (np.flatnonzero(self._closes[ids]) + 1)).tolist()
            data, start = ids.tobytes(), 0
            for word, end in zip(part, ends, strict=True):
                self._words[word] = data[start:end]
                start = end
        for word in words:
            if not word.isalpha():
                self._words[word] = self._ids(self._encoder, word).tobytes()

    def encode(self, texts: pa.Array) -> list[memoryview]:
        """Token ids of every text of one Arrow string array without nulls."""
        plain = pc.match_substring_regex(texts, self._PLAIN)
        if self._control != "(?i)":
            plain = pc.and_not(plain, pc.match_substring_regex(texts, self._control))
        lower = pc.utf8_lower(pc.if_else(plain, texts, ""))
        words = pc.utf8_split_whitespace(pc.replace_substring_regex(lower, self._WORD_THEN_MARKS, r"\1 \2\3"))
        coded = words.flatten().dictionary_encode()
        unique = coded.dictionary.to_pylist()
        if len(self._words) > CACHED_WORDS:
            self._words.clear()
        self._learn([w for w in unique if w not in self._words])
        ids = pa.array(map(self._words.__getitem__, unique), pa.large_binary(), size=len(unique)).take(coded.indices)
        bounds = np.frombuffer(ids.buffers()[1], dtype=np.int64)[words.offsets.to_numpy()].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        found = [data[a:b] for a, b in zip(bounds, bounds[1:])]
        for i in np.flatnonzero(~plain.to_numpy(zero_copy_only=False)).tolist():
            found[i] = memoryview(self._ids(self._encoder, texts[i].as_py()).tobytes())
        return found


def _slices(texts: pa.Array, most_bytes: int = 1 << 22) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of an array, each with one text or at most ``most_bytes``."""
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield start, texts.slice(start, end - start)
        start = end


_TOKENIZERS: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, kept between tasks."""
    key = hash(definition)
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = WordTokenizer(definition)
    return _TOKENIZERS[key]


def _packer(definition, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 33
        block: list[tuple] = []
        rows: list[tuple] = []
        held = 0

        def flush_block():
            nonlocal next_id
            for members in pack([piece[2] for piece in block], window):
                offset = 0
                for i in sorted(members):
                    rows.append((*block[i], next_id, offset))
                    offset += block[i][2]
                next_id += 1
            block.clear()

        def flush_rows():
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            rows.clear()
            return batch

        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            texts = pc.fill_null(batch.column(1), "")
            encoded = (
                (doc_ids[start + i], bytes(ids) + end)
                for start, part in _slices(texts)
                for i, ids in enumerate(tokenizer.encode(part))
            )
            for doc_id, ids in encoded:
                total = len(ids) // 4
                whole = total - total % window
                for start in range(0, whole, window):
                    rows.append((doc_id, start, window, ids[4 * start:4 * (start + window)], total, next_id, 0))
                    next_id += 1
                rest = total - whole
                parts = -(-rest // PIECE_TOKENS)
                cuts = [whole + rest * p // parts for p in range(parts + 1)] if parts else []
                for a, b in zip(cuts, cuts[1:]):
                    block.append((doc_id, a, b - a, ids[4 * a:4 * b], total))
                held += total
                if len(block) >= BLOCK_PIECES:
                    flush_block()
                if rows and held > 1 << 21:
                    yield flush_rows()
                    held = 0
        flush_block()
        if rows:
            yield flush_rows()

    return run


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """Tokenise every document and deal its tokens to windows of at most ``window`` tokens.

    ``tokenizer_file`` is a tokenizer definition on the driver whose pre-tokenizer
    drops white space. Each document is its token ids followed by id 1. Returns
    one row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit token ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` of the piece in its window.

    A null or empty text is only the end id. Repeated rows and null ids are packed
    like any other row. An empty table gives no rows. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        _packer(definition, window), PIECES
    )
