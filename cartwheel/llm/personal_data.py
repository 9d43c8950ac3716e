"""Personal data in texts: fixed patterns, extended by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers in
their usual forms. A conditional random field then labels every token that holds
a digit or an at sign. Its potentials are

- each token's own shape,
- neighbouring tokens (the parts of a phone number stand together), and
- skip links between distant tokens of a document with the same address, or with
  numbers that end in the same seven digits, however they are cut into tokens.
  All of them are linked to one shared node. If a pattern recognises one of them,
  all have that kind, and so the number is recognised wherever it comes again.

Links close loops, so labels come from loopy message passing until the messages
settle, run over all documents of a batch at once. Label runs that the patterns missed become further
spans. The field is fitted on a bounded sample of documents labelled by the
patterns themselves.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

KINDS = ("email", "ip", "card", "phone")
# Bounds of the fitting sample.
SAMPLE_DOCUMENTS = 4_000
SAMPLE_TOKENS = 60_000
# Texts are labelled together up to this length.
LABELLED_CHARS = 1 << 21
# Numbers are linked by so many last digits; no kind of number has more than MOST_DIGITS.
LINKED_DIGITS = 7
MOST_DIGITS = 19
# Messages have settled when none of their log values moves further than this.
SETTLED = 1e-3
SPANS = "array<struct<kind: string, start: long, end: long, base: boolean>>"

Span = tuple[str, int, int]

_SPACES = " \t\n\x0b\f\r"
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Everything the three number patterns can match lies inside such a run.
_NUMBERS = re.compile(r"\+?[0-9][0-9 ().+-]*")
# Starting inside a run of digits never finds more than starting at its head.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_TOKEN = re.compile(r"[0-9@][^ \t\n\x0b\f\r]*")


def luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield "email", start, done
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and then by start, in code points."""
    found = {kind: [] for kind in KINDS}
    found["email"] = list(_emails(text))
    for run in _NUMBERS.finditer(text):
        a, b = run.span()
        if b - a < 7:
            continue
        for m in _IP.finditer(text, a, b):
            if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")):
                found["ip"].append(("ip", *m.span()))
        for m in _CARD.finditer(text, a, b):
            digits = _NOT_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                found["card"].append(("card", *m.span()))
        if "+" in run[0]:
            for m in _PHONE.finditer(text, a, b):
                if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                    found["phone"].append(("phone", *m.span()))
    return [span for kind in KINDS for span in found[kind]]


def tokens(text: str) -> list[tuple[int, int]]:
    """Tokens with a digit or an at sign, without the punctuation around them."""
    found, done = [], 0
    for m in _TOKEN.finditer(text):
        start, end = m.span()
        while start > done and text[start - 1] not in _SPACES:
            start -= 1
        done = end
        while text[start] in "\"'([{<#*$%&" and text[start:start + 1] != "(":
            start += 1
        while text[end - 1] in ".,;:!?\"'])}>#*$%&" and not (text[end - 1] == ")" and "(" in text[start:end]):
            end -= 1
        found.append((start, end))
    return found


SHAPE_FEATURES = 30
_DIGIT_STEPS = np.array([1, 2, 3, 5, 8, 12, 16, 20])


def shape(token: str, run_digits: int, plus_before: bool) -> bytes:
    """What a token looks like, as 0/1 features; ``run_digits`` counts its whole run of neighbours."""
    digits = _NOT_DIGIT.sub("", token)
    parts = token.split(".")
    steps = np.searchsorted(_DIGIT_STEPS, len(digits), side="right")
    run = np.searchsorted(_DIGIT_STEPS, run_digits, side="right")
    letters = any(c.isalpha() for c in token)
    out = bytearray(SHAPE_FEATURES)
    out[0] = 1
    out[1] = "@" in token
    out[2] = "@" in token and "." in token.partition("@")[2]
    out[3] = letters
    out[4] = digits == token
    out[5] = len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 for p in parts)
    out[6] = token[0] == "+"
    out[7] = token[0] == "("
    out[8] = "-" in token and not letters
    out[9] = any(c in "=/:\"" for c in token)
    out[10] = len(digits) > 12 and luhn(digits)
    out[11] = plus_before
    out[12 + steps] = 1
    out[21 + run] = 1
    return bytes(out)


@dataclass
class Field:
    """Weights of the random field; label 0 means no personal data, label k is KINDS[k - 1]."""

    shape: np.ndarray
    neighbour: np.ndarray
    skip: np.ndarray


@dataclass
class Graph:
    """Tokens of many texts with their links."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    shape: np.ndarray
    neighbours: np.ndarray
    # Label of every token by the patterns, 0 for none.
    known: np.ndarray
    # Shared node of every token, or -1, and for each shared node which labels it can have.
    shared: np.ndarray
    possible: np.ndarray


def _common(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _shared_nodes(text: str, found: list[tuple[int, int]], known: list[int], inner: list[bool]) -> tuple[list[int], list[set[int]]]:
    """The shared node of each token, or -1, and the labels by patterns of what each node joins.

    ``inner`` tokens do not end the pattern span that they lie in, so no number ends with them.
    """
    places: dict[str, list[tuple[str, int]]] = {}
    sizes, digits = [], ""
    for k, (start, end) in enumerate(found):
        token = text[start:end]
        own = _NOT_DIGIT.sub("", token)
        sizes.append(len(own))
        if "@" in token:
            digits = ""
            places.setdefault(token.lower(), []).append(("", k))
            continue
        digits = ((digits if k and start - found[k - 1][1] == 1 else "") + own)[-MOST_DIGITS:]
        if len(digits) >= LINKED_DIGITS and not inner[k]:
            places.setdefault(digits[-LINKED_DIGITS:], []).append((digits[::-1], k))
    best, kinds = [(False, 0, -1)] * len(found), []
    for ends in places.values():
        if len(ends) < 2:
            continue
        ends.sort()
        kinds.append({known[k] for _, k in ends} - {0})
        # In this order, the number that shares the most last digits with another stands beside it.
        common = [0, *(_common(a, b) for (a, _), (b, _) in zip(ends, ends[1:])), 0]
        for (_, k), before, after in zip(ends, common, common[1:]):
            left = max(before, after)
            link = (bool(kinds[-1]), left, len(kinds) - 1)
            best[k] = max(best[k], link)
            # The tokens before that belong to the shared digits.
            left -= sizes[k]
            while left > 0 and sizes[k - 1] <= left:
                k -= 1
                left -= sizes[k]
                best[k] = max(best[k], link)
    return [node for _, _, node in best], kinds


def build_graph(texts: list[str], patterns: list[list[Span]]) -> Graph:
    """One node per token, and one shared node for each number or address that a text repeats."""
    owner, starts, ends, neighbours, labels, shared, kinds = [], [], [], [], [], [], []
    shapes = bytearray()  # one byte per feature, as a batch can hold very many numbers
    for t, text in enumerate(texts):
        found = tokens(text)
        known, inner = _pattern_labels(found, patterns[t])
        nodes, joined_kinds = _shared_nodes(text, found, known, inner)
        labels += known
        shared += [node + len(kinds) if node >= 0 else -1 for node in nodes]
        kinds += joined_kinds
        run: list[int] = []
        for k, (start, end) in enumerate(found):
            node = len(owner)
            # A run ends where another word, or more than one character, stands between two tokens.
            joined = k > 0 and start - found[k - 1][1] == 1
            if joined:
                neighbours.append((node - 1, node))
            owner.append(t)
            starts.append(start)
            ends.append(end)
            if not joined:
                run = []
            run.append(node)
            if k + 1 == len(found) or found[k + 1][0] - end != 1:
                first, last = starts[run[0]], end
                digits = len(_NOT_DIGIT.sub("", text[first:last]))
                plus = text[first] == "+"
                for n in run:
                    shapes += shape(text[starts[n]:ends[n]], digits, plus and n != run[0])
    whole = lambda rows: np.array(rows, dtype=np.int64)
    possible = [[not k or label in k for label in range(len(KINDS) + 1)] for k in kinds]
    return Graph(
        whole(owner), whole(starts), whole(ends), np.frombuffer(shapes, dtype=np.uint8).reshape(-1, SHAPE_FEATURES), whole(neighbours).reshape(-1, 2),
        whole(labels), whole(shared), np.array(possible, dtype=bool).reshape(-1, len(KINDS) + 1),
    )


def _log_normal(scores: np.ndarray) -> np.ndarray:
    top = scores.max(axis=-1, keepdims=True)
    return scores - top - np.log(np.exp(scores - top).sum(axis=-1, keepdims=True))


def label(field: Field, graph: Graph) -> np.ndarray:
    """The likeliest label of every token, by sum-product message passing over all links until the messages settle."""
    n = len(graph.text)
    looks = [graph.shape[at:at + (1 << 16)] @ field.shape for at in range(0, n, 1 << 16)]
    own = np.vstack([*looks, np.where(graph.possible, 0.0, -50.0)])
    linked = np.flatnonzero(graph.shared >= 0)
    # The same number is the same kind of data, whatever a repeat looks like.
    own[linked] += own[n + graph.shared[linked]]
    links = np.vstack([graph.neighbours, np.column_stack([linked, n + graph.shared[linked]])])
    # Every link carries messages both ways.
    source, target = np.r_[links[:, 0], links[:, 1]], np.r_[links[:, 1], links[:, 0]]
    back = np.r_[len(links):2 * len(links), 0:len(links)]
    potentials = np.stack([field.neighbour, field.skip, field.neighbour.T, field.skip.T])
    kind = np.r_[np.arange(len(links)) >= len(graph.neighbours), 2 + (np.arange(len(links)) >= len(graph.neighbours))]
    text = np.tile(graph.text[links[:, 0]], 2)
    message = np.zeros((len(source), own.shape[1]))
    # Texts whose messages have settled are left out. Loops can make messages swing; ever smaller steps bring them to rest.
    active, step, passed = np.arange(len(source)), 1.0, 0
    while len(active):
        belief = own.copy()
        np.add.at(belief, target[active], message[active])
        out = (belief[source[active]] - message[back[active]])[:, :, None] + potentials[kind[active]]
        top = out.max(axis=1)
        move = step * (_log_normal(top + np.log(np.exp(out - top[:, None, :]).sum(axis=1))) - message[active])
        message[active] += move
        restless = np.unique(text[active[np.abs(move).max(axis=1) > SETTLED]])
        active = active[np.isin(text[active], restless)]
        passed += 1
        if passed > 50:
            step *= 0.98
    belief = own.copy()
    np.add.at(belief, target, message)
    return belief[:n].argmax(axis=1)


def _pattern_labels(found: list[tuple[int, int]], spans: list[Span]) -> tuple[list[int], list[bool]]:
    """The label of each token by the patterns, and whether its span goes on in the next token."""
    labels, inner = [0] * len(found), [False] * len(found)
    starts, ends = [start for start, _ in found], [end for _, end in found]
    for kind, start, end in spans:
        first, last = bisect_right(ends, start), bisect_left(starts, end)
        for k in range(first, last):
            labels[k], inner[k] = KINDS.index(kind) + 1, k + 1 < last
    return labels, inner


def fit_field(shapes: np.ndarray, labels: np.ndarray, neighbours: np.ndarray, skips: np.ndarray, steps: int = 400) -> Field:
    """Fit each kind of potential on its own: shapes by logistic regression, links by their label pairs.

    ``skips`` holds the labels at both ends of each skip link. Pair potentials are
    log ratios of seen to expected pairs, with prior counts that favour equal labels
    on skip links. Without tokens all is label 0.
    """
    n = len(KINDS) + 1
    weights = np.zeros((shapes.shape[1], n))
    weights[0, 0] = 1e-3
    target = np.eye(n)[labels]
    speed = np.zeros_like(weights)
    for _ in range(steps if len(labels) else 0):
        error = target - np.exp(_log_normal(shapes @ weights))
        speed = 0.9 * speed + shapes.T @ error / len(labels) - 1e-4 * weights
        weights += speed
    share = (np.bincount(labels, minlength=n) + 1.0) / (len(labels) + n)

    def pairs(ends: np.ndarray, prior: np.ndarray) -> np.ndarray:
        seen = prior.copy()
        np.add.at(seen, (ends[:, 0], ends[:, 1]), 1.0)
        seen = (seen + seen.T) / 2
        expected = np.outer(seen.sum(axis=1), seen.sum(axis=0)) / seen.sum()
        return np.log(seen / expected)

    return Field(weights, pairs(labels[neighbours], 20 * np.outer(share, share) + 1), pairs(skips, np.eye(n) * 20 + 1))


def _valid(kind: str, surface: str) -> bool:
    digits = len(_NOT_DIGIT.sub("", surface))
    if kind == "email":
        return bool(re.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s]+", surface))
    if kind == "ip":
        return bool(re.fullmatch(r"[0-9]+(?:\.[0-9]+){3}", surface)) and all(int(p[:4]) <= 255 for p in surface.split("."))
    least, most = (13, 19) if kind == "card" else (7, 15)
    return least <= digits <= most and bool(re.fullmatch(r"[+(]?[0-9][0-9 ().+-]*", surface))


def find_spans(field: Field, texts: list[str | None]) -> list[list[tuple[str, int, int, bool]]]:
    """All spans of every text, by kind and then start; the last value tells pattern spans from added ones.

    Texts are labelled some at a time, up to a number of characters, so that memory does not grow with their count.
    """
    out, part, chars = [], [], 0
    for text in texts:
        part.append(text or "")
        chars += len(part[-1])
        if chars > LABELLED_CHARS:
            out += _spans_together(field, part)
            part, chars = [], 0
    return out + _spans_together(field, part)


def _spans_together(field: Field, texts: list[str]) -> list[list[tuple[str, int, int, bool]]]:
    patterns = [pattern_spans(text) for text in texts]
    graph = build_graph(texts, patterns)
    labels = label(field, graph)
    first = np.searchsorted(graph.text, np.arange(len(texts) + 1)).tolist()
    out = []
    for t, found in enumerate(patterns):
        text, spans = texts[t], [(*span, True) for span in found]
        taken = sorted(span[1:3] for span in spans)
        reach = list(accumulate((end for _, end in taken), max))
        a, b = first[t], first[t + 1]
        while a < b:
            kind, stop = labels[a], a + 1
            # Numbers can have several tokens, and neighbours with one label make one span.
            while stop < b and kind == 4 and labels[stop] == kind and graph.start[stop] - graph.end[stop - 1] == 1:
                stop += 1
            start, end = int(graph.start[a]), int(graph.end[stop - 1])
            before = bisect_left(taken, (end,))  # pattern spans that begin before this one ends
            if kind and _valid(KINDS[kind - 1], text[start:end]) and (not before or reach[before - 1] <= start):
                spans.append((KINDS[kind - 1], start, end, False))
            a = stop
        out.append(sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))
    return out


def fit_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    max_documents: int = SAMPLE_DOCUMENTS, max_tokens: int = SAMPLE_TOKENS,
) -> Field:
    """Fit the field on documents that hold digits or at signs, labelled by the patterns.

    Takes the ``max_documents`` with the smallest hashed ids and at most
    ``max_tokens`` of their tokens. Only token features reach Spark's driver.
    """
    texts = docs.where(F.col(text_col).rlike("[0-9@]")).select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    chosen = texts.select("_id").where("_id is not null").orderBy(F.xxhash64("_id"), "_id").limit(max_documents).distinct()

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = batch["_text"].tolist()
            graph = build_graph(found, [pattern_spans(text) for text in found])
            previous = np.full(len(graph.text), -1)
            place = np.arange(len(graph.text)) - np.searchsorted(graph.text, graph.text)
            previous[graph.neighbours[:, 1]] = place[graph.neighbours[:, 0]]
            # What a pattern recognises elsewhere in the text is no example of a harmless number.
            linked, labels = graph.shared >= 0, graph.known.copy()
            shared = np.where(linked, 0, -1)
            shared[linked] = np.where(graph.possible[:, 0], 0, graph.possible.argmax(axis=1))[graph.shared[linked]]
            labels = np.where((labels == 0) & (shared > 0), shared, labels)
            yield pd.DataFrame({
                "id": batch["_id"].to_numpy()[graph.text], "place": place, "shape": graph.shape.tolist(),
                "label": labels, "neighbour": previous, "skip": shared,
            })

    rows = (
        texts.join(F.broadcast(chosen), "_id")
        .mapInPandas(examples, "id long, place long, shape array<double>, label int, neighbour long, skip long")
        .orderBy(F.xxhash64("id"), "id", "place")
        .limit(max_tokens)
        .toPandas()
    )
    node = {key: i for i, key in enumerate(zip(rows["id"], rows["place"]))}

    neighbours = [(node[(i, p)], n) for n, (i, p) in enumerate(zip(rows["id"], rows["neighbour"])) if p >= 0]
    return fit_field(
        np.array(rows["shape"].tolist(), dtype=float).reshape(-1, 30), rows["label"].to_numpy(dtype=np.int64),
        np.array(neighbours, dtype=np.int64).reshape(-1, 2), rows.loc[rows["skip"] >= 0, ["label", "skip"]].to_numpy(dtype=np.int64),
    )


def personal_data(field: Field, text: Column) -> Column:
    """All spans of each whole text as an array of (kind, start, end, base), in code points, end exclusive.

    ``base`` spans come from the patterns. A null or empty text has none.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = find_spans(field, texts)
            yield pd.Series([[dict(zip(("kind", "start", "end", "base"), s)) for s in spans] for spans in found], dtype=object)

    return pandas_udf(run, SPANS)(text)


def mask_personal_data(field: Field, text: Column) -> Column:
    """The text with every span replaced by its kind in brackets, such as ``[EMAIL]``; null stays null."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for text, spans in zip(texts, find_spans(field, texts)):
                parts, done = [], 0
                for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
                    if end > done:
                        parts += [text[done:start], f"[{kind.upper()}]" if start >= done else ""]
                        done = end
                out.append("".join(parts) + text[done:] if spans else text)
            yield pd.Series(out, dtype=object)

    return pandas_udf(run, "string")(text)
