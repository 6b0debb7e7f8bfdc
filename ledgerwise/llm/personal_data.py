"""Finding personal data: email addresses, IP addresses, card numbers and phone numbers.

Fixed patterns find the well-formed mentions. They miss the second, looser mention of the same
thing: a phone number without its country code, the name part of an address on its own, a
card number with dots. A skip-chain conditional random field labels those. Its nodes are
the pattern matches, whose labels are known, and loose candidates, whose labels are not. Neighbouring
nodes are linked, and each candidate also to a pattern match, however distant, whose digits or name it
repeats; the links share potentials, and loopy message passing settles the labels of a document together.

The weights come from a bounded sample of documents, by pseudo-likelihood. A document without a
pattern match has nothing to repeat and keeps no spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
N_LABELS = OTHER + 1
SAMPLE_DOCS = 4000
NEAR_CHARS = 40
# Digits at the end of a number by which mentions of it are recognised, and letters a name needs.
TAIL_DIGITS, NAME_CHARS = 7, 4

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind spares retries inside a long run of digits, which would fail alike.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_LOOSE_NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9])+")
_LOOSE_NAME = re.compile(r"[A-Za-z0-9_%+-]+(?:\.[A-Za-z0-9_%+-]+)*")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def _emails(text: str) -> Iterator[Span]:
    """Matches of name@domain, found from each @ outwards."""
    at, free = text.find("@"), 0
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while domain and start > free and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            free = domain.end()
            yield Span(start, 0, free)
        at = text.find("@", max(at + 1, free))


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Well-formed mentions, by start and then kind."""
    found = list(_emails(text))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
            if all(len(p) <= 3 and int(p) <= 255 for p in parts):
                found.append(Span(m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
                found.append(Span(m.start(), 2, m.end()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 10 <= len(_digits(m[0])) <= 15:
                    found.append(Span(m.start(), 3, m.end()))
    return sorted(found)


def _keys(text: str, span: Span) -> list[str]:
    """What a mention is recognised by: the end of its digits, or the name of an address."""
    piece = text[span.start : span.end]
    if span.kind == 0:
        return [piece.split("@")[0].lower()]
    digits = _digits(piece)
    return [digits[-TAIL_DIGITS:]] if len(digits) >= TAIL_DIGITS and span.kind != 1 else [piece]


def _features(text: str, span: Span) -> np.ndarray:
    piece = text[span.start : span.end]
    n = len(_digits(piece))
    return np.array(
        [1, "@" in piece, piece.count(".") == 3, 10 <= n <= 13, n >= 14, piece[0] == "+", n == 0, "(" in piece], dtype=float
    )


N_FEATURES = 8


@dataclass
class Graph:
    """Nodes of one document: spans, what is known of them, and links (first, second, kind of link)."""

    spans: list[Span]
    known: np.ndarray
    features: np.ndarray
    links: np.ndarray


def _repeated_numbers(text: str, known: set[str]) -> Iterator[tuple[int, int, str]]:
    """Start, end and key of each mention of a number, also between other digits.

    ``known`` holds the ends of the numbers, from TAIL_DIGITS digits up to the whole. A mention ends
    where its group of digits ends, and reaches back over the digits it shares with the number and
    the rest of the group in which those begin. The search goes backwards, so a number that repeats
    its own end is found whole.
    """
    for m in _LOOSE_NUMBER.finditer(text):
        places = [k for k in range(m.start(), m.end()) if "0" <= text[k] <= "9"]
        digits = _digits(m[0])
        free = len(digits)
        for end in range(len(digits), TAIL_DIGITS - 1, -1):
            start = end - TAIL_DIGITS
            inside = end < len(digits) and places[end] == places[end - 1] + 1
            if inside or end > free or digits[start:end] not in known:
                continue
            key = digits[start:end]
            while start and digits[start - 1 : end] in known:
                start -= 1
            while start and places[start - 1] == places[start] - 1:
                start -= 1
            yield places[start], places[end - 1] + 1, key
            free = start


def build_graph(text: str, certain: list[Span]) -> Graph:
    """Pattern matches and loose candidates that do not overlap them.

    Pattern matches with the same key are linked in a row. Each candidate is linked to one of
    them, the last before it if there is one, so a label reaches every repeat undiminished and
    links grow with the text, not with the square of the repeats.
    """
    wanted = {k for span in certain for k in _keys(text, span)}
    names = {k for k in wanted if len(k) >= NAME_CHARS and not k.isdigit()}
    numbers = {k for k in wanted if len(k) == TAIL_DIGITS and k.isdigit()}
    for span in certain:
        if span.kind > 1:
            digits = _digits(text[span.start : span.end])
            numbers.update(digits[k:] for k in range(len(digits) - TAIL_DIGITS + 1))
    free = [*_repeated_numbers(text, numbers)] if numbers else []
    if names:
        free += [(m.start(), m.end(), m[0].lower()) for m in _LOOSE_NAME.finditer(text) if m[0].lower() in names]
    nodes = [(s, _keys(text, s)[0]) for s in certain]
    taken = sorted((s.start, s.end) for s in certain)
    starts, ends = [a for a, _ in taken], np.maximum.accumulate([b for _, b in taken] or [0])
    for start, end, key in sorted(free):
        before = int(np.searchsorted(starts, end)) - 1
        if before < 0 or ends[before] <= start:
            nodes.append((Span(start, OTHER, end), key))
    nodes.sort()
    spans = [s for s, _ in nodes]
    links, last = [], {}
    first = {key: k for k, (span, key) in reversed([*enumerate(nodes)]) if span.kind != OTHER}
    for k, (span, key) in enumerate(nodes):
        if k and span.start - spans[k - 1].end <= NEAR_CHARS:
            links.append((k - 1, k, 0))
        if key in last:
            links.append((last[key], k, 1))
        elif span.kind == OTHER:
            links.append((first[key], k, 1))
        if span.kind != OTHER:
            last[key] = k
    return Graph(
        spans,
        np.array([s.kind for s in spans]),
        np.array([_features(text, s) for s in spans]).reshape(-1, N_FEATURES),
        np.array(links, dtype=int).reshape(-1, 3),
    )


@dataclass
class FieldWeights:
    """Weights of features per label, of label pairs between neighbours, and of repeats that agree."""

    features: np.ndarray
    neighbours: np.ndarray
    repeats: float

    @staticmethod
    def prior() -> FieldWeights:
        """Expected before any document: candidates are nothing special, repeats agree."""
        features = np.zeros((N_FEATURES, N_LABELS))
        features[0, OTHER] = 2.0
        return FieldWeights(features, np.zeros((N_LABELS, N_LABELS)), 4.0)

    def link_tables(self) -> np.ndarray:
        return np.stack([self.neighbours, self.repeats * np.eye(N_LABELS)])


def marginals(graph: Graph, weights: FieldWeights, rounds: int = 30) -> np.ndarray:
    """Label probabilities of each node after loopy message passing; pattern matches stay certain."""
    own = graph.features @ weights.features
    sure = graph.known < OTHER
    own[sure] = -50.0
    own[sure, graph.known[sure]] = 0.0
    if len(graph.links):
        first, second, kind = graph.links.T
        tables = np.exp(weights.link_tables())[kind]
        sender, receiver = np.concatenate([first, second]), np.concatenate([second, first])
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        back = np.concatenate([np.arange(len(first)) + len(first), np.arange(len(first))])
        messages = np.zeros((len(sender), N_LABELS))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, receiver, messages)
            outgoing = belief[sender] - messages[back]
            outgoing = np.exp(outgoing - outgoing.max(axis=1, keepdims=True))
            fresh = np.log(np.einsum("ei,eij->ej", outgoing, tables))
            fresh -= fresh.max(axis=1, keepdims=True)
            fresh[sure[receiver]] = 0  # however many candidates doubt a pattern match, it stays certain
            settled = np.abs(fresh - messages).max() < 1e-4
            messages = 0.5 * messages + 0.5 * fresh
            if settled:
                break
        np.add.at(own, receiver, messages)
    mass = np.exp(own - own.max(axis=1, keepdims=True))
    return mass / mass.sum(axis=1, keepdims=True)


def fit_weights(graphs: list[Graph], rounds: int = 200, pull: float = 1.0) -> FieldWeights:
    """Maximise the pseudo-likelihood of the pattern labels, starting from and pulled to the prior.

    Each node is predicted from its features and its neighbours' labels. Loose candidates have no
    trusted label: they serve as neighbours of nothing and are not predicted.
    """
    prior, weights = FieldWeights.prior(), FieldWeights.prior()
    x, y, near, same, size = [], [], [], [], 0
    for graph in graphs:
        sure = graph.known < OTHER
        x.append(graph.features[sure])
        y.append(graph.known[sure])
        place = np.cumsum(sure) - 1 + size
        size += int(sure.sum())
        links = graph.links[sure[graph.links[:, 0]] & sure[graph.links[:, 1]]]
        for kind, into in ((0, near), (1, same)):
            into.append(place[links[links[:, 2] == kind][:, :2]])
    if not size:
        return weights
    x, y, near, same = np.concatenate(x), np.concatenate(y), np.concatenate(near), np.concatenate(same)
    truth = np.eye(N_LABELS)[y]
    for _ in range(rounds):
        score = x @ weights.features
        np.add.at(score, near[:, 1], weights.neighbours[y[near[:, 0]]])
        np.add.at(score, near[:, 0], weights.neighbours[:, y[near[:, 1]]].T)
        np.add.at(score, same.reshape(-1), weights.repeats * truth[same[:, ::-1].reshape(-1)])
        mass = np.exp(score - score.max(axis=1, keepdims=True))
        gap = truth - mass / mass.sum(axis=1, keepdims=True)
        pairs = np.zeros_like(weights.neighbours)
        np.add.at(pairs, y[near[:, 0]], gap[near[:, 1]])
        np.add.at(pairs.T, y[near[:, 1]], gap[near[:, 0]])
        agree = (gap[same.reshape(-1)] * truth[same[:, ::-1].reshape(-1)]).sum()
        step = 1.0 / (size + pull)
        # The label "other" is never observed, so its column keeps the prior.
        change = x.T @ gap - pull * (weights.features - prior.features)
        change[:, OTHER] = 0
        weights.features = weights.features + step * change
        pairs[:, OTHER] = pairs[OTHER] = 0
        weights.neighbours = weights.neighbours + step * (pairs - pull * weights.neighbours)
        weights.repeats += step * (agree - pull * (weights.repeats - prior.repeats))
    # Form alone must not label a candidate: what patterns reject stays out unless a repeat vouches for it.
    top = np.maximum(weights.features[:, :OTHER], 0).sum(axis=0).max()
    weights.features[0, OTHER] = max(weights.features[0, OTHER], 0) + min(top, weights.repeats - 3)
    return weights


def find_personal_data(text: str | None, weights: FieldWeights) -> tuple[list[Span], list[Span]]:
    """Pattern matches, and all spans together, of one text."""
    certain = pattern_spans(text or "")
    if not certain:
        return [], []
    graph = build_graph(text, certain)
    if len(graph.spans) == len(certain):
        return certain, certain
    best = marginals(graph, weights).argmax(axis=1)
    added = [
        Span(s.start, int(label), s.end)
        for s, label in zip(graph.spans, best, strict=True)
        if s.kind == OTHER and label != OTHER
    ]
    return certain, sorted(certain + added)


def describe(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, joined by commas; positions count characters."""
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def learn_weights(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> FieldWeights:
    """Fit the weights on about ``sample_docs`` documents, chosen by a hash of their ids, in one task."""
    rows = docs.select("doc_id", "text").where("text is not null and doc_id is not null")
    share = min(1.0, sample_docs / max(1, rows.count()))
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / float(1 << 63)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        texts = group.sort_values(["doc_id", "text"])["text"]
        found = [(t, s) for t in texts if (s := pattern_spans(t))]
        weights = fit_weights([build_graph(t, s) for t, s in found])
        flat = [*weights.features.reshape(-1), *weights.neighbours.reshape(-1), weights.repeats]
        return pd.DataFrame({"weights": [flat]})

    fitted = (
        rows.where(place <= share).groupBy(F.lit(0).alias("all")).applyInPandas(fit, "weights array<double>").collect()
    )
    if not fitted:
        return FieldWeights.prior()
    flat = np.array(fitted[0]["weights"])
    cut = N_FEATURES * N_LABELS
    return FieldWeights(flat[:cut].reshape(N_FEATURES, N_LABELS), flat[cut:-1].reshape(N_LABELS, N_LABELS), flat[-1])


_COLUMNS = [f"n_{kind}" for kind in KINDS]


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: pattern matches by kind, their SHA-256 digest, and all spans.

    Missing and empty texts have no spans. Repeated rows are searched alike.
    """
    weights = learn_weights(docs)

    def search(batches):
        for batch in batches:
            counts, digests, spans = [], [], []
            for text in batch.column(1).to_pylist():
                certain, every = find_personal_data(text, weights)
                counts.append([sum(s.kind == k for s in certain) for k in range(len(KINDS))])
                digests.append(hashlib.sha256(describe(certain).encode()).hexdigest())
                spans.append(describe(every))
            columns = [pa.array(c, pa.int64()) for c in np.array(counts, dtype=np.int64).reshape(-1, len(KINDS)).T]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns, pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                names=["doc_id", *_COLUMNS, "base_sha256", "spans"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {', '.join(f'{c} long' for c in _COLUMNS)}, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(search, schema)
