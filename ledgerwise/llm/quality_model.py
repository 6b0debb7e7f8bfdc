"""Quality classifier: gradient-boosted trees over statistics of whole documents.

``text_statistics`` describes a text by some two dozen numbers, such as the share of capitals, repeated
lines or symbols. ``BoostedTrees`` learns from them in the usual histogram form: values are sorted into
bins once, and each tree splits its nodes where the summed gradients of the bins gain most. All trees
lie in a few flat arrays, so that numpy takes all documents through all trees one level at a time.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.hashing import sequence_hashes, span_hashes, text_slabs, word_spans
from ledgerwise.llm.language_id import fold

# Labelled documents to learn from, of each label. Only their statistics leave the executors.
SAMPLE_PER_LABEL = 10_000

TREES, DEPTH, BINS = 80, 4, 64
PACE, WEIGHT_DECAY, LEAST_WEIGHT = 0.15, 2.0, 2.0

_BYTE_GROUPS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,",
    "pause": b";:?'\"()-",
    "cry": b"!",
    "mark": b"#*$%&",
    "bar": b"|<>{}[]=_/\\~^@+`",
    "line": b"\n",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
_GROUP_OF_BYTE = np.zeros((256, len(_BYTE_GROUPS)))
for _k, _members in enumerate(_BYTE_GROUPS.values()):
    _GROUP_OF_BYTE[list(_members), _k] = 1

STATISTICS = (
    *_BYTE_GROUPS,
    "bytes",
    "entropy",
    "words",
    "word_bytes",
    "word_bytes_spread",
    "longest_word",
    "short_words",
    "different_words",
    "commonest_word",
    "repeated_triples",
    "repeated_lines",
    "line_words",
)


def _word_statistics(hashes: np.ndarray, lengths: np.ndarray, lines: np.ndarray) -> list[float]:
    n = len(hashes)
    if not n:
        return [0.0] * 10
    counts = np.unique(hashes, return_counts=True)[1]
    triples = sequence_hashes(hashes, 3)
    different_triples = len(np.unique(triples)) if len(triples) else 0
    return [
        np.log1p(n),
        lengths.mean(),
        lengths.std(),
        np.log1p(lengths.max()),
        (lengths <= 3).mean(),
        len(counts) / n,
        counts.max() / n,
        1 - different_triples / max(1, len(triples)),
        1 - len(np.unique(lines)) / max(1, len(lines)),
        np.log1p(n / max(1, len(lines))),
    ]


def text_statistics(texts: list[str | None]) -> np.ndarray:
    """One row per text with the values named in STATISTICS. A missing text counts as empty, all zeros."""
    out = np.zeros((len(texts), len(STATISTICS)), dtype=np.float32)
    for first, data, offsets in text_slabs(texts):
        starts, ends = word_spans(data)
        hashes = span_hashes(data, starts, ends)
        word_at = np.searchsorted(starts, offsets)
        breaks = np.flatnonzero(data == 0x0A)
        line_starts = np.concatenate(([0], breaks[:-1] + 1))
        filled = breaks > line_starts
        line_starts, line_ends = line_starts[filled], breaks[filled]
        line_hashes = span_hashes(data, line_starts, line_ends)
        line_at = np.searchsorted(line_starts, offsets)
        for k in range(len(offsets) - 1):
            size = int(offsets[k + 1] - offsets[k]) - 1
            if not size:
                continue
            share = np.bincount(data[offsets[k] : offsets[k + 1] - 1], minlength=256) / size
            seen = share[share > 0]
            words = slice(word_at[k], word_at[k + 1])
            out[first + k] = [
                *(share @ _GROUP_OF_BYTE),
                np.log1p(size),
                -(seen * np.log2(seen)).sum(),
                *_word_statistics(hashes[words], (ends - starts)[words], line_hashes[line_at[k] : line_at[k + 1]]),
            ]
    return out


@dataclass
class BoostedTrees:
    """Trees for a yes-or-no label, node after node in flat arrays.

    A row at node n goes on to ``child[n]``, or to the node after it if its value of statistic
    ``column[n]`` is above ``cut[n]``. Leaves lead to themselves. The sum of the leaves' ``value`` and
    ``start`` is the log-odds of the label.
    """

    start: float
    roots: np.ndarray
    column: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Learn from one row of statistics and one label, 0 or 1, per document."""
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3) if len(y) else 0.5
        start = float(np.log(share / (1 - share)))
        inner = np.linspace(0, 1, BINS + 1)[1:-1]
        cuts = [np.unique(np.quantile(column, inner)) for column in x.T] if len(y) else []
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)], axis=1) if cuts else None
        nodes: dict[str, list] = {"column": [], "cut": [], "child": [], "value": []}
        roots, odds = [], np.full(len(y), start)
        for _ in range(TREES if len(y) and y.min() != y.max() else 0):
            p = 1 / (1 + np.exp(-odds))
            roots.append(len(nodes["value"]))
            odds += _grow_tree(nodes, binned, cuts, p - y, p * (1 - p))
        kinds = {"column": np.int16, "cut": np.float32, "child": np.int32, "value": np.float32}
        return BoostedTrees(start, np.array(roots, np.int32), **{k: np.array(v, kinds[k]) for k, v in nodes.items()})

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        at = np.tile(self.roots, (len(x), 1))
        row = np.arange(len(x))[:, None]
        for _ in range(DEPTH if len(self.roots) else 0):
            at = self.child[at] + (x[row, self.column[at]] > self.cut[at])
        odds = self.start + (self.value[at].sum(axis=1, dtype=np.float64) if len(self.roots) else np.zeros(len(x)))
        return 1 / (1 + np.exp(-odds))


def _grow_tree(nodes: dict[str, list], binned: np.ndarray, cuts: list, slope: np.ndarray, bend: np.ndarray) -> np.ndarray:
    """Add one tree for gradients ``slope`` and ``bend``; returns the value of each row's leaf."""

    def add(g: float, h: float) -> int:
        here = len(nodes["value"])
        for name, v in (("column", 0), ("cut", np.inf), ("child", here), ("value", -PACE * g / (h + WEIGHT_DECAY))):
            nodes[name].append(v)
        return here

    n, columns = binned.shape
    open_nodes = np.array([add(slope.sum(), bend.sum())])
    at = np.zeros(n, dtype=np.int64)  # place in open_nodes, -1 once a row has reached its leaf
    leaf = np.full(n, open_nodes[0])
    for _ in range(DEPTH):
        rows = np.flatnonzero(at >= 0)
        cell = (at[rows, None] * columns + np.arange(columns)) * BINS + binned[rows]
        shape = len(open_nodes), columns, BINS
        g, h = (np.bincount(cell.ravel(), np.repeat(v[rows], columns), np.prod(shape)).reshape(shape) for v in (slope, bend))
        left_g, left_h = g.cumsum(axis=2), h.cumsum(axis=2)
        all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]
        right_g, right_h = all_g - left_g, all_h - left_h
        gain = sum(a**2 / (b + WEIGHT_DECAY) for a, b in ((left_g, left_h), (right_g, right_h)))
        gain = np.where(np.minimum(left_h, right_h) >= LEAST_WEIGHT, gain - all_g**2 / (all_h + WEIGHT_DECAY), 0)
        best = gain.reshape(len(open_nodes), -1).argmax(axis=1)
        following, moves = [], np.full((len(open_nodes), 3), -1)
        for k, (column, place) in enumerate(zip(*np.divmod(best, BINS), strict=True)):
            if gain[k, column, place] <= 1e-6:
                continue
            left = add(left_g[k, column, place], left_h[k, column, place])
            add(right_g[k, column, place], right_h[k, column, place])
            here = open_nodes[k]
            nodes["column"][here], nodes["cut"][here], nodes["child"][here] = column, cuts[column][place], left
            moves[k] = column, place, len(following)
            following += [left, left + 1]
        column, place, first = moves[at[rows]].T
        goes_on = column >= 0
        at[rows[~goes_on]] = -1
        rows = rows[goes_on]
        at[rows] = first[goes_on] + (binned[rows, column[goes_on]] > place[goes_on])
        if not following:
            break
        open_nodes = np.array(following)
        leaf[rows] = open_nodes[at[rows]]
    return np.array(nodes["value"])[leaf]


def learn_quality(docs: DataFrame, labels: DataFrame) -> BoostedTrees:
    """Train on documents (doc_id, text) with a row in ``labels`` (doc_id, quality 0 or 1).

    At most about SAMPLE_PER_LABEL documents of each label are used, chosen by a hash of their ids;
    of an id with both labels, 1 counts. Statistics are taken where the texts are, and one task fits
    the trees. With one label only, or none, the model scores every text alike.
    """
    marked = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    counts = {r["quality"]: r["count"] for r in marked.groupBy("quality").count().collect()}
    many = F.when(F.col("quality") == 1, counts.get(1, 0)).otherwise(counts.get(0, 0))
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / float(1 << 63)
    sample = F.broadcast(marked.where(place * many <= SAMPLE_PER_LABEL))  # bounded by the two sample sizes

    def describe(batches):
        for batch in batches:
            found = text_statistics(batch.column("text").to_pylist())
            columns = [pa.array(column, pa.float32()) for column in found.T]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), *columns], names=["quality", *STATISTICS])

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["quality", *STATISTICS])  # the same model for any order of rows
        model = BoostedTrees.fit(rows[list(STATISTICS)].to_numpy(), rows["quality"].to_numpy(np.float64))
        return pd.DataFrame({"model": [pickle.dumps(model)]})

    schema = "quality int, " + ", ".join(f"{name} float" for name in STATISTICS)
    found = (
        docs.select("doc_id", F.col("text").cast("string").alias("text"))
        .join(sample, "doc_id")
        .select(F.col("quality").cast("int").alias("quality"), "text")
        .mapInArrow(describe, schema)
        .groupBy(F.lit(0).alias("all"))
        .applyInPandas(train, "model binary")
        .collect()
    )
    if found:
        return pickle.loads(found[0]["model"])
    return BoostedTrees.fit(np.empty((0, len(STATISTICS))), np.empty(0))


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for each row of ``docs``, by its whole text.

    Missing texts count as empty, and get the score of an empty text. Repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            found = shared.value.score(text_statistics(batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(score, f"doc_id {kind}, score double")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents, learned from two of three folds; ``held_out`` marks the third."""
    model = learn_quality(docs, labels.where(fold("doc_id", 3) != 1))
    return score_quality(docs, model).select(
        "doc_id",
        (F.coalesce(fold("doc_id", 3), F.lit(0)) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
