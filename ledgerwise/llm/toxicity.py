"""Toxicity scoring with a bidirectional recurrent network, trained in numpy.

A text is read as words. Each word has two kinds of input: how strongly the whole word, and
how strongly the character sequences inside it, go together with toxic documents in the
training labels. The second kind carries over to inflections and spellings never seen. A
bidirectional GRU reads windows of words, attention pools its states, and a logistic unit gives
the window's probability. All windows of a text are scored, each overlapping the next by half,
and the highest one is the score of the document.

Training uses a bounded sample of labelled documents. While the network learns, a document's
inputs come from statistics of the other folds only, so it never sees its own label in them.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.hashing import span_hashes, text_slabs
from ledgerwise.llm.language_id import HashTable, fold

WINDOW, STRIDE = 32, 16
HIDDEN = 8
INPUTS = 4
SEQUENCES = (4, 5, 6)
# Labelled documents to learn from, of each kind.
SAMPLE_TOXIC, SAMPLE_CLEAN = 1500, 2500
FOLDS = 4

# Bytes of words: ASCII letters and everything beyond ASCII. Texts are lower-cased first.
_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[ord("a") : ord("z") + 1] = True
_WORD_BYTE[0x80:] = True


def _letter_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.concatenate(([False], _WORD_BYTE[data], [False]))
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    return edge[0::2], edge[1::2]


def _sequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character sequences inside words, and the number of the word each is from."""
    hashes, owners = [], []
    for n in SEQUENCES:
        count = np.maximum(ends - starts - n + 1, 0)
        owner = np.repeat(np.arange(len(starts)), count)
        first = np.repeat(np.cumsum(count) - count, count)
        at = starts[owner] + np.arange(len(owner)) - first
        hashes.append(span_hashes(data, at, at + n))
        owners.append(owner)
    return np.concatenate(hashes), np.concatenate(owners)


@dataclass
class Evidence:
    """How far words and character sequences lean towards toxic documents, by hash."""

    words: HashTable
    sequences: HashTable

    @staticmethod
    def _lean(keys: np.ndarray, toxic: np.ndarray, share: float) -> HashTable:
        """Standardised surplus of toxic documents among those that hold each key."""
        known, which, seen = np.unique(keys, return_inverse=True, return_counts=True)
        expected = seen * share
        surplus = (np.bincount(which, toxic, len(known)) - expected) / np.sqrt(expected * (1 - share) + 1)
        lean = np.clip(surplus / 4, -1, 2).astype(np.float32)
        telling = np.abs(lean) > 0.1  # absent keys count as 0
        return HashTable.build(known[telling], lean[telling])

    @staticmethod
    def count(docs: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> Evidence:
        share = float(labels.mean()) if len(labels) else 0.5
        tables = []
        for part in (0, 1):
            keys = [d[part] for d in docs] or [np.empty(0, np.uint64)]
            toxic = np.repeat(labels.astype(float), [len(k) for k in keys] if docs else 0)
            tables.append(Evidence._lean(np.concatenate(keys), toxic, share))
        return Evidence(*tables)

    def inputs(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Input row of each word: lean of the word, highest and mean lean of its sequences, length."""
        hashes = span_hashes(data, starts, ends)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        order = np.argsort(first)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        first, which = first[order], rank[which]
        out = np.zeros((len(first), INPUTS), dtype=np.float32)
        out[:, 0] = _values(self.words, hashes[first])
        found, owner = _sequences(data, starts[first], ends[first])
        lean = _values(self.sequences, found)
        np.maximum.at(out[:, 1], owner, lean)
        out[:, 2] = np.bincount(owner, lean, len(first)) / np.maximum(np.bincount(owner, minlength=len(first)), 1)
        out[:, 3] = np.minimum(ends[first] - starts[first], 20) / 20
        return out[which]


def _values(table: HashTable, keys: np.ndarray) -> np.ndarray:
    if not len(table.values):
        return np.zeros(len(keys), dtype=np.float32)
    rows = table.find(keys)
    return np.where(rows < 0, np.float32(0), table.values[rows])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * 0.5) * 0.5 + 0.5


@dataclass
class Network:
    """Bidirectional GRU with attention pooling and one output.

    Inputs and states are laid out (word, value, window): what one step needs lies together.
    """

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @staticmethod
    def fresh(seed: int = 0, dtype=np.float32) -> Network:
        rng = np.random.default_rng(seed)
        shapes = {"pool": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
        for way in ("f", "b"):
            shapes |= {f"{way}x": (3 * HIDDEN, INPUTS), f"{way}h": (3 * HIDDEN, HIDDEN), f"{way}0": (3 * HIDDEN, 1)}
        scale = {k: 0.3 if k == "out" or k[1] in "xh" else 0.0 for k in shapes}
        return Network({k: (rng.normal(size=s) * scale[k]).astype(dtype) for k, s in shapes.items()})

    def _read(self, way: str, x: np.ndarray, real: np.ndarray, states: np.ndarray, trace: list | None) -> None:
        """Fill ``states`` with the state after each word, in one reading direction."""
        into, recurrent, bias = (self.weights[way + name] for name in "xh0")
        state = np.zeros((HIDDEN, x.shape[2]), dtype=x.dtype)
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            fed, back = into @ x[t] + bias, recurrent @ state
            gates = _sigmoid(fed[: 2 * HIDDEN] + back[: 2 * HIDDEN])
            keep, reset = gates[:HIDDEN], gates[HIDDEN:]
            new = np.tanh(fed[2 * HIDDEN :] + reset * back[2 * HIDDEN :])
            if trace is not None:
                trace.append((t, state, keep, reset, new, back[2 * HIDDEN :]))
            states[t] = state + (state - new) * (keep - 1) * real[t]
            state = states[t]

    def forward(self, x: np.ndarray, real: np.ndarray, traces: dict | None = None) -> np.ndarray:
        """Probability of each window; ``real`` (word, window) is 1 for words and 0 for padding."""
        paths = {way: [] if traces is not None else None for way in ("f", "b")}
        states = np.empty((len(x), 2 * HIDDEN, x.shape[2]), dtype=x.dtype)
        self._read("f", x, real, states[:, :HIDDEN], paths["f"])
        self._read("b", x, real, states[:, HIDDEN:], paths["b"])
        score = self.weights["pool"] @ states + (real - 1) * 1e9
        share = np.exp(score - score.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tw,thw->hw", share, states)
        if traces is not None:
            traces.update(paths=paths, states=states, share=share, pooled=pooled)
        return _sigmoid(self.weights["out"] @ pooled + self.weights["bias"])

    def gradients(self, x: np.ndarray, real: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean log-loss over the windows and its gradient for every weight."""
        kept: dict = {}
        p = self.forward(x, real, kept)
        loss = -np.mean(labels * np.log(p + 1e-9) + (1 - labels) * np.log(1 - p + 1e-9))
        top = ((p - labels) / len(labels)).astype(x.dtype)
        states, share, pooled = kept["states"], kept["share"], kept["pooled"]
        grads = {"out": pooled @ top, "bias": top.sum(keepdims=True)}
        at_pool = self.weights["out"][:, None] * top
        at_share = np.einsum("thw,hw->tw", states, at_pool)
        at_score = share * (at_share - (share * at_share).sum(axis=0))
        grads["pool"] = np.einsum("tw,thw->h", at_score, states)
        at_states = share[:, None] * at_pool + at_score[:, None] * self.weights["pool"][:, None]
        for k, way in enumerate(("f", "b")):
            recurrent = self.weights[f"{way}h"]
            for name in ("x", "h", "0"):
                grads[way + name] = np.zeros_like(self.weights[way + name])
            carried = np.zeros((HIDDEN, x.shape[2]), dtype=x.dtype)
            for t, before, keep, reset, new, back in reversed(kept["paths"][way]):
                total = carried + at_states[t, k * HIDDEN : (k + 1) * HIDDEN]
                live = total * real[t]
                at_new = live * (1 - keep) * (1 - new**2)
                at_keep = live * (before - new) * keep * (1 - keep)
                at_reset = at_new * back * reset * (1 - reset)
                at_fed = np.concatenate([at_keep, at_reset, at_new])
                at_back = np.concatenate([at_keep, at_reset, at_new * reset])
                grads[f"{way}x"] += at_fed @ x[t].T
                grads[f"{way}0"] += at_fed.sum(axis=1, keepdims=True)
                grads[f"{way}h"] += at_back @ before.T
                carried = total - live + live * keep + recurrent.T @ at_back
        return float(loss), grads

    def train(self, x: np.ndarray, real: np.ndarray, labels: np.ndarray, rounds: int = 12, seed: int = 1) -> None:
        """Adam over shuffled batches of windows."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        step, batch = 0, 64
        size = len(labels)
        rounds = max(rounds, -(-600 * batch // size))
        for _ in range(rounds):
            order = rng.permutation(size)
            for at in range(0, size, batch):
                some = order[at : at + batch]
                _, grads = self.gradients(x[..., some], real[:, some], labels[some])
                step += 1
                for k, g in grads.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g**2 - square[k])
                    pace = 0.01 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    self.weights[k] -= (pace * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(g.dtype)


def windows_of(word_at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of each window, which of them are real, and the text each window is from.

    ``word_at`` has the number of the first word of each text, and the number of all words.
    """
    counts = np.diff(word_at)
    per_text = np.where(counts > 0, np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1, 0)
    owner = np.repeat(np.arange(len(counts)), per_text)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    first = word_at[:-1][owner] + number * STRIDE
    words = first[:, None] + np.arange(WINDOW)
    real = words < word_at[1:][owner][:, None]
    return np.where(real, words, first[:, None]), real, owner


def _laid_out(inputs: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Turn (window, word, value) inputs and (window, word) marks into the network's layout."""
    return np.ascontiguousarray(inputs.transpose(1, 2, 0)), np.ascontiguousarray(real.T).astype(inputs.dtype)


@dataclass
class ToxicityModel:
    evidence: Evidence
    network: Network

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Highest window probability of each text; a text without letters gets 0."""
        out = np.zeros(len(texts))
        for begin, data, offsets in text_slabs([t.lower() if t else t for t in texts], 1 << 19):
            starts, ends = _letter_runs(data)
            if not len(starts):
                continue
            inputs = self.evidence.inputs(data, starts, ends)
            words, real, owner = windows_of(np.searchsorted(starts, offsets))
            for at in range(0, len(words), 2048):
                some = slice(at, at + 2048)
                found = self.network.forward(*_laid_out(inputs[words[some]], real[some]))
                np.maximum.at(out, begin + owner[some], found)
        return out


def _learn(texts: list[str], labels: np.ndarray) -> ToxicityModel | None:
    """Train on texts with 0/1 labels; None unless both labels occur."""
    if not len(labels) or labels.min() == labels.max():
        return None
    slabs = [(data, *_letter_runs(data)) for text in texts for _, data, _ in text_slabs([text.lower()])]
    grams = []
    for data, starts, ends in slabs:
        hashes = span_hashes(data, starts, ends)
        words, first = np.unique(hashes, return_index=True)
        first = np.sort(first)
        grams.append((words, np.unique(_sequences(data, starts[first], ends[first])[0])))
    part = np.empty(len(labels), dtype=int)
    for value in (0, 1):  # both labels in every fold
        rows = np.flatnonzero(labels == value)
        part[rows] = np.arange(len(rows)) % FOLDS
    examples = []
    for k in range(FOLDS):
        others = np.flatnonzero(part != k)
        evidence = Evidence.count([grams[j] for j in others], labels[others])
        for j in np.flatnonzero(part == k):
            data, starts, ends = slabs[j]
            if not len(starts):
                continue
            inputs = evidence.inputs(data, starts, ends)
            words, real, _ = windows_of(np.array([0, len(starts)]))
            lean = np.where(real, inputs[words][:, :, :2].sum(axis=2), 0).max(axis=1)
            # The most suspicious window stands for the document; a clean one also gives an ordinary window.
            picks = {int(lean.argmax())} | (set() if labels[j] else {len(words) // 2})
            examples += [(inputs[words[w]], real[w], labels[j]) for w in picks]
    x, real, y = (np.stack(column) for column in zip(*examples, strict=True))
    network = Network.fresh()
    network.train(*_laid_out(x, real), y.astype(np.float32))
    return ToxicityModel(Evidence.count(grams, labels), network)


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Train on documents (doc_id, text) with a row in ``labels`` (doc_id, toxic 0 or 1).

    At most about SAMPLE_TOXIC and SAMPLE_CLEAN documents are used, chosen by a hash of their ids.
    One task trains the network. Returns None when either kind is missing.
    """
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    limit = F.when(F.col("toxic") == 1, SAMPLE_TOXIC / max(1, counts.get(1, 0))).otherwise(
        SAMPLE_CLEAN / max(1, counts.get(0, 0))
    )
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / float(1 << 63)
    sample = F.broadcast(marked.where(place <= limit))  # bounded by the two sample sizes

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "text"])
        model = _learn(rows["text"].tolist(), rows["toxic"].to_numpy())
        return pd.DataFrame({"model": [pickle.dumps(model)]})

    found = (
        docs.select("doc_id", "text")
        .where("text is not null")
        .join(sample, "doc_id")
        .groupBy(F.lit(0).alias("all"))
        .applyInPandas(train, "model binary")
        .collect()
    )
    return pickle.loads(found[0]["model"]) if found else None


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for each row of ``docs``.

    Missing and empty texts, and every text when there is no model, score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = shared.value.score(texts) if shared.value else np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents, learned from four of five folds; ``held_out`` marks the fifth."""
    model = learn_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id",
        (F.coalesce(fold("doc_id", 5), F.lit(1)) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
