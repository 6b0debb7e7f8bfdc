"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model of four characters, learned from a bounded
sample of labelled documents. The models of all languages share sorted hash arrays: one lookup
finds a character sequence and returns its log-probability in every language. A text goes to the
language with the lowest cross-entropy per character.

Part of the sample is set aside and cut into short pieces to calibrate the result: how sharply a
difference in cross-entropy separates languages, and from which cross-entropy on a text
resembles none of them.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.hashing import mix64

ORDER = 4
DISCOUNT = 0.75
# Documents per language to learn from. More change little: the models count short sequences.
SAMPLE_DOCS = 400
UNKNOWN = "und"
_SPACE, _PAD = 32, 1
_ALPHABET = 1 << 16
_PIECE = 80
_SLAB_CHARS = 1 << 19


@functools.cache
def _letters() -> np.ndarray:
    """For each 16-bit code: itself for letters, a space for everything else."""
    codes = np.full(_ALPHABET, _SPACE, dtype=np.uint64)
    for k in range(_ALPHABET):
        if chr(k).isalpha():
            codes[k] = k
    return codes


def letter_codes(text: str | None) -> np.ndarray:
    """Lower-case letters of a text as codes, anything between them as one space.

    Characters beyond the first plane are folded into 16 bits.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    high = points > 0xFFFF
    codes = _letters()[points & np.uint32(0xFFFF)]
    if high.any():
        folded = 0xA000 + (points[high] & np.uint32(0x0FFF))
        codes[high] = np.where([chr(p).isalpha() for p in points[high]], folded, _SPACE)
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)
    return codes[keep]


def _grams(codes: np.ndarray, order: int) -> np.ndarray:
    """The sequence of ``order`` codes ending at each position from ORDER - 1 on, packed 16 bits each."""
    size = len(codes) - ORDER + 1
    out = np.zeros(max(0, size), dtype=np.uint64)
    for k in range(ORDER - order, ORDER):
        out = (out << np.uint64(16)) | codes[k : k + size]
    return out


def _padded(texts: list[np.ndarray]) -> np.ndarray:
    pad = np.full(ORDER - 1, _PAD, dtype=np.uint64)
    return np.concatenate([x for codes in texts for x in (pad, codes)] or [pad])


@dataclass
class HashTable:
    """Rows of values under 64-bit keys, held in the order of the keys' hashes.

    The first bits of a hash give the place where its stretch of the array begins.
    """

    hashes: np.ndarray
    values: np.ndarray
    begins: np.ndarray
    shift: int
    longest: int

    @staticmethod
    def build(keys: np.ndarray, values: np.ndarray) -> HashTable:
        hashes = mix64(keys)
        order = np.argsort(hashes)
        hashes = hashes[order]
        bits = max(1, int(len(keys)).bit_length())
        begins = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
        longest = int(np.diff(begins).max()) if len(keys) else 0
        return HashTable(hashes, values[order], begins[:-1].astype(np.int32), 64 - bits, longest)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, or -1."""
        found = np.full(len(keys), -1, dtype=np.int32)
        if not len(self.hashes) or not len(keys):
            return found
        hashes = mix64(keys)
        at = self.begins[(hashes >> np.uint64(self.shift)).astype(np.int64)]
        left = None
        for step in range(self.longest):
            rows = np.minimum(at + step, len(self.hashes) - 1)
            hit = self.hashes[rows] == hashes
            where = np.flatnonzero(hit) if left is None else left[hit]
            found[where] = rows[hit]
            stay = ~hit & (self.hashes[rows] < hashes)
            if not stay.any():
                break
            at, hashes = at[stay], hashes[stay]
            left = np.flatnonzero(stay) if left is None else left[stay]
        return found


def count_model(texts: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per order, the sequences of a language and their counts.

    The highest order counts occurrences; lower orders count the different characters seen before.
    """
    top, counts = np.unique(_grams(_padded(texts), ORDER), return_counts=True)
    real = (top & np.uint64(0xFFFF)) != _PAD
    levels = [(top[real], counts[real])]
    for order in range(ORDER - 1, 0, -1):
        mask = np.uint64((1 << (16 * order)) - 1)
        levels.append(np.unique(levels[-1][0] & mask, return_counts=True))
    return levels[::-1]


@dataclass
class LanguageModels:
    """Log-probabilities of known sequences, and back-off weights of contexts, for all languages."""

    languages: list[str]
    grams: list[HashTable] = field(default_factory=list)
    contexts: list[HashTable | None] = field(default_factory=list)
    floor: np.ndarray = field(default_factory=lambda: np.empty(0))
    sharpness: float = 1.0
    limit: float = np.inf

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """One row per position of ``codes`` after the padding, one column per language."""
        return self._score(_grams(codes, ORDER), ORDER)

    def _score(self, keys: np.ndarray, order: int) -> np.ndarray:
        if order == 0:
            return np.broadcast_to(self.floor, (len(keys), len(self.languages)))
        rows = self.grams[order - 1].find(keys)
        out = self.grams[order - 1].values[rows]
        missing = np.flatnonzero(rows < 0)
        if len(missing):
            rest = keys[missing]
            lower = self._score(rest & np.uint64((1 << (16 * (order - 1))) - 1), order - 1)
            if order > 1:
                context = self.contexts[order - 1].find(rest >> np.uint64(16))
                weights = self.contexts[order - 1].values[context]
                lower = lower + np.where(context[:, None] < 0, np.float32(0), weights)
            out[missing] = lower
        return out


def build_models(counted: dict[str, list[tuple[np.ndarray, np.ndarray]]]) -> LanguageModels:
    """Merge the counts of all languages into shared tables of interpolated probabilities."""
    models = LanguageModels(sorted(counted))
    wide = len(models.languages)
    models.floor = np.zeros(wide, dtype=np.float32)
    for order in range(1, ORDER + 1):
        mask = np.uint64((1 << (16 * (order - 1))) - 1)
        keys = np.unique(np.concatenate([counted[name][order - 1][0] for name in models.languages]))
        heads = np.unique(keys >> np.uint64(16))
        weights = np.zeros((len(heads), wide), dtype=np.float32)
        direct = np.zeros((len(keys), wide))
        for k, name in enumerate(models.languages):
            own, counts = counted[name][order - 1]
            head = np.searchsorted(heads, own >> np.uint64(16))
            total = np.bincount(head, counts, len(heads))
            kinds = np.bincount(head, minlength=len(heads))
            direct[np.searchsorted(keys, own), k] = (counts - DISCOUNT) / total[head]
            seen = total > 0
            weights[seen, k] = np.log(DISCOUNT * kinds[seen] / total[seen])
        if order == 1:
            models.floor = weights[0] - np.log(_ALPHABET).astype(np.float32)
            lower = np.broadcast_to(models.floor, direct.shape)
        else:
            lower = models._score(keys & mask, order - 1) + weights[np.searchsorted(heads, keys >> np.uint64(16))]
        values = np.log(direct + np.exp(lower.astype(np.float64))).astype(np.float32)
        models.grams.append(HashTable.build(keys, values))
        models.contexts.append(HashTable.build(heads, weights) if order > 1 else None)
    return models


def mean_costs(models: LanguageModels, texts: list[np.ndarray]) -> np.ndarray:
    """Cross-entropy per character of each text, one column per language."""
    values = models.log_probabilities(_padded(texts))
    lengths = np.array([len(t) for t in texts])
    starts = np.concatenate(([0], np.cumsum(lengths + ORDER - 1)[:-1]))
    # Positions between two texts would end in padding; sums run over a text's own characters.
    bounds = np.stack([starts, starts + lengths], axis=1).reshape(-1)
    padded = np.concatenate([values, np.zeros((1, values.shape[1]), dtype=values.dtype)])
    return -np.add.reduceat(padded, bounds, axis=0, dtype=np.float64)[::2] / lengths[:, None]


def calibrate(models: LanguageModels, pieces: list[np.ndarray], answers: np.ndarray) -> None:
    """Choose the sharpness that gives the known answers the highest likelihood, and the limit
    that one piece in a thousand exceeds in its own language."""
    if not pieces:
        return
    costs = np.concatenate([mean_costs(models, pieces[at : at + 1000]) for at in range(0, len(pieces), 1000)])
    own = costs[np.arange(len(pieces)), answers]
    models.limit = float(np.quantile(own, 0.999)) * 1.05
    apart = costs - costs.min(axis=1, keepdims=True)

    def loss(sharpness: float) -> float:
        mass = np.exp(-sharpness * apart)
        return float(-np.log(np.maximum(mass[np.arange(len(pieces)), answers] / mass.sum(axis=1), 1e-12)).mean())

    models.sharpness = min((float(s) for s in np.geomspace(0.5, 64, 29)), key=loss)


def identify(models: LanguageModels, texts: list[str | None]) -> pd.DataFrame:
    """Language, score and whether the text resembles no known language, for each text."""
    languages = np.array([*models.languages, UNKNOWN], dtype=object)
    best = np.full(len(texts), len(models.languages))
    score, odd = np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
    held, rows, size = [], [], 0
    for k, text in enumerate(texts):
        codes = letter_codes(text)
        if models.languages and (codes != _SPACE).any():
            held.append(codes)
            rows.append(k)
            size += len(codes)
        if held and (size >= _SLAB_CHARS or k == len(texts) - 1):
            costs = mean_costs(models, held)
            lowest = costs.min(axis=1)
            mass = np.exp(-models.sharpness * (costs - lowest[:, None]))
            best[rows] = costs.argmin(axis=1)
            score[rows] = 1 / mass.sum(axis=1)
            odd[rows] = lowest > models.limit
            held, rows, size = [], [], 0
    return pd.DataFrame({"lang_pred": languages[best], "score": score, "unfamiliar": odd})


def fold(doc_id: str, folds: int) -> Column:
    """The fixed fold of a document, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def _count_language(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["key", "text"])
    texts = [letter_codes(t) for t in group["text"]]
    held = texts[::5] if len(texts) >= 5 else []
    levels = count_model([t for k, t in enumerate(texts) if k % 5 or not held])
    pieces = [t[a : a + _PIECE] for t in held for a in range(0, len(t), _PIECE)]
    pieces = [p for p in pieces if (p != _SPACE).sum() >= 10]
    return pd.DataFrame(
        {
            "lang": [group["lang"].iloc[0]],
            "grams": [[keys.tobytes() for keys, _ in levels]],
            "counts": [[counts.astype(np.int64).tobytes() for _, counts in levels]],
            "pieces": [[p.tobytes() for p in pieces]],
        }
    )


def learn_languages(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModels:
    """Learn from ``labelled`` (doc_id, text, lang), about ``sample_docs`` documents per language.

    The sample follows a hash of the id. Each language is counted in one task, and only its counts
    of short sequences come to the driver.
    """
    rows = labelled.where("lang is not null and text is not null").withColumn(
        "key", F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / float(1 << 63)
    )
    totals = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not totals:
        return LanguageModels([])
    share = F.create_map(*[F.lit(x) for name, n in totals.items() for x in (name, min(1.0, sample_docs / n))])
    counted = (
        rows.where(F.col("key") <= F.element_at(share, F.col("lang")))
        .select("lang", "key", "text")
        .groupBy("lang")
        .applyInPandas(
            _count_language, "lang string, grams array<binary>, counts array<binary>, pieces array<binary>"
        )
        .collect()
    )
    found = {
        r["lang"]: [
            (np.frombuffer(g, np.uint64), np.frombuffer(c, np.int64))
            for g, c in zip(r["grams"], r["counts"], strict=True)
        ]
        for r in counted
    }
    models = build_models({name: levels for name, levels in found.items() if len(levels[0][0])})
    pairs = [
        (np.frombuffer(p, np.uint64), models.languages.index(r["lang"]))
        for r in counted
        if r["lang"] in models.languages
        for p in r["pieces"]
    ]
    calibrate(models, [p for p, _ in pairs], np.array([a for _, a in pairs], dtype=int))
    return models


def predict_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``unfamiliar`` for each row of ``docs``.

    A missing text, or one without a letter, is ``und`` with score 0. Only the text counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches):
        for batch in batches:
            found = identify(shared.value, batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(found[c]) for c in found)], names=["doc_id", *found]
            )

    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, unfamiliar boolean"
    )


def language_report(docs: DataFrame) -> DataFrame:
    """Predictions for all documents, learned from three of four folds; ``held_out`` marks the fourth."""
    models = learn_languages(docs.select("doc_id", "text", "lang").where(fold("doc_id", 4) != 2))
    return predict_languages(docs, models).select(
        "doc_id", (F.coalesce(fold("doc_id", 4), F.lit(0)) == 2).alias("held_out"), "lang_pred", "score", "unfamiliar"
    )
