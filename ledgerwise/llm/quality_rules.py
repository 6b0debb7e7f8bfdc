"""Quality filtering by weak supervision.

Each rule looks at one measure of a text and votes against it or abstains.
Expectation-maximisation over the vote patterns of the whole corpus estimates how
often each rule speaks up on good and on bad documents, and the posterior
probability of being good decides whether a document stays.

The work is one Arrow pass per use of the votes. Only the table of distinct
vote patterns, at most two to the power of the number of rules, reaches the
driver, whatever the size of the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.llm.hashing import sequence_hashes, span_hashes, text_slabs, word_spans

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_bare_words",
    "n_capitals",
    "n_letters",
    "n_marks",
    "n_echoes",
)
REPEAT_WINDOW = 8
_SCHEMA = T.StructType([T.StructField(name, T.LongType()) for name in MEASURES])

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_CAPITALS = np.zeros(256, dtype=bool)
_CAPITALS[ord("A") : ord("Z") + 1] = True
# ASCII letters, and the first byte of any character beyond ASCII.
_LETTERS = _CAPITALS.copy()
_LETTERS[ord("a") : ord("z") + 1] = True
_LETTERS[0xC0:] = True
_INSIDE_CHARACTER = np.zeros(256, dtype=bool)
_INSIDE_CHARACTER[0x80:0xC0] = True


def _between(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of set flags between neighbouring offsets."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside a window of eight words that occurs more than once."""
    windows = sequence_hashes(hashes, REPEAT_WINDOW)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(len(windows), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    at = np.flatnonzero(again)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + REPEAT_WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1]) > 0))


def measure_texts(texts: list[str | None]) -> dict[str, np.ndarray]:
    """The measures of each text, by name; all zero for a missing or empty text."""
    found = {name: np.zeros(len(texts), dtype=np.int64) for name in MEASURES}
    for first, data, offsets in text_slabs(texts):
        rows = slice(first, first + len(offsets) - 1)
        starts, ends = word_spans(data)
        hashes = span_hashes(data, starts, ends)
        word_at = np.searchsorted(starts, offsets)
        inside = np.zeros(len(data), dtype=np.int8)
        inside[starts] = 1
        inside[ends] -= 1
        in_word = np.cumsum(inside, dtype=np.int8).astype(bool)
        letter_total = np.concatenate(([0], np.cumsum(_LETTERS[data], dtype=np.int64)))
        bare = letter_total[ends] == letter_total[starts]
        found["n_words"][rows] = np.diff(word_at)
        found["word_chars"][rows] = _between(in_word & ~_INSIDE_CHARACTER[data], offsets)
        found["n_symbols"][rows] = _between(_SYMBOLS[data], offsets)
        found["n_capitals"][rows] = _between(_CAPITALS[data], offsets)
        found["n_letters"][rows] = letter_total[offsets[1:]] - letter_total[offsets[:-1]]
        bare_total = np.concatenate(([0], np.cumsum(bare, dtype=np.int64)))
        found["n_bare_words"][rows] = np.diff(bare_total[word_at])
        echoes = np.zeros(len(hashes) + 1, dtype=np.int64)
        np.cumsum(hashes[1:] == hashes[:-1], out=echoes[2:])
        second = np.minimum(word_at[:-1] + 1, word_at[1:])
        found["n_echoes"][rows] = echoes[word_at[1:]] - echoes[second]
        breaks = np.flatnonzero(data == 0x0A)
        line_starts = np.concatenate(([0], breaks[:-1] + 1))
        worded = np.searchsorted(starts, breaks) > np.searchsorted(starts, line_starts)
        line_hashes = span_hashes(data, line_starts[worded], breaks[worded])
        line_at = np.searchsorted(line_starts[worded], offsets)
        for k in range(len(offsets) - 1):
            lines = line_hashes[line_at[k] : line_at[k + 1]]
            found["n_lines"][first + k] = len(lines)
            if len(lines) > 1:
                found["n_dup_lines"][first + k] = len(lines) - len(set(lines.tolist()))
            found["n_repeat_words"][first + k] = _repeated_words(hashes[word_at[k] : word_at[k + 1]])
    found["n_marks"] = found["word_chars"] - found["n_letters"]
    return found


@F.arrow_udf(_SCHEMA)
def _measures(texts: pa.Array) -> pa.Array:
    found = measure_texts(texts.to_pylist())
    return pa.StructArray.from_arrays([pa.array(found[name]) for name in MEASURES], names=list(MEASURES))


# Evaluated once per row: Spark must not copy the call into a filter above it.
_measures = _measures.asNondeterministic()


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``part`` makes up at least ``bad`` times ``whole``; else abstains."""

    name: str
    part: str
    whole: str
    bad: float


# Several rules look at the same fault from different sides, so that their agreement
# tells the estimation which of them to trust.
RULES = (
    Rule("symbols", "n_symbols", "n_words", bad=0.2),
    Rule("marks", "n_marks", "word_chars", bad=0.25),
    Rule("words without letters", "n_bare_words", "n_words", bad=0.2),
    Rule("capitals", "n_capitals", "n_letters", bad=0.5),
    Rule("long words", "word_chars", "n_words", bad=15.0),
    Rule("repeated passages", "n_repeat_words", "n_words", bad=0.3),
    Rule("echoed words", "n_echoes", "n_words", bad=0.4),
    Rule("repeated lines", "n_dup_lines", "n_lines", bad=0.5),
)


def vote(rule: Rule, measures: str = "measures") -> Column:
    """1 where the rule votes bad, else 0: it abstains, also when there is nothing to measure."""
    part, whole = F.col(f"{measures}.{rule.part}"), F.col(f"{measures}.{rule.whole}")
    return F.when((whole > 0) & (part >= rule.bad * whole), 1).otherwise(0)


@dataclass(frozen=True)
class VoteModel:
    """Log-odds of a good document, and what each rule's abstention or vote adds to them."""

    prior_log_odds: float
    weights: tuple[tuple[float, float], ...]

    def probability(self, votes: list[Column]) -> Column:
        """Posterior probability that a document with these votes is good."""
        total = F.lit(self.prior_log_odds)
        for ballot, (abstained, against) in zip(votes, self.weights, strict=True):
            total = total + F.when(ballot > 0, against).otherwise(abstained)
        return 1.0 / (1.0 + F.exp(-total))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 500) -> VoteModel:
    """Expectation-maximisation over distinct vote patterns and how many documents cast each.

    Documents with a vote against them start out as probably bad. The pseudo-counts say
    what is known of a rule before any document: it rarely speaks against good ones.
    """
    n_rules = patterns.shape[1]
    if not len(counts):
        return VoteModel(math.log(9.0), ((0.0, 0.0),) * n_rules)
    good = np.where(patterns.any(axis=1), 0.1, 0.99)
    for _ in range(rounds):
        mass_good, mass_bad = (counts * good).sum() + 9, (counts * (1 - good)).sum() + 1
        speaks_good = ((counts * good) @ patterns + 0.01) / (mass_good - 8)
        speaks_bad = ((counts * (1 - good)) @ patterns + 0.3) / mass_bad
        against = np.log(speaks_good / speaks_bad)
        abstained = np.log((1 - speaks_good) / (1 - speaks_bad))
        prior = math.log(mass_good / mass_bad)
        odds = prior + np.where(patterns > 0, against, abstained).sum(axis=1)
        updated = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        settled = np.abs(updated - good).max() < 1e-9
        good = updated
        if settled:
            break
    return VoteModel(prior, tuple((float(a), float(b)) for a, b in zip(abstained, against, strict=True)))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``measures``; any such column it had is replaced."""
    return docs.withColumn("measures", _measures(F.col(text)))


def fit_quality(docs: DataFrame, text: str = "text") -> VoteModel:
    """Estimate the vote model from every document of the corpus."""
    votes = [vote(rule).alias(f"v{k}") for k, rule in enumerate(RULES)]
    names = [f"v{k}" for k in range(len(RULES))]
    rows = measured(docs.select(text), text).select(*votes).groupBy(*names).count().collect()
    rows.sort()
    patterns = np.array([r[:-1] for r in rows], dtype=int).reshape(-1, len(RULES))
    return fit_votes(patterns, np.array([r[-1] for r in rows], dtype=float))


def base_failed(measures: str = "measures") -> Column:
    """Too few words to judge, or more than 30% of them inside repeated passages."""
    words, repeated = F.col(f"{measures}.n_words"), F.col(f"{measures}.n_repeat_words")
    return (words < 20) | (100 * repeated > 30 * words)


def judge_quality(docs: DataFrame, text: str = "text", floor: float = 0.5) -> DataFrame:
    """``docs`` with ``measures``, ``base_failed``, ``quality`` (probability) and ``kept``.

    Missing and empty texts have no words, so the basic check fails them. Repeated
    rows are judged alike. An empty table gives an empty table. Columns of ``docs`` that
    have one of these four names are replaced.
    """
    model = fit_quality(docs, text)
    votes = [vote(rule) for rule in RULES]
    return (
        measured(docs, text)
        .withColumn("base_failed", base_failed())
        .withColumn("quality", model.probability(votes))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= floor))
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns only."""
    work = docs.select(F.struct(*docs.columns).alias("row"), F.col("text"))
    return judge_quality(work).where("kept").select("row.*")


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document: id, the basic measures, the basic check and the final verdict."""
    return judge_quality(docs.select("doc_id", "text")).select(
        "doc_id",
        *[F.col(f"measures.{m}").alias(m) for m in MEASURES[:5]],
        "base_failed",
        "kept",
        "quality",
    )
