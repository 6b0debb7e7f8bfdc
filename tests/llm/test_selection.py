"""Decontamination, mixing, sharding and quality rules against direct calculation."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerwise.llm.decontamination import find_leaks
from ledgerwise.llm.mixing import Mixture, mix_documents, mixture_report
from ledgerwise.llm.quality_rules import fit_votes, quality_report
from ledgerwise.llm.sharding import shard_report
from tests.llm.rows import simple, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text):
    found = text.lower().split()
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def test_leaks_match_exact_containment(spark):
    items = [words(100 + k, 12 + 9 * k) for k in range(6)] + ["too short", None, ""]
    texts = [words(k, 400) for k in range(6)]
    texts[1] += " " + items[0].upper() + " end"
    texts[2] = items[5] + "\n" + texts[2] + "\n" + items[3]
    texts[3] += " " + " ".join(items[5].split()[:-4])  # most of an item
    texts[4] += " " + " ".join(items[5].split()[:20])  # too little of it
    texts += ["", None, items[2], "too  Short\n", "it is too short", " \n"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.containment for r in find_leaks(simple(spark, texts), benchmark).collect()}
    want = {}
    for i, item in enumerate(items):
        wanted = _shingles(item or "")
        for d, text in enumerate(texts):
            share = len(wanted & _shingles(text or "")) / len(wanted) if wanted else 0
            if share >= 0.8:
                want[d, i] = pytest.approx(share)
    assert got == want and len(want) == 6


def _targets(sizes, mixture):
    """Hand out the budget by weight, and what full sources leave over again, until it is gone."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: mixture.weights[k % len(mixture.weights)] for k, s in enumerate(order)}
    target, rest, free = dict.fromkeys(order, 0.0), mixture.share * sum(sizes.values()), set(order)
    while rest > 1e-6 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += rest * weight[s] / total
        rest = sum(max(0.0, target[s] - mixture.most * sizes[s]) for s in free)
        full = {s for s in free if target[s] >= mixture.most * sizes[s]}
        for s in full:
            target[s] = mixture.most * sizes[s]
        free -= full
    return target


def test_mixture_comes_near_its_targets(spark):
    sources = [["b", "a", None, "d", "c"][min(k % 9, 4)] for k in range(600)]
    texts = [words(k, 5 + k % 30) if k % 50 else None for k in range(600)]
    docs = simple(spark, texts, sources)
    rows = mixture_report(docs).collect()
    sizes, taken, stated = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len(WORD.findall(texts[r.doc_id] or "")) and 0 <= r.taken <= 2 * r.size
        sizes[sources[r.doc_id]] += r.size
        taken[sources[r.doc_id]] += r.taken
        stated[sources[r.doc_id]] = (r.source_size, r.target)
    wanted = _targets(sizes, Mixture())
    for source, size in sizes.items():
        assert stated[source] == (size, pytest.approx(wanted[source]))
        assert abs(taken[source] - wanted[source]) <= 35
    times = Counter(r.doc_id for r in mix_documents(docs).collect())
    assert times == {r.doc_id: r.taken // r.size for r in rows if r.taken} | {
        d: n for d, n in times.items() if texts[d] is None
    }


def test_shards_are_level_and_hold_every_source_in_proportion(spark):
    sources = ["hot" if k % 3 else f"s{k % 4}" for k in range(1000)]
    texts = [words(k, k % 12) for k in range(1000)]
    rows = shard_report(simple(spark, texts, sources), shards=7).collect()
    assert len(rows) == 1000
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
        assert r.size == len(texts[r.doc_id].encode()) + 8 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
    assert sorted(by_shard) == list(range(7))
    assert {len(part) for part in by_shard.values()} <= {142, 143}
    for part in by_shard.values():
        assert sorted(r.slot for r in part) == list(range(len(part)))
        mix = Counter(r.source for r in part)
        for source, total in Counter(sources).items():
            assert abs(mix[source] - total / 7) <= 2
    again = {r.doc_id: (r.shard, r.slot) for r in shard_report(simple(spark, texts, sources), shards=7).collect()}
    assert again == {r.doc_id: (r.shard, r.slot) for r in rows}


def _measures(text):
    found = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = defaultdict(list)
    for k in range(len(found) - 7):
        windows[tuple(found[k : k + 8])].append(k)
    covered = {k + j for places in windows.values() if len(places) > 1 for k in places for j in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(covered)


def test_a_rule_that_fires_at_random_is_outvoted():
    rng = np.random.default_rng(2)
    bad = rng.random(20_000) < 0.15
    votes = np.stack([bad & (rng.random(len(bad)) < share) for share in (0.9, 0.8, 0.85)] + [rng.random(len(bad)) < 0.3], axis=1)
    patterns, counts = np.unique(votes.astype(int), axis=0, return_counts=True)
    model = fit_votes(patterns, counts.astype(float))

    def good(*ballot):
        odds = model.prior_log_odds + sum(w[v] for w, v in zip(model.weights, ballot, strict=True))
        return 1 / (1 + np.exp(-odds))

    assert good(0, 0, 0, 1) > 0.95 and good(1, 1, 0, 0) < 0.05


def test_quality_measures_are_exact_and_junk_goes(spark):
    good = [words(k, 40 + k).capitalize() + "." for k in range(150)]
    # Junk made up for the test: symbols after each word, shouting, and one passage over and over.
    junk = [re.sub(r"(\w) ", r"\1$$$ ", words(200 + k, 60)) for k in range(8)]
    junk += [words(300 + k, 60).upper().replace(" ", "!! ") for k in range(8)]
    junk += [(words(400 + k, 9) + "\n") * 9 for k in range(8)]
    texts = good + junk + ["", None, "\n \x0b é # \n é # \n"]
    rows = {r.doc_id: r for r in quality_report(simple(spark, texts)).collect()}
    for k, text in enumerate(texts):
        r = rows[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measures(text or "")
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept == (k < len(good))
