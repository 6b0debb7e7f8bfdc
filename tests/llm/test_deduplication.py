"""Repeated text and similar documents against brute force."""

import hashlib

import numpy as np

from ledgerwise.llm import jaccard_join
from ledgerwise.llm.jaccard_join import (
    keep_one_per_group,
    min_hashes,
    near_duplicates,
    required_matches,
    shared_buckets,
    shingle_sets,
)
from ledgerwise.llm.repeated_text import bucket_of, crowded_anchors, repeated_text_report, segments, suffix_array
from tests.llm.rows import frame, simple, words


def test_suffix_array_sorts_all_suffixes():
    rng = np.random.default_rng(5)
    for size, letters in ((1, 2), (60, 1), (500, 2), (800, 5), (500, 250)):
        data = rng.integers(0, letters, size).astype(np.uint8)
        text = data.tobytes()
        assert suffix_array(data, depth=size + 8).tolist() == sorted(range(size), key=lambda k: text[k:])


def _remove_repeats(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            piece = data[at : at + 100]
            if piece in seen:
                gone[at : at + 100] = b"\x01" * 100
            seen.add(piece)
        spans = len([run for run in bytes(gone).split(b"\x00") if run])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out.append((len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_repeated_text_matches_brute_force(spark):
    line = words(9, 25)
    texts = [words(k, 80) for k in range(12)]
    texts += [words(3, 80), words(4, 40) + " " + words(50, 9) + " " + words(4, 80)[200:], None, "short"]
    texts += [words(60 + k, 12) + " " + line + " " + words(90 + k, 12) for k in range(15)]
    texts += ["ab" * 400, words(70, 30) * 3, "é" * 120, "é" * 50]
    got = {r.doc_id: tuple(r)[1:] for r in repeated_text_report(simple(spark, texts)).collect()}
    assert [got[k] for k in range(len(texts))] == _remove_repeats(texts)


def test_a_line_shared_by_many_documents_is_spread_over_tasks(spark):
    line = words(9, 40)
    texts = [f"{words(100 + k, 30)} {line} {words(900 + k % 250, 30)}" for k in range(300)]
    texts += [texts[5], line * 3, None, words(3, 80)]
    docs = simple(spark, texts)
    common = crowded_anchors(docs, 50)
    found = segments(texts, np.arange(len(texts)), np.zeros(len(texts), dtype=np.int64))
    together = np.bincount(bucket_of(found, 64, common[:0])).max()
    assert len(common) and together >= 300 > 3 * np.bincount(bucket_of(found, 64, common)).max()
    got = {r.doc_id: tuple(r)[1:] for r in repeated_text_report(docs, crowded=50).collect()}
    assert [got[k] for k in range(len(texts))] == _remove_repeats(texts)


def _shingles(text):
    found = text.lower().split()
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def test_links_and_groups_match_brute_force(spark):
    texts = [words(k, 100) for k in range(8)]
    for k in range(30):  # one group of many different near copies
        changed = words(0, 100).split()
        changed[3 * k] = f"other{k}"
        texts.append(" ".join(changed))
    texts += [texts[0], texts[0].upper(), words(1, 50), "a b c", "A b  c", "", None]
    sets = [_shingles(t or "") for t in texts]
    links, group = [0] * len(texts), list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in near_duplicates(simple(spark, texts)).collect()}
    assert [got[k].n_links for k in range(len(texts))] == links
    assert [got[k].class_id for k in range(len(texts))] == group
    kept = {r.doc_id for r in keep_one_per_group(simple(spark, texts)).collect()}
    assert kept == set(group)


def test_blocks_of_a_large_bucket_lose_and_repeat_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 4)
    test_links_and_groups_match_brute_force(spark)


def test_different_texts_under_one_id_keep_their_own_links(spark):
    first, second = words(1, 80), words(2, 80)
    rows = [(5, first), (5, second), (6, first + " more"), (7, second + " more"), (8, words(3, 80))]
    docs = frame(spark, [(k, t, None, "s", 0, "", 0) for k, t in rows])
    assert {(r.doc_id, r.class_id) for r in near_duplicates(docs).collect()} == {(5, 5), (6, 5), (7, 5), (8, 8)}


def test_a_chain_of_weakly_similar_texts_costs_as_much_as_it_is_long(spark):
    def compared(length: int) -> int:
        stream = words(4, 40 * length + 120, kinds=4000).split()
        sets = shingle_sets([" ".join(stream[40 * k : 40 * k + 120]) for k in range(length)])
        rows = [(k, bytearray(h.tobytes())) for k, h in enumerate(min_hashes(sets))]
        buckets = shared_buckets(spark.createDataFrame(rows, "set_id long, hashes binary")).groupBy("bucket").count()
        return sum(r["count"] * (r["count"] - 1) // 2 for r in buckets.collect())

    short, long = compared(100), compared(400)
    assert short > 100 and long < 6 * short


def test_fewer_matches_suffice_early_on():
    needed = required_matches(0.8, 1e-6)
    assert list(needed) == sorted(needed) and needed[0] <= 2 and needed[-1] > 48
