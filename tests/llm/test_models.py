"""Language, toxicity and personal data: held-out accuracy, gradients, and exact patterns."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerwise.llm.language_id import (
    ORDER,
    UNKNOWN,
    build_models,
    count_model,
    identify,
    language_report,
    learn_languages,
    letter_codes,
)
from ledgerwise.llm.personal_data import (
    FieldWeights,
    describe,
    find_personal_data,
    learn_weights,
    passes_luhn,
    pattern_spans,
)
from ledgerwise.llm.quality_model import STATISTICS, BoostedTrees, quality_scores, text_statistics
from ledgerwise.llm.toxicity import INPUTS, Network, toxicity_report, windows_of
from tests.llm.rows import words


def test_held_out_languages_are_recognised(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = [r for r in language_report(docs).join(docs.select("doc_id", "lang", "n_chars"), "doc_id").collect() if r.held_out]
    assert np.mean([r.lang_pred == r.lang for r in rows if r.n_chars >= 50]) > 0.99
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_have_no_language(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(-1, None, None), (-2, "", "en"), (-3, "12 + 3 = ...", "en")], docs.schema)
    found = {r.doc_id: r for r in language_report(docs.union(odd)).where("doc_id < 0").collect()}
    assert {r.lang_pred for r in found.values()} == {UNKNOWN} and {r.score for r in found.values()} == {0.0}


def _direct_probability(counts, context, letter, discount=0.75):
    """Interpolated Kneser-Ney from plain counters of sequences, one per length."""
    if len(counts) == 0:
        return 1 / 65536
    own = {k: n for k, n in counts[-1].items() if k[:-1] == context}
    shorter = _direct_probability(counts[:-1], context[1:], letter)
    if not own:
        return shorter
    total = sum(own.values())
    return max(own.get((*context, letter), 0) - discount, 0) / total + discount * len(own) / total * shorter


def test_language_probabilities_match_a_direct_count():
    texts = [letter_codes(t) for t in ("banana bandana", "an ant and a banner", "b")]
    pads = (1,) * (ORDER - 1)
    counts = [Counter() for _ in range(ORDER)]
    for text in texts:
        line = (*pads, *text.tolist())
        counts[-1].update(line[k : k + ORDER] for k in range(len(text)))
    for k in range(ORDER - 1, 0, -1):
        counts[k - 1].update(key[1:] for key in counts[k])
    models = build_models({"xx": count_model(texts)})
    for line in ("a banana", "unseen bandanna"):
        codes = letter_codes(line)
        padded = (*pads, *codes.tolist())
        got = models.log_probabilities(np.array(padded, dtype=np.uint64))[:, 0]
        want = [np.log(_direct_probability(counts, padded[k : k + ORDER - 1], padded[k + ORDER - 1])) for k in range(len(codes))]
        assert got == pytest.approx(want, abs=1e-4)


def test_calibration_reads_whole_texts(spark):
    """Every text opens with the same long notice, so only what follows tells the languages apart."""
    notice = "copyright notice all rights reserved " * 40
    rows = [(k, notice + words(k, 200, 400 if k % 2 else 90), "one" if k % 2 else "two") for k in range(60)]
    models = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    # What follows the notice is harder to foresee, and must lie within the limit all the same.
    found = identify(models, [words(900 + k, 30, 400) for k in range(20)])
    assert not found["unfamiliar"].any()


def test_network_gradients_match_differences():
    network, rng = Network.fresh(dtype=np.float64), np.random.default_rng(0)
    x, real, labels = rng.normal(size=(6, INPUTS, 5)), np.ones((6, 5)), np.array([0, 1, 1, 0, 1.0])
    real[3:, 0] = 0
    _, grads = network.gradients(x, real, labels)
    for name, weight in network.weights.items():
        at = tuple(rng.integers(0, n) for n in weight.shape)
        losses = []
        for shift in (1e-5, -2e-5):
            weight[at] += shift
            losses.append(network.gradients(x, real, labels)[0])
        weight[at] += 1e-5
        assert abs((losses[0] - losses[1]) / 2e-5 - grads[name][at]) < 1e-6


def test_windows_cover_every_word_and_overlap():
    words, real, owner = windows_of(np.array([0, 0, 5, 105, 137]))
    assert owner.tolist() == [1, 2, 2, 2, 2, 2, 2, 3]
    for text, (first, last) in {1: (0, 5), 2: (5, 105), 3: (105, 137)}.items():
        assert set(words[(owner == text)][real[owner == text]]) == set(range(first, last))


def test_held_out_toxic_documents_score_high(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = toxicity_report(docs, labels).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == 1 for r in rows if r.toxic == 1]) > 0.85
    assert np.mean([r.predicted == 0 for r in rows if r.toxic == 0]) > 0.96


def test_held_out_low_quality_documents_score_low(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = quality_scores(docs, labels).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == 0 for r in rows if r.quality == 0]) > 0.97
    assert np.mean([r.predicted == 1 for r in rows if r.quality == 1]) > 0.99


def test_trees_learn_what_no_single_value_tells():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(6000, 5)).astype(np.float32)
    y = ((x[:, 0] > 0) ^ (x[:, 3] > 0.5)).astype(float)
    model = BoostedTrees.fit(x[:4000], y[:4000])
    assert np.mean((model.score(x[4000:]) > 0.5) == y[4000:]) > 0.97


def test_flat_trees_give_the_same_scores_as_walking_each_tree():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 4)).astype(np.float32)
    model = BoostedTrees.fit(x, (x[:, 1] + rng.normal(size=500) > 0).astype(float))
    for row, score in zip(x, model.score(x), strict=True):
        odds = model.start
        for node in model.roots:
            while model.child[node] != node:
                node = model.child[node] + int(row[model.column[node]] > model.cut[node])
            odds += float(model.value[node])
        assert abs(1 / (1 + np.exp(-odds)) - score) < 1e-6


def test_one_label_or_none_scores_every_text_alike():
    empty = BoostedTrees.fit(np.empty((0, 3)), np.empty(0))
    assert empty.score(np.ones((2, 3))).tolist() == [0.5, 0.5]
    only = BoostedTrees.fit(np.ones((9, 3)), np.ones(9))
    assert (only.score(np.zeros((2, 3))) > 0.99).all()


def test_statistics_count_the_whole_text():
    text = "One two two.\nOne two two.\n!!"
    values = dict(zip(STATISTICS, text_statistics([None, text, ""])[1].tolist(), strict=True))
    assert values["cry"] == pytest.approx(2 / len(text)) and values["line"] == pytest.approx(2 / len(text))
    assert values["repeated_lines"] == pytest.approx(1 / 3) and values["different_words"] == pytest.approx(4 / 7)
    assert not text_statistics([None, ""]).any()


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


def test_pattern_spans_equal_plain_searches():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choices("ab1234567890123.@+- ()%é", k=rng.randint(0, 60)))
        assert [tuple(s) for s in pattern_spans(text)] == _plain_spans(text)


def test_second_mentions_take_the_label_of_the_first():
    # Contact details made up for the test.
    cases = {
        "call +1 (555) 010-1234 or (555) 010-1234": "phone:5:22,phone:27:40",
        "anna.smith@shop.example wrote; anna.smith left": "email:0:23,email:31:41",
        "call +1 (555) 010-1234, or 5550101234. 2 days": "phone:5:22,phone:27:37",
        "call +1 (555) 010-1234, or 7 5550101234 5550101234 (24 h)": "phone:5:22,phone:29:39,phone:40:50",
        "call +1 (555) 010-1234, not 55501012345": "phone:5:22",
        "order 5550101234 and nothing else": "",
        "": "",
    }
    for text, spans in cases.items():
        certain, every = find_personal_data(text, FieldWeights.prior())
        assert describe(every) == spans and set(certain) <= set(every)


@pytest.mark.parametrize("repeats", [3, 10, 100])
def test_frequent_second_mentions_all_take_the_label(spark, data_root, repeats):
    learned = learn_weights(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet"))
    # Contact details made up for the test.
    for kind, first, second in (
        ("email", "anna.smith@shop.example", "anna.smith"),
        ("phone", "+1 (555) 010-1234", "(555) 010-1234"),
        ("card", "4111 1111 1111 1111", "4111.1111.1111.1111"),
    ):
        for between in (" , ", " and then, after a long while and many other words, again "):
            for text in (between.join([first] + [second] * repeats), between.join([second] * repeats + [first])):
                for weights in (FieldWeights.prior(), learned):
                    certain, every = find_personal_data(text, weights)
                    found = [s for s in every if s not in certain]
                    assert len(found) == repeats and {s.kind for s in found} == {certain[0].kind}, kind
