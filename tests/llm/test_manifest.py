"""Dataset manifest against a tree built node by node."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from ledgerwise.llm.dataset_manifest import FIELDS, RUN, OpenSubtree, build_manifest, fold, leaf_digest, manifest_report, witness
from tests.llm.rows import SCHEMA, frame, odd_documents


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _tree(nodes):
    """Root, and for each leaf the nodes before and after it in each run."""
    steps, under = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        above, below = [], []
        for k in range(0, len(nodes), RUN):
            run = nodes[k : k + RUN]
            for j in range(len(run)):
                for leaf in under[k + j]:
                    steps[leaf].append((run[:j], run[j + 1 :]))
            above.append(_hash(*run))
            below.append(sum(under[k : k + RUN], []))
        nodes, under = above, below
    return nodes[0], steps


def _small_letters(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def _expected(rows):
    """Result rows, from rows of FIELDS."""
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for source in order:
        sources[source].sort(key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
    trees = {s: _tree([_leaf(r) for r in sources[s]]) for s in order}
    root, top = _tree([trees[s][0] for s in order])
    out = []
    for source, last in zip(order, top, strict=True):
        subroot, steps = trees[source]
        for row, own in zip(sources[source], steps, strict=True):
            found = list(row)
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None:
                found[4] = _small_letters(row[4])
            node = _leaf(found)
            for before, after in own + last:
                node = _hash(*before, node, *after)
            proof = _hash(*[d for before, after in own + last for d in before + after])
            out.append((row[0], source, _leaf(row), subroot, root, proof, node, node == root))
    return sorted(out, key=str)


def _document(doc_id, source, text="Some Text"):
    return doc_id, text, "xx", source, 9, "", 0


@pytest.mark.parametrize("sizes", [[1], [2], [16, 17], [255, 256, 257], [4097, 1], [1] * 300])
def test_manifest_equals_plain_tree(spark, sizes):
    ids = random.Random(1).sample(range(10**6), sum(sizes))
    rows = [_document(ids.pop(), f"s{k}", f"Text {k} {n}") for k, size in enumerate(sizes) for n in range(size)]
    docs = frame(spark, rows)
    expected = _expected([tuple(r) for r in docs.select(*FIELDS).collect()])
    assert sorted((tuple(r) for r in manifest_report(docs).collect()), key=str) == expected
    assert {r[-1] for r in expected} <= {True, False} and any(r[-1] for r in expected)


def test_manifest_covers_awkward_and_repeated_rows(spark):
    docs = frame(spark, odd_documents())
    got = sorted((tuple(r) for r in manifest_report(docs).collect()), key=str)
    assert got == _expected([tuple(r) for r in docs.select(*FIELDS).collect()])


def test_any_change_of_a_row_changes_the_root(spark):
    def root(rows):
        fields = {name: F.col(name) for name in FIELDS}
        found = build_manifest(spark.createDataFrame(rows, SCHEMA), leaf_digest(fields)).select("root", "verified").distinct()
        (row,) = found.collect()
        assert row.verified
        return row.root

    rows = [_document(k, "s", f"text {k}") for k in range(40)]
    first = root(rows)
    assert root(rows[::-1]) == first
    changed = [rows[:-1], [*rows, rows[0]], [_document(0, "s", "text 0 "), *rows[1:]], [_document(0, None, "text 0"), *rows[1:]]]
    assert len({first, *map(root, changed)}) == 5


def test_witnesses_of_an_open_subtree_lead_to_its_root():
    for size in (1, 15, 16, 17, 200, 256):
        leaves, tree = [_hash(str(k)) for k in range(size)], OpenSubtree(2)
        for leaf in leaves:
            tree.append(leaf)
        root, levels = tree.close(), ["".join(level) for level in tree.levels[:-1]]
        assert all(fold(leaf, witness(levels, k)) == root for k, leaf in enumerate(leaves))
        assert fold(_hash("other"), witness(levels, 0)) != root
