"""Similarity join of documents on word n-grams, with Bayesian pruning of candidates.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles reaches the threshold. Steps:

1. Documents with equal sets form one class, so a text copied a million times is
   compared once.
2. Classes whose MinHash values agree on a whole band meet in a bucket. Their values are
   compared a few at a time, and a pair is dropped once the posterior probability that it
   reaches the threshold falls below a tolerance. A pair counts in the first band it shares.
3. Only classes with a pair left send their full sets to the bucket, where the pair is verified.
   Groups are formed from verified links alone, so a chain of weakly similar texts costs as
   much as it is long.

Large buckets are compared in pairs of blocks. Each returns one row per linked class: its number of
links and the smallest class it is connected to. Rows therefore grow with documents, not with
pairs, also inside a large group of near copies. Two classes at the threshold are missed as
candidates with probability 3e-6 (24 bands of 4 values); closer pairs less often.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.hashing import mix64, sequence_hashes, span_hashes, text_slabs, word_spans
from ledgerwise.operators.components import connected_components
from ledgerwise.session import new_location

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 24, 4
N_HASHES = BANDS * BAND_ROWS
BLOCK = 1024
_STEP = 8
_FACTORS = mix64(np.arange(1, N_HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, ignoring case.

    A text of one to four words has a single shingle of all its words; a text without
    words has none.
    """
    out: list[np.ndarray] = []
    for _, data, offsets in text_slabs([t.lower() if t else t for t in texts]):
        starts, ends = word_spans(data)
        words = span_hashes(data, starts, ends)
        at = np.searchsorted(starts, offsets)
        for a, b in zip(at[:-1], at[1:], strict=True):
            out.append(np.unique(sequence_hashes(words[a:b], min(SHINGLE_WORDS, b - a) or 1)))
    return out


def min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row of MinHash values per non-empty set."""
    sizes = np.array([len(s) for s in sets])
    out = np.empty((len(sets), N_HASHES), dtype=np.uint32)
    first = 0
    while first < len(sets):  # some thousand shingles at a time stay in the processor's cache
        last = max(first + 1, int(np.searchsorted(np.cumsum(sizes[first:]), 1 << 15)) + first)
        joined = np.concatenate(sets[first:last])
        at = np.concatenate(([0], np.cumsum(sizes[first : last - 1])))
        for k, factor in enumerate(_FACTORS):
            out[first:last, k] = np.minimum.reduceat(joined * factor, at) >> np.uint64(32)
        first = last
    return out


def _class_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One number per non-empty set, equal for equal sets."""
    return mix64(np.array([np.bitwise_xor.reduce(mix64(s)) + np.uint64(len(s)) for s in sets])).view(np.int64)


def _signatures(batches):
    for batch in batches:
        sets = shingle_sets(batch.column(1).to_pylist())
        rows = np.array([k for k, s in enumerate(sets) if len(s)], dtype=np.int64)
        if len(rows):
            full = [sets[k] for k in rows]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)),
                    pa.array(_class_ids(full)),
                    pa.array([v.tobytes() for v in min_hashes(full)], pa.binary()),
                ],
                names=["doc_id", "set_id", "hashes"],
            )


def _tail(matches: int, compared: int, threshold: float) -> float:
    """Posterior probability of similarity >= threshold, given matching values, from a flat prior."""
    n = compared + 1
    return sum(math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k) for k in range(matches + 1))


@functools.cache
def required_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """Fewest matching values that keep a pair alive after each step of comparisons."""
    return tuple(
        next(m for m in range(n + 1) if _tail(m, n, threshold) >= tolerance)
        for n in range(_STEP, N_HASHES + 1, _STEP)
    )


def surviving_pairs(
    hashes: np.ndarray, bucket: np.ndarray, band: np.ndarray, block: np.ndarray, threshold: float, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs within a bucket that the incremental comparison of MinHash values does not rule out.

    Rows come sorted by ``bucket``. A pair is left to the bucket of the first ``band`` in which it agrees. Rows
    with a ``block`` of 0 or more only meet rows of other blocks. Pairs are returned by their first row.
    """
    needed = required_matches(threshold, tolerance)
    kept_a, kept_b = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
    first, apart = np.arange(len(bucket)), 0
    while len(first):
        apart += 1
        first = first[first < len(bucket) - apart]
        first = first[bucket[first] == bucket[first + apart]]
        a = first[(block[first] < 0) | (block[first] != block[first + apart])]
        found = np.zeros(len(a), dtype=np.int64)
        for step, least in enumerate(needed):
            cut = slice(step * _STEP, (step + 1) * _STEP)
            equal = hashes[a, cut] == hashes[a + apart, cut]
            found = found + equal.sum(axis=1)
            agree = equal.reshape(len(a), _STEP // BAND_ROWS, BAND_ROWS).all(axis=2)
            earlier = np.arange(step * _STEP, (step + 1) * _STEP, BAND_ROWS) < BAND_ROWS * band[a, None]
            stay = (found >= least) & ~(agree & earlier).any(axis=1)
            a, found = a[stay], found[stay]
        kept_a.append(a)
        kept_b.append(a + apart)
    a, b = np.concatenate(kept_a), np.concatenate(kept_b)
    order = np.lexsort((b, a))
    return a[order], b[order]


def verified_pairs(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the Jaccard similarity of each pair of sets reaches ``threshold``; ``a`` is sorted."""
    # Shingles become positions in a list of flags: a set is marked, and its partners are looked up.
    known, numbered = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    coded = np.split(numbered, np.cumsum(sizes)[:-1])
    flags = np.zeros(len(known), dtype=bool)
    close = np.zeros(len(a), dtype=bool)
    begins = np.flatnonzero(np.append(True, a[1:] != a[:-1])[: len(a)])
    for begin, end in zip(begins, np.append(begins[1:], len(a)), strict=True):
        one = a[begin]
        flags[coded[one]] = True
        for at in range(begin, end, 64):
            some = b[at : min(at + 64, end)]
            starts = np.cumsum(sizes[some]) - sizes[some]
            common = np.add.reduceat(flags[np.concatenate([coded[j] for j in some])], starts, dtype=np.int64)
            close[at : at + len(some)] = common >= threshold * (sizes[one] + sizes[some] - common) - 1e-9
        flags[coded[one]] = False
    return close


def _smallest_connected(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest id each id reaches over the given index pairs."""
    label = ids.copy()
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        if (label == before).all():
            break
    return label


def _whole_buckets(batches):
    """Tables of rows sorted by ``bucket``, cut so that no bucket is divided."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        if len(table):
            bucket = table["bucket"].to_numpy()
            cut = int(np.searchsorted(bucket, bucket[-1]))
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut)
    if held is not None:
        yield held


def _pairs_of(table: pa.Table, threshold: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), dtype=np.uint32).reshape(-1, N_HASHES)
    places = [table[name].to_numpy() for name in ("bucket", "band", "block")]
    return surviving_pairs(hashes, *places, threshold, tolerance)


def _with_partners(threshold: float, tolerance: float):
    def keep(batches):
        for table in _whole_buckets(batches):
            rows = np.unique(np.concatenate(_pairs_of(table, threshold, tolerance)))
            yield from table.select(["bucket", "band", "block", "set_id"]).take(pa.array(rows)).to_batches()

    return keep


def _links(threshold: float, tolerance: float):
    def link(batches):
        for table in _whole_buckets(batches):
            a, b = _pairs_of(table, threshold, tolerance)
            sets = [np.frombuffer(s, dtype=np.uint64) for s in table["shingles"].to_pylist()]
            close = verified_pairs(sets, a, b, threshold)
            a, b = a[close], b[close]
            ids, copies = table["set_id"].to_numpy(), table["copies"].to_numpy()
            links = np.zeros(len(ids), dtype=np.int64)
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            hub = _smallest_connected(ids, a, b)
            linked = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(c[linked]) for c in (ids, links, hub)], names=["set_id", "links", "hub"]
            )

    return link


def _shingles(batches):
    for batch in batches:
        sets = [s for s in shingle_sets(batch.column(1).to_pylist()) if len(s)]
        if sets:
            yield pa.RecordBatch.from_arrays(
                [pa.array(_class_ids(sets)), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["set_id", "shingles"],
            )


def shared_buckets(classes: DataFrame) -> DataFrame:
    """``bucket``, ``band``, ``block`` and ``set_id``: who meets whom, given ``set_id`` and ``hashes``.

    A bucket holds the classes that agree on one band. Beyond ``BLOCK`` classes it is split into blocks: each
    block forms a bucket of its own (``block`` -1), and so does each pair of blocks.
    """
    width = 4 * BAND_ROWS
    values = [F.xxhash64(F.substring("hashes", 1 + width * k, width)) for k in range(BANDS)]
    banded = classes.select("set_id", F.posexplode(F.array(*values)).alias("band", "value"))
    sizes = banded.groupBy("band", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    return (
        banded.join(sizes, ["band", "value"])
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64("band", "value", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
            "band",
            F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("block"),
            "set_id",
        )
    )


def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for each row of ``docs``.

    ``class_id`` is the smallest id of the group that a document reaches over links;
    ``n_links`` counts the other documents, copies included, that it is similar to.
    A document without words, or without near copies, stands alone with 0 links. Rows
    that repeat an id are further copies of that document; where their texts differ, the
    row whose group has the smallest id decides. Rows without an id stay apart, with
    a NULL class. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    named = rows.where("doc_id is not null")
    folder = new_location(spark, "near-duplicates")
    named.mapInArrow(_signatures, "doc_id long, set_id long, hashes binary").write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    classes = signed.groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("copies"), F.first("hashes").alias("hashes")
    )
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    def by_bucket(rows: DataFrame) -> DataFrame:
        return rows.repartition("bucket").sortWithinPartitions("bucket")

    by_bucket(shared_buckets(classes).join(classes.select("set_id", "hashes"), "set_id")).mapInArrow(
        _with_partners(threshold, tolerance), "bucket long, band int, block int, set_id long"
    ).write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")

    members = classes.join(candidates.select("set_id").distinct(), "set_id", "left_semi")
    full = (
        named.join(members.select(F.col("first_doc").alias("doc_id")), "doc_id", "left_semi")
        .mapInArrow(_shingles, "set_id long, shingles binary")
        .groupBy("set_id")
        .agg(F.first("shingles").alias("shingles"))
    )
    by_bucket(candidates.join(members.join(full, "set_id"), "set_id")).mapInArrow(
        _links(threshold, tolerance), "set_id long, links long, hub long"
    ).write.parquet(f"{folder}/links")
    compared = spark.read.parquet(f"{folder}/links")
    groups = connected_components(compared.where("set_id <> hub"), "set_id", "hub").withColumnRenamed("node", "set_id")
    links = compared.groupBy("set_id").agg(F.sum("links").alias("links"))
    described = (
        classes.select("set_id", "first_doc", "copies")
        .join(groups, "set_id", "left")
        .join(links, "set_id", "left")
        .select(
            "set_id",
            "first_doc",
            F.coalesce("component", "set_id").alias("component"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    smallest = described.groupBy("component").agg(F.min("first_doc").alias("class_id"))
    verdicts = (
        signed.select("doc_id", "set_id")
        .join(described.join(smallest, "component").select("set_id", "class_id", "n_links"), "set_id")
        .groupBy("doc_id")
        .agg(F.min(F.struct("class_id", "n_links")).alias("v"))
        .select("doc_id", "v.class_id", "v.n_links")
    )
    return rows.select("doc_id").join(verdicts, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose group holds a smaller id.

    Rows that repeat an id stand or fall together, so one further pass keeps a single
    row of each id. Rows without an id stay.
    """
    found = near_duplicates(docs)
    extra = found.where("class_id <> doc_id").select(F.col("doc_id").alias("__extra")).distinct()
    return docs.join(extra, docs["doc_id"] == extra["__extra"], "left_anti")
