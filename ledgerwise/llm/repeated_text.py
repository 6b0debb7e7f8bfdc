"""Removing text that repeats elsewhere in the corpus, exactly and to the byte.

A byte goes when it lies in a 100-byte string that also starts earlier: in a document with a
smaller id, or further up in the same one. Sorting all suffixes of a large corpus would move
far more data than the corpus holds, so only text that can matter reaches a suffix array:

1. Every 100-byte string has an anchor, the 32-byte piece inside it with the smallest hash. Equal
   strings have equal anchors in the same place. Neighbouring strings with one anchor form a
   segment, and only fingerprints of segments are shuffled, packed, by anchor.
2. An anchor seen once rules out repeats. Where all segments of an anchor are equal, the first one
   stays and the others go. What remains are the edges of repeated passages: segments that agree
   around the anchor and differ further out.
3. The text of those edges is sorted into suffix arrays by two-stage sorting. Only suffixes smaller
   than their successors are sorted directly; scanning the buckets of first bytes in order
   puts all others in place. Neighbours that share their first 100 bytes are repeats.

A line found all over the corpus gives its anchors more segments than one task can hold. A sample
of the documents shows these crowded anchors. Their segments are spread over all tasks, and the
first place of each of their 100-byte strings is a minimum by 128-bit hash, taken before the shuffle.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.hashing import CHUNK, mix64, span_hashes, text_slabs
from ledgerwise.session import new_location

MATCH = 100
ANCHOR = 32
_WINDOW = MATCH - ANCHOR + 1
# Bytes of text whose segments meet in one task of the first comparison.
BUCKET_BYTES = 12_000_000
# Segments from which an anchor counts as crowded, and how many of them the sample should show.
CROWDED, CROWDED_SEEN = 50_000, 100
_LOW = np.uint64(0xFFFFFFFF)
_FIELDS = np.dtype(
    [("anchor", "<u8"), ("content", "<u8"), ("doc_id", "<i8"), ("tag", "<i8"), ("start", "<i8"), ("size", "<i4")]
)


def _words(data: np.ndarray, beyond: int) -> np.ndarray:
    """The eight bytes from each position on as one number; zeros follow the end, ``beyond`` positions far."""
    padded = data.tobytes() + bytes(beyond + 8)
    return np.ndarray((len(data) + beyond,), ">u8", padded, strides=(1,)).astype(np.uint64)


def suffix_array(data: np.ndarray, depth: int = MATCH) -> np.ndarray:
    """Positions of ``data`` in the order of the suffixes that start there.

    The order is exact for the first ``depth`` bytes; suffixes equal so far follow in any order.
    """
    n = len(data)
    if not n:
        return np.empty(0, dtype=np.int64)
    after = np.append(data[1:], 0)
    differs = np.append(data[:-1] != data[1:], True)
    turn = np.where(differs, np.arange(n), n)
    turn = np.minimum.accumulate(turn[::-1])[::-1]
    smaller = data[turn] < after[turn]
    smaller[turn == n - 1] = False

    # First stage: sort the suffixes smaller than their successors, eight bytes at a time.
    words = _words(data, depth + 8)
    direct = np.flatnonzero(smaller)
    direct = direct[np.argsort(words[direct], kind="stable")]
    same = np.append(words[direct][1:] == words[direct][:-1], False) if len(direct) else np.empty(0, dtype=bool)
    for at in range(8, depth, 8):
        tied = same.copy()
        tied[1:] |= same[:-1]
        where = np.flatnonzero(tied)
        if not len(where):
            break
        group = np.cumsum(~np.append(False, same[:-1])[where])
        keys = words[direct[where] + at]
        order = np.lexsort((keys, group))
        direct[where] = direct[where][order]
        keys, group = keys[order], group[order]
        same[where] = np.append((keys[1:] == keys[:-1]) & (group[1:] == group[:-1]), False)

    # Second stage: each finished bucket sends the positions before its suffixes on to their buckets.
    bounds = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    done = []
    for byte in range(256):
        induced = []
        level = np.concatenate(waiting[byte]) if waiting[byte] else np.empty(0, dtype=np.int64)
        while len(level):
            induced.append(level)
            level = level[level > 0] - 1
            level = level[data[level] == byte]
        bucket = np.concatenate([*induced, direct[bounds[byte] : bounds[byte + 1]]]).astype(np.int64)
        done.append(bucket)
        ahead = bucket[bucket > 0] - 1
        ahead = ahead[data[ahead] > byte]
        ahead = ahead[np.argsort(data[ahead], kind="stable")]
        cuts = np.searchsorted(data[ahead], np.arange(byte + 1, 257))
        for k in np.flatnonzero(np.diff(cuts)):
            waiting[byte + 1 + k].append(ahead[cuts[k] : cuts[k + 1]])
    return np.concatenate(done)


def shared_prefixes(data: np.ndarray, order: np.ndarray, length: int = MATCH) -> np.ndarray:
    """For neighbours in ``order``: whether both suffixes start with the same ``length`` (8 or more) bytes."""
    words = _words(data, length)
    first, second = order[:-1], order[1:]
    live = np.arange(len(second))
    for k in [*range(0, length - 7, 8), length - 8]:
        live = live[words[first[live] + k] == words[second[live] + k]]
    equal = np.zeros(len(second), dtype=bool)
    equal[live] = True
    return equal


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    count = len(values) - width + 1
    filled = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    filled[: len(values)] = values
    blocks = filled.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each start of a 100-byte string: the place and the hash of its anchor."""
    places, hashes = [], []
    for at in range(0, len(data) - MATCH + 1, CHUNK):
        piece = data[at : at + CHUNK + MATCH - 1]
        begin = np.arange(len(piece) - ANCHOR + 1)
        found = span_hashes(piece, begin, begin + ANCHOR)
        least = _window_minimum((found & ~_LOW) | begin.astype(np.uint64), _WINDOW)
        place = (least & _LOW).astype(np.int64)
        places.append(place + at)
        hashes.append(found[place])
    return np.concatenate(places), np.concatenate(hashes)


def segments(texts: list[str | None], doc_ids: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """The segments of all texts: neighbouring 100-byte strings with one anchor."""
    found = []
    for first, data, offsets in text_slabs(texts):
        if len(data) < MATCH:
            continue
        place, hashes = _anchors(data)
        starts = np.arange(len(place))
        owner = np.searchsorted(offsets, starts, side="right") - 1
        inside = starts + MATCH < offsets[owner + 1]  # strings end before the mark between texts
        new = inside & np.append(True, (place[1:] != place[:-1]) | (owner[1:] != owner[:-1]))
        begin = np.flatnonzero(new)
        if not len(begin):
            continue
        runs = np.add.reduceat(inside, begin, dtype=np.int32)
        out = np.empty(len(begin), dtype=_FIELDS)
        out["anchor"] = hashes[begin]
        out["content"] = span_hashes(data, begin, begin + runs + MATCH - 1)
        out["doc_id"], out["tag"] = doc_ids[first + owner[begin]], tags[first + owner[begin]]
        out["start"], out["size"] = begin - offsets[owner[begin]], runs
        found.append(out)
    return np.concatenate(found) if found else np.empty(0, dtype=_FIELDS)


def _anchor_counts(batches):
    for batch in batches:
        own = np.arange(len(batch))
        found = np.unique(segments(batch.column(0).to_pylist(), own, own)[["anchor", "doc_id", "start"]])
        anchors, first, counts = np.unique(found["anchor"], return_index=True, return_counts=True)
        other = np.append(True, (found["anchor"][1:] != found["anchor"][:-1]) | (found["doc_id"][1:] != found["doc_id"][:-1]))
        docs = np.add.reduceat(other[: len(found)], first, dtype=np.int64) if len(first) else counts
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors.view(np.int64)), pa.array(counts), pa.array(docs)], names=["anchor", "n", "docs"]
        )


def crowded_anchors(rows: DataFrame, crowded: int) -> np.ndarray:
    """Anchors with about ``crowded`` segments or more, from a sample of ``rows``; some with half as many are among them.

    An anchor must show in three sampled documents, so one that a single text repeats does not count.
    """
    share = min(1.0, CROWDED_SEEN / crowded)
    counts = rows.select("text").sample(share, seed=1).mapInArrow(_anchor_counts, "anchor long, n long, docs long")
    found = counts.groupBy("anchor").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    found = found.where((F.col("n") >= crowded * share / 2) & (F.col("docs") >= 3))
    return np.array([r["anchor"] for r in found.select("anchor").collect()], dtype=np.int64).view(np.uint64)


def bucket_of(found: np.ndarray, buckets: int, crowded: np.ndarray) -> np.ndarray:
    """The task of each segment: one for all of an anchor, or any for those of crowded anchors."""
    key = found["anchor"].copy()
    spread = np.isin(key, crowded)
    some = found[spread]
    key[spread] = mix64(mix64(some["doc_id"].view(np.uint64)) + some["start"].view(np.uint64))
    return (key % np.uint64(buckets)).astype(np.int32)


def _packed_segments(buckets: int, crowded: np.ndarray):
    def pack(batches):
        for batch in batches:
            ids, tags = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            found = segments(batch.column(2).to_pylist(), ids, tags)
            bucket = bucket_of(found, buckets, crowded)
            order = np.argsort(bucket, kind="stable")
            found, bucket = found[order], bucket[order]
            cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else []
            # Column by column, so that repeated ids compress well.
            packed = [b"".join(part[n].tobytes() for n in _FIELDS.names) for part in np.split(found, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[cuts] if len(cuts) else [], pa.int32()), pa.array(packed[: len(cuts)], pa.binary())],
                names=["bucket", "packed"],
            )

    return pack


def _unpacked(blobs) -> np.ndarray:
    parts = []
    for blob in blobs:
        part = np.empty(len(blob) // _FIELDS.itemsize, dtype=_FIELDS)
        at = 0
        for name in _FIELDS.names:
            kind = _FIELDS[name]
            part[name] = np.frombuffer(blob, kind, len(part), at)
            at += kind.itemsize * len(part)
        parts.append(part)
    return np.concatenate(parts)


def compare_fingerprints(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segments that repeat an earlier one in full, and first segments that others agree with in part."""
    order = np.argsort(found["anchor"], kind="stable")
    anchors = found["anchor"][order]
    same = anchors[1:] == anchors[:-1]
    found = found[order[np.append(same, False) | np.append(False, same)]]
    found = found[np.lexsort([found[n] for n in ("start", "tag", "doc_id", "content", "anchor")])]
    if not len(found):
        return found, found

    def changed(*names: str) -> np.ndarray:
        return np.append(True, np.any([found[n][1:] != found[n][:-1] for n in names], axis=0))

    found = found[changed("anchor", "content", "doc_id", "tag", "start")]  # repeated rows count once
    leads = changed("anchor", "content")
    firsts = found[leads]
    edge = firsts["anchor"][1:] == firsts["anchor"][:-1]
    return found[~leads], firsts[np.append(edge, False) | np.append(False, edge)]


_RUNS = "doc_id long, tag long, start long, size int, anchor long"


def _meet(crowded: np.ndarray):
    def meet(group: pd.DataFrame) -> pd.DataFrame:
        found = _unpacked(group["packed"])
        spread = np.isin(found["anchor"], crowded)
        gone, open_ = compare_fingerprints(found[~spread])
        open_ = np.concatenate([open_, np.unique(found[spread])])
        both = np.concatenate([gone, open_])
        out = pd.DataFrame({n: both[n] for n in ("doc_id", "tag", "start", "size")})
        # Anchor 0 marks segments that are settled.
        out["anchor"] = np.concatenate([np.zeros(len(gone), np.int64), _marked(open_["anchor"])])
        return out

    return meet


def _marked(anchors: np.ndarray) -> np.ndarray:
    """Anchors as signed numbers other than 0."""
    return anchors.astype(np.uint64).view(np.int64) | 1


def _edge_texts(crowded: np.ndarray):
    skip = {0, *_marked(crowded).tolist()}

    def cut(batches):
        names = ["doc_id", "tag", "start", "anchor", "edge"]
        for batch in batches:
            columns: list[list] = [[] for _ in names]
            for row in batch.to_pylist():
                data = row["text"].encode("utf-8", "replace")
                for run in row["runs"]:
                    if run["anchor"] not in skip:
                        piece = data[run["start"] : run["start"] + run["size"] + MATCH - 1]
                        for column, value in zip(
                            columns, (row["doc_id"], row["tag"], run["start"], run["anchor"], piece), strict=True
                        ):
                            column.append(value)
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return cut


_STRINGS = "one long, two long, doc_id long, tag long, start long"


def _first_strings(pieces: list[bytes], places: list[tuple[int, int, int]]) -> pa.RecordBatch:
    """The first place of each 100-byte string in ``pieces``, which begin at ``places`` (doc_id, tag, start)."""
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    lengths = np.array([len(p) for p in pieces])
    sizes = lengths - MATCH + 1
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    begin = np.repeat(np.cumsum(lengths) - lengths, sizes) + within
    doc_id, tag, start = np.repeat(np.array(places, dtype=np.int64), sizes, axis=0).T
    # Other byte codes make the second hash independent of the first.
    one, two = (span_hashes(d, begin, begin + MATCH).view(np.int64) for d in (data, data ^ np.uint8(0xA5)))
    columns = [one, two, doc_id, tag, start + within]
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.append(True, (columns[0][1:] != columns[0][:-1]) | (columns[1][1:] != columns[1][:-1]))
    return pa.RecordBatch.from_arrays([pa.array(c[new]) for c in columns], names=["one", "two", "doc_id", "tag", "start"])


def _crowded_strings(crowded: np.ndarray):
    wanted = set(_marked(crowded).tolist())

    def find(batches):
        pieces, places, size = [], [], 0
        for batch in batches:
            for row in batch.to_pylist():
                data = row["text"].encode("utf-8", "replace")
                for run in row["runs"]:
                    if run["anchor"] in wanted:
                        pieces.append(data[run["start"] : run["start"] + run["size"] + MATCH - 1])
                        places.append((row["doc_id"], row["tag"], run["start"]))
                        size += len(pieces[-1])
                        if size >= 1 << 20:
                            yield _first_strings(pieces, places)
                            pieces, places, size = [], [], 0
        if pieces:
            yield _first_strings(pieces, places)

    return find


def first_occurrences(edges: list[bytes], order: np.ndarray) -> list[np.ndarray]:
    """For each piece of text, the starts of 100-byte strings found in no piece with a lower ``order``.

    Within one piece, the lowest start counts as first. The pieces of a document overlap at no start.
    """
    data = np.frombuffer(b"\xff".join(edges) + b"\xff", dtype=np.uint8)
    lengths = np.array([len(e) for e in edges])
    begin = np.concatenate(([0], np.cumsum(lengths + 1)[:-1]))
    sizes = lengths - MATCH + 1
    owner = np.full(len(data), -1)
    first = np.repeat(begin - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
    owner[first] = np.repeat(np.arange(len(edges)), sizes)
    suffixes = suffix_array(data)
    suffixes = suffixes[owner[suffixes] >= 0]
    group = np.cumsum(np.append(0, ~shared_prefixes(data, suffixes)))
    rank = order[owner[suffixes]]
    best = np.lexsort((suffixes, rank, group))
    leads = np.append(True, group[best][1:] != group[best][:-1])
    kept = np.sort(suffixes[best[leads]])
    cuts = np.searchsorted(kept, begin)
    return [part - b for part, b in zip(np.split(kept, cuts[1:]), begin, strict=True)]


def _settle(group: pd.DataFrame) -> pd.DataFrame:
    group = group.drop_duplicates(["doc_id", "tag", "start"]).sort_values(["doc_id", "tag", "start"], ignore_index=True)
    kept = first_occurrences(list(group["edge"]), np.arange(len(group)))
    which = np.repeat(np.arange(len(group)), [len(k) for k in kept])
    place = group["start"].to_numpy()[which] + np.concatenate(kept)
    runs = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (np.diff(which) != 0))[: len(place)])
    return pd.DataFrame(
        {
            "doc_id": group["doc_id"].to_numpy()[which[runs]],
            "tag": group["tag"].to_numpy()[which[runs]],
            "start": place[runs],
            "size": np.diff(np.append(runs, len(place))),
        }
    )


def _digest(data: bytes, runs: list[dict], kept: list[dict]) -> tuple[int, int, str]:
    """Removed bytes, removed stretches, and the SHA-256 of what remains."""
    repeats = np.zeros(len(data) + 1, dtype=bool)
    for run in runs:
        repeats[run["start"] : run["start"] + run["size"]] = True
    for run in kept:
        repeats[run["start"] : run["start"] + run["size"]] = False
    edges = np.zeros(len(data) + MATCH + 1, dtype=np.int32)
    starts = np.flatnonzero(repeats)
    edges[starts] += 1
    edges[starts + MATCH] -= 1
    gone = np.cumsum(edges[: len(data)]) > 0
    rest = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
    spans = int(np.count_nonzero(np.diff(np.concatenate(([0], gone.astype(np.int8)))) == 1))
    return int(gone.sum()), spans, hashlib.sha256(rest).hexdigest()


_RESULT = "doc_id long, tag long, n_removed long, n_spans long, kept_sha256 string"


def _digests(batches):
    for batch in batches:
        rows = batch.to_pylist()
        found = [_digest(r["text"].encode("utf-8", "replace"), r["runs"], r["kept"] or []) for r in rows]
        columns = [[r["doc_id"] for r in rows], [r["tag"] for r in rows], *([f[k] for f in found] for k in range(3))]
        kinds = [pa.int64()] * 4 + [pa.string()]
        names = [part.split()[0] for part in _RESULT.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def repeated_text_report(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Per row of ``docs``: bytes, removed bytes, removed stretches, and the digest of what remains.

    Missing texts count as empty and texts under 100 bytes lose nothing. Rows without an id come
    after all others. Rows equal in id and text count as one document and get equal results; rows
    that share only the id are ordered by a hash of the text. Anchors with about ``crowded``
    segments or more are spread over tasks; this changes no result.
    """
    spark = docs.sparkSession
    last = (1 << 63) - 1
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("doc_id"),
        F.xxhash64("text").alias("tag"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.col("doc_id").alias("given_id"),
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(64, size // BUCKET_BYTES)
    common = crowded_anchors(rows, crowded)
    folder = new_location(spark, "repeated-text")

    packed = rows.select("doc_id", "tag", "text").mapInArrow(_packed_segments(buckets, common), "bucket int, packed binary")
    runs = packed.groupBy("bucket").applyInPandas(_meet(common), _RUNS)
    per_doc = runs.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "size", "anchor")).alias("runs"))
    rows.select("doc_id", "tag", "text").join(per_doc, ["doc_id", "tag"]).write.parquet(f"{folder}/affected")
    affected = spark.read.parquet(f"{folder}/affected")

    unsettled = affected.where(F.exists("runs", lambda r: r["anchor"] != 0))
    edges = unsettled.mapInArrow(_edge_texts(common), "doc_id long, tag long, start long, anchor long, edge binary")
    firsts = edges.groupBy(F.pmod("anchor", F.lit(buckets)).alias("bucket")).applyInPandas(
        _settle, "doc_id long, tag long, start long, size int"
    )
    if len(common):
        strings = unsettled.mapInArrow(_crowded_strings(common), _STRINGS).groupBy("one", "two")
        places = strings.agg(F.min(F.struct("doc_id", "tag", "start")).alias("first")).select("first.*", F.lit(1).alias("size"))
        firsts = firsts.union(places)
    kept = firsts.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "size")).alias("kept"))
    changed = (
        affected.join(kept, ["doc_id", "tag"], "left")
        .select("doc_id", "tag", "text", "runs", "kept")
        .mapInArrow(_digests, _RESULT)
        .dropDuplicates(["doc_id", "tag"])
    )
    whole = rows.select(
        "doc_id", "tag", "given_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha")
    )
    return whole.join(changed, ["doc_id", "tag"], "left").select(
        F.col("given_id").alias("doc_id"),
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "sha").alias("kept_sha256"),
    )
