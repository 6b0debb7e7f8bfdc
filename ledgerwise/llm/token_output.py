"""Token-id output with fixed-width bit packing.

Texts are tokenised in order of their ids and written as Parquet records. A record holds
the ids of some whole documents, each id in the fewest bits that the vocabulary needs. Ids
are packed in blocks of 8,192; ``block_offsets`` has the byte at which each block starts, so a
reader unpacks any stretch of ids with numpy without touching the rest.

| column | meaning |
| --- | --- |
| part, record | position of the record: write partition, then number within it |
| bits | bits per id |
| doc_ids, doc_ends | the documents, and how many ids of the record precede the end of each |
| block_offsets | start of each block in ``packed``, and its total length |
| packed | the ids, lowest bit first |

Records are ordinary Parquet rows: Spark's commit protocol covers lost executors, and any
store that Spark can reach will do.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.session import new_location

TOKENIZER_FILE = "byte_bpe_50k.json"
BLOCK_IDS = 8192
RECORD_IDS = 1 << 18
END_ID = 0
# Words kept with their ids between batches of a worker.
CACHE_WORDS = 1_000_000
_SLAB_CHARS = 1 << 21
_WORDS_TOGETHER = 200

RECORD_SCHEMA = (
    "part int, record int, bits int, doc_ids array<long>, doc_ends array<long>, block_offsets array<long>, packed binary"
)
_ARROW_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("record", pa.int32()),
        ("bits", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_ends", pa.list_(pa.int64())),
        ("block_offsets", pa.list_(pa.int64())),
        ("packed", pa.binary()),
    ]
)


def bits_for(vocabulary: int) -> int:
    """Bits that hold every id from 0 to ``vocabulary - 1``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> tuple[bytes, np.ndarray]:
    """Pack ids; returns the bytes and the offsets of their blocks. Each block starts on a byte."""
    full = BLOCK_IDS * bits // 8
    blocks = -(-len(ids) // BLOCK_IDS)
    last = (len(ids) - (blocks - 1) * BLOCK_IDS) * bits if blocks else 0
    offsets = np.arange(blocks + 1, dtype=np.int64) * full
    if blocks:
        offsets[-1] = offsets[-2] + -(-last // 8)
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes(), offsets
    out = []
    for at in range(0, len(ids), BLOCK_IDS):
        wide = ids[at : at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4)
        flags = np.unpackbits(wide, axis=1, bitorder="little")[:, :bits]
        out.append(np.packbits(flags.reshape(-1), bitorder="little").tobytes())
    return b"".join(out), offsets


def unpack(packed: bytes, offsets: np.ndarray, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` up to ``stop``, reading only the blocks that hold them."""
    if stop <= start:
        return np.empty(0, dtype=np.uint32)
    first, last = start // BLOCK_IDS, (stop - 1) // BLOCK_IDS
    piece = np.frombuffer(packed, dtype=np.uint8)[int(offsets[first]) : int(offsets[last + 1])]
    skip = start - first * BLOCK_IDS
    if bits in (8, 16, 32):
        return piece.view(f"<u{bits // 8}")[skip : skip + stop - start].astype(np.uint32)
    count = len(piece) * 8 // bits
    flags = np.unpackbits(piece, bitorder="little")[: count * bits].reshape(count, bits)
    wide = np.zeros((count, 32), dtype=np.uint8)
    wide[:, :bits] = flags
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").reshape(-1)[skip : skip + stop - start]


class WordTokenizer:
    """Byte-level BPE that tokenises each distinct word once.

    The tokenizer never joins text across a single space between two other characters, so
    such pieces have the same ids wherever they stand.
    """

    _cut = re.compile(r"(?<=\S) (?=\S)")
    # Ahead of the first piece of a text, which has no space before it. No other piece starts so.
    _first = "\n"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._holds_space = np.zeros(self.vocabulary, dtype=bool)
        self._holds_space[[n for token, n in self._tokenizer.get_vocab().items() if token[0] == "Ġ"]] = True
        self._clear()

    def _clear(self) -> None:
        fresh: list[str] = []

        class Numbers(dict):
            def __missing__(self, piece: str) -> int:
                number = self[piece] = len(self)
                fresh.append(piece)
                return number

        self._numbers, self._fresh = Numbers(), fresh
        self._ids, self._ends = array("I"), array("q", [0])

    @staticmethod
    def _plain(text: str) -> bool:
        """True when every space surely stands between two characters that are not blank."""
        if not text.isprintable():  # may hold other blanks than spaces
            lines = text.split("\n")
            if not all(map(str.isprintable, lines)) or " \n" in text or "\n " in text:
                return False
        return not ("  " in text or text[0] == " " or text[-1] == " ")

    def _stands_alone(self, piece: str) -> bool:
        return piece[0] == self._first or " " in piece or piece[-1].isspace()

    def _learn(self) -> None:
        """Tokenise the new pieces. Plain words go together; each begins at the id that holds its space."""
        texts, single = [], []
        for alone, pieces in itertools.groupby(self._fresh, self._stands_alone):
            if alone:
                found = [p[1:] if p[0] == self._first else " " + p for p in pieces]
            else:
                found = [" " + " ".join(words) for words in itertools.batched(pieces, _WORDS_TOGETHER)]
            texts.extend(found)
            single.extend([alone] * len(found))
        for alone, found in zip(single, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids, known = found.ids, len(self._ids)
            if not alone:
                starts = np.flatnonzero(self._holds_space[ids])
                self._ends.extend((known + starts[1:]).tolist())
            self._ids.extend(ids)
            self._ends.append(len(self._ids))
        self._fresh.clear()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many ids each text has."""
        if len(self._numbers) > CACHE_WORDS:
            self._clear()
        numbers, pieces = array("q"), []
        for text in texts:
            if not text:
                pieces.append(0)
                continue
            cut = text.split(" ") if self._plain(text) else self._cut.split(text)
            cut[0] = self._first + cut[0]
            numbers.extend(map(self._numbers.__getitem__, cut))
            pieces.append(len(cut))
        if self._fresh:
            self._learn()
        ends = np.array(self._ends)
        which = np.frombuffer(numbers, dtype=np.int64)
        lengths = (ends[1:] - ends[:-1])[which]
        upto = np.concatenate(([0], np.cumsum(lengths)))
        places = np.arange(upto[-1]) + np.repeat(ends[which] - upto[:-1], lengths)
        counts = np.diff(upto[np.concatenate(([0], np.cumsum(pieces)))])
        return np.array(self._ids, dtype=np.uint32)[places], counts


@functools.cache
def shared_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which keeps its words from one task to the next."""
    return WordTokenizer(path)


def _slabs(texts: list[str | None]):
    first, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size >= _SLAB_CHARS or k == len(texts) - 1:
            yield first, k + 1
            first, size = k + 1, 0


def _encoded_records(path: str):
    def encode(batches):
        tokenizer = shared_tokenizer(path)
        bits = bits_for(tokenizer.vocabulary)
        part, record = TaskContext.get().partitionId(), 0
        docs, lengths, held, size = [], [], [], 0

        def write():
            ids = np.concatenate(held)
            packed, offsets = pack(ids, bits)
            row = [[part], [record], [bits], [docs], [np.cumsum(lengths)], [offsets], [packed]]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(row, _ARROW_SCHEMA.types, strict=True)], schema=_ARROW_SCHEMA
            )

        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, last in _slabs(texts):
                tokens, counts = tokenizer.encode(texts[first:last])
                edges = np.concatenate(([0], np.cumsum(counts)))
                for k in range(last - first):
                    docs.append(ids[first + k])
                    lengths.append(int(counts[k]) + 1)
                    held.extend((tokens[edges[k] : edges[k + 1]], np.array([END_ID], dtype=np.uint32)))
                    size += lengths[-1]
                    if size >= RECORD_IDS:
                        yield write()
                        record += 1
                        docs, lengths, held, size = [], [], [], 0
        if docs:
            yield write()

    return encode


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Tokenise ``docs`` (doc_id, text) in order of doc_id and write them to the new folder ``path``.

    A missing text counts as empty; every document ends with id 0. Rows without a doc_id come
    first, and rows with equal ids are ordered by text. ``tokenizer_file`` must be readable on
    every executor.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_encoded_records(tokenizer_file), RECORD_SCHEMA).write.parquet(path)


_DIGEST = "part int, record int, place int, doc_id long, ahead long, n_tokens long, ids_crc32 long"


def _digests(batches):
    for batch in batches:
        for row in batch.to_pylist():
            offsets, start = np.array(row["block_offsets"]), 0
            ids = unpack(row["packed"], offsets, row["bits"], 0, row["doc_ends"][-1]).astype("<u4")
            out = []
            for place, (doc_id, end) in enumerate(zip(row["doc_ids"], row["doc_ends"], strict=True)):
                out.append((row["part"], row["record"], place, doc_id, start, end - start, zlib.crc32(ids[start:end])))
                start = end
            columns = list(zip(*out, strict=True))
            types = [pa.int32()] * 3 + [pa.int64()] * 4
            names = [c.split()[0] for c in _DIGEST.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a written folder: doc_id, start, n_tokens and ids_crc32, from the stored ids.

    ``start`` is the number of ids in all documents before it. Running totals are taken over
    write partitions first and over the records inside each one second.
    """
    records = spark.read.schema(RECORD_SCHEMA).parquet(path)
    sizes = records.select("part", "record", F.element_at("doc_ends", -1).alias("ids"))
    parts = sizes.groupBy("part").agg(F.sum("ids").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("part").orderBy("record").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("part_start"))
    starts = sizes.select("part", "record", F.coalesce(F.sum("ids").over(inside), F.lit(0)).alias("record_start"))
    return (
        records.mapInArrow(_digests, _DIGEST)
        .join(starts.join(parts, "part"), ["part", "record"])
        .select(
            "doc_id", (F.col("part_start") + F.col("record_start") + F.col("ahead")).alias("start"), "n_tokens", "ids_crc32"
        )
    )


def token_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as packed ids to a new folder in the shared area and index what was written.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR. An empty table writes
    no record and gives an empty index.
    """
    path = new_location(docs.sparkSession, "tokens")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_tokens(docs, path, os.path.join(folder, TOKENIZER_FILE))
    return read_token_index(docs.sparkSession, path)
