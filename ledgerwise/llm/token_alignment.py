"""Alignment of the tokens that two tokenizers cut from the same text.

Both tokenizers cover a text with tokens that end at certain byte offsets. Offsets where tokens
of both end split them into groups, the smallest stretches that both cover exactly. Most groups
hold one token of each. ``align`` runs along such one-to-one stretches by comparing the two lists
of offsets at the current index shift in steps that double. Where they part, it walks through that
one group token by token and goes on with the new shift.

Neither tokenizer joins text across a single space between two other characters, so a word has the
same tokens wherever it stands. Each worker tokenises and aligns a word once and reuses the result.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.operators.joins import fits_broadcast, skew_safe_join
from ledgerwise.session import checkpoint_root, new_location

BYTE_BPE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Words a worker remembers before it starts afresh, and words that are tokenised in one string.
REMEMBERED_WORDS = 300_000
WORDS_TOGETHER = 200
# Characters of text worked on at a time.
SLAB_CHARS = 1 << 20

_cut = re.compile(r"(?<=\S) (?=\S)")


def align(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int], list[int], list[int]]:
    """Align two ascending lists of token ends that close with the same offset.

    Returns, for each group, the number of tokens of either list up to its end; and, for each pair
    of overlapping tokens, their two indexes.
    """
    i = j = 0
    size = len(ends_a)
    upto_a, upto_b, link_a, link_b = [], [], [], []
    while i < size:
        begin, step = i, 1
        while (probe := ends_a[i : i + step]) and probe == ends_b[j : j + step]:
            i += len(probe)
            j += len(probe)
            step *= 2
        while step > 1:  # the stretch ends within the last probe
            step //= 2
            probe = ends_a[i : i + step]
            if probe and probe == ends_b[j : j + step]:
                i += len(probe)
                j += len(probe)
        if i > begin:
            shift = j - i
            upto_a.extend(range(begin + 1, i + 1))
            upto_b.extend(range(begin + shift + 1, j + 1))
            link_a.extend(range(begin, i))
            link_b.extend(range(begin + shift, j))
        if i < size:
            a, b = ends_a[i], ends_b[j]
            while a != b:
                link_a.append(i)
                link_b.append(j)
                if a < b:
                    i += 1
                    a = ends_a[i]
                else:
                    j += 1
                    b = ends_b[j]
            link_a.append(i)
            link_b.append(j)
            i += 1
            j += 1
            upto_a.append(i)
            upto_b.append(j)
    return upto_a, upto_b, link_a, link_b


def byte_level_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for their own byte; the other bytes follow from U+0100 on.
    """
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or (b >= 0xA1 and b != 0xAD)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class TokenizerPair:
    """Tokenises words with both tokenizers and remembers their aligned tokens."""

    def __init__(self, byte_bpe_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_bpe_file)
        self._a.encode_special_tokens = True  # their strings inside a text are ordinary text
        self._b = SentencePieceProcessor(model_file=piece_file)
        of_char = byte_level_bytes()
        self._bytes_a = [b""] * self._a.get_vocab_size()
        for token, number in self._a.get_vocab().items():
            self._bytes_a[number] = bytes(of_char.get(c, 0x3F) for c in token)
        self.size_b = self._b.get_piece_size()
        self._bytes_b = []
        for number in range(self.size_b):
            piece = self._b.id_to_piece(number)
            plain = bytes([int(piece[3:5], 16)]) if self._b.is_byte(number) else piece.replace("▁", " ").encode()
            self._bytes_b.append(plain)
        self._names = list(map(str, range(max(len(self._bytes_a), self.size_b))))
        self._length_a = np.array([len(b) for b in self._bytes_a])
        self._length_b = np.array([len(b) for b in self._bytes_b])
        self._forget()

    def _forget(self) -> None:
        fresh: list[str] = []

        class Numbers(dict):
            def __missing__(self, word: str) -> int:
                number = self[word] = len(self)
                fresh.append(word)
                return number

        self._numbers, self._fresh = Numbers(), fresh
        self._groups: list[str | None] = []
        self._sizes = array("q")  # tokens of either kind and groups, three values a word
        self._links, self._link_ends = array("q"), array("q", [0])

    def _remember_unknown(self) -> None:
        self._groups.append(None)
        self._sizes.extend((0, 0, 0))
        self._link_ends.append(len(self._links))

    def _learn_run(self, words: list[str], ids_a: list[int], ids_b: list[int]) -> bool:
        """Remember neighbouring words, given the tokens of all of them; False if bytes were changed."""
        text = (" " + " ".join(words)).encode("utf-8", "replace")
        if b"".join(map(self._bytes_a.__getitem__, ids_a)) != text or b"".join(map(self._bytes_b.__getitem__, ids_b)) != text:
            return False
        ends_a, ends_b = np.cumsum(self._length_a[ids_a]), np.cumsum(self._length_b[ids_b])
        upto_a, upto_b, link_a, link_b = align(ends_a.tolist(), ends_b.tolist())
        word_ends = np.cumsum([len(w if w.isascii() else w.encode("utf-8", "replace")) + 1 for w in words])
        # Words end where tokens of both end, thus at the end of a group and of a link.
        upto = np.array([upto_a, upto_b])
        groups = np.searchsorted(ends_a[upto[0] - 1], word_ends) + 1
        links = np.searchsorted(np.minimum(ends_a[link_a], ends_b[link_b]), word_ends) + 1
        self._link_ends.frombytes((len(self._links) + links).tobytes())
        self._links.frombytes((np.array(ids_a)[link_a] * self.size_b + np.array(ids_b)[link_b]).tobytes())
        self._sizes.frombytes(np.diff(np.vstack([upto[:, groups - 1], groups]).T, axis=0, prepend=0).tobytes())
        names_a, names_b = [self._names[n] for n in ids_a], [self._names[n] for n in ids_b]
        shown, a, b = [], 0, 0
        for next_a, next_b in zip(upto_a, upto_b, strict=True):
            if next_a - a == next_b - b == 1:
                shown.append(names_a[a] + "|" + names_b[b])
            else:
                shown.append(",".join(names_a[a:next_a]) + "|" + ",".join(names_b[b:next_b]))
            a, b = next_a, next_b
        ends = groups.tolist()
        self._groups += [";".join(shown[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
        return True

    def _learn(self) -> None:
        """Tokenise and align the new words, many in a row; words with blanks at an edge go alone."""
        runs: list[list[str]] = [[]]
        for word in self._fresh:
            alone = word[0].isspace() or word[-1].isspace()
            if runs[-1] and (alone or len(runs[-1]) >= WORDS_TOGETHER):
                runs.append([])
            runs[-1].append(word)
            if alone:
                runs.append([])
        runs = [run for run in runs if run]
        self._fresh.clear()
        for run, ids_a, ids_b in zip(runs, *self._tokens([" ".join(run) for run in runs]), strict=True):
            if self._learn_run(run, ids_a, ids_b):
                continue
            for word, *ids in zip(run, *self._tokens(run), strict=True):
                if not self._learn_run([word], *ids):
                    self._remember_unknown()

    def _tokens(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        found = self._a.encode_batch_fast([" " + text for text in texts], add_special_tokens=False)
        return [f.ids for f in found], self._b.encode(texts, num_threads=1)

    def read(self, texts: list[str | None]) -> pa.RecordBatch:
        """Alignment of each text, one row each; see ``align_documents`` for the columns."""
        if len(self._numbers) > REMEMBERED_WORDS:
            self._forget()
        numbers, counts = array("q"), []
        for text in texts:
            words = _cut.split(text) if text else []
            numbers.extend(map(self._numbers.__getitem__, words))
            counts.append(len(words))
        if self._fresh:
            self._learn()
        which, edges = np.frombuffer(numbers, dtype=np.int64), np.concatenate(([0], np.cumsum(counts)))
        groups, known = [], np.ones(len(texts), dtype=bool)
        for k in range(len(texts)):
            shown = [self._groups[n] for n in numbers[edges[k] : edges[k + 1]]]
            known[k] = None not in shown
            groups.append(";".join(shown) if known[k] else "")
        per_word = np.repeat(known, counts)
        which, owner = which[per_word], np.repeat(np.arange(len(texts)), counts)[per_word]
        of_word = np.frombuffer(self._sizes, dtype=np.int64).reshape(-1, 3)[which]
        sizes = [np.bincount(owner, of_word[:, k], len(texts)).astype(np.int64) for k in range(3)]
        ends = np.frombuffer(self._link_ends, dtype=np.int64)
        lengths = (ends[1:] - ends[:-1])[which]
        upto = np.concatenate(([0], np.cumsum(lengths)))
        places = np.arange(upto[-1]) + np.repeat(ends[which] - upto[:-1], lengths)
        span = len(self._bytes_a) * self.size_b
        found, times = np.unique(np.repeat(owner, lengths) * span + np.frombuffer(self._links, dtype=np.int64)[places], return_counts=True)
        offsets = pa.array(np.searchsorted(found // span, np.arange(len(texts) + 1)), pa.int32())
        columns = {
            "n_a": sizes[0],
            "n_b": sizes[1],
            "n_groups": sizes[2],
            "groups": groups,
            "links": pa.ListArray.from_arrays(offsets, pa.array(found % span, pa.int64())),
            "times": pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32())),
        }
        return pa.RecordBatch.from_pydict(columns)


@functools.cache
def shared_pair(byte_bpe_file: str, piece_file: str) -> TokenizerPair:
    """The tokenizers of this Python worker, which keep their words from one task to the next."""
    return TokenizerPair(byte_bpe_file, piece_file)


def _slabs(texts: list[str | None]):
    first, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size >= SLAB_CHARS or k == len(texts) - 1:
            yield first, k + 1
            first, size = k + 1, 0


def align_documents(docs: DataFrame, byte_bpe_file: str, piece_file: str) -> DataFrame:
    """Align the tokens of a byte-level BPE tokenizer (A) and a sentence-piece tokenizer (B).

    Each text is read with one space before it. Per row of ``docs`` (doc_id, text):

    - ``n_a``, ``n_b``, ``n_groups``: tokens of either tokenizer, and groups;
    - ``groups``: ids in order, such as ``a1,a2|b1;a3|b2,b3``;
    - ``links``, ``times``: different pairs of overlapping tokens as ``a * size of B + b``, and how
      often each occurs in the text.

    A text that is missing or empty, or that a tokenizer can't give back byte by byte, has no tokens.
    Both files must be readable on every executor. Texts of any length are read whole; long ones take
    memory in proportion. Repeated rows are aligned each for itself.
    """

    def read(batches):
        pair = shared_pair(byte_bpe_file, piece_file)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, last in _slabs(texts):
                found = pair.read(texts[first:last])
                ids = batch.column(0).slice(first, last - first)
                yield pa.RecordBatch.from_arrays([ids, *found.columns], names=["doc_id", *found.schema.names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, links array<long>, times array<int>"
    )
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(read, schema)


def alignment_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """How the two tokenizers' tokens match in each document, and how usual those matches are.

    A pair of token ids counts once for every document in which two such tokens overlap. ``n_best``
    is the number of links whose pair has the highest count among all pairs with its A id, and
    ``count_sum`` the sum of the counts over all links. ``groups_sha256`` is empty for documents
    without tokens. ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR. An empty
    table gives an empty report.
    """
    spark = docs.sparkSession
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, BYTE_BPE_FILE), os.path.join(folder, PIECE_FILE)
    path = new_location(spark, "token-alignment")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    (
        align_documents(docs, *files)
        .select(F.monotonically_increasing_id().alias("row"), "*", digest.alias("groups_sha256"))
        .drop("groups")
        .write.option("compression", "zstd")
        .parquet(path)
    )
    aligned = spark.read.parquet(path)
    size_b = _piece_count(files[1])
    links = aligned.select("row", F.explode(F.arrays_zip("links", "times")).alias("x"))
    links = links.select("row", F.col("x.links").alias("link"), F.col("x.times").alias("times"))
    counts = links.groupBy("link").agg(F.count(F.lit(1)).alias("documents"))
    same_a = Window.partitionBy(F.expr(f"link div {size_b}"))  # no more rows than B has ids
    checkpoint_root(spark)
    counts = counts.select(
        "link", "documents", (F.col("documents") == F.max("documents").over(same_a)).alias("best")
    ).checkpoint()
    if fits_broadcast(counts):
        counted = links.join(F.broadcast(counts), "link")
    else:
        counted = skew_safe_join(links, counts, "link", "inner")
    sums = counted.groupBy("row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
    none = F.lit(0).cast("long")
    return aligned.join(sums, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        *[F.coalesce(c, none).alias(c) for c in ("n_links", "n_best", "count_sum")],
        "groups_sha256",
    )


def _piece_count(piece_file: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=piece_file).get_piece_size()
