"""Token alignment against whole texts tokenised and compared the plain way."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerwise.llm import token_alignment
from ledgerwise.llm.token_alignment import BYTE_BPE_FILE, PIECE_FILE, align, alignment_report, byte_level_bytes
from tests.llm.rows import simple, words


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, BYTE_BPE_FILE))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))


def _plain(tokenizers, text):
    """Ids of both kinds with their byte ranges; None when bytes are lost."""
    a, b = tokenizers
    of_char = byte_level_bytes()
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    bytes_a = [bytes(of_char[c] for c in a.id_to_token(n)) for n in ids_a]
    pieces = [b.id_to_piece(n) for n in ids_b]
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(n) else p.replace("▁", " ").encode() for n, p in zip(ids_b, pieces, strict=True)]
    if not (b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode()):
        return None
    out = []
    for ids, parts in ((ids_a, bytes_a), (ids_b, bytes_b)):
        at, spans = 0, []
        for n, part in zip(ids, parts, strict=True):
            spans.append((n, at, at + len(part)))
            at += len(part)
        out.append(spans)
    return out


def _expected(tokenizers, texts):
    found, counts = [], Counter()
    for text in texts:
        both = _plain(tokenizers, text) if text else None
        if not both:
            found.append(None)
            continue
        a, b = both
        shared = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [
            "|".join(",".join(str(n) for n, s, e in side if s >= first and e <= last) for side in (a, b))
            for first, last in zip([0, *shared], shared, strict=False)
        ]
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        counts.update(set(links))
        found.append((len(a), len(b), groups, links))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    rows = []
    for f in found:
        if f is None:
            rows.append((0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = f
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        high = sum(counts[k] == best[k[0]] for k in links)
        rows.append((n_a, n_b, len(groups), len(links), high, sum(counts[k] for k in links), digest))
    return rows


ODD = [
    None,
    "",
    " ",
    "  two  spaces ",
    "a <|endoftext|> b<|endoftext|>",
    "tab\tx \n y",
    "▁ is a piece mark",
    "<s> a </s> <unk> <0x41>",
    "\x00 b \x1c z",
    "日本語 のテキスト 😀😀",
    "it 's o'clock 'll",
    "é ﬁ　x\xa0y",
    "x " * 50,
    "ab" * 2000,
]


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_report_equals_plain_comparison(spark, tokenizers, monkeypatch, broadcast_rows):
    monkeypatch.setattr(token_alignment, "fits_broadcast", lambda df: broadcast_rows > 0)
    texts = [*ODD, *[words(k, 5 + 9 * k) for k in range(25)], words(3, 32), words(3, 32)]
    rows = {r.doc_id: tuple(r)[1:] for r in alignment_report(simple(spark, texts)).collect()}
    assert [rows[k] for k in range(len(texts))] == _expected(tokenizers, texts)


def test_real_texts_with_many_words_align_alike(spark, data_root, tokenizers):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("length(text) < 3000")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = {r.doc_id: tuple(r)[1:] for r in alignment_report(docs).collect()}
    assert [rows[k] for k in texts] == _expected(tokenizers, texts.values())


def test_align_finds_every_shared_end_and_overlap():
    rng = random.Random(7)
    for _ in range(2000):
        size = rng.randint(1, 60)
        a, b = (sorted({size, *rng.sample(range(1, size + 1), rng.randint(0, size))}) for _ in range(2))
        upto_a, upto_b, link_a, link_b = align(a, b)
        shared = sorted(set(a) & set(b))
        assert [a[k - 1] for k in upto_a] == [b[k - 1] for k in upto_b] == shared
        spans_a, spans_b = list(zip([0, *a], a, strict=False)), list(zip([0, *b], b, strict=False))
        overlap = {(i, j) for i, (s, e) in enumerate(spans_a) for j, (t, f) in enumerate(spans_b) if s < f and t < e}
        assert len(link_a) == len(overlap) and set(zip(link_a, link_b, strict=True)) == overlap
