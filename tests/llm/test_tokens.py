"""Packed token ids: exact round trips, random access and order."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerwise.llm.token_output import TOKENIZER_FILE, WordTokenizer, bits_for, pack, token_report, unpack
from tests.llm.rows import simple, words


@pytest.mark.parametrize("bits", [1, 5, 8, 15, 16, 17, 32])
def test_packed_ids_come_back_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 20_001).astype(np.uint32)
    packed, offsets = pack(ids, bits)
    assert offsets[-1] == len(packed) and len(packed) <= len(ids) * bits / 8 + len(offsets)
    for start, stop in ((0, 20_001), (8191, 8193), (16_384, 20_001), (5, 5), (20_000, 20_001)):
        assert (unpack(packed, offsets, bits, start, stop) == ids[start:stop]).all()


def test_width_follows_the_vocabulary():
    assert [bits_for(n) for n in (1, 2, 3, 50_257, 65_536, 65_537)] == [1, 1, 2, 16, 16, 17]


def test_word_by_word_ids_equal_those_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    texts = [" a b", "a  b", "a \nb c", "", "x ", "don't 'll  ", "\n", "a\x1c b", "a\xa0 b", "é è  z", "  ", words(1, 300)]
    end = "<|endoftext|>"
    texts += [end, f"a {end} b", f"in{end}side a word", f"{end} first", f"last {end}", f"a  {end}  b\n{end}\n", end * 3]
    texts += [f"x{end} y {end}z {end} {end} {words(2, 300)}"]
    plain = Tokenizer.from_file(path)
    ids, counts = WordTokenizer(path).encode(texts)
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert parts[texts.index(f"a {end} b")].tolist() == [64, 220, 50256, 275]


def test_index_describes_the_stored_ids(spark):
    texts = [words(k, (k * 37) % 200) for k in range(90)] + [None, "", words(5, 30_000)]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    start = 0
    rows = {r.doc_id: r for r in token_report(simple(spark, texts)).collect()}
    for k, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert (rows[k].start, rows[k].n_tokens, rows[k].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
