"""Token counts and packing against the tokenizer library itself."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemill.llm import packing, token_counts
from tidemill.llm.text import blobs, tokenizer_file

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")


def _texts(n=3000):
    rng = random.Random(5)
    parts = [*" \n\t'a's tBé　 .!1́Σ", "<|endoftext|>", "  ", " the", "ing", "DON'T", "\x1c", "\x85"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(n)]


def test_counts_and_ids_equal_the_library():
    counter, encoder = token_counts.TokenCounter(tokenizer_file("byte_bpe_50k.json")), packing.WordEncoder(tokenizer_file("word_bpe_49k.json"))
    by_bytes, by_words = (Tokenizer.from_file(tokenizer_file(f)) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    for text in _texts():
        assert counter.count(text.encode()) == len(by_bytes.encode(text, add_special_tokens=False).ids), text
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == by_words.encode(text, add_special_tokens=False).ids, text


def test_texts_encoded_together_equal_the_library():
    encoder, library = packing.WordEncoder(tokenizer_file("word_bpe_49k.json")), Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    latin = [chr(c) for c in range(0x21, 0x100)]
    rng = random.Random(8)
    texts = [None, "", " ", *latin, *_texts(500), *("".join(rng.choices([*latin, " ", "'ll", "É", "ß"], k=40)) for _ in range(500))]
    for text, ids in zip(texts, encoder.encode_all(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, text
    assert encoder.encode_all(pa.array(["", "x", "y"])[1:]) == [encoder.encode(b"x"), encoder.encode(b"y")]


def test_a_run_of_letters_is_encoded_once(monkeypatch):
    encoded = []
    whole = packing.WordEncoder._run_ids
    monkeypatch.setattr(packing.WordEncoder, "_run_ids", lambda self, run: encoded.append(run) or whole(self, run))
    packing.WordEncoder(tokenizer_file("word_bpe_49k.json")).encode_all(pa.array(["Été, été. (ÉTÉ)", "été! Word word, word"]))
    assert encoded.count("été") == encoded.count("word") == 1


def test_texts_leave_arrow_a_few_at_a_time():
    column = pa.array(["x" * 10_000] * 2000)
    tracemalloc.start()
    assert sum(map(len, blobs(column))) == 20_000_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8_000_000


def test_token_counts_of_odd_rows(corpus, odd_rows):
    rows = token_counts.token_counts(corpus(*odd_rows), tokenizer_file("byte_bpe_50k.json")).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in odd_rows]
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, want))
    assert token_counts.token_counts(corpus(), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_packing_is_gapless_and_keeps_every_token(corpus, odd_rows):
    rows = packing.pack_documents(corpus(*odd_rows), tokenizer_file("word_bpe_49k.json")).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    want = sorted(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in odd_rows)
    assert sum(r.length for r in rows) == sum(want)
    whole = b"".join(r.token_ids for r in sorted((r for r in rows if r.doc_id == 5), key=lambda r: r.piece))
    assert np.frombuffer(whole, "<u4").tolist() == [*tokenizer.encode(odd_rows[7][1], add_special_tokens=False).ids, 0]
    for s in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    assert packing.pack_documents(corpus(), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_local_search_empties_a_bin():
    lengths = np.array([6, 4, 5, 5, 3, 7])
    assert len(set(packing.local_search(lengths, np.array([0, 1, 1, 2, 2, 3]), 10).tolist())) == 3
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 2049, 1500)
    first = packing.best_fit(lengths, 2048)
    last = packing.local_search(lengths, first, 2048)
    assert np.bincount(last, lengths).max() <= 2048
    assert len(set(last.tolist())) <= len(set(first.tolist())) <= 1.03 * lengths.sum() / 2048 + 1
