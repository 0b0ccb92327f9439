"""Token counts of whole texts under a byte-level BPE vocabulary, without encoding most of them.

A text is cut before every space that a non-space follows, where the vocabulary's
split pattern always starts a new pre-token, so counts of the cut pieces add up.
Each pre-token that is itself a vocabulary entry proven to encode alone as one
token counts 1; only the rest goes through the merges.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemill.llm.text import Memo, blobs, ids_and_texts

#: The split pattern of byte-level BPE, for ASCII text.
ASCII_PRETOKENS = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+")
COUNTS = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])


class TokenCounter:
    """Counts a text's tokens as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.alone = whole_tokens(self.tokenizer)
        # Byte-level BPE writes printable bytes as themselves and the others as code points from 256 on, in order.
        keep = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.written = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(keep)))}
        self.special = re.compile(b"|".join(re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()) or rb"(?!)")
        self.piece = Memo(self._count)
        self.after_space = Memo(self._count_after_space)

    def _pretokens(self, piece: bytes) -> Iterator[str]:
        if piece.isascii():
            return (p.decode("latin-1").translate(self.written) for p in ASCII_PRETOKENS.findall(piece))
        return (p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(piece.decode("utf-8", "replace")))

    def _count(self, piece: bytes) -> int:
        if self.special.search(piece):
            return len(self.tokenizer.encode(piece.decode("utf-8", "replace"), add_special_tokens=False).ids)
        return sum(1 if p in self.alone else len(self.model.tokenize(p)) for p in self._pretokens(piece))

    def _count_after_space(self, rest: bytes) -> float:
        """Tokens of a space and ``rest``; NaN if no cut may stand before that space."""
        if not rest or rest[:1].isspace() or not rest.isascii() and rest.decode("utf-8", "replace")[0].isspace():
            return math.nan
        return self._count(b" " + rest)

    def count(self, text: bytes) -> int:
        first, *others = text.split(b" ")
        n = self.piece[first] + sum(map(self.after_space.__getitem__, others))
        if n == n:
            return int(n)
        pieces = re.split(r"(?= \S)", text.decode("utf-8", "replace"))
        return sum(self.piece[p.encode()] for p in pieces)


def whole_tokens(tokenizer) -> frozenset[str]:
    """The vocabulary strings that the merges alone turn into exactly one token."""
    return frozenset(s for s in tokenizer.get_vocab(with_added_tokens=False) if len(tokenizer.model.tokenize(s)) == 1)


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """UTF-8 bytes and tokens of every whole text: doc_id, n_bytes, n_tokens.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can
    read.  One row per input row, repeated rows included; a null or empty text
    has 0 bytes and 0 tokens; other columns are left out.  No shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            texts = list(blobs(batch["text"]))
            yield pa.record_batch([batch["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array(map(counter.count, texts), pa.int64())], schema=COUNTS)

    return ids_and_texts(docs).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
