"""Helpers shared by the text operators: whole texts as bytes, bounded memos, tokenizer paths."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.session import materialize

#: What bytes.split() splits on, and what words are made of where only white space separates them.
ASCII_SPACE = b" \t\n\r\x0b\x0c"


class Memo(dict):
    """A bounded dictionary that computes what it lacks; long keys are computed each time.

    ``map(memo.__getitem__, words)`` looks words up at C speed, which makes the
    cost of a text that of its new words.  When full it starts anew.
    """

    def __init__(self, compute: Callable, limit: int = 400_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


#: Texts that are copied out of Arrow's memory at once.
COPIED_TEXTS = 256


def blobs(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    column = column.cast(pa.binary())
    return (x or b"" for i in range(0, len(column), COPIED_TEXTS) for x in column.slice(i, COPIED_TEXTS).to_pylist())


def ids_and_texts(docs: DataFrame) -> DataFrame:
    """doc_id as long and text, whatever else the table holds."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


#: Tables of up to this size go to every task that joins them; beyond it both sides are shuffled.
BROADCAST_BYTES = 32 << 20
#: Narrow rows that are worth a task of their own.
TASK_ROWS = 100_000


def gathered(rows: DataFrame, count: int) -> DataFrame:
    """``rows``, about ``count`` of them, in no more tasks than they are worth.

    Each further shuffle of a small table then writes a few files, not one per partition.
    """
    return rows.coalesce(1 + count // TASK_ROWS)


def computed(rows: DataFrame, row_bytes: int = 64) -> DataFrame:
    """``rows``, computed once and marked for a broadcast if their number allows it."""
    rows = materialize(rows)
    count = rows.count()
    rows = gathered(rows, count)
    return F.broadcast(rows) if count * row_bytes <= BROADCAST_BYTES else rows


def document_key() -> Column:
    """A hash of doc_id and text: rows that are equal in both are the same document."""
    return F.xxhash64("doc_id", "text")


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to be none of the table's columns."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``document_key`` is in ``keys`` (one column, ``doc``)."""
    key = free_name(docs, "doc")
    gone = computed(keys.distinct().withColumnRenamed("doc", key))
    return docs.withColumn(key, document_key()).join(gone, key, "left_anti").select(*docs.columns)


def fold(parts: int, remainder: int):
    """True for rows whose crc32 of the doc_id as text leaves ``remainder`` on division by ``parts``.

    Rows without a doc_id are in no fold: False.
    """
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == remainder, F.lit(False))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTable:
    """A bounded table with a row of numbers per word, summed over texts.

    ``compute`` gets the words that are new, many at once, and returns their
    rows.  Sums cost an index look-up a word.  A full table keeps what it has;
    further words are computed for the texts at hand.
    """

    def __init__(self, width: int, compute: Callable[[list[bytes]], np.ndarray], limit: int = 300_000):
        self.compute, self.limit = compute, limit
        self.place: dict[bytes, int] = {}
        self.rows = np.zeros((1024, width))

    def sums(self, texts: list[list[bytes]]) -> np.ndarray:
        """For each text, given as its words, the sum of its words' rows."""
        new = [w for w in {w for words in texts for w in words} if w not in self.place]
        first = len(self.place)
        if new:
            while len(self.rows) < first + len(new):
                self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
            self.rows[first : first + len(new)] = self.compute(new)
            self.place.update(zip(new, range(first, first + len(new)), strict=True))
        sums = np.array([self.rows[np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))].sum(axis=0) for words in texts])
        for word in new[max(0, self.limit - first) :]:
            del self.place[word]
        return sums
