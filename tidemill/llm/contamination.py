"""Benchmark passages in a corpus, found with a distributed positional inverted index.

The index has one row per shard of documents: its terms, and for each term the
sorted places where it stands.  A phrase is looked up from its rarest term on:
each term's places, less the term's offset in the phrase, are intersected until
none or only the phrase's own starts are left.  Shards are searched where they
lie; only the phrases travel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.text import blobs, ids_and_texts
from tidemill.session import materialize

#: Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.
SEPARATORS = bytes(b if b >= 128 or chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" else 32 for b in range(256))
#: Documents per shard, and bytes of test items that are looked up at once.
SHARD_DOCUMENTS, BLOCK_BYTES = 1000, 16 << 20
SHARD = "first_row long, doc_ids array<long>, n_words array<long>, terms array<binary>, ends array<int>, places array<int>"
MATCH = pa.struct([("item_id", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])
FOUND = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()), ("matches", pa.list_(MATCH))])


def words_of(text: bytes) -> list[bytes]:
    return text.lower().translate(SEPARATORS).split()


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()), "array<binary>": pa.list_(pa.binary())}
    return pa.schema([(n, kinds[k]) for n, k in (f.split() for f in ddl.split(", "))])


def positional_index(docs: DataFrame, terms: Iterable[bytes], gap: int) -> DataFrame:
    """Shards of the whole texts of ``docs``, with the places of all words that are among ``terms``.

    Places count on through a shard; ``gap`` free ones between documents keep
    phrases of up to that length inside one document.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sorted(set(terms)))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {t: i for i, t in enumerate(shared.value)}
        for batch in (b.slice(i, SHARD_DOCUMENTS) for b in batches for i in range(0, b.num_rows, SHARD_DOCUMENTS)):
            found, places, sizes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [], 0
            for text in blobs(batch["text"]):
                words = words_of(text)
                own = np.fromiter(map(number.get, words, repeat(-1)), np.int64, len(words))
                known = np.flatnonzero(own >= 0)
                found.append(own[known])
                places.append(known + at)
                sizes.append(len(words))
                at += len(words) + gap
            term, place = np.concatenate(found), np.concatenate(places)
            order = np.argsort(term, kind="stable")
            present, counts = np.unique(term, return_counts=True)
            row = (batch["row"][0].as_py(), batch["doc_id"].to_pylist(), sizes, [shared.value[i] for i in present], np.cumsum(counts).astype(np.int32), place[order].astype(np.int32))
            yield pa.record_batch([pa.array([x], f.type) for x, f in zip(row, _schema(SHARD), strict=True)], schema=_schema(SHARD))

    return ids_and_texts(docs).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(build, SHARD)


@dataclass(frozen=True)
class Phrases:
    """Phrases of up to ``width`` words and the items they come from; rows of ``terms`` end in -1 where shorter."""

    vocabulary: list[bytes]
    terms: np.ndarray
    item: np.ndarray
    item_ids: list[str]

    @classmethod
    def windows(cls, items: list[tuple[str, bytes]], width: int) -> Phrases:
        """Every ``width`` words in a row of each item; all words of a shorter one; nothing of one without words."""
        split = [words_of(text) for _, text in items]
        vocabulary = sorted({w for words in split for w in words})
        number = {w: i for i, w in enumerate(vocabulary)}
        rows, item = [np.zeros((0, width), np.int64)], []
        for k, words in enumerate(split):
            if words:
                own = np.array([number[w] for w in words] + [-1] * (width - len(words)))
                rows.append(np.lib.stride_tricks.sliding_window_view(own, width))
                item += [k] * len(rows[-1])
        return cls(vocabulary, np.concatenate(rows), np.array(item, np.int64), [i for i, _ in items])


def phrase_starts(lists: list[np.ndarray], slack: int = 0) -> np.ndarray:
    """Where a phrase starts whose k-th term stands at the places ``lists[k]``; the shortest list leads.

    With ``slack`` the other terms may stand that many places off: a proximity match.
    """
    order = sorted(range(len(lists)), key=lambda k: len(lists[k]))
    starts = lists[order[0]] - order[0]
    for k in order[1:]:
        if not len(starts):
            break
        near = np.searchsorted(lists[k], starts + k - slack)
        near_place = lists[k][np.minimum(near, len(lists[k]) - 1)]
        starts = starts[(near < len(lists[k])) & (near_place <= starts + k + slack)]
    return starts


def search(index: DataFrame, phrases: Phrases, slack: int = 0) -> DataFrame:
    """Per indexed document: row, doc_id, n_words, matches (item_id, first_word, n_words; overlapping ones joined)."""
    shared = index.sparkSession.sparkContext.broadcast(phrases)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = shared.value
        number = {t: i for i, t in enumerate(p.vocabulary)}
        gap = p.terms.shape[1] + slack
        for batch in batches:
            for i in range(batch.num_rows):
                own_terms = batch["terms"][i].as_py()
                terms = np.full(len(p.vocabulary) + 1, -1)  # the last one: past the end of a short phrase
                for k, t in enumerate(own_terms):
                    terms[number.get(t, -2)] = k
                terms[-1] = len(own_terms)
                places, ends, sizes = (batch[c][i].values.to_numpy().astype(np.int64) for c in ("places", "ends", "n_words"))
                ends = np.r_[0, ends]
                starts = np.cumsum(sizes + gap) - sizes - gap
                matches: list[dict[str, list[list[int]]]] = [{} for _ in sizes]
                local = terms[p.terms]
                for k in np.flatnonzero((local >= 0).all(axis=1)):
                    own = [t for t in local[k].tolist() if t < len(own_terms)]
                    for at in phrase_starts([places[ends[t] : ends[t + 1]] for t in own], slack).tolist():
                        d = int(np.searchsorted(starts, at, side="right")) - 1
                        spans = matches[d].setdefault(p.item_ids[p.item[k]], [])
                        spans.append([at - int(starts[d]), len(own)])
                rows = [[{"item_id": i, "first_word": a, "n_words": n} for i, spans in found.items() for a, n in _joined(spans)] for found in matches]
                first = batch["first_row"][i].as_py()
                yield pa.record_batch([pa.array(range(first, first + len(rows)), pa.int64()), batch["doc_ids"][i].values, pa.array(sizes), pa.array(rows, pa.list_(MATCH))], schema=FOUND)

    return index.mapInArrow(look_up, "row long, doc_id long, n_words long, matches array<struct<item_id: string, first_word: long, n_words: long>>")


def _joined(spans: list[list[int]]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for first, n in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], first + n)
        else:
            out.append([first, first + n])
    return [(a, b - a) for a, b in out]


def contaminated_documents(docs: DataFrame, items: DataFrame, width: int = 10, slack: int = 0) -> DataFrame:
    """Which test items (item_id, text) each whole document repeats ``width`` words in a row of.

    Returns per row of ``docs``: row (a number), doc_id, n_words, n_hit (words
    inside any match) and matches.  Null and empty texts have no words and
    match nothing, on either side; items without an id are called "null".
    Items are looked up in blocks of a bounded size.
    """
    tests = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blocks = 1 + (tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = None
    for b in range(blocks):
        block = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        phrases = Phrases.windows([(r.item_id, r.text.encode()) for r in block], width)
        # Stored first: the look-up then runs in the processes that built the index, not in as many more.
        one = search(materialize(positional_index(docs, phrases.vocabulary, width + slack)), phrases, slack)
        found = one if found is None else found.union(one)
    if blocks > 1:
        found = found.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))
    hit = F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(m.first_word, m.first_word + m.n_words - 1))))
    return found.select("row", "doc_id", "n_words", F.size(hit).cast("long").alias("n_hit"), "matches")
