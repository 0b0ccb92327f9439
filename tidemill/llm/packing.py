"""Packing of tokenized documents into training sequences of a fixed length.

Documents become pieces of at most one sequence.  Pieces are dealt evenly into
groups of a few thousand; each group starts from a best-fit packing and then
improves it by local search: pieces move between underfull sequences, or are
exchanged one for one or two for one, always towards a larger sum of squared
fills, until the emptiest sequences have nothing left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from struct import pack as pack_ids

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.text import Memo, free_name, ids_and_texts

#: Pieces packed together, about.  A group leaves about one sequence underfull, one in 2,000.
GROUP_PIECES = 4096
#: Pieces that a group hands over at once; token ids stay in Arrow's buffers all the way.
BATCH_PIECES = 512
#: Texts encoded at once: the more, the fewer words are looked up again, and the more memory it takes.
ENCODED_ROWS = 2000
#: Bytes of text that give a token, about; it only sets the number of groups.
TOKEN_BYTES = 4
#: The search ends after so many bins in a row that it couldn't empty.
GIVE_UP = 100
#: Words of these characters break up here as they do in the tokenizer, which takes all others.
LATIN_WORD = re.compile("[!-~À-ÖØ-öø-ÿ]*")
LATIN_RUNS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
#: Byte-level vocabularies write the bytes that are no visible Latin-1 character as these.
BYTE_SIGNS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary())])


class WordEncoder:
    """Token ids of lower-casing BPE with word ends, as little-endian unsigned 32-bit integers.

    White space separates words and yields no token, so a text's ids are those
    of its words in a row.  Words break up further, into runs of letters, digits
    and signs; each new run is encoded once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.runs = Memo(self._run_ids)

    def _run_ids(self, run: str) -> bytes:
        signs = run if run.isascii() else run.encode().decode("latin-1").translate(BYTE_SIGNS)
        ids = [t.id for t in self.model.tokenize(signs)]
        return pack_ids(f"<{len(ids)}I", *ids)

    def _word_ids(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if (text.isascii() and text.isprintable() or LATIN_WORD.fullmatch(text)) and "<|" not in text:
            return b"".join(map(self.runs.__getitem__, LATIN_RUNS.findall(text.lower())))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self._word_ids, text.split()))

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text, a null one counting as empty; a word that several hold is looked up once."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        found = words.flatten().dictionary_encode()
        ids = pa.array(map(self._word_ids, found.dictionary.cast(pa.binary()).to_pylist()), pa.large_binary())
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids.take(found.indices)), pa.scalar(b"", pa.large_binary())).to_pylist()


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Every whole text as token ids, then ``end_id``, cut after every ``capacity`` tokens.

    Returns doc_id, piece (from 0), start (the document's tokens before it),
    length and token_ids (little-endian unsigned 32-bit integers, as
    ``numpy.frombuffer(x, "<u4")`` reads them).  A null or empty text is one
    piece holding ``end_id``; repeated rows are packed as often as they occur.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier work in this process left
        encoder = _encoder(tokenizer)
        for part in (batch.slice(i, ENCODED_ROWS) for batch in batches for i in range(0, batch.num_rows, ENCODED_ROWS)):
            rows = []
            for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode_all(part["text"]), strict=True):
                ids += end
                rows += [(doc_id, k, k * capacity, len(x) // 4, x) for k, x in enumerate(ids[i : i + 4 * capacity] for i in range(0, len(ids), 4 * capacity))]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), PIECES, strict=True)], schema=PIECES)
        encoder.runs.clear()  # the process stays for other work
        pa.default_memory_pool().release_unused()

    return ids_and_texts(docs).mapInArrow(cut, "doc_id long, piece int, start long, length long, token_ids binary")


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for each length: the longest first, each into the fullest bin that still has room."""
    bins = np.empty(len(lengths), np.int64)
    with_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0  # bit f is set where a bin has f free
    n = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        x = int(lengths[i])
        if room := some >> x:
            free = x + (room & -room).bit_length() - 1
            b = with_free[free].pop()
            if not with_free[free]:
                some ^= 1 << free
        else:
            free, b, n = capacity, n, n + 1
        bins[i] = b
        with_free[free - x].append(b)
        some |= 1 << (free - x)
    return bins


def local_search(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """``bins`` with fewer of them used, where exchanges between underfull bins can empty one.

    The emptiest bin gives tokens away by the move, the one-for-one or the
    two-for-one exchange that fills another bin the most.  Each step raises the
    sum of squared fills, so the search ends; it stops early once the number of
    bins is the least that the total length allows.  ``lengths`` and ``bins``
    are parallel.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    used, least, stuck = int((fill > 0).sum()), -(-int(lengths.sum()) // capacity), 0
    for b in np.argsort(fill, kind="stable"):
        if used <= least or stuck >= GIVE_UP:
            break
        others = np.flatnonzero((bins != b) & (fill[bins] < capacity))
        while fill[b] and len(others):
            free = capacity - fill[bins[others]]
            own = np.flatnonzero(bins == b)
            own = own[np.unique(lengths[own], return_index=True)[1]].tolist()  # equal lengths exchange alike
            best, step = 0, None
            for given in [*((i,) for i in own), *combinations(own, 2)]:
                x = int(lengths[list(given)].sum())
                for taken in (np.zeros_like(free), lengths[others]):
                    gain = np.where(x - taken <= free, x - taken, 0)
                    k = int(gain.argmax())
                    if gain[k] > best:
                        best, step = int(gain[k]), (given, others[k], taken[k] > 0)
            if step is None:
                break
            given, other, exchanged = step
            to = bins[other]
            bins[list(given)] = to
            if exchanged:
                bins[other] = b
            fill[b] -= best
            fill[to] += best
            others = np.flatnonzero((bins != b) & (fill[bins] < capacity))
        used -= int(fill[b] == 0)
        stuck = stuck + 1 if fill[b] else 0
    return bins


def pack(pieces: DataFrame, n_pieces: int, capacity: int = 2048) -> DataFrame:
    """``pieces`` (with a length of 1 to ``capacity`` each) with the sequence and offset of each.

    Other columns ride along.  ``n_pieces`` sets the number of groups; rows
    are dealt to groups in turn, so equal ids or texts can't crowd one.  Each
    sequence is filled from offset 0 without gaps.
    """
    groups = max(1, round(n_pieces / GROUP_PIECES))
    payload = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    group = free_name(pieces, "group")
    dealt = pieces.select(*payload, (F.monotonically_increasing_id() % groups).alias(group))
    schema = dealt.select(*payload).schema.add("sequence_id", "long").add("offset", "long")

    def place(rows: pa.Table) -> pa.Table:
        lengths, first_id = rows["length"].to_numpy().astype(np.int64), rows[group][0].as_py() << 32
        bins = local_search(lengths, best_fit(lengths, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.r_[True, np.diff(bins[order]) != 0]
        offsets = before - before[first][np.cumsum(first) - 1]
        rows = rows.select(payload)

        def part(i: int) -> pa.Table:
            own = slice(i, i + BATCH_PIECES)
            return rows.take(order[own]).append_column("sequence_id", pa.array(first_id + bins[order[own]])).append_column("offset", pa.array(offsets[own]))

        return pa.concat_tables(part(i) for i in range(0, len(order), BATCH_PIECES))

    return dealt.groupBy(group).applyInArrow(place, schema)


def expected_pieces(docs: DataFrame, capacity: int) -> int:
    """About how many pieces the texts give: one each, and the full ones of long texts."""
    n, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(F.col("text").cast("string"))), F.lit(0))).first()
    return n + size // (TOKEN_BYTES * capacity)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """All documents' tokens packed into sequences: the columns of ``token_pieces``, sequence_id, offset."""
    return pack(token_pieces(docs, tokenizer, capacity), expected_pieces(docs, capacity), capacity)
