"""Language-model scores of whole texts from word counts and a subword lattice.

A text is a sequence of white-space separated words and one end.  A word's
probability mixes its share of the training tokens with its probability under
the subword vocabulary, summed over all ways to cut it into vocabulary pieces
(a forward recursion in log space).  Words seen often are told apart by their
counts, words never seen by how well the vocabulary spells them.

Counts of the most frequent words (a fixed number) travel to the tasks that
read the texts; all other words meet their counts in a shuffle join, in which
no word is frequent enough to crowd a task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.text import blobs, ids_and_texts
from tidemill.session import materialize

#: At most so many words are broadcast, each of at most so many bytes.
HOT_WORDS, HOT_BYTES = 1 << 18, 64
#: Pieces that a task has never needed still get this expected count.
PSEUDO_COUNT = 0.1
#: Share of the end among tokens before any text is seen.
END_SHARE = 0.001
BASE = np.uint64(0x9E3779B97F4A7C15)


def _powers(n: int, base: np.uint64 = BASE) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base)], dtype=np.uint64)


@dataclass
class Lattice:
    """Subword pieces as bytes, a space marking the start of a word, with log probabilities.

    ``start`` pieces begin a word and sum to 1; all others, with the stop at
    the word's end, sum to 1 too, so the words' probabilities do as well.
    """

    pieces: list[bytes]
    log_p: np.ndarray
    log_stop: float

    def __post_init__(self) -> None:
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        lengths = np.array([len(p) for p in self.pieces])
        for n in np.unique(lengths).tolist():
            own = np.flatnonzero(lengths == n)
            codes = np.frombuffer(b"".join(self.pieces[i] for i in own), np.uint8).reshape(-1, n).astype(np.uint64) + np.uint64(1)
            hashes = (codes * _powers(n)[:n]).sum(axis=1, dtype=np.uint64)
            order = np.argsort(hashes)
            self.by_length[n] = hashes[order], own[order]

    @classmethod
    def from_vocabulary(cls, path: str) -> Lattice:
        """The pieces of a sentencepiece file, weighted by its own scores: the k-th best as 1 / k.

        Every byte is a piece too, so any text can be spelled.
        """
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(vocabulary.get_piece_size()) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
        score = {vocabulary.id_to_piece(i).replace("▁", " ").encode(): vocabulary.get_score(i) for i in ids}
        least = min(score.values())
        score |= {bytes([b]): least for b in range(256) if bytes([b]) not in score}
        pieces = sorted((p for p in score if b" " not in p[1:]), key=lambda p: (-score[p], p))
        return cls(pieces, *_shares(pieces, 1 / np.arange(1, len(pieces) + 1), None))

    def _arcs(self, words: list[bytes]):
        """For words from the longest on: their starts in one buffer, lengths, and per piece length the piece at each place (-1: none)."""
        buffer = np.frombuffer(b"".join(b" " + w for w in words), np.uint8)
        size = np.array([len(w) + 1 for w in words])
        start = np.cumsum(size) - size
        power = _powers(len(buffer))
        total = np.r_[np.uint64(0), np.cumsum((buffer.astype(np.uint64) + np.uint64(1)) * power[:-1], dtype=np.uint64)]
        back = _powers(len(buffer), INVERSE)
        arcs = {}
        for n, (hashes, own) in self.by_length.items():
            if n <= len(buffer):
                # A piece's hash at place i is its hash at place 0 times the i-th power; odd powers have inverses.
                found = (total[n:] - total[:-n]) * back[: len(buffer) - n + 1]
                at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
                arcs[n] = np.where(hashes[at] == found, own[at], -1)
        return start, size, arcs

    def log_probability(self, words: list[bytes], expected: np.ndarray | None = None) -> np.ndarray:
        """Natural log of each word's probability over all segmentations; adds expected piece counts to ``expected``."""
        if not words:
            return np.zeros(0)
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        start, size, arcs = self._arcs([words[i] for i in order])
        log_p = np.r_[self.log_p, -np.inf]  # index -1: no piece
        forward = np.full(int(size.sum()) + len(words), -np.inf)
        at = start + np.arange(len(words))  # each word has one place more here than in the buffer
        forward[at] = 0
        with np.errstate(divide="ignore", invalid="ignore"):
            for t in range(1, int(size[0]) + 1):
                live = int(np.searchsorted(-size, -t, side="right"))
                terms = np.array([forward[at[:live] + t - n] + log_p[arcs[n][start[:live] + t - n]] for n in arcs if n <= t])
                forward[at[:live] + t] = _log_sum(terms)
            result = forward[at + size] + self.log_stop
            if expected is not None:
                backward = np.full_like(forward, -np.inf)
                backward[at + size] = 0
                for t in range(int(size[0]) - 1, -1, -1):
                    live = int(np.searchsorted(-size, -t, side="left"))
                    terms = []
                    for n in arcs:
                        fits = int(np.searchsorted(-size, -(t + n), side="right"))
                        piece = arcs[n][start[:fits] + t]
                        term = np.full(live, -np.inf)
                        term[:fits] = log_p[piece] + backward[at[:fits] + t + n]
                        terms.append(term)
                        share = np.exp(forward[at[:fits] + t] + term[:fits] - forward[(at + size)[:fits]])
                        expected += np.bincount(piece[piece >= 0], share[piece >= 0], len(expected))
                    backward[at[:live] + t] = _log_sum(np.array(terms))
        out = np.empty(len(words))
        out[order] = result
        return out


INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def _log_sum(terms: np.ndarray) -> np.ndarray:
    top = terms.max(axis=0)
    return top + np.log(np.exp(terms - np.where(np.isfinite(top), top, 0)).sum(axis=0))


def _shares(pieces: list[bytes], count: np.ndarray, words: float | None) -> tuple[np.ndarray, float]:
    """Log probabilities of pieces from their counts, and of the stop; without ``words``, stops are as frequent as starts."""
    starts = np.array([p[:1] == b" " for p in pieces])
    begun = count[starts].sum()
    stops = begun if words is None else words
    inside = count[~starts].sum() + stops
    return np.log(count / np.where(starts, begun, inside)), math.log(stops / inside)


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each white-space separated word, A-Z lower-cased, occurs in all texts: word, n."""
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in blobs(batch["text"]):
                seen.update(text.lower().split())
                if len(seen) > 400_000:
                    yield pa.record_batch([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], schema=schema)
                    seen.clear()
        yield pa.record_batch([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], schema=schema)

    return ids_and_texts(docs).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fitted_lattice(counts: DataFrame, vocabulary: str) -> Lattice:
    """The vocabulary's pieces weighted anew by how often they are expected in each distinct word of ``counts``."""
    first = Lattice.from_vocabulary(vocabulary)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, words = np.zeros(len(first.pieces)), 0
        for batch in batches:
            for own in _blocks(batch["word"].to_pylist()):
                first.log_probability(own, total)
                words += len(own)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(np.r_[some, -1], pa.int32()), pa.array(np.r_[total[some], words], pa.float64())], ["piece", "n"])

    sums = counts.select("word").mapInArrow(expect, "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    count = np.full(len(first.pieces) + 1, PSEUDO_COUNT)  # the last one: words
    for piece, n in sums:
        count[piece] += n
    return Lattice(first.pieces, *_shares(first.pieces, count[:-1], count[-1]))


def _blocks(words: list[bytes], size: int = 200_000) -> Iterator[list[bytes]]:
    """``words`` in runs of about ``size`` bytes, a longer word alone."""
    run, held = [], 0
    for w in words:
        if run and held + len(w) > size:
            yield run
            run, held = [], 0
        run.append(w)
        held += len(w) + 1
    if run:
        yield run


def text_scores(docs: DataFrame, training: DataFrame, vocabulary: str) -> DataFrame:
    """Log10 probabilities of all whole texts of ``docs`` under a model of the texts of ``training``.

    Returns per row of ``docs``: doc_id, n_tokens (words and the end), n_known
    (those that occur in ``training``), train_tokens, base_score (add-one word
    frequencies) and score (words mixed with the subword lattice).  A null or
    empty text is its end alone.  Repeated rows each get a row; without
    training texts every word is scored by the vocabulary.
    """
    counts = materialize(word_counts(training))
    ends = training.count()
    sizes = counts.groupBy(F.floor(4 * F.log2("n")).alias("size"), (F.length("word") <= HOT_BYTES).alias("short")).agg(F.count("*").alias("words"), F.sum("n").alias("n"), F.min("n").alias("least")).collect()
    n, v = sum(r.n for r in sizes) + ends, sum(r.words for r in sizes) + (ends > 0)
    least, words = None, 0
    for r in sorted((r for r in sizes if r.short), key=lambda r: -r.size):
        if (words := words + r.words) > HOT_WORDS:
            break
        least = r.least
    hot = counts.where((F.length("word") <= HOT_BYTES) & (F.col("n") >= least)).collect() if least else []
    lattice = fitted_lattice(counts, vocabulary)

    def base(c: np.ndarray) -> np.ndarray:
        return np.log10((c + 1) / (n + v + 1))

    def mixed(c: np.ndarray, log_share: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return (np.logaddexp(np.log(c), math.log(v + 1) + log_share) - math.log(n + v + 1)) / math.log(10)

    def spelled(own: list[bytes]) -> np.ndarray:
        parts = [lattice.log_probability(b) for b in _blocks(own)]
        return math.log(1 - END_SHARE) + np.concatenate(parts) if parts else np.zeros(0)

    end = np.array([float(ends)])
    hot_c = np.array([r.n for r in hot], float)
    hot_words = [bytes(r.word) for r in hot]
    shared = docs.sparkSession.sparkContext.broadcast((hot_words, base(hot_c), mixed(hot_c, spelled(hot_words)), float(base(end)[0]), float(mixed(end, np.log([END_SHARE]))[0])))
    rows = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("word", pa.binary()), ("times", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, base_of, score_of, end_base, end_score = shared.value
        place = dict(zip(own, range(len(own)), strict=True))
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            out = []
            for row, doc_id, text in zip(batch["row"].to_pylist(), batch["doc_id"].to_pylist(), blobs(batch["text"]), strict=True):
                words = text.lower().split()
                at = np.fromiter(map(place.get, words, repeat(-1)), np.int64, len(words))
                known = at[at >= 0]
                # No word holds a space, so this key meets no count.
                out.append((row, doc_id, b" %d" % row, 0, len(words) + 1, len(known) + (ends > 0), base_of[known].sum() + end_base, score_of[known].sum() + end_score))
                out += [(row, None, w, k, 0, 0, 0.0, 0.0) for w, k in Counter(words[i] for i in np.flatnonzero(at < 0)).items()]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), rows, strict=True)], schema=rows)

    def score_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, times = batch["word"].to_pylist(), batch["times"].to_numpy()
            c = batch["n"].fill_null(0).to_numpy().astype(float)
            rest = np.flatnonzero(times)
            distinct = {w: i for i, w in enumerate(dict.fromkeys(words[i] for i in rest))}
            share = np.zeros(len(words))
            share[rest] = spelled(list(distinct))[[distinct[words[i]] for i in rest]] if len(rest) else 0
            added = {
                "n_known": batch["n_known"].to_numpy() + times * (c > 0),
                "base_score": batch["base_score"].to_numpy() + times * base(c),
                "score": batch["score"].to_numpy() + np.where(times > 0, times * mixed(c, share), 0),
            }
            kept = ["row", "doc_id", "n_tokens"]
            yield pa.record_batch([*(batch[k] for k in kept), *map(pa.array, added.values())], names=[*kept, *added])

    texts = ids_and_texts(docs).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    met = texts.mapInArrow(read, "row long, doc_id long, word binary, times long, n_tokens long, n_known long, base_score double, score double").join(counts, "word", "left")
    return (
        met.mapInArrow(score_rest, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double")
        .groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
        .select("doc_id", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")
    )
