"""Language identification with interpolated Kneser-Ney models of characters.

Each language has a model of the characters inside words, given up to three
before them.  Its n-grams are hashes in sorted arrays.  A text gets the
language under which its letters take the fewest bits a character.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.text import WordTable, blobs, ids_and_texts

ORDER = 4
#: The models are fitted on about so many whole documents of each language at most.
TRAINING_DOCUMENTS = 3000
#: Absolute discount of Kneser-Ney smoothing.
DISCOUNT = 0.75
#: A text is rejected if it takes more bits a character than all but this share of its language's training texts.
REJECTED_SHARE = 0.001
MIX = np.uint64(0x9E3779B97F4A7C15)


def _letters(word: bytes) -> str:
    """The word's letters in lower case, other characters between them as one space, a space at either end."""
    text = word.decode("utf-8", "replace").lower()
    return f" {text} " if text.isalpha() else f" {' '.join(''.join(c if c.isalpha() else ' ' for c in text).split())} "


def _grams(codes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every ``n`` characters in a row."""
    out = np.full(len(codes) - n + 1, np.uint64(n))
    for k in range(n):
        out = (out ^ codes[k : len(codes) - n + 1 + k]) * MIX
        out ^= out >> np.uint64(29)
    return out


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)


class CharacterModel:
    """Kneser-Ney probabilities of a character after up to ``ORDER - 1`` others, from counts of ``ORDER``-grams."""

    def __init__(self, counts: dict[str, int]):
        self.orders: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        grams = dict(counts)
        tables = []
        for n in range(ORDER, 0, -1):
            tables.append((n, grams))
            grams = Counter(g[1:] for g in grams)  # how many characters stand before each shorter one
        below: dict[str, float] = {}
        rest = 1 / (1 + len(tables[-1][1]))
        for n, grams in reversed(tables):
            total, kinds = Counter(), Counter()
            for g, c in grams.items():
                total[g[:-1]] += c
                kinds[g[:-1]] += 1
            back = {h: DISCOUNT * kinds[h] / total[h] for h in total}
            here = {g: (c - DISCOUNT) / total[g[:-1]] + back[g[:-1]] * (below.get(g[1:], rest) if n > 1 else rest) for g, c in grams.items()}
            self.orders.append((*_sorted(here, n), *_sorted(back, n - 1)))
            below = here
        self.rest = rest

    def log2_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Of every character after the first ``ORDER - 1``."""
        p = np.full(len(codes) - ORDER + 1, self.rest)
        for n, (gram, share, context, back) in enumerate(self.orders, 1):
            own = _grams(codes[ORDER - n :], n)
            p *= _get(context, back, _grams(codes[ORDER - n :], n - 1)[: len(own)] if n > 1 else np.full(len(own), _EMPTY), 1.0)
            p = _get(gram, share, own, p)
        return np.log2(p)


_EMPTY = np.uint64(0)


def _sorted(table: dict[str, float], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the keys, all ``n`` characters long, in order, and their values."""
    values = np.array(list(table.values()), float)
    if not n:
        return np.full(len(values), _EMPTY), values
    codes = _codes("".join(table)).reshape(-1, n)
    hashes = np.full(len(codes), np.uint64(n))
    for k in range(n):
        hashes = (hashes ^ codes[:, k]) * MIX
        hashes ^= hashes >> np.uint64(29)
    order = np.argsort(hashes)
    return hashes[order], values[order]


def _get(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default) -> np.ndarray:
    if not len(keys):
        return np.broadcast_to(default, wanted.shape)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


class Identifier:
    """The models of all languages, also joined in one table an order, so that one look-up serves them all."""

    def __init__(self, models: dict[str, CharacterModel]):
        self.languages, self.models = sorted(models), models
        self.most_bits = dict.fromkeys(self.languages, np.inf)
        self.rest = np.array([models[name].rest for name in self.languages])
        # Per order the shares of its characters (NaN where a language lacks one) and the weights of the shorter ones.
        orders = zip(*(models[name].orders for name in self.languages), strict=True)
        self.orders = [(*_joined([o[:2] for o in own], np.nan), *_joined([o[2:] for o in own], 1.0)) for own in orders]

    def __getstate__(self) -> dict:
        return self.__dict__ | {"models": {}}  # tasks need the joined tables only

    def _bits(self, codes: np.ndarray) -> np.ndarray:
        """Of every character after the first ``ORDER - 1``, under each language."""
        p = np.tile(self.rest, (len(codes) - ORDER + 1, 1))
        for n, (gram, share, context, back) in enumerate(self.orders, 1):
            own = _grams(codes[ORDER - n :], n)
            before = _grams(codes[ORDER - n :], n - 1)[: len(own)] if n > 1 else np.full(len(own), _EMPTY)
            p *= back[_rows(context, before)]
            known = share[_rows(gram, own)]
            np.copyto(p, known, where=known == known)
        return -np.log2(p)

    def word_rows(self, words: list[bytes]) -> np.ndarray:
        """Per word its bits under each language, then its letters and word ends."""
        step = 1 + 100_000 // len(self.languages)
        return np.concatenate([self._word_rows(words[i : i + step]) for i in range(0, len(words), step)])

    def _word_rows(self, words: list[bytes]) -> np.ndarray:
        texts = ["  " + _letters(w) for w in words]
        size = np.array([len(t) for t in texts])
        codes = _codes("".join(texts))
        # From each word's first letter on; the places before are its own padding.
        first = np.cumsum(size) - size
        scored = np.arange(len(codes)) - np.repeat(first, size) >= ORDER - 1
        bits = np.zeros((len(codes), len(self.languages)))
        bits[ORDER - 1 :] = self._bits(codes)
        bits[~scored] = 0
        out = np.c_[np.add.reduceat(bits, first), size - ORDER + 1]
        out[size <= 4] = 0  # without a letter
        return out


def _joined(tables: list[tuple[np.ndarray, np.ndarray]], default: float) -> tuple[np.ndarray, np.ndarray]:
    """All keys in order, and for each of them and for any other key a row with the values of all tables."""
    keys = np.unique(np.concatenate([own for own, _ in tables]))
    values = np.full((len(keys) + 1, len(tables)), default)
    for k, (own, value) in enumerate(tables):
        values[np.searchsorted(keys, own), k] = value
    return keys, values


def _rows(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted key is; past the end if it isn't there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, len(keys))


def fitted_identifier(docs: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> Identifier:
    """A model of each value of ``lang``, from about ``per_language`` of its whole texts at most, chosen by a hash.

    The same texts set how many bits a character each language may take.
    """
    named = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = {r.lang: min(1.0, per_language / r.n) for r in named.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not share:
        return Identifier({})
    limit = F.create_map(*(F.lit(x) for pair in share.items() for x in pair))[F.col("lang")]
    chosen = named.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < limit * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter[bytes]] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), blobs(batch["text"]), strict=True):
                seen.setdefault(lang, Counter()).update(text.split())
        for lang, words in seen.items():
            grams: Counter[str] = Counter()
            for w, n in words.items():
                t = "  " + _letters(w)
                if len(t) > 4:
                    for i in range(len(t) - ORDER + 1):
                        grams[t[i : i + ORDER]] += n
            yield pa.record_batch([pa.array([lang] * len(grams)), pa.array(grams.keys(), pa.string()), pa.array(grams.values(), pa.int64())], ["lang", "gram", "n"])

    counts: dict[str, dict[str, int]] = {lang: {} for lang in share}
    for lang, gram, n in chosen.select("lang", "text").mapInArrow(count, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n")).collect():
        counts[lang][gram] = n
    fitted = Identifier({lang: CharacterModel(grams) for lang, grams in counts.items() if grams})
    own = identified_languages(chosen, fitted).where("lang_pred != 'und'").groupBy("lang_pred")
    fitted.most_bits |= dict(own.agg(F.percentile_approx("bits", 1 - REJECTED_SHARE, 10_000)).collect())
    return fitted


def identified_languages(docs: DataFrame, identifier: Identifier) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred, score, bits (a character), accepted.

    ``score`` is the share of the best language after all are weighed by their
    bits over 20 characters.  A text is accepted if its bits are usual for the
    language; the best language is named either way.  A text that is null or has no letter is ``und``
    with score 0, and so is every text if there are no models.  One row per
    input row; equal fits go to the first language by name.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()), ("bits", pa.float64()), ("accepted", pa.bool_())])
    shared = docs.sparkSession.sparkContext.broadcast(identifier)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        table = WordTable(len(own.languages) + 1, own.word_rows if own.languages else lambda words: np.zeros((len(words), 1)))
        for batch in (b.slice(i, 250) for b in batches for i in range(0, b.num_rows, 250)):
            sums = table.sums([text.split() for text in blobs(batch["text"])])
            found = (sums[:, -1] > 0) & bool(own.languages)
            bits = sums[:, :-1] / np.maximum(sums[:, -1:], 1) if own.languages else np.zeros((len(sums), 1))
            best = bits.argmin(axis=1)
            score = 1 / np.exp2(20 * (bits.min(axis=1, keepdims=True) - bits)).sum(axis=1)
            names = [own.languages[k] if ok else "und" for k, ok in zip(best, found, strict=True)]
            least = np.where(found, bits.min(axis=1), 0.0)
            usual = [x <= own.most_bits.get(name, -1) for x, name in zip(least, names, strict=True)]
            yield pa.record_batch([batch["doc_id"], pa.array(names, pa.string()), pa.array(np.where(found, score, 0.0)), pa.array(least), pa.array(usual, pa.bool_())], schema=schema)

    return ids_and_texts(docs).mapInArrow(identify, "doc_id long, lang_pred string, score double, bits double, accepted boolean")
