"""Spelling variants: which words are one letter away from another, and which word each is a variant of.

All words form a trie, and read backwards another one.  With the nodes of both
numbered, a pair of numbers stands for a beginning and an ending, whatever
their lengths.  A word without one of its letters is such a pair, and so is a
whole word cut in two.  Words that differ by one replaced letter share the pair
of the first kind; a missing or added letter makes a pair of the first kind of
one word equal one of the second kind of the other.  A pair belongs to one whole
word at most and to as many words without a letter as there are letters, so no
group is large, however common a word is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.text import blobs, computed
from tidemill.session import materialize

#: Least letters and occurrences of a word, and how many times as frequent the word must be that it is a variant of.
LETTERS, OCCURRENCES, TIMES = 7, 2, 10
#: Distinct words that a task counts before it passes them on.
COUNTED = 300_000
WHOLE, SKIP, REPEATED_SKIP = 0, 1, 2


def word_counts(texts: DataFrame, letters: int = LETTERS) -> DataFrame:
    """word and n, its occurrences in ``text``, of all runs of at least ``letters`` letters (A-Z lower-cased, Latin-1 ones as they are)."""
    runs = re.compile(rf"[a-zÀ-ÿ]{{{letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in blobs(batch["text"]):
                seen.update(runs.findall(text.lower().decode("utf-8", "replace")))
                if len(seen) >= COUNTED:
                    yield pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
                    seen.clear()
        yield pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    counts = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _common(a: str, b: str) -> int:
    """Length of the common beginning."""
    if a == b:
        return len(a)
    n = min(len(a), len(b))
    return next((i for i in range(n) if a[i] != b[i]), n)


def _opened(firsts: list[tuple[int, str]], k: int) -> list[int]:
    """Per length of a beginning of the k-th partition's first word the number of its node: negative, by the first partition that begins with it."""
    word = firsts[k][1]
    numbers = [-(k << 32) - i for i in range(len(word) + 1)]
    for j in range(k - 1, -1, -1):
        common = _common(firsts[j][1], word)
        if not common:
            break
        numbers[1 : common + 1] = [-(j << 32) - i for i in range(1, common + 1)]
    return numbers


def trie_paths(words: DataFrame) -> DataFrame:
    """``words`` in the order of their column ``word``, with place (ascending in that order) and path.

    ``path`` has the numbers of the trie's nodes from the root (0) to the word.
    Equal beginnings have equal numbers, also across tasks: words are dealt to
    tasks in order, so a beginning that several tasks see begins the first word
    of all but the first of them, and only those first words are shared.
    ``words`` may have a further column of longs, ``n``.
    """
    ordered = materialize(words.select("word", "n").repartitionByRange("word").sortWithinPartitions("word"))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = next((b["word"][0].as_py() for b in batches if b.num_rows), None)
        if some is not None:
            yield pa.record_batch([pa.array([TaskContext.get().partitionId()]), pa.array([some])], ["part", "word"])

    firsts = sorted(tuple(r) for r in ordered.mapInArrow(first, "part long, word string").collect())

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        k = next((i for i, (p, _) in enumerate(firsts) if p == part), None)
        shared = [] if k is None else [(firsts[i][1], _opened(firsts, i)) for i in (k, k + 1) if i < len(firsts)]
        before, path, node, place = "", [0], part << 40, part << 40
        for batch in batches:
            paths = []
            for word in batch["word"].to_pylist():
                same = _common(before, word)
                path = path[: same + 1]
                for other, numbers in shared:
                    path += numbers[len(path) : _common(other, word) + 1]
                fresh = len(word) + 1 - len(path)
                path += range(node + 1, node + 1 + fresh)
                node += fresh
                before = word
                paths.append(path)
            yield pa.record_batch([batch["word"], batch["n"], pa.array(range(place, place + len(paths)), pa.int64()), pa.array(paths, pa.list_(pa.int64()))], ["word", "n", "place", "path"])
            place += len(paths)

    return ordered.mapInArrow(walk, "word string, n long, place long, path array<long>")


def _pairs(words: DataFrame) -> DataFrame:
    """Every pair of nodes that stands for a word or for a word without one letter; ``kind`` tells which.

    Leaving out any of several equal letters in a row gives the same, so all but the first are marked.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 2000) for b in batches for i in range(0, b.num_rows, 2000)):
            starts, ends, kinds, sizes = [], [], [], []
            for word, path, back in zip(batch["word"].to_pylist(), batch["path"].to_pylist(), batch["back"].to_pylist(), strict=True):
                back.reverse()
                starts += path
                ends += back
                kinds += [WHOLE] * len(path)
                starts += path[:-1]
                ends += back[1:]
                kinds += [REPEATED_SKIP if a == b else SKIP for a, b in zip(word, " " + word, strict=False)]
                sizes.append(2 * len(word) + 1)
            rows = pa.array([i for i, size in enumerate(sizes) for _ in range(size)], pa.int64())
            yield pa.record_batch([pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(kinds, pa.int32()), batch["place"].take(rows), batch["n"].take(rows)], ["start", "end", "kind", "place", "n"])

    return words.mapInArrow(pair, "start long, end long, kind int, place long, n long")


def _near(pairs: DataFrame) -> DataFrame:
    """place, n_near and the most frequent near word (as its negative n and place) of all words that have one."""
    member = F.struct((-F.col("n")).alias("minus_n"), "place", "kind")
    groups = pairs.groupBy("start", "end").agg(F.collect_list(member).alias("own")).where(F.size("own") > 1).select(F.sort_array("own").alias("own"))

    def near(a, b):
        added = F.when(a["kind"] == WHOLE, b["kind"] == SKIP).when(b["kind"] == WHOLE, a["kind"] == SKIP)
        return (a["place"] != b["place"]) & added.otherwise(F.lit(True))

    def met(a):
        return F.struct(a["place"].alias("place"), F.filter("own", lambda b: near(a, b)).alias("near"))

    found = groups.select(F.explode(F.transform("own", met)).alias("word")).select("word.*").where(F.size("near") > 0)
    return found.groupBy("place").agg(F.sum(F.size("near")).alias("n_near"), F.min(F.struct(F.col("near")[0]["minus_n"], F.col("near")[0]["place"])).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """place and root: where following ``form`` from each place ends. Steps double each round."""
    roots = computed(forms.toDF("place", "root"))
    while True:
        onward = roots.toDF("root", "further")
        moved = roots.join(onward, "root", "left")
        if moved.where("further is not null").isEmpty():
            return roots
        roots = computed(moved.select("place", F.coalesce("further", "root").alias("root")))


def variants(counts: DataFrame, occurrences: int = OCCURRENCES, times: int = TIMES) -> DataFrame:
    """The words that each word of ``counts`` (word, n) is near to and a variant of.

    Words with fewer than ``occurrences`` are left out.  Two words are near if
    one replaced, missing or added letter turns one into the other.  Returns
    word, n, n_near (how many are near), form and form_n (the most frequent near
    word, of equally frequent ones the first in code-point order, if it is at
    least ``times`` as frequent; else null), and root (where following the forms
    ends; the word itself without one).
    """
    # Both tries' nodes for every word; the second trie knows a word by its place in the first.
    forward = materialize(trie_paths(counts.where(F.col("n") >= occurrences)))
    backward = trie_paths(forward.select(F.reverse("word").alias("word"), F.col("place").alias("n")))
    near = _near(_pairs(forward.join(backward.select(F.col("n").alias("place"), F.col("path").alias("back")), "place")))
    words = forward.select("place", "word", "n")
    found = materialize(words.join(near, "place", "left").withColumn("is_variant", -F.col("best.minus_n") >= times * F.col("n")))
    forms = found.where("is_variant").select("place", F.col("best.place").alias("form_place"))
    named = words.select(F.col("place").alias("form_place"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    rooted = forms.join(_roots(forms), "place").join(named, "form_place").join(words.select(F.col("place").alias("root"), F.col("word").alias("root_word")), "root")
    out = found.join(rooted.select("place", "form", "form_n", "root_word"), "place", "left")
    return out.select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
