"""Removal of lines that repeat, exactly or but for a few edits, anywhere in a corpus.

Equal lines of any length meet by their hash.  A long line within ``EDITS``
edits of another keeps at least one of the other's ``EDITS + 1`` segments
whole, at nearly the same place.  So every long line is listed under its
segments, probes the substrings of it that could be a segment of a shorter or
equally long line, and the few pairs that meet are verified by a banded edit
distance.  Everything here is Spark SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.text import ASCII_SPACE, BROADCAST_BYTES, document_key, free_name
from tidemill.session import materialize

#: Most edits between two lines that count as one, and fewest characters of lines that may differ at all.
EDITS, LEAST_CHARS = 2, 40
#: Letters whose counts tell most lines apart that only share a segment.
LETTERS = "eainrtsohdlucmgw"


def lines(docs: DataFrame) -> DataFrame:
    """Every line that isn't blank, by its place: doc (a hash of id and text), doc_id, at, line, hash, size."""
    text = docs.select(document_key().alias("doc"), "doc_id", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
    trimmed = text.withColumn("line", F.trim("line")).where(F.trim("line", F.lit(ASCII_SPACE.decode())) != "")
    return trimmed.withColumn("size", F.length("line")).withColumn("hash", F.xxhash64("line"))


def _segment(size: Column, k: int) -> tuple[Column, Column]:
    """Start (from 0) and length of segment ``k`` of a line of ``size`` characters; the lengths differ by 1 at most."""
    parts = EDITS + 1
    start = F.floor(size * k / parts)
    return start, F.floor(size * (k + 1) / parts) - start


def _keys(own: bool) -> Column:
    """Hashes under which a line is listed (its own segments) or probes (substrings that may be a shorter one's segments)."""
    found = []
    for shorter in [0] if own else range(EDITS + 1):
        size = F.col("size") - shorter
        for k in range(EDITS + 1):
            start, length = _segment(size, k)
            # k edits at most lie before the segment and EDITS - k at most behind it, or it isn't the first whole one.
            low, high = (0, 0) if own else (max(-k, shorter - (EDITS - k)), min(k, shorter + (EDITS - k)))
            found += [F.xxhash64(F.lit(k), size, F.substring("line", (start + shift + 1).cast("int"), length.cast("int"))) for shift in range(low, high + 1)]
    return F.array(*found)


def _letters() -> Column:
    """How often each of ``LETTERS`` occurs in the line, modulo 8, in three bits each: narrow, as every key carries them."""
    counts = (F.octet_length("line") - F.octet_length(F.replace("line", F.lit(x))) for x in LETTERS)
    return reduce(lambda a, b: a.bitwiseOR(b), (F.shiftleft(c.bitwiseAND(7).cast("long"), 3 * i) for i, c in enumerate(counts)))


def _may_match() -> Column:
    """Whether the letters of two lines allow for so few edits: each changes two counts by 1 at most."""
    a, b = F.col("letters"), F.col("other_letters")
    apart = (F.abs(F.shiftrightunsigned(a, 3 * i).bitwiseAND(7) - F.shiftrightunsigned(b, 3 * i).bitwiseAND(7)) for i in range(len(LETTERS)))
    return sum(F.least(d, 8 - d) for d in apart) <= 2 * EDITS


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines to remove of each document: doc, removed (places from 0, ascending).

    Of equal lines the first one stays, by doc_id and place; a line within
    ``EDITS`` edits of one that first stands earlier goes everywhere, if both
    have ``LEAST_CHARS`` characters or more.
    """
    every = lines(docs)
    # One aggregate holds all, so that every use below reads the same shuffled lines; short ones need their hash only.
    long = F.col("size") >= LEAST_CHARS
    distinct = every.groupBy("hash").agg(F.min(F.struct("doc_id", "doc", "at", F.when(long, F.col("line")).alias("line"), F.when(long, _letters()).alias("letters"))).alias("first"))
    own = distinct.select("hash", "first.line", "first.letters").where("line is not null").withColumn("size", F.length("line"))
    listed = own.select(F.explode(_keys(True)).alias("key"), F.col("hash").alias("other"), F.col("letters").alias("other_letters"))
    probes = own.select(F.explode(_keys(False)).alias("key"), "hash", "letters")
    met = probes.join(listed, "key").where((F.col("hash") != F.col("other")) & _may_match()).select("hash", "other").distinct()
    both = met.join(distinct, "hash").join(distinct.select(F.col("hash").alias("other"), F.col("first").alias("other_first")), "other")
    near = both.where(F.levenshtein("first.line", "other_first.line", EDITS) >= 0)
    later = near.select(F.when(F.col("first") > F.col("other_first"), F.col("hash")).otherwise(F.col("other")).alias("hash")).distinct()
    stays = distinct.join(later, "hash", "left_anti").select("hash", F.col("first.doc").alias("first_doc"), F.col("first.at").alias("first_at"))
    places = every.select("doc", "at", "hash").join(stays, "hash", "left")
    removed = places.where(F.col("first_doc").isNull() | (F.col("doc") != F.col("first_doc")) | (F.col("at") != F.col("first_at")))
    return removed.groupBy("doc").agg(F.array_sort(F.collect_set("at")).alias("removed"))


def _marks(removed: str) -> Column:
    """True at each of the ascending places and False between them: looked up in one step, however many there are."""

    def mark(at: Column, i: Column) -> Column:
        return F.concat(F.array_repeat(F.lit(False), at - F.coalesce(F.get(removed, i - 1), F.lit(-1)) - 1), F.array(F.lit(True)))

    return F.flatten(F.transform(removed, mark))


def without_repeated_lines(docs: DataFrame, count_as: str | None = "n_removed", keep_emptied: bool = True) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``.

    Lines of fewer than ``LEAST_CHARS`` characters go only if they repeat
    exactly.  Blank lines always stay, so does a null or empty text.  Rows with
    equal doc_id and text count as one document and change alike.  Other columns stay as they are; ``count_as`` names one for
    the number of lines removed, which replaces any of that name.  Without
    ``keep_emptied``, documents that lose all their text are left out.
    """
    key, number, marks = (free_name(docs, n) for n in ("document", "n_gone", "gone_at"))
    removed = materialize(repeated_lines(docs)).select(F.col("doc").alias(key), F.size("removed").alias(number), _marks("removed").alias(marks))
    size = removed.agg(F.sum(F.size(marks) + 48)).first()[0] or 0
    joined = docs.withColumn(key, document_key()).join(F.broadcast(removed) if size <= BROADCAST_BYTES else removed, key, "left")
    kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda _, at: ~F.coalesce(F.get(marks, at), F.lit(False))), "\n")
    changed = joined.withColumn("text", F.when(F.col(number).isNull(), F.col("text")).otherwise(kept))
    if not keep_emptied:
        changed = changed.where(F.col(number).isNull() | (F.trim("text", F.lit(" \t\r\n")) != ""))
    counted = {} if count_as is None else {count_as: F.coalesce(number, F.lit(0))}
    return changed.withColumns(counted).select(*(c for c in docs.columns if c not in counted), *counted)
