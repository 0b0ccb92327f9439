"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Shingles are XOR-hashed into segments: a segment's value is the XOR of the
shingles that fall into it, so two sets differ in no more segments than they
have shingles that only one of them holds.  Sets that are similar enough leave
a segment equal by the pigeonhole principle, per band of set sizes, and meet
there.  A short parity sketch bounds the difference of those that meet; what
passes is verified on the whole sets.

Groups of near copies are joined in stars around one member first, so that a
group of thousands costs thousands of comparisons; only sets that still are in
different groups are then compared pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.components import components
from tidemill.llm.text import BROADCAST_BYTES, blobs, computed, document_key, free_name, gathered, without
from tidemill.session import materialize

WORDS = 5
#: Least similarity, in hundredths.
PERCENT = 80
#: Segments per band that sets meet in.  Bands with more of them use the first ones: of the
#: segments of two sets at the least similarity, over a third are equal, so all 32 differ for
#: fewer than one such pair in a million, and for far fewer of the more similar ones.
SEGMENTS = 32
#: In bands up to this size sets meet in single shingles, which misses none.  Segments that are
#: empty in both sets give no key; in larger bands fewer than one pair in 10^8 has no other equal one.
SMALL = 70
#: Longs of the parity sketch; bits of the filter that picks the sets to verify.
SKETCH, FILTER_BITS = 8, 1 << 26
#: Members that each set tries in a round of stars, and different ones that its group offers in it.
TRIES, CENTRES = 4, 8
#: Keys that a set looks for them with in the first round, in which whole groups are still unlinked.
FIRST_KEYS = 8
#: Links that a group's name spreads over between rounds; groups are whole before the remaining pairs are compared.
STEPS = 3
#: Rounds of stars go on while they link one in so many sets; then the remaining pairs are compared.
FEW = 100
MIX, ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    x = (x + np.uint64(seed)) * MIX
    x ^= x >> np.uint64(32)
    x *= ODD
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes, size: int = WORDS) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, A-Z lower-cased, ascending; of all words if there are fewer."""
    own = np.frombuffer(b"".join(map(xxhash.xxh64_digest, text.lower().split())), "<u8")
    if not len(own):
        return own
    size = min(size, len(own))
    run = np.zeros(len(own) - size + 1, np.uint64)
    for k in range(size):
        run = run * MIX + own[k : len(own) - size + 1 + k]
    run = np.sort(mixed(run, size))
    return run[np.r_[True, run[1:] != run[:-1]]]


def band(size: int) -> int:
    """Sets that are similar enough lie in one band or in neighbouring ones."""
    return int(math.log(size) / math.log(100 / PERCENT) + 1e-9)


def keys(own: np.ndarray) -> np.ndarray:
    """Where a set of shingles meets the similar ones: in its own band and the one below.

    The lowest bit of a key tells its own band.  Without it the keys of sets that meet are equal.
    Similar sets have most of their keys in the same order; those of both bands alternate.
    """
    out, places = [], []
    for level in (band(len(own)), band(len(own)) - 1):
        top = (100 / PERCENT) ** (level + 1)
        if top <= SMALL:
            # Similar sets share one of these: the shingles first in order that can't all be missing.
            values = np.sort(mixed(own, 1))[: len(own) - -(-PERCENT * len(own) // 100) + 1]
        else:
            segments = int(top * (1 + 100 / PERCENT) * (100 - PERCENT) / (100 + PERCENT)) + 1
            place = (mixed(own, 2) >> np.uint64(33)) % np.uint64(segments)
            used = place < SEGMENTS
            order = np.argsort(place[used], kind="stable")
            place, value = place[used][order], own[used][order]
            first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]]) if len(place) else []
            values = np.bitwise_xor.reduceat(value, first) + mixed(place[first]) if len(place) else place
        out.append(mixed(values, 1000 + level) & ~np.uint64(1) | np.uint64(level == band(len(own))))
        places.append(np.arange(len(values)))
    return np.concatenate(out)[np.argsort(np.concatenate(places), kind="stable")]


def parity(own: np.ndarray) -> np.ndarray:
    """Bits that each shingle flips one of; two sets' sketches differ in no more bits than the sets in shingles."""
    bits = np.bincount((mixed(own, 3) >> np.uint64(40)).astype(np.int64) % (64 * SKETCH), minlength=64 * SKETCH) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def sketches(docs: DataFrame) -> DataFrame:
    """doc, doc_id, node (equal for equal sets, null for empty ones), n, sketch and keys of every whole text."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, sketched, met = [], [], [], []
            for text in blobs(batch["text"]):
                own = shingles(text)
                sizes.append(len(own))
                nodes.append(_node(own) if len(own) else None)
                sketched.append(parity(own).view(np.int64))
                met.append(keys(own).view(np.int64) if len(own) else [])
            longs = pa.list_(pa.int64())
            yield pa.record_batch([batch["doc"], batch["doc_id"], pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketched, longs), pa.array(met, longs)], ["doc", "doc_id", "node", "n", "sketch", "keys"])

    texts = docs.select(document_key().alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(sketch, "doc long, doc_id long, node long, n long, sketch array<long>, keys array<long>")


def _node(own: np.ndarray) -> int:
    return int(mixed(np.array([mixed(own, 4).sum(dtype=np.uint64)]), len(own)).view(np.int64)[0])


def _filter_of(nodes: DataFrame) -> Broadcast[np.ndarray]:
    """A bitmap of fixed size that has a bit for each of the ``nodes`` (one column)."""
    place = F.pmod(F.col(nodes.columns[0]), F.lit(FILTER_BITS)) + 1
    maps = nodes.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit")).groupBy("part").agg(F.bitmap_construct_agg("bit")).collect()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, own in maps:
        bits[(part - 1) * len(own) : part * len(own)] = np.frombuffer(own, np.uint8)
    return nodes.sparkSession.sparkContext.broadcast(bits)


def _sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """node and shingles of the texts whose sets are among the distinct ``nodes``, one row each.

    A bitmap keeps most other sets out of the shuffle.
    """
    shared = _filter_of(nodes)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            found = {}
            for text in blobs(batch["text"]):
                own = shingles(text)
                if len(own) and wanted[(at := (node := _node(own)) % FILTER_BITS) >> 3] >> (at & 7) & 1:
                    found[node] = own.view(np.int64)
            yield pa.record_batch([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.list_(pa.int64()))], ["node", "shingles"])

    sets = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(read, "node long, shingles array<long>")
    return sets.join(nodes, "node", "left_semi").groupBy("node").agg(F.first("shingles").alias("shingles"))


def _sets_among(sets: DataFrame, nodes: DataFrame, count: int) -> DataFrame:
    """The sets of the ``nodes`` (one column, ``count`` rows); if they are many, also a few others that share a bit with one."""
    if count * 64 <= BROADCAST_BYTES:
        return sets.join(F.broadcast(nodes.toDF("node")), "node", "left_semi")
    shared = _filter_of(nodes)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["node"].to_numpy() % FILTER_BITS
            yield batch.filter(pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))

    return sets.mapInArrow(keep, sets.schema)


def _verified(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (node, other) whose sets are similar enough; only sets that are in a pair are shuffled."""
    count = pairs.count()
    others = _sets_among(sets, pairs.select("other"), count).toDF("other", "others")
    both = others.join(pairs, "other").join(_sets_among(sets, pairs.select("node"), count), "node")
    common = F.size(F.array_intersect("shingles", "others"))
    return both.where(100 * common >= PERCENT * (F.size("shingles") + F.size("others") - common)).select("node", "other")


def _may_link(a: str, b: str):
    """Whether sizes and sketches of two sets leave them a chance."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    differing = sum(F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH))
    return (100 * F.least(n, m) >= PERCENT * F.greatest(n, m)) & ((100 + PERCENT) * differing <= (100 - PERCENT) * (n + m))


def _star_pairs(own: DataFrame, centres: DataFrame, known: DataFrame) -> DataFrame:
    """Each set with those of its keys' centres that it shares most keys with."""
    met = own.join(centres, "key").where(F.col("component") != F.col("centre.component"))
    counted = met.groupBy("node", F.col("centre.node").alias("other")).count()
    a, b = known.select("node", F.struct("n", "sketch").alias("a")), known.select(F.col("node").alias("other"), F.struct("n", "sketch").alias("b"))
    best = counted.join(a, "node").join(b, "other").where(_may_link("a", "b")).groupBy("node").agg(F.slice(F.sort_array(F.collect_list(F.struct("count", "other")), asc=False), 1, TRIES).alias("best"))
    return best.select("node", F.explode("best.other").alias("other"))


def _remaining_pairs(own: DataFrame, centres: DataFrame, known: DataFrame) -> DataFrame:
    """All pairs that share a key, are in different groups and may be similar enough."""
    rest = own.join(centres.select("key"), "key", "left_semi").join(known, "node").select("key", F.struct("node", "n", "sketch", "component", "in_band").alias("a"))
    # Sets of one band meet in it; that they meet again below it says nothing new.
    new = (F.col("a.component") < F.col("b.component")) & (F.col("a.in_band") | F.col("b.in_band"))
    met = rest.join(rest.withColumnRenamed("a", "b"), "key").where(new & _may_link("a", "b"))
    return met.select(F.col("a.node").alias("node"), F.col("b.node").alias("other")).distinct()


def _named(links: DataFrame) -> DataFrame:
    """node, component: each linked set with the smallest one that a few links reach.

    Sets of one name are in one group, but a group can still have several names.
    """
    ends = links.union(links.select("other", "node"))
    ends = computed(ends.union(ends.select("node", "node")).distinct())
    names = ends.toDF("node", "component")
    for step in range(STEPS):
        names = (names if step == 0 else ends.join(names.withColumnRenamed("node", "other"), "other")).groupBy("node").agg(F.min("component").alias("component"))
    return computed(names)


def _grouped(docs: DataFrame) -> DataFrame:
    """doc, doc_id, node, n and component of every row; node and component are null for texts without words."""
    base = materialize(sketches(docs))
    entries = base.select("node", F.posexplode("keys").alias("place", "key"))
    entries = entries.select("node", F.shiftright("key", 1).alias("key"), (F.col("key") % 2 != 0).alias("in_band"), (F.col("place") < FIRST_KEYS).alias("first"))
    shared = entries.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("key")
    met = materialize(entries.join(computed(shared), "key").distinct())
    met = gathered(met, met.count())
    nodes = computed(met.select("node").distinct())
    # Few sets meet another one; their sketches and shingles are gathered once.
    known = computed(base.join(nodes, "node", "left_semi").groupBy("node").agg(F.first("n").alias("n"), F.first("sketch").alias("sketch")), 200)
    sets = materialize(_sets(docs, nodes))
    links = docs.sparkSession.range(0).select(F.col("id").alias("node"), F.col("id").alias("other"))
    tried, groups = links, links.toDF("node", "component")
    stars, least = 0, nodes.count() / FEW
    while True:
        own = met.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        centre = F.min_by(F.struct("node", "component"), F.xxhash64("node", F.pmod("key", F.lit(CENTRES)) if stars else F.lit(0), F.lit(stars)))
        centres = computed(own.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), centre.alias("centre")).where("low < high").select("key", "centre"), 100)
        pairs = _remaining_pairs(own, centres, known) if stars is None else _star_pairs(own if stars else own.where("first"), centres, known)
        # What was verified once, whichever way round, is not verified again.
        pairs = computed(pairs.select(F.least("node", "other").alias("node"), F.greatest("node", "other").alias("other")).distinct().join(tried, ["node", "other"], "left_anti"))
        found = computed(_verified(sets, pairs))
        linked = found.count()
        links = links.union(found)
        if stars is None:
            break
        tried = computed(tried.union(pairs))
        stars = stars + 1 if linked > least else None
        groups = computed(components(links)) if stars is None else _named(links)
    if linked:
        groups = computed(components(links))
    return base.select("doc", "doc_id", "node", "n").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's group of near duplicates: doc_id, n_shingles, component_id.

    Two texts are linked if their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more; a group is what links reach, named by its
    smallest doc_id.  Texts without words (null, empty, white space) are alone.
    One row per input row; repeated rows are copies of each other.
    """
    named = _grouped(docs)
    least = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return named.join(least, "component", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def representatives(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that of the smallest doc_id.

    Texts without words are in no group and stay; of rows that are equal in
    doc_id and text one stays.
    """
    rows = materialize(_grouped(docs).where("component is not null").select("doc", "doc_id", "component"))
    kept = rows.groupBy("component").agg(F.min_by("doc", F.struct("doc_id", "doc")).alias("kept"))
    left = without(docs, rows.join(kept, "component").where("doc != kept").select("doc"))
    repeated = materialize(rows.groupBy("doc").count().where("count > 1").select("doc"))
    if repeated.isEmpty():
        return left
    key = free_name(docs, "doc")
    again = left.withColumn(key, document_key()).join(repeated.toDF(key), key, "left_semi").dropDuplicates([key])
    return without(left, repeated).union(again.select(*docs.columns))
