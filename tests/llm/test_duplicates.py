"""Duplicate and contamination operators against brute force over small made-up corpora."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tidemill.llm import contamination, line_dedup, packing, shingle_join, vector_dedup
from tidemill.llm.components import components
from tidemill.plans import inspect
from tidemill.session import isolated_session


def _groups(ids, linked):
    """The smallest id that links reach from each."""
    group = {i: i for i in ids}
    while True:
        new = {i: min([group[i], *(group[j] for j in ids if linked(i, j))]) for i in ids}
        if new == group:
            return group
        group = new


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 99), (7, 7), (None, 5)], "a long, b long")
    got = dict(components(links).collect())
    assert got == {i: 1 for i in range(1, 61)} | {99: 99, 100: 99}
    assert components(links.limit(0)).count() == 0


def _variants(rng, n, words=60, edits=4):
    base = [f"w{rng.randrange(5000)}" for _ in range(words)]
    for _ in range(n):
        own = list(base)
        for _ in range(rng.randrange(edits)):
            own[rng.randrange(words)] = f"v{rng.randrange(10_000)}"
        yield " ".join(own)


def test_near_duplicates_equal_brute_force(corpus, odd_rows):
    rng = random.Random(4)
    texts = [t for k in (3, 6, 7, 9, 14, 60, 300) for t in _variants(rng, 12, k, 2 + k // 12)]
    rows = [(100 + i, t) for i, t in enumerate(texts)] + [(900, texts[0].upper()), (901, "one"), (902, "ONE")]
    words = {i: t.lower().split() for i, t in rows}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, w in words.items()}
    want = _groups(list(sets), lambda i, j: 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(corpus(*rows)).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}
    assert shingle_join.representatives(corpus(*rows, rows[0])).count() == len(set(want.values()))
    odd = shingle_join.near_duplicates(corpus(*odd_rows)).collect()
    assert len(odd) == len(odd_rows) and {r.component_id for r in odd if r.doc_id in (1, 2, 3)} == {1, 2, 3}
    assert shingle_join.representatives(corpus(*odd_rows)).count() == len(odd_rows) - 1
    assert shingle_join.near_duplicates(corpus()).count() == 0


def test_no_pair_of_sets_is_verified_twice(corpus, monkeypatch):
    verified, verify = [], shingle_join._verified

    def noted(sets, pairs):
        verified.extend(tuple(sorted(p)) for p in pairs.select("node", "other").collect())
        return verify(sets, pairs)

    monkeypatch.setattr(shingle_join, "_verified", noted)
    texts = _variants(random.Random(8), 25, 300, 9)
    shingle_join.near_duplicates(corpus(*enumerate(texts))).count()
    assert verified and len(verified) == len(set(verified))


def test_small_sets_meet_though_their_only_equal_segment_is_empty():
    some = np.random.default_rng(3).integers(0, 1 << 63, 2000).astype(np.uint64)
    segment = (shingle_join.mixed(some, 2) >> np.uint64(33)) % np.uint64(12)
    differing = np.array([np.flatnonzero(segment == k)[0] for k in range(11)])
    common = np.setdiff1d(np.flatnonzero(segment < 11), differing)[:44]
    small, large = np.sort(some[common]), np.sort(some[np.r_[common, differing]])
    assert np.intersect1d(shingle_join.keys(small) >> np.uint64(1), shingle_join.keys(large) >> np.uint64(1)).size


def test_repeated_lines_go_but_for_the_first(corpus, odd_rows):
    line = "the quick brown fox jumps over the lazy dog today"
    rows = [(1, f"{line}\nshort"), (2, f"other words stand in this second document line\n{line}"), (3, f"{line.replace('quick', 'quack')}\nshort"), (4, f"{line}!!"), (5, f"{line}!!!")]
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.without_repeated_lines(corpus(*rows)).collect()}
    assert got[1] == (rows[0][1], 0)
    assert got[2] == ("other words stand in this second document line", 1)
    assert got[3] == ("", 2)  # "short" stands in document 1
    assert got[4] == ("", 1)
    assert got[5] == ("", 1)  # three edits from the first line, but one from document 4's
    odd = line_dedup.without_repeated_lines(corpus(*odd_rows), count_as="score")
    assert sorted(map(str, ((r.doc_id, r.text, r.score) for r in odd.collect()))) == sorted(str((i, t, 0)) for i, t in odd_rows)
    assert line_dedup.without_repeated_lines(corpus()).count() == 0


def test_short_lines_go_if_they_repeat_exactly(corpus):
    rows = [(1, "Home\n\nHome\n\t\nAbout us"), (2, "home\n\n  About us \n\t\nHomes\n\r"), (3, "x\n" * 3000 + "end\n\r")]
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.without_repeated_lines(corpus(*rows)).collect()}
    assert got == {1: ("Home\n\n\t\nAbout us", 1), 2: ("home\n\n\t\nHomes\n\r", 1), 3: ("x\nend\n\r", 2999)}


def test_segments_meet_for_all_lines_within_two_edits(corpus):
    rng = random.Random(6)
    base = "".join(rng.choices("abcdefgh ", k=50)).strip().ljust(48, "z")
    for _ in range(12):
        own = list(base)
        for _ in range(2):
            at = rng.randrange(len(own))
            own[at : at + rng.randrange(2)] = rng.choice(["", "x", "y"])
        texts = [base, "".join(own).strip()]
        removed = line_dedup.without_repeated_lines(corpus(*enumerate(texts))).where("n_removed > 0").count()
        assert removed == 1, texts


def test_benchmark_passages_are_found_word_by_word(spark, corpus, odd_rows):
    item = " ".join(f"q{i}" for i in range(14))
    items = spark.createDataFrame([("7", item), ("10", "Tiny Item"), ("8", ""), ("9", None)], "item_id string, text string")
    rows = [(1, f"x x {item.upper().replace(' ', ', ')} x"), (2, " ".join(item.split()[:9])), (3, "a tiny-item, a tiny item"), (4, " ".join(item.split()[3:13])), (5, "q13 tiny")]
    got = {r.doc_id: r for r in contamination.contaminated_documents(corpus(*rows), items).collect()}
    assert [(got[i].n_words, got[i].n_hit) for i in range(1, 6)] == [(17, 14), (9, 0), (6, 4), (10, 10), (2, 0)]
    assert [[(m.item_id, m.first_word, m.n_words) for m in got[i].matches] for i in (1, 3)] == [[("7", 2, 14)], [("10", 1, 2), ("10", 4, 2)]]
    near = contamination.contaminated_documents(corpus((1, item.replace("q5 ", "q5 y "))), items, slack=1).first()
    assert near.n_hit == 14 or near.n_hit == 15
    assert contamination.contaminated_documents(corpus(*odd_rows), items).where("n_hit > 0").count() == 0
    assert contamination.contaminated_documents(corpus(*odd_rows), items.limit(0)).count() == len(odd_rows)
    assert contamination.contaminated_documents(corpus(), items).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(12, 16))
    vectors = [(base[i % 12] + rng.normal(size=16) * 0.2).tolist() for i in range(150)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(200, vectors[0], 0), (201, vectors[0], None), (202, None, 0), (203, [0.0] * 16, 0), (204, [float("nan")] * 16, 0), (205, [None] * 16, 0), (206, [1.0, 2.0], 0), (207, [], 1)]
    got = {r.vec_id: r for r in vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    usable = {i: (np.array(v, np.float32).astype(float), k) for i, v, k in rows if i <= 200}

    def linked(i, j):
        (a, k), (b, m) = usable[i], usable[j]
        return i != j and k == m and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.93

    want = _groups(list(usable), linked)
    assert {i: got[i].n_links for i in usable} == {i: sum(linked(i, j) for j in usable) for i in usable}
    assert {i: got[i].component_id for i in usable} == want
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(201, 208))


def test_vectors_that_are_all_near_copies_of_one_are_linked(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=16)
    rows = [(i, (base + rng.normal(size=16) * 0.02).tolist(), 1) for i in range(30)]
    got = vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(29, 0)}


def test_columns_named_like_helpers_come_back_unchanged(spark):
    names = ["_doc", "doc", "DOC_", "removed", "marks", "group", "_removed", "_marks", "_group", "length_", "document", "n_gone", "gone_at"]
    text = "a made up line that two of these documents have in common"
    docs = spark.createDataFrame([(i, f"{text}\n{own}", *(f"{n}{i}" for n in names)) for i, own in enumerate(["", "words of its own " * 5, ""])], f"doc_id long, text string, {' string, '.join(names)} string")
    for left in (shingle_join.representatives(docs), line_dedup.without_repeated_lines(docs, count_as=None)):
        assert left.columns == docs.columns and left.count() >= 2
        assert all([r[n] for n in names] == [f"{n}{r.doc_id}" for n in names] for r in left.collect())
    pieces = docs.withColumn("length", F.col("doc_id") + 1)
    packed = packing.pack(pieces, 3, 3)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert sorted(r.group for r in packed.collect()) == ["group0", "group1", "group2"]


def test_only_sets_in_a_pair_are_shuffled(spark):
    never = dict.fromkeys(["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"], -1)
    own = isolated_session(spark, never)
    sets = own.range(2000).select(F.col("id").alias("node"), F.transform(F.sequence(F.lit(1), F.lit(100)), lambda i: F.xxhash64(F.greatest("id", F.lit(1)), i)).alias("shingles"))
    found = shingle_join._verified(sets, own.createDataFrame([(0, 1), (2, 3)], "node long, other long"))
    assert [tuple(r) for r in found.collect()] == [(0, 1)]
    assert inspect.measured_run(found).shuffle_bytes < 100_000  # all sets have 1.6 MB


def test_packing_keeps_large_ids_beside_a_null_one(spark):
    ids = [2**53 + 1, None, 2**62 + 1]
    pieces = spark.createDataFrame([(i, 1, b"made up") for i in ids], "doc_id long, length long, token_ids binary")
    packed = packing.pack(pieces, 3).collect()
    assert {r.doc_id for r in packed} == set(ids) and sorted(r.offset for r in packed) == [0, 1, 2]


def test_each_stage_keeps_the_columns(spark, corpus, odd_rows, tmp_path):
    rows = [*odd_rows, *((100 + i, f"plain text number {i} of the made up corpus for this test") for i in range(20))]
    corpus(*rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(100, 120)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "plain text number 3 of the made up corpus for this test")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns, name
        assert 0 < left.count() <= docs.count(), name
