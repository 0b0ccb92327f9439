"""Spelling variants and centroid clusters against brute force over small made-up tables."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np

from tidemill.llm import centroids, queries, spelling


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _variants(counts: dict[str, int]) -> dict:
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_variants_equal_brute_force(spark):
    rng = random.Random(2)
    words = {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "éaaaaaa", "aaaaaaaÿ", "zzzzzzz", "abababab", "babababa"}
    for _ in range(60):
        base = "".join(rng.choices("abcé", k=rng.randrange(7, 10)))
        words |= {base, base[:3] + rng.choice("abcÿ") + base[4:], base + rng.choice("ab"), base[1:].rjust(7, "c")}
    counts = {w: rng.choice([1, 2, 2, 3, 20, 25, 200, 300, 2500, 2500]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.variants(table).collect()}
    assert got == _variants({w: n for w, n in counts.items() if n >= 2})
    assert any(v[0] != v[1] != None for v in got.values() if v[0])  # some forms are variants themselves
    assert spelling.variants(table.limit(0)).count() == 0


def test_node_numbers_stand_for_beginnings_across_tasks(spark):
    rng = random.Random(3)
    words = sorted({"a" * rng.randrange(1, 9) + "".join(rng.choices("ab", k=rng.randrange(1, 6))) for _ in range(300)})
    paths = spelling.trie_paths(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).collect()
    number = {}
    for r in paths:
        assert len(r.path) == len(r.word) + 1
        for i, node in enumerate(r.path):
            assert number.setdefault(r.word[:i], node) == node
    assert len(set(number.values())) == len(number)
    assert [r.word for r in sorted(paths, key=lambda r: r.place)] == words


def test_runs_of_letters_are_counted(corpus, odd_rows):
    rows = [(i, f"Straße EXAMPLES examples ÉTUDIANT {'wörter' * 3}x123 shorts×{i % 3 * 'q'} no") for i in range(80)] + odd_rows
    want = Counter()
    for _, text in rows:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            want["".join(c.lower() if c.isascii() else c for c in run)] += len(run) >= 7
    assert dict(spelling.word_counts(corpus(*rows)).collect()) == {w: n for w, n in want.items() if n}


def _clusters(rows: list, k=40, rounds=5):
    kept = {}
    for i, v in rows:
        if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v):
            kept[i] = np.array([int(np.floor(256 * float(np.float32(x)))) for x in v], object)
    centres = [kept[i] for i in sorted(kept, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())[:k]]

    def assign():
        return {i: min((((v - c) ** 2).sum(), number) for number, c in enumerate(centres)) for i, v in kept.items()}

    for _ in range(rounds):
        found = assign()
        for number in range(len(centres)):
            own = [kept[i] for i, (_, c) in found.items() if c == number]
            if own:
                centres[number] = sum(own) // len(own)
    return {i: (c, d, sha256(",".join(map(str, centres[c])).encode()).hexdigest()) for i, (d, c) in assign().items()}


def test_clusters_equal_brute_force(spark, tmp_path):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 64))
    rows = [(i, (base[i % 30] * (1 + i % 3) + rng.normal(size=64) * 0.3).astype(np.float32).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[i][1]) for i in range(20)]  # copies, some of them first centroids: ties
    odd = [(2000, None), (2001, [1.0] * 63), (2002, [float("nan")] + [0.0] * 63), (2003, [None] + [0.0] * 63), (2004, [float("inf")] + [0.0] * 63), (2005, []), (2006, [0.0] * 64)]
    spark.createDataFrame([(i, v, 1, "x") for i, v in rows + odd], "vec_id long, embedding array<float>, label int, cluster string").repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.vector_clusters(spark, str(tmp_path)).collect()
    want = _clusters(rows + odd)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in got} == want
    assert {r.inertia for r in got} == {sum(d for _, d, _ in want.values())}
    assert all(r.cluster_inertia == sum(d for c, d, _ in want.values() if c == r.cluster) for r in got)


def test_few_or_no_vectors_to_cluster(spark):
    few = spark.createDataFrame([(1, [0.5] * 64), (1, [0.5] * 64), (None, [3.0] * 64), (4, [1e30] * 64)], "vec_id long, embedding array<double>")
    found, centres, inertia = centroids.clusters(few)
    assert sorted(r.distance for r in found.collect()) == [0, 0, 0] and len(centres) == 3 and sum(inertia.values()) == 0
    assert centroids.clusters(few.limit(0))[0].count() == 0
