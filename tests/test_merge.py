"""Upsert semantics on small hand-built tables, checked against DuckDB's MERGE INTO."""

from __future__ import annotations

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import multiset
from tidemill.operators import merge
from tidemill.operators.keysets import key_set

SCHEMA = "customer_id bigint, transaction_id bigint, order_id bigint, amount double"


def _upsert(spark, target_rows, source_rows, **kw):
    target = spark.createDataFrame(target_rows, SCHEMA)
    source = spark.createDataFrame(source_rows, SCHEMA)
    return [tuple(r) for r in merge.upsert(target, source, "customer_id", **kw).collect()]


def _duck_merge(target_rows, source_rows):
    con = duckdb.connect()
    con.execute(f"CREATE TABLE t ({SCHEMA.replace('bigint', 'BIGINT').replace('double', 'DOUBLE')})")
    con.execute(f"CREATE TABLE s ({SCHEMA.replace('bigint', 'BIGINT').replace('double', 'DOUBLE')})")
    if target_rows:
        con.executemany("INSERT INTO t VALUES (?, ?, ?, ?)", target_rows)
    if source_rows:
        con.executemany("INSERT INTO s VALUES (?, ?, ?, ?)", source_rows)
    con.execute(
        "MERGE INTO t USING s ON t.customer_id = s.customer_id "
        "WHEN MATCHED THEN UPDATE SET transaction_id = s.transaction_id, order_id = s.order_id, amount = s.amount "
        "WHEN NOT MATCHED THEN INSERT VALUES (s.customer_id, s.transaction_id, s.order_id, s.amount)"
    )
    return con.execute("SELECT * FROM t").fetchall()


TARGET = [
    (1, 10, 100, 1.0),
    (1, 11, 101, 2.0),
    (2, 20, 200, 3.0),
    (3, 30, 300, 4.0),
    (None, 40, 400, 5.0),
]
SOURCE = [
    (1, 91, 901, 9.0),
    (2, 92, 902, None),
    (4, 94, 904, 7.0),
    (None, 95, 905, 6.0),
]


@pytest.mark.parametrize("limit", [merge.DEFAULT_BROADCAST_LIMIT, None])
def test_merge_cases(spark, limit):
    got = multiset(_upsert(spark, TARGET, SOURCE, limit_bytes=limit))
    expected = multiset(
        [
            (1, 91, 901, 9.0),
            (1, 91, 901, 9.0),  # a repeated target key: both rows updated, none removed
            (2, 92, 902, None),  # a NULL in the batch overwrites
            (3, 30, 300, 4.0),
            (None, 40, 400, 5.0),  # NULL keys never match
            (4, 94, 904, 7.0),
            (None, 95, 905, 6.0),
        ]
    )
    assert got == expected
    assert got == multiset(_duck_merge(TARGET, SOURCE))


def test_update_and_insert_halves(spark):
    target = spark.createDataFrame(TARGET, SCHEMA)
    source = spark.createDataFrame(SOURCE, SCHEMA)
    updated = multiset(tuple(r) for r in merge.update_matched(target, source).collect())
    assert updated == multiset([(1, 91, 901, 9.0), (1, 91, 901, 9.0), (2, 92, 902, None)])
    inserted = multiset(tuple(r) for r in merge.insert_unmatched(target, source).collect())
    assert inserted == multiset([(4, 94, 904, 7.0), (None, 95, 905, 6.0)])


def test_empty_source_and_empty_target(spark):
    assert multiset(_upsert(spark, TARGET, [])) == multiset(TARGET)
    assert multiset(_upsert(spark, [], SOURCE)) == multiset(SOURCE)


def test_two_new_rows_with_one_key_are_both_inserted(spark):
    got = _upsert(spark, TARGET, [(7, 1, 1, 1.0), (7, 2, 2, 2.0)])
    assert multiset(got) == multiset(TARGET + [(7, 1, 1, 1.0), (7, 2, 2, 2.0)])


def test_conflicting_batch_rows_fail(spark):
    target = spark.createDataFrame(TARGET, SCHEMA)
    raw = spark.createDataFrame([(1, 91, 901, 9.0), (1, 92, 902, 8.0), (1, 91, 901, 9.0), (5, 1, 1, 1.0), (5, 2, 2, 2.0)], SCHEMA)
    conflicts = [tuple(r) for r in merge.merge_conflicts(target, raw).collect()]
    assert conflicts == [(1, 2, 2)]  # exact repeats count once; key 5 matches no target row
    with pytest.raises(merge.MergeConflictError):
        merge.check_no_conflicts(target, raw)


def test_source_columns_align_by_name_and_missing_column_fails(spark):
    target = spark.createDataFrame(TARGET, SCHEMA)
    reordered = spark.createDataFrame([(9.0, 901, 91, 1)], "amount double, order_id bigint, transaction_id bigint, customer_id bigint")
    got = multiset(tuple(r) for r in merge.upsert(target, reordered).collect())
    assert got[(1, 91, 901, 9.0)] == 2
    lacking = spark.createDataFrame([(1, 91)], "customer_id bigint, transaction_id bigint")
    with pytest.raises(Exception):
        merge.upsert(target, lacking).collect()


def test_reapplying_a_batch_changes_nothing(spark):
    target = spark.createDataFrame(TARGET, SCHEMA)
    source = spark.createDataFrame([r for r in SOURCE if r[0] is not None], SCHEMA)
    once = merge.upsert(target, source)
    twice = merge.upsert(once, source)
    assert multiset(tuple(r) for r in once.collect()) == multiset(tuple(r) for r in twice.collect())


def test_pruned_upsert_equals_upsert(spark):
    target = spark.createDataFrame(TARGET, SCHEMA)
    source = spark.createDataFrame(SOURCE, SCHEMA)
    plain = multiset(tuple(r) for r in merge.upsert(target, source).collect())
    for cap in (0, 10):
        keys = key_set(source, "customer_id", cap=cap)
        assert multiset(tuple(r) for r in merge.pruned_upsert(target, source, keys).collect()) == plain


keys_st = st.one_of(st.none(), st.integers(0, 6))
row_st = st.tuples(keys_st, st.integers(0, 99), st.integers(0, 99), st.one_of(st.none(), st.floats(0, 10, allow_nan=False)))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.lists(row_st, max_size=8), source=st.lists(row_st, max_size=5, unique_by=lambda r: r[0]))
def test_upsert_matches_duckdb_merge(spark, target, source):
    non_null = [r for r in source if r[0] is not None]
    nulls = [r for r in source if r[0] is None][:1]
    source = non_null + nulls
    assert multiset(_upsert(spark, target, source)) == multiset(_duck_merge(target, source))


def test_join_on_aliased_condition(spark):
    from tidemill.operators.joins import join_on_condition

    target = spark.createDataFrame(TARGET, SCHEMA)
    source = spark.createDataFrame(SOURCE, SCHEMA)
    cond = "target.customer_id IN (1, 4) AND target.customer_id = source.customer_id"
    got = join_on_condition(target, source, cond).select("target.transaction_id", "source.transaction_id")
    assert sorted(tuple(r) for r in got.collect()) == [(10, 91), (11, 91)]


PAIRS = ["customer_id", "transaction_id"]
PAIR_TARGET = [(1, 10, 1, 1.0), (1, 10, 2, 2.0), (1, 11, 3, 3.0), (2, 10, 4, 4.0), (None, 10, 5, 5.0), (1, None, 6, 6.0), (None, None, 7, 7.0)]
PAIR_SOURCE = [(1, 10, None, 9.0), (2, 11, 91, 9.1), (None, 10, 92, 9.2), (1, None, 93, 9.3), (None, None, 94, 9.4)]
PAIR_RESULT = [(1, 10, None, 9.0)] * 2 + PAIR_TARGET[2:] + PAIR_SOURCE[1:]


@pytest.mark.parametrize("limit", [merge.DEFAULT_BROADCAST_LIMIT, None])
def test_composite_keys_match_if_all_columns_are_equal(spark, limit):
    target, source = spark.createDataFrame(PAIR_TARGET, SCHEMA), spark.createDataFrame(PAIR_SOURCE, SCHEMA)
    assert multiset(map(tuple, merge.upsert(target, source, PAIRS, limit).collect())) == multiset(PAIR_RESULT)
    for cap in (10, 0):
        keys = key_set(source, PAIRS, cap)
        assert keys.is_listed == (cap > 0)
        assert multiset(map(tuple, merge.pruned_upsert(target, source, keys, limit).collect())) == multiset(PAIR_RESULT)
        assert {r.order_id for r in keys.keep(target).collect()} == {1, 2} and keys.drop(target).count() == 5


def test_composite_conflicts_are_found(spark):
    target = spark.createDataFrame(PAIR_TARGET, SCHEMA)
    raw = spark.createDataFrame([(1, 10, 1, 1.0), (1, 10, 2, 1.0), (2, 10, 3, 1.0), (None, 10, 4, 1.0), (None, 10, 5, 1.0), (7, 7, 1, 1.0), (7, 7, 2, 1.0)], SCHEMA)
    assert [tuple(r) for r in merge.merge_conflicts(target, raw, PAIRS).collect()] == [(1, 10, 2, 2)]
    with pytest.raises(merge.MergeConflictError, match="1/10"):
        merge.check_no_conflicts(target, raw, PAIRS)
