"""Change feeds of merges, against the same merges done row by row in plain Python."""

from __future__ import annotations

import collections
import datetime as dt

from tests.conftest import multiset
from tidemill.jobs import feed
from tidemill.jobs.tables import new_table
from tidemill.schemas import SALES_TXN, SALES_UPDATES

AT = dt.datetime(2026, 1, 1)
NAN = float("nan")

# Made up for the test: customer 1 has equal rows, 2 a NaN amount, one row names nobody.
SALES = [(10, 1, 5, 1.5, AT, AT), (10, 1, 5, 1.5, AT, AT), (11, 1, 5, 2.5, AT, AT), (12, 2, None, NAN, None, AT), (13, None, 6, 3.5, AT, AT), (14, 3, 6, 4.5, AT, AT)]
# (batch, customer, transaction, order, amount): a new customer that recurs, a row equal to the stored one, repeats, null keys.
CHANGES = [(1, 1, 20, 7, 9.5), (1, 1, 19, 7, 8.5), (1, 4, 21, 7, None), (1, None, 22, 7, 1.5), (1, None, 23, 7, 1.5), (2, 4, 24, 8, NAN), (2, 4, 24, 8, NAN), (3, 4, 24, 8, NAN), (3, 2, 25, 8, 0.5)]


def merged(rows: list[tuple], batch: int) -> list[tuple]:
    last = {}
    for b, customer, transaction, order, amount in CHANGES:
        if b == batch and (customer not in last or transaction > last[customer][0]):
            last[customer] = (transaction, customer, order, amount, AT, AT)
    held = {r[1] for r in rows} - {None}
    return [last[r[1]] if r[1] in last and r[1] is not None else r for r in rows] + [r for c, r in last.items() if c not in held]


def test_feed_holds_what_each_merge_changed_and_a_copy_follows_it(spark):
    sales = spark.createDataFrame(SALES, SALES_TXN)
    updates = spark.createDataFrame([(b, c, t, o, a, AT, AT, AT) for b, c, t, o, a in CHANGES], SALES_UPDATES)
    table = new_table(spark, "feed")
    table.write(sales)
    changes = feed.merge_with_feed(table, updates).collect()

    rows, want = SALES, collections.Counter()
    for batch in (1, 2, 3):
        after = merged(rows, batch)
        old, new = multiset(rows), multiset(after)
        want.update({(batch, "added", n, *r): 1 for r, n in (new - old).items()})
        want.update({(batch, "removed", n, *r): 1 for r, n in (old - new).items()})
        rows = after
    assert multiset(changes) == want
    assert multiset(table.read().collect()) == multiset(rows)

    as_feed = spark.createDataFrame(changes, feed.merge_with_feed(table, updates).schema)  # all batches are applied: no changes, the same columns
    assert multiset(feed.follow(sales, as_feed).collect()) == multiset(rows)


def test_no_batches_give_an_empty_feed(spark):
    table = new_table(spark, "feed")
    table.write(spark.createDataFrame(SALES, SALES_TXN))
    empty = feed.merge_with_feed(table, spark.createDataFrame([], SALES_UPDATES))
    assert empty.columns[:3] == ["batch_id", "change", "n_copies"] and empty.count() == 0
    assert feed.follow(table.read(), empty).count() == len(SALES)
