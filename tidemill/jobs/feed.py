"""What merges change in a table, row by row, and how a copy elsewhere follows it."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.jobs.tables import KEY, apply_batches, batches_by_key, new_table, stored_sales
from tidemill.operators import layout, merge
from tidemill.schemas import SALES_COLUMNS
from tidemill.session import materialize
from tidemill.sources import tables
from tidemill.sources.versioned import VersionedTable


def row_changes(before: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch the distinct rows whose number of copies its merge changes, and by how much (``n``, negative if copies go).

    ``before`` are the rows that the first batch meets; ``batches`` have one row
    per customer.  Merges keep the number of a customer's rows, so each batch's
    row stands that many times from its batch to the next that names the
    customer, and no version in between has to be read.
    """
    columns = before.columns
    named = batches.where(F.col(KEY).isNotNull())
    first = named.groupBy(KEY).agg(F.min("batch_id").alias("batch_id"))
    first = merge.Broadcast(first, merge.DEFAULT_BROADCAST_LIMIT)(first)
    replaced = before.join(first, KEY).groupBy("batch_id", *columns).agg((-F.count(F.lit(1))).alias("n"))
    held = before.join(first, KEY).groupBy(KEY).agg(F.count(F.lit(1)).alias("held"))
    following = F.lead("batch_id").over(Window.partitionBy(KEY).orderBy("batch_id"))
    stands = named.withColumn("until", following).join(held, KEY, "left").withColumn("n", F.coalesce("held", F.lit(1).cast("bigint")))
    put_in = stands.select("batch_id", *columns, "n")
    taken_out = stands.where("until IS NOT NULL").select(F.col("until").alias("batch_id"), *columns, (-F.col("n")).alias("n"))
    nameless = batches.where(F.col(KEY).isNull()).select("batch_id", *columns, F.lit(1).cast("bigint").alias("n"))
    changes = reduce(DataFrame.union, [replaced.select("batch_id", *columns, "n"), put_in, taken_out, nameless])
    return changes.groupBy("batch_id", *columns).agg(F.sum("n").alias("n")).where("n != 0")


def merge_with_feed(table: VersionedTable, updates: DataFrame) -> DataFrame:
    """Merge all change batches into the table; returns the rows that each took out and put in.

    One row per batch and distinct row: ``change`` is 'added' or 'removed', ``n_copies`` by how many.
    """
    before = table.read()
    applied = apply_batches(table, updates)
    changes = row_changes(before, batches_by_key(updates.where(F.col("batch_id").isin(applied))))
    change = F.when(F.col("n") > 0, "added").otherwise("removed").alias("change")
    return changes.select("batch_id", change, F.abs("n").alias("n_copies"), *table.schema().names)


def follow(copy: DataFrame, feed: DataFrame) -> DataFrame:
    """The copy of a table after the changes of a feed.

    Rows that the feed doesn't name pass through a join with it and are not
    shuffled while the feed is small enough to be broadcast.
    """
    columns = copy.columns
    signed = F.when(F.col("change") == "added", F.col("n_copies")).otherwise(-F.col("n_copies"))
    net = feed.groupBy(*columns).agg(F.sum(signed).alias("n")).where("n != 0")
    named = reduce(and_, (F.col(f"copy.{c}").eqNullSafe(F.col(f"net.{c}")) for c in columns))
    kept, touched = (copy.alias("copy").join(net.alias("net"), named, how) for how in ("left_anti", "left_semi"))
    counts = touched.withColumn("n", F.lit(1).cast("bigint")).union(net).groupBy(*columns).agg(F.sum("n").alias("n")).where("n > 0")
    return kept.union(counts.select(*columns, F.explode(F.sequence(F.lit(1).cast("bigint"), "n"))).select(*columns))


def sales_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that each change batch took out of and put into the sales table; a copy of the table is kept current by them."""
    table = stored_sales(spark, data_dir)
    layout.cluster(table, [KEY])
    feed = materialize(merge_with_feed(table, tables.sales_updates(spark, data_dir)))
    new_table(spark, "sales_copy").write(follow(tables.sales_txn(spark, data_dir).select(*SALES_COLUMNS), feed), operation="FOLLOW")
    return feed
