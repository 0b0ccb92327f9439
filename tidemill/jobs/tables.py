"""Jobs over versioned sales tables: landing, upserts, version reads and file layout.

Each job writes its tables under a fresh folder of the cluster's shared
checkpoint root (``spark.checkpoint.dir``) and returns a lazy DataFrame over
the files it committed; those files are never changed afterwards, so the
result stays readable after the job returns.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.functions.money import is_valid_amount
from tidemill.functions.times import ntz_literal
from tidemill.jobs.reports import batch_rows
from tidemill.operators import cleaning, layout, merge
from tidemill.operators.keysets import key_set
from tidemill.schemas import SALES_COLUMNS
from tidemill.session import materialize, work_dir
from tidemill.sources import tables
from tidemill.sources.versioned import FILE_COLUMN, VersionedTable

log = logging.getLogger(__name__)

MIB = 1024 * 1024
KEY = "customer_id"
CLUSTER_FILES = 16
REWRITES = 2


# The batch as merged: the smallest batch, one row per customer (the greatest transaction_id).
_SOURCE_SQL = """
source AS (
  SELECT transaction_id, customer_id, order_id, amount, sold_at, loaded_at FROM sales_updates
  WHERE batch_id = (SELECT min(batch_id) FROM sales_updates)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY transaction_id DESC) = 1
)"""

UPSERT_SQL = (
    "WITH"
    + _SOURCE_SQL
    + """
SELECT CASE WHEN s.customer_id IS NULL THEN t.transaction_id ELSE s.transaction_id END AS transaction_id,
       t.customer_id,
       CASE WHEN s.customer_id IS NULL THEN t.order_id ELSE s.order_id END AS order_id,
       CASE WHEN s.customer_id IS NULL THEN t.amount ELSE s.amount END AS amount,
       CASE WHEN s.customer_id IS NULL THEN t.sold_at ELSE s.sold_at END AS sold_at,
       CASE WHEN s.customer_id IS NULL THEN t.loaded_at ELSE s.loaded_at END AS loaded_at
FROM sales_txn t LEFT JOIN source s ON t.customer_id = s.customer_id
UNION ALL
SELECT * FROM source s
WHERE NOT EXISTS (SELECT 1 FROM sales_txn t WHERE t.customer_id = s.customer_id)
"""
)


class DataQualityError(ValueError):
    """Input rows break a rule the table must hold; nothing was written."""


def new_table(spark: SparkSession, name: str) -> VersionedTable:
    return VersionedTable(spark, work_dir(spark, name))


def prepared_batch(spark: SparkSession, data_dir: str, batch_id: int | None = None, drop_null_keys: bool = False) -> DataFrame:
    """One change batch reduced to one row per customer, as the six sales columns, evaluated once.

    The reduced batch is checkpointed into the shared folder, so the update
    and insert halves of a merge see exactly the same rows.
    """
    batch = batch_rows(tables.sales_updates(spark, data_dir), batch_id)
    if drop_null_keys:
        batch = batch.where(F.col(KEY).isNotNull())
    return materialize(cleaning.dedupe_by_key(batch, KEY).select(*SALES_COLUMNS))


def stored_sales(spark: SparkSession, data_dir: str, name: str = "sales") -> VersionedTable:
    """A new table holding sales_txn as version 0."""
    table = new_table(spark, name)
    table.write(tables.sales_txn(spark, data_dir), parameters={"source": "sales_txn"})
    return table


# -- landing ------------------------------------------------------------------------------

def validate_sales(df: DataFrame) -> DataFrame:
    """The landed rows with a ``reason`` column: NULL for valid rows, else why the row is bad."""
    reason = (
        F.when(F.col("amount").isNull(), F.lit("amount is null"))
        .when(F.isnan("amount"), F.lit("amount is NaN"))
        .when(F.col("sold_at").isNull(), F.lit("sold_at is null"))
    )
    return df.withColumn("reason", reason)


def ingest_sales(spark: SparkSession, raw: DataFrame, table_root: str) -> tuple[VersionedTable, VersionedTable]:
    """Land raw sales as version 0 of a sales table plus a quarantine table of bad rows.

    Valid rows are deduplicated exactly (corrections, which differ in
    loaded_at, all stay); bad rows keep their reason.  Both tables commit only
    after their files are written, so a stopped run leaves no partial version.
    """
    checked = validate_sales(raw)
    good = cleaning.drop_exact_duplicates(checked.where(F.col("reason").isNull()).drop("reason"))
    bad = checked.where(F.col("reason").isNotNull())
    quarantine = VersionedTable(spark, f"{table_root}/quarantine")
    quarantine.write(bad, operation="WRITE", parameters={"source": "sales_txn"})
    sales = VersionedTable(spark, f"{table_root}/sales")
    sales.write(good, operation="WRITE", parameters={"source": "sales_txn"})
    return sales, quarantine


INGEST_SALES_TXN_SQL = """
SELECT DISTINCT * FROM sales_txn
WHERE amount IS NOT NULL AND NOT isnan(amount) AND sold_at IS NOT NULL
"""


def ingest_sales_txn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, exactly-deduplicated sales as version 0; bad rows go to a quarantine table."""
    sales, _ = ingest_sales(spark, tables.sales_txn(spark, data_dir), work_dir(spark, "ingest_sales"))
    return sales.read(0)


def check_unique_key(df: DataFrame, key: str) -> None:
    """Raise ``DataQualityError`` if ``key`` is NULL or repeated in any row."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(key).alias("n_key"),
        F.countDistinct(key).alias("n_distinct"),
    ).first()
    if row.n != row.n_key:
        raise DataQualityError(f"{row.n - row.n_key} rows have a NULL {key}")
    if row.n_key != row.n_distinct:
        raise DataQualityError(f"{row.n_key - row.n_distinct} repeated {key} values")


INGEST_CUST_DIM_SQL = "SELECT * FROM cust_dim"


def ingest_cust_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension as version 0, after checking customer_id is present and unique."""
    dim = tables.cust_dim(spark, data_dir)
    check_unique_key(dim, KEY)
    table = new_table(spark, "cust_dim")
    table.write(dim, parameters={"source": "cust_dim"})
    return table.read(0)


# -- versions -----------------------------------------------------------------------------

WRITE_TABLE_VERSION_SQL = "SELECT * FROM sales_txn"


def write_table_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales_txn twice to one table path; the second version alone is visible."""
    table = new_table(spark, "sales")
    sales = tables.sales_txn(spark, data_dir)
    table.write(sales)
    table.write(sales)
    return table.read()


def upserted_sales(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> VersionedTable:
    """sales_txn as version 0, then one change batch merged as version 1."""
    table = stored_sales(spark, data_dir)
    batch = prepared_batch(spark, data_dir, batch_id)
    layout.upsert_table(table, batch, KEY, parameters={"batch_id": str(batch_id or "")})
    return table


READ_VERSION_AS_OF_SQL = "SELECT * FROM sales_txn"


def read_version_as_of(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """Version ``version`` of a sales table after a later merge; unknown versions raise."""
    return upserted_sales(spark, data_dir).read(version)


COPY_TABLE_VERSION_SQL = "SELECT * FROM sales_txn"


def copy_version(source: VersionedTable, version: int, target: VersionedTable) -> int:
    """Copy one version of a table into another table as newly written files."""
    return target.write(source.read(version), operation="WRITE", parameters={"copied_from_version": str(version)})


def copy_table_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version 0 of a merged sales table, copied into a new, independent table."""
    source = upserted_sales(spark, data_dir)
    copy = new_table(spark, "sales_copy")
    copy_version(source, 0, copy)
    return copy.read()


DESCRIBE_TABLE_SQL = """
SELECT CAST(position AS INTEGER) AS position, col_name, data_type FROM (VALUES
  (1, 'transaction_id', 'bigint'), (2, 'customer_id', 'bigint'), (3, 'order_id', 'bigint'),
  (4, 'amount', 'float'), (5, 'sold_at', 'timestamp_ntz'), (6, 'loaded_at', 'timestamp_ntz')
) v(position, col_name, data_type)
"""


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and simple type strings of the stored sales table, in declared order."""
    return stored_sales(spark, data_dir).describe()


SET_TARGET_FILE_SIZE_SQL = "SELECT 'targetFileSize' AS property, '67108864' AS value"


def set_target_file_size(spark: SparkSession, data_dir: str, size_bytes: int = 64 * MIB) -> DataFrame:
    """Record a 64 MiB target file size on the stored sales table; return its properties."""
    table = stored_sales(spark, data_dir)
    layout.set_target_file_size(table, size_bytes)
    props = sorted(table.properties().items())
    return spark.createDataFrame(props, "property string, value string")


TABLE_HISTORY_SQL = (
    "WITH"
    + _SOURCE_SQL
    + """,
inserted AS (
  SELECT count(*) AS n FROM source s WHERE NOT EXISTS (SELECT 1 FROM sales_txn t WHERE t.customer_id = s.customer_id)
)
SELECT CAST(v.version AS BIGINT) AS version, v.operation,
       CAST((SELECT count(*) FROM sales_txn) + CASE WHEN v.version = 0 THEN 0 ELSE (SELECT n FROM inserted) END AS BIGINT) AS n_rows
FROM (VALUES (0, 'WRITE'), (1, 'MERGE'), (2, 'SET TBLPROPERTIES'), (3, 'OPTIMIZE')) v(version, operation)
"""
)


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of a sales table after write, merge, property change and clustering, newest first."""
    table = upserted_sales(spark, data_dir)
    layout.set_target_file_size(table, 64 * MIB)
    layout.cluster(table, [KEY])
    return table.history().select("version", "operation", "n_rows")


# -- layout -------------------------------------------------------------------------------

COMPACT_TABLE_SQL = "SELECT * FROM sales_txn"


def compact_table(spark: SparkSession, data_dir: str, small_files: int = 64) -> DataFrame:
    """Store sales_txn as many small files, then compact it to the 64 MiB target size."""
    table = new_table(spark, "sales_small_files")
    table.write(tables.sales_txn(spark, data_dir).repartition(small_files))
    layout.set_target_file_size(table, 64 * MIB)
    layout.compact(table)
    return table.read()


ZORDER_BY_CUSTOMER_SQL = "SELECT * FROM sales_txn"


def zorder_by_customer(spark: SparkSession, data_dir: str, n_files: int | None = None) -> DataFrame:
    """The sales table clustered by customer_id: each file a narrow customer range."""
    table = stored_sales(spark, data_dir)
    layout.cluster(table, [KEY], n_files=n_files)
    return table.read()


ZORDER_MULTI_COLUMN_SQL = "SELECT * FROM sales_txn"


def zorder_multi_column(spark: SparkSession, data_dir: str, n_files: int | None = None) -> DataFrame:
    """The sales table clustered jointly on customer_id and sold_at by a Morton code.

    Files have about the target size; a table too small for ``CLUSTER_FILES`` of them gets that many.
    """
    table = new_table(spark, "sales")
    table.write(tables.sales_txn(spark, data_dir), stats_columns=[KEY, "sold_at"])
    layout.cluster(table, [KEY, "sold_at"], n_files=n_files or max(CLUSTER_FILES, layout.files_of_target_size(table)))
    return table.read()


def file_key_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per data file of the stored sales table: rows and customer_id range."""
    table = stored_sales(spark, data_dir)
    return table.files().select(
        "file_path", "n_rows", f"min_{KEY}", f"max_{KEY}", F.col(f"n_null_{KEY}").alias("n_null_customer")
    )


SKIPPING_READ_FOR_KEYS_SQL = """
SELECT * FROM sales_txn WHERE customer_id IN (
  SELECT customer_id FROM sales_updates
  WHERE batch_id = (SELECT min(batch_id) FROM sales_updates) AND customer_id IS NOT NULL)
"""


def skipping_read_for_keys(spark: SparkSession, data_dir: str, batch_id: int | None = None, n_files: int = CLUSTER_FILES) -> DataFrame:
    """Sales rows for one batch's customers, read from a clustered table through its file statistics."""
    table = stored_sales(spark, data_dir)
    layout.cluster(table, [KEY], n_files=n_files)
    keys = key_set(batch_rows(tables.sales_updates(spark, data_dir), batch_id), KEY)
    result = layout.read_for_keys(table, keys)
    log.info("skipping_read_for_keys: %d files read, %d skipped", result.files_read, result.files_skipped)
    return result.rows


def files_touched_by_batch(spark: SparkSession, data_dir: str, batch_id: int | None = None, n_files: int = CLUSTER_FILES) -> DataFrame:
    """Files one batch's merge would rewrite on a clustered and on an unclustered copy of the sales table."""
    keys = key_set(batch_rows(tables.sales_updates(spark, data_dir), batch_id), KEY)
    rows = []
    for layout_name in ("unclustered", "clustered"):
        table = new_table(spark, f"sales_{layout_name}")
        table.write(tables.sales_txn(spark, data_dir).repartition(n_files))
        if layout_name == "clustered":
            layout.cluster(table, [KEY], n_files=n_files)
        n_all = table.files().count()
        rows.append((layout_name, n_all, len(layout.touched_files(table, keys))))
    return spark.createDataFrame(rows, "layout string, n_files bigint, n_files_touched bigint")


# -- merges -------------------------------------------------------------------------------

UPDATE_MATCHED_ROWS_SQL = (
    "WITH"
    + _SOURCE_SQL
    + """
SELECT s.* FROM sales_txn t JOIN source s ON t.customer_id = s.customer_id
"""
)

INSERT_UNMATCHED_ROWS_SQL = (
    "WITH"
    + _SOURCE_SQL
    + """
SELECT * FROM source s
WHERE NOT EXISTS (SELECT 1 FROM sales_txn t WHERE t.customer_id = s.customer_id)
"""
)


def update_matched_rows(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """The update half of an upsert: every matching target row, overwritten by its batch row."""
    return merge.update_matched(tables.sales_txn(spark, data_dir), prepared_batch(spark, data_dir, batch_id), KEY)


def insert_unmatched_rows(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """The insert half of an upsert: batch rows whose customer is NULL or matches no target row."""
    return merge.insert_unmatched(tables.sales_txn(spark, data_dir), prepared_batch(spark, data_dir, batch_id), KEY)


MERGE_CONFLICT_CHECK_SQL = """
WITH b AS (
  SELECT DISTINCT * FROM sales_updates WHERE batch_id = (SELECT min(batch_id) FROM sales_updates)
), multi AS (
  SELECT customer_id, count(*) AS n_source_rows FROM b WHERE customer_id IS NOT NULL
  GROUP BY customer_id HAVING count(*) >= 2
)
SELECT m.customer_id, m.n_source_rows, count(*) AS n_target_rows
FROM multi m JOIN sales_txn t ON t.customer_id = m.customer_id
GROUP BY m.customer_id, m.n_source_rows
"""


def merge_conflict_check(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Keys for which several distinct rows of a raw batch would update the same target rows."""
    raw = batch_rows(tables.sales_updates(spark, data_dir), batch_id).drop("batch_id")
    return merge.merge_conflicts(tables.sales_txn(spark, data_dir), raw, KEY)


def sales_upsert_batch(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """One raw change batch merged into the stored sales table as version 1 (the batch deduplicated by key)."""
    return upserted_sales(spark, data_dir, batch_id).read()


def pruned_upsert(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """The upsert with matching restricted to the batch's typed keys and the batch broadcast."""
    batch = prepared_batch(spark, data_dir, batch_id)
    keys = key_set(batch, KEY)
    return merge.pruned_upsert(tables.sales_txn(spark, data_dir), batch, keys)


def low_shuffle_upsert(spark: SparkSession, data_dir: str, batch_id: int | None = None, n_files: int = CLUSTER_FILES) -> DataFrame:
    """The upsert on a stored table, rewriting only files that hold matched rows."""
    table = new_table(spark, "sales")
    table.write(tables.sales_txn(spark, data_dir).repartition(n_files))
    batch = prepared_batch(spark, data_dir, batch_id)
    result = layout.low_shuffle_upsert(table, batch, key_set(batch, KEY))
    log.info("low_shuffle_upsert: %d files rewritten, %d kept", result.files_rewritten, result.files_kept)
    return table.read()


def clustered_sales_upsert(spark: SparkSession, data_dir: str, batch_id: int | None = None, n_files: int | None = None) -> DataFrame:
    """Copy the sales table, set a 64 MiB target, cluster by customer, then merge rewriting only touched files."""
    source = stored_sales(spark, data_dir)
    clustered = new_table(spark, "sales_clustered")
    copy_version(source, 0, clustered)
    layout.set_target_file_size(clustered, 64 * MIB)
    layout.cluster(clustered, [KEY], n_files=n_files)
    batch = prepared_batch(spark, data_dir, batch_id)
    result = layout.low_shuffle_upsert(clustered, batch, key_set(batch, KEY), limit_bytes=200 * MIB)
    log.info("clustered_sales_upsert: %d files rewritten, %d kept", result.files_rewritten, result.files_kept)
    return clustered.read()


UPSERT_REAPPLY_IDEMPOTENT_SQL = (
    "WITH"
    + _SOURCE_SQL.replace("WHERE batch_id = (SELECT min(batch_id) FROM sales_updates)",
                          "WHERE batch_id = (SELECT min(batch_id) FROM sales_updates) AND customer_id IS NOT NULL")
    + UPSERT_SQL.split(_SOURCE_SQL, 1)[1]
)


def upsert_reapply_idempotent(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """The same deduplicated batch without NULL keys applied twice; the second pass changes nothing."""
    table = stored_sales(spark, data_dir)
    batch = prepared_batch(spark, data_dir, batch_id, drop_null_keys=True)
    layout.upsert_table(table, batch, KEY)
    layout.upsert_table(table, batch, KEY)
    return table.read()


CHANGED_CUSTOMERS_SQL = (
    "WITH"
    + _SOURCE_SQL
    + """,
after AS ("""
    + UPSERT_SQL.split(_SOURCE_SQL, 1)[1]
    + """),
b AS (SELECT customer_id, transaction_id, order_id, amount, sold_at, loaded_at, count(*) AS n
      FROM sales_txn GROUP BY ALL),
a AS (SELECT customer_id, transaction_id, order_id, amount, sold_at, loaded_at, count(*) AS n
      FROM after GROUP BY ALL),
changed AS (
  SELECT DISTINCT coalesce(b.customer_id, a.customer_id) AS customer_id,
         (b.customer_id IS NULL AND a.customer_id IS NULL) AS is_null_key
  FROM b FULL OUTER JOIN a
    ON b.customer_id IS NOT DISTINCT FROM a.customer_id AND b.transaction_id = a.transaction_id
   AND b.order_id IS NOT DISTINCT FROM a.order_id AND b.amount IS NOT DISTINCT FROM a.amount
   AND b.sold_at IS NOT DISTINCT FROM a.sold_at AND b.loaded_at = a.loaded_at AND b.n = a.n
  WHERE b.n IS NULL OR a.n IS NULL
)
SELECT c.customer_id,
       (SELECT count(*) FROM sales_txn t WHERE t.customer_id IS NOT DISTINCT FROM c.customer_id) AS n_before,
       (SELECT count(*) FROM after t WHERE t.customer_id IS NOT DISTINCT FROM c.customer_id) AS n_after
FROM changed c
"""
)


def changed_customers(before: DataFrame, after: DataFrame, candidates: DataFrame, key: str = KEY) -> DataFrame:
    """Per key (NULL one group) whose multiset of rows differs between two versions: row counts before and after.

    Only rows of candidate keys (those the change could touch, NULL
    included) are compared, as per-row counts joined null-safely on every
    column, so the work follows the change, not the table.
    """
    cand = candidates.select(key).distinct()

    def restricted(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(cand), df[key].eqNullSafe(cand[key]), "left_semi")

    b = restricted(before).groupBy(*before.columns).agg(F.count(F.lit(1)).alias("__n"))
    a = restricted(after).groupBy(*after.columns).agg(F.count(F.lit(1)).alias("__n"))
    cond = None
    for c in before.columns + ["__n"]:
        term = b[c].eqNullSafe(a[c])
        cond = term if cond is None else cond & term
    diff = b.join(a, cond, "full_outer").where(b["__n"].isNull() | a["__n"].isNull())
    keys = diff.select(F.coalesce(b[key], a[key]).alias(key)).distinct()
    n_before = restricted(before).groupBy(key).agg(F.count(F.lit(1)).alias("n_before"))
    n_after = restricted(after).groupBy(key).agg(F.count(F.lit(1)).alias("n_after"))
    joined = keys.join(n_before, keys[key].eqNullSafe(n_before[key]), "left").join(
        n_after, keys[key].eqNullSafe(n_after[key]), "left"
    )
    return joined.select(
        keys[key], F.coalesce("n_before", F.lit(0)).alias("n_before"), F.coalesce("n_after", F.lit(0)).alias("n_after")
    )


def changed_customers_between_versions(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Audit of an upsert: per customer whose rows changed, row counts before and after."""
    table = upserted_sales(spark, data_dir, batch_id)
    batch = prepared_batch(spark, data_dir, batch_id)
    return changed_customers(table.read(0), table.read(1), batch.select(KEY))


def applied_batches(table: VersionedTable) -> set[int]:
    """Batch ids already recorded in the table's history."""
    return {int(e.parameters["batch_id"]) for e in table.entries() if e.parameters and e.parameters.get("batch_id")}


def batches_by_key(updates: DataFrame) -> DataFrame:
    """All change batches as they are merged: one row per batch and customer, computed once for all."""
    rows = cleaning.keep_greatest(updates, ["batch_id", KEY], ["transaction_id"], ties_identical=True)
    return materialize(rows.select("batch_id", *SALES_COLUMNS))


def apply_batches(table: VersionedTable, updates: DataFrame) -> list[int]:
    """Apply every batch of ``updates`` not yet applied, in batch_id order, one version each.

    At most ``REWRITES`` of them rewrite the files that hold their customers;
    the others are put on record.  The applied batch_id is recorded with its version, so a restarted run
    resumes at the first unapplied batch and never applies one twice.
    """
    done = applied_batches(table)
    batches = batches_by_key(updates.where(~F.col("batch_id").isin(done)) if done else updates)
    ids = [r.batch_id for r in batches.select("batch_id").distinct().orderBy("batch_id").collect()]
    layout.upsert_in_turn(table, batches, ids, KEY, REWRITES)
    return ids


APPLY_ALL_UPDATE_BATCHES_SQL = """
WITH d AS (
  SELECT batch_id, transaction_id, customer_id, order_id, amount, sold_at, loaded_at FROM sales_updates
  QUALIFY row_number() OVER (PARTITION BY batch_id, customer_id ORDER BY transaction_id DESC) = 1
), last AS (
  SELECT * FROM d WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_id DESC) = 1
)
SELECT CASE WHEN l.customer_id IS NULL THEN t.transaction_id ELSE l.transaction_id END AS transaction_id,
       t.customer_id,
       CASE WHEN l.customer_id IS NULL THEN t.order_id ELSE l.order_id END AS order_id,
       CASE WHEN l.customer_id IS NULL THEN t.amount ELSE l.amount END AS amount,
       CASE WHEN l.customer_id IS NULL THEN t.sold_at ELSE l.sold_at END AS sold_at,
       CASE WHEN l.customer_id IS NULL THEN t.loaded_at ELSE l.loaded_at END AS loaded_at
FROM sales_txn t LEFT JOIN last l ON t.customer_id = l.customer_id
UNION ALL
SELECT transaction_id, customer_id, order_id, amount, sold_at, loaded_at FROM last l
WHERE NOT EXISTS (SELECT 1 FROM sales_txn t WHERE t.customer_id = l.customer_id)
UNION ALL
SELECT transaction_id, customer_id, order_id, amount, sold_at, loaded_at FROM d WHERE customer_id IS NULL
"""


def apply_all_update_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every change batch onto the sales table in batch order, one version per batch."""
    table = stored_sales(spark, data_dir)
    apply_batches(table, tables.sales_updates(spark, data_dir))
    return table.read()


# -- corrections on a composite key ---------------------------------------------------------

CORRECTIONS_FROM = dt.datetime(2026, 3, 1)

CORRECTION_UPSERT_SQL = """
WITH f AS (SELECT *, min(loaded_at) OVER (PARTITION BY transaction_id) AS first_at FROM sales_txn),
t AS (SELECT * EXCLUDE (first_at) FROM f WHERE first_at < TIMESTAMP '2026-03-01' AND loaded_at = first_at),
s AS (
  SELECT * EXCLUDE (first_at) FROM f WHERE NOT (first_at < TIMESTAMP '2026-03-01' AND loaded_at = first_at)
  QUALIFY row_number() OVER (PARTITION BY transaction_id, customer_id ORDER BY loaded_at DESC) = 1
)
SELECT t.transaction_id, t.customer_id,
       CASE WHEN s.transaction_id IS NULL THEN t.order_id ELSE s.order_id END AS order_id,
       CASE WHEN s.transaction_id IS NULL THEN t.amount ELSE s.amount END AS amount,
       CASE WHEN s.transaction_id IS NULL THEN t.sold_at ELSE s.sold_at END AS sold_at,
       CASE WHEN s.transaction_id IS NULL THEN t.loaded_at ELSE s.loaded_at END AS loaded_at
FROM t LEFT JOIN s ON t.transaction_id = s.transaction_id AND t.customer_id = s.customer_id
UNION ALL
SELECT * FROM s WHERE NOT EXISTS (
  SELECT 1 FROM t WHERE t.transaction_id = s.transaction_id AND t.customer_id = s.customer_id)
"""


def corrected_sales(
    spark: SparkSession, sales: DataFrame, since: dt.datetime = CORRECTIONS_FROM, keys: Sequence[str] = ("transaction_id", KEY)
) -> VersionedTable:
    """A sales table with each transaction's first delivery as version 0 and all later records merged as version 1.

    ``sales`` are landed records.  Transactions first landed from ``since`` on
    and corrections form the batch, one row per distinct key, the latest; they
    replace the rows whose key columns are all equal, and are inserted otherwise.
    """
    first_at = F.min("loaded_at").over(Window.partitionBy("transaction_id"))
    is_first = (F.col("first_at") < ntz_literal(since)) & (F.col("loaded_at") == F.col("first_at"))
    # Both halves come from one computation of the split.
    split = materialize(sales.withColumn("first_at", first_at).withColumn("is_first", is_first).drop("first_at"))
    table = new_table(spark, "sales_corrected")
    table.write(split.where("is_first").drop("is_first"), stats_columns=list(keys))
    layout.cluster(table, [keys[0]], tiebreak=None)
    later = split.where(~F.col("is_first")).drop("is_first")
    batch = materialize(cleaning.keep_greatest(later, keys, ["loaded_at"], ties_identical=True))
    result = layout.low_shuffle_upsert(table, batch, key_set(batch, keys), parameters={"since": since.isoformat()})
    log.info("corrected_sales: %d files rewritten, %d kept", result.files_rewritten, result.files_kept)
    return table


def correction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table after corrections and new sales are merged on transaction and customer."""
    return corrected_sales(spark, tables.sales_txn(spark, data_dir)).read()


# -- erasure --------------------------------------------------------------------------------

ERASE_DROPPED_CUSTOMERS_SQL = """
SELECT * FROM sales_txn s
WHERE customer_id IS NULL OR customer_id = -1 OR EXISTS (SELECT 1 FROM cust_dim d WHERE d.customer_id = s.customer_id)
"""
UNKNOWN_CUSTOMER = -1


def erase_customers_not_in(table: VersionedTable, customers: DataFrame) -> layout.ErasureResult:
    """Erase every sale of a customer without a row in ``customers``, from all versions and data files.

    Rows that name no customer (NULL or -1) stay.
    """
    known = materialize(customers.select(KEY).distinct().withColumn("known", F.lit(True)))
    known = merge.Broadcast(known, merge.DEFAULT_BROADCAST_LIMIT)(known)

    def marked(df: DataFrame) -> DataFrame:
        return df.join(known, KEY, "left").withColumn("erased", F.col("known").isNull() & F.coalesce(F.col(KEY) != UNKNOWN_CUSTOMER, F.lit(False)))

    return layout.erase_rows(table, marked, [KEY])


def erase_dropped_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored, clustered sales table after customers that the dimension has dropped are erased from it."""
    table = stored_sales(spark, data_dir)
    layout.cluster(table, [KEY])
    result = erase_customers_not_in(table, tables.cust_dim(spark, data_dir))
    log.info("erase_dropped_customers: %s", result)
    return table.read()


# -- what merges and rewrites do to files ---------------------------------------------------

def file_changes(table: VersionedTable, version: int) -> tuple[int, int, int]:
    """Files that a version added, removed and reused, by comparing its file list with that of the version before."""
    entries = {e.version: e for e in table.entries()}
    now, before = (set(table.change_files(v)) for v in (version, version - 1))
    changes = len(now - before), len(before - now), len(now & before)
    if entries[version].files_path == entries[version - 1].files_path:  # one list of data files for both
        return changes[0], changes[1], entries[version].n_files - changes[0]
    now, before = (table.files(v).select(FILE_COLUMN) for v in (version, version - 1))
    both = now.withColumn("now", F.lit(1)).join(before.withColumn("before", F.lit(1)), FILE_COLUMN, "full_outer")
    row = both.agg(F.count_if(F.col("before").isNull()), F.count_if(F.col("now").isNull()), F.count_if(F.col("now") == F.col("before"))).first()
    return tuple(int(n) + m for n, m in zip(row, changes))


def merge_file_report(spark: SparkSession, data_dir: str, n_files: int | None = None) -> DataFrame:
    """Per merged change batch: the files its version added, removed and reused, and the table's rows after it."""
    table = stored_sales(spark, data_dir)
    layout.cluster(table, [KEY], n_files=n_files or _cluster_files(spark))
    first = table.latest_version() + 1
    batches = apply_batches(table, tables.sales_updates(spark, data_dir))
    rows = {e.version: e.n_rows for e in table.entries()}
    report = [(b, v, *file_changes(table, v), rows[v]) for v, b in enumerate(batches, first)]
    return spark.createDataFrame(report, "batch_id bigint, version bigint, n_files_added bigint, n_files_removed bigint, n_files_reused bigint, n_rows bigint")


def _cluster_files(spark: SparkSession) -> int:
    """Files to cluster a table into that is too small for several of the target size: one a core, and some to skip."""
    return max(CLUSTER_FILES, spark.sparkContext.defaultParallelism)


def clustered_table_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data files of the clustered sales table after all merges and the upkeep that follows them.

    One row per file, numbered by customer range; ``is_new`` tells what the
    upkeep wrote.  Versions older than the one before it are expired.
    """
    table = stored_sales(spark, data_dir)
    layout.cluster(table, [KEY], n_files=_cluster_files(spark))
    apply_batches(table, tables.sales_updates(spark, data_dir))
    stored = table.files().agg(F.sum("file_size")).first()[0] or 0
    layout.set_target_file_size(table, max(1, min(layout.DEFAULT_TARGET_FILE_SIZE, stored // CLUSTER_FILES)))
    before = table.latest_version()
    rewritten = layout.upkeep(table, KEY)
    expired = layout.expire_versions(table, before)
    log.info("clustered_table_upkeep: %d files rewritten, %d deleted", rewritten, expired)
    earlier = table.files(before).select(FILE_COLUMN, F.lit(False).alias("is_new"))
    lo, hi = f"min_{KEY}", f"max_{KEY}"
    number = F.row_number().over(Window.orderBy(F.col(lo).asc_nulls_first(), hi, FILE_COLUMN)).cast("bigint").alias("file_number")
    files = table.files().join(earlier, FILE_COLUMN, "left")
    return files.select(number, "n_rows", lo, hi, F.col("file_size").alias("n_bytes"), F.coalesce("is_new", F.lit(True)).alias("is_new"))


def rewrite_metrics(spark: SparkSession, data_dir: str, small_files: int = 64) -> DataFrame:
    """What compacting a table of many small files, then clustering it by customer, does to its files."""
    table = new_table(spark, "sales_small_files")
    table.write(tables.sales_txn(spark, data_dir).repartition(small_files))
    rows = []
    for operation, rewrite in (("compact", lambda: layout.compact(table)), ("cluster", lambda: layout.cluster(table, [KEY]))):
        before = table.latest_version()
        rows.append((operation, *layout.rewrite_figures(table, before, rewrite())))
    return spark.createDataFrame(
        rows, "operation string, n_files_before bigint, n_files_removed bigint, n_files_added bigint, bytes_removed bigint, bytes_added bigint, n_rows bigint"
    )


# -- the same merge with and without clustering ---------------------------------------------

def stored_and_merged(target: DataFrame, batch: DataFrame, clustered: bool, n_files: int | None = None) -> tuple[VersionedTable, layout.UpsertResult]:
    """``target`` stored at a 64 MiB file size, clustered or not, with ``batch`` merged into it as one new version."""
    table, n_files = new_table(target.sparkSession, "merge_target"), n_files or _cluster_files(target.sparkSession)
    table.write(target.repartition(n_files), properties={layout.TARGET_FILE_SIZE_PROPERTY: str(64 * MIB)})
    if clustered:
        layout.cluster(table, [KEY], n_files=n_files)
    return table, layout.low_shuffle_upsert(table, batch, key_set(batch, KEY))
