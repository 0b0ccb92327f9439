"""Read-only jobs over the landed sales tables: cleaning views, skew diagnosis,
spend summaries, sketches, key sets and stage-metric reports.

Every function takes a session and the folder holding the landed tables and
returns a lazy DataFrame.  Where a job's result is fixed by its definition,
a DuckDB-compatible SQL statement of the same result sits beside it as a
module constant, used by the test suite as an independent oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators import aggregates, cleaning, keysets, sketches, stage_metrics
from tidemill.sources import tables


def batch_rows(updates: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Rows of one change batch; by default the smallest ``batch_id``."""
    if batch_id is None:
        batch_id = updates.select(F.min("batch_id")).scalar()
    return updates.where(F.col("batch_id") == batch_id)


# -- cleaning ----------------------------------------------------------------------

DROP_EXACT_DUPLICATES_SQL = "SELECT DISTINCT * FROM sales_txn"


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales records with exact re-deliveries removed; corrections stay as separate rows."""
    return cleaning.drop_exact_duplicates(tables.sales_txn(spark, data_dir))


LATEST_TRANSACTION_VERSION_SQL = """
SELECT DISTINCT s.*
FROM sales_txn s
JOIN (SELECT transaction_id, max(loaded_at) AS loaded_at FROM sales_txn GROUP BY transaction_id) m
  USING (transaction_id, loaded_at)
"""


def latest_transaction_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction at its latest delivered version, so corrections replace the original."""
    return cleaning.latest_version(tables.sales_txn(spark, data_dir))


DEDUPE_BATCH_BY_KEY_SQL = """
WITH b AS (SELECT * FROM sales_updates WHERE batch_id = (SELECT min(batch_id) FROM sales_updates))
SELECT * FROM b
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY transaction_id DESC) = 1
"""


def dedupe_batch_by_key(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """One whole row per customer of one change batch (the greatest transaction_id), safe to merge."""
    return cleaning.dedupe_by_key(batch_rows(tables.sales_updates(spark, data_dir), batch_id))


# -- skew and spend ----------------------------------------------------------------------

SKEW_DIAGNOSIS_SQL = """
SELECT customer_id, count(*) AS n_rows, count(*) / (SELECT count(*) FROM sales_txn) AS share
FROM sales_txn GROUP BY customer_id ORDER BY customer_id NULLS FIRST
"""


def skew_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of rows per customer, NULL first, to expose hot keys before a join."""
    return aggregates.skew_diagnosis(tables.sales_txn(spark, data_dir))


UNMATCHED_SALES_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS n_rows FROM sales_txn s
WHERE NOT EXISTS (SELECT 1 FROM cust_dim d WHERE d.customer_id = s.customer_id)
GROUP BY customer_id
"""


def unmatched_sales_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer values of sales with no dimension row (NULL one group) and their row counts."""
    return aggregates.unmatched_key_counts(tables.sales_txn(spark, data_dir), tables.cust_dim(spark, data_dir))


_CLEANED_SQL = """
cleaned AS (
  SELECT DISTINCT s.* FROM sales_txn s
  JOIN (SELECT transaction_id, max(loaded_at) AS loaded_at FROM sales_txn GROUP BY transaction_id) m
    USING (transaction_id, loaded_at)
)"""

CUSTOMER_SPEND_SUMMARY_SQL = (
    "WITH"
    + _CLEANED_SQL
    + """
SELECT customer_id,
       count(DISTINCT transaction_id) AS n_txn,
       CAST(sum(CASE WHEN amount IS NOT NULL AND NOT isnan(amount)
                     THEN CAST(round(CAST(amount AS DOUBLE) * 100) AS BIGINT) END) AS BIGINT) AS amount_cents,
       min(sold_at) AS first_sold_at,
       max(sold_at) AS last_sold_at
FROM cleaned WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
)


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer over cleaned sales: transactions, cents spent, first and last sale."""
    cleaned = cleaning.latest_version(tables.sales_txn(spark, data_dir))
    return aggregates.spend_summary(cleaned)


TOP_CUSTOMERS_BY_SPEND_SQL = (
    "WITH"
    + _CLEANED_SQL
    + """,
spend AS (
  SELECT customer_id, CAST(sum(CAST(round(CAST(amount AS DOUBLE) * 100) AS BIGINT)) AS BIGINT) AS amount_cents
  FROM cleaned WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
  GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY amount_cents DESC, customer_id) AS INTEGER) AS spend_rank,
       customer_id, amount_cents
FROM spend ORDER BY amount_cents DESC, customer_id LIMIT 10
"""
)


def top_customers_by_spend(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest cleaned spend, ranked from 1."""
    cleaned = cleaning.latest_version(tables.sales_txn(spark, data_dir))
    return aggregates.top_by_spend(cleaned, n)


PREVIEW_FIRST_ROWS_SQL = "SELECT * FROM sales_txn ORDER BY transaction_id, loaded_at LIMIT 10"


def preview_first_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A repeatable preview: the first ``n`` sales rows by transaction and load time (a distributed top-k)."""
    return tables.sales_txn(spark, data_dir).orderBy("transaction_id", "loaded_at").limit(n)


# -- sketches ----------------------------------------------------------------------------


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated count of distinct non-null customers (HyperLogLog++, about 1% error)."""
    return sketches.approx_distinct(tables.sales_txn(spark, data_dir), "customer_id").withColumnRenamed(
        "n_customer_ids", "n_customers"
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of valid sale amounts."""
    return sketches.approx_quantiles(tables.sales_txn(spark, data_dir), "amount")


def approx_hot_customers(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of sales rows, from mergeable heavy-hitter summaries."""
    return sketches.heavy_hitters(tables.sales_txn(spark, data_dir), "customer_id", min_share)


def sample_sales(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of sales records."""
    return sketches.sample_rows(tables.sales_txn(spark, data_dir), fraction, seed)


def sampled_key_counts(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Estimated rows per customer from a Bernoulli sample, to find join skew cheaply."""
    return sketches.sampled_key_counts(tables.sales_txn(spark, data_dir), "customer_id", fraction, seed)


def range_partition_bounds(spark: SparkSession, data_dir: str, k: int = 16) -> DataFrame:
    """customer_id bounds splitting the sales rows into ``k`` ranges of about equal row count."""
    return sketches.range_bounds(tables.sales_txn(spark, data_dir), "customer_id", k)


# -- key sets ----------------------------------------------------------------------------

BATCH_KEY_SET_SQL = """
SELECT DISTINCT customer_id FROM sales_updates
WHERE batch_id = (SELECT min(batch_id) FROM sales_updates) AND customer_id IS NOT NULL
"""


def batch_key_set(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Distinct non-null customer keys of one change batch."""
    return keysets.batch_keys(batch_rows(tables.sales_updates(spark, data_dir), batch_id))


FILTER_TARGET_BY_BATCH_KEYS_SQL = """
SELECT * FROM sales_txn WHERE customer_id IN (
  SELECT customer_id FROM sales_updates
  WHERE batch_id = (SELECT min(batch_id) FROM sales_updates) AND customer_id IS NOT NULL)
"""


def filter_target_by_batch_keys(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Sales rows whose customer is named in one change batch, via a typed key list or a semi join."""
    batch = batch_rows(tables.sales_updates(spark, data_dir), batch_id)
    return keysets.filter_in_keys(tables.sales_txn(spark, data_dir), batch)


TEXT_KEY_LOOKUP_SQL = """
WITH top AS (
  SELECT customer_id FROM sales_txn WHERE customer_id IS NOT NULL
  GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 10
)
SELECT * FROM sales_txn WHERE customer_id IN (SELECT customer_id FROM top)
"""


def text_key_lookup(spark: SparkSession, data_dir: str, key_texts: list[str] | None = None) -> DataFrame:
    """Sales rows for customer keys given as text; by default the ten most frequent customers."""
    sales = tables.sales_txn(spark, data_dir)
    if key_texts is None:
        texts = keysets.most_frequent_keys_text(sales)
    else:
        texts = spark.createDataFrame([(t,) for t in key_texts], "key_text string")
    return keysets.filter_by_text_keys(sales, texts)


# -- stage metrics -----------------------------------------------------------------------

SPILL_STAGE_REPORT_SQL = """
SELECT job_name, count(*) AS n_stages,
       count(*) FILTER (WHERE spill_mb > 0) AS n_spilling,
       coalesce(sum(spill_mb) FILTER (WHERE spill_mb > 0), 0.0) AS spill_mb_total,
       max(shuffle_write_mb) AS max_shuffle_write_mb
FROM (SELECT DISTINCT * FROM stage_runs) GROUP BY job_name
"""


def spill_stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: stages, spilling stages, total spill and largest shuffle write."""
    return stage_metrics.spill_report(tables.stage_runs(spark, data_dir))


SHUFFLE_PARTITION_PLAN_SQL = """
SELECT run_id, stage_id, job_name, shuffle_write_mb, worker_cores,
       CAST(greatest(ceil(shuffle_write_mb / (128.0 * worker_cores)), 1) AS BIGINT) AS waves,
       CAST(greatest(ceil(shuffle_write_mb / (128.0 * worker_cores)), 1) * worker_cores AS BIGINT) AS n_partitions
FROM (SELECT DISTINCT * FROM stage_runs)
WHERE shuffle_write_mb IS NOT NULL AND worker_cores > 0
"""


def shuffle_partition_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shuffle stage: partitions filling whole waves of cores at 128 MB per task."""
    return stage_metrics.partition_plan(tables.stage_runs(spark, data_dir))


TUNING_SPEEDUP_REPORT_SQL = """
WITH runs AS (
  SELECT job_name, run_id, skew_split, broadcast_mb, shuffle_partitions, sum(duration_s) AS run_s
  FROM (SELECT DISTINCT * FROM stage_runs)
  GROUP BY job_name, run_id, skew_split, broadcast_mb, shuffle_partitions
), settings AS (
  SELECT job_name, skew_split, broadcast_mb, shuffle_partitions,
         count(DISTINCT run_id) AS n_runs, avg(run_s) AS mean_run_s
  FROM runs GROUP BY job_name, skew_split, broadcast_mb, shuffle_partitions
), base AS (
  SELECT job_name, mean_run_s AS base_s FROM settings
  WHERE skew_split = false AND broadcast_mb = -1 AND shuffle_partitions = 200
)
SELECT s.job_name, s.skew_split, s.broadcast_mb, s.shuffle_partitions, s.n_runs, s.mean_run_s,
       b.base_s / s.mean_run_s AS speedup
FROM settings s LEFT JOIN base b USING (job_name)
"""


def tuning_speedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and tuning setting: runs, mean run time and speed-up over untuned runs."""
    return stage_metrics.tuning_speedups(tables.stage_runs(spark, data_dir))


TASK_SKEW_REPORT_SQL = """
WITH t AS (SELECT DISTINCT * FROM task_runs),
s AS (SELECT DISTINCT run_id, stage_id, job_name FROM stage_runs)
SELECT run_id, stage_id, any_value(job_name), count(*), max(n_rows), median(n_rows),
       max(n_rows) / nullif(median(n_rows), 0), sum(spill_bytes), max(spill_bytes)
FROM t LEFT JOIN s USING (run_id, stage_id)
WHERE succeeded
GROUP BY run_id, stage_id
"""


def task_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recorded stage, the largest task against the median one, and the spill, to find skewed stages."""
    done = tables.task_runs(spark, data_dir).where("succeeded").dropDuplicates()
    stages = done.groupBy("run_id", "stage_id").agg(
        F.count("*").alias("n_tasks"),
        F.max("n_rows").alias("max_task_rows"),
        F.median("n_rows").alias("median_task_rows"),
        F.sum("spill_bytes").alias("spill_bytes"),
        F.max("spill_bytes").alias("max_task_spill_bytes"),
    )
    names = tables.stage_runs(spark, data_dir).select("run_id", "stage_id", "job_name").distinct()
    return stages.join(names, ["run_id", "stage_id"], "left").select(
        "run_id",
        "stage_id",
        "job_name",
        "n_tasks",
        "max_task_rows",
        "median_task_rows",
        F.try_divide("max_task_rows", "median_task_rows").alias("skew_ratio"),
        "spill_bytes",
        "max_task_spill_bytes",
    )


QUARANTINE_REPORT_SQL = """
WITH s AS (SELECT DISTINCT * FROM sales_txn)
SELECT reason, count(*)
FROM (SELECT unnest([CASE WHEN amount IS NULL THEN 'amount_null' END, CASE WHEN isnan(amount) THEN 'amount_nan' END,
                     CASE WHEN sold_at IS NULL THEN 'sold_at_null' END]) AS reason FROM s)
WHERE reason IS NOT NULL
GROUP BY reason
"""


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct landed sales that the ingest sets aside, per reason; a row with two faults counts under both."""
    faults = {"amount_null": F.col("amount").isNull(), "amount_nan": F.isnan("amount"), "sold_at_null": F.col("sold_at").isNull()}
    reasons = F.array_compact(F.array(*[F.when(fault, F.lit(name)) for name, fault in faults.items()]))
    # Only faulty rows are compared with each other.
    bad = tables.sales_txn(spark, data_dir).where(F.size(reasons) > 0).dropDuplicates()
    return bad.select(F.explode(reasons).alias("reason")).groupBy("reason").agg(F.count("*").alias("n_rows"))
