"""Declared schemas of the sales platform's tables.

Readers pass these schemas explicitly so that a landed file with a drifted
type fails fast instead of silently changing a job's output types.
"""

from __future__ import annotations

from pyspark.sql import types as T

SALES_COLUMNS = ["transaction_id", "customer_id", "order_id", "amount", "sold_at", "loaded_at"]
DIM_ATTRIBUTES = ["c_0", "c_1", "c_2", "c_3", "c_4", "c_5", "c_6"]

SALES_TXN = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("amount", T.FloatType()),
        T.StructField("sold_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

CUST_DIM = T.StructType(
    [T.StructField("customer_id", T.LongType())]
    + [T.StructField(f"c_{i}", T.FloatType()) for i in range(5)]
    + [T.StructField("c_5", T.IntegerType()), T.StructField("c_6", T.IntegerType())]
)

SALES_UPDATES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("amount", T.FloatType()),
        T.StructField("sold_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

STAGE_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("stage_id", T.IntegerType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("worker_cores", T.IntegerType()),
        T.StructField("skew_split", T.BooleanType()),
        T.StructField("broadcast_mb", T.IntegerType()),
        T.StructField("shuffle_partitions", T.IntegerType()),
        T.StructField("shuffle_write_mb", T.DoubleType()),
        T.StructField("spill_mb", T.DoubleType()),
        T.StructField("duration_s", T.DoubleType()),
        T.StructField("started_at", T.TimestampNTZType()),
    ]
)

TASK_RUNS = T.StructType(
    [
        T.StructField("task_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("stage_id", T.IntegerType()),
        T.StructField("succeeded", T.BooleanType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("shuffle_write_bytes", T.LongType()),
        T.StructField("spill_bytes", T.LongType()),
        T.StructField("duration_s", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "sales_txn": SALES_TXN,
    "cust_dim": CUST_DIM,
    "sales_updates": SALES_UPDATES,
    "stage_runs": STAGE_RUNS,
    "task_runs": TASK_RUNS,
}
