"""Readers for the sales platform's landed Parquet tables, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemill.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landed table; known tables are read with their declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def sales_txn(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_txn")


def cust_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cust_dim")


def sales_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_updates")


def stage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stage_runs")


def task_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "task_runs")
