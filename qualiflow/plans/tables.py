"""Reading the named Parquet tables of a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POLICY_COLUMNS = (
    "policy_number",
    "driver_age",
    "plate_number",
    "start_date",
    "premium",
    "feed_file",
    "landed_at",
    "emitted_at",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def policy_records(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "policy_records")
