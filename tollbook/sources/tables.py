"""Readers for the stored tables of a deployment folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers return
lazy DataFrames so that Catalyst pushes column pruning and filters into the
scan; callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "counter_samples",
    "landed_payloads",
    "usage_facts",
    "staged_usage",
    "price_list",
    "plans",
    "source_registry",
    "watchdog_status",
    "rollup_cursors",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read one stored table."""
    return spark.read.parquet(table_path(folder, name))
