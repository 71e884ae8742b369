"""Readers for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from customer_value.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read a raw table with its declared schema; optionally keep some columns.

    Selecting columns here lets the Parquet scan read only those columns.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df
