"""Readers for the raw scrape tables, stored as one Parquet dataset per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staylake.schemas import RAW_SCHEMAS, raw_schema


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read ``{source_dir}/{table}.parquet`` with its declared schema.

    Parquet binds columns by name, so the declared schema selects and types the
    columns; Catalyst prunes the ones a query does not use from the scan.
    """
    return spark.read.schema(raw_schema(table)).parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of one scrape."""

    listings: DataFrame
    calendar: DataFrame
    reviews: DataFrame
    calendar_updates: DataFrame | None = None
    neighbourhoods: DataFrame | None = None

    @staticmethod
    def read(spark: SparkSession, source_dir: str) -> StoredTables:
        return StoredTables(spark, source_dir)


class StoredTables:
    """The raw tables of a folder, each opened when it is first used."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self._spark, self._source_dir = spark, source_dir

    def __getattr__(self, table: str) -> DataFrame:
        if table not in RAW_SCHEMAS:
            raise AttributeError(table)
        opened = read_raw(self._spark, self._source_dir, table)
        setattr(self, table, opened)
        return opened
