"""Publishing warehouse tables to a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from staylake.schemas import TABLES_BY_NAME


class PublishError(RuntimeError):
    """Writing one table failed; tables published before it keep their new rows."""


def column_types(table: str) -> str:
    """``createTableColumnTypes`` for a table: its declared SQL types (decimal scale kept)."""
    spec = TABLES_BY_NAME[table]
    mapping = {"string": "VARCHAR(32000)"}
    parts = []
    for c in spec.columns:
        t = c.type.lower()
        if t == "string":
            t = f"VARCHAR({c.max_length})" if c.max_length else mapping["string"]
        parts.append(f"{c.name} {t.upper()}")
    return ", ".join(parts)


def publish_jdbc(spark: SparkSession, tables: Mapping[str, DataFrame], url: str,
                 properties: Mapping[str, str] | None = None, batch_size: int = 10_000,
                 num_partitions: int = 8) -> DataFrame:
    """Replace each target table's rows in dependency order, then count rows back.

    ``tables`` must be ordered dimensions first.  Each table is written by up to
    ``num_partitions`` parallel connections in batches; existing tables are
    truncated rather than dropped, so their definitions stay.
    """
    props = dict(properties or {})
    published = []
    for name, df in tables.items():
        options = {**props, "batchsize": str(batch_size), "numPartitions": str(num_partitions),
                   "truncate": "true", "createTableColumnTypes": column_types(name)}
        spec = TABLES_BY_NAME[name]
        try:
            df.select(*spec.names).write.jdbc(url, name, mode="overwrite", properties=options)
        except Exception as exc:
            raise PublishError(f"publishing {name} failed: {exc}") from exc
        counted = spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {name}) counted", properties=props)
        published.append((name, int(counted.first()[0])))
    return spark.createDataFrame(published, "table_name string, rows_published bigint")
