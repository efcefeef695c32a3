"""Batch writers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _qualified(table: str, database: str | None) -> str:
    return f"{database}.{table}" if database else table


def ensure_database(spark, database: str, location: str | None = None) -> None:
    """Create ``database`` if the catalog lacks it, optionally at ``location``.

    A session-scoped catalog forgets its databases when the session ends while
    their files stay behind, so jobs give a database they create a fresh
    location; its managed tables then never meet files of an earlier session.
    """
    if spark.catalog.databaseExists(database):
        return
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")


def _rename_table(spark, name: str, to: str) -> None:
    spark.sql(f"ALTER TABLE {name} RENAME TO {to}")
    if any(column.isPartition for column in spark.catalog.listColumns(to)):
        # Not every catalog moves the partitions' paths with the table.
        spark.sql(f"MSCK REPAIR TABLE {to} SYNC PARTITIONS")


def replace_table(df: DataFrame, table: str, database: str | None = None,
                  partition_by: list[str] | None = None, gathered: bool = False) -> DataFrame:
    """Put ``df`` in place of a managed Parquet table; returns the stored table.

    Rows are brought together by ``partition_by`` before they are written, unless they
    already lie so (``gathered``).

    The rows are written to a table of their own first.  Only when that is complete does it
    take the old one's name, so a failed write leaves the old table as it was.
    """
    spark = df.sparkSession
    if database:
        ensure_database(spark, database)
    name, run = _qualified(table, database), uuid.uuid4().hex[:12]
    new, old = (_qualified(f"{table}_{kind}_{run}", database) for kind in ("new", "old"))
    if partition_by and not gathered:  # few files for each value, and several tasks for a large one
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = df.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.saveAsTable(new)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {new}")
        raise
    replaces = spark.catalog.tableExists(name)
    if replaces:
        _rename_table(spark, name, old)
    _rename_table(spark, new, name)
    if replaces:
        spark.sql(f"DROP TABLE {old}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def append_table(df: DataFrame, table: str, database: str | None = None) -> DataFrame:
    """Append rows to a managed result table, creating it on first use."""
    spark = df.sparkSession
    if database:
        ensure_database(spark, database)
    name = _qualified(table, database)
    df.write.mode("append").format("parquet").saveAsTable(name)
    return spark.table(name)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000, num_partitions: int | None = None) -> None:
    """Append result rows over JDBC in batched inserts, at most ``num_partitions`` connections."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
    df.write.jdbc(url, table, mode="append", properties=props)


def publish_lines(lines: DataFrame, path: str | None = None, kafka_options: dict[str, str] | None = None) -> None:
    """Write a one-column ``line`` frame as a text folder, or as keyless records to a Kafka topic."""
    if kafka_options:
        lines.selectExpr("CAST(line AS STRING) AS value").write.format("kafka").options(**kafka_options).save()
    else:
        lines.select("line").write.mode("overwrite").text(path)


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows."""
    df.show(n, truncate=False)
