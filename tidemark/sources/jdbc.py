"""Serving tables in a SQL database through Spark's JDBC source.

Reads are partitioned on a numeric column so executors read ranges in
parallel; writes go from the executors in batches, never through the driver.
Staging tables are replaced with ``truncate`` so their definition survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 8, properties: dict | None = None,
              fetch_size: int = 10000) -> DataFrame:
    """A SQL table or query result; ranges of ``partition_column`` are read in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    if query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
        if partition_column is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", lower).option("upperBound", upper)
                      .option("numPartitions", partitions))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_serving(df: DataFrame, url: str, table: str, column_types: str | None = None,
                  mode: str = "append", batch_size: int = 10000, partitions: int = 8,
                  properties: dict | None = None) -> None:
    """Write rows into a serving table, creating it with ``column_types`` if absent."""
    writer = (df.repartition(partitions).write.format("jdbc").mode(mode).option("url", url)
              .option("dbtable", table).option("batchsize", batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def stage_batch(df: DataFrame, url: str, table: str, batch_size: int = 10000,
                partitions: int = 8, properties: dict | None = None) -> None:
    """Empty the staging table and load the batch into it."""
    writer = (df.repartition(partitions).write.format("jdbc").mode("overwrite")
              .option("truncate", "true").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def column_types_ddl(definitions: DataFrame, table: str) -> str:
    """``createTableColumnTypes`` text for one table from serving definitions."""
    rows = definitions.where(definitions.table_name == table).select(
        "column_name", "sql_type").collect()
    return ", ".join(f"{r['column_name']} {r['sql_type']}" for r in rows)
