"""Reading and writing lake tables (Parquet folders).

Writers never overwrite a folder a plan is reading: each state of a table goes
to a new folder chosen by the caller.  Snapshot folders are named after the
run time, and a re-run with the same time replaces its own snapshot only.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.timefn import label_of, ts_lit
from . import schemas


def scan_table(spark: SparkSession, path_or_name: str, fmt: str = "parquet",
               schema=None) -> DataFrame:
    """A lake table by path, or a catalog table by its dotted name."""
    if "/" not in path_or_name and "." in path_or_name:
        return spark.table(path_or_name)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path_or_name)


def read_source(spark: SparkSession, data_dir: str, table: str,
                declared: bool = True) -> DataFrame:
    """One replicated or control table ``<data_dir>/<table>.parquet``."""
    path = os.path.join(data_dir, f"{table}.parquet")
    schema = schemas.ALL.get(table) if declared else None
    return scan_table(spark, path, schema=schema)


def read_state(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of run state, or an empty one where nothing has been written yet.

    Any other failure to read is raised: taking it for "no state" would lose rows.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def landing_folder(database: str, schema: str | None, table: str) -> str:
    """``<db>_<schema>_<table>`` in lower case; a missing schema drops its part."""
    parts = [p for p in (database, schema, table) if p]
    return "_".join(parts).lower()


def scan_landing(spark: SparkSession, root: str, schema=None,
                 merge_schema: bool = True, recursive: bool = False) -> DataFrame:
    """Every file landed under ``root`` as one table.

    Batches written with fewer columns are widened with NULLs: a declared
    schema fills them directly, otherwise Parquet schema merging does.
    ``key=value`` folders become partition columns unless ``recursive`` asks
    for a plain recursive listing of arbitrarily nested folders.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("mergeSchema", str(merge_schema).lower())
    return reader.parquet(root)


def scan_json_log(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A folder of JSON commit files, one JSON document per line, as rows."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


SNAPSHOTS = "number int, path string"


def land_snapshot(df: DataFrame, root: str, run_ts: dt.datetime) -> str:
    """Write ``df`` as the Snappy Parquet snapshot ``root/<yyyyMMddHHmmss>``.

    A run time has one snapshot: a second run with the same time replaces it.  Its rows go to a
    new folder, and once they are complete a note beside them names that folder as the current
    one, so readers never see half a snapshot and nothing is deleted.  Returns the snapshot's
    folder, for :func:`read_snapshot`.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{label_of(run_ts)}"
    rows = f"{path}/rows/{uuid.uuid4().hex}"
    df.write.option("compression", "snappy").parquet(rows)
    earlier = read_state(spark, f"{path}/current/*", SNAPSHOTS).agg(F.max("number")).first()[0]
    spark.createDataFrame([((earlier or 0) + 1, rows)], SNAPSHOTS).coalesce(1).write.parquet(
        f"{path}/current/{uuid.uuid4().hex}")
    return path


def read_snapshot(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The current rows of a snapshot that :func:`land_snapshot` wrote."""
    latest = spark.read.schema(SNAPSHOTS).parquet(f"{path}/current/*").agg(
        F.max_by("path", "number")).first()[0]
    return scan_table(spark, latest, schema=schema)


def append_batch(df: DataFrame, root: str, batch_ts: dt.datetime,
                 column: str = "batch_ts") -> DataFrame:
    """Stamp a batch with its time and append it to ``root``."""
    stamped = df.withColumn(column, ts_lit(batch_ts))
    stamped.write.mode("append").parquet(root)
    return stamped


def balanced_for_layout(df: DataFrame, cols) -> DataFrame:
    """Spread rows over tasks for a partitioned write without skew.

    Rows of a folder go to one task, so it gets few files; adaptive execution then splits
    tasks that are too large, such as one for a day with a large share of the rows, and
    joins small ones, so their number follows the size of the data.
    """
    return df.hint("rebalance", *cols)


def write_by_day(df: DataFrame, root: str, ts_col: str) -> None:
    """Append under ``year=/month=/day=`` folders of ``ts_col``."""
    dated = df.withColumns({"year": F.year(ts_col), "month": F.month(ts_col),
                            "day": F.dayofmonth(ts_col)})
    (balanced_for_layout(dated, ["year", "month", "day"])
     .write.mode("append").partitionBy("year", "month", "day").parquet(root))


def read_day(spark: SparkSession, root: str, day: dt.date,
             schema=None) -> DataFrame:
    """One day of a year/month/day layout, reading only that day's folders."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root).where(
        (F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day))


def write_by_batch(df: DataFrame, root: str, batch_col: str) -> None:
    """Append one partition folder per distinct batch time."""
    balanced_for_layout(df, [batch_col]).write.mode("append").partitionBy(batch_col).parquet(root)


def write_compacted(df: DataFrame, path: str, files: int = 1) -> None:
    """Write a batch as ``files`` files instead of one per task.

    The rows are shuffled into the files, so that reading and filtering stay parallel.
    """
    df.repartition(files).write.parquet(path)


def file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Path and size in bytes of every Parquet file under ``path``, from the file listing.

    The contents are not read.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").load(path).select("path", "length"))


def write_table(df: DataFrame, path: str, columns: list[str] | None = None) -> DataFrame:
    """Write a table state to a new folder and return it read back.

    The folder must not exist: a state is never written over another one.
    """
    out = df.select(*columns) if columns else df
    out.write.parquet(path)
    return out.sparkSession.read.parquet(path)
