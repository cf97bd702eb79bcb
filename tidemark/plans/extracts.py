"""Loading text extracts whose values may not fit their declared types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.rejects import split_rejects
from ..sources.lake import write_table

NULL_TEXT = "\\N"
TRANSACTION_TYPES = {"recid": "bigint", "amountmst": "decimal(10,2)",
                     "approveddate": "timestamp_ntz"}


def read_extract(spark: SparkSession, path: str, columns) -> DataFrame:
    """CSV files with a header, every value as delivered; ``\\N`` stands for NULL."""
    return spark.read.option("header", "true").option("nullValue", NULL_TEXT).schema(
        ", ".join(f"{c} string" for c in columns)).csv(path)


def load_extract(spark: SparkSession, path: str, root: str,
                 types: Mapping[str, str] = TRANSACTION_TYPES, row_id: str = "recid"
                 ) -> tuple[DataFrame, DataFrame]:
    """Load the extract at ``path`` into the table ``root/table``; returns it and its rejects.

    The load finishes whatever the values are.  Rows with a rejected value are not loaded; the
    values are kept in ``root/rejects``.
    """
    good, rejects = split_rejects(read_extract(spark, path, types), types, row_id, root)
    table = write_table(good, f"{root}/table")
    named = rejects.withColumn(row_id, F.col(row_id).try_cast(types[row_id]))
    return table, write_table(named, f"{root}/rejects")
