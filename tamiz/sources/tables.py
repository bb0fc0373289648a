"""Reading the stored tables a job starts from."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown available to every later step.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan(spark: SparkSession, name_or_path: str) -> DataFrame:
    """``SELECT *`` from a catalog table, or from a Parquet folder when given a path."""
    if "/" in name_or_path:
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


def load_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet folder ``path``, or a table without rows while it does not exist yet. Any other
    fault is raised, so that a store that cannot be read is never taken for an empty one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
