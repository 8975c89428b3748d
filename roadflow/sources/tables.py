"""Reading the raw and processed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table of a tables folder, as Parquet."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_optional_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A processed table that may be missing: an empty typed frame then."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # missing path is a neutral default for routing inputs
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
