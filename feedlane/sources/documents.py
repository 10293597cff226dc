"""Document-collection exports read under a declared schema.

A collection export (JSON lines, or Parquet written by an export tool) is read with the
schema the caller declares, never an inferred one: inference scans the data, and it
would turn an all-empty list into the wrong type or drop a field missing from the
sample. Field names keep their spelling and case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_documents(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "json") -> DataFrame:
    """Documents at ``path`` in format ``fmt`` (``json`` lines or ``parquet``) under ``schema``."""
    reader = spark.read.schema(schema)
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE").option("multiLine", "false")
    return reader.format(fmt).load(path)
