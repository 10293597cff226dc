"""Relational tables through JDBC: parallel range reads, batched appends, copies and file loads.

Reads split the table into ``num_partitions`` ranges of a numeric, date or timestamp
column. The range bounds come from one ``MIN``/``MAX`` query that the database answers;
the bounds only set the stride, and the first and last ranges are open-ended, so every
row is read exactly once whatever the bounds. Filters and column choices made on the
returned DataFrame are pushed into each range's ``SELECT``.

Writes only append, in batches of ``batch_size`` rows, one transaction per partition;
``max_writers`` caps concurrent connections by coalescing, which also narrows the stage
that feeds the write. Appending twice stores the rows twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

DEFAULT_PARTITIONS = 6
BATCH_SIZE = 10_000


def _options(url: str, properties: Mapping[str, str] | None) -> dict[str, str]:
    return {"url": url, **(properties or {})}


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties=None):
    """``(lowest, highest)`` value of ``column`` in ``table``, computed by the database."""
    query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
    row = spark.read.format("jdbc").options(**_options(url, properties)).option("query", query).load().first()
    if row is None:
        return None, None
    return row[0], row[1]


def read_table_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int = DEFAULT_PARTITIONS,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``partition_column``."""
    lo, hi = column_bounds(spark, url, table, partition_column, properties)
    reader = spark.read.format("jdbc").options(**_options(url, properties)).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetch_size))
    if lo is None or hi is None or lo == hi:
        return reader.load()
    return (
        reader.option("partitionColumn", partition_column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi))
        .option("numPartitions", str(num_partitions))
        .load()
    )


def append_rows(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = BATCH_SIZE,
    max_writers: int | None = None,
    properties: Mapping[str, str] | None = None,
    column_types: str | None = None,
) -> None:
    """Append ``df`` to ``table`` (created when absent) in batches of ``batch_size`` rows."""
    out = df.coalesce(max_writers) if max_writers else df
    writer = out.write.mode("append").format("jdbc").options(**_options(url, properties))
    writer = writer.option("dbtable", table).option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()


def copy_table(
    spark: SparkSession,
    source_url: str,
    target_url: str,
    table: str,
    partition_column: str,
    num_partitions: int = DEFAULT_PARTITIONS,
    source_properties: Mapping[str, str] | None = None,
    target_properties: Mapping[str, str] | None = None,
    max_writers: int | None = None,
) -> None:
    """Copy ``table`` from one database to another: parallel range read, batched append."""
    rows = read_table_in_ranges(spark, source_url, table, partition_column, num_partitions, source_properties)
    append_rows(rows, target_url, table, max_writers=max_writers, properties=target_properties)


def read_delimited(spark: SparkSession, path: str, schema: str, delimiter: str = ",") -> DataFrame:
    """Delimited text files with a header line, read with a fixed schema.

    Quoted fields may hold delimiters, quotes (doubled) and line breaks; an unquoted
    empty field is null and a quoted empty field is the empty string; white space is kept.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("sep", delimiter)
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        # No text equals NUL, so only an unquoted empty field reads as null.
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def load_files(
    spark: SparkSession, path: str, schema: str, url: str, table: str, properties: Mapping[str, str] | None = None
) -> None:
    """Load delimited files into a relational table (fixed schema, batched appends)."""
    append_rows(read_delimited(spark, path, schema), url, table, properties=properties)


def write_delimited(df: DataFrame, path: str, delimiter: str = ",") -> None:
    """Write ``df`` as delimited files that :func:`read_delimited` reads back unchanged.

    Header line; quotes around fields holding delimiters, quotes or line breaks; null as
    an empty field and the empty string as ``""``; leading and trailing white space kept.
    """
    (
        df.write.option("header", "true")
        .option("sep", delimiter)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .mode("overwrite")
        .csv(path)
    )
