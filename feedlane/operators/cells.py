"""Wide-column cell tables: current values, key-range scans, row pivots and bulk puts.

A cell table is long: ``row_key, family, qualifier, value, version``, one row per stored
version. A cell is ``(row_key, family, qualifier)``, compared exactly. Its current value
is the value at its greatest version; when several rows share that version, the greatest
value in binary order wins, and a non-null value beats null.

Every "current value" here is a single ``max_by`` aggregate keyed on
``struct(version, value IS NOT NULL, value)``. It merges partially on the map side, so
even a row key with very many versions costs one partial row per task before the shuffle.
Range predicates on ``row_key`` are applied before aggregating, so they reach the Parquet
scan, and tables written by :func:`write_cells` are range-partitioned and sorted by key,
which lets row-group statistics skip everything outside a scanned key range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]


def _rank(version: Column, value: Column) -> Column:
    return F.struct(version.alias("v"), value.isNotNull().alias("filled"), value.alias("x"))


def current_cells(cells: DataFrame) -> DataFrame:
    """One row per cell with its greatest version and the value at that version."""
    return cells.groupBy(*CELL).agg(
        F.max_by("value", _rank(F.col("version"), F.col("value"))).alias("value"),
        F.max("version").alias("version"),
    )


def key_range(start: str, stop: str | None) -> Column:
    """Row keys in ``[start, stop)`` in binary order; ``stop`` None or equal to ``start`` keeps that one key."""
    key = F.col("row_key")
    if stop is None or stop == start:
        return key == F.lit(start)
    return (key >= F.lit(start)) & (key < F.lit(stop))


def scan_range(cells: DataFrame, start: str, stop: str | None) -> DataFrame:
    """Current cells of the rows with ``start <= row_key < stop``."""
    return current_cells(cells.where(key_range(start, stop)))


def get_row(cells: DataFrame, row_key: str) -> DataFrame:
    """All current cells of one row."""
    return scan_range(cells, row_key, None)


def _current_of(family: str, qualifier: str) -> Column:
    hit = (F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier))
    return F.max_by("value", F.when(hit, _rank(F.col("version"), F.col("value"))))


def latest_value(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Per row key, the current value of one column, or null when the row lacks it."""
    return cells.groupBy("row_key").agg(_current_of(family, qualifier).alias("value"))


def pivot_rows(cells: DataFrame, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """One row per row key with one column per ``name -> (family, qualifier)``.

    All columns come from one aggregation keyed on the row key (no per-cell shuffle
    first): each column is a ``max_by`` restricted to its own family and qualifier.
    """
    return cells.groupBy("row_key").agg(*[_current_of(f, q).alias(name) for name, (f, q) in columns.items()])


def rows_to_cells(
    rows: DataFrame,
    key: str,
    version: str,
    fields: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Cells from rows: one per non-null field, ``field -> (family, qualifier)``.

    Values are cast to text; the version is taken from the ``version`` column.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"), F.col(name).cast("string").alias("value"))
            for name, (fam, qual) in fields.items()
        ]
    )
    return (
        rows.select(F.col(key).alias("row_key"), F.col(version).cast("bigint").alias("version"), F.inline(pairs))
        .where(F.col("value").isNotNull())
        .select(*CELL_COLUMNS)
    )


def apply_puts(store: DataFrame, puts: DataFrame) -> DataFrame:
    """The store after bulk puts: one row per ``(row_key, family, qualifier, version)``.

    A put replaces the stored value at the same coordinates and version; coordinates
    without a put keep the greatest stored value (non-null beating null). Nothing is
    dropped.
    """
    tagged = store.select(*CELL_COLUMNS, F.lit(0).alias("_put")).unionByName(
        puts.select(*CELL_COLUMNS, F.lit(1).alias("_put"))
    )
    return tagged.groupBy(*CELL, "version").agg(
        F.max_by("value", F.struct("_put", F.col("value").isNotNull(), "value")).alias("value")
    ).select(*CELL_COLUMNS)


def write_cells(cells: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write a cell table range-partitioned and sorted by key, for key-range reads.

    Range partitioning samples the full key ``(row_key, family, qualifier, version)``,
    so a row with very many cells is split over several files rather than one.
    """
    order: Sequence[str] = [*CELL, "version"]
    parted = cells.repartitionByRange(partitions, *order) if partitions else cells.repartitionByRange(*order)
    parted.sortWithinPartitions(*order).write.mode("overwrite").parquet(path)
