"""Jobs over the wide-column shop table (cell dump) and shop-document updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.operators import cells as ops
from feedlane.operators.documents import missing_id
from feedlane.session import work_dir
from feedlane.sources.tables import read_table

# Shop-document field -> (family, qualifier) of its cell.
SHOP_DOC_CELLS = {
    "shop_name": ("info", "name"),
    "shop_time": ("info", "open_time"),
    "phone": ("info", "phone"),
    "category_no": ("info", "category"),
}
# Flat shop-row column -> (family, qualifier).
SHOP_ROW_COLUMNS = {
    "name": ("info", "name"),
    "address": ("info", "address"),
    "open_time": ("info", "open_time"),
    "phone": ("info", "phone"),
    "category": ("info", "category"),
    "clicks": ("stat", "clicks"),
    "rating": ("stat", "rating"),
}
RANGE_START, RANGE_STOP = "10", "20"
GET_KEY = "1"

# Current value per cell: greatest version, then non-null, then greatest value.
CELL_SCAN_SQL = """
SELECT row_key, family, qualifier,
       arg_max_null(value, (version, value IS NOT NULL, value)) AS value, MAX(version) AS version
FROM wide_cells GROUP BY row_key, family, qualifier
"""

# Rows with '10' <= row_key < '20' in byte order.
CELL_RANGE_SCAN_SQL = f"""
SELECT * FROM ({CELL_SCAN_SQL}) WHERE row_key >= '10' AND row_key < '20'
"""

# All current cells of row '1'.
CELL_GET_SQL = f"""
SELECT * FROM ({CELL_SCAN_SQL}) WHERE row_key = '1'
"""

# Current info:name per row key.
CELL_LATEST_SQL = f"""
WITH k AS (SELECT DISTINCT row_key FROM wide_cells),
c AS (SELECT row_key, value FROM ({CELL_SCAN_SQL}) WHERE family = 'info' AND qualifier = 'name')
SELECT k.row_key, c.value FROM k LEFT JOIN c USING (row_key)
"""

# Flat shop rows.
CELL_ROWS_PIVOT_SQL = f"""
WITH c AS ({CELL_SCAN_SQL})
SELECT row_key,
  MAX(CASE WHEN family = 'info' AND qualifier = 'name' THEN value END) AS name,
  MAX(CASE WHEN family = 'info' AND qualifier = 'address' THEN value END) AS address,
  MAX(CASE WHEN family = 'info' AND qualifier = 'open_time' THEN value END) AS open_time,
  MAX(CASE WHEN family = 'info' AND qualifier = 'phone' THEN value END) AS phone,
  MAX(CASE WHEN family = 'info' AND qualifier = 'category' THEN value END) AS category,
  MAX(CASE WHEN family = 'stat' AND qualifier = 'clicks' THEN value END) AS clicks,
  MAX(CASE WHEN family = 'stat' AND qualifier = 'rating' THEN value END) AS rating
FROM c GROUP BY row_key
"""

# Cells of shop-document rows with a usable id.
ROWS_TO_CELLS_SQL = """
WITH d AS (
  SELECT DISTINCT seq, shop_id, shop_name, shop_time, phone, category_no FROM shop_docs
  WHERE shop_id IS NOT NULL
    AND NOT regexp_full_match(shop_id, '[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]*')
)
SELECT * FROM (
  SELECT shop_id AS row_key, 'info' AS family, 'name' AS qualifier, shop_name AS value, seq AS version FROM d
  UNION ALL SELECT shop_id, 'info', 'open_time', shop_time, seq FROM d
  UNION ALL SELECT shop_id, 'info', 'phone', phone, seq FROM d
  UNION ALL SELECT shop_id, 'info', 'category', category_no, seq FROM d
) WHERE value IS NOT NULL
"""

# Store after bulk puts.
CELL_BULK_PUT_SQL = f"""
WITH puts AS ({ROWS_TO_CELLS_SQL}),
t AS (
  SELECT row_key, family, qualifier, value, version, 0 AS put FROM wide_cells
  UNION ALL SELECT row_key, family, qualifier, value, version, 1 FROM puts
)
SELECT row_key, family, qualifier, arg_max_null(value, (put, value IS NOT NULL, value)) AS value, version
FROM t GROUP BY row_key, family, qualifier, version
"""


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wide_cells")


def cell_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell with its current value and version."""
    return ops.current_cells(_cells(spark, data_dir)).select(*ops.CELL_COLUMNS)


def cell_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells of rows with '10' <= row_key < '20' (binary order)."""
    return ops.scan_range(_cells(spark, data_dir), RANGE_START, RANGE_STOP).select(*ops.CELL_COLUMNS)


def cell_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells of row '1'."""
    return ops.get_row(_cells(spark, data_dir), GET_KEY).select(*ops.CELL_COLUMNS)


def cell_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row key, the current value of info:name (null when absent)."""
    return ops.latest_value(_cells(spark, data_dir), "info", "name")


def cell_rows_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop rows as a flat table, one column per known field."""
    return ops.pivot_rows(_cells(spark, data_dir), SHOP_ROW_COLUMNS)


def shop_doc_cells(docs: DataFrame) -> DataFrame:
    """Cells of shop-document rows with a usable id, each seq once (repeated seqs are exact copies)."""
    usable = docs.where(~missing_id(F.col("shop_id"))).distinct()
    return ops.rows_to_cells(usable, "shop_id", "seq", SHOP_DOC_CELLS)


def rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop documents turned into cell records, one per supplied field."""
    return shop_doc_cells(read_table(spark, data_dir, "shop_docs"))


def cell_bulk_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell table after bulk-putting the shop-document cells; written sorted by key and read back."""
    stored = ops.apply_puts(_cells(spark, data_dir), shop_doc_cells(read_table(spark, data_dir, "shop_docs")))
    path = work_dir(spark, "cells")
    ops.write_cells(stored, path)
    return spark.read.parquet(path).select(*ops.CELL_COLUMNS)
