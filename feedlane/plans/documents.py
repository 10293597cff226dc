"""Shop-document jobs: index upserts, rejects and typed attribute records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.functions.records import shop_attributes, shop_attributes_from_map
from feedlane.operators.cells import pivot_rows
from feedlane.operators.documents import copy_rows, split_updates, upsert, versions
from feedlane.session import work_dir
from feedlane.sources.tables import read_table

SHOP_FIELDS = ("shop_name", "shop_address", "shop_time", "phone", "category_no", "extra_json")
INDEX_COLUMNS = ["shop_id", *SHOP_FIELDS, "last_seq", "updated_at"]
# Where the wide-column shop table keeps the fields of a shop document.
SHOP_CELLS = {
    "shop_name": ("info", "name"),
    "shop_address": ("info", "address"),
    "shop_time": ("info", "open_time"),
    "phone": ("info", "phone"),
    "category_no": ("info", "category"),
}

# Updates without a usable shop id.
UPSERT_REJECTS_SQL = """
SELECT DISTINCT seq, shop_id FROM shop_docs
WHERE shop_id IS NULL OR regexp_full_match(shop_id, '[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]*')
"""

# Merged index: per field, the latest supplied value.
DOCUMENT_UPSERT_SQL = """
WITH u AS (
  SELECT DISTINCT * FROM shop_docs
  WHERE shop_id IS NOT NULL AND NOT regexp_full_match(shop_id, '[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]*')
)
SELECT shop_id,
  arg_max(shop_name, seq) FILTER (WHERE shop_name IS NOT NULL) AS shop_name,
  arg_max(shop_address, seq) FILTER (WHERE shop_address IS NOT NULL) AS shop_address,
  arg_max(shop_time, seq) FILTER (WHERE shop_time IS NOT NULL) AS shop_time,
  arg_max(phone, seq) FILTER (WHERE phone IS NOT NULL) AS phone,
  arg_max(category_no, seq) FILTER (WHERE category_no IS NOT NULL) AS category_no,
  arg_max(extra_json, seq) FILTER (WHERE extra_json IS NOT NULL) AS extra_json,
  MAX(seq) AS last_seq,
  arg_max(updated_at, seq) AS updated_at
FROM u GROUP BY shop_id
"""


# Documents after each update, and the updates that changed them.
DOCUMENT_HISTORY_SQL = r"""
WITH u AS (
  SELECT DISTINCT shop_id, seq, shop_name, shop_address, shop_time, phone, category_no, extra_json FROM shop_docs
  WHERE shop_id IS NOT NULL AND NOT regexp_full_match(shop_id, '[\t\n\x0B\f\r\x{85}\p{Z}]*')
), s AS (
  SELECT shop_id, seq, LAST_VALUE(shop_name IGNORE NULLS) OVER w AS shop_name, LAST_VALUE(shop_address IGNORE NULLS) OVER w AS shop_address,
         LAST_VALUE(shop_time IGNORE NULLS) OVER w AS shop_time, LAST_VALUE(phone IGNORE NULLS) OVER w AS phone,
         LAST_VALUE(category_no IGNORE NULLS) OVER w AS category_no, LAST_VALUE(extra_json IGNORE NULLS) OVER w AS extra_json
  FROM u WINDOW w AS (PARTITION BY shop_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), c AS (
  SELECT *, (shop_name, shop_address, shop_time, phone, category_no, extra_json) AS doc FROM s
), v AS (
  SELECT *, ROW_NUMBER() OVER w = 1 OR doc IS DISTINCT FROM LAG(doc) OVER w AS changed FROM c WINDOW w AS (PARTITION BY shop_id ORDER BY seq)
)
SELECT shop_id, ROW_NUMBER() OVER w AS version, seq AS from_seq, LEAD(seq) OVER w AS until_seq,
       shop_name, shop_address, shop_time, phone, category_no, extra_json
FROM v WHERE changed WINDOW w AS (PARTITION BY shop_id ORDER BY seq)
"""

# The index after copying the wide-column table into it: a shop's current cells replace its fields.
CELLS_TO_INDEX_SQL = f"""
WITH doc AS ({DOCUMENT_UPSERT_SQL}), cell AS (
  SELECT row_key, qualifier, arg_max_null(value, (version, value IS NOT NULL, value)) AS value
  FROM wide_cells WHERE family = 'info' GROUP BY row_key, qualifier
), shop AS (
  SELECT k.row_key,
    MAX(value) FILTER (WHERE qualifier = 'name') AS shop_name, MAX(value) FILTER (WHERE qualifier = 'address') AS shop_address,
    MAX(value) FILTER (WHERE qualifier = 'open_time') AS shop_time, MAX(value) FILTER (WHERE qualifier = 'phone') AS phone,
    MAX(value) FILTER (WHERE qualifier = 'category') AS category_no
  FROM (SELECT DISTINCT row_key FROM wide_cells) k LEFT JOIN cell USING (row_key)
  WHERE NOT regexp_full_match(k.row_key, '[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]*')
  GROUP BY k.row_key
)
SELECT COALESCE(row_key, shop_id) AS shop_id, COALESCE(shop.shop_name, doc.shop_name) AS shop_name,
       CASE WHEN shop.shop_address IS NOT NULL THEN [shop.shop_address] ELSE doc.shop_address END AS shop_address,
       COALESCE(shop.shop_time, doc.shop_time) AS shop_time, COALESCE(shop.phone, doc.phone) AS phone,
       COALESCE(shop.category_no, doc.category_no) AS category_no, doc.extra_json
FROM doc FULL JOIN shop ON row_key = shop_id
"""


# Typed attributes: tags only as a list of strings, rank only as a JSON integer in 32 bits.
JSON_TO_STRUCT_SQL = """
WITH d AS (
  SELECT DISTINCT seq, extra_json,
         CASE WHEN try(json_valid(extra_json)) AND json_type(extra_json) = 'OBJECT' THEN extra_json END AS j
  FROM shop_docs
)
SELECT seq,
  CASE WHEN json_type(j, '$.tags') = 'ARRAY'
            AND list_bool_and(list_transform(json_extract(j, '$.tags[*]'), lambda x: json_type(x) IN ('VARCHAR', 'NULL')))
                IS NOT FALSE
       THEN list_transform(json_extract(j, '$.tags[*]'), lambda x: x ->> '$') END AS tags,
  CASE WHEN json_type(j, '$.rank') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.rank') AS INTEGER) END
    AS rank,
  CASE WHEN json_type(j, '$.open') = 'BOOLEAN' THEN CAST(json_extract_string(j, '$.open') AS BOOLEAN) END AS open
FROM d
"""

# Attributes through a text map: rank from sign-and-digits text, open from 'true'/'false'.
MAP_TO_STRUCT_SQL = """
WITH d AS (
  SELECT DISTINCT seq,
         CASE WHEN try(json_valid(extra_json)) AND json_type(extra_json) = 'OBJECT' THEN extra_json END AS j
  FROM shop_docs
)
SELECT seq,
  CASE WHEN regexp_full_match(json_extract_string(j, '$.rank'), '[+-]?[0-9]+')
       THEN TRY_CAST(json_extract_string(j, '$.rank') AS INTEGER) END AS rank,
  CASE json_extract_string(j, '$.open') WHEN 'true' THEN true WHEN 'false' THEN false END AS open
FROM d
"""


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_docs")


def _write_index(index: DataFrame, path: str) -> DataFrame:
    # Merging already groups by id; sorting each partition by id lets row-group statistics
    # answer lookups by id without another shuffle.
    index.select(*INDEX_COLUMNS).sortWithinPartitions("shop_id").write.mode("overwrite").parquet(path)
    return index.sparkSession.read.parquet(path)


def _quarantine(rejected: DataFrame, path: str) -> DataFrame:
    """Write rows without a usable id to their own table, each once, and read it back."""
    rejected.distinct().write.mode("overwrite").parquet(path)
    return rejected.sparkSession.read.parquet(path)


def upsert_shop_index(spark: SparkSession, index_path: str | None, updates: DataFrame, target_path: str, rejects_path: str) -> DataFrame:
    """Merge ``updates`` into the index at ``index_path`` (None: create it) and write it to ``target_path``.

    The merged index goes to a new folder, never the one being read, with each file
    sorted by id. Updates without a usable id go to ``rejects_path``. Returns the written index.
    """
    accepted, rejected = split_updates(updates, "shop_id")
    _quarantine(rejected.select("seq", "shop_id"), rejects_path)
    index = spark.read.parquet(index_path) if index_path else None
    return _write_index(upsert(index, accepted, "shop_id", "seq", SHOP_FIELDS, carry=("updated_at",)), target_path)


def document_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop documents merged into a new index; the index is created, written and read back."""
    return upsert_shop_index(spark, None, _docs(spark, data_dir), work_dir(spark, "shop-index"), work_dir(spark, "upsert-rejects"))


def copy_cells_to_index(index: DataFrame, cells: DataFrame, target_path: str, rejects_path: str) -> DataFrame:
    """Merge every row of the wide-column shop table into the index and write it to ``target_path``.

    Rows whose key is no usable id go to ``rejects_path``. Returns the written index.
    """
    accepted, rejected = split_updates(cells, "row_key")
    _quarantine(rejected.select("row_key"), rejects_path)
    shops = pivot_rows(accepted, SHOP_CELLS).withColumnRenamed("row_key", "shop_id")
    shops = shops.withColumn("shop_address", F.when(F.col("shop_address").isNotNull(), F.array("shop_address")))
    return _write_index(copy_rows(index, shops, "shop_id", list(SHOP_CELLS)), target_path)


def cells_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop index after the whole wide-column shop table was copied into it."""
    cells = read_table(spark, data_dir, "wide_cells")
    merged = copy_cells_to_index(document_upsert(spark, data_dir), cells, work_dir(spark, "shop-index"), work_dir(spark, "cell-rejects"))
    return merged.select("shop_id", *SHOP_FIELDS)


def document_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state that each shop's document has had; updates without a usable id go to a quarantine."""
    accepted, rejected = split_updates(_docs(spark, data_dir), "shop_id")
    _quarantine(rejected.select("seq", "shop_id"), work_dir(spark, "upsert-rejects"))
    return versions(accepted, "shop_id", "seq", SHOP_FIELDS)


def upsert_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates without a usable shop id, one per seq, quarantined to their own table."""
    _, rejected = split_updates(_docs(spark, data_dir), "shop_id")
    return _quarantine(rejected.select("seq", "shop_id"), work_dir(spark, "upsert-rejects"))


def json_to_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop attribute JSON parsed to ``tags, rank, open``, one row per seq."""
    docs = _docs(spark, data_dir).select("seq", "extra_json").distinct()
    return docs.select("seq", shop_attributes(F.col("extra_json")).alias("a")).select("seq", "a.*")


def map_to_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop attributes read through an untyped text map: ``rank, open``, one row per seq."""
    docs = _docs(spark, data_dir).select("seq", "extra_json").distinct()
    return docs.select("seq", shop_attributes_from_map(F.col("extra_json")).alias("a")).select("seq", "a.*")
