"""Merchant and coupon feed jobs: mappings to the unified layouts, and their building blocks.

Each mapping job reads its source table, applies the feed's declared spec and writes the
target table; the written table is read back and returned. In production the source is
usually read through :func:`feedlane.sources.jdbc.read_table_in_ranges` instead of Parquet,
and the target written with :func:`feedlane.sources.jdbc.append_rows`; the mapping itself
does not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.functions.records import tracking_params
from feedlane.operators import feeds as ops
from feedlane.operators.mapping import add_defaults, apply_mapping, rename_columns
from feedlane.session import work_dir
from feedlane.sources.documents import read_documents
from feedlane.sources.tables import read_table, schema_of, table_path

# The swap used to show that renames apply at once.
SWAP_SPEC = {"BUSS_DIST_CD": "BUSS_DIST_NM", "BUSS_DIST_NM": "BUSS_DIST_CD"}
AREA_DEFAULTS = {"area_intro": ""}

ARRAY_EXPLODE_SQL = """
SELECT _id, CAST(u.pos AS INTEGER) AS pos, u.bank_code
FROM crawl_coupons, LATERAL (SELECT UNNEST(generate_series(1, len(bankCode))) AS pos,
                                    UNNEST(bankCode) AS bank_code) u
"""

ARRAY_FIRST_SQL = """
SELECT _id, limitDetails[1] AS coupon_desc, pictureList[1] AS coupon_img_desc FROM crawl_coupons
"""

STRING_SUFFIX_SQL = """
SELECT BILL_ID AS src_coupon_no, BILL_ID || '_LOGO_LIST_APP.JPG' AS coupon_img FROM bill_feed
"""

STATUS_RECODE_SQL = """
SELECT BILL_ID AS src_coupon_no, CAST(CASE WHEN BILL_ST = '2' THEN 1 ELSE 0 END AS INTEGER) AS coupon_st FROM bill_feed
"""

COUPON_CRAWL_MAP_SQL = """
SELECT _id AS src_coupon_no, title AS coupon_nm, thumbnailImg AS coupon_img, validDateDesc AS coupon_use_tm,
       description AS coupon_rule, UNNEST(bankCode) AS coupon_launch_bank_no,
       limitDetails[1] AS coupon_desc, pictureList[1] AS coupon_img_desc,
       0 AS src_coupon_tp, 1 AS coupon_type, 1 AS coupon_st, '00' AS coupon_tp, '000000000' AS coupon_card_require
FROM crawl_coupons
"""

COUPON_BILL_MAP_SQL = """
SELECT BILL_ID AS src_coupon_no, BILL_NM AS coupon_nm, BILL_SHORT_DESC AS coupon_desc,
       VALID_BEGIN_DT AS coupon_valid_dt_st, VALID_END_DT AS coupon_valid_dt_end,
       BILL_RESTRICT_DESC AS coupon_order_remind, PREFERENTIAL_COND AS coupon_rule_remind, BILL_DESC AS coupon_rule,
       BILL_ID || '_LOGO_LIST_APP.JPG' AS coupon_img, CAST(CASE WHEN BILL_ST = '2' THEN 1 ELSE 0 END AS INTEGER) AS coupon_st,
       1 AS src_coupon_tp, 1 AS coupon_type, '00' AS coupon_tp, '111234455' AS coupon_card_require,
       '111234455' AS coupon_launch_bank_no
FROM bill_feed
"""

COUPON_UNIFY_SQL = f"""
SELECT src_coupon_no, coupon_nm, coupon_img, coupon_use_tm, coupon_rule, coupon_launch_bank_no, coupon_desc,
       coupon_img_desc, coupon_valid_dt_st, coupon_valid_dt_end, coupon_order_remind, coupon_rule_remind,
       src_coupon_tp, coupon_type, coupon_st, coupon_tp, coupon_card_require
FROM (({COUPON_CRAWL_MAP_SQL}) UNION ALL BY NAME ({COUPON_BILL_MAP_SQL}))
"""

MAP_RENAME_SQL = """
SELECT BUSS_DIST_CD AS BUSS_DIST_NM, BUSS_DIST_NM AS BUSS_DIST_CD FROM biz_districts
"""

MAP_DEFAULTS_SQL = """
SELECT *, '' AS area_intro FROM biz_districts
"""

BUSINESS_AREA_MAP_SQL = """
SELECT BUSS_DIST_CD AS area_no, BUSS_DIST_NM AS area_nm, PROV_DIVISION_CD AS prov_cd, CITY_DIVISION_CD AS city_cd,
       DIST_DIVISION_CD AS county_cd, '' AS area_intro
FROM biz_districts
"""

BRAND_MAP_SQL = """
SELECT BRAND_ID AS brand_no, BRAND_NM AS brand_nm, BRAND_DESC AS brand_desc, '' AS brand_intro FROM brand_feed
"""

INDUSTRY_PARENT_MAP_SQL = """
SELECT MCHNT_PARA_ID AS industry_no, MCHNT_PARA_CN_NM AS industry_nm,
       '' AS industry_intro, '' AS industry_desc, '' AS industry_img
FROM merchant_params WHERE MCHNT_PARA_PARENT_ID IS NULL
"""

INDUSTRY_SUB_MAP_SQL = """
SELECT MCHNT_PARA_ID AS industry_sub_no, MCHNT_PARA_PARENT_ID AS industry_no, MCHNT_PARA_CN_NM AS industry_sub_nm,
       '' AS industry_sub_intro, '' AS industry_sub_desc, '' AS industry_sub_img
FROM merchant_params WHERE MCHNT_PARA_PARENT_ID IS NOT NULL
"""

# Tracking parameters: '+' is a space, a bad or cut escape gives null, then typed JSON fields.
URL_JSON_TO_STRUCT_SQL = r"""
WITH d AS (
  SELECT _id,
    CASE WHEN trackParam IS NULL OR regexp_matches(trackParam, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
         THEN NULL ELSE try(url_decode(replace(trackParam, '+', ' '))) END AS text
  FROM crawl_coupons
), j AS (
  SELECT _id, CASE WHEN try(json_valid(text)) AND json_type(text) = 'OBJECT' THEN text END AS j FROM d
)
SELECT _id,
  CASE WHEN json_type(j, '$.ch') = 'VARCHAR' THEN json_extract_string(j, '$.ch') END AS ch,
  CASE WHEN json_type(j, '$.pos') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.pos') AS INTEGER) END
    AS pos,
  CASE WHEN json_type(j, '$.tags') = 'ARRAY'
            AND list_bool_and(list_transform(json_extract(j, '$.tags[*]'), lambda x: json_type(x) IN ('VARCHAR', 'NULL')))
                IS NOT FALSE
       THEN list_transform(json_extract(j, '$.tags[*]'), lambda x: x ->> '$') END AS tags
FROM j
"""

DOCUMENT_SCAN_SQL = """
SELECT * FROM crawl_coupons
"""


COUPON_CATALOG_SQL = f"""
WITH parent AS ({INDUSTRY_PARENT_MAP_SQL}), sub AS ({INDUSTRY_SUB_MAP_SQL})
SELECT c.src_coupon_no, c.coupon_nm, c.coupon_st, c.coupon_valid_dt_st, c.coupon_valid_dt_end,
       b.BRAND_ID AS brand_no, brand.brand_nm, b.BUSS_DIST_CD AS area_no, area.area_nm, area.prov_cd, area.city_cd, area.county_cd,
       COALESCE(sub.industry_no, own.industry_no) AS industry_no, COALESCE(above.industry_nm, own.industry_nm) AS industry_nm,
       sub.industry_sub_no, sub.industry_sub_nm
FROM bill_feed b JOIN ({COUPON_BILL_MAP_SQL}) c ON c.src_coupon_no = b.BILL_ID
LEFT JOIN ({BRAND_MAP_SQL}) brand ON brand.brand_no = b.BRAND_ID
LEFT JOIN ({BUSINESS_AREA_MAP_SQL}) area ON area.area_no = b.BUSS_DIST_CD
LEFT JOIN sub ON sub.industry_sub_no = b.MCHNT_PARA_ID
LEFT JOIN parent above ON above.industry_no = sub.industry_no
LEFT JOIN parent own ON own.industry_no = b.MCHNT_PARA_ID
"""

FEED_ORPHANS_SQL = """
SELECT 'bill_feed' AS feed, BILL_ID AS row_id, 'BRAND_ID' AS field, BRAND_ID AS code
FROM bill_feed WHERE BRAND_ID IS NOT NULL AND NOT EXISTS (FROM brand_feed k WHERE k.BRAND_ID = bill_feed.BRAND_ID)
UNION ALL SELECT 'bill_feed', BILL_ID, 'BUSS_DIST_CD', BUSS_DIST_CD
FROM bill_feed WHERE BUSS_DIST_CD IS NOT NULL AND NOT EXISTS (FROM biz_districts k WHERE k.BUSS_DIST_CD = bill_feed.BUSS_DIST_CD)
UNION ALL SELECT 'bill_feed', BILL_ID, 'MCHNT_PARA_ID', MCHNT_PARA_ID
FROM bill_feed WHERE MCHNT_PARA_ID IS NOT NULL AND NOT EXISTS (FROM merchant_params k WHERE k.MCHNT_PARA_ID = bill_feed.MCHNT_PARA_ID)
UNION ALL SELECT 'merchant_params', MCHNT_PARA_ID, 'MCHNT_PARA_PARENT_ID', MCHNT_PARA_PARENT_ID
FROM merchant_params p WHERE MCHNT_PARA_PARENT_ID IS NOT NULL
  AND NOT EXISTS (FROM merchant_params k WHERE k.MCHNT_PARA_ID = p.MCHNT_PARA_PARENT_ID AND k.MCHNT_PARA_PARENT_ID IS NULL)
"""

# Days on which an area's number of live coupons changes, and the number from then on.
COUPON_TIMELINE_SQL = """
WITH live AS (
  SELECT BUSS_DIST_CD AS area_no, VALID_BEGIN_DT - DATE '1970-01-01' AS a, VALID_END_DT - DATE '1970-01-01' + 1 AS b
  FROM bill_feed WHERE BILL_ST = '2' AND VALID_BEGIN_DT <= VALID_END_DT
), change AS (
  SELECT area_no, day, SUM(n) AS n FROM (SELECT area_no, a AS day, 1 AS n FROM live UNION ALL SELECT area_no, b, -1 FROM live)
  GROUP BY ALL HAVING SUM(n) <> 0
), span AS (
  SELECT area_no, day, LEAD(day) OVER w AS until, SUM(n) OVER w AS coupons FROM change WINDOW w AS (PARTITION BY area_no ORDER BY day)
)
SELECT area_no, DATE '1970-01-01' + CAST(day AS INTEGER) AS from_day, DATE '1970-01-01' + CAST(until - 1 AS INTEGER) AS to_day,
       CAST(coupons AS BIGINT) AS coupons
FROM span WHERE coupons > 0
"""


def _write_table(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = work_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, table_path(data_dir, "crawl_coupons"), schema_of("crawl_coupons"), "parquet")


def document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawled coupon export read under its declared schema."""
    return _crawl(spark, data_dir)


def url_json_to_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking parameters of crawled coupons: URL-decoded JSON as ``ch, pos, tags``."""
    crawl = _crawl(spark, data_dir)
    return crawl.select("_id", tracking_params(F.col("trackParam")).alias("t")).select("_id", "t.*")


def array_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per bank code of each crawled coupon, with its 1-based position."""
    return ops.explode_list(_crawl(spark, data_dir), "_id", "bankCode", "bank_code")


def array_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First limit detail and first picture of each crawled coupon."""
    return _crawl(spark, data_dir).select(
        "_id",
        ops.first_element(F.col("limitDetails")).alias("coupon_desc"),
        ops.first_element(F.col("pictureList")).alias("coupon_img_desc"),
    )


def string_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image name of each bill coupon."""
    bills = read_table(spark, data_dir, "bill_feed")
    return bills.select(F.col("BILL_ID").alias("src_coupon_no"), ops.coupon_image(F.col("BILL_ID")).alias("coupon_img"))


def status_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill status recoded to coupon validity 1/0."""
    bills = read_table(spark, data_dir, "bill_feed")
    return bills.select(F.col("BILL_ID").alias("src_coupon_no"), ops.coupon_status(F.col("BILL_ST")).alias("coupon_st"))


def coupon_crawl_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawled coupons mapped to the coupon table, one row per bank; written and read back."""
    return _write_table(spark, ops.map_crawled_coupons(_crawl(spark, data_dir)), "coupon-crawl")


def coupon_bill_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill-system coupons mapped to the coupon table; written and read back."""
    return _write_table(spark, ops.map_bill_coupons(read_table(spark, data_dir, "bill_feed")), "coupon-bill")


def coupon_unify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both coupon feeds in one coupon table; written and read back."""
    unified = ops.unify_coupons(
        ops.map_crawled_coupons(_crawl(spark, data_dir)),
        ops.map_bill_coupons(read_table(spark, data_dir, "bill_feed")),
    )
    return _write_table(spark, unified, "coupons")


def map_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business districts with code and name swapped by a simultaneous rename."""
    return rename_columns(read_table(spark, data_dir, "biz_districts"), SWAP_SPEC)


def map_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business districts with the declared constant column appended."""
    return add_defaults(read_table(spark, data_dir, "biz_districts"), AREA_DEFAULTS)


def business_area_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business districts in the area layout; written and read back."""
    return _write_table(spark, apply_mapping(read_table(spark, data_dir, "biz_districts"), ops.BUSINESS_AREA), "areas")


def brand_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands in the brand layout; written and read back."""
    return _write_table(spark, apply_mapping(read_table(spark, data_dir, "brand_feed"), ops.BRAND), "brands")


def industry_parent_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level merchant parameters in the industry layout; written and read back."""
    params = read_table(spark, data_dir, "merchant_params")
    return _write_table(spark, apply_mapping(params, ops.INDUSTRY_PARENT), "industries")


def industry_sub_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant sub-parameters in the sub-industry layout; written and read back."""
    params = read_table(spark, data_dir, "merchant_params")
    return _write_table(spark, apply_mapping(params, ops.INDUSTRY_SUB), "sub-industries")


def _merchant_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in ("bill_feed", "brand_feed", "biz_districts", "merchant_params")]


def coupon_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bill-system coupon with the names of its brand, area and industry; written and read back."""
    return _write_table(spark, ops.coupon_catalog(*_merchant_feeds(spark, data_dir)), "catalog")


def feed_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes in the merchant feeds that refer to nothing, to be looked at before loading them."""
    return ops.feed_orphans(*_merchant_feeds(spark, data_dir))


def coupon_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of days on which an area offers the same number of valid coupons."""
    return ops.live_spans(read_table(spark, data_dir, "bill_feed"))
