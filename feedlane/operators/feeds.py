"""Merchant and coupon feeds mapped to the unified layouts.

The specs below are the declared mappings of each feed: which source column becomes
which target column, which target columns are derived, and which are constants. Target
names are lower case.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlane.operators.mapping import MappingSpec, apply_mapping

# Suffix of a bill coupon's image name.
COUPON_IMAGE_SUFFIX = "_LOGO_LIST_APP.JPG"
# Bill status text meaning "valid".
VALID_BILL_STATUS = "2"


def first_element(values: Column) -> Column:
    """First element of a list; null for a null or empty list (never fails)."""
    return F.get(values, 0)


def coupon_image(bill_id: Column) -> Column:
    """Image name of a bill coupon: its number followed by the fixed suffix."""
    return F.concat(bill_id, F.lit(COUPON_IMAGE_SUFFIX))


def coupon_status(bill_status: Column) -> Column:
    """1 when the bill status is exactly '2' (no trimming), else 0; null status gives 0."""
    return F.when(bill_status == F.lit(VALID_BILL_STATUS), F.lit(1)).otherwise(F.lit(0))


BUSINESS_AREA = MappingSpec(
    renames={
        "BUSS_DIST_CD": "area_no",
        "BUSS_DIST_NM": "area_nm",
        "PROV_DIVISION_CD": "prov_cd",
        "CITY_DIVISION_CD": "city_cd",
        "DIST_DIVISION_CD": "county_cd",
    },
    defaults={"area_intro": ""},
)

BRAND = MappingSpec(
    renames={"BRAND_ID": "brand_no", "BRAND_NM": "brand_nm", "BRAND_DESC": "brand_desc"},
    defaults={"brand_intro": ""},
)

INDUSTRY_PARENT = MappingSpec(
    renames={"MCHNT_PARA_ID": "industry_no", "MCHNT_PARA_CN_NM": "industry_nm"},
    defaults={"industry_intro": "", "industry_desc": "", "industry_img": ""},
    where=lambda: F.col("MCHNT_PARA_PARENT_ID").isNull(),
)

INDUSTRY_SUB = MappingSpec(
    renames={
        "MCHNT_PARA_ID": "industry_sub_no",
        "MCHNT_PARA_PARENT_ID": "industry_no",
        "MCHNT_PARA_CN_NM": "industry_sub_nm",
    },
    defaults={"industry_sub_intro": "", "industry_sub_desc": "", "industry_sub_img": ""},
    where=lambda: F.col("MCHNT_PARA_PARENT_ID").isNotNull(),
)

# Crawled coupons, applied after exploding bankCode into the column "bank_code".
COUPON_CRAWL = MappingSpec(
    renames={
        "_id": "src_coupon_no",
        "title": "coupon_nm",
        "thumbnailImg": "coupon_img",
        "validDateDesc": "coupon_use_tm",
        "description": "coupon_rule",
    },
    derived={
        "coupon_launch_bank_no": lambda: F.col("bank_code"),
        "coupon_desc": lambda: first_element(F.col("limitDetails")),
        "coupon_img_desc": lambda: first_element(F.col("pictureList")),
    },
    defaults={
        "src_coupon_tp": 0,
        "coupon_type": 1,
        "coupon_st": 1,
        "coupon_tp": "00",
        "coupon_card_require": "000000000",
    },
)

COUPON_BILL = MappingSpec(
    renames={
        "BILL_ID": "src_coupon_no",
        "BILL_NM": "coupon_nm",
        "BILL_SHORT_DESC": "coupon_desc",
        "VALID_BEGIN_DT": "coupon_valid_dt_st",
        "VALID_END_DT": "coupon_valid_dt_end",
        "BILL_RESTRICT_DESC": "coupon_order_remind",
        "PREFERENTIAL_COND": "coupon_rule_remind",
        "BILL_DESC": "coupon_rule",
    },
    derived={
        "coupon_img": lambda: coupon_image(F.col("BILL_ID")),
        "coupon_st": lambda: coupon_status(F.col("BILL_ST")),
    },
    defaults={
        "src_coupon_tp": 1,
        "coupon_type": 1,
        "coupon_tp": "00",
        "coupon_card_require": "111234455",
        "coupon_launch_bank_no": "111234455",
    },
)

CATALOG_COLUMNS = [
    "src_coupon_no", "coupon_nm", "coupon_st", "coupon_valid_dt_st", "coupon_valid_dt_end", "brand_no", "brand_nm", "area_no", "area_nm",
    "prov_cd", "city_cd", "county_cd", "industry_no", "industry_nm", "industry_sub_no", "industry_sub_nm",
]

# Column order of the unified coupon table.
UNIFIED_COUPON_COLUMNS = [
    "src_coupon_no", "coupon_nm", "coupon_img", "coupon_use_tm", "coupon_rule", "coupon_launch_bank_no",
    "coupon_desc", "coupon_img_desc", "coupon_valid_dt_st", "coupon_valid_dt_end", "coupon_order_remind",
    "coupon_rule_remind", "src_coupon_tp", "coupon_type", "coupon_st", "coupon_tp", "coupon_card_require",
]


def explode_list(df: DataFrame, key: str, column: str, value_name: str) -> DataFrame:
    """``key, pos, value`` per element of a list column; pos is 1-based.

    A null element gives a row with a null value; a null or empty list gives no rows;
    repeated elements give one row each.
    """
    return df.select(key, F.posexplode(column).alias("pos", value_name)).select(
        key, (F.col("pos") + 1).cast("int").alias("pos"), value_name
    )


def map_crawled_coupons(crawl: DataFrame) -> DataFrame:
    """Crawled coupons in the unified layout, one row per issuing bank."""
    exploded = crawl.select("*", F.explode("bankCode").alias("bank_code"))
    return apply_mapping(exploded, COUPON_CRAWL)


def map_bill_coupons(bills: DataFrame) -> DataFrame:
    """Bill-system coupons in the unified layout."""
    return apply_mapping(bills, COUPON_BILL)


def unify_coupons(crawled: DataFrame, billed: DataFrame) -> DataFrame:
    """Both coupon feeds by column name; columns a feed lacks are null in its rows."""
    return crawled.unionByName(billed, allowMissingColumns=True).select(*UNIFIED_COUPON_COLUMNS)


def look_up(df: DataFrame, code: str, table: DataFrame, table_code: str, row_id: str) -> DataFrame:
    """``df`` with the columns of the ``table`` row that its ``code`` names, or nulls; no row is dropped or doubled.

    Codes match exactly, and ``table`` must not repeat one. Rows without a code match
    nothing; they are spread by ``row_id`` instead of meeting in one task. A code that very
    many rows share is split by Spark's adaptive skew join.
    """
    key = F.coalesce(F.col(code), F.concat(F.lit("\0"), F.col(row_id)))
    found = df.withColumn("_key", key).join(table, (F.col("_key") == F.col(table_code)) & F.col(code).isNotNull(), "left")
    return found.drop("_key", table_code)


def industry_codes(params: DataFrame) -> DataFrame:
    """What each merchant parameter stands for: ``code``, industry number and name, sub-industry number and name."""
    parents = apply_mapping(params, INDUSTRY_PARENT).select("industry_no", "industry_nm")
    subs = apply_mapping(params, INDUSTRY_SUB).select("industry_sub_no", "industry_sub_nm", "industry_no")
    subs = subs.join(parents, "industry_no", "left").withColumn("code", F.col("industry_sub_no"))
    return subs.unionByName(parents.withColumn("code", F.col("industry_no")), allowMissingColumns=True)


def coupon_catalog(bills: DataFrame, brands: DataFrame, districts: DataFrame, params: DataFrame) -> DataFrame:
    """Every bill-system coupon with the names of its brand, business area and industry.

    A code that names nothing keeps its own column and leaves the others null. Merchant
    parameters are a fixed list of a few hundred rows, so they are broadcast.
    """
    coupons = bills.select(
        F.col("BILL_ID").alias("src_coupon_no"), F.col("BILL_NM").alias("coupon_nm"), coupon_status(F.col("BILL_ST")).alias("coupon_st"),
        F.col("VALID_BEGIN_DT").alias("coupon_valid_dt_st"), F.col("VALID_END_DT").alias("coupon_valid_dt_end"),
        F.col("BRAND_ID").alias("brand_no"), F.col("BUSS_DIST_CD").alias("area_no"), "MCHNT_PARA_ID",
    )
    brand = apply_mapping(brands, BRAND).select(F.col("brand_no").alias("_brand"), "brand_nm")
    area = apply_mapping(districts, BUSINESS_AREA).withColumnRenamed("area_no", "_area").drop("area_intro")
    found = look_up(look_up(coupons, "brand_no", brand, "_brand", "src_coupon_no"), "area_no", area, "_area", "src_coupon_no")
    industry = F.broadcast(industry_codes(params))
    return found.join(industry, F.col("MCHNT_PARA_ID") == F.col("code"), "left").select(*CATALOG_COLUMNS)


def broken_references(df: DataFrame, feed: str, row_id: str, field: str, known: DataFrame, known_code: str) -> DataFrame:
    """Rows of ``df`` whose ``field`` has a code that ``known`` lacks, as ``feed, row_id, field, code``.

    Codes match exactly; a null code refers to nothing and is no fault. Each code is looked up
    once, however many rows share it.
    """
    rows = df.select(F.lit(feed).alias("feed"), F.col(row_id).alias("row_id"), F.lit(field).alias("field"), F.col(field).alias("code"))
    rows = rows.where(F.col("code").isNotNull())
    missing = rows.select("code").distinct().join(known.select(F.col(known_code).alias("code")), "code", "left_anti")
    return rows.join(missing, "code").select("feed", "row_id", "field", "code")


def feed_orphans(bills: DataFrame, brands: DataFrame, districts: DataFrame, params: DataFrame) -> DataFrame:
    """Every code of the merchant feeds that names no brand, business area, parameter or industry."""
    industries = apply_mapping(params, INDUSTRY_PARENT)
    checks = [
        (bills, "bill_feed", "BILL_ID", "BRAND_ID", brands, "BRAND_ID"),
        (bills, "bill_feed", "BILL_ID", "BUSS_DIST_CD", districts, "BUSS_DIST_CD"),
        (bills, "bill_feed", "BILL_ID", "MCHNT_PARA_ID", params, "MCHNT_PARA_ID"),
        (params, "merchant_params", "MCHNT_PARA_ID", "MCHNT_PARA_PARENT_ID", industries, "industry_no"),
    ]
    return reduce(DataFrame.unionByName, (broken_references(*check) for check in checks))


def live_spans(bills: DataFrame) -> DataFrame:
    """How many valid coupons each area offers over time: ``area_no, from_day, to_day, coupons``.

    A coupon is live from its first to its last day, both included. It adds one on its first
    day and takes one off on the day after its last; these changes are summed per area and
    day before they meet, so a day costs one row however many coupons change on it. The count
    is the running sum of the changes, and days that change nothing don't split a span.
    """
    first, last = F.unix_date("VALID_BEGIN_DT"), F.unix_date("VALID_END_DT")
    live = bills.where((coupon_status(F.col("BILL_ST")) == 1) & (F.col("VALID_BEGIN_DT") <= F.col("VALID_END_DT")))
    ends = F.array(F.struct(first.alias("day"), F.lit(1).alias("change")), F.struct((last + 1).alias("day"), F.lit(-1).alias("change")))
    changes = live.select(F.col("BUSS_DIST_CD").alias("area_no"), F.inline(ends)).groupBy("area_no", "day").agg(F.sum("change").alias("change"))
    days = Window.partitionBy("area_no").orderBy("day")
    spans = changes.where("change <> 0").select(
        "area_no", F.date_from_unix_date("day").alias("from_day"), F.date_from_unix_date(F.lead("day").over(days) - 1).alias("to_day"), F.sum("change").over(days).alias("coupons")
    )
    return spans.where("coupons > 0")
