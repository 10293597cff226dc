"""Declared schemas of the project tables and readers for them.

Every table is one Parquet dataset named ``<name>.parquet`` inside a data folder. Batch
jobs read it with :func:`read_table`; streaming jobs read the same dataset (or a landing
folder of Parquet files with the same layout) with :func:`stream_table`, which always
passes a declared schema because a streaming source never infers one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Column layouts of the project tables, as DDL.
SCHEMAS: dict[str, str] = {
    "click_messages": "topic string, partition int, offset bigint, key string, value string, timestamp timestamp",
    "offset_marks": "mark_id bigint, group_id string, topic string, partition int, from_offset bigint, saved_at timestamp",
    "click_seed": "emid string, total string",
    "wide_cells": "row_key string, family string, qualifier string, value string, version bigint",
    "shop_docs": (
        "seq bigint, shop_id string, shop_name string, shop_address array<string>, shop_time string, "
        "phone string, category_no string, extra_json string, updated_at timestamp"
    ),
    "crawl_coupons": (
        "_id string, title string, thumbnailImg string, validDateDesc string, description string, "
        "bankCode array<string>, limitDetails array<string>, pictureList array<string>, trackParam string, "
        "site string, crawledAt timestamp"
    ),
    "bill_feed": (
        "BILL_ID string, BILL_NM string, BILL_SHORT_DESC string, VALID_BEGIN_DT date, VALID_END_DT date, "
        "BILL_RESTRICT_DESC string, PREFERENTIAL_COND string, BILL_DESC string, BILL_ST string, BRAND_ID string, "
        "BUSS_DIST_CD string, MCHNT_PARA_ID string, UPD_TS timestamp"
    ),
    "biz_districts": (
        "BUSS_DIST_CD string, BUSS_DIST_NM string, PROV_DIVISION_CD string, CITY_DIVISION_CD string, "
        "DIST_DIVISION_CD string, CREATE_TS timestamp"
    ),
    "brand_feed": "BRAND_ID string, BRAND_NM string, BRAND_DESC string, BRAND_LOGO string",
    "merchant_params": "MCHNT_PARA_ID string, MCHNT_PARA_PARENT_ID string, MCHNT_PARA_CN_NM string, MCHNT_PARA_LEVEL int",
    "survey_answers": (
        "respondent_id bigint, gender double, age double, yearsmarried double, children double, "
        "religiousness double, education double, occupation double, rating double, affairs double"
    ),
    "svm_points": "point_id bigint, file_name string, line string",
}


def schema_of(name: str) -> StructType:
    """The declared schema of a project table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a project table; a declared schema is used when one is known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of Parquet files holding rows of table ``name``.

    ``path`` is a folder (a landing area that new files arrive in) or a single Parquet
    dataset; a single dataset is read through a one-match glob, because a streaming file
    source lists folders, not files. Files are taken oldest first.
    """
    reader = spark.readStream.schema(schema_of(name)).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    clean = path.rstrip("/")
    if clean.endswith(".parquet"):
        # "x.parquet" -> "x.parque[t]": the same single file, seen as a pattern.
        clean = clean[:-1] + "[" + clean[-1] + "]"
    return reader.parquet(clean)
