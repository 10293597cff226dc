"""Delimited files read with a fixed schema keep nulls, empty strings and white space apart."""

from __future__ import annotations

from feedlane.session import work_dir
from feedlane.sources.jdbc import read_delimited, write_delimited
from feedlane.sources.tables import SCHEMAS
from tests.conftest import data_dir


def test_brand_feed_round_trip(spark):
    brands = spark.read.parquet(f"{data_dir('odd')}/brand_feed.parquet")
    odd = spark.createDataFrame(
        # Made-up rows with delimiters, quotes, line breaks, empty text and padding.
        [("X1", 'a,"b"', "line\nbreak", None), ("X2", "", "  padded\t", "")],
        SCHEMAS["brand_feed"],
    )
    rows = brands.unionByName(odd)
    path = work_dir(spark, "brands-csv")
    write_delimited(rows, path)
    back = read_delimited(spark, path, SCHEMAS["brand_feed"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
