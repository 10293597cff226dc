"""Cell scans, bulk puts, upserts and typed records on small rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlane.functions.records import shop_attributes, shop_attributes_from_map, tracking_params
from feedlane.operators import cells
from feedlane.operators.documents import split_updates, upsert, versions
from feedlane.plans.documents import SHOP_FIELDS
from tests.conftest import data_dir

CELLS = "row_key string, family string, qualifier string, value string, version bigint"
DOCS = "seq bigint, shop_id string, name string, tags array<string>"


def test_key_range_is_binary_and_start_inclusive(spark):
    keys = ["1", "10", "100", "11", "19", "2", "20", "200", "3", "B", "a"]
    df = spark.createDataFrame([(k, "info", "name", k, 1) for k in keys], CELLS)
    got = sorted(r["row_key"] for r in cells.scan_range(df, "10", "20").collect())
    assert got == ["10", "100", "11", "19", "2"]
    assert [r["row_key"] for r in cells.scan_range(df, "2", "2").collect()] == ["2"]
    assert cells.get_row(df, "missing").count() == 0


def test_current_value_ties(spark):
    rows = [
        ("k", "info", "name", "old", 1),
        ("k", "info", "name", None, 5),
        ("k", "info", "name", "b", 5),
        ("k", "info", "name", "a", 5),
        ("k", "info", "Name", "other", 9),
        ("n", "info", "name", None, 3),
        ("n", "info", "name", "older", 2),
    ]
    df = spark.createDataFrame(rows, CELLS)
    got = {(r["row_key"], r["qualifier"]): (r["value"], r["version"]) for r in cells.current_cells(df).collect()}
    assert got[("k", "name")] == ("b", 5)
    assert got[("k", "Name")] == ("other", 9)
    assert got[("n", "name")] == (None, 3)
    latest = {r["row_key"]: r["value"] for r in cells.latest_value(df, "info", "name").collect()}
    assert latest == {"k": "b", "n": None}
    wide = cells.pivot_rows(df, {"name": ("info", "name"), "phone": ("info", "phone")}).collect()
    assert {(r["row_key"], r["name"], r["phone"]) for r in wide} == {("k", "b", None), ("n", None, None)}


def test_puts_replace_same_version_only(spark):
    store = spark.createDataFrame(
        [("k", "info", "name", "x", 1), ("k", "info", "name", "y", 1), ("k", "info", "name", None, 2)], CELLS
    )
    puts = spark.createDataFrame([("k", "info", "name", "p", 2), ("z", "info", "name", "q", 7)], CELLS)
    got = {(r["row_key"], r["version"]): r["value"] for r in cells.apply_puts(store, puts).collect()}
    assert got == {("k", 1): "y", ("k", 2): "p", ("z", 7): "q"}


def test_upsert_rules_and_idempotence(spark):
    updates = spark.createDataFrame(
        [
            (1, "s1", "first", ["a", "b"]),
            (2, "s1", None, []),
            (3, "s1", "third", None),
            (3, "s1", "third", None),
            (4, " s1", "spaced", None),
            (5, None, "no id", None),
            (6, "　 ", "blank id", None),
        ],
        DOCS,
    )
    accepted, rejected = split_updates(updates, "shop_id")
    assert sorted(r["seq"] for r in rejected.collect()) == [5, 6]
    merged = upsert(None, accepted, "shop_id", "seq", ["name", "tags"])
    got = {r["shop_id"]: (r["name"], r["tags"], r["last_seq"]) for r in merged.collect()}
    assert got == {"s1": ("third", [], 3), " s1": ("spaced", None, 4)}
    again = upsert(merged, accepted, "shop_id", "seq", ["name", "tags"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    shuffled = upsert(None, accepted.orderBy(F.rand(7)), "shop_id", "seq", ["name", "tags"])
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, merged.collect()))


def test_typed_records(spark):
    texts = [
        '{"tags":["x"],"rank":3,"open":true}',
        '{"tags":[],"rank":"3","open":"true"}',
        '{"tags":["x"],"rank":3.0,"open":1}',
        '{"tags":["x"],"rank":3000000000}',
        '{"tags":["x"],"rank":3,"open":tr',
        "[1, 2]",
        None,
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    typed = {r["i"]: tuple(r["a"]) for r in df.select("i", shop_attributes(F.col("t")).alias("a")).collect()}
    assert typed[0] == (["x"], 3, True)
    assert typed[1] == ([], None, None)
    assert typed[2] == (["x"], None, None)
    assert typed[3] == (["x"], None, None)
    assert typed[4] == (None, None, None)
    assert typed[5] == (None, None, None)
    assert typed[6] == (None, None, None)
    mapped = {r["i"]: tuple(r["a"]) for r in df.select("i", shop_attributes_from_map(F.col("t")).alias("a")).collect()}
    assert mapped[0] == (3, True)
    assert mapped[1] == (3, True)
    assert mapped[2] == (None, None)
    assert mapped[4] == (None, None)
    assert mapped[5] == (None, None)


def test_tracking_params(spark):
    encoded = [
        "%7B%22ch%22%3A%22app%22%2C%22pos%22%3A3%2C%22tags%22%3A%5B%22a+b%22%5D%7D",
        '{"ch":"web","pos":4,"tags":[]}',
        "%7B%22ch%22%3A%22app%22%2C%22pos%22%3A3%2",
        "%7B%22ch%22%3A%22%E9%99%90%22%7D",
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(encoded)], "i int, t string")
    got = {r["i"]: tuple(r["a"]) for r in df.select("i", tracking_params(F.col("t")).alias("a")).collect()}
    assert got[0] == ("app", 3, ["a b"])
    assert got[1] == ("web", 4, [])
    assert got[2] == (None, None, None)
    assert got[3] == ("限", None, None)


def test_history_does_not_depend_on_chunks(spark):
    updates = spark.read.parquet(f"{data_dir('odd')}/shop_docs.parquet").where("shop_id is not null")
    small, large = (sorted(map(str, versions(updates, "shop_id", "seq", SHOP_FIELDS, chunk).collect())) for chunk in (7, 10**9))
    assert small == large and len(small) > 20
