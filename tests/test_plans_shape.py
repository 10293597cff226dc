"""Physical plans keep their shape: key ranges reach the scan, unused columns are not read."""

from __future__ import annotations

from feedlane.plans import cells, clicks, offsets
from tests.conftest import data_dir


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_key_range_is_pushed_to_the_scan(spark, capsys):
    plan = _plan(cells.cell_range_scan(spark, data_dir("sf0.001")), capsys)
    assert "GreaterThanOrEqual(row_key,10)" in plan and "LessThan(row_key,20)" in plan


def test_click_jobs_read_only_the_columns_they_use(spark, capsys):
    plan = _plan(clicks.hot_members(spark, data_dir("sf0.001")), capsys)
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "value" in schema and "timestamp" not in schema and "key" not in schema


def test_start_positions_are_pushed_to_the_scan(spark, capsys):
    plan = _plan(offsets.message_scan(spark, data_dir("sf0.001")), capsys)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(offset," in line for line in pushed)
    assert "Join" not in plan


def test_longer_logs_are_compared_in_more_tasks(spark, monkeypatch):
    from feedlane.operators.offsets import subscribe

    monkeypatch.setattr("feedlane.operators.offsets.MESSAGES_PER_TASK", 10)
    # Made-up messages; the last 100 are redelivered.
    log = spark.range(1000).selectExpr("id % 900 AS offset").selectExpr("concat('t', offset % 2) AS topic", "int(offset % 3) AS partition", "offset", "'k' AS key", "string(offset) AS value")
    records = subscribe(log, ["t0", "t1"])
    assert records.rdd.getNumPartitions() == 100
    assert sorted(r["offset"] for r in records.collect()) == list(range(900))
