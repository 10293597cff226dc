"""Publishing rows as keyed messages: ``(topic, key, value)`` with a JSON value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def total_records(totals: DataFrame, topic: str) -> DataFrame:
    """One record per member: key = emid, value = ``{"emid": ..., "total": ...}``."""
    return totals.select(
        F.lit(topic).alias("topic"),
        F.col("emid").alias("key"),
        F.to_json(F.struct("emid", "total")).alias("value"),
    )


def publish_records(records: DataFrame, target: str, fmt: str = "json", options: dict | None = None) -> None:
    """Write ``(topic, key, value)`` records.

    ``fmt="kafka"`` sends them to a broker (``options`` carries ``kafka.bootstrap.servers``;
    the topic column routes each record). Any file format writes them to the folder
    ``target`` instead. Write errors propagate and fail the job.
    """
    writer = records.select("topic", "key", "value").write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").save()
    else:
        writer.mode("overwrite").format(fmt).save(target)
