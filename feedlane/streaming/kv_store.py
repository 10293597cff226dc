"""A key-value store kept as Parquet folders, one per micro-batch.

Each micro-batch writes the keys it changed, with their new values, to
``<store>/batch_id=<n>``, replacing that folder if it exists. A replayed batch therefore
rewrites the same folder with the same rows and leaves the store unchanged. The store's
contents are, per key, the value from the highest batch id (last write wins).

:func:`compact` folds all batches up to a given id into a snapshot under
``<store>/_snapshots/upto=<n>`` (folders starting with ``_`` are invisible to the batch
listing); later reads take the newest snapshot plus only the batch folders after it. A
stream that compacts every few batches therefore reads a bounded number of folders for
each batch, however long it has run. Compaction never deletes batch folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_SCHEMA = "key string, value string, batch_id bigint"
SNAPSHOTS = "_snapshots"
COMPLETE = "_complete"


def write_batch(updates: DataFrame, store_path: str, batch_id: int) -> None:
    """Set every ``(key, value)`` row of ``updates`` in the store, as batch ``batch_id``.

    Further columns are kept in the batch's folder and don't count as part of the value.
    """
    updates.withColumns({c: F.col(c).cast("string") for c in ("key", "value")}).write.mode("overwrite").parquet(
        f"{store_path.rstrip('/')}/batch_id={int(batch_id)}"
    )


def _latest_snapshot(spark: SparkSession, store_path: str, before: int | None) -> int | None:
    """Highest ``upto`` (below ``before``) among complete snapshots, or None when there is none."""
    try:
        complete = spark.read.schema("upto bigint").parquet(f"{store_path}/{COMPLETE}")
        return complete.where(F.lit(True) if before is None else F.col("upto") < before).agg(F.max("upto")).first()[0]
    except AnalysisException:
        return None


def _entries(spark: SparkSession, store_path: str, before: int | None = None) -> DataFrame:
    """Writes by key: those of the newest snapshot and of the batches after it.

    With ``before``, only the folders of these batches are listed; every batch has one.
    """
    store_path = store_path.rstrip("/")
    upto = _latest_snapshot(spark, store_path, before)
    first = 0 if upto is None else upto + 1
    folders = [store_path] if before is None else [f"{store_path}/batch_id={i}" for i in range(first, before)]
    batches = spark.read.schema(STORE_SCHEMA).option("basePath", store_path).parquet(*folders) if folders else None
    if upto is None:
        return batches if batches is not None else spark.createDataFrame([], STORE_SCHEMA)
    snapshot = spark.read.schema(STORE_SCHEMA).parquet(f"{store_path}/{SNAPSHOTS}/upto={upto}")
    return snapshot if batches is None else snapshot.unionByName(batches.where(F.col("batch_id") > upto))


def read_store(spark: SparkSession, store_path: str, before: int | None = None) -> DataFrame:
    """Store contents: one ``(key, value)`` per key, from its latest write.

    With ``before``, only writes of batches below that id count.
    """
    return _entries(spark, store_path, before).groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))


def compact(spark: SparkSession, store_path: str, upto_batch: int) -> str:
    """Fold every write up to ``upto_batch`` into a snapshot; returns the snapshot path.

    The snapshot keeps each key's latest value with the batch id it came from, so reads
    that combine it with later batches still resolve last-write-wins correctly.
    """
    store_path = store_path.rstrip("/")
    target = f"{store_path}/{SNAPSHOTS}/upto={int(upto_batch)}"
    if _latest_snapshot(spark, store_path, upto_batch + 1) == upto_batch:
        return target
    entries = _entries(spark, store_path, upto_batch + 1)
    latest = entries.groupBy("key").agg(
        F.max_by("value", "batch_id").alias("value"), F.max("batch_id").alias("batch_id")
    )
    latest.write.mode("overwrite").parquet(target)
    # Readers use a snapshot only once it is listed here, so never a half-written one.
    spark.range(int(upto_batch), int(upto_batch) + 1).toDF("upto").write.mode("append").parquet(f"{store_path}/{COMPLETE}")
    return target
