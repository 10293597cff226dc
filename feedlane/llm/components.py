"""Connected components of a large graph with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.session import work_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the session's shared work folder and read it back.

    This cuts the lineage: later steps, and retries after a lost executor, start from the
    files and not from the beginning.
    """
    path = work_dir(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _with_least(edges: DataFrame) -> DataFrame:
    """Adds ``least``, the smallest of ``u`` and its neighbours ``v``, to edges (u, v).

    The minimum is combined before the shuffle, and the join splits nodes with many edges.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("least"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (node, component) for each node of an edge; component is its smallest node.

    Alternates two steps until nothing changes: link each node's larger neighbours to the
    smallest one, then link its smaller neighbours to the smallest one. Every step keeps
    the components and at most as many edges as before. Self-loops and repeated edges are
    allowed; an edge with a null end is left out. An empty table gives an empty table.
    """
    known = edges.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    nodes = staged(known.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    now = nodes.filter("u <> v")
    before = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        large = large.filter("u <> v").distinct()
        small = _with_least(large)
        small = small.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
        now = staged(small.filter("u <> v").distinct(), "edges")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    every = nodes.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return every.join(now.select(F.col("u").alias("node"), "v"), "node", "left").select("node", F.coalesce("v", "node").alias("component"))
