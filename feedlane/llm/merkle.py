"""Merkle trees over the rows of a table, with a proof for every row.

Rows are the leaves of one tree per group, and the group roots are the leaves of a last
tree. Nodes are worked off in the order of their labels (time-forward processing): digests
wait in a queue until the sweep reaches their parent. A second sweep, from the root down,
hands each node the part of the proof that all leaves below it share.

Spark's sort is the queue between tasks. A task takes blocks of nodes that lie two levels
below one node, so no task or queue holds more than one block, however large a group is.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlane.llm.components import staged

#: Children of a node.
FAN = 16
#: Levels that one sweep over a table climbs, and the leaves of such a block.
LEVELS = 2
BLOCK = FAN**LEVELS

_PATH = "array<struct<at: int, of: int>>"


def row_digest(*columns: str) -> Column:
    """SHA-256 (lower-case hex) of a row: each value as its UTF-8 length, a colon and itself, or ``-`` for null."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold_proof(digest: Column, proof: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to with a proof; another digest leads elsewhere."""

    def climb(state: Column, step: Column) -> Column:
        before, others = step["at"] * 64, (step["of"] - 1) * 64
        left = F.substring(proof, state["read"] + 1, before)
        right = F.substring(proof, state["read"] + 1 + before, others - before)
        return F.struct(F.sha2(F.concat(left, state["digest"].cast("binary"), right), 256).alias("digest"), (state["read"] + others).alias("read"))

    return F.aggregate(path, F.struct(digest.alias("digest"), F.lit(0).alias("read")), climb, lambda state: state["digest"])


def numbered(df: DataFrame, order: str) -> DataFrame:
    """Adds ``at``, each row's place in its ``tree`` by ``order`` from 0 on, and ``total``, the tree's rows.

    Rows are spread by ranges of (tree, order), so a large tree lies in many partitions, and
    only the number of rows in each is summed up over a tree.
    """
    ranges = staged(df.repartitionByRange("tree", order).withColumn("part", F.spark_partition_id()), "ranges")
    sizes = ranges.groupBy("tree", "part").agg(F.count("*").alias("n"))
    parts = Window.partitionBy("tree")
    sizes = sizes.select("tree", "part", (F.sum("n").over(parts.orderBy("part")) - F.col("n")).alias("before"), F.sum("n").over(parts).alias("total"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(order))
    return ranges.join(sizes, ["tree", "part"]).withColumn("at", F.col("before") + place - 1).drop("part", "before")


def levels_above(nodes: int) -> int:
    """How many levels stand above a tree's nodes until one is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FAN), levels + 1
    return levels


def sweep_up(digests: list[bytes], levels: int) -> list[list[bytes]]:
    """All levels of the tree over consecutive nodes, the nodes themselves first."""
    tree: list[list[bytes]] = [digests] + [[] for _ in range(levels)]
    if not levels:
        return tree
    queue = [(1, i // FAN, i % FAN, d) for i, d in enumerate(digests)]  # sorted, so a heap
    while queue:
        level, node = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, node):
            children.append(heapq.heappop(queue)[3])
        digest = hashlib.sha256(b"".join(children)).hexdigest().encode()
        tree[level].append(digest)
        if level < levels:
            heapq.heappush(queue, (level + 1, node // FAN, node % FAN, digest))
    return tree


def sweep_down(tree: list[list[bytes]], proof: bytes, path: list[dict]) -> list[tuple[bytes, list[dict]]]:
    """Proof and path of each node at the bottom, from those of the node at the top."""
    above = [(proof, path)]
    for nodes in reversed(tree[:-1]):
        below = []
        for i in range(len(nodes)):
            first = i - i % FAN
            run = nodes[first : first + FAN]
            rest, steps = above[i // FAN]
            below.append((b"".join(run[: i - first] + run[i - first + 1 :]) + rest, [{"at": i - first, "of": len(run)}, *steps]))
        above = below
    return above


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Schema, list[dict]]]:
    """The rows of each block, of which the sorted input holds one after another."""
    rows: list[dict] = []
    for batch in batches:
        for i in range(0, len(batch), BLOCK):
            for row in batch.slice(i, BLOCK).to_pylist():
                if rows and (row["tree"], row["block"]) != (rows[-1]["tree"], rows[-1]["block"]):
                    yield batch.schema, rows
                    rows = []
                rows.append(row)
    if rows:
        yield batch.schema, rows


def _climbed(nodes: DataFrame) -> DataFrame:
    """The nodes that stand :data:`LEVELS` levels higher, or at their tree's root."""

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _blocks(batches):
            total = rows[0]["total"]
            top = sweep_up([r["digest"] for r in rows], min(LEVELS, levels_above(total)))[-1][0]
            yield pa.RecordBatch.from_pydict({"tree": [rows[0]["tree"]], "at": [rows[0]["block"]], "total": [-(-total // BLOCK)], "digest": [top]})

    blocks = nodes.select("tree", F.floor(F.col("at") / BLOCK).alias("block"), "at", "total", "digest")
    return blocks.repartition("tree", "block").sortWithinPartitions("tree", "block", "at").mapInArrow(climb, "tree string, at long, total long, digest binary")


def _proven(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Nodes with proof, path and roots, from those of the nodes that :func:`_climbed` made of them."""
    news = {"proof": pa.binary(), "path": pa.list_(pa.struct([("at", pa.int32()), ("of", pa.int32())])), "root": pa.string(), "subroot": pa.string()}
    names = nodes.columns

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for schema, (top, *rows) in _blocks(batches):
            levels = min(LEVELS, levels_above(rows[0]["total"]))
            proofs = sweep_down(sweep_up([r["digest"] for r in rows], levels), top["proof"], top["path"])
            old = [pa.array([r[n] for r in rows], schema.field(n).type) for n in names]
            new = [*zip(*proofs, strict=True), [top["root"]] * len(rows), [top["subroot"]] * len(rows)]
            yield pa.RecordBatch.from_arrays([*old, *map(pa.array, new, news.values())], [*names, *news])

    # The message from above comes first in its block.
    messages = above.select("tree", F.col("at").alias("block"), F.lit(-1).cast("long").alias("at"), *news)
    both = nodes.withColumn("block", F.floor(F.col("at") / BLOCK)).unionByName(messages, allowMissingColumns=True)
    kinds = StructType(nodes.schema.fields + messages.select(*news).schema.fields)
    return both.repartition("tree", "block").sortWithinPartitions("tree", "block", "at").mapInArrow(descend, kinds)


def _climb_all(nodes: DataFrame) -> list[DataFrame]:
    """The nodes and every table that :func:`_climbed` makes of them; the last has the roots."""
    tables, most = [nodes], nodes.agg(F.max("total")).first()[0] or 0
    while most > 1:
        tables.append(staged(_climbed(tables[-1]), "nodes"))
        most = -(-most // BLOCK)
    return tables


def _descend_all(tables: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The first of ``tables`` with proofs, from those of the roots."""
    for nodes in reversed(tables[:-1] or tables):
        roots = _proven(nodes, roots)
    return roots


def merkle_manifest(df: DataFrame, digest: str = "digest", tree: str = "source", order: str = "doc_id") -> DataFrame:
    """Root, subroot and proof of every row of ``df``, whose ``digest`` column has its leaf digest.

    Returns all columns of ``df`` and ``subroot`` (root of the row's tree), ``root`` (of all
    subroots), ``proof`` (digests of the siblings on the way to the root, level by level and
    left to right, as hex text) and ``path`` (for each level, the node's place among its
    siblings and their number). :func:`fold_proof` leads from a digest back to the root.

    Leaves of a tree ascend by ``order``. While a level has several nodes, every 16
    consecutive ones become one; the last run can have fewer, even one. Trees ascend by
    their name's UTF-8 bytes, and rows without a name form the first tree. ``order`` must be
    unique within a tree and not null. Columns of ``df`` travel with each row, so leave out
    texts once their digest is taken; their names must differ from the new ones. An empty
    table gives an empty result.
    """
    named = F.coalesce(F.concat(F.lit("+"), F.col(tree).cast("string")), F.lit(""))
    leaves = df.select(named.alias("tree"), F.col(order).alias("place"), F.col(digest).cast("binary").alias("digest"), F.struct(*df.columns).alias("kept"))
    trees = _climb_all(staged(numbered(leaves, "place").drop("place"), "leaves"))
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    last_tree = _climb_all(staged(numbered(subroots, "name"), "subroots"))
    nothing = (F.lit("").cast("binary").alias("proof"), F.array().cast(_PATH).alias("path"), F.lit("").alias("subroot"))
    root = last_tree[-1].select("tree", "at", F.col("digest").cast("string").alias("root"), *nothing)
    proven = _descend_all(last_tree, root)
    tops = proven.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "proof", "path", "root", F.col("digest").cast("string").alias("subroot"))
    return _descend_all(trees, staged(tops, "subroot-proofs")).select("kept.*", "subroot", "root", "proof", "path")
