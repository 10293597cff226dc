"""Near-duplicate embeddings: an exact range join in a metric space.

Vectors are scaled to length 1, so a cosine similarity is a distance. Pivots cut the space
into cells. A line between partners of two cells crosses the border between these, so by the
triangle inequality one of the two is at most half the search distance away from it. Such
vectors are copied into the other cell, and each cell then finds its links by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.llm.components import connected_components, staged

#: Room for rounding in distances that only decide where vectors are compared.
SLACK = 1e-9


def unit_vectors(column: pa.Array) -> list[bytes | None]:
    """Each vector at length 1 as bytes of doubles; null where it is null, zero, empty or not finite."""
    out: list[bytes | None] = []
    for value in column:
        items = value.values
        if items is None or not len(items) or items.null_count:
            out.append(None)
            continue
        x = items.to_numpy(zero_copy_only=False).astype(np.float64)
        most = np.abs(x).max()
        if not 0 < most < np.inf:
            out.append(None)
            continue
        x = x / most + 0.0  # no overflow in the squares, and one kind of zero
        out.append((x / np.sqrt(x @ x)).tobytes())
    return out


def choose_pivots(sample: np.ndarray, count: int, distance: float) -> np.ndarray:
    """At most ``count`` pivots: the centres of sample vectors that stand ``distance`` apart.

    A dense group has one pivot at its centre, so most of it lies close to that pivot.
    """
    chosen: list[np.ndarray] = []
    free = np.ones(len(sample), bool)
    while len(chosen) < count and free.any():
        first = int(np.argmax(free))
        near = sample @ sample[first] >= 1 - distance**2 / 2
        near[first] = True
        centre = sample[near].mean(axis=0)
        chosen.append(centre / np.sqrt(centre @ centre))
        free &= ~near
    return np.array(chosen)


def place(units: np.ndarray, pivots: np.ndarray, distance: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's home (the cell of its nearest pivot), whether it is in its core, and which cells it visits.

    It visits a cell whose border with its home is at most half the distance away. Vectors of
    a core are as near to its pivot, so any two of them are partners.
    """
    likeness = units @ pivots.T
    home = likeness.argmax(axis=1)
    most = likeness[np.arange(len(units)), home]
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))[home]
    visits = most[:, None] - likeness <= (distance / 2 + SLACK) * apart + SLACK
    visits[np.arange(len(units)), home] = False
    return home, np.sqrt(np.maximum(2 - 2 * most, 0)) <= distance / 2 - SLACK, visits


class Block:
    """Some vectors that are at home in one cell, their partners so far, and which of them are connected."""

    def __init__(self, parts: list[pa.RecordBatch], least: float):
        self.units = np.concatenate([_matrix(p["unit"]) for p in parts])
        self.ids = [i for p in parts for i in p["vec_id"].to_pylist()]
        self.copies = np.concatenate([p["copies"].to_numpy() for p in parts])
        self.cell, self.least = parts[0]["cell"][0].as_py(), least
        lists = [v for p in parts for v in p["visits"].to_pylist()]
        self.visits = np.zeros((len(lists), self.cell + 1), bool)  # only lower cells matter
        for row, cells in zip(self.visits, lists, strict=True):
            row[[c for c in cells if c < self.cell]] = True
        self.links = np.zeros(len(self.ids), np.int64)
        self.group = np.arange(len(self.ids))
        self.edges: list[tuple] = []

    def match(self, part: pa.RecordBatch) -> None:
        """Compare with more vectors, a bounded number of them at a time.

        Two vectors that visit each other's cells are compared in the lower one only.
        """
        units, ids, copies, homes = _matrix(part["unit"]), part["vec_id"].to_pylist(), part["copies"].to_numpy(), part["home"].to_numpy()
        step = max(1, (4 << 20) // len(self.ids))
        for a in range(0, len(ids), step):
            home = homes[a : a + step]
            near = units[a : a + step] @ self.units.T >= self.least
            near[home < self.cell] &= ~self.visits[:, home[home < self.cell]].T
            self.links += copies[a : a + step] @ near
            for i in np.flatnonzero(near.any(axis=1)).tolist():
                partners = np.flatnonzero(near[i])
                groups = self.group[partners]
                for other in np.unique(groups[groups != groups[0]]):
                    self.group[self.group == other] = groups[0]
                if ids[a + i] != self.ids[partners[0]]:
                    self.edges.append((ids[a + i], self.ids[partners[0]], int(self.copies[partners].sum()) if home[i] != self.cell else 0))

    def result(self, kind: pa.DataType) -> pa.RecordBatch:
        """Connected vectors (a, b), and how many partners of ``a`` were found here."""
        rows = [(a, self.ids[g], n) for a, g, n in zip(self.ids, self.group.tolist(), self.links.tolist(), strict=True)] + self.edges
        columns = zip(zip(*rows, strict=True), (kind, kind, pa.int64()), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in columns], ["a", "b", "links"])


def _matrix(column: pa.Array) -> np.ndarray:
    items = column.to_pylist()
    return np.frombuffer(b"".join(items), np.float64).reshape(len(items), -1)


def _placed(classes: DataFrame, pivots: dict[int, np.ndarray], distance: float) -> DataFrame:
    """Adds home, core and visits (see :func:`place`) to classes of equal vectors."""
    names = ["label", "vec_id", "copies", "unit", "size"]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, len(whole), 2000):
                batch = whole.slice(i, 2000)
                sizes = batch["size"].to_numpy()
                for size in np.unique(sizes).tolist():
                    part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                    home, core, visits = place(_matrix(part["unit"]), pivots.get(size, np.ones((1, size // 8)) / np.sqrt(size // 8)), distance)
                    cells = pa.array([np.flatnonzero(v) for v in visits], pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(home), pa.array(core), cells], [*names, "home", "core", "visits"])

    kinds = ", ".join(f"{n} {classes.schema[n].dataType.simpleString()}" for n in names)
    return classes.select(*names).mapInArrow(spread, f"{kinds}, home long, core boolean, visits array<long>")


def _compared(members: DataFrame, blocks: DataFrame, least: float, block_rows: int) -> DataFrame:
    """Rows (a, b, links) of every :class:`Block`.

    The vectors at home in a cell are cut into blocks, and every block meets all others of
    the cell and its visitors. Core vectors don't meet each other.
    """
    keys = ["label", "size", "cell"]
    kind = members.schema["vec_id"].dataType.simpleString()
    blocks = blocks.select(*keys, F.col("core").alias("to_core"), F.ceil(F.col("n") / block_rows).alias("blocks"))
    own = members.withColumn("cell", F.col("home")).join(blocks, keys).filter("core = to_core")
    own = own.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks"))).withColumn("guest", F.lit(False))
    guests = members.withColumn("cell", F.explode(F.concat(F.array("home"), "visits"))).join(blocks, keys).filter("not (core and to_core and home = cell)")
    guests = guests.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).withColumn("guest", F.lit(True)).withColumn("visits", F.lit(None))
    task = F.concat_ws("/", "size", "cell", "to_core", "block", F.col("label").cast("string")).alias("task")
    rows = own.unionByName(guests).select(task, "guest", "vec_id", "copies", "unit", "home", "cell", "visits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in groupby(_parts(batches), key=lambda p: p[0]):
            own: list[pa.RecordBatch] = []
            block = None
            for _, guest, part in parts:
                if not guest:
                    own.append(part)
                elif own:
                    block = block or Block(own, least)
                    block.match(part)
            if own:
                yield (block or Block(own, least)).result(own[0]["vec_id"].type)

    return rows.repartition("task").sortWithinPartitions("task", "guest").mapInArrow(compare, f"a {kind}, b {kind}, links long")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bool, pa.RecordBatch]]:
    """Cut sorted rows wherever the task changes or its guests begin."""
    for batch in batches:
        task, guest = np.array(batch["task"].to_pylist(), object), batch["guest"].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero((task[1:] != task[:-1]) | (guest[1:] != guest[:-1])) + 1).tolist(), len(batch)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                yield task[a], bool(guest[a]), batch.slice(a, b - a)


def near_vectors(
    df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.98,
    cell_rows: int = 2000, most_pivots: int = 1024, block_rows: int = 20_000,
) -> DataFrame:
    """Link vectors of one label whose cosine similarity is ``least`` or more, and group them.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked with it),
    ``component_id`` (the smallest id that links reach, itself included) and ``kept`` (true
    for that smallest one). Similarities are computed in double precision. Vectors of
    different length are never compared. A vector that is null, empty, zero or has a null or
    non-finite component is linked with nothing, and neither is one without a label.

    Equal vectors become one before any comparison. There is a pivot for about every
    ``cell_rows`` different vectors, up to ``most_pivots``, chosen from a sample of four times
    as many; the choice changes the speed and not the result. Vectors at most half the search
    distance from their pivot count as linked without a comparison, so a dense group costs
    little more than its size. A task holds ``block_rows`` vectors of a cell and reads the
    others past them. Partners are never listed pair by pair.

    Ids must be unique and not null. Other columns are ignored. An empty table gives an
    empty result.
    """
    distance = math.sqrt(2 - 2 * least)

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(unit_vectors(batch["vector"]), pa.binary())], ["vec_id", "label", "unit"])

    vectors = df.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    kinds = ", ".join(f"{n} {vectors.schema[n].dataType.simpleString()}" for n in ("vec_id", "label"))
    units = staged(vectors.mapInArrow(scale, f"{kinds}, unit binary"), "unit-vectors")
    classes = units.dropna(subset=["label", "unit"]).groupBy("label", "unit").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    classes = staged(classes.withColumn("size", F.octet_length("unit").cast("long")), "vector-classes")

    count = min(most_pivots, 1 + classes.count() // cell_rows)
    sample = classes.select("size", "unit").orderBy(F.xxhash64("unit"), "unit").limit(4 * count).toPandas()
    pivots = {size: choose_pivots(np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1), count, distance) for size, rows in sample.groupby("size")["unit"]}

    members = staged(_placed(classes, pivots, distance), "placed-vectors")
    blocks = members.groupBy("label", "size", F.col("home").alias("cell"), "core").agg(F.count("*").alias("n"), F.sum("copies").alias("links"), F.min("vec_id").alias("b"))
    blocks = staged(blocks, "cells")
    compared = _compared(members, blocks, least, block_rows)
    cores = members.filter("core").withColumn("cell", F.col("home")).join(blocks.filter("core").drop("n", "core"), ["label", "size", "cell"]).select(F.col("vec_id").alias("a"), "b", "links")
    links = staged(compared.unionByName(cores), "vector-links")

    counts = links.groupBy("a").agg(F.sum("links").alias("links"))
    found = connected_components(links.filter("a <> b")).withColumnRenamed("node", "a")
    classes = classes.withColumnRenamed("vec_id", "a").join(counts, "a").join(found, "a", "left")
    classes = classes.select("label", "unit", (F.col("links") - 1).alias("n_links"), F.coalesce("component", "a").alias("component_id"))
    out = units.join(classes, ["label", "unit"], "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))
