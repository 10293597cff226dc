"""Near-duplicate texts: SuperMinHash signatures, banding, exact verification, grouping.

Two texts are linked when the Jaccard similarity of their sets of word shingles reaches a
threshold. Signatures only propose candidates; every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlane.llm.components import connected_components, staged
from feedlane.llm.texts import SPACES, lower_words, mix, row_starts, text_slices, word_hashes

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Items whose visiting orders are in memory together.
ITEMS_AT_ONCE = 1 << 14


def shingle_sets(texts: list[bytes], width: int, separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``width``-word shingles of each text as sorted 64-bit numbers, and their counts.

    A text with fewer words has its whole word sequence as its only shingle; a text
    without words has none.
    """
    words, counts = word_hashes(texts, lower_words(separators))
    starts, sets = row_starts(counts), []
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        n = min(width, b - a)
        row = words[a : b - n + 1].copy() if n else words[:0]
        for k in range(1, n):
            row = row * _STEP + words[a + k : b - n + 1 + k]
        sets.append(np.unique(mix(row + np.uint64(n))))
    return np.concatenate(sets) if sets else words[:0], np.array([len(s) for s in sets], np.int64)


def super_min_hash(items: np.ndarray, counts: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signatures (one row of ``slots`` values) of sets given one after another.

    Every item visits the slots in a random order of its own. At its j-th visit it offers
    j plus a random fraction, and each slot keeps the least offer. A set is finished as
    soon as all its slots hold less than j, which takes few visits for all but tiny sets.
    Equal slots of two signatures estimate the Jaccard similarity with less variance than
    independent minima. An empty set has the largest value in every slot.
    """
    best = np.full((len(counts), slots), np.iinfo(np.uint32).max, np.uint32)
    rows = np.repeat(np.arange(len(counts)), counts)
    for a in range(0, len(items), ITEMS_AT_ONCE):
        _offer(best, items[a : a + ITEMS_AT_ONCE], rows[a : a + ITEMS_AT_ONCE])
    return best


def _offer(best: np.ndarray, items: np.ndarray, rows: np.ndarray) -> None:
    """Lower the signatures in ``best`` by the offers of some items, each of which belongs to one of the rows."""
    slots = best.shape[1]
    order = np.tile(np.arange(slots, dtype=np.uint16), (len(items), 1))
    for j in range(slots):
        if not len(items):
            break
        offer = mix(items + np.uint64((int(_STEP) * (j + 1)) % (1 << 64)))
        pick = j + ((offer >> np.uint64(32)) % np.uint64(slots - j)).astype(np.int64)
        each = np.arange(len(items))
        slot = order[each, pick]
        order[each, pick] = order[:, j]
        value = np.uint32(j << 23) | (offer & np.uint64((1 << 23) - 1)).astype(np.uint32)
        np.minimum.at(best.reshape(-1), rows * slots + slot, value)
        going = (best.max(axis=1) >= np.uint32((j + 1) << 23))[rows]
        if not going.all():
            items, rows, order = items[going], rows[going], order[going]


def signatures(df: DataFrame, doc_id: str, text: str, width: int, bands: int, rows: int) -> DataFrame:
    """Each text's set size, a digest of its set, and one bucket number for each band."""
    id_type = df.schema[doc_id].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, text, 1 << 20):
            items, counts = shingle_sets(texts, width)
            starts = row_starts(counts)
            signed = super_min_hash(items, counts, bands * rows).reshape(len(counts), bands, rows).astype(np.uint64)
            bucket = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(counts), bands))
            for k in range(rows):
                bucket = mix(bucket * _STEP + signed[:, :, k])
            digests = [xxhash.xxh3_128_digest(items[a:b].tobytes()) for a, b in zip(starts[:-1], starts[1:], strict=True)]
            buckets = pa.ListArray.from_arrays(np.arange(len(counts) + 1, dtype=np.int32) * bands, bucket.reshape(-1).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), pa.array(digests, pa.binary()), buckets], ["doc_id", "n_shingles", "digest", "buckets"])

    return df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias(text)).mapInArrow(sign, f"doc_id {id_type}, n_shingles long, digest binary, buckets array<long>")


def candidate_groups(signed: DataFrame) -> DataFrame:
    """Groups (component, doc_id, n_shingles) of texts that buckets connect, two texts at least.

    All members of a bucket are linked to its smallest one only, so a bucket of any size
    gives no more links than it has members.
    """
    buckets = signed.select("doc_id", F.explode("buckets").alias("bucket"))
    least = buckets.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    groups = connected_components(buckets.join(least, "bucket").filter("doc_id <> first").select("doc_id", "first").distinct(), "doc_id", "first")
    return signed.select("doc_id", "n_shingles").join(groups.withColumnRenamed("node", "doc_id"), "doc_id")


def spanning_links(sets: list[np.ndarray], ids: list, blocks: np.ndarray, percent: int) -> list[tuple]:
    """Links that connect the sets of one group as all its links do, without listing all of them.

    Sets come by size. Sets of two blocks are only compared across these. Tiles of sets that
    earlier links connect already are not compared, so many near copies of one text cost a
    comparison with a few of them each.
    """
    sizes, group, links = np.array([len(s) for s in sets]), np.arange(len(sets)), []
    across = blocks[0] != blocks[-1]
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(column) > 1  # a shingle of one text alone is in no intersection
    place = np.cumsum(shared) - 1
    starts, width = row_starts(sizes), int(shared.sum())
    tile = max(1, min(512, (8 << 20) // max(width, 1)))

    def dense(a: int, b: int) -> np.ndarray:
        out, part = np.zeros((b - a, width), np.float32), column[starts[a] : starts[b]]
        of, keep = np.repeat(np.arange(b - a), sizes[a:b]), shared[part]
        out[of[keep], place[part[keep]]] = 1
        return out

    for a in range(0, len(sets), tile):
        left, end = None, min(a + tile, len(sets))
        for b in range(a, len(sets), tile):
            stop = min(b + tile, len(sets))
            if sizes[a:end].max() * 100 < percent * sizes[b:stop].min():
                break  # sorted by size: too different for the threshold, and so are all that follow
            if (group[a:end] == group[a]).all() and (group[b:stop] == group[a]).all() or across and blocks[a] == blocks[stop - 1]:
                continue
            left = dense(a, end) if left is None else left
            both = np.rint(left @ (left if a == b else dense(b, stop)).T).astype(np.int64)
            near = 100 * both >= percent * (sizes[a:end, None] + sizes[None, b:stop] - both)
            if across:
                near &= blocks[a:end, None] != blocks[None, b:stop]
            for i in np.flatnonzero(near.any(axis=1)):
                partners = b + np.flatnonzero(near[i])
                for other in np.unique(group[partners], return_index=True)[1]:
                    j = int(partners[other])
                    if group[j] != group[a + i]:
                        links.append((ids[a + i], ids[j]))
                        group[group == group[j]] = group[a + i]
    return links


def verified_links(df: DataFrame, groups: DataFrame, doc_id: str, text: str, width: int, percent: int, block_items: int) -> DataFrame:
    """Links (a, b) between texts of one candidate group that reach the threshold on full sets.

    They form spanning forests, not all pairs. A group with more than ``block_items``
    shingles is cut into blocks by set size; each pair of blocks is compared on its own, so
    no task holds more than two blocks. Blocks too different in size for the threshold are
    never paired.
    """
    id_type = df.schema[doc_id].dataType.simpleString()
    by_size = Window.partitionBy("component").orderBy("n_shingles", "doc_id")
    cut = groups.withColumn("block", F.floor(F.sum("n_shingles").over(by_size) / block_items))
    spans = cut.groupBy("component", "block").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    other = spans.select("component", F.col("block").alias("above"), F.col("least").alias("above_least"))
    pairs = spans.join(other, "component").filter((F.col("above") >= F.col("block")) & (100 * F.col("most") >= percent * F.col("above_least")))
    pairs = pairs.select("component", F.explode(F.array_distinct(F.array("block", "above"))).alias("block"), F.struct("block", "above").alias("pair"))
    members = cut.join(pairs.groupBy("component", "block").agg(F.collect_list("pair").alias("pairs")), ["component", "block"])

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, text):
            items, counts = shingle_sets(texts, width)
            starts = row_starts(counts)
            sets = [items[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sets, pa.binary())], ["doc_id", "component", "block", "pairs", "shingles"])

    texts = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias(text)).join(members.select("doc_id", "component", "block", "pairs"), "doc_id")
    texts = texts.select("doc_id", "component", "block", "pairs", text)
    kinds = "pairs array<struct<block: bigint, above: bigint>>"
    sets = texts.mapInArrow(with_sets, f"doc_id {id_type}, component {id_type}, block bigint, {kinds}, shingles binary")

    def compare(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["shingles"].to_pylist(), table["doc_id"].to_pylist(), table["block"].to_pylist(), strict=True), key=lambda r: (len(r[0]), r[1]))
        links = spanning_links([np.frombuffer(r[0], np.uint64) for r in rows], [r[1] for r in rows], np.array([r[2] for r in rows]), percent)
        ids = table["doc_id"].type
        return pa.table({"a": pa.array([x for x, _ in links], ids), "b": pa.array([y for _, y in links], ids)})

    spread = sets.select("component", F.explode("pairs").alias("pair"), "doc_id", "block", "shingles")
    return spread.groupBy("component", "pair").applyInArrow(compare, f"a {id_type}, b {id_type}")


def near_duplicates(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80, bands: int = 42, rows: int = 6, block_items: int = 2_000_000
) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per text: ``doc_id``, ``n_shingles`` (set size), ``component_id`` (the
    smallest id that links reach, itself included) and ``kept`` (true for that smallest one).
    Words are runs without ASCII white space, A-Z in lower case; ``width`` words make a
    shingle. Texts with equal sets become one before any comparison, so exact copies cost
    no more than a count. With 42 bands of 6 rows a pair at 0.8 is missed about 3 times in
    a million, and a missed pair matters only if no other link connects its texts.

    Null, empty or blank texts have no shingles and stay alone. Ids must be unique and not
    null; other columns are ignored. An empty table gives an empty result.
    """
    signed = staged(signatures(df, doc_id, text, width, bands, rows), "signatures")
    classes = signed.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    classes = staged(classes, "classes")
    firsts = signed.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    groups = staged(candidate_groups(firsts), "groups")
    links = verified_links(df, groups, doc_id, text, width, percent, block_items)
    found = connected_components(links)
    classes = classes.join(found.withColumnRenamed("node", "first"), "first", "left").select("digest", F.coalesce("component", "first").alias("component_id"))
    out = signed.drop("buckets").join(classes, "digest", "left")
    out = out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.col("doc_id") == F.col("component_id"))
