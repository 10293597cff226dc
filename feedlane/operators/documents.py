"""Document upserts: merge partial updates into an index by id.

Updates carry a sequence number. For every field, the merged document holds the value
from the update with the greatest sequence number that supplied the field (null means
"not supplied"; an empty list is a supplied value, and lists are replaced whole). The
merge is one ``groupBy(id)`` whose aggregates all merge partially on the map side, so a
hot document that receives a third of all updates still costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Unicode White_Space property (Java regex syntax).
BLANK_ID = r"^\p{IsWhite_Space}*$"


def missing_id(id_col: Column) -> Column:
    """True when an id is null, empty or only (Unicode) white space."""
    return id_col.isNull() | id_col.rlike(BLANK_ID)


def split_updates(updates: DataFrame, id_column: str) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` updates; rejects are those without a usable id."""
    if id_column not in updates.columns:
        raise ValueError(f"updates have no id column {id_column!r}")
    bad = missing_id(F.col(id_column))
    return updates.where(~bad), updates.where(bad)


def merge_documents(
    updates: DataFrame,
    id_column: str,
    seq_column: str,
    fields: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Merged documents: per id, each field's latest supplied value.

    Also returns ``last_seq`` (greatest sequence number) and every ``carry`` column taken
    from that latest update. Row order and repeated rows do not matter.
    """
    seq = F.col(seq_column)
    latest = [F.max_by(c, seq).alias(c) for c in carry]
    return updates.groupBy(id_column).agg(
        *[F.max_by(f, F.when(F.col(f).isNotNull(), seq)).alias(f) for f in fields],
        F.max(seq).alias("last_seq"),
        *latest,
    )


def copy_rows(index: DataFrame, rows: DataFrame, id_column: str, fields: Sequence[str]) -> DataFrame:
    """The index after merging ``rows``, which have each id once and no sequence numbers.

    A supplied field replaces the document's own; null leaves it as it was, and so do fields
    that ``rows`` lack. A document that is new has a ``last_seq`` below every update's, so later
    updates win. Copying the same rows again changes nothing.
    """
    new = rows.select(F.col(id_column).alias("_id"), *[F.col(f).alias(f"_{f}") for f in fields])
    both = index.join(new, F.col(id_column) == F.col("_id"), "full")
    merged = {f: F.coalesce(f"_{f}", f) for f in fields} | {id_column: F.coalesce(id_column, "_id"), "last_seq": F.coalesce("last_seq", F.lit(-1).cast("bigint"))}
    return both.withColumns(merged).select(*index.columns)


def upsert(
    index: DataFrame | None,
    updates: DataFrame,
    id_column: str,
    seq_column: str,
    fields: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """The index after applying ``updates``; a missing index (None) is created.

    An existing document takes part as one more update at its ``last_seq``, so merging the
    same updates twice leaves the index unchanged.
    """
    if index is not None:
        as_update = index.select(id_column, *fields, F.col("last_seq").alias(seq_column), *carry)
        updates = as_update.unionByName(updates.select(id_column, *fields, seq_column, *carry))
    return merge_documents(updates, id_column, seq_column, fields, carry)


def versions(updates: DataFrame, id_column: str, seq_column: str, fields: Sequence[str], chunk: int = 100_000) -> DataFrame:
    """Every state that each document has had: id, ``version``, ``from_seq``, ``until_seq`` and the fields.

    Updates merge as in :func:`merge_documents`. A version starts at a document's first update
    and at each later one that changes a field; ``until_seq`` is where the next one starts, null
    for the last. Row order and repeated rows don't matter.

    A document may have any number of updates, so they are put in order in chunks of ``chunk``
    sequence numbers. What a chunk starts from comes from one row for each chunk before it.
    """
    part, whole = Window.partitionBy(id_column, "_chunk").orderBy("_seq"), Window.partitionBy(id_column).orderBy("_chunk")
    before, after = whole.rowsBetween(Window.unboundedPreceding, -1), whole.rowsBetween(1, Window.unboundedFollowing)
    keys, carried = [id_column, "_chunk"], [f"_{f}" for f in fields]
    rows = updates.select(id_column, F.col(seq_column).alias("_seq"), *fields).distinct().withColumn("_chunk", F.floor(F.col("_seq") / chunk))

    last = rows.groupBy(*keys).agg(*[F.max_by(f, F.when(F.col(f).isNotNull(), F.col("_seq"))).alias(f) for f in fields])
    start = last.select(*keys, F.count("*").over(before).alias("_earlier"), *[F.last(f, ignorenulls=True).over(before).alias(f"_{f}") for f in fields])
    states = rows.join(start, keys).withColumns({f: F.coalesce(F.last(f, ignorenulls=True).over(part), f"_{f}") for f in fields})
    state, base = F.struct(*fields), F.struct(*[F.col(c).alias(f) for c, f in zip(carried, fields, strict=True)])
    earlier = F.coalesce(F.lag(state).over(part), F.when(F.col("_earlier") > 0, base))
    changed = states.withColumn("_new", earlier.isNull() | ~state.eqNullSafe(earlier)).where("_new").drop("_new", "_earlier", *carried)

    chunks = changed.groupBy(*keys).agg(F.count("*").alias("_n"), F.min("_seq").alias("_first"))
    chunks = chunks.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.min("_first").over(after).alias("_next"))
    return changed.join(chunks, keys).select(
        id_column, (F.col("_before") + F.row_number().over(part)).alias("version"), F.col("_seq").alias("from_seq"),
        F.coalesce(F.lead("_seq").over(part), "_next").alias("until_seq"), *fields,
    )
