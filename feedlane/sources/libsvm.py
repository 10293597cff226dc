"""Sparse-feature text lines (``label index:value ...``) parsed into labelled points.

A line is *skipped* when it is empty or white space only, or when its first non-blank
character is ``#``. Any other line splits at runs of spaces or tabs (white space at
either edge, such as a carriage return, is ignored). The first token is the label, a decimal number (``1``, ``1.0``, ``-1``, ``+1``);
every later token is ``index:value`` with an integer index of at least 1 and a decimal
value, and indices must rise strictly. A line breaking a rule is *rejected* with the
first rule it breaks; a bad line never fails the load. Parsing is done with built-in
expressions (regular expressions and higher-order array functions), so it runs in the
JVM and scales with the input partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
FEATURE = r"^([0-9]+):(" + DECIMAL + r")$"


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every input row with ``_p`` = struct(skipped, reason, label, indices, values).

    The parse runs as stacked projections (tokens, then per-rule checks, then the
    verdict) so that shared pieces are computed once per line, and leaves through a
    one-row generator so that later filters on the verdict are not pushed below it
    and re-evaluated as one large expression.
    """
    keep = [F.col(c) for c in lines.columns]
    raw = F.col(line)
    tokens = lines.select(
        *keep,
        (raw.rlike(r"^\s*$") | F.regexp_replace(raw, r"^\s+", "").startswith("#")).alias("_skipped"),
        F.split(F.regexp_replace(raw, r"^\s+|\s+$", ""), r"[ \t]+").alias("_tokens"),
    )
    tok = F.col("_tokens")
    parts = tokens.select(
        *keep,
        "_skipped",
        F.get(tok, 0).alias("_label"),
        F.transform(
            F.slice(tok, 2, F.greatest(F.size(tok) - 1, F.lit(0))),
            lambda t: F.struct(
                F.regexp_extract(t, r"^([^:]*):", 1).alias("i"),
                F.regexp_extract(t, r"(?s):(.*)\z", 1).alias("v"),
                t.rlike(r"^[^:]+:[^:]+\z").alias("ok"),
            ),
        ).alias("_feats"),
    )
    feats = F.col("_feats")
    checks = parts.select(
        *keep,
        "_skipped",
        F.col("_label").rlike("^" + DECIMAL + r"\z").alias("_label_ok"),
        F.col("_label").try_cast("double").alias("_label_value"),
        F.forall(feats, lambda f: f["ok"]).alias("_well_formed"),
        F.forall(feats, lambda f: f["i"].rlike(r"^[0-9]+\z")).alias("_index_digits"),
        F.forall(feats, lambda f: f["v"].rlike("^" + DECIMAL + r"\z")).alias("_value_ok"),
        F.transform(feats, lambda f: f["i"].try_cast("int")).alias("_indices"),
        F.transform(feats, lambda f: f["v"].try_cast("double")).alias("_values"),
    )
    idx = F.col("_indices")
    rising = F.forall(
        F.sequence(F.lit(1), F.greatest(F.size(idx) - 1, F.lit(1))),
        lambda i: (F.size(idx) < 2) | (F.get(idx, i) > F.get(idx, i - 1)),
    )
    index_ok = F.col("_index_digits") & F.forall(idx, lambda i: i.isNotNull() & (i >= 1))
    verdict = checks.select(
        *keep, "_skipped", "_label_ok", "_label_value", "_well_formed", "_value_ok", "_indices", "_values",
        index_ok.alias("_index_ok"), rising.alias("_rising"),
    )
    reason = (
        F.when(~F.col("_label_ok"), F.lit("label is not a decimal number"))
        .when(~F.col("_well_formed"), F.lit("token is not index:value"))
        .when(~F.col("_index_ok"), F.lit("index is not an integer of at least 1"))
        .when(~F.col("_value_ok"), F.lit("value is not a decimal number"))
        .when(~F.col("_rising"), F.lit("indices do not rise strictly"))
    )
    result = F.struct(
        F.col("_skipped").alias("skipped"),
        reason.alias("reason"),
        F.col("_label_value").alias("label"),
        F.col("_indices").alias("indices"),
        F.col("_values").alias("values"),
    )
    return verdict.select(*keep, F.inline(F.array(F.struct(result.alias("_p")))))


def labelled_points(lines: DataFrame, keep: tuple[str, ...] = ("point_id", "file_name")) -> DataFrame:
    """Valid lines as ``keep..., label, indices, values``."""
    parsed = parse_lines(lines)
    return parsed.where(~F.col("_p.skipped") & F.col("_p.reason").isNull()).select(
        *keep, "_p.label", "_p.indices", "_p.values"
    )


def rejected_lines(lines: DataFrame, keep: tuple[str, ...] = ("point_id", "file_name", "line")) -> DataFrame:
    """Lines that are neither skipped nor valid, as ``keep..., reason``."""
    parsed = parse_lines(lines)
    return parsed.where(~F.col("_p.skipped") & F.col("_p.reason").isNotNull()).select(*keep, "_p.reason")


def write_points(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse lines once and write them to a new table; returns its valid points and its rejects.

    The table at ``path`` has one part for each of the two: points as
    :func:`labelled_points` gives them, and rejects as :func:`rejected_lines` does.
    """
    bad = F.col("_p.reason").isNotNull()
    parsed = parse_lines(lines).where(~F.col("_p.skipped")).select(
        "point_id", "file_name", F.when(bad, F.col("line")).alias("line"), "_p.reason",
        *[F.when(~bad, F.col(f"_p.{c}")).alias(c) for c in ("label", "indices", "values")], bad.alias("rejected"),
    )
    parsed.write.partitionBy("rejected").mode("overwrite").parquet(path)
    written = lines.sparkSession.read.schema(parsed.schema).parquet(path)
    points = written.where(~F.col("rejected")).select("point_id", "file_name", "label", "indices", "values")
    return points, written.where("rejected").select("point_id", "file_name", "line", "reason")


def dense_features(indices: Column, values: Column, num_features: int) -> Column:
    """``array<double>`` of length ``num_features`` with absent (1-based) indices as 0."""
    by_index = F.map_from_arrays(indices, values)
    return F.transform(
        F.sequence(F.lit(1), F.lit(num_features)),
        lambda i: F.coalesce(F.element_at(by_index, i), F.lit(0.0)),
    )
