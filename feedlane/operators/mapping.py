"""Declarative column mappings: renames, derived columns and constants in one ``select``.

A :class:`MappingSpec` lists source -> target renames, derived target columns and constant
target columns. :func:`apply_mapping` turns it into a single projection, so renames apply
simultaneously (``{a: b, b: a}`` swaps two columns instead of chaining), columns not named
in the spec are dropped, and Catalyst prunes unused source columns at the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MappingSpec:
    """Source -> target renames, derived columns and constants; targets in this order."""

    renames: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    defaults: Mapping[str, Any] = field(default_factory=dict)
    where: Callable[[], Column] | None = None


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Keep and rename exactly the columns in ``renames``, all at once."""
    missing = [c for c in renames if c not in df.columns]
    if missing:
        raise ValueError(f"unknown source columns: {missing}")
    targets = list(renames.values())
    duplicated = sorted({t for t in targets if targets.count(t) > 1})
    if duplicated:
        raise ValueError(f"duplicate target columns: {duplicated}")
    return df.select(*[F.col(src).alias(dst) for src, dst in renames.items()])


def add_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Append constant columns; a constant never replaces an existing column."""
    new = {name: value for name, value in defaults.items() if name not in df.columns}
    return df.select("*", *[F.lit(value).alias(name) for name, value in new.items()])


def apply_mapping(df: DataFrame, spec: MappingSpec) -> DataFrame:
    """The rows of ``df`` (filtered by ``spec.where``) in the spec's target layout."""
    missing = [c for c in spec.renames if c not in df.columns]
    if missing:
        raise ValueError(f"unknown source columns: {missing}")
    if spec.where is not None:
        df = df.where(spec.where())
    columns = [F.col(src).alias(dst) for src, dst in spec.renames.items()]
    columns += [build().alias(name) for name, build in spec.derived.items()]
    columns += [F.lit(value).alias(name) for name, value in spec.defaults.items()]
    names = [*spec.renames.values(), *spec.derived, *spec.defaults]
    duplicated = sorted({n for n in names if names.count(n) > 1})
    if duplicated:
        raise ValueError(f"duplicate target columns: {duplicated}")
    return df.select(*columns)
