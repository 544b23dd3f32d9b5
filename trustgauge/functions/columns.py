"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Hashable, Mapping
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, is_remote
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode_outer,
    from_json,
    lit,
    transform,
    when,
)

ColumnOrName = Column | str
Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder by its hashable arguments, per SparkContext.

    Every operator in an expression is a JVM call, and a streaming query rebuilds its plan for each micro-batch.
    """
    cached_build = lru_cache(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return cached_build(None if is_remote() else SparkContext.getOrCreate(), *args)

    return wrapper


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def generate_temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that don't collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + base_name.lower() in existing_names for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition with null treated as false."""
    return as_column(condition).eqNullSafe(True)


def null_to_zero(number: ColumnOrName) -> Column:
    return coalesce(number, lit(0))


def typed_lit(value: list | Mapping, data_type: str) -> Column:
    """Build a literal of `data_type` from nested lists and dictionaries, which `lit` doesn't support."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    return array_compact(
        array(*[when(condition, label) for label, condition in conditions.items()])
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once no matter how often `func` references it."""
    return transform(array(value), func)[0]


def pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a single-row generator to block predicate pushdown. Intended for `withColumn`.

    Catalyst inlines a regular column's expression into every filter it pushes down. It can't inline
    generator output, so an expensive parse still runs only once per row.
    """
    return explode_outer(array(value))
