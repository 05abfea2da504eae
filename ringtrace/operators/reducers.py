"""Aggregates that the caller writes: as a rule for two values, evaluated inside the JVM, or in pandas or Arrow."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import ArrowUDFType, PandasUDFType
from pyspark.sql.pandas.types import to_arrow_type

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class Reducer:
    """The aggregate that folds a group's non-null values with ``merge``; null if there are none.

    ``merge(one, other)`` must be commutative and associative, and return the type that it takes, which may be a list,
    map or struct. Spark cannot apply such a rule before a shuffle. Graph programs therefore deal a hub's messages into
    lanes, fold each lane in a task of its own, and then fold the results, so that no list outgrows a task.
    """

    merge: Callable[[Column, Column], Column]

    def __call__(self, value: Column) -> Column:
        values = F.collect_list(value)
        first = F.get(values, 0)
        rest = F.slice(values, 2, F.size(values))
        return F.aggregate(rest, first, lambda one, other: self.merge(one, other))

    def update(self, value: Column, combined: Column, *_: int) -> Column:
        """The update rule that merges what a vertex received into its value, which may be null."""
        return F.when(value.isNull(), combined).otherwise(self.merge(value, combined))


@dataclass(frozen=True)
class PythonAggregate:
    """An aggregating ``pandas_udf`` or ``arrow_udf``, in a form that Spark accepts beside built-in aggregates.

    The function gets a group's non-null values in no fixed order. It is not called if there are none, which gives null.
    Set ``in_parts`` if it may be applied to parts of the values and then to their results, as a sum or a greatest
    common divisor may. A hub's messages are then folded in lanes, like those of a ``Reducer``. A median needs them all
    at once, so without ``in_parts`` a program refuses a graph in which an inbox could outgrow a task.
    """

    udf: Aggregate
    in_parts: bool = False

    def __post_init__(self) -> None:
        if not _is_python_aggregate(self.udf):
            raise TypeError(
                "expected a pandas_udf or an arrow_udf that turns many values into one"
            )

    def __call__(self, value: Column) -> Column:
        function = self.udf.func
        kind = to_arrow_type(self.udf.returnType)
        takes_pandas = self.udf.evalType == PandasUDFType.GROUPED_AGG

        def fold(values: pa.Array) -> object:
            result = function(values.to_pandas() if takes_pandas else values)
            return result.as_py() if isinstance(result, pa.Scalar) else result

        def fold_each(groups: pa.Array) -> pa.Array:
            results = [fold(group.values) if len(group) else None for group in groups]
            return pa.array(results, kind, from_pandas=takes_pandas)

        fold_each.__name__ = self.udf.__name__
        return F.arrow_udf(fold_each, self.udf.returnType)(F.collect_list(value))


def _is_python_aggregate(combine: Aggregate) -> bool:
    return getattr(combine, "evalType", None) in (
        PandasUDFType.GROUPED_AGG,
        ArrowUDFType.GROUPED_AGG,
    )


def as_aggregate(combine: Aggregate) -> Aggregate:
    """Any kind of aggregate, ready to stand in one ``agg`` with built-in ones."""
    return PythonAggregate(combine) if _is_python_aggregate(combine) else combine


def top_k_per_key(limit: int, key: str) -> Reducer:
    """Merges lists of structs into a sorted one: the smallest entry of each ``key``, up to ``limit`` of them."""

    def unbeaten(entries: Column, rivals: Column) -> Column:
        return F.filter(
            entries,
            lambda own: ~F.exists(
                rivals, lambda rival: (rival[key] == own[key]) & (rival < own)
            ),
        )

    def merge(one: Column, other: Column) -> Column:
        return F.slice(
            F.sort_array(F.array_union(unbeaten(one, other), unbeaten(other, one))),
            1,
            limit,
        )

    return Reducer(merge)


def running_minima(field: str) -> Reducer:
    """Merges lists of structs into a sorted one of the entries whose ``field`` is below that of all before them."""

    def extend(lows: Column, entry: Column) -> Column:
        is_beaten = F.try_element_at(lows, F.lit(-1))[field] <= entry[field]
        return F.when(is_beaten, lows).otherwise(F.array_append(lows, entry))

    return Reducer(
        lambda one, other: F.aggregate(
            F.sort_array(F.concat(one, other)), F.slice(one, 1, 0), extend
        )
    )
