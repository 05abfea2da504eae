"""SQL text that applies a fitted model's numbers to columns, so that scoring stays in generated code."""

from __future__ import annotations

from collections.abc import Iterable


def _sum_expr(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms) or '0D'})"


def weighted_sum(weights: Iterable[float], columns: Iterable[str]) -> str:
    return _sum_expr(
        f"{weight}D * {column}" for weight, column in zip(weights, columns, strict=True)
    )


def squared_norm(columns: Iterable[str]) -> str:
    return _sum_expr(f"{column} * {column}" for column in columns)


def centre_columns(columns: Iterable[str], centre: Iterable[float]) -> list[str]:
    return [
        f"({column} - {value}D)" for column, value in zip(columns, centre, strict=True)
    ]
