"""Brute-force reference implementation for profiling small tables, using pure Python and exact arithmetic."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

NUMERIC_TYPES = ("int", "bigint", "decimal", "double")

_HIGH_PRECISION_CONTEXT = Context(prec=700)


def infer_type(values: Iterable[str | None]) -> str:
    non_null = [value for value in values if value is not None]
    candidates = (*NUMERIC_TYPES, "date", "timestamp", "boolean") if non_null else ()
    return next(
        (
            name
            for name in candidates
            if all(parse(v, name) is not None for v in non_null)
        ),
        "string",
    )


def parse(text: str | None, type_name: str) -> object:
    """Parse ``text`` as the given type, returning None if it is null or invalid."""
    if text is None or type_name == "string":
        return text
    if type_name == "boolean":
        return (
            {"true": True, "false": False}.get(text.lower()) if text.isascii() else None
        )
    if type_name == "double":
        is_number = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Inf|-Inf", text, re.ASCII
        )
        return float(text) + 0.0 if is_number else None
    if type_name in NUMERIC_TYPES:
        limits = {"int": range(-(2**31), 2**31), "bigint": range(-(2**63), 2**63)}
        is_integer = re.fullmatch(r"[+-]?\d+", text, re.ASCII)
        return (
            int(text)
            if is_integer
            and int(text) in limits.get(type_name, range(1 - 10**38, 10**38))
            else None
        )
    time_pattern = r"([ T]\d\d:\d\d:\d\d(\.\d+)?)?" if type_name == "timestamp" else ""
    if not re.fullmatch(r"\d{4}-\d\d-\d\d" + time_pattern, text, re.ASCII):
        return None
    try:
        return (dt.datetime if type_name == "timestamp" else dt.date).fromisoformat(
            text
        )
    except ValueError:
        return None


def as_text(value: object) -> str | None:
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, dt.datetime) and value.microsecond:
        return str(value).rstrip("0")
    return None if value is None else str(value)


def round_one_decimal(number: float | None) -> float | None:
    if number is None or isinstance(number, int) or not math.isfinite(number):
        return number
    return float(
        Decimal(repr(number)).quantize(
            Decimal("0.1"), ROUND_HALF_UP, _HIGH_PRECISION_CONTEXT
        )
    )


def quantile(values: Iterable[float | None], probability: float) -> float | None:
    sorted_values = sorted(
        value for value in values if value is not None and not math.isnan(value)
    )
    return (
        sorted_values[math.ceil(probability * len(sorted_values)) - 1]
        if sorted_values
        else None
    )


def fences(values: Sequence[float | None]) -> tuple[float, float]:
    q1 = quantile(values, 0.25)
    q3 = quantile(values, 0.75)
    return (q1, q3) if q1 == q3 else (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))


def compute_numeric_stats(values: Sequence[float | None]) -> dict:
    non_null = _sort_non_null(values)
    mean, stddev, skew, kurtosis = (
        x and round(x, 10) for x in _moments([*map(float, non_null)])
    )
    min_value, max_value = (non_null[0], non_null[-1]) if non_null else (None, None)
    stats = dict(
        mean=mean,
        stddev=stddev,
        min=min_value,
        max=max_value,
        median=quantile(non_null, 0.5),
    )
    stats.update(skew=skew, kurtosis=kurtosis)
    return {
        "null_count": len(values) - len(non_null),
        **{name: round_one_decimal(x) for name, x in stats.items()},
    }


def compute_outlier_stats(values: Sequence[float | None]) -> dict:
    """Return the count, min and max of a column's outliers, or an empty dict if there are none."""
    non_null = _sort_non_null(values)
    if quantile(non_null, 0.5) is None:
        return {}
    lower, upper = fences([*map(float, non_null)])
    outliers = [
        round_one_decimal(value)
        for value in non_null
        if not lower <= float(value) <= upper
    ]
    return (
        {
            "num_outliers": len(outliers),
            "min_outlier": outliers[0],
            "max_outlier": outliers[-1],
        }
        if outliers
        else {}
    )


def top_values(values: Iterable[object]) -> list[tuple[object, int]]:
    ranked = sorted(
        Counter(values).items(),
        key=lambda pair: (-pair[1], pair[0] is not None, as_text(pair[0])),
    )
    return ranked[:5]


def compute_text_stats(values: Sequence[str | None]) -> dict:
    lengths = [len(value) for value in values if value is not None]
    return {
        "null_count": values.count(None),
        "distinct_count": len(set(values) - {None}),
        "min_length": min(lengths, default=None),
        "max_length": max(lengths, default=None),
        "most_occurred": top_values(values)[0][0] if values else None,
    }


def build_report(
    columns: Sequence[str], records: Sequence[Sequence[str | None]]
) -> dict:
    """Build the expected JSON report, excluding ``job_info``, from records already split into fields."""
    raw = {name: [fields[i] for fields in records] for i, name in enumerate(columns)}
    types = {name: infer_type(values) for name, values in raw.items()}
    typed = {
        name: [parse(value, types[name]) for value in values]
        for name, values in raw.items()
    }
    numeric = [name for name in columns if types[name] in NUMERIC_TYPES]

    def to_json_value(name: str, value: object) -> object:
        return (
            as_text(value) if types[name] in ("decimal", "date", "timestamp") else value
        )

    duplicates = len(records) - len({repr(row) for row in zip(*typed.values())})
    missing = sum(values.count(None) for values in typed.values())
    sections = {
        "numeric_stats": [
            {"column": name, **compute_numeric_stats(typed[name])} for name in numeric
        ],
        "text_stats": [
            {"column": name, **compute_text_stats(raw[name])}
            for name in columns
            if types[name] == "string"
        ],
        "summary": {
            "rows": len(records),
            "columns": len(columns),
            "duplicates": {
                "total_duplicates": duplicates,
                "duplicate_percentage": percent(duplicates, len(records)),
            },
            "missing": {
                "total_missing_cells": missing,
                "missing_percentage": percent(missing, len(records) * len(columns)),
            },
        },
        "sample": [
            {name: to_json_value(name, typed[name][i]) for name in columns}
            for i in range(len(records))[:10]
        ],
        "outliers": [
            {"column": name, **stats}
            for name in numeric
            if (stats := compute_outlier_stats(typed[name]))
        ],
        "value_counts": {
            name: [
                {
                    "value" if name == "count" else name: to_json_value(name, value),
                    "count": count,
                }
                for value, count in top_values(typed[name])
            ]
            for name in columns
            if name not in numeric
        },
    }
    return _stringify_non_finite(sections)


def percent(count: int, total: int) -> float:
    return round(count / total * 100, 1) if total else 0.0


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to its connected component, as a frozenset."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def _sort_non_null(values: Iterable[float | None]) -> list[float]:
    return sorted(
        (value for value in values if value is not None),
        key=lambda x: (math.isnan(x), x),
    )


def _moments(values: Sequence[float]) -> tuple[float | None, ...]:
    n = len(values)
    if not n:
        return None, None, None, None
    if not all(map(math.isfinite, values)):
        return sum(values) / n, math.nan if n > 1 else None, math.nan, math.nan
    mean = sum(map(Fraction, values)) / n
    m2, m3, m4 = (
        sum((Fraction(value) - mean) ** power for value in values) / n
        for power in (2, 3, 4)
    )
    stddev = _sqrt(m2 * n / (n - 1)) if n > 1 else None
    if not m2:
        return float(mean), stddev, None, None
    return (
        float(mean),
        stddev,
        _sqrt(m3**2 / m2**3) * (1 if m3 > 0 else -1),
        float(m4 / m2**2 - 3),
    )


def _sqrt(number: Fraction) -> float:
    return float(
        _HIGH_PRECISION_CONTEXT.divide(number.numerator, number.denominator).sqrt()
    )


def _stringify_non_finite(node: object) -> object:
    if isinstance(node, dict):
        return {key: _stringify_non_finite(value) for key, value in node.items()}
    if isinstance(node, list):
        return [_stringify_non_finite(item) for item in node]
    if isinstance(node, float) and not math.isfinite(node):
        return {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}[repr(node)]
    return node
