"""Column expressions on arrays of spans: structs whose first fields are ``start`` and an exclusive ``end``.

A text can contain a very large number of spans, so every operation here runs in subquadratic time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    element_at,
    flatten,
    floor,
    get,
    length,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    substring,
    transform,
    try_element_at,
    zip_with,
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once rather than for each element of an inner loop."""
    return transform(array(value), lambda evaluated: func(evaluated))[0]


def running_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Appending to an array copies it, so the sums are accumulated in blocks of about sqrt(n) elements.
    """

    def sum_in_blocks(values: Column) -> Column:
        block_size = floor(sqrt(size(values))).cast("int") + 1

        def append_block(blocks: Column, block_index: Column) -> Column:
            previous_total = coalesce(
                try_element_at(try_element_at(blocks, lit(-1)), lit(-1)), lit(0)
            )
            sums = aggregate(
                F.slice(values, block_index * block_size + 1, block_size),
                array(previous_total),
                lambda acc, value: array_append(acc, element_at(acc, -1) + value),
            )
            return array_append(blocks, F.slice(sums, 2, block_size))

        return flatten(
            aggregate(
                sequence(lit(0), block_size - 1),
                array().cast("array<array<long>>"),
                append_block,
            )
        )

    return evaluate_once(numbers, sum_in_blocks)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, in order. Each merged span keeps the other fields of its first span."""

    def merge_sorted(sorted_spans: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
        first_spans = F.filter(
            sorted_spans,
            lambda span, i: coalesce(span["start"] > get(ends, i - 1), lit(True)),
        )
        merged_ends = F.filter(
            ends,
            lambda end, i: coalesce(get(sorted_spans, i + 1)["start"] > end, lit(True)),
        )
        return zip_with(
            first_spans, merged_ends, lambda span, end: span.withField("end", end)
        )

    return evaluate_once(
        sort_array(spans),
        lambda sorted_spans: evaluate_once(
            sort_array(sorted_spans["end"]),
            lambda ends: merge_sorted(sorted_spans, ends),
        ),
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of ``spans``, which must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def replace_spans(
    text: Column,
    spans: Column,
    replacement: Callable[[Column], Column] = lambda span: lit(""),
) -> Column:
    """Replace each byte range from ``merge_spans`` with ``replacement(span)``, leaving the rest of ``text`` unchanged."""

    def splice(data: Column, byte_ranges: Column) -> Column:
        def get_text_before(index: Column, end: Column) -> Column:
            start = coalesce(get(byte_ranges, index - 1)["end"], lit(0))
            return substring(data, start + 1, end - start).cast("string")

        segments = transform(
            byte_ranges,
            lambda span, i: concat(
                get_text_before(i, span["start"]), replacement(span)
            ),
        )
        return concat(
            array_join(segments, ""), get_text_before(size(byte_ranges), length(data))
        )

    return evaluate_once(
        text.cast("binary"),
        lambda data: evaluate_once(
            spans, lambda byte_ranges: splice(data, byte_ranges)
        ),
    )
