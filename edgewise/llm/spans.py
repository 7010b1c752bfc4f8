"""Column expressions for offsets and spans within a row's text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once, which Spark doesn't guarantee in lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the cumulative results of ``combine`` over an integer array, starting from zero.

    Appending copies the array, so results are accumulated in blocks of about sqrt(n) elements.
    """
    zero = array(lit(0)).cast("array<int>")

    def add_value(acc: Column, value: Column) -> Column:
        return concat(acc, array(combine(element_at(acc, -1), value)))

    def add_block(blocks: Column, block: Column) -> Column:
        carry = F.slice(element_at(blocks, -1), -1, 1)
        return concat(blocks, array(aggregate(block, carry, add_value)))

    def scan(items: Column) -> Column:
        block_size = sqrt(size(items)).cast("int") + 1
        starts = sequence(lit(1), greatest(size(items), lit(1)), block_size)
        blocks = transform(starts, lambda start: F.slice(items, start, block_size))
        scanned = aggregate(blocks, array(zero).cast("array<array<int>>"), add_block)
        return flatten(transform(scanned, lambda block: F.slice(block, 2, block_size)))

    return let(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the ``start`` and ``end`` code point offsets of leftmost non-overlapping regex matches.

    The pattern must not match the empty string.
    """

    def compute_spans(lengths: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(lengths))
        deltas = zip_with(gaps, lengths, lambda gap, length: F.length(gap) + length)
        ends = prefix_scan(deltas, lambda acc, delta: acc + delta)
        spans = zip_with(ends, lengths, lambda end, length: span(end - length, end))
        return when(size(lengths) > 0, spans).otherwise(array())

    matches = regexp_extract_all(text, lit(pattern), 0)
    return let(transform(matches, lambda match: F.length(match)), compute_spans)


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def find_span_gaps(spans: Column, text_length: Column) -> Column:
    """Return the gaps before, between and after the merged spans, up to ``text_length``.

    The spans must be sorted by start. The first and last gaps may be empty.
    """

    def compute_gaps(sorted_spans: Column) -> Column:
        running_max_ends = concat(
            array(lit(0)), prefix_scan(sorted_spans["end"], greatest)
        )
        gaps = zip_with(
            running_max_ends, concat(sorted_spans["start"], array(text_length)), span
        )
        return F.filter(
            gaps, lambda gap, i: (gap.start < gap.end) | i.isin(0, size(sorted_spans))
        )

    return let(spans, compute_gaps)
