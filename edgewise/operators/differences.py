"""Diff two snapshots of a vertex or edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    StructField,
    TimestampNTZType,
)

from edgewise.functions.times import format_iso_timestamp
from edgewise.plans.frames import quoted

_CHANGE_SCHEMA = (
    "struct<field: string, change: string, old_values: array<string>, new_values: array<string>,"
    " old_number: double, new_number: double>"
)


def diff_snapshots(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return one row per added or removed ``element_id`` (null ``field``) and per differing field.

    The key must be unique in each snapshot. Every other column is compared as a field, and the
    fields of a missing element count as null. ``change`` is added, removed or changed.
    Floating-point fields are reported in ``old_number`` and ``new_number``, all others as string
    arrays in ``old_values`` and ``new_values``. NaN equals NaN, and 0.0 equals -0.0.
    """
    old_df, new_df = (
        df.selectExpr(
            f"{quoted(key)} AS element_id", f"struct(* EXCEPT ({quoted(key)})) {alias}"
        )
        for df, alias in (
            (before, "old"),
            (after.select(*map(quoted, before.columns)), "new"),
        )
    )
    element_change = when(isnull("old"), "added").when(isnull("new"), "removed")
    changes = [struct(lit(None), element_change, *[lit(None)] * 4)]
    changes += [_diff_field(field) for field in old_df.schema["old"].dataType]
    return (
        old_df.join(new_df, "element_id", "full")
        .where("old IS DISTINCT FROM new")
        .select(
            "element_id",
            inline(array(*(change.cast(_CHANGE_SCHEMA) for change in changes))),
        )
        .where("change IS NOT NULL")
    )


def _diff_field(field: StructField) -> Column:
    old, new = (col(version).getField(field.name) for version in ("old", "new"))
    change = (
        when(old.eqNullSafe(new), None)
        .when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
    )
    null_padding = [lit(None)] * 2
    if isinstance(field.dataType, DoubleType | FloatType):
        return struct(lit(field.name), change, *null_padding, old, new)
    string_arrays = (_to_string_array(value, field.dataType) for value in (old, new))
    return struct(lit(field.name), change, *string_arrays, *null_padding)


def _to_string_array(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return value
    text = (
        format_iso_timestamp(value, digits=6)
        if isinstance(data_type, TimestampNTZType)
        else value
    )
    return when(value.isNotNull(), array(text))
