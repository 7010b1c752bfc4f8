"""Type-aware expressions on property values."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    contains,
    convert_timezone,
    isnan,
    lit,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from edgewise.functions.times import format_iso_timestamp

_TYPE_NAMES = (
    (StringType, "string"),
    (BooleanType, "boolean"),
    (IntegralType, "integer"),
    (DecimalType, "decimal"),
    (FractionalType, "double"),
    ((TimestampType, TimestampNTZType), "timestamp"),
    (ArrayType, "list"),
    ((MapType, StructType), "map"),
)

# The Python values that can equal a property of each type.
_NUMERIC_TYPES = (int, float, Decimal)
_COMPARABLE_TYPES = {
    "string": (str,),
    "boolean": (bool,),
    "integer": _NUMERIC_TYPES,
    "decimal": _NUMERIC_TYPES,
    "double": _NUMERIC_TYPES,
    "timestamp": (datetime,),
    "date": (date,),
    "binary": (bytes,),
}

_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "contains": contains,
}


def type_name(data_type: DataType) -> str:
    """The name of a property type in catalogs and listings, which ignores a number's width."""
    names = (name for classes, name in _TYPE_NAMES if isinstance(data_type, classes))
    return next(names, data_type.typeName())


def element_type(data_type: DataType) -> DataType:
    """The type of one value of a property, which may be multi-valued."""
    return data_type.elementType if isinstance(data_type, ArrayType) else data_type


def finite_or_null(number: Column | str) -> Column:
    """The number, or null if it is NaN or infinite."""
    number = col(number) if isinstance(number, str) else number
    return when(F.abs(number) < float("inf"), number)


def matches_any(
    column: Column, data_type: DataType, wanted: Iterable[object]
) -> Column:
    """Whether a property equals one of the values or, as a list, contains one.

    Numbers compare by value. A value of another kind matches nothing, where a plain comparison
    would cast it or fail.
    """
    name = type_name(element_type(data_type))
    fitting = [value for value in wanted if _is_comparable(value, name)]
    if name == "integer":
        # Compared as integers, values stay exact past 2^53 and the filter reaches the scan.
        fitting = [int(v) for v in fitting if -(2**63) <= v < 2**63 and v == int(v)]
    if not fitting:
        return lit(False)
    if isinstance(data_type, ArrayType):
        return arrays_overlap(column, array(*map(_to_literal, fitting)))
    return column.isin(*map(_to_literal, fitting))


def matches_comparison(
    column: Column, data_type: DataType, comparison: str, value: object
) -> Column:
    """Whether a property is =, <, <=, > or >= the value, or 'contains' it as text.

    As in ``holds_any``, a value of another kind never passes. Neither does NaN.
    """
    name = type_name(data_type)
    if comparison == "=":
        return matches_any(column, data_type, [value])
    compare = _COMPARISONS[comparison]
    if not _is_comparable(value, name) or comparison == "contains" and name != "string":
        return lit(False)
    passes = compare(column, _to_literal(value))
    return passes & ~isnan(column) if name == "double" else passes


def _is_comparable(value: object, name: str) -> bool:
    is_truth = isinstance(value, bool)
    return isinstance(value, _COMPARABLE_TYPES.get(name, ())) and is_truth == (
        name == "boolean"
    )


def _to_literal(value: object) -> Column:
    if isinstance(value, datetime) and value.tzinfo is None:
        return lit(value.isoformat()).cast("timestamp_ntz")
    too_large = isinstance(value, int) and abs(value) >= 2**63
    return lit(Decimal(value) if too_large else value)


def normalize_value(column: Column, data_type: DataType) -> Column:
    """A value for a result record: at any depth, integers get 64 bits and times become text."""
    return _map_scalars(column, data_type, {"integer", "timestamp"}, _plain)


def to_json_safe(column: Column, data_type: DataType) -> Column:
    """A value with every NaN and infinity in it made null, as JSON has no such numbers."""
    return _map_scalars(
        column, data_type, {"double"}, lambda number, _: finite_or_null(number)
    )


def _plain(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType):
        return format_iso_timestamp(convert_timezone(None, lit("UTC"), column))
    if isinstance(data_type, TimestampNTZType):
        return format_iso_timestamp(column)
    return column.cast("bigint") if isinstance(data_type, IntegralType) else column


def _map_scalars(
    column: Column,
    data_type: DataType,
    names: set[str],
    convert: Callable[[Column, DataType], Column],
) -> Column:
    """Convert the scalars of the named types, however deep in lists, maps and structs they lie."""

    def inner(value: Column, value_type: DataType) -> Column:
        return _map_scalars(value, value_type, names, convert)

    if not names & _scalar_types(data_type):
        return column
    if isinstance(data_type, ArrayType):
        return transform(column, lambda entry: inner(entry, data_type.elementType))
    if isinstance(data_type, MapType):
        return transform_values(
            column, lambda _, entry: inner(entry, data_type.valueType)
        )
    if isinstance(data_type, StructType):
        fields = [inner(column[f.name], f.dataType).alias(f.name) for f in data_type]
        return when(column.isNotNull(), struct(*fields))
    return convert(column, data_type)


def _scalar_types(data_type: DataType) -> set[str]:
    if isinstance(data_type, ArrayType):
        return _scalar_types(data_type.elementType)
    if isinstance(data_type, MapType):
        return _scalar_types(data_type.valueType)
    if isinstance(data_type, StructType):
        return set().union(*(_scalar_types(field.dataType) for field in data_type))
    return {type_name(data_type)}
