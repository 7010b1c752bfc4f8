"""Build vertex and edge records. ``prefix`` is the path of the struct containing the element."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, expr, lit, struct
from pyspark.sql.types import DataType

from edgewise.functions.values import to_json_safe, normalize_value
from edgewise.plans.frames import quoted


def vertex_labels(columns: Collection[str], prefix: str = "") -> Column:
    """Return a vertex's labels as an array, from ``_labels`` if available, otherwise ``label``."""
    fallback = f"array({prefix}label)"
    return expr(
        f"coalesce({prefix}_labels, {fallback})" if "_labels" in columns else fallback
    )


def node(properties: Column, columns: Collection[str], prefix: str = "") -> Column:
    """Build an ``{id, labels, properties}`` struct from a vertex row with the given columns."""
    labels = vertex_labels(columns, prefix).alias("labels")
    return struct(expr(f"{prefix}id AS id"), labels, properties.alias("properties"))


def relationship(properties: Column | None, prefix: str = "") -> Column:
    """Build an ``{id, type, startNodeId, endNodeId}`` edge struct with optional ``properties``."""
    edge = expr(
        f"struct({prefix}id AS id, {prefix}type AS type,"
        f" {prefix}start_id AS startNodeId, {prefix}end_id AS endNodeId)"
    )
    return edge if properties is None else edge.withField("properties", properties)


def properties_struct(
    types: Mapping[str, DataType], columns: Collection[str], prefix: str = ""
) -> Column:
    """Build a struct of normalized property values, using null for missing columns."""
    if not types:
        # Spark's file formats don't support empty structs.
        return create_map().cast("map<string,string>")
    values = {
        name: (
            col(prefix + quoted(name)) if name in columns else lit(None).cast(data_type)
        )
        for name, data_type in types.items()
    }
    return struct(
        *(normalize_value(values[name], types[name]).alias(name) for name in types)
    )


def to_json_record(
    kind: str, types: Mapping[str, DataType], columns: Collection[str]
) -> Column:
    """Build a vertex or edge record with the given properties converted to JSON-safe values."""
    fields = (
        to_json_safe(col(quoted(name)), dtype).alias(name)
        for name, dtype in types.items()
    )
    properties = struct(*fields)
    return node(properties, columns) if kind == "vertex" else relationship(properties)
