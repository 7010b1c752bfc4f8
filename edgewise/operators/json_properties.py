"""Flatten and profile properties that contain free-form JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, inline, isnotnull, when

from edgewise.functions import json, nested


def explode_json_members(df: DataFrame, key: str, json_col: str) -> DataFrame:
    """Return one row per key and top-level JSON object member, with its value in a typed column."""

    def cast_value(sql_type: str, *json_types: str) -> Column:
        return when(col("json_type").isin(*json_types), col("value").cast(sql_type))

    return (
        json.with_json_object(df.select(key, json_col), "document", json_col)
        .select(key, explode(json.members("document")).alias("member_name", "value"))
        .withColumn("json_type", json.json_type("value"))
        .select(
            key,
            "member_name",
            "json_type",
            cast_value("string", "string", "boolean").alias("text_value"),
            cast_value("bigint", "integer").alias("int_value"),
            cast_value("double", "float").alias("double_value"),
        )
    )


def count_json_paths(df: DataFrame, json_col: str) -> DataFrame:
    """Return the row ``count`` for every nested ``json_path`` and ``json_type``.

    Strings that are not JSON objects are counted under the path ``$`` and the type 'invalid'.
    """
    invalid_entry = expr("array(struct('$' AS json_path, 'invalid' AS json_type))")
    return (
        df.where(isnotnull(json_col))
        .select(inline(coalesce(nested.typed_paths(json_col), invalid_entry)))
        .groupBy("json_path", "json_type")
        .count()
    )
