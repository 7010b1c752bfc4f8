"""Infer candidate keys and foreign keys for tables without a declared mapping."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, explode, expr, row_number
from pyspark.sql.types import IntegralType

from edgewise.plans.frames import quoted, union_all
from edgewise.plans.scratch import stage
from edgewise.sources.tables import Tables, create_local_df


def infer_mapping(
    tables: Tables, table_names: Sequence[str], min_containment: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the keys among the tables' integer columns and the candidate edges referencing them.

    A key is a non-empty, non-null, unique column. A column references another table's key if the
    key contains at least the fraction ``min_containment`` of its distinct values. To avoid
    pairwise column comparisons, an inverted index maps each value to the columns that contain it,
    and values with the same set of columns are aggregated together.
    """
    columns, unpivoted_dfs = [], [
        create_local_df(tables.spark, [], "number int, value bigint")
    ]
    for table in table_names:
        int_cols = [
            f.name for f in tables[table].schema if isinstance(f.dataType, IntegralType)
        ]
        stack_args = ", ".join(
            f"{i}, bigint({quoted(c)})" for i, c in enumerate(int_cols, len(columns))
        )
        if int_cols:
            unpivoted_dfs.append(
                tables[table].selectExpr(
                    f"stack({len(int_cols)}, {stack_args}) AS (number, value)"
                )
            )
        columns += [
            (i, table, f"{table}.{name}")
            for i, name in enumerate(int_cols, len(columns))
        ]
    # Safe to broadcast: this and the other broadcasts below have at most one row per column.
    columns_df = broadcast(
        create_local_df(tables.spark, columns, "number int, owner string, name string")
    )

    value_counts = union_all(unpivoted_dfs).groupBy("value", "number").count()
    profile = stage(
        value_counts.groupBy("value")
        .agg(expr("collect_list(struct(number, count)) AS entries"))
        .selectExpr("value", "sort_array(entries.number) AS holders", "inline(entries)")
        .groupBy("number", "holders")
        .agg(
            expr("count(value) AS distinct_values"),
            expr("sum(if(value IS NULL, 0, count)) AS filled"),
            expr("sum(count) AS row_count"),
        )
    )
    sums = [
        F.sum(name).alias(name) for name in ("distinct_values", "filled", "row_count")
    ]
    column_stats = profile.groupBy("number").agg(*sums).join(columns_df, "number")
    keys = column_stats.where("distinct_values = row_count").selectExpr(
        "number AS holder",
        "owner AS key_owner",
        "name AS to_key",
        "row_count AS key_values",
    )
    numerator, denominator = min_containment.as_integer_ratio()
    rank_window = Window.partitionBy("name").orderBy(desc("coverage"), "to_key")
    edges = (
        profile.withColumn("holder", explode("holders"))
        .groupBy("number", "holder")
        .agg(
            F.sum("distinct_values").alias("found_values"),
            F.sum("filled").alias("edges"),
        )
        .join(broadcast(column_stats), "number")
        .join(broadcast(keys), "holder")
        .where("owner != key_owner AND found_values > 0")
        .where(f"found_values * {denominator} >= distinct_values * {numerator}")
        .withColumn("coverage", expr("found_values / key_values"))
        .withColumn("place", row_number().over(rank_window))
        .selectExpr(
            *(
                "name AS from_column",
                "to_key",
                "distinct_values",
                "found_values",
                "edges",
            ),
            *("filled - edges AS dangling", "coverage", "place"),
        )
    )
    return keys.selectExpr("to_key AS key", "key_values"), edges
