"""Compute label co-occurrence for graphs with multi-label vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode_outer, expr, struct

from edgewise.plans.frames import union_all
from edgewise.plans.scratch import save
from edgewise.plans.skew import skew_safe_join


def compute_label_overlap(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Count the vertices with both ``label_a`` and ``label_b``, and the edges from one to the other.

    Vertices have ``labels``; edges have a ``type``, ``start_labels`` and ``end_labels``. An empty
    array is counted under the null label. Elements are pre-aggregated by their full label sets,
    so only the few aggregated rows are exploded into pairs.
    """

    def explode_label_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
        df = df.withColumn("label_a", explode_outer(left_col))
        return df.withColumn("label_b", explode_outer(right_col))

    metrics = {"total": "coalesce(sum(count), 0)"}
    vertex_counts = save(vertices.groupBy("labels").count(), **metrics)
    edge_counts = save(
        edges.groupBy("start_labels", "end_labels", "type").count(), **metrics
    )
    shared_counts = explode_label_pairs(
        vertex_counts.rows, "labels", "labels"
    ).withColumnRenamed("count", "shared")
    pair_counts = (
        union_all(
            [
                shared_counts,
                explode_label_pairs(edge_counts.rows, "start_labels", "end_labels"),
            ]
        )
        .groupBy("label_a", "label_b")
        .agg(
            expr("coalesce(sum(shared), 0) AS shared_vertices"),
            expr("coalesce(sum(count), 0) AS edges"),
            expr("sort_array(collect_set(type)) AS edge_types"),
        )
    )
    # Wrap the join key in a struct to make the join null-safe.
    label_counts = vertex_counts.rows.selectExpr(
        "explode_outer(labels) AS label_a", "count"
    )
    label_counts = label_counts.groupBy(expr("struct(label_a) AS own")).agg(
        F.sum("count").alias("vertices_a")
    )
    return skew_safe_join(
        pair_counts.withColumn("own", struct("label_a")), label_counts, "own"
    ).selectExpr(
        *("label_a", "label_b", "vertices_a", "shared_vertices", "edges", "edge_types"),
        f"{vertex_counts.metrics['total']}L AS total_vertices",
        f"{edge_counts.metrics['total']}L AS total_edges",
    )
