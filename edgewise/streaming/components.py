"""Connected components maintained incrementally from a stream of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.algorithms.components import connected_components
from edgewise.plans.scratch import stage
from edgewise.sources.store import StoreTransaction, Store


def update_components(draft: StoreTransaction, links: DataFrame) -> None:
    """Update the ``components`` table by merging components connected by new links.

    Known endpoints are replaced by their component IDs, so the contracted graph is no larger than
    the batch. Only vertices whose component changes are written; duplicate links have no effect.
    """
    edges = _to_undirected_edges(
        links.selectExpr("src_id AS src", "dst_id AS dst").dropna()
    )
    if "components" not in draft:
        draft.merge("components", connected_components(edges), _min_component_per_id)
        return
    components = draft.read("components")
    merged_df = stage(
        connected_components(_get_cross_component_edges(stage(edges), components))
    )
    # A vertex's stale rows reference components that no longer exist, so the join drops them.
    component_mapping = merged_df.where("component < id").toDF("component", "merged")
    relabeled_df = components.join(component_mapping, "component").selectExpr(
        "id", "merged AS component"
    )
    draft.merge("components", merged_df.union(relabeled_df), _min_component_per_id)


def read_components(store: Store) -> DataFrame:
    """Return each ``id`` seen so far, with the smallest ID connected to it as ``component``."""
    return store.read("components", _min_component_per_id)


def _get_cross_component_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr("explode(array(src, dst)) AS id").distinct()
    assignments = stage(
        _min_component_per_id(components.join(endpoints, "id", "left_semi"))
    )
    for endpoint in ("src", "dst"):
        edges = edges.join(
            assignments.toDF(endpoint, f"{endpoint}_component"), endpoint, "left"
        )
    contracted_edges = edges.where(
        "coalesce(src_component != dst_component, true)"
    ).selectExpr(
        "coalesce(src_component, src) AS src", "coalesce(dst_component, dst) AS dst"
    )
    return _to_undirected_edges(contracted_edges)


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def _min_component_per_id(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.min("component").alias("component"))
