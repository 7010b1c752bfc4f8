"""Convert exports from other graph systems into plain records and typed tables.

A raw record has ``record_id``, ``result_id`` and ``entries``. Each entry is a ``{name, raw}`` pair
for one column, holding JSON in a Bolt client's format for nodes, relationships, paths and
low/high integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline

from edgewise.functions import nested
from edgewise.functions.times import from_micros
from edgewise.plans.skew import skew_safe_join

# 2100-01-01 in epoch seconds. Larger values are assumed to use a different unit.
_MAX_EPOCH_SECONDS = 4_102_444_800


def convert_records(records: DataFrame) -> DataFrame:
    """Add columns for each record's plain JSON, its element counts and any parse ``error``."""
    converted = records.withColumn("_plain", nested.plain_record("entries"))
    return converted.select(*records.columns, "_plain.*")


def extract_elements(records: DataFrame) -> DataFrame:
    """Return one row per node or relationship found at any depth in the records.

    Each row has the element's distinct ``labels``, its minimum ``start_id`` and ``end_id``, and the
    number of ``records`` containing it. Elements are deduplicated within each record, so these
    aggregates combine map-side before the shuffle, even for hot keys.
    """
    return (
        records.select(inline(nested.graph_elements("entries")))
        .selectExpr(
            "* EXCEPT (labels)", "posexplode_outer(labels) AS (position, label)"
        )
        .groupBy("kind", "element_id")
        .agg(
            expr("sort_array(collect_set(label)) AS labels"),
            F.min("start_id").alias("start_id"),
            F.min("end_id").alias("end_id"),
            expr("count_if(coalesce(position, 0) = 0) AS records"),
        )
    )


def import_vertices(exports: DataFrame) -> DataFrame:
    """Deduplicate a vertex export, extract typed columns and set a ``reason`` on rejected rows.

    Conflicting rows for the same ``vertex_id`` are all rejected, since none takes precedence.
    """
    validated = exports.distinct().selectExpr(
        "*",
        """CASE WHEN vertex_id IS NULL THEN 'missing_id'
                WHEN coalesce(label, '') = '' THEN 'missing_label' END AS reason""",
    )
    conflicts = (
        validated.where("reason IS NULL")
        .groupBy("vertex_id")
        .count()
        .where("count > 1")
    )
    seconds = "get(array_compact(properties.created_at), 0)"
    valid_seconds = f"if({seconds} BETWEEN 0 AND {_MAX_EPOCH_SECONDS}, {seconds}, NULL)"
    return skew_safe_join(validated, conflicts, "vertex_id", "left").select(
        "vertex_id",
        "label",
        expr("get(array_compact(properties.name), 0) AS name"),
        expr("coalesce(array_compact(properties.type), array()) AS types"),
        from_micros(f"{valid_seconds} * 1000000").alias("created_at"),
        "properties",
        expr("coalesce(reason, if(count > 1, 'conflicting_rows', NULL)) AS reason"),
    )
