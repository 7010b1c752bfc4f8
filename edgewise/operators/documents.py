"""Parse and analyse a log of fetched schema documents.

A fetch has ``fetch_id``, ``graph_name``, ``fetched_at``, ``http_status`` and a ``body`` that should
be ``{nodes: [{label, count, properties}], relationships: [{type, count, properties}]}``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    flatten,
    from_json,
    isnull,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from edgewise.functions import json
from edgewise.graph import PropertyGraph
from edgewise.operators.summary import catalog, summarise_graph
from edgewise.plans.frames import union_all
from edgewise.plans.ordering import PreviousValue, RunningTotal, with_ordered_scans
from edgewise.plans.scratch import stage
from edgewise.plans.skew import top_n_per_group

# Maps each element kind to its array in the document and the field that holds an entry's label.
_SECTIONS = {"vertex": ("nodes", "label"), "edge": ("relationships", "type")}

_FACT_SCHEMA = "kind string, label string, property string"


def read_fetches_from_files(
    spark: SparkSession, path: str, graph_name: str
) -> DataFrame:
    """Read a graph's document files as fetches, with their ``location`` and modification time."""
    return spark.read.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("fetch_id"),
        lit(graph_name).alias("graph_name"),
        expr("convert_timezone('UTC', _metadata.file_modification_time) AS fetched_at"),
        lit(200).alias("http_status"),
        col("value").alias("body"),
        col("_metadata.file_path").alias("location"),
    )


def _parse_fetches(fetches: DataFrame) -> DataFrame:
    """Add the parsed ``entries``, and an ``error`` of 'http' or 'json' for failed fetches."""
    is_http_ok = expr("coalesce(http_status BETWEEN 200 AND 299, false)")
    parsed_df = json.with_json_object(
        fetches, "document", when(is_http_ok, col("body"))
    )
    error = when(~is_http_ok, "http").when(isnull("document"), "json")
    entries = concat(*(_parse_section(kind) for kind in _SECTIONS))
    return parsed_df.withColumns({"error": error, "entries": entries}).drop("document")


def _parse_section(kind: str) -> Column:
    section, label_field = _SECTIONS[kind]

    def parse_entry(element: Column, index: Column) -> Column:
        return struct(
            lit(kind).alias("kind"),
            (index + 1).alias("entry_no"),
            json.as_string(json.member(element, label_field)).alias("label"),
            json.as_integer(json.member(element, "count")).alias("elements"),
            json.as_strings(json.member(element, "properties")).alias("names"),
        )

    return transform(
        coalesce(json.entries(json.member("document", section)), array()), parse_entry
    )


def explode_document_entries(fetches: DataFrame) -> DataFrame:
    """Return one row per fetch and entry, with null for missing or wrongly typed fields.

    A fetch without entries produces one row with a null ``kind``; ``error`` distinguishes a failed
    fetch from an empty document. ``body`` is retained only for failed fetches.
    """
    return (
        _parse_fetches(fetches)
        .withColumn("body", expr("if(error IS NULL, NULL, body)"))
        .selectExpr("* EXCEPT (entries)", "inline_outer(entries)")
        .selectExpr(
            "* EXCEPT (names)",
            "if(exists(names, n -> n IS NULL), NULL, names) properties",
        )
    )


def describe_graphs(
    fetches: DataFrame, graphs: Sequence[PropertyGraph] = ()
) -> DataFrame:
    """Return the labels and counts of every graph in the log, based on its latest fetch.

    If that fetch failed, ``reason`` says why, and the counts are computed from the graph itself if
    it is in ``graphs``. Otherwise the graph gets a single row with ``error`` and ``error_type``.
    ``source`` is 'document', 'computed' or 'error' accordingly.
    """
    latest_fetches = top_n_per_group(
        fetches, ["graph_name"], [desc("fetched_at"), desc("fetch_id")], 1
    )
    summaries = stage(
        explode_document_entries(latest_fetches).selectExpr(
            "graph_name",
            "fetch_id",
            "if(error IS NULL, 'document', 'error') AS source",
            "kind",
            "label",
            "elements",
            """CASE error
                WHEN 'http' THEN coalesce('the status was ' || http_status, 'nothing answered')
                WHEN 'json' THEN 'the body is not a JSON object'
            END AS reason""",
            "'The graph cannot be described: ' || reason AS error",
            "decode(error, 'http', 'HttpError', 'json', 'JsonError') AS error_type",
        )
    )
    fallback_dfs = []
    for graph in graphs:
        is_this_graph = col("graph_name") == graph.mapping.name
        failure = summaries.where(is_this_graph).where("source = 'error'").first()
        if failure is not None:
            summaries = summaries.where(~is_this_graph)
            context = {
                name: lit(failure[name])
                for name in ("graph_name", "fetch_id", "reason")
            }
            label_counts = summarise_graph(graph).where("label IS NOT NULL")
            fallback_dfs.append(
                label_counts.withColumns(context | {"source": lit("computed")})
            )
    return union_all([summaries, *fallback_dfs])


def drift(fetches: DataFrame) -> DataFrame:
    """Return labels and properties 'added' or 'removed' since a graph's last successful fetch."""
    # Serialise to JSON strings so that Spark's set operations hash instead of comparing all pairs.
    facts_sql = """array_distinct(flatten(transform(
        filter(entries, e -> e.label IS NOT NULL),
        e -> transform(
            array_append(coalesce(e.names, array()), NULL),
            name -> to_json(named_struct('kind', e.kind, 'label', e.label, 'property', name))
        )
    )))"""
    documents = (
        _parse_fetches(fetches)
        .where("error IS NULL")
        .withColumn("facts", expr(facts_sql))
    )
    lagged_df = with_ordered_scans(
        documents.select("graph_name", "fetched_at", "fetch_id", "facts"),
        ["graph_name"],
        ["fetched_at", "fetch_id"],
        sized_like=fetches,
        earlier=PreviousValue("facts"),
    )
    return (
        lagged_df.selectExpr(
            "fetch_id",
            "graph_name",
            "stack(2, 'added', array_except(facts, earlier),"
            " 'removed', array_except(earlier, facts)) AS (drift, changed)",
        )
        .selectExpr("fetch_id", "graph_name", "drift", "explode(changed) AS text")
        .withColumn("fact", from_json("text", _FACT_SCHEMA))
        .select("fetch_id", "fact.*", "graph_name", "drift")
    )


def audit(fetches: DataFrame, graph: PropertyGraph) -> DataFrame:
    """Reconcile each successfully parsed document of a graph with the graph's data, per label.

    ``claimed`` and ``actual`` are the two counts, null when the label is missing on that side.
    ``undocumented`` lists properties only in the graph, and ``unknown`` those only in the document.
    """
    actual_df = (
        catalog(graph)
        .groupBy("kind", "label", col("elements").alias("actual"))
        .agg(collect_list("property").alias("held"))
    )
    # Add a placeholder per declared label to every document, so that omitted labels are reported.
    placeholders = ", ".join(
        f"struct('{s.kind}' kind, '{s.label}' label)" for s in graph.mapping.sources
    )
    documents = _parse_fetches(
        fetches.where(col("graph_name") == graph.mapping.name)
    ).where("error IS NULL")
    entry_dfs = [
        documents.selectExpr("fetch_id", f"inline({e})")
        for e in ("entries", f"array({placeholders})")
    ]
    return (
        union_all(entry_dfs)
        .where("label IS NOT NULL")
        .groupBy("fetch_id", "kind", "label")
        .agg(
            F.max("elements").alias("claimed"),
            flatten(collect_list("names")).alias("named"),
        )
        # Safe to broadcast: one row per declared label.
        .join(broadcast(actual_df), ["kind", "label"], "left")
        .withColumns(
            {"named": array_compact("named"), "held": coalesce("held", array())}
        )
        .selectExpr(
            *("fetch_id", "kind", "label", "claimed", "actual"),
            "sort_array(array_except(held, named)) AS undocumented",
            "sort_array(array_except(named, held)) AS unknown",
        )
    )


def find_outages(fetches: DataFrame) -> DataFrame:
    """Return each run of consecutive failed fetches per graph, with its recovery time, if any."""
    statuses = _parse_fetches(fetches).select(
        "graph_name", "fetched_at", "fetch_id", "error"
    )
    timelines = with_ordered_scans(
        statuses,
        ["graph_name"],
        ["fetched_at", "fetch_id"],
        sized_like=fetches,
        successes=RunningTotal("int(error IS NULL)"),
    )
    return (
        timelines.groupBy("graph_name", expr("successes - int(error IS NULL) AS run"))
        .agg(
            F.min("fetched_at").alias("began_at"),
            expr("max(fetched_at) FILTER (WHERE error IS NULL) AS ended_at"),
            expr("count_if(error = 'http') AS failed_requests"),
            expr("count_if(error = 'json') AS bad_bodies"),
        )
        .where("failed_requests + bad_bodies > 0")
        .drop("run")
    )
