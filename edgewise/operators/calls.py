"""Operators on a log of query calls, each processing the whole log in one plan.

A call has ``call_id``, ``caller_id``, ``called_at``, ``query_language``, ``query_text`` and
``parameters`` as JSON, and may be logged more than once. Query text is matched as data and never
executed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lit,
    regexp_extract,
    size,
    when,
)
from pyspark.sql.types import ArrayType

from edgewise.functions import json
from edgewise.functions.text import query_shape
from edgewise.graph import PropertyGraph
from edgewise.plans.frames import quoted, union_all
from edgewise.plans.scratch import stage
from edgewise.plans.skew import skew_safe_join

LANGUAGES = ("gremlin", "cypher")

# Substrings that indicate a host-language code injection attempt in a Gremlin query.
FORBIDDEN_FRAGMENTS = ("System.", "java.", "eval(", "constructor")

# Regex character class for ECMAScript whitespace and line terminators.
WHITESPACE_PATTERN = (
    r"[\t\n\x0B\f\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"
)

# Error type and message for each rejection verdict.
REJECTION_ERRORS = {
    "bad_arguments": (
        "InvalidArguments",
        "A call needs query text, the language gremlin or cypher, and parameters as a JSON object",
    ),
    "not_traversal": ("NotATraversal", "A Gremlin query must begin with 'g.'"),
    "unsafe": (
        "UnsafeQuery",
        "The Gremlin query holds text that could reach the host language",
    ),
}


def validate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate and validate calls, adding ``verdict`` and ``parameter_count``.

    The verdict is 'accepted' or a key of ``REJECTION_ERRORS``. Rejected calls also have ``error``
    and ``error_type`` set. Null parameters default to an empty object.
    """
    df = calls.distinct().withColumn("parameters", expr("coalesce(parameters, '{}')"))
    df = json.with_json_object(df, "_values", "parameters")
    text = col("query_text")
    language = col("query_language")
    is_well_formed = coalesce(language.isin(*LANGUAGES), lit(False))
    is_well_formed &= text.isNotNull() & isnotnull("_values")
    verdict = (
        when(~is_well_formed, "bad_arguments")
        .when(language != "gremlin", "accepted")
        .when(~text.rlike(rf"\A{WHITESPACE_PATTERN}*g\."), "not_traversal")
        .when(text.rlike("|".join(map(re.escape, FORBIDDEN_FRAGMENTS))), "unsafe")
        .otherwise("accepted")
    )
    parameter_count = when(is_well_formed, size(json.members("_values")).cast("bigint"))
    rejection_error = coalesce(
        *(
            when(col("verdict") == name, lit([*error]))
            for name, error in REJECTION_ERRORS.items()
        )
    )
    return (
        df.withColumns({"verdict": verdict, "parameter_count": parameter_count})
        .withColumns({"error_type": rejection_error[0], "error": rejection_error[1]})
        .drop("_values")
    )


def build_error_envelopes(failed_calls: DataFrame) -> DataFrame:
    """Format calls with ``error`` and ``error_type`` as ``{call_id, data: [], metadata}`` rows."""
    return failed_calls.selectExpr(
        "call_id",
        "CAST(array() AS array<string>) AS data",
        "struct(error, error_type) AS metadata",
    )


def extract_requested_ids(calls: DataFrame, traversal: str) -> DataFrame:
    """Return distinct (``call_id``, ``id``) pairs from the ``ids`` parameter of matching calls.

    The result is materialised so that Spark knows whether it is small enough to broadcast, which
    avoids shuffling the graph.
    """
    lookups = _filter_gremlin_calls(calls).where(col("query_text") == traversal)
    lookups = lookups.select("call_id", "parameters").distinct()
    lookups = json.with_json_object(lookups, "given", "parameters")
    ids = array_distinct(json.as_strings(json.member("given", "ids")))
    return stage(lookups.select("call_id", explode(ids).alias("id")))


def answer_count_traversals(
    graph: PropertyGraph, calls: DataFrame, properties: Sequence[str]
) -> DataFrame:
    """Evaluate calls of the form ``g.V()[.hasLabel('L')][.has('P',value)][.limit(N)][.count()]``.

    P is one of the given text properties. Vertex counts are aggregated once by label, property and
    value, then joined to the calls, so no call needs its own graph scan. A call with a missing
    parameter is marked ``failed`` with an error; the others get ``row_count`` and ``count_value``.
    """
    pattern = (
        r"\Ag\.V\(\)(?:\.hasLabel\('([A-Za-z]+)'\))?"
        rf"(?:\.has\('({'|'.join(map(re.escape, properties))})',value\))?"
        r"(?:\.limit\(([0-9]{1,9})\))?(\.count\(\))?\z"
    )
    parsed_cols = {
        name: regexp_extract("query_text", pattern, group)
        for group, name in enumerate(("label", "property", "most", "counting"), start=1)
    }
    matching_calls = _filter_gremlin_calls(calls).where(
        col("query_text").rlike(pattern)
    )
    matching_calls = (
        matching_calls.select("call_id", "query_text", "parameters")
        .distinct()
        .withColumns(parsed_cols)
    )
    value = json.member("given", "value")
    has_filter = col("property") != ""
    requests = json.with_json_object(
        matching_calls, "given", when(has_filter, col("parameters"))
    ).select(
        "call_id",
        *parsed_cols,
        when(has_filter, json.as_string(value)).otherwise("").alias("value"),
        (has_filter & ~json.is_present(value)).alias("failed"),
    )
    vertex_counts = _count_matching_vertices(graph, properties)
    requests_with_counts = skew_safe_join(
        requests, vertex_counts, ["label", "property", "value"], "left"
    )
    limited_count = "least(coalesce(matches, 0), try_cast(most AS bigint))"
    return requests_with_counts.selectExpr(
        "call_id",
        "failed",
        f"CASE WHEN failed THEN NULL WHEN counting = '' THEN {limited_count} ELSE 1 END AS row_count",
        f"if(failed OR counting = '', NULL, {limited_count}) AS count_value",
        "if(failed, 'The parameter value is missing or null', NULL) AS error",
        "if(failed, 'MissingParameter', NULL) AS error_type",
    )


def _count_matching_vertices(
    graph: PropertyGraph, properties: Sequence[str]
) -> DataFrame:
    """Count vertices by label, property and value. An empty label or property is a wildcard."""
    property_types = graph.property_types(graph.mapping.vertices)
    vertices = graph.vertices()
    property_dfs = [vertices.selectExpr("label", "'' AS property", "'' AS value")]
    for name in properties:
        value = col(quoted(name))
        if isinstance(property_types[name], ArrayType):
            value = explode(array_distinct(value))
        property_dfs.append(
            vertices.select("label", lit(name).alias("property"), value.alias("value"))
        )
    return (
        union_all(property_dfs)
        .selectExpr("explode(array(label, '')) AS label", "property", "value")
        .groupBy("label", "property", "value")
        .agg(count("*").alias("matches"))
    )


def summarise_query_shapes(calls: DataFrame) -> DataFrame:
    """Return the call count, distinct caller count and latest call time per language and shape."""
    supported_calls = calls.where(col("query_language").isin(*LANGUAGES)).where(
        "query_text IS NOT NULL"
    )
    shape = query_shape("query_text").alias("shape")
    return (
        supported_calls.select(
            "call_id", "caller_id", "called_at", "query_language", shape
        )
        .distinct()
        .groupBy("query_language", "shape")
        .agg(
            count("*").alias("calls"),
            count_distinct("caller_id").alias("callers"),
            F.max("called_at").alias("last_called_at"),
        )
    )


def _filter_gremlin_calls(calls: DataFrame) -> DataFrame:
    return calls.where("query_language = 'gremlin'")
