"""Strict JSON parsing and lossless JSON serialization, evaluated in the JVM.

Values are parsed as VARIANT, which preserves their JSON type: ``"7"`` isn't ``7``, ``7.0`` isn't an
integer, and integers stay exact beyond 2^53.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    is_variant_null,
    isnotnull,
    regexp_extract,
    schema_of_variant,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from edgewise.plans.frames import literal

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}

# Approximate limits beyond which Spark's parser rejects valid JSON. The first applies to nesting
# depth and digits per number, the second to member name length.
_MAX_PARSER_DEPTH = 990
_MAX_NAME_LENGTH = 50_000
# Spark traverses values recursively, and three times this depth overflows a task's stack.
_MAX_VALUE_DEPTH = 500
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"|[-0-9][-+.eE0-9]*+|[a-z]++|.'


def with_json_object(df: DataFrame, output_col: str, text: Column | str) -> DataFrame:
    """Parse ``text`` into a VARIANT column, which is null unless the text is a valid JSON object.

    Duplicate keys keep their last value. This requires a Spark session setting, which is enabled
    here and left on because it is read only at execution time. Objects that exceed Spark's parser
    limits also keep all their content. VARIANT depth is limited, so arrays and objects nested more
    than 500 levels deep are stored as JSON strings.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the text in
    # an array with its own hash, which is the second element only if the text is exactly one value.
    wrapped = "concat('[', _text, ',', string(xxhash64(_text)), ']')"
    tokens = f"regexp_extract_all({wrapped}, {literal(_TOKEN_PATTERN)}, 0)"
    may_exceed_limits = f"""octet_length(_text) > {_MAX_PARSER_DEPTH} AND (
        length(_text) - length(translate(_text, '[{{', '')) > {_MAX_PARSER_DEPTH}
        OR _text RLIKE '[-+.eE0-9]{{{_MAX_PARSER_DEPTH}}}'
        OR length(_text) > {_MAX_NAME_LENGTH} AND exists({tokens}, t -> length(t) > {_MAX_NAME_LENGTH})
    )"""
    fallback = f"if({may_exceed_limits}, {_parse_tokens_sql(tokens)}, NULL)"
    parsed = expr(f"coalesce(try_parse_json({wrapped}), {fallback})")
    parsed = when(col("_text").rlike(r"\A[ \t\r\n]*\{"), parsed)
    is_single_value = try_variant_get("_sealed", "$[1]", "bigint") == xxhash64("_text")
    # The generator blocks predicate pushdown, so downstream filters don't parse the text again.
    return (
        df.withColumn("_text", col(text) if isinstance(text, str) else text)
        .withColumn("_sealed", explode(array(parsed)))
        .withColumn(
            output_col,
            when(is_single_value, try_variant_get("_sealed", "$[0]", "variant")),
        )
        .drop("_text", "_sealed")
    )


def _parse_tokens_sql(tokens: str) -> str:
    """Build SQL that parses JSON tokens into a VARIANT, one nesting level at a time.

    The accumulator is a stack of open containers, innermost first. Each frame holds ``items``
    (alternating keys and values for objects), the raw ``text``, and a ``shape``. The shape has a
    short placeholder for each item and is valid JSON if and only if the container is.
    """

    def append_to_frame(level: int, items: str, text: str, shape: str) -> str:
        suffixes = {"items": items, "text": text, "shape": shape}
        fields = ", ".join(
            f"nest[{level}].{name} || {sql} {name}" for name, sql in suffixes.items()
        )
        return f"array(struct({fields})) || slice(nest, {level + 2}, size(nest))"

    empty_items = "CAST(array() AS array<variant>)"
    is_number = "token RLIKE '^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][-+]?[0-9]+)?$'"
    rounded = "replace(string(double(token)), 'Infinity', '1e999')"
    safe_token = (
        f"if(length(token) > {_MAX_PARSER_DEPTH} AND {is_number}, {rounded}, token)"
    )
    scalar = f"try_variant_get(try_parse_json('[' || {safe_token} || ']'), '$[0]', 'variant')"
    placeholder = f"""if({scalar} IS NULL, '?', if(token LIKE '"%', '""', ' 0'))"""

    # Search the keys in reverse so that duplicate keys keep their last value.
    keys = (
        "CAST(filter(reverse(nest[0].items), (item, n) -> n % 2 = 1) AS array<string>)"
    )
    value = "element_at(nest[0].items, int(1 - 2 * array_position(names, name)))"
    member_map = (
        f"map_from_entries(transform(array_distinct(names), name -> (name, {value})))"
    )
    is_valid = "try_parse_json(nest[0].shape || token) IS NOT NULL"
    container = f"""CASE
        WHEN NOT {is_valid} THEN NULL
        WHEN size(nest) > {_MAX_VALUE_DEPTH + 2} THEN CAST(nest[0].text || token AS variant)
        WHEN token = ']' THEN to_variant_object(nest[0].items)
        ELSE transform(array({keys}), names -> to_variant_object({member_map}))[0]
    END"""
    push_frame = (
        f"array(struct({empty_items} AS items, token AS text, token AS shape)) || nest"
    )
    pop_frame = append_to_frame(
        1, f"array({container})", "nest[0].text || token", f"if({is_valid}, ' 0', '?')"
    )
    stack_type = "array<struct<items: array<variant>, text: string, shape: string>>"
    step = f"""CASE
        WHEN token IN ('[', '{{') THEN {push_frame}
        WHEN token IN (']', '}}') AND size(nest) > 1 THEN {pop_frame}
        WHEN token RLIKE '^["0-9a-z-]' THEN {append_to_frame(0, f"array({scalar})", "token", placeholder)}
        ELSE {append_to_frame(0, empty_items, "token", "token")}
    END"""
    return f"""aggregate(
        {tokens},
        CAST(array(({empty_items}, '', '')) AS {stack_type}),
        (nest, token) -> {step},
        nest -> if(size(nest) = 1 AND nest[0].shape = ' 0', nest[0].items[0], NULL)
    )"""


def member(value: Column | str, name: str) -> Column:
    """Return an object's named member, or null if it is missing or the value isn't an object."""
    return try_variant_get(value, f"$.{name}", "variant")


def members(value: Column | str) -> Column:
    """Return a JSON object as a map from names to values, or null for other types."""
    return try_variant_get(value, "$", "map<string,variant>")


def entries(value: Column | str) -> Column:
    """Return the elements of a JSON array, or null for other types."""
    return try_variant_get(value, "$", "array<variant>")


def json_type(value: Column | str) -> Column:
    """Return the type name: null, boolean, string, array, object, integer (64-bit) or float."""
    type_names = expr(
        "map('VOID', 'null', 'BOOLEAN', 'boolean', 'STRING', 'string', 'ARRAY', 'array',"
        " 'OBJECT', 'object', 'BIGINT', 'integer', 'DECIMAL', 'float', 'DOUBLE', 'float')"
    )
    return type_names[regexp_extract(schema_of_variant(value), "^[A-Z]+", 0)]


def is_present(value: Column | str) -> Column:
    """Return whether the value is neither SQL NULL nor JSON null."""
    return isnotnull(value) & ~is_variant_null(value)


def as_string(value: Column | str) -> Column:
    """Return the value of a JSON string, or null for other types."""
    return _get_if_type(value, "STRING")


def as_integer(value: Column | str) -> Column:
    """Return the value of a JSON integer, or null for other types."""
    return _get_if_type(value, "BIGINT")


def as_strings(value: Column | str) -> Column:
    """Return an array's strings with other elements set to null, or null for non-arrays."""
    return transform(entries(value), as_string)


def to_json_text(value: Column) -> Column:
    """Serialize a struct, map or array to JSON, preserving null fields."""
    return to_json(value, JSON_OPTIONS)


def _get_if_type(value: Column | str, sql_type: str) -> Column:
    return when(
        schema_of_variant(value) == sql_type, try_variant_get(value, "$", sql_type)
    )
