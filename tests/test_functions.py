import random
from datetime import datetime, timedelta
from json import dumps

import pytest
from pyspark.sql.functions import col, lit, replace, to_json

from edgewise.functions import json, text, times, values
from edgewise.operators.json_properties import explode_json_members
from edgewise.session import scoped_settings
from edgewise.sources.tables import create_local_df
from tests.brute_force import json_type, parse_json
from tests.helpers import assert_same_rows
from tests.odd_tables import PROFILES


def generate_corrupted_json(count):
    """Yield sample JSON strings with a few characters randomly inserted, replaced or removed."""
    rng = random.Random(0)
    tokens = [*'{}[]",:\\ \t\n\f0159.eE+-/u\0é', "", "", "null", "true", "\x7f", "\xa0"]
    for _ in range(count):
        document = rng.choice(PROFILES[:7])
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(document))
            document = (
                document[:pos]
                + rng.choice(tokens)
                + document[pos + rng.randint(0, 1) :]
            )
        yield document


def test_json_parsing_is_as_strict_as_standard_library(spark):
    documents = list(enumerate(generate_corrupted_json(20_000)))
    expected = [
        (key, json_type(value))
        for key, document in documents
        if isinstance(members := parse_json(document), dict)
        for value in members.values()
    ]
    members_df = explode_json_members(
        create_local_df(spark, documents, "key int, text string"), "key", "text"
    )
    assert 1000 < len(dict(expected)) < 19_000
    assert_same_rows(members_df.select("key", "json_type"), expected)


def test_json_exceeding_parser_limits_preserves_content(spark):
    def nest_json(depth, inner):
        return '{"k":[1,' * (depth // 2) + inner + "]}" * (depth // 2)

    long_key = "n" * 60_000
    expected = {
        document: document
        for document in [f'{{"a":[],"{long_key}":{nest_json(498, "null")}}}']
    }
    expected[f'{{"{long_key}": 1, "{long_key}": [true, 2.5]}}'] = (
        f'{{"{long_key}":[true,2.5]}}'
    )
    for depth in (1100, 1800):
        expected[nest_json(depth, '"core"')] = nest_json(
            500, dumps(nest_json(depth - 500, '"core"'))
        )
    malformed = ["1true", "{1:2}", "[1}"]
    expected |= {nest_json(1100, inner): None for inner in malformed} | {
        f'{{"{long_key}": 1}} 2': None
    }
    df = create_local_df(spark, zip(expected), "text string")
    parsed_df = json.with_json_object(df, "value", "text").select(
        "text", to_json("value")
    )
    assert dict(parsed_df.collect()) == expected
    members_df = explode_json_members(
        df.selectExpr("*", "len(text) AS n").where("n > 60000"), "n", "text"
    )
    assert sorted(row[2] for row in members_df.collect() if row[1] == long_key) == [
        "array",
        "object",
    ]


def test_json_exceeding_parser_limits_is_parsed_as_strictly(spark):
    documents = [
        f'{{"long": 0.{"0" * 1000}, "own": {payload}}}'
        for payload in generate_corrupted_json(1500)
    ]
    parsed_df = json.with_json_object(
        create_local_df(spark, zip(documents), "text string"), "value", "text"
    )
    shortened_df = json.with_json_object(
        parsed_df, "plain", replace("text", lit("0" * 999))
    )
    payload_cols = (to_json(json.member(name, "own")) for name in ("value", "plain"))
    pairs = shortened_df.select(*payload_cols).collect()
    assert all(actual == expected for actual, expected in pairs)
    assert 50 < sum(not actual for actual, _ in pairs) < 1450


@pytest.mark.parametrize("zone", ["UTC", "Australia/Lord_Howe"])
def test_time_functions_ignore_session_time_zone(spark, zone):
    timestamps = [
        datetime(2024, 10, 6, 2, 15, 0, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 0, 0, 0, 120_000),
    ]
    expected = []
    for timestamp in timestamps:
        micros = (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        expected.append(
            (
                micros,
                micros // 7,
                timestamp,
                timestamp.isoformat("T", "milliseconds") + "Z",
            )
        )
    with scoped_settings(spark, {"spark.sql.session.timeZone": zone}):
        df = create_local_df(spark, zip(timestamps), "t timestamp_ntz")
        df = df.withColumn("n", times.to_micros("t"))
        columns = (
            "n",
            times.bucket("n", 7),
            times.from_micros("n"),
            times.format_iso_timestamp(col("t")),
        )
        assert_same_rows(df.select(*columns), expected)


def test_values_are_normalised_inside_arrays_maps_and_structs(spark):
    df = spark.sql("""
        SELECT array(NULL, map('k', struct(
            1S AS n, double('-inf') AS x, TIMESTAMP '2024-01-01 01:00:00.0019+01:00' AS t
        ), 'none', NULL)) AS value
    """)
    value = col("value")
    data_type = df.schema["value"].dataType
    normalized_df = df.select(values.normalize_value(value, data_type))
    assert (
        normalized_df.dtypes[0][1]
        == "array<map<string,struct<n:bigint,x:double,t:string>>>"
    )
    assert normalized_df.first()[0][1]["k"].t == "2024-01-01T00:00:00.001Z"
    assert df.select(json.to_json_text(values.to_json_safe(value, data_type))).first()[
        0
    ] == ('[null,{"k":{"n":1,"x":null,"t":"2024-01-01T00:00:00.001900Z"},"none":null}]')


@pytest.mark.parametrize(
    ("function", "given", "expected"),
    [
        (text.fold_ascii, "  \tÄB c ", "\tÄb c"),
        (text.query_shape, " a1 = 'x\n2''' +\t\r\n30.5' ", "a? = ?? + ?.?'"),
    ],
)
def test_text_functions(spark, function, given, expected):
    assert spark.range(1).select(function(lit(given))).first()[0] == expected
