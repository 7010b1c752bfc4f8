"""A synthetic graph small enough to compute expected results by hand.

People 1, 2 and 3 form a KNOWS cycle, with two parallel edges from 1 to 2, one of which has a
duplicate row. 3 knows 4, whose only outgoing KNOWS edge is a self-loop. 5 is isolated. One KNOWS
edge is dangling and one has a null endpoint. City keys overlap with person keys.
"""

from datetime import datetime

from edgewise import EdgeSource, End, GraphMapping, PropertyGraph, Tables, VertexSource
from edgewise.sources.tables import create_local_df

LARGE_INT = 2**53 + 1
JOINED_AT = datetime(2024, 3, 10, 2, 30, 0, 123_999)

TABLES = {
    "person": (
        "pid int, name string, age bigint, tags array<string>, score double, joined timestamp_ntz,"
        " active boolean, home int",
        [
            (1, "Ada", 30, ["a", "b", "a", None], 7.0, JOINED_AT, True, 1),
            (2, "Bo", 40, [], float("nan"), None, False, 1),
            (3, "Cy 'o", None, None, None, None, None, 2),
            (4, None, LARGE_INT, ["b"], 2.5, None, True, 9),
            (5, "Ada", 30, None, None, None, None, None),
        ],
    ),
    "city": ("cid bigint, title string", [(1, "Oslo"), (2, "Rome"), (3, "Void")]),
    "knows": (
        "kid bigint, a int, b int, since int",
        [
            (10, 1, 2, 2020),
            (10, 1, 2, 2020),
            (11, 1, 2, 2021),
            (12, 2, 3, None),
            (13, 3, 1, 2020),
            (14, 3, 4, 2022),
            (15, 4, 4, 2023),
            (16, 2, 99, 2020),
            (17, None, 1, 2020),
        ],
    ),
}

MAPPING = GraphMapping(
    "tiny",
    [
        VertexSource(
            "Person", "person", "pid", "name age tags score joined active".split()
        ),
        VertexSource("City", "city", "cid", {"name": "title"}),
    ],
    [
        EdgeSource(
            "KNOWS",
            "knows",
            End("Person", "a"),
            End("Person", "b"),
            "kid",
            ["since"],
            repeats=True,
        ),
        EdgeSource(
            "LIVES_IN", "person", End("Person", "pid"), End("City", "home"), "pid"
        ),
    ],
)


def tables(spark):
    dfs = {
        name: create_local_df(spark, rows, schema)
        for name, (schema, rows) in TABLES.items()
    }
    return Tables(spark, dfs)


def graph(spark):
    return PropertyGraph(MAPPING, tables(spark))
