"""Generate small random tables that satisfy key constraints but otherwise contain dirty data.

All names, queries and documents are synthetic, and many are intentionally malformed.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INFINITY = float("nan"), float("inf")

# A DST transition night in New York, to expose any dependence on the session time zone.
START = datetime(2025, 3, 9, 1, 30)

NAMES = ["Drax", "Dr Who", "drax", " Drax", "", "Zoë", "Zoe\u0308", 'a "b"\nc']
NAMES += ["\U0001f600", "\uffee"]
CITIES = [
    "Velmarrow",
    "Velmarrow",
    "Ostrequay",
    "Ostrequay",
    "ostrequay",
    "Drunhollow ",
    "",
]
GENRES = ["drama", "drama", "noir", " Drama ", "NOIR", "", " ", "Ä", "\tdrama", None]

PROFILES = [
    '{"a": 1, "a": "last", "A": null}',
    '{"big": 9007199254740993, "bigger": 9223372036854775808, "least": -9223372036854775808}',
    '{"one": 1.0, "thousand": 1e3, "zero": -0, "digits": "12", "tenth": 0.1, "yes": true}',
    '{"long": 0.12345678901234567890123456789012345678901234, "tiny": 4.9e-324}',
    ' \n{"x": {"y": [1, [2.5, {"z": null}], "s"]}, "x.y": [], "": {}}\t',
    '{"gr\\u00f6\\u00dfe": "line\\nbreak \\ud83d\\ude00", "x": {"k": 1, "k": [true]}}',
    "{}",
    '{"cut": ',
    '{"a": 1} trailing',
    '{"a": 1}]',
    '{"a": 1}, 2',
    '{"a": 1}{"b": 2}',
    "{'single': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 1,}',
    '{"tab": "\t"}',
    "[1]",
    "null",
    "17",
    '"text"',
    "",
]

QUERIES = [
    "g.V()",
    "g.V().count()",
    "g.V().hasLabel('Movie').limit(007)",
    "g.V().hasLabel('Studio').count()",
    "g.V().hasLabel('Person').has('city',value)",
    "g.V().hasLabel('Movie').has('city',value).count()",
    "g.V().has('genres',value).limit(2).count()",
    "g.V().has('account_type',value).limit(0)",
    "g.V().limit(1234567890)",
    "g.V().count()\n",
    "\ufeff  g.V()",
    "\x85g.V()",
    "g.V().has('name','medieval(1)')",
    "g.V().has('name','Drax').values('city')",
    "g.V('Person:1').out('CONNECTS_TO').limit(4)",
    "g.E().hasLabel('CONNECTS_TO').values('channel').groupCount()",
    "G.V() System.exit",
    "MATCH (p:Person {name: $name})-[:ACTED_IN]->(m:Movie) RETURN m.title",
    "MATCH (p:Person)\n WHERE p.city = 'Velmarrow' AND p.age > 26 RETURN p",
    "MATCH t = (a:Person)-[:CONNECTS_TO*1..2]->(b2) WHERE id(a) = $id RETURN t",
    " RETURN 'a\n1''b' + 12'\t",
    "",
]

PARAMETERS = [
    '{"value": "Ostrequay", "name": "Drax", "id": "Person:2"}',
    '{"value": "noir", "value": "drama"}',
    '{"value": ""}',
    '{"value": 7}',
    '{"value": null}',
    '{"value": ["drama"], "Value": "x"}',
    '{"value": "drama"',
    '{"value": "drama"} x',
    "{}",
    "[]",
    "",
]


class RandomDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def skewed(self, keys):
        """Sample a key, favouring the first a third of the time. May return a null or orphan key."""
        return self.maybe(
            keys[0] if self.random() < 1 / 3 else self.choice([*keys, 9_999])
        )

    def some(self, values, max_size=4):
        return self.maybe(
            [self.choice(values) for _ in range(self.randrange(max_size + 1))]
        )

    def time(self):
        """Sample a timestamp from a few fixed offsets, so ties and exact intervals are common."""
        minutes = self.choice(
            [0, 5, 10, 15, 20, 30, 60, 65, 1440, 1445, -20_000, 60_000]
        )
        return START + timedelta(
            minutes=minutes, microseconds=self.choice([0, 0, 0, 1, 999_999])
        )

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 20
        self.shuffle(rows)
        return rows


def generate_tables(seed):
    """Return a dict mapping each table name to a list of row tuples in column order."""
    rng = RandomDataGenerator(seed)
    tables = (
        _generate_film_tables(rng)
        | _generate_service_tables(rng)
        | _generate_trade_tables(rng)
        | _generate_asset_tables(rng)
    )
    tables["query_calls"] += _generate_record_calls(rng)
    for name, rows in _generate_ownership_rows(rng).items():
        tables[name] += rows
    return tables


def write(tables, output_dir, like):
    """Write the tables as Parquet, using the schemas of the tables in the ``like`` directory."""
    for name, rows in tables.items():
        schema = pq.read_schema(like / f"{name}.parquet")
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )


def _generate_film_tables(rng):
    core_ids = [1, 0, -5, 2**63 - 1, -(2**63), *range(2, 26)]
    chain_ids = list(range(100, 108))
    movie_ids = list(range(1, 31))
    account_types = ["viewer", "critic", "promoter", "Promoter"]
    ages = [-1, 24, 25, 30, 40, 41, 999]
    aliases = ["guest"] * 25 + [" Guest", "", " ", None, "Ä", "ä", *"abcdefgABC"]

    people = [
        (
            key,
            rng.pick(NAMES),
            rng.pick(ages),
            rng.pick(CITIES),
            rng.pick(account_types),
        )
        + (rng.maybe(key in core_ids and rng.random() < 0.2), rng.some(aliases))
        + (rng.pick([rng.time(), datetime(1969, 12, 31, 23, 59, 59, 999_900)]),)
        + (PROFILES[index] if index < len(PROFILES) else rng.pick(PROFILES),)
        for index, key in enumerate([*core_ids, *chain_ids, 200, 201, 202, 300])
    ]
    sequel_of = {key: key - 1 for key in range(2, 12)} | {
        12: 12,
        13: 14,
        14: 13,
        15: 14,
        16: 999,
    }
    movies = [
        (
            key,
            rng.pick(NAMES),
            rng.pick([0, 2004, 2005, 2020, 2020, 2024]),
            rng.some(GENRES),
        )
        + (
            rng.pick([1.5, 6.25, 7.0, 9.5, NAN, INFINITY]),
            sequel_of.get(key),
            rng.pick(NAMES),
        )
        for key in movie_ids
    ]
    years = [2019, 2020]
    acting_credits = [
        (
            key,
            rng.skewed(core_ids[:12]),
            rng.skewed(movie_ids),
            rng.pick(NAMES),
            rng.pick(years),
        )
        for key in range(220)
    ]
    directing_credits = [
        (key, rng.skewed(core_ids + chain_ids), rng.skewed(movie_ids), rng.pick(years))
        for key in range(50)
    ]

    endpoints = [(rng.skewed(core_ids), rng.skewed(core_ids)) for _ in range(300)]
    endpoints += [
        (2, 100),
        *zip(chain_ids, chain_ids[1:]),
        (200, 201),
        (201, 202),
        (202, 200),
        (202, 202),
    ]
    links = [
        (key, *pair, 1 if key >= 300 else rng.pick([-3, 0, 1, 1, 2, 3, 2_000_000_000]))
        + (
            rng.pick(["app", "App", ""]),
            rng.maybe(rng.time()),
            rng.time(),
            rng.pick(NAMES),
        )
        for key, pair in enumerate(endpoints)
    ]
    operations = ["upsert", "upsert", "upsert", "delete", "UPSERT"]
    changes = [
        (
            key,
            rng.skewed([*core_ids[:15], 500, 501]),
            rng.pick(operations),
            rng.maybe(rng.time()),
        )
        + (rng.time(), rng.pick(NAMES), rng.pick(ages), rng.pick(CITIES))
        for key in range(90)
    ]
    return {
        "people": people,
        "movies": movies,
        "acting_credits": acting_credits,
        "directing_credits": directing_credits,
        "links": rng.with_copies(links),
        "person_changes": rng.with_copies(changes),
    }


def _generate_service_tables(rng):
    epoch_seconds = [0, 1741487400, -1, 4102444800, 4102444801, 2**62, None]
    exports = [
        (rng.skewed(range(60)), rng.pick(["Device", "Device", "device ", ""]))
        + (
            rng.maybe(
                (rng.some([*NAMES, None]), rng.some(GENRES), rng.some(epoch_seconds))
            ),
        )
        for _ in range(70)
    ]

    ids = [
        "Person:1",
        "Person:-5",
        "Movie:1",
        "Person:01",
        "person:2",
        "Person:9999",
        7,
        None,
    ]
    ids += [
        f"{edge_type}:Person:{n}"
        for edge_type in ("ACTED_IN", "CONNECTS_TO")
        for n in (0, 1, "02")
    ]
    ids += [
        "SEQUEL_OF:Movie:16",
        "SEQUEL_OF:Movie:20",
        "DIRECTED:Movie:1",
        ["Person:1"],
    ]
    languages = ["gremlin"] * 6 + ["cypher"] * 3 + ["Gremlin"]
    requests = [(rng.pick(QUERIES), rng.pick(PARAMETERS)) for _ in range(260)]
    requests += [(query, PARAMETERS[0]) for query in QUERIES * 3]
    requests += [
        (
            rng.choice(["g.V(ids)", "g.E(ids)"]),
            json.dumps({"ids": rng.some(ids, 9) or "Movie:1"}),
        )
        for _ in range(40)
    ]
    calls = [
        (key, rng.skewed(range(5)), rng.time(), rng.pick(languages), *request)
        for key, request in enumerate(requests)
    ]

    def make_entry():
        raw_json = (
            json.dumps(_generate_raw_value(rng, 3))
            if rng.random() < 0.85
            else rng.choice(PROFILES)
        )
        return rng.pick("abc"), rng.maybe(raw_json)

    records = [
        (key, key % 7, [make_entry() for _ in range(rng.randrange(4))])
        for key in range(150)
    ]
    schema_documents = [
        (key, rng.choice(["films", "films", "films", *"abcdefgA"]), rng.time())
        + (rng.pick([200] * 8 + [199, 299, 300]), rng.maybe(_generate_schema_body(rng)))
        for key in range(90)
    ]
    schema_documents.append(
        (90, "films", START + timedelta(days=99), 503, _generate_schema_body(rng))
    )
    return {
        "vertex_exports": rng.with_copies(exports),
        "query_calls": rng.with_copies(calls),
        "raw_records": records,
        "schema_documents": schema_documents,
    }


def _generate_raw_value(rng, depth):
    def make_id():
        split_int = {
            "low": rng.choice([1, 2, -1]),
            "high": rng.choice([0, 0, -1, 2**31 - 1]),
        }
        return rng.choice([1, 2, 3, split_int, split_int, "1", 1.0, True, 2**63])

    def make_nested():
        return _generate_raw_value(rng, depth - 1)

    malformed_split_ints = [
        {"low": 1, "high": 0, "unsigned": False},
        {"low": 2**31, "high": 0},
        {"low": True, "high": 0},
        {"low": {"low": 1, "high": 0}, "high": 0},
    ]
    if depth == 0:
        return rng.choice([None, "ü", 0.5, 2**53 + 1, make_id(), *malformed_split_ints])
    factories = [
        lambda: [make_nested(), make_nested()],
        lambda: {"k": make_nested()},
        lambda: {
            "identity": make_id(),
            "labels": rng.some([*NAMES, 1]),
            "properties": make_nested(),
        },
        lambda: {"identity": 9, "labels": [], "properties": {}, "extra": make_nested()},
        lambda: {"identity": make_id(), "start": make_id(), "end": make_id()}
        | {"type": rng.pick(NAMES), "properties": {"k": make_nested()}},
        lambda: {"start": make_nested(), "end": make_nested(), "length": 1}
        | {
            "segments": [
                {
                    "start": make_nested(),
                    "relationship": make_nested(),
                    "end": make_nested(),
                }
            ]
        },
    ]
    return rng.choice(factories)()


def _generate_schema_body(rng):
    def make_section(name_field):
        entries = [
            {
                name_field: rng.pick(["A", "B", "a", "", 7]),
                "count": rng.pick([0, 12, 2**53 + 1, 2**63, 3.0, "5"]),
                "properties": rng.choice(
                    [rng.some(["x", "y", "", 1, None]), ["x"], "x"]
                ),
            }
            for _ in range(rng.randrange(4))
        ]
        return rng.choice(
            [entries] * 5 + [[*entries, None, 3, {}], {name_field: "A"}, None]
        )

    body = json.dumps(
        {"nodes": make_section("label"), "relationships": make_section("type")}
    )
    return rng.choice([body] * 9 + [body[:-1], body + "!", "[]", "{}", "<html>"])


def _generate_trade_tables(rng):
    nations = range(4)
    customers = range(12)
    suppliers = range(5)
    parts, orders = range(40), range(60)
    amounts = [1.0, 10.0, 25.5, NAN, INFINITY]
    dates = [datetime(1997, 12, 31), datetime(1998, 1, 1), datetime(1999, 5, 5)]
    segments = ["BUILDING", "BUILDING", "building"]
    line_items = [
        (
            rng.skewed(orders) or 0,
            rng.skewed(parts),
            rng.skewed(suppliers),
            rng.pick([1, 1, 2]),
        )
        + (rng.pick(amounts), rng.pick(amounts), rng.pick([0.0, 0.1]), 0.0)
        + (rng.pick(NAMES), rng.pick("OF"), rng.pick(dates))
        for _ in range(300)
    ]
    events = [
        (
            rng.randrange(70),
            rng.maybe(rng.time()),
            rng.skewed(range(6)),
            "view",
            1.0,
            "{}",
        )
        for _ in range(100)
    ]
    return {
        "region": [(0, "NORTH"), (1, "SOUTH")],
        "nation": [(key, f"NATION_{key}", key % 3) for key in nations],
        "customer": [
            (k, "c", rng.skewed(nations), 0.0, rng.pick(segments)) for k in customers
        ],
        "supplier": [(k, "s", rng.skewed(nations), 0.0) for k in suppliers],
        "part": [
            (k, "p", rng.pick("AB"), "t", rng.pick([5, 25, 26]), 1.0) for k in parts
        ],
        "orders": [
            (k, rng.skewed(customers), "O", 1.0, rng.pick(dates), "1") for k in orders
        ],
        "lineitem": rng.with_copies(line_items),
        "events": rng.with_copies(events),
    }


def _generate_record_calls(rng):
    movies_by_actor_query = (
        "MATCH (p:Person {name: $name})-[:ACTED_IN]->(m:Movie) RETURN m.title"
    )
    requests = [
        ("cypher", movies_by_actor_query, json.dumps({"name": n}))
        for n in [*NAMES, None, 7, "' OR 1"]
    ]
    rating_query = "MATCH (m:Movie) WHERE m.rating >= {} RETURN m.title AS {} LIMIT {}"
    for limit in ("0", "1", "003", "999999999", "1234567890"):
        requests += [
            ("gremlin", f"g.V('{start_id}').out('CONNECTS_TO').limit({limit})", None)
            for start_id in (
                "Person:1",
                "Person:2",
                "Person:202",
                "Person:01",
                "person:2",
                "Movie:1",
            )
        ]
        requests += [
            ("cypher", rating_query.format(min_rating, alias, limit), "")
            for min_rating, alias in zip(
                ["0", "7", "6.250", "9" * 400, "7."], "t LIMIT of x x".split()
            )
        ]
    return rng.with_copies(
        [(k, 1, START, *request) for k, request in enumerate(requests, 5000)]
    )


def _generate_asset_tables(rng):
    def make_vertex():
        labels = rng.some(["Account", "Account", "account", "Audited", "", None])
        numbers = rng.pick([-1, 2**53, 2**53 + 1]), rng.pick(
            [0.0, -0.0, NAN, INFINITY, 1.5]
        )
        strings = rng.pick(NAMES), rng.pick("ab")
        return (
            labels,
            *strings,
            *numbers,
            rng.maybe(rng.time()),
            rng.some(["x", "y", None], 2),
        )

    def make_edge():
        endpoints = rng.skewed(range(60)), rng.skewed(range(60))
        return (
            rng.pick(["OWNS", "owns", ""]),
            *endpoints,
            rng.pick([1, 2]),
            rng.pick(NAMES),
        )

    tables = {}
    for name, factory, count in (
        ("vertices", make_vertex, 60),
        ("edges", make_edge, 150),
    ):
        before = [(key, *factory()) for key in range(count)]
        after = [
            (
                key,
                *(
                    new if rng.random() < 0.2 else old
                    for old, new in zip(fields, factory())
                ),
            )
            for key, *fields in before
        ]
        null_row = (count, *[None] * len(factory()))
        tables |= {
            f"{name}_before": [*before[5:], null_row],
            f"{name}_after": after[:-5],
        }
    return tables


def _generate_ownership_rows(rng):
    """Generate extra asset graph rows with the labels, types and values that jobs filter on."""
    vertex_ids = [2**63 - 1, -(2**63), *range(100, 140)]
    timestamps = [datetime(2023, 1, 1), datetime(2024, 1, 1)]
    timestamps += [ts - timedelta(microseconds=1) for ts in timestamps]

    def make_vertex():
        labels = rng.some(["Account"] * 3 + ["Flagged", "flagged", "Depot", None], 2)
        numbers = rng.pick([-1, 0, 1000, 1001, -(2**63)]), rng.pick(
            [3.9, 4.0, NAN, INFINITY]
        )
        return labels, rng.pick(NAMES), "a", *numbers, rng.pick(timestamps), None

    def make_edge():
        edge_type = rng.pick(
            ["OWNS", "OWNS", "OWNS", "PAID", "PAID", "SENT_TO", "paid"]
        )
        return (
            edge_type,
            rng.pick([*vertex_ids, 999]),
            rng.skewed(vertex_ids),
            None,
            None,
        )

    tables = {}
    for name, factory, keys in (
        ("vertices", make_vertex, vertex_ids),
        ("edges", make_edge, range(1000, 1200)),
    ):
        before = [(key, *factory()) for key in keys]
        after = [(row[0], *factory()) if rng.random() < 0.15 else row for row in before]
        tables |= {
            f"{name}_before": before[:-2],
            f"{name}_after": [*after[:5], *after[7:]],
        }
    return tables
