"""Single-machine reference implementations of the jobs that have no reference SQL query.

A function named after a job returns that job's expected rows. One named ``check_<job>``
asserts the invariants of a job that has more than one valid result.
"""

import heapq
import json
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from functools import cached_property
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

INVALID = object()


class ReferenceData:
    """A directory's Parquet tables, lazily loaded as record lists, and the graphs they define."""

    def __init__(self, folder):
        self.folder = Path(folder)

    def __getattr__(self, table):
        rows = pq.read_table(self.folder / f"{table}.parquet").to_pylist()
        setattr(self, table, [SimpleNamespace(**row) for row in rows])
        return getattr(self, table)

    @cached_property
    def ids(self):
        return {person.person_id for person in self.people}

    @cached_property
    def verified(self):
        return {person.person_id for person in self.people if person.verified}

    @cached_property
    def contacts(self):
        non_loops = (link for link in self.links if link.src_id != link.dst_id)
        return [
            link
            for link in non_loops
            if link.src_id in self.ids and link.dst_id in self.ids
        ]

    @cached_property
    def successors(self):
        return build_adjacency(
            self.ids, ((link.src_id, link.dst_id) for link in self.contacts)
        )

    @cached_property
    def neighbours(self):
        return build_undirected_adjacency(
            self.ids, [(link.src_id, link.dst_id) for link in self.contacts]
        )

    @cached_property
    def vertices(self):
        """Vertex properties, keyed by vertex id."""
        people = {f"Person:{p.person_id}": without(p, "person_id") for p in self.people}
        movies = {
            f"Movie:{m.movie_id}": without(m, "movie_id", "sequel_of")
            for m in self.movies
        }
        return people | movies

    @cached_property
    def edges(self):
        """Edges as (id, type, start id, end id, properties) tuples."""
        credit_spec = ("credit_id", "Person", "person_id", "Movie", "movie_id")
        sources = [
            ("ACTED_IN", self.acting_credits, *credit_spec),
            ("DIRECTED", self.directing_credits, *credit_spec),
            (
                "CONNECTS_TO",
                self.links,
                "link_id",
                "Person",
                "src_id",
                "Person",
                "dst_id",
            ),
            (
                "SEQUEL_OF",
                self.movies,
                "movie_id",
                "Movie",
                "movie_id",
                "Movie",
                "sequel_of",
            ),
        ]
        return [
            (
                f"{edge_type}:{start}:{row[key]}",
                edge_type,
                f"{start}:{row[src]}",
                f"{end}:{row[dst]}",
            )
            + ({} if edge_type == "SEQUEL_OF" else without(record, key, src, dst),)
            for edge_type, records, key, start, src, end, dst in sources
            for record in records
            if (row := vars(record))[src] is not None and row[dst] is not None
        ]


def without(record, *excluded):
    return {name: value for name, value in vars(record).items() if name not in excluded}


def build_adjacency(vertices, arcs):
    successors = {vertex: set() for vertex in vertices}
    for src, dst in arcs:
        successors[src].add(dst)
    return successors


def build_undirected_adjacency(vertices, pairs):
    return build_adjacency(vertices, [*pairs, *((b, a) for a, b in pairs)])


def bfs_levels(successors, sources):
    """Yield the set of vertices at each distance from the sources, starting at 0."""
    visited, frontier = set(sources), set(sources)
    while frontier:
        yield frontier
        frontier = {dst for src in frontier for dst in successors[src]} - visited
        visited |= frontier


def reachable_vertices(successors, source):
    return set().union(*bfs_levels(successors, [source]))


def with_component_sizes(labels):
    sizes = Counter(labels.values())
    return [(vertex, label, sizes[label]) for vertex, label in labels.items()]


def component_labels(neighbours):
    labels = {}
    for vertex in sorted(neighbours):
        if vertex not in labels:
            labels |= dict.fromkeys(reachable_vertices(neighbours, vertex), vertex)
    return labels


def strong_component_labels(successors):
    predecessors = build_adjacency(
        successors, ((b, a) for a in successors for b in successors[a])
    )
    labels = {}
    for vertex in sorted(successors):
        if vertex not in labels:
            component = reachable_vertices(successors, vertex) & reachable_vertices(
                predecessors, vertex
            )
            labels |= dict.fromkeys(component, vertex)
            pruned = dict.fromkeys(component, ())
            successors, predecessors = successors | pruned, predecessors | pruned
    return labels


def connected_components(data):
    return with_component_sizes(component_labels(data.neighbours))


def strong_components(data):
    return with_component_sizes(strong_component_labels(data.successors))


def stream_components(data):
    pairs = [(link.src_id, link.dst_id) for link in data.links]
    pairs = [pair for pair in pairs if None not in pair]
    return component_labels(
        build_undirected_adjacency({v for pair in pairs for v in pair}, pairs)
    ).items()


def alias_clusters(data):
    ids_by_alias = defaultdict(set)
    for person in data.people:
        for alias in filter(None, person.aliases or []):
            ids_by_alias[alias.strip(" ").encode().lower()].add(person.person_id)
    alias_groups = [
        group for alias, group in ids_by_alias.items() if alias and len(group) <= 20
    ]
    pairs = [(a, b) for group in alias_groups for a in group for b in group]
    return with_component_sizes(
        component_labels(build_undirected_adjacency(data.ids, pairs))
    )


def label_propagation(data):
    labels = {person: person for person in data.ids}
    for _ in range(10):
        votes = {
            v: Counter(labels[u] for u in (v, *data.neighbours[v])) for v in labels
        }
        labels = {
            v: max((n, label) for label, n in count.items())[1]
            for v, count in votes.items()
        }
    return with_component_sizes(labels)


def compute_core_numbers(neighbours):
    """Compute core numbers by repeatedly removing the lowest-degree vertices."""
    remaining = {vertex: set(adjacent) for vertex, adjacent in neighbours.items()}
    cores, k = {}, 0
    while remaining:
        to_remove = [
            vertex for vertex, adjacent in remaining.items() if len(adjacent) <= k
        ]
        for vertex in to_remove:
            cores[vertex] = k
            for neighbour in remaining.pop(vertex):
                remaining[neighbour].discard(vertex)
        k += not to_remove
    return cores


def core_numbers(data):
    return [
        (v, len(data.neighbours[v]), core)
        for v, core in compute_core_numbers(data.neighbours).items()
    ]


def power_iteration(weights, restart):
    scores = dict(restart)
    out_weight = {vertex: sum(arcs.values()) for vertex, arcs in weights.items()}
    for _ in range(20):
        dangling_mass = sum(
            score for vertex, score in scores.items() if not weights[vertex]
        )
        inflow = defaultdict(float)
        for src, arcs in weights.items():
            for dst, weight in arcs.items():
                inflow[dst] += scores[src] * weight / out_weight[src]
        scores = {
            v: 0.15 * r + 0.85 * (inflow[v] + dangling_mass * r)
            for v, r in restart.items()
        }
    return scores.items()


def pagerank(data):
    weights = {vertex: Counter(targets) for vertex, targets in data.successors.items()}
    return power_iteration(weights, {person: 1 / len(data.ids) for person in data.ids})


def personalized_pagerank(data):
    weights = {vertex: Counter() for vertex in data.vertices}
    for _, edge_type, start, end, _ in data.edges:
        if (
            edge_type in ("ACTED_IN", "DIRECTED")
            and start in weights
            and end in weights
        ):
            weights[start][end] += 1
            weights[end][start] += 1
    personalization = {f"Person:{key}": 1 / len(data.verified) for key in data.verified}
    return power_iteration(weights, dict.fromkeys(weights, 0.0) | personalization)


def landmark_betweenness(data):
    successors = data.successors
    scores = dict.fromkeys(data.ids, 0.0)
    landmark_counts = Counter()
    for landmark in sorted(data.ids, key=lambda v: (-len(successors[v]), v))[:8]:
        levels = list(bfs_levels(successors, [landmark]))
        dag_edges = [
            (src, dst)
            for level, next_level in zip(levels, levels[1:])
            for src in level
            for dst in successors[src] & next_level
        ]
        path_counts = Counter({landmark: 1})
        dependency = defaultdict(float)
        for src, dst in dag_edges:
            path_counts[dst] += path_counts[src]
        for src, dst in reversed(dag_edges):
            dependency[src] += (
                path_counts[src] / path_counts[dst] * (1 + dependency[dst])
            )
        for vertex in path_counts.keys() - {landmark}:
            scores[vertex] += dependency[vertex]
            landmark_counts[vertex] += 1
    return [
        (vertex, score, landmark_counts[vertex]) for vertex, score in scores.items()
    ]


def shortest_path_lengths(data):
    arcs = [
        (a, b)
        for _, _, a, b, _ in data.edges
        if a in data.vertices and b in data.vertices
    ]
    successors = build_adjacency(data.vertices, arcs)
    queue = sorted((0, key, f"Person:{key}") for key in data.verified)
    settled = {}
    while queue:
        distance, source, vertex = heapq.heappop(queue)
        if vertex not in settled:
            settled[vertex] = (vertex, distance, source)
            for dst in successors[vertex]:
                heapq.heappush(queue, (distance + 1, source, dst))
    return settled.values()


def weighted_shortest_paths(data):
    positive_links = (link for link in data.contacts if (link.weight or 0) > 0)
    arcs = build_adjacency(
        data.ids, ((link.src_id, (link.dst_id, link.weight)) for link in positive_links)
    )
    queue = sorted((0, (), key) for key in data.verified)
    settled = {}
    while queue:
        cost, predecessor, vertex = heapq.heappop(queue)
        if vertex not in settled:
            route = [*settled[predecessor[0]][3], vertex] if predecessor else [vertex]
            settled[vertex] = (
                vertex,
                cost,
                predecessor[0] if predecessor else None,
                route,
            )
            for dst, weight in arcs[vertex]:
                heapq.heappush(queue, (cost + weight, (vertex,), dst))
    return settled.values()


def earliest_arrival(data):
    arrivals = dict.fromkeys(data.verified, (datetime.min, None))
    timestamped_links = (link for link in data.contacts if link.created_at)
    for link in sorted(
        timestamped_links, key=lambda link: (link.created_at, link.link_id)
    ):
        if link.src_id in arrivals and arrivals[link.src_id][0] < link.created_at:
            arrivals.setdefault(link.dst_id, (link.created_at, link.link_id))
    return [(person, *arrivals[person]) for person in arrivals.keys() - data.verified]


def parse_json(text):
    def reject_constant(name):
        raise ValueError(name)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def json_type(value):
    if type(value) is int:
        return "integer" if -(2**63) <= value < 2**63 else "float"
    type_names = {
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
        float: "float",
    }
    return type_names.get(type(value), "null")


def walk_json(value, path="$"):
    """Yield (path, value) for a JSON value and every value nested in it."""
    yield path, value
    if isinstance(value, dict):
        for name, item in value.items():
            yield from walk_json(item, f"{path}.{name}")
    elif isinstance(value, list):
        for item in value:
            yield from walk_json(item, f"{path}[]")


def json_property_entries(data):
    for person in data.people:
        profile = parse_json(person.profile)
        for name, value in profile.items() if isinstance(profile, dict) else ():
            value_type = json_type(value)
            text = {"string": value, "boolean": json.dumps(value)}.get(value_type)
            int_value = value if value_type == "integer" else None
            float_value = float(value) if value_type == "float" else None
            yield person.person_id, name, value_type, text, int_value, float_value


def json_property_schema(data):
    counts = Counter()
    for profile in (
        parse_json(p.profile) for p in data.people if p.profile is not None
    ):
        if isinstance(profile, dict):
            counts.update(
                {(path, json_type(v)) for path, v in walk_json(profile) if path != "$"}
            )
        else:
            counts["$", "invalid"] += 1
    return [(*key, count) for key, count in counts.items()]


def has(value, required_keys):
    return isinstance(value, dict) and all(
        key in value for key in required_keys.split()
    )


def split_integer(value):
    if has(value, "low high") and len(value) == 2:
        if all(
            type(half) is int and -(2**31) <= half < 2**31 for half in value.values()
        ):
            return value["high"] * 2**32 + value["low"] % 2**32
    return None


def converted(value, counts):
    if isinstance(value, list):
        return [converted(item, counts) for item in value]
    if not isinstance(value, dict):
        return value
    if split_integer(value) is not None:
        return split_integer(value)
    if has(value, "identity labels properties"):
        counts[0] += 1
        value = {"id": value["identity"]} | {
            name: value[name] for name in ("labels", "properties")
        }
    elif has(value, "identity start end type properties"):
        counts[1] += 1
        ids = {
            "id": value["identity"],
            "startNodeId": value["start"],
            "endNodeId": value["end"],
        }
        value = ids | {name: value[name] for name in ("type", "properties")}
    elif has(value, "start end segments"):
        counts[2] += 1
        value = {"segments": value["segments"]}
    return {name: converted(item, counts) for name, item in value.items()}


def canonical(value):
    """Serialize to key-sorted JSON, which distinguishes 1, 1.0 and true, unlike Python equality."""
    return json.dumps(value, sort_keys=True)


def check_convert_raw_records(data, rows):
    assert sorted(row.record_id for row in rows) == sorted(
        r.record_id for r in data.raw_records
    )
    by_id = {row.record_id: row for row in rows}
    for record in data.raw_records:
        entries = (entry for entry in record.entries if entry["name"] is not None)
        values = {
            e["name"]: None if e["raw"] is None else parse_json(e["raw"])
            for e in entries
        }
        _, ok, text, *counts = by_id[record.record_id]
        if INVALID in values.values():
            assert (ok, text, counts) == (False, None, [None] * 3)
        else:
            expected_counts = [0, 0, 0]
            expected = {
                name: converted(value, expected_counts)
                for name, value in values.items()
            }
            assert ok and counts == expected_counts
            assert canonical(parse_json(text)) == canonical(expected)


def graph_from_raw_records(data):
    def parse_id(value):
        return value if json_type(value) == "integer" else split_integer(value)

    elements = defaultdict(lambda: (set(), set(), set(), set()))
    for record in data.raw_records:
        for _, value in walk_json(
            [parse_json(entry["raw"]) for entry in record.entries]
        ):
            if has(value, "identity labels properties"):
                kind, raw_labels, endpoints = "node", value["labels"], (None, None)
            elif has(value, "identity start end type properties"):
                kind, raw_labels, endpoints = (
                    "relationship",
                    [value["type"]],
                    (value["start"], value["end"]),
                )
            else:
                continue
            labels, start_ids, end_ids, record_ids = elements[
                kind, parse_id(value["identity"])
            ]
            labels.update(label for label in raw_labels or [] if isinstance(label, str))
            start_ids.add(parse_id(endpoints[0]))
            end_ids.add(parse_id(endpoints[1]))
            record_ids.add(record.record_id)
    return [
        (
            *key,
            sorted(labels),
            *(min(ids - {None}, default=None) for ids in endpoints),
            len(record_ids),
        )
        for key, (labels, *endpoints, record_ids) in elements.items()
        if key[1] is not None
    ]


def to_exported_properties(properties):
    """Return the properties as they appear after a JSON round trip."""

    def to_json_value(value):
        if isinstance(value, datetime):
            return value.isoformat(timespec="microseconds") + "Z"
        return None if isinstance(value, float) and not math.isfinite(value) else value

    return {name: to_json_value(value) for name, value in properties.items()}


def element_records(data):
    """Return every vertex and edge as a dict, keyed by id."""
    nodes = {
        key: {
            "id": key,
            "labels": [key.split(":")[0]],
            "properties": to_exported_properties(properties),
        }
        for key, properties in data.vertices.items()
    }
    fields = ("id", "type", "startNodeId", "endNodeId", "properties")
    return nodes | {
        e[0]: dict(zip(fields, (*e[:4], to_exported_properties(e[4]))))
        for e in data.edges
    }


def check_export_graph_json(data, rows):
    expected = element_records(data)
    assert sorted(row.id for row in rows) == sorted(expected)
    for row in rows:
        record = expected[row.id]
        assert canonical(parse_json(row.document)) == canonical(record)
        assert (row.start_id, row.end_id) == (
            record.get("startNodeId"),
            record.get("endNodeId"),
        )
        assert row.filled == sum(
            value is not None for value in record["properties"].values()
        )


def check_limit_vertices(data, rows):
    assert len({row.id for row in rows}) == len(rows) == min(500, len(data.vertices))
    for row in rows:
        properties = data.vertices[row.id]
        assert row.caption == properties.get("name", properties.get("title"))
        assert row.taken == len(rows)


def check_source_status(data, rows):
    assert {row.source: (row.kind, row.row_count) for row in rows} == {
        "Person": ("vertex", len(data.people)),
        "Movie": ("vertex", len(data.movies)),
        "Studio": ("vertex", None),
        "ACTED_IN": ("edge", len(data.acting_credits)),
        "DIRECTED": ("edge", len(data.directing_credits)),
        "CONNECTS_TO": ("edge", len(data.links)),
        "REVIEWED": ("edge", None),
    }
    for row in rows:
        assert row.readable == (row.row_count is not None) == (not row.error)
        assert row.status == "connected"


def check_modularity_communities(data, rows):
    assert sorted(row.person_id for row in rows) == sorted(data.ids)
    communities = defaultdict(set)
    for row in rows:
        communities[row.community_id].add(row.person_id)
    total_degree = sum(map(len, data.neighbours.values()))
    modularity = 0.0
    for community_id, members in communities.items():
        assert community_id == min(members)
        assert len(members) == 1 or all(data.neighbours[person] for person in members)
        internal_degree = sum(
            len(data.neighbours[person] & members) for person in members
        )
        volume = sum(len(data.neighbours[person]) for person in members)
        modularity += (
            internal_degree / total_degree - (volume / total_degree) ** 2
            if total_degree
            else 0
        )
    assert all(
        value == pytest.approx(modularity) for value in {row.modularity for row in rows}
    )


def check_approx_property_cardinality(data, rows):
    assert len({row.property for row in rows}) == len(rows) == 7
    for row in rows:
        table, column = row.property.split(".")
        cells = [getattr(record, column) for record in getattr(data, table)]
        values = [
            v for cell in cells for v in (cell if isinstance(cell, list) else [cell])
        ]
        values = [value for value in values if value is not None]
        assert row.value_count == len(values)
        assert abs(row.distinct_estimate - len(set(values))) <= max(
            2, 0.05 * len(set(values))
        )


def check_approx_degree_quantiles(data, rows):
    degrees = defaultdict(Counter)
    for _, edge_type, start, end, _ in data.edges:
        if edge_type != "SEQUEL_OF":
            degrees[edge_type, "out"][start] += 1
            degrees[edge_type, "in"][end] += 1
    keys = [(*key, per_mille) for key in degrees for per_mille in (500, 900, 990, 999)]
    assert sorted(row[:3] for row in rows) == sorted(keys)
    for row in rows:
        ranked = sorted(degrees[row.edge_type, row.direction].values())
        assert (row.vertices, row.max_degree) == (len(ranked), ranked[-1])
        lo = bisect_left(ranked, row.degree_estimate) + 1
        hi = bisect_right(ranked, row.degree_estimate)
        tolerance = 0.0005 * len(ranked) + 1
        assert (
            lo <= hi
            and lo - tolerance <= len(ranked) * row.per_mille / 1000 <= hi + tolerance
        )


def check_approx_supernodes(data, rows):
    counts = Counter(
        link.dst_id for link in data.links if None not in (link.src_id, link.dst_id)
    )
    total = counts.total()
    returned_ids = {row.person_id for row in rows}
    assert len(returned_ids) == len(rows) == min(10, len(counts))
    max_omitted = max(
        (n for person, n in counts.items() if person not in returned_ids), default=0
    )
    for rank, row in enumerate(
        sorted(rows, key=lambda r: (-r.count_estimate, r.person_id)), 1
    ):
        assert (row.place, row.total_edges) == (rank, total)
        assert abs(row.count_estimate - counts[row.person_id]) <= 0.0005 * total
        assert max_omitted <= counts[row.person_id] + 0.001 * total


def check_approx_reach(data, rows):
    estimates = {(row.person_id, row.hops): row.reach_estimate for row in rows}
    assert len(rows) == len(estimates) == 4 * len(data.ids)
    reach_masks = {person: 1 << bit for bit, person in enumerate(data.ids)}
    for hops in range(1, 5):
        next_masks, error_count = dict(reach_masks), 0
        for person, adjacent in data.neighbours.items():
            for neighbour in adjacent:
                next_masks[person] |= reach_masks[neighbour]
            estimate = estimates[person, hops]
            exact = next_masks[person].bit_count()
            assert estimate >= estimates.get((person, hops - 1), 1) and (
                adjacent or estimate == 1
            )
            error_count += abs(estimate - exact) > max(2, 0.2 * exact)
        assert error_count <= 0.05 * len(data.ids)
        reach_masks = next_masks


def check_approx_triangle_count(data, rows):
    (row,) = rows
    neighbours = data.neighbours
    exact = (
        sum(
            len(neighbours[a] & neighbours[b])
            for a in neighbours
            for b in neighbours[a]
        )
        // 6
    )
    assert row.pair_count == sum(map(len, neighbours.values())) // 2
    assert row.wedges == sum(
        math.comb(len(adjacent), 2) for adjacent in neighbours.values()
    )
    assert abs(row.triangle_estimate - exact) <= max(20, 0.1 * exact)
    assert row.transitivity == pytest.approx(
        3 * row.triangle_estimate / (row.wedges or 1)
    )


def assert_uniform(samples):
    """Given enough (choice, options) samples, assert the mean normalized rank is about 0.5."""
    if len(samples) >= 5000:
        ranks = [
            (bisect_left(options, choice) + 0.5) / len(options)
            for choice, options in samples
        ]
        assert 0.48 <= sum(ranks) / len(ranks) <= 0.52


def check_sample_neighbours(data, rows):
    options = {person: sorted(adjacent) for person, adjacent in data.neighbours.items()}
    slots = [
        (v, i + 1)
        for v, adjacent in options.items()
        for i in range(min(5, len(adjacent)))
    ]
    assert sorted((row.person_id, row.slot) for row in rows) == sorted(slots)
    assert len({(row.person_id, row.neighbour_id) for row in rows}) == len(rows)
    for row in rows:
        assert row.neighbour_id in data.neighbours[row.person_id]
        assert row.degree == len(options[row.person_id])
    assert_uniform(
        [(row.neighbour_id, options[row.person_id]) for row in rows if row.degree > 5]
    )


def check_random_walks(data, rows):
    assert sorted(row[:2] for row in rows) == sorted(
        (v, n) for v in data.ids for n in (1, 2)
    )
    options = {person: sorted(targets) for person, targets in data.successors.items()}
    steps = [step for row in rows for step in zip(row.route, row.route[1:])]
    assert all(dst in data.successors[src] for src, dst in steps)
    for start, _, route in rows:
        assert route[0] == start and (
            len(route) == 9 or len(route) < 9 and not options[route[-1]]
        )
    assert_uniform([(dst, options[src]) for src, dst in steps])


def check_vertex_embeddings(data, rows):
    assert sorted(row.person_id for row in rows) == sorted(
        filter(data.neighbours.get, data.ids)
    )
    for row in rows:
        assert len(row.embedding) == 32 and abs(math.hypot(*row.embedding) - 1) < 1e-6


def check_classify_account_type(data, rows):
    training = {p.person_id: p.account_type for p in data.people if p.person_id % 5}
    training = {key: label for key, label in training.items() if label is not None}
    holdout = {
        p.person_id: p.account_type for p in data.people if p.person_id not in training
    }
    assert (
        len(rows) == len(holdout)
        and {row.person_id: row.actual_type for row in rows} == holdout
    )
    assert {row.predicted_type for row in rows} <= set(training.values())
    assert all(0 <= row.confidence <= 1 for row in rows)


def get_finite_ratings(data):
    rated_movies = (movie for movie in data.movies if movie.rating is not None)
    return {
        movie.movie_id: movie.rating
        for movie in rated_movies
        if math.isfinite(movie.rating)
    }


def check_predict_movie_rating(data, rows):
    ratings = get_finite_ratings(data)
    movie_ids = (movie.movie_id for movie in data.movies)
    holdout = {
        key: ratings.get(key) for key in movie_ids if key % 5 == 0 or key not in ratings
    }
    assert (
        len(rows) == len(holdout)
        and {row.movie_id: row.actual_rating for row in rows} == holdout
    )
    assert all(math.isfinite(row.predicted_rating) for row in rows)


def check_predict_links(data, rows):
    past_arcs, future_arcs = set(), set()
    for link in data.contacts:
        if link.created_at:
            arcs = past_arcs if link.created_at < datetime(2025, 3, 1) else future_arcs
            arcs.add((link.src_id, link.dst_id))
    successors = build_adjacency(data.ids, past_arcs)
    candidates = {
        (a, c) for a, b in past_arcs if a % 5 == 0 for c in successors[b] if a != c
    } - past_arcs
    assert sorted(row[:3] for row in rows) == sorted(
        (*pair, pair in future_arcs) for pair in candidates
    )
    assert all(0 <= row.score <= 1 for row in rows)


def match_logged_calls(data, language, pattern):
    """Return (call, *groups) for each distinct call in a language that fully matches the regex."""
    calls = {
        call.call_id: call
        for call in data.query_calls
        if call.query_language == language
    }
    matches = (
        (call, re.fullmatch(pattern, call.query_text or "")) for call in calls.values()
    )
    return [(call, *match.groups()) for call, match in matches if match]


def answer_pattern_calls(data):
    query = "MATCH (p:Person {name: $name})-[:ACTED_IN]->(m:Movie) RETURN m.title"
    titles = {movie.movie_id: movie.title for movie in data.movies}
    for (call,) in match_logged_calls(data, "cypher", re.escape(query)):
        params = parse_json(call.parameters or "")
        if not isinstance(params, dict) or "name" not in params:
            yield call.call_id, True, None, None
            continue
        named_people = (person for person in data.people if person.name is not None)
        people = {
            person.person_id for person in named_people if person.name == params["name"]
        }
        credits = (
            c
            for c in data.acting_credits
            if c.person_id in people and c.movie_id in titles
        )
        matches = sorted(
            (titles[c.movie_id] for c in credits), key=lambda t: (t is None, t or "")
        )
        yield call.call_id, False, matches, len(matches)


def answer_hop_calls(data):
    names = {person.person_id: person.name for person in data.people}
    links = sorted({(link.link_id, link.src_id, link.dst_id) for link in data.links})
    pattern = r"g\.V\('([A-Za-z0-9:]+)'\)\.out\('CONNECTS_TO'\)\.limit\(([0-9]{1,9})\)"
    for call, start, limit in match_logged_calls(data, "gremlin", pattern):
        out_edges = [
            (k, b) for k, a, b in links if f"Person:{a}" == start and {a, b} <= data.ids
        ]
        for slot, (link_id, dst) in enumerate(out_edges[: int(limit)], 1):
            yield call.call_id, slot, link_id, dst, names[dst], min(
                len(out_edges), int(limit)
            )


def answer_range_calls(data):
    pattern = (
        r"MATCH \(m:Movie\) WHERE m\.rating >= (\d+|\d+\.\d+) "
        r"RETURN m\.title AS ([A-Za-z]+) LIMIT (\d{1,9})"
    )
    for call, min_rating, alias, limit in match_logged_calls(data, "cypher", pattern):
        matches = [
            m
            for m in data.movies
            if m.rating is not None and m.rating >= float(min_rating)
        ]
        top_n = sorted(matches, key=lambda m: (-m.rating, m.movie_id))[: int(limit)]
        for slot, movie in enumerate(top_n, 1):
            yield call.call_id, slot, alias, movie.movie_id, movie.title, movie.rating, len(
                top_n
            )


def discover_graph_mapping(data):
    columns = defaultdict(list)
    for table in "region nation customer supplier part orders lineitem".split():
        for row in getattr(data, table):
            for name, value in vars(row).items():
                columns[table, f"{table}.{name}"].append(value)
    columns = {
        name: values
        for name, values in columns.items()
        if int in set(map(type, values))
    }
    unique_keys = {
        name: set(v) for name, v in columns.items() if len(set(v) - {None}) == len(v)
    }
    for (table, name), values in columns.items():
        non_null = [value for value in values if value is not None]
        distinct, candidates = set(non_null), []
        for (key_table, key), key_values in unique_keys.items():
            overlap = len(distinct & key_values)
            edge_count = sum(v in key_values for v in non_null)
            if key_table != table and 10 * overlap >= 9 * len(distinct):
                candidates.append(
                    (
                        key,
                        len(distinct),
                        overlap,
                        edge_count,
                        len(non_null) - edge_count,
                    )
                )
                candidates[-1] += (overlap / len(key_values),)
        for rank, candidate in enumerate(
            sorted(candidates, key=lambda c: (-c[-1], c[0])), 1
        ):
            yield name, *candidate, rank


def normalize_field_value(field, value):
    """Normalize an asset graph field to (string list, number), at least one of which is None."""
    if field == "labels":
        return sorted(set(value or ()) - {None}) or None, None
    if field == "score" or value is None:
        return None, value
    if isinstance(value, datetime):
        value = value.isoformat(timespec="microseconds") + "Z"
    return value if isinstance(value, list) else [str(value)], None


def graph_diff(data):
    for kind, table in (("vertex", "vertices"), ("edge", "edges")):
        before, after = (
            {
                getattr(row, f"{kind}_id"): without(row, f"{kind}_id")
                for row in getattr(data, name)
            }
            for name in (f"{table}_before", f"{table}_after")
        )
        for key in before.keys() ^ after.keys():
            yield kind, key, None, (
                "added" if key in after else "removed"
            ), None, None, None, None
        for key, fields in (before | after).items():
            for field in fields:
                old, new = (
                    normalize_field_value(field, rows.get(key, {}).get(field))
                    for rows in (before, after)
                )
                if old != new and repr(old) != repr(new):
                    absent = (None, None)
                    change = (
                        "added"
                        if old == absent
                        else "removed" if new == absent else "changed"
                    )
                    yield kind, key, field, change, old[0], new[0], old[1], new[1]


def merge_duplicate_vertices(data):
    cluster_ids = {person: cluster for person, cluster, _ in alias_clusters(data)}
    movie_ids = {movie.movie_id for movie in data.movies}
    credits = [*data.acting_credits, *data.directing_credits]
    credit_counts = Counter(
        cluster_ids.get(c.person_id) for c in credits if c.movie_id in movie_ids
    )
    remapped = {
        e.link_id: (cluster_ids.get(e.src_id), cluster_ids.get(e.dst_id))
        for e in data.links
    }
    links = [endpoints for endpoints in remapped.values() if None not in endpoints]
    members = defaultdict(list)
    for person in sorted(data.people, key=lambda person: person.person_id):
        members[cluster_ids[person.person_id]].append(person)
    for key, people in members.items():
        columns = (
            [getattr(person, name) for person in people]
            for name in ("name", "age", "city")
        )
        coalesced = [
            next((v for v in values if v is not None), None) for values in columns
        ]
        aliases = sorted(
            {alias for person in people for alias in person.aliases or ()} - {None}
        )
        degrees = (
            sum(endpoints[side] == key for endpoints in links) for side in (0, 1)
        )
        yield key, len(people), *coalesced, aliases, credit_counts[
            key
        ], *degrees, links.count((key, key))


def minimum_spanning_forest(data):
    weighted = (e for e in data.contacts if e.weight is not None)
    trees = {person: {person} for person in data.ids}
    forest = []
    for weight, key, a, b in sorted(
        {(e.weight, e.link_id, e.src_id, e.dst_id) for e in weighted}
    ):
        if b not in trees[a]:
            merged = trees[a] | trees[b]
            trees |= dict.fromkeys(merged, merged)
            forest.append((key, a, b, weight))
    for link in forest:
        tree = trees[link[1]]
        yield *link, min(tree), sum(edge[3] for edge in forest if edge[1] in tree)


def vertex_removal_impact(neighbours):
    """Measure each vertex's impact on connectivity by removing it and recomputing components."""
    for vertex, adjacent in neighbours.items():
        subgraph = {src: targets - {vertex} for src, targets in neighbours.items()}
        components = []
        for start in adjacent:
            if not any(start in component for component in components):
                components.append(reachable_vertices(subgraph, start))
        sizes = sorted(map(len, components))
        bridges = sorted(
            min(c & adjacent) for c in components if len(c & adjacent) == 1
        )
        yield vertex, len(components), sum(sizes[:-1]), bridges


def single_points_of_failure(data):
    return vertex_removal_impact(data.neighbours)


def check_path_records(data, rows):
    def assert_properties_match(element, properties):
        timestamps = {n: v for n, v in properties.items() if isinstance(v, datetime)}
        iso_strings = {
            n: v.isoformat(timespec="milliseconds") + "Z" for n, v in timestamps.items()
        }
        expected = properties | iso_strings
        actual = element.properties.asDict()
        assert repr(actual) == repr(dict.fromkeys(actual) | expected)

    edges = {e[0]: e for e in data.edges if {e[2], e[3]} <= data.vertices.keys()}
    start_ids = {f"Person:{key}" for key in data.verified}
    acted_in = [e for e in edges.values() if e[1] == "ACTED_IN" and e[2] in start_ids]
    directed = [e for e in edges.values() if e[1] == "DIRECTED"]
    expected = [*zip(start_ids), *((e[2], e[0]) for e in acted_in)]
    expected += [(e[2], e[0], d[0]) for e in acted_in for d in directed if d[3] == e[3]]
    actual_paths = [
        (row.start.id, *(step.relationship.id for step in row.segments)) for row in rows
    ]
    assert sorted(actual_paths) == sorted(expected)
    for row in rows:
        for node in (
            row.start,
            *(end for step in row.segments for end in (step.start, step.end)),
        ):
            assert node.labels == [node.id.partition(":")[0]]
            assert_properties_match(node, data.vertices[node.id])
        for step in row.segments:
            assert_properties_match(step.relationship, edges[step.relationship.id][4])


def find_cheapest_route(weights, prefix, target, excluded_next_hops=()):
    """Return the minimum (cost, hops, route) to the target that starts with the prefix, or None."""
    prefix_cost = sum(weights[src][dst] for src, dst in zip(prefix, prefix[1:]))
    heap = [(prefix_cost, len(prefix) - 1, prefix)]
    visited = set(prefix[:-1])
    while heap:
        cost, hops, route = best = heapq.heappop(heap)
        if route[-1] == target:
            return best
        if route[-1] not in visited:
            visited.add(route[-1])
            for dst, weight in weights.get(route[-1], {}).items():
                if dst not in visited and not (
                    route == prefix and dst in excluded_next_hops
                ):
                    heapq.heappush(heap, (cost + weight, hops + 1, (*route, dst)))
    return None


def k_shortest_paths(weights, origin, target, count):
    """Run Yen's algorithm, trying every deviation from every route accepted so far."""
    accepted = []
    candidates = [find_cheapest_route(weights, (origin,), target)]
    while any(candidates):
        accepted.append(min(filter(None, candidates)))
        next_hops = defaultdict(set)
        for _, hops, route in accepted if len(accepted) < count else ():
            for prefix_len in range(1, hops + 1):
                next_hops[route[:prefix_len]].add(route[prefix_len])
        candidates = [
            find_cheapest_route(weights, prefix, target, used)
            for prefix, used in next_hops.items()
        ]
    return [(origin, target, rank, *route) for rank, route in enumerate(accepted, 1)]


def alternative_routes(data):
    weights = defaultdict(dict)
    for link in sorted(
        (x for x in data.contacts if (x.weight or 0) > 0), key=lambda x: -x.weight
    ):
        weights[link.src_id][link.dst_id] = link.weight
    pairs = [
        (src, dst)
        for src in data.verified
        for dst in data.verified & weights[src].keys()
    ]
    return [row for pair in pairs for row in k_shortest_paths(weights, *pair, 3)]


def min_cut_source_side(capacities, sources, sinks):
    """Return the vertices reachable from the sources in the residual graph of a maximum flow."""
    residual = defaultdict(Counter)
    for (src, dst), capacity in capacities.items():
        residual[src][dst] += capacity
    while True:
        parents, queue = dict.fromkeys(sources), list(sources)
        for vertex in queue:
            discovered = [dst for dst in +residual[vertex] if dst not in parents]
            parents |= dict.fromkeys(discovered, vertex)
            queue += discovered
            if (
                current := next((dst for dst in discovered if dst in sinks), None)
            ) is not None:
                break
        else:
            return set(parents)
        while (parent := parents[current]) is not None:
            residual[parent][current] -= 1
            residual[current][parent] += 1
            current = parent


def check_disjoint_paths(ends, sources, sinks, rows):
    """Assert the rows form the min cut closest to the sources, with one edge-disjoint path each."""
    source_side = min_cut_source_side(Counter(ends.values()), sources, sinks)
    cut = [
        (key, src, dst)
        for key, (src, dst) in ends.items()
        if src in source_side and dst not in source_side
    ]
    assert sorted(tuple(row[:3]) for row in rows) == sorted(cut)
    for edge_id, _, _, route, count in rows:
        src_ids, dst_ids = zip(*map(ends.get, route))
        assert edge_id in route and count == len(cut) and src_ids[1:] == dst_ids[:-1]
        assert src_ids[0] in sources and dst_ids[-1] in sinks - sources
        assert len({*src_ids, dst_ids[-1]}) == len(route) + 1
    used_edges = [edge_id for row in rows for edge_id in row[3]]
    assert len(used_edges) == len(set(used_edges))


def check_edge_disjoint_paths(data, rows):
    labels = {vertex.vertex_id: vertex.labels or [] for vertex in data.vertices_after}
    endpoints = {edge.edge_id: (edge.src_id, edge.dst_id) for edge in data.edges_after}
    endpoints = {
        key: pair for key, pair in endpoints.items() if labels.keys() >= set(pair)
    }
    flagged, depots = (
        {v for v in labels if name in labels[v]} for name in ("Flagged", "Depot")
    )
    check_disjoint_paths(endpoints, flagged, depots, rows)
