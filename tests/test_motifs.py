"""Check dense motif matching and incremental match maintenance against brute-force enumeration."""

import random
from itertools import combinations, product
from pathlib import Path

import pytest

from edgewise import MappingError, Motif, Store, Tables
from edgewise.algorithms import multiway
from edgewise.algorithms.multiway import Atom, find_cliques, multiway_join
from edgewise.operators import match_tables
from edgewise.operators.match_tables import MatchDelta, MatchTable
from edgewise.plans.broadcast import BROADCAST_BYTES_SETTING
from edgewise.plans.scratch import stage
from edgewise.session import scoped_settings
from edgewise.sources.assets import load_asset_graph
from edgewise.sources.tables import create_local_df
from tests.helpers import assert_same_rows, collect_operator_row_counts, physical_plan

ARC_SCHEMA = "src long, dst long"


def random_arcs(seed, count):
    rng = random.Random(seed)
    vertices = [0] * 4 + [1] * 3 + list(range(11))
    return {(rng.choice(vertices), rng.choice(vertices)) for _ in range(count)}


@pytest.mark.parametrize(
    ("shape", "distinct", "longest"),
    [
        ("xab xbc xca", False, 3),
        ("xab ybc xcd yad xdb ycc", True, 4),
        ("xab ybc xcd yda", False, 99),
    ],
)
def test_multiway_join_finds_all_assignments(spark, shape, distinct, longest):
    arcs = {"x": random_arcs(1, 90), "y": random_arcs(2, 120)}
    arc_dfs = {
        name: create_local_df(spark, rows, ARC_SCHEMA) for name, rows in arcs.items()
    }
    result_df = multiway_join(
        [Atom(arc_dfs[r], a, b) for r, a, b in shape.split()], distinct, longest
    )
    variables = result_df.columns
    candidates = (
        dict(zip(variables, row)) for row in product(range(11), repeat=len(variables))
    )
    matches = [
        c
        for c in candidates
        if all((c[a], c[b]) in arcs[r] for r, a, b in shape.split())
    ]
    expected = [c for c in matches if not distinct or len(set(c.values())) == len(c)]
    assert expected
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(("size", "longest"), [(2, 99), (4, 3), (5, 99)])
def test_each_clique_is_found_once(spark, size, longest):
    pairs = {tuple(sorted(arc)) for arc in random_arcs(3, 200) if arc[0] != arc[1]}
    expected = [
        c for c in combinations(range(11), size) if pairs.issuperset(combinations(c, 2))
    ]
    assert expected
    assert_same_rows(
        find_cliques(create_local_df(spark, pairs, ARC_SCHEMA), size, longest),
        zip(expected),
    )


@pytest.mark.parametrize("shape", ["directed triangles", "four-cliques"])
def test_hubs_do_not_cause_quadratic_row_explosion(spark, monkeypatch, shape):
    num_spokes, staged_dfs = 20_000, []
    monkeypatch.setattr(
        multiway, "stage", lambda df: staged_dfs.append(stage(df)) or staged_dfs[-1]
    )
    spokes_df = spark.range(2, num_spokes + 2).selectExpr(
        "id AS spoke", "explode(array(0L, 1L)) AS hub"
    )
    closing_arcs_df = create_local_df(spark, [(0, 1), (2, 3), (4, 5)], ARC_SCHEMA)
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        arcs_df = closing_arcs_df.union(spokes_df.select("hub", "spoke"))
        if shape == "four-cliques":
            result_df, expected = find_cliques(arcs_df, 4), 2
        else:
            arcs_df = arcs_df.union(spokes_df)
            result_df, expected = (
                multiway_join([Atom(arcs_df, *e) for e in ("ab", "bc", "ca")]),
                60_012,
            )
        row_counts = [count for _, count in collect_operator_row_counts(result_df)]
    assert row_counts[0] == expected
    assert max(*row_counts, *(df.count() for df in staged_dfs)) < 10 * num_spokes


def test_motif_supports_labels_predicates_and_directions(tiny):
    neighbours = Motif().edge("a", "KNOWS", "b", directed=False)
    neighbours = neighbours.edge("a", "LIVES_IN", "home").edge("b", "LIVES_IN", "home")
    assert_same_rows(
        neighbours.vertex_matches(tiny, distinct=True), [(1, 2, 1), (2, 1, 1)]
    )
    cycle = (
        Motif()
        .vertex("a", where="active")
        .edge("a", "KNOWS", "b", where="since > 2020")
    )
    cycle = cycle.edge("b", "KNOWS", "c").edge("c", [], "a")
    assert_same_rows(cycle.vertex_matches(tiny), [(1, 2, 3), (4, 4, 4)])


def test_invalid_motif_is_rejected(tiny):
    with pytest.raises(ValueError, match="twice"):
        Motif().edge("a", "KNOWS", "b", name="A")
    with pytest.raises(ValueError, match="connect"):
        Motif().edge("a", "KNOWS", "b").edge("c", "KNOWS", "d").candidates(tiny)
    with pytest.raises(MappingError, match="needs a label"):
        Motif().edge("a", [], "b").candidates(tiny)
    with pytest.raises(MappingError, match="no edge"):
        Motif().edge("a", "LIVES_IN", "b").edge("b", "KNOWS", "a").candidates(tiny)


# A triangle with one undirected edge, so deltas are joined in both directions and close a cycle.
TRIANGLE = (
    Motif()
    .vertex("a", "Account")
    .edge("a", "OWNS", "b")
    .edge("b", ["OWNS", "PAID"], "c", where="amount > 0")
    .edge("c", "PAID", "a", directed=False)
)


def versions(count):
    """Yield slightly differing random graph snapshots as (labels by vertex ID, rows by edge ID)."""
    rng = random.Random(5)

    def random_edge():
        return rng.choice(["OWNS", "PAID"]), *map(rng.randrange, (7, 7, 5))

    labels, edges = dict.fromkeys(range(7), "Account"), {
        key: random_edge() for key in range(60)
    }
    for version in range(count):
        yield labels, edges
        labels = {
            v: "Depot" if v == version else "Account"
            for v in range(7)
            if v != 6 - version
        }
        edges = {
            key: edges.get(key, random_edge()) for key in rng.sample(range(66), 60)
        } | {0: random_edge()}


def make_graph(spark, labels, edges, note=""):
    vertices_df = create_local_df(spark, labels.items(), "vertex_id long, label string")
    property_exprs = (
        f"'{note}' AS {name}"
        for name in "name tier balance score opened_at tags".split()
    )
    edge_schema = "edge_id long, edge_type string, src_id long, dst_id long, amount long, note string"
    table_dfs = {
        "vertices_after": vertices_df.selectExpr(
            "vertex_id", "array(label) AS labels", *property_exprs
        ),
        "edges_after": create_local_df(
            spark, [(k, *row, note) for k, row in edges.items()], edge_schema
        ),
    }
    return load_asset_graph(spark, Tables(spark, table_dfs))


def triangles(labels, edges):
    return {
        (ab_id, bc_id, ca_id, a, b, c)
        for ab_id, (ab_type, a, b, _) in edges.items()
        if ab_type == "OWNS" and labels.get(a) == "Account" and b in labels
        for bc_id, (_, src, c, amount) in edges.items()
        if src == b and amount and c in labels
        for ca_id, (ca_type, *endpoints, _) in edges.items()
        if ca_type == "PAID"
        and sorted(endpoints) == sorted([a, c])
        and len({ab_id, bc_id, ca_id}) == 3
    }


def test_match_table_applies_deltas_across_graph_versions(spark, tmp_path, monkeypatch):
    first, second, third = versions(3)
    deltas = []
    for old, new, amended_share in [
        (first, second, 99),
        (second, third, 99),
        (third, first, 0),
    ]:
        monkeypatch.setattr(match_tables, "_AMENDED_SHARE", amended_share)
        with scoped_settings(
            spark, {BROADCAST_BYTES_SETTING: 0} if new is third else {}
        ):
            deltas.append(
                MatchDelta(TRIANGLE, make_graph(spark, *old), make_graph(spark, *new))
            )
            changes_df = deltas[-1].changes
        removed, added = triangles(*old) - triangles(*new), triangles(*new) - triangles(
            *old
        )
        assert removed and added
        assert_same_rows(
            changes_df, [*((*m, -1) for m in removed), *((*m, 1) for m in added)]
        )
        table = MatchTable(Store(spark, tmp_path))
        if old is first:
            table.write(deltas[0])
        paths_before = table.store.paths("matches")
        table.update(deltas[-1])
        assert (table.store.paths("matches") == paths_before) == bool(amended_share)
        assert_same_rows(table.read(), triangles(*new))

        files_before = set(Path(tmp_path).rglob("*"))
        table.update(deltas[-1])
        assert set(Path(tmp_path).rglob("*")) == files_before
    with pytest.raises(ValueError, match="another motif or version"):
        table.update(deltas[1])


def test_delta_broadcasts_changes_and_ignores_unrelated_properties(spark, monkeypatch):
    monkeypatch.setattr(match_tables, "stage", lambda df: df)
    (snapshot,) = versions(1)
    delta = MatchDelta(
        TRIANGLE,
        make_graph(spark, *snapshot),
        make_graph(spark, *snapshot, note="edited"),
    )
    assert (
        delta.fingerprint("old") == delta.fingerprint("new") and delta.changes.isEmpty()
    )
    assert "hashpartitioning" not in physical_plan(delta.changes)
