"""Tests for message passing between blocks of packed edges."""

import random
from contextlib import closing

import pytest

from edgewise.plans import network
from edgewise.plans.blocks import GraphBlocks
from edgewise.sources.tables import create_local_df
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_each_endpoint_receives_message_from_opposite_endpoint(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(network, "_MOST_ROWS", block_rows)
    rng = random.Random(3)
    ids = [-(2**63), -129, -1, 0, 127, 128, 2**31, 2**63 - 1]
    vertices = [(key, port) for key in ids for port in (0, 1)]
    edges = [(*rng.choices(vertices, k=2), rng.randrange(3)) for _ in range(150)]
    paired = [
        (*a, *b, lane)
        for *endpoints, lane in edges
        for a, b in (endpoints, endpoints[::-1])
    ]
    unpaired = [(key, 0, 5, None, 1) for key in (0, 77)]
    half_edges_df = create_local_df(
        spark, paired + unpaired, "id long, port int, far long, far_port int, lane int"
    )

    def send_ids(block):
        sender = {name: block[name][block["vertex"]] for name in ("id", "port")}
        return {}, {**sender, "lane": block["lane"]}, len(block["lane"])

    def read_messages(block, state, received):
        return {
            **send_ids(block)[1],
            **{f"far_{name}": received[name] for name in received},
        }

    with closing(GraphBlocks(half_edges_df, len(paired), ["lane"])) as blocks:
        messages = blocks.start(send_ids)
        result_df = blocks.read(
            read_messages,
            messages,
            "id",
            "port",
            "far_id",
            "far_port",
            "lane",
            "far_lane",
        )
    expected_unpaired = [(key, 0, 0, 0, 1, 0) for key, *_ in unpaired]
    assert_same_rows(
        result_df,
        [(*half_edge, half_edge[-1]) for half_edge in paired] + expected_unpaired,
    )
    assert sum(messages.metrics["reports"]) == len(paired + unpaired)
