"""Tests comparing vertex embeddings with a full-precision reference."""

import random

import numpy as np
import pytest

from edgewise.learning.embeddings import embed_vertices
from edgewise.plans.broadcast import estimate_row_bytes
from edgewise.plans.network import PregelGraph
from edgewise.plans.skew import HOT_ROWS_SETTING
from edgewise.session import scoped_settings
from edgewise.sources.tables import create_local_df


@pytest.mark.parametrize(("size", "hot_rows"), [(32, 30), (11, 100_000)])
def test_embeddings_from_quantized_messages_match_reference(
    spark, monkeypatch, size, hot_rows
):
    message_bytes = []
    original_send = PregelGraph.send

    def send_spy(graph, senders_df):
        message_bytes.append(estimate_row_bytes(senders_df))
        return original_send(graph, senders_df)

    monkeypatch.setattr(PregelGraph, "send", send_spy)
    rng, adjacency = random.Random(4), np.eye(100)
    edges = {tuple(sorted(rng.sample(range(100), 2))) for _ in range(300)}
    edges |= {(0, v) for v in range(1, 100)}
    for src, dst in edges:
        adjacency[src, dst] = adjacency[dst, src] = 1
    initial_df = spark.range(100).selectExpr(
        *(f"double(xxhash64(5L, id, {i}))" for i in range(size))
    )
    expected = np.array(initial_df.collect())
    for weights in (np.eye(100), *[adjacency / np.sqrt(adjacency.sum(axis=0))] * 3):
        expected = weights @ expected
        expected /= np.linalg.norm(expected, axis=1, keepdims=True)

    with scoped_settings(spark, {HOT_ROWS_SETTING: hot_rows}):
        result_df = embed_vertices(
            create_local_df(spark, edges, "src long, dst long"), size, seed=5
        )
    # The error in each component must be less than one 12-bit quantization step.
    assert (
        np.abs([row.embedding for row in sorted(result_df.collect())] - expected).max()
        < 2**-11
    )
    assert (
        len(message_bytes) == 3 and message_bytes[0] <= 24 and max(message_bytes) <= 72
    )
