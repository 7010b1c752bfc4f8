"""Vertex embeddings by iterative random projection (FastRP; Chen et al., 2019)."""

from __future__ import annotations

from contextlib import closing
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, pmod, when

from edgewise.plans.network import PregelGraph, to_bidirectional_arcs, gather
from edgewise.plans.scratch import save
from edgewise.plans.skew import SALT, SaltedKeys

# Shuffled vectors use this many bits per dimension, as integers within +/-_MAX_QUANTIZED_VALUE.
_QUANTIZATION_BITS = 12
_MAX_QUANTIZED_VALUE = 2 ** (_QUANTIZATION_BITS - 1) - 1


def embed_vertices(
    pairs: DataFrame, num_dims: int = 32, num_steps: int = 3, seed: int = 0
) -> DataFrame:
    """Return a unit-length ``embedding`` for each ``id`` that has a neighbour.

    Nearby vertices get similar embeddings. Each vertex starts with a random vector, which every
    step replaces with the normalised weighted sum of its own and its neighbours' vectors. Weights
    decrease with degree so that hubs don't collapse all embeddings to one point. Each dimension is
    a separate column, so the sums are plain aggregations.

    The initial vectors aren't shuffled, because receivers can derive them from the sender's id.
    Later vectors are quantized to 12 bits per dimension, which affects the result at about the
    fourth decimal place.
    """
    if num_steps < 1:
        raise ValueError("it takes at least one step to learn from the graph")
    dim_cols = [f"x{i}" for i in range(num_dims)]
    init_exprs = [
        f"xxhash64({seed}L, src, {i}) / {2**63}D AS {x}" for i, x in enumerate(dim_cols)
    ]
    saved_pairs = save(pairs.select("src", "dst"), arcs="2 * count(1)")
    arcs = to_bidirectional_arcs(saved_pairs.rows)
    hubs = SaltedKeys.of(arcs, "dst")
    with closing(
        PregelGraph(arcs, saved_pairs.metrics["arcs"], by_sender=True)
    ) as graph:
        messages = graph.out_totals(voices="count(1) + 1")
        state = graph.advance(
            _aggregate_messages(graph, hubs, messages, init_exprs, dim_cols)
        ).rows
        for _ in range(num_steps - 1):
            messages = _pack_vectors(
                _merge_hub_partials(state, hubs, dim_cols), dim_cols
            )
            state = graph.advance(
                _aggregate_messages(
                    graph, hubs, messages, _unpack_exprs(dim_cols), dim_cols
                )
            ).rows
    saved_pairs.release()
    unit_vector_sql = ", ".join(f"{x} / length" for x in dim_cols)
    vectors_with_norm = _merge_hub_partials(state, hubs, dim_cols).selectExpr(
        "*", f"{_l2_norm_sql(dim_cols)} AS length"
    )
    return vectors_with_norm.selectExpr("id", f"array({unit_vector_sql}) AS embedding")


def _aggregate_messages(
    graph: PregelGraph,
    hubs: SaltedKeys,
    messages: DataFrame,
    vector_exprs: list[str],
    dim_cols: list[str],
) -> DataFrame:
    """Compute the weighted sum of messages per vertex, as salted partial sums for hubs.

    ``vector_exprs`` converts each message to a vector after the shuffle.
    """
    self_messages = messages.withColumn("src", col("id"))
    salt = when(col("id").isin(*hubs.keys), pmod(F.hash("src"), hubs.parts)).otherwise(
        0
    )
    salted_df = (
        graph.send(messages)
        .select(*self_messages.columns)
        .union(self_messages)
        .withColumn(SALT, salt)
    )
    shuffled_df = salted_df.repartition("id", SALT).selectExpr(
        "id", SALT, "voices", *vector_exprs
    )
    weighted_df = shuffled_df.selectExpr(
        "*", f"1 / ({_l2_norm_sql(dim_cols)} * sqrt(voices)) AS weight"
    )
    sums = (expr(f"sum({x} * weight) AS {x}") for x in dim_cols)
    return weighted_df.groupBy("id", SALT).agg(count("*").alias("voices"), *sums)


def _merge_hub_partials(
    state: DataFrame, hubs: SaltedKeys, dim_cols: list[str]
) -> DataFrame:
    """Merge salted partial sums into one row per vertex, shuffling only the hub rows."""
    if not hubs.keys:
        return state.drop(SALT)
    is_hub = col("id").isin(*hubs.keys)
    hub_totals = gather(
        state.where(is_hub), **{name: f"sum({name})" for name in ("voices", *dim_cols)}
    )
    return state.where(~is_hub).drop(SALT).union(hub_totals)


def _pack_vectors(vectors: DataFrame, dim_cols: list[str]) -> DataFrame:
    """Quantize each vector, discarding its magnitude, and bit-pack it into 64-bit words."""
    max_abs_expr = "greatest(0, " + ", ".join(f"abs({x})" for x in dim_cols) + ")"
    quantized_exprs = (
        f"bigint(rint({x} * scale)) + {_MAX_QUANTIZED_VALUE} AS {x}" for x in dim_cols
    )
    words: list[list[str]] = [
        [] for _ in range(ceil(len(dim_cols) * _QUANTIZATION_BITS / 64))
    ]
    for i, x in enumerate(dim_cols):
        word, shift = divmod(i * _QUANTIZATION_BITS, 64)
        words[word].append(f"shiftleft({x}, {shift})")
        if shift + _QUANTIZATION_BITS > 64:
            words[word + 1].append(f"shiftright({x}, {64 - shift})")
    return (
        vectors.selectExpr("*", f"{_MAX_QUANTIZED_VALUE} / {max_abs_expr} AS scale")
        .selectExpr("id", "voices", *quantized_exprs)
        .selectExpr(
            "id",
            "voices",
            *(f"{' | '.join(w)} AS word{n}" for n, w in enumerate(words)),
        )
    )


def _unpack_exprs(dim_cols: list[str]) -> list[str]:
    exprs = []
    for i, x in enumerate(dim_cols):
        word, shift = divmod(i * _QUANTIZATION_BITS, 64)
        bits = f"shiftrightunsigned(word{word}, {shift})"
        if shift + _QUANTIZATION_BITS > 64:
            bits += f" | shiftleft(word{word + 1}, {64 - shift})"
        exprs.append(
            f"double((({bits}) & {2**_QUANTIZATION_BITS - 1}) - {_MAX_QUANTIZED_VALUE}) AS {x}"
        )
    return exprs


def _l2_norm_sql(dim_cols: list[str]) -> str:
    return "sqrt(" + " + ".join(f"{x} * {x}" for x in dim_cols) + ")"
