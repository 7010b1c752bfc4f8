"""Approximate nearest neighbour search by inner product, using a pruned directed graph per shard."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit

from edgewise.llm.kernels import search_graph
from edgewise.llm.tasks import declared, map_groups
from edgewise.plans.broadcast import broadcast_if_small
from edgewise.plans.frames import union_all
from edgewise.plans.scratch import save, stage
from edgewise.plans.skew import top_n_per_group

_USABLE = """
    vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))
"""
# 128-bit hash used to identify duplicate vectors.
_DIGEST = "struct(xxhash64(embedding) AS low, xxhash64(1, embedding) AS high)"


@dataclass(frozen=True)
class GraphSettings:
    """Settings for graph construction, search and recall auditing.

    A shard holds about ``shard_size`` vectors. Each node keeps ``degree`` of its ``proposals``
    candidate neighbours, pruned with relaxation factor ``alpha``. A task runs about ``block_size``
    queries against one shard with beam width ``beam``. About ``audit_size`` queries are also
    evaluated by brute force, and their recall must be at least ``least_recall``.
    """

    shard_size: int = 8192
    degree: int = 40
    proposals: int = 48
    alpha: float = 1.2
    beam: int = 96
    block_size: int = 16384
    audit_size: int = 256
    least_recall: float = 0.95


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Find the approximate top ``count`` neighbours of each query by inner product.

    Both inputs have an integer ``vec_id`` and an ``embedding``. The result has ``query_id``, a
    1-based ``rank``, ``vec_id``, the exact double-precision ``score``, and the ``audited_recall``
    of the whole search. Ties go to the smaller id, and a query never matches its own id.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros or contains a null or
    non-finite value. Only vectors of the same dimension are compared. Rows are deduplicated by id,
    keeping the vector that sorts first. Other columns are ignored, and the result is empty if either
    input is empty.
    """
    return search(build_index(vectors, count, settings), queries, count, settings)


def build_index(
    vectors: DataFrame, count: int = 20, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Build an index to ``search`` for up to ``count`` neighbours. It can be stored and reused.

    The index has one row per distinct vector, with ``length``, ``shard``, ``node``, ``embedding``,
    ``edges`` and ``ids``. Duplicate vectors always tie, so only their smallest ids can be returned
    and only those are stored. ``most_neighbours`` records ``count``.
    """
    rows = _first_n_per_group(_filter_valid_vectors(vectors), _DIGEST, "id", count + 1)
    rows = rows.join(
        _compute_split_counts(rows, settings.shard_size, "shards"), "length"
    )
    shards = rows.selectExpr(
        "*", "int(pmod(xxhash64(embedding), shards)) AS shard"
    ).drop("shards")
    degree = settings.degree
    proposals = settings.proposals
    alpha = settings.alpha

    def build_shard_graph(shard: pa.Table) -> list:
        shard = shard.sort_by("id")
        _, unique_indices, inverse_indices = np.unique(
            _to_matrix(shard), True, True, axis=0
        )
        node_ids = np.random.default_rng(0).permutation(len(unique_indices))
        nodes = shard.take(unique_indices[np.argsort(node_ids)])
        row_to_node = node_ids[inverse_indices]
        ids = shard["id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
        graph = search_graph.build(
            _to_scaled_float32(_to_matrix(nodes)), degree, proposals, alpha
        )
        return [
            *nodes.select(["length", "shard", "embedding"]).columns,
            np.arange(len(nodes)),
            _to_list_array(graph.ravel(), np.full(len(graph), graph.shape[1])),
            _to_list_array(ids, np.bincount(row_to_node)),
        ]

    passthrough_schema = declared(shards, "length", "shard", "embedding")
    schema = f"{passthrough_schema}, node int, edges array<int>, ids array<long>"
    nodes = map_groups(shards, ["length", "shard"], build_shard_graph, schema)
    return stage(nodes.withColumn("most_neighbours", lit(count)))


def search(
    index: DataFrame,
    queries: DataFrame,
    count: int = 20,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Search a prebuilt index, returning results as described in ``find_nearest_neighbours``.

    Every query block searches every shard. The first block holds the audited queries and is retried
    with double the beam width until it meets the recall target. This always terminates because a beam
    as wide as a shard is an exact search. The other blocks are then searched once at the final width.
    """
    if settings.least_recall > 1:
        raise ValueError("no search can find more than all neighbours")
    if not index.where(col("most_neighbours") < count).isEmpty():
        raise ValueError(f"the index was built for fewer than {count} neighbours")
    index = index.drop("most_neighbours")
    queries = save(_filter_valid_vectors(queries), count="count(1)")
    sample_modulus = max(ceil(queries.metrics["count"] / settings.audit_size), 1)
    is_audited = f"pmod(xxhash64(1, id), {sample_modulus}) = 0"
    block_counts = _compute_split_counts(queries.rows, settings.block_size, "blocks")
    shard_bounds = index.groupBy("length").agg(F.max("shard").alias("last_shard"))
    routed_queries = queries.rows.join(block_counts, "length").join(
        broadcast_if_small(shard_bounds).rows, "length"
    )
    routed_queries = routed_queries.selectExpr(
        *queries.rows.columns,
        f"if({is_audited}, 0, int(pmod(xxhash64(id), blocks))) AS block",
        f"{is_audited} AS audited",
        "explode(sequence(0, last_shard)) AS shard",
    )
    nodes = index.join(block_counts, "length")
    nodes = nodes.selectExpr(
        *index.columns, "explode(sequence(0, blocks - 1)) AS block"
    )

    tasks = union_all([nodes, routed_queries])
    beam = max(settings.beam, count + 1)
    while True:
        first_block_results = save(_ranked(tasks.where("block = 0"), count, beam))
        recall = _compute_recall(first_block_results.rows)
        if recall is None or recall >= settings.least_recall:
            break
        first_block_results.release()
        beam *= 2
    neighbours = first_block_results.rows.where("NOT exact")
    if queries.metrics["count"] > settings.block_size:
        neighbours = neighbours.union(
            stage(_ranked(tasks.where("block > 0"), count, beam))
        )
    neighbours = neighbours.select("query_id", "rank", "vec_id", "score")
    return neighbours.withColumn("audited_recall", lit(recall).cast("double"))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select("vec_id", "embedding").where(_USABLE)
    rows = rows.selectExpr(
        "bigint(vec_id) AS id", "size(embedding) AS length", "embedding"
    )
    return _first_n_per_group(rows, "id", "embedding", 1)


def _first_n_per_group(
    rows: DataFrame, group: str, order: str, count: int
) -> DataFrame:
    """Keep the first ``count`` rows per group, shuffling only the vectors of oversized groups."""
    grouped = rows.withColumn("group", expr(group))
    oversized = grouped.groupBy("group").count().where(col("count") > count)
    oversized = broadcast_if_small(oversized.select("group"), extra_bytes="24").rows
    if oversized.isEmpty():
        return rows
    top_rows = top_n_per_group(
        grouped.join(oversized, "group", "left_semi"), ["group"], [order], count
    )
    return union_all([grouped.join(oversized, "group", "left_anti"), top_rows]).select(
        *rows.columns
    )


def _compute_split_counts(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Compute how many splits of ``size`` rows are needed for each vector dimension."""
    num_splits = expr(f"int(ceil(count(1) / {size})) AS {name}")
    return broadcast_if_small(rows.groupBy("length").agg(num_splits)).rows


def _ranked(tasks: DataFrame, count: int, beam: int) -> DataFrame:
    """Return each query's top neighbours across shards, plus the ``exact`` ones if ``audited``."""
    shard_results = map_groups(
        tasks,
        ["length", "shard", "block"],
        lambda rows: _search_shard(rows, count + 1, beam),
        "query_id long, audited boolean, exact boolean, score double, ids array<long>",
    )
    candidates = (
        shard_results.withColumn("vec_id", explode("ids"))
        .drop("ids")
        .where("vec_id != query_id")
    )
    return top_n_per_group(
        candidates, ["query_id", "exact"], [desc("score"), "vec_id"], count, "rank"
    )


def _compute_recall(ranked: DataFrame) -> float | None:
    pairs = ranked.where("audited").groupBy("query_id", "vec_id")
    pair_flags = pairs.agg(
        expr("bool_or(exact) AS due"), expr("bool_or(NOT exact) AS found")
    )
    return pair_flags.where("due").selectExpr("avg(int(found))").first()[0]


def _search_shard(rows: pa.Table, count: int, beam: int) -> list:
    nodes = rows.filter(pc.field("node").is_valid()).sort_by("node")
    queries = rows.filter(pc.field("node").is_null())
    if not len(nodes) or not len(queries):
        return [[]] * 5
    vectors = _to_matrix(nodes)
    query_vectors = _to_matrix(queries)
    vectors_f32 = _to_scaled_float32(vectors)
    queries_f32 = _to_scaled_float32(query_vectors, axis=1)
    graph = pc.list_flatten(nodes["edges"]).to_numpy().reshape(len(nodes), -1)
    first_ids = pc.list_element(nodes["ids"], 0).to_numpy()
    results = []

    def append_top_k(batch: np.ndarray, candidates: np.ndarray, exact: bool) -> None:
        # Sum in dimension order so floating-point scores are identical wherever they are computed.
        scores = np.zeros(candidates.shape)
        for node_values, query_values in zip(vectors.T, query_vectors[batch].T):
            scores += node_values[candidates] * query_values[:, None]
        order = np.lexsort([first_ids[candidates], -scores])[:, :count]
        scores, top_nodes = (
            np.take_along_axis(x, order, 1).ravel() for x in (scores, candidates)
        )
        results.append(
            (
                np.repeat(batch, order.shape[1]),
                np.full(len(top_nodes), exact),
                scores,
                top_nodes,
            )
        )

    for batch in search_graph.pieces(np.arange(len(queries))):
        append_top_k(
            batch,
            search_graph.beam_search(vectors_f32, graph, queries_f32[batch], beam),
            False,
        )
    for batch in search_graph.pieces(np.flatnonzero(queries["audited"].to_numpy())):
        scores = query_vectors[batch] @ vectors.T
        order = np.lexsort([np.broadcast_to(first_ids, scores.shape), -scores])
        append_top_k(batch, order[:, :beam], True)
    query_indices, exact, scores, top_nodes = map(np.concatenate, zip(*results))
    return [
        *queries.select(["id", "audited"]).take(query_indices),
        exact,
        scores,
        nodes["ids"].take(top_nodes),
    ]


def _to_matrix(rows: pa.Table) -> np.ndarray:
    values = pc.list_flatten(rows["embedding"]).to_numpy()
    return values.astype(np.float64).reshape(len(rows), -1)


def _to_scaled_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Convert vectors to float32, scaling them so that products cannot overflow."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.cumsum(np.append(0, sizes), dtype=np.int32), values
    )
