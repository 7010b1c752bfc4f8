"""Find near-duplicate vectors by range search in a robustly pruned graph over cluster shards."""

from __future__ import annotations

import warnings
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit, xxhash64

from edgewise.algorithms.components import connected_components
from edgewise.llm.kernels import clusters, proximity_graph
from edgewise.llm.kernels.forest import UnionFind
from edgewise.llm.tasks import (
    declared,
    to_list_array,
    map_groups,
    map_slices,
    broadcast_per_worker,
)
from edgewise.plans.broadcast import broadcast_if_small
from edgewise.plans.frames import union_all
from edgewise.plans.scratch import SavedFrame, save, stage
from edgewise.plans.skew import skew_safe_join

_USABLE = """
    vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))
"""
# 128-bit hash used to deduplicate identical vectors within a label.
_DIGEST = (
    "struct(xxhash64(label, embedding) AS low, xxhash64(embedding, label) AS high)"
)
# The lower of per-link and per-vector recall, so that one large group can't hide missed pairs.
_RECALL = "least(sum(links) / sum(expected), avg(links / expected))"
# The search also traverses vectors within this multiple of a link's maximum cosine distance.
_DETOUR = 2.5
_ATTEMPTS = 3
# A task compares a slice of vectors with this many probes at a time.
_PROBES_AT_ONCE = 512
_SUSPECTS_PER_LINKED = 4
_SKETCH_WORDS = 3


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building the graph index and auditing its recall.

    A graph holds at most about ``shard_size`` vectors, with ``degree`` edges each, and a search
    keeps ``beam`` candidates. Each vector is assigned to its ``overlap`` nearest clusters, whose
    centroids are fitted on ``sample_size`` vectors.

    The audit compares ``audit_size`` random vectors with all others. If fewer than
    ``least_audited`` of them have a link, it adds up to four times that many candidates found by
    random-hyperplane LSH. No other vectors are audited, regardless of table size.
    """

    shard_size: int = 2048
    degree: int = 16
    beam: int = 16
    overlap: int = 2
    sample_size: int = 8192
    audit_size: int = 512
    least_recall: float = 0.95
    least_audited: int = 100


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link each ``embedding`` to those with the same ``label`` and cosine >= ``threshold``.

    Each row gets its ``vec_id``, ``n_links``, the smallest id in its connected component as
    ``component_id``, and the ``audited_recall`` of the whole search. Identical vectors are indexed
    once. Every link is verified in double precision, so there are no false positives, and links are
    counted in the task that finds them, never materialized. If recall is too low, the search is
    retried with more overlap and a denser graph. If that also fails, it falls back to an exact
    search per label and warns, as that takes quadratic time. The audited recall is therefore never
    below ``settings.least_recall``.

    ``audited_vectors`` is the number of distinct vectors with true links on which recall was
    measured. Recall is null if the audit found no links.

    A row has no links if its id or label is null, or its vector is null, empty, zero or contains a
    null or non-finite value. Vectors of different lengths never link. Rows that share an id are
    deduplicated to one vector, chosen by hash, and get the same result. Other columns are ignored.
    """
    valid_vectors = vectors.select("vec_id", "label", "embedding").where(_USABLE)
    valid_vectors = valid_vectors.selectExpr(
        "bigint(vec_id) AS id", "label", "embedding", f"{_DIGEST} AS digest"
    )
    metadata = valid_vectors.selectExpr(
        "id", "struct(digest, label, size(embedding) AS length) AS facts"
    )
    metadata = stage(
        metadata.groupBy("id").agg(F.min("facts").alias("f")).select("id", "f.*")
    )
    classes = _group_identical_vectors(metadata)
    points = _assign_cells(valid_vectors, classes, settings)

    expected, num_audited = _audit_recall(points, threshold, settings)
    for attempt in range(_ATTEMPTS + 1):
        if attempt == _ATTEMPTS:
            warnings.warn(
                "too few audited links were found; searching exactly", stacklevel=2
            )
            matches = _exact_search(points, threshold, settings.shard_size)
        else:
            if attempt:
                doubled = {
                    n: 2 * getattr(settings, n) for n in ("overlap", "degree", "beam")
                }
                settings = replace(settings, **doubled)
                points = _assign_cells(valid_vectors, classes, settings)
            matches = _search(points, threshold, settings)
        link_counts = stage(matches.groupBy("id").agg(F.sum("links").alias("links")))
        recall = (
            expected.join(link_counts, "id", "left")
            .fillna(0)
            .selectExpr(_RECALL)
            .first()[0]
        )
        if recall is None or recall >= settings.least_recall:
            break

    edges = (
        matches.where("parent != id")
        .selectExpr("id AS src", "parent AS dst")
        .distinct()
    )
    class_results = classes.rows.join(link_counts, "id", "left").join(
        connected_components(edges), "id", "left"
    )
    results = skew_safe_join(
        metadata.selectExpr("id AS vec_id", "digest"), class_results, "digest"
    )
    return (
        vectors.select("vec_id")
        .join(results, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
            "coalesce(component, id, vec_id) AS component_id",
        )
        .withColumn("audited_recall", lit(recall).cast("double"))
        .withColumn("audited_vectors", lit(num_audited).cast("long"))
    )


def _group_identical_vectors(metadata: DataFrame) -> SavedFrame:
    """Return one ``id`` per ``digest``, with its ``copies`` and its (label, length) ``space``."""
    deduplicated = metadata.groupBy("digest", "label", "length").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    spaces = deduplicated.groupBy("label", "length").agg(
        F.min("id").alias("space"), count("*").alias("population")
    )
    with_spaces = skew_safe_join(deduplicated, spaces, ["label", "length"]).drop(
        "label", "length"
    )
    return save(with_spaces, largest="coalesce(max(population), 0)")


def _sample_by_hash(rows: DataFrame, size: int) -> pa.Table:
    return rows.orderBy(xxhash64("id")).limit(size).toArrow()


def _to_unit_vectors(
    rows: pa.Table | pa.RecordBatch, length: int | None = None
) -> np.ndarray:
    """Truncate or zero-pad the embeddings to one length and normalize them in double precision."""
    embeddings = (
        pc.list_slice(rows["embedding"], 0, length) if length else rows["embedding"]
    )
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(rows), length or lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return clusters.normalize_rows(matrix)


def _assign_cells(
    valid_vectors: DataFrame, classes: SavedFrame, settings: IndexSettings
) -> DataFrame:
    """Assign ``cells`` to each distinct vector. A space that fits in one graph has one cell."""
    max_population, overlap, codebooks, length = (
        classes.metrics["largest"],
        settings.overlap,
        [],
        1,
    )
    if max_population > settings.shard_size:
        sampled_rows = _sample_by_hash(
            valid_vectors.select("id", "embedding"), settings.sample_size
        )
        length = int(np.median(pc.list_value_length(sampled_rows["embedding"])))
        sample = np.unique(_to_unit_vectors(sampled_rows, length), axis=0)
        codebooks = clusters.fit_codebooks(
            sample, 2 * max_population / settings.shard_size, overlap
        )
    passthrough_columns = ("id", "space", "copies", "embedding")

    def assign_batch(batch: pa.RecordBatch) -> list:
        nearest_cells = clusters.find_nearest_cells(
            _to_unit_vectors(batch, length), codebooks, overlap
        )
        assigned_cells = pc.if_else(
            batch["clustered"], to_list_array(nearest_cells), pa.scalar([0])
        )
        return [*(batch[name] for name in passthrough_columns), assigned_cells]

    rows = (
        valid_vectors.join(classes.rows.where("population > 1"), ["id", "digest"])
        .dropDuplicates(["id", "digest"])
        .selectExpr(
            *passthrough_columns, f"population > {settings.shard_size} AS clustered"
        )
    )
    schema = f"{declared(rows, *passthrough_columns)}, cells array<long>"
    return stage(map_slices(rows, assign_batch, schema, heavy="embedding"))


def _assign_shards(points: DataFrame, shard_size: int) -> DataFrame:
    """Return a row per point and ``cell``, splitting cells too large for a graph into ``parts``."""
    members = points.selectExpr("*", "explode(cells) AS cell")
    num_parts = expr(f"int(ceil(count(1) / {shard_size})) AS parts")
    oversized_cells = broadcast_if_small(
        members.groupBy("space", "cell").agg(num_parts).where("parts > 1")
    )
    with_part_counts = members.join(
        oversized_cells.rows, ["space", "cell"], "left"
    ).fillna(1, "parts")
    return with_part_counts.selectExpr(
        "*", "int(pmod(xxhash64(id, cell), parts)) AS part"
    )


def _search(points: DataFrame, threshold: float, settings: IndexSettings) -> DataFrame:
    """Build and search the proximity graphs.

    Returns one row per search task and linked ``id``, with the number of ``links`` found in that
    task and a ``parent`` in the same connected component.
    """
    members = _assign_shards(points, settings.shard_size)
    degree, beam = settings.degree, settings.beam

    def build_shard_graph(shard: pa.Table) -> list:
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        graph = proximity_graph.build(
            _to_unit_vectors(shard).astype(np.float32), degree, beam
        )
        return [ids, to_list_array([ids[row[row >= 0]] for row in graph])]

    shards = members.select("space", "cell", "part", "id", "embedding")
    shard_graphs = map_groups(
        shards,
        ["space", "cell", "part"],
        build_shard_graph,
        "id long, neighbours array<long>",
    )
    merged_graph = shard_graphs.groupBy("id").agg(
        expr(
            "sort_array(array_distinct(flatten(collect_list(neighbours)))) AS neighbours"
        )
    )
    # Union the adjacency lists with the vectors; a join would shuffle the vectors again.
    adjacency_lists = members.drop("embedding", "cells", "copies").join(
        merged_graph, "id"
    )
    return _search_in_blocks(union_all([members, adjacency_lists]), threshold, beam)


def _exact_search(points: DataFrame, threshold: float, shard_size: int) -> DataFrame:
    """Like ``_search``, but by brute force, treating each space as a single cell."""
    members = _assign_shards(points.withColumn("cells", expr("array(0L)")), shard_size)
    return _search_in_blocks(members, threshold, None)


def _search_in_blocks(
    members: DataFrame, threshold: float, beam: int | None
) -> DataFrame:
    """Search each part of a cell against every part of that cell, with one block per pair."""
    blocks = members.selectExpr(
        "*", "explode(sequence(0, parts - 1)) AS other"
    ).selectExpr("*", "least(part, other) AS low", "greatest(part, other) AS high")
    matches = map_groups(
        blocks,
        ["space", "cell", "low", "high"],
        lambda block: _search_block(block.sort_by("id"), threshold, beam),
        "id long, links long, parent long",
    )
    return stage(matches)


def _search_block(block: pa.Table, threshold: float, beam: int | None) -> list:
    adjacency_lists = block.filter(pc.field("embedding").is_null())
    block = block.filter(pc.field("embedding").is_valid())
    ids, copies, parts = (block[name].to_numpy() for name in ("id", "copies", "part"))
    low, high = (
        np.flatnonzero(parts == block[name][0].as_py()) for name in ("low", "high")
    )
    if not len(low) or not len(high):
        return [[], [], []]
    vectors_f64 = _to_unit_vectors(block)
    is_same_part = low[0] == high[0]
    vectors_f32 = vectors_f64.astype(np.float32)
    min_similarity = 1 - _DETOUR * (1 - threshold) - 1e-5

    def find_candidates(queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        if beam is None:
            return vectors_f32[queries] @ vectors_f32[nodes].T >= min_similarity
        graph = _build_local_graph(adjacency_lists.take(nodes))
        return proximity_graph.range_search(
            vectors_f32[nodes],
            graph,
            vectors_f32[queries],
            min_similarity,
            beam,
            own_nodes=is_same_part,
        )

    is_candidate = find_candidates(low, high)
    is_candidate = (
        np.triu(is_candidate | is_candidate.T, 1)
        if is_same_part
        else is_candidate | find_candidates(high, low).T
    )

    # Two vectors may share several cells; count their link only in the first.
    cells = pc.list_flatten(block["cells"]).to_numpy().reshape(len(block), -1)
    cell = block["cell"][0].as_py()
    union_find = UnionFind(len(block))
    link_counts = np.zeros(len(block), np.int64)
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        query = low[row]
        neighbours = high[is_candidate[row]]
        neighbours = neighbours[
            vectors_f64[neighbours] @ vectors_f64[query] >= threshold
        ]
        union_find.link(np.full(len(neighbours), query), neighbours)
        earlier_cells = cells[query][cells[query] < cell]
        neighbours = neighbours[
            ~(cells[neighbours][:, :, None] == earlier_cells).any(axis=(1, 2))
        ]
        link_counts[query] += copies[neighbours].sum()
        link_counts[neighbours] += copies[query]
    parents = ids[union_find.parents()]
    is_linked = (link_counts > 0) | (parents != ids)
    return [ids[is_linked], link_counts[is_linked], parents[is_linked]]


def _build_local_graph(nodes: pa.Table) -> np.ndarray:
    """Build the subgraph induced by ``nodes`` (sorted by id) from their merged adjacency lists."""
    ids = nodes["id"].to_numpy()
    adjacency_lists = nodes["neighbours"].combine_chunks()
    sources = pc.list_parent_indices(adjacency_lists).to_numpy()
    neighbour_ids = adjacency_lists.flatten().to_numpy()
    targets = np.minimum(np.searchsorted(ids, neighbour_ids), len(ids) - 1)
    is_local = ids[targets] == neighbour_ids
    width = np.bincount(sources[is_local], minlength=1).max() + 1
    return proximity_graph.build_adjacency(
        sources[is_local], targets[is_local], len(ids), width
    )


def _audit_recall(
    points: DataFrame, threshold: float, settings: IndexSettings
) -> tuple[DataFrame, int]:
    """Return ``expected`` link counts for a bounded sample of linked ids, and the sample size."""
    vectors = points.select("id", "space", "embedding")
    probes = _sample_by_hash(vectors, settings.audit_size)
    ground_truth = _true_links(points, probes, threshold)
    if (
        ground_truth.metrics["linked"] < settings.least_audited
        and len(probes) == settings.audit_size
    ):
        candidates = _find_lsh_candidates(points, threshold).orderBy(
            xxhash64(lit(1), "id")
        )
        candidates = broadcast(
            candidates.limit(_SUSPECTS_PER_LINKED * settings.least_audited)
        )
        extra_probes = vectors.join(candidates, "id", "left_semi").toArrow()
        extra_probes = extra_probes.filter(
            pc.invert(pc.is_in(extra_probes["id"], probes["id"]))
        )
        if len(extra_probes):
            ground_truth = _true_links(
                points, pa.concat_tables([probes, extra_probes]), threshold
            )
    return ground_truth.rows, ground_truth.metrics["linked"]


def _find_lsh_candidates(points: DataFrame, threshold: float) -> DataFrame:
    """Find some ids likely to have a link, independently of the clusters and graphs under audit.

    A sketch records which side of each random hyperplane a vector lies on. Sketches of
    near-duplicates differ in few bits and tend to be adjacent when sorted by any 64-bit word.
    """
    num_planes = 64 * _SKETCH_WORDS
    flip_prob = np.arccos(np.clip(threshold, -1, 1)) / np.pi
    max_hamming_distance = num_planes * flip_prob + 2 * np.sqrt(
        num_planes * flip_prob * (1 - flip_prob)
    )

    def compute_sketches(batch: pa.RecordBatch) -> list:
        vectors = _to_unit_vectors(batch)
        sign_bits = (
            vectors
            @ np.random.default_rng(0).normal(size=(vectors.shape[1], num_planes))
            > 0
        )
        return [
            batch["id"],
            batch["space"],
            to_list_array(np.packbits(sign_bits, 1).view(np.int64)),
        ]

    def match_adjacent_sketches(batch: pa.RecordBatch) -> list:
        words = (
            pc.list_flatten(batch["sketch"])
            .to_numpy()
            .view(np.uint64)
            .reshape(len(batch), -1)
        )
        is_similar = (
            np.bitwise_count(words[1:] ^ words[:-1]).sum(axis=1) <= max_hamming_distance
        )
        pair_starts = np.flatnonzero(
            is_similar & (np.diff(batch["space"].to_numpy()) == 0)
        )
        ids = batch["id"].to_numpy()
        pair_starts = pair_starts[ids[pair_starts] != ids[pair_starts + 1]]
        return [ids[np.concatenate([pair_starts, pair_starts + 1])]]

    rows = points.select("id", "space", "embedding")
    schema = "id long, space long, sketch array<long>"
    sketches = stage(map_slices(rows, compute_sketches, schema, heavy="embedding"))
    sort_columns = "band", "space", "word", "id"
    bands = sketches.selectExpr("*", "posexplode(sketch) AS (band, word)")
    bands = bands.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    return map_slices(
        bands.drop("band", "word"), match_adjacent_sketches, "id long", heavy="sketch"
    ).distinct()


def _true_links(points: DataFrame, sample: pa.Table, threshold: float) -> SavedFrame:
    """Count the ``expected`` links of each ``linked`` probe by comparing it with every point."""
    probes_by_space = {}
    for space in pc.unique(sample["space"]).to_pylist():
        probes = sample.filter(pc.field("space") == space)
        probes_by_space[space] = probes["id"].to_numpy(), _to_unit_vectors(probes)
    get_probes = broadcast_per_worker(points.sparkSession, dict, probes_by_space)

    def count_probe_links(batch: pa.RecordBatch) -> list:
        ids = [np.empty(0, np.int64)]
        counts = [np.empty(0, np.int64)]
        for space in get_probes().keys() & set(pc.unique(batch["space"]).to_pylist()):
            rows = batch.filter(pc.equal(batch["space"], space))
            (probe_ids, probes), targets = get_probes()[space], _to_unit_vectors(rows).T
            for start in range(0, len(probes), _PROBES_AT_ONCE):
                chunk = slice(start, start + _PROBES_AT_ONCE)
                is_linked = probes[chunk] @ targets >= threshold
                is_linked &= probe_ids[chunk, None] != rows["id"].to_numpy()
                ids.append(probe_ids[chunk])
                counts.append(is_linked @ rows["copies"].to_numpy())
        return [np.concatenate(ids), np.concatenate(counts)]

    rows = points.select("id", "space", "copies", "embedding")
    partial_counts = map_slices(
        rows, count_probe_links, "id long, links long", heavy="embedding"
    )
    expected = (
        partial_counts.where("links > 0")
        .groupBy("id")
        .agg(F.sum("links").alias("expected"))
    )
    return save(expected, linked="count(1)")
