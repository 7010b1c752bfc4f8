"""Community detection."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from edgewise.plans.frames import union_all
from edgewise.plans.network import to_bidirectional_arcs, gather, network_of
from edgewise.plans.scratch import SavedFrame, save
from edgewise.plans.skew import hot_rows, skew_safe_join
from edgewise.session import get_parallelism

# Skip one in this many vertices per sweep; moving all at once would make neighbours oscillate.
_SKIP_ONE_IN = 4

_CANDIDATE_COLUMNS = ("id", "degree", "community", "volume")


def propagate_labels(pairs: DataFrame, iterations: int) -> DataFrame:
    """Assign a ``community`` to each non-isolated ``id`` by synchronous label propagation.

    Each vertex adopts the most frequent label among itself and its neighbours, breaking ties by the
    largest label. Votes are pre-aggregated by vertex and label, so no task holds all of a hub's
    neighbouring labels.
    """
    with network_of(to_bidirectional_arcs(pairs)) as graph:
        labels = graph.out_totals(community="max(id)")
        for _ in range(iterations):
            votes = graph.send(labels).select("id", "community").union(labels)
            vote_counts = votes.groupBy("id", "community").count()
            new_labels = gather(
                vote_counts, community="max(struct(count, community)).community"
            )
            labels = graph.advance(new_labels).rows
        return labels if iterations else graph.advance(labels).rows


def louvain(
    pairs: DataFrame, sweeps: int = 5, least_gain: float = 0.05
) -> tuple[DataFrame, float]:
    """Return the ``community`` of each non-isolated ``id`` and the resulting modularity.

    This is a parallel variant of the Louvain method (Blondel et al., 2008). Each level runs
    ``sweeps`` passes that move vertices to the neighbouring community with the highest modularity
    gain, then aggregates each community into a vertex of the next level. Stops after the first
    level that gains at most ``least_gain``. Each community is labelled with its smallest vertex id.
    Sampling and tie-breaking use deterministic hashes.
    """
    if sweeps < 1:
        raise ValueError("a level needs at least one sweep")
    arcs = save(to_bidirectional_arcs(pairs).selectExpr("src", "dst", "1L AS weight"))
    degrees = _compute_degrees(arcs.rows)
    assignments = save(degrees.rows.selectExpr("id", "id AS community"))
    modularity = degrees.metrics["modularity"]
    for level in count():
        last_sweep = _move_vertices(arcs.rows, degrees, level, sweeps)
        level_assignments = last_sweep.succeeded_by(
            last_sweep.rows.select("id", "community")
        )
        arcs = arcs.succeeded_by(
            _aggregate_community_arcs(arcs.rows, level_assignments.rows)
        )
        degrees.release()
        degrees = _compute_degrees(arcs.rows)
        gain = degrees.metrics["modularity"] - modularity
        if gain > 0:
            modularity = degrees.metrics["modularity"]
            merged = assignments.rows.join(
                level_assignments.rows.toDF("community", "merged"), "community"
            )
            assignments = assignments.succeeded_by(
                merged.selectExpr("id", "merged AS community")
            )
        level_assignments.release()
        if gain <= least_gain:
            break
    arcs.release()
    degrees.release()
    members = assignments.rows
    min_ids = members.groupBy("community").agg(F.min("id").alias("name"))
    return (
        skew_safe_join(members, min_ids, "community").selectExpr(
            "id", "name AS community"
        ),
        modularity,
    )


def _compute_degrees(arcs: DataFrame) -> SavedFrame:
    """Compute each vertex's ``degree`` and the modularity of singleton communities with self-loops."""
    self_loop_weight = "sum(if(src = id, weight, 0))"
    degrees = gather(
        arcs.withColumnRenamed("dst", "id"),
        degree="sum(weight)",
        inside=self_loop_weight,
    )
    modularity = "sum(inside) / sum(degree) - sum(pow(degree, 2)) / pow(sum(degree), 2)"
    metrics = {
        "total": "sum(degree)",
        "largest": "max(degree)",
        "modularity": modularity,
    }
    return save(
        degrees, **{name: f"coalesce({expr}, 0)" for name, expr in metrics.items()}
    )


def _aggregate_community_arcs(arcs: DataFrame, assignments: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        arcs = arcs.join(assignments.toDF(endpoint, f"{endpoint}_community"), endpoint)
    return (
        arcs.groupBy("src_community", "dst_community")
        .sum("weight")
        .toDF("src", "dst", "weight")
    )


def _move_vertices(
    arcs: DataFrame, degrees: SavedFrame, level: int, sweeps: int
) -> SavedFrame:
    """Run the Louvain local moving phase for one level.

    Arcs carry their destination's degree, so a hub's candidate communities are scored in place.
    Each vertex gets a zero-weight self-loop, which makes its current community a candidate.
    Pre-aggregating candidates before the shuffle by vertex costs an extra shuffle, so it is only
    done for hubs.
    """
    dst_degrees = degrees.rows.selectExpr("id AS dst", "degree")
    neighbour_arcs = arcs.where("src != dst").join(dst_degrees, "dst")
    self_loops = dst_degrees.selectExpr("*", "dst AS src", "0L AS weight")
    gain_expr = f"weight - degree / {degrees.metrics['total']}D * (volume - if(stays, degree, 0))"
    best_community_expr = (
        f"max(struct({gain_expr}, stays, xxhash64(community), community)).community"
    )
    state = degrees.rows.selectExpr("id", "id AS community", "degree")
    hub_threshold = hot_rows(arcs.sparkSession)
    with network_of(neighbour_arcs.unionByName(self_loops)) as graph:
        for sweep in range(sweeps):
            senders = (
                _with_community_volume(state)
                if sweep
                else state.withColumnRenamed("degree", "volume")
            )
            can_move = f"pmod(xxhash64(id, '{level}/{sweep}'), {_SKIP_ONE_IN}) > 0"
            messages = graph.send(senders).where(f"src = id OR {can_move}")
            votes = messages.selectExpr(
                *_CANDIDATE_COLUMNS, "weight", "src = id AS stays"
            )
            vote_splits = [
                votes.where(f"degree <= {hub_threshold}").repartition(
                    graph.partitions, "id"
                )
            ]
            if degrees.metrics["largest"] > hub_threshold:
                vote_splits.append(votes.where(f"degree > {hub_threshold}"))
            sweep_result = graph.advance(
                union_all(
                    _select_best_community(split, best_community_expr)
                    for split in vote_splits
                )
            )
            state = sweep_result.rows
    return sweep_result


def _select_best_community(votes: DataFrame, best_community_expr: str) -> DataFrame:
    candidates = votes.groupBy(*_CANDIDATE_COLUMNS).agg(
        F.expr("sum(weight) AS weight"), F.expr("bool_or(stays) AS stays")
    )
    return gather(candidates, community=best_community_expr, degree="max(degree)")


def _with_community_volume(vertices: DataFrame) -> DataFrame:
    """Add each vertex's community volume (total degree), salting in case one holds most vertices."""
    salted = vertices.withColumn(
        "salt", pmod(F.hash("id"), get_parallelism(vertices.sparkSession))
    )
    volumes = salted.groupBy("community").agg(
        F.expr("sum(degree) AS volume"), F.expr("collect_set(salt) AS salts")
    )
    salted_volumes = volumes.selectExpr("community", "volume", "explode(salts) AS salt")
    volume_expr = "max(volume) OVER (PARTITION BY community, salt) AS volume"
    return (
        union_all([salted, salted_volumes])
        .selectExpr("id", "community", volume_expr)
        .dropna(subset="id")
    )
